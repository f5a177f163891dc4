"""Simple, unoptimized reference implementations for checking the library's results."""

from __future__ import annotations

import re
from collections.abc import Iterable


def normalize_name(name: str) -> str:
    return re.sub(" +", " ", name).strip(" ").lower()


def split_lines(text: str) -> list[str]:
    """Split file contents into lines, skipping the header and empty lines."""
    return [line for line in re.split("\r?\n", text)[1:] if line]


def edit_distance(first: str, second: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if it exceeds the limit."""
    if abs(len(first) - len(second)) > limit:
        return limit + 1
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        if min(row) > limit:
            return limit + 1
    return row[-1]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    components: dict[int, frozenset[int]] = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(components.get(a, ()), components.get(b, ()))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())
