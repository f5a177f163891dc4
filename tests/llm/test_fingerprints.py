"""Tests for phrase fingerprints against the exact Jaccard similarity of LZ phrase sets."""

import pytest

from starcube.llm.fingerprints import (
    add_fingerprint,
    extract_lz_phrases,
    estimate_jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clutter,
    generate_text,
    add_conflicting_columns,
)


def jaccard_similarity(first, second):
    left = extract_lz_phrases(first or "")
    right = extract_lz_phrases(second or "")
    return len(left & right) / len(left | right) if left | right else 1.0


def compute_fingerprint_similarities(session, pairs):
    df = add_fingerprint(make_documents(session, pairs, "text string, other string"))
    pairs_df = add_fingerprint(df, text="other", name="second")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard_similarity("fingerprint", "second")
        ).collect()
    ]


def test_lz_phrases_extend_earlier_phrases():
    assert extract_lz_phrases("abababé😀ab") == {"a", "b", "ab", "abé", "😀"}


def test_short_text_similarity_is_exact(session):
    texts = [*EDGE_CASE_TEXTS[:-1], "abababab", "abab cdcd"]
    pairs = [(first, second) for first in texts for second in texts]
    assert compute_fingerprint_similarities(session, pairs) == pytest.approx(
        [jaccard_similarity(*pair) for pair in pairs]
    )


def test_long_text_similarity_is_within_tolerance_and_uses_full_text(session):
    text = generate_text(1, 200_000)
    other = generate_text(2, 200_000, "qua xe yi wo pu")
    pairs = [
        (text, text[: len(text) * part // 4] + other[: len(other) // 4])
        for part in range(5)
    ]
    assert compute_fingerprint_similarities(session, pairs) == pytest.approx(
        [jaccard_similarity(*p) for p in pairs], abs=0.15
    )


def test_handles_duplicates_extra_columns_and_empty_input(session):
    df = add_conflicting_columns(
        make_documents(session, [(None, "same")] * 2 + [(1, None)]), "fingerprint"
    )
    first, second, empty = add_fingerprint(df).collect()
    assert first == second and len(first.fingerprint) == 4 and keeps_clutter(first)
    assert empty.fingerprint == []
    assert add_fingerprint(df.limit(0)).collect() == []
