"""Deterministic, size-limited stratified sampling for training classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.operators.ordering import top_n_per_group

MAX_CLASSES = 512


def count_by_class(df: DataFrame, label_col: str) -> dict:
    """Return the row count per class, ordered by descending count and then by label."""
    counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    return dict(counts)


def lookup_by_class(label_col: str, values: Mapping) -> Column:
    """Return a column that looks up each row's label in ``values``."""
    if not values:
        return F.lit(0)
    return F.create_map(*(F.lit(part) for pair in values.items() for part in pair))[
        F.col(label_col)
    ]


def sample_per_class(
    df: DataFrame, label_col: str, class_counts: Mapping, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per class, choosing those with the lowest hashes.

    The scan prefilters to about twice that many rows, to avoid shuffling or sorting a whole class.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = lookup_by_class(
        label_col,
        {label: 2 * max_rows / count for label, count in class_counts.items()},
    )
    candidates = df.where(row_hash / 2.0**64 + 0.5 <= fraction).distinct()
    return top_n_per_group(candidates, [label_col], [row_hash], max_rows).drop("place")
