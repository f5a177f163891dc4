"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate to enable skew handling when it is joined on its grouping key.

    Spark splits a skewed partition only if both sides of a join come straight from a shuffle.
    An aggregate is already partitioned by its key and would be joined in place, sending all of
    a hot key's rows to one task. The rebalance hint discards that partitioning.
    """
    return aggregated.hint("rebalance")


def join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join a lookup that has one row per key; its columns are null for unmatched keys.

    Spark does not split a skewed partition if a later aggregation can reuse the join's
    partitioning. Coalescing the keys from both sides gives the same values but prevents that reuse.
    """
    joined = df.join(
        lookup.withColumnRenamed(join_key, "_key"), F.expr(f"{join_key} = _key"), "left"
    )
    return joined.withColumn(join_key, F.coalesce(join_key, "_key")).drop("_key")


def add_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row; rows with a null grouping key are dropped.

    A window function would give the same values, but would shuffle each group into a single task.
    """
    aggregated = df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
    return df.join(prepare_skew_join_lookup(aggregated), list(group_cols))


def filter_to_incoming_range(
    existing: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Keep the existing rows whose ``column`` is within the min/max range of the incoming rows.

    For ids that increase over time, Parquet statistics let the scan skip most historical data.
    """
    min_value, max_value = incoming.agg(F.min(column), F.max(column)).first()
    return existing.where(F.col(column).between(min_value, max_value))
