"""Scalable row numbering, ranking and running sums for groups too large for one task.

A window function needs its whole group in one partition. These operators range-partition the
rows instead, compute within each partition, and add an offset for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.runtime import checkpoint, get_shuffle_partitions

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def subtotals_last(keys: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions that place each subtotal (null key) after its group."""
    return [F.asc_nulls_last(key) for key in keys]


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report so that subtotals follow their groups and the grand total comes last."""
    return report.orderBy(*subtotals_last(keys))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order as a new first column.

    The result is sorted, and its part file names follow the same order when written. Only one
    summary row per partition is collected to the driver.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    partition_args = (
        [_MAX_ORDERED_FILES] if shuffle_partitions > _MAX_ORDERED_FILES else []
    )
    partitioned = checkpoint(
        df.repartitionByRange(*partition_args, *order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned.select(
        F.expr(f"_id + array({offsets_sql})[_slice] AS {output_col}"), *df.columns
    )


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str = "1",
) -> DataFrame:
    """Add rank, running total and group total columns, equivalent to a window over each group.

    ``rank`` is one plus the number of strictly preceding rows. ``running_weight`` is the cumulative
    sum of the SQL expression ``weight``, including ties, and ``group_weight`` is its sum over the
    whole group. Null group keys are treated like any other value.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice", f"{weight} AS _weight"
        )
    ).withColumn("_group", F.struct(*group_cols))

    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(F.expr("count(*) AS _rows"), F.expr("sum(_weight) AS _weight"))
        .selectExpr(
            "_slice",
            "_group",
            f"coalesce(sum(_rows) OVER ({preceding_window}), 0) AS _rows_before",
            f"coalesce(sum(_weight) OVER ({preceding_window}), 0) AS _weight_before",
            "sum(_weight) OVER (PARTITION BY _group) AS group_weight",
        )
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    local_cols = {
        "_rank": F.rank().over(local_window),
        "_running": F.sum("_weight").over(local_window),
    }
    return (
        partitioned.withColumns(local_cols)
        .join(offsets, ["_slice", "_group"])
        .selectExpr(
            *df.columns,
            "_rows_before + _rank AS rank",
            "_weight_before + _running AS running_weight",
            "group_weight",
        )
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the group limit in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def median_of_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group from a frequency table of distinct values."""
    ranked = rank_in_groups(counts, group_cols, [value_col], weight=count_col)
    lower = f"min({value_col}) FILTER (WHERE 2 * running_weight >= group_weight)"
    upper = f"min({value_col}) FILTER (WHERE 2 * running_weight > group_weight)"
    return ranked.groupBy(*group_cols).agg(
        F.expr(f"double({lower} + {upper}) / 2 AS median")
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row by its positive count in ``count_col``, numbered from 1 in ``index_col``.

    Rows with more than ``chunk_size`` repeats are split across tasks; the others are not shuffled.
    """
    unchunked = df.where(f"{count_col} <= {chunk_size}").selectExpr("*", "1L AS _first")
    chunked = (
        df.where(f"{count_col} > {chunk_size}")
        .selectExpr("*", f"explode(sequence(1L, {count_col}, {chunk_size})) AS _first")
        .repartition("_first")
    )
    indices_expr = f"sequence(_first, least({count_col}, _first + {chunk_size - 1}))"
    return (
        unchunked.union(chunked)
        .selectExpr("*", f"explode({indices_expr}) AS {index_col}")
        .drop("_first")
    )
