"""Patterns in record arrival times: delivery gaps and returns without a matching sale.

Both jobs first aggregate each micro-batch to the first and last arrival per key and block of days.
A block is no longer than the gap threshold, so the results are unaffected, and a hot key is reduced
to a few rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcube.functions.calendar import day_block, month_number
from starcube.operators.cleaning import (
    filter_complete_records,
    filter_nonzero_sales,
    parse_fields,
)
from starcube.runtime import stage
from starcube.sources.publishing import Draft
from starcube.streaming.triggers import publish_each_trigger

DELIVERY_RUNS = "delivery_runs"
SALE_SPANS = "sale_spans"
UNMATCHED_RETURNS = "unmatched_returns"

_SALE_MATCH_KEY = ["shop", "article", "salesunit", "profit"]


def _merge_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge runs that share the same shop and ``group_key``."""
    merged = runs.groupBy("shop", group_key.alias("group")).agg(
        F.expr("min(run_start) AS run_start"),
        F.expr("max(run_end) AS run_end"),
        F.expr("sum(records) AS records"),
    )
    return merged.drop("group").withColumn("end_month", month_number("run_end"))


def _merge_adjacent_runs(runs: DataFrame, gap: Column) -> DataFrame:
    """Merge each shop's runs that overlap or are at most ``gap`` apart."""
    shop_window = Window.partitionBy("shop").orderBy("run_start")
    cutoff = (
        F.max("run_end").over(shop_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    flagged = runs.withColumn(
        "resumed_at", F.when(F.col("run_start") > cutoff, F.col("run_start"))
    )
    sessionized = flagged.withColumn(
        "last_resumed_at", F.max("resumed_at").over(shop_window)
    )
    return _merge_runs(sessionized, F.col("last_resumed_at"))


def track_delivery_runs(
    records: DataFrame, root: str, gap_days: int = 3
) -> DataStreamWriter:
    """Publish ``delivery_runs``: each shop's activity sessions, split at gaps over ``gap_days``.

    A late record may merge two stored runs. Runs are partitioned by end month, and those that
    ended too long before the micro-batch's records are left unchanged.
    """
    gap = F.expr(f"INTERVAL {gap_days} DAYS")
    arrivals = records.where("shop IS NOT NULL").selectExpr(
        "shop", "received_at AS run_start", "received_at AS run_end", "1L AS records"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        runs = stage(_merge_runs(batch_df, day_block("run_start", gap_days)))
        draft.declare(DELIVERY_RUNS, runs.schema, ["end_month"])
        earliest_start = runs.agg(F.min("run_start")).scalar()
        candidate_runs = draft.table(DELIVERY_RUNS).where(
            F.col("run_end") + gap >= earliest_start
        )
        existing_runs = draft.take_out(
            DELIVERY_RUNS, candidate_runs.select("end_month")
        )
        draft.append(
            DELIVERY_RUNS, _merge_adjacent_runs(runs.unionByName(existing_runs), gap)
        )

    return publish_each_trigger(arrivals, process_batch, root)


def _find_unmatched_returns(
    returns: DataFrame, spans: DataFrame, days: int
) -> DataFrame:
    """Find returns that fall outside the return window of every matching sale span.

    The sales in one block form a continuous window from the first sale to ``days`` after the last.
    """
    # Few sales are ever refunded, so prefilter by key hash before joining on the exact values.
    return_hashes = stage(
        returns.select(F.xxhash64(*_SALE_MATCH_KEY).alias("sought")).distinct()
    )
    hash_matches = F.expr("xxhash64(shop, article, -salesunit, -profit) = sought")
    return_windows = (
        spans.join(return_hashes, hash_matches, "left_semi")
        .groupBy(*_SALE_MATCH_KEY, "block")
        .agg(
            F.expr("min(first_sale) AS first_sale"),
            F.expr("max(last_sale) AS last_sale"),
        )
        .selectExpr(
            "shop",
            "article",
            "-salesunit AS salesunit",
            "-profit AS profit",
            "explode(array(block, block + 1)) AS block",
            "first_sale",
            f"last_sale + INTERVAL {days} DAYS AS deadline",
        )
    )
    key_matches = [
        f"refund.{column} = cover.{column}" for column in (*_SALE_MATCH_KEY, "block")
    ]
    join_cond = F.expr(
        " AND ".join([*key_matches, "received_at BETWEEN first_sale AND deadline"])
    )
    return returns.alias("refund").join(
        return_windows.alias("cover"), join_cond, "left_anti"
    )


def flag_unmatched_returns(
    records: DataFrame, root: str, days: int = 30
) -> DataStreamWriter:
    """Publish ``unmatched_returns``: returns with no matching sale in the previous ``days`` days.

    A return is unflagged if its matching sale arrives later.
    """
    valid_df = filter_complete_records(records).where(
        "shop IS NOT NULL AND article IS NOT NULL"
    )
    transactions = (
        filter_nonzero_sales(parse_fields(valid_df))
        .select("row_id", "shop", "article", "received_at", "salesunit", "profit")
        .withColumn("block", day_block("received_at", days))
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        spans = (
            batch_df.where("salesunit > 0")
            .groupBy(*_SALE_MATCH_KEY, "block")
            .agg(
                F.expr("min(received_at) AS first_sale"),
                F.expr("max(received_at) AS last_sale"),
            )
        )
        draft.append(SALE_SPANS, spans, ["block"], rebalance=False)
        draft.declare(UNMATCHED_RETURNS, batch_df.schema, ["block"])

        # A sale can only match returns in the same block or the next one.
        return_blocks = batch_df.selectExpr("explode(array(block, block + 1)) AS block")
        sale_blocks = batch_df.selectExpr(
            "explode(array(block - 1, block, block + 1)) AS block"
        )
        previously_flagged = draft.take_out(UNMATCHED_RETURNS, return_blocks)
        returns = previously_flagged.unionByName(batch_df.where("salesunit < 0"))
        sales = draft.matching(SALE_SPANS, sale_blocks)
        draft.append(UNMATCHED_RETURNS, _find_unmatched_returns(returns, sales, days))

    return publish_each_trigger(transactions, process_batch, root)
