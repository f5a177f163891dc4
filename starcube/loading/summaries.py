"""An incrementally maintained summary table by shop, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.loading.warehouse import (
    LOADED_ROWS,
    create_empty_draft,
    filter_unloaded_records,
)
from starcube.model import MEASURES
from starcube.runtime import run_concurrently, stage
from starcube.sources.publishing import Draft, Snapshot

MONTHLY_SUMMARY = "monthly_summary"

_MONTH = ("year", "month")
_KEY = ("shop", "category", *_MONTH)


def _aggregate_monthly_totals(sales: DataFrame, feed_records: str) -> DataFrame:
    return sales.groupBy(*_KEY).agg(
        F.expr("sum(salesunit) AS total_units"),
        F.expr("sum(profit) AS total_profit"),
        F.expr(f"{feed_records} AS feed_records"),
    )


def build_monthly_summary(star: DataFrame, root: str) -> Snapshot:
    """Aggregate the star join by shop, category and month, and publish it as a new summary."""
    draft = create_empty_draft(star.sparkSession, root)
    draft.replace(
        MONTHLY_SUMMARY, _aggregate_monthly_totals(star, feed_records="0L"), _MONTH
    )
    return draft.commit()


def _commit_increment(new_sales: DataFrame, draft: Draft) -> None:
    """Add the sales to the summary and record their ``row_id`` values in the same commit."""
    totals = stage(_aggregate_monthly_totals(new_sales, "count(*)"))
    run_concurrently(
        draft.spark,
        lambda: draft.accumulate(MONTHLY_SUMMARY, totals, _KEY, _MONTH),
        lambda: draft.append(LOADED_ROWS, new_sales.select("row_id")),
    )
    draft.commit()


def apply_increment(sales: DataFrame, root: str) -> None:
    """Merge accepted sales into the summary by sale month, rewriting only affected partitions.

    Sales whose ``row_id`` has already been applied are skipped, so increments may overlap.
    """
    draft = Draft(sales.sparkSession, root)
    _commit_increment(
        stage(filter_unloaded_records(sales.select("row_id", *_KEY, *MEASURES), draft)),
        draft,
    )


def apply_quarterly_increments(sales: DataFrame, root: str) -> Snapshot:
    """Backfill unapplied sales, committing one increment per quarter of ``received_at``.

    Quarters are applied oldest first. An open quarter can be passed again as more sales arrive.
    """
    draft = Draft(sales.sparkSession, root)
    quarter = F.expr("year(received_at) * 4 + quarter(received_at) AS increment")
    backlog = stage(
        filter_unloaded_records(
            sales.select("row_id", *_KEY, *MEASURES, quarter), draft
        )
    )
    for (increment,) in sorted(backlog.select("increment").distinct().collect()):
        _commit_increment(backlog.where(F.col("increment") == increment), draft)
    return Snapshot(sales.sparkSession, root)
