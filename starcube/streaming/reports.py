"""Reports updated incrementally from streams of facts and feed records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcube.model import Position, Warehouse
from starcube.operators.cleaning import get_accepted_sales, validate_records
from starcube.operators.crosstab import sum_units_by
from starcube.operators.master_data import Catalogue
from starcube.operators.ordering import top_n_per_group
from starcube.operators.rollup import sales_rollup
from starcube.operators.star import star_join, sum_measures_by
from starcube.runtime import stage
from starcube.sources.publishing import Draft
from starcube.streaming.triggers import publish_each_trigger

ROLLUP = "rollup"
CELL_TOTALS = "cell_totals"
DAILY_QUALITY = "daily_quality"
DAILY_OUTCOMES = "daily_outcomes"
WEEKLY_UNITS = "weekly_units"
TRENDING = "trending_articles"


def _update_running_totals(
    draft: Draft, name: str, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a micro-batch's totals to a small table, overwrite it in full and return the result."""
    if name in draft:
        sums = (
            F.sum(column).alias(column)
            for column in totals.columns
            if column not in keys
        )
        totals = draft.table(name).unionByName(totals).groupBy(*keys).agg(*sums)
    draft.replace(name, totals)
    return draft.table(name)


def maintain_rollup(
    facts: DataFrame, warehouse: Warehouse, position: Position, root: str
) -> DataStreamWriter:
    """Publish the ``rollup`` of a fact stream joined to the warehouse dimensions.

    The state holds one row per cell and the report is fully overwritten, so this is best suited
    to coarse-grained positions.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        cells = sum_measures_by(
            star_join(replace(warehouse, salesfact=batch_df)), *position.levels
        )
        cell_totals = _update_running_totals(draft, CELL_TOTALS, cells, position.levels)
        draft.replace(ROLLUP, sales_rollup(cell_totals, position))

    return publish_each_trigger(facts, process_batch, root)


def monitor_rejects(
    records: DataFrame, catalogue: Catalogue, root: str, alert_percent: int = 10
) -> DataStreamWriter:
    """Publish ``daily_quality``: daily reject rates, with an alert above ``alert_percent``."""
    group_cols = ["received_on", "reject_reason"]
    dated_records = records.withColumn("received_on", F.expr("date(received_at)"))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_counts = (
            validate_records(batch_df, catalogue).groupBy(*group_cols).count()
        )
        total_counts = _update_running_totals(
            draft, DAILY_OUTCOMES, batch_counts, group_cols
        )
        top_reason = "min(struct(-count, reject_reason)) FILTER (WHERE reject_reason IS NOT NULL)"
        daily_totals = total_counts.groupBy("received_on").agg(
            F.expr("sum(count) AS records"),
            F.expr("sum(IF(reject_reason IS NULL, 0, count)) AS rejected"),
            F.expr(f"{top_reason} AS commonest"),
        )
        metrics = daily_totals.selectExpr(
            "received_on",
            "records",
            "rejected",
            "rejected / records AS reject_rate",
            "commonest.reject_reason AS top_reason",
            f"100 * rejected > {alert_percent} * records AS alert",
        )
        draft.replace(DAILY_QUALITY, metrics)

    return publish_each_trigger(dated_records, process_batch, root)


def _add_year_quarter(weeks: DataFrame) -> DataFrame:
    return weeks.selectExpr("*", "year(week) AS year", "quarter(week) AS quarter")


def _week_starts_expr(start: str, end: str) -> str:
    return f"explode(sequence({start}, {end}, INTERVAL 7 DAYS))"


def track_trending_articles(
    records: DataFrame, catalogue: Catalogue, root: str, weeks: int = 4, places: int = 3
) -> DataStreamWriter:
    """Publish ``trending_articles``: each category's best sellers in windows that slide weekly.

    Returns can drop an article out of the top N, so the rankings alone are not sufficient state.
    Units are stored per week, and only the windows affected by a micro-batch are re-ranked.
    """
    span_days = 7 * (weeks - 1)
    period_cols = ["year", "quarter"]
    group_cols = ["window_start", "category"]
    windows_expr = f"{_week_starts_expr(f'week - {span_days}', 'week')} AS window_start"
    weeks_expr = (
        f"{_week_starts_expr('window_start', f'window_start + {span_days}')} AS week"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        sales = get_accepted_sales(batch_df, catalogue).withColumn(
            "week", F.trunc("day", "week")
        )
        batch_units = stage(
            _add_year_quarter(sum_units_by(sales, "week", "category", "article"))
        )
        keys = ["week", "category", "article"]
        draft.accumulate(
            WEEKLY_UNITS, batch_units, [*period_cols, *keys], period_cols, keys
        )

        affected_windows = stage(
            batch_units.selectExpr(windows_expr, "category").distinct()
        )
        window_weeks = _add_year_quarter(
            affected_windows.selectExpr(weeks_expr, *group_cols)
        )
        weekly = draft.matching(WEEKLY_UNITS, window_weeks).join(
            window_weeks, [*period_cols, "week", "category"]
        )
        totals = weekly.groupBy(*group_cols, "article").agg(
            F.expr("sum(units) AS units")
        )
        ranked = top_n_per_group(
            totals, group_cols, [F.desc("units"), "article"], places
        )
        draft.exchange(
            TRENDING,
            affected_windows,
            ranked.select(*group_cols, "place", "article", "units"),
        )

    return publish_each_trigger(records, process_batch, root)
