"""Sales time series: period comparisons, moving totals, gaps and outliers.

Facts are aggregated by period before any window is applied, so a window holds at most one row per
calendar day, regardless of how many facts its shop or city has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.calendar import month_number
from starcube.functions.money import growth_rate
from starcube.operators.cleaning import add_month_year
from starcube.operators.star import sum_measures_by
from starcube.runtime import checkpoint


def compare_periods(star: DataFrame) -> DataFrame:
    """Return monthly profit by city and category, with YTD, prior-month and prior-year values."""
    with_month = add_month_year(star).withColumn("number", month_number("day"))
    partition_clause = "PARTITION BY state, category"

    def lag_profit(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"sum(profit) OVER ({partition_clause} ORDER BY number {frame})"

    return (
        sum_measures_by(with_month, "state", "category", "year", "month", "number")
        .selectExpr(
            "*",
            f"{lag_profit(1)} AS previous_month",
            f"{lag_profit(12)} AS previous_year",
        )
        .select(
            "state",
            "category",
            "year",
            "month",
            "profit",
            F.expr(
                f"sum(profit) OVER ({partition_clause}, year ORDER BY month) AS year_to_date"
            ),
            "previous_month",
            "previous_year",
            growth_rate("profit", "previous_year").alias("yearly_growth"),
        )
    )


def moving_totals(star: DataFrame) -> DataFrame:
    """Build a dense daily series per city with 7- and 28-day profit and 28-day distinct articles.

    The distinct count is a running sum of deltas, which avoids collecting sets. An article emits
    +1 on each day it sells, and -1 after 28 days or on its next sale, whichever comes first.
    """
    next_sale_expr = "lead(day) OVER (PARTITION BY state, article ORDER BY day)"
    deltas = (
        sum_measures_by(star, "state", "article", "day")
        .withColumn("leaves_on", F.expr(f"least(date_add(day, 28), {next_sale_expr})"))
        .selectExpr(
            "state",
            "stack(2, day, profit, 1, leaves_on, NULL, -1) AS (day, profit, articles)",
        )
        .groupBy("state", "day")
        .agg(F.expr("sum(profit) AS profit"), F.expr("sum(articles) AS articles"))
    )
    daily_window = "PARTITION BY state ORDER BY day"
    intervals = deltas.selectExpr(
        "state",
        "day AS first_day",
        "profit",
        f"sum(articles) OVER ({daily_window}) AS articles_28d",
        f"date_sub(lead(day) OVER ({daily_window}), 1) AS last_day",
        "max(IF(profit IS NULL, NULL, day)) OVER (PARTITION BY state) AS series_end",
    ).where("first_day <= series_end")
    daily_series = intervals.selectExpr(
        "*",
        "explode(sequence(0, datediff(least(last_day, series_end), first_day))) AS later",
    ).selectExpr(
        "state",
        "date_add(first_day, later) AS day",
        "coalesce(IF(later = 0, profit, 0), 0) AS profit",
        "articles_28d",
    )
    return daily_series.selectExpr(
        "state",
        "day",
        "profit",
        f"sum(profit) OVER ({daily_window} ROWS 6 PRECEDING) AS profit_7d",
        f"sum(profit) OVER ({daily_window} ROWS 27 PRECEDING) AS profit_28d",
        "articles_28d",
    )


def compute_like_for_like_growth(star: DataFrame) -> DataFrame:
    """Compute yearly growth per region for shops with sales there in all quarters of both years."""
    has_all_quarters = " AND ".join(
        f"bool_or(quarter = {quarter})" for quarter in (1, 2, 3, 4)
    )
    full_years = (
        star.groupBy("land", "region", "shop", "year")
        .agg(F.expr("sum(profit) AS profit"), F.expr(f"{has_all_quarters} AS is_full"))
        .where("is_full")
    )
    previous_profit_expr = """sum(profit) OVER (
        PARTITION BY land, region, shop ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        full_years.withColumn("previous_profit", F.expr(previous_profit_expr))
        .where("previous_profit IS NOT NULL")
        .groupBy("land", "region", "year")
        .agg(
            F.expr("count(*) AS shops"),
            F.expr("sum(profit) AS profit"),
            F.expr("sum(previous_profit) AS previous_profit"),
        )
        .withColumn("growth", growth_rate("profit", "previous_profit"))
    )


def compute_price_volume_bridge(star: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into volume, rate and range effects.

    Volume and rate cover the articles with positive units in both years; range covers the rest.
    """
    stack_years_expr = """stack(2,
        year, salesunit, profit, NULL, NULL,
        year + 1, NULL, NULL, salesunit, profit) AS (year, units, profit, old_units, old_profit)"""
    measures = ("units", "profit", "old_units", "old_profit")
    article_totals = (
        sum_measures_by(star, "category", "article", "year")
        .selectExpr("category", "article", stack_years_expr)
        .groupBy("category", "article", "year")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .selectExpr(
            "*",
            "units > 0 AND old_units > 0 AS continues",
            "try_divide(double(old_profit), old_units) AS old_rate",
            "coalesce(profit, 0) - coalesce(old_profit, 0) AS change",
        )
    )
    category_effects = article_totals.groupBy("category", "year").agg(
        F.expr(
            "sum(IF(continues, (units - old_units) * old_rate, 0)) AS volume_effect"
        ),
        F.expr("sum(IF(continues, profit - units * old_rate, 0)) AS rate_effect"),
        F.expr("sum(IF(continues, 0, change)) AS range_effect"),
        F.expr("sum(old_profit) AS previous_profit"),
        F.expr("sum(profit) AS profit"),
    )
    both_years_exist = """count(profit) OVER (PARTITION BY year) > 0
                      AND count(previous_profit) OVER (PARTITION BY year) > 0"""
    return (
        category_effects.withColumn("comparable", F.expr(both_years_exist))
        .where("comparable")
        .selectExpr(
            "category",
            "year",
            "coalesce(previous_profit, 0) AS previous_profit",
            "coalesce(profit, 0) AS profit",
            "volume_effect",
            "rate_effect",
            "range_effect",
        )
    )


def shop_sales_gaps(star: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least ``min_days`` days without sales facts, after each shop's first fact."""
    next_day_expr = "lead(day) OVER (PARTITION BY shop ORDER BY day) AS next_day"
    # Includes each shop's last day, so the maximum here is also the warehouse's latest date.
    candidate_gaps = checkpoint(
        star.select("shop", "day")
        .distinct()
        .selectExpr("*", next_day_expr)
        .where(f"next_day IS NULL OR datediff(next_day, day) > {min_days}")
    )
    return (
        candidate_gaps.withColumn(
            "closing_day", candidate_gaps.agg(F.max("day")).scalar()
        )
        .selectExpr(
            "shop",
            "date_add(day, 1) AS gap_start",
            "coalesce(date_sub(next_day, 1), closing_day) AS gap_end",
            "datediff(gap_end, day) AS gap_days",
            "next_day IS NULL AS ongoing",
        )
        .where(f"gap_days >= {min_days}")
    )


def find_daily_sales_outliers(
    star: DataFrame, min_days: int = 20, mad_threshold: float = 5
) -> DataFrame:
    """Find outliers in each shop's daily units using the median absolute deviation (MAD).

    A day is an outlier if its units are more than ``mad_threshold`` MADs from the shop's median.
    """
    shop_window = "OVER (PARTITION BY shop)"
    return (
        sum_measures_by(star, "shop", "day")
        .selectExpr(
            "shop",
            "day",
            "salesunit AS units",
            f"median(salesunit) {shop_window} AS median_units",
            f"count(*) {shop_window} AS days",
        )
        .where(f"days >= {min_days}")
        .withColumn(
            "spread", F.expr(f"median(abs(units - median_units)) {shop_window}")
        )
        .where(f"spread > 0 AND abs(units - median_units) > {mad_threshold} * spread")
        .withColumn("score", F.expr("(units - median_units) / spread"))
        .drop("days")
    )
