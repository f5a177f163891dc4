"""Top-down monthly forecasts.

Sales in a single city are too sparse to estimate seasonality. Seasonality and growth are therefore
estimated per category, and the category forecast is allocated in proportion to recent sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.calendar import month_number, month_start
from starcube.operators.crosstab import sum_units_by
from starcube.runtime import checkpoint, stage

# Half-life of the exponential decay applied to monthly sales when computing allocation shares.
_HALF_LIFE_MONTHS = 6

# Default lower and upper bounds for the year-over-year growth factor.
GROWTH_LIMITS = (0.8, 1.25)


def forecast_category_units(
    monthly_df: DataFrame,
    origin: int,
    horizon: int,
    growth_limits: tuple[float, float] = GROWTH_LIMITS,
) -> DataFrame:
    """Forecast ``category_units`` for ``horizon`` months from ``origin``, using earlier ``units``.

    The forecast is the mean of the same calendar month in prior years, each compounded by the
    latest year-over-year growth factor, clamped to ``growth_limits``. With less than a year of
    history it falls back to the monthly mean.
    """
    min_growth, max_growth = growth_limits
    window = "OVER (PARTITION BY category)"
    # Growth uses only those of the last twelve months that have a prior-year counterpart.
    recent = (
        f"sum(IF(number >= greatest({origin - 12}, first + 12), units, 0)) {window}"
    )
    prior_year = (
        f"sum(IF(number BETWEEN {origin - 24} AND {origin - 13}, units, 0)) {window}"
    )
    history_df = (
        monthly_df.where(f"number < {origin}")
        .groupBy("category", "number")
        .agg(F.expr("sum(units) AS units"))
        .withColumn("first", F.expr(f"min(number) {window}"))
        .withColumn(
            "growth", F.expr(f"coalesce(try_divide({recent}, {prior_year}), 1)")
        )
        .withColumn(
            "growth", F.expr(f"least(greatest(growth, {min_growth}), {max_growth})")
        )
    )
    growth_adjusted = "IF(years = floor(years), units * pow(growth, years), 0)"
    seasonal_mean = f"try_divide(sum({growth_adjusted}), (target - first) div 12)"
    monthly_mean = f"sum(units) / ({origin} - first)"
    return (
        history_df.selectExpr(
            "*", f"explode(sequence({origin}, {origin + horizon - 1})) AS target"
        )
        .withColumn("years", F.expr("(target - number) / 12"))
        .groupBy("category", "first", "target")
        .agg(
            F.expr(
                f"greatest(coalesce({seasonal_mean}, {monthly_mean}), 0) AS category_units"
            )
        )
        .selectExpr("category", "target AS number", "category_units")
    )


def forecast_monthly_units(
    star: DataFrame,
    holdout_months: int = 3,
    future_months: int = 3,
    growth_limits: tuple[float, float] = GROWTH_LIMITS,
) -> DataFrame:
    """Forecast units per city and category for the last ``holdout_months`` and ``future_months``.

    The model is fitted only on months before the holdout. The output also includes actual units
    and a baseline, the mean of the last twelve training months. Year-over-year category growth is
    clamped to ``growth_limits`` so that a launch or a one-off order is not extrapolated.
    """
    if not 0 < holdout_months + future_months <= 12:
        raise ValueError("a forecast covers between one and twelve months")
    sales_df = star.withColumn("number", month_number("day"))
    monthly_df = checkpoint(sum_units_by(sales_df, "state", "category", "number"))
    latest_month = monthly_df.agg(F.max("number")).first()[0] or 0
    origin = latest_month - holdout_months + 1

    decay = f"pow(0.5, ({origin} - number) / {_HALF_LIFE_MONTHS})"
    actuals = f"collect_list(struct(number, units)) FILTER (WHERE number >= {origin})"
    in_last_year = f"number BETWEEN {origin - 12} AND {origin - 1}"
    series_df = (
        monthly_df.groupBy("state", "category")
        .agg(
            F.expr(f"sum(units * {decay}) FILTER (WHERE number < {origin}) AS recent"),
            F.expr(f"sum(IF({in_last_year}, units, 0)) / 12 AS baseline_units"),
            F.expr(f"map_from_entries({actuals}) AS actuals"),
        )
        .where("recent IS NOT NULL")
        .withColumn("recent", F.expr("greatest(recent, 0)"))
    )
    totals_df = series_df.groupBy("category").agg(
        F.expr("sum(recent) AS category_recent")
    )
    forecasts_df = forecast_category_units(
        monthly_df, origin, holdout_months + future_months, growth_limits
    )
    categories_df = forecasts_df.join(totals_df, "category")
    share = "coalesce(try_divide(recent, category_recent), 0)"
    return series_df.join(stage(categories_df), "category").select(
        "state",
        "category",
        month_start("number").alias("month_start"),
        F.expr(
            f"IF(number <= {latest_month}, coalesce(actuals[number], 0), NULL) AS actual_units"
        ),
        "baseline_units",
        F.expr(f"{share} * category_units AS forecast_units"),
    )


def holdout_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return the sum of squared errors for the model and the baseline over the holdout months."""
    return forecasts_df.selectExpr(
        "count(actual_units) AS held_back_rows",
        "sum(pow(forecast_units - actual_units, 2)) AS model_squared_error",
        "sum(pow(baseline_units - actual_units, 2)) AS baseline_squared_error",
    )
