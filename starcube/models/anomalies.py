"""Detect stored facts whose measures are misaligned with their keys.

A load that pairs measures with keys by list position assigns the wrong article, shop and day to
every fact after a skipped record. The unit price is then inconsistent with the list price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcube.model import FACT_KEY, MEASURES
from starcube.models.effects import MedianEffects
from starcube.runtime import stage

# The scored columns and the minimum spread assumed for each. Without this floor, cent-level
# differences from a fixed price would count as outliers.
_MIN_SPREADS = {"log_rate": 0.05, "log_units": 0.25}

# Scale factor that converts a median absolute deviation (MAD) to a standard deviation.
_MAD_TO_SIGMA = 1.4826


def score_suspicious_facts(star: DataFrame, threshold: float = 8) -> DataFrame:
    """Score each fact's deviation from the expected measures for its shop, article and day.

    ``rate_score`` covers the unit price and ``units_score`` the quantity, both in robust standard
    deviations; ``score`` combines them. A fact whose units and amount are zero or differ in sign
    is not a valid sale and gets a ``rate_score`` of twice the ``threshold``.
    """
    facts = stage(
        star.selectExpr(
            *FACT_KEY,
            *("shop", "class", "article", "day"),
            *MEASURES,
            "trunc(day, 'week') AS week",
            "salesunit * double(IF(price > 0, price, 1)) AS base",
            "ln(try_divide(profit, base)) AS log_rate",
            "ln(abs(double(salesunit))) AS log_units",
        )
    )
    value_cols = list(_MIN_SPREADS)
    fitted = MedianEffects(
        facts, value_cols, [["shop"], ["article"], ["class", "week"]]
    ).fitted
    mad_exprs = (
        f"percentile_approx(abs({column} - usual_{column}), 0.5)"
        for column in value_cols
    )
    rate_spread, units_spread = (
        max(_MAD_TO_SIGMA * (mad or 0), _MIN_SPREADS[column])
        for column, mad in zip(value_cols, fitted.selectExpr(*mad_exprs).first())
    )
    return fitted.selectExpr(
        *FACT_KEY,
        *("shop", "article", "day"),
        *MEASURES,
        "base * exp(usual_log_rate) AS expected_profit",
        f"coalesce(abs(log_rate - usual_log_rate) / {rate_spread}, {2 * threshold}) AS rate_score",
        f"coalesce(abs(log_units - usual_log_units) / {units_spread}, 0) AS units_score",
        "hypot(rate_score, units_score) AS score",
        f"score > {threshold} AS is_suspicious",
    )
