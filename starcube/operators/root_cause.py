"""Root cause analysis of year-over-year profit changes by automatic drill-down."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import LOCATION, PRODUCT
from starcube.runtime import checkpoint, stage

# Drill-down levels below ``land``, keyed by the array column that tracks the unvisited ones.
# Ties go to the first hierarchy listed.
_REMAINING_LEVELS = {"places": LOCATION.levels[1:], "products": PRODUCT.levels}


def _members_array_expr(levels: Sequence[str]) -> str:
    struct_exprs = (
        f"struct('{level}' AS level, {level} AS member)" for level in levels
    )
    return f"array({', '.join(struct_exprs)})"


def _find_largest_change(cells: DataFrame) -> DataFrame:
    """Per ``land``, find the next-level member of either hierarchy whose profit changed most."""
    next_levels = ", ".join(f"get({column}, 0)" for column in _REMAINING_LEVELS)
    return (
        cells.selectExpr(
            "land", "change", f"posexplode(array({next_levels})) AS (side, candidate)"
        )
        .where("candidate IS NOT NULL")
        .groupBy("land", "side", "candidate.level", "candidate.member")
        .agg(F.expr("sum(change) AS change"))
        .groupBy("land")
        .agg(F.expr("min(struct(-abs(change), side, member, level, change)) AS best"))
        .selectExpr("land", "best.level", "best.member", "best.change AS profit_change")
    )


def _drill_down(cells: DataFrame, choices: DataFrame) -> DataFrame:
    """Filter cells to the chosen member per ``land`` and drop its level from those remaining."""
    match_conditions = {
        column: f"get({column}, 0) <=> struct(level, member)"
        for column in _REMAINING_LEVELS
    }
    remaining_level_exprs = (
        f"IF({condition}, slice({column}, 2, size({column})), {column}) AS {column}"
        for column, condition in match_conditions.items()
    )
    matched_cells = cells.join(choices, "land").where(
        " OR ".join(match_conditions.values())
    )
    return matched_cells.selectExpr("land", "change", *remaining_level_exprs)


def explain_change_by_drilling(star: DataFrame) -> DataFrame:
    """Trace the latest year-over-year profit change per ``land`` down to one shop and article.

    Each step selects the member with the largest absolute change. All ``land`` values are processed
    together, and each step reads only the cells selected by the previous step.
    """
    latest_year = star.agg(F.max("year")).first()[0] or 0
    cells = (
        star.where(f"year BETWEEN {latest_year - 1} AND {latest_year}")
        .groupBy(*LOCATION.levels, *PRODUCT.levels)
        .agg(F.expr(f"sum(IF(year = {latest_year}, profit, -profit)) AS change"))
        .selectExpr(
            "land",
            "change",
            *(
                f"{_members_array_expr(levels)} AS {column}"
                for column, levels in _REMAINING_LEVELS.items()
            ),
        )
    )
    steps = []
    for step in range(1, 1 + sum(map(len, _REMAINING_LEVELS.values()))):
        cells = checkpoint(cells)
        choices = stage(_find_largest_change(cells))
        steps.append(
            choices.selectExpr("land", f"{step} AS step", *choices.columns[1:])
        )
        cells = _drill_down(cells, choices)
    return reduce(DataFrame.union, steps)
