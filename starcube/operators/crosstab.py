"""Cross-tabs of units by article, and the underlying long-format aggregates.

Article columns are slots named ``p0``, ``p1`` and so on, so a report's schema does not depend on
the data. A legend maps each slot to its article.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.calendar import period_label
from starcube.operators.joins import add_group_aggregates
from starcube.operators.ordering import number_rows, subtotals_last, top_n_per_group
from starcube.runtime import create_small_df

DEFAULT_WIDTH = 10


class CrossTab(NamedTuple):
    """A report and the legend that maps each of its ``slot`` columns to an ``article``."""

    report: DataFrame
    legend: DataFrame


def sum_units_by(star: DataFrame, *group_cols: str) -> DataFrame:
    """Return total ``units`` grouped by the given columns."""
    return star.groupBy(*group_cols).agg(F.expr("sum(salesunit) AS units"))


def sum_units_by_state_quarter(star: DataFrame) -> DataFrame:
    """Return the cross-tab's row totals: units per city, year and quarter."""
    return sum_units_by(star, "state", "year", "quarter")


def sum_units_by_state_quarter_article(star: DataFrame) -> DataFrame:
    """Return the cross-tab's cells in long format, for all articles."""
    return sum_units_by(star, "state", "year", "quarter", "article")


def sum_units_by_state(star: DataFrame) -> DataFrame:
    """Sum units per city over all articles."""
    return sum_units_by(star, "state")


def units_by_state_article(star: DataFrame) -> DataFrame:
    """Sum units per city and article, and add the city total as ``state_units``."""
    article_units = sum_units_by(star, "state", "article")
    return add_group_aggregates(article_units, ["state"], "sum(units) AS state_units")


def get_distinct_articles(products: DataFrame) -> DataFrame:
    """Return the distinct article names in the product dimension."""
    return products.select("article").distinct()


def _build_legend(sorted_articles: DataFrame, width: int) -> DataFrame:
    """Assign slots to the first ``width`` articles, collecting only those to the driver."""
    if width < 1:
        raise ValueError(f"a cross-tab needs at least one article column, not {width}")
    rows = [
        (f"p{index}", row.article)
        for index, row in enumerate(sorted_articles.take(width))
    ]
    return create_small_df(
        sorted_articles.sparkSession, rows, "slot string, article string"
    )


def get_first_n_articles(products: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return a legend of the first ``width`` articles by name, including unsold ones."""
    return _build_legend(get_distinct_articles(products).orderBy("article"), width)


def get_best_selling_articles(star: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return a legend of the top ``width`` articles by units sold."""
    return _build_legend(
        sum_units_by(star, "article").orderBy(F.desc("units"), "article"), width
    )


def sum_units_by_article(
    star: DataFrame, products: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return each article's column total and slot (if any), including unsold articles."""
    article_totals = star.groupBy("article").agg(
        F.expr("sum(salesunit) AS units"), F.expr("count(*) AS fact_rows")
    )
    return (
        get_distinct_articles(products)
        .join(get_first_n_articles(products, width), "article", "left")
        .join(article_totals, "article", "left")
        .fillna(0)
    )


def sum_legend_units(star: DataFrame, legend: DataFrame) -> DataFrame:
    """Return the total units of the articles in a legend as a single row."""
    legend_sales = star.join(legend, "article", "left_semi")
    return legend_sales.selectExpr("coalesce(sum(salesunit), 0) AS units")


def build_state_article_vectors(
    star: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Collect each city's first ``width`` articles by name, with their units, into ``entries``."""
    first_articles = top_n_per_group(
        sum_units_by(star, "state", "article"), ["state"], ["article"], width
    )
    return first_articles.groupBy("state").agg(
        F.expr("array_sort(collect_list(struct(article, units))) AS entries")
    )


def add_period_label(df: DataFrame) -> DataFrame:
    """Add a ``label`` built from each row's city, quarter and year."""
    return df.withColumn("label", period_label())


def _sum_units_by_slot(
    star: DataFrame, legend: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum units per report row and slot; all articles outside the legend share a null slot."""
    return sum_units_by(star.join(legend, "article", "left"), *group_cols, "slot")


def _slot_column_names(width: int) -> list[str]:
    return [f"p{index}" for index in range(width)]


def _slot_sum_exprs(width: int) -> list[Column]:
    """Build sum expressions for each slot (zero if unsold) and the total over all articles."""
    slot_sums = [
        F.expr(f"sum(IF(slot = '{slot}', units, 0)) AS {slot}")
        for slot in _slot_column_names(width)
    ]
    return [*slot_sums, F.expr("sum(units) AS total")]


def pivot_units_by_article(
    star: DataFrame, products: DataFrame, width: int = DEFAULT_WIDTH
) -> CrossTab:
    """Pivot units per city and quarter on the first articles by name, without subtotals."""
    legend = get_first_n_articles(products, width)
    group_cols = ["state", "quarter", "year"]
    report = (
        _sum_units_by_slot(star, legend, group_cols)
        .groupBy(*group_cols)
        .agg(*_slot_sum_exprs(width))
    )
    return CrossTab(report, legend)


def build_crosstab_with_totals(
    star: DataFrame, products: DataFrame, width: int = DEFAULT_WIDTH
) -> CrossTab:
    """Build the ``pivot_units_by_article`` rows plus a "Total" per city and a "Table Total".

    On every row, ``total`` covers all articles and ``total_shown`` only those in the legend.
    """
    legend = get_first_n_articles(products, width)
    group_cols = ["state", "quarter", "year"]
    report = (
        _sum_units_by_slot(star, legend, group_cols)
        .groupingSets([group_cols, ["state"], []], *group_cols)
        .agg(
            *_slot_sum_exprs(width),
            F.expr("sum(IF(slot IS NULL, 0, units)) AS total_shown"),
            F.expr("int(grouping_id()) AS grouping_id"),
        )
    )
    label_expr = (
        "CASE grouping_id WHEN 0 THEN label WHEN 3 THEN 'Total' ELSE 'Table Total' END"
    )
    return CrossTab(
        add_period_label(report).selectExpr(f"{label_expr} AS label", *report.columns),
        legend,
    )


def crosstab_report(
    star: DataFrame, products: DataFrame, width: int = DEFAULT_WIDTH
) -> CrossTab:
    """Return ``build_crosstab_with_totals`` with a ``line_no`` in city, quarter and year order."""
    report, legend = build_crosstab_with_totals(star, products, width)
    sort_order = subtotals_last(["state", "quarter", "year"])
    return CrossTab(number_rows(report, sort_order, "line_no"), legend)


def build_best_sellers_crosstab(
    star: DataFrame, width: int = DEFAULT_WIDTH
) -> CrossTab:
    """Pivot units per shop and year on the best sellers, summing the rest as ``other_units``."""
    legend = get_best_selling_articles(star, width)
    report = (
        _sum_units_by_slot(star, legend, ["shop", "year"])
        .rollup("shop", "year")
        .agg(
            F.expr("int(grouping_id()) AS grouping_id"),
            F.expr("sum(IF(slot IS NULL, units, 0)) AS other_units"),
            *_slot_sum_exprs(width),
        )
        .select(
            "shop",
            "year",
            "grouping_id",
            *_slot_column_names(width),
            "other_units",
            "total",
        )
    )
    return CrossTab(report, legend)
