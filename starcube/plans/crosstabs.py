"""Jobs that build crosstabs of units sold by article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.model import PRODUCT
from starcube.operators import crosstab
from starcube.operators.crosstab import DEFAULT_WIDTH
from starcube.plans.inputs import resolve_output_folder, read_star
from starcube.sources.tables import read_table, write_parquet, write_table


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT.table)


def _write_legend_and_get_report(
    table: crosstab.CrossTab, output: str | None
) -> DataFrame:
    write_parquet(
        table.legend,
        f"{resolve_output_folder(table.legend.sparkSession, output)}/legend",
    )
    return table.report


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct article names in the product dimension."""
    return crosstab.get_distinct_articles(_read_products(spark, data_dir))


def first_n_articles(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return the legend mapping the first ``width`` articles by name to crosstab columns."""
    return crosstab.get_first_n_articles(_read_products(spark, data_dir), width)


def units_by_state_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units per city and quarter."""
    return crosstab.sum_units_by_state_quarter(read_star(spark, data_dir))


def add_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the crosstab row label to the unit totals per city and quarter."""
    return crosstab.add_period_label(units_by_state_quarter(spark, data_dir))


def units_by_state_quarter_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosstab cells for all articles in long format."""
    return crosstab.sum_units_by_state_quarter_article(read_star(spark, data_dir))


def units_by_state_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units per city and article, and include each city's total across all articles."""
    return crosstab.units_by_state_article(read_star(spark, data_dir))


def units_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units per city."""
    return crosstab.sum_units_by_state(read_star(spark, data_dir))


def units_by_article(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Sum the units per article, and include its crosstab column name if it has one."""
    star = read_star(spark, data_dir)
    products = _read_products(spark, data_dir)
    return crosstab.sum_units_by_article(star, products, width)


def units_table_total(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Sum the units of the articles included in the crosstab."""
    legend = first_n_articles(spark, data_dir, width)
    return crosstab.sum_legend_units(read_star(spark, data_dir), legend)


def state_article_vectors(
    spark: SparkSession,
    data_dir: str,
    width: int = DEFAULT_WIDTH,
    output: str | None = None,
) -> DataFrame:
    """Write each city's first articles and their units as an array, and return it exploded."""
    vectors = crosstab.build_state_article_vectors(read_star(spark, data_dir), width)
    return (
        write_table(vectors, resolve_output_folder(spark, output))
        .selectExpr("state", "posexplode(entries) AS (pos, entry)")
        .select("state", "pos", "entry.*")
    )


def pivot_units_by_article(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Pivot units per city and quarter on the first ``width`` articles by name."""
    star = read_star(spark, data_dir)
    products = _read_products(spark, data_dir)
    return crosstab.pivot_units_by_article(star, products, width).report


def crosstab_with_totals(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Build an unsorted crosstab of units by city and quarter, with city and grand totals."""
    star = read_star(spark, data_dir)
    products = _read_products(spark, data_dir)
    return crosstab.build_crosstab_with_totals(star, products, width).report


def crosstab_report(
    spark: SparkSession,
    data_dir: str,
    width: int = DEFAULT_WIDTH,
    output: str | None = None,
) -> DataFrame:
    """Return the sorted crosstab with totals and row numbers, and write its legend."""
    star = read_star(spark, data_dir)
    products = _read_products(spark, data_dir)
    return _write_legend_and_get_report(
        crosstab.crosstab_report(star, products, width), output
    )


def crosstab_best_sellers(
    spark: SparkSession,
    data_dir: str,
    width: int = DEFAULT_WIDTH,
    output: str | None = None,
) -> DataFrame:
    """Pivot units per shop and year on the best-selling articles, and write the legend."""
    table = crosstab.build_best_sellers_crosstab(read_star(spark, data_dir), width)
    return _write_legend_and_get_report(table, output)
