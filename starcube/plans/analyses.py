"""Jobs that analyse the assortment and its sales over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.functions.money import cast_decimals_to_double
from starcube.model import LOCATION, PRODUCT
from starcube.operators import assortment, baskets, history, root_cause, trends
from starcube.operators.master_data import (
    flatten_locations,
    flatten_products,
    is_valid_member,
)
from starcube.plans.inputs import read_star, size_tasks_for_facts
from starcube.sources.tables import read_master_data, read_warehouse


def hierarchy_share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product hierarchy node's yearly share and rank within its parent."""
    return cast_decimals_to_double(
        assortment.hierarchy_share_of_parent(read_star(spark, data_dir))
    )


def top_articles_per_state_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most profitable articles per city and quarter."""
    return cast_decimals_to_double(
        assortment.top_articles_per_state_quarter(read_star(spark, data_dir))
    )


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles as A, B or C by cumulative share of profit."""
    return cast_decimals_to_double(
        assortment.abc_classification(read_star(spark, data_dir))
    )


def dormant_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List known articles that never sold or had no sales in the last 90 days of warehouse data."""
    articles = flatten_products(read_master_data(spark, data_dir))
    return cast_decimals_to_double(
        assortment.dormant_articles(read_star(spark, data_dir), articles)
    )


def article_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in each quarterly launch cohort that still sell in later quarters."""
    return cast_decimals_to_double(
        assortment.article_launch_cohorts(read_star(spark, data_dir))
    )


def frequent_class_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of product classes that shops often sell on the same day."""
    return baskets.find_frequent_class_sets(read_star(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's profit per city and category with earlier periods."""
    return cast_decimals_to_double(trends.compare_periods(read_star(spark, data_dir)))


def moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily moving profit totals and distinct article counts per city."""
    return cast_decimals_to_double(trends.moving_totals(read_star(spark, data_dir)))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per region for comparable shops only."""
    return cast_decimals_to_double(
        trends.compute_like_for_like_growth(read_star(spark, data_dir))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year profit change by volume, rate and range."""
    return cast_decimals_to_double(
        trends.compute_price_volume_bridge(read_star(spark, data_dir))
    )


def shop_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop sales gaps of two weeks or more, which suggest a closure or missing feed files."""
    return trends.shop_sales_gaps(read_star(spark, data_dir))


def daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each shop's daily units sold."""
    return trends.find_daily_sales_outliers(read_star(spark, data_dir))


def explain_change_by_drilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the latest year-over-year profit change per ``land`` down to one shop and article."""
    with size_tasks_for_facts(spark, data_dir):
        return cast_decimals_to_double(
            root_cause.explain_change_by_drilling(read_star(spark, data_dir))
        )


def restate_by_current_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profit as booked with profit restated under the current regions and categories."""
    master = read_master_data(spark, data_dir)
    restated = history.restate_by_current_hierarchy(
        read_warehouse(spark, data_dir),
        flatten_locations(master).where(is_valid_member(LOCATION)),
        flatten_products(master).where(is_valid_member(PRODUCT)),
    )
    return cast_decimals_to_double(restated)
