"""Jobs that flatten, deduplicate and audit master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.functions.money import cast_decimals_to_double
from starcube.model import LOCATION, PRODUCT
from starcube.operators import integrity, master_data, spelling
from starcube.plans.inputs import read_records
from starcube.sources.tables import read_master_data, read_table


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten shops, cities and regions into one row per shop name."""
    return master_data.flatten_locations(read_master_data(spark, data_dir))


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten articles, groups and families into one row per article name."""
    return cast_decimals_to_double(
        master_data.flatten_products(read_master_data(spark, data_dir))
    )


def dedup_master_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest master record for each article name, regardless of its parents."""
    articles = read_table(spark, data_dir, "articleid")
    return cast_decimals_to_double(
        master_data.dedup_master_by_name(articles, "name", "articleid")
    )


def city_join_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shops misassigned or dropped when the city ID is used as the region join key."""
    master = read_master_data(spark, data_dir)
    return master_data.compute_city_join_impact(master, read_records(spark, data_dir))


def audit_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the master records that would cause a load to drop, misattribute or block sales."""
    return master_data.audit_master_data(read_master_data(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate shops and articles against the warehouse's column constraints before a load."""
    master = read_master_data(spark, data_dir)
    shops = master_data.flatten_locations(master).select(*LOCATION.attributes)
    articles = master_data.flatten_products(master).select(*PRODUCT.attributes)
    return integrity.check_columns(shops, LOCATION.table).union(
        integrity.check_columns(articles, PRODUCT.table)
    )


def duplicate_article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate articles in the master data."""
    return spelling.duplicate_article_clusters(read_table(spark, data_dir, "articleid"))
