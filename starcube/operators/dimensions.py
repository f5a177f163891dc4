"""Build the dimensions and the fact table from accepted sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.money import MONEY_TOTAL
from starcube.model import (
    DIMENSIONS,
    FACT_KEY,
    LOCATION,
    PRODUCT,
    TIME,
    Dimension,
    Warehouse,
)
from starcube.operators.joins import prepare_skew_join_lookup
from starcube.operators.ordering import number_rows

# Partition columns of the published fact table, denormalised from the time dimension.
FACT_PARTITIONS = ("year", "month")

# Cluster each monthly partition by day and shop, so late-arriving sales touch few files.
FACT_LAYOUT = (FACT_PARTITIONS, (TIME.key, LOCATION.key, PRODUCT.key))


def add_surrogate_key(
    members: DataFrame, natural_key: Sequence[str], key_col: str, start: int = 1
) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys in natural key order."""
    return number_rows(members, natural_key, key_col, start)


def get_distinct_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct shops, articles or days in enriched sales, with their attributes."""
    return sales.select(*dimension.attributes).distinct()


def build_dimension(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table with one row per member that has sales, with keys starting at 1."""
    return add_surrogate_key(
        get_distinct_members(sales, dimension), [dimension.leaf], dimension.key
    )


def build_location_dim(sales: DataFrame) -> DataFrame:
    """Build the location dimension: shops that have sales, with their land, region and city."""
    return build_dimension(sales, LOCATION)


def build_product_dim(sales: DataFrame) -> DataFrame:
    """Build the product dimension: articles that have sales, with hierarchy and list price."""
    return build_dimension(sales, PRODUCT)


def build_time_dim(sales: DataFrame) -> DataFrame:
    """Build the time dimension from the days that have sales; date gaps are not filled."""
    return build_dimension(sales, TIME)


def get_latest_surrogate_keys(dim_table: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the highest surrogate key per shop, article or day, as each may have several rows."""
    return prepare_skew_join_lookup(
        dim_table.groupBy(dimension.leaf).agg(F.max(dimension.key).alias(dimension.key))
    )


def resolve_foreign_keys(
    sales: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up each dimension's key by ``shop``, ``article`` and ``day``; null if unmatched."""
    for dimension, dim_table in dim_tables.items():
        sales = sales.join(
            get_latest_surrogate_keys(dim_table, dimension), dimension.leaf, "left"
        )
    return sales


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Sum the measures per fact key, with the source record count in ``records``."""
    return facts.groupBy(*FACT_KEY).agg(
        F.expr("sum(salesunit) AS salesunit"),
        F.expr(f"CAST(sum(profit) AS {MONEY_TOTAL}) AS profit"),
        F.expr(
            "sum(records) AS records"
            if "records" in facts.columns
            else "count(*) AS records"
        ),
    )


def add_fact_partition_columns(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add each fact's year and month from the time dimension; null if unmatched."""
    periods = time_dim.select(TIME.key, *FACT_PARTITIONS)
    base_facts = facts.drop(*FACT_PARTITIONS)
    return base_facts.join(periods, TIME.key, "left").select(
        *base_facts.columns, *FACT_PARTITIONS
    )


def build_sales_fact(
    sales: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Aggregate accepted sales to one fact per article, shop and day, including zero totals."""
    fact_input = sales.select(*(d.leaf for d in DIMENSIONS), "salesunit", "profit")
    return aggregate_facts(resolve_foreign_keys(fact_input, dim_tables))


def get_dimension_tables(warehouse: Warehouse) -> dict[Dimension, DataFrame]:
    """Map each dimension to its warehouse table, as expected by ``resolve_foreign_keys``."""
    return {dimension: warehouse.members(dimension) for dimension in DIMENSIONS}
