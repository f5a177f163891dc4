"""The star join and basic aggregations shared by all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import LOCATION, PRODUCT, TIME, Warehouse


def star_join(warehouse: Warehouse) -> DataFrame:
    """Inner join the fact table to its three dimensions, dropping unmatched facts.

    No broadcast hint is used: Spark broadcasts dimensions whose files are below the session's
    threshold, and otherwise splits skewed partitions. A fact table partitioned by year and month
    is also joined on those columns, so that filters on them enable partition pruning.
    """
    facts = warehouse.salesfact
    partition_cols = [level for level in TIME.levels if level in facts.columns]
    # Products exceed the broadcast threshold first, so join them while the rows are still narrow.
    return (
        facts.join(warehouse.timedim, [TIME.key, *partition_cols])
        .join(warehouse.productdim, PRODUCT.key)
        .join(warehouse.locationdim, LOCATION.key)
    )


def sum_measures_by(star: DataFrame, *levels: str) -> DataFrame:
    """Sum ``profit`` and ``salesunit``, grouped by the given levels.

    The measures keep their names, so the result can replace the star join in coarser reports.
    """
    return star.groupBy(*levels).agg(
        F.expr("sum(profit) AS profit"), F.expr("sum(salesunit) AS salesunit")
    )


def filter_purchases(star: DataFrame) -> DataFrame:
    """Keep facts with positive units, excluding returns and corrections."""
    return star.where("salesunit > 0")
