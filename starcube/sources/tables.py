"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.model import MASTER_TABLES, WAREHOUSE_TABLES, MasterData, Warehouse
from starcube.runtime import get_parquet_codec

SCHEMAS = {
    "regionid": "regionid bigint, name string, land string",
    "stadtid": "stadtid bigint, name string, regionid bigint",
    "shopid": "shopid bigint, name string, stadtid bigint",
    "productfamilyid": "productfamilyid bigint, name string, category string",
    "productgroupid": "productgroupid bigint, name string, productfamilyid bigint",
    "articleid": "articleid bigint, name string, productgroupid bigint, preis decimal(18,2)",
    "feed_rows": (
        "row_id bigint, batch_id bigint, line_no int, received_at timestamp_ntz, field_count int, "
        "date_raw string, shop string, article string, units_raw string, profit_raw string"
    ),
    "feed_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "locationdim": "locationid bigint, land string, region string, state string, shop string",
    "productdim": (
        "productid bigint, category string, family string, class string, price decimal(18,2), "
        "article string"
    ),
    "timedim": "timeid bigint, day date, month int, year int, quarter int",
    "salesfact": (
        "productid bigint, locationid bigint, timeid bigint, salesunit int, profit decimal(18,2)"
    ),
    "legacyfact": (
        "factid bigint, productid bigint, locationid bigint, timeid bigint, salesunit int, "
        "profit decimal(18,2)"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or folder ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_master_data(spark: SparkSession, data_dir: str) -> MasterData:
    """Read the six master data tables from ``data_dir``."""
    return MasterData(
        **{name: read_table(spark, data_dir, name) for name in MASTER_TABLES}
    )


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the three dimensions and the fact table from plain Parquet in ``data_dir``."""
    return Warehouse(
        **{name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    )


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Write a DataFrame as Parquet, failing if the folder already exists.

    Partitioned output is rebalanced first: a small partition becomes one file and a large one is
    split across tasks. That shuffle can be skipped if each task already holds few partitions.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    codec = get_parquet_codec(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(folder, compression=codec)


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Write a DataFrame to a new folder and read it back."""
    write_parquet(df, folder, partition_by, rebalance)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
