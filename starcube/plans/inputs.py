"""Common input readers and helpers for jobs."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starcube.model import FACT_TABLE
from starcube.operators.cleaning import get_accepted_sales, validate_records
from starcube.operators.master_data import Catalogue
from starcube.operators.star import star_join
from starcube.runtime import new_folder_path, tasks_sized_for
from starcube.sources.sales_files import land_files
from starcube.sources.tables import (
    read_master_data,
    read_table,
    read_warehouse,
    write_table,
)

logger = logging.getLogger("starcube")


def read_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table joined to its dimensions."""
    return star_join(read_warehouse(spark, data_dir))


def size_tasks_for_facts(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[None]:
    """Return a context manager that limits the number of fact rows per task."""
    return tasks_sized_for(read_table(spark, data_dir, FACT_TABLE))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed delivered as individual records."""
    return read_table(spark, data_dir, "feed_rows")


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed delivered as whole files."""
    return read_table(spark, data_dir, "feed_files")


def read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read the catalogue of shops and articles from the current master data."""
    return Catalogue.of(read_master_data(spark, data_dir))


def read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed records, parsed, enriched and tagged with any reject reason."""
    return validate_records(
        read_records(spark, data_dir), read_catalogue(spark, data_dir)
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed records that pass validation."""
    return get_accepted_sales(
        read_records(spark, data_dir), read_catalogue(spark, data_dir)
    )


def land_feed(spark: SparkSession, data_dir: str) -> str:
    """Write the stored deliveries to a new landing folder as raw files and return its path."""
    return land_files(read_files(spark, data_dir), new_folder_path(spark, "feed"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared folder."""
    return output or new_folder_path(spark, "output")


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Write and log a small DataFrame of job metrics."""
    for row in write_table(metrics, folder).collect():
        logger.info("%s: %s", folder.rpartition("/")[2], row.asDict())
