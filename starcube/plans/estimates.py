"""Jobs that compute approximate aggregates from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.model import Position
from starcube.operators import approximate
from starcube.plans.inputs import resolve_output_folder, read_records, read_star
from starcube.sources.tables import read_warehouse, write_table

REGION_FAMILY_YEAR = Position("region", "family", "year")


def approx_distinct_rollup(
    spark: SparkSession,
    data_dir: str,
    position: Position = REGION_FAMILY_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write per-cell sketches and use them to estimate distinct shops and articles per level."""
    sketches = approximate.build_distinct_sketches(read_star(spark, data_dir), position)
    stored_sketches = write_table(sketches, resolve_output_folder(spark, output))
    return approximate.approx_distinct_rollup(stored_sketches, position)


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fact-level profit per family and year."""
    return approximate.approx_profit_quantiles(read_star(spark, data_dir))


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the feed's shops and articles without counting every name."""
    return approximate.approx_heavy_names(read_records(spark, data_dir))


def approx_cube_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the rollup at each of the 64 cube positions."""
    return approximate.approx_cube_sizes(read_warehouse(spark, data_dir))


def sampled_rollup_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write a weighted sample of the facts and use it to estimate the initial report's cells."""
    sample = approximate.stratified_sample(read_warehouse(spark, data_dir), seed=seed)
    return approximate.estimate_from_sample(
        write_table(sample, resolve_output_folder(spark, output))
    )
