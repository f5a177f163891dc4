"""Sketch- and sample-based approximations for queries that are too costly to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import DIMENSIONS, FACT_KEY, MEASURES, START, Position, Warehouse
from starcube.operators.lattice import LEVEL_COLUMNS
from starcube.operators.ordering import rank_in_groups, repeat_rows
from starcube.operators.star import star_join
from starcube.runtime import ensure_parallelism, stage

# HyperLogLog sketches have 2 ** 12 registers: at most 4 KB, and a standard error of 1.6%.
_HLL_BITS = 12

# Table-wide sketches are pre-merged in this many groups, so that no single task receives a sketch
# from every scan task.
_NUM_MERGE_GROUPS = 64
_MERGE_GROUP_EXPR = f"pmod(spark_partition_id(), {_NUM_MERGE_GROUPS}) AS merge_group"


def build_distinct_sketches(star: DataFrame, position: Position) -> DataFrame:
    """Return each cell's fact count and mergeable HLL sketches of its shop and article names."""
    # Names are hashed because a sketch would skip the empty string.
    return star.groupBy(*position.levels).agg(
        F.expr("count(*) AS fact_rows"),
        F.expr(f"hll_sketch_agg(xxhash64(shop), {_HLL_BITS}) AS shop_sketch"),
        F.expr(f"hll_sketch_agg(xxhash64(article), {_HLL_BITS}) AS article_sketch"),
    )


def approx_distinct_rollup(sketches_df: DataFrame, position: Position) -> DataFrame:
    """Estimate distinct shops and articles for every rollup row by merging the cell sketches."""
    return sketches_df.rollup(*position.levels).agg(
        F.expr("int(grouping_id()) AS grouping_id"),
        F.expr("sum(fact_rows) AS fact_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(shop_sketch)) AS approx_shops"),
        F.expr("hll_sketch_estimate(hll_union_agg(article_sketch)) AS approx_articles"),
    )


def approx_profit_quantiles(star: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of fact-level profit per family and year."""
    quantiles = f"percentile_approx(double(profit), array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    return (
        star.groupBy("family", "year")
        .agg(F.expr("count(*) AS fact_rows"), F.expr(f"{quantiles} AS q"))
        .selectExpr(
            "family", "year", "fact_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_heavy_names(
    records: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: the shops and articles in at least ``min_share`` of the records.

    Uses fixed-size sketches. No name below ``min_share - tolerance`` is reported, and no count is
    off by more than ``tolerance`` times the number of records.
    """
    # A frequent-items sketch has an error of at most 3.5 / size; keep it under half the tolerance.
    size = math.ceil(8 / tolerance)
    cutoff = min_share - tolerance / 2
    return (
        records.selectExpr("stack(2, 'shop', shop, 'article', article) AS (kind, name)")
        .where("name IS NOT NULL")
        .selectExpr("*", _MERGE_GROUP_EXPR)
        .groupBy("kind", "merge_group")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(name, {size}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {size}) AS sketch"),
        )
        .selectExpr(
            "kind", "total", f"inline(approx_top_k_estimate(sketch, {int(2 / cutoff)}))"
        )
        .where(f"count >= {cutoff} * total")
        .selectExpr("kind", "item AS name", "count AS approx_records")
    )


def approx_cube_sizes(warehouse: Warehouse, with_ancestors: bool = False) -> DataFrame:
    """Estimate the cell count at each of the 64 cube positions in one scan of the fact table.

    ``with_ancestors`` distinguishes members that have the same name but different parents.
    """

    def build_hash_exprs(levels: tuple[str, ...]) -> Iterator[str]:
        for depth, level in enumerate(levels, start=1):
            key_cols = levels[:depth] if with_ancestors else [level]
            yield f"xxhash64({', '.join(key_cols)}) AS {level}"

    hashed_dims = {
        d.table: warehouse.members(d).selectExpr(d.key, *build_hash_exprs(d.levels))
        for d in DIMENSIONS
    }
    star = star_join(
        Warehouse(
            **hashed_dims,
            salesfact=ensure_parallelism(warehouse.salesfact.select(*FACT_KEY)),
        )
    )
    levels_by_column = {
        "_".join(position.levels): position.levels for position in Position.every()
    }
    sketch_exprs = (
        F.expr(
            f"hll_sketch_agg(xxhash64({', '.join(levels)}), {_HLL_BITS}) AS {column}"
        )
        for column, levels in levels_by_column.items()
    )
    estimates = ", ".join(
        f"({', '.join(map(repr, levels))}, hll_sketch_estimate(hll_union_agg({column})))"
        for column, levels in levels_by_column.items()
    )
    return (
        star.selectExpr("*", _MERGE_GROUP_EXPR)
        .groupBy("merge_group")
        .agg(*sketch_exprs)
        .selectExpr(f"array({estimates}) AS estimates")
        .selectExpr(f"inline(estimates) AS ({', '.join(LEVEL_COLUMNS)}, approx_cells)")
    )


def estimate_summary_sizes(warehouse: Warehouse) -> dict[Position, int]:
    """Estimate the row count of a summary table grouped by each position's path levels."""
    estimates = approx_cube_sizes(warehouse, with_ancestors=True).collect()
    return {Position(*levels): cell_count for *levels, cell_count in estimates}


def _add_duplicate_index(facts_df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Add a deterministic ``copy`` column that distinguishes duplicate fact rows.

    File-backed rows use a hash of their file name and row index, which avoids a shuffle. Computed
    rows have no stable position, so their duplicates are counted and numbered instead.
    """
    try:
        metadata = facts_df.metadataColumn("_metadata")
        return facts_df.select(
            *value_cols,
            F.xxhash64(metadata.file_name, metadata.row_index).alias("copy"),
        )
    except AnalysisException:
        return repeat_rows(facts_df.groupBy(*value_cols).count(), "count", "copy")


def stratified_sample(
    warehouse: Warehouse,
    position: Position = START,
    downsample_factor: int = 10,
    min_rows: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``downsample_factor`` facts per cell, but at least ``min_rows`` if available.

    Each sampled fact includes its cell's levels, the cell's ``fact_rows`` and a sampling
    ``weight``. The sort key ``lot`` is a hash of the fact's values and duplicate index, so the
    sample does not depend on partitioning. Keys are computed during the scan, and only facts with
    a low key are ranked.
    """
    strata_cols = list(position.levels)
    quota = f"least(count(*), greatest({min_rows}, (count(*) + {downsample_factor - 1}) div {downsample_factor}))"
    quotas_df = stage(
        star_join(warehouse)
        .groupBy(*strata_cols)
        .agg(F.expr("count(*) AS fact_rows"), F.expr(f"{quota} AS quota"))
    )
    value_cols = [*FACT_KEY, *MEASURES]
    indexed_df = _add_duplicate_index(warehouse.salesfact, value_cols)
    sort_key = (
        f"xxhash64({seed}L, copy, {', '.join(value_cols)}) / pow(2, 64) + 0.5 AS lot"
    )
    # The pre-filter has a margin of ten standard deviations, so the probability that it leaves a
    # cell short of its quota is below 1e-20.
    candidates_df = stage(
        star_join(
            replace(
                warehouse,
                salesfact=indexed_df.selectExpr(*value_cols, "copy", sort_key),
            )
        )
        .join(quotas_df, strata_cols)
        .where("lot * fact_rows <= quota + 10 * sqrt(quota) + 100")
        .select(*strata_cols, *value_cols, "copy", "lot", "quota", "fact_rows")
    )
    return (
        rank_in_groups(candidates_df, strata_cols, ["lot", *value_cols, "copy"])
        .where("rank <= quota")
        .selectExpr(
            *strata_cols, *value_cols, "fact_rows", "fact_rows / quota AS weight"
        )
    )


def estimate_from_sample(sample_df: DataFrame, position: Position = START) -> DataFrame:
    """Estimate each cell's profit from a sample that was stratified by the same position."""
    return sample_df.groupBy(*position.levels, "fact_rows").agg(
        F.expr("count(*) AS sample_rows"),
        F.expr("double(sum(profit)) * max(weight) AS approx_profit"),
    )
