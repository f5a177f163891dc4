"""Slowly changing dimensions: deduplication of appended rows, upserts, history and restatement."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import LOCATION, PRODUCT, Dimension, Warehouse
from starcube.operators.dimensions import add_surrogate_key
from starcube.operators.joins import prepare_skew_join_lookup, add_group_aggregates
from starcube.operators.star import star_join, sum_measures_by
from starcube.runtime import checkpoint, run_concurrently, stage

_LOCATION_COLUMNS = ("land", "region", "state")
_LOCATION_STRUCT = f"struct({', '.join(_LOCATION_COLUMNS)})"


def map_to_surviving_ids(dim_table: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each row's ``old_id`` to ``new_id``, the lowest id with identical attributes."""
    mapped = add_group_aggregates(
        dim_table, dimension.attributes, f"min({dimension.key}) AS new_id"
    )
    return mapped.selectExpr(f"{dimension.key} AS old_id", "new_id")


def dimension_changes(
    target: DataFrame, source: DataFrame, dimension: Dimension, first_new_id: int
) -> DataFrame:
    """Return the dimension after an SCD Type 1 upsert, with each row's ``action``.

    The source must have one row per name. Target rows keep their ids and are "updated",
    "unchanged" or, if unmatched, "kept". New source rows are "inserted" with ids in name order.
    """
    value_cols = [column for column in dimension.attributes if column != dimension.leaf]
    value_struct = f"struct({', '.join(value_cols)})"
    action_expr = f"""CASE WHEN wanted IS NULL THEN 'kept'
                      WHEN wanted = {value_struct} THEN 'unchanged' ELSE 'updated' END"""
    existing = (
        target.join(
            source.selectExpr(dimension.leaf, f"{value_struct} AS wanted"),
            dimension.leaf,
            "left",
        )
        .withColumn("action", F.expr(action_expr))
        .withColumns(
            {column: F.coalesce(f"wanted.{column}", column) for column in value_cols}
        )
        .select(dimension.key, *dimension.attributes, "action")
    )
    target_names = target.select(dimension.leaf).distinct()
    new_members = source.select(*dimension.attributes).join(
        target_names, dimension.leaf, "left_anti"
    )
    inserted = add_surrogate_key(
        new_members, [dimension.leaf], dimension.key, first_new_id
    )
    return existing.unionByName(inserted.withColumn("action", F.lit("inserted")))


def _merge_versions(history: DataFrame, *group_cols: str) -> DataFrame:
    return history.groupBy(*group_cols, "version", *_LOCATION_COLUMNS).agg(
        F.expr("min(first_locationid) AS first_locationid"),
        F.expr("max(last_locationid) AS last_locationid"),
        F.expr("bool_or(is_current) AS is_current"),
    )


def _number_versions_by_partition(history: DataFrame) -> DataFrame:
    """Range-partition the history and number each shop's versions within each partition."""
    over_clause = "OVER (PARTITION BY shop, slice ORDER BY first_locationid NULLS LAST)"
    partitioned = history.repartitionByRange(
        "shop", F.asc_nulls_last("first_locationid")
    )
    versioned = (
        checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))
        .withColumn(
            "moved",
            F.expr(f"NOT {_LOCATION_STRUCT} <=> lag({_LOCATION_STRUCT}) {over_clause}"),
        )
        .withColumn("version", F.expr(f"count_if(moved) {over_clause}"))
    )
    return _merge_versions(versioned, "shop", "slice")


def build_location_dim_history(
    locations: DataFrame, current_shops: DataFrame
) -> DataFrame:
    """Build each shop's version history: its stored rows in id order, then its current location.

    Loads that appended a row per sale leave a high-volume shop with many rows, and with as many
    versions if two locations share its name. To avoid skew, versions are numbered within range
    partitions, and the per-shop window only processes one summary row per partition.
    """
    stored_locations = locations.selectExpr(
        *LOCATION.attributes,
        "locationid AS first_locationid",
        "locationid AS last_locationid",
        "false AS is_current",
    )
    current_locations = current_shops.selectExpr(
        *LOCATION.attributes, "true AS is_current"
    )
    versions = _number_versions_by_partition(
        stored_locations.unionByName(current_locations, allowMissingColumns=True)
    )

    # A partition that starts with the previous partition's last location continues that version.
    over_clause = "OVER (PARTITION BY shop ORDER BY slice)"
    offsets = (
        versions.groupBy("shop", "slice")
        .agg(
            F.expr(f"min_by({_LOCATION_STRUCT}, version) AS opening"),
            F.expr(f"max_by({_LOCATION_STRUCT}, version) AS closing"),
            F.expr("count(*) AS held"),
        )
        .withColumn(
            "begun", F.expr(f"held - int(opening <=> lag(closing) {over_clause})")
        )
        .selectExpr(
            "struct(shop, slice) AS part", f"sum(begun) {over_clause} - held AS shift"
        )
    )
    with_offsets = versions.join(offsets, F.expr("struct(shop, slice) = part"))
    return _merge_versions(
        with_offsets.withColumn("version", F.expr("int(version + shift)")), "shop"
    )


def _add_current_levels(
    dim_table: DataFrame, current: DataFrame, join_key: str, *levels: str
) -> DataFrame:
    """Add each level's current value as ``now_<level>``, falling back to the stored value."""
    current_levels = current.selectExpr(
        join_key, *(f"{level} AS now_{level}" for level in levels)
    )
    fallbacks = {f"now_{level}": F.coalesce(f"now_{level}", level) for level in levels}
    return stage(
        dim_table.join(
            prepare_skew_join_lookup(current_levels), join_key, "left"
        ).withColumns(fallbacks)
    )


def restate_by_current_hierarchy(
    warehouse: Warehouse, current_shops: DataFrame, current_articles: DataFrame
) -> DataFrame:
    """Compare profit per land, region, category and year as booked and under current hierarchies.

    The dimensions are restated rather than the facts, which are joined and summed only once.
    """
    locations, products = run_concurrently(
        warehouse.salesfact.sparkSession,
        lambda: _add_current_levels(
            warehouse.locationdim, current_shops, "shop", "land", "region"
        ),
        lambda: _add_current_levels(
            warehouse.productdim, current_articles, PRODUCT.leaf, "category"
        ),
    )
    star = star_join(replace(warehouse, locationdim=locations, productdim=products))
    booked_cols = ["land", "region", "category"]
    restated_cols = [f"now_{level}" for level in booked_cols]
    unpivot_expr = f"""stack(2,
        {', '.join(booked_cols)}, profit, NULL,
        {', '.join(restated_cols)}, NULL, profit) AS ({', '.join(booked_cols)}, booked, restated)"""
    return (
        sum_measures_by(star, *booked_cols, *restated_cols, "year")
        .selectExpr("year", unpivot_expr)
        .groupBy(*booked_cols, "year")
        .agg(
            F.expr("coalesce(sum(booked), 0) AS booked_profit"),
            F.expr("coalesce(sum(restated), 0) AS restated_profit"),
        )
        .withColumn("shift", F.expr("restated_profit - booked_profit"))
    )
