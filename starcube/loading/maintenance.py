"""Maintenance of a published warehouse: deduplication, compaction and dimension upserts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.loading.warehouse import next_free_id, write_warehouse
from starcube.model import DIMENSIONS, FACT_KEY, MEASURES, Dimension, Warehouse
from starcube.operators.dimensions import aggregate_facts
from starcube.operators.history import dimension_changes, map_to_surviving_ids
from starcube.runtime import run_concurrently, stage
from starcube.sources.publishing import Draft, Snapshot

ID_MAP = "id_map"
ORPHANS = "orphaned_facts"


def compact_warehouse(warehouse: Warehouse, root: str) -> Snapshot:
    """Deduplicate the dimensions, re-key and re-aggregate the facts, and publish the result.

    The same commit writes the mapping from old to surviving IDs and moves orphaned facts to a
    separate table. ``root`` may be the path the warehouse was read from.
    """
    draft = Draft(warehouse.salesfact.sparkSession, root)
    tasks = (
        partial(stage, map_to_surviving_ids(warehouse.members(d), d))
        for d in DIMENSIONS
    )
    id_maps = dict(zip(DIMENSIONS, run_concurrently(draft.spark, *tasks)))

    facts, deduped_dims = warehouse.salesfact, {}
    for d, id_map in id_maps.items():
        key_map = id_map.selectExpr(f"old_id AS {d.key}", f"new_id AS new_{d.key}")
        facts = facts.join(key_map, d.key, "left")
        surviving_keys = key_map.where(f"{d.key} = new_{d.key}")
        deduped_dims[d.table] = warehouse.members(d).join(
            surviving_keys, d.key, "left_semi"
        )
    has_all_keys = " AND ".join(f"new_{key} IS NOT NULL" for key in FACT_KEY)
    rekeyed = facts.where(has_all_keys).withColumns(
        {key: F.col(f"new_{key}") for key in FACT_KEY}
    )
    orphans = facts.where(f"NOT ({has_all_keys})").select(*FACT_KEY, *MEASURES)
    labelled_maps = (
        df.selectExpr(f"'{d.table}' AS dimension", "*") for d, df in id_maps.items()
    )

    run_concurrently(
        draft.spark,
        partial(
            write_warehouse,
            draft,
            Warehouse(**deduped_dims, salesfact=aggregate_facts(rekeyed)),
        ),
        partial(draft.replace, ID_MAP, reduce(DataFrame.union, labelled_maps)),
        partial(draft.append, ORPHANS, orphans),
    )
    return draft.commit()


def consolidate_tables(spark: SparkSession, root: str) -> Snapshot:
    """Compact the small directories that frequent loads or triggers leave in published tables."""
    draft = Draft(spark, root)
    run_concurrently(spark, *(partial(draft.consolidate, name) for name in draft))
    return draft.commit()


def upsert_dimension(source: DataFrame, dimension: Dimension, root: str) -> DataFrame:
    """Upsert source rows into a published dimension, overwriting attributes (SCD Type 1).

    Returns the resulting published dimension, with the ``action`` taken on each row.
    """
    draft = Draft(source.sparkSession, root)
    target = draft.table(dimension.table)
    changes = stage(
        dimension_changes(target, source, dimension, next_free_id(draft, dimension))
    )
    upserts = changes.where("action IN ('updated', 'inserted')").drop("action")
    if not upserts.isEmpty():
        draft.upsert(dimension.table, upserts, [dimension.key])
        draft.commit()
    return draft.table(dimension.table).join(
        changes.select(dimension.key, "action"), dimension.key
    )
