"""Retract incorrectly loaded files from a published warehouse without a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.loading.warehouse import (
    DELIVERY_KEY,
    LOADED_FILES,
    QUARANTINE,
    reserve_ids,
    warehouse_from_snapshot,
)
from starcube.model import (
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    FEED_FIELDS,
    MEASURES,
    Dimension,
    Warehouse,
)
from starcube.operators.cleaning import parse_fields
from starcube.operators.dimensions import (
    FACT_PARTITIONS,
    aggregate_facts,
    add_fact_partition_columns,
)
from starcube.operators.integrity import IntegrityError
from starcube.operators.joins import prepare_skew_join_lookup
from starcube.operators.star import star_join
from starcube.runtime import run_concurrently, stage
from starcube.sources.publishing import Draft
from starcube.sources.sales_files import read_sales_files, with_digests

RETRACTED_FILES = "retracted_files"

_KEY = [*FACT_PARTITIONS, *FACT_KEY]
_SUMS = (*MEASURES, "records")
_LAST_IDS = [f"last_{key}" for key in FACT_KEY]


def _filter_unretracted_files(files: DataFrame, draft: Draft) -> DataFrame:
    """Return the files not yet retracted, with the ID high-water marks recorded at load time."""
    high_water_marks = (F.min(column).alias(column) for column in _LAST_IDS)
    requested = with_digests(files.distinct())
    if RETRACTED_FILES in draft:
        requested = requested.join(
            draft.table(RETRACTED_FILES), DELIVERY_KEY, "left_anti"
        )
    loaded_files = (
        draft.table(LOADED_FILES).groupBy(*DELIVERY_KEY).agg(*high_water_marks)
    )
    requested = stage(requested.join(loaded_files, DELIVERY_KEY, "left"))
    if unmatched := requested.where(F.isnull(_LAST_IDS[0])).first():
        raise ValueError(
            f"{unmatched.file} was never loaded with the content that it has now"
        )
    return requested


def _compute_fact_contributions(
    files: DataFrame, quarantine: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compute the totals that the files contributed to each fact row.

    Any record that is not in the quarantine counts as accepted, so later changes to the master
    data do not affect the result.
    """
    record = F.struct(*DELIVERY_KEY, "field_count", *FEED_FIELDS).alias("record")
    rejected = (
        quarantine.join(files, DELIVERY_KEY, "left_semi").select(record).distinct()
    )
    accepted = (
        read_sales_files(files)
        .select("*", record)
        .join(rejected, "record", "left_anti")
    )
    leaf_cols = [d.leaf for d in DIMENSIONS]
    keyed_sales = sales = stage(
        parse_fields(accepted).select(*leaf_cols, *_LAST_IDS, *MEASURES)
    )
    for d in DIMENSIONS:
        join_keys = [d.leaf, f"last_{d.key}"]
        versions = (
            sales.select(*join_keys).distinct().join(warehouse.members(d), d.leaf)
        )
        ids_at_load = (
            versions.where(f"{d.key} <= last_{d.key}").groupBy(*join_keys).max(d.key)
        )
        keyed_sales = keyed_sales.join(
            prepare_skew_join_lookup(ids_at_load.toDF(*join_keys, d.key)),
            join_keys,
            "left",
        )
    return stage(
        add_fact_partition_columns(aggregate_facts(keyed_sales), warehouse.timedim)
    )


def _drop_unused_members(
    draft: Draft, deleted: DataFrame, dimension: Dimension
) -> None:
    referenced_keys = draft.table(FACT_TABLE).select(dimension.key).distinct()
    draft.remove(
        dimension.table, deleted.select(dimension.key).subtract(referenced_keys)
    )


def retract_files(files: DataFrame, root: str) -> DataFrame:
    """Subtract the listed files' sales from the warehouse in ``root`` in a single commit.

    No other source file is read. A fact is deleted when its last sale is retracted, and a dimension
    member when its last fact is deleted. A retracted file stays in the ledger and is marked so that
    it is neither loaded nor subtracted again. Returns each affected fact with its removed and
    remaining measures.
    """
    draft = Draft(files.sparkSession, root)
    warehouse = warehouse_from_snapshot(draft)
    files = _filter_unretracted_files(files, draft)
    contributions = _compute_fact_contributions(
        files, draft.table(QUARANTINE), warehouse
    )
    existing_facts = draft.remove(FACT_TABLE, contributions.select(*_KEY))
    reversals = contributions.selectExpr(
        *_KEY,
        *(f"-{name} AS {name}" for name in _SUMS),
        "salesunit AS units",
        "profit AS amount",
    )
    adjusted_facts = stage(
        existing_facts.unionByName(reversals, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(*(F.sum(name).alias(name) for name in (*_SUMS, "units", "amount")))
    )
    if not adjusted_facts.where("records < 0").isEmpty():
        raise IntegrityError(
            "the facts of these files have been re-keyed since they were loaded"
        )

    if not files.isEmpty():
        reserve_ids(draft)
        draft.append(FACT_TABLE, adjusted_facts.where("records > 0"))
        deleted = adjusted_facts.where("records = 0")
        delivery_keys = files.select(*DELIVERY_KEY)
        run_concurrently(
            draft.spark,
            *(partial(_drop_unused_members, draft, deleted, d) for d in DIMENSIONS),
            partial(draft.remove, QUARANTINE, delivery_keys),
            partial(draft.append, RETRACTED_FILES, delivery_keys),
        )
        draft.commit()
    return star_join(replace(warehouse, salesfact=adjusted_facts)).selectExpr(
        "article",
        "shop",
        "day",
        "IF(records > 0, 'updated', 'deleted') AS action",
        "units AS removed_units",
        "amount AS removed_profit",
        *(f"IF(records > 0, {measure}, NULL) AS {measure}" for measure in MEASURES),
    )
