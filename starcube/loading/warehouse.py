"""Load feed records into a published star schema, as a full refresh or incrementally.

Besides the four star schema tables, a warehouse holds a ``quarantine`` table of rejected records
and a ledger of ingested files or rows. The fact table is partitioned by ``year`` and ``month``, and
its ``records`` column counts the sales aggregated into each row.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions.money import MONEY_TOTAL
from starcube.model import (
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    FEED_FIELDS,
    MEASURES,
    TIME,
    WAREHOUSE_TABLES,
    Dimension,
    Warehouse,
)
from starcube.operators.cleaning import (
    add_calendar,
    validate_records,
    split_rejected_sales,
    nullify_accepted_raw_fields,
)
from starcube.operators.dimensions import (
    FACT_LAYOUT,
    FACT_PARTITIONS,
    add_surrogate_key,
    build_sales_fact,
    add_fact_partition_columns,
)
from starcube.operators.integrity import require_integrity
from starcube.operators.joins import filter_to_incoming_range
from starcube.operators.master_data import Catalogue, dedup_master_by_name
from starcube.operators.star import star_join
from starcube.runtime import run_concurrently, stage
from starcube.sources.publishing import Draft, Snapshot
from starcube.sources.sales_files import FILE_COLUMNS, read_sales_files, with_digests

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
LOADED_ROWS = "loaded_rows"

# A delivery is identified by file name and content digest, regardless of directory.
DELIVERY_KEY = ["file_name", "digest"]

# Lineage columns that identify a record's source.
_LINEAGE_COLUMN_TYPES = {
    "file": "string",
    "file_name": "string",
    "digest": "bigint",
    "row_id": "bigint",
}

# Entry in a commit's progress metadata that stores the highest reserved ID per surrogate key.
_RESERVED_IDS = "reserved_ids"


def warehouse_from_snapshot(snapshot: Snapshot) -> Warehouse:
    """Read the star schema tables from a published snapshot or a draft."""
    return Warehouse(**{name: snapshot.table(name) for name in WAREHOUSE_TABLES})


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read the star schema tables from the latest snapshot in ``root``."""
    return warehouse_from_snapshot(Snapshot(spark, root))


def write_warehouse(draft: Draft, warehouse: Warehouse) -> None:
    """Overwrite the draft's star schema tables with the warehouse's rows as they are."""
    facts = warehouse.salesfact.selectExpr(
        *FACT_KEY,
        "bigint(salesunit) AS salesunit",
        f"CAST(profit AS {MONEY_TOTAL}) AS profit",
        "records" if "records" in warehouse.salesfact.columns else "1L AS records",
    )
    with_partition_cols = add_fact_partition_columns(facts, warehouse.timedim)
    run_concurrently(
        draft.spark,
        partial(draft.replace, FACT_TABLE, with_partition_cols, *FACT_LAYOUT),
        *(partial(draft.replace, d.table, warehouse.members(d)) for d in DIMENSIONS),
    )


def replace_warehouse(warehouse: Warehouse, root: str) -> Snapshot:
    """Publish an existing warehouse as is, overwriting everything in ``root``.

    Its facts may reference missing dimension members. Those IDs are reserved so that a later load
    cannot assign one to a new member, which would then inherit the orphaned facts.
    """
    draft = create_empty_draft(warehouse.salesfact.sparkSession, root)
    max_ids = warehouse.salesfact.selectExpr(
        *(f"max({key}) AS {key}" for key in FACT_KEY)
    )
    max_ids_row, _ = run_concurrently(
        draft.spark, max_ids.first, partial(write_warehouse, draft, warehouse)
    )
    draft.progress[_RESERVED_IDS] = max_ids_row.asDict()
    return draft.commit()


def next_free_id(snapshot: Snapshot, dimension: Dimension) -> int:
    """Return the dimension's highest used or reserved ID plus one, or 1 if there is none."""
    max_ids = [snapshot.progress.get(_RESERVED_IDS, {}).get(dimension.key)]
    if dimension.table in snapshot:
        max_ids += snapshot.table(dimension.table).agg(F.max(dimension.key)).first()
    return 1 + max((max_id for max_id in max_ids if max_id is not None), default=0)


def reserve_ids(draft: Draft) -> None:
    """Reserve all current IDs so that they are not reused after their rows are deleted."""
    draft.progress[_RESERVED_IDS] = {
        d.key: next_free_id(draft, d) - 1 for d in DIMENSIONS
    }


def find_unprocessed_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the listed files missing from the ledger, with a ``digest`` and an ``is_new`` flag.

    Files with a known path, size and modification time are not opened. A file that was only
    touched, copied or moved is read once and flagged as not new.
    """
    is_first = f"file = min(file) OVER (PARTITION BY {', '.join(DELIVERY_KEY)})"
    if LOADED_FILES not in snapshot:
        return stage(with_digests(files).withColumn("is_new", F.expr(is_first)))
    ledger = snapshot.table(LOADED_FILES)
    loaded = ledger.selectExpr(*DELIVERY_KEY, "false AS is_new").distinct()
    unprocessed = with_digests(files.join(ledger, list(FILE_COLUMNS), "left_anti"))
    is_new = F.expr(f"coalesce(is_new, {is_first})")
    return stage(
        unprocessed.join(loaded, DELIVERY_KEY, "left").withColumn("is_new", is_new)
    )


class ValidatedFeed:
    """Validated records, staged once for reuse across loads."""

    def __init__(self, validated: DataFrame) -> None:
        self.origins = [
            column for column in _LINEAGE_COLUMN_TYPES if column in validated.columns
        ]
        columns = (
            *self.origins,
            "reject_reason",
            "field_count",
            *FEED_FIELDS,
            "day",
            *MEASURES,
        )
        self.records = stage(nullify_accepted_raw_fields(validated).select(*columns))
        self.accepted, self.rejected = split_rejected_sales(self.records)

    @cached_property
    def sold_leaves(self) -> dict[Dimension, DataFrame]:
        """The distinct shops, articles and days of the accepted sales, computed in one pass."""
        leaf_cols = [dimension.leaf for dimension in DIMENSIONS]
        leaf_counts = self.accepted.groupingSets(
            [[leaf] for leaf in leaf_cols], *leaf_cols
        ).count()
        leaf_values = stage(leaf_counts.select(*leaf_cols))
        # Accepted sales have all three values, so nulls only come from the other grouping sets.
        return {
            d: leaf_values.select(d.leaf).where(f"{d.leaf} IS NOT NULL")
            for d in DIMENSIONS
        }


class WarehouseLoad:
    """Loads validated records into a draft in two steps: ``add_members``, then ``add_facts``.

    Each sale resolves to the highest surrogate key of its article, shop and day. With
    ``follow_master``, a member whose latest row differs from the current master data first gets a
    new version. ``written`` holds the rows written to the star schema tables and the file ledger.
    """

    def __init__(
        self,
        draft: Draft,
        feed: ValidatedFeed,
        catalogue: Catalogue,
        follow_master: bool = False,
    ) -> None:
        self.draft = draft
        self.written: dict[str, DataFrame] = {}
        self._feed = feed
        self._catalogue = catalogue
        self._follow_master = follow_master
        self._files: DataFrame | None = None

    @classmethod
    def of_files(
        cls,
        draft: Draft,
        unprocessed: DataFrame,
        catalogue: Catalogue,
        follow_master: bool = False,
    ) -> WarehouseLoad:
        """Create a load for the files that ``find_unprocessed_files`` flagged as new."""
        records = read_sales_files(unprocessed.where("is_new"))
        feed = ValidatedFeed(validate_records(records, catalogue))
        load = cls(draft, feed, catalogue, follow_master)
        load._files = unprocessed.select(*FILE_COLUMNS, *DELIVERY_KEY)
        return load

    def is_idle(self) -> bool:
        """Return whether the warehouse exists and there is nothing to add to it or its ledger."""
        incoming = self._feed.records if self._files is None else self._files
        return FACT_TABLE in self.draft and incoming.isEmpty()

    def add_members(self) -> None:
        """Insert new dimension members, quarantine rejected records and update the ledger.

        Each file's entry stores the highest ID per dimension, which identifies the surrogate keys
        that its sales resolved to.
        """
        *max_ids, _, _ = run_concurrently(
            self.draft.spark,
            *(partial(self._extend, d, self._sold_members(d)) for d in DIMENSIONS),
            self._quarantine,
            self._enter_rows,
        )
        if self._files is not None:
            max_id_exprs = (
                f"{max_id}L AS last_{d.key}" for d, max_id in zip(DIMENSIONS, max_ids)
            )
            entries = self._files.selectExpr("*", *max_id_exprs)
            self.written[LOADED_FILES] = self.draft.append(LOADED_FILES, entries)

    def add_facts(self) -> DataFrame:
        """Merge the aggregated sales into the fact table by key and return the added totals.

        Raises ``IntegrityError`` if a row written by this load violates a constraint.
        """
        dim_tables = {d: self.draft.table(d.table) for d in DIMENSIONS}
        added = add_fact_partition_columns(
            build_sales_fact(self._feed.accepted, dim_tables), dim_tables[TIME]
        )
        if FACT_TABLE in self.draft:
            added = stage(added)
            merge_keys = [*FACT_PARTITIONS, *FACT_KEY]
            sale_days = dim_tables[TIME].join(
                self._feed.sold_leaves[TIME], TIME.leaf, "left_semi"
            )
            upserted = self.draft.accumulate(
                FACT_TABLE, added, merge_keys, within=sale_days
            )
        else:
            added = upserted = self.draft.append(FACT_TABLE, added, *FACT_LAYOUT)
        self.written[FACT_TABLE] = upserted
        written = Warehouse(**{name: self.written[name] for name in WAREHOUSE_TABLES})
        require_integrity(
            replace(written, **{d.table: dim_tables[d] for d in DIMENSIONS}), written
        )
        return added

    def run(self) -> DataFrame:
        """Run both steps and commit, unless there is nothing to load. Returns the added facts."""
        if self.is_idle():
            return self.draft.table(FACT_TABLE).limit(0)
        self.add_members()
        added = self.add_facts()
        self.draft.commit()
        return added

    def _sold_members(self, dimension: Dimension) -> DataFrame:
        leaf_values = self._feed.sold_leaves[dimension]
        if dimension == TIME:
            return add_calendar(leaf_values)
        return leaf_values.join(self._catalogue.sound(dimension), dimension.leaf)

    def _extend(self, dimension: Dimension, members: DataFrame) -> int:
        """Insert the members missing from the dimension and return its highest ID."""
        if dimension.table in self.draft:
            existing = self.draft.table(dimension.table)
            join_keys = [dimension.leaf]
            if self._follow_master:
                existing = dedup_master_by_name(existing, dimension.leaf, dimension.key)
                join_keys = list(dimension.attributes)
            members = members.join(
                existing.select(*join_keys).distinct(), join_keys, "left_anti"
            )
        first_id = next_free_id(self.draft, dimension)
        new_members = add_surrogate_key(
            members.select(*dimension.attributes),
            [dimension.leaf],
            dimension.key,
            first_id,
        )
        self.draft.declare(dimension.table, new_members.schema)
        if count := new_members.count():
            new_members = self.draft.append(dimension.table, new_members)
        self.written[dimension.table] = new_members
        return first_id + count - 1

    def _quarantine(self) -> None:
        lineage_exprs = (
            (
                column
                if column in self._feed.origins
                else f"CAST(NULL AS {data_type}) AS {column}"
            )
            for column, data_type in _LINEAGE_COLUMN_TYPES.items()
        )
        columns = (*lineage_exprs, "reject_reason", "field_count", *FEED_FIELDS)
        self.draft.append(QUARANTINE, self._feed.rejected.selectExpr(*columns))

    def _enter_rows(self) -> None:
        if "row_id" in self._feed.origins:
            self.draft.append(LOADED_ROWS, self._feed.records.select("row_id"))


def create_empty_draft(spark: SparkSession, root: str) -> Draft:
    """Create an empty draft that replaces everything in ``root`` on commit."""
    draft = Draft(spark, root)
    draft.clear()
    return draft


def begin_refresh(
    records: DataFrame | ValidatedFeed, catalogue: Catalogue, root: str
) -> WarehouseLoad:
    """Start a full refresh of ``root``. Readers see no changes until it is committed.

    Multiple attempts can reuse a feed that was validated against the same catalogue.
    """
    if isinstance(records, ValidatedFeed):
        return WarehouseLoad(
            create_empty_draft(records.accepted.sparkSession, root), records, catalogue
        )
    draft = create_empty_draft(records.sparkSession, root)
    return WarehouseLoad(
        draft, ValidatedFeed(validate_records(records, catalogue)), catalogue
    )


def load_warehouse(
    records: DataFrame | ValidatedFeed, catalogue: Catalogue, root: str
) -> Snapshot:
    """Run a full refresh of the warehouse in ``root`` from the accepted sales in ``records``.

    Nothing is published if the new tables violate a constraint.
    """
    load = begin_refresh(records, catalogue, root)
    load.run()
    return Snapshot(load.draft.spark, root)


def filter_unloaded_records(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the records whose ``row_id`` is not in the published row ledger."""
    if "row_id" not in records.columns:
        raise ValueError("records need a row_id, by which a rerun recognises them")
    if LOADED_ROWS not in snapshot:
        return records
    ledger = filter_to_incoming_range(snapshot.table(LOADED_ROWS), records, "row_id")
    return records.join(ledger, "row_id", "left_anti")


def merge_records(
    records: DataFrame, catalogue: Catalogue, root: str, follow_master: bool = False
) -> DataFrame:
    """Merge the accepted sales into the warehouse in ``root`` and return the added facts.

    Reruns are idempotent: records whose ``row_id`` is in the ledger are skipped, and the ledger is
    updated in the same commit. Nothing is published if an affected row violates a constraint.
    """
    draft = Draft(records.sparkSession, root)
    validated = validate_records(filter_unloaded_records(records, draft), catalogue)
    return WarehouseLoad(
        draft, ValidatedFeed(validated), catalogue, follow_master
    ).run()


def describe_merge(added: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each fact affected by a merge, with the added measures and the resulting totals."""
    deltas = added.withColumnsRenamed(
        {
            "salesunit": "added_units",
            "profit": "added_profit",
            "records": "added_records",
        }
    )
    affected_facts = warehouse.salesfact.join(deltas, [*FACT_PARTITIONS, *FACT_KEY])
    return star_join(replace(warehouse, salesfact=affected_facts)).selectExpr(
        "article",
        "shop",
        "day",
        "IF(records > added_records, 'updated', 'inserted') AS action",
        "added_units",
        "added_profit",
        *MEASURES,
    )
