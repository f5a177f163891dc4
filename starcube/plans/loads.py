"""Jobs that build, validate and maintain the star schema."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starcube.functions.money import cast_decimals_to_double
from starcube.loading import guarded, maintenance, nightly, retraction, summaries
from starcube.loading import warehouse as loading
from starcube.model import (
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    LOCATION,
    MEASURES,
    PRODUCT,
    SALE_COLUMNS,
    Warehouse,
)
from starcube.operators import (
    cleaning,
    deliveries,
    dimensions,
    history,
    integrity,
    master_data,
)
from starcube.operators.star import star_join
from starcube.plans.inputs import (
    land_feed,
    resolve_output_folder,
    read_catalogue,
    read_files,
    read_records,
    read_sales,
    read_star,
)
from starcube.runtime import run_concurrently, stage, tasks_sized_for
from starcube.sources.publishing import Draft, Snapshot
from starcube.sources.sales_files import land_files, list_sales_files, with_file_id
from starcube.sources.tables import (
    read_master_data,
    read_table,
    read_warehouse,
    write_table,
)


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all known shops, ordered by name."""
    shops = master_data.flatten_locations(read_master_data(spark, data_dir))
    return dimensions.add_surrogate_key(
        shops.select(*LOCATION.attributes), ["shop"], LOCATION.key
    )


def build_location_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the location dimension for shops with accepted sales."""
    shops = dimensions.build_location_dim(read_sales(spark, data_dir))
    return write_table(shops, resolve_output_folder(spark, output))


def build_product_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product dimension for articles with accepted sales, using deterministic keys."""
    articles = dimensions.build_product_dim(read_sales(spark, data_dir))
    return cast_decimals_to_double(
        write_table(articles, resolve_output_folder(spark, output))
    )


def build_time_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the time dimension for days with accepted sales."""
    days = dimensions.build_time_dim(read_sales(spark, data_dir))
    return write_table(days, resolve_output_folder(spark, output))


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted sales by article, shop and day, keyed to newly built dimensions."""
    sales = stage(read_sales(spark, data_dir).select(*SALE_COLUMNS))
    builders = (partial(dimensions.build_dimension, sales, dim) for dim in DIMENSIONS)
    dim_tables = dict(zip(DIMENSIONS, run_concurrently(spark, *builders)))
    return cast_decimals_to_double(dimensions.build_sales_fact(sales, dim_tables))


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's dimension keys in the warehouse and flag whether all were found."""
    dim_tables = dimensions.get_dimension_tables(read_warehouse(spark, data_dir))
    parsed_df = cleaning.parse_sale_date(read_records(spark, data_dir))
    resolved_expr = " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEY)
    keyed_df = dimensions.resolve_foreign_keys(parsed_df, dim_tables)
    return keyed_df.selectExpr("row_id", *FACT_KEY, f"{resolved_expr} AS resolved")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys, distinguishing exact duplicates from conflicting rows."""
    return cast_decimals_to_double(
        integrity.repeated_facts(read_table(spark, data_dir, FACT_TABLE))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and the sales they exclude from reports."""
    return cast_decimals_to_double(
        integrity.check_foreign_keys(read_warehouse(spark, data_dir))
    )


def check_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member names with multiple parents, which a drill-down report would merge."""
    return integrity.check_hierarchies(read_warehouse(spark, data_dir))


def reconcile_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose rows differ between the legacy and current fact tables."""
    legacy, stored = (
        read_table(spark, data_dir, name) for name in ("legacyfact", FACT_TABLE)
    )
    return cast_decimals_to_double(integrity.reconcile_facts(legacy, stored))


def load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed files into a new, validated warehouse and return its star join."""
    feed_dir = land_feed(spark, data_dir)
    master = read_master_data(spark, data_dir)
    warehouse = nightly.load_folder(
        spark, feed_dir, master, resolve_output_folder(spark, output)
    )
    return cast_decimals_to_double(
        star_join(warehouse).select(*FACT_KEY, *SALE_COLUMNS)
    )


def replace_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the four stored tables in one commit and return their control totals."""
    stored = read_warehouse(spark, data_dir)
    root = resolve_output_folder(spark, output)
    published = loading.warehouse_from_snapshot(loading.replace_warehouse(stored, root))
    return cast_decimals_to_double(integrity.control_totals(published))


def replace_warehouse_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate restarting an interrupted full refresh and report the published totals per stage.

    The feed is validated once. Each attempt starts from an empty draft and writes its own tables.
    """
    root = resolve_output_folder(spark, output)
    records = read_records(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    stage_totals = []
    with tasks_sized_for(records, read_table(spark, data_dir, FACT_TABLE)):
        feed = loading.ValidatedFeed(cleaning.validate_records(records, catalogue))
        refresh = partial(loading.load_warehouse, feed, catalogue, root)
        stages = {
            "before": partial(
                loading.replace_warehouse, read_warehouse(spark, data_dir), root
            ),
            "stopped": lambda: loading.begin_refresh(
                feed, catalogue, root
            ).add_members(),
            "restarted": refresh,
            "repeated": refresh,
        }
        for name, action in stages.items():
            action()
            totals = integrity.control_totals(loading.open_warehouse(spark, root))
            stage_totals.append(totals.selectExpr(f"'{name}' AS stage", "*"))
    return cast_decimals_to_double(reduce(DataFrame.union, stage_totals))


def _copy_warehouse_if_absent(stored: Warehouse, root: str) -> None:
    """Publish a copy of the stored warehouse, unless a previous run already did."""
    if FACT_TABLE not in Snapshot(stored.salesfact.sparkSession, root):
        loading.replace_warehouse(stored, root)


def merge_feed_into_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's sales into a published copy of the stored warehouse."""
    root = resolve_output_folder(spark, output)
    stored = read_warehouse(spark, data_dir)
    aggregated = replace(stored, salesfact=dimensions.aggregate_facts(stored.salesfact))
    with tasks_sized_for(read_records(spark, data_dir), stored.salesfact):
        catalogue, _ = run_concurrently(
            spark,
            partial(read_catalogue, spark, data_dir),
            partial(_copy_warehouse_if_absent, aggregated, root),
        )
        base_snapshot = Snapshot(spark, root)
        added = loading.merge_records(read_records(spark, data_dir), catalogue, root)
    written_facts = Snapshot(spark, root).written_since(FACT_TABLE, base_snapshot)
    changed = replace(loading.open_warehouse(spark, root), salesfact=written_facts)
    return cast_decimals_to_double(loading.describe_merge(added, changed))


def append_under_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed batches that satisfy the constraints to a copy of the stored warehouse."""
    root = resolve_output_folder(spark, output)
    stored = read_warehouse(spark, data_dir)
    catalogue, _ = run_concurrently(
        spark,
        partial(read_catalogue, spark, data_dir),
        partial(_copy_warehouse_if_absent, stored, root),
    )
    return cast_decimals_to_double(
        guarded.append_batches(read_records(spark, data_dir), catalogue, root)
    )


def retract_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all feed files, then retract those that are duplicates or were encoded as UTF-8."""
    root = resolve_output_folder(spark, output)
    feed_dir = land_feed(spark, data_dir)
    nightly.load_folder(spark, feed_dir, read_master_data(spark, data_dir), root)
    bad_files = deliveries.find_duplicate_or_misencoded_files(
        read_files(spark, data_dir)
    )
    files = with_file_id(list_sales_files(spark, feed_dir)).join(
        bad_files, "file_id", "left_semi"
    )
    return cast_decimals_to_double(
        retraction.retract_files(files.drop("file_id"), root)
    )


def load_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed files to a copy of the stored warehouse and publish its rollup."""
    folder = resolve_output_folder(spark, output)
    feed_dir = f"{folder}/feed"
    root = f"{folder}/warehouse"
    run_concurrently(
        spark,
        partial(land_files, read_files(spark, data_dir), feed_dir),
        partial(_copy_warehouse_if_absent, read_warehouse(spark, data_dir), root),
    )
    master = read_master_data(spark, data_dir)
    return cast_decimals_to_double(
        nightly.load_and_report(spark, feed_dir, master, root, f"{folder}/report")
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the warehouse with deduplicated dimensions and return its re-keyed facts."""
    stored = read_warehouse(spark, data_dir)
    root = resolve_output_folder(spark, output)
    facts = maintenance.compact_warehouse(stored, root).table(FACT_TABLE)
    return cast_decimals_to_double(
        facts.selectExpr(*FACT_KEY, *MEASURES, "records AS source_rows")
    )


def upsert_product_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current master data into a published copy of the product dimension."""
    root = resolve_output_folder(spark, output)
    draft = Draft(spark, root)
    if PRODUCT.table not in draft:
        draft.replace(PRODUCT.table, read_table(spark, data_dir, PRODUCT.table))
        draft.commit()
    articles = master_data.flatten_products(read_master_data(spark, data_dir))
    source = stage(articles.where(master_data.is_valid_member(PRODUCT)))
    return cast_decimals_to_double(maintenance.upsert_dimension(source, PRODUCT, root))


def location_dim_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each shop's location history, up to and including the current master data."""
    shops = master_data.flatten_locations(read_master_data(spark, data_dir))
    versions = history.build_location_dim_history(
        read_table(spark, data_dir, LOCATION.table),
        shops.where(master_data.is_valid_member(LOCATION)),
    )
    return write_table(versions, resolve_output_folder(spark, output))


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the monthly summary if it is missing, then apply the feed in quarterly increments."""
    root = resolve_output_folder(spark, output)
    if summaries.MONTHLY_SUMMARY not in Snapshot(spark, root):
        summaries.build_monthly_summary(read_star(spark, data_dir), root)
    refreshed = summaries.apply_quarterly_increments(read_sales(spark, data_dir), root)
    return cast_decimals_to_double(refreshed.table(summaries.MONTHLY_SUMMARY))
