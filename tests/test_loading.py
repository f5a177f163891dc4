"""Tests for loading the small chain's feed and for warehouse merges, compaction and summaries."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starcube.loading import guarded, maintenance, summaries
from starcube.loading import warehouse as loading
from starcube.model import PRODUCT, Warehouse
from starcube.operators.cleaning import get_accepted_sales, validate_records
from starcube.operators.master_data import Catalogue, flatten_locations
from starcube.operators.star import star_join
from starcube.runtime import stage
from starcube.sources.publishing import Snapshot
from tests.building import make_feed_record, make_input_table
from tests.comparing import collect_sorted_rows

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def stored(spark):
    """A warehouse with duplicate, stale dimension rows and an orphan fact on the next free IDs."""
    radio = ("Elektronik", "Audio", "Radios", Decimal(18), "Radio A")
    berlin = ("Deutschland", "Mitte", "Berlin", "Shop Berlin")
    rows_by_table = {
        "productdim": [(1, *radio), (2, *radio)],
        "locationdim": [(1, *berlin)],
        "timedim": [(1, date(2023, 6, 1), 6, 2023, 2), (2, NEW_YEAR, 1, 2024, 1)],
        "salesfact": [
            (1, 1, 1, 1, Decimal(18)),
            (1, 1, 2, 2, Decimal(36)),
            (2, 1, 2, 3, Decimal(54)),
            (3, 2, 3, 100, Decimal(1000)),
        ],
    }
    return Warehouse(
        **{
            name: make_input_table(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
    )


@pytest.fixture
def root(stored, tmp_path):
    loading.replace_warehouse(stored, str(tmp_path / "warehouse"))
    return str(tmp_path / "warehouse")


@pytest.fixture
def records(spark):
    rows = [
        make_feed_record(1),
        make_feed_record(2, shop="Shop Bonn", article="Kocher C", date_raw="2.1.2024"),
        make_feed_record(3, units_raw="x"),
    ]
    return make_input_table(spark, "feed_rows", rows)


def test_joining_cities_on_wrong_key_drops_bonn(chain_master):
    correct_df = flatten_locations(chain_master)
    wrong_key_df = flatten_locations(chain_master, "stadtid")
    assert collect_sorted_rows(correct_df.subtract(wrong_key_df).select("shop")) == [
        ("Shop Bonn",)
    ]


def test_merge_upserts_records_idempotently(spark, records, chain_catalogue, root):
    june_folders = [
        f for f in Snapshot(spark, root).folders("salesfact") if f.endswith("month=6")
    ]
    added_df = loading.merge_records(records, chain_catalogue, root)
    merged = loading.open_warehouse(spark, root)
    assert collect_sorted_rows(loading.describe_merge(added_df, merged)) == [
        ("Kocher C", "Shop Bonn", date(2024, 1, 2), "inserted", 1, 20, 1, 20),
        ("Radio A", "Shop Berlin", NEW_YEAR, "updated", 1, 20, 4, 74),
    ]
    assert collect_sorted_rows(merged.locationdim.select("locationid", "region")) == [
        (1, "Mitte"),
        (3, "West"),
    ]
    assert june_folders and set(june_folders) <= set(
        Snapshot(spark, root).folders("salesfact")
    )

    assert loading.merge_records(records, chain_catalogue, root).isEmpty()
    assert Snapshot(spark, root).version == 2

    overlapping_df = records.union(
        make_input_table(spark, "feed_rows", [make_feed_record(4)])
    )
    loading.merge_records(overlapping_df, chain_catalogue, root)
    facts_df = loading.open_warehouse(spark, root).salesfact
    assert collect_sorted_rows(facts_df.select("salesunit")) == [
        (1,),
        (1,),
        (2,),
        (5,),
        (100,),
    ]
    assert Snapshot(spark, root).table(loading.QUARANTINE).count() == 1


def test_merge_matches_facts_when_time_dimension_has_duplicate_dates(
    spark, stored, chain_catalogue, tmp_path
):
    # Synthetic data: one date has two IDs (one with a null month), and a feed record is duplicated.
    time_rows = [
        (1, NEW_YEAR, None, None, 1),
        (2, NEW_YEAR, 12, 2023, 4),
        (3, None, 1, 2024, 1),
    ]
    feed_df = make_input_table(
        spark,
        "feed_rows",
        [*[make_feed_record(1)] * 2, make_feed_record(2, date_raw=None)],
    )
    root = str(tmp_path)
    warehouse = replace(stored, timedim=make_input_table(spark, "timedim", time_rows))
    before = loading.replace_warehouse(warehouse, root)
    added_df = loading.merge_records(feed_df, chain_catalogue, root)
    merged = loading.open_warehouse(spark, root)
    for facts_df in (
        Snapshot(spark, root).written_since("salesfact", before),
        merged.salesfact,
    ):
        report_df = loading.describe_merge(
            added_df, replace(merged, salesfact=facts_df)
        )
        assert collect_sorted_rows(report_df) == [
            ("Radio A", "Shop Berlin", NEW_YEAR, "updated", 2, 40, 5, 94)
        ]


def test_merge_requires_row_id_column(records, chain_catalogue, root):
    with pytest.raises(ValueError, match="row_id"):
        loading.merge_records(records.drop("row_id"), chain_catalogue, root)


def test_late_arriving_sale_rewrites_one_file_in_month_partition(
    sliced_spark, stored, chain_master, tmp_path
):
    time_rows = [(n, NEW_YEAR + timedelta(n), 1, 2024, 1) for n in range(24)]
    fact_rows = [
        (product_id, 1, n, 1, Decimal(1)) for n in range(24) for product_id in (1, 2)
    ]
    tables = {name: df.collect() for name, df in stored.tables().items()}
    tables |= {"timedim": time_rows, "salesfact": fact_rows}
    warehouse = Warehouse(
        **{name: make_input_table(sliced_spark, name, tables[name]) for name in tables}
    )
    files_before = set(
        loading.replace_warehouse(warehouse, str(tmp_path))
        .table("salesfact")
        .inputFiles()
    )

    late_df = make_input_table(
        sliced_spark, "feed_rows", [make_feed_record(1, date_raw="11.1.2024")]
    )
    loading.merge_records(late_df, Catalogue.of(chain_master), str(tmp_path))
    merged_df = loading.open_warehouse(sliced_spark, str(tmp_path)).salesfact
    assert (
        len(files_before) == 8 and len(files_before - set(merged_df.inputFiles())) == 1
    )
    assert collect_sorted_rows(merged_df.groupBy("salesunit").count()) == [
        (1, 47),
        (2, 1),
    ]


def test_primary_key_conflict_rejects_entire_batch(spark, chain_catalogue, root):
    rows = [
        make_feed_record(1),
        make_feed_record(2, article="Kocher C"),
        make_feed_record(3, units_raw="x"),
    ]
    rows += [
        make_feed_record(row_id, batch_id=2, shop="Shop Bonn") for row_id in (4, 5)
    ]
    before = loading.open_warehouse(spark, root)
    batch_status_df = guarded.append_batches(
        make_input_table(spark, "feed_rows", rows), chain_catalogue, root
    )
    assert collect_sorted_rows(batch_status_df) == [
        (1, 2, 0, 0, 1, "refused", 0, 0),
        (2, 2, 0, 0, 0, "appended", 2, 40),
    ]

    after = loading.open_warehouse(spark, root)
    assert set(before.salesfact.inputFiles()) < set(after.salesfact.inputFiles())
    assert collect_sorted_rows(after.salesfact.subtract(before.salesfact)) == [
        (2, 3, 2, 2, 40, 2, 2024, 1)
    ]
    assert collect_sorted_rows(after.productdim) == collect_sorted_rows(
        before.productdim
    )
    reasons_df = Snapshot(spark, root).table(loading.QUARANTINE).select("reject_reason")
    assert collect_sorted_rows(reasons_df) == [
        ("bad_units",),
        *[("refused_batch: primary_key",)] * 2,
    ]


def test_conflict_check_only_covers_sales_with_existing_dimension_keys(
    spark, stored, chain_catalogue, tmp_path, monkeypatch
):
    row_counts = []

    def stage_spy(df):
        staged_df = stage(df)
        if df.sparkSession is spark and PRODUCT.key in df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    # Synthetic data: one feed record and all facts are duplicated, and some values are null.
    rows = [
        make_feed_record(1),
        make_feed_record(1),
        make_feed_record(2, batch_id=None),
    ]
    rows += [
        make_feed_record(3, batch_id=2, date_raw="2.1.2024"),
        make_feed_record(4, batch_id=2, shop=None),
    ]
    rows += [make_feed_record(5, batch_id=3, units_raw=None)]
    warehouse = replace(stored, salesfact=stored.salesfact.union(stored.salesfact))
    loading.replace_warehouse(warehouse, str(tmp_path))
    monkeypatch.setattr(guarded, "stage", stage_spy)
    feed_df = make_input_table(spark, "feed_rows", rows)
    assert collect_sorted_rows(
        guarded.append_batches(feed_df, chain_catalogue, str(tmp_path))
    ) == [
        (1, 2, 0, 0, 2, "refused", 0, 0),
        (2, 1, 0, 0, 0, "appended", 1, 20),
        (3, 0, 0, 0, 0, "appended", 0, 0),
        (None, 1, 0, 0, 1, "refused", 0, 0),
    ]
    assert row_counts == [3]


def test_summary_includes_late_rows_for_processed_quarter(
    spark, chain_catalogue, tmp_path
):
    rows = [
        make_feed_record(1),
        make_feed_record(2, received_at=datetime(2024, 2, 1), units_raw="9"),
    ]
    for received_rows in (rows[:1], rows, rows):
        sales_df = get_accepted_sales(
            make_input_table(spark, "feed_rows", received_rows), chain_catalogue
        )
        snapshot = summaries.apply_quarterly_increments(sales_df, str(tmp_path))
    totals_df = snapshot.table(summaries.MONTHLY_SUMMARY).select(
        "total_units", "feed_records"
    )
    assert collect_sorted_rows(totals_df) == [(10, 2)] and snapshot.version == 2


def test_dimension_upsert_is_idempotent(chain_catalogue, root):
    def upsert():
        changes_df = maintenance.upsert_dimension(
            chain_catalogue.sound(PRODUCT), PRODUCT, root
        )
        return collect_sorted_rows(changes_df.select("productid", "price", "action"))

    assert upsert() == [
        (1, 20, "updated"),
        (2, 20, "updated"),
        (4, 16, "inserted"),
        (5, 35, "inserted"),
    ]
    assert {action for _, _, action in upsert()} == {"unchanged"}


def test_increment_is_idempotent_and_rewrites_only_affected_months(
    stored, records, chain_catalogue, tmp_path
):
    root, spark = str(tmp_path), records.sparkSession
    before = summaries.build_monthly_summary(star_join(stored), root)
    for _ in range(2):
        summaries.apply_increment(get_accepted_sales(records, chain_catalogue), root)
    after = Snapshot(spark, root)
    table_name = summaries.MONTHLY_SUMMARY
    assert collect_sorted_rows(after.table(table_name)) == [
        ("Shop Berlin", "Elektronik", 2023, 6, 1, 18, 0),
        ("Shop Berlin", "Elektronik", 2024, 1, 6, 110, 1),
        ("Shop Bonn", "Haushalt", 2024, 1, 1, 20, 1),
    ]
    [unchanged_folder] = set(before.folders(table_name)) & set(
        after.folders(table_name)
    )
    assert unchanged_folder.endswith("year=2023/month=6")
