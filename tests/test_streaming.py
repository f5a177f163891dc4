"""Tests for streaming jobs, restarted from their checkpoints for each manually ordered input batch."""

import gzip
import inspect
import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from starcube.loading.warehouse import QUARANTINE
from starcube.model import START, Warehouse
from starcube.sources.publishing import Snapshot
from starcube.sources.tables import SCHEMAS
from starcube.streaming import patterns, reports
from tests.building import make_feed_record, make_input_table
from tests.comparing import collect_sorted_rows


def _timestamp_after(days, microseconds=0):
    return datetime(2024, 1, 25) + timedelta(days, microseconds=microseconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends source rows, runs a job on all available data and returns a snapshot."""

    def run_job(job, rows, table="feed_rows"):
        source_dir = f"{tmp_path}/inbox"
        root = f"{tmp_path}/root"
        if rows:
            make_input_table(spark, table, rows).coalesce(1).write.mode(
                "append"
            ).parquet(source_dir)
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)
        job(stream_df, root=root).trigger(availableNow=True).start().awaitTermination()
        return Snapshot(spark, root)

    return run_job


def _simulate_crash_before_checkpoint_commit(root):
    """Simulate a crash after a micro-batch is published but before its checkpoint commit is written."""
    commits_dir = root / "_stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_replayed_micro_batch_is_not_double_counted_in_state(
    deliver, chain_catalogue, tmp_path
):
    job = partial(reports.monitor_rejects, catalogue=chain_catalogue)
    snapshot = deliver(
        job, [make_feed_record(i) for i in range(9)] + [make_feed_record(9, shop="?")]
    )
    assert collect_sorted_rows(snapshot.table(reports.DAILY_QUALITY)) == [
        (date(2024, 1, 1), 10, 1, 0.1, "unknown_shop", False)
    ]
    _simulate_crash_before_checkpoint_commit(tmp_path / "root")
    snapshot = deliver(job, [make_feed_record(10, date_raw="")])
    assert collect_sorted_rows(snapshot.table(reports.DAILY_QUALITY)) == [
        (date(2024, 1, 1), 11, 2, 2 / 11, "bad_date", True)
    ]


def test_rollup_is_complete_after_each_micro_batch(spark, deliver):
    table_rows = {
        "productdim": [(1, "C", "F", "K", Decimal(1), "a")],
        "locationdim": [(1, "L", "R", "S", "s"), (2, "M", "R", "S", "t")],
        "timedim": [(1, date(2024, 1, 1), 1, 2024, 1)],
        "salesfact": [],
    }
    warehouse = Warehouse(
        **{
            name: make_input_table(spark, name, rows)
            for name, rows in table_rows.items()
        }
    )
    job = partial(reports.maintain_rollup, warehouse=warehouse, position=START)

    def ingest_and_get_units(*location_ids):
        facts = [(1, location_id, 1, 1, Decimal(1)) for location_id in location_ids]
        rollup_df = (
            deliver(job, facts, "salesfact")
            .table(reports.ROLLUP)
            .where("grouping_id >= 3")
        )
        return dict(collect_sorted_rows(rollup_df.select("land", "total_units")))

    assert ingest_and_get_units(1, 1, 99) == {"L": 2, None: 2}
    assert ingest_and_get_units(1, 2) == {"L": 3, "M": 1, None: 4}


def test_return_promotes_unranked_article_into_top_n(deliver, chain_catalogue):
    job = partial(
        reports.track_trending_articles, catalogue=chain_catalogue, weeks=2, places=1
    )
    deliver(
        job,
        [
            make_feed_record(1, units_raw="5"),
            make_feed_record(2, article="Kocher C", units_raw="4"),
        ],
    )
    snapshot = deliver(job, [make_feed_record(3, units_raw="-2", date_raw="14.1.2024")])
    assert collect_sorted_rows(
        snapshot.table(reports.TRENDING).where("category = 'Elektronik'")
    ) == [
        (date(2023, 12, 25), "Elektronik", 1, "Radio A", 5),
        (date(2024, 1, 1), "Elektronik", 1, "Radio A", 3),
        (date(2024, 1, 8), "Elektronik", 1, "Radio A", -2),
    ]
    deliver(job, [make_feed_record(4, article="Radio;B", units_raw="2")])
    snapshot = deliver(job, [make_feed_record(5, units_raw="-2")])
    top_articles_df = snapshot.table(reports.TRENDING).where(
        "window_start = '2024-01-01'"
    )
    assert collect_sorted_rows(top_articles_df.select("article", "units")) == [
        ("Kocher C", 4),
        ("Radio;B", 2),
    ]


def test_late_record_merges_two_runs_at_exactly_72_hours(deliver):
    def ingest_and_get_runs(*timestamps):
        rows = [make_feed_record(0, received_at=ts) for ts in timestamps]
        runs_df = deliver(patterns.track_delivery_runs, rows).table(
            patterns.DELIVERY_RUNS
        )
        return collect_sorted_rows(runs_df.select("run_start", "run_end", "records"))

    starts = [
        _timestamp_after(4),
        _timestamp_after(10),
        _timestamp_after(13, microseconds=1),
    ]
    assert ingest_and_get_runs(*starts) == [(ts, ts, 1) for ts in starts]
    assert ingest_and_get_runs(_timestamp_after(7)) == [
        (starts[0], starts[1], 3),
        (starts[2], starts[2], 1),
    ]


def test_late_arriving_sale_clears_unmatched_return_flag(deliver):
    def ingest_and_get_flagged_ids(*rows):
        snapshot = deliver(patterns.flag_unmatched_returns, rows)
        return {
            row.row_id for row in snapshot.table(patterns.UNMATCHED_RETURNS).collect()
        }

    def make_return(row_id, received_at):
        return make_feed_record(
            row_id, received_at=received_at, units_raw="-1", profit_raw="-20"
        )

    timestamps = [
        _timestamp_after(0, -1),
        _timestamp_after(0),
        _timestamp_after(30),
        _timestamp_after(30, 1),
    ]
    assert ingest_and_get_flagged_ids(*map(make_return, range(4), timestamps)) == {
        0,
        1,
        2,
        3,
    }
    assert ingest_and_get_flagged_ids(
        make_feed_record(4, received_at=_timestamp_after(0))
    ) == {0, 3}
    assert ingest_and_get_flagged_ids(
        make_return(5, _timestamp_after(29)), make_return(6, _timestamp_after(31))
    ) == {0, 3, 6}
