"""Test the shuffle, write and per-task data footprint of jobs. All test data is synthetic."""

import re
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO

import pyarrow.parquet as pq
import pytest

from starcube import runtime
from starcube.loading import warehouse as loading
from starcube.models import anomalies, restocking
from starcube.operators import root_cause
from starcube.plans.inputs import read_star
from starcube.plans.listing import JOBS
from starcube.sources.publishing import Snapshot
from starcube.sources.tables import read_table, read_warehouse
from starcube.streaming import patterns
from tests import awkward_data, small_chain
from tests.building import make_feed_record, make_star, write_tables
from tests.comparing import collect_sorted_rows

ROWS = 1200


def _get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write skewed tables in small row groups: one shop and one article each have half the facts."""
    days = [date(2023, 1, 1) + timedelta(20 * n) for n in range(31)]
    rows_by_table = awkward_data.tables() | {
        "locationdim": [
            (n, "L", f"R{n % 2}", f"S{n % 5}", f"shop {n % 37}") for n in range(41)
        ],
        "productdim": [
            (n, "C", "F", f"K{n % 3}", Decimal(1), f"item {n % 43}") for n in range(47)
        ],
        "timedim": [
            (n, d, d.month, d.year, (d.month + 2) // 3) for n, d in enumerate(days)
        ],
        "salesfact": [
            (n % 2 * (n % 47), n // 2 % 2 * (n % 41), n % 31, 1, Decimal(n))
            for n in range(ROWS)
        ],
        "feed_rows": [
            make_feed_record(
                n, line_no=n, received_at=datetime(2024, 1, 1) + timedelta(hours=n)
            )
            for n in range(ROWS)
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    for path in (f"{data_dir}/{name}.parquet" for name in ("salesfact", "feed_rows")):
        pq.write_table(pq.read_table(path), path, row_group_size=20)
    return data_dir


@pytest.fixture
def staged(monkeypatch):
    """Return a helper that spies on a module's ``stage`` and records one session's DataFrames."""

    def install_spy(module, session):
        staged_dfs = []

        def stage_spy(df):
            if df.sparkSession is session:
                staged_dfs.append(df)
            return runtime.stage(df)

        monkeypatch.setattr(module, "stage", stage_spy)
        return staged_dfs

    return install_spy


def test_forecast_does_not_materialize_popular_articles_per_shop(spark, staged):
    names = [f"item {n:03}" for n in range(200)]
    facts = [
        {"shop": "wide", "article": a, "salesunit": 900 - 4 * n}
        for n, a in enumerate(names)
    ]
    facts += [{"shop": "narrow", "article": name} for name in names[2::3]]
    staged_dfs = staged(restocking, spark)
    forecast_df = restocking.forecast_leaf_demand(make_star(spark, facts), days=1)
    expected_articles = sorted({*names[2::3], *names[: 2 * len(names[2::3])]})
    assert collect_sorted_rows(
        forecast_df.where("shop = 'narrow'").select("article")
    ) == [(a,) for a in expected_articles]
    assert max(df.count() for df in staged_dfs) == len(facts)


def test_sales_without_matching_returns_are_filtered_before_shuffle(spark):
    key_exprs = ("'shop' AS shop", "string(id) AS article", "0 AS block")
    noon = "TIMESTAMP_NTZ '1970-01-01 12:00:00'"
    spans_df = spark.range(100).selectExpr(
        *key_exprs,
        "1 AS salesunit",
        "2.50 AS profit",
        f"{noon} AS first_sale",
        f"{noon} AS last_sale",
    )
    returns_df = spark.range(99, 101).selectExpr(
        *key_exprs, "-1 AS salesunit", "-2.50 AS profit", f"{noon} AS received_at"
    )
    unmatched_df = patterns._find_unmatched_returns(returns_df, spans_df, 30)
    assert re.search(r"(?s)HashAggregate.*LeftSemi", _get_query_plan(unmatched_df))
    assert collect_sorted_rows(unmatched_df.select("article")) == [("100",)]


@pytest.fixture
def coarse_spark(spark, tables, monkeypatch):
    """Return a session with one task per scan and shuffle, and inflated fact and feed counts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_tasks = max(16, 2 * spark.sparkContext.defaultParallelism)
    large_table_schemas = [
        read_table(spark, tables, name).schema for name in ("salesfact", "feed_rows")
    ]
    dataframe_cls = type(session.range(0))
    original_count = type(session.range(0)).count

    # Other sessions run jobs concurrently, so the shared _ROWS_PER_TASK limit must not be patched.
    def inflated_count(df):
        is_input = df.sparkSession is session and df.schema in large_table_schemas
        return num_tasks * runtime._ROWS_PER_TASK if is_input else original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", inflated_count)
    return session


def _get_writer_task_ids(directory):
    return {path.name.split("-")[1] for path in directory.rglob("*.parquet")}


def _max_rows_per_file(directory):
    return max(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_scoring_does_not_recompute_training_joins(spark, tables):
    scores_df = anomalies.score_suspicious_facts(read_star(spark, tables))
    assert _get_query_plan(scores_df).count("Join ") == 1 and scores_df.count() == ROWS


def test_merge_aggregates_facts_in_parallel(coarse_spark, tables, tmp_path):
    JOBS["merge_feed_into_warehouse"](coarse_spark, tables, str(tmp_path))
    assert len(_get_writer_task_ids(tmp_path / "salesfact")) > 4


def test_merge_report_reads_only_affected_month_partitions(spark, tmp_path):
    rows_by_table = small_chain.MASTER_ROWS | {
        "timedim": [(1, date(2023, 6, 1), 6, 2023, 2)],
        "salesfact": [(1, 1, 1, 1, Decimal(1))],
        "feed_rows": [make_feed_record(1), make_feed_record(2)],
    }
    data_dir = write_tables(tmp_path, rows_by_table)
    output_dir = f"{tmp_path}/out"
    report_df = JOBS["merge_feed_into_warehouse"](spark, data_dir, output_dir)
    fact_files = [file for file in report_df.inputFiles() if "/salesfact/" in file]
    assert fact_files and all("/year=2024/month=1/" in file for file in fact_files)
    assert collect_sorted_rows(report_df.select("action", "salesunit")) == [
        ("inserted", 2)
    ]
    assert JOBS["merge_feed_into_warehouse"](spark, data_dir, output_dir).isEmpty()


def test_split_by_outcome_avoids_task_skew(coarse_spark, tables, tmp_path):
    JOBS["split_rejected_sales"](coarse_spark, tables, f"{tmp_path}/out")
    assert _max_rows_per_file(tmp_path) < ROWS / 4


def test_root_cause_analysis_aggregates_cells_in_parallel(
    coarse_spark, tables, monkeypatch
):
    partition_counts = []

    def checkpoint_spy(df):
        checkpointed_df = runtime.checkpoint(df)
        if df.sparkSession is coarse_spark:
            partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(root_cause, "checkpoint", checkpoint_spy)
    assert JOBS["explain_change_by_drilling"](coarse_spark, tables).count() == 7
    assert partition_counts[0] > 4


def test_refresh_writes_zstd_compressed_facts_in_parallel(
    coarse_spark, tables, tmp_path
):
    JOBS["replace_warehouse_restart"](coarse_spark, tables, str(tmp_path))
    fact_dir = tmp_path / "salesfact"
    codec = (
        pq.read_metadata(next(fact_dir.rglob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
    )
    assert len(_get_writer_task_ids(fact_dir)) > 4 and codec == "ZSTD"


def test_refresh_reads_feed_once_across_attempts(spark, tables, staged, tmp_path):
    staged_dfs = staged(loading, spark)
    JOBS["replace_warehouse_restart"](spark, tables, str(tmp_path))
    feed_files = read_table(spark, tables, "feed_rows").inputFiles()
    assert sum(set(feed_files) <= set(df.inputFiles()) for df in staged_dfs) == 1
    _, members_df = staged_dfs
    assert _get_query_plan(members_df).count("FileScan") == 1
    assert len(list((tmp_path / loading.QUARANTINE).iterdir())) == 3
    assert Snapshot(spark, str(tmp_path)).version == 3


def _make_skewed_ids(spark, count):
    """Return IDs that all fall in one of many partitions, like a scan of one large row group."""
    cores = spark.sparkContext.defaultParallelism
    return spark.range(0, count * cores, numPartitions=cores).where(f"id < {count}")
