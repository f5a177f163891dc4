"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from starcube.loading.warehouse import replace_warehouse, warehouse_from_snapshot
from starcube.model import LOCATION, PRODUCT, Warehouse
from starcube.operators import (
    history,
    spelling,
)
from starcube.operators.star import star_join
from starcube.plans.listing import JOBS
from starcube.runtime import stage
from starcube.sources.tables import read_warehouse
from tests.building import make_input_table
from tests.comparing import collect_sorted_rows


def _get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def skewed(sliced_spark):
    """A warehouse with a third of its facts in one shop and automatic broadcast joins disabled."""
    session = sliced_spark
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")

    def make_table(num_rows, *columns):
        return stage(session.range(num_rows).selectExpr(*columns))

    def make_level_exprs(*levels):
        return (f"string(id) AS {level}" for level in levels)

    return Warehouse(
        productdim=make_table(
            900, "id AS productid", "1.00 AS price", *make_level_exprs(*PRODUCT.levels)
        ),
        locationdim=make_table(
            900, "id AS locationid", *make_level_exprs(*LOCATION.levels)
        ),
        timedim=make_table(
            900, "id AS timeid", "date_from_unix_date(id) AS day", "year(day) AS year"
        ),
        salesfact=make_table(
            60_000,
            "pmod(xxhash64(id), 900) AS productid",
            "IF(pmod(id, 3) = 0, 0, pmod(id, 899)) AS locationid",
            "pmod(hash(id), 900L) AS timeid",
            "hash(id) AS salesunit",
            "decimal(hash(-id)) AS profit",
        ),
    )


def _make_feed_records(warehouse):
    return stage(
        star_join(warehouse).selectExpr(
            "shop",
            "article",
            "day",
            "5 AS field_count",
            "'1.1.2024' AS date_raw",
            "string(salesunit) AS units_raw",
            "string(profit) AS profit_raw",
        )
    )


def _make_feed_files(warehouse):
    content_expr = "binary(string(locationid)) AS content"
    columns = ("salesunit AS file_id", "timeid AS received_at", content_expr)
    return warehouse.salesfact.selectExpr(*columns)


def _make_location_row_per_fact(warehouse):
    return stage(
        star_join(warehouse).selectExpr("salesunit AS locationid", *LOCATION.levels)
    )


@pytest.fixture
def largest_shares(monkeypatch):
    """Spy on a function and record the fraction of rows in each result's largest partition."""

    def install_spy(module, name):
        shares, original = [], getattr(module, name)

        def spy(*args):
            df = original(*args)
            if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
                partition_ids = df.select(
                    F.spark_partition_id(), F.hash("*")
                ).toArrow()[0]
                shares.append(
                    partition_ids.to_pandas().value_counts(normalize=True).max()
                )
            return df

        monkeypatch.setattr(module, name, spy)
        return shares

    return install_spy


def test_edit_distance_join_avoids_skew_on_common_prefix(skewed, largest_shares):
    session = skewed.salesfact.sparkSession
    shares = largest_shares(spelling, "meet_in_buckets")
    name_expr = "'Markenartikel ' || left(md5(string(id)), 7) AS name"
    queries_df = session.range(20_000).selectExpr(name_expr)
    matches_df = spelling.match_names_by_edit_distance(
        queries_df, queries_df.limit(3), max_edits=1
    )
    assert matches_df.count() == 3 and shares[0] < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "abc_classification",
        "crosstab_report",
        "dormant_articles",
        "enrich_accepted_sales",
        "hierarchy_share_of_parent",
        "match_returns_to_sales",
        "moving_totals",
        "scan_sales_csv",
        "shop_sales_gaps",
        "suggest_article_matches",
        "units_by_state_article",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_global_windows(spark, data_dirs, name):
    plan = _get_query_plan(JOBS[name](spark, data_dirs["small"]))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_validation_against_small_catalogue_avoids_shuffle(spark, data_dirs):
    plan = _get_query_plan(JOBS["enrich_accepted_sales"](spark, data_dirs["medium"]))
    assert "hashpartitioning" not in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dirs):
    plan = _get_query_plan(
        JOBS["top_articles_per_state_quarter"](spark, data_dirs["small"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_location_history_versions_span_id_blocks(spark):
    region_by_id = {
        1: "A",
        999_999: "B",
        1_000_000: "B",
        5_000_000: "B",
        5_000_001: "A",
        9 * 10**9: "A",
    }
    rows = [
        (locationid, "L", region, "S", "shop")
        for locationid, region in region_by_id.items()
    ]
    locations_df = make_input_table(spark, "locationdim", rows)
    versions_df = history.build_location_dim_history(
        locations_df, locations_df.where("locationid = 1")
    )
    assert collect_sorted_rows(versions_df.drop("shop", "land", "state")) == [
        (1, "A", 1, 1, False),
        (2, "B", 999_999, 5_000_000, False),
        (3, "A", 5_000_001, 9 * 10**9, True),
    ]


def test_location_history_avoids_skew_for_shop_with_many_versions(skewed):
    locations_df = skewed.salesfact.sparkSession.range(30_000).selectExpr(
        "id AS locationid",
        "'L' AS land",
        "string(id div 3 % 2) AS region",
        "'S' AS state",
        "'busy' AS shop",
    )
    versions_df = history.build_location_dim_history(
        locations_df, locations_df.where("locationid = 29999")
    )
    assert collect_sorted_rows(versions_df.drop("shop", "land", "state")) == [
        (n + 1, str(n % 2), 3 * n, 3 * n + 2, n == 9_999) for n in range(10_000)
    ]
    partition_ids = versions_df.select(F.spark_partition_id(), F.hash("*")).toArrow()[0]
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 0.2
