"""Check that commits are atomic and that changes rewrite only the affected partition folders."""

import pytest

from starcube.loading.maintenance import consolidate_tables
from starcube.runtime import create_small_df
from starcube.sources.publishing import ConcurrentCommitError, Draft, Snapshot
from tests.comparing import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "year int, name string, units bigint"
    )


@pytest.fixture
def root(spark, tmp_path, rows):
    draft = Draft(spark, str(tmp_path))
    initial_df = rows((2023, "a", 1), (2024, "a", 2), (2024, "b", 3), (None, "c", 4))
    draft.replace("t", initial_df, ["year"])
    draft.commit()
    return str(tmp_path)


def _get_rewritten_partitions(before, after):
    removed_folders = set(before.folders("t")) - set(after.folders("t"))
    return {folder.partition("/")[2] for folder in removed_folders}


def test_readers_have_snapshot_isolation(spark, root, rows):
    draft = Draft(spark, root)
    draft.replace("t", rows((1, "new", 1)))
    draft.replace("u", rows())
    draft.progress["step"] = 1
    reader = Snapshot(spark, root)
    assert "u" not in reader and reader.progress == {}

    committed = draft.commit()
    assert reader.table("t").count() == 4
    assert collect_sorted_rows(committed.table("t")) == [(1, "new", 1)]
    assert committed.table("u").count() == 0 and committed.progress == {"step": 1}


def test_second_concurrent_commit_is_rejected(spark, root, rows):
    slow_writer = Draft(spark, root)
    fast_writer = Draft(spark, root)
    fast_writer.append("t", rows((1, "fast", 1)))
    fast_writer.commit()
    slow_writer.clear()
    with pytest.raises(ConcurrentCommitError):
        slow_writer.commit()
    assert Snapshot(spark, root).table("t").count() == 5


def test_accumulate_rewrites_only_partitions_with_matching_keys(spark, root, rows):
    before = Snapshot(spark, root)
    draft = Draft(spark, root)
    draft.accumulate("t", rows((2024, "a", -2), (2023, "z", 9)), ["year", "name"])
    after = draft.commit()
    assert _get_rewritten_partitions(before, after) == {"year=2024"}
    assert collect_sorted_rows(after.table("t")) == [
        (2023, "a", 1),
        (2023, "z", 9),
        (2024, "a", 0),
        (2024, "b", 3),
        (None, "c", 4),
    ]


def test_remove_prunes_partitions_without_evaluating_keys(spark, root, rows):
    failing_keys_df = spark.range(1).selectExpr(
        "int(raise_error('the keys were read')) AS year"
    )
    assert (
        Draft(spark, root)
        .remove("t", failing_keys_df, within=rows((1999, "", 0)))
        .isEmpty()
    )


def test_upsert_moves_row_and_drops_empty_partition(spark, root, rows):
    draft = Draft(spark, root)
    draft.upsert("t", rows((2025, "c", 7)), ["name"])
    after = draft.commit()
    assert collect_sorted_rows(after.table("t").where("name = 'c'")) == [(2025, "c", 7)]
    assert len(after.folders("t")) == 3


def test_snapshot_reads_only_matching_partitions(spark, root, rows):
    pruned_df = Snapshot(spark, root).matching("t", rows((2023, "", 0), (1999, "", 0)))
    assert (
        collect_sorted_rows(pruned_df) == [(2023, "a", 1)]
        and len(pruned_df.inputFiles()) == 1
    )


def test_compaction_merges_fragmented_partitions_and_leaves_old_folders_unused(
    spark, root, rows
):
    draft = Draft(spark, root)
    for name in ("t", "u", "u"):
        draft.append(name, rows((2024, "z", 5)))
    before = draft.commit()
    assert before.unused_folders() == []

    after = consolidate_tables(spark, root)
    assert _get_rewritten_partitions(before, after) == {"year=2024"}
    assert (len(after.folders("t")), len(after.folders("u"))) == (3, 1)
    assert all(
        collect_sorted_rows(after.table(name))
        == collect_sorted_rows(before.table(name))
        for name in before
    )
    assert [folder.split("/")[-2] for folder in after.unused_folders()] == [
        "t",
        "u",
        "u",
    ]


def test_missing_table_and_non_integer_partition_column_raise_clear_errors(
    spark, root, rows
):
    with pytest.raises(LookupError, match="no table 'missing'"):
        Snapshot(spark, root).table("missing")
    with pytest.raises(ValueError, match="whole numbers"):
        Draft(spark, root).replace("u", rows(), ["name"])
