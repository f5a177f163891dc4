"""Check edit-distance joins, connected components and basket analysis against brute force."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from starcube.operators.baskets import find_frequent_class_sets
from starcube.operators.components import connected_components
from starcube.operators.spelling import (
    match_names_by_edit_distance,
    build_one_edit_edges,
)
from starcube.runtime import create_small_df
from tests.building import make_star
from tests.comparing import collect_sorted_rows
from tests.naive import find_connected_components, edit_distance


def _generate_names(seed, count, prefix=""):
    rng = random.Random(seed)
    suffixes = ("".join(rng.choices("aß😀", k=rng.randrange(8))) for _ in range(count))
    return sorted({prefix + suffix for suffix in suffixes})


@pytest.mark.parametrize(
    ("max_edits", "comparisons"), [(1, 200), (2, 200), (2, 1), (3, 4)]
)
def test_edit_distance_join_finds_all_matches_regardless_of_bucket_splits(
    spark, max_edits, comparisons
):
    queries = (
        _generate_names(1, 120)
        + _generate_names(2, 40, "Marke ")
        + _generate_names(3, 20, "Mrke ")
    )
    candidates = _generate_names(4, 120) + _generate_names(5, 40, "Marke ")
    input_dfs = (
        create_small_df(spark, list(zip(names)), "name string")
        for names in (queries, candidates)
    )
    pairs = (
        (a, b, edit_distance(a, b, max_edits)) for a in queries for b in candidates
    )
    expected = sorted(pair for pair in pairs if pair[2] <= max_edits)
    assert (
        collect_sorted_rows(
            match_names_by_edit_distance(*input_dfs, max_edits, comparisons)
        )
        == expected
    )


def test_one_edit_edges_are_valid_and_preserve_connected_components(spark):
    names = _generate_names(6, 90)
    nodes_df = create_small_df(spark, list(enumerate(names)), "node int, name string")
    edges = collect_sorted_rows(build_one_edit_edges(nodes_df))
    pairs = itertools.combinations(range(len(names)), 2)
    valid_edges = {
        (a, b) for a, b in pairs if edit_distance(names[a], names[b], 1) == 1
    }
    assert set(edges) <= valid_edges and find_connected_components(
        edges
    ) == find_connected_components(valid_edges)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    labels_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert find_connected_components(
        collect_sorted_rows(labels_df)
    ) == find_connected_components(edges)
    assert labels_df.select("component").distinct().count() == len(
        find_connected_components(edges)
    )


@pytest.mark.parametrize("block_cells", [10**6, 30])
def test_blockwise_itemset_counts_match_brute_force(sliced_spark, block_cells):
    rng = random.Random(8)
    classes = ["", "Ａ", "😀", *"abcdefghi"]
    baskets = [sorted(rng.sample(classes, rng.choice([1, 2, 5]))) for _ in range(78)]
    baskets += [sorted(classes), ["rare"]]
    facts = [
        {"class": name, "day": date(2023, 1, 1) + timedelta(index)}
        for index, basket in enumerate(baskets)
        for name in basket * 2
    ]
    counts = Counter(
        s for b in baskets for size in (2, 3) for s in itertools.combinations(b, size)
    )
    itemsets_df = find_frequent_class_sets(
        make_star(sliced_spark, facts), 20, block_cells
    )
    assert {row[:3]: row[3] for row in collect_sorted_rows(itemsets_df)} == {
        (*itemset, None)[:3]: count for itemset, count in counts.items() if count >= 4
    }


def test_frequent_itemsets_with_high_class_cardinality(spark):
    facts = [{"shop": str(n // 3), "class": f"{n:04}"} for n in range(1_200)]
    triples_df = find_frequent_class_sets(make_star(spark, facts)).where(
        "class_c IS NOT NULL"
    )
    assert collect_sorted_rows(triples_df.select("class_a", "class_c")) == [
        (f"{n:04}", f"{n + 2:04}") for n in range(0, 1_200, 3)
    ]
