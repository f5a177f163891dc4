"""Test SimHash grouping against a reference hash and an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starcube.llm import jobs
from starcube.llm.components import label_components
from starcube.llm.simhash import (
    add_simhash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparing import collect_sorted_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_clutter,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def fingerprint_of(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    return values[np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)].tolist()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(session):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "a b c d",
        "É é É",
        generate_text(0, 250_000),
    ]
    actual = (
        add_simhash(make_documents(session, enumerate(texts)))
        .select("fingerprint")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"blocks": 4, "bucket_size": 24}], ids=["usual", "crowded"]
)
def test_spanning_edges_yield_same_components_as_all_pairs(session, sizes):
    rng, fingerprints = random.Random(0), {0, 7, 15 << 60, 2**64 - 1}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 4]))
            )
            fingerprints.add(fingerprint)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    fingerprints |= {
        center ^ sum(1 << b for b in rng.sample(variable_bits, 5)) for _ in range(400)
    }

    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    actual = find_spanning_edges(
        make_documents(session, signed_rows, "fingerprint long"), **sizes
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in actual]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_labels_components_across_tasks(session):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    rng.shuffle(edges)
    labels = collect_sorted_rows(
        label_components(
            make_documents(session, edges, "a long, b long"), task_links=40
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and find_connected_components(
        nodes, labels
    ) == find_connected_components(nodes, edges)
    assert len({label for _, label in labels}) == len(
        set(find_connected_components(nodes, edges).values())
    )


def test_handles_duplicates_null_ids_and_extra_columns(session):
    text = generate_text(1, 2_000)
    rows = [(i, text) for i in range(10, 400)] + [
        (5, text + " More."),
        (5, text + " More."),
    ]
    rows += [
        (1, None),
        (2, " "),
        (3, generate_text(2, 50)),
        (None, text),
        (None, generate_text(3, 50)),
    ]
    df = add_conflicting_columns(
        make_documents(session, rows), "fingerprint", "component_id"
    )
    expected = [(i, 5) for i in range(10, 400)] + [
        (5, 5),
        (5, 5),
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    groups_df = find_near_duplicate_groups(df).select("doc_id", "component_id")
    assert collect_sorted_rows(groups_df) == sorted_rows(
        [*expected, (None, 5), (None, None)]
    )

    deduplicated = drop_near_duplicates(df).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 0, 1, 3, 5]
    assert all(keeps_clutter(row) and row.fingerprint == "kept" for row in deduplicated)


def test_empty_input_returns_no_rows(session):
    assert find_near_duplicate_groups(make_documents(session, [])).collect() == []


def test_job_matches_all_pairs_comparison(session, sample_dir, sample_tables):
    texts = sample_tables.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall()
    fingerprints = {doc_id: fingerprint_of(text) for doc_id, text in texts}
    min_doc_ids = {value: doc_id for doc_id, value in reversed(fingerprints.items())}
    components = find_connected_components(
        min_doc_ids, find_near_duplicate_pairs(min_doc_ids)
    )
    expected = [
        (i, f"{f:016x}", min(map(min_doc_ids.get, components[f])))
        for i, f in fingerprints.items()
    ]
    assert collect_sorted_rows(jobs.simhash_groups(session, sample_dir)) == expected
