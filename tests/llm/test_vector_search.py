"""Test exact top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.llm import jobs, statements
from starcube.llm.vector_search import (
    quantize,
    summarize_segments,
    top_inner_products,
    prefilter_by_distance,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import make_documents, add_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def clamped_dot(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries)
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-clamped_dot(query, v), i) for i, v in candidates if i != query_id)[
                :k
            ],
            1,
        )
    ]


def test_bounds_never_exceed_the_distance_and_tighten_with_shorter_segments():
    left, right = np.random.default_rng(0).integers(-500, 500, (2, 200, 50))
    bounds = [
        np.square(
            summarize_segments(left, length) - summarize_segments(right, length)
        ).sum(axis=1)
        for length in (32, 8, 2)
    ]
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) > -1e-6
    ).all()


def test_prefilter_prunes_distant_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-500, 500, (20, 64)), 10, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    levels = [summarize_segments(vectors, length) for length in (32, 8, 2)]
    is_candidate = prefilter_by_distance(levels, levels, np.full((200, 200), 40_000.0))
    is_near = np.square(vectors[:, None] - vectors).sum(axis=2) <= 40_000
    assert is_candidate[is_near].all() and is_candidate.mean() < 0.06


@pytest.mark.parametrize("spread", [2, 900], ids=["many ties", "few ties"])
def test_blockwise_search_returns_exact_top_k(session, spread):
    rng = np.random.default_rng(3)
    vectors = list(enumerate(rng.integers(-spread, spread, (400, 11)).tolist()))
    queries_df, candidates_df = (
        make_documents(session, rows, SCHEMA) for rows in (vectors[::2], vectors)
    )
    actual_df = top_inner_products(
        queries_df, candidates_df, k=4, block_components=2_000
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(vectors[::2], vectors, 4)


def test_handles_edge_case_vectors_duplicate_rows_and_extra_columns(session):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [2**62, 2**62, 7]),
        (5, [-(2**62)]),
        (6, [0, 0]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (7, None), (8, [1, None])]
    df = add_conflicting_columns(
        make_documents(session, rows, SCHEMA), "id", "column", "score"
    )
    expected = brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 10)
    assert collect_sorted_rows(top_inner_products(df, df)) == expected
    assert top_inner_products(df, df.limit(0)).collect() == []
    assert top_inner_products(df.limit(0), df).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(session):
    rows = [([0.5, -0.0001, math.nan, math.inf, -math.inf, None],), (None,)]
    actual = (
        make_documents(session, rows, "v array<float>")
        .select(quantize(F.col("v"), 1024))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1, None, None, None, None], None]


def test_job_matches_reference_sql(session, sample_dir, sample_tables):
    actual_df = jobs.nearest_embeddings(session, sample_dir)
    assert_matches_sql(actual_df, sample_tables, statements.NEAREST_EMBEDDINGS_SQL)
