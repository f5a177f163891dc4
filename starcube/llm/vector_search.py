"""Exact nearest neighbor search, pruned using segment means and standard deviations.

When two vectors are split into segments of ``n`` components, their squared distance is at least
the sum of ``n * ((mean - mean')^2 + (std - std')^2)`` over the segments. Shorter segments give a
tighter bound. See Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding" (2012).

Since ``2 * dot(q, x) = |q|^2 + |x|^2 - distance^2``, a query's current k-th best inner product sets
a maximum distance for each candidate. Only candidates that pass every bound are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from starcube.operators.ordering import top_n_per_group
from starcube.runtime import in_all_tasks

_LONG = np.iinfo(np.int64)
_PAIRS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 20
# Tolerance for floating-point error in the bounds, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null, infinite and NaN values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def summarize_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    padded = np.pad(vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def prefilter_by_distance(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    max_sq_distance: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose squared distance may be within ``max_sq_distance``.

    Summaries are checked from coarse to fine, skipping queries and candidates with no pairs left.
    """
    mask = max_sq_distance >= 0
    for query_level, candidate_level in zip(queries, candidates):
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        left = query_level[rows]
        right = candidate_level[columns]
        pairs = np.ix_(rows, columns)
        lower_bound = (
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
        )
        mask[pairs] &= lower_bound <= max_sq_distance[pairs]
    return mask


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _inner_products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the given row pairs, clamped to the int64 range."""
    batches = np.array_split(
        pairs, 1 + len(pairs) * left.shape[1] // _COMPONENTS_PER_BATCH
    )
    products = [
        (left[batch[:, 0]] * right[batch[:, 1]]).sum(axis=1) for batch in batches
    ]
    return np.concatenate(products).clip(_LONG.min, _LONG.max).astype(np.int64)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    vectors = [side["vector"].combine_chunks() for side in (queries, candidates)]
    width = max(list_lengths(side).max(initial=1) for side in vectors)
    left, right = (_to_matrix(side, width) for side in vectors)
    left_levels, right_levels = (
        [summarize_segments(m, n) for n in segment_lengths] for m in (left, right)
    )
    left_sq_norms = _squared_norms(left)
    right_sq_norms = _squared_norms(right)
    if left_sq_norms.max(initial=0) * right_sq_norms.max(initial=0) >= 2.0**124:
        left, right = left.astype(object), right.astype(object)

    # Candidates are sorted by id, so a later one must strictly exceed the k-th best score.
    top_k = np.empty((0, 3), np.int64)
    kth_scores = np.full(len(left), -np.inf)
    offset = 0
    while offset < len(right) and len(left):
        chunk_size = max(1, min(max(offset, k), _PAIRS_PER_BATCH // len(left)))
        chunk = slice(offset, offset + chunk_size)
        sq_norm_sums = left_sq_norms[:, None] + right_sq_norms[chunk]
        max_sq_distance = (
            sq_norm_sums * (1 + _ROUNDING_TOLERANCE) - 2 * kth_scores[:, None]
        )
        max_sq_distance[query_ids[:, None] == candidate_ids[chunk]] = -1
        mask = prefilter_by_distance(
            left_levels, [level[chunk] for level in right_levels], max_sq_distance
        )
        pairs = np.argwhere(mask) + [0, offset]
        scored = np.column_stack([pairs, _inner_products(left, right, pairs)])
        top_k = np.vstack([top_k, scored[scored[:, 2] >= kth_scores[scored[:, 0]]]])
        top_k = top_k[np.lexsort([top_k[:, 1], ~top_k[:, 2], top_k[:, 0]])]
        rank = (
            np.arange(len(top_k))
            - lengths_to_offsets(np.bincount(top_k[:, 0]))[top_k[:, 0]]
        )
        kth_scores[top_k[rank == k - 1, 0]] = top_k[rank == k - 1, 2]
        top_k = top_k[rank < k]
        offset = offset + chunk_size
    columns = query_ids[top_k[:, 0]], candidate_ids[top_k[:, 1]], top_k[:, 2].copy()
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.where(
        "id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each vector to a block and replicate it once per block on the other side."""
    return vectors.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return the exact top ``k`` candidates by inner product for each query.

    Both inputs have a ``vec_id`` and an integer ``vector``, e.g. from ``quantize``. Returns
    ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``,
    and candidates with the query's own id are excluded. ``segment_lengths`` is ordered from coarse
    to fine. Both sides are partitioned into blocks of about ``block_components`` values, and each
    task searches one pair of blocks, so neither side has to fit in memory.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded. Scores are clamped to the int64 range. Duplicate candidate rows are ranked
    separately, while queries are deduplicated by id, keeping the smallest vector. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks, num_candidate_blocks = (
        math.ceil(
            side.selectExpr("nvl(sum(size(vector) + 1), 1)").first()[0]
            / block_components
        )
        for side in (queries, candidates)
    )
    left, right = (
        in_all_tasks(side, "row", "column").groupBy("row", "column")
        for side in (
            _replicate_to_tiles(
                queries, "row", num_query_blocks, "column", num_candidate_blocks
            ),
            _replicate_to_tiles(
                candidates, "column", num_candidate_blocks, "row", num_query_blocks
            ),
        )
    )
    matches = left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k, segment_lengths
        ),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
