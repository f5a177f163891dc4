"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

The 64 bits are split into ``blocks`` blocks. Two fingerprints within Hamming distance ``d`` differ
in at most ``d`` blocks, so joining on every combination of ``blocks - d`` blocks finds the pair.
See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).

Fingerprints are deduplicated first. Oversized buckets are split recursively in the same way, using
only the bits that vary within the bucket, until all are small enough; no edges are lost.
Each bucket then emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starcube.llm.arrays import (
    count_bits,
    list_lengths,
    lengths_to_parent_indices,
    concat_ranges,
)
from starcube.llm.batches import Columns, add_columns, map_partitions, text_bytes
from starcube.llm.components import label_components, connected_component_labels
from starcube.llm.scratch import materialize
from starcube.llm.words import Words
from starcube.operators.joins import prepare_skew_join_lookup, add_group_aggregates


def _compute_fingerprints(texts: pa.Array, shingle: int, seed: int) -> Columns:
    words = Words(texts, lower=True)
    shingle_counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    text_idx = lengths_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle, words.first[text_idx + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles)
    )
    bit_counts = count_bits(hashes.view(np.uint8).reshape(-1, 8), text_idx, len(texts))
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    ]


def add_simhash(documents: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Add a ``fingerprint`` column (long) with the SimHash of each row's full ``text``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Shingles
    are n-grams of ``shingle`` words, ASCII-lowercased and joined by single spaces. A shorter text
    forms one shingle, and a text that is null or has no words gets 0. Other columns pass through,
    and an existing ``fingerprint`` column is replaced.
    """
    compute = partial(_compute_fingerprints, shingle=shingle, seed=seed)
    return add_columns(documents, compute, "fingerprint long", text_bytes())


def block_masks(blocks: int, distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``blocks - distance`` blocks."""
    single_masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    combined_masks = [
        sum(masks) for masks in combinations(single_masks, blocks - distance)
    ]
    return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(members: DataFrame, masks_expr: str, parent: str) -> DataFrame:
    """Emit one row per member and mask, bucketed by the masked fingerprint.

    Bucket ids are hashes. A collision only adds candidate pairs to verify.
    """
    return members.selectExpr(
        "*", f"posexplode({masks_expr}) AS (choice, mask)"
    ).selectExpr(
        f"xxhash64({parent}, choice, fingerprint & mask) AS bucket", "fingerprint"
    )


def _split_oversized_buckets(members: DataFrame, distance: int) -> DataFrame:
    """Split buckets by assigning their ``varying`` bits round-robin to ``distance + 1`` blocks."""
    blocks = distance + 1
    bits_expr = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> (varying & bit) != 0)"
    block_bits_expr = f"filter(bits, (bit, i) -> i % {blocks} = block)"
    masks_expr = f"transform(sequence(0, {distance}), block -> reduce({block_bits_expr}, 0L, (a, b) -> a | b))"
    return _assign_buckets(
        members.withColumn("bits", F.expr(bits_expr)), masks_expr, "bucket"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[Columns]:
    """Compare all pairs in each bucket and emit edges from matches to their component's root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = list_lengths(batch["members"])
        num_following = np.repeat(sizes - 1, sizes) - concat_ranges(0, sizes)
        unsigned = members.view(np.uint64)
        active = np.arange(len(members))
        matching_pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, sizes.max(initial=0)):
            active = active[num_following[active] >= offset]
            match_idx = active[
                np.bitwise_count(unsigned[active] ^ unsigned[active + offset])
                <= distance
            ]
            matching_pairs.append(members[[match_idx, match_idx + offset]])
        nodes, edges = np.unique(np.hstack(matching_pairs), return_inverse=True)
        roots = connected_component_labels(len(nodes), *edges.reshape(2, -1))
        is_non_root = roots != np.arange(len(nodes))
        yield [nodes[is_non_root], nodes[roots[is_non_root]]]


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int = 3,
    blocks: int | None = None,
    bucket_size: int = 256,
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate group of distinct fingerprints.

    ``blocks`` defaults to ``distance + 2``. More blocks give more and longer bucket keys, which
    suits billions of documents. Buckets larger than ``bucket_size`` are split. Neither setting
    affects the connected components, which match those of all pairs within ``distance`` bits.
    """
    blocks = distance + 2 if blocks is None else blocks
    if not 0 <= distance < blocks <= 64:
        raise ValueError(
            "there must be more blocks than bits that may differ, and 64 at most"
        )
    # Above this size, more than `distance` bits vary, so every split produces smaller buckets.
    bucket_size = max(bucket_size, 2**distance)
    mask_literals = ", ".join(f"{mask}L" for mask in block_masks(blocks, distance))
    members = _assign_buckets(
        fingerprints.select("fingerprint"), f"array({mask_literals})", "0L"
    )
    verify = partial(_verify_candidates, distance=distance)
    edge_dfs = []
    while True:
        oversized_buckets = materialize(
            members.groupBy("bucket")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)"),
            )
            .where(f"size > {bucket_size}")
            .toDF("crowded", "size", "varying")
        )
        flagged_members = members.join(
            oversized_buckets, F.expr("bucket = crowded"), "left"
        )
        small_buckets = (
            flagged_members.where("crowded IS NULL")
            # Grouping directly on the join key would prevent Spark from splitting skewed partitions.
            .groupBy(F.coalesce("bucket", "crowded"))
            .agg(F.collect_list("fingerprint").alias("members"))
            .where("size(members) > 1")
        )
        edge_dfs.append(
            materialize(
                map_partitions(
                    small_buckets.select("members"), verify, "a long, b long"
                )
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        members = materialize(
            _split_oversized_buckets(
                flagged_members.where("crowded IS NOT NULL"), distance
            )
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    seed: int = 42,
    **bucket_options: int,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, where edges join
    fingerprints within ``distance`` bits. ``bucket_options`` are passed to ``find_spanning_edges``.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null ``doc_id`` can connect other rows but never supplies the component
    id, so a component of only such rows has a null id. Other columns are ignored. Empty input
    returns an empty result.
    """
    hashed = add_simhash(documents.select("doc_id", "text"), shingle, seed)
    doc_fingerprints = materialize(hashed.select("doc_id", "fingerprint"))
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = label_components(
        find_spanning_edges(fingerprints, distance, **bucket_options)
    )
    members = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    with_min_id = add_group_aggregates(
        members, ["component"], "min(first_id) AS linked_id"
    )
    groups = fingerprints.join(
        with_min_id.select("fingerprint", "linked_id"), "fingerprint", "left"
    )
    return doc_fingerprints.join(
        prepare_skew_join_lookup(groups), "fingerprint"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(linked_id, first_id) AS component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All columns pass through. Rows that share that id are deduplicated, and all rows with a null
    ``doc_id`` are kept.
    """
    groups = find_near_duplicate_groups(documents, **options)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    deduplicated = documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return documents.where("doc_id IS NULL").unionByName(deduplicated)
