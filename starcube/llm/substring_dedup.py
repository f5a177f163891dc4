"""Exact substring deduplication using one FM-index per shard.

Searching every document in every shard would be quadratic in corpus size, so the corpus is sharded
by content instead:

1. The *anchor* of a word window is its n-gram with the lowest hash (its minimizer). Identical
   windows have identical anchors. Consecutive windows with the same anchor form a *passage*.
2. Count anchors across the corpus. A passage with a unique anchor cannot be a duplicate.
3. Shuffle the remaining passages by anchor, index each shard, and query the index with its
   passages. Emit each interval that matches earlier text for at least one window. Hashes are only
   used for partitioning; matching compares the actual words.
4. Join the intervals back to their documents and remove them.

Two techniques mitigate skew. Passages are first deduplicated within their batch, so heavily
duplicated text is shuffled only once per batch. Passages with a hot anchor are also split into
individual windows, each partitioned by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_binary,
    ngram_hashes,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    span_lists,
)
from starcube.llm.batches import (
    Columns,
    add_columns,
    map_partitions,
    map_texts,
    text_bytes,
    temp_column_name,
)
from starcube.llm.fm_index import FMIndex
from starcube.llm.scratch import materialize
from starcube.llm.words import Words
from starcube.operators.joins import prepare_skew_join_lookup

# Rows with null words are confirmed duplicate intervals and pass through the shards unchanged.
_ROUTED_PASSAGE_SCHEMA = "route long, doc_id long, start long, end long, words binary"
_INTERVAL_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_COMBINED_BYTES = 4 << 20


class _Passages(NamedTuple):
    """Runs of consecutive windows in a text batch; ``start`` is a word offset into the batch."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, selection: np.ndarray) -> _Passages:
        return self._make(column[selection] for column in self)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_at_anchors(words: Words, hashes: np.ndarray, window: int) -> _Passages:
    # Shorter anchors would repeat by chance, and longer ones would produce more passages.
    anchor_size = max(1, 2 * window // 5)
    ngrams = ngram_hashes(hashes, anchor_size).view(np.int64)
    sort_keys = ngrams >> 32 << 32 | np.arange(len(ngrams))
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.first[:-1], window_counts)
    anchor_idx = (
        _sliding_minimum(sort_keys, window - anchor_size + 1)[starts] & 0xFFFFFFFF
    )
    run_starts = np.flatnonzero(run_start_mask(anchor_idx))
    text_idx = np.searchsorted(words.first, starts[run_starts], "right") - 1
    return _Passages(
        text_idx,
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        ngrams[anchor_idx[run_starts]],
    )


def _list_anchors(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield each document's distinct anchors with their passage counts."""
    words = Words(batch["text"])
    passages = _split_at_anchors(words, words.hashes(), window)
    passages = passages.where(np.lexsort([passages.anchor, passages.text]))
    run_starts = np.flatnonzero(run_start_mask(passages.text, passages.anchor))
    counts = np.diff(run_starts, append=len(passages.text))
    yield [
        batch["doc_id"].take(passages.text[run_starts]),
        passages.anchor[run_starts],
        counts,
    ]


def _find_shared_anchors(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Collect each document's non-unique anchors, split by the hot-key threshold ``crowd``."""
    schema = "doc_id long, anchor long, uses long"
    valid_texts = texts.where("doc_id IS NOT NULL")
    anchors = materialize(
        map_texts(valid_texts, partial(_list_anchors, window=window), schema)
    )
    totals = (
        anchors.groupBy("anchor").agg(F.sum("uses").alias("total")).where("total > 1")
    )
    return materialize(
        anchors.join(prepare_skew_join_lookup(totals), "anchor")
        .groupBy("doc_id")
        .agg(
            F.expr(f"collect_list(anchor) FILTER (WHERE total <= {crowd}) AS shared"),
            F.expr(f"collect_list(anchor) FILTER (WHERE total > {crowd}) AS crowded"),
        )
    )


def _merge(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent intervals within each group, sorted by group and start."""
    order = np.lexsort([starts, group_ids])
    group_ids = group_ids[order]
    shift = np.cumsum(run_start_mask(group_ids)) << 32
    starts = starts[order] + shift
    max_ends = np.maximum.accumulate(ends[order] + shift)
    is_start = np.ones(len(group_ids), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return [
        group_ids[is_start],
        (starts - shift)[is_start],
        (max_ends - shift)[np.roll(is_start, -1)],
    ]


def _match_shard(shard: pa.Table, window: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Build an FM-index over a shard's passages and query it for duplicates.

    Returns the document intervals that match an earlier passage for at least ``window`` words,
    and a mask of the passages that match in full.
    """
    doc_ids, starts, ends = (
        shard[name].to_numpy() for name in ("doc_id", "start", "end")
    )
    order = np.lexsort([starts, doc_ids])
    ranks = np.empty(len(shard), np.int64)
    ranks[order] = np.cumsum(run_start_mask(doc_ids[order], starts[order]))

    phrases = shard["words"].combine_chunks().dictionary_encode()
    phrase_ids = phrases.indices.to_numpy().astype(np.int64)
    min_ranks = np.full(len(phrases.dictionary), len(shard))
    np.minimum.at(min_ranks, phrase_ids, ranks)
    tokens = pc.split_pattern(phrases.dictionary, b" ")
    symbols = tokens.flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(list_lengths(tokens))
    index = FMIndex(symbols, np.diff(offsets), min_ranks)

    def get_match_lengths(indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        query_starts = offsets[phrase_ids[indices]]
        return index.matching_statistics(
            symbols, query_starts, query_starts + lengths, ranks[indices]
        )

    # All later occurrences of a phrase have the same matching statistics, so query only one.
    group_keys = 2 * phrase_ids + (ranks > min_ranks[phrase_ids])
    _, query_idx, group_idx = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    sizes = ends - starts
    is_full_match = get_match_lengths(query_idx, sizes[query_idx])[group_idx] == sizes

    window_counts = np.where(is_full_match, 0, sizes - window + 1)
    passage_idx, prefix_len = lengths_to_parent_indices(window_counts), concat_ranges(
        window, window_counts
    )
    match_len = get_match_lengths(passage_idx, prefix_len)
    passage_idx, prefix_len, match_len = (
        column[match_len >= window] for column in (passage_idx, prefix_len, match_len)
    )
    intervals = _merge(
        np.concatenate([doc_ids[is_full_match], doc_ids[passage_idx]]),
        np.concatenate(
            [starts[is_full_match], starts[passage_idx] + prefix_len - match_len]
        ),
        np.concatenate([ends[is_full_match], starts[passage_idx] + prefix_len]),
    )
    return intervals, is_full_match


def _route_passages(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Assign partition keys to candidate passages and deduplicate them within the batch."""
    words = Words(batch["text"])
    hashes = words.hashes()
    passages = _split_at_anchors(words, hashes, window)
    shared, skewed = (
        passages.where(pd.Index(passages.anchor).isin(batch[name].flatten().to_numpy()))
        for name in ("shared", "crowded")
    )
    window_starts = concat_ranges(skewed.start, skewed.windows)
    text_idx = np.concatenate([shared.text, np.repeat(skewed.text, skewed.windows)])
    starts = np.concatenate([shared.start, window_starts])
    ends = np.concatenate([shared.start + shared.windows - 1, window_starts]) + window
    partition_keys = np.concatenate(
        [shared.anchor, ngram_hashes(hashes, window)[window_starts].view(np.int64)]
    )
    candidates = pa.table(
        {
            "route": partition_keys,
            "doc_id": batch["doc_id"].take(text_idx),
            "start": starts - words.first[text_idx],
            "end": ends - words.first[text_idx],
            "words": pa.array(words.phrases(starts, ends), pa.large_binary()),
        }
    )

    is_duplicate = np.zeros(len(candidates), bool)
    has_shared_key = pd.Index(partition_keys).duplicated(keep=False)
    if has_shared_key.any():
        intervals, is_duplicate[has_shared_key] = _match_shard(
            candidates.filter(has_shared_key), window
        )
        yield [intervals[0], *intervals, pa.nulls(len(intervals[0]))]
    yield [
        column.combine_chunks() for column in candidates.filter(~is_duplicate).columns
    ]


def _match_partition(
    batches: Iterator[pa.RecordBatch], window: int, shard_passages: int
) -> Iterator[Columns]:
    """Split passages sorted by ``route`` and corpus position into shards, and match each shard.

    If a key spans a shard boundary, its passages that are not full duplicates are carried over.
    """
    pending: list[pa.RecordBatch] = []
    num_new = 0
    for batch in batches:
        yield batch.filter(batch["words"].is_null()).select(
            ["doc_id", "start", "end"]
        ).columns
        remaining = batch.filter(batch["words"].is_valid())
        while len(remaining):
            pending.append(remaining[: shard_passages - num_new])
            num_new = num_new + len(pending[-1])
            remaining = remaining[len(pending[-1]) :]
            if num_new == shard_passages:
                shard = pa.Table.from_batches(pending)
                intervals, is_full_match = _match_shard(shard, window)
                yield intervals
                keys = shard["route"].to_numpy()
                pending = shard.filter((keys == keys[-1]) & ~is_full_match).to_batches()
                num_new = 0
    if num_new:
        yield _match_shard(pa.Table.from_batches(pending), window)[0]


def find_duplicate_intervals(
    documents: DataFrame,
    window: int = 20,
    shard_passages: int = 16_384,
    crowd: int = 2_048,
) -> DataFrame:
    """Return possibly overlapping ``(doc_id, start, end)`` intervals covering duplicate words.

    A word is a duplicate if it is part of ``window`` consecutive words that also occur earlier,
    either in a document with a smaller ``doc_id`` or in the same document. ``start`` and ``end``
    are zero-based word offsets, with ``end`` exclusive. ``shard_passages`` sets the index size, and
    ``crowd`` is the anchor frequency above which passages are split into individual windows.
    Neither affects the result.
    """
    if min(window, shard_passages, crowd) < 1:
        raise ValueError("window, shard_passages and crowd must be positive")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    anchors = _find_shared_anchors(texts.select("doc_id", text_bytes()), window, crowd)
    # An outer join shuffles the texts the same way as the downstream join with the result, so
    # Spark can reuse the exchange. Sorting keeps batches deterministic across task retries.
    candidates = (
        texts.join(anchors, "doc_id", "left")
        .withColumn("text", F.when(F.col("shared").isNotNull(), F.col("text")))
        .select("doc_id", text_bytes(), "shared", "crowded")
        .sortWithinPartitions("doc_id")
    )
    passages = map_texts(
        candidates,
        partial(_route_passages, window=window),
        _ROUTED_PASSAGE_SCHEMA,
        _COMBINED_BYTES,
    )
    shards = passages.repartition("route").sortWithinPartitions(
        "route", "doc_id", "start"
    )
    match = partial(_match_partition, window=window, shard_passages=shard_passages)
    return map_partitions(shards, match, _INTERVAL_SCHEMA)


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> Columns:
    words = Words(texts)
    bounds = [field.to_numpy() for field in intervals.flatten().flatten()]
    text_idx = lengths_to_parent_indices(list_lengths(intervals))
    starts, ends = (np.minimum(bound, words.counts[text_idx]) for bound in bounds)
    text_idx, starts, ends = _merge(
        *(column[starts < ends] for column in (text_idx, starts, ends))
    )

    # Remove each word with its trailing whitespace. Words.data has one extra byte per text.
    data, offsets = flatten_binary(texts)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.first[text_idx] + starts] - text_idx
    byte_ends = np.minimum(
        word_starts[words.first[text_idx] + ends] - text_idx, offsets[text_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)).astype(np.int64)

    deduplicated = binary_array(
        retained_bytes,
        offsets - lengths_to_offsets(sum_per_text(byte_ends - byte_starts)),
    )
    removed = span_lists(text_idx, starts, ends, len(texts))
    return [
        deduplicated.view(pa.large_string()),
        words.counts,
        sum_per_text(ends - starts),
        removed,
    ]


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 20, **shard_options: int
) -> DataFrame:
    """Remove the words found by ``find_duplicate_intervals``, keeping first occurrences.

    Returns every row with the deduplicated ``text``, the original word count ``n_words``,
    ``n_removed``, and the ``removed`` word intervals. Whitespace between retained words is
    preserved. Other columns pass through unless an output column of the same name replaces them.

    Null text becomes an empty string. Texts shorter than a window are unchanged, and there is no
    maximum text length. Rows with a null ``doc_id`` are excluded from matching. Rows that share a
    ``doc_id`` are treated as one document: they are not duplicates of each other, and the same
    positions are removed from each. Empty input produces an empty result.
    """
    temp_col = temp_column_name(documents)
    intervals = (
        find_duplicate_intervals(documents, window, **shard_options)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias(temp_col))
    )
    joined = documents.join(intervals, "doc_id", "left")
    return add_columns(
        joined, _remove_intervals, _RESULT_SCHEMA, text_bytes(), F.col(temp_col)
    ).drop(temp_col)
