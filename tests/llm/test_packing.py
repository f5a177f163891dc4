"""Test best-fit packing against a brute-force search and check packed sequence invariants."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcube.llm import jobs
from starcube.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_chunks,
    pack_chunks,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents, keeps_clutter, add_conflicting_columns


def sequence_lengths(chunks, capacity):
    """Return each sequence's length, asserting that its chunks are contiguous and fit."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(st.integers(1, 40), st.lists(st.integers(0, 99), max_size=60))
@settings(deadline=None)
def test_best_fit_assigns_each_chunk_to_fullest_bin_with_room(capacity, raw_lengths):
    lengths = np.array(raw_lengths, int) % capacity + 1
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_sizes = defaultdict(int)
    for chunk in np.argsort(-lengths, kind="stable"):
        eligible_sizes = [
            used for used in bin_sizes.values() if used + lengths[chunk] <= capacity
        ]
        assert (
            offsets[chunk] == bin_sizes[bins[chunk]] == max(eligible_sizes, default=0)
        )
        bin_sizes[bins[chunk]] += lengths[chunk]


def test_sharded_packing_preserves_tokens_and_splits_only_oversized_documents(session):
    sizes = [
        1,
        15,
        16,
        17,
        32,
        1_000,
        *np.random.default_rng(0).integers(1, 16, 300).tolist(),
    ]
    rows = [
        (i, list(range(1_000 * i + 1, 1_000 * i + 1 + size)))
        for i, size in enumerate(sizes)
    ]
    df = make_documents(
        session, [*rows, (-1, []), (-2, None)], "doc_id long, ids array<int>"
    )
    chunks_df = split_into_chunks(add_conflicting_columns(df, "start"), 16)
    packed_df = pack_chunks(chunks_df, 16, shard_pieces=150)
    actual = packed_df.collect()
    assert len(actual) == sum(-(-size // 16) for size in sizes)
    assert np.mean(sequence_lengths(actual, 16)) > 15
    assert collect_sorted_rows(
        pack_chunks(chunks_df.repartition(3), 16, shard_pieces=150)
    ) == sorted(actual)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 16).collect()
    }
    for row in sequences.values():
        assert row.ids[sum(row.lengths) :] == [0] * (16 - sum(row.lengths))
    restored = defaultdict(list)
    for chunk in sorted(actual):
        restored[chunk.doc_id] += sequences[chunk.sequence_id].ids[chunk.offset :][
            : chunk.length
        ]
    assert restored == dict(rows)


def test_handles_invalid_chunks_duplicate_rows_and_extra_columns(session):
    rows = [(1, 0, 2), (1, 0, 2), (None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 7)]
    df = add_conflicting_columns(
        make_documents(session, rows, "doc_id long, start long, length long"), "offset"
    )
    actual = pack_chunks(df, 6).collect()
    assert [row.offset for row in actual] == [0, 2, None, None, None, 4]
    assert all(map(keeps_clutter, actual))
    assert pack_chunks(df.limit(0), 6).collect() == []


@pytest.mark.parametrize("kind", ["array<int>", "binary"])
def test_padding_is_optional_for_power_of_two_lengths(session, kind):
    def encode(*ids):
        return np.array(ids, "<i4").tobytes() if kind == "binary" else list(ids)

    rows = [(1, encode(1, 2, 3, 4, 5)), (2, encode(6, 7)), (3, encode(8, 70_000))]
    encoded_df = make_documents(session, rows, f"doc_id long, ids {kind}")
    packed_df = pack_chunks(split_into_chunks(encoded_df, 6), 6)
    expected_first = encode(1, 2, 3, 4, 5, -1)
    for keep, expected_second in [
        (True, encode(6, 7, 8, 70_000)),
        (False, encode(6, 7, 8, 70_000, -1, -1)),
    ]:
        sequences_df = assemble_sequences(
            packed_df, 6, padding_id=-1, keep_powers_of_two=keep
        )
        assert [row.ids for row in sequences_df.sort("sequence_id").collect()] == [
            expected_first,
            expected_second,
        ]
    assert assemble_sequences(packed_df.limit(0), 6).collect() == []


def test_job_packs_expected_tokens_with_high_utilization(
    session, sample_dir, sample_tables, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    doc_ids, texts = zip(
        *sample_tables.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    token_ids = {
        i: np.array([*encoding.ids, 0], "<u4") for i, encoding in zip(doc_ids, encoded)
    }
    actual = jobs.packed_sequences(session, sample_dir).collect()
    token_counts = defaultdict(int)
    for chunk in sorted(actual):
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert np.mean(sequence_lengths(actual, 1024)) > 0.99 * 1024
