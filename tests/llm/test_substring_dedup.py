"""Test the FM-index and substring deduplication against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcube.llm import jobs, statements
from starcube.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from starcube.llm.fm_index import FMIndex, WaveletTree
from starcube.llm.substring_dedup import remove_duplicate_substrings
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    keeps_clutter,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def to_dense_ranks(symbols):
    return np.unique(symbols, return_inverse=True)[1]


def brute_force_dedup(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduplicated


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    sequence = to_dense_ranks(rng.zipf(1.6, 5_000))
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, 5_001, 300)
    expected = [
        np.count_nonzero(sequence[:position] == s)
        for s, position in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None])[0].tolist() == expected
    entropy = -(tree.counts * np.log2(tree.counts / 5_000)).sum()
    assert sum(64 * (len(level.words) - 1) for level in tree.levels) <= entropy + 5_000


@given(st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=8))
@settings(deadline=None)
def test_matching_statistics_are_the_longest_matches_in_earlier_texts(texts):
    symbols = to_dense_ranks(list("".join(texts)))
    lengths = np.array(list(map(len, texts)))
    index = FMIndex(symbols, lengths, np.arange(len(texts)))
    text_ids = lengths_to_parent_indices(lengths)
    ends = concat_ranges(1, lengths)
    starts = lengths_to_offsets(lengths)[text_ids]
    expected = [
        max(
            size
            for size in range(e + 1)
            if texts[t][e - size : e] in "|".join(texts[:t])
        )
        for t, e in zip(text_ids, ends)
    ]
    assert (
        index.matching_statistics(symbols, starts, starts + ends, text_ids).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "window, sizes",
    [
        (20, {}),
        (20, {"crowd": 2, "shard_passages": 50}),
        (3, {"crowd": 40, "shard_passages": 30}),
    ],
    ids=["usual", "crowded anchors", "routes across shards"],
)
def test_dedup_matches_brute_force(session, window, sizes):
    rng = random.Random(window)
    passage = generate_text(0, 70).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "la di " * 40,
        " ".join(passage),
        "\n\t".join(passage),
    ]
    for seed in range(1, 40):
        start = rng.randrange(50)
        excerpt = " ".join(passage[start : start + rng.choice([19, 20, 21, 45])])
        texts.append(
            f"{generate_text(seed, seed)} {excerpt} {generate_text(-seed, 9, 'a b')}"
        )
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    actual = collect_by_id(
        remove_duplicate_substrings(
            make_documents(session, texts.items()), window, **sizes
        )
    )
    for doc_id, expected_words in brute_force_dedup(texts, window).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert split_words(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert sum(span.end - span.start for span in row.removed) == row.n_removed
        assert row.n_removed or row.text == (texts[doc_id] or "")


def test_handles_duplicate_rows_null_ids_long_texts_and_extra_columns(session):
    long_text = generate_text(5, 300_000)
    prefix = " ".join(long_text.split()[:25])
    rows = [
        (None, prefix),
        (1, long_text),
        (1, long_text),
        (2, f"One\n\ntwo {prefix}\n three "),
    ]
    actual = remove_duplicate_substrings(
        add_conflicting_columns(make_documents(session, rows), "n_words", "shared")
    ).collect()
    removed_counts = sorted((row.doc_id or 0, row.n_removed) for row in actual)
    assert removed_counts == [(0, 0), (1, 0), (1, 0), (2, 25)]
    assert [row.text for row in actual if row.doc_id == 2] == ["One\n\ntwo three "]
    assert all(keeps_clutter(row) and row.shared == "kept" for row in actual)


def test_empty_input_returns_no_rows(session):
    assert remove_duplicate_substrings(make_documents(session, [])).collect() == []


def test_job_matches_reference_sql(session, sample_dir, sample_tables):
    actual_df = jobs.substring_dedup(session, sample_dir)
    assert_matches_sql(actual_df, sample_tables, statements.SUBSTRING_DEDUP_SQL)
