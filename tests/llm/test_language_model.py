"""Tests for the seating sampler against exact distributions, and scores against n-gram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.llm import jobs
from starcube.llm.language_model import PitmanYor, score_documents
from starcube.llm.seating import SeatingSampler, SeatingContext
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    split_words,
)

END_TOKEN = None


def tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def table_count_distribution(customers, discount, concentration, parent, feedback):
    """Compute the exact table count distribution of the Chinese restaurant process."""
    pmf = np.array([1.0])
    for seated in range(1, customers):
        tables = np.arange(1, seated + 1)
        new_table_weights = (
            pmf * (concentration + discount * tables) * (parent + feedback * tables)
        )
        pmf = np.append(pmf * (seated - discount * tables), 0) + np.append(
            0, new_table_weights
        )
        pmf /= pmf.sum()
    return pmf


def sample_table_counts(customers, discount, concentration, parent, feedback, draws):
    context = SeatingContext(
        np.full(draws, concentration), np.full(draws, parent), feedback
    )
    seeds = np.random.default_rng(0).integers(0, 2**64, draws, np.uint64)
    return SeatingSampler(discount).reseat(
        np.full(draws, customers), np.ones(draws), context, seeds
    )


@pytest.mark.parametrize("customers", [1, 2, 7, 128])
def test_table_counts_follow_chinese_restaurant_process(customers):
    params = customers, 0.6, 12.0, 0.1, 0.002
    histogram = np.bincount(
        sample_table_counts(*params, draws=20_000), minlength=customers + 1
    )[1:]
    assert (
        np.abs(np.cumsum(histogram / 20_000 - table_count_distribution(*params))).max()
        < 0.015
    )


@pytest.mark.parametrize("parent", [1e-8, 1e-5, 3e-4, 1e-2])
def test_asymptotic_distribution_matches_exact_mean(parent):
    params = 600, 0.8, 1e6, parent, 0.0
    exact_mean = table_count_distribution(*params) @ np.arange(1, 601)
    assert sample_table_counts(*params, draws=2_000).mean() == pytest.approx(
        exact_mean, rel=0.03
    )


def test_zero_sweep_scores_match_one_table_per_ngram(session):
    texts = [*EDGE_CASE_TEXTS, "The cat THE Cat the dog", "la " * 3_000]
    texts += [generate_text(seed, 40) for seed in range(9)]
    rows = [*enumerate(texts), (8, texts[8]), (None, "the cat sat")]
    model = PitmanYor(0.6, 2.0, 0.4, 3.0, chains=2, sweeps=0)
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    bigrams = Counter(
        pair for text in train_texts for pair in pairwise([END_TOKEN, *tokenize(text)])
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    n_successors, n_predecessors = (
        Counter(pair[i] for pair in bigrams) for i in (0, 1)
    )

    def bigram_prob(context, word):
        base_mass = (3.0 + 0.4 * len(counts)) / (len(counts) + 1)
        parent = (max(n_predecessors[word] - 0.4, 0) + base_mass) / (3.0 + len(bigrams))
        discounted = max(bigrams[context, word] - 0.6, 0)
        return (discounted + (2.0 + 0.6 * n_successors[context]) * parent) / (
            2.0 + counts[context]
        )

    df = add_conflicting_columns(
        make_documents(session, rows), "score", "cell", "learned"
    )
    is_train = F.expr("IF(doc_id % 3 = 0, NULL, true)")
    scored = collect_by_id(score_documents(df, is_train, model, cell_bytes=5_000))
    assert set(scored) == set(range(len(texts)))
    for doc_id, row in scored.items():
        tokens = tokenize(texts[doc_id]) * (2 if doc_id == 8 else 1)
        unigram_probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        ]
        expected = sum(
            math.log10(bigram_prob(*pair)) for pair in pairwise([END_TOKEN, *tokens])
        )
        assert (row.held_out, row.n_tokens) == (doc_id % 3 == 0, len(tokens))
        assert (row.n_known, row.train_tokens) == (
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.score == pytest.approx(expected)
        assert row.perplexity == pytest.approx(10 ** (-expected / len(tokens)))


def test_sampled_probabilities_sum_to_one_regardless_of_partitioning(session):
    vocabulary = ["a", "b", "aa", "ab", "ba", "bb"]
    rng = np.random.default_rng(2)
    texts = [
        " ".join(rng.choice(vocabulary, 60, p=[0.5, *[0.1] * 5])) for _ in range(20)
    ]
    words = [*vocabulary, "unknown"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    df = make_documents(session, [*enumerate(eval_texts), *enumerate(texts, 100)])

    def compute_probs(documents, sweeps=2, **kwargs):
        model = PitmanYor(0.5, 1.0, 0.5, 1.0, chains=2, sweeps=sweeps)
        scored = collect_by_id(
            score_documents(documents, F.col("doc_id") >= 100, model, **kwargs)
        )
        return np.array(
            [10 ** scored[doc_id].score for doc_id in range(len(eval_texts))]
        )

    baseline = compute_probs(df, passes=1)
    assert compute_probs(df.repartition(3), cell_bytes=900) == pytest.approx(baseline)
    assert compute_probs(df, sweeps=0) != pytest.approx(baseline)
    # Appending a word scales a text's probability by a factor that depends only on its last word.
    p_empty, p_one_word, p_two_words = np.split(baseline, [1, 1 + len(words)])
    factors = p_two_words.reshape(len(words), -1) / p_one_word[:, None]
    p_nonempty = p_one_word @ np.linalg.inv(np.eye(len(words)) - factors)
    assert p_empty[0] + p_nonempty.sum() == pytest.approx(1)


def test_handles_empty_input_and_empty_training_set(session):
    model = PitmanYor(sweeps=1)
    assert (
        score_documents(make_documents(session, []), F.lit(True), model).collect() == []
    )
    row = score_documents(
        make_documents(session, [(1, "a b")]), F.lit(False), model
    ).first()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_job_beats_unigram_baseline_on_held_out_texts(
    session, sample_dir, sample_tables
):
    texts = dict(sample_tables.sql("SELECT doc_id, text FROM documents").fetchall())
    scored = collect_by_id(jobs.language_model_scores(session, sample_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(t for i in texts.keys() - held_out for t in tokenize(texts[i]))
    assert {doc_id for doc_id, row in scored.items() if row.held_out} == held_out
    for doc_id, text in texts.items():
        token_counts = np.array([counts[token] for token in tokenize(text)])
        assert scored[doc_id].n_known == np.count_nonzero(token_counts)
        unigram_probs = (token_counts + 1) / (
            scored[doc_id].train_tokens + len(counts) + 1
        )
        assert scored[doc_id].base_score == pytest.approx(np.log10(unigram_probs).sum())
    assert np.mean([scored[i].score > scored[i].base_score for i in held_out]) > 0.9
