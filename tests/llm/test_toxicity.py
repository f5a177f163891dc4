"""Test the CRF against brute-force enumeration, and toxicity on synthetic and held-out texts.

The insults here are invented words that stand in for real ones.
"""

import itertools
import random
import string
from dataclasses import replace

import numpy as np
import pytest

from starcube.llm import crf, jobs
from starcube.llm.toxicity import (
    SPANS_TYPE,
    fit_tagger,
    fit_toxicity,
    add_cue_spans,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    keeps_clutter,
    generate_text,
    add_conflicting_columns,
)

SUFFIXES = ["", "ling", "ish", "o", "ster", "y", "ard", "head", "bag", "nik"]
INSULTS = [*(f"Grumpf{suffix}" for suffix in SUFFIXES), *["ZORK!"] * 5]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(session):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        words = generate_text(doc_id, 40).split()
        for _ in range(rng.randint(1, 3) * (doc_id % 5 == 0)):
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        texts.append((doc_id, " ".join(words)))
    # The insult "blarg" only co-occurs with other insults. The benign word "quince" only
    # appears in near-duplicates of one toxic text.
    texts = [(i, f"blarg {text}" if i % 10 == 0 else text) for i, text in texts]
    texts += [
        (i, f"quince {texts[5][1]} {generate_text(i, 1)}") for i in range(305, 500, 5)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [(0, 1), (3, None), (None, 1)]
    df = add_conflicting_columns(
        make_documents(session, [*texts, (301, None), (None, "zork")]), "toxic"
    )
    return fit_toxicity(
        df,
        add_conflicting_columns(make_documents(session, labels, LABEL_SCHEMA), "text"),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 13)
    transitions = rng.normal(0, 1, (2, 2))
    scores[[0, 5, 12]] = crf.GAP
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=13)))
    transition_scores = transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(
        axis=1
    )
    weights = np.exp(np.where(tag_sequences, scores, 0).sum(axis=1) + transition_scores)

    posterior = crf.ForwardBackward(scores, transitions)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    toxic_pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    assert posterior.both_toxic() == pytest.approx(
        weights @ toxic_pairs / weights.sum()
    )
    assert posterior.log_partition_steps()[:-1].sum() == pytest.approx(
        np.log(weights.sum())
    )


def test_forward_backward_is_stable_on_long_chain_of_extreme_scores():
    scores = np.concatenate(
        [[crf.GAP], np.tile([900.0, 900.0, -900.0], 100_000), [crf.GAP]]
    )
    marginals = crf.ForwardBackward(scores, crf.build_transition_matrix(4.0)).marginals
    assert np.allclose(marginals, scores > 0)


def test_toxic_spans_locate_insults_at_any_offset(session, model):
    texts = [
        f"😀 İ {generate_text(900, 30)} Zork, grumpfery! ba",
        f"{generate_text(901, 200_000)} zork",
    ]
    texts.append(generate_text(902, 9_000))
    actual = score_toxicity(make_documents(session, enumerate(texts)), model).collect()
    spans = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in actual
    ]
    assert spans == [["Zork, grumpfery"], ["zork"], []]
    assert actual[0].toxicity > 0.9 and actual[2].toxicity < 0.1


def test_learns_cooccurring_insult_but_not_benign_word_from_near_duplicates(
    session, model
):
    df = make_documents(session, enumerate(["ba blarg ke", "ba quince ke"]))
    assert [row.toxic_spans for row in score_toxicity(df, model).collect()] == [
        [(3, 8)],
        [],
    ]


def test_tags_rare_insult_among_hundreds_of_more_frequent_ones(session):
    # Synthetic data: random strings stand in for a large vocabulary of insults.
    rng = random.Random(0)
    common_insults = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(700)
    ]
    rows = [
        (" ".join(rng.sample(common_insults, len(common_insults))), True)
        for _ in range(40)
    ]
    rows += [(f"zork {generate_text(i, 20)}", True) for i in range(12)]
    rows += [(generate_text(i, 20), False) for i in range(300)]
    tagged_rows = add_cue_spans(
        make_documents(session, rows, "text string, toxic boolean")
    ).collect()
    assert [row.spans for row in tagged_rows if row.text.startswith("zork ")] == [
        [(0, 4)]
    ] * 12
    assert all(bool(row.spans) == row.toxic for row in tagged_rows)


def test_tagger_uses_word_context(session, model):
    rows = [
        (f"zork face {generate_text(i, 8)}", [{"start": 0, "end": 9}])
        for i in range(40)
    ]
    rows += [
        (f"{generate_text(i, 3)} face {generate_text(-i, 5)}", None) for i in range(80)
    ]
    tagger = fit_tagger(
        make_documents(session, rows, f"text string, spans {SPANS_TYPE}")
    )
    df = make_documents(session, enumerate(["ba zork face ke", "ba nice face ke"]))
    actual = score_toxicity(df, replace(model, tagger=tagger)).collect()
    assert [row.toxic_spans for row in actual] == [[(3, 12)], []]


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(session, model):
    df = add_conflicting_columns(
        make_documents(session, [*enumerate(EDGE_CASE_TEXTS), (3, "x")]), "toxicity"
    )
    actual = score_toxicity(df, model).collect()
    assert all(0 < row.toxicity < 0.1 and row.toxic_spans == [] for row in actual)
    assert (
        actual[0].toxicity == actual[1].toxicity == min(row.toxicity for row in actual)
    )
    assert actual[3] == actual[-1] and keeps_clutter(actual[0])
    assert score_toxicity(df.limit(0), model).collect() == []


def test_scores_default_to_one_half_without_labels(session):
    df = make_documents(session, [(1, "zork"), (2, None)])
    untrained_model = fit_toxicity(df, make_documents(session, [], LABEL_SCHEMA))
    assert [row.toxicity for row in score_toxicity(df, untrained_model).collect()] == [
        0.5,
        0.5,
    ]


def test_job_detects_held_out_toxic_documents(session, sample_dir, sample_tables):
    actual = collect_by_id(jobs.toxicity_scores(session, sample_dir))
    labels = sample_tables.sql("SELECT doc_id, toxic FROM labels").fetchall()
    y_true, y_pred = np.array(
        [(t, actual[i].predicted) for i, t in labels if actual[i].held_out]
    ).T
    assert len(actual) == len(
        sample_tables.sql("SELECT doc_id FROM documents").fetchall()
    )
    assert y_pred[y_true == 1].mean() >= 0.6 and y_pred[y_true == 0].mean() <= 0.02
