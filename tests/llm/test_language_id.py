"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from starcube.llm import jobs
from starcube.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from starcube.llm.sampling import count_by_class, sample_per_class
from starcube.llm.words import Letters
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    keeps_clutter,
    generate_text,
    add_conflicting_columns,
)

# More languages than fit in a one-byte bitmask, each with a unique consonant.
SYLLABLES = {
    f"l{c}": " ".join(c + vowel for vowel in "aeiou") + " an" for c in "bcdfgжkλmp"
}
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(session):
    rows = [
        (lang, generate_text(i, 80, parts))
        for lang, parts in SYLLABLES.items()
        for i in range(6)
    ]
    rows += [
        ("lp", None),
        (None, "unlabelled words"),
        ("lb", generate_text(9, 2, SYLLABLES["lc"])),
    ] * 2
    return fit_language_filters(
        make_documents(session, [*rows, ("lp", "")], SCHEMA), slot_bits=14
    )


def test_identifies_language_of_unseen_texts(session, filters):
    rows = [
        (lang, generate_text(77, 6, parts).upper()) for lang, parts in SYLLABLES.items()
    ]
    rows.append(
        (
            "lm",
            generate_text(1, 30_000, SYLLABLES["lb"])
            + " "
            + generate_text(2, 90_000, SYLLABLES["lm"]),
        )
    )
    predictions = identify_language(
        make_documents(session, rows, SCHEMA), filters
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.6 < row.lang_score <= 1 for row in predictions)


def test_scores_correct_for_filter_false_positive_rate():
    rng = np.random.default_rng(0)
    slots = np.packbits(
        rng.random((1 << 16, 2)) < [0.1, 0.7], axis=1, bitorder="little"
    )
    text = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 50_000))
    scores = LanguageFilters.of(("a", "b"), slots).known_shares(
        Letters(pa.array([text.encode()]))
    )
    assert np.abs(scores).max() < 0.03


def test_handles_edge_case_texts_duplicates_and_extra_columns(session, filters):
    df = add_conflicting_columns(
        make_documents(session, [*enumerate(EDGE_CASE_TEXTS), (3, "x")]), "lang_pred"
    )
    predictions = identify_language(df, filters).collect()
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert all(row.lang_score < 0.2 and keeps_clutter(row) for row in predictions)
    assert predictions[3] == predictions[-1]
    assert identify_language(df.limit(0), filters).collect() == []


def test_ties_resolve_to_most_frequent_language(session):
    df = make_documents(
        session, [("aa", "same"), ("zz", "same"), ("zz", "same")], SCHEMA
    )
    assert identify_language(df, fit_language_filters(df)).first().lang_pred == "zz"


def test_predicts_undetermined_without_training_labels(session):
    df = make_documents(session, [(None, "some words")], SCHEMA)
    assert identify_language(df, fit_language_filters(df)).first()[2:] == ("und", 0.0)


def test_sampling_is_capped_per_class_and_deterministic(session):
    df = session.range(3_000).selectExpr("IF(id < 5, 'rare', 'usual') AS lang", "id")
    class_counts = count_by_class(df, "lang")
    sampled = collect_sorted_rows(sample_per_class(df, "lang", class_counts, 40))
    assert [lang for lang, _ in sampled] == ["rare"] * 5 + ["usual"] * 40
    assert (
        collect_sorted_rows(
            sample_per_class(df.repartition(2), "lang", class_counts, 40)
        )
        == sampled
    )


def test_job_is_accurate_on_held_out_documents(session, sample_dir, sample_tables):
    labels = dict(sample_tables.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = collect_by_id(jobs.document_languages(session, sample_dir))
    assert predictions.keys() == labels.keys()
    assert (
        np.mean(
            [
                row.lang_pred == labels[i]
                for i, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.98
    )
