"""Splitting and hashing words, and running array code in tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcube.llm.arrays import iter_slices_by_size
from starcube.llm.batches import add_columns, text_bytes
from starcube.llm.words import Letters, Words
from tests.llm.corpus import make_documents

TEXTS = st.lists(
    st.text("ab \t\n\x00\x0eÄZ", max_size=90).map(str.encode), min_size=1, max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_at_ascii_white_space_and_hashed_by_their_bytes(texts):
    words = Words(pa.array([b"skipped", *texts])[1:], lower=True)
    expected = [word for text in texts for word in text.lower().split()]
    places = np.arange(len(expected))
    assert words.phrases(places, places + 1) == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_every_byte_of_a_long_word_counts():
    variants = [
        b"a" * i + b"b" + b"a" * (size - i)
        for size in range(45)
        for i in range(size + 1)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_letters_keep_their_places():
    letters = Letters(pa.array(["İß, 😀Z".encode(), b"", b"\xffa"]))
    assert "".join(map(chr, letters.points)) == " iß   z " + "  " + "  a "


def test_a_row_above_the_limit_is_a_slice_of_its_own():
    parts = list(iter_slices_by_size(np.array([2, 2, 9, 0, 3]), 4))
    assert parts == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_a_filter_on_added_columns_does_not_compute_them_again(session):
    def sizes(texts):
        return [[len(text) for text in texts.to_pylist()]]

    rows = make_documents(session, enumerate(["a", None, "ccc", "dddd"]))
    long_ones = add_columns(rows, sizes, "size int", text_bytes(), slice_bytes=2).where(
        "size > 2"
    )
    assert sorted(row.doc_id for row in long_ones.collect()) == [2, 3]
    assert (
        long_ones._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
