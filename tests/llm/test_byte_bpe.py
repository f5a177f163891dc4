"""Tests for byte-level BPE: parity with the reference tokenizers and lossless round trips."""

import base64
import hashlib
import random
from itertools import batched, chain

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starcube.llm import jobs
from starcube.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    serialize_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    keeps_clutter,
    generate_text,
    add_conflicting_columns,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTES = {bytes([byte]): byte for byte in range(256)}


def generate_edge_case_texts():
    """Generate synthetic texts that exercise every kind of pre-token boundary."""
    parts = [*"    \n\t\r'sta1é,<日😀\x1c\x85\xa0 　᠎​▁", "'ll", "<|endoftext|>"]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 400_000)]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = map(bytes.split, (tokenizer_dir / RANK_FILE).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(session, tokenizer_dir, ranks):
    vocabulary = Vocabulary.from_rank_file(tokenizer_dir / RANK_FILE)
    texts = [
        *generate_edge_case_texts(),
        *(token.decode(errors="ignore") for token in ranks),
    ]
    actual = decode(
        encode(make_documents(session, enumerate(texts)), vocabulary), vocabulary
    ).toArrow()
    encoder = make_encoder(ranks)
    assert actual["ids"].to_pylist() == [
        encoder.encode_ordinary(text or "") for text in texts
    ]
    assert actual["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_token_ids_match_huggingface_tokenizer(session, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    texts = generate_edge_case_texts()[1:-1]
    vocabulary = Vocabulary.from_tokenizer_file(path)
    actual = decode(
        encode(make_documents(session, enumerate(texts)), vocabulary), vocabulary
    ).toArrow()
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual["ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert actual["decoded"].to_pylist() == [text.encode() for text in texts]


def test_unicode_letter_and_digit_classes_match_tiktoken(session):
    """A probe can merge with the next character's first byte only within the same pre-token."""
    probes = [probe + bytes([byte]) for probe in (b"a", b"1") for byte in range(256)]
    ranks = BYTES | {token: rank for rank, token in enumerate(probes, start=256)}
    # Unicode planes 4 and above contain no letters or digits.
    characters = map(chr, chain(range(0xD800), range(0xE000, 0x40000)))
    texts = [
        "".join(f"a{c} 1{c} " for c in batch) for batch in batched(characters, 512)
    ]
    actual = encode(
        make_documents(session, enumerate(texts)), Vocabulary(serialize_model(ranks))
    )
    expected = make_encoder(ranks).encode_ordinary_batch(texts)
    cases = zip(texts, actual.toArrow()["ids"].to_pylist(), expected, strict=True)
    assert [
        hex(ord(text[1])) for text, ids, expected_ids in cases if ids != expected_ids
    ] == []


def test_merges_by_rank_then_leftmost_and_keeps_vocabulary_words_whole(session):
    ranks = BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    texts = ["abc", "aaa", "xyz", "xyzz"]
    actual = encode(
        make_documents(session, enumerate(texts)), Vocabulary(serialize_model(ranks))
    )
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    assert [row.ids for row in actual.collect()] == expected
    assert list(map(make_encoder(ranks).encode_ordinary, texts)) == expected


def test_handles_malformed_input_duplicates_and_extra_columns(session):
    vocabulary = Vocabulary(serialize_model(BYTES))
    # Deliberately corrupted: the middle byte is not valid UTF-8.
    df = add_conflicting_columns(
        session.range(2).selectExpr("string(X'61FF62') AS text"), "ids", "decoded"
    )
    first, second = decode(encode(df, vocabulary), vocabulary).drop("text").collect()
    assert first == second and first.decoded == b"a\xffb" and keeps_clutter(first)
    assert decode(encode(df.limit(0), vocabulary), vocabulary).collect() == []

    id_lists = [([104, 105],), (None,), ([104, None],), ([256],), ([-1],), ([],)]
    decoded = decode(
        make_documents(session, id_lists, "ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in decoded] == [b"hi", None, None, None, None, b""]
    packed = make_documents(
        session, [(b"h\0\0\0",), (None,), (b"h",), (b"i\0\0\0",)], "ids binary"
    )
    assert [row.decoded for row in decode(packed, vocabulary).collect()] == [
        b"h",
        None,
        None,
        b"i",
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTES | {b"ab": 300}], ids=["few bytes", "gap"]
)
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialize_model(ranks)


def test_job_hashes_token_ids_and_decoded_text(
    session, sample_dir, sample_tables, ranks
):
    actual = collect_by_id(jobs.token_round_trip(session, sample_dir))
    encoder = make_encoder(ranks)
    for doc_id, text in sample_tables.sql(
        "SELECT doc_id, text FROM documents"
    ).fetchall():
        ids = np.array(encoder.encode_ordinary(text), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        assert list(actual[doc_id]) == [doc_id, len(ids), *digests]
