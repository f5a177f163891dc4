"""Fingerprints for estimating the compression-based similarity of two texts.

A text is parsed into the phrases of a Lempel-Ziv dictionary, and the lowest hashes of that set form
its signature. See Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv
Jaccard distance" (2017).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from starcube.llm.arrays import run_start_mask, list_array, lengths_to_offsets
from starcube.llm.batches import Columns, add_columns, text_bytes

SIGNATURE_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Build a text's Lempel-Ziv dictionary by repeatedly consuming the shortest unseen prefix."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(text: bytes, size: int) -> np.ndarray:
    phrases = extract_lz_phrases(text.decode(errors="replace"))
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    hashes = np.sort(hashes.view(np.int32))
    return hashes[run_start_mask(hashes)][:size]


def _compute_signatures(texts: pa.Array, size: int) -> Columns:
    signatures = [_compute_signature(text, size) for text in texts.to_pylist()]
    return [
        list_array(
            np.concatenate(signatures), lengths_to_offsets(list(map(len, signatures)))
        )
    ]


def add_fingerprint(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a column ``name`` with the ``size`` lowest phrase hashes of each full text, sorted.

    Requires no shuffle. Identical texts and duplicate rows get the same fingerprint, and null or
    empty texts get an empty array. A very long text only needs memory for its own dictionary.
    An existing ``name`` column is replaced and other columns are preserved. Empty input returns
    an empty result.
    """
    compute = partial(_compute_signatures, size=size)
    return add_columns(documents, compute, f"`{name}` array<int>", text_bytes(text))


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``size``.

    The result is exact if the union has at most ``size`` phrases. Two empty texts have a
    similarity of 1, and a null fingerprint returns null.
    """
    union_sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(union_sample, F.array_intersect(left, right))
    sample_size = F.array_size(union_sample)
    return F.when(F.array_size(left) + F.array_size(right) == 0, 1.0).otherwise(
        F.array_size(intersection) / sample_size
    )
