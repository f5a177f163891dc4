"""Language identification based on character n-gram coverage.

Each language has a Bloom filter of its n-grams. The filters use the same size and hash functions
and are stored bit-sliced: a slot holds one bit per language. ANDing an n-gram's slots therefore
gives all languages that contain it, at the cost of a single filter lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.arrays import count_bits, ngram_hashes, lengths_to_parent_indices
from starcube.llm.batches import Columns, add_columns, map_texts, text_bytes
from starcube.llm.sampling import lookup_by_class, count_by_class, sample_per_class
from starcube.llm.scratch import materialize
from starcube.llm.words import SPACE, Letters
from starcube.runtime import in_all_tasks

UNDETERMINED = "und"
GRAM_SIZES = (3, 5)
# Each n-gram maps to two slots, one from each 32-bit half of its hash.
_SLOT_SHIFTS = (0, 32)
_SLICE_BYTES = 1 << 18


def _iter_ngram_hashes(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each size, collapsing runs of spaces."""
    is_letter = letters.points != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[letters.text_starts[:-1]] = True
    code_points = letters.points[keep_mask]
    text_ids = lengths_to_parent_indices(
        np.add.reduceat(keep_mask, letters.text_starts[:-1], dtype=np.int64)
    )
    for size in GRAM_SIZES:
        hashes = ngram_hashes(code_points, size)
        start_text_ids = text_ids[: len(hashes)]
        within_text = start_text_ids == text_ids[size - 1 :]
        yield hashes[within_text].view(np.int64), start_text_ids[within_text]


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        for hashes, _ in _iter_ngram_hashes(
            Letters(batch["text"].filter(languages == language))
        ):
            ngrams, counts = np.unique(hashes, return_counts=True)
            yield [np.full(len(ngrams), language), ngrams, counts]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from most to least common language.

    Bit ``i`` of each row of ``slots`` belongs to ``languages[i]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: tuple[str, ...], slots: np.ndarray) -> LanguageFilters:
        """Create filters, estimating their false positive rates from their fill ratios."""
        fill_ratios = [
            (slots[:, bit // 8] >> bit % 8 & 1).mean() for bit in range(len(languages))
        ]
        return cls(languages, slots, np.array(fill_ratios) ** len(_SLOT_SHIFTS))

    def known_shares(self, letters: Letters) -> np.ndarray:
        """Estimate the fraction of each text's n-grams covered by each language.

        Corrects for false positives: true coverage ``s`` gives a hit rate of ``s + (1 - s) * fpr``.
        """
        num_texts = len(letters.texts)
        hits = np.zeros((num_texts, 8 * self.slots.shape[1]))
        ngram_counts = np.zeros(num_texts)
        for hashes, text_ids in _iter_ngram_hashes(letters):
            slot_values = [
                self.slots.take(hashes >> shift & len(self.slots) - 1, axis=0)
                for shift in _SLOT_SHIFTS
            ]
            hits += count_bits(np.bitwise_and.reduce(slot_values), text_ids, num_texts)
            ngram_counts += np.bincount(text_ids, minlength=num_texts)
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        fpr = self.false_positive_rates
        return (hit_rates - fpr) / np.maximum(1 - fpr, 1e-9)


def _select_distinctive_ngrams(examples: DataFrame, rarity: float) -> DataFrame:
    """Select each language's n-grams, excluding those far more frequent in another language."""
    partial_counts = map_texts(
        examples, _count_ngrams, "language int, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = dict(counts.groupBy("language").sum("uses").collect())
    rates = counts.withColumn(
        "rate", F.col("uses") / lookup_by_class("language", totals)
    )
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    return rates.withColumn("highest", max_rate).where(
        F.col("rate") >= rarity * F.col("highest")
    )


def fit_language_filters(
    labelled: DataFrame,
    texts_per_language: int = 2_000,
    slot_bits: int = 21,
    rarity: float = 0.2,
) -> LanguageFilters:
    """Build Bloom filters from at most ``texts_per_language`` distinct full texts per ``lang``.

    The filters always have ``2 ** slot_bits`` slots. An n-gram is excluded from a language if its
    frequency there is below ``rarity`` times its frequency in another, so that foreign quotations
    do not contaminate the filters. Rows with a null ``lang`` are ignored, null texts are treated as
    empty, and duplicate rows count once. Without labelled rows, the result has no languages.
    """
    if not 6 <= slot_bits <= 32:
        raise ValueError("slot_bits must be from 6 to 32")
    rows = labelled.select(F.col("lang").cast("string"), text_bytes()).where(
        "lang IS NOT NULL"
    )
    lang_counts = count_by_class(rows, "lang")
    slots = np.zeros((1 << slot_bits, max(1, -(-len(lang_counts) // 8))), np.uint8)
    if not lang_counts:
        return LanguageFilters.of((), slots)

    lang_id = lookup_by_class(
        "lang", {language: index for index, language in enumerate(lang_counts)}
    )
    sample = sample_per_class(rows, "lang", lang_counts, texts_per_language)
    examples = in_all_tasks(sample.select(lang_id.alias("language"), "text"), "text")
    slots_sql = ", ".join(
        f"shiftright(gram, {shift}) & {len(slots) - 1}" for shift in _SLOT_SHIFTS
    )
    bitmap_words = (
        _select_distinctive_ngrams(examples.sortWithinPartitions("language"), rarity)
        .selectExpr("language", f"explode(array({slots_sql})) AS slot")
        .groupBy("language", F.expr("slot div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    language, word_index, bits = (column.to_numpy() for column in bitmap_words.columns)
    for index in range(len(lang_counts)):
        bitmap = np.zeros(len(slots) // 64, "<i8")
        bitmap[word_index[language == index]] = bits[language == index]
        slots[:, index // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), bitorder="little") << index % 8
        )
    return LanguageFilters.of(tuple(lang_counts), slots)


def _predict(texts: pa.Array, filters: LanguageFilters) -> Columns:
    if not filters.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    letters = Letters(texts)
    coverage = filters.known_shares(letters)
    has_letter_mask = [any(map(str.isalpha, text)) for text in letters.texts]
    predictions = [
        filters.languages[best] if has_letter else UNDETERMINED
        for best, has_letter in zip(coverage.argmax(axis=1), has_letter_mask)
    ]
    return [predictions, coverage.max(axis=1).clip(0, 1) * has_letter_mask]


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram coverage of ``text``, and that
    coverage as ``lang_score``, from 0 to 1. Reads each text in full and requires no shuffle.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if ``filters`` has no
    languages. Ties go to the language with more labelled rows, then to the first by name. Duplicate
    rows get identical results. Existing columns with the output names are replaced and other
    columns are preserved. Empty input returns an empty result.
    """
    predict = partial(_predict, filters=filters)
    schema = "lang_pred string, lang_score double"
    return add_columns(
        documents, predict, schema, text_bytes(), slice_bytes=_SLICE_BYTES
    )
