"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on tokens labelled by character spans. When only document-level labels are
available, ``add_cue_spans`` derives spans by selecting a small set of words and prefixes that
predict the toxic label. Logistic regression then maps a document's token marginals to the
probability that it is labelled toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm import crf
from starcube.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    span_lists,
)
from starcube.llm.batches import Columns, add_columns, map_texts, text_bytes
from starcube.llm.sampling import count_by_class, sample_per_class
from starcube.llm.scratch import materialize
from starcube.llm.words import SPACE, Letters
from starcube.runtime import in_all_tasks

# Token features are the full word and its prefixes of these lengths, to handle inflections.
PREFIX_LENGTHS = (4, 5, 6, 7, 8, 10)
SPANS_TYPE = "array<struct<start:long,end:long>>"
_HASH_BASE = 0x9E3779B97F4A7C15
_NUM_AGGREGATES = 5
_CHAIN_TOKENS = 12
_SHINGLE_SIZES = (3, 4, 5, 6)


class _Tokens:
    """Tokens (runs of letters) in a text batch, with one row of hashes per feature type."""

    def __init__(self, texts: pa.Array) -> None:
        letters = Letters(texts)
        boundaries = np.flatnonzero(np.diff(letters.points != SPACE)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self.counts = np.diff(np.searchsorted(starts, letters.text_starts))
        self.text = lengths_to_parent_indices(self.counts)
        text_offsets = letters.text_starts[self.text] + 1
        self.starts = starts - text_offsets
        self.ends = ends - text_offsets

        # One prefix sum gives the polynomial hash of any substring. A prefix longer than its
        # word is truncated after the trailing space.
        powers, inverses = (
            np.cumprod(np.full(len(letters.points), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.cumsum(powers * letters.points)
        start_sums = prefix_sums[starts - 1]
        scale = inverses[starts - 1]
        last_positions = [
            ends,
            *(np.minimum(starts + length - 1, ends) for length in PREFIX_LENGTHS),
        ]
        hashes = [(prefix_sums[last] - start_sums) * scale for last in last_positions]
        self.features = mix64(np.array(hashes)).view(np.int64)

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return the code point ranges of consecutive selected tokens for each text."""
        is_start = run_start_mask(self.text, mask)
        first = mask & is_start
        last = mask & np.roll(is_start, -1)
        return span_lists(
            self.text[first], self.starts[first], self.ends[last], len(self.counts)
        )

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap a span in their text."""
        shift = lengths_to_parent_indices(list_lengths(spans)) << 32
        bounds = (bound.fill_null(0).to_numpy() for bound in spans.flatten().flatten())
        starts, ends = (bound.clip(0, 2**31) + shift for bound in bounds)
        starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
        num_started = np.searchsorted(starts, self.ends + (self.text << 32))
        return num_started > np.searchsorted(
            ends, self.starts + (self.text << 32), "right"
        )


def _min_shingle_hashes(texts: pa.Array) -> Columns:
    """Return the MinHash for each text and shingle size, or null if the text is too short."""
    tokens = _Tokens(texts)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full((len(texts), len(_SHINGLE_SIZES)), sentinel)
    for column, size in zip(min_hashes.T, _SHINGLE_SIZES):
        hashes = ngram_hashes(tokens.features[0].view(np.uint64), size).view(np.int64)
        valid_idx = np.flatnonzero(
            tokens.text[: len(hashes)] == tokens.text[size - 1 :]
        )
        np.minimum.at(column, tokens.text[valid_idx], hashes[valid_idx])
    values = pa.array(min_hashes.ravel(), mask=min_hashes.ravel() == sentinel)
    return [list_array(values, np.arange(len(texts) + 1) * len(_SHINGLE_SIZES))]


def _drop_near_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Keep one text per near-duplicate group, so its words are not all mistaken for cues."""
    hashed = add_columns(
        texts, _min_shingle_hashes, "lowest array<long>", F.col("text")
    )
    hashed = materialize(hashed.withColumn("lot", F.xxhash64("text")))
    duplicates = (
        hashed.selectExpr("toxic", "lot", "explode(array_compact(lowest)) AS shingle")
        .selectExpr(
            "lot", "lot > min(lot) OVER (PARTITION BY toxic, shingle) AS is_copy"
        )
        .where("is_copy")
    )
    deduplicated = hashed.join(F.broadcast(duplicates), "lot", "left_anti")
    return materialize(deduplicated.select("text", "toxic"))


def _features_by_text(texts: pa.Array) -> list[np.ndarray]:
    """Return each distinct (feature, text) pair with its occurrence count.

    A prefix shared by several distinct words in a text is a stronger signal than one that may
    occur by chance. It is emitted again as a separate feature, with its hash bits inverted.
    """
    tokens = _Tokens(texts)
    keys = pd.factorize(tokens.features[0])[0] * len(texts) + tokens.text
    _, first_idx, term_freq = np.unique(keys, return_index=True, return_counts=True)
    features = tokens.features[:, first_idx]
    type_idx, word_idx = np.nonzero(
        np.vstack([term_freq > 0, features[1:] != features[0]])
    )
    feature_ids, hashes = pd.factorize(features[type_idx, word_idx])
    keys = feature_ids * len(texts) + tokens.text[first_idx[word_idx]]
    pairs, pair_idx, word_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    feature_ids, text_idx = np.divmod(pairs, len(texts))
    base_features = (
        hashes[feature_ids],
        text_idx,
        np.bincount(pair_idx, term_freq[word_idx]).astype(int),
    )
    shared_prefixes = (
        column[word_counts > 1]
        for column in (~hashes[feature_ids], text_idx, word_counts - 1)
    )
    return [np.concatenate(parts) for parts in zip(base_features, shared_prefixes)]


def _count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each feature's document frequency, overall and in toxic texts."""
    hashes, text_idx, _ = _features_by_text(batch["text"])
    feature_ids, features = pd.factorize(hashes)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
    yield [
        features,
        np.bincount(feature_ids),
        np.bincount(feature_ids[is_toxic], minlength=len(features)),
    ]


def _list_candidates(texts: pa.Array, candidates: pd.Index) -> Columns:
    """Return the candidate indices found in each text, and whether each occurs more than once."""
    hashes, text_idx, counts = _features_by_text(texts)
    candidate_idx = candidates.get_indexer(hashes)
    matches = np.flatnonzero(candidate_idx >= 0)
    matches = matches[np.argsort(text_idx[matches], kind="stable")]
    offsets = lengths_to_offsets(np.bincount(text_idx[matches], minlength=len(texts)))
    return [
        list_array(candidate_idx[matches], offsets),
        list_array(counts[matches] > 1, offsets),
    ]


def _select_cues(
    occurrences: pa.Table, clean_freq: np.ndarray, num_clean: int, min_gain: float
) -> list[int]:
    """Greedily select candidates by gain on uncovered toxic texts, until none reaches ``min_gain``.

    ``occurrences`` has one row per toxic text. High-confidence candidates are selected together,
    so that one is not skipped because it mostly co-occurs with another.
    """
    list_columns = [
        occurrences[name].combine_chunks() for name in ("candidates", "repeated")
    ]
    candidate_idx, is_repeated = (
        column.flatten().to_numpy(zero_copy_only=False) for column in list_columns
    )
    text_idx, count_candidates = lengths_to_parent_indices(
        list_lengths(list_columns[0])
    ), partial(np.bincount, minlength=len(clean_freq))
    selected = []
    uncovered = np.ones(len(occurrences), bool)
    toxic_freq = count_candidates(candidate_idx)
    repeat_freq = count_candidates(candidate_idx[is_repeated])
    while uncovered.any() and toxic_freq.any():
        precision = toxic_freq / (toxic_freq + clean_freq).clip(1)
        lift = precision * (uncovered.sum() + num_clean) / uncovered.sum()
        gain = (
            (toxic_freq + repeat_freq)
            * precision
            * np.log(lift.clip(1))
            * (toxic_freq > 1)
        )
        if gain.max() < min_gain:
            break
        high_confidence = (gain > 2 * min_gain) & (precision > 0.9)
        new_cues = np.union1d(gain.argmax(), np.flatnonzero(high_confidence))
        selected += new_cues.tolist()
        uncovered[text_idx[np.isin(candidate_idx, new_cues)]] = False
        text_idx, candidate_idx, is_repeated = [
            column[uncovered[text_idx]]
            for column in (text_idx, candidate_idx, is_repeated)
        ]
        toxic_freq = count_candidates(candidate_idx)
        repeat_freq = count_candidates(candidate_idx[is_repeated])
    return selected


def _find_cue_spans(texts: pa.Array, cues: np.ndarray) -> Columns:
    tokens = _Tokens(texts)
    return [tokens.spans(np.isin(tokens.features, cues).any(axis=0))]


def add_cue_spans(examples: DataFrame, min_gain: float = 14.0) -> DataFrame:
    """Add ``spans`` marking the words that predict the ``toxic`` label in a bounded text sample.

    A cue is a feature that occurs mostly in toxic texts. It must improve the label log-likelihood
    by ``min_gain`` nats; at the default, about one feature in a million does so by chance. Every
    occurrence is marked regardless of label, since one cue alone may not make a text toxic.
    Unlabelled rows are dropped. Candidates are all features that occur in multiple toxic texts,
    and in more than twice as many toxic texts as clean ones.
    """
    examples = examples.where("toxic IS NOT NULL")
    texts = _drop_near_duplicate_texts(examples.select(text_bytes(), "toxic"))
    num_clean = texts.where("NOT toxic").count()
    feature_counts = (
        map_texts(texts, _count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(texts - toxic) AS clean"))
        .where("toxic > 1 AND toxic > 2 * clean")
        .selectExpr("feature", "clean", "2 * clean - toxic AS doubt")
        .toArrow()
        .sort_by([("doubt", "ascending"), ("feature", "ascending")])
    )
    candidates = feature_counts["feature"].to_numpy()
    find_candidates = partial(_list_candidates, candidates=pd.Index(candidates))
    schema = "candidates array<int>, repeated array<boolean>"
    toxic_texts = add_columns(
        texts.where("toxic"), find_candidates, schema, F.col("text")
    )
    occurrences = toxic_texts.select("candidates", "repeated").toArrow()
    cues = candidates[
        _select_cues(
            occurrences, feature_counts["clean"].to_numpy(), num_clean, min_gain
        )
    ]
    find_spans = partial(_find_cue_spans, cues=np.concatenate([cues, ~cues]))
    return add_columns(examples, find_spans, f"spans {SPANS_TYPE}", text_bytes())


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger with ``scores`` for hashed ``features``, a bias, and a toxic-to-toxic weight."""

    features: np.ndarray
    scores: np.ndarray
    bias: float
    cohesion: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def marginals(self, tokens: _Tokens) -> np.ndarray:
        """Return the probability that each token is toxic, given its full text."""
        feature_ids = self._index.get_indexer(tokens.features.ravel()).reshape(
            tokens.features.shape
        )
        positions = np.arange(len(tokens.text)) + tokens.text + 1
        scores = np.full(len(positions) + len(tokens.counts) + 1, crf.GAP)
        scores[positions] = (
            np.append(self.scores, 0)[feature_ids].sum(axis=0) + self.bias
        )
        return crf.ForwardBackward(
            scores, crf.build_transition_matrix(self.cohesion)
        ).marginals[positions]


def _split_into_chains(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Split texts into chains, collapsing consecutive repeated words so spam cannot dominate."""
    tokens = _Tokens(batch["text"])
    keep_mask = run_start_mask(tokens.text, tokens.features[0])
    tags = tokens.inside(batch["spans"])[keep_mask]
    positions = concat_ranges(0, np.bincount(tokens.text[keep_mask]))
    offsets = np.append(np.flatnonzero(positions % _CHAIN_TOKENS == 0), len(tags))
    features = list_array(
        tokens.features.T[keep_mask].ravel(), offsets * len(tokens.features)
    )
    yield [
        np.diff(lengths_to_offsets(tags)[offsets]) > 0,
        features,
        list_array(tags, offsets),
    ]


def fit_tagger(
    examples: DataFrame, chains_per_class: int = 6_000, l2_penalty: float = 0.3
) -> SpanTagger:
    """Train the CRF on texts whose ``spans`` give the code point ranges of toxic words.

    Texts are split into chains of twelve tokens. Up to ``chains_per_class`` chains are sampled per
    class (with or without a toxic token) and weighted to represent the full dataset. Null spans
    are treated as empty. If no token is labelled toxic, the tagger never predicts toxicity.
    """
    texts = examples.select(text_bytes(), F.col("spans").cast(SPANS_TYPE))
    schema = "toxic boolean, features array<long>, tags array<boolean>"
    chains = map_texts(texts, _split_into_chains, schema)
    class_counts = count_by_class(chains, "toxic")
    if True not in class_counts:
        return SpanTagger(np.empty(0, np.int64), np.empty(0), -np.inf, 0.0)
    sampled_chains = sample_per_class(chains, "toxic", class_counts, chains_per_class)
    sample = (
        sampled_chains.withColumn("lot", F.xxhash64(*sampled_chains.columns))
        .toArrow()
        .sort_by("lot")
    )
    is_toxic = sample["toxic"].to_numpy()
    weights = np.array([class_counts.get(False, 0), class_counts[True]]) / np.bincount(
        is_toxic, minlength=2
    ).clip(1)
    tags, features = (sample[name].combine_chunks() for name in ("tags", "features"))
    feature_ids, hashes = pd.factorize(features.flatten().to_numpy())
    scores, bias, transition_weight = crf.fit_crf(
        feature_ids.reshape(-1, 1 + len(PREFIX_LENGTHS)).T.copy(),
        tags.flatten().to_numpy(zero_copy_only=False),
        list_lengths(tags),
        weights[is_toxic.astype(int)],
        l2_penalty,
    )
    return SpanTagger(hashes, scores, bias, transition_weight)


def _aggregate_marginals(tokens: _Tokens, marginals: np.ndarray) -> np.ndarray:
    """Aggregate token marginals into one feature vector per text.

    The features are an intercept, the maximum marginal, and the log-scaled distinct count, total
    count and density of toxic words. Small marginals are ignored, as they add up in long texts.
    """
    token_idx = np.flatnonzero(marginals > 0.05)
    order = np.lexsort(
        [-marginals[token_idx], tokens.features[0, token_idx], tokens.text[token_idx]]
    )
    token_idx = token_idx[order]
    text_idx = tokens.text[token_idx]
    probs = marginals[token_idx]
    num_texts = len(tokens.counts)
    max_probs = np.zeros(num_texts)
    np.maximum.at(max_probs, text_idx, probs)
    distinct_counts = np.bincount(
        text_idx,
        probs * run_start_mask(text_idx, tokens.features[0, token_idx]),
        num_texts,
    )
    total_counts = np.bincount(text_idx, probs, num_texts)
    density = 1000 * total_counts / (tokens.counts + 1)
    return np.column_stack(
        [
            np.ones(num_texts),
            max_probs,
            *np.log1p([distinct_counts, total_counts, density]),
        ]
    )


def _compute_document_features(texts: pa.Array, tagger: SpanTagger) -> Columns:
    tokens = _Tokens(texts)
    return [_aggregate_marginals(tokens, tagger.marginals(tokens)).tolist()]


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_monotonic_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with non-negative coefficients, except for the intercept."""
    active = np.ones(features.shape[1], bool)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (features * active) @ params
        loss = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + params @ params / 20
        )
        return (
            loss,
            (weights * (_logistic(logits) - targets)) @ (features * active)
            + params / 10,
        )

    while (coefs := crf.minimize(objective, np.zeros(len(active)), steps=200))[
        1:
    ].min() < 0:
        active[1 + coefs[1:].argmin()] = False
    return coefs


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic coefficients that map its marginals to a document score."""

    tagger: SpanTagger
    curve: np.ndarray


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, texts_per_class: int = 3_000
) -> ToxicityModel:
    """Train a toxicity model on at most ``texts_per_class`` full texts from each class.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or false for clean text). Null labels and
    labels with no matching document are ignored; duplicate rows and texts count once. With no
    labels, every text scores 0.5. With only one class, all scores are biased towards that class.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .where("toxic IS NOT NULL")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = count_by_class(valid_labels, "toxic")
    sampled_labels = F.broadcast(
        sample_per_class(valid_labels, "toxic", class_counts, texts_per_class)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )
    examples = materialize(in_all_tasks(texts, "text").distinct())
    tagger = fit_tagger(materialize(add_cue_spans(examples)))

    compute_features = partial(_compute_document_features, tagger=tagger)
    featurized = add_columns(
        examples, compute_features, "inputs array<double>", text_bytes()
    )
    rows = sorted(featurized.select("toxic", "inputs").collect())
    targets = np.array([row.toxic for row in rows], int)
    features = np.array([row.inputs for row in rows]).reshape(-1, _NUM_AGGREGATES)
    class_priors = np.array(
        [class_counts.get(False, 0), class_counts.get(True, 0)]
    ) / max(sum(class_counts.values()), 1)
    weights = len(rows) * class_priors / np.bincount(targets, minlength=2).clip(1)
    return ToxicityModel(
        tagger, _fit_monotonic_logistic(features, targets, weights[targets])
    )


def _score(texts: pa.Array, model: ToxicityModel) -> Columns:
    tokens = _Tokens(texts)
    marginals = model.tagger.marginals(tokens)
    return [
        _logistic(_aggregate_marginals(tokens, marginals) @ model.curve),
        tokens.spans(marginals > 0.5),
    ]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans`` for each full ``text``.

    A span is a run of words that each have a toxic probability above 0.5. ``start`` and ``end`` are
    zero-based code point offsets, with ``end`` exclusive. No shuffle is required, and each text is
    scored as one chain regardless of length. Texts that are null or have no letters get the minimum
    score and no spans. Duplicate rows get identical results. Other columns pass through unless an
    output column of the same name replaces them. Empty input produces an empty result.
    """
    schema = f"toxicity double, toxic_spans {SPANS_TYPE}"
    return add_columns(documents, partial(_score, model=model), schema, text_bytes())
