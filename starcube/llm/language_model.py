"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

The model uses the Chinese restaurant process (CRP) representation. Each context word has a
restaurant whose customers are the tokens that follow it. Each table adds one customer to a parent
restaurant shared by all contexts, whose base distribution is uniform over the vocabulary plus one
unknown word. See Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes"
(2006).

Neither the vocabulary nor the bigrams fit on one machine, so both stay distributed:

- Words are identified by 64-bit hashes and range-partitioned into vocabulary *shards*.
- The (context, word) bigram matrix is partitioned into a square grid of *cells*, which spreads a
  frequent context or word across a whole row or column of tasks.

In a Gibbs sweep, each cell resamples its bigrams' table counts and sends per-word partial sums to
the shards. The shards aggregate them, resample the parent restaurant, and respond with totals. Each
bigram is conditioned on the previous sweep's state and seeded from its own hash, so the result is
independent of the grid size and partitioning. Several chains run in parallel, and a token's
probability is the mean of their predictions.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import run_start_mask, list_array, lengths_to_offsets, mix64
from starcube.llm.batches import Columns, map_partitions, map_texts, text_bytes
from starcube.llm.scratch import ScratchTable, materialize
from starcube.llm.seating import SeatingSampler, SeatingContext
from starcube.llm.words import Words
from starcube.runtime import create_small_df

# End-of-text token, also used as the context of a text's first token.
_BOUNDARY = np.uint64(0)
_CELL_SCHEMA = "cell long, tokens long, content binary"
_SHARD_RESPONSE_SCHEMA = "cell long, shard long, content binary, sums array<long>"
_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_PARTIAL_SUMS_SCHEMA = """bucket long, doc_id array<long>, n_tokens array<long>, n_known array<long>,
    base_score array<double>, score array<double>"""
_MAX_HOT_CELLS = 100_000
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters: discounts, strengths, and the number of Gibbs chains and sweeps."""

    discount: float = 0.9
    strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    chains: int = 3
    sweeps: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("a discount lies strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.chains) <= 0
            or self.sweeps < 0
        ):
            raise ValueError(
                "strengths and chains must be positive, and sweeps not negative"
            )

    def lots(self, hashes: np.ndarray, sweep: int, chain: int) -> np.ndarray:
        """Return a deterministic 64-bit seed for each hash in the given sweep and chain."""
        salt = np.random.SeedSequence([self.seed, sweep, chain]).generate_state(
            1, np.uint64
        )
        return mix64(hashes ^ salt)


class _Cell(NamedTuple):
    """Distinct bigrams as indices into the sorted ``hashes``. Table counts have a row per chain."""

    hashes: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray


class _WordTotals(NamedTuple):
    """Customer and table counts per word, in its own restaurant and in the parent restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class _ParentTotals(NamedTuple):
    """Corpus token count, vocabulary size, and the parent's customer and table counts per chain."""

    tokens: int
    vocabulary: int
    customers: np.ndarray
    tables: np.ndarray


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    downcast = [
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
    ]
    return zstandard.compress(
        pickle.dumps([downcast, [array.dtype.str for array in arrays]]), 1
    )


def _deserialize_arrays(content: pa.BinaryScalar) -> list[np.ndarray]:
    arrays, dtypes = pickle.loads(zstandard.decompress(content.as_buffer()))
    return [array.astype(dtype) for array, dtype in zip(arrays, dtypes)]


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum a vector, or each row of a matrix, by ``index``."""
    rows = [np.bincount(index, row, size) for row in np.atleast_2d(values)]
    return np.array(rows, np.int64).reshape(*values.shape[:-1], size)


def _get_shard_ids(hashes: np.ndarray, side: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * side**2 >> 32


def _get_cell_ids(contexts: np.ndarray, words: np.ndarray, side: int) -> np.ndarray:
    return (
        _get_shard_ids(contexts, side) // side * side
        + _get_shard_ids(words, side) // side
    )


def _iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
        yield int(keys[start]), slice(start, stop)


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Return each key with an iterator over its batches. The input must be sorted by ``key``."""
    parts = (
        batch[run]
        for batch in batches
        for _, run in _iter_key_runs(batch[key].to_numpy())
    )
    return groupby(parts, lambda part: part[key][0].as_py())


def _partition_by_key(
    df: DataFrame, key: str, num_keys: int, *sort_cols: Column
) -> DataFrame:
    """Partition and sort by a key in ``[0, num_keys)``. Hashing so few keys would cause skew."""
    return df.repartitionById(num_keys, F.col(key).cast("int")).sortWithinPartitions(
        key, *sort_cols
    )


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and word hashes of each token, and the token count of each text."""
    words = Words(batch["text"], lower=True)
    tokens = np.insert(words.hashes(), words.first[1:], _BOUNDARY)
    return np.roll(tokens, 1), tokens, words.counts + 1


def _group_by_cell(cells: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return one row per cell, collecting each column's values into a list."""
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(cells[order]))
    offsets = np.append(run_starts, len(cells))
    signed = (
        column.view(np.int64) if column.dtype == np.uint64 else column
        for column in columns
    )
    return [
        cells[order[run_starts]],
        *(list_array(column[order], offsets) for column in signed),
    ]


def _flatten_list_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].flatten().to_numpy() for name in names]


def _aggregate_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct bigrams, grouped by context, with their summed counts."""
    (context_idx, contexts), (word_idx, words) = pd.factorize(contexts), pd.factorize(
        words
    )
    pair_keys, pair_idx = np.unique(
        context_idx * len(words) + word_idx, return_inverse=True
    )
    context_idx, word_idx = np.divmod(pair_keys, len(words))
    return [
        contexts[context_idx],
        words[word_idx],
        _sum_by_index(pair_idx, counts, len(pair_keys)),
    ]


def _count_pairs(batch: pa.RecordBatch, side: int) -> Iterator[Columns]:
    """Count bigrams per cell. Held-out ones add 0 but are kept so the cell fetches their totals."""
    contexts, words, token_counts = _tokens(batch)
    is_training = np.repeat(
        batch["learned"].to_numpy(zero_copy_only=False), token_counts
    )
    _, tokens_per_cell = np.unique(
        _get_cell_ids(contexts, words, side), return_counts=True
    )
    contexts, words, counts = _aggregate_pair_counts(contexts, words, is_training)
    yield [
        *_group_by_cell(_get_cell_ids(contexts, words, side), contexts, words, counts),
        tokens_per_cell,
    ]


def _build_cells(batches: Iterator[pa.RecordBatch], chains: int) -> Iterator[Columns]:
    """Aggregate each cell's counts incrementally and start each observed bigram with one table."""

    def merge_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        return _aggregate_pair_counts(*map(np.concatenate, zip(*parts)))

    for cell_id, group in _group_batches_by_key(batches, "cell"):
        parts, num_tokens = [], 0
        for batch in group:
            parts.append(_flatten_list_columns(batch, "contexts", "words", "counts"))
            num_tokens += int(batch["tokens"].to_numpy().sum())
            if sum(len(part[0]) for part in parts) > 3 * len(parts[0][0]):
                parts = [merge_counts(parts)]
        contexts, words, customers = merge_counts(parts)
        index, hashes = pd.factorize(
            np.concatenate([contexts, words]).view(np.uint64), sort=True
        )
        tables = np.tile(np.minimum(customers, 1), (chains, 1))
        parent_tables = np.zeros((chains, len(hashes)), np.int64)
        yield [
            [cell_id],
            [num_tokens],
            [
                _serialize_arrays(
                    hashes, *np.split(index, 2), customers, tables, parent_tables
                )
            ],
        ]


def _emit_partial_totals(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[Columns]:
    """Emit each cell's per-word partial totals, split by shard."""
    for batch in batches:
        for cell_id, content in zip(batch["cell"].to_pylist(), batch["content"]):
            cell = _Cell(*_deserialize_arrays(content))
            num_words = len(cell.hashes)
            columns = [
                cell.hashes,
                _sum_by_index(cell.context, cell.customers, num_words),
                _sum_by_index(cell.context, cell.tables, num_words),
                _sum_by_index(cell.word, cell.tables, num_words),
                cell.parent_tables,
            ]
            shard_ids, runs = zip(*_iter_key_runs(_get_shard_ids(cell.hashes, side)))
            payloads = [
                _serialize_arrays(*(column[..., run] for column in columns))
                for run in runs
            ]
            yield [list(shard_ids), [cell_id] * len(shard_ids), payloads]


def _compute_shard_responses(
    batches: Iterator[pa.RecordBatch],
    model: PitmanYor,
    parent: _ParentTotals | None,
    sweep: int,
) -> Iterator[Columns]:
    """Aggregate each shard's word totals, resample its parent tables, and respond to each cell.

    A shard's first response also carries its contribution to the sums in ``_ParentTotals``.
    """
    sampler = SeatingSampler(model.parent_discount)
    for shard_id, group in _group_batches_by_key(batches, "shard"):
        requests = pa.Table.from_batches(group)
        partials = [_deserialize_arrays(content) for content in requests["content"]]
        all_hashes, *counts, prev_parent_tables = (
            np.concatenate(part, axis=-1) for part in zip(*partials)
        )
        word_idx, hashes = pd.factorize(all_hashes)
        customers, tables, parent_customers = (
            _sum_by_index(word_idx, count, len(hashes)) for count in counts
        )
        parent_tables = np.minimum(parent_customers, 1)
        if parent is not None:
            parent_tables[:, word_idx] = prev_parent_tables
            base_probs = np.full(len(hashes), 1 / (parent.vocabulary + 1))
            for chain in range(model.chains):
                other_tables = parent.tables[chain] - parent_tables[chain]
                backoff_weight = (
                    model.parent_strength + model.parent_discount * other_tables
                )
                seating_context = SeatingContext(backoff_weight, base_probs, 0)
                seeds = model.lots(hashes, sweep, chain)
                parent_tables[chain] = sampler.reseat(
                    parent_customers[chain],
                    parent_tables[chain],
                    seating_context,
                    seeds,
                )

        totals = _WordTotals(customers, tables, parent_customers, parent_tables)
        sums = [
            customers.sum(),
            np.count_nonzero(customers),
            *parent_customers.sum(1),
            *parent_tables.sum(1),
        ]
        indices_by_cell = np.split(
            word_idx, np.cumsum([len(part[0]) for part in partials[:-1]], dtype=int)
        )
        responses = [
            _serialize_arrays(*(total[..., indices] for total in totals))
            for indices in indices_by_cell
        ]
        null_sums = [None] * (len(responses) - 1)
        yield [
            requests["cell"].combine_chunks(),
            [shard_id] * len(responses),
            responses,
            [sums, *null_sums],
        ]


def _read_cell(batch: pa.RecordBatch, row: int) -> tuple[_Cell, _WordTotals]:
    responses = [
        _deserialize_arrays(response) for response in batch["answers"][row].values
    ]
    totals = _WordTotals(*(np.concatenate(part, axis=-1) for part in zip(*responses)))
    return _Cell(*_deserialize_arrays(batch["content"][row])), totals


def _parent_probability(
    model: PitmanYor,
    parent: _ParentTotals,
    chain: int,
    customers: np.ndarray,
    tables: np.ndarray,
) -> np.ndarray:
    backoff_weight = (
        model.parent_strength + model.parent_discount * parent.tables[chain]
    )
    weight = (
        customers
        - model.parent_discount * tables
        + backoff_weight / (parent.vocabulary + 1)
    )
    return weight / (model.parent_strength + parent.customers[chain])


def _reseat_cells(
    batches: Iterator[pa.RecordBatch],
    model: PitmanYor,
    parent: _ParentTotals,
    sweep: int,
) -> Iterator[Columns]:
    sampler = SeatingSampler(model.discount)
    for batch in batches:
        for row in range(len(batch)):
            cell, totals = _read_cell(batch, row)
            repeated = np.flatnonzero(cell.customers > 1)
            context_idx = cell.context[repeated]
            word_idx = cell.word[repeated]
            customers = cell.customers[repeated]
            pair_hashes = (
                mix64(cell.hashes[context_idx] + np.uint64(1)) + cell.hashes[word_idx]
            )
            for chain, tables in enumerate(cell.tables[:, repeated]):
                parent_customers = totals.parent_customers[chain, word_idx] - tables
                parent_tables = np.minimum(
                    totals.parent_tables[chain, word_idx], parent_customers + 1
                )
                seating_context = SeatingContext(
                    model.strength
                    + model.discount * (totals.tables[chain, context_idx] - tables),
                    _parent_probability(
                        model, parent, chain, parent_customers, parent_tables
                    ),
                    1 / (model.parent_strength + parent.customers[chain]),
                )
                seeds = model.lots(pair_hashes, sweep, chain)
                cell.tables[chain, repeated] = sampler.reseat(
                    customers, tables, seating_context, seeds
                )
            content = _serialize_arrays(
                *cell._replace(parent_tables=totals.parent_tables)
            )
            yield [
                batch["cell"][row : row + 1],
                batch["tokens"][row : row + 1],
                [content],
            ]


def _predict(
    cell: _Cell, totals: _WordTotals, model: PitmanYor, parent: _ParentTotals
) -> np.ndarray:
    """Return P(word | context) for each bigram, averaged over the chains."""
    weight = np.zeros(len(cell.word))
    for chain in range(model.chains):
        parent_probs = _parent_probability(
            model,
            parent,
            chain,
            totals.parent_customers[chain],
            totals.parent_tables[chain],
        )
        backoff_weight = model.strength + model.discount * totals.tables[chain]
        weight += cell.customers - model.discount * cell.tables[chain]
        weight += backoff_weight[cell.context] * parent_probs[cell.word]
    return weight / model.chains / (model.strength + totals.customers[cell.context])


def _route_tokens(
    batch: pa.RecordBatch, side: int, cells: range, spares: np.ndarray
) -> Iterator[Columns]:
    """Group the batch's tokens that fall in ``cells`` into one row per scoring task.

    Hot cells are salted by a hash of ``doc_id``, so routing is deterministic across task retries.
    """
    contexts, words, token_counts = _tokens(batch)
    cell_ids = _get_cell_ids(contexts, words, side)
    in_range = np.flatnonzero((cell_ids >= cells.start) & (cell_ids < cells.stop))
    task_ids = cell_ids[in_range] - cells.start
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), token_counts)[in_range]
    hot_idx = np.flatnonzero(np.isin(task_ids, spares[:, 0]))
    primary_task, first_spare, num_spares = spares[
        np.searchsorted(spares[:, 0], task_ids[hot_idx])
    ].T
    salt = mix64(doc_ids[hot_idx].view(np.uint64)).view(np.int64) % (num_spares + 1)
    task_ids[hot_idx] = np.where(salt < num_spares, first_spare + salt, primary_task)
    yield _group_by_cell(task_ids, contexts[in_range], words[in_range], doc_ids)


def _score_tokens(
    batches: Iterator[pa.RecordBatch],
    model: PitmanYor,
    parent: _ParentTotals,
    buckets: int,
) -> Iterator[Columns]:
    """Compute per-document partial scores. Each task's cell row must precede its token rows.

    A large grid yields nearly one partial sum per token, so sums are shuffled as lists, like tokens.
    """
    for _, group in _group_batches_by_key(batches, "task"):
        for batch_idx, batch in enumerate(group):
            if batch_idx == 0:
                cell, totals = _read_cell(batch, 0)
                num_words = len(cell.hashes)
                hashes = pd.Index(cell.hashes.view(np.int64))
                pair_keys = pd.Index(cell.context * num_words + cell.word)
                scores = np.log10(_predict(cell, totals, model, parent))
                base_scores = np.log10(
                    (totals.customers + 1) / (parent.tokens + parent.vocabulary + 1)
                )
            contexts, words, doc_ids = _flatten_list_columns(
                batch, "contexts", "words", "doc_ids"
            )
            context_idx, word_idx = hashes.get_indexer(contexts), hashes.get_indexer(
                words
            )
            pair_idx = pair_keys.get_indexer(context_idx * num_words + word_idx)
            if (
                min(index.min(initial=0) for index in (context_idx, word_idx, pair_idx))
                < 0
            ):
                raise ValueError("the documents changed between counting and scoring")
            doc_starts = np.flatnonzero(run_start_mask(doc_ids))
            token_metrics = (
                np.sign(totals.customers[word_idx]),
                base_scores[word_idx],
                scores[pair_idx],
            )
            sums = [np.add.reduceat(metric, doc_starts) for metric in token_metrics]
            bucket_ids = (
                mix64(doc_ids[doc_starts].view(np.uint64)).view(np.int64) % buckets
            )
            yield _group_by_cell(
                bucket_ids,
                doc_ids[doc_starts],
                np.diff(doc_starts, append=len(doc_ids)),
                *sums,
            )


def _aggregate_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Incrementally aggregate each bucket's partial sums by document."""
    for _, group in _group_batches_by_key(batches, "bucket"):
        totals = None
        for batch in group:
            names = batch.schema.names[1:]
            partial_sums = pd.DataFrame(
                dict(zip(names, _flatten_list_columns(batch, *names)))
            )
            totals = (
                pd.concat([totals, partial_sums])
                .groupby("doc_id", as_index=False)
                .sum()
            )
        yield [column.to_numpy() for _, column in totals.items()]


class _SamplerState:
    """Gibbs sampler state: the cells and their shard responses, both stored as scratch tables."""

    def __init__(self, texts: DataFrame, model: PitmanYor, side: int) -> None:
        self.model, self.side = model, side
        self.parent: _ParentTotals | None = None
        list_fields = "contexts array<long>, words array<long>, counts array<long>"
        count_pairs = partial(_count_pairs, side=side)
        pair_counts = map_texts(
            texts, count_pairs, f"cell long, {list_fields}, tokens long", _SLICE_BYTES
        )
        build_cells = partial(_build_cells, chains=model.chains)
        self.cells = ScratchTable(
            map_partitions(
                _partition_by_key(pair_counts, "cell", side**2),
                build_cells,
                _CELL_SCHEMA,
            )
        )
        self._exchange_totals(sweep=0)

    def _exchange_totals(self, sweep: int) -> None:
        emit_partials = partial(_emit_partial_totals, side=self.side)
        partials = map_partitions(
            self.cells.rows, emit_partials, "shard long, cell long, content binary"
        )
        compute_responses = partial(
            _compute_shard_responses, model=self.model, parent=self.parent, sweep=sweep
        )
        self.answers = ScratchTable(
            map_partitions(
                _partition_by_key(partials, "shard", self.side**2),
                compute_responses,
                _SHARD_RESPONSE_SCHEMA,
            )
        )
        indices = range(2 + 2 * self.model.chains)
        sums = self.answers.rows.selectExpr(
            *(f"nvl(sum(sums[{i}]), 0)" for i in indices)
        ).first()
        self.parent = _ParentTotals(*sums[:2], *np.reshape(sums[2:], (2, -1)))

    def _informed_cells(self, cells: range) -> DataFrame:
        """Join each cell to its shard responses (``answers``, up to ``2 * side``) in word order."""
        cells_df, responses_df = (
            table.rows.where(F.col("cell").between(cells.start, cells.stop - 1))
            for table in (self.cells, self.answers)
        )
        sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "content")))[
            "content"
        ]
        return cells_df.join(
            responses_df.groupBy("cell").agg(sorted_responses.alias("answers")), "cell"
        )

    def sweep(self, sweep_number: int) -> None:
        resample = partial(
            _reseat_cells, model=self.model, parent=self.parent, sweep=sweep_number
        )
        cells_with_totals = self._informed_cells(range(self.side**2))
        resampled_cells = ScratchTable(
            map_partitions(cells_with_totals, resample, _CELL_SCHEMA)
        )
        self.discard()
        self.cells = resampled_cells
        self._exchange_totals(sweep_number)

    def _spare_tasks(self, cells: range, task_tokens: int) -> np.ndarray:
        """Return (primary task, first spare task, spare task count) for each hot cell."""
        hot_cells = (
            self.cells.rows.where(F.col("cell").between(cells.start, cells.stop - 1))
            .selectExpr(
                f"cell - {cells.start} AS own", f"tokens div {task_tokens} AS more"
            )
            .where("more > 0")
            .orderBy(F.desc("more"), "own")
        )
        primary_task, num_spares = (
            np.array(sorted(hot_cells.take(_MAX_HOT_CELLS)), np.int64).reshape(-1, 2).T
        )
        return np.column_stack(
            [primary_task, len(cells) + lengths_to_offsets(num_spares)[:-1], num_spares]
        )

    def score(self, texts: DataFrame, cells: range, task_tokens: int) -> DataFrame:
        """Return per-document counts and scores for the tokens in a range of cells."""
        spares = self._spare_tasks(cells, task_tokens)
        route_tokens = partial(
            _route_tokens, side=self.side, cells=cells, spares=spares
        )
        schema = (
            "task long, contexts array<long>, words array<long>, doc_ids array<long>"
        )
        tokens = map_texts(texts, route_tokens, schema, _SLICE_BYTES)

        spares_df = create_small_df(
            texts.sparkSession, spares.tolist(), "own long, first long, more long"
        )
        tasks_expr = "IF(more > 0, array_append(sequence(first, first + more - 1), own), array(own))"
        replicated_cells = (
            self._informed_cells(cells)
            .withColumn("own", F.col("cell") - cells.start)
            .join(F.broadcast(spares_df), "own", "left")
            .selectExpr(f"explode({tasks_expr}) AS task", "content", "answers")
        )

        num_tasks = len(cells) + int(spares[:, 2].sum())
        tokens_and_cells = tokens.unionByName(
            replicated_cells, allowMissingColumns=True
        )
        partitioned = _partition_by_key(
            tokens_and_cells, "task", num_tasks, F.isnull("content")
        )
        score_tokens = partial(
            _score_tokens, model=self.model, parent=self.parent, buckets=len(cells)
        )
        partial_sums = _partition_by_key(
            map_partitions(partitioned, score_tokens, _PARTIAL_SUMS_SCHEMA),
            "bucket",
            len(cells),
        )
        return map_partitions(partial_sums, _aggregate_buckets, _SUMS_SCHEMA)

    def discard(self) -> None:
        self.cells.discard()
        self.answers.discard()


def _sum_by_document(sums: DataFrame) -> DataFrame:
    return sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in sums.columns[1:])
    )


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    model: PitmanYor = PitmanYor(),
    cell_bytes: int = 16 << 20,
    passes: int = 2,
) -> DataFrame:
    """Train a model on the rows where ``learn_from`` is true, and score every ``text`` with it.

    Texts are split on whitespace, ASCII-lowercased, and terminated with an end-of-text token. To
    score against a trusted corpus, add its rows and flag them for training. Returns per ``doc_id``:

    - ``held_out``: whether the document was excluded from training;
    - ``n_tokens``, ``n_known`` (its tokens seen in training) and ``train_tokens``;
    - ``base_score``: the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``: its log10 probability under the model, and the corresponding ``perplexity``.

    The grid has one cell per ``cell_bytes`` of text. Scoring is split into ``passes`` passes, so
    only one pass's shuffle files are on disk at a time. Neither setting affects the result.

    A null text is treated as empty and has only the end-of-text token; there is no length limit.
    A null ``learn_from`` is treated as false. Without training rows, every token is the unknown
    word, with probability 1. Rows that share a ``doc_id`` are all counted and summed into one row;
    rows with a null ``doc_id`` are used for training but not scored. Other columns are ignored.
    Empty input returns an empty result.
    """
    if min(cell_bytes, passes) < 1:
        raise ValueError("cell_bytes and passes must be positive")
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes(), is_training)
    total_bytes = texts.selectExpr("nvl(sum(length(text) + 1), 1)").first()[0]
    side = math.ceil(math.sqrt(total_bytes / cell_bytes))

    state = _SamplerState(texts, model, side)
    for sweep in range(model.sweeps):
        state.sweep(sweep + 1)

    texts_with_id = texts.where("doc_id IS NOT NULL")
    bounds = sorted({side**2 * pass_idx // passes for pass_idx in range(passes + 1)})
    partial_scores = [
        materialize(
            state.score(
                texts_with_id, range(*cell_bounds), task_tokens=max(cell_bytes // 4, 1)
            )
        )
        for cell_bounds in pairwise(bounds)
    ]
    state.discard()
    held_out_flags = texts_with_id.groupBy("doc_id").agg(
        F.expr("NOT any(learned) AS held_out")
    )
    return held_out_flags.join(
        _sum_by_document(reduce(DataFrame.union, partial_scores)), "doc_id"
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{state.parent.tokens}L AS train_tokens",
        "base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )
