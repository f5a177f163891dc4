"""Pack documents into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. See Ding et al., "Fewer truncations improve
language modeling" (2024).
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from starcube.llm.scratch import materialize


class OpenWindows:
    """Segment tree of partially filled windows (bins), indexed by remaining capacity.

    Each node holds the largest remaining capacity of any window in its range, or 0 if it has none.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: defaultdict[int, list[int]] = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._windows[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def put(self, window: int, remaining: int) -> None:
        if remaining:
            self._windows[remaining].append(window)
            self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window and return it with its remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based window and offset for each length. Ties are placed in input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows += window == num_windows
        windows[chunk_idx], offsets[chunk_idx] = window, capacity - remaining
        open_windows.put(window, remaining - length)
    return windows, offsets


def split_into_chunks(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``ids`` (array or binary) into full-capacity chunks and a remainder.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens`` and
    the chunk's ``ids``. Null or empty ``ids`` produce no chunks. Duplicate rows and rows with a
    null ``doc_id`` are chunked like any other. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    size_expr = "size(ids)"
    chunk_expr = f"slice(ids, start + 1, {capacity})"
    if isinstance(encoded.schema["ids"].dataType, BinaryType):
        size_expr = "int(length(ids) div 4)"
        chunk_expr = f"substr(ids, 4 * start + 1, {4 * capacity})"
    starts_expr = f"IF({size_expr} > 0, sequence(0, {size_expr} - 1, {capacity}), NULL)"
    return encoded.selectExpr(
        "doc_id", "ids", f"explode({starts_expr}) AS start"
    ).selectExpr(
        "doc_id",
        "bigint(start) AS start",
        f"bigint(least({size_expr} - start, {capacity})) AS length",
        f"bigint({size_expr}) AS doc_tokens",
        f"{chunk_expr} AS ids",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Chunks are hash-partitioned by ``doc_id`` and ``start`` into shards of about ``shard_pieces``
    rows, which are packed independently. Each shard has the corpus's length distribution, so little
    capacity is wasted, and the result does not depend on the input partitioning. Sequence ids may
    have gaps.

    Ties in length are broken by ``doc_id`` and ``start``, nulls last, and duplicate rows are each
    packed. A chunk whose ``length`` is null or outside ``[1, capacity]`` gets nulls. Existing
    output columns are replaced and other columns pass through. Empty input returns an empty result.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = table["length"].fill_null(0).to_numpy()
        is_valid = (lengths >= 1) & (lengths <= capacity)
        windows, offsets = np.zeros((2, len(table)), np.int64)
        windows[is_valid], offsets[is_valid] = best_fit_decreasing(
            lengths[is_valid], capacity
        )
        assignments = (
            pa.array(values, mask=~is_valid)
            for values in (windows * num_shards + key[0].as_py(), offsets)
        )
        return pa.table(
            [table["piece"], *assignments], names=["piece", "sequence_id", "offset"]
        )

    shard = (
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_shards))
        .cast("int")
        .alias("shard")
    )
    sharded = chunks.select(
        shard, "doc_id", "start", "length", F.struct("*").alias("piece")
    )
    schema = (
        StructType([sharded.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame,
    capacity: int,
    padding_id: int = 0,
    keep_powers_of_two: bool = False,
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` (array or binary) padded to ``capacity``.

    With ``keep_powers_of_two``, sequences whose length is a power of two are not padded, for
    trainers that batch by length. ``doc_ids`` and ``lengths`` list the chunks in order, for
    building the attention mask.

    Chunks with a null ``sequence_id`` are skipped and other columns are dropped. Empty input
    returns an empty result. Each group holds at most ``capacity`` ids.
    """
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    pad_length_expr = f"IF({keep_powers_of_two} AND bit_count(filled) = 1, 0, int({capacity} - filled))"
    ids_expr = (
        f"concat(flatten(pieces.ids), array_repeat({padding_id}, {pad_length_expr}))"
    )
    if isinstance(packed.schema["ids"].dataType, BinaryType):
        padding_hex = padding_id.to_bytes(4, "little", signed=True).hex()
        padding_expr = f"unhex(repeat('{padding_hex}', {pad_length_expr}))"
        ids_expr = f"concat(reduce(pieces.ids, X'', (head, piece) -> concat(head, piece)), {padding_expr})"
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.expr(sorted_chunks_expr), F.expr("sum(length) AS filled"))
        .selectExpr(
            "sequence_id",
            f"{ids_expr} AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
