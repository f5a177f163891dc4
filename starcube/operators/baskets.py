"""Market basket analysis: pairs and triples of product classes that a shop sells on the same day.

Baskets are never exploded into pairs or triples, since one day at a busy shop can produce millions.
Instead, tasks multiply basket-by-class matrices in blocks of a fixed size, regardless of the number
of classes, and only the co-occurrence counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.star import filter_purchases
from starcube.runtime import checkpoint, collect_at_most, stage

# The number of frequent classes and pairs depends on the minimum support and the basket size, not
# on the number of baskets. A minimum support low enough to exceed this limit raises an error.
MAX_FREQUENT = 10_000_000

_ANY_BASKET = -1
_COUNTS_SCHEMA = "anchor string, first string, second string, baskets bigint"


def _count_pairs(
    baskets_df: DataFrame,
    classes: pa.Array,
    candidates_by_anchor: dict[int, np.ndarray],
    min_count: int,
    block_cells: int,
) -> DataFrame:
    """For each ``anchor`` class, count pairs of its candidate classes in the baskets containing it.

    Anchors and candidates are indexes into ``classes``. The sentinel anchor ``_ANY_BASKET`` counts
    pairs across all baskets and is returned as null.
    """

    def count_block(baskets: pa.Array) -> Iterator[np.ndarray]:
        class_idx = pc.index_in(baskets.flatten(), classes).fill_null(-1).to_numpy()
        # Infrequent classes map to the last row, which is then set to all True for _ANY_BASKET.
        incidence = np.zeros((len(classes) + 1, len(baskets)), bool)
        incidence[
            class_idx, np.repeat(np.arange(len(baskets)), baskets.value_lengths())
        ] = True
        incidence[_ANY_BASKET] = True
        for anchor, candidates in candidates_by_anchor.items():
            submatrix = incidence[
                np.ix_(candidates, np.flatnonzero(incidence[anchor]))
            ].astype(np.float32)
            step = max(1, block_cells // max(len(candidates), 1))
            for start in range(0, len(candidates), step):
                cooccurrence = np.triu(
                    submatrix[start : start + step] @ submatrix[start:].T, 1
                )
                first, second = np.nonzero(cooccurrence)
                pairs = [
                    np.full(len(first), anchor),
                    candidates[start + first],
                    candidates[start + second],
                ]
                yield np.array([*pairs, cooccurrence[first, second]], np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, block_cells // (len(classes) + 1))
        for baskets in (
            b[0][start : start + step]
            for b in batches
            for start in range(0, len(b), step)
        ):
            for *indexes, counts in count_block(baskets):
                names = [
                    classes.take(pa.array(index, mask=index < 0)) for index in indexes
                ]
                yield pa.record_batch(
                    [*names, counts], ["anchor", "first", "second", "baskets"]
                )

    return (
        baskets_df.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("anchor", "first", "second")
        .agg(F.expr("sum(baskets) AS baskets"))
        .where(f"baskets >= {min_count}")
    )


def _mine_frequent_itemsets(
    baskets_df: DataFrame, class_counts_df: DataFrame, *limits: int
) -> DataFrame:
    """Find frequent pairs, then frequent triples by combining pairs that share a first class."""
    collected = collect_at_most(class_counts_df, MAX_FREQUENT, "frequent classes")
    classes = collected["class"].combine_chunks().sort()
    pair_candidates = {_ANY_BASKET: np.arange(len(classes))}
    pairs_df = stage(
        _count_pairs(
            baskets_df.where("size(classes) > 1"), classes, pair_candidates, *limits
        )
    )

    collected = collect_at_most(
        pairs_df.select("first", "second"), MAX_FREQUENT, "frequent pairs"
    )
    first, second = (
        pc.index_in(names, classes).to_numpy() for names in collected.columns
    )
    anchors, sizes = np.unique(first, return_counts=True)
    triple_candidates = dict(
        zip(anchors, np.split(second[np.lexsort([second, first])], np.cumsum(sizes)))
    )
    triples_df = _count_pairs(
        baskets_df.where("size(classes) > 2"), classes, triple_candidates, *limits
    )
    itemset_expr = "array_compact(array(anchor, first, second)) AS classes"
    return pairs_df.union(triples_df).selectExpr(itemset_expr, "baskets")


def find_frequent_class_sets(
    star: DataFrame, inverse_min_support: int = 500, block_cells: int = 1 << 23
) -> DataFrame:
    """Find class pairs and triples with support >= ``1 / inverse_min_support``, with their lift.

    A basket is the set of classes that one shop sold on one day. ``block_cells`` bounds the size
    of a task's matrices, and does not change the result.
    """
    by_shop_day = filter_purchases(star).groupBy("shop", "day")
    baskets_df = checkpoint(
        by_shop_day.agg(F.collect_set("class").alias("classes")).select("classes")
    )
    num_baskets = baskets_df.count()
    min_count = -(-num_baskets // inverse_min_support)
    class_counts_df = (
        baskets_df.selectExpr("explode(classes) AS class").groupBy("class").count()
    )
    class_counts_df = stage(class_counts_df.where(f"count >= {min_count}"))
    itemsets_df = _mine_frequent_itemsets(
        baskets_df, class_counts_df, min_count, block_cells
    )

    class_cols = ("class_a", "class_b", "class_c")
    for index, column in enumerate(class_cols):
        support_df = class_counts_df.selectExpr(
            f"class AS {column}", f"count / {num_baskets} AS {column}_support"
        )
        itemsets_df = itemsets_df.withColumn(column, F.get("classes", index)).join(
            support_df, column, "left"
        )
    return itemsets_df.selectExpr(
        *class_cols,
        "baskets",
        f"baskets / {num_baskets} AS support",
        "support / (class_a_support * class_b_support * coalesce(class_c_support, 1)) AS lift",
    )
