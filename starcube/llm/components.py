"""Connected components for graphs with a few very large components and many small ones.

In each iteration, every task finds the components of its local edges and elects the node with the
lowest random priority in each as its leader. Nodes are then contracted into their leaders. This
converges at least as fast as contracting into a neighbour, which removes a constant fraction of
the nodes of any graph, and it collapses a cluster of duplicates in one or two iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import mix64
from starcube.llm.batches import Columns, map_partitions, rebatch_to_tables
from starcube.llm.scratch import materialize


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node id in its component. Node ids start at 0."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _elect_leaders(
    batches: Iterator[pa.RecordBatch], seed: int, task_links: int
) -> Iterator[Columns]:
    for edges in rebatch_to_tables(batches, task_links):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        leaders = connected_component_labels(len(priorities), *inverse.reshape(2, -1))
        yield [endpoints[indices], endpoints[indices[leaders]], priorities[leaders]]


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "first"), "a")
        .join(leaders.toDF("b", "second"), "b")
        .where("first != second")
        .selectExpr("least(first, second) AS a", "greatest(first, second) AS b")
        .distinct()
    )


def label_components(edges: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` is a materialized table of ``(a, b)`` pairs, and all node ids are longs. A task
    processes at most ``task_links`` edges at a time, regardless of component size.
    """
    leader_maps: list[DataFrame] = []
    while (num_edges := edges.count()) or not leader_maps:
        elect = partial(_elect_leaders, seed=len(leader_maps), task_links=task_links)
        schema = "node long, leader long, lot long"
        candidates = map_partitions(
            edges.coalesce(1 + num_edges // task_links), elect, schema
        )
        leader = F.min_by("leader", "lot").alias("leader")
        leader_maps.append(materialize(candidates.groupBy("node").agg(leader)))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        labels = leaders.join(
            labels.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")
