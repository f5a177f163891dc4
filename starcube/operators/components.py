"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.runtime import checkpoint


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hash node among itself and its neighbours."""
    leader_expr = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", leader_expr)
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge every node into its leader, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("a", "a_leader"), "a")
        .join(leaders.toDF("b", "b_leader"), "b")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .where("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a representative node.

    Each iteration removes a constant fraction of the nodes regardless of topology, so even a long
    chain takes O(log n) iterations, and no component is ever collected into a single task.
    """
    leader_mappings = []
    edges = checkpoint(edges.select("a", "b"))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            checkpoint(_elect_leaders(edges, seed=len(leader_mappings)))
        )
        edges = checkpoint(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")
