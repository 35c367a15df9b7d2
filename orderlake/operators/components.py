"""Connected components of nodes linked by edges or shared keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from orderlake.sources.scratch import Scratch, save


def components_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a ``key`` with another node.

    Each node is linked only to the minimum node for its key. This gives the same components as
    linking all pairs, with only one edge per (node, key) row.
    """
    with Scratch() as scratch:
        node_keys = scratch.save(node_keys.select("node", "key").dropna().distinct())
        key_stats = node_keys.groupBy("key").agg(
            F.min("node").alias("other"), count("*").alias("nodes")
        )
        hubs = scratch.save(key_stats.filter("nodes > 1").drop("nodes"))
        return connected_components(node_keys.join(hubs, "key"))


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = save
) -> DataFrame:
    """Return the ``component`` of each non-isolated node, identified by a representative node.

    ``edges`` has the columns ``node`` and ``other``. In each iteration, every node elects a leader
    among itself and its neighbours, and nodes with the same leader are contracted into one. On
    average, at most three quarters of the nodes remain after an iteration. No task holds a whole
    component or adjacency list. Only the result remains stored, via ``materialize``.
    """
    with Scratch() as scratch:
        edges = scratch.save(edges.select("node", "other").filter("node != other"))
        leader_mappings = []
        while not edges.isEmpty():
            leader_mappings.append(
                scratch.save(_elect_leaders(edges, len(leader_mappings)))
            )
            previous_edges, edges = edges, scratch.save(
                _contract_edges(edges, leader_mappings[-1])
            )
            scratch.free(previous_edges)

        components = (
            leader_mappings.pop()
            if leader_mappings
            else edges.withColumnRenamed("other", "leader")
        )
        for leaders in reversed(leader_mappings):
            joined = leaders.join(components.toDF("leader", "final"), "leader", "left")
            components = joined.select(
                "node", coalesce("final", "leader").alias("leader")
            )
        return materialize(components.withColumnRenamed("leader", "component"))


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's leader: the node with the lowest sort key among itself and its neighbours.

    The first iteration orders by node id, which contracts a star centred on its minimum node in
    one step. Later iterations order by hash to avoid slow convergence on chains of sorted ids.
    """

    def build_sort_key(node_col: str):
        priority = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(priority.alias("lot"), col(node_col).alias("id"))

    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = edges.select(
        inline(array(struct("node", "other"), reversed_edge))
    )
    min_key = least(F.min(build_sort_key("other")), build_sort_key("node"))
    return symmetric_edges.groupBy("node").agg(min_key["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("other", "rival"), "other")
        .filter("leader != rival")
        .selectExpr("least(leader, rival) AS node", "greatest(leader, rival) AS other")
        .distinct()
    )
