"""PageRank of an undirected, weighted graph."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orderlake.sources.scratch import Scratch, save


def pagerank(
    edges: DataFrame,
    groups: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_stalled_iterations: int = 25,
) -> DataFrame:
    """Return each ``node`` with its degree, ``neighbours``, and its ``score``. Scores sum to 1.

    ``edges`` lists each pair of distinct nodes once, as ``node``, ``other`` and a positive
    ``weight``. ``groups`` adds implicit edges that are never materialized: a ``node`` marked
    ``is_host`` in a ``group`` is connected to every other member with weight 1. No pair may be
    connected by two groups. If ``groups`` is given, ``edges`` needs an ``in_group`` column that
    flags the pairs also connected by a group.

    ``tolerance`` bounds each score's relative error. Raises `ArithmeticError` if the residual is
    not finite or reaches no new minimum within ``max_stalled_iterations`` iterations.

    The scores solve ``score - damping * inflow(score) = (1 - damping) / nodes``. In an undirected
    graph that system is symmetric when each node is weighted by its inverse strength, so the
    conjugate gradient method solves it in far fewer iterations than power iteration. This uses the
    variant by Chronopoulos and Gear (1989), which needs one pass over the edges per iteration.
    """
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    both_directions = inline(array(struct("node", "other"), reverse_edge))
    is_new_neighbour = lit(True) if groups is None else ~col("in_group")
    with Scratch() as scratch:
        neighbours = is_new_neighbour.cast("int").alias("neighbours")
        arcs = scratch.save(edges.select(both_directions, "weight", neighbours))
        nodes = scratch.save(_node_degrees(arcs, groups))
        zeros = dict.fromkeys(["score", "direction", "direction_image"], lit(0.0))
        state = nodes.withColumns(zeros)
        if node_count := nodes.count():
            teleport = (1 - damping) / node_count
            matvec = partial(
                _with_residual_matvec, arcs=arcs, groups=groups, damping=damping
            )
            state = state.withColumn("residual", lit(teleport))
            state = _solve(
                state, matvec, tolerance * teleport, max_stalled_iterations, scratch
            )
        return save(state.select("node", "neighbours", "score"))


def _node_degrees(arcs: DataFrame, groups: DataFrame | None) -> DataFrame:
    links = arcs.select("node", "weight", "neighbours")
    if groups is not None:
        links = links.union(
            _group_inflow(groups, lit(1)).select("node", "inflow", "inflow")
        )
    totals = F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("strength")
    return links.groupBy("node").agg(*totals).filter("neighbours > 0")


def _group_inflow(members: DataFrame, value: Column) -> DataFrame:
    """Compute each member's ``inflow``: the sum of ``value`` over its neighbours in the group."""
    host_sum = F.sum(when(col("is_host"), value).otherwise(0)).alias("of_hosts")
    group_sums = members.groupBy("group").agg(F.sum(value).alias("of_all"), host_sum)
    inflow = when(col("is_host"), col("of_all") - value).otherwise(col("of_hosts"))
    return members.join(group_sums, "group").select("node", inflow.alias("inflow"))


def _with_residual_matvec(
    state: DataFrame, arcs: DataFrame, groups: DataFrame | None, damping: float
) -> DataFrame:
    """Add ``residual_image``, the product of the system matrix and ``residual``.

    Spark knows the size of the checkpointed state and uses a broadcast join only if it is small.
    """
    outflows = state.select(
        "node", (col("residual") / col("strength")).alias("outflow")
    )
    flows = arcs.join(outflows, "node").selectExpr(
        "other AS node", "weight * outflow AS inflow"
    )
    if groups is not None:
        flows = flows.union(
            _group_inflow(groups.join(outflows, "node"), col("outflow"))
        )
    inflows = flows.groupBy("node").agg(F.sum("inflow").alias("inflow"))
    product = col("residual") - damping * col("inflow")
    return (
        state.join(inflows, "node").withColumn("residual_image", product).drop("inflow")
    )


def _solve(
    state: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    max_residual: float,
    max_stalled_iterations: int,
    scratch: Scratch,
) -> DataFrame:
    state, metrics = _checkpoint_and_sum(matvec(state), scratch)
    alpha = metrics["norm"] / metrics["curvature"]
    beta = 0.0
    norms = [metrics["norm"]]
    while (
        math.isfinite(norms[-1])
        and len(norms) - norms.index(min(norms)) <= max_stalled_iterations
    ):
        direction = col("residual") + beta * col("direction")
        direction_matvec = col("residual_image") + beta * col("direction_image")
        updates = {
            "score": col("score") + alpha * direction,
            "residual": col("residual") - alpha * direction_matvec,
            "direction": direction,
            "direction_image": direction_matvec,
        }
        prev_state, (state, metrics) = state, _checkpoint_and_sum(
            matvec(state.withColumns(updates)), scratch
        )
        scratch.free(prev_state)
        if metrics["largest"] <= max_residual:
            return state
        beta = metrics["norm"] / norms[-1]
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        norms.append(metrics["norm"])
    raise ArithmeticError(
        f"PageRank does not converge: its residual is {metrics['largest']}"
    )


def _checkpoint_and_sum(
    state: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[str, float]]:
    weighted_residual = col("residual") / col("strength")
    observation = Observation()
    observed = state.observe(
        observation,
        F.sum(weighted_residual * col("residual")).alias("norm"),
        F.sum(weighted_residual * col("residual_image")).alias("curvature"),
        F.max(F.abs("residual")).alias("largest"),
    )
    return scratch.save(observed), observation.get
