"""Traversal of linked lists that are stored as rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize, materialize_measuring

_NODE_KEY = ["chain", "node"]


def follow_chains(links: DataFrame, start: str) -> DataFrame:
    """Number the nodes of each chain in traversal order, beginning at the node ``start``.

    ``links`` has ``chain``, ``node``, ``next`` and ``label``, with one row per chain and node. The result
    has ``chain``, ``step`` (zero-based), ``node``, ``label`` and ``loops``, which flags a final step that
    closes a cycle. Chains are never collected, and each takes part in a number of joins that is logarithmic
    in its own length.
    """
    links = materialize(links)
    steps = _steps(links, start)
    next_steps = steps.toDF("chain", "next", "next_step")
    closes_cycle = F.coalesce(F.col("next_step") <= F.col("step"), F.lit(False))
    visited = links.join(steps, _NODE_KEY).join(next_steps, ["chain", "next"], "left")
    return visited.select("chain", "step", "node", "label", closes_cycle.alias("loops"))


def _steps(links: DataFrame, start: str) -> DataFrame:
    """Compute each reachable node's ``step`` by pointer jumping.

    Each node points ``stride`` steps ahead. In every iteration, numbered nodes assign a step to their
    targets and the stride doubles. A chain that did not reach an iteration's last step is complete and is
    excluded from later iterations.
    """
    step = F.col("step")
    state = links.select(
        *_NODE_KEY,
        F.col("next").alias("ahead"),
        F.when(F.col("node") == start, 0).alias("step")
    )
    results = [state.where(step == 0)]
    stride = 1
    last_step = 0
    while last_step == stride - 1:
        state = lookup(
            state,
            state.where(step == last_step).select("chain"),
            ["chain"],
            "left_semi",
        )
        new_steps = (
            state.dropna()
            .groupBy("chain", F.col("ahead").alias("node"))
            .agg((F.min(step) + stride).alias("new_step"))
        )
        pointers = state.select(
            "chain", F.col("node").alias("ahead"), F.col("ahead").alias("further")
        )
        next_state = lookup(
            state.join(new_steps, _NODE_KEY, "left"),
            pointers,
            ["chain", "ahead"],
            "left",
        ).select(
            *_NODE_KEY,
            F.col("further").alias("ahead"),
            F.coalesce(step, "new_step").alias("step")
        )
        state, last_step = materialize_measuring(next_state, F.max(step))
        results.append(state.where(step >= stride))
        stride *= 2
    return reduce(DataFrame.union, results).select(*_NODE_KEY, "step")
