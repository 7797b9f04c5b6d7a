"""Community detection on a weighted, undirected graph by local modularity optimization.

Each iteration uses joins and aggregations over all edges to find the best move for every node and the best
merge for every community, then applies many of them at once. Changes that improve modularity individually
can reduce it in combination, so an iteration is accepted only if modularity increases. Otherwise it is
retried with fewer changes, down to the single best one, which is guaranteed to improve it.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup
from shelfmill.operators.graphs import add_reverse_edges
from shelfmill.scratch import materialize, materialize_measuring

# If applying all proposals at once fails, retry with a 1-in-n sample for each of these factors.
_SUBSAMPLING_FACTORS = (3, 20)

# A modularity gain above this always justifies another iteration, regardless of the tolerance.
_MIN_MODULARITY_GAIN = 0.001


class _Partition(NamedTuple):
    """A graph partition. ``members`` has each node's ``community``; ``outlooks`` summarizes ``proposals`` by kind."""

    members: DataFrame
    proposals: DataFrame
    modularity: float
    outlooks: list[Row]


def find_communities(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return ``node``, ``strength`` and ``community`` for each node that has an edge.

    ``edges`` has ``source``, ``target`` and ``weight``, with one row per pair. A community is identified by
    its smallest node. Neither moving one node nor merging two communities increases the result's modularity
    by more than ``tolerance``. The result is deterministic.
    """
    adjacency, total_weight = materialize_measuring(
        add_reverse_edges(edges), F.sum("weight")
    )
    nodes = adjacency.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    if not total_weight:
        return nodes.withColumn("community", F.col("node"))

    adjacency = adjacency.select(
        F.xxhash64("source").alias("id"),
        F.xxhash64("target").alias("neighbour"),
        "weight",
    )
    singletons = nodes.withColumns(
        {"id": F.xxhash64("node"), "community": F.xxhash64("node")}
    )
    improved, tolerance = _evaluate_partition(adjacency, singletons, total_weight), min(
        tolerance, _MIN_MODULARITY_GAIN
    )
    while improved:
        current = improved
        trials = (
            _evaluate_partition(adjacency, members, total_weight)
            for members in _candidate_partitions(current, tolerance)
        )
        improved = next(
            (
                trial
                for trial in trials
                if trial.modularity > current.modularity + tolerance / 2
            ),
            None,
        )

    labels = current.members.groupBy("community").agg(F.min("node").alias("name"))
    return lookup(current.members, labels, ["community"]).select(
        "node", "strength", F.col("name").alias("community")
    )


def _evaluate_partition(
    adjacency: DataFrame, members: DataFrame, total_weight: float
) -> _Partition:
    """Compute a partition's modularity and the best ``target`` and ``gain`` per unit (a node or a community)."""
    members = materialize(members)
    volumes = members.groupBy("community").agg(F.sum("strength").alias("volume"))
    members_with_volume = lookup(members, volumes, ["community"])
    targets = members_with_volume.select("id", "community", "volume").toDF(
        "neighbour", "target", "target_volume"
    )
    enriched_edges = lookup(
        lookup(adjacency, members_with_volume, ["id"]), targets, ["neighbour"]
    )

    def build_unit(kind: str, size_col: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("unit"),
            F.col(size_col).alias("size"),
        )

    unit_cols = ["kind", "unit", "size", "community", "volume"]
    target_weights = (
        enriched_edges.select(
            "*",
            F.inline(
                F.array(build_unit("id", "strength"), build_unit("community", "volume"))
            ),
        )
        .groupBy(*unit_cols, "target", "target_volume")
        .agg((F.sum("weight") / total_weight).alias("pull"))
    )
    size = F.col("size") / total_weight
    volume = F.col("volume") / total_weight
    is_internal = F.col("target") == F.col("community")
    # A whole community can only merge into a larger one, which prevents two communities from swapping.
    can_move = (size < volume) | (
        F.struct("target_volume", "target") > F.struct("volume", "community")
    )

    def build_move(score: Column, is_allowed: Column, target: Column) -> Column:
        return F.struct(
            score.alias("worth"), is_allowed.alias("is_allowed"), target.alias("target")
        )

    move_to_neighbour = build_move(
        F.col("pull") - size * (F.col("target_volume") / total_weight),
        can_move,
        F.col("target"),
    )
    move_to_new = build_move(
        F.lit(0.0), F.lit(True), F.xxhash64("unit", "community", "volume")
    )
    units = target_weights.groupBy(unit_cols).agg(
        F.sum(F.when(is_internal, F.col("pull")).otherwise(0)).alias("inner"),
        F.greatest(F.max(F.when(~is_internal, move_to_neighbour)), move_to_new).alias(
            "best"
        ),
    )
    # A merged community keeps its internal edges, so only a single node incurs a loss by leaving.
    is_node = F.col("kind") == "id"
    loss = F.when(is_node, F.col("inner") - size * (volume - size)).otherwise(0)
    gain = F.when(
        F.col("best.is_allowed"),
        F.greatest(2 * (F.col("best.worth") - loss), F.lit(0.0)),
    ).otherwise(0)
    modularity_term = F.when(~is_node, F.col("inner") - volume**2).otherwise(0)
    proposals = materialize(
        units.select(
            "kind",
            "unit",
            "best.target",
            gain.alias("gain"),
            modularity_term.alias("share"),
        )
    )

    def exact_sum(col_name: str) -> Column:
        return F.sum(F.col(col_name).cast("decimal(28, 24)")).cast("double")

    summaries = proposals.groupBy("kind").agg(
        exact_sum("gain").alias("all_gain"),
        F.max(F.struct("gain", "unit")).alias("best"),
        exact_sum("share").alias("modularity"),
    )
    summaries = sorted(
        summaries.collect(), key=lambda summary: (-summary.all_gain, summary.kind)
    )
    return _Partition(
        members, proposals, sum(summary.modularity for summary in summaries), summaries
    )


def _candidate_partitions(
    partition: _Partition, tolerance: float
) -> Iterator[DataFrame]:
    """Yield memberships with progressively fewer proposals applied, the kind with the highest total gain first."""
    for summary in partition.outlooks:
        predicates = [F.lit(True)] if summary.all_gain > tolerance else []
        if summary.best.gain > tolerance:
            is_best = F.col("unit") == summary.best.unit
            predicates += [
                *(
                    is_best | (F.xxhash64("unit", "gain") % n == 0)
                    for n in _SUBSAMPLING_FACTORS
                ),
                is_best,
            ]
        for is_selected in predicates:
            selected = partition.proposals.where(
                (F.col("kind") == summary.kind) & (F.col("gain") > 0) & is_selected
            )
            moves = selected.select(F.col("unit").alias(summary.kind), "target")
            members_with_moves = lookup(
                partition.members, moves, [summary.kind], "left"
            )
            yield members_with_moves.withColumn(
                "community", F.coalesce("target", "community")
            ).drop("target")
