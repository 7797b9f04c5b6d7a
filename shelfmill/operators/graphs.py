"""Graph algorithms over an edge list with ``source`` and ``target`` columns.

Every iteration consists of joins and aggregations whose result is written to shared storage, so adjacency
lists are never collected and a lost executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize, materialize_measuring
from shelfmill.session import task_count

EDGE_COLUMNS = ["source", "target"]

_ITERATIONS_PER_PLAN = 4
_EDGES_PER_SALT = 1 << 16


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, copying any other columns to both."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in EDGE_COLUMNS]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the shortest path length, ``hops``, for every pair of distinct nodes connected by a path.

    Only the frontier, the pairs at the greatest depth so far, is extended. While it is small, as on long
    chains, it is extended by all known paths, which doubles the depth. Around hubs that would produce many
    duplicates of each pair, so a large frontier advances by one edge at a time.
    """
    not_self_loop = F.col("source") != F.col("target")
    direct = (
        edges.where(not_self_loop)
        .select(*EDGE_COLUMNS, F.lit(1).alias("hops"))
        .distinct()
    )
    direct, n_direct = materialize_measuring(direct, F.count("*"))
    layers = [direct]
    depth = 1
    frontier_size = n_direct
    while frontier_size:
        known_paths = reduce(DataFrame.unionByName, layers)
        extensions, stride = (
            (known_paths, depth) if frontier_size <= n_direct else (direct, 1)
        )
        frontier = (
            layers[-1]
            .where(F.col("hops") == depth)
            .select("source", F.col("target").alias("via"))
        )
        new_paths = (
            lookup(frontier, extensions.withColumnRenamed("source", "via"), ["via"])
            .where(not_self_loop)
            .groupBy(EDGE_COLUMNS)
            .agg((F.min("hops") + depth).alias("hops"))
            .join(known_paths, EDGE_COLUMNS, "left_anti")
        )
        depth += stride
        layer, frontier_size = materialize_measuring(
            new_paths, F.count_if(F.col("hops") == depth)
        )
        layers.append(layer)
    return reduce(DataFrame.unionByName, layers)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("source").agg(F.min("target")).toDF("target", "smallest")
    )
    return lookup(edges, min_neighbours, ["target"], "left").select(
        "source",
        F.coalesce("smallest", "target").alias("target"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("smallest"))
    is_rewired = F.col("target") != F.col("smallest")
    return lookup(edges, min_neighbours, ["source"]).select(
        F.when(is_rewired, F.col("target")).otherwise(F.col("source")).alias("source"),
        F.col("smallest").alias("target"),
        (F.col("moved") | is_rewired).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node, which itself gets no row.

    Edges are treated as undirected. They are rewired until each component is a star, using the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    stars = edges.where(F.col("source") != F.col("target")).select(
        F.greatest(*EDGE_COLUMNS).alias("source"),
        F.least(*EDGE_COLUMNS).alias("target"),
    )
    changed = True
    while changed:
        rewired = _small_star(_large_star(stars))
        deduplicated = rewired.groupBy(EDGE_COLUMNS).agg(
            F.bool_or("moved").alias("moved")
        )
        stars, changed = materialize_measuring(deduplicated, F.bool_or("moved"))
    return stars.select(
        F.col("source").alias("node"), F.col("target").alias("component")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node`` over edges with a ``weight``.

    ``iterations`` must be at least 1. Dangling nodes (those without outgoing edges) all behave alike, so
    they are lumped into one state with an edge to every node (Ipsen and Selee, "PageRank Computation, with
    Special Attention to Dangling Nodes", 2007). An iteration then needs no global aggregate, and several run
    as one query plan. The edges are partitioned once, with hubs salted to avoid skew, and only the scores
    are shuffled after that.
    """
    out_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("out_weight"), F.count("*").alias("n_edges")
    )
    nodes = materialize(
        nodes.join(out_stats.withColumnRenamed("source", "node"), "node", "left")
    )
    is_dangling = F.col("out_weight").isNull()
    n_nodes, dangling_state = nodes.agg(
        F.count("*"), F.min(F.when(is_dangling, F.col("node")))
    ).collect()[0]
    uniform_prob = 1 / max(n_nodes, 1)

    edge_transitions = lookup(edges, out_stats, ["source"]).select(
        *EDGE_COLUMNS, damping * F.col("weight") / F.col("out_weight"), F.lit(0.0)
    )
    teleports = nodes.select(
        F.lit(dangling_state),
        "node",
        F.lit(damping * uniform_prob),
        F.lit((1 - damping) * uniform_prob),
    )
    states = nodes.select(
        "node",
        F.when(is_dangling, F.lit(dangling_state))
        .otherwise(F.col("node"))
        .alias("next_state"),
        F.ceil(F.coalesce("n_edges", F.lit(n_nodes)) / _EDGES_PER_SALT).alias(
            "n_salts"
        ),
    )
    salt_counts = states.select(F.col("node").alias("state"), "n_salts")
    salted = lookup(
        edge_transitions.union(teleports).toDF("state", "node", "fraction", "fixed"),
        salt_counts,
        ["state"],
        "left",
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64("node"), F.coalesce("n_salts", F.lit(n_nodes)))
    )
    transitions = materialize(lookup(salted.drop("n_salts"), states, ["node"]))
    transitions = transitions.repartition(
        task_count(nodes.sparkSession), "state", "salt"
    ).persist()

    contributions = transitions.where(
        F.col("state").eqNullSafe(dangling_state)
    ).withColumn("flow", F.lit(uniform_prob))
    for iteration in range(iterations):
        scores = (
            contributions.groupBy("next_state", "n_salts")
            .agg(F.sum("flow"))
            .toDF("state", "n_salts", "score")
        )
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = scores.select(
            "state",
            F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
            "score",
        )
        contribution = F.col("fraction") * F.zeroifnull("score") + F.col("fixed")
        contributions = transitions.join(scores, ["state", "salt"], "left").withColumn(
            "flow", contribution
        )
    ranks = materialize(contributions.groupBy("node").agg(F.sum("flow").alias("score")))
    transitions.unpersist()
    return ranks
