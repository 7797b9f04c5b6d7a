"""Detect near-duplicate vectors with collision-counting LSH over sorted random projections.

For unit vectors at distance ``d``, the difference between their Gaussian projections is normally distributed
with standard deviation ``d``. Each projection is sorted, and a vector collides with those in a window centred
on its own value. A pair is verified if it collides in enough projections, with the minimum count derived from
the target recall (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search", 2015).

Identical vectors are deduplicated before the search. Tasks process one tile of at most two blocks of vectors
at a time, and return link counts and a spanning forest instead of pairs. A window covers a fixed fraction of
the vectors, so the cost would still be quadratic in the group size. Large groups are therefore first
partitioned into LSH buckets (``cell``) by the signs of additional projections, using enough hash tables
(``cut``) that close pairs share a bucket with the same recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.llm import ragged
from shelfmill.llm.groups import UnionFind, with_component_min
from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize
from shelfmill.session import task_count

# Half-width of the collision window, as a multiple of the maximum distance between linked vectors.
_WINDOW = 2.0
# Hashing into fewer than 2^4 buckets requires so many hash tables that it saves no work.
_DEPTHS = range(4, 31)
_VERIFY_BATCH_SIZE = 64

_GROUP_KEY = ["label", "dimensions"]
_CELL_KEY = [*_GROUP_KEY, "depth", "cut", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow in the norm.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """Finds pairs of vectors with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and closer pairs with higher
    probability. Pairs below the threshold are never linked. ``block_size`` bounds the memory used per task.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most half the false-negative budget for a pair at the threshold."""
        n = self.projections
        p = math.erf(_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(miss_prob <= (1 - self.recall) / 2 for miss_prob in cdf)

    def n_cuts(self, n_bits: int) -> int:
        """Return the number of ``n_bits``-bit hash tables needed for a pair at the threshold to share a bucket.

        This uses the other half of the false-negative budget.
        """
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-collision_prob))
            if n_bits
            else 1
        )

    def depth(self, group_size: Column) -> Column:
        """Return the number of hash bits that gives roughly block-sized buckets, or 0 if that won't halve the work."""
        bit_counts = [
            n_bits for n_bits in _DEPTHS if 2 * self.n_cuts(n_bits) <= 1 << n_bits
        ]
        return F.array_max(
            F.array(
                F.lit(0),
                *(F.when(group_size >= self.block_size << n, n) for n in bit_counts)
            )
        )

    def _project(self, unit_vectors: np.ndarray, stream: int, n: int) -> np.ndarray:
        return unit_vectors @ np.random.default_rng(
            [self.seed, stream]
        ).standard_normal((unit_vectors.shape[1], n))

    def cells(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return the LSH bucket of each vector in each hash table."""
        n_tables = self.n_cuts(n_bits)
        signs = self._project(unit_vectors, 1, n_tables * n_bits) > 0
        return signs.reshape(len(unit_vectors), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a query-by-target mask of the pairs that collide in at least ``min_collisions`` projections."""
        radius = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        rank_dtype = np.min_scalar_type(len(targets))
        for centres, values in zip(
            *(self._project(side, 0, self.projections).T for side in (queries, targets))
        ):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_dtype)
            start, stop = np.searchsorted(
                values[order], [centres - radius, centres + radius]
            ).astype(rank_dtype)
            # Unsigned subtraction wraps around, so one comparison tests both ends of the window.
            counts += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
        return counts >= self.min_collisions

    def links(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate pairs that meet the threshold, verified in double precision."""
        linked = self.candidates(queries, targets)
        candidate_rows = np.flatnonzero(linked.any(axis=1))
        for start in range(0, len(candidate_rows), _VERIFY_BATCH_SIZE):
            rows = candidate_rows[start : start + _VERIFY_BATCH_SIZE]
            columns = np.flatnonzero(linked[rows].any(axis=0))
            linked[np.ix_(rows, columns)] &= (
                queries[rows] @ targets[columns].T >= self.threshold
            )
        return linked

    def search_tile(self, tile: pa.Table) -> pa.Table:
        """Return the link count and local component root (``target``) of each linked vector in a tile."""
        n_bits, table_idx, low, high = (
            tile[name][0].as_py() for name in ("depth", "cut", "low", "high")
        )
        node_ids, copies, block_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        query_idx = np.flatnonzero(block_ids == low)
        target_idx = np.flatnonzero(block_ids == high)
        linked = self.links(unit_vectors[query_idx], unit_vectors[target_idx])
        rows, columns = np.nonzero(np.triu(linked, 1) if low == high else linked)
        left, right = query_idx[rows], target_idx[columns]
        # Count each pair only in the first hash table where it shares a bucket.
        for earlier_buckets in self.cells(unit_vectors, n_bits).T[:table_idx]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]

        n_links = np.bincount(left, copies[right], len(node_ids)) + np.bincount(
            right, copies[left], len(node_ids)
        )
        forest = UnionFind(len(node_ids))
        forest.link(left, right)
        edges = pa.table(
            {
                "source": node_ids,
                "target": node_ids[forest.roots()],
                "n_links": n_links.astype(np.int64),
            }
        )
        return edges.filter(n_links > 0)


def _with_group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    return lookup(
        df,
        df.groupBy(keys).agg(F.count("*").alias("size")).where(F.col("size") > 1),
        keys,
    )


def _assign_tiles(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Replicate each vector to all its tiles. A tile is a pair of blocks, ``low`` and ``high``, of one bucket."""

    @F.arrow_udf("array<long>")
    def assign_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, bit_counts in batches:
            starts = np.flatnonzero(
                ragged.run_start_mask(
                    vectors.value_lengths().to_numpy(), bit_counts.to_numpy()
                )
            )
            for start, stop in zip(starts, [*starts[1:], len(bit_counts)]):
                for offset in range(start, stop, search.block_size):
                    unit_vectors = _normalize_vectors(
                        vectors[offset : min(stop, offset + search.block_size)]
                    )
                    buckets = search.cells(unit_vectors, bit_counts[offset].as_py())
                    yield ragged.to_arrow(
                        buckets.ravel(),
                        np.arange(0, buckets.size + 1, buckets.shape[1]),
                    )

    sized = _with_group_sizes(nodes, _GROUP_KEY).withColumn(
        "depth", search.depth(F.col("size"))
    )
    bucketed = sized.sortWithinPartitions("dimensions", "depth").withColumn(
        "cells", assign_buckets("vector", "depth")
    )
    members = (
        materialize(bucketed)
        .select("*", F.posexplode("cells").alias("cut", "cell"))
        .drop("size", "cells")
    )
    n_blocks = F.ceil(F.col("size") / search.block_size)
    blocks = _with_group_sizes(members, _CELL_KEY).select(
        "*",
        F.pmod(F.xxhash64("node"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)),
    )
    block_pair = F.least("block", "col").alias("low"), F.greatest("block", "col").alias(
        "high"
    )
    return blocks.select(*_CELL_KEY, *block_pair, "block", "node", "copies", "vector")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    search: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Vectors are compared only if they have the same length and, if ``label_col`` is given, the same non-null
    label. A vector that is null, empty, all zeros, or contains a null or non-finite value is never linked.
    Every row counts as a vector, so duplicate rows link to each other and get the same ``kept`` value. Non-null
    ids take precedence over null ids as the component id. Empty input yields no rows. Other columns are not read.
    """
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(id_col, label, F.when(is_valid, vector)).toDF(
        "vec_id", "label", "vector"
    )

    grouped = rows.where(F.col("vector").isNotNull()).groupBy("label", "vector")
    nodes = grouped.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = materialize(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )

    tiles = (
        _assign_tiles(nodes, search)
        .repartition(task_count(vectors.sparkSession), *_TILE_KEY)
        .groupBy(_TILE_KEY)
    )
    edges = materialize(
        tiles.applyInArrow(
            lambda t: search.search_tile(t), "source long, target long, n_links long"
        )
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("n_links").alias("degree")
    )
    components = with_component_min(
        nodes.select("node", "copies", "first_id"), edges, "first_id", "smallest"
    )
    by_vector = (
        nodes.select("node", "label", "vector")
        .join(components, "node")
        .join(degrees, "node", "left")
    )

    component_id = F.coalesce("smallest", "vec_id")
    return lookup(rows, by_vector, ["label", "vector"], "left").select(
        "vec_id",
        (F.zeroifnull("degree") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
