"""Approximate k-nearest-neighbour search over sets by Jaccard similarity, with a target recall.

Each of several trees sorts the sets by MinHash signature, so an oversized LSH bucket is split by the next
hash value and no member is dropped (Bawa et al., "LSH Forest", 2005). The sorted sets are split into
fixed-size blocks, within which similarities are exact. A set's position in its block determines the probability
that the tree missed a better neighbour, and trees are added until the expected miss rate is low enough (Aumüller
et al., "PUFFINN", 2019).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup
from shelfmill.operators.ranking import (
    top_distinct_per_group,
    top_per_group,
    with_position,
)
from shelfmill.scratch import materialize, materialize_measuring
from shelfmill.session import task_count

_INITIAL_NUM_TREES = 6
_INITIAL_NUM_HASHES = 6
_NEIGHBOURS_SCHEMA = (
    "item long, depth double, neighbours array<struct<other: long, jaccard: double>>"
)


def find_most_similar_sets(
    df: DataFrame,
    k: int,
    min_similarity: float,
    recall: float = 0.95,
    block_size: int = 1024,
) -> DataFrame:
    """Return up to ``k`` neighbours per item as rows of ``item``, ``other`` and their exact ``jaccard``.

    ``df`` has one row per integer ``item`` with ``tokens``, an array without duplicates or nulls. The result is
    deterministic. Expected recall is at least ``recall``, and the search is exact for up to ``block_size`` sets.
    """
    df = df.where(F.size("tokens") > 0)
    df = materialize(
        df.withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: F.xxhash64(token))),
        )
    )
    # Keep k + 1 representatives of each group of identical sets: no item needs more of them as neighbours.
    representatives, n_sets = materialize_measuring(
        top_per_group(df, ["tokens"], ["item"], k + 1), F.count("*")
    )
    exact_matches = representatives.where(F.col("place") <= k).select(
        "tokens", F.col("item").alias("other")
    )
    duplicate_pairs = lookup(
        df.join(representatives, "item", "left_anti"), exact_matches, ["tokens"]
    )
    duplicate_pairs = duplicate_pairs.select(
        "item", "other", F.lit(1.0).alias("jaccard")
    )

    top_pairs = duplicate_pairs.limit(0)
    depths = duplicate_pairs.limit(0).select("item", F.lit(0.0).alias("depth"))
    trees = range(_INITIAL_NUM_TREES if n_sets > block_size else 1)
    n_hashes = _INITIAL_NUM_HASHES
    while n_sets:
        blocks = _assign_blocks(
            representatives, n_sets, trees, n_hashes, block_size
        ).groupBy("tree", "block")
        block_results = materialize(
            blocks.applyInArrow(
                lambda block: _find_block_neighbours(block, k, min_similarity),
                _NEIGHBOURS_SCHEMA,
            )
        )
        candidates = top_pairs.union(
            block_results.select("item", F.inline("neighbours"))
        )
        top_pairs = materialize(
            top_distinct_per_group(
                candidates, ["item"], [F.desc("jaccard"), "other"], k
            )
        )
        depths = depths.union(block_results.select("item", "depth"))
        if (
            n_sets <= block_size
            or _estimate_miss_rate(top_pairs, depths, k, min_similarity) <= 1 - recall
        ):
            break
        trees = range(trees.stop, 2 * trees.stop)
        n_hashes = n_hashes + 2
    return top_pairs.union(duplicate_pairs)


def _assign_blocks(
    df: DataFrame, n_sets: int, trees: range, n_hashes: int, block_size: int
) -> DataFrame:
    """Compute each set's MinHash ``signature`` and ``block`` per ``tree``.

    ``at_cut`` flags the rows on either side of a block boundary.
    """
    tree = F.explode(F.sequence(F.lit(trees.start), F.lit(trees.stop - 1))).alias(
        "tree"
    )
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(n_hashes)),
        lambda seed: F.array_min(
            F.transform("tokens", lambda token: F.hash(token, "tree", seed))
        ),
    )
    exploded_df = df.repartition(task_count(df.sparkSession), "item").select(
        "item", "tokens", tree
    )
    sorted_df = with_position(
        materialize(exploded_df.withColumn("signature", signature)),
        "tree",
        "signature",
        "item",
    )
    tree_position = F.col("position") % n_sets
    is_boundary = (
        (tree_position % block_size).isin(0, block_size - 1)
        & (tree_position > 0)
        & (n_sets > block_size)
    )
    blocked_df = sorted_df.withColumns(
        {"block": F.floor(tree_position / block_size), "at_cut": is_boundary}
    )
    return blocked_df.repartition(task_count(df.sparkSession), "tree", "block")


def _find_block_neighbours(block: pa.Table, k: int, min_similarity: float) -> pa.Table:
    """Return each set's top ``k`` ``neighbours`` within the block, and its ``depth``.

    The block contains every set that shares the first ``depth`` MinHash values with that set.
    """
    block = block.sort_by("item")
    items = block["item"].to_numpy().astype(np.int64)
    tokens = block["tokens"].combine_chunks()
    sizes = tokens.value_lengths().to_numpy()
    _, token_ids, token_counts = np.unique(
        tokens.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (token_counts > 1)[token_ids]
    column_idx = np.cumsum(token_counts > 1)[token_ids] - 1
    token_matrix = np.zeros(
        (len(items), np.count_nonzero(token_counts > 1)), np.float32
    )
    token_matrix[
        np.repeat(np.arange(len(items)), sizes)[is_shared], column_idx[is_shared]
    ] = 1
    intersection_sizes = (token_matrix @ token_matrix.T).astype(np.int32)
    jaccard = intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
    np.fill_diagonal(jaccard, -1)

    item_idx, other_idx = np.nonzero(jaccard >= min_similarity)
    order = np.lexsort((-jaccard[item_idx, other_idx], item_idx))
    order = order[np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx) < k]
    item_idx = item_idx[order]
    other_idx = other_idx[order]
    top_k = pa.StructArray.from_arrays(
        [items[other_idx], jaccard[item_idx, other_idx]], ["other", "jaccard"]
    )
    neighbours = pa.ListArray.from_arrays(
        np.searchsorted(item_idx, np.arange(len(items) + 1)).astype(np.int32), top_k
    )

    signatures = (
        block["signature"].combine_chunks().flatten().to_numpy().reshape(len(items), -1)
    )
    depth = np.zeros(len(items))
    for boundary_signature in signatures[block["at_cut"].to_numpy()]:
        mismatches = signatures != boundary_signature
        depth = np.maximum(
            depth,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1) + 1, np.inf),
        )
    return pa.table({"item": items, "depth": depth, "neighbours": neighbours})


def _estimate_miss_rate(
    top_pairs: DataFrame, depths: DataFrame, k: int, min_similarity: float
) -> float:
    """Estimate the probability that every tree missed a true neighbour, averaged over all sets."""
    kth_scores = top_pairs.groupBy("item").agg(
        F.when(F.count("*") == k, F.min("jaccard")).alias("to_beat")
    )
    threshold = F.coalesce("to_beat", F.lit(min_similarity))
    tree_miss_prob = F.when(threshold < 1, 1 - threshold ** F.col("depth")).otherwise(0)
    miss_probs = (
        depths.join(kth_scores, "item", "left")
        .groupBy("item")
        .agg(F.product(tree_miss_prob).alias("hidden"))
    )
    return miss_probs.agg(F.avg("hidden")).collect()[0][0]
