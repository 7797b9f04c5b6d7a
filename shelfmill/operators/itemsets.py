"""Item co-occurrence and frequent itemset mining for small baskets, such as the lists on one page.

A baskets DataFrame has ``items``, an array without duplicates or nulls. Identical baskets are aggregated
into a count first, so each distinct basket is exploded only once.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.lists import slice_after
from shelfmill.operators.frames import replicate_rows, lookup
from shelfmill.scratch import materialize, materialize_measuring

# Pair generation for a basket with more items than this is split across several tasks.
_ITEMS_PER_TASK = 64


def build_weighted_baskets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-empty baskets, with sorted items and a count as ``weight``, and the total weight."""
    non_empty = baskets.where(F.size("items") > 0)
    weighted_baskets = non_empty.groupBy(F.sort_array("items").alias("items")).agg(
        F.count("*").alias("weight")
    )
    return materialize_measuring(weighted_baskets, F.zeroifnull(F.sum("weight")))


def count_items(weighted_baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the total ``weight`` of the baskets that contain it."""
    items = weighted_baskets.select(F.explode("items").alias("item"), "weight")
    return items.groupBy("item").agg(F.sum("weight").alias("weight"))


def count_item_pairs(weighted_baskets: DataFrame) -> DataFrame:
    """Return each pair of co-occurring items, with ``source`` sorted before ``target``, and its total ``weight``."""
    return (
        replicate_rows(
            weighted_baskets, F.size("items") - 1, "pos", chunk=_ITEMS_PER_TASK
        )
        .withColumn("source", F.get("items", "pos"))
        .select(
            "source",
            F.explode(slice_after("items", F.col("pos"))).alias("target"),
            "weight",
        )
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return each sorted frequent ``itemset`` of up to ``max_size`` items, with its ``count`` and ``support``.

    Support is relative to the non-empty baskets. Itemsets grow by one item per pass, and only frequent ones
    are extended. FP-growth is not used because it has no size limit and would enumerate every subset of a
    long, frequent basket.
    """
    weighted_baskets, n_baskets = build_weighted_baskets(baskets)
    count_threshold = max(min_count, ceil(Fraction(str(min_support)) * n_baskets))
    empty_itemset = F.slice("items", 1, 0).alias("itemset")
    prefixes = weighted_baskets.select(
        F.monotonically_increasing_id().alias("basket"),
        empty_itemset,
        "items",
        "weight",
    )
    levels = []
    for _ in range(max_size):
        candidates = materialize(prefixes).select(
            "basket", "itemset", F.explode("items").alias("item"), "weight"
        )
        counts = candidates.groupBy("itemset", "item").agg(
            F.sum("weight").alias("count")
        )
        frequent = materialize(counts.where(F.col("count") >= count_threshold))
        levels.append(
            frequent.select(
                F.array_append("itemset", F.col("item")).alias("itemset"), "count"
            )
        )
        # Apriori pruning: only items that extend an itemset to a frequent one can extend it further.
        prefixes = (
            lookup(candidates, frequent, ["itemset", "item"], "left_semi")
            .groupBy("basket", "itemset", "weight")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("*", F.posexplode("items").alias("pos", "item"))
            .withColumns(
                {
                    "itemset": F.array_append("itemset", F.col("item")),
                    "items": slice_after("items", F.col("pos")),
                }
            )
            .where(F.size("items") > 0)
            .drop("pos", "item")
        )
    support = F.try_divide("count", F.lit(n_baskets))
    return reduce(DataFrame.unionByName, levels).withColumn("support", support)
