"""Exact top-k set overlap: for each item, the other items with which it shares the most members.

Enumerating a member's item pairs is quadratic in its number of items, so heavy (high-degree) members are
never expanded into item pairs, however many there are. Instead, items are grouped by their set of heavy
members, and groups are compared using a prefix filter: two groups that share ``n`` members must share at
least one outside the ``n - 1`` heaviest of each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup, matching
from shelfmill.operators.graphs import add_reverse_edges
from shelfmill.operators.ranking import top_per_group
from shelfmill.scratch import materialize
from shelfmill.session import task_count

ITEMS_PER_TILE = 256

_GROUP_PAIR_KEY = ["group", "other_group"]


def find_top_overlaps(
    memberships: DataFrame,
    k: int,
    min_shared: int = 2,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return each item's top ``k`` other items, ordered by shared member count descending and then by ID.

    ``memberships`` is a materialized table of distinct ``member`` and ``item`` pairs. The result has ``item``,
    ``place``, ``other`` and ``n_shared``, which is at least ``min_shared``. A member with more than
    ``items_per_tile`` items is treated as heavy; this affects performance but not the result.
    """
    item_sizes = memberships.groupBy("item").count()
    eligible = matching(
        memberships, item_sizes.where(F.col("count") >= min_shared), ["item"]
    )
    degrees = (
        eligible.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .where(F.col("degree") > 1)
    )
    memberships = materialize(lookup(eligible, degrees, ["member"]))
    is_heavy = F.col("degree") > items_per_tile
    pairs = _count_in_tiles(memberships.where(~is_heavy), items_per_tile)
    if not memberships.where(is_heavy).isEmpty():
        pairs = _add_heavy_members(
            pairs, memberships.where(is_heavy), k, min_shared, items_per_tile
        )
    qualifying_pairs = pairs.where(F.col("n_shared") >= min_shared)
    return top_per_group(qualifying_pairs, ["item"], [F.desc("n_shared"), "other"], k)


def _count_in_tiles(memberships: DataFrame, items_per_tile: int) -> DataFrame:
    """Compute ``n_shared`` per ``item`` and ``other``, splitting each member's self-join into tiles by ``degree``."""
    n_tiles = F.ceil(F.col("degree") / items_per_tile)
    join_keys = ["member", "tile"]
    items = memberships.select(
        "member", F.pmod(F.xxhash64("item"), n_tiles).alias("tile"), "item"
    )
    others = memberships.select(
        "member",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.col("item").alias("other"),
    )
    # Fix the partition count, because adaptive execution would size the join by its small input, not its output.
    n_partitions = task_count(memberships.sparkSession)
    counts = (
        items.repartition(n_partitions, *join_keys)
        .join(others.repartition(n_partitions, *join_keys), join_keys)
        .where(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .count()
    )
    return add_reverse_edges(counts.toDF("source", "target", "count")).toDF(
        "item", "other", "n_shared"
    )


class _HeavyGroups:
    """Groups items by their set of heavy members and counts the heavy members shared between groups."""

    def __init__(
        self, heavy_memberships: DataFrame, min_shared: int, items_per_tile: int
    ):
        # Fingerprint each member set with two XOR-aggregated hashes to avoid collecting it.
        digest = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(n), "member")).alias(f"half_{n}")
                for n in range(2)
            )
        )
        self.of_item = materialize(
            heavy_memberships.groupBy("item").agg(digest.alias("group"))
        )
        members = materialize(
            lookup(heavy_memberships, self.of_item, ["item"])
            .select("group", "member", "degree")
            .distinct()
        )
        heaviest = top_per_group(
            members, ["group"], [F.desc("degree"), F.desc("member")], min_shared - 1
        )
        self._members = members.drop("degree")
        self._heaviest = materialize(heaviest.select("group", "member"))

        prefixes = members.drop("degree").join(
            self._heaviest, ["group", "member"], "left_anti"
        )
        prefixes = materialize(prefixes.withColumnRenamed("group", "item"))
        degrees = prefixes.groupBy("member").agg(F.count("*").alias("degree"))
        self_pairs = prefixes.groupBy("item").count().select("item", "item", "count")
        pairs = _count_in_tiles(
            lookup(prefixes, degrees, ["member"]), items_per_tile
        ).union(self_pairs)
        self.candidates = materialize(pairs.toDF(*_GROUP_PAIR_KEY, "n_heavy"))

    def shared(self, group_pairs: DataFrame) -> DataFrame:
        """Count the shared heavy members, ``n_heavy``, of distinct group pairs, omitting pairs that share none."""
        suffixes_by_side = (
            lookup(group_pairs, self._heaviest.toDF(side, "member"), [side])
            for side in _GROUP_PAIR_KEY
        )
        suffix_members = DataFrame.unionByName(*suffixes_by_side).distinct()
        for side in _GROUP_PAIR_KEY:
            suffix_members = lookup(
                suffix_members,
                self._members.toDF(side, "member"),
                [side, "member"],
                "left_semi",
            )
        prefix_counts = self.candidates.join(group_pairs, _GROUP_PAIR_KEY, "left_semi")
        counts = suffix_members.select(
            *_GROUP_PAIR_KEY, F.lit(1).alias("n_heavy")
        ).unionByName(prefix_counts)
        return counts.groupBy(_GROUP_PAIR_KEY).agg(F.sum("n_heavy").alias("n_heavy"))


def _add_heavy_members(
    pairs: DataFrame,
    heavy_memberships: DataFrame,
    k: int,
    min_shared: int,
    items_per_tile: int,
) -> DataFrame:
    """Add heavy members to the counts in ``pairs``, plus any pairs that can reach the top ``k`` on those alone.

    Items in the same group tie on heavy members, so only its ``k + 1`` smallest can qualify on those alone.
    """
    groups = _HeavyGroups(heavy_memberships, min_shared, items_per_tile)
    other_groups = groups.of_item.toDF("other", "other_group")
    smallest_items = top_per_group(
        other_groups, ["other_group"], ["other"], k + 1
    ).drop("place")
    group_overlaps = groups.shared(groups.candidates.select(_GROUP_PAIR_KEY)).where(
        F.col("n_heavy") >= min_shared
    )
    top_matches = top_per_group(
        lookup(group_overlaps, smallest_items, ["other_group"]),
        ["group"],
        [F.desc("n_heavy"), "other"],
        k + 1,
    )
    candidates = (
        lookup(groups.of_item, top_matches, ["group"])
        .where(F.col("item") != F.col("other"))
        .select("item", "other", F.lit(0).alias("n_shared"))
        .unionByName(pairs)
        .groupBy("item", "other")
        .agg(F.sum("n_shared").alias("n_light"))
    )
    with_groups = materialize(
        lookup(
            lookup(candidates, groups.of_item, ["item"], "left"),
            other_groups,
            ["other"],
            "left",
        )
    )
    with_counts = lookup(
        with_groups,
        groups.shared(with_groups.select(_GROUP_PAIR_KEY).dropna().distinct()),
        _GROUP_PAIR_KEY,
        "left",
    )
    return with_counts.select(
        "item", "other", (F.col("n_light") + F.zeroifnull("n_heavy")).alias("n_shared")
    )
