"""User tag co-occurrence and tag-based game similarity. Each function expects one record per app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.analytics.inputs import filter_games, build_tag_baskets
from shelfmill.functions.lists import distinct_names
from shelfmill.operators import itemsets
from shelfmill.operators.communities import find_communities
from shelfmill.operators.frames import lookup
from shelfmill.operators.similarity import find_most_similar_sets


def cooccurrence(catalog: DataFrame) -> DataFrame:
    """Compute the app count, Jaccard similarity and lift for each pair of co-occurring tags."""
    baskets, n_tagged = itemsets.build_weighted_baskets(build_tag_baskets(catalog))
    tag_counts = itemsets.count_items(baskets)
    pairs = itemsets.count_item_pairs(baskets).toDF("tag_a", "tag_b", "n_both")
    for side in ("a", "b"):
        pairs = lookup(
            pairs, tag_counts.toDF(f"tag_{side}", f"n_{side}"), [f"tag_{side}"]
        )
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return pairs.select(
        "tag_a",
        "tag_b",
        "n_both",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * n_tagged / (n_a * n_b)).alias("lift"),
    )


def frequent_itemsets(
    catalog: DataFrame, max_size: int = 4, min_support: float = 0.01, min_games: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more tags across games, with one tag per column."""
    tag_itemsets = itemsets.find_frequent_itemsets(
        build_tag_baskets(filter_games(catalog)), max_size, min_support, min_games
    )
    tag_columns = (
        F.coalesce(F.get("itemset", i), F.lit("")).alias(f"tag_{i + 1}")
        for i in range(max_size)
    )
    n_tags = F.size("itemset")
    return tag_itemsets.where(n_tags > 1).select(
        *tag_columns, n_tags.alias("n_tags"), F.col("count").alias("n_games"), "support"
    )


def communities(catalog: DataFrame) -> DataFrame:
    """Detect communities in the tag co-occurrence graph, labeling each with its smallest tag."""
    baskets, _ = itemsets.build_weighted_baskets(build_tag_baskets(catalog))
    return find_communities(itemsets.count_item_pairs(baskets)).withColumnRenamed(
        "node", "tag"
    )


def similar_games(
    catalog: DataFrame, k: int = 5, min_similarity: float = 0.4
) -> DataFrame:
    """Return each game's most similar games by the Jaccard similarity of their tags."""
    tag_sets = (
        filter_games(catalog)
        .select("appid", distinct_names("user_tags"))
        .toDF("item", "tokens")
    )
    return find_most_similar_sets(tag_sets, k, min_similarity).toDF(
        "appid", "other_appid", "jaccard"
    )
