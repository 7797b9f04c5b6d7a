"""Graph analytics on DLC links, studio collaborations and reviewer transitions between apps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.lists import distinct_names, parse_valid_ids
from shelfmill.operators import graphs
from shelfmill.operators.frames import lookup
from shelfmill.operators.overlaps import find_top_overlaps
from shelfmill.operators.sequences import with_previous
from shelfmill.scratch import materialize


def dlc_reach(catalog: DataFrame) -> DataFrame:
    """Return the ids reachable from each app via DLC links, with hop count and whether they are in the catalog."""
    apps = materialize(
        catalog.select("appid", parse_valid_ids("dlc_list").alias("dlc_ids"))
    )
    paths = graphs.shortest_hops(
        apps.select("appid", F.explode("dlc_ids")).toDF(*graphs.EDGE_COLUMNS)
    )
    catalog_ids = apps.select(
        F.col("appid").alias("target"), F.lit(True).alias("cataloged")
    )
    return (
        lookup(paths, catalog_ids, ["target"], "left")
        .fillna(False)
        .select(
            F.col("source").alias("appid"),
            F.col("target").alias("reached_appid"),
            "hops",
            "cataloged",
        )
    )


def studio_networks(catalog: DataFrame) -> DataFrame:
    """Assign each developer or publisher to a connected component of studios linked by shared apps."""
    studios = F.array_union(distinct_names("developers"), distinct_names("publishers"))
    # Linking an app's studios to the one with the smallest name yields the same components as linking all pairs.
    edges = materialize(
        catalog.select(
            F.explode(studios).alias("source"), F.array_min(studios).alias("target")
        )
        .groupBy(graphs.EDGE_COLUMNS)
        .count()
    )
    n_self_loops = F.sum(
        F.when(F.col("source") == F.col("target"), F.col("count")).otherwise(0)
    )
    members = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(n_self_loops.alias("n_led"))
        .join(graphs.connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("studio"),
            F.coalesce("component", "node").alias("network"),
            "n_led",
        )
    )
    network_sizes = members.groupBy("network").agg(
        F.count("*").alias("n_studios"), F.sum("n_led").alias("n_apps")
    )
    return lookup(members, network_sizes, ["network"]).select(
        "studio", "network", "n_studios", "n_apps"
    )


def influence_rank(reviews: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of reviewed apps, with an edge from each app to the next one its author reviewed."""
    reviews = materialize(
        reviews.select("review_id", "appid", "author_id", "created_at")
    )
    reviews_with_author = reviews.where(F.col("author_id").isNotNull())
    transitions = materialize(
        with_previous(
            reviews_with_author, ["author_id"], ["created_at", "review_id"], ["appid"]
        )
        .where(F.col("previous.appid") != F.col("appid"))
        .groupBy(
            F.col("previous.appid").alias("source"), F.col("appid").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    scores = graphs.page_rank(
        reviews.select(F.col("appid").alias("node")).distinct(), transitions, iterations
    )
    in_degrees = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("n_arrivals")
    )
    return (
        scores.join(in_degrees, "node", "left")
        .fillna({"n_arrivals": 0})
        .withColumnRenamed("node", "appid")
    )


def count_shared_fans(likes: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each app, return the ``k`` apps that share the most fans with it, along with both fan counts.

    ``likes`` must be a materialized DataFrame of distinct ``author_id`` and ``appid`` pairs.
    """
    pairs = find_top_overlaps(
        likes.select("author_id", "appid").toDF("member", "item"), k, min_shared
    )
    pairs = pairs.withColumnsRenamed({"item": "appid", "other": "other_appid"})
    fan_counts = likes.groupBy("appid").count()
    pairs = lookup(pairs, fan_counts.toDF("appid", "n_fans"), ["appid"])
    return lookup(
        pairs, fan_counts.toDF("other_appid", "n_other_fans"), ["other_appid"]
    )


def co_reviewed_apps(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each app's ``k`` most frequently co-recommended apps, with the cosine similarity of their fan sets."""
    likes = materialize(
        reviews.where("voted_up").select("author_id", "appid").dropna().distinct()
    )
    cosine = F.col("n_shared") / F.sqrt(
        F.col("n_fans").cast("double") * F.col("n_other_fans")
    )
    return count_shared_fans(likes, k).select(
        "appid", "place", "other_appid", "n_shared", cosine.alias("cosine")
    )
