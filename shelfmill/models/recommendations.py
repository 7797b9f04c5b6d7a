"""App recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.analytics.networks import count_shared_fans
from shelfmill.operators.frames import replicate_rows, lookup, repartition_if_small
from shelfmill.operators.ranking import top_per_group, with_position
from shelfmill.scratch import materialize_measuring

# Added to an app's fan count to shrink similarity scores that are based on only a few fans.
SHRINKAGE = 50


def recommend_apps(
    reviews: DataFrame, k: int = 10, n_neighbours: int = 20
) -> DataFrame:
    """Recommend ``k`` apps to each author who likes at least one app.

    Candidates are apps with at least one fan that the author has not reviewed. This is an item-based
    nearest-neighbour model. Each liked app contributes to the ``n_neighbours`` apps with which it shares the
    most fans, counted exactly over all authors, weighted by the fraction of its fans who also like them.
    More neighbours give smoother scores at proportional cost. A small popularity score is added and
    backfills the list, so no author is ever scored against the whole catalog.
    """
    interactions = (
        reviews.where(F.col("author_id").isNotNull())
        .groupBy("author_id", "appid")
        .agg((F.count_if("voted_up") > 0).alias("liked"))
    )
    interactions, n_likes = materialize_measuring(interactions, F.count_if("liked"))
    likes = interactions.where("liked")

    neighbours = count_shared_fans(likes, n_neighbours)
    similarity_scores = lookup(
        repartition_if_small(likes), neighbours, ["appid"]
    ).select(
        "author_id", "other_appid", F.col("n_shared") / (F.col("n_fans") + SHRINKAGE)
    )

    # For an author with n reviews, the n + k most popular apps include k unreviewed ones, if that many exist.
    popularity_ranks = with_position(
        likes.groupBy("appid").count(), F.desc("count"), "appid"
    )
    authors = (
        interactions.groupBy("author_id")
        .agg(F.count("*").alias("n_reviewed"), F.bool_or("liked").alias("likes_any"))
        .where("likes_any")
    )
    positions = replicate_rows(authors, F.col("n_reviewed") + k, "position")
    popularity_scores = lookup(positions, popularity_ranks, ["position"]).select(
        "author_id", "appid", F.try_divide("count", F.lit(n_likes))
    )

    candidates = (
        similarity_scores.union(popularity_scores)
        .toDF("author_id", "appid", "vote")
        .groupBy("author_id", "appid")
        .agg(F.sum("vote").alias("score"))
        .join(interactions, ["author_id", "appid"], "left_anti")
    )
    top_k = top_per_group(candidates, ["author_id"], [F.desc("score"), "appid"], k)
    return top_k.select("author_id", "place", "appid", "score")
