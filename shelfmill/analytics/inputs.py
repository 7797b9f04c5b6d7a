"""Catalog and review views used as inputs to reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.language import score_long_text
from shelfmill.functions.lists import distinct_names
from shelfmill.operators.frames import evaluate_once
from shelfmill.operators.ranking import latest_per_key

# Placeholder for a missing genre or type in reports.
NONE = "(none)"


def filter_games(catalog: DataFrame) -> DataFrame:
    """Keep only games, excluding DLC and soundtracks."""
    return catalog.where(F.col("type") == "game")


def build_tag_baskets(catalog: DataFrame) -> DataFrame:
    """Return each app's distinct user tags as an ``items`` array."""
    return catalog.select(distinct_names("user_tags").alias("items"))


def current_reviews(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each review."""
    return latest_per_key(fetches, "review_id", "fetched_at")


def get_scored_reviews(fetches: DataFrame) -> DataFrame:
    """Return the latest reviews with ``n_chars`` and ``english_score`` (null unless the text is long and English).

    Scoring runs before deduplication, so reports that don't select the text avoid shuffling it.
    """
    text = F.col("review")
    return current_reviews(
        evaluate_once(
            fetches, n_chars=F.length(text), english_score=score_long_text(text)
        )
    )


def get_english_reviews(fetches: DataFrame) -> DataFrame:
    """Return the latest reviews that are long and in English."""
    return get_scored_reviews(fetches).where(F.col("english_score").isNotNull())
