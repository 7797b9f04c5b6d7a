"""Queries that train a model on the input tables and score all their rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.lake import LANGUAGE_DETECTOR, Lake
from shelfmill.models import catalog_models, recommendations, review_models, topics
from shelfmill.models.training import is_held_out
from shelfmill.plans.views import read_catalog, read_english_reviews, read_reviews


def learn_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the declared languages, save it, and label every long review."""
    model_path = Lake.of_session(spark).path("transformed", LANGUAGE_DETECTOR)
    return review_models.detect_languages(
        read_reviews(spark, data_dir), save_to=model_path
    )


def learn_review_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier for whether a review recommends its app, and score every English review."""
    return review_models.predict_verdicts(read_english_reviews(spark, data_dir))


def recommend_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new apps to each author, reserving the held-out reviews for evaluation."""
    return recommendations.recommend_apps(
        read_reviews(spark, data_dir).where(~is_held_out("review_id"))
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on English reviews, and compute each app's positive and negative topic mix."""
    return topics.compute_topic_mix(read_english_reviews(spark, data_dir))


def predict_main_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each app's main genre from its description and tags."""
    return catalog_models.predict_main_genres(read_catalog(spark, data_dir))


def estimate_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's list price, to impute missing prices and detect outliers."""
    return catalog_models.estimate_prices(read_catalog(spark, data_dir))


def segment_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games into twelve market segments by their tags."""
    return catalog_models.segment_games(read_catalog(spark, data_dir))
