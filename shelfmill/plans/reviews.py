"""Review reports, computed from the latest version of each review."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.analytics import estimates, networks, review_reports, review_texts
from shelfmill.analytics.inputs import get_scored_reviews
from shelfmill.plans.views import read_catalog, read_english_reviews, read_reviews
from shelfmill.sources.tables import read_table


def filter_english_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English reviews longer than ten characters."""
    return read_english_reviews(spark, data_dir).select(
        "review_id", "appid", "n_chars", "english_score"
    )


def app_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and a conservative approval score for each app."""
    return review_reports.scorecard(
        read_catalog(spark, data_dir), read_reviews(spark, data_dir)
    )


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's rolling and cumulative approval rates by month."""
    return review_reports.monthly_trend(read_reviews(spark, data_dir))


def review_bomb_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an app had a spike in negative reviews."""
    return review_reports.bomb_days(read_reviews(spark, data_dir))


def playtime_vs_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate by genre and playtime."""
    return review_reports.playtime_vs_verdict(
        read_catalog(spark, data_dir), read_reviews(spark, data_dir)
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's three most helpful positive and negative English reviews."""
    return review_reports.most_helpful(read_english_reviews(spark, data_dir))


def review_quota_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the approval rate of each app's 100 latest English reviews with that of all its reviews."""
    raw_reviews_df = read_table(spark, data_dir, "user_reviews", spread=True)
    return review_reports.quota_bias(get_scored_reviews(raw_reviews_df))


def price_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each review to the last price observed before it was written."""
    app_contents_df = read_table(spark, data_dir, "app_contents")
    return review_reports.price_at_review_time(
        app_contents_df, read_reviews(spark, data_dir)
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an app's review volume and approval rate in the four weeks before and after each price change."""
    app_contents_df = read_table(spark, data_dir, "app_contents")
    return review_reports.price_change_effect(
        app_contents_df, read_reviews(spark, data_dir)
    )


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for author cohorts, grouped by the month of their first review."""
    return review_reports.author_cohorts(read_reviews(spark, data_dir))


def co_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each app, return the ten apps most often recommended by the same authors."""
    return networks.co_reviewed_apps(read_reviews(spark, data_dir))


def app_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by influence, based on authors' transitions from one reviewed app to the next."""
    return networks.influence_rank(read_reviews(spark, data_dir))


def distinctive_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most distinctive terms in each app's English reviews."""
    return review_texts.distinctive_terms(read_english_reviews(spark, data_dir))


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in negative reviews."""
    return review_texts.complaint_phrases(read_reviews(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per genre, by month and overall."""
    return estimates.genre_audience(
        read_catalog(spark, data_dir), read_reviews(spark, data_dir)
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of playtime for each app."""
    return estimates.playtime_quantiles(read_reviews(spark, data_dir))
