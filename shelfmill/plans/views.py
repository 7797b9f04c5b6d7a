"""Base views shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.analytics.inputs import current_reviews, get_english_reviews
from shelfmill.crawl.catalog import normalize_catalog
from shelfmill.lake import CONFIG_SETTING, Lake
from shelfmill.sources.tables import read_table

# Session config key that selects which zone of the configured lake the queries read the catalog from.
CATALOG_SETTING = "spark.shelfmill.catalog"


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each app from ``app_contents``, or from the lake if a zone is configured."""
    zone = spark.conf.get(CATALOG_SETTING, None)
    if not zone:
        return normalize_catalog(read_table(spark, data_dir, "app_contents"))
    if not spark.conf.get(CONFIG_SETTING, None):
        raise ValueError(
            f"{CATALOG_SETTING} needs a lake: set {CONFIG_SETTING} as well"
        )
    return Lake.of_session(spark).catalog(zone)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recently fetched version of each review."""
    return current_reviews(read_table(spark, data_dir, "user_reviews"))


def read_english_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews whose latest text is in English and meets the minimum length."""
    return get_english_reviews(read_table(spark, data_dir, "user_reviews", spread=True))
