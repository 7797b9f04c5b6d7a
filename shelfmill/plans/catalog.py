"""Catalog reports, based on the latest record for each app."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.analytics import catalog_fields, catalog_reports, networks, tags
from shelfmill.plans.views import read_catalog


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text release dates into a date and its precision."""
    return catalog_fields.release_dates(read_catalog(spark, data_dir))


def description_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored description HTML to plain text."""
    return catalog_fields.descriptions(read_catalog(spark, data_dir))


def system_requirements_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract minimum and recommended memory and storage from the requirements HTML."""
    return catalog_fields.system_requirements(read_catalog(spark, data_dir))


def genre_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by genre and type, with subtotals that count each app once."""
    return catalog_reports.genre_price_cube(read_catalog(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count game releases per year and genre."""
    return catalog_reports.release_calendar(read_catalog(spark, data_dir))


def top_games_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-rated games for each user tag."""
    return catalog_reports.top_games_per_tag(read_catalog(spark, data_dir))


def publisher_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's apps, developers, prices and review volume."""
    return catalog_reports.publisher_portfolio(read_catalog(spark, data_dir))


def dlc_bundle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total price of each game and all its DLC."""
    return catalog_reports.dlc_bundle_cost(read_catalog(spark, data_dir))


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of developers and publishers linked by shared apps."""
    return networks.studio_networks(read_catalog(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-occurrence strength for each pair of user tags."""
    return tags.cooccurrence(read_catalog(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags with at least 1% support among games."""
    return tags.frequent_itemsets(read_catalog(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring user tags."""
    return tags.communities(read_catalog(spark, data_dir))


def similar_games_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five games with similar tags for each game."""
    return tags.similar_games(read_catalog(spark, data_dir))
