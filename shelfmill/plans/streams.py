"""Streaming queries, each backfilled from the input tables in several runs with a restart between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.crawl.review_lines import review_text
from shelfmill.lake import Lake
from shelfmill.scratch import scratch_folder
from shelfmill.streaming.assembly import build_stream
from shelfmill.streaming.base import LandingZone, Stream
from shelfmill.streaming.ingest import CatalogIngest, ReviewCollection
from shelfmill.streaming.monitors import CrawlHealth, ListingToPageLag, NewAppIds
from shelfmill.streaming.replay import replay
from shelfmill.streaming.reviews import DailyReviews, VerdictFlips


def _backfill(spark: SparkSession, data_dir: str, kind: type[Stream]) -> DataFrame:
    landing_zone = LandingZone(scratch_folder(spark, "landing"))
    return replay(
        build_stream(kind, Lake.scratch(spark), landing_zone, data_dir), data_dir
    )


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest store pages into the catalog as they arrive, including retries of failed pages."""
    catalog_df = _backfill(spark, data_dir, CatalogIngest)
    return catalog_df.select(
        "appid", "attempt", "name", "type", "dlc_list", "price_overview.original_price"
    )


def stream_review_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each app's review collection as its pages arrive."""
    return _backfill(spark, data_dir, ReviewCollection).select(
        "appid",
        "outcome",
        F.size("reviews").alias("n_reviews"),
        F.transform("reviews", review_text).alias("texts"),
    )


def stream_new_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a feed of new app IDs with their first-seen timestamps."""
    return _backfill(spark, data_dir, NewAppIds)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor request volume and failures for all three crawlers over sliding windows."""
    return _backfill(spark, data_dir, CrawlHealth)


def stream_listing_to_page_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the lag between an app appearing in a listing and its store page being fetched."""
    return _backfill(spark, data_dir, ListingToPageLag)


def stream_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily review counts per app, accounting for new, duplicate and edited reviews."""
    return _backfill(spark, data_dir, DailyReviews)


def stream_verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reviews whose authors changed their recommendation."""
    return _backfill(spark, data_dir, VerdictFlips)
