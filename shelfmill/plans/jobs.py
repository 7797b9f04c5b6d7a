"""Entry points that run each lake ingestion job once over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.crawl.catalog import flatten, visits_to_records
from shelfmill.crawl.ledgers import (
    DONE,
    LISTED,
    REVIEWED,
    get_manifest_ids,
    pending_apps,
)
from shelfmill.crawl.review_lines import review_text
from shelfmill.functions import json_text
from shelfmill.jobs import catalog, discovery, ledgers, marts, reviews
from shelfmill.jobs.full_crawl import Crawl
from shelfmill.lake import SAVED_PAGES, Lake
from shelfmill.plans.views import read_catalog
from shelfmill.sinks.files import restore_files
from shelfmill.sources.tables import read_table


def _restore_lake(spark: SparkSession, data_dir: str, folder: str) -> Lake:
    """Restore the archived crawler files under ``folder`` into the lake, and return the lake."""
    lake = Lake.of_session(spark)
    restore_files(
        read_table(spark, data_dir, "bucket_files", spread=True), lake.root, folder
    )
    return lake


def tag_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid tag response as the tag snapshot, and read it back."""
    return discovery.snapshot_tags(
        Lake.of_session(spark), read_table(spark, data_dir, "tag_responses")
    )


def listing_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one id file per known tag and listing page, and return the contents of the files."""
    lake = Lake.of_session(spark)
    responses = read_table(spark, data_dir, "listing_responses", spread=True)
    discovery.land_listing_pages(
        lake, read_table(spark, data_dir, "store_tags"), responses
    )
    return discovery.read_landed_listings(lake)


def app_id_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct app ids of all landed listing files as a manifest."""
    return discovery.rebuild_id_manifest(_restore_lake(spark, data_dir, "raw/appids"))


def discover_apps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover all apps from the tag and listing responses, and flag those still pending."""
    apps = discovery.discover_apps(
        Lake.of_session(spark),
        read_table(spark, data_dir, "tag_responses"),
        read_table(spark, data_dir, "listing_responses", spread=True),
    )
    done_ids = get_manifest_ids(
        read_table(spark, data_dir, "id_manifests"), DONE
    ).distinct()
    return apps.join(
        done_ids.withColumn("pending", F.lit(False)), "appid", "left"
    ).fillna({"pending": True})


def catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages of pending apps, writing raw records, rejects and a manifest of completed ids."""
    lake = Lake.of_session(spark)
    manifests = read_table(spark, data_dir, "id_manifests")
    lake.catalog_journal.record(get_manifest_ids(manifests, DONE), "earlier")
    pages = read_table(spark, data_dir, "page_responses", spread=True)
    pending = pending_apps(manifests, "catalog")
    catalog.ingest_catalog_pages(
        lake, pending, pages, done=lake.catalog_journal.stored_ids()
    )
    return flatten(
        catalog.read_cataloged_pages(lake).join(pending, "appid", "left_semi")
    )


def saved_pages_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved store pages, rejecting any page with a missing field."""
    lake = _restore_lake(spark, data_dir, SAVED_PAGES)
    parsed_pages = catalog.parse_saved_pages(lake, f"{lake.root}/{SAVED_PAGES}")
    return flatten(
        parsed_pages.drop("about_the_game", "pc_requirements", "user_review")
    ).drop("currency")


def compact_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-app JSON files into JSON Lines and mark their apps as done."""
    lake = _restore_lake(spark, data_dir, SAVED_PAGES)
    document = F.col("document")
    return catalog.compact_documents(lake, f"{lake.root}/{SAVED_PAGES}").select(
        "*",
        F.size(F.array_distinct(F.json_object_keys(document))).alias("n_keys"),
        json_text.get_string_field(document, "name").alias("name"),
    )


def review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect long English reviews up to the quota for each cataloged app, and update the ledger."""
    lake = Lake.of_session(spark)
    manifests = read_table(spark, data_dir, "id_manifests")
    lake.review_journal.record(get_manifest_ids(manifests, REVIEWED), "earlier")
    responses = read_table(spark, data_dir, "review_responses", spread=True)
    pending = pending_apps(manifests, "reviews")
    reviews.collect_reviews(
        lake, pending, responses, done=lake.review_journal.stored_ids()
    )
    collected_reviews = reviews.read_collected_reviews(lake).join(
        pending, "appid", "left_semi"
    )
    return collected_reviews.select(
        "appid", "n_pages", F.size("texts").alias("n_reviews"), "texts"
    )


def conform_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw catalog and write each app's latest record in the declared schema."""
    lake = Lake.of_session(spark)
    catalog.import_visits(
        lake, read_table(spark, data_dir, "app_contents", spread=True)
    )
    return flatten(catalog.conform_contents(lake))


def publish_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review file to the lake and write its valid lines in the declared schema."""
    lake = Lake.of_session(spark)
    reviews.publish_review_file(
        lake, read_table(spark, data_dir, "review_lines", spread=True)
    )
    return reviews.conform_reviews(lake).select(
        "appid",
        F.array_size("reviews").alias("n_reviews"),
        F.transform("reviews", review_text).alias("texts"),
        "reviews",
    )


def crawl_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the discovery, catalog, review and conform stages in order, and return each app's status."""
    crawl = Crawl(Lake.of_session(spark), data_dir)
    crawl.run()
    return crawl.status()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly crawled pages into the stored catalog, keeping one current record per app."""
    lake = Lake.of_session(spark)
    catalog.merge_records(lake, visits_to_records(read_catalog(spark, data_dir)))
    merged = catalog.merge_pages(
        lake, read_table(spark, data_dir, "page_responses", spread=True)
    )
    as_of = F.col("crawled_at").alias("as_of")
    return merged.select(
        "appid", "action", "name", "type", "price_overview.original_price", as_of
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched reviews into the current reviews table, in two batches that overlap in time."""
    lake = Lake.of_session(spark)
    fetched_reviews = read_table(spark, data_dir, "user_reviews")
    in_first_batch = F.xxhash64("fetched_at") < 0
    for batch in (
        fetched_reviews.where(in_first_batch),
        fetched_reviews.where(~in_first_batch),
    ):
        reviews.merge_reviews(lake, batch)
    return lake.read("transformed", "current_reviews")


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each app's price history as SCD Type 2 validity periods."""
    return marts.build_price_history(
        Lake.of_session(spark), read_table(spark, data_dir, "app_contents")
    )


def catalog_bridge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the developer, publisher, genre and tag dimensions, with bridge tables linking them to apps."""
    tags = read_table(spark, data_dir, "store_tags")
    return marts.build_bridge_tables(
        Lake.of_session(spark), read_catalog(spark, data_dir), tags
    )


def review_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review file into a typed fact table with one row per review."""
    lines = read_table(spark, data_dir, "review_lines", spread=True)
    return reviews.build_review_facts(Lake.of_session(spark), lines)


def dlc_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow DLC links transitively, and list the ids missing from the catalog for the next crawl."""
    return marts.extend_frontier(Lake.of_session(spark), read_catalog(spark, data_dir))


def repair_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the ledgers and the stored data, and rebuild the ledgers from the data."""
    return ledgers.repair_ledgers(
        Lake.of_session(spark),
        read_table(spark, data_dir, "id_manifests"),
        read_table(spark, data_dir, "app_contents"),
        read_table(spark, data_dir, "review_lines", spread=True),
    )


def read_id_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every batch's manifests, in line-delimited or array format, into one status table."""
    return ledgers.batch_status(_restore_lake(spark, data_dir, "processed/appids"))


def pending_by_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that have no saved document yet, using only file names."""
    lake = _restore_lake(spark, data_dir, SAVED_PAGES)
    listed_ids = get_manifest_ids(read_table(spark, data_dir, "id_manifests"), LISTED)
    return ledgers.filter_not_landed(listed_ids, f"{lake.root}/{SAVED_PAGES}")
