"""Crawl request planning, crawl monitoring and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.analytics import audits, estimates
from shelfmill.crawl import health, ledgers, listings, requests, review_walks
from shelfmill.jobs.marts import store_listing_sketches
from shelfmill.lake import Lake
from shelfmill.plans.views import read_catalog, read_reviews
from shelfmill.sources.tables import read_table


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and pending apps for each crawl stage."""
    return ledgers.summarize_progress(read_table(spark, data_dir, "id_manifests"))


def plan_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next run's listing requests for every tag."""
    tags = read_table(spark, data_dir, "store_tags")
    return requests.build_listing_requests(
        tags, read_table(spark, data_dir, "listing_responses")
    )


def plan_listing_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the listing pages that failed or were never reached in each tag's latest crawl."""
    return requests.build_listing_retries(
        read_table(spark, data_dir, "listing_responses")
    )


def plan_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store pages to refetch because their apps were reviewed since the last crawl."""
    return requests.build_refresh_requests(
        read_catalog(spark, data_dir), read_reviews(spark, data_dir)
    )


def plan_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pending store page requests, including retries."""
    pending = ledgers.pending_apps(
        read_table(spark, data_dir, "id_manifests"), "catalog"
    )
    return requests.build_page_requests(
        pending, read_table(spark, data_dir, "page_responses", spread=True)
    )


def plan_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests that resume each app's incomplete review pagination at the correct cursor."""
    pending = ledgers.pending_apps(
        read_table(spark, data_dir, "id_manifests"), "reviews"
    )
    return requests.build_review_requests(
        pending, read_table(spark, data_dir, "review_responses", spread=True)
    )


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried review requests, keeping one response per request."""
    return review_walks.resolve_attempts(
        read_table(spark, data_dir, "review_responses")
    )


def unpack_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode review responses into one row per review, retaining empty and malformed pages."""
    return review_walks.explode_reviews(read_table(spark, data_dir, "review_responses"))


def listing_walk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where listing pagination ended and how many pages failed, per run and tag."""
    return listings.summarize_pagination(
        read_table(spark, data_dir, "listing_responses")
    )


def review_walk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each app's review pagination ended or was interrupted."""
    return review_walks.walk_status(
        read_table(spark, data_dir, "review_responses", spread=True)
    )


def follow_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each app's review page order from the cursors, to audit the logged page numbers."""
    return health.cursor_chains(
        read_table(spark, data_dir, "review_responses", spread=True)
    )


def crawl_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: periods in which the store rejected most requests."""
    return health.outages(
        {
            kind: read_table(spark, data_dir, table)
            for kind, table in health.LOG_TABLES.items()
        }
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's apps between consecutive crawl runs."""
    return listings.compute_churn(
        read_table(spark, data_dir, "listing_responses", spread=True)
    )


def approx_apps_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct app counts per tag and overall from a stored sketch of each listing crawl."""
    responses = read_table(spark, data_dir, "listing_responses")
    return estimates.estimate_apps_per_tag(
        store_listing_sketches(Lake.of_session(spark), responses)
    )


def tag_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags a new snapshot would add, remove or rename, with the number of apps affected."""
    return audits.tag_snapshot_changes(
        read_table(spark, data_dir, "store_tags"),
        read_table(spark, data_dir, "tag_responses"),
        read_catalog(spark, data_dir),
    )


def listing_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the apps in each tag's listings with the apps whose store pages show that tag."""
    return audits.listing_tag_agreement(
        read_table(spark, data_dir, "store_tags"),
        read_table(spark, data_dir, "listing_responses", spread=True),
        read_catalog(spark, data_dir),
    )


def catalog_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field values added and removed between consecutive crawls of each app's page."""
    return audits.field_changes(read_table(spark, data_dir, "app_contents"))


def schema_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many raw catalog values would be lost when cast to the declared numeric types."""
    return audits.schema_fit(read_table(spark, data_dir, "app_contents"))


def review_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types of the stored review objects."""
    return audits.review_key_profile(
        read_table(spark, data_dir, "review_lines", spread=True)
    )
