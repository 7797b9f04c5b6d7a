"""App discovery: build the app id manifest from tag and listing responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import listings
from shelfmill.crawl.tags import get_latest_tag_array
from shelfmill.functions import json_text
from shelfmill.lake import APP_IDS, TAG_SNAPSHOT, Lake
from shelfmill.operators.ranking import first_per_group
from shelfmill.scratch import materialize
from shelfmill.session import run_writes_concurrently
from shelfmill.sinks.files import write_id_manifest
from shelfmill.sinks.landing import listing_file_path, write_listing_pages, write_tags
from shelfmill.sources.folders import with_file_text

LISTING_PAGE_KEY = ["tagid", "page_no"]


def snapshot_tags(lake: Lake, tag_responses: DataFrame) -> DataFrame:
    """Overwrite the tag snapshot with the latest valid response and return the stored snapshot.

    If there is no valid response the snapshot is empty, so downstream steps never use stale tags.
    """
    write_tags(
        get_latest_tag_array(tag_responses), lake.path("raw", "tags", TAG_SNAPSHOT)
    )
    return lake.read("raw", "tags")


def _land_newer_pages(lake: Lake, valid_pages: DataFrame) -> None:
    """Write new and updated pages. The index is updated last, so a restart writes only what is missing."""
    index = lake.keyed_table("landed_listings")
    landed_pages = index.read().withColumnRenamed("run_id", "landed_run_id")
    is_newer = F.coalesce(F.col("run_id") > F.col("landed_run_id"), F.lit(True))
    latest_pages = first_per_group(
        valid_pages.select(*LISTING_PAGE_KEY, "run_id", listings.appids_to_json()),
        LISTING_PAGE_KEY,
        F.desc("run_id"),
    )
    pages_to_write = materialize(
        latest_pages.join(landed_pages, LISTING_PAGE_KEY, "left").where(is_newer)
    )
    write_listing_pages(pages_to_write, lake.path("raw", "appids"))
    index.upsert(pages_to_write)


def land_listing_pages(lake: Lake, tags: DataFrame, responses: DataFrame) -> DataFrame:
    """Write one id file per valid listing page of the given tags and return the valid pages of all runs.

    Each file comes from the latest run in which its page was valid; other files are left unchanged. Failed
    pages and paginations that never reached an empty page are written to the rejects zone.
    """
    pages = materialize(
        listings.drop_response_bodies(
            listings.parse_listings_with_end_page(
                responses.join(tags, "tagid", "left_semi")
            )
        )
    )
    valid_pages = listings.get_valid_pages(pages)
    run_writes_concurrently(
        lake.spark,
        lambda: _land_newer_pages(lake, valid_pages),
        lambda: lake.report(listings.get_failed_pages(pages), "listing_pages"),
        lambda: lake.report(listings.endless_walks(pages), "endless_walks"),
    )
    return valid_pages


def read_landed_listings(lake: Lake) -> DataFrame:
    """Read each landed page with the ``run_id`` that wrote it and the ``appids`` in its file."""
    pages = lake.keyed_table("landed_listings").read().select("*", listing_file_path())
    files = with_file_text(pages, lake.path("raw", "appids"))
    appids = json_text.parse(F.col("text"), "array<string>")
    return files.select(*LISTING_PAGE_KEY, "run_id", appids.alias("appids"))


def _publish_manifest(lake: Lake, apps: DataFrame) -> DataFrame:
    apps = materialize(apps)
    write_id_manifest(apps, lake.path("processed", "appids", APP_IDS))
    return apps


def rebuild_id_manifest(lake: Lake) -> DataFrame:
    """Overwrite the id manifest with the ids from all landed listing files, deduplicated as strings.

    Returns each id with its tag and file counts. Malformed files are listed in the rejects zone.
    """
    files = materialize(lake.read("raw", "appids"))
    malformed_files = files.where(F.col("appids").isNull())
    lake.report(
        malformed_files.select("path", F.lit("not_one_json_array").alias("reason")),
        "listing_files",
    )
    apps = (
        files.select("tag", F.explode(F.array_distinct("appids")).alias("appid"))
        .groupBy("appid")
        .agg(F.count_distinct("tag").alias("n_tags"), F.count("*").alias("n_files"))
    )
    return _publish_manifest(lake, apps)


def discover_apps(
    lake: Lake, tag_responses: DataFrame, listing_responses: DataFrame
) -> DataFrame:
    """Snapshot tags, land their listings and overwrite the id manifest; return ``appid`` and ``n_tags``."""
    valid_pages = land_listing_pages(
        lake, snapshot_tags(lake, tag_responses), listing_responses
    )
    return _publish_manifest(lake, listings.get_distinct_apps(valid_pages))
