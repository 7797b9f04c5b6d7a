"""Jobs that build, compact, conform and update the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import catalog
from shelfmill.crawl.ledgers import filter_to_apps, exclude_apps
from shelfmill.functions import json_text
from shelfmill.lake import Lake
from shelfmill.operators.frames import evaluate_once
from shelfmill.operators.ranking import first_per_group
from shelfmill.schemas import RAW_CONTENT_SCHEMA
from shelfmill.scratch import materialize
from shelfmill.session import run_writes_concurrently
from shelfmill.sinks.files import write_lines
from shelfmill.sources.landed import read_html_pages, read_json_documents


def extract_page_outcomes(page_responses: DataFrame) -> DataFrame:
    """Parse each page and materialize its outcome, with ``attempt`` and the fetch time as ``crawled_at``."""
    pages = page_responses.withColumnRenamed("fetched_at", "crawled_at")
    return materialize(catalog.build_catalog(pages, ["appid", "attempt", "crawled_at"]))


def ingest_catalog_pages(
    lake: Lake,
    apps: DataFrame,
    page_responses: DataFrame,
    done: DataFrame | None = None,
) -> None:
    """Append a raw record for each app that is not in ``done`` and has an accepted page.

    ``done`` defaults to the lake's done manifest. Pages of other apps are filtered out before parsing.
    Rejected pages are written to the rejects zone, and their apps stay pending.
    """
    journal = lake.catalog_journal
    pending_apps = exclude_apps(apps, journal.finished_ids() if done is None else done)
    outcomes = extract_page_outcomes(filter_to_apps(page_responses, pending_apps))
    json_line = catalog.serialize_record("crawled_at", "attempt")
    run_writes_concurrently(
        lake.spark,
        lambda: journal.append(catalog.get_first_accepted_records(outcomes), json_line),
        lambda: lake.keyed_table("store_pages").upsert(
            catalog.get_rejected_pages(outcomes)
        ),
    )


def read_cataloged_pages(lake: Lake) -> DataFrame:
    """Read the records written by all runs of ``ingest_catalog_pages``."""
    lines = evaluate_once(
        lake.catalog_journal.lines(),
        record=json_text.parse(F.col("text"), RAW_CONTENT_SCHEMA),
    )
    return lines.select("record.*").select(
        F.col("appid").try_cast("bigint"), "attempt", *catalog.FIELDS
    )


def parse_saved_pages(lake: Lake, input_dir: str) -> DataFrame:
    """Parse a directory of saved pages in strict mode and return each page's outcome.

    Overwrites the records and rejects from the previous run.
    """
    outcomes = materialize(
        catalog.build_catalog(
            read_html_pages(lake.spark, input_dir), ["appid"], strict=True
        )
    )
    write_lines(
        catalog.accepted(outcomes),
        catalog.serialize_record(),
        lake.path("raw", "contents", "saved_pages"),
    )
    lake.report(catalog.get_rejected_pages(outcomes), "saved_pages")
    return outcomes


def compact_documents(lake: Lake, input_dir: str) -> DataFrame:
    """Compact a directory of per-app JSON files into a few JSON Lines files and mark their apps as done.

    Returns ``appid`` and ``document`` for the valid files. Invalid files are written to the rejects zone
    with their text. Overwrites the output of the previous run.
    """
    is_valid = F.col("document").isNotNull()
    files = read_json_documents(lake.spark, input_dir)
    files = materialize(files.withColumn("text", F.when(~is_valid, F.col("text"))))
    documents = files.where(is_valid).select("appid", "document")
    write_lines(
        documents.hint("rebalance"),
        F.col("document"),
        lake.path("raw", "contents", "compacted"),
    )
    lake.catalog_journal.record(documents, "compacted")
    invalid_files = files.where(~is_valid).select(
        "appid", F.lit("not_one_json_object").alias("reason"), "text"
    )
    lake.report(invalid_files, "documents")
    return documents


def import_visits(lake: Lake, app_contents: DataFrame) -> None:
    """Backfill historical page visits into the raw zone as JSON Lines, overwriting the previous import."""
    records = catalog.visits_to_records(app_contents)
    write_lines(
        records,
        catalog.serialize_record("crawled_at"),
        lake.path("raw", "contents", "imported"),
    )


def conform_contents(lake: Lake) -> DataFrame:
    """Overwrite the typed catalog with each app's latest raw record and return the stored table."""
    latest_records = catalog.get_latest_records(lake.read("raw", "contents"))
    return lake.publish(catalog.conform_catalog(latest_records), "contents")


def merge_records(lake: Lake, records: DataFrame) -> None:
    """Upsert records (one per app) into the current table. Only a later crawl replaces an existing row."""
    table = lake.keyed_table("current_catalog")
    existing = table.read(among=records.select("appid")).select(
        "appid", F.col("crawled_at").alias("stored_at")
    )
    is_newer = F.coalesce(F.col("crawled_at") > F.col("stored_at"), F.lit(True))
    table.upsert(records.join(existing, "appid", "left").where(is_newer))


def merge_pages(lake: Lake, page_responses: DataFrame) -> DataFrame:
    """Upsert each app's latest accepted page into the current table.

    Returns the table with an ``action`` column of ``inserted``, ``updated`` or ``kept``.
    """
    table = lake.keyed_table("current_catalog")
    pre_merge = table.read().select("appid", F.col("crawled_at").alias("stored_at"))
    incoming = catalog.accepted(extract_page_outcomes(page_responses))
    merge_records(
        lake,
        first_per_group(incoming, ["appid"], F.desc("crawled_at"), F.desc("attempt")),
    )
    action = (
        F.when(F.col("stored_at").isNull(), "inserted")
        .when(F.col("crawled_at") > F.col("stored_at"), "updated")
        .otherwise("kept")
    )
    return (
        table.read()
        .join(pre_merge, "appid", "left")
        .withColumn("action", action)
        .drop("stored_at")
    )
