"""Jobs that collect, publish and update reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import review_lines, review_walks
from shelfmill.crawl.ledgers import filter_to_apps, exclude_apps
from shelfmill.crawl.review_walks import DEFAULT_POLICY, ReviewPolicy
from shelfmill.functions import json_text
from shelfmill.lake import Lake
from shelfmill.operators.frames import evaluate_once
from shelfmill.operators.ranking import first_per_group
from shelfmill.scratch import materialize
from shelfmill.session import run_writes_concurrently
from shelfmill.sinks.files import write_lines
from shelfmill.sources.landed import read_text

_VERSIONED_COLUMNS = [
    "appid",
    "author_id",
    "review",
    "voted_up",
    "votes_up",
    "created_at",
]


def collect_reviews(
    lake: Lake,
    apps: DataFrame,
    responses: DataFrame,
    policy: ReviewPolicy = DEFAULT_POLICY,
    done: DataFrame | None = None,
) -> DataFrame:
    """Append the accepted reviews of each app that is not in ``done`` and whose pagination has finished.

    ``done`` defaults to the lake's ledger. Returns the paginations finished in this run. Apps whose
    pagination failed, was interrupted or never started are written to the rejects zone and stay pending.
    """
    journal = lake.review_journal
    pending_apps = exclude_apps(apps, journal.finished_ids() if done is None else done)
    pages = review_walks.build_page_summaries(
        filter_to_apps(responses, pending_apps), policy
    )
    paginations = materialize(review_walks.resolve_pagination(pages, policy.quota))
    unfinished = (
        pending_apps.distinct()
        .join(paginations, "appid", "left")
        .fillna({"outcome": "not_started", "last_page": 0, "finished": False})
        .where(~F.col("finished"))
    )
    finished = paginations.where("finished")
    run_writes_concurrently(
        lake.spark,
        lambda: journal.append(finished, review_lines.serialize_review_line()),
        lambda: lake.report(
            unfinished.select("appid", "outcome", "last_page"), "review_walks"
        ),
    )
    return finished


def read_collected_reviews(lake: Lake) -> DataFrame:
    """Read ``appid``, ``n_pages`` and the review ``texts`` of each app written by ``collect_reviews``."""
    parsed_line = json_text.parse(
        F.col("text"),
        "appid string, n_pages int, reviews array<struct<review: string>>",
    )
    lines = evaluate_once(lake.review_journal.lines(), line=parsed_line).select(
        "line.*"
    )
    return lines.select(
        F.col("appid").try_cast("bigint"),
        "n_pages",
        F.col("reviews.review").alias("texts"),
    )


def publish_review_file(lake: Lake, lines: DataFrame) -> None:
    """Copy the crawler's review file to the raw zone, overwriting the previous copy.

    Lines are unchanged, except that embedded line feeds become carriage returns. JSON treats the two
    the same, and this keeps each record on a single line.
    """
    line = F.replace("line_text", F.lit("\n"), F.lit("\r"))
    write_lines(lines, line, lake.path("raw", "reviews", "published"))


def conform_reviews(lake: Lake) -> DataFrame:
    """Rebuild and return the typed reviews table. Malformed raw lines are written to the rejects zone."""
    malformed_lines = read_text(lake.spark, lake.path("raw", "reviews")).where(
        ~json_text.is_object(F.col("text"))
    )
    lake.report(
        malformed_lines.withColumn("reason", F.lit("not_one_json_object")),
        "review_lines",
    )
    return lake.publish(
        review_lines.conform_reviews(lake.read("raw", "reviews")), "reviews"
    )


def build_review_facts(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite the review fact table with one typed row per review, keeping its last occurrence in the file.

    Lines and array elements without a valid id are written to the rejects zone.
    """
    reviews = materialize(review_lines.explode_typed_reviews(lines))
    audit_columns = ["line_id", "pos", "problem", "source"]
    is_invalid = F.col("problem").isNotNull()
    lake.report(reviews.where(is_invalid).select(audit_columns), "review_elements")
    facts = first_per_group(
        reviews.where(~is_invalid), ["review_id"], F.desc("line_id"), F.desc("pos")
    )
    return lake.publish(facts.drop(*audit_columns), "review_facts")


def merge_reviews(lake: Lake, fetched_reviews: DataFrame) -> None:
    """Upsert a batch of fetched reviews into the current table, rewriting only the reviews in the batch.

    The merge uses only min and max aggregates, so it is idempotent and batches can arrive in any order.
    """
    table = lake.keyed_table("current_reviews")
    incoming = fetched_reviews.select(
        "review_id",
        *_VERSIONED_COLUMNS,
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
    )
    merged = (
        incoming.unionByName(table.read(among=incoming.select("review_id")))
        .groupBy("review_id")
        .agg(
            F.max_by(F.struct(*_VERSIONED_COLUMNS), "last_fetched_at").alias("latest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )
    table.upsert(merged.select("*", "latest.*"))
