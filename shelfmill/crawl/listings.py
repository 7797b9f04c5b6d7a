"""Listing pagination: one crawl run paging through one tag's apps until it reaches an empty page.

A failed or missing page is skipped and does not end the pagination. The end page is aggregated and joined
back instead of computed with a window, to avoid a skewed partition for the tag that covers half of all apps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions import json_text
from shelfmill.functions.lists import parse_valid_ids
from shelfmill.operators.frames import evaluate_once, lookup
from shelfmill.operators.sequences import with_previous
from shelfmill.scratch import materialize

PAGINATION_KEY = ["run_id", "tagid"]
REQUEST_KEY = [*PAGINATION_KEY, "page_no"]

# Matches a body that holds only an array of non-negative integers, which the parsed ids represent losslessly.
_SIMPLE_BODY_PATTERN = r'\A\s*\{\s*"appids"\s*:\s*\[[0-9,\s]*+\]\s*\}\s*\z'


def parse_listings(responses: DataFrame) -> DataFrame:
    """Add ``appids``, the page's array elements as strings, or null if the page is invalid.

    A valid page has status 200 and a body that is a complete JSON object with an ``appids`` array.
    """
    appids = json_text.members(F.col("body"), "appids array<string>")["appids"]
    return evaluate_once(responses, appids=F.when(F.col("status") == 200, appids))


def find_end_pages(responses: DataFrame) -> DataFrame:
    """Return ``end_page``, the first valid empty page, for each pagination that has one."""
    empty_candidates = responses.where(F.col("body").rlike(r"\[\s*\]"))
    empty_pages = parse_listings(empty_candidates).where(F.size("appids") == 0)
    return empty_pages.groupBy(PAGINATION_KEY).agg(F.min("page_no").alias("end_page"))


def parse_listings_with_end_page(responses: DataFrame) -> DataFrame:
    """Add the parsed ``appids`` and the pagination's ``end_page`` to every response."""
    return parse_listings(
        lookup(responses, find_end_pages(responses), PAGINATION_KEY, "left")
    )


def drop_response_bodies(pages: DataFrame) -> DataFrame:
    """Drop ``body`` before storage, keeping the id array's JSON in ``verbatim`` where ``appids`` may be lossy."""
    body = F.col("body")
    is_irregular = F.col("appids").isNotNull() & ~body.rlike(_SIMPLE_BODY_PATTERN)
    verbatim = F.when(is_irregular, json_text.parse(body, "appids string")["appids"])
    return pages.withColumn("verbatim", verbatim).drop("body")


def appids_to_json() -> Column:
    """Serialize a valid page's ids with their original JSON types. Expects ``drop_response_bodies`` output."""
    rebuilt_json = F.concat(F.lit("["), F.array_join("appids", ","), F.lit("]"))
    return F.coalesce("verbatim", rebuilt_json).alias("id_array")


def _is_before_end_page() -> Column:
    return F.coalesce(F.col("page_no") < F.col("end_page"), F.lit(True))


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Filter ``parse_listings_with_end_page`` output to the valid pages before the end page."""
    return pages.where(_is_before_end_page() & F.col("appids").isNotNull())


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the status and reason of failed requests before the end page in ``parse_listings_with_end_page``."""
    status = F.col("status")
    reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .otherwise("bad_body")
    )
    failed_pages = pages.where(_is_before_end_page() & F.col("appids").isNull())
    return failed_pages.select(
        *REQUEST_KEY, "status", reason.alias("reason")
    ).distinct()


def endless_walks(pages: DataFrame) -> DataFrame:
    """Return the paginations in ``parse_listings_with_end_page`` output that never reached an empty page."""
    return pages.where(F.col("end_page").isNull()).select(PAGINATION_KEY).distinct()


def explode_appids(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed pages into one row per valid ``appid``, with ``keep_cols``. Duplicates are preserved."""
    return pages.select(*keep_cols, F.explode(parse_valid_ids("appids")).alias("appid"))


def get_distinct_apps(pages: DataFrame) -> DataFrame:
    """Return each distinct ``appid`` on the parsed pages with ``n_tags``, the number of tags that list it."""
    return (
        explode_appids(pages, "tagid")
        .groupBy("appid")
        .agg(F.count_distinct("tagid").alias("n_tags"))
    )


def summarize_pagination(responses: DataFrame) -> DataFrame:
    """Return each pagination's end page and the counts of valid, failed and missing pages before it."""
    responses = responses.where(F.col("page_no") >= 0)
    page_sizes = (
        parse_listings(responses)
        .select(*REQUEST_KEY, F.array_size("appids").alias("n_ids"))
        .distinct()
    )
    is_before_end = _is_before_end_page()
    is_valid = F.col("n_ids").isNotNull()
    n_expected = F.coalesce("end_page", F.max("page_no").cast("bigint") + 1)
    summary = (
        lookup(page_sizes, find_end_pages(responses), PAGINATION_KEY, "left")
        .groupBy(*PAGINATION_KEY, "end_page")
        .agg(
            F.count_if(is_before_end & is_valid).alias("n_kept"),
            F.count_if(is_before_end & ~is_valid).alias("n_failed"),
            (n_expected - F.count_if(is_before_end)).alias("n_missing"),
            F.zeroifnull(F.sum(F.when(is_before_end, F.col("n_ids")))).alias("n_ids"),
        )
    )
    return summary.withColumn("complete", F.col("end_page").eqNullSafe(F.col("n_kept")))


def compute_churn(responses: DataFrame) -> DataFrame:
    """Count the apps added, dropped and retained per tag and run, relative to the tag's previous run."""
    tag_runs = responses.select(PAGINATION_KEY).distinct()
    run_pairs = materialize(
        with_previous(tag_runs, ["tagid"], ["run_id"], ["run_id"])
        .where(F.col("previous").isNotNull())
        .select("tagid", "run_id", F.col("previous.run_id").alias("previous_run_id"))
    )
    pair_key = ["tagid", "run_id", "previous_run_id"]
    exploded_pairs = run_pairs.select(
        *pair_key, F.explode(F.array("run_id", "previous_run_id")).alias("seen_in")
    )
    pages = get_valid_pages(parse_listings_with_end_page(responses)).select(
        "tagid",
        F.col("run_id").alias("seen_in"),
        parse_valid_ids("appids").alias("appids"),
    )
    is_current_run = F.col("seen_in") == F.col("run_id")
    in_current = F.col("now")
    in_previous = F.col("before")
    counts = (
        lookup(pages, exploded_pairs, ["tagid", "seen_in"])
        .withColumn("appid", F.explode("appids"))
        .groupBy(*pair_key, "appid")
        .agg(
            F.bool_or(is_current_run).alias("now"),
            F.bool_or(~is_current_run).alias("before"),
        )
        .groupBy(pair_key)
        .agg(
            F.count_if(~in_previous).alias("n_added"),
            F.count_if(~in_current).alias("n_dropped"),
            F.count_if(in_current & in_previous).alias("n_stayed"),
        )
    )
    return run_pairs.join(counts, pair_key, "left").fillna(0)
