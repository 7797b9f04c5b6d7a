"""Crawl health metrics: request failures, throttling, layout drift and request log consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.crawl import listings
from shelfmill.crawl.catalog import accepted, build_catalog
from shelfmill.crawl.review_walks import FIRST_CURSOR, is_successful
from shelfmill.functions import json_text
from shelfmill.functions.dates import truncate_to_day, truncate_to_hour
from shelfmill.operators.chains import follow_chains
from shelfmill.operators.frames import evaluate_once
from shelfmill.operators.ranking import first_per_group

HTTP_TOO_MANY_REQUESTS = 429

# The log table and the key columns for each request type.
LOG_TABLES = {
    "listing": "listing_responses",
    "page": "page_responses",
    "reviews": "review_responses",
}
REQUEST_KEYS = {
    "listing": listings.REQUEST_KEY,
    "page": ["appid", "attempt"],
    "reviews": ["appid", "page_no", "attempt"],
}

# Fields whose absence indicates a page layout change, mapped to their column paths in a catalog record.
MONITORED_FIELDS = {
    "original_price": "price_overview.original_price",
    "user_review": "user_review",
    "release_date": "release_date",
    "developers": "developers",
    "publishers": "publishers",
    "user_tags": "user_tags",
}


def union_request_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming request logs into ``kind``, ``request``, ``fetched_at`` and ``status``."""
    projected_logs = (
        log.select(
            F.lit(kind).alias("kind"),
            F.concat_ws("/", *REQUEST_KEYS[kind]).alias("request"),
            "fetched_at",
            "status",
        )
        for kind, log in logs.items()
    )
    return reduce(DataFrame.unionByName, projected_logs)


def request_count_aggs() -> list[Column]:
    """Return aggregates that count total, failed and throttled requests. Throttled ones also count as failed."""
    return [
        F.count("*").alias("n_requests"),
        F.count_if(~is_successful()).alias("n_failed"),
        F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS).alias("n_throttled"),
    ]


def outages(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Merge consecutive clock hours in which more than half of all requests failed into outage windows.

    The session window runs in a single task, but its input is small: one row per failing hour.
    """
    requests = union_request_logs(logs).distinct()
    hourly_counts = requests.groupBy(truncate_to_hour("fetched_at").alias("hour")).agg(
        *request_count_aggs()
    )
    count_cols = hourly_counts.columns[1:]
    return (
        hourly_counts.where(F.col("n_failed") * 2 > F.col("n_requests"))
        .groupBy(F.session_window("hour", "1 hour").alias("outage"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            F.col("outage.start").alias("started_at"),
            F.col("outage.end").alias("ended_at"),
            *count_cols
        )
    )


def layout_drift(page_responses: DataFrame) -> DataFrame:
    """Compute each monitored field's daily null rate on accepted pages, and its rate over all prior days."""
    request_key = ["appid", "attempt", "fetched_at"]
    fields = [path.partition(".")[0] for path in MONITORED_FIELDS.values()]
    null_flags = (
        F.col(path).isNull().alias(name) for name, path in MONITORED_FIELDS.items()
    )
    daily_counts = (
        accepted(build_catalog(page_responses, request_key, fields))
        .select(*request_key, *null_flags)
        .distinct()
        .groupBy(truncate_to_day("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("n_pages"),
            *(F.count_if(name).alias(name) for name in MONITORED_FIELDS)
        )
        .unpivot(
            ["fetch_date", "n_pages"], list(MONITORED_FIELDS), "field", "n_missing"
        )
    )
    prior_days = (
        Window.partitionBy("field")
        .orderBy("fetch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.select(
        "fetch_date",
        "field",
        "n_pages",
        "n_missing",
        (F.col("n_missing") / F.col("n_pages")).alias("missing_share"),
        (F.sum("n_missing").over(prior_days) / F.sum("n_pages").over(prior_days)).alias(
            "earlier_share"
        ),
    )


def cursor_chains(review_responses: DataFrame) -> DataFrame:
    """Reconstruct each app's review page order from its cursors, alongside the logged page numbers."""
    body = F.col("body")
    cursor = F.when(
        json_text.is_object(body), json_text.get_string_field(body, "cursor")
    )
    successful_responses = evaluate_once(
        review_responses.where(is_successful()), next_cursor=cursor
    )
    edges = first_per_group(
        successful_responses.where(F.col("next_cursor").isNotNull()),
        ["appid", "sent_cursor"],
        "page_no",
        "attempt",
    ).select(
        F.col("appid").alias("chain"),
        F.col("sent_cursor").alias("node"),
        F.col("next_cursor").alias("next"),
        F.col("page_no").alias("label"),
    )
    return follow_chains(edges, FIRST_CURSOR).toDF(
        "appid", "step", "sent_cursor", "page_no", "loops"
    )
