"""Build the request tables that tell the fetchers what to fetch next. This module sends no requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import listings, review_walks
from shelfmill.crawl.catalog import build_catalog
from shelfmill.crawl.ledgers import filter_to_apps
from shelfmill.crawl.review_walks import DEFAULT_POLICY, FIRST_CURSOR, ReviewPolicy
from shelfmill.functions.urls import percent_encode
from shelfmill.operators.frames import replicate_rows, lookup
from shelfmill.operators.sequences import with_previous
from shelfmill.scratch import materialize

STORE_URL = "https://store.example"
LISTING_PAGE_SIZE = 5000

# Query string and URL templates for the store's endpoints.
LISTING_QUERY = (
    "cc=VN&l=english&start=%d&count=%d&flavor=contenthub_all&strContentHubType=tags"
    "&nContentHubTagID=%d&bContentHubDiscountedOnly=False&bAllowDemos=False&return_capsules=True"
)
PAGE_URL = "%s/app/%d/?cc=US"
REVIEWS_URL = "%s/appreviews/%d?json=1&num_per_page=100&filter=recent&language=english&review_type=all&cursor=%s"


def build_page_url(base_url: str = STORE_URL) -> Column:
    """Build the store page URL for each row's ``appid``."""
    return F.format_string(PAGE_URL, F.lit(base_url), "appid")


def build_reviews_url(cursor: Column, base_url: str = STORE_URL) -> Column:
    """Build the URL of the review page at ``cursor`` for each row's ``appid``."""
    return F.format_string(
        REVIEWS_URL, F.lit(base_url), "appid", percent_encode(cursor)
    )


def _with_listing_query(pages: DataFrame, page_size: int) -> DataFrame:
    query = F.format_string(LISTING_QUERY, "start_at", F.lit(page_size), "tagid")
    offset = F.col("page_no").cast("bigint") * page_size
    pages_with_offset = pages.withColumns(
        {"page_no": F.col("page_no").cast("int"), "start_at": offset}
    )
    return pages_with_offset.withColumn("query_string", query)


def build_listing_requests(
    tags: DataFrame, responses: DataFrame, page_size: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Build as many page requests per tag as its longest previous pagination logged, and at least one."""
    max_page_counts = (
        responses.groupBy(listings.PAGINATION_KEY)
        .agg(F.count_distinct("page_no").alias("n_pages"))
        .groupBy("tagid")
        .agg(F.max("n_pages").alias("n_pages"))
    )
    pages = replicate_rows(
        tags.join(max_page_counts, "tagid", "left"),
        F.coalesce("n_pages", F.lit(1)),
        "page_no",
    )
    return _with_listing_query(pages.select("tagid", "page_no"), page_size)


def _stretch(reason: str, first_page: Column, n_pages: Column) -> Column:
    return F.struct(
        first_page.alias("page_no"),
        n_pages.alias("n_pages"),
        F.lit(reason).alias("reason"),
    )


def build_listing_retries(
    responses: DataFrame, page_size: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Build the requests needed to complete each tag's pagination in its latest run (highest ``run_id``).

    The crawler skips pages it cannot fetch, leaving their apps undiscovered. ``reason`` is ``failed`` for an
    invalid page before the end page, ``missing`` for the first of ``n_pages`` pages that were never logged,
    and ``unfinished`` for the next page of a pagination that has no end page yet.
    """
    page_no = F.col("page_no")
    end_page = F.col("end_page")
    responses = responses.where(page_no >= 0)
    last_request = F.max(F.struct("run_id", page_no.alias("last_page"))).alias("last")
    latest_runs = responses.groupBy("tagid").agg(last_request).select("tagid", "last.*")
    pages = materialize(
        listings.parse_listings_with_end_page(
            lookup(responses, latest_runs, listings.PAGINATION_KEY)
        )
        .where(end_page.isNull() | (page_no <= end_page))
        .select(
            *listings.REQUEST_KEY,
            F.col("appids").isNull().alias("failed"),
            (end_page.isNull() & (page_no == F.col("last_page"))).alias("unfinished"),
        )
        .distinct()
    )
    expected_page_no = F.coalesce(F.col("previous.page_no") + 1, F.lit(0))
    retry_ranges = F.array(
        _stretch("missing", expected_page_no, page_no - expected_page_no),
        _stretch("failed", page_no, F.col("failed").cast("int")),
        _stretch(
            "unfinished", F.try_add(page_no, F.lit(1)), F.col("unfinished").cast("int")
        ),
    )
    lagged_pages = with_previous(
        pages, listings.PAGINATION_KEY, ["page_no"], ["page_no"]
    )
    retries = lagged_pages.select(
        *listings.PAGINATION_KEY, F.inline(retry_ranges)
    ).where(F.col("n_pages") > 0)
    return _with_listing_query(retries, page_size)


def build_refresh_requests(
    catalog: DataFrame, reviews: DataFrame, base_url: str = STORE_URL
) -> DataFrame:
    """Build a page request for each reviewed app that has new reviews since its last crawl or was never crawled.

    Completed apps are otherwise never refetched. ``n_new_reviews`` indicates the refresh priority.
    """
    last_crawls = catalog.select("appid", F.col("crawled_at").alias("last_visit_at"))
    is_new = F.coalesce(F.col("created_at") > F.col("last_visit_at"), F.lit(True))
    return (
        lookup(reviews, last_crawls, ["appid"], "left")
        .where(is_new)
        .groupBy("appid", "last_visit_at")
        .agg(F.count("*").alias("n_new_reviews"))
        .select(
            "appid",
            build_page_url(base_url).alias("url"),
            "last_visit_at",
            "n_new_reviews",
        )
    )


def build_page_requests(
    pending: DataFrame, responses: DataFrame, base_url: str = STORE_URL
) -> DataFrame:
    """Build the next request for each pending app with no accepted page yet. ``pending`` must be distinct."""
    outcomes = build_catalog(
        filter_to_apps(responses, pending), ["appid", "attempt"], fields=()
    )
    attempt_summary = outcomes.groupBy("appid").agg(
        F.bool_or(F.col("reject_reason").isNull()).alias("has_page"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("reject_reason", "attempt").alias("last_reason"),
    )
    return (
        pending.join(attempt_summary, "appid", "left")
        .where(~F.col("has_page").eqNullSafe(True))
        .select(
            "appid",
            build_page_url(base_url).alias("url"),
            F.try_add(F.zeroifnull("last_attempt"), F.lit(1)).alias("next_attempt"),
            "last_reason",
        )
    )


def build_review_requests(
    pending: DataFrame,
    responses: DataFrame,
    base_url: str = STORE_URL,
    policy: ReviewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the request that resumes each pending app's unfinished review pagination. ``pending`` must be distinct."""
    pages = review_walks.build_page_summaries(
        filter_to_apps(responses, pending), policy, with_reviews=False
    )
    unfinished = (
        pending.join(
            review_walks.resolve_pagination(pages, policy.quota), "appid", "left"
        )
        .where(~F.col("finished").eqNullSafe(True))
        .select("appid", F.zeroifnull("last_page").alias("page_no"))
    )
    cursors = pages.where(F.col("page_no") >= 0).select(
        "appid", F.try_add("page_no", F.lit(1)).alias("page_no"), "next_cursor"
    )
    return (
        unfinished.join(cursors, ["appid", "page_no"], "left")
        .fillna({"next_cursor": FIRST_CURSOR})
        .withColumn("url", build_reviews_url(F.col("next_cursor"), base_url))
    )
