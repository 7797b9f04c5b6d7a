"""Field extraction from every fetched page, regardless of response status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.crawl import health, page_rules
from shelfmill.crawl.catalog import build_catalog, flatten
from shelfmill.operators.extraction import Rule, apply_profile, extract_fields
from shelfmill.operators.selectors import PAGE
from shelfmill.sources.tables import read_table

_REQUEST_KEY = ["appid", "attempt"]

ARTICLE_PROFILE = {
    "heading": PAGE.first("h1").text(),
    "page_lang": PAGE.first("html").attr("lang"),
    "ad_text": PAGE.first("div", has_class="ad").text(),
    "nav_texts": PAGE.first("nav").every("a").text(),
    "article_html": PAGE.first("article").html(),
}


def _read_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_responses", spread=True)


def _extract_per_request(
    spark: SparkSession, data_dir: str, **rules: Rule
) -> DataFrame:
    """Extract the fields for each request. Deduplication runs after extraction, when the rows are small."""
    return flatten(
        extract_fields(_read_page_responses(spark, data_dir), rules, _REQUEST_KEY)
    ).distinct()


def extract_app_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each store page, and extract its name, type, age rating and DLC ids."""
    fields = ["name", "type", "required_age", "dlc_list"]
    return build_catalog(
        _read_page_responses(spark, data_dir), _REQUEST_KEY, fields
    ).distinct()


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each store page's undiscounted price using both the lenient and the strict rule."""
    return _extract_per_request(
        spark,
        data_dir,
        lenient_price=page_rules.lenient_price,
        strict_price=page_rules.strict_price,
    )


def extract_html_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description and system requirements from each store page as HTML."""
    return _extract_per_request(
        spark,
        data_dir,
        about_the_game=page_rules.about_the_game,
        pc_requirements=page_rules.pc_requirements,
    )


def extract_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each store page's review summary: its key count and the values of the known keys."""
    return _extract_per_request(
        spark,
        data_dir,
        n_keys=lambda find: F.array_size(F.map_keys(page_rules.user_review(find))),
        user_review=page_rules.user_review,
    )


def extract_release_and_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract release date, developers and publishers from each store page."""
    return _extract_per_request(
        spark,
        data_dir,
        release_date=page_rules.release_date,
        developers=page_rules.developers,
        publishers=page_rules.publishers,
    )


def extract_genres_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract genres and user tags from each store page."""
    return _extract_per_request(
        spark, data_dir, genres=page_rules.genres, user_tags=page_rules.user_tags
    )


def extract_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the article selector profile to a corpus of generic web pages."""
    return apply_profile(
        read_table(spark, data_dir, "pages", spread=True), ARTICLE_PROFILE, ["page_id"]
    )


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's daily missing rate to detect changes in the store's page layout."""
    return health.layout_drift(_read_page_responses(spark, data_dir))
