"""Explicit schemas for the input tables and lake datasets.

Schemas are never inferred: inference needs an extra scan, and a single malformed file can change a type.
All timestamps are in UTC and stored without a time zone.
"""

from typing import NamedTuple

INPUT_TABLES = {
    "store_tags": "tagid bigint, name string",
    "tag_responses": "fetch_id bigint, fetched_at timestamp_ntz, status int, body string",
    "listing_responses": (
        "run_id bigint, tagid bigint, page_no int, fetched_at timestamp_ntz, status int, body string"
    ),
    "page_responses": "appid bigint, attempt int, fetched_at timestamp_ntz, status int, html string",
    "review_responses": """
        appid bigint, page_no int, attempt int, sent_cursor string, fetched_at timestamp_ntz,
        status int, body string""",
    "id_manifests": "appid bigint, manifest string",
    "bucket_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "app_contents": """
        appid bigint, crawled_at timestamp_ntz, name string, type string, required_age string,
        dlc_list array<string>, price_overview struct<currency: string, original_price: string>,
        about_the_game string, pc_requirements string,
        user_review struct<
            review_count: string, rating_value: string, best_rating: string, worst_rating: string,
            status: string>,
        release_date string, developers array<string>, publishers array<string>,
        genres array<string>, user_tags array<string>""",
    "review_lines": "line_id bigint, line_text string",
    "user_reviews": """
        review_id bigint, appid bigint, author_id bigint, lang string, review string, voted_up boolean,
        votes_up int, playtime_minutes int, created_at timestamp_ntz, fetched_at timestamp_ntz""",
    "pages": "page_id bigint, url string, html string",
}

# Fields parsed from a store page, excluding the app ID. Every leaf field is a string, exactly as extracted.
RECORD_FIELDS_DDL = """
    name string, type string, required_age string, dlc_list array<string>,
    price_overview struct<currency: string, original_price: string>,
    about_the_game string, pc_requirements string, user_review map<string, string>, release_date string,
    developers array<string>, publishers array<string>, genres array<string>, user_tags array<string>"""

# Raw records may also include metadata about the source request.
RAW_CONTENT_SCHEMA = (
    f"appid string, {RECORD_FIELDS_DDL}, crawled_at timestamp_ntz, attempt int"
)

# Maps table column names to the corresponding keys in a page's review summary.
SUMMARY_NUMERIC_FIELDS = {
    "review_count": "reviewCount",
    "rating_value": "ratingValue",
    "best_rating": "bestRating",
    "worst_rating": "worstRating",
}

TRANSFORMED_DATASETS = {
    "tags": "tagid bigint, name string",
    "contents": """
        appid bigint, name string, type string, require_age string, dlc_list array<bigint>,
        price_overview struct<currency: string, original_price: double>,
        description string, pc_requirements string,
        user_review struct<
            reviewCount: int, ratingValue: int, bestRating: int, worstRating: int, status: string>,
        release_date string, publishers array<string>, developers array<string>,
        genres array<string>, user_tags array<string>""",
    "reviews": "appid bigint, reviews array<string>",
}


class KeyedDataset(NamedTuple):
    """Definition of a dataset maintained by upserts: its zone, key columns and value columns."""

    zone: str
    keys: str
    values: str


KEYED_DATASETS = {
    "landed_listings": KeyedDataset(
        "processed", "tagid bigint, page_no int", "run_id bigint"
    ),
    "store_pages": KeyedDataset(
        "rejects",
        "appid bigint, attempt int",
        "crawled_at timestamp_ntz, reject_reason string",
    ),
    "current_catalog": KeyedDataset(
        "transformed", "appid bigint", f"crawled_at timestamp_ntz, {RECORD_FIELDS_DDL}"
    ),
    "current_reviews": KeyedDataset(
        "transformed",
        "review_id bigint",
        """appid bigint, author_id bigint, review string, voted_up boolean, votes_up int,
        created_at timestamp_ntz, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz""",
    ),
    "walk_sketches": KeyedDataset(
        "transformed",
        "run_id bigint, tagid bigint",
        "n_sightings bigint, sketch binary",
    ),
    "catalog_ingest": KeyedDataset(
        "transformed",
        "appid bigint",
        f"attempt int, crawled_at timestamp_ntz, {RECORD_FIELDS_DDL}",
    ),
    "review_pages": KeyedDataset(
        "processed",
        "appid bigint, page_no int",
        """answer int, fault string, next_cursor string, repeats_cursor boolean,
        n_seen int, n_kept int, kept array<string>""",
    ),
    "review_collection": KeyedDataset(
        "transformed", "appid bigint", "outcome string, reviews array<string>"
    ),
    "new_app_ids": KeyedDataset(
        "transformed", "appid bigint", "first_seen_at timestamp_ntz, first_tagid bigint"
    ),
    "crawl_health": KeyedDataset(
        "transformed",
        "kind string, window_start timestamp_ntz",
        "n_requests bigint, n_failed bigint, n_throttled bigint, n_no_response bigint",
    ),
    "app_sightings": KeyedDataset(
        "processed", "appid bigint, listed_at timestamp_ntz", ""
    ),
    "listing_to_page_lag": KeyedDataset(
        "transformed",
        "appid bigint, attempt int",
        "fetched_at timestamp_ntz, listed_at timestamp_ntz",
    ),
    "counted_reviews": KeyedDataset(
        "processed",
        "review_id bigint",
        "fetched_at timestamp_ntz, appid bigint, review_date date, voted_up boolean",
    ),
    "daily_reviews": KeyedDataset(
        "transformed",
        "appid bigint, review_date date",
        "n_reviews bigint, n_up bigint, n_down bigint",
    ),
    "verdict_flips": KeyedDataset(
        "transformed",
        "review_id bigint, fetched_at timestamp_ntz",
        """appid bigint, voted_up boolean, digest binary,
        previous struct<fetched_at: timestamp_ntz, voted_up: boolean, digest: binary>""",
    ),
}
