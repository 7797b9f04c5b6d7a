"""Extract catalog records from store pages, serialize them as JSON lines and conform them to the schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shelfmill.crawl import page_rules
from shelfmill.functions import json_text
from shelfmill.functions.numbers import parse_count, parse_id, parse_price
from shelfmill.operators.extraction import extract_fields
from shelfmill.operators.ranking import first_per_group, latest_per_key
from shelfmill.schemas import SUMMARY_NUMERIC_FIELDS

FIELDS = tuple(name for name in page_rules.LENIENT_RULES if name != "reject_reason")

# Sentinel that older crawls stored for pages without system requirements.
NO_REQUIREMENTS = "None"


def build_catalog(
    pages: DataFrame,
    passthrough_columns: Sequence[str],
    fields: Sequence[str] = FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Return each page's ``passthrough_columns``, ``reject_reason`` and raw ``fields`` (null if rejected).

    The HTTP status is ignored because stores serve valid pages with 404 and error pages with 200.
    """
    rules = page_rules.STRICT_RULES if strict else page_rules.LENIENT_RULES
    extracted = extract_fields(
        pages,
        {name: rules[name] for name in ("reject_reason", *fields)},
        passthrough_columns,
    )
    is_accepted = F.col("reject_reason").isNull()
    return extracted.withColumns(
        {name: F.when(is_accepted, F.col(name)) for name in fields}
    )


def accepted(parsed_pages: DataFrame) -> DataFrame:
    """Return the accepted records from the output of ``build_catalog``."""
    return parsed_pages.where(F.col("reject_reason").isNull()).drop("reject_reason")


def get_rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct rejected pages from the output of ``build_catalog``, with their reject reasons."""
    return (
        parsed_pages.where(F.col("reject_reason").isNotNull()).drop(*FIELDS).distinct()
    )


def get_first_accepted_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the accepted record with the lowest attempt number for each app."""
    return first_per_group(accepted(parsed_pages), ["appid"], "attempt")


def current_catalog(records: DataFrame) -> DataFrame:
    """Return the most recently crawled record for each app."""
    return latest_per_key(records, "appid", "crawled_at")


def get_latest_records(raw_records: DataFrame) -> DataFrame:
    """Return the latest raw record for each app.

    Saved pages and compacted documents have no crawl timestamp. They sort last, with ties broken by content hash.
    """
    content_hash = F.when(F.col("crawled_at").isNull(), F.xxhash64(serialize_record()))
    return first_per_group(
        raw_records, ["appid"], F.desc("crawled_at"), F.desc("attempt"), content_hash
    )


def normalize_catalog(records: DataFrame) -> DataFrame:
    """Return one record per app in the visits table schema, which reports and models expect.

    ``records`` may be the visits table, the lake's raw JSON lines or its typed catalog. Lake records with
    a non-numeric id are dropped.
    """
    summary = F.col("user_review")
    if "description" in records.columns:
        price = F.col("price_overview.original_price")
        price_string = F.when(price.isNotNull(), F.format_string("%.17f", price))
        records = records.withColumnsRenamed(
            {"require_age": "required_age", "description": "about_the_game"}
        )
        records = records.withColumns(
            {
                "crawled_at": F.lit(None).cast("timestamp_ntz"),
                "dlc_list": F.col("dlc_list").cast("array<string>"),
                "price_overview": F.col("price_overview").withField(
                    "original_price", price_string
                ),
            }
        )
    elif isinstance(records.schema["user_review"].dataType, MapType):
        records = get_latest_records(records)
    else:
        return current_catalog(records)
    summary_keys = SUMMARY_NUMERIC_FIELDS | {"status": "status"}
    summary_struct = F.struct(
        *(summary[key].cast("string").alias(name) for name, key in summary_keys.items())
    )
    records = records.withColumn(
        "user_review", F.when(summary.isNotNull(), summary_struct)
    )
    return records.select(
        F.col("appid").try_cast("bigint"), "crawled_at", *FIELDS
    ).dropna(subset="appid")


def parse_list_price() -> Column:
    """Parse a raw record's list price as a number."""
    return parse_price(F.col("price_overview.original_price"))


def visits_to_records(app_contents: DataFrame) -> DataFrame:
    """Convert visits table rows to the extracted record schema, where the review summary is a map."""
    summary_keys = SUMMARY_NUMERIC_FIELDS | {"status": "status"}
    summary = F.map_from_arrays(
        F.lit(list(summary_keys.values())),
        F.array(*(f"user_review.{name}" for name in summary_keys)),
    )
    return app_contents.withColumn(
        "user_review", F.when(F.col("user_review").isNotNull(), summary)
    )


def serialize_record(*provenance: str) -> Column:
    """Serialize a raw record as a JSON line, appending the ``provenance`` columns that identify its request."""
    return json_text.to_json_line(
        F.struct(F.col("appid").cast("string").alias("appid"), *FIELDS, *provenance)
    )


def conform_catalog(records: DataFrame) -> DataFrame:
    """Rename and cast raw records to the declared schema. Invalid values become null; no rows are dropped."""
    summary = F.col("user_review")
    typed_summary = F.struct(
        *(
            parse_count(summary[key]).alias(key)
            for key in SUMMARY_NUMERIC_FIELDS.values()
        ),
        summary["status"].alias("status"),
    )
    return records.select(
        F.col("appid").try_cast("bigint"),
        "name",
        "type",
        F.col("required_age").alias("require_age"),
        F.transform("dlc_list", parse_id).alias("dlc_list"),
        F.struct(
            "price_overview.currency", parse_list_price().alias("original_price")
        ).alias("price_overview"),
        F.col("about_the_game").alias("description"),
        F.nullif("pc_requirements", F.lit(NO_REQUIREMENTS)).alias("pc_requirements"),
        F.when(summary.isNotNull(), typed_summary).alias("user_review"),
        "release_date",
        "publishers",
        "developers",
        "genres",
        "user_tags",
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten the nested price and review summary of raw or conformed records into top-level columns."""
    summary_keys = SUMMARY_NUMERIC_FIELDS | {"review_status": "status"}
    nested_columns = {
        "price_overview": ["price_overview.currency", "price_overview.original_price"],
        "user_review": [
            F.col("user_review")[key].alias(name) for name, key in summary_keys.items()
        ],
    }
    return records.select(
        *(
            column
            for name in records.columns
            for column in nested_columns.get(name, [name])
        )
    )
