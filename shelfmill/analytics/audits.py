"""Data quality checks that compare stored data with the declared schemas and with other sources."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import listings
from shelfmill.crawl.review_lines import parse_review_lines
from shelfmill.crawl.tags import get_latest_tag_array, explode_tags
from shelfmill.functions import json_text
from shelfmill.functions.lists import deduplicate_by_key
from shelfmill.functions.numbers import parse_count, parse_id, parse_price
from shelfmill.functions.text import name_key
from shelfmill.operators.frames import lookup
from shelfmill.operators.sequences import with_previous
from shelfmill.schemas import SUMMARY_NUMERIC_FIELDS
from shelfmill.scratch import materialize, materialize_measuring

# Fields tracked for changes. Excludes review counts, which change on every visit, and HTML, which is too long.
TRACKED_SCALAR_FIELDS = (
    "name",
    "type",
    "required_age",
    "price_overview.original_price",
    "release_date",
)
TRACKED_ARRAY_FIELDS = ("dlc_list", "developers", "publishers", "genres", "user_tags")

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def tag_snapshot_changes(
    old_tags: DataFrame, tag_responses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the tags added, removed or renamed by the latest valid response, with affected app counts.

    Without a valid response the snapshot would not be replaced, so no changes are reported.
    """
    latest_response, n_valid = materialize_measuring(
        get_latest_tag_array(tag_responses), F.count("*")
    )
    new_tags = explode_tags(latest_response).dropna(subset="tagid")
    new_snapshot = new_tags.groupBy("tagid").agg(F.max_by("name", "pos"), F.lit(True))
    old_snapshot = old_tags.select("tagid", "name", F.lit(True))
    change_type = (
        F.when(F.col("is_old").isNull(), "added")
        .when(F.col("is_new").isNull(), "removed")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
    )
    changes = (
        old_snapshot.toDF("tagid", "old_name", "is_old")
        .join(new_snapshot.toDF("tagid", "new_name", "is_new"), "tagid", "full")
        .select("tagid", change_type.alias("change"), "old_name", "new_name")
        .where(F.col("change").isNotNull() & F.lit(n_valid > 0))
    )
    tag_names = changes.select(
        "tagid", F.explode(F.array("old_name", "new_name")).alias("name")
    )
    app_tags = catalog.select("appid", F.explode("user_tags").alias("name"))
    app_counts = (
        lookup(app_tags, tag_names, ["name"])
        .groupBy("tagid")
        .agg(F.count_distinct("appid").alias("n_apps"))
    )
    return changes.join(app_counts, "tagid", "left").fillna({"n_apps": 0})


def field_changes(app_contents: DataFrame) -> DataFrame:
    """Return one row per field value added or removed between consecutive visits to an app.

    Each field is compared as a set of non-null values, so a rename produces one ``removed`` and one
    ``added`` row, and reordering an array is not a change.
    """
    fields = {path.rpartition(".")[2]: F.array(path) for path in TRACKED_SCALAR_FIELDS}
    fields |= {name: F.coalesce(name, F.array()) for name in TRACKED_ARRAY_FIELDS}
    field_values = F.array(*(F.array_compact(values) for values in fields.values()))
    visits = (
        app_contents.select("appid", "crawled_at", field_values)
        .toDF("appid", "seen_at", "shown")
        .distinct()
    )
    previous_values = F.col("previous.shown")[F.col("pos")]
    return (
        with_previous(visits, ["appid"], ["seen_at"], ["seen_at", "shown"])
        .where(F.col("shown") != F.col("previous.shown"))
        .select("*", F.posexplode("shown").alias("pos", "now"))
        .select(
            "appid",
            "seen_at",
            F.col("previous.seen_at").alias("previous_at"),
            F.lit(list(fields))[F.col("pos")].alias("field"),
            F.array_except("now", previous_values).alias("added"),
            F.array_except(previous_values, "now").alias("removed"),
        )
        .unpivot(
            ["appid", "seen_at", "previous_at", "field"],
            ["added", "removed"],
            "change",
            "value",
        )
        .withColumn("value", F.explode("value"))
    )


def schema_fit(app_contents: DataFrame) -> DataFrame:
    """Count the null, valid and unparseable values of each numeric field across all visits."""
    fields = {
        "original_price": F.array("price_overview.original_price"),
        **{name: F.array(f"user_review.{name}") for name in SUMMARY_NUMERIC_FIELDS},
        "dlc_list": F.col("dlc_list"),
    }
    field = F.col("field")
    value = F.col("value")
    count = F.col("count")
    frequencies = (
        app_contents.select(
            "appid",
            "crawled_at",
            *(values.alias(name) for name, values in fields.items()),
        )
        .distinct()
        .unpivot([], list(fields), "field", "values")
        .select(field, F.explode("values").alias("value"))
        .groupBy(field, value)
        .count()
    )
    zero_counts = app_contents.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(fields))), F.lit(None), F.lit(0)
    )
    parsed_value = (
        F.when(field == "original_price", parse_price(value))
        .when(field == "dlc_list", parse_id(value))
        .otherwise(parse_count(value))
    )
    is_unparseable = value.isNotNull() & parsed_value.isNull()
    conditions = {
        "n_null": value.isNull(),
        "n_fit": parsed_value.isNotNull(),
        "n_lost": is_unparseable,
    }
    return (
        frequencies.union(zero_counts)
        .groupBy(field)
        .agg(
            *(
                F.sum(F.when(condition, count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(F.when(is_unparseable, F.struct(-count, value)))["value"].alias(
                "top_lost"
            ),
        )
    )


def _normalize_json_values(document: Column) -> Column:
    """Replace JSON string values with empty strings and numbers with 0, preserving the keys."""
    strings_cleared = F.regexp_replace(
        document, rf'("{_STRING_CONTENT}"\s*:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )
    number_pattern = rf'\G(?<before>(?:"{_STRING_CONTENT}"|[^"0-9-]++)*+)[0-9.eE+-]++'
    return F.regexp_replace(strings_cleared, number_pattern, "${before}0")


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def review_key_profile(review_lines: DataFrame) -> DataFrame:
    """Count the stored review objects that contain each key path and JSON type.

    A single pass reduces the reviews to their distinct JSON structures, which are then flattened level by level.
    """
    review_objects = (
        parse_review_lines(review_lines)
        .select(F.explode("reviews").alias("review"))
        .where(F.col("review").startswith("{"))
    )
    shapes, n_objects = materialize_measuring(
        review_objects.groupBy(
            _normalize_json_values(F.col("review")).alias("shape")
        ).count(),
        F.sum("count"),
    )
    pending_objects = shapes.select(
        "*", F.lit(None).cast("string").alias("key_path"), F.col("shape").alias("value")
    )
    is_object = F.col("json_type") == "object"
    levels, n_nested = [], 1
    while n_nested:
        entries = deduplicate_by_key(
            F.map_entries(json_text.parse(F.col("value"), "map<string, string>"))
        )
        flattened = pending_objects.select(
            "*", F.inline(entries).alias("key", "member")
        ).select(
            "shape",
            "count",
            F.concat_ws(".", "key_path", "key").alias("key_path"),
            F.col("member").alias("value"),
            _infer_json_type(F.col("member")).alias("json_type"),
        )
        level, n_nested = materialize_measuring(flattened, F.count_if(is_object))
        levels.append(level)
        pending_objects = level.where(is_object)
    return (
        reduce(DataFrame.unionByName, levels)
        .drop("value")
        .distinct()
        .groupBy("key_path", "json_type")
        .agg(F.sum("count").alias("n_reviews"))
        .withColumn("share", F.col("n_reviews") / F.lit(n_objects))
    )


def listing_tag_agreement(
    tags: DataFrame, listing_responses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count apps per tag that are listed, tagged on their store page, both, or listed but not in the catalog."""
    catalog = materialize(catalog.select("appid", "user_tags"))
    pages = listings.get_valid_pages(
        listings.parse_listings_with_end_page(
            listing_responses.join(tags, "tagid", "left_semi")
        )
    )
    listed_apps = listings.explode_appids(pages, "tagid").withColumn(
        "by_listing", F.lit(True)
    )
    app_tags = catalog.select(
        "appid", F.explode(F.transform("user_tags", name_key)).alias("name")
    )
    tagged_apps = lookup(
        app_tags, tags.withColumn("name", name_key(F.col("name"))), ["name"]
    )
    source_flags = (
        listed_apps.union(tagged_apps.select("tagid", "appid", F.lit(False)))
        .groupBy("tagid", "appid")
        .agg(
            F.bool_or("by_listing").alias("listed"),
            F.bool_or(~F.col("by_listing")).alias("tagged"),
        )
    )
    counts = (
        source_flags.join(
            catalog.select("appid", F.lit(True).alias("cataloged")), "appid", "left"
        )
        .groupBy("tagid")
        .agg(
            F.count_if("listed").alias("n_listed"),
            F.count_if("tagged").alias("n_tagged"),
            F.count_if(F.col("listed") & F.col("tagged")).alias("n_both"),
            F.count_if(F.col("cataloged").isNull()).alias("n_uncataloged"),
        )
    )
    return tags.select("tagid").join(counts, "tagid", "left").fillna(0)
