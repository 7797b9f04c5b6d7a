"""Serialize and parse the review file: JSON Lines with one line per app, holding the full review objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions import json_text
from shelfmill.functions.dates import from_epoch_seconds
from shelfmill.functions.numbers import parse_id
from shelfmill.operators.frames import evaluate_once

_REVIEW_SCHEMA = """
    review_id string, author struct<author_id: string, playtime_minutes: string>, votes_up string,
    review variant, voted_up variant, created_at string"""


def review_text(review: Column) -> Column:
    """Extract the text from a JSON review object; null if it has none."""
    return json_text.get_string_field(review, "review")


def serialize_review_line() -> Column:
    """Build an app's JSON line from ``appid``, ``last_page`` and ``reviews``, an array of JSON strings."""
    format_args = "appid", F.col("last_page") + 1, F.array_join("reviews", ",")
    return F.format_string('{"appid":"%s","n_pages":%d,"reviews":[%s]}', *format_args)


def parse_review_lines(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Add ``is_valid`` (one complete JSON object), ``appid`` as a string, and ``reviews`` as JSON strings."""
    line = F.col(text_col)
    is_valid = F.col("is_valid")
    return evaluate_once(
        evaluate_once(lines, is_valid=json_text.is_object(line)),
        appid=F.when(is_valid, json_text.parse(line, "appid string")["appid"]),
        reviews=F.when(is_valid, json_text.elements(line, "reviews")),
    )


def conform_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Conform raw review lines to the declared schema, leaving the review objects as JSON strings."""
    return raw_reviews.select(parse_id(F.col("appid")).alias("appid"), "reviews")


def get_apps_with_reviews(lines: DataFrame) -> DataFrame:
    """Return the ``appid`` of each line that has a review array, even an empty one."""
    return conform_reviews(parse_review_lines(lines)).dropna().select("appid")


def explode_typed_reviews(lines: DataFrame) -> DataFrame:
    """Explode each line into one typed row per review, with its ``line_id`` and ``pos``.

    A malformed line, or a line or review without a valid id, yields a row with a ``problem`` and its raw
    ``source`` text. Any other value that is missing or has the wrong type becomes null.
    """
    appid = parse_id(F.col("appid"))
    line_problem = (
        F.when(~F.col("is_valid"), "broken_line")
        .when(F.col("reviews").isNull(), "no_reviews")
        .when(appid.isNull(), "bad_appid")
    )
    raw_records = F.when(F.col("problem").isNull(), F.col("reviews")).otherwise(
        F.array("line_text")
    )
    exploded = (
        parse_review_lines(lines)
        .withColumns({"appid": appid, "problem": line_problem})
        .select(
            "line_id",
            "appid",
            "problem",
            F.posexplode(raw_records).alias("pos", "source"),
        )
    )
    parsed = evaluate_once(
        exploded, found=json_text.parse(F.col("source"), _REVIEW_SCHEMA)
    )
    record = F.col("found")
    review_id = parse_id(record["review_id"])
    problem = F.coalesce("problem", F.when(review_id.isNull(), "bad_review_id"))
    return parsed.select(
        review_id.alias("review_id"),
        "appid",
        parse_id(record["author"]["author_id"]).alias("author_id"),
        parse_id(record["author"]["playtime_minutes"]).alias("playtime_minutes"),
        parse_id(record["votes_up"]).alias("votes_up"),
        json_text.as_string(record["review"]).alias("review"),
        json_text.as_boolean(record["voted_up"]).alias("voted_up"),
        from_epoch_seconds(parse_id(record["created_at"])).alias("created_at"),
        "line_id",
        "pos",
        problem.alias("problem"),
        F.when(problem.isNotNull(), F.col("source")).alias("source"),
    )
