"""Parse the store's tag list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions import json_text
from shelfmill.operators.frames import evaluate_once


def get_latest_tag_array(tag_responses: DataFrame) -> DataFrame:
    """Return the ``tags`` JSON array of the latest response that has one, regardless of status. At most one row."""
    body = F.col("body")
    return (
        tag_responses.where(
            json_text.members(body, "tags array<string>")["tags"].isNotNull()
        )
        .orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
        .limit(1)
        .select(json_text.parse(body, "tags string")["tags"].alias("tags"))
    )


def explode_tags(tag_arrays: DataFrame) -> DataFrame:
    """Explode the ``tags`` JSON arrays into one row per object, with ``pos``, ``tagid`` and ``name``.

    ``tagid`` is null unless it is a JSON integer.
    """
    tag_objects = tag_arrays.select(
        F.posexplode(json_text.elements(F.col("tags"))).alias("pos", "element")
    ).where(F.col("element").startswith("{"))
    tags = evaluate_once(
        tag_objects, tag=json_text.parse(F.col("element"), "tagid variant, name string")
    )
    return tags.select(
        "pos", json_text.as_integer(F.col("tag.tagid")).alias("tagid"), "tag.name"
    )
