"""Writers for raw-zone files that need specific file names: the tag snapshot and listing pages."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.sinks.files import write_files


def _unescape_non_ascii(json_col: Column) -> Column:
    """Re-serialize JSON with non-ASCII characters unescaped; Spark escapes code points above U+FFFF."""

    @F.arrow_udf("string")
    def reserialize_json(json_strings: pa.Array) -> pa.Array:
        unescaped = (
            json.dumps(json.loads(value), ensure_ascii=False)
            for value in json_strings.to_pylist()
        )
        return pa.array(
            [value.encode(errors="backslashreplace") for value in unescaped],
            json_strings.type,
        )

    return reserialize_json(json_col)


def write_tags(tags_df: DataFrame, path: str) -> None:
    """Overwrite the snapshot file with a single row's ``tags`` JSON array, or ``[]`` if there are no rows."""
    parent_dir, _, file_name = path.rpartition("/")
    snapshot_df = tags_df.agg(F.coalesce(F.first("tags"), F.lit("[]")).alias("tags"))
    write_files(
        snapshot_df.select(F.lit(file_name), _unescape_non_ascii(F.col("tags"))).toDF(
            "path", "text"
        ),
        parent_dir,
    )


def listing_file_path() -> Column:
    """Build the listing file ``path`` column from ``tagid`` and ``page_no``."""
    return F.format_string("%d/query_%d.json", "tagid", "page_no").alias("path")


def write_listing_pages(pages_df: DataFrame, root: str) -> None:
    """Overwrite each listing page's file with the JSON in its ``id_array`` column, leaving other files untouched."""
    write_files(
        pages_df.select(listing_file_path(), F.col("id_array").alias("text")), root
    )
