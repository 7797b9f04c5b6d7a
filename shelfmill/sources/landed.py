"""Readers for each file type in the crawlers' directories. A missing directory yields an empty DataFrame."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.crawl.tags import explode_tags
from shelfmill.functions import json_text
from shelfmill.functions.text import strip
from shelfmill.operators.frames import empty_frame
from shelfmill.scratch import materialize
from shelfmill.session import overriding
from shelfmill.sources.folders import list_files, with_file_text

# Relative paths that Spark's file sources may skip, or cannot open because the file name contains a colon.
_HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]|\._COPYING_(?:/|$)|:[^/]*$"


def read_text(spark: SparkSession, *paths: str, whole: bool = False) -> DataFrame:
    """Recursively read the current version of each path into a ``text`` column.

    Returns one row per line, or one per file if ``whole`` is set. ``file_path`` is the source file's URI.
    """
    resolved_paths = [
        part for path in paths for part in storage.resolve_current_parts(spark, path)
    ]
    if not resolved_paths:
        return empty_frame(spark, "file_path string, text string")
    text_df = spark.read.text(
        resolved_paths, wholetext=whole, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.select("_metadata.file_path", F.col("value").alias("text"))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with the given schema, skipping lines that are not complete JSON objects."""
    lines = read_text(spark, path).where(json_text.is_object(F.col("text")))
    return lines.select(json_text.parse(F.col("text"), schema).alias("record")).select(
        "record.*"
    )


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``tagid`` and ``name`` of each object in a tag snapshot."""
    tag_arrays = read_text(spark, path, whole=True).select(F.col("text").alias("tags"))
    return explode_tags(tag_arrays).select("tagid", "name")


def read_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read ``path``, ``tag`` and ``appids`` for each ``<root>/<tag>/<file>``; unreadable files have null IDs."""
    files = list_files(spark, root, depth=1, sizes=False).withColumn(
        "tag", F.substring_index("path", "/", 1)
    )
    appids = json_text.id_texts(F.col("text"))
    return with_file_text(files, root).select("path", "tag", appids.alias("appids"))


def _parse_manifest_ids(
    text_df: DataFrame, is_array: Column, *keep_cols: str
) -> DataFrame:
    text = F.col("text")
    line_ids = F.array_remove(F.transform(F.split(text, "\n"), strip), "")
    ids = F.when(is_array, json_text.id_texts(text)).otherwise(line_ids)
    return text_df.select(*keep_cols, F.explode(ids).alias("appid"))


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank line, trimmed, as a string ``appid``."""
    return lines.select(strip(F.col("text")).alias("appid")).where(F.col("appid") != "")


def read_id_manifest(
    spark: SparkSession, path: str, missing_ok: bool = True
) -> DataFrame:
    """Read each ID in a manifest as a string ``appid``, keeping duplicates.

    A ``.json`` manifest is a single array of IDs. Other manifests have one ID per line and may be of any size.
    """
    if not (missing_ok or storage.exists(spark, path)):
        raise FileNotFoundError(path)
    if path.endswith(".json"):
        return _parse_manifest_ids(read_text(spark, path, whole=True), F.lit(True))
    return parse_id_lines(read_text(spark, path))


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def _scan_batches(
    spark: SparkSession, root: str, file_names: list[str], whole: bool
) -> DataFrame:
    """Read relative ``path`` and ``text``, per line or per file, from non-hidden ``<root>/<batch>/<name>`` files."""
    name_glob = (
        "{"
        + ",".join(_escape_glob(name).replace(",", r"\,") for name in file_names)
        + "}"
    )
    text_df = spark.read.text(
        _escape_glob(root),
        wholetext=whole,
        lineSep="\n",
        pathGlobFilter=name_glob,
        recursiveFileLookup=True,
    )
    depth = storage.get_fs_and_path(spark, storage.qualify_path(spark, root))[1].depth()
    encoded = F.regexp_extract(
        "_metadata.file_path",
        rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/([^/]+/[^/]+)$",
        1,
    )
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    text_df = text_df.select(
        path.alias("path"), F.make_valid_utf8("value").alias("text")
    )
    return text_df.where(
        (F.col("path") != "") & ~F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    )


def read_batch_manifests(
    spark: SparkSession,
    root: str,
    file_names: Collection[str],
    split_bytes: int | None = None,
) -> DataFrame:
    """Read ``batch``, ``name`` and ``appid`` for each ID in the ``<root>/<batch>/<name>`` manifests.

    Line-delimited files are read in one scan, which splits large files across tasks. A second scan reads JSON
    arrays whole, since they are only valid if complete. Files that Spark treats as hidden are read whole inside
    a task. If ``split_bytes`` is set, it overrides the session's split size and the IDs are materialized eagerly.
    """
    name = F.substring_index("path", "/", -1)
    is_hidden = name.isin(*file_names) & F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    text_df = with_file_text(
        list_files(spark, root, depth=1, sizes=False).where(is_hidden), root
    )
    for whole in (False, True):
        matching_names = sorted(
            {
                file_name
                for file_name in file_names
                if file_name.endswith(".json") == whole
            }
        )
        if matching_names and storage.exists(spark, root):
            text_df = text_df.unionByName(
                _scan_batches(spark, root, matching_names, whole)
            )
    ids = _parse_manifest_ids(text_df, name.endswith(".json"), "path")
    ids = ids.select(
        F.substring_index("path", "/", 1).alias("batch"), name.alias("name"), "appid"
    )
    if split_bytes is None:
        return ids
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return materialize(ids)


def list_landed_ids(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the ``path`` and ``appid`` of each ``<folder>/<appid><suffix>`` file without reading its contents."""
    stem = F.left("path", F.length("path") - len(suffix))
    return (
        list_files(spark, folder, sizes=False)
        .where(F.col("path").endswith(suffix))
        .withColumn("appid", stem)
    )


def read_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``appid`` and ``html`` for each saved store page directly under ``folder``, including empty files."""
    pages = with_file_text(list_landed_ids(spark, folder, ".html"), folder)
    return pages.select("appid", F.col("text").alias("html"))


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``appid``, ``text`` and ``document`` for each JSON file directly under ``folder``.

    ``document`` is the text collapsed to one line, or null unless the file holds exactly one complete object.
    """
    text = F.col("text")
    files = with_file_text(list_landed_ids(spark, folder, ".json"), folder)
    document = F.when(json_text.is_object(text), json_text.one_line(text))
    return files.select("appid", "text", document.alias("document"))
