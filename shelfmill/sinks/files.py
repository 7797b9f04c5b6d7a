"""File writers. Line-delimited text and tables are directories of part files, so tasks can write in parallel."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill import storage

_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


def is_safe_relative_path(path: Column) -> Column:
    """Check that a path is relative and has no NUL character and no empty, ``.`` or ``..`` segment."""
    return ~path.rlike(_UNSAFE_PATH_PATTERN)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``text`` to its ``path`` under ``root``, leaving other files untouched.

    Spark's writers cannot control file names, which the crawlers' layout depends on. Each file is written
    atomically, so failed or retried tasks are safe.
    """
    fs_factory = storage.make_task_fs_factory(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs_factory()
        staging_path = f"{base_path}/.writing-{uuid.uuid4().hex}"
        for batch in batches:
            target_paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            for parent_dir in {
                target_path.rpartition("/")[0] for target_path in target_paths
            }:
                filesystem.create_dir(parent_dir)
            for target_path, text in zip(target_paths, batch["text"], strict=True):
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(staging_path, target_path)
            yield batch.select(["path"])

    path = F.col("path")
    safe_path = F.when(is_safe_relative_path(path), path).otherwise(
        F.raise_error("a path leaves the output folder")
    )
    written_df = files_df.select(safe_path.alias("path"), "text").mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def write_lines(df: DataFrame, line: Column, path: str, append: bool = False) -> None:
    """Write one line of text per row to ``path``, overwriting existing data unless ``append`` is set."""
    if append:
        df.select(line).write.mode("append").text(
            storage.resolve_current_path(df.sparkSession, path)
        )
        return
    with storage.replacing(df.sparkSession, path) as target_path:
        df.select(line).write.text(target_path)


def write_id_manifest(ids_df: DataFrame, path: str, append: bool = False) -> None:
    """Write a manifest with one ``appid`` per line."""
    write_lines(ids_df, F.col("appid").cast("string"), path, append)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet, overwriting the table at ``path``."""
    with storage.replacing(df.sparkSession, path) as target_path:
        df.write.parquet(target_path, partitionBy=partition_by)


def restore_files(bucket_files_df: DataFrame, root: str, top_level_dir: str) -> None:
    """Restore the archived files in ``top_level_dir`` under ``root``, skipping unsafe paths."""
    files_df = bucket_files_df.select(
        F.col("file_path").alias("path"), F.col("file_text").alias("text")
    )
    write_files(
        files_df.where(
            F.col("path").startswith(f"{top_level_dir}/")
            & is_safe_relative_path(F.col("path"))
        ),
        root,
    )
