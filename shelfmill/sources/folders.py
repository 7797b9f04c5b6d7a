"""Executor-side listing and reading of directories with many small files.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and hold the entire listing
in one process. A crawl produces one file per app, and its empty files must be reported.
"""

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfmill import storage
from shelfmill.scratch import materialize

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_ENTRIES_PER_BATCH = 10_000
_TEXT_BYTES_PER_BATCH = 8 << 20
_PATHS_PER_TASK = 5000


def _repartition_by_path_count(entries_df: DataFrame) -> DataFrame:
    """Repartition by path count, since the byte size of the paths does not reflect the cost of opening them."""
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    return entries_df.repartition(
        max(parallelism, entries_df.count() // _PATHS_PER_TASK), "path"
    )


def _iter_entries(
    filesystem: fs.FileSystem, directory: str, sizes: bool
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each directory entry. Subdirectories have a size of ``None``.

    Local and mounted directories are listed lazily. Each size lookup there is a separate request, so file sizes
    are reported as 0 when ``sizes`` is false. Arrow's remote filesystems can only return a full listing at once.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        listing = filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
        yield from ((entry.base_name, entry.size) for entry in listing)
    elif os.path.isdir(directory):
        get_size = os.path.getsize if sizes else lambda _: 0
        with os.scandir(directory) as listing:
            yield from (
                (entry.name, get_size(entry) if entry.is_file() else None)
                for entry in listing
            )


def list_files(
    spark: SparkSession, root: str, depth: int = 0, sizes: bool = True
) -> DataFrame:
    """List the relative ``path`` and ``size`` of files exactly ``depth`` levels below ``root``, without opening them.

    The listing is emitted in bounded batches and materialized. Otherwise the optimizer would estimate its size
    from the single seed row and might broadcast it. If ``sizes`` is false, only ``path`` is returned,
    which saves the listing task one request per file.
    """
    fs_factory = storage.make_task_fs_factory(spark, root)

    def list_children(dirs_df: DataFrame) -> DataFrame:
        return dirs_df.mapInArrow(
            lambda batches: iter_listing_batches(*fs_factory(), batches, sizes),
            "path string, size bigint",
        )

    is_dir = F.col("size").isNull()
    entries_df = list_children(
        spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    )
    for _ in range(depth):
        entries_df = list_children(_repartition_by_path_count(entries_df.where(is_dir)))
    files_df = entries_df.where(~is_dir)
    return materialize(files_df if sizes else files_df.drop("size"))


def iter_listing_batches(
    filesystem: fs.FileSystem,
    base_path: str,
    dir_batches: Iterator[pa.RecordBatch],
    sizes: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each directory ``path`` under ``base_path`` in bounded record batches."""
    entries = (
        {"path": f"{directory}/{name}".lstrip("/"), "size": size}
        for batch in dir_batches
        for directory in batch["path"].to_pylist()
        for name, size in _iter_entries(filesystem, f"{base_path}/{directory}", sizes)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def with_file_text(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``text`` column with the full UTF-8 contents of the file at each row's ``path`` under ``root``."""
    fs_factory = storage.make_task_fs_factory(files_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs_factory()
        for batch in batches:
            texts, n_chars = [], 0
            for end, row in enumerate(batch.to_pylist(), 1):
                with filesystem.open_input_file(f"{base_path}/{row['path']}") as file:
                    texts.append(file.read().decode(errors="replace"))
                n_chars += len(texts[-1])
                if n_chars >= _TEXT_BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(texts) : end].append_column(
                        "text", pa.array(texts, pa.string())
                    )
                    texts, n_chars = [], 0

    return _repartition_by_path_count(files_df).mapInArrow(
        read_partition,
        StructType([*files_df.schema, StructField("text", StringType())]),
    )
