"""Running array code on the texts of a table, a bounded portion at a time."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm import ragged, strings
from shelfmill.llm.texts import sanitize_text

# Array code needs some tens of bytes per byte of text. A text is never divided, so one may exceed this.
PORTION_BYTES = 2 << 20


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in portions of about ``PORTION_BYTES`` of their column ``text``."""
    for batch in batches:
        _, offsets = strings.to_bytes(batch["text"])
        yield from (
            batch[rows] for rows in ragged.iter_batch_slices(offsets, PORTION_BYTES)
        )


def map_texts(
    function: Callable[..., pa.Array], returns: str, text: Column | str, *others: Column
) -> Column:
    """The column that ``function`` computes from portions of texts, and of any other columns."""

    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for portion in iter_text_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield function(*portion.columns)

    in_portions.__name__ = function.__name__
    return F.arrow_udf(in_portions, returns)(
        F.struct(sanitize_text(text).alias("text"), *others)
    )


def record(**fields: Any) -> pa.StructArray:
    """A struct column of NumPy or Arrow arrays."""
    return pa.record_batch(fields).to_struct_array()


def _built(shared: Broadcast, build: Callable[..., Any]) -> Any:
    kept = shared.value
    if "built" not in kept:
        kept["built"] = build(*kept["data"])
    return kept["built"]


def broadcast_per_worker(
    spark: SparkSession, build: Callable[..., Any], *data: Any
) -> Callable[[], Any]:
    """Broadcast ``data`` of bounded size. In a task, the returned function gives ``build(*data)``.

    A Python worker builds the object once and keeps it for its later tasks.
    """
    return partial(_built, spark.sparkContext.broadcast({"data": data}), build)


@contextmanager
def temporary_per_worker(
    spark: SparkSession, build: Callable[..., Any], *data: Any
) -> Iterator[Callable[[], Any]]:
    """Like ``per_worker``, for jobs that end within the block. The broadcast is freed when it ends."""
    shared = spark.sparkContext.broadcast({"data": data})
    try:
        yield partial(_built, shared, build)
    finally:
        shared.destroy()
