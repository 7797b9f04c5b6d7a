"""Find the most frequent strings in a corpus, in bounded memory and without a shuffle."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmill.llm import strings
from shelfmill.llm.tasks import iter_text_chunks
from shelfmill.scratch import materialize

_COUNTS_SCHEMA = pa.schema({"string": pa.string(), "count": pa.int64()})
_FAN_IN = 64


def _top_counts(counts: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    """Sum the counts per string and return the top ``size``, breaking ties by hash."""
    combined = pa.concat_batches(counts)
    values, inverse = strings.distinct(combined["string"])
    totals = np.bincount(inverse, combined["count"].to_numpy()).astype(np.int64)
    top_idx = np.argsort(-totals - strings.hash_strings(values) / 2.0**64)[:size]
    return pa.record_batch([values.take(top_idx), totals[top_idx]], _COUNTS_SCHEMA)


def _summarize_counts(
    size: int, counts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in counts:
        buffer.append(batch.cast(_COUNTS_SCHEMA))
        if sum(map(len, buffer)) > 8 * size:
            buffer = [_top_counts(buffer, 2 * size)]
    if buffer:
        yield _top_counts(buffer, size)


def find_frequent_strings(
    texts: DataFrame, split: Callable[[pa.Array], pa.Array], size: int, max_bytes: int
) -> pa.Array:
    """Return the top ``size`` strings of at most ``max_bytes`` that ``split`` extracts from the ``text`` column.

    Each task keeps a summary of ``size`` counts, and the summaries are merged by tree aggregation through the
    scratch folder. The tail of the result is approximate, so use it only where correctness does not depend on
    which strings are selected.
    """

    def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            values, counts = split(chunk["text"]).value_counts().flatten()
            _, offsets = strings.to_bytes(values)
            yield pa.record_batch([values, counts], _COUNTS_SCHEMA.names).filter(
                np.diff(offsets) <= max_bytes
            )

    summaries = texts.select("text").mapInArrow(
        lambda batches: _summarize_counts(size, count_strings(batches)),
        "string string, count long",
    )
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = -(-n_partitions // _FAN_IN)
        summaries = (
            materialize(summaries)
            .coalesce(n_partitions)
            .mapInArrow(partial(_summarize_counts, size), summaries.schema)
        )
    return summaries.toArrow()["string"].combine_chunks()
