"""Aggregate fixed-size count arrays over all texts in a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm import ragged
from shelfmill.llm.tasks import iter_text_chunks

_BLOCK_SIZE = 1 << 14
_FAN_IN = 512
_BLOCK_SCHEMA = "block long, counts binary"


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialise integers in the narrowest dtype that fits them all, followed by that dtype's character code."""
    downcast = counts.astype(np.min_scalar_type(min(counts.min(), ~counts.max())))
    return downcast.tobytes() + downcast.dtype.char.encode()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data[:-1], chr(data[-1])).astype(np.int64)


def _merge_block_counts(rows: pa.Table) -> pa.Table:
    total = sum(_unpack_counts(counts.as_py()) for counts in rows["counts"])
    return pa.table(
        {
            "block": rows["block"][:1],
            "counts": [_pack_counts(total)],
            "sender": rows["sender"][:1],
        }
    )


def iter_summed_blocks(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    block_size: int = _BLOCK_SIZE,
) -> Iterator[tuple[int, np.ndarray]]:
    """Run ``accumulate`` on every chunk to fill ``size`` counters, and yield each summed block's offset and values.

    Each task emits its partial sums once, in blocks. These are tree-aggregated with a fan-in of at most 512, so
    only the final blocks reach the driver, which unpacks them lazily. All-zero blocks may be omitted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in iter_text_chunks(batches):
            accumulate(counts, chunk)
        for start in range(0, size, block_size):
            if counts[start : start + block_size].any():
                yield pa.record_batch(
                    {
                        "block": [start],
                        "counts": [_pack_counts(counts[start : start + block_size])],
                    }
                )

    blocks = texts.mapInArrow(count_partition, _BLOCK_SCHEMA).withColumn(
        "sender", F.spark_partition_id()
    )
    n_partials = texts.rdd.getNumPartitions()
    while n_partials > 1:
        n_partials = -(-n_partials // _FAN_IN)
        grouped = blocks.withColumn("sender", F.col("sender") % n_partials).groupBy(
            "block", "sender"
        )
        blocks = grouped.applyInArrow(
            _merge_block_counts, f"{_BLOCK_SCHEMA}, sender int"
        )
    return ((start, _unpack_counts(counts)) for start, counts, _ in blocks.collect())


def aggregate_counts(
    texts: DataFrame,
    accumulate: Callable[[dict[str, np.ndarray], pa.RecordBatch], None],
    **sizes: int,
) -> dict[str, np.ndarray]:
    """Return named integer arrays of the given sizes, filled by running ``accumulate`` on every chunk of ``texts``.

    Integer sums are exact, so the result does not depend on the partitioning.
    """
    offsets = ragged.lengths_to_offsets(np.array(list(sizes.values())))

    def split_by_name(flat_counts: np.ndarray) -> dict[str, np.ndarray]:
        return dict(zip(sizes, np.split(flat_counts, offsets[1:-1])))

    totals = np.zeros(offsets[-1], np.int64)
    for start, counts in iter_summed_blocks(
        texts,
        lambda flat_counts, chunk: accumulate(split_by_name(flat_counts), chunk),
        len(totals),
    ):
        totals[start : start + len(counts)] = counts
    return split_by_name(totals)
