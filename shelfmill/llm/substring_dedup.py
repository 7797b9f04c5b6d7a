"""Remove passages that already occur in an earlier document (exact substring deduplication).

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Spark shuffles the windows by hash,
counts them and finds the first document for each. The repeated windows of each later document are merged
into maximal intervals, which are removed from its text.

Each chunk of texts is pre-aggregated before the shuffle: a window that also occurs under a smaller id in the
same chunk is a known duplicate and is flagged ``settled``. This limits skew: however common a passage is, a
chunk sends it to its hash bucket only once.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.llm import ragged, strings
from shelfmill.llm.selection import ROW_KEY, row_key, join_decisions
from shelfmill.llm.tasks import map_texts, iter_text_chunks, record
from shelfmill.llm.texts import select_id_and_text
from shelfmill.scratch import materialize
from shelfmill.session import overriding, task_count

# Odd bases for two independent hashes. A single 64-bit hash would collide on a corpus of 10^10 windows.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_WINDOW_FIELDS = {
    "hash": "long",
    "check": "short",
    "row_id": "long",
    "row_hash": "long",
    "start": "int",
    "settled": "boolean",
}
_PACKED_WINDOWS_SCHEMA = ", ".join(
    ["bucket int", *(f"{name} array<{kind}>" for name, kind in _WINDOW_FIELDS.items())]
)
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"

_SHUFFLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Pre-aggregation depends on the row order within a task. If a task is retried with a different order,
    # Spark detects the checksum mismatch and reruns the counting stage too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def _rabin_karp(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return the polynomial hash in ``base``, modulo 2^64, of each window of ``width`` values.

    The rolling hash is computed as a difference of prefix sums, so the cost does not depend on ``width``.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * inverse_powers))
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


class _WordWindows:
    """The sliding windows of a chunk of texts, in order, with each one's ``text`` index and ``start`` word offset."""

    def __init__(self, texts: pa.Array, width: int):
        words, offsets = strings.split_words(texts)
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        window_starts = ragged.concat_ranges(offsets[:-1], counts)
        self.offsets = ragged.lengths_to_offsets(counts)
        self.text = ragged.offsets_to_segment_ids(self.offsets)
        self.start = window_starts - offsets[self.text]
        word_hashes = strings.hash_strings(words)
        self.hash, self.check = (
            _rabin_karp(word_hashes, width, base)[window_starts] for base in _HASH_BASES
        )

    def grouped(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices stably sorted by hash, and the index of each window's first occurrence."""
        indices = indices[np.argsort(self.hash[indices], stable=True)]
        is_first = ragged.run_start_mask(self.hash[indices], self.check[indices])
        return indices, indices[is_first][np.cumsum(is_first) - 1]


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal ranges of the hash space."""
    return (hashes >> 32) * n_ranges >> 32


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row of arrays per bucket, which shuffles far faster than one row per window."""
    order = np.argsort(bucket, stable=True)
    offsets = np.flatnonzero(np.append(ragged.run_start_mask(bucket[order]), True))
    arrays = {
        name: ragged.to_arrow(column[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **arrays}
    )


def _emit_packed_windows(
    width: int, part: int, parts: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence per text of each window whose hash falls in range ``part`` of the hash space.

    The second hash determines a window's ``bucket`` and supplies 16 more bits for the collision ``check``.
    """
    for chunk in iter_text_chunks(batches):
        chunk = chunk.sort_by([(name, "ascending") for name in ROW_KEY])
        chunk = chunk.filter(
            ragged.run_start_mask(*(chunk[name].to_numpy() for name in ROW_KEY))
        )
        row_id, row_hash = (chunk[name].to_numpy() for name in ROW_KEY)
        windows = _WordWindows(chunk["text"], width)
        window_idx, first_idx = windows.grouped(
            np.flatnonzero(_hash_range_index(windows.hash, parts) == part)
        )
        is_first_in_text = ragged.run_start_mask(first_idx, windows.text[window_idx])
        window_idx, text_idx, first_text_idx = (
            window_idx[is_first_in_text],
            windows.text[window_idx[is_first_in_text]],
            windows.text[first_idx[is_first_in_text]],
        )
        is_known_duplicate = row_id[text_idx] > row_id[first_text_idx]
        # Known duplicates need not be co-located with their matches, so salt them with the row hash to avoid skew.
        salted_hash = windows.check[window_idx] ^ np.where(
            is_known_duplicate, row_hash[text_idx], 0
        ).view(np.uint64)
        yield _pack_by_bucket(
            _hash_range_index(salted_hash, n_buckets).astype(
                np.min_scalar_type(n_buckets)
            ),
            hash=windows.hash[window_idx].view(np.int64),
            check=(salted_hash >> 16).astype(np.int16),
            row_id=row_id[text_idx],
            row_hash=row_hash[text_idx],
            start=windows.start[window_idx].astype(np.int32),
            settled=is_known_duplicate,
        )


def _find_repeated_starts(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """For each row with repeats, return the ``starts`` at which windows from earlier documents first occur in it."""
    n_buckets = task_count(texts.sparkSession)
    by_hash = Window.partitionBy("hash", "check", "bucket")
    has_earlier_match = (F.count("*").over(by_hash) > 1) & (
        F.col("row_id") > F.min("row_id").over(by_hash)
    )
    pass_results = []
    with overriding(texts.sparkSession, _SHUFFLE_SETTINGS):
        for part in range(parts):
            repeated = (
                texts.mapInArrow(
                    partial(_emit_packed_windows, width, part, parts, n_buckets),
                    _PACKED_WINDOWS_SCHEMA,
                )
                .repartitionById(n_buckets, "bucket")
                .select("*", F.posexplode("hash"))
                .select(
                    "bucket",
                    *(F.get(name, "pos").alias(name) for name in _WINDOW_FIELDS),
                )
                .withColumn("repeated", F.col("settled") | has_earlier_match)
                .where("repeated")
            )
            pass_results.append(
                materialize(
                    repeated.groupBy(ROW_KEY).agg(
                        F.collect_set("start").alias("starts")
                    )
                )
            )
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(ROW_KEY)
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def _merge_repeated_windows(
    texts: pa.Array, starts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal word intervals and return each one's text index, start and stop."""
    affected_rows = np.flatnonzero(starts.is_valid())
    windows = _WordWindows(texts.take(affected_rows), width)
    starts, offsets = ragged.from_arrow(starts.take(affected_rows))
    is_repeated = np.zeros(len(windows.start), bool)
    is_repeated[
        windows.offsets[ragged.offsets_to_segment_ids(offsets)] + starts.to_numpy()
    ] = True

    # Propagate the flag from a window's first occurrence in a text to its later occurrences in that text.
    window_idx, first_idx = windows.grouped(np.arange(len(is_repeated)))
    is_first_in_text = ragged.run_start_mask(first_idx, windows.text[window_idx])
    is_repeated[window_idx] = is_repeated[window_idx[is_first_in_text]][
        np.cumsum(is_first_in_text) - 1
    ]

    text_idx = affected_rows[windows.text[is_repeated]]
    start = windows.start[is_repeated]
    is_interval_start = ragged.run_start_mask(text_idx) | (
        np.diff(start, prepend=0) > width
    )
    return (
        text_idx[is_interval_start],
        start[is_interval_start],
        start[np.roll(is_interval_start, -1)] + width,
    )


def _remove_intervals(
    texts: pa.Array, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Remove word intervals along with their trailing whitespace, and their leading whitespace at the end of a text."""
    data, offsets = strings.to_bytes(texts)
    in_word = np.append((data != 0x20) & ((data < 0x09) | (data > 0x0D)), False)
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word)
    word_ends = np.flatnonzero(np.roll(in_word, 1) & ~continues_word)
    word_offsets = np.searchsorted(word_starts, offsets)

    start_word = word_offsets[text_idx] + start
    stop_word = word_offsets[text_idx] + stop
    at_end = stop_word == word_offsets[text_idx + 1]
    byte_start = np.where(
        at_end,
        np.where(start > 0, word_ends[start_word - 1], offsets[text_idx]),
        word_starts[start_word],
    )
    byte_stop = np.where(
        at_end, offsets[text_idx + 1], word_starts.take(stop_word, mode="clip")
    )
    interval_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    remaining_bytes = np.delete(
        data, ragged.concat_ranges(byte_start, byte_stop - byte_start)
    )
    return record(
        text=strings.from_bytes(
            remaining_bytes,
            offsets
            - ragged.lengths_to_offsets(byte_stop - byte_start)[interval_offsets],
        ).cast(pa.string()),
        n_words=np.diff(word_offsets),
        n_removed=ragged.segment_sums(stop - start, interval_offsets),
        removed=ragged.to_arrow(record(start=start, stop=stop), interval_offsets),
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    passes: int = 2,
    output_col: str = "cleaned",
) -> DataFrame:
    """Add a struct column with the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word intervals.

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a document with a
    smaller id. Words are split on ASCII whitespace and compared without normalisation. Whitespace between
    the remaining words is preserved, so a text without repeats is returned unchanged.

    A null text is treated as empty, and a text shorter than a window is unchanged. Rows with the same id are
    not deduplicated against each other; a null id sorts last. Each input row produces one output row, and
    an empty input produces none. Other columns pass through, but an existing ``output_col`` is replaced.

    The hash space is split into ``passes`` ranges. Each pass reads all texts and then frees its shuffle
    files. More passes need less executor disk and give the same result.
    """
    texts = select_id_and_text(docs, id_col, text_col).select(*row_key(), "text")
    joined = join_decisions(
        docs, _find_repeated_starts(texts, window_words, passes), id_col, text_col
    )

    def remove_repeats(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return _remove_intervals(
            texts, *_merge_repeated_windows(texts, starts, window_words)
        )

    cleaned = map_texts(
        remove_repeats, _CLEANED_SCHEMA, F.col("row")[text_col], F.col("starts")
    )
    return joined.select(
        F.col("row").withField(output_col, cleaned).alias("row")
    ).select("row.*")
