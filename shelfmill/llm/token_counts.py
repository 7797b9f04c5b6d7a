"""Exact token counts using a two-tier lookup during the scan.

The first tier is a broadcast hash table with the token counts of the corpus's frequent pre-tokens. Misses
fall back to the Python worker's cache, and only cache misses are encoded. No shuffle is needed.
"""

from collections.abc import Callable
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmill.llm import ragged, strings
from shelfmill.llm.bpe import ByteBpe
from shelfmill.llm.frequent import find_frequent_strings
from shelfmill.llm.tasks import map_texts, broadcast_per_worker
from shelfmill.llm.texts import sanitize_text

_KEY_BYTES = 15
_MAX_CACHED_TOKEN_BYTES = 64


def _encode_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and length into two integers, giving an exact key rather than a hash."""
    data, offsets = strings.to_bytes(pre_tokens)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    tail = strings.read_uint64(data, starts + 8, lengths - 8) << 8 | lengths.view(
        np.uint64
    )
    return strings.read_uint64(data, starts, lengths), tail


def _initial_slots(heads: np.ndarray, tails: np.ndarray, n_slots: int) -> np.ndarray:
    return (strings.mix64(heads + 31 * tails) & n_slots - 1).view(np.int64)


def _build_hash_table(pre_tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Build an open-addressing table, at most half full, with 17 bytes per slot. A count of 0 marks a free slot."""
    table = np.zeros(
        2 << max(len(counts) - 1, 0).bit_length(),
        [("head", "u8"), ("tail", "u8"), ("count", "u1")],
    )
    entries = np.rec.fromarrays([*_encode_keys(pre_tokens), counts], dtype=table.dtype)
    slots = _initial_slots(entries["head"], entries["tail"], len(table))
    while len(entries):
        is_free = table["count"][slots] == 0
        table[slots[is_free]] = entries[is_free]
        collided = table[slots] != entries
        entries = entries[collided]
        slots = (slots[collided] + 1) % len(table)
    return table


def _lookup_counts(table: np.ndarray, pre_tokens: pa.Array) -> np.ndarray:
    """Return the stored token count of each pre-token, or 0 on a miss."""
    heads, tails = _encode_keys(pre_tokens)
    counts = np.zeros(len(heads), np.int64)
    pending = np.arange(len(heads))
    slots = _initial_slots(heads, tails, len(table))
    while len(pending):
        entries = table.take(slots, mode="wrap")
        is_hit = (entries["head"] == heads[pending]) & (
            entries["tail"] == tails[pending]
        )
        counts[pending] = entries["count"] * is_hit
        collisions = np.flatnonzero(~is_hit & (entries["count"] > 0))
        pending = pending[collisions]
        slots = slots[collisions] + 1
    return counts


def _count_with_cache(
    cache: dict, capacity: int, words: pa.Array, count_fn: Callable
) -> np.ndarray:
    """Return the token counts of distinct pre-tokens, encoding only cache misses. The cache is cleared when full."""
    keys = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    counts = np.fromiter(map(cache.get, keys, repeat(0)), np.int64, len(keys))
    misses = np.flatnonzero(counts == 0)
    counts[misses] = count_fn(words.take(misses))
    if len(cache) + len(misses) > capacity:
        cache.clear()
    to_cache = misses[:capacity]
    is_short = np.diff(strings.to_bytes(words)[1])[to_cache] <= _MAX_CACHED_TOKEN_BYTES
    cache.update(compress(zip(keys[to_cache], counts[to_cache].tolist()), is_short))
    return counts


def find_frequent_pre_tokens(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text", size: int = 1 << 17
) -> pa.Array:
    """Return up to ``size`` frequent pre-tokens across all documents, for the lookup table of ``count_tokens``."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    return find_frequent_strings(
        texts, lambda chunk: tokenizer.split(chunk)[0], size, _KEY_BYTES
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    frequent_pre_tokens: pa.Array,
    text_col: str = "text",
    count_col: str = "n_tokens",
    cache_size: int = 1 << 19,
) -> DataFrame:
    """Add the token count of each full text as ``count_col``, replacing any existing column of that name.

    ``frequent_pre_tokens`` comes from ``find_frequent_pre_tokens``, run on this corpus or an earlier one; at
    its default size the broadcast table takes 4.5 MB. Each worker caches up to ``cache_size`` other
    pre-tokens. Both affect only performance: the count always matches ``bpe.encode``.

    A null or empty text has 0 tokens. Each input row, including duplicates, produces one output row, and an
    empty input produces none. Other columns are not read.
    """

    def encoded_lengths(words: pa.Array) -> np.ndarray:
        return np.diff(tokenizer.encode_words(words)[1])

    table = _build_hash_table(frequent_pre_tokens, encoded_lengths(frequent_pre_tokens))
    get_table_and_cache = broadcast_per_worker(
        docs.sparkSession, lambda shared_table: (shared_table, {}), table
    )

    def token_count(texts: pa.Array) -> pa.Array:
        shared_table, cache = get_table_and_cache()
        pre_tokens, offsets = tokenizer.split(texts)
        counts = _lookup_counts(shared_table, pre_tokens)
        misses = np.flatnonzero(counts == 0)
        words, word_ids = strings.distinct(pre_tokens.take(misses))
        counts[misses] = _count_with_cache(cache, cache_size, words, encoded_lengths)[
            word_ids
        ]
        return pa.array(ragged.segment_sums(counts, offsets))

    return docs.withColumn(count_col, map_texts(token_count, "long", text_col))
