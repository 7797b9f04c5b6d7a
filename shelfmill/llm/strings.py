"""Whole-array operations on the Arrow strings that a task receives."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmill.llm import ragged

# Entry n keeps the first n bytes of a little-endian 64-bit number.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of strings without nulls, not copied, and the offset of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings into which ``offsets`` cut UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words, and the offset of each text's first. ASCII white space divides words; ``lower`` folds A-Z."""
    parts, offsets = ragged.from_arrow(
        pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    )
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different strings, and for each given string its place among them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


class StringMemoizer:
    """A function of many different strings that remembers its first ``max_bytes`` of arguments and results.

    The words that a task meets first include the common ones, so nothing is ever evicted.
    """

    def __init__(
        self,
        function: Callable[[pa.Array], pa.Array | np.ndarray],
        max_bytes: int = 12 << 20,
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._known = None

    def _computed(self, strings: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"string": strings, "result": self._function(strings)})

    def __call__(self, strings: pa.Array) -> pa.Array:
        known = self._computed(strings[:0]) if self._known is None else self._known
        rows = pc.index_in(strings, known["string"]).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(rows < 0)
        rows[new] = len(known) + np.arange(len(new))
        known = pa.concat_batches([known, self._computed(strings.take(new))])
        if known.nbytes <= self._max_bytes:
            self._known = known
        return known["result"].take(rows)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ values >> 30) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    return values ^ values >> 31


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """The first ``lengths`` bytes, at most eight, from each start as an unsigned 64-bit number."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    at_every_byte = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return at_every_byte[starts] & _BYTE_MASKS.take(lengths, mode="clip")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string: the sum of its blocks of eight bytes, each scrambled with its place."""
    data, offsets = to_bytes(strings)

    def scrambled(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            read_uint64(data, starts, remaining) ^ remaining.view(np.uint64) * _GOLDEN
        )

    lengths = np.diff(offsets)
    totals = scrambled(offsets[:-1], lengths)
    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) >> 3
    blocks = ragged.lengths_to_offsets(n_more)
    starts = 8 * np.arange(1, blocks[-1] + 1) + np.repeat(
        offsets[longer] - 8 * blocks[:-1], n_more
    )
    totals[longer] += np.add.reduceat(
        scrambled(starts, np.repeat(offsets[longer + 1], n_more) - starts), blocks[:-1]
    )
    return totals
