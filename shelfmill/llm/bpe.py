"""Byte-level BPE encoding and decoding, vectorised as merge rounds over many words at once.

The symbols of all distinct pre-tokens in a chunk of texts are stored in one flat array. Each round ranks the
newly formed pairs by binary search over the sorted pair keys, then merges the lowest-ranked pair in every
word. Both encoding and decoding are map-only.

A word needs one round per distinct merge it contains. Long words are therefore first split wherever no merge
can join two adjacent bytes, which eliminates most of their rounds without changing the resulting tokens.
"""

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm import ragged, strings
from shelfmill.llm.pretokens import PreTokenizer
from shelfmill.llm.tasks import PORTION_BYTES, map_texts

_NO_MERGE = np.iinfo(np.int32).max
_UNRANKED = -1
_LONG_WORD_BYTES = 64


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model["type"] == "BPE" and is_byte_level and not any(unsupported_options)


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left, as for the pair ``aa`` in ``aaaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


class ByteBpe:
    """A tokenizer loaded from a ``tokenizers`` JSON file into arrays that are serialised with each task.

    Only byte-level BPE without a normaliser is supported; any other file raises ``ValueError``.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.split = PreTokenizer(added).split
        self._added_tokens = pa.array(list(added), pa.large_string())
        self._added_ids = np.array(list(added.values()), np.int32)
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        )

        id_to_bytes = {
            i: bytes(map(alphabet.get, token))
            for token, i in vocabulary.items()
            if token not in added
        }
        id_to_bytes |= {i: token.encode() for token, i in added.items()}
        # The next unused id is the word separator in flat arrays. It never merges and decodes to empty bytes.
        self._gap = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._gap + 1)], pa.large_binary()
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        merge_rank = np.full(self._gap, -1)
        merge_rank[self._merged] = np.arange(len(rules))
        if np.any(
            np.maximum(merge_rank[left_ids], merge_rank[right_ids])
            >= np.arange(len(rules))
        ):
            raise ValueError(f"{path} ranks a merge before one that makes its parts")
        keys = np.append(self._pair_keys(left_ids, right_ids), np.iinfo(np.int64).max)
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._key_ranks = order.astype(np.int32)
        token_bytes, offsets = strings.to_bytes(self._spellings)
        self._can_join = np.zeros((256, 256), bool)
        self._can_join[
            token_bytes[offsets[left_ids + 1] - 1], token_bytes[offsets[right_ids]]
        ] = True
        self._ids_of = strings.StringMemoizer(
            lambda words: ragged.to_arrow(*self.encode_words(words))
        )

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * (self._gap + 1) + right_ids

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys, inverse = strings.distinct(pa.array(self._pair_keys(left_ids, right_ids)))
        positions = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[positions] == keys, self._key_ranks[positions], _NO_MERGE
        ).take(inverse)

    def _merge_rounds(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to separator-terminated words.

        Each token is written at the position of its first symbol, and all other positions hold the separator.
        """
        tokens = np.full_like(symbols, self._gap)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.where(symbols == self._gap, _NO_MERGE, _UNRANKED).astype(np.int32)
        while len(symbols):
            unranked = np.flatnonzero(ranks[:-1] == _UNRANKED)
            ranks[unranked], ranks[-1] = (
                self._ranks(symbols[unranked], symbols[unranked + 1]),
                _NO_MERGE,
            )
            offsets = np.append(0, np.flatnonzero(symbols == self._gap) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )

            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            merge_idx = _drop_overlaps(np.flatnonzero((ranks == min_ranks) & is_active))
            symbols[merge_idx] = self._merged.take(ranks[merge_idx])
            ranks[merge_idx] = ranks[merge_idx - 1] = _UNRANKED
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
        return tokens

    def _independent_ends(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted split points: each word's end, plus positions in long words that no token can span."""
        lengths = np.diff(offsets)
        long_words = np.flatnonzero(lengths > _LONG_WORD_BYTES)
        candidates = ragged.concat_ranges(
            offsets[long_words] + 1, lengths[long_words] - 1
        )
        split_points = candidates[
            ~self._can_join[data[candidates - 1], data[candidates]]
        ]
        return np.insert(offsets, np.searchsorted(offsets, split_points), split_points)[
            1:
        ]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning the flat token ids and the offset of each pre-token's first id."""
        data, offsets = strings.to_bytes(words)
        symbols = self._byte_ids.take(data)
        added_token_idx = (
            pc.index_in(words, self._added_tokens).fill_null(-1).to_numpy()
        )
        added_words = np.flatnonzero(added_token_idx >= 0)
        symbols[
            ragged.concat_ranges(offsets[added_words], np.diff(offsets)[added_words])
        ] = self._gap
        symbols[offsets[added_words]] = self._added_ids[added_token_idx[added_words]]

        ends = self._independent_ends(data, offsets)
        tokens = self._merge_rounds(np.insert(symbols, ends, self._gap))
        positions = np.flatnonzero(tokens != self._gap)
        return tokens[positions], np.searchsorted(
            positions, offsets + np.searchsorted(ends, offsets, "right")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens, text_offsets = self.split(texts)
        words, inverse = strings.distinct(pre_tokens)
        ids, offsets = ragged.from_arrow(self._ids_of(words).take(inverse))
        return ragged.to_arrow(ids, offsets[text_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, list_offsets = ragged.from_arrow(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        data, offsets = strings.to_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > self._gap), self._gap, ids)
            )
        )
        spans = pairwise(offsets[list_offsets].tolist())
        return pa.array(
            [str(data[start:stop], "utf-8", "replace") for start, stop in spans],
            pa.string(),
        )


def encode(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col`` without truncation, replacing any existing column of that name.

    Special tokens are not inserted, but any that appear literally in a text are encoded as their ids. A null or
    empty text yields no ids. Every input row, including duplicates, yields one row. Other columns are not read.
    """
    return docs.withColumn(ids_col, map_texts(tokenizer.encode, "array<int>", text_col))


def decode(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, including special tokens, replacing any existing column of that name.

    A null or empty list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Every input row, including duplicates, yields one row. Other columns are not read.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _, offsets = ragged.from_arrow(batch)
            yield from (
                tokenizer.decode(batch[chunk])
                for chunk in ragged.iter_batch_slices(offsets, PORTION_BYTES // 4)
            )

    return df.withColumn(text_col, decode_ids(ids_col))
