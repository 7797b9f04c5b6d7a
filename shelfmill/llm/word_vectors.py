"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren et al., 2008).

Each word has a sparse random index vector with a few +1 and -1 entries. Its embedding is the sum of the index
vectors of its neighbours across the corpus, rotated one way for preceding words and the other way for
following words. Words in similar contexts therefore get similar vectors, in a single pass of additions.

Each of the most frequent words has a dedicated embedding row. Out-of-vocabulary words combine shared rows, as
in hash embeddings (Svenstrup et al., 2017): two selected by a hash of the whole word, and one by its suffix,
which is informative even for unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm import ragged, strings
from shelfmill.llm.tasks import iter_text_chunks
from shelfmill.llm.totals import iter_summed_blocks

_ENDING_ROWS, _HASH_ROWS = 2048, 1 << 15
_SHARED_ROWS = _ENDING_ROWS + 2 * _HASH_ROWS
_MAX_WORD_BYTES = 32
_INDEX_SIGNS = (1, -1, 1, -1)
_POOLING_BATCH_SIZE = 4096
_ROWS_PER_BLOCK = 256


def _lookup_embedding_rows(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary or suffix row, and the two hash rows used if it is out of vocabulary."""
    rows = pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    oov = np.flatnonzero(rows < 0)
    data, offsets = strings.to_bytes(words)
    lengths = np.minimum(np.diff(offsets)[oov], 2)
    suffixes = strings.read_uint64(data, offsets[oov + 1] - lengths, lengths)
    rows[oov] = len(vocabulary) + strings.mix64(suffixes) % _ENDING_ROWS
    hash_halves = strings.hash_strings(words).view(np.uint32).reshape(-1, 2).T
    return (
        rows,
        hash_halves % _HASH_ROWS
        + np.array([[0], [_HASH_ROWS]])
        + len(vocabulary)
        + _ENDING_ROWS,
    )


def _most_frequent_words(texts: DataFrame, size: int) -> pa.Array:
    """Return the ``size`` most frequent words of up to 32 bytes by exact count, breaking ties by byte order."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, counts = (
                strings.split_words(chunk["text"])[0].value_counts().flatten()
            )
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    counts = texts.select("text").mapInArrow(count_words, "word string, count long")
    totals = (
        counts.where(F.octet_length("word") <= _MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return (
        totals.orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()["word"]
        .combine_chunks()
    )


@dataclass(frozen=True)
class WordVectors:
    """A unit vector for each word in ``vocabulary``, followed by the shared rows for out-of-vocabulary words."""

    vocabulary: pa.Array
    vectors: np.ndarray

    def __post_init__(self) -> None:
        if len(self.vectors) != len(self.vocabulary) + _SHARED_ROWS:
            raise ValueError(
                "these word vectors have another layout of shared rows; fit them again"
            )

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the vector of each word, including out-of-vocabulary words."""
        rows, hash_rows = _lookup_embedding_rows(words, self.vocabulary)
        vectors = self.vectors.take(rows, axis=0)
        oov = np.flatnonzero(rows >= len(self.vocabulary))
        sums = (
            vectors[oov]
            + self.vectors[hash_rows[0, oov]]
            + self.vectors[hash_rows[1, oov]]
        )
        vectors[oov] = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-6)[:, None]
        return vectors

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean absolute difference of adjacent vectors, and log word count."""
        words, offsets = strings.split_words(texts)
        unique_words, word_ids = strings.distinct(words)
        embeddings = self.of_words(unique_words)
        vector_sums, diff_sums = np.zeros(
            (2, len(texts), self.vectors.shape[1]), np.float32
        )
        for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
                vectors = embeddings.take(
                    word_ids[start : min(start + _POOLING_BATCH_SIZE + 1, text_end)],
                    axis=0,
                )
                vector_sums[text_idx] += vectors[:_POOLING_BATCH_SIZE].sum(axis=0)
                diff_sums[text_idx] += np.abs(vectors[1:] - vectors[:-1]).sum(axis=0)
        n_words = np.diff(offsets).astype(np.float32)[:, None]
        return np.hstack(
            [
                vector_sums / np.maximum(n_words, 1),
                diff_sums / np.maximum(n_words - 1, 1),
                np.log1p(n_words),
            ]
        )


def fit_word_vectors(
    texts: DataFrame, vocabulary_size: int = 16_384, dimensions: int = 64
) -> WordVectors:
    """Fit word vectors on every word in the ``text`` column. Case and punctuation are preserved."""
    vocabulary = _most_frequent_words(texts, vocabulary_size)
    n_rows = len(vocabulary) + _SHARED_ROWS

    def accumulate_contexts(context_sums: np.ndarray, chunk: pa.RecordBatch) -> None:
        words, offsets = strings.split_words(chunk["text"])
        unique_words, word_ids = strings.distinct(words)
        (rows, hash_rows), word_hashes = _lookup_embedding_rows(
            unique_words, vocabulary
        ), strings.hash_strings(unique_words)
        nonzero_dims = [
            (strings.mix64(word_hashes + n) % dimensions).view(np.int64)
            for n in range(len(_INDEX_SIGNS))
        ]
        bigram_starts = ragged.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - 1, 0)
        )
        left_ids = word_ids[bigram_starts]
        right_ids = word_ids[bigram_starts + 1]
        for centres, neighbours, shift in (
            (left_ids, right_ids, 1),
            (right_ids, left_ids, -1),
        ):
            oov = np.flatnonzero(rows[centres] >= len(vocabulary))
            row_offsets = (
                np.concatenate([rows[centres], *hash_rows[:, centres[oov]]])
                * dimensions
            )
            context_ids = np.concatenate(
                [neighbours, neighbours[oov], neighbours[oov]], dtype=np.int64
            )
            for dims, sign in zip(nonzero_dims, _INDEX_SIGNS):
                np.add.at(
                    context_sums,
                    row_offsets + ((dims + shift) % dimensions)[context_ids],
                    sign,
                )

    # Each task emits a full table of partial sums, so coalesce to one partition per core.
    coalesced = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    vectors = np.zeros((n_rows, dimensions), np.float32)
    for start, sums in iter_summed_blocks(
        coalesced, accumulate_contexts, vectors.size, _ROWS_PER_BLOCK * dimensions
    ):
        # Take the signed square root so that the most frequent neighbours do not dominate.
        first_row = start // dimensions
        damped = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(-1, dimensions)
        vectors[first_row : first_row + len(damped)] = (
            damped / np.maximum(np.linalg.norm(damped, axis=1), 1)[:, None]
        )
    return WordVectors(vocabulary, vectors)
