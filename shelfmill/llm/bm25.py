"""BM25 retrieval over a single shard, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfmill.llm import ragged, strings

# Document frequencies are counted per term hash bucket, so the table has a fixed size.
TERM_HASH_BUCKETS = 1 << 20

# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75

# A posting is packed into one integer: the term hash in the high bits, and the document's index within its
# chunk or shard in the low bits.
_TEXT_BITS = 20


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the offset of each text's first word."""
    words, offsets = strings.split_words(texts, lower=True)
    return strings.hash_strings(words), offsets


class Postings:
    """Parallel ``term``, ``text`` and ``frequency`` arrays, sorted by term. Terms are hashed words."""

    MAX_TEXTS = 1 << _TEXT_BITS

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        occurrences = (
            hashes >> _TEXT_BITS << _TEXT_BITS
            | ragged.offsets_to_segment_ids(offsets).view(np.uint64)
        )
        postings, self.frequency = np.unique(occurrences, return_counts=True)
        self.term = (postings >> _TEXT_BITS).view(np.int64)
        self.text = (postings & self.MAX_TEXTS - 1).view(np.int64)
        self.text_lengths = np.diff(offsets)

    @property
    def slot(self) -> np.ndarray:
        """The hash bucket of each posting's term in the document frequency table."""
        return self.term & TERM_HASH_BUCKETS - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide document count, word count and document frequency per term hash bucket."""

    n_documents: int
    n_words: int
    document_frequency: np.ndarray

    def rarity(self, buckets: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of the given term hash buckets."""
        doc_freq = np.minimum(self.document_frequency[buckets], self.n_documents)
        return np.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 length normalisation for documents with the given word counts.

        This is the term frequency at which a term reaches half its maximum weight.
        """
        return _K1 * (
            1 - _B + _B * doc_lengths * self.n_documents / max(self.n_words, 1)
        )

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's score for a query containing the term."""
        length_norms = self.damping(postings.text_lengths)
        return bm25_weight(
            self.rarity(postings.slot), postings.frequency, length_norms[postings.text]
        )


def bm25_weight(
    idf: np.ndarray, term_freq: np.ndarray, length_norm: np.ndarray
) -> np.ndarray:
    """Compute BM25 posting weights from IDF, term frequency and document length normalisation."""
    return idf * term_freq * (_K1 + 1) / (term_freq + length_norm)


class InvertedIndex:
    """Posting lists for a shard's documents, any of which can be used as a query against the others.

    A list covering at least 1/16 of the documents is stored as a dense row of weights, which is much faster to sum.
    """

    def __init__(self, texts: pa.Array, corpus: CorpusStatistics):
        postings = Postings(*hash_words(texts))
        self._text = postings.text
        self._weight = corpus.weights(postings)
        self._offsets = np.flatnonzero(
            np.append(ragged.run_start_mask(postings.term), True)
        )
        self._lengths, list_ids = np.diff(self._offsets), ragged.offsets_to_segment_ids(
            self._offsets
        )

        is_dense = 16 * self._lengths >= len(texts)
        dense_idx = np.flatnonzero(is_dense[list_ids])
        rows = (np.cumsum(is_dense) - 1)[list_ids[dense_idx]]
        self._dense = np.zeros((np.count_nonzero(is_dense), len(texts)), np.float32)
        self._dense[rows, self._text[dense_idx]] = self._weight[dense_idx]
        # Skip terms that occur in only one document, since they cannot match any other.
        sparse_idx = np.flatnonzero((~is_dense & (self._lengths > 1))[list_ids])
        self._rows_of = _group_by_text(rows, self._text[dense_idx], len(texts))
        self._lists_of = _group_by_text(
            list_ids[sparse_idx], self._text[sparse_idx], len(texts)
        )

    def scores(self, query_idx: int) -> np.ndarray:
        """Return the BM25 score of every other document for the distinct terms of document ``query_idx``."""
        list_ids = self._lists_of[query_idx]
        dense_scores = self._dense[self._rows_of[query_idx]].sum(axis=0)
        posting_idx = ragged.concat_ranges(
            self._offsets[list_ids], self._lengths[list_ids]
        )
        return dense_scores + np.bincount(
            self._text[posting_idx], self._weight[posting_idx], len(dense_scores)
        )


def _group_by_text(
    values: np.ndarray, doc_ids: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    order = np.argsort(doc_ids.astype(np.min_scalar_type(n_docs)), stable=True)
    return np.split(
        values[order], np.cumsum(np.bincount(doc_ids, minlength=n_docs))[:-1]
    )
