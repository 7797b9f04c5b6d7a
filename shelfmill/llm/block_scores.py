"""Compute exact BM25 scores of a shard's documents for a block of queries, within a single task.

Frequent terms are scored with dense matrix multiplication and rare terms with scatter-adds. Which terms are
frequent varies between queries, mainly by language, so similar queries are clustered into groups that each
have their own matrix. A document is multiplied only with the matrix of its best-matching group. Terms it
shares with other queries are still accumulated, so grouping affects performance but not the scores.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmill.llm import ragged, strings
from shelfmill.llm.bm25 import bm25_weight

# Maximum number of documents per tile, and approximate number of weights per scatter-add batch.
TILE_TEXTS, _TILE_WEIGHTS = 256, 1 << 20
# Maximum number of a group's most frequent terms that are scored by matrix multiplication.
_MAX_DENSE_TERMS = 1280
# Cost of scatter-adding one weight, measured in matrix multiply-add operations.
_STEPS_PER_WEIGHT = 128
# A query joins a group if it contains at least a third of the group's typical terms.
_TYPICAL_TERMS = 96
_MAX_GROUPS = 8
_LEAST_GROUP = 32


class QueryBlock(NamedTuple):
    """An inverted index of ``size`` queries.

    ``askers`` concatenates the query ids for each term of the sorted ``vocabulary``, and ``n_askers`` holds
    the list lengths. The last term is a sentinel that no document contains.
    """

    size: int
    vocabulary: np.ndarray
    askers: np.ndarray
    n_askers: np.ndarray


def _to_binary_array(query_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each list of query ids into one binary value, so Arrow can copy it in bulk."""
    return strings.from_bytes(
        query_ids, query_ids.itemsize * ragged.lengths_to_offsets(lengths)
    )


def build_query_block(
    size: int, terms: np.ndarray, query_ids: np.ndarray, lengths: np.ndarray
) -> QueryBlock:
    """Build a block of ``size`` queries from unsorted per-term query id lists, merging lists of the same term."""
    order = np.argsort(terms, stable=True)
    query_ids = strings.to_bytes(_to_binary_array(query_ids, lengths).take(order))[
        0
    ].view(query_ids.dtype)
    terms = terms.take(order)
    lengths = lengths.take(order)
    starts = np.flatnonzero(ragged.run_start_mask(terms))
    lengths = ragged.narrow(
        np.append(np.add.reduceat(lengths, starts, dtype=np.uint32), 0)
    )
    return QueryBlock(
        size, np.append(terms[starts], np.iinfo(np.int64).max), query_ids, lengths
    )


def _top_count_indices(counts: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of up to ``limit`` counts greater than one, in descending order of count."""
    repeated = np.flatnonzero(counts > 1)
    return repeated[
        np.argsort(ragged.narrow(counts[repeated]), stable=True)[::-1][:limit]
    ]


def _build_term_query_matrix(
    queries: QueryBlock, offsets: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Build a boolean term-by-query incidence matrix for the vocabulary indices in ``terms``."""
    matrix = np.zeros((len(terms), queries.size), bool)
    for row, term in zip(matrix, terms.tolist()):
        row[queries.askers[offsets[term] : offsets[term + 1]]] = True
    return matrix


def _cluster_queries(query_terms: np.ndarray) -> Iterator[np.ndarray]:
    """Cluster queries (one per row) by term overlap, seeding each cluster with the most typical remaining query."""
    remaining = np.arange(len(query_terms))
    for _ in range(_MAX_GROUPS - 1):
        matrix = query_terms[remaining].astype(np.float32)
        counts = matrix.sum(axis=0)
        counts *= matrix[np.argmax(matrix @ counts / np.sqrt(1 + matrix.sum(axis=1)))]
        for _ in range(3):
            is_member = (
                3
                * matrix[
                    :, _top_count_indices(counts.astype(np.int64), _TYPICAL_TERMS)
                ].sum(axis=1)
                >= _TYPICAL_TERMS
            )
            counts = is_member @ matrix
        if (
            not _LEAST_GROUP
            <= np.count_nonzero(is_member)
            <= len(remaining) - _LEAST_GROUP
        ):
            break
        yield remaining[is_member]
        remaining = remaining[~is_member]
    yield remaining


class _QueryGroup:
    """The queries in a contiguous range of score ``columns``.

    ``asked`` is the term-by-query matrix of the group's most frequent ``terms``. Its leading rows are terms
    that are also frequent outside the group, and ``shared`` holds those rows for all columns. For each
    remaining row, ``other_askers`` lists the queries outside the group that contain the term.
    """

    def __init__(self, columns: slice, queries: QueryBlock, offsets: np.ndarray):
        is_member = np.append(
            (columns.start <= queries.askers) & (queries.askers < columns.stop), False
        )
        query_counts = np.add.reduceat(
            is_member, offsets[:-1], dtype=queries.n_askers.dtype
        )
        terms = _top_count_indices(query_counts, _MAX_DENSE_TERMS)
        size = columns.stop - columns.start
        # Queries tend to be longer than the documents they search, which contain a term about a quarter as often.
        n_saved = (
            query_counts[terms]
            / (4 * size)
            * (queries.n_askers[terms] - query_counts[terms])
        )
        is_shared = _STEPS_PER_WEIGHT * n_saved > queries.size - size
        self.columns = columns
        self.terms = terms[np.argsort(~is_shared, stable=True)]
        self.row_of, self.shares = (
            np.full(len(query_counts), len(terms), np.int16),
            query_counts[self.terms] / size,
        )
        self.row_of[self.terms] = np.arange(len(terms))

        matrix = _build_term_query_matrix(queries, offsets, self.terms)
        self.asked = matrix[:, columns].astype(np.float32)
        self.shared = matrix[: is_shared.sum()].astype(np.float32)
        matrix[:, columns] = matrix[: len(self.shared)] = False
        rows, other_ids = np.divmod(np.flatnonzero(matrix), queries.size)
        self.other_askers = _to_binary_array(
            other_ids.astype(queries.askers.dtype),
            np.bincount(rows, minlength=len(terms)),
        )


class BlockScorer:
    """Scores shards against a block of queries that is preprocessed once per task.

    ``column_of`` maps each query to its column in the score matrix.
    """

    def __init__(self, queries: QueryBlock):
        offsets = ragged.lengths_to_offsets(queries.n_askers)
        top_terms = _top_count_indices(queries.n_askers, _MAX_DENSE_TERMS)
        clusters = list(
            _cluster_queries(
                _build_term_query_matrix(queries, offsets, top_terms).T.copy()
            )
        )
        self.column_of = np.argsort(np.concatenate(clusters))
        self._queries = queries = queries._replace(
            askers=ragged.narrow(self.column_of)[queries.askers]
        )
        bounds = ragged.lengths_to_offsets(
            np.array([len(cluster) for cluster in clusters])
        ).tolist()
        self._groups = [
            _QueryGroup(slice(start, stop), queries, offsets)
            for start, stop in pairwise(bounds)
        ]

        # The full query list of each term, then, per group row, the queries its matrix products do not cover.
        parts = [
            _to_binary_array(queries.askers, queries.n_askers),
            *(group.other_askers for group in self._groups),
        ]
        self._lists = pa.concat_arrays(parts)
        self._first_lists = np.cumsum([len(part) for part in parts])
        self._list_sizes = ragged.narrow(
            np.diff(strings.to_bytes(self._lists)[1]) // queries.askers.itemsize
        )
        self._group_of = np.full(len(parts[0]), len(clusters), np.uint8)
        max_shares = np.zeros(len(parts[0]))
        for group_id, group in enumerate(self._groups):
            is_higher = group.shares > max_shares[group.terms]
            (
                self._group_of[group.terms[is_higher]],
                max_shares[group.terms[is_higher]],
            ) = (group_id, group.shares[is_higher])
        self._scores = np.empty((TILE_TEXTS, queries.size), np.float32)

    def _postings(
        self, doc_mask: np.ndarray, *index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document, vocabulary index and weight of each posting in ``doc_mask`` that matches a query."""
        terms, lengths, posting_docs, frequencies, idfs, length_norms = index
        term_ids = np.searchsorted(self._queries.vocabulary, terms)
        list_ids = np.repeat(np.arange(len(terms)), lengths)
        matches = np.flatnonzero(
            doc_mask.take(posting_docs)
            & (self._queries.vocabulary.take(term_ids) == terms).take(list_ids)
        )
        doc_ids = posting_docs.take(matches).astype(np.int64)
        matched_lists = list_ids.take(matches)
        return (
            doc_ids,
            term_ids.take(matched_lists),
            bm25_weight(
                idfs.take(matched_lists),
                frequencies.take(matches),
                length_norms.take(doc_ids),
            ),
        )

    def _add_singly(
        self,
        scores: np.ndarray,
        doc_ids: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add each weight to its document's score for every query in its list."""
        sizes = self._list_sizes.take(list_ids)
        doc_offsets = np.searchsorted(doc_ids, np.arange(len(scores) + 1))
        update_offsets = ragged.lengths_to_offsets(sizes)[doc_offsets]
        for batch in ragged.iter_batch_slices(update_offsets, _TILE_WEIGHTS):
            span = slice(doc_offsets[batch.start], doc_offsets[batch.stop])
            query_ids = strings.to_bytes(self._lists.take(list_ids[span]))[0].view(
                self._queries.askers.dtype
            )
            updates = np.repeat(weights[span], sizes[span])
            bounds = update_offsets[batch.start : batch.stop + 1]
            for doc_scores, (start, stop) in zip(
                scores[batch], pairwise((bounds - bounds[0]).tolist())
            ):
                np.add.at(doc_scores, query_ids[start:stop], updates[start:stop])

    def _tile(
        self,
        group_id: int,
        n_docs: int,
        doc_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score one tile from its postings, choosing the number of dense terms that minimises the estimated cost."""
        group = self._groups[group_id]
        scores = self._scores[:n_docs]
        rows = group.row_of.take(term_ids)
        n_shared = len(group.shared)
        n_saved = np.bincount(rows, minlength=len(group.terms) + 1)[:-1] * group.shares
        n_rows = n_shared + int(
            np.append(
                0, np.cumsum(_STEPS_PER_WEIGHT * n_saved[n_shared:] - n_docs)
            ).argmax()
        )
        dense_idx = np.flatnonzero(rows < n_rows)
        dense = np.zeros((n_docs, n_rows), np.float32)
        dense[doc_ids[dense_idx], rows[dense_idx]] = weights[dense_idx]
        np.matmul(dense, group.asked[:n_rows], out=scores[:, group.columns])
        for other_columns in slice(group.columns.start), slice(
            group.columns.stop, None
        ):
            np.matmul(
                dense[:, :n_shared],
                group.shared[:, other_columns],
                out=scores[:, other_columns],
            )
        self._add_singly(
            scores,
            doc_ids,
            np.where(rows < n_rows, self._first_lists[group_id] + rows, term_ids),
            weights,
        )
        return scores

    def tiles(
        self, doc_mask: np.ndarray, *index: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(document indices, scores)`` tiles for the shard's documents selected by ``doc_mask``.

        The scores have one row per document, in a buffer that the next tile overwrites. A tile holds documents
        of one group and of similar length, because fewer terms are worth scoring densely for short documents.
        """
        (doc_ids, term_ids, weights), length_norms, n_groups = (
            self._postings(doc_mask, *index),
            index[-1],
            len(self._groups),
        )
        votes = np.bincount(
            doc_ids * (n_groups + 1) + self._group_of.take(term_ids),
            minlength=len(doc_mask) * (n_groups + 1),
        )
        doc_groups = np.where(
            doc_mask, votes.reshape(len(doc_mask), -1)[:, :-1].argmax(axis=1), n_groups
        )
        sorted_docs = np.lexsort((-length_norms, doc_groups))
        doc_ids = ragged.narrow(np.argsort(sorted_docs)).take(doc_ids)
        order = np.argsort(doc_ids, stable=True)
        doc_offsets = ragged.lengths_to_offsets(
            np.bincount(doc_ids, minlength=len(sorted_docs))
        )
        for group_id, (start, stop) in enumerate(
            pairwise(np.searchsorted(doc_groups[sorted_docs], np.arange(n_groups + 1)))
        ):
            n_tiles = -(-(stop - start) // TILE_TEXTS)
            for tile_start, tile_stop in pairwise(
                start + np.arange(n_tiles + 1) * (stop - start) // max(n_tiles, 1)
            ):
                posting_idx = order[doc_offsets[tile_start] : doc_offsets[tile_stop]]
                postings = (
                    doc_ids.take(posting_idx) - tile_start,
                    term_ids.take(posting_idx),
                    weights.take(posting_idx),
                )
                yield sorted_docs[tile_start:tile_stop], self._tile(
                    group_id, tile_stop - tile_start, *postings
                )
