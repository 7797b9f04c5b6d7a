"""Exact BM25 search over a sharded corpus, using one block of its documents at a time as queries.

Document ids are consecutive across shards. A match is packed into one integer, with the score in the high bits
and the inverted document id in the low bits, so larger matches have higher scores and ties go to the smaller id.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmill.llm import ragged
from shelfmill.llm.block_scores import (
    TILE_TEXTS,
    QueryBlock,
    BlockScorer,
    build_query_block,
)
from shelfmill.llm.bm25 import CorpusStatistics, Postings, hash_words
from shelfmill.scratch import materialize, temporary_scratch, temporary_table
from shelfmill.session import overriding

_POSTING_COLUMNS = [
    "terms",
    "lengths",
    "holders",
    "frequencies",
    "rarities",
    "dampings",
]
POSTING_LISTS_SCHEMA = ", ".join(f"{name} binary" for name in _POSTING_COLUMNS)

_MAX_DOCUMENT_ID = (1 << 32) - 1
# A (term, query) pair is packed into one integer: term in the high bits, query index in its block in the low bits.
_QUERY_BITS = 19
_FAN_IN = 16

# With one file per shard and no limit on partition size, a scan distributes the shards evenly across cores.
FILE_PER_SHARD_CONF = {"spark.sql.files.maxRecordsPerFile": 1}
_EVEN_SCAN_CONF = {"spark.sql.files.maxPartitionBytes": 1 << 50}


def _serialize_arrays(*arrays: np.ndarray) -> dict[str, bytes]:
    return {
        name: array.tobytes() + array.dtype.char.encode()
        for name, array in zip(_POSTING_COLUMNS, arrays)
    }


def _deserialize_array(serialized: pa.BinaryScalar) -> np.ndarray:
    data = serialized.as_py()
    return np.frombuffer(memoryview(data)[:-1], chr(data[-1]))


def build_posting_lists(texts: pa.Array, corpus: CorpusStatistics) -> dict[str, bytes]:
    """Build a shard's inverted index as a ``POSTING_LISTS_SCHEMA`` row. Each value is array bytes plus a dtype code.

    The components of the BM25 weights are stored because they take far less space than the weights themselves.
    """
    postings = Postings(*hash_words(texts))
    starts = np.flatnonzero(ragged.run_start_mask(postings.term))
    return _serialize_arrays(
        postings.term[starts],
        *map(
            ragged.narrow,
            (
                np.diff(starts, append=len(postings.term)),
                postings.text,
                postings.frequency,
            ),
        ),
        corpus.rarity(postings.slot[starts]).astype(np.float32),
        corpus.damping(postings.text_lengths).astype(np.float32),
    )


def _prune_posting_lists(keep_mask: np.ndarray, *index: np.ndarray) -> dict[str, bytes]:
    """Filter a shard's posting lists to the documents in ``keep_mask``, preserving document ids."""
    terms, lengths, doc_ids, frequencies, idfs, length_norms = index
    kept = keep_mask.take(doc_ids)
    lengths = ragged.narrow(
        np.diff(ragged.lengths_to_offsets(kept)[ragged.lengths_to_offsets(lengths)])
    )
    term_idx = np.flatnonzero(lengths)
    kept = np.flatnonzero(kept)
    return _serialize_arrays(
        terms[term_idx],
        lengths[term_idx],
        doc_ids[kept],
        frequencies[kept],
        idfs[term_idx],
        length_norms,
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's ``shard`` id followed by the deserialized arrays in its remaining columns."""
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            yield shard, *(
                _deserialize_array(column[row]) for column in batch.columns[1:]
            )


def _top_k_matches(matches: list[np.ndarray], depth: int) -> np.ndarray:
    combined = np.hstack(matches)
    combined.partition(-depth)
    return combined[:, -depth:]


def _merged(matches: list[np.ndarray], depth: int) -> np.ndarray:
    """Merge per-partition top matches, one row per query, into at most ``depth`` top matches per query.

    A partition may have unreported matches below its lowest reported one, so each merged row is cut off at the
    highest such bound and padded with that match.
    """
    cutoffs = np.max([part.min(axis=1) for part in matches], axis=0)
    return np.maximum(
        _top_k_matches(matches, min(depth, sum(part.shape[1] for part in matches))),
        cutoffs[:, None],
    )


class _TopKCollector:
    """Tracks each query's running top matches. A score below ``depth`` earlier ones is skipped without ranking."""

    def __init__(self, n_queries: int, depth: int):
        self._depth = depth
        self._matches = np.full((n_queries, 2 * depth + TILE_TEXTS), -1)
        self._n_matches = np.zeros(n_queries, np.int64)
        self._least = np.zeros(n_queries, np.int32)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Add a tile of scores, with one row per document in ``doc_ids``."""
        score_bits = scores.view(np.int32)
        if len(score_bits) > self._depth and not self._n_matches.any():
            self._least = np.partition(score_bits.T.copy(), -self._depth)[
                :, -self._depth
            ].copy()
        hits = np.flatnonzero(score_bits >= self._least)
        doc_idx = hits // len(self._least)
        query = hits - doc_idx * len(self._least)
        n_new = np.bincount(query, minlength=len(self._least))
        order = np.argsort(ragged.narrow(query), stable=True)
        matches = (
            score_bits.take(hits).astype(np.int64) << 32
            | _MAX_DOCUMENT_ID - doc_ids[doc_idx]
        )
        self._matches[query[order], ragged.concat_ranges(self._n_matches, n_new)] = (
            matches[order]
        )
        self._n_matches += n_new

        full_rows = np.flatnonzero(self._n_matches > 2 * self._depth)
        top_k = _top_k_matches(
            [self._matches[full_rows, : self._n_matches.max(initial=self._depth)]],
            self._depth,
        )
        (
            self._matches[full_rows, : self._depth],
            self._matches[full_rows, self._depth :],
        ) = (top_k, -1)
        self._n_matches[full_rows], self._least[full_rows] = (
            self._depth,
            top_k[:, 0] >> 32,
        )

    def best(self) -> np.ndarray:
        """Return the top ``depth`` matches for each query, padded with -1."""
        return _top_k_matches([self._matches[:, : 2 * self._depth]], self._depth)


class ShardedIndex:
    """An inverted index stored as a table of ``shard`` and the ``POSTING_LISTS_SCHEMA`` columns.

    Shard ``n`` holds the document ids from ``shard_offsets[n]`` up to, but excluding, ``shard_offsets[n + 1]``.
    """

    def __init__(self, shards: DataFrame, shard_offsets: np.ndarray):
        if shard_offsets[-1] > _MAX_DOCUMENT_ID:
            raise ValueError("documents are numbered with 32 bits")
        self._shards, self._firsts = shards, shard_offsets
        self._n_tasks = min(
            shards.sparkSession.sparkContext.defaultParallelism, len(shard_offsets) - 1
        )
        self._skew, self._own_table = 1, ExitStack()

    def keep_only(self, keep_mask: np.ndarray) -> None:
        """Switch to a pruned copy of the index. All later seeds and candidates must be in ``keep_mask``."""
        spark = self._shards.sparkSession
        offsets = self._firsts
        broadcast = spark.sparkContext.broadcast(np.packbits(keep_mask))

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            is_kept = np.unpackbits(broadcast.value).view(bool)
            for shard, *index in _shards(batches):
                posting_lists = _prune_posting_lists(
                    is_kept[offsets[shard] : offsets[shard + 1]], *index
                )
                yield pa.RecordBatch.from_pylist([{"shard": shard, **posting_lists}])

        pruned = self._shards.select("shard", *_POSTING_COLUMNS).mapInArrow(
            prune, f"shard long, {POSTING_LISTS_SCHEMA}"
        )
        # Delete the previous copy as soon as the new one is written.
        with self._own_table.pop_all(), overriding(
            spark, FILE_PER_SHARD_CONF | _EVEN_SCAN_CONF
        ):
            self._shards = self._own_table.enter_context(temporary_table(pruned))
        broadcast.destroy()

    def close(self) -> None:
        """Delete the temporary table created by the last call to ``keep_only``."""
        self._own_table.close()

    def _queries(self, seeds: np.ndarray) -> QueryBlock:
        if len(seeds) > 1 << _QUERY_BITS:
            raise ValueError(
                f"the seeds of one search are numbered with {_QUERY_BITS} bits"
            )
        offsets = self._firsts

        def get_seed_terms(
            shard: int, terms: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray
        ) -> np.ndarray:
            start, end = offsets[shard : shard + 2]
            shard_queries = np.flatnonzero((start <= seeds) & (seeds < end))
            doc_to_query = np.full(end - start, -1)
            doc_to_query[seeds[shard_queries] - start] = shard_queries
            seed_postings = np.flatnonzero((doc_to_query >= 0).take(doc_ids))
            query_terms = terms[
                np.searchsorted(
                    ragged.lengths_to_offsets(lengths), seed_postings, "right"
                )
                - 1
            ]
            return query_terms << _QUERY_BITS | doc_to_query[doc_ids[seed_postings]]

        def index_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = np.concatenate(
                [np.empty(0, np.int64), *starmap(get_seed_terms, _shards(batches))]
            )
            pairs.sort()
            terms = pairs >> _QUERY_BITS
            query_ids = ragged.narrow(pairs & (1 << _QUERY_BITS) - 1)
            starts = np.flatnonzero(ragged.run_start_mask(terms))
            lengths = ragged.narrow(np.diff(starts, append=len(terms)))
            yield pa.RecordBatch.from_pylist(
                [_serialize_arrays(terms[starts], lengths, query_ids)]
            )

        postings = self._shards.select("shard", "terms", "lengths", "holders").coalesce(
            self._n_tasks
        )
        with overriding(postings.sparkSession, _EVEN_SCAN_CONF):
            table = postings.mapInArrow(
                index_seeds, "terms binary, lengths binary, holders binary"
            ).toArrow()
        terms, query_counts, query_ids = (
            np.concatenate([_deserialize_array(blob) for blob in column])
            for column in table.columns
        )
        del table
        return build_query_block(len(seeds), terms, query_ids, query_counts)

    def _search(
        self, seeds: np.ndarray, candidate_mask: np.ndarray, depth: int, skew: int
    ) -> list[np.ndarray]:
        """Search all shards for the top matches of each seed.

        Each task returns ``skew`` times an even share of ``depth``, plus a margin of four standard deviations.
        """
        offsets = self._firsts
        n_tasks = self._n_tasks
        sc = self._shards.sparkSession.sparkContext
        broadcast = sc.broadcast(
            (tuple(self._queries(seeds)), np.packbits(candidate_mask))
        )

        def get_task_depth(n_partitions: int) -> int:
            expected = skew * depth / n_partitions
            return min(depth, math.ceil(expected + 4 * math.sqrt(expected + 1)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = BlockScorer(QueryBlock(*broadcast.value[0]))
            is_candidate = np.unpackbits(broadcast.value[1]).view(bool)
            collector = _TopKCollector(len(seeds), get_task_depth(n_tasks))
            for shard, *index in _shards(batches):
                shard_mask = is_candidate[offsets[shard] : offsets[shard + 1]]
                if shard_mask.any():
                    for local_doc_ids, scores in scorer.tiles(shard_mask, *index):
                        collector.add(scores, offsets[shard] + local_doc_ids)
            yield pa.record_batch(
                {"matches": [collector.best()[scorer.column_of].tobytes()]}
            )

        def deserialize_matches(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
            return [
                np.frombuffer(blob.as_buffer(), np.int64).reshape(len(seeds), -1)
                for blob in rows["matches"]
            ]

        def merge(
            task_depth: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            top_k = []
            for batch in batches:
                top_k = [_merged(top_k + deserialize_matches(batch), task_depth)]
            yield from (
                pa.record_batch({"matches": [matches.tobytes()]}) for matches in top_k
            )

        results = (
            self._shards.select("shard", *_POSTING_COLUMNS)
            .coalesce(n_tasks)
            .mapInArrow(search, "matches binary")
        )
        n_partitions = n_tasks
        # Tree-merge task results through temporary files, because shuffle files would accumulate across searches.
        with temporary_scratch(), overriding(results.sparkSession, _EVEN_SCAN_CONF):
            while n_partitions > _FAN_IN:
                n_partitions = -(-n_partitions // _FAN_IN)
                materialized = materialize(results).coalesce(n_partitions)
                results = materialized.mapInArrow(
                    partial(merge, get_task_depth(n_partitions)), results.schema
                )
            ranked = _merged(deserialize_matches(results.toArrow()), depth)
        broadcast.destroy()
        ranked.sort()
        is_valid = ranked >= 0
        is_valid[:, 1:] &= ranked[:, 1:] != ranked[:, :-1]
        return [
            _MAX_DOCUMENT_ID - (matches[mask][::-1] & _MAX_DOCUMENT_ID)
            for matches, mask in zip(ranked, is_valid)
        ]

    def neighbours(
        self, seeds: np.ndarray, candidate_mask: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return the top ``depth`` documents in ``candidate_mask`` for each of the distinct ``seeds``, best first.

        At most one list in eight is truncated, which happens when the top matches are heavily skewed towards one
        task. No list skips a higher-ranked document.
        """
        results = self._search(seeds, candidate_mask, depth, self._skew)
        expected_len = min(depth, np.count_nonzero(candidate_mask))
        truncated = [
            i for i, ranked in enumerate(results) if len(ranked) < expected_len
        ]
        if 8 * len(truncated) > len(seeds):
            # Allow for more skew in later searches, so only a few ever need a retry.
            self._skew *= 2
            for i, ranked in zip(
                truncated,
                self._search(
                    seeds[truncated], candidate_mask, depth, skew=self._n_tasks
                ),
            ):
                results[i] = ranked
        return results
