"""Test sequence packing against the tokenizers library, and retrieval against a reference BM25 implementation."""

import math
import random
import zlib
from collections import Counter
from contextlib import closing
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shelfmill import storage
from shelfmill.llm import block_scores, chains, packing, retrieval
from shelfmill.llm.bm25 import (
    TERM_HASH_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
    hash_words,
)
from shelfmill.llm.packing import pack_with_neighbours, pad_sequences, explode_pieces
from shelfmill.llm.retrieval import (
    POSTING_LISTS_SCHEMA,
    ShardedIndex,
    build_posting_lists,
)
from shelfmill.scratch import materialize
from tests.llm.corpus import as_multiset, documents, generate_text, words
from tests.support import make_df


def test_every_token_is_packed_exactly_once(spark, tokenizer, ids_of, rows):
    sequences = pack_with_neighbours(
        documents(spark, rows), tokenizer, end_id=1, window=128, shard_bytes=50_000
    )
    packed_tokens = Counter()
    sequence_lengths = Counter()
    for piece in sorted(
        explode_pieces(sequences).collect(), key=lambda piece: piece.offset
    ):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )

    encoded_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert all(
        length == 128 or length < 128 and sequence_id + 1 not in sequence_lengths
        for sequence_id, length in sequence_lengths.items()
    )


def test_packs_documents_by_topic_regardless_of_partitioning(spark, tokenizer):
    rng = random.Random(0)
    topics = [
        [f"{name}{n}" for n in range(20)] for name in ("ant", "bee", "cat", "dog")
    ]
    docs = documents(
        spark, [(n, " the ".join(rng.choices(topics[n % 4], k=12))) for n in range(120)]
    )
    sequences = pack_with_neighbours(docs, tokenizer, end_id=1, window=200).collect()
    mixed_sequences = [
        row for row in sequences if len({piece.doc_id % 4 for piece in row.pieces}) > 1
    ]
    assert len(sequences) > 20 and len(mixed_sequences) <= 3
    assert sorted(
        pack_with_neighbours(docs.repartition(3), tokenizer, 1, window=200).collect()
    ) == sorted(sequences)


def test_duplicate_rows_do_not_skew_shard_sizes(spark, tokenizer):
    docs = documents(spark, [(7, "x" * 244)] * 400)
    pieces = explode_pieces(
        pack_with_neighbours(docs, tokenizer, end_id=1, shard_bytes=25_000)
    ).where("start = 0")
    shard_sizes = as_multiset(pieces.selectExpr("shiftright(sequence_id, 32)"))
    assert (
        shard_sizes.total() == 400
        and len(shard_sizes) == 8
        and max(shard_sizes.values()) < 80
    )


def test_bm25_scores_use_global_corpus_statistics():
    corpus = [generate_text(n, 5 + 3 * n) for n in range(20)] + [""]
    term_freqs = [Counter(words(text)) for text in corpus]
    n_words = sum(map(Counter.total, term_freqs))
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    hashed_doc_freqs = np.bincount(
        Postings(*hash_words(pa.array(corpus))).slot, minlength=TERM_HASH_BUCKETS
    )
    index = InvertedIndex(
        pa.array(corpus[10:]), CorpusStatistics(21, n_words, hashed_doc_freqs)
    )

    def term_weight(word, tf):
        idf = math.log(1 + (21 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        return (
            idf
            * tf[word]
            * 2.2
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() * 21 / n_words))
        )

    assert index.scores(0)[1:] == pytest.approx(
        [
            sum(term_weight(word, tf) for word in term_freqs[10])
            for tf in term_freqs[11:]
        ]
    )


def reference_bm25_scores(texts):
    """Compute BM25 for every pair of texts. Words in the same hash bucket share a document frequency."""
    term_freqs = [Counter(words(text)) for text in texts]
    mean_length = sum(map(Counter.total, term_freqs)) / len(term_freqs)
    terms = [word for tf in term_freqs for word in tf]
    postings = Postings(*hash_words(pa.array(terms)))
    doc_freqs = {
        terms[n]: count
        for n, count in zip(postings.text, np.bincount(postings.slot)[postings.slot])
    }

    def term_weight(word, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return (
            idf
            * tf[word]
            * 2.2
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    return np.array(
        [
            [
                sum(term_weight(word, tf) for word in query.keys() & tf)
                for tf in term_freqs
            ]
            for query in term_freqs
        ]
    )


def test_seed_is_followed_by_nearest_neighbour_across_shards(spark, tokenizer):
    texts = [
        " ".join([f"pair{n // 2}", *(f"own{n}x{k}" for k in range(12))])
        for n in range(80)
    ]
    scores = reference_bm25_scores(texts)
    np.fill_diagonal(scores, -1)
    docs = documents(spark, list(enumerate(texts)))
    sequences = pack_with_neighbours(
        docs, tokenizer, end_id=1, window=160, shard_bytes=4000
    ).collect()
    windows = [
        [piece.doc_id for piece in row.pieces]
        for row in sequences
        if len(row.pieces) > 1
    ]
    # Only the earlier document of a pair can select the other, and only if that one is still unassigned.
    assert (
        sum(scores[seed].argmax() == second for seed, second, *_ in windows)
        >= len(windows) / 3
    )
    repartitioned_sequences = pack_with_neighbours(
        docs.repartition(3), tokenizer, end_id=1, window=160, shard_bytes=4000
    )
    assert sorted(repartitioned_sequences.collect()) == sorted(sequences)


def test_sharded_search_matches_brute_force(spark):
    texts = ["", *(generate_text(n, 5 + n) for n in range(119))]
    postings = Postings(*hash_words(pa.array(texts)))
    shard_offsets = np.array([0, 1, *range(10, 121, 10)])
    corpus_stats = CorpusStatistics(
        120,
        postings.text_lengths.sum(),
        np.bincount(postings.slot, minlength=TERM_HASH_BUCKETS),
    )
    posting_lists = [
        build_posting_lists(pa.array(texts[start:end]), corpus_stats)
        for start, end in pairwise(shard_offsets)
    ]
    shards = make_df(
        spark,
        [(n, *fields.values()) for n, fields in enumerate(posting_lists)],
        f"shard long, {POSTING_LISTS_SCHEMA}",
    )
    seeds = np.arange(120)[::-1]
    eligible = np.arange(120) % 7 != 3
    results = ShardedIndex(shards.repartition(3), shard_offsets).neighbours(
        seeds, eligible, depth=5
    )
    for scores, top_k in zip(reference_bm25_scores(texts)[seeds], results, strict=True):
        assert eligible[top_k].all() and len(set(top_k)) == 5
        assert scores[top_k] == pytest.approx(
            np.sort(scores[eligible])[::-1][:5], rel=1e-5
        )


def make_index_shards(spark, texts, shard_offsets):
    postings = Postings(*hash_words(pa.array(texts)))
    doc_freqs = np.bincount(postings.slot, minlength=TERM_HASH_BUCKETS)
    corpus_stats = CorpusStatistics(len(texts), postings.text_lengths.sum(), doc_freqs)
    posting_lists = [
        build_posting_lists(pa.array(texts[start:end]), corpus_stats)
        for start, end in pairwise(shard_offsets)
    ]
    rows = [(n, n, *fields.values()) for n, fields in enumerate(posting_lists)]
    return make_df(
        spark, rows, f"task int, shard long, {POSTING_LISTS_SCHEMA}"
    ).repartitionById(len(rows), "task")


def test_search_with_few_tasks_merges_partial_top_k_without_materializing(
    spark, monkeypatch
):
    texts = [generate_text(n, 20) for n in range(240)]
    shard_offsets = np.arange(0, 241, 60)
    original_merge = retrieval._merged
    widths = []

    def record_widths_and_merge(matches, depth):
        widths.extend(task_matches.shape[1] for task_matches in matches)
        return original_merge(matches, depth)

    monkeypatch.setattr(retrieval, "_merged", record_widths_and_merge)
    monkeypatch.setattr(
        retrieval,
        "materialize",
        lambda df: pytest.fail("the finds were written to a table"),
    )
    index = ShardedIndex(make_index_shards(spark, texts, shard_offsets), shard_offsets)
    results = index.neighbours(np.arange(10), np.ones(240, bool), depth=100)
    assert len(widths) == 4 and sum(widths) < 200
    for scores, top_k in zip(reference_bm25_scores(texts)[:10], results, strict=True):
        assert scores[top_k] == pytest.approx(np.sort(scores)[::-1][:100], rel=1e-5)


@pytest.mark.parametrize("fan_in", [2, 16])
@pytest.mark.parametrize("n_copies", [1, 20])
def test_ranking_is_exact_when_top_matches_are_skewed_to_one_task(
    spark, monkeypatch, fan_in, n_copies
):
    texts = [
        ("ant bee " if n < 60 else "") + generate_text(n, 30) if n >= 20 else "ant bee"
        for n in range(240)
    ]
    shard_offsets = np.arange(0, 241, 60)
    seeds = np.r_[:n_copies, 60:100]
    eligible = np.arange(240) % 9 != 0
    monkeypatch.setattr(retrieval, "_FAN_IN", fan_in)
    results = ShardedIndex(
        make_index_shards(spark, texts, shard_offsets), shard_offsets
    ).neighbours(seeds, eligible, depth=40)
    assert 8 * sum(len(top_k) < 40 for top_k in results) <= len(seeds)
    for scores, top_k in zip(reference_bm25_scores(texts)[seeds], results, strict=True):
        assert eligible[top_k].all() and len(set(top_k)) == len(top_k) >= 20
        assert scores[top_k] == pytest.approx(
            np.sort(scores[eligible])[::-1][: len(top_k)], rel=1e-5
        )


def test_block_scorer_groups_by_language_and_keeps_cross_language_scores(spark):
    # Three synthetic languages with some shared vocabulary and a few loanwords.
    rng = random.Random(0)
    shared_words = [f"both{n}" for n in range(20)]
    languages = [[f"{name}{n}" for n in range(150)] for name in ("ant", "bee", "cat")]
    word_lists = [
        rng.choices(languages[n % 3] + shared_words, k=200)
        + [rng.choice(languages[n % 2])]
        for n in range(297)
    ]
    texts = [*map(" ".join, word_lists), "", "both1 alone", "ant1 bee1 cat1"]
    shard_offsets = np.array([0, 140, 300])
    shards = make_index_shards(spark, texts, shard_offsets)
    eligible = np.arange(300) % 7 != 0
    actual = np.zeros((300, 300))
    scorer = block_scores.BlockScorer(
        ShardedIndex(shards, shard_offsets)._queries(np.arange(300))
    )
    assert len(scorer._groups) == 3 and all(
        group.asked.shape[1] <= 102 for group in scorer._groups
    )
    for shard, *index in retrieval._shards(shards.drop("task").toArrow().to_batches()):
        for tile, scores in scorer.tiles(
            eligible[shard_offsets[shard] : shard_offsets[shard + 1]], *index
        ):
            actual[shard_offsets[shard] + tile] += scores[:, scorer.column_of]
    np.testing.assert_allclose(
        actual.T, reference_bm25_scores(texts) * eligible, rtol=1e-5
    )


def test_pruned_index_returns_same_results_and_deletes_scratch_files(spark):
    texts = [generate_text(n, 20) for n in range(120)]
    shard_offsets = np.arange(0, 121, 40)
    seeds = np.arange(42, 120, 12)
    posting_counts, files = np.array([len(set(words(text))) for text in texts]), []
    with closing(
        ShardedIndex(make_index_shards(spark, texts, shard_offsets), shard_offsets)
    ) as index:
        for keep_mask in np.arange(120) % 2 == 0, (np.arange(120) % 6 == 0) & (
            np.arange(120) >= 40
        ):
            index.keep_only(keep_mask)
            assert not any(storage.exists(spark, file) for file in files)
            files, shard_table = (
                index._shards.inputFiles(),
                index._shards.select("shard", "holders").toArrow(),
            )
            assert (
                sum(
                    len(postings)
                    for _, postings in retrieval._shards(shard_table.to_batches())
                )
                == posting_counts[keep_mask].sum()
            )
            for scores, top_k in zip(
                reference_bm25_scores(texts)[seeds],
                index.neighbours(seeds, keep_mask, depth=5),
                strict=True,
            ):
                assert scores[top_k] == pytest.approx(
                    np.sort(scores[keep_mask])[::-1][:5], rel=1e-5
                )
    assert files and not any(storage.exists(spark, file) for file in files)


def test_index_pruning_drops_only_documents_no_longer_needed(monkeypatch):
    rng = np.random.default_rng(0)
    scores = rng.random((900, 900))
    n_tokens = rng.integers(1, 20, 900)
    keep_masks = [np.ones(900, bool)]
    n_tokens[::90] = 700

    def fake_neighbours(seeds, eligible, depth):
        indexed = np.all(keep_masks, axis=0)
        assert indexed[seeds].all() and indexed[eligible].all()
        return [ranked[eligible[ranked]][:2] for ranked in np.argsort(-scores[seeds])]

    index = SimpleNamespace(neighbours=fake_neighbours, keep_only=keep_masks.append)
    unpruned_result = list(chains.fill_windows(index, n_tokens, window=32, n_padded=2))
    monkeypatch.setattr(chains, "_LEAST_REWRITTEN", 1)
    assert (
        list(chains.fill_windows(index, n_tokens, window=32, n_padded=2))
        == unpruned_result
    )
    assert keep_masks[-1].sum() < 900 / 3


def test_empty_texts_are_ranked_in_document_order(spark):
    posting_lists = build_posting_lists(
        pa.array(["", " "]),
        CorpusStatistics(4, 0, np.zeros(TERM_HASH_BUCKETS, np.int64)),
    )
    shards = make_df(
        spark,
        [(n, *posting_lists.values()) for n in range(2)],
        f"shard long, {POSTING_LISTS_SCHEMA}",
    )
    (top_k,) = ShardedIndex(shards, np.array([0, 2, 4])).neighbours(
        np.array([1]), np.arange(4) != 1, depth=5
    )
    assert top_k.tolist() == [0, 2, 3]


def test_index_uses_under_four_bytes_per_posting_for_frequent_terms():
    texts = pa.array(
        [" ".join(f"word{(n + k) % 100}" for k in range(50)) for n in range(300)]
    )
    corpus_stats = CorpusStatistics(300, 300 * 50, np.ones(TERM_HASH_BUCKETS, np.int64))
    assert (
        sum(map(len, build_posting_lists(texts, corpus_stats).values())) < 4 * 300 * 50
    )


def test_index_files_are_deleted_before_sequences_are_assembled(
    spark, tokenizer, ids_of, monkeypatch
):
    rows = [(n, generate_text(n, 20)) for n in range(6)]
    index_files = []

    def materialize_and_record_files(index_df):
        index_df = materialize(index_df)
        index_files.extend(index_df.inputFiles())
        return index_df

    monkeypatch.setattr(packing, "materialize", materialize_and_record_files)
    sequences = pack_with_neighbours(
        documents(spark, rows), tokenizer, end_id=1, shard_bytes=1500
    )
    assert index_files and not any(storage.exists(spark, file) for file in index_files)
    assert sum(len(row.ids) for row in sequences.collect()) == 4 * sum(
        len(ids_of(text)) + 1 for _, text in rows
    )


def test_planned_pieces_are_grouped_into_one_row_per_shard(spark):
    pieces = [chains.Piece((1 << 32) + n, n % 10, n, 2, 3) for n in range(1000)]
    rows = packing._group_pieces_by_shard(
        spark, iter(pieces), np.array([0, 4, 10])
    ).collect()
    assert sorted(row.shard for row in rows) == [0, 1]
    flattened = [
        (sequence_id, 4 * shard + local_index, *rest)
        for shard, *fields in rows
        for sequence_id, local_index, *rest in zip(*fields)
    ]
    assert sorted(flattened) == pieces


@pytest.mark.parametrize("depth", [1, 7, 300, 1200])
def test_top_k_collector_matches_stable_sort_including_ties(depth):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, [1, 3, 50, 10**6], (1000, 4)).astype(np.float32)
    order = rng.permutation(1000)
    collector = retrieval._TopKCollector(4, depth)
    for tile in np.array_split(order, 9):
        collector.add(scores[tile], tile)
    for query_scores, matches in zip(
        scores.T, np.sort(collector.best())[:, ::-1], strict=True
    ):
        assert (~matches[matches >= 0] % 2**32).tolist() == np.argsort(
            -query_scores, stable=True
        )[:depth].tolist()


def test_assigns_best_unused_documents_even_with_short_candidate_lists(monkeypatch):
    rng = np.random.default_rng(0)
    scores = rng.random((300, 300)) + 3 * rng.random(300)
    n_tokens = rng.integers(1, 40, 300)
    original_fill = chains._AllocationState.fill

    def fake_neighbours(seeds, eligible, depth):
        return [
            ranked[eligible[ranked]][:depth] for ranked in np.argsort(-scores[seeds])
        ]

    def checked_fill(state, chain, ranked):
        seed = chain.seed
        unused_before = state.unused.copy()
        result = original_fill(state, chain, ranked)
        assigned = np.flatnonzero(unused_before & ~state.unused)
        assert seed < 0 or set(assigned) == set(
            fake_neighbours([seed], unused_before, len(assigned))[0]
        )
        return result

    monkeypatch.setattr(chains, "_LEAST_DEPTH", 1)
    monkeypatch.setattr(chains._AllocationState, "fill", checked_fill)
    pieces = sum(
        chains.fill_windows(
            SimpleNamespace(neighbours=fake_neighbours), n_tokens, window=32, n_padded=2
        ),
        [],
    )
    tokens = sorted(
        (piece.document, piece.start + n)
        for piece in pieces
        for n in range(piece.length)
    )
    assert tokens == [
        (document, n) for document, length in enumerate(n_tokens) for n in range(length)
    ]
    sequence_lengths = Counter(
        piece.sequence_id for piece in pieces for _ in range(piece.length)
    )
    assert sum(length != 32 for length in sequence_lengths.values()) <= 2


def test_pads_sequences_to_window_unless_length_is_power_of_two(spark):
    padded_lengths = {1: 1, 3: 8, 4: 4, 7: 8, 8: 8, 9: 9}
    rows = [
        (n, np.arange(n, dtype="<u4").tobytes(), [{"offset": 0}, {"offset": n // 2}])
        for n in padded_lengths
    ]
    sequences = make_df(
        spark, rows, "sequence_id long, ids binary, pieces array<struct<offset: long>>"
    )
    padded_rows = pad_sequences(sequences, pad_id=50_256, window=8).collect()
    assert len(padded_rows) == len(padded_lengths)
    for n, ids, n_tokens, boundaries in padded_rows:
        assert np.frombuffer(ids, "<u4").tolist() == [
            *range(n),
            *[50_256] * (padded_lengths[n] - n),
        ]
        assert n_tokens == n and boundaries == [0, n // 2, n]
