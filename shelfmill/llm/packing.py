"""Pack documents into training sequences together with their lexical neighbours.

A first pass computes corpus-wide BM25 statistics. Documents are then hash-partitioned into shards of bounded
size, and an inverted index is built per shard. Each window starts with a seed document and is filled with its
highest-scoring unused neighbours across all shards. The document that overflows the window is split, and its
remainder seeds the next window.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm import ragged, strings
from shelfmill.llm.bm25 import (
    TERM_HASH_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
    hash_words,
)
from shelfmill.llm.bpe import ByteBpe
from shelfmill.llm.chains import Piece, fill_windows
from shelfmill.llm.retrieval import (
    FILE_PER_SHARD_CONF,
    POSTING_LISTS_SCHEMA,
    ShardedIndex,
    build_posting_lists,
)
from shelfmill.llm.tasks import broadcast_per_worker, iter_text_chunks, record
from shelfmill.llm.texts import select_id_and_text
from shelfmill.llm.totals import aggregate_counts
from shelfmill.scratch import materialize, scratch_folder, temporary_scratch
from shelfmill.session import overriding

_SEQUENCES_SCHEMA = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
)
_SHARDS_SCHEMA = f"shard long, n_tokens binary, doc_id array<long>, ids array<binary>, {POSTING_LISTS_SCHEMA}"

_SHARDS_PER_TASK = 4
_PIECES_PER_WRITE = 1 << 17
# Broadcast the pieces up to this count, which saves one shuffle of all token ids.
_MAX_BROADCAST_PIECES = 1 << 19
# Per-row overhead added to each text's size. It bounds the number of texts per shard, and so the query cost.
_ROW_BYTES = 256

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches are held off-heap, with a second copy in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    # Send planned pieces to the tasks as Arrow batches instead of creating one object per piece on the driver.
    "spark.sql.execution.arrow.localRelationThreshold": 0,
}
# Each index row holds an entire shard, so read one row per batch.
_SINGLE_ROW_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 1}


def _accumulate_statistics(
    totals: dict[str, np.ndarray], portion: pa.RecordBatch
) -> None:
    texts = portion["text"]
    postings = Postings(*hash_words(texts))
    np.add.at(totals["document_frequency"], postings.slot, 1)
    totals["n_bytes"] += len(strings.to_bytes(texts)[0]) + _ROW_BYTES * len(texts)
    totals["corpus"] += len(texts), postings.text_lengths.sum()


def _assign_shard(n_shards: int) -> Column:
    """Assign each row to a shard by hash. Duplicate rows are salted so that they spread across all shards."""

    @F.arrow_udf("long")
    def shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen_counts = Counter()
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            salts = batch["salt"].to_numpy().copy()
            # Exact duplicate rows are interchangeable, so numbering them is safe under task retries.
            for i, (salt, partition_id) in enumerate(
                zip(salts.tolist(), batch["task"].to_pylist())
            ):
                salts[i] ^= seen_counts[salt] and seen_counts[salt] + (
                    partition_id << 32
                )
                seen_counts[salt] += 1
            yield pa.array(
                strings.mix64(salts.view(np.uint64)).view(np.int64) % n_shards
            )

    return shard(
        F.struct(
            F.xxhash64("doc_id", "text").alias("salt"),
            F.spark_partition_id().alias("task"),
        )
    )


def _compute_packing_order(
    index: InvertedIndex, n_tokens: list[int], window: int
) -> list[int]:
    """Order a shard's documents so that each window holds a seed and its highest-scoring unused neighbours."""
    penalty = np.zeros(len(n_tokens))
    order = []
    remaining_capacity = 0
    scores = penalty.copy()
    while len(order) < len(n_tokens):
        doc_index = int(scores.argmax())
        order.append(doc_index)
        scores[doc_index] = penalty[doc_index] = -np.inf
        remaining_capacity -= n_tokens[doc_index]
        if remaining_capacity < 0:
            remaining_capacity %= window
            scores = index.scores(doc_index) + penalty
    return order


@dataclass(frozen=True)
class _Packer:
    tokenizer: ByteBpe
    window: int
    end_id: int

    def _encoded(self, shard: pa.Table) -> tuple[pa.Table, pa.Array]:
        rows = shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        return rows, pa.concat_arrays(
            [
                self.tokenizer.encode(chunk["text"])
                for chunk in iter_text_chunks(rows.to_batches())
            ]
        )

    def index(self, shard: pa.Table, corpus: CorpusStatistics) -> pa.Table:
        """Return a single row with the shard's tokenized documents and posting lists."""
        rows, id_lists = self._encoded(shard)
        ids, offsets = ragged.from_arrow(id_lists)
        token_stream = np.insert(ids.to_numpy(), offsets[1:], self.end_id).astype("<u4")
        n_tokens = np.diff(offsets) + 1
        encoded = strings.from_bytes(
            token_stream, 4 * ragged.lengths_to_offsets(n_tokens)
        ).cast(pa.binary())
        single_row_offsets = np.array([0, len(rows)])
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "n_tokens": [n_tokens.astype(np.int32).tobytes()],
                "doc_id": ragged.to_arrow(
                    rows["doc_id"].combine_chunks(), single_row_offsets
                ),
                "ids": ragged.to_arrow(encoded, single_row_offsets),
                **{
                    name: [value]
                    for name, value in build_posting_lists(
                        rows["text"].combine_chunks(), corpus
                    ).items()
                },
            }
        )

    def pack(self, shard: pa.Table, corpus: CorpusStatistics) -> pa.Table:
        """Pack a single-shard corpus into sequences, running all searches locally within the task."""
        rows, id_lists = self._encoded(shard)
        n_tokens = id_lists.value_lengths().to_numpy() + 1
        order = _compute_packing_order(
            InvertedIndex(rows["text"].combine_chunks(), corpus),
            n_tokens.tolist(),
            self.window,
        )

        ids, offsets = ragged.from_arrow(id_lists.take(order))
        token_stream = np.insert(ids.to_numpy(), offsets[1:], self.end_id).astype("<u4")
        doc_offsets = ragged.lengths_to_offsets(n_tokens[order])
        window_offsets = np.append(
            np.arange(0, len(token_stream), self.window), len(token_stream)
        )
        piece_offsets = np.union1d(doc_offsets, window_offsets)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
        pieces = record(
            doc_id=rows["doc_id"].combine_chunks().take(order).take(doc_indices),
            start=piece_offsets[:-1] - doc_offsets[doc_indices],
            length=np.diff(piece_offsets),
            offset=piece_offsets[:-1] % self.window,
            doc_tokens=np.diff(doc_offsets)[doc_indices],
        )
        return pa.table(
            {
                "sequence_id": np.arange(len(window_offsets) - 1),
                "ids": strings.from_bytes(token_stream, 4 * window_offsets).cast(
                    pa.binary()
                ),
                "pieces": ragged.to_arrow(
                    pieces, np.searchsorted(piece_offsets, window_offsets)
                ),
            }
        )


def _group_pieces_by_shard(
    spark: SparkSession, pieces: Iterator[Piece], firsts: np.ndarray
) -> DataFrame:
    """Group pieces by ``shard``, with one array column per field. ``document`` is an index within the shard."""
    staging_dir = scratch_folder(spark, "pieces")
    while len(
        chunk := np.fromiter(
            chain.from_iterable(islice(pieces, _PIECES_PER_WRITE)), np.int64
        )
    ):
        columns = dict(zip(Piece._fields, chunk.reshape(-1, len(Piece._fields)).T))
        shard_ids = np.searchsorted(firsts, columns["document"], "right") - 1
        columns["document"] -= firsts[shard_ids]
        spark.createDataFrame(pa.table({"shard": shard_ids, **columns})).write.mode(
            "append"
        ).parquet(staging_dir)
    staged_pieces = spark.read.parquet(staging_dir)
    # Collect into arrays: with one row per piece, a broadcast would be five times larger.
    piece = F.struct(
        "sequence_id",
        *(F.col(name).cast("int").alias(name) for name in Piece._fields[1:]),
    )
    by_shard = staged_pieces.groupBy("shard").agg(F.collect_list(piece).alias("pieces"))
    piece_arrays = by_shard.select(
        "shard", *(f"pieces.{name}" for name in Piece._fields)
    )
    return (
        F.broadcast(piece_arrays)
        if staged_pieces.count() <= _MAX_BROADCAST_PIECES
        else piece_arrays.hint("merge")
    )


def _plan_sequence_parts(shards: DataFrame, n_shards: int, window: int) -> DataFrame:
    """Plan all windows from the document lengths and posting lists, and return one row per sequence ``part``."""
    serialized_lengths = dict(shards.select("shard", "n_tokens").collect())
    lengths_by_shard = [
        np.frombuffer(serialized_lengths.get(shard, b""), np.int32)
        for shard in range(n_shards)
    ]
    shard_offsets = ragged.lengths_to_offsets(
        np.array([len(n_tokens) for n_tokens in lengths_by_shard])
    )
    with closing(ShardedIndex(shards, shard_offsets)) as index:
        passes = fill_windows(
            index, np.concatenate(lengths_by_shard), window, n_padded=n_shards
        )
        pieces = _group_pieces_by_shard(
            shards.sparkSession, chain.from_iterable(passes), shard_offsets
        )

    def extract_part(piece: Column) -> Column:
        doc_id, ids = (
            F.get(name, piece["document"]).alias(name) for name in ("doc_id", "ids")
        )
        start, length, offset = (
            piece[name].cast("long").alias(name)
            for name in ("start", "length", "offset")
        )
        doc_tokens = (F.octet_length(ids) / 4).cast("long").alias("doc_tokens")
        part = F.struct(
            offset,
            F.struct(doc_id, start, length, offset, doc_tokens).alias("piece"),
            F.substring(ids, 4 * start + 1, 4 * length).alias("ids"),
        )
        return F.struct(piece["sequence_id"].alias("sequence_id"), part.alias("part"))

    return shards.join(pieces, "shard").select(
        F.inline(F.transform(F.arrays_zip(*Piece._fields), extract_part))
    )


def _assemble_sequences(sequence_parts: DataFrame) -> DataFrame:
    """Group the parts by ``sequence_id`` and concatenate them in offset order."""
    sorted_parts = F.sort_array(F.collect_list("part")).alias("parts")
    sequences = (
        sequence_parts.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )


def pack_with_neighbours(
    docs: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, as rows of ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds unpadded token ids as little-endian uint32. Each document is encoded as its token ids followed
    by ``end_id``. A piece is a span of one document, described by ``doc_id``, ``doc_tokens`` (the document's
    token count), ``start`` (its position in the document), ``length`` and ``offset`` (its position in the
    sequence). Every token belongs to exactly one piece.

    Every seed is scored against all unused documents, so the cost is quadratic in the corpus size. The index
    is split into shards of about ``shard_bytes`` of text, and the number of sequences that need padding is at
    most the number of shards. With multiple shards the search runs eagerly during this call, and the driver
    holds each document's length and a used flag. Ties are broken by the lower shard, then the smaller id.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences. Duplicate rows
    and null ids are packed like any other row. Empty input produces empty output. Other columns are not read.
    """
    if not 0 < shard_bytes <= Postings.MAX_TEXTS * _ROW_BYTES // 2:
        raise ValueError("shard_bytes must be positive and at most 128 MiB")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col)
    with overriding(spark, _STAGING_CONF):
        totals = aggregate_counts(
            texts,
            _accumulate_statistics,
            document_frequency=TERM_HASH_BUCKETS,
            n_bytes=1,
            corpus=2,
        )
    get_corpus_stats = broadcast_per_worker(
        spark, CorpusStatistics, *totals["corpus"], totals["document_frequency"]
    )
    packer = _Packer(tokenizer, window, end_id)
    n_shards = -(-int(totals["n_bytes"][0]) // shard_bytes)
    if n_shards <= 1:
        single_shard = texts.withColumn("shard", F.lit(0)).groupBy("shard")
        return single_shard.applyInArrow(
            lambda shard: packer.pack(shard, get_corpus_stats()), _SEQUENCES_SCHEMA
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * -(-n_shards // (n_cores * _SHARDS_PER_TASK))
    sharded_texts = texts.withColumn("shard", _assign_shard(n_shards)).withColumn(
        "task", (F.col("shard") % n_tasks).cast("int")
    )
    shards = sharded_texts.repartitionById(n_tasks, "task").groupBy("task", "shard")
    staging_dir = scratch_folder(spark, "parts")
    # Stage the parts so that the shuffled texts and the index are freed before the token ids are shuffled.
    with overriding(spark, _STAGING_CONF), temporary_scratch():
        with overriding(spark, FILE_PER_SHARD_CONF):
            indexed_shards = materialize(
                shards.applyInArrow(
                    lambda shard: packer.index(shard, get_corpus_stats()),
                    _SHARDS_SCHEMA,
                )
            )
        with overriding(spark, _SINGLE_ROW_BATCH_CONF):
            parts = _plan_sequence_parts(indexed_shards, n_shards, window)
            parts.write.parquet(staging_dir)
    return _assemble_sequences(spark.read.schema(parts.schema).parquet(staging_dir))


def pad_sequences(sequences: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Pad packed sequences for training, returning ``sequence_id``, ``ids``, ``n_tokens`` and ``boundaries``.

    ``ids`` is right-padded to ``window`` with ``pad_id``, unless its length is already a power of two, and is
    never truncated. ``n_tokens`` is the length before padding. ``boundaries`` lists the start offset of each
    piece and the end of the last one, for masking attention across documents.
    """
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        F.greatest(n_tokens, F.lit(window))
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            "ids", (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        n_tokens.alias("n_tokens"),
        F.array_append("pieces.offset", n_tokens).alias("boundaries"),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id``, token ``ids`` and their CRC-32."""

    def with_ids(piece: Column) -> Column:
        return piece.withField(
            "ids", F.substring("ids", 4 * piece["offset"] + 1, 4 * piece["length"])
        )

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
