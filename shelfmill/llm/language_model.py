"""Score texts with a subword lattice model and a word-level baseline with add-one smoothing.

Both models are trained on exact word counts, which stay in a DataFrame because they grow with the corpus.
The counts of the most frequent words are broadcast, so hot keys do not skew the join that looks up the
remaining words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm import model_files, ragged, strings
from shelfmill.llm.lattice import SubwordModel
from shelfmill.llm.tasks import (
    map_texts,
    broadcast_per_worker,
    iter_text_chunks,
    record,
)
from shelfmill.llm.texts import select_id_and_text, sanitize_text
from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize
from shelfmill.sinks.files import write_table

_MAX_COMMON_WORD_BYTES = 64
_TEXT_STATS_SCHEMA = "n_words long, score double, n_common long, common_sum double, rare array<struct<word: string, n: long>>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words, _ = strings.split_words(chunk["text"], lower=True)
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _compute_text_stats(
    texts: pa.Array, log10_words: Callable, log10_end: float, common_counts: pa.Table
) -> pa.Array:
    """Return each text's lattice score, the baseline contribution of its common words, and its rare word counts."""
    words, offsets = strings.split_words(texts, lower=True)
    words, word_indices = strings.distinct(words)
    match_indices = pc.index_in(common_counts["word"], words)
    counts = np.zeros(len(words))
    counts[match_indices.drop_null().to_numpy()] = common_counts["count"].filter(
        match_indices.is_valid()
    )

    is_common = (counts > 0).take(word_indices)
    rare_keys, rare_counts = np.unique(
        (ragged.offsets_to_segment_ids(offsets) << 32 | word_indices)[~is_common],
        return_counts=True,
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, np.arange(len(offsets)))
    return record(
        n_words=np.diff(offsets),
        score=ragged.segment_sums(
            log10_words(words).to_numpy().take(word_indices), offsets
        )
        + log10_end,
        n_common=ragged.segment_sums(is_common, offsets),
        common_sum=ragged.segment_sums(
            np.log10(counts + 1).take(word_indices), offsets
        ),
        rare=ragged.to_arrow(
            record(word=words.take(rare_keys & 0xFFFFFFFF), n=rare_counts), rare_offsets
        ),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language model trained by ``fit``.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end-of-text token.
    """

    subwords: SubwordModel
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: SubwordModel,
        text_col: str = "text",
        rounds: int = 2,
    ) -> "LanguageModel":
        """Count the words in ``docs`` and re-estimate the vocabulary's scores with ``rounds`` EM iterations.

        The scores are unchanged if ``rounds`` is 0 or the input is empty. Null texts are treated as empty.
        """
        texts = docs.select(sanitize_text(text_col).alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        n_texts = docs.count()
        subwords = vocabulary.adapted(counts, n_texts, rounds)
        return cls(
            subwords, counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any at ``path``. Scores and word counts are written in a single commit."""
        piece_bytes, piece_offsets = strings.to_bytes(pa.array(self.subwords.pieces))
        parameters = model_files.arrays_to_rows(
            spark,
            piece_bytes=piece_bytes,
            piece_offsets=piece_offsets,
            scores=self.subwords.scores,
            totals=[self.n_texts, self.n_tokens, self.n_types],
        )
        write_table(
            parameters.unionByName(self.word_counts, allowMissingColumns=True), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model saved at ``path``. Word counts are read lazily from there at scoring time."""
        model_df = model_files.read_model_rows(spark, path)
        arrays = model_files.rows_to_arrays(model_df)
        pieces = map(
            bytes, np.split(arrays["piece_bytes"], arrays["piece_offsets"][1:-1])
        )
        *scores, end_score = arrays["scores"]
        subwords = SubwordModel(dict(zip(pieces, scores, strict=True)), end_score)
        return cls(
            subwords,
            model_df.select("word", "count").dropna(),
            *arrays["totals"].tolist()
        )

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        common_words: int = 1 << 21,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the text, marginalized over all segmentations. ``base_score`` sums
        ``log10((c + 1) / (N + V + 1))`` over its tokens, where ``c`` is the token's training count, ``N`` the
        total token count and ``V`` the vocabulary size. A null or empty text has only the end-of-text token.
        Each input row produces one output row, even with a null or duplicate id, and empty input produces
        empty output. Other columns are not read.

        A word is broadcast if its relative frequency is at least ``1 / common_words`` and it is at most 64 bytes
        long. This caps the broadcast at ``common_words`` words; natural text yields far fewer.
        """
        is_common = F.col("count") >= self.n_tokens / common_words
        common_counts = self.word_counts.where(
            is_common & (F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        )
        get_common_counts = broadcast_per_worker(
            docs.sparkSession, lambda table: table, common_counts.toArrow()
        )
        log10_words = strings.StringMemoizer(self.subwords.log10_words)
        log10_end = self.subwords.log10_end

        def compute_stats(texts: pa.Array) -> pa.Array:
            return _compute_text_stats(
                texts, log10_words, log10_end, get_common_counts()
            )

        docs_with_stats = select_id_and_text(docs, id_col, text_col).withColumn(
            "tally", map_texts(compute_stats, _TEXT_STATS_SCHEMA, "text")
        )
        doc_stats = materialize(
            docs_with_stats.select(
                "doc_id", "tally.*", F.monotonically_increasing_id().alias("serial")
            )
        )
        known_rare_words = lookup(
            doc_stats.select("serial", F.inline("rare")), self.word_counts, ["word"]
        )
        rare_stats = known_rare_words.groupBy("serial").agg(
            F.sum("n").alias("n_rare"),
            F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_sum"),
        )

        n_tokens = F.col("n_words") + 1
        log_numerator = (
            F.col("common_sum") + F.zeroifnull("rare_sum") + np.log10(self.n_texts + 1)
        )
        return doc_stats.join(rare_stats, "serial", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("n_common") + F.zeroifnull("n_rare") + int(self.n_texts > 0)).alias(
                "n_known"
            ),
            (
                log_numerator - n_tokens * np.log10(self.n_tokens + self.n_types + 1)
            ).alias("base_score"),
            "score",
        )
