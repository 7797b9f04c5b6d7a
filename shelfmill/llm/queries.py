"""Queries that run each operator on a full input table. Each takes a SparkSession and the input data directory.

Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm import bpe, inputs, packing, simhash
from shelfmill.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from shelfmill.llm.exact_dedup import DigestIndex, collapse_whitespace
from shelfmill.llm.language_model import LanguageModel
from shelfmill.llm.quality import QualityClassifier
from shelfmill.llm.substring_dedup import remove_repeated_passages
from shelfmill.llm.texts import sanitize_text
from shelfmill.llm.token_counts import count_tokens, find_frequent_pre_tokens
from shelfmill.llm.toxicity import ToxicityClassifier

TOKEN_LIMIT = 1024
SCORE_THRESHOLD = 0.7

EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(
        inputs.documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on six of seven folds."""
    docs = inputs.documents(spark, data_dir)
    held_out = inputs.in_fold(2, of=7)
    model = LanguageModel.fit(docs.where(~held_out), inputs.load_subword_model())
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = inputs.documents(spark, data_dir)
    tokenizer = inputs.load_byte_bpe()
    return count_tokens(
        docs, tokenizer, find_frequent_pre_tokens(docs, tokenizer)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and return, for each, the id retained for its text."""
    decisions = DigestIndex.scratch(spark).add(inputs.read_documents(spark, data_dir))
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents with their BM25 neighbours into 2,048-token sequences and return one row per piece."""
    docs = inputs.documents(spark, data_dir)
    sequences = packing.pack_with_neighbours(
        docs, inputs.load_byte_bpe(), inputs.EOS_TOKEN_ID, window=2048
    )
    return packing.explode_pieces(sequences).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a classifier trained on the labels of three of four folds."""
    docs = inputs.documents(spark, data_dir)
    held_out = inputs.in_fold(2, of=4)
    classifier = QualityClassifier.fit(
        docs, inputs.labels(spark, data_dir).where(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded text."""
    tokenizer = inputs.load_byte_bpe()
    encoded = bpe.encode(inputs.documents(spark, data_dir), tokenizer).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a classifier trained on the labels of two of three folds."""
    docs = inputs.documents(spark, data_dir)
    held_out = inputs.in_fold(1, of=3)
    classifier = ToxicityClassifier.fit(
        docs, inputs.labels(spark, data_dir).where(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that also occur in a document with a smaller id; return word counts and a digest."""
    cleaned = remove_repeated_passages(
        inputs.documents(spark, data_dir).select("doc_id", "text"), window_words=13
    )
    digest = F.sha2(F.trim(collapse_whitespace("cleaned.text")), 256)
    return cleaned.select(
        "doc_id", "cleaned.n_words", "cleaned.n_removed", digest.alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.93, and its connected component."""
    vectors = inputs.embeddings(spark, data_dir)
    return find_near_duplicate_vectors(
        vectors, label_col="label", search=CollisionSearch(threshold=0.93)
    )
