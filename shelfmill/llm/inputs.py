"""Readers for the corpus tables, stored as ``<data_dir>/<name>.parquet``, and loaders for the tokenizers."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm.bpe import ByteBpe
from shelfmill.llm.lattice import SubwordModel
from shelfmill.operators.frames import repartition_if_small

# End-of-sequence token id, appended to each document in a packed sequence.
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that CPU-heavy text processing uses all cores."""
    return repartition_if_small(read_documents(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


def load_byte_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,257-token byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return ByteBpe(_resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def load_subword_model(tokenizer_dir: str | None = None) -> SubwordModel:
    """Load the 32,000-piece SentencePiece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return SubwordModel.from_sentencepiece(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
