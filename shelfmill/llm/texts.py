"""Standardised document id and text columns, shared by all operators. Uses column expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that no input column can collide with an intermediate column."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
