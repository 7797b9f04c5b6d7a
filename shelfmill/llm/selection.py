"""Join decisions computed on a narrow projection back to the full rows of a table.

Ids may be null or duplicated, so the join key is the id plus a hash of the id and text. The original columns
are wrapped in a struct during the join, so their names cannot collide with internal columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.texts import sanitize_text
from shelfmill.operators.frames import lookup
from shelfmill.operators.ranking import first_per_group

ROW_KEY = ["row_id", "row_hash"]

_MAX_ID = (1 << 63) - 1


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the ``ROW_KEY`` columns, equal for rows with the same id and text. A null id maps to ``_MAX_ID``."""
    doc_id = F.col(id_col).cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("row_id"),
        F.xxhash64(doc_id, sanitize_text(text_col)).alias("row_hash"),
    ]


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each row's key columns, with its original columns wrapped in a ``row`` struct."""
    return docs.select(*row_key(id_col, text_col), F.struct("*").alias("row"))


def select_rows_by_keys(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each of the distinct ``keys``, breaking ties deterministically."""
    tie_break = F.xxhash64(F.col("row").cast("string"))
    deduplicated = first_per_group(
        to_keyed_rows(docs, id_col, text_col), ROW_KEY, tie_break
    )
    # Duplicates are partially removed before the shuffle, and the join reuses that shuffle.
    return deduplicated.join(keys.select(ROW_KEY), ROW_KEY, "left_semi").select("row.*")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``decisions`` on the row key. Return the ``row`` struct and decision columns, null if unmatched."""
    return lookup(
        to_keyed_rows(docs, id_col, text_col), decisions, ROW_KEY, "left"
    ).drop(*ROW_KEY)
