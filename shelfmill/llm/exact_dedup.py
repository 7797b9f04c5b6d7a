"""Exact deduplication against a persistent digest index, using only built-in Spark SQL functions.

The index has one row per distinct text ever added, bucketed and sorted by SHA-256 digest. Each new batch is
reduced to one row per digest and sort-merge anti-joined with the index, and the remaining rows are appended.
Neither the index nor the document text is ever shuffled.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.llm.selection import ROW_KEY, row_key, select_rows_by_keys
from shelfmill.llm.texts import select_id_and_text
from shelfmill.operators.frames import lookup
from shelfmill.scratch import materialize, scratch_folder
from shelfmill.session import task_count

_BUCKETS_SUFFIX = "-buckets"

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


class DigestIndex:
    """Digests of all texts seen so far, persisted under ``path`` across sessions. Supports one writer at a time.

    ``buckets`` applies only when creating a new index. Allow one bucket per ten million expected texts.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        # The bucket count is encoded in the folder name, because reading with a different count would miss digests.
        existing = [
            name
            for name in storage.list_child_names(spark, path)
            if name.endswith(_BUCKETS_SUFFIX)
        ]
        self.buckets = (
            int(existing[0].removesuffix(_BUCKETS_SUFFIX))
            if existing
            else buckets or task_count(spark)
        )
        folder = storage.qualify_path(spark, f"{path}/{self.buckets}{_BUCKETS_SUFFIX}")
        storage.make_folder(spark, folder)
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}""",
            folder=folder,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared scratch folder for one-off deduplication."""
        return cls(spark, scratch_folder(spark, "digests"))

    def entries(self) -> DataFrame:
        """Return each ``digest`` with ``keep_id``, the id of its canonical document."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def _append_new(self, entries: DataFrame) -> None:
        new_entries = entries.join(self.entries().hint("merge"), "digest", "left_anti")
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)

    def absorb(self, other: "DigestIndex") -> None:
        """Merge another index into this one. For digests present in both, this index's ``keep_id`` is retained.

        Every batch adds a file to each bucket. Merging into a new index compacts these to one sorted file per
        bucket, and is also how to increase the bucket count. The merge is idempotent and does not modify ``other``.
        """
        self._append_new(other.entries())

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add a batch's new texts to the index and flag which of its rows to keep.

        Texts are compared after collapsing whitespace, and null is treated as empty. An already indexed text
        retains its canonical document; for a new text, the smallest id is canonical. Exactly one of any tied
        rows is kept, and a row with a null id is kept only if no other row has the same text. The operation
        is idempotent: retrying a batch, e.g. after a failure, leaves the index unchanged and returns the same
        result. An empty batch yields no rows.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in this batch with the same text),
        ``kept``, ``digest`` and the row key for each input row. Other columns are not read.
        """
        digest = F.unhex(F.sha2(collapse_whitespace("text"), 256)).alias("digest")
        row_id = F.monotonically_increasing_id().alias("serial")
        rows = materialize(
            select_id_and_text(docs, id_col, text_col).select(
                "doc_id", digest, row_id, *row_key()
            )
        )
        first_row = F.min(F.struct(*ROW_KEY, "serial", "doc_id"))
        groups = materialize(
            rows.groupBy("digest").agg(
                first_row.alias("first"), F.count("*").alias("group_size")
            )
        )
        self._append_new(groups.select("digest", "first.doc_id"))

        indexed_groups = groups.join(self.entries().hint("merge"), "digest")
        is_kept = (F.col("serial") == F.col("first.serial")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("keep_id"))
        return lookup(rows, indexed_groups, ["digest"]).select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", *ROW_KEY
        )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``DigestIndex.add``, preserving all input columns regardless of their names."""
    return select_rows_by_keys(
        docs, index.add(docs, id_col, text_col).where("kept"), id_col, text_col
    )
