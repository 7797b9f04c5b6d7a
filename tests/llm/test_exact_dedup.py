"""Test exact deduplication with the digest index, within and across batches, against an in-memory reference."""

import hashlib
import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from shelfmill.llm import queries
from shelfmill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.corpus import (
    as_multiset,
    documents,
    extra_columns_preserved,
    min_non_null_id,
)
from tests.support import physical_plan


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).digest()


def test_keeps_one_row_per_distinct_text(spark, rows, tmp_path):
    ids_by_digest = {
        digest(text): [
            doc_id for doc_id, other in rows if digest(other) == digest(text)
        ]
        for _, text in rows
    }
    expected = as_multiset(
        [(min_non_null_id(ids), key) for key, ids in ids_by_digest.items()]
    )
    index = DigestIndex(spark, str(tmp_path))

    labeled_rows = index.add(documents(spark, rows)).collect()
    assert as_multiset(
        [(row.doc_id, row.digest) for row in labeled_rows]
    ) == as_multiset([(n, digest(text)) for n, text in rows])
    assert all(
        row[1:3]
        == (min_non_null_id(ids_by_digest[row.digest]), len(ids_by_digest[row.digest]))
        for row in labeled_rows
    )
    assert (
        as_multiset([(row.doc_id, row.digest) for row in labeled_rows if row.kept])
        == expected
    )

    deduped_rows = drop_exact_duplicates(documents(spark, rows), index).collect()
    assert as_multiset(
        [(row.doc_id, digest(row.text)) for row in deduped_rows]
    ) == expected and extra_columns_preserved(deduped_rows)
    assert index.entries().count() == len(ids_by_digest)


def test_reopened_index_inserts_only_new_digests_via_sort_merge_join(
    spark, tmp_path, monkeypatch
):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        documents(spark, [(5, "old"), (6, "other")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    plans = []
    original_insert = DataFrameWriter.insertInto

    def record_plan_and_insert(writer, table):
        plans.append(physical_plan(writer._df))
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_plan_and_insert)
    index = DigestIndex(spark, str(tmp_path), buckets=7)
    labeled_df = index.add(
        documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    ).select("doc_id", "keep_id", "kept")
    assert as_multiset(labeled_df) == as_multiset(
        [(1, 5, False), (2, 2, True), (3, 2, False)]
    )
    assert index.buckets == 3 and as_multiset(
        index.entries().select("keep_id")
    ) == as_multiset([(2,), (5,), (6,)])
    assert (
        re.search("SortMergeJoin.*LeftAnti", plans[0]) and "Bucketed: true" in plans[0]
    )
    assert not re.search("Python|Arrow", plans[0] + physical_plan(labeled_df))


def test_merging_into_new_index_compacts_to_one_file_per_bucket(spark, tmp_path):
    source = DigestIndex(spark, f"{tmp_path}/grown", 2)
    target = DigestIndex(spark, f"{tmp_path}/fresh", 4)
    for batch in (range(30), range(30, 60)):
        source.add(documents(spark, [(n, f"text {n}") for n in batch]))
    target.absorb(source)
    assert len(target.entries().inputFiles()) == 4
    target.absorb(source)
    assert (
        as_multiset(target.entries())
        == as_multiset(source.entries())
        == as_multiset([(digest(f"text {n}"), n) for n in range(60)])
    )
    assert as_multiset(
        target.add(documents(spark, [(-1, "text 7")])).select("keep_id", "kept")
    ) == as_multiset([(7, False)])


def test_query_does_not_use_rdd_api(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, "one text"), (2, "one\ttext")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        type(docs), "rdd", property(lambda _: pytest.fail("a DataFrame became an RDD"))
    )
    assert as_multiset(
        queries.exact_dedup(spark, str(tmp_path)).select("doc_id", "kept")
    ) == as_multiset([(1, True), (2, False)])
