"""Test the built-in queries on a recorded sample against reference SQL, the tokenizers library or held-out labels."""

import hashlib
import zlib

import duckdb
import pytest

from shelfmill.llm import queries
from tests.llm.corpus import as_multiset, words
from tests.llm.test_simhash import fingerprint
from tests.support import Tables


@pytest.fixture(scope="module")
def tiny(recorded):
    return Tables(str(recorded / "sf0.001"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_bucket(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, tiny, query, statement):
    result = query(spark, tiny.folder)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{tiny.folder}/documents.parquet'"
        )
        expected = connection.sql(statement)
        assert result.columns == expected.columns and as_multiset(
            result
        ) == as_multiset(expected.fetchall())


def test_token_queries_match_reference_tokenizer(spark, tiny, ids_of):
    encoded = [
        (doc["doc_id"], doc["text"], ids_of(doc["text"])) for doc in tiny.documents
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in encoded
    ]
    assert as_multiset(queries.token_counts(spark, tiny.folder)) == as_multiset(
        expected_counts
    )
    expected_digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert as_multiset(queries.bpe_round_trip(spark, tiny.folder)) == as_multiset(
        expected_digests
    )
    packed_lengths_df = (
        queries.retrieval_packing(spark, tiny.folder).groupBy("doc_id").sum("length")
    )
    assert as_multiset(packed_lengths_df) == as_multiset(
        [(doc_id, len(ids) + 1) for doc_id, _, ids in encoded]
    )


def test_fingerprints_are_sixteen_hex_digits(spark, tiny):
    fingerprints_df = queries.simhash_near_dedup(spark, tiny.folder).select(
        "doc_id", "fingerprint"
    )
    assert as_multiset(fingerprints_df) == as_multiset(
        [(doc["doc_id"], f"{fingerprint(doc['text']):016x}") for doc in tiny.documents]
    )


def test_language_model_training_excludes_held_out_documents(spark, tiny):
    train_docs = [doc for doc in tiny.documents if hash_bucket(doc["doc_id"], 7) != 2]
    rows = queries.lattice_likelihood(spark, tiny.folder).collect()
    assert {row.train_tokens for row in rows} == {
        sum(len(words(doc["text"])) + 1 for doc in train_docs)
    }
    assert sorted(row.doc_id for row in rows if not row.held_out) == sorted(
        doc["doc_id"] for doc in train_docs
    )
    assert len(rows) == len(tiny.documents) and all(
        row.held_out or row.n_known == row.n_tokens for row in rows
    )


def test_every_vector_is_assigned_to_a_component(spark, tiny):
    rows = queries.embedding_near_dedup(spark, tiny.folder).collect()
    assert sorted(row.vec_id for row in rows) == sorted(
        vector["vec_id"] for vector in tiny.embeddings
    )
    assert all(row.n_links or row.kept for row in rows)


@pytest.mark.parametrize(
    ("query", "label", "modulus", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, recorded, query, label, modulus, fold
):
    tables = Tables(str(recorded / "sf0.01"))
    rows_by_id = {row.doc_id: row for row in query(spark, tables.folder).collect()}
    assert len(rows_by_id) == len(tables.documents)
    assert all(
        row.held_out == (hash_bucket(row.doc_id, modulus) == fold)
        for row in rows_by_id.values()
    )
    test_set = [
        (label_row[label], row)
        for label_row in tables.labels
        if (row := rows_by_id[label_row["doc_id"]]).held_out
    ]
    assert sum(
        expected == row.predicted == (row.score >= 0.7) for expected, row in test_set
    ) >= 0.95 * len(test_set)
