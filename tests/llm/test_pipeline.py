"""Test the pipeline on a synthetic corpus with injected junk, duplicates and repeated passages."""

import pytest

import corpus_pipeline
from shelfmill import storage
from shelfmill.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.llm.test_classifiers import junk
from tests.support import make_df

CLEAN_DOCS = [(n, generate_text(n, 300)) for n in range(100, 160)]
JUNK_DOCS = [(n, junk(n)) for n in range(200, 230)]
QUOTING_DOC_PREFIX = generate_text("own", 100)
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1].replace(" ", "\n", 3)),
    (301, CLEAN_DOCS[1][1] + " the"),
    (302, f"{QUOTING_DOC_PREFIX} {' '.join(CLEAN_DOCS[2][1].split()[100:160])}"),
]


def write_inputs(spark, input_dir, rows):
    docs = documents(spark, rows)
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in CLEAN_DOCS + JUNK_DOCS]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_removes_only_the_injected_content_it_targets(
    spark, tmp_path, ids_of
):
    input_df = docs = write_inputs(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    remaining_by_stage = [
        INJECTED_DOCS,
        INJECTED_DOCS[1:],
        INJECTED_DOCS[2:],
        [(302, QUOTING_DOC_PREFIX)],
    ]
    for (_, stage), remaining_injected in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes and extra_columns_preserved(output_rows)
        assert (
            sorted(row[:2] for row in output_rows if row.doc_id in range(100, 400))
            == CLEAN_DOCS + remaining_injected
        )
        assert all(
            row.text is None or row.n_chars == len(row.text) for row in output_rows
        )
    pieces = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(row.text)) + 1 for row in output_rows
    )


def test_quality_filter_keeps_all_rows_of_unlabeled_corpus(spark, tmp_path):
    docs = write_inputs(spark, tmp_path, EDGE_CASE_ROWS)
    assert as_multiset(
        corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    ) == as_multiset(docs)


@pytest.mark.parametrize("columns", [["doc_id", "text"], ["*"]])
def test_passage_removal_preserves_row_count_and_null_texts(spark, columns):
    cleaned_rows = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, EDGE_CASE_ROWS).select(columns), ""
    ).collect()
    assert len(cleaned_rows) == len(EDGE_CASE_ROWS) and [
        row.doc_id for row in cleaned_rows if row.text is None
    ] == [1]


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_inputs(spark, tmp_path, CLEAN_DOCS)
    scratch_files = []

    def filter_even_ids(spark, docs, sf_dir):
        even_df = materialize(docs.where("doc_id % 2 = 0"))
        scratch_files.append(even_df.inputFiles())
        return even_df

    def run(final_expr):
        stages = [
            ("even", filter_even_ids),
            ("last", lambda spark, docs, sf_dir: docs.selectExpr(final_expr)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/output")

    with pytest.raises(Exception, match="stopped midway"):
        run("if(doc_id < 150, doc_id, raise_error('stopped midway')) AS doc_id")
    assert as_multiset(run("doc_id")) == as_multiset([(n,) for n in range(100, 160, 2)])
    assert len(scratch_files) == 1 and not any(
        storage.exists(spark, file) for file in scratch_files[0]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
