"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result
is checkpointed as Parquet and read back for the next stage, so executor loss or a restart never recomputes
an earlier stage. Empty input produces empty output at every stage, and columns other than ``doc_id`` and
``text`` are passed through to the last stage unchanged, regardless of their names.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.llm import inputs
from shelfmill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from shelfmill.llm.packing import pack_with_neighbours, explode_pieces
from shelfmill.llm.quality import QualityClassifier
from shelfmill.llm.queries import SCORE_THRESHOLD
from shelfmill.llm.simhash import drop_near_duplicates
from shelfmill.llm.substring_dedup import remove_repeated_passages
from shelfmill.operators.frames import repartition_if_small
from shelfmill.scratch import scratch_folder, temporary_scratch
from shelfmill.session import build_session
from shelfmill.sinks.files import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.7 with a classifier trained on the ``labels`` table.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If no document is
    labeled, there is no training data and all rows are kept.
    """
    docs = repartition_if_small(docs)
    labels = inputs.labels(spark, sf_dir).where(~inputs.in_fold(2, of=4))
    return QualityClassifier.fit(docs, labels).accepted(docs, SCORE_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, DigestIndex.scratch(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash within a Hamming distance of 3, keeping the smallest id in each cluster.

    Texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller id, and update ``n_chars`` on change.

    No rows are dropped: a text that loses all its words becomes an empty string, and null text stays null.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_modified = F.col("cleaned.n_removed") > 0
    cleaned_text = F.col("cleaned.text")
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("text").isNotNull(), cleaned_text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length(cleaned_text)).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(value.alias(name) for name, value in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return their segments. Null text yields only the EOS token."""
    return explode_pieces(
        pack_with_neighbours(
            docs, inputs.load_byte_bpe(), inputs.EOS_TOKEN_ID, window=2048
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result to ``<output>/<number>-<name>`` and return the final result.

    Stages with committed output are skipped, so an interrupted run resumes where it stopped. Use a new
    output directory for different input. A stage's intermediate tables are released as soon as it finishes.
    """
    docs = inputs.read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output}/{stage_number}-{name}"
        if not storage.is_committed(
            spark, storage.resolve_current_path(spark, stage_dir)
        ):
            with temporary_scratch():
                write_table(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(storage.resolve_current_path(spark, stage_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing their results to the shared scratch directory."""
    return run_pipeline(spark, sf_dir, scratch_folder(spark, "pipeline"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for each stage's result; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)


if __name__ == "__main__":
    main()
