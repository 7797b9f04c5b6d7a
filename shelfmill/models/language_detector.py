"""A language detector that is trained on declared languages, can be persisted, and applies to any text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.models.naive_bayes import WEIGHTS_SCHEMA, NaiveBayes
from shelfmill.operators.frames import evaluate_once, repartition_if_small
from shelfmill.sinks.files import write_table

# Subword tokens of up to four letters generalize to unseen words; each Chinese character is its own token.
_WORD_PIECE_PATTERN = r"[\x{4E00}-\x{9FFF}]|\p{L}{1,4}"


def _pieces(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PIECE_PATTERN), 0)


@dataclass(frozen=True)
class LanguageDetector:
    """Naive Bayes classifier over subword tokens. Training and prediction are both deterministic."""

    bayes: NaiveBayes

    @classmethod
    def fit(
        cls, train_df: DataFrame, text_col: str = "review", label_col: str = "lang"
    ) -> "LanguageDetector":
        """Train a detector for every language that appears in ``label_col``."""
        return cls(
            NaiveBayes.fit(
                train_df.select(label_col, _pieces(text_col).alias("tokens")),
                label_col,
                smoothing=0.01,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageDetector":
        """Load the detector most recently saved at ``path``."""
        return cls(
            NaiveBayes(
                spark.read.schema(WEIGHTS_SCHEMA).parquet(
                    storage.resolve_current_path(spark, path)
                )
            )
        )

    def save(self, path: str) -> None:
        """Save the detector as a Parquet table, replacing any existing one at ``path``."""
        write_table(self.bayes.weights, path)

    def detect(
        self, df: DataFrame, key_cols: Sequence[str], text_col: str = "review"
    ) -> DataFrame:
        """Replace ``text_col`` with ``predicted_lang`` in a materialized table uniquely keyed by ``key_cols``.

        The prediction is null if the text has no letters or the model is empty.
        """
        tokenized = evaluate_once(repartition_if_small(df), tokens=_pieces(text_col))
        tokenized = tokenized.withColumn(
            "has_letters", F.col(text_col).rlike(r"\p{L}")
        ).drop(text_col)
        predictions = self.bayes.predict(tokenized, key_cols)
        language = F.when(F.col("has_letters"), F.col("predicted"))
        return predictions.withColumn("predicted_lang", language).drop(
            "has_letters", "predicted"
        )
