"""Multinomial naive Bayes implemented on DataFrames, for any number of labels and tokens."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup, total
from shelfmill.scratch import materialize

WEIGHTS_SCHEMA = "token string, label string, weight long, prior long, per_token long"


def _to_fixed_point(log_probability: Column) -> Column:
    """Convert to integer millionths, so that sums do not depend on row order."""
    return F.round(1e6 * log_probability).cast("long")


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model held entirely in ``weights``, with one row per observed ``token`` and ``label`` pair.

    A label's score is the sum of its ``prior``, ``per_token`` (the log-likelihood of an unseen token) for
    every token, and each seen token's ``weight`` (its log-likelihood ratio against an unseen token). Each
    label also has a row with a null token.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, label_col: str, smoothing: float) -> "NaiveBayes":
        """Train in one pass by counting the ``tokens`` of rows whose string column ``label_col`` is not null."""
        token = F.explode(F.array_append("tokens", F.lit(None).cast("string"))).alias(
            "token"
        )
        labelled = train_df.where(F.col(label_col).isNotNull()).select(
            token, F.col(label_col).alias("label")
        )
        counts = materialize(labelled.groupBy("token", "label").count())

        is_token = F.col("token").isNotNull()
        count = F.col("count")
        n_tokens = F.sum(F.when(is_token, count).otherwise(0)).alias("n_tokens")
        label_totals = counts.groupBy("label").agg(
            F.sum(F.when(~is_token, count)).alias("n_rows"), n_tokens
        )
        vocab_size = total(counts, F.count_distinct("token")) + 1
        weights = lookup(counts, label_totals, ["label"]).select(
            "token",
            "label",
            _to_fixed_point(F.log1p(count / smoothing)).alias("weight"),
            _to_fixed_point(F.log("n_rows")).alias("prior"),
            _to_fixed_point(
                F.log(smoothing / (F.col("n_tokens") + smoothing * vocab_size))
            ).alias("per_token"),
        )
        return cls(materialize(weights))

    def predict(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replace ``tokens`` with ``predicted`` in a materialized table uniquely keyed by ``key_cols``.

        The prediction is the most likely label among those seen with any of the row's tokens. It falls back
        to the most frequent label, or to null if the model is empty. Ties go to the smaller label.
        """
        row_tokens = df.select(
            *key_cols,
            F.size("tokens").alias("n_tokens"),
            F.explode("tokens").alias("token")
        )
        score = (
            F.max("prior")
            + F.max(F.col("n_tokens") * F.col("per_token"))
            + F.sum("weight")
        )
        scores = (
            lookup(row_tokens, self.weights, ["token"])
            .groupBy(*key_cols, "label")
            .agg(score.alias("score"))
        )

        def argmax_label(score_col: str) -> Column:
            return F.min(F.struct(-F.col(score_col), "label"))["label"]

        best_labels = scores.groupBy(*key_cols).agg(
            argmax_label("score").alias("predicted")
        )
        fallback_label = total(
            self.weights.where(F.col("token").isNull()), argmax_label("prior")
        )
        predictions = df.drop("tokens").join(best_labels, list(key_cols), "left")
        return predictions.withColumn(
            "predicted", F.coalesce("predicted", fallback_label)
        )
