"""Predict a review's language and verdict from its text. ``reviews`` must have one row per review."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.binding import let
from shelfmill.functions.language import is_long
from shelfmill.functions.text import bigrams, words
from shelfmill.models.language_detector import LanguageDetector
from shelfmill.models.training import is_held_out, with_features
from shelfmill.scratch import materialize, materialize_measuring


def detect_languages(reviews: DataFrame, save_to: str | None = None) -> DataFrame:
    """Train a detector on author-declared languages and return ``predicted_lang`` for each long review.

    If ``save_to`` is set, the detector is also saved to that path, where a ``ReviewPolicy`` can reference it.
    """
    long_reviews = reviews.where(is_long(F.col("review")))
    examples = materialize(
        long_reviews.select("review_id", is_held_out("review_id"), "lang", "review")
    )
    detector = LanguageDetector.fit(examples.where(~F.col("held_out")))
    if save_to:
        detector.save(save_to)
    return detector.detect(examples, ["review_id"])


def predict_verdicts(reviews: DataFrame) -> DataFrame:
    """Predict ``p_up``, the probability that a review recommends its app, for each review with text.

    Uses logistic regression on unigrams and bigrams; the bigrams capture phrases such as "not worth".
    """
    text = F.col("review")
    examples = reviews.where(text.isNotNull()).select(
        "review_id",
        is_held_out("review_id"),
        "voted_up",
        let(words(text), lambda unigrams: F.concat(unigrams, bigrams(unigrams))).alias(
            "tokens"
        ),
    )
    label = F.when(~F.col("held_out"), F.col("voted_up").cast("double"))
    examples, positive_rate = materialize_measuring(
        with_features(examples, binary=True).withColumn("label", label), F.avg("label")
    )
    if positive_rate in (None, 0, 1):
        scored = examples.withColumn(
            "p_up", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        regression = LogisticRegression(
            maxIter=15, regParam=0.002, standardization=False
        )
        model = regression.fit(examples.where(F.col("label").isNotNull()))
        scored = model.transform(examples).withColumn(
            "p_up", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("review_id", "held_out", "voted_up", "p_up")
