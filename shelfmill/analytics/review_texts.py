"""Text analytics on reviews. ``reviews`` must have one row per review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.text import bigrams, words
from shelfmill.operators.frames import lookup, total
from shelfmill.operators.ranking import top_per_group
from shelfmill.scratch import materialize, materialize_measuring


def distinctive_terms(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms per app by TF-IDF, treating all of an app's reviews as one document."""
    term_frequencies = materialize(
        reviews.select("appid", F.explode(words(F.col("review"))).alias("term"))
        .groupBy("appid", "term")
        .agg(F.count("*").alias("n_uses"))
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(F.count("*").alias("n_apps"))
    idf = F.log(total(term_frequencies, F.count_distinct("appid")) / F.col("n_apps"))
    scored_terms = lookup(term_frequencies, doc_frequencies, ["term"]).withColumn(
        "score", F.col("n_uses") * idf
    )
    # Round scores to six decimals so ties are broken by term rather than by floating-point noise.
    top_terms = top_per_group(
        scored_terms, ["appid"], [F.rint(F.col("score") * 1e6).desc(), "term"], k
    )
    return top_terms.select("appid", "place", "term", "n_uses", "n_apps", "score")


def complaint_phrases(reviews: DataFrame, min_share: float = 0.00175) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of all bigrams in negative reviews.

    Counts are exact. Partial aggregation runs before the shuffle, so a frequent bigram shuffles only
    one row per task.
    """
    negative_reviews = reviews.where(~F.col("voted_up"))
    phrases = negative_reviews.select(
        F.explode(bigrams(words(F.col("review")))).alias("phrase")
    )
    counts, n_phrases = materialize_measuring(
        phrases.groupBy("phrase").agg(F.count("*").alias("n_uses")), F.sum("n_uses")
    )
    return counts.where(F.col("n_uses") >= min_share * (n_phrases or 0))
