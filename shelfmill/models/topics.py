"""Topic modelling of reviews with latent Dirichlet allocation (LDA).

Individual reviews are too short to infer topics from, so reviews are pooled into one document per app and
verdict. Pooling is just a count per term, and leaves the model only a few vectors per app to iterate over.
Every term is hashed to a feature slot, so the model has a fixed size and no term is dropped.
"""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.text import words
from shelfmill.models.training import FEATURE_SLOTS, SEED, slot_of
from shelfmill.operators.frames import empty_frame
from shelfmill.scratch import materialize
from shelfmill.session import task_count

NUM_LABEL_TERMS = 8

_RESULT_SCHEMA = "appid bigint, topic int, top_terms string, praised_share double, criticised_share double"


def _count_terms(reviews: DataFrame) -> DataFrame:
    """Count each ``term`` per app and verdict. Reviews without any terms are counted under the empty string."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    terms = F.filter(
        words(F.col("review")),
        lambda term: (F.length(term) > 2) & ~term.isin(stop_words),
    )
    exploded = reviews.select(
        "appid", "voted_up", F.explode_outer(terms).alias("term")
    ).fillna({"term": ""})
    return materialize(
        exploded.groupBy("appid", "voted_up", "term")
        .count()
        .withColumn("slot", slot_of(F.col("term")))
    )


def _build_documents(term_counts: DataFrame) -> DataFrame:
    """Build one document per app and verdict, with its hashed terms in ``slots``.

    Term frequencies are log-scaled; otherwise the most reviewed app would get topics of its own.
    """
    repeated_slots = F.array_repeat(
        "slot", F.ceil(F.log2(F.col("count") + 1)).cast("int")
    )
    grouped = term_counts.repartition(
        task_count(term_counts.sparkSession), "appid"
    ).groupBy("appid", "voted_up")
    return materialize(
        grouped.agg(F.flatten(F.collect_list(repeated_slots)).alias("slots"))
    )


def _label_topics(
    model: LDAModel, vocabulary: list[str], term_counts: DataFrame
) -> list[str]:
    """Label each topic by its top-weighted slots, using the term with the highest document frequency in each."""
    topics = sorted(model.describeTopics(NUM_LABEL_TERMS).collect())
    top_slots = [[vocabulary[index] for index in row["termIndices"]] for row in topics]
    doc_freqs = (
        term_counts.where(F.col("slot").isin(sorted(set().union(*top_slots))))
        .groupBy("slot", "term")
        .count()
    )
    term_by_slot = dict(
        doc_freqs.groupBy("slot")
        .agg(F.max(F.struct("count", "term"))["term"])
        .collect()
    )
    return [
        ", ".join(filter(None, map(term_by_slot.get, slots))) for slots in top_slots
    ]


def compute_topic_mix(
    reviews: DataFrame, n_topics: int = 12, passes: int = 8
) -> DataFrame:
    """Return one row per reviewed app and topic, with ``top_terms`` describing the topic.

    Topics are fitted on all reviews, with terms weighted by inverse document frequency.
    ``praised_share`` is the topic's weight in the app's positive reviews and ``criticised_share`` its weight
    in the negative ones. Each sums to 1 over an app's topics, or is null if the app has no such review.
    Documents without an informative term get a uniform topic distribution.
    """
    term_counts = _count_terms(reviews)
    pooled_docs = _build_documents(term_counts)
    if pooled_docs.isEmpty():
        return empty_frame(reviews.sparkSession, _RESULT_SCHEMA)

    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="counts", vocabSize=FEATURE_SLOTS
    ).fit(pooled_docs)
    tf_df = vectorizer.transform(pooled_docs)
    tfidf_df = IDF(inputCol="counts", outputCol="features").fit(tf_df).transform(tf_df)
    documents = materialize(tfidf_df.drop("slots", "counts"))
    lda = LDA(
        k=n_topics, maxIter=passes, seed=SEED, subsamplingRate=1.0, learningOffset=0.01
    )
    model = lda.fit(documents)
    labels = F.lit(_label_topics(model, vectorizer.vocabulary, term_counts))

    mix = vector_to_array(F.col("topicDistribution"))
    mix = F.when(F.array_max(mix).between(1e-9, 1), mix).otherwise(
        F.array_repeat(F.lit(1 / n_topics), n_topics)
    )
    is_positive = F.col("voted_up")
    weight = F.col("weight")
    return (
        model.transform(documents)
        .select("appid", "voted_up", F.posexplode(mix).alias("topic", "weight"))
        .groupBy("appid", "topic")
        .agg(
            labels[F.col("topic")].alias("top_terms"),
            F.max(F.when(is_positive, weight)).alias("praised_share"),
            F.max(F.when(~is_positive, weight)).alias("criticised_share"),
        )
    )
