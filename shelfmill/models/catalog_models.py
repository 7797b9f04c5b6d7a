"""Genre, price and market segment models for apps. ``catalog`` has one raw record per app."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.analytics.catalog_fields import REQUIREMENT_FIELDS, with_requirements
from shelfmill.analytics.inputs import filter_games, build_tag_baskets
from shelfmill.crawl.catalog import parse_list_price
from shelfmill.functions.lists import distinct_names
from shelfmill.functions.markup import plain_text
from shelfmill.functions.text import words
from shelfmill.models.naive_bayes import NaiveBayes
from shelfmill.models.training import (
    FEATURE_SLOTS,
    SEED,
    is_held_out,
    slot_of,
    with_features,
)
from shelfmill.operators.frames import lookup
from shelfmill.operators.itemsets import build_weighted_baskets
from shelfmill.scratch import materialize, materialize_measuring


def _prefix_tokens(kind: str, values: Column) -> Column:
    """Convert non-null values to ``kind=value`` tokens, so that tokens of different kinds cannot collide."""
    prefix = F.lit(f"{kind}=")
    return F.transform(
        F.array_compact(values), lambda value: F.concat(prefix, value.cast("string"))
    )


def predict_main_genres(catalog: DataFrame) -> DataFrame:
    """Train a classifier for an app's first genre on its description and tags, and predict it for every app."""
    with_text = catalog.withColumn(
        "text", plain_text(F.coalesce("about_the_game", F.lit("")))
    )
    tokens = F.concat(
        F.array_distinct(words(F.col("text"))),
        _prefix_tokens("tag", distinct_names("user_tags")),
    )
    main_genre = F.nullif(F.get("genres", 0), F.lit("")).alias("main_genre")
    examples = materialize(
        with_text.select(
            "appid", is_held_out("appid"), main_genre, tokens.alias("tokens")
        )
    )
    model = NaiveBayes.fit(
        examples.where(~F.col("held_out")), "main_genre", smoothing=0.1
    )
    return model.predict(examples, ["appid"]).select(
        "appid", "held_out", "main_genre", F.col("predicted").alias("predicted_genre")
    )


def estimate_prices(catalog: DataFrame) -> DataFrame:
    """Return each app's actual ``price`` and an ``estimate`` based on similar paid apps.

    Uses ridge regression on log price, so each feature has a multiplicative effect on the estimate. The
    features are type, age rating, genres, tags, publishers and log-binned system requirements.
    """
    features = {name: F.array(name) for name in ("type", "required_age")}
    features |= {
        name: distinct_names(name) for name in ("genres", "user_tags", "publishers")
    }
    features |= {name: F.array(F.rint(2 * F.log2(name))) for name in REQUIREMENT_FIELDS}
    tokens = F.concat(
        *(_prefix_tokens(kind, values) for kind, values in features.items())
    )
    apps = with_requirements(catalog).select(
        "appid",
        is_held_out("appid"),
        parse_list_price().alias("price"),
        tokens.alias("tokens"),
    )
    price = F.col("price")
    label = F.when(
        ~F.col("held_out") & (price > 0) & (price < float("inf")), F.log(price)
    )
    examples, n_paid = materialize_measuring(
        with_features(apps).withColumn("label", label), F.count("label")
    )
    if n_paid:
        ridge = LinearRegression(
            maxIter=25, regParam=5 / n_paid, standardization=False, solver="l-bfgs"
        )
        scored = ridge.fit(examples.where(F.col("label").isNotNull())).transform(
            examples
        )
    else:
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    return scored.select(
        "appid", "held_out", "price", F.exp("prediction").alias("estimate")
    )


def _cluster_tag_sets(tag_sets: DataFrame, n_segments: int) -> DataFrame:
    hashed = tag_sets.withColumn("slots", F.transform("items", slot_of))
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="flags", vocabSize=FEATURE_SLOTS
    )
    encoded = vectorizer.fit(hashed).transform(hashed)
    vectors = Normalizer(inputCol="flags", outputCol="features").transform(encoded)
    kmeans = KMeans(
        k=n_segments, seed=SEED, weightCol="weight", predictionCol="segment", tol=0.005
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).select("items", "weight", "segment")
    )


def _distances_to_centroids(tag_sets: DataFrame) -> DataFrame:
    """Compute each tag set's Euclidean distance to the exact centroid of its segment, using sparse rows."""
    entries = tag_sets.withColumn("value", 1 / F.sqrt(F.size("items"))).withColumn(
        "tag", F.explode("items")
    )
    sizes = tag_sets.groupBy("segment").agg(F.sum("weight").alias("size"))
    sums = entries.groupBy("segment", "tag").agg(
        F.sum(F.col("value") * F.col("weight")).alias("sum")
    )
    mean = F.col("sum") / F.col("size")
    centroids = materialize(
        lookup(sums, sizes, ["segment"]).select("segment", "tag", mean.alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("mean") ** 2).alias("squared_length")
    )
    dot_products = (
        lookup(entries, centroids, ["segment", "tag"])
        .groupBy("items", "segment")
        .agg(F.sum(F.col("value") * F.col("mean")).alias("product"))
    )
    distance = F.sqrt(
        F.greatest(1 - 2 * F.col("product") + F.col("squared_length"), F.lit(0.0))
    )
    return lookup(dot_products, squared_norms, ["segment"]).select(
        "items", "segment", distance.alias("distance")
    )


def segment_games(catalog: DataFrame, n_segments: int = 12) -> DataFrame:
    """Cluster the tagged games with k-means on their L2-normalised tag vectors.

    Identical tag sets are deduplicated into one weighted row, so they always share a segment. Tags are
    feature-hashed, so every tag contributes.
    """
    games = materialize(filter_games(catalog).select("appid", "user_tags"))
    tag_sets, n_games = build_weighted_baskets(build_tag_baskets(games))
    segments = (
        _cluster_tag_sets(tag_sets, n_segments)
        if n_games
        else tag_sets.withColumn("segment", F.lit(0))
    )
    game_tags = games.select(
        "appid", F.sort_array(distinct_names("user_tags")).alias("items")
    )
    assignments = lookup(game_tags, _distances_to_centroids(segments), ["items"])
    return assignments.select(
        "appid", F.size("items").alias("n_tags"), "segment", "distance"
    )
