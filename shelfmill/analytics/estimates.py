"""Approximate distinct counts and quantiles computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import listings
from shelfmill.functions.dates import truncate_to_month
from shelfmill.functions.lists import distinct_names

ALL = "all"

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_listing_sketches(listing_responses: DataFrame) -> DataFrame:
    """Count the app ids on valid pages per run and tag, and build an HLL ``sketch`` of the distinct ids."""
    pages = listings.parse_listings(
        listing_responses.where(F.col("status") == 200).distinct()
    )
    return (
        listings.explode_appids(pages, *listings.PAGINATION_KEY)
        .groupBy(listings.PAGINATION_KEY)
        .agg(
            F.count("*").alias("n_sightings"),
            F.hll_sketch_agg("appid", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_apps_per_tag(sketches: DataFrame) -> DataFrame:
    """Merge ``build_listing_sketches`` output into occurrences and estimated distinct apps, per tag and overall."""
    return (
        sketches.withColumn(
            "scope", F.explode(F.array(F.col("tagid").cast("string"), F.lit(ALL)))
        )
        .groupBy("scope")
        .agg(
            F.sum("n_sightings").alias("n_sightings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_apps"),
        )
    )


def genre_audience(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct authors for each genre, per month and over all time.

    Authors are pre-aggregated per app and month, so the catalog join shuffles sketches instead of reviews.
    """
    year_month = F.substring_index(F.col("month").cast("string"), "-", 2)
    return (
        reviews.where(F.col("author_id").isNotNull())
        .groupBy("appid", truncate_to_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_agg("author_id", SKETCH_BITS).alias("sketch"),
        )
        .join(catalog.select("appid", "genres"), "appid")
        .withColumn("genre", F.explode(distinct_names("genres")))
        .groupBy("genre", "month")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("period", F.explode(F.array(year_month, F.lit(ALL))))
        .groupBy("genre", "period")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors"),
        )
    )


def playtime_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 reviewer playtime per app, ignoring null and negative values."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "playtime_minutes", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        reviews.where(F.col("playtime_minutes") >= 0)
        .groupBy("appid")
        .agg(F.count("*").alias("n_reviews"), quantiles.alias("quantiles"))
        .select(
            "appid",
            "n_reviews",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(percentiles))
        )
    )
