"""Price, release, ranking and publisher reports. Each function expects one raw record per app."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.analytics.catalog_fields import with_release_date
from shelfmill.analytics.inputs import NONE, filter_games
from shelfmill.crawl.catalog import parse_list_price
from shelfmill.functions.lists import distinct_names, parse_valid_ids
from shelfmill.functions.numbers import parse_count
from shelfmill.operators.frames import lookup
from shelfmill.operators.ranking import top_per_group
from shelfmill.operators.sequences import with_running_sums
from shelfmill.scratch import materialize

ALL = "(all)"

_CUBE_KEYS = ["grain", "genre", "type"]


def _build_price_histograms(catalog: DataFrame) -> DataFrame:
    """Count apps per cube cell and price.

    A plain cube over apps exploded by genre would count an app once per genre in the totals. Instead, each
    app is exploded to one row per cell it belongs to, with null temporarily marking a rolled-up dimension.
    """
    genres = distinct_names("genres")
    genres_or_default = F.when(F.size(genres) > 0, genres).otherwise(
        F.array(F.lit(NONE))
    )
    rollup_marker = F.lit(None).cast("string")
    has_genre = F.col("genre").isNotNull()
    has_type = F.col("type").isNotNull()
    grain = (
        F.when(has_genre & has_type, "both")
        .when(has_genre, "genre")
        .when(has_type, "type")
    )
    return (
        catalog.select(
            genres_or_default.alias("genre"), "type", parse_list_price().alias("price")
        )
        .withColumn("genre", F.explode(F.array_append("genre", rollup_marker)))
        .withColumn(
            "type", F.explode(F.array(F.coalesce("type", F.lit(NONE)), rollup_marker))
        )
        .withColumn("grain", grain.otherwise("total"))
        .fillna(ALL)
        .groupBy(*_CUBE_KEYS, "price")
        .count()
    )


def genre_price_cube(catalog: DataFrame) -> DataFrame:
    """Compute app counts and the mean and exact median paid price by genre, by type, by both and overall."""
    price, count = F.col("price"), F.col("count")
    histograms = materialize(_build_price_histograms(catalog))
    n_paid = F.sum(F.when(price > 0, count))
    cell_stats = histograms.groupBy(_CUBE_KEYS).agg(
        F.sum(count).alias("n_apps"),
        F.sum(F.when(price == 0, count).otherwise(0)).alias("n_free"),
        F.sum(F.when(price.isNull(), count).otherwise(0)).alias("n_unpriced"),
        (F.sum(price * count) / n_paid).alias("mean_price"),
        n_paid.alias("n_paid"),
    )
    cumulative_counts = with_running_sums(
        histograms.where(price > 0), _CUBE_KEYS, ["price"], up_to=count
    )
    midpoint_offset = 2 * F.col("up_to") - F.col("n_paid")
    median = (
        F.min(F.when(midpoint_offset >= 0, price))
        + F.min(F.when(midpoint_offset > 0, price))
    ) / 2
    medians = (
        lookup(cumulative_counts, cell_stats, _CUBE_KEYS)
        .groupBy(_CUBE_KEYS)
        .agg(median.alias("median_price"))
    )
    return cell_stats.join(medians, _CUBE_KEYS, "left").drop("n_paid")


def release_calendar(catalog: DataFrame) -> DataFrame:
    """Count games per release year and genre, with the share of the yearly total and year-over-year change."""
    dated_games = with_release_date(filter_games(catalog)).where(
        F.col("released_on").isNotNull()
    )
    # Append a null genre that counts every game once, so the yearly total is computed in the same pass.
    genre = F.explode(
        F.array_append(distinct_names("genres"), F.lit(None).cast("string"))
    )
    counts = materialize(
        dated_games.select(
            F.year("released_on").alias("release_year"), genre.alias("genre")
        )
        .groupBy("release_year", "genre")
        .agg(F.count("*").alias("n_games"))
    )
    is_total = F.col("genre").isNull()
    yearly_totals = counts.where(is_total).select(
        "release_year", F.col("n_games").alias("n_in_year")
    )
    previous_year_window = (
        Window.partitionBy("genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    return lookup(counts.where(~is_total), yearly_totals, ["release_year"]).select(
        *counts.columns,
        (F.col("n_games") / F.col("n_in_year")).alias("year_share"),
        (
            F.col("n_games") - F.zeroifnull(F.sum("n_games").over(previous_year_window))
        ).alias("n_change"),
    )


def top_games_per_tag(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated games per user tag, breaking ties by higher review count."""
    metric_columns = ["rating_value", "review_count"]
    rated_games = (
        filter_games(catalog)
        .withColumns(
            {name: parse_count(F.col("user_review")[name]) for name in metric_columns}
        )
        .dropna(subset=metric_columns)
        .withColumn("tag", F.explode(distinct_names("user_tags")))
    )
    top_games = top_per_group(
        rated_games, ["tag"], [*map(F.desc, metric_columns), "appid"], k
    )
    return top_games.select("tag", "place", "appid", "name", *metric_columns)


def publisher_portfolio(catalog: DataFrame) -> DataFrame:
    """Aggregate apps, developers, mean price and reviews per publisher. Co-published apps count fully for each."""
    publisher_apps = catalog.select(
        F.explode(distinct_names("publishers")).alias("publisher"),
        "appid",
        "type",
        distinct_names("developers").alias("developers"),
        parse_list_price().alias("price"),
        F.zeroifnull(parse_count(F.col("user_review.review_count"))).alias("n_reviews"),
    )
    developer_rows = publisher_apps.select(
        "*", F.posexplode_outer("developers").alias("pos", "developer")
    )
    is_first_app_row = F.zeroifnull("pos") == 0
    return developer_rows.groupBy("publisher").agg(
        F.count_if(is_first_app_row).alias("n_apps"),
        F.count_if(is_first_app_row & (F.col("type") == "game")).alias("n_games"),
        F.count_if(F.col("developer") == F.col("publisher")).alias("n_self_made"),
        F.count_distinct("developer").alias("n_developers"),
        F.avg(F.when(is_first_app_row, F.col("price"))).alias("mean_price"),
        F.sum(F.when(is_first_app_row, F.col("n_reviews"))).alias("total_reviews"),
        F.min(F.struct(-F.col("n_reviews"), "appid"))["appid"].alias("top_appid"),
    )


def dlc_bundle_cost(catalog: DataFrame) -> DataFrame:
    """Compute the total price of each game plus all DLC listed on its store page."""
    app_prices = materialize(
        catalog.select(
            "appid",
            "type",
            parse_list_price().alias("price"),
            parse_valid_ids("dlc_list").alias("dlc_ids"),
        )
    )
    dlc_id = F.explode_outer(F.array_except("dlc_ids", F.array("appid")))
    game_dlc_pairs = filter_games(app_prices).select(
        "appid", "price", dlc_id.alias("dlc_id")
    )
    dlc_lookup = app_prices.select("appid", "price", F.lit(True)).toDF(
        "dlc_id", "add_on_price", "known"
    )
    dlc_price = F.zeroifnull(F.sum("add_on_price"))
    return (
        lookup(game_dlc_pairs, dlc_lookup, ["dlc_id"], "left")
        .groupBy("appid")
        .agg(
            F.count("dlc_id").alias("n_dlc"),
            (F.count("dlc_id") - F.count("known")).alias("n_unknown"),
            (F.count("known") - F.count("add_on_price")).alias("n_unpriced"),
            dlc_price.alias("dlc_price"),
            (F.max("price") + dlc_price).alias("total_price"),
        )
    )
