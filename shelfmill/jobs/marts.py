"""Data marts: derived tables persisted in the lake for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.analytics import estimates, networks
from shelfmill.crawl.catalog import parse_list_price
from shelfmill.functions.lists import distinct_names
from shelfmill.functions.text import name_key
from shelfmill.lake import Lake
from shelfmill.operators.frames import lookup
from shelfmill.operators.sequences import build_validity_periods
from shelfmill.sinks.files import write_id_manifest

FRONTIER_IDS = "frontier_appids.txt"

# Maps each role to the catalog array column that holds its names.
ROLE_COLUMNS = {
    "developer": "developers",
    "publisher": "publishers",
    "genre": "genres",
    "tag": "user_tags",
}


def build_price_history(lake: Lake, app_contents: DataFrame) -> DataFrame:
    """Overwrite and return the price history table, with one row per app and price validity period."""
    price_snapshots = app_contents.select(
        "appid", "crawled_at", parse_list_price().alias("price")
    ).distinct()
    periods = build_validity_periods(price_snapshots, "appid", "crawled_at", "price")
    return lake.publish(
        periods.withColumnRenamed("n_rows", "n_visits"), "price_history"
    )


def build_bridge_tables(lake: Lake, catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """Overwrite each role's name dimension and app bridge table, and return their join.

    The tables are ``dimensions/role=<role>`` and ``bridges/role=<role>``. The surrogate key is a hash of
    the name, so it is stable across runs without a persisted sequence.
    """
    name_arrays = catalog.select(
        "appid", *(F.col(column).alias(role) for role, column in ROLE_COLUMNS.items())
    )
    exploded_names = (
        name_arrays.unpivot("appid", list(ROLE_COLUMNS), "role", "names")
        .withColumn("name", F.explode(distinct_names("names")))
        .withColumn("pos", (F.array_position("names", F.col("name")) - 1).cast("int"))
    )
    name_id = F.substring(F.sha2("name", 256), 1, 32).alias("name_id")
    tag_ids = tags.groupBy(name_key(F.col("name")).alias("spelling")).agg(
        F.min("tagid").alias("tagid")
    )
    dimension_rows = (
        exploded_names.groupBy("role", "name")
        .agg(F.count("*").alias("n_apps"))
        .join(
            tag_ids,
            (F.col("role") == "tag") & (name_key(F.col("name")) == F.col("spelling")),
            "left",
        )
        .select(name_id, "name", "n_apps", "tagid", "role")
    )
    dimensions = lake.publish(dimension_rows, "dimensions", partition_by="role")
    bridges = lake.publish(
        exploded_names.select("appid", name_id, "pos", "role"),
        "bridges",
        partition_by="role",
    )
    joined = lookup(bridges, dimensions, ["role", "name_id"])
    return joined.select("appid", "role", "name", "pos", "n_apps", "tagid")


def store_listing_sketches(lake: Lake, listing_responses: DataFrame) -> DataFrame:
    """Upsert a sketch for each listing pagination in the responses and return all stored sketches."""
    table = lake.keyed_table("walk_sketches")
    table.upsert(estimates.build_listing_sketches(listing_responses))
    return table.read()


def extend_frontier(lake: Lake, catalog: DataFrame) -> DataFrame:
    """Overwrite the frontier manifest with the uncataloged ids reachable via DLC links; return all paths."""
    dlc_paths = networks.dlc_reach(catalog)
    uncataloged_ids = (
        dlc_paths.where(~F.col("cataloged"))
        .select(F.col("reached_appid").alias("appid"))
        .distinct()
    )
    write_id_manifest(uncataloged_ids, lake.path("processed", "appids", FRONTIER_IDS))
    return dlc_paths
