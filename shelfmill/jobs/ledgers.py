"""Jobs that read, resume from and repair the id manifests."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import ledgers
from shelfmill.crawl.review_lines import get_apps_with_reviews, conform_reviews
from shelfmill.lake import APP_ID_ARRAY, APP_IDS, DONE_IDS, REVIEWED_IDS, Lake
from shelfmill.scratch import materialize
from shelfmill.sinks.files import write_id_manifest
from shelfmill.sources.landed import list_landed_ids, read_batch_manifests

LEDGER_FILES = {ledgers.DONE: DONE_IDS, ledgers.REVIEWED: REVIEWED_IDS}

# The manifest files that determine each status within a batch.
_FILES_BY_STATUS = {
    "listed": [APP_ID_ARRAY, APP_IDS],
    "done": [DONE_IDS],
    "reviewed": [REVIEWED_IDS],
}


def batch_status(lake: Lake) -> DataFrame:
    """Return ``listed``, ``done`` and ``reviewed`` flags for each batch directory and app id."""
    files = [file for names in _FILES_BY_STATUS.values() for file in names]
    ids = read_batch_manifests(lake.spark, lake.path("processed", "appids"), files)
    flags = (
        F.bool_or(F.col("name").isin(names)).alias(status)
        for status, names in _FILES_BY_STATUS.items()
    )
    return ids.groupBy("batch", "appid").agg(*flags)


def filter_not_landed(
    apps: DataFrame, landing_dir: str, suffix: str = ".json"
) -> DataFrame:
    """Return the apps that have no file in the directory yet, based on file names only."""
    landed_ids = list_landed_ids(apps.sparkSession, landing_dir, suffix).select(
        F.col("appid").alias("stem")
    )
    return apps.join(
        landed_ids, F.col("appid").cast("string") == F.col("stem"), "left_anti"
    )


def _union_by_manifest(apps_by_manifest: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        apps.select(
            F.lit(manifest).alias("manifest"), F.col("appid").try_cast("bigint")
        )
        for manifest, apps in apps_by_manifest.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def repair_ledgers(
    lake: Lake, manifests: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rebuild both ledgers and return the mismatches between the manifests and the records and review lines.

    The rebuilt ledgers list every app that has data in those tables or in the lake's raw zone.
    """
    input_ids = materialize(
        _union_by_manifest(
            {ledgers.DONE: records, ledgers.REVIEWED: get_apps_with_reviews(lines)}
        ).distinct()
    )
    ledger_ids = manifests.where(F.col("manifest").isin(*LEDGER_FILES))
    mismatches = materialize(ledgers.find_ledger_mismatches(ledger_ids, input_ids))

    reviewed_apps = conform_reviews(lake.read("raw", "reviews")).dropna()
    raw_by_manifest = {
        ledgers.DONE: lake.read("raw", "contents"),
        ledgers.REVIEWED: reviewed_apps,
    }
    stored_ids = materialize(
        input_ids.unionByName(_union_by_manifest(raw_by_manifest)).dropna().distinct()
    )
    for manifest, file in LEDGER_FILES.items():
        write_id_manifest(
            ledgers.get_manifest_ids(stored_ids, manifest),
            lake.path("processed", "appids", file),
        )

    rebuilt_ledgers = {
        manifest: lake.read("processed", "appids", file)
        for manifest, file in LEDGER_FILES.items()
    }
    if not ledgers.find_ledger_mismatches(
        _union_by_manifest(rebuilt_ledgers), stored_ids
    ).isEmpty():
        raise RuntimeError("the rebuilt ledgers do not match the stored data")
    return mismatches
