"""App id manifests that track which apps each crawl stage has to process and which it has completed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import matching, anti_join

LISTED, DONE, REVIEWED = "all", "done", "reviewed"

# Maps each stage to its (input manifest, completed manifest).
STAGES = {"catalog": (LISTED, DONE), "reviews": (DONE, REVIEWED)}


def get_manifest_ids(manifests: DataFrame, manifest_name: str) -> DataFrame:
    """Return the ``appid`` of each row in the given manifest."""
    return manifests.where(F.col("manifest") == manifest_name).select("appid")


def exclude_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the rows whose ``appid`` is not in ``apps``. Unlike a set difference, this preserves duplicates."""
    return anti_join(df, apps, ["appid"])


def filter_to_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the rows whose ``appid`` is in ``apps``."""
    return matching(df, apps, ["appid"])


def pending_apps(manifests: DataFrame, stage: str) -> DataFrame:
    """Return the distinct apps that are in a stage's input manifest but not in its completed manifest."""
    input_manifest, completed_manifest = STAGES[stage]
    return (
        manifests.where(F.col("manifest").isin(input_manifest, completed_manifest))
        .groupBy("appid")
        .agg(F.bool_and(F.col("manifest") == input_manifest).alias("pending"))
        .where("pending")
        .select("appid")
    )


def summarize_progress(manifests: DataFrame) -> DataFrame:
    """Count distinct apps per stage: total, done, pending, and completed but absent from the input manifest."""
    membership = manifests.groupBy("appid").agg(
        *(
            F.bool_or(F.col("manifest") == name).alias(f"in_{name}")
            for name in (LISTED, DONE, REVIEWED)
        )
    )
    stage_summaries = []
    for stage, manifest_names in STAGES.items():
        in_input, is_completed = (F.col(f"in_{name}") for name in manifest_names)
        stage_summaries.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.count_if(in_input).alias("n_total"),
                F.count_if(in_input & is_completed).alias("n_done"),
                F.count_if(in_input & ~is_completed).alias("n_pending"),
                F.count_if(is_completed & ~in_input).alias("n_stray"),
            )
        )
    return membership.agg(F.array(*stage_summaries).alias("lines")).select(
        F.inline("lines")
    )


def find_ledger_mismatches(recorded: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile ledger entries with stored data on ``manifest`` and ``appid``, and return the mismatches.

    ``problem`` is ``lost`` for an app recorded without data and ``unrecorded`` for the reverse.
    """
    recorded_keys = recorded.select("manifest", "appid", F.lit(False).alias("has_data"))
    stored_keys = stored.select("manifest", "appid", F.lit(True).alias("has_data"))
    problem = F.when(F.bool_and("has_data"), "unrecorded").when(
        ~F.bool_or("has_data"), "lost"
    )
    reconciled = (
        recorded_keys.unionByName(stored_keys)
        .groupBy("manifest", "appid")
        .agg(problem.alias("problem"))
    )
    return reconciled.where(F.col("problem").isNotNull())
