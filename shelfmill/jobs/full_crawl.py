"""End-to-end pipeline that populates a lake from the response logs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl.review_walks import DEFAULT_POLICY, ReviewPolicy
from shelfmill.jobs.catalog import ingest_catalog_pages, conform_contents
from shelfmill.jobs.discovery import discover_apps
from shelfmill.jobs.reviews import collect_reviews, conform_reviews
from shelfmill.lake import Lake
from shelfmill.scratch import temporary_scratch
from shelfmill.session import run_writes_concurrently
from shelfmill.sources.tables import read_table

STAGES = ("discover", "catalog", "reviews", "conform")


@dataclass(frozen=True)
class Crawl:
    """Pipeline that populates a lake from the response logs in ``data_dir``.

    Stages exchange data only through the lake. Each can be run independently or rerun, and skips the
    pages and apps that are already stored.
    """

    lake: Lake
    data_dir: str
    policy: ReviewPolicy = DEFAULT_POLICY

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the given stages in pipeline order."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
        for stage in sorted(set(stages), key=STAGES.index):
            with temporary_scratch():
                getattr(self, stage)()

    def discover(self) -> None:
        """Ingest tags and listings, and write the app id manifest."""
        discover_apps(
            self.lake,
            self._log("tag_responses"),
            self._log("listing_responses", spread=True),
        )

    def catalog(self) -> None:
        """Ingest a catalog record for each listed app."""
        ingest_catalog_pages(
            self.lake, self._listed_apps(), self._log("page_responses", spread=True)
        )

    def reviews(self) -> None:
        """Ingest the reviews of each cataloged app."""
        cataloged_apps = self.lake.catalog_journal.finished_ids()
        collect_reviews(
            self.lake,
            cataloged_apps,
            self._log("review_responses", spread=True),
            self.policy,
        )

    def conform(self) -> None:
        """Write the typed tags, contents and reviews tables."""
        run_writes_concurrently(
            self.lake.spark,
            lambda: self.lake.publish(self.lake.read("raw", "tags"), "tags"),
            lambda: conform_contents(self.lake),
            lambda: conform_reviews(self.lake),
        )

    def status(self) -> DataFrame:
        """Return each listed app's last completed stage and summary fields. Requires a conformed lake."""
        records = self.lake.read("transformed", "contents").select(
            "appid",
            "name",
            "type",
            F.col("price_overview.original_price").alias("price"),
            F.lit(True).alias("cataloged"),
        )
        review_counts = self.lake.read("transformed", "reviews").select(
            "appid", F.array_size("reviews").alias("n_reviews")
        )
        stage = (
            F.when(F.col("n_reviews").isNotNull(), "reviewed")
            .when(F.col("cataloged"), "cataloged")
            .otherwise("listed")
        )
        apps = (
            self._listed_apps()
            .join(records, "appid", "left")
            .join(review_counts, "appid", "left")
        )
        return apps.select(
            "appid", stage.alias("stage"), "name", "type", "price", "n_reviews"
        )

    def _log(self, table_name: str, spread: bool = False) -> DataFrame:
        return read_table(self.lake.spark, self.data_dir, table_name, spread)

    def _listed_apps(self) -> DataFrame:
        return self.lake.read("processed", "appids").select(
            F.col("appid").try_cast("bigint")
        )
