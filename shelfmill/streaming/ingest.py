"""Streams that ingest store pages and reviews as crawler responses arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import catalog, review_walks
from shelfmill.crawl.ledgers import filter_to_apps, exclude_apps
from shelfmill.crawl.review_walks import DEFAULT_POLICY, ReviewPolicy
from shelfmill.jobs.catalog import extract_page_outcomes
from shelfmill.operators.frames import repartition_if_small
from shelfmill.scratch import materialize
from shelfmill.session import run_writes_concurrently
from shelfmill.streaming.base import Stream


@dataclass(frozen=True)
class CatalogIngest(Stream):
    """Upsert a raw record for each app not in ``done_apps``, using its lowest-numbered accepted attempt.

    A rejected page is reported and leaves its app pending, so a retry that arrives later is still ingested.
    """

    done_apps: DataFrame

    name = "catalog_ingest"
    tables = ("page_responses",)

    def source(self) -> DataFrame:
        return self.read("page_responses")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = extract_page_outcomes(
            exclude_apps(repartition_if_small(batch_df), self.done_apps)
        )
        existing = self.output.read(before=batch_id, among=outcomes.select("appid"))
        existing = existing.select("appid", F.col("attempt").alias("stored_attempt"))
        should_upsert = F.coalesce(
            F.col("attempt") < F.col("stored_attempt"), F.lit(True)
        )
        records = (
            catalog.get_first_accepted_records(outcomes)
            .join(existing, "appid", "left")
            .where(should_upsert)
        )
        run_writes_concurrently(
            self.lake.spark,
            lambda: self.output.upsert(records, batch_id),
            lambda: self.lake.report(
                catalog.get_rejected_pages(outcomes), self.name, f"batch={batch_id}"
            ),
        )

    def done_ids(self) -> DataFrame:
        """Return the IDs of apps that are in ``done_apps`` or have a committed record."""
        return (
            self.done_apps.select("appid")
            .union(self.result().select("appid"))
            .distinct()
        )


@dataclass(frozen=True)
class ReviewCollection(Stream):
    """Collect the retained review objects of each app in ``pending_apps`` whose pagination has finished.

    Each response is parsed once, on arrival. Pagination is then recomputed from the stored page summaries for
    the apps in the batch, so a late page can complete an app and a late attempt can correct or retract its row.
    """

    pending_apps: DataFrame
    policy: ReviewPolicy = DEFAULT_POLICY

    name = "review_collection"
    tables = ("review_responses",)

    def source(self) -> DataFrame:
        return self.read("review_responses")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = filter_to_apps(repartition_if_small(batch_df), self.pending_apps)
        incoming = review_walks.summarize_responses(responses, self.policy)
        page_table = self.lake.keyed_table("review_pages")
        existing = page_table.read(before=batch_id, among=batch_df.select("appid"))
        summaries = incoming.withColumn("is_new", F.lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        pages = materialize(review_walks.select_best_attempts(summaries))
        pagination_results = review_walks.resolve_pagination(pages, self.policy.quota)
        run_writes_concurrently(
            self.lake.spark,
            lambda: self.output.upsert(
                pagination_results, batch_id, remove=~F.col("finished")
            ),
            lambda: page_table.upsert(pages.where("is_new"), batch_id),
        )

    def ledger(self) -> DataFrame:
        """Return the IDs of apps whose reviews are committed."""
        return self.result().select("appid")
