"""Streams that monitor the request logs for new apps, crawler health and page crawler lag."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.crawl import health
from shelfmill.crawl.listings import parse_listings, explode_appids
from shelfmill.functions.dates import from_instant, to_instant, whole_seconds_between
from shelfmill.operators.sequences import as_of_join
from shelfmill.scratch import materialize
from shelfmill.streaming.base import Stream


@dataclass(frozen=True)
class NewAppIds(Stream):
    """Track app IDs on valid listing pages that are not in ``known_apps``, with their first-seen time and tag."""

    known_apps: DataFrame

    name = "new_app_ids"
    tables = ("listing_responses",)
    output_mode = "update"

    def source(self) -> DataFrame:
        listed_apps = explode_appids(
            parse_listings(self.read("listing_responses")), "fetched_at", "tagid"
        )
        occurrence = F.struct(
            F.col("fetched_at").alias("first_seen_at"),
            F.col("tagid").alias("first_tagid"),
        )
        new_apps = listed_apps.join(
            self.known_apps.select("appid"), "appid", "left_anti"
        )
        return (
            new_apps.groupBy("appid")
            .agg(F.min(occurrence).alias("first"))
            .select("appid", "first.*")
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_df, batch_id)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch. Streaming deduplication would shuffle all copies to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


@dataclass(frozen=True)
class CrawlHealth(Stream):
    """Count requests and failures per crawler over sliding windows.

    By default there is no watermark, so the state holds a key for every request. For a long-running stream,
    set ``max_lateness`` (e.g. ``7 days``) to add a watermark that bounds the state size.
    """

    window: str = "1 hour"
    slide: str = "15 minutes"
    max_lateness: str | None = None

    name = "crawl_health"
    tables = tuple(health.LOG_TABLES.values())
    output_mode = "update"

    def source(self) -> DataFrame:
        requests = health.union_request_logs(
            {kind: self.read(table) for kind, table in health.LOG_TABLES.items()}
        )
        # Spark supports watermarks only on TIMESTAMP columns, not TIMESTAMP_NTZ.
        requests = _deduplicate_within_batches(requests).withColumn(
            "fetched_at", to_instant(F.col("fetched_at"))
        )
        if self.max_lateness:
            requests = requests.withWatermark("fetched_at", self.max_lateness)
        return (
            requests.dropDuplicates(["kind", "request", "fetched_at"])
            .groupBy("kind", F.window("fetched_at", self.window, self.slide))
            .agg(
                *health.request_count_aggs(),
                F.count_if(F.col("status").isNull()).alias("n_no_response")
            )
            .withColumn("window_start", from_instant(F.col("window.start")))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_df, batch_id)


@dataclass(frozen=True)
class ListingToPageLag(Stream):
    """Match each page fetch to the earliest listing of its app within the preceding ``horizon``.

    A stream-stream interval join would pair each fetch with every such listing. A forward as-of join from the
    start of the lookback window finds the earliest directly, and is recomputed only for the apps in the batch.
    """

    horizon: timedelta = timedelta(hours=24)

    name = "listing_to_page_lag"
    tables = ("listing_responses", "page_responses")

    def source(self) -> DataFrame:
        listings = explode_appids(
            parse_listings(self.read("listing_responses")), "fetched_at"
        )
        fetches = self.read("page_responses").select("appid", "attempt", "fetched_at")
        return fetches.unionByName(listings, allowMissingColumns=True)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df.distinct())
        is_listing = F.col("attempt").isNull()
        listings = events.where(is_listing).select(
            "appid", F.col("fetched_at").alias("listed_at")
        )
        listing_table = self.lake.keyed_table("app_sightings")
        listing_table.upsert(listings, batch_id)

        existing_fetches = self.output.read(
            before=batch_id, among=listings.select("appid")
        ).drop("listed_at")
        lookback_start = F.timestamp_add(
            "SECOND", F.lit(-int(self.horizon.total_seconds())), "fetched_at"
        )
        fetches = (
            events.where(~is_listing)
            .unionByName(existing_fetches)
            .distinct()
            .withColumn("since", lookback_start)
        )
        listing_history = listing_table.read(among=fetches.select("appid"))
        matched = as_of_join(
            fetches, listing_history, "appid", "since", "listed_at", forward=True
        )
        valid_listed_at = F.when(
            F.col("listed_at") <= F.col("fetched_at"), F.col("listed_at")
        )
        self.output.upsert(matched.withColumn("listed_at", valid_listed_at), batch_id)

    def result(self) -> DataFrame:
        lag = whole_seconds_between(F.col("listed_at"), F.col("fetched_at"))
        return (
            self.output.read()
            .dropna()
            .select("appid", "attempt", "listed_at", lag.alias("lag_seconds"))
        )
