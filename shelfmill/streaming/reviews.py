"""Streams over fetched reviews, which may be duplicated, arrive late or be edited."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.dates import truncate_to_day
from shelfmill.operators.ranking import latest_per_key
from shelfmill.operators.sequences import with_previous
from shelfmill.scratch import materialize
from shelfmill.session import run_writes_concurrently
from shelfmill.streaming.base import Stream

_DAY_KEY = ["appid", "review_date"]
_COUNT_COLUMNS = ["n_reviews", "n_up", "n_down"]


def _count_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Aggregate review versions into count deltas per app and day. A negative ``sign`` retracts them."""
    conditions = [F.lit(True), F.col("voted_up"), ~F.col("voted_up")]
    counts = (
        (sign * F.count_if(cond)).alias(name)
        for name, cond in zip(_COUNT_COLUMNS, conditions, strict=True)
    )
    return versions.groupBy(_DAY_KEY).agg(*counts)


@dataclass(frozen=True)
class DailyReviews(Stream):
    """Count total, positive and negative reviews per app and creation date, with the app name from ``catalog``.

    Only the latest version of each review is counted. A newer version retracts the stored version's counts, so
    a batch never has to re-aggregate a day, however many reviews it has.
    """

    catalog: DataFrame

    name = "daily_reviews"
    tables = ("user_reviews",)

    def source(self) -> DataFrame:
        review_date = truncate_to_day("created_at").alias("review_date")
        return self.read("user_reviews").select(
            "review_id", "fetched_at", "appid", review_date, "voted_up"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        version_table = self.lake.keyed_table("counted_reviews")
        existing = version_table.read(
            before=batch_id, among=batch_df.select("review_id")
        )
        changes = materialize(
            latest_per_key(batch_df, "review_id", "fetched_at")
            .join(
                existing.select("review_id", F.struct("*").alias("old")),
                "review_id",
                "left",
            )
            .where(
                F.col("old").isNull() | (F.col("fetched_at") > F.col("old.fetched_at"))
            )
        )
        superseded = changes.where(F.col("old").isNotNull()).select("old.*")
        deltas = _count_deltas(changes, 1).unionByName(_count_deltas(superseded, -1))
        old_totals = self.output.read(before=batch_id, among=deltas.select(_DAY_KEY))
        totals = (
            deltas.unionByName(old_totals)
            .groupBy(_DAY_KEY)
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )
        run_writes_concurrently(
            self.lake.spark,
            lambda: self.output.upsert(
                totals, batch_id, remove=F.col("n_reviews") == 0
            ),
            lambda: version_table.upsert(changes, batch_id),
        )

    def result(self) -> DataFrame:
        enriched = self.output.read().join(
            self.catalog.select("appid", "name"), "appid", "left"
        )
        return enriched.select(*_DAY_KEY, "name", *_COUNT_COLUMNS)


@dataclass(frozen=True)
class VerdictFlips(Stream):
    """Detect fetches in which a review's ``voted_up`` differs from the previous fetch.

    Every fetch with a non-null vote is stored with its predecessor, and the history of each review in the batch
    is re-sorted. Review text is compared by SHA-256 digest, so the text itself is never stored or shuffled.
    """

    name = "verdict_flips"
    tables = ("user_reviews",)

    def source(self) -> DataFrame:
        voted_reviews = self.read("user_reviews").where(F.col("voted_up").isNotNull())
        digest = F.unhex(F.sha2("review", 256)).alias("digest")
        return voted_reviews.select(
            "review_id", "fetched_at", "appid", "voted_up", digest
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.output.read(
            before=batch_id, among=batch_df.select("review_id")
        ).drop("previous")
        history = with_previous(
            batch_df.unionByName(existing).distinct(),
            keys=["review_id"],
            order=["fetched_at"],
            columns=["fetched_at", "voted_up", "digest"],
        )
        self.output.upsert(history, batch_id)

    def result(self) -> DataFrame:
        flips = self.output.read().where(
            F.col("voted_up") != F.col("previous.voted_up")
        )
        return flips.select(
            "review_id",
            F.col("fetched_at").alias("flipped_at"),
            "appid",
            "voted_up",
            F.col("previous.fetched_at").alias("previous_at"),
            (~F.col("digest").eqNullSafe(F.col("previous.digest"))).alias(
                "text_changed"
            ),
        )
