"""Base classes for streams that read from a landing zone and resume from a checkpoint."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmill import storage
from shelfmill.lake import Lake
from shelfmill.schemas import INPUT_TABLES
from shelfmill.scratch import temporary_scratch
from shelfmill.session import overriding
from shelfmill.sinks.keyed_table import KeyedTable

# By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"

# RocksDB keeps state on executor disk instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory where each input table's Parquet files arrive, at any depth under ``<folder>/<table>``."""

    folder: str
    max_files_per_batch: int = 10_000

    def path(self, table: str) -> str:
        """Return the landing directory for a table."""
        return f"{self.folder}/{table}"


@dataclass(frozen=True)
class Stream(ABC):
    """A streaming job that reads from a landing zone and stores its tables and checkpoint in a lake."""

    lake: Lake
    landing: LandingZone

    name: ClassVar[str]
    tables: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``commit``."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @property
    def output(self) -> KeyedTable:
        """The output table, named after the stream."""
        return self.lake.keyed_table(self.name)

    def result(self) -> DataFrame:
        """Return the result of all committed batches."""
        return self.output.read()

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (e.g. ``1 minute``) or, if unset, until caught up.

        ``partitions`` overrides the session's shuffle partition count. Spark fixes it permanently on the first
        start, and every partition, even an empty one, adds overhead to each batch of a stateful stream.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.lake.path("processed", "checkpoints", self.name),
            )
            .trigger(**trigger)
            .foreachBatch(temporary_scratch()(self.commit))
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        with overriding(self.lake.spark, _STATE_STORE_SETTINGS | shuffle_conf):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(partitions=partitions).awaitTermination()

    def read(self, table: str) -> DataFrame:
        """Read an input table from the landing zone as a stream, using its declared schema."""
        storage.make_folder(self.lake.spark, self.landing.path(table))
        return (
            self.lake.spark.readStream.schema(INPUT_TABLES[table])
            .option("maxFilesPerTrigger", self.landing.max_files_per_batch)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self.landing.path(table), recursiveFileLookup=True)
        )
