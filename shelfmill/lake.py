"""Data lake access, with the layout ``<root>/<zone>/<dataset>/...``.

``raw`` holds crawled data as JSON, ``processed`` holds id manifests and job state, ``transformed`` holds
typed Parquet tables, and ``rejects`` holds input that a job could not process, with the reason.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmill import schemas, storage
from shelfmill.crawl.catalog import normalize_catalog
from shelfmill.crawl.review_lines import parse_review_lines
from shelfmill.scratch import scratch_folder
from shelfmill.sinks.files import write_table
from shelfmill.sinks.journal import Journal
from shelfmill.sinks.keyed_table import KeyedTable
from shelfmill.sources import landed

# File names that the crawlers expect.
TAG_SNAPSHOT = "tags.json"
APP_IDS = "appids.txt"
APP_ID_ARRAY = "all_appids.json"
DONE_IDS = "done_appids.txt"
REVIEWED_IDS = "resumable_app_review.txt"
SAVED_PAGES = "databucket"

# Dataset in the transformed zone that holds the trained language detector.
LANGUAGE_DETECTOR = "language_detector"

# Spark conf key that holds the path of the config file.
CONFIG_SETTING = "spark.shelfmill.config"


def read_config(path: str) -> dict[str, Any]:
    """Load a TOML config file, which must define the lake's ``root``."""
    config = tomllib.loads(Path(path).read_text("utf-8"))
    if "root" not in config:
        raise ValueError(f"{path} does not name the lake's root")
    return config


@dataclass(frozen=True)
class Lake:
    """A data lake on any Hadoop file system. ``zones`` and ``datasets`` override its directory names."""

    spark: SparkSession
    root: str
    zones: Mapping[str, str] = field(default_factory=dict)
    datasets: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Any]) -> Self:
        """Create a lake from a config with ``root`` and optional ``zones`` and ``datasets``."""
        return cls(
            spark, config["root"], config.get("zones", {}), config.get("datasets", {})
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "lake"))

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the lake defined by the session's config file, or a new scratch lake if none is set."""
        config_path = spark.conf.get(CONFIG_SETTING, None)
        return (
            cls.from_config(spark, read_config(config_path))
            if config_path
            else cls.scratch(spark)
        )

    def path(self, zone: str, dataset: str, *parts: str) -> str:
        """Return the path of a dataset, or of a file or directory within it."""
        dir_names = [self.zones.get(zone, zone), self.datasets.get(dataset, dataset)]
        return "/".join([self.root.rstrip("/"), *dir_names, *parts])

    def read(self, zone: str, dataset: str, file: str | None = None) -> DataFrame:
        """Read a dataset, or one file or directory within it, using its registered schema."""
        if (
            keyed_spec := schemas.KEYED_DATASETS.get(dataset)
        ) and keyed_spec.zone == zone:
            return self.keyed_table(dataset).read()
        path = storage.resolve_current_path(self.spark, self.path(zone, dataset)) + (
            f"/{file}" if file else ""
        )
        match zone, dataset:
            case "raw", "tags":
                return landed.read_tags(
                    self.spark, self.path(zone, dataset, file or TAG_SNAPSHOT)
                )
            case "raw", "appids":
                return landed.read_listing_pages(self.spark, path)
            case "raw", "contents":
                return landed.read_json_lines(
                    self.spark, path, schemas.RAW_CONTENT_SCHEMA
                )
            case "raw", "reviews":
                lines = parse_review_lines(landed.read_text(self.spark, path), "text")
                return lines.where("is_valid").select("appid", "reviews")
            case "processed", "appids":
                return landed.read_id_manifest(
                    self.spark, self.path(zone, dataset, file or APP_IDS)
                )
            case "transformed", _ if dataset in schemas.TRANSFORMED_DATASETS:
                return self.spark.read.schema(
                    schemas.TRANSFORMED_DATASETS[dataset]
                ).parquet(path)
            case "transformed" | "rejects", _:
                return self.spark.read.parquet(path)
        raise KeyError(f"no dataset {dataset!r} is registered in zone {zone!r}")

    def catalog(self, zone: str = "raw") -> DataFrame:
        """Return each app's latest record in a zone's ``contents``, normalized for reports and models."""
        return normalize_catalog(self.read(zone, "contents"))

    def publish(
        self, df: DataFrame, dataset: str, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table in the transformed zone and return the stored table."""
        path = self.path("transformed", dataset)
        write_table(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(
            storage.resolve_current_path(self.spark, path)
        )

    def report(self, df: DataFrame, dataset: str, *parts: str) -> None:
        """Write a job's rejected rows to the rejects zone, overwriting the previous report."""
        write_table(df, self.path("rejects", dataset, *parts))

    def keyed_table(self, dataset: str) -> KeyedTable:
        """Return the table for a registered dataset that is maintained by upserts."""
        zone, key_ddl, value_ddl = schemas.KEYED_DATASETS[dataset]
        schema = f"{key_ddl}, {value_ddl}" if value_ddl else key_ddl
        return KeyedTable(
            self.spark,
            self.path(zone, dataset),
            StructType.fromDDL(key_ddl).names,
            schema,
        )

    @property
    def catalog_journal(self) -> Journal:
        """The journal for the raw catalog and its done manifest."""
        return Journal(
            self.spark,
            self.path("raw", "contents"),
            self.path("processed", "appids", DONE_IDS),
        )

    @property
    def review_journal(self) -> Journal:
        """The journal for the raw reviews and their ledger."""
        ledger_path = self.path("processed", "appids", REVIEWED_IDS)
        return Journal(self.spark, self.path("raw", "reviews"), ledger_path)
