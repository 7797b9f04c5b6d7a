"""Append-only JSON Lines sink with a ledger of the app IDs it contains."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.operators.frames import anti_join
from shelfmill.sinks.files import write_id_manifest, write_lines
from shelfmill.sources.landed import parse_id_lines, read_json_lines, read_text

_BATCH_NAME_RE = re.compile(r"batch-([0-9]+)")


@dataclass(frozen=True)
class Journal:
    """Exactly-once storage for the apps completed by a resumable job.

    Each run appends a batch directory of JSON lines, then a ledger part with the same name whose IDs are
    read back from that batch. A crash can therefore leave a batch without a ledger part, but never the
    reverse. Reading the ledger first recovers any missing parts, without rescanning batches already recorded.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    data_path: str
    ledger_path: str

    def finished_ids(self) -> DataFrame:
        """Return each ``appid`` in the ledger, possibly with duplicates. A missing ledger is treated as empty."""
        self._record_open_batches()
        return self._ids(self.ledger_path)

    def stored_ids(self) -> DataFrame:
        """Return each ``appid`` that has a record in one of this journal's batches."""
        self._record_open_batches()
        return self._ids(*map(self._part, self._batches(self.data_path)))

    def lines(self) -> DataFrame:
        """Return the ``text`` of each line in this journal's batches, ignoring other files under ``data_path``."""
        return read_text(
            self.spark,
            *(f"{self.data_path}/{batch}" for batch in self._batches(self.data_path)),
        )

    def append(self, apps_df: DataFrame, line: Column) -> None:
        """Append one JSON line per app and record the IDs in the ledger. No-op if ``apps_df`` is empty."""
        if apps_df.isEmpty():
            return
        existing_batches = self._batches(self.data_path) + self._batches(
            storage.resolve_current_path(self.spark, self.ledger_path)
        )
        batch_number = (
            max(
                (int(_BATCH_NAME_RE.fullmatch(name)[1]) for name in existing_batches),
                default=0,
            )
            + 1
        )
        write_lines(
            apps_df, line, f"{self.data_path}/batch-{batch_number:06d}", append=True
        )
        self._record_open_batches()

    def record(self, ids: DataFrame, part_name: str) -> None:
        """Add app IDs to a named ledger part, e.g. to import apps completed by a legacy system."""
        storage.convert_file_to_folder(self.spark, self.ledger_path)
        path = self._part(part_name)
        ids = ids.select(F.col("appid").cast("string"))
        write_id_manifest(
            anti_join(ids, parse_id_lines(read_text(self.spark, path)), ["appid"]),
            path,
            append=True,
        )

    def _part(self, name: str) -> str:
        return f"{storage.resolve_current_path(self.spark, self.ledger_path)}/{name}"

    def _ids(self, *paths: str) -> DataFrame:
        return parse_id_lines(read_text(self.spark, *paths)).select(
            F.col("appid").try_cast("bigint")
        )

    def _batches(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_child_names(self.spark, folder)
            if _BATCH_NAME_RE.fullmatch(name)
        ]

    def _record_open_batches(self) -> None:
        for batch in self._batches(self.data_path):
            if not storage.is_committed(self.spark, self._part(batch)):
                self.record(
                    read_json_lines(
                        self.spark, f"{self.data_path}/{batch}", "appid string"
                    ),
                    batch,
                )
