"""A bucketed, merge-on-read Parquet table with one row per key, maintained by upserts."""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmill import storage
from shelfmill.operators.frames import empty_frame, matching
from shelfmill.operators.ranking import first_per_group
from shelfmill.session import task_count

_COMMIT_NAME_RE = re.compile(r"([0-9]+)-(changes|snapshot)-([0-9]+)-[0-9a-f]+")

# Commit directories created by this process. It never deletes any others.
_own_commits: set[str] = set()


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    n_buckets: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table: each upsert writes its changes to a new directory; reads take the latest row per key.

    Rows are hash-bucketed on the first key column and sorted by key. ``buckets`` sets the bucket count of a
    new table and defaults to one per shuffle partition. Files are immutable, and a directory is visible only
    after Spark commits it, so an interrupted upsert leaves the table unchanged. A bucket with more than
    ``max_commits`` commits is compacted into a snapshot, from which later reads start. The last
    ``kept_versions`` versions remain readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    buckets: int | None = None
    max_commits: int = 32
    kept_versions: int = 8

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``.

        ``among`` restricts the read to the given keys. It must contain the first key column and may contain
        the others. The scan is pruned to those keys' buckets and to row groups within their min/max range.
        """
        commits = self._commits(before)
        if not commits:
            return empty_frame(self.spark, self.schema)
        if among is None:
            return self._newest(
                self._live_folders(commits, range(commits[0].n_buckets))
            )
        key = F.col(self.keys[0]).try_cast(
            StructType.fromDDL(self.schema)[self.keys[0]].dataType
        )
        bucket = F.pmod(F.hash(key), commits[0].n_buckets)
        buckets, min_key, max_key = among.agg(
            F.collect_set(bucket), F.min(key), F.max(key)
        ).collect()[0]
        return self._newest(
            self._live_folders(commits, buckets), among, key.between(min_key, max_key)
        )

    def upsert(
        self, rows: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, in one commit. Keys where ``remove`` is true are deleted.

        Streaming jobs pass the batch ID as ``version`` and derive the rows from ``read(before=version)``.
        A replayed batch then commits the same changes again, which makes the write idempotent.
        """
        commits = self._commits()
        latest_version = self._newest_version(commits)
        if version is None:
            version = latest_version + 1
        elif version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, beyond {version}; was a checkpoint lost?"
            )
        is_tombstone = F.lit(False) if remove is None else remove
        table_schema = StructType.fromDDL(self.schema)
        changes_df = rows.select(*table_schema.names, is_tombstone.alias("_removed"))
        n_buckets = (
            commits[0].n_buckets if commits else self.buckets or task_count(self.spark)
        )
        self._commit(
            changes_df.to(table_schema.add("_removed", "boolean")),
            version,
            "changes",
            n_buckets,
        )
        if version >= self.max_commits:
            self.compact(self.max_commits)
            self._expire()

    def compact(self, threshold: int = 1) -> None:
        """Compact each bucket with more than ``threshold`` commits into a snapshot of its current rows."""
        commits = self._commits()
        live_folders = self._live_folders(
            commits, range(commits[0].n_buckets if commits else 0)
        )
        if to_compact := {
            bucket: folders
            for bucket, folders in live_folders.items()
            if len(folders) > threshold
        }:
            rows = self._newest(to_compact).withColumn("_removed", F.lit(False))
            self._commit(
                rows,
                self._newest_version(commits),
                "snapshot",
                commits[0].n_buckets,
                to_compact,
            )

    def superseded(self) -> list[str]:
        """Return the commit directories that no retained version references.

        Upserts delete those written by the same process. The rest are left for the lake's owner to clean up.
        """
        old_commits = self._commits(
            self._newest_version(self._commits()) - self.kept_versions + 1
        )
        live_folders = self._live_folders(
            old_commits, range(old_commits[0].n_buckets if old_commits else 0)
        )
        referenced_folders = {
            folder.rpartition("/")[0]
            for folders in live_folders.values()
            for folder in folders
        }
        return [
            commit.folder
            for commit in old_commits
            if commit.folder not in referenced_folders
        ]

    def _expire(self) -> None:
        for folder in _own_commits.intersection(self.superseded()):
            filesystem, fs_path = storage.get_fs_and_path(self.spark, folder)
            filesystem.delete(fs_path, True)
            _own_commits.remove(folder)

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        n_buckets: int,
        snapshot_buckets: Collection[int] = (),
    ) -> None:
        folder = f"{self.path}/{version:010d}-{kind}-{n_buckets}-{uuid.uuid4().hex}"
        _own_commits.add(folder)
        # Create the bucket directories up front so that a snapshot also covers buckets with no remaining rows.
        for bucket in snapshot_buckets:
            storage.make_folder(self.spark, f"{folder}/bucket={bucket}")
        metadata_cols = {
            "_version": F.lit(version).cast("bigint"),
            "bucket": F.pmod(F.hash(self.keys[0]), n_buckets),
        }
        bucketed_df = (
            rows.withColumns(metadata_cols)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", *self.keys)
        )
        bucketed_df.write.parquet(folder, mode="append", partitionBy="bucket")

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List all commit attempts, including incomplete ones, newest first."""
        matches = [
            _COMMIT_NAME_RE.fullmatch(name)
            for name in storage.list_child_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        if not all(matches):
            raise ValueError(
                f"{self.path} holds commits in a layout without buckets; load them into a new table"
            )
        commits = (
            _Commit(
                int(match[1]),
                match[2] == "snapshot",
                int(match[3]),
                f"{self.path}/{match[0]}",
            )
            for match in matches
        )
        return sorted(
            (commit for commit in commits if before is None or commit.version < before),
            reverse=True,
        )

    def _newest_version(self, commits: list[_Commit]) -> int:
        return next(
            (
                commit.version
                for commit in commits
                if storage.is_committed(self.spark, commit.folder)
            ),
            -1,
        )

    def _live_folders(
        self, commits: list[_Commit], buckets: Collection[int]
    ) -> dict[int, list[str]]:
        """Map each bucket to one committed directory per version, newest first, back to its latest snapshot."""
        live_folders, pending_buckets, seen_commits = (
            {bucket: [] for bucket in buckets},
            set(buckets),
            set(),
        )
        for commit in commits:
            if (
                pending_buckets
                and commit[:2] not in seen_commits
                and storage.is_committed(self.spark, commit.folder)
            ):
                child_names = set(storage.list_child_names(self.spark, commit.folder))
                commit_buckets = {
                    bucket
                    for bucket in pending_buckets
                    if f"bucket={bucket}" in child_names
                }
                for bucket in commit_buckets:
                    live_folders[bucket].append(f"{commit.folder}/bucket={bucket}")
                if commit.is_snapshot:
                    pending_buckets -= commit_buckets
                else:
                    seen_commits.add(commit[:2])
        return live_folders

    def _newest(
        self,
        live_folders: dict[int, list[str]],
        among: DataFrame | None = None,
        range_filter: Column | None = None,
    ) -> DataFrame:
        if not any(live_folders.values()):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _removed boolean"
        )
        rows = reader.parquet(
            *(folder for folders in live_folders.values() for folder in folders)
        )
        if among is not None:
            rows = matching(rows.where(range_filter), among, among.columns)
        if any(len(folders) > 1 for folders in live_folders.values()):
            rows = first_per_group(rows, self.keys, F.desc("_version"))
        return rows.where(~F.col("_removed")).drop("_version", "_removed")
