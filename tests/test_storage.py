"""Tests for file I/O, journals, keyed tables and scratch storage, with a focus on interrupted writes."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmill import storage
from shelfmill.scratch import materialize, scratch_folder, temporary_scratch
from shelfmill.session import overriding
from shelfmill.sinks import keyed_table
from shelfmill.sinks.files import write_files, write_id_manifest
from shelfmill.sinks.keyed_table import KeyedTable
from shelfmill.sources import landed
from shelfmill.sources.folders import list_files, iter_listing_batches, with_file_text
from tests.support import assert_same_rows, make_df, read_part_file_lines


def with_failing_filter(df):
    """Add a filter that fails the Spark job when the DataFrame is evaluated."""
    return df.repartition(2).where(F.assert_true(F.rand() < 0).isNull())


def test_named_files_round_trip(spark, tmp_path):
    files = [
        ("a/empty.json", ""),
        ("a/_hidden.gz", "é\r\n🎮"),
        ("b c/x:y%20.txt", "two\nlines\n"),
    ]
    write_files(
        make_df(spark, [*files, ("top.txt", "")], "path string, text string"),
        str(tmp_path),
    )
    paths_df = list_files(spark, str(tmp_path), depth=1).select("path")
    assert_same_rows(with_file_text(paths_df, str(tmp_path)), files)
    assert_same_rows(list_files(spark, f"file://{tmp_path}"), [("top.txt", 0)])


@pytest.mark.parametrize("path", ["../outside", "/outside", "a/../../outside"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="leaves the output folder"):
        write_files(
            make_df(spark, [(path, "x")], "path string, text string"),
            str(tmp_path / "root"),
        )
    assert not list(tmp_path.rglob("outside"))


def test_missing_inputs_read_as_empty(spark, lake):
    for zone, dataset in [
        ("raw", "tags"),
        ("raw", "appids"),
        ("raw", "reviews"),
        ("processed", "appids"),
    ]:
        assert lake.read(zone, dataset).isEmpty()
    with pytest.raises(FileNotFoundError):
        landed.read_id_manifest(
            spark, lake.path("processed", "appids", "appids.txt"), missing_ok=False
        )
    with pytest.raises(KeyError):
        lake.read("raw", "unknown")


def test_batch_manifests_are_read_regardless_of_size(spark, tmp_path):
    (tmp_path / "b").mkdir()
    for name, text in {
        "small.txt": "1\n",
        "large.txt": " 2\r\n\n3",
        "large.json": '[4, "5"]',
    }.items():
        (tmp_path / "b" / name).write_text(text)
    names = ["small.txt", "large.txt", "large.txt", "large.json", "large.json"]
    ids_df = landed.read_batch_manifests(spark, str(tmp_path), names, split_bytes=2)
    assert_same_rows(
        ids_df, [("b", name, str(appid)) for appid, name in enumerate(names, 1)]
    )


@pytest.mark.parametrize("split_bytes", [3, 5000])
def test_manifest_lines_are_read_exactly_once_across_splits(
    spark, tmp_path, split_bytes
):
    ids = [*(str(n) * (n % 4 + 1) for n in range(30)), "9" * (3 * split_bytes), "7"]
    for batch, text in {
        "_hidden": "\n".join(ids),
        "12:00": "\n5\n",
        "empty": "",
    }.items():
        (tmp_path / batch).mkdir()
        (tmp_path / batch / "ids.txt").write_text(text)
    ids_df = landed.read_batch_manifests(spark, str(tmp_path), ["ids.txt"], split_bytes)
    assert_same_rows(
        ids_df.drop("name"), [("12:00", "5"), *(("_hidden", appid) for appid in ids)]
    )


def test_manifests_use_two_text_scans_and_hidden_files_are_read_once(spark, tmp_path):
    root = tmp_path / "lake [1]"
    batches = ["plain", "a b+c%20é", "day=1", "_day=2", ".dot", "b._COPYING_"]
    for folder in [*batches, "plain/deeper", ""]:
        (root / folder).mkdir(parents=True, exist_ok=True)
        for name, text in {
            "ids.txt": "1\r\n",
            "ids.json": "[\n2]",
            "_ids.txt": "3",
            "other.txt": "4",
        }.items():
            (root / folder / name).write_text(text)
    names = ["ids.txt", "ids.json", "_ids.txt"]
    ids_df = landed.read_batch_manifests(spark, str(root), names)
    assert (
        ids_df._jdf.queryExecution().sparkPlan().toString().count("FileScan text") == 2
    )
    assert_same_rows(
        ids_df,
        [
            (batch, name, str(appid))
            for batch in batches
            for appid, name in enumerate(names, 1)
        ],
    )


def test_large_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr("shelfmill.sources.folders._ENTRIES_PER_BATCH", 4)
    for number in range(10):
        (tmp_path / f"_{number}").touch()
    batches = iter_listing_batches(
        fs.LocalFileSystem(), str(tmp_path), iter([pa.record_batch({"path": [""]})])
    )
    assert [len(batch) for batch in batches] == [4, 4, 2]


def test_name_only_listing_skips_per_file_size_lookups(tmp_path, monkeypatch):
    (tmp_path / "7.json").write_text("{}")
    (tmp_path / "folder").mkdir()
    monkeypatch.setattr(
        "os.path.getsize", lambda _: pytest.fail("a file was asked for its size")
    )
    (batch,) = iter_listing_batches(
        fs.LocalFileSystem(),
        str(tmp_path),
        iter([pa.record_batch({"path": [""]})]),
        False,
    )
    assert {entry["path"]: entry["size"] for entry in batch.to_pylist()} == {
        "7.json": 0,
        "folder": None,
    }


def test_task_filesystem_uses_session_s3_config(spark, monkeypatch):
    monkeypatch.setattr(fs, "S3FileSystem", dict)
    # The endpoint and access key are dummy values.
    with overriding(
        spark,
        {"fs.s3a.endpoint": "https://store.example", "fs.s3a.access.key": "made-up"},
    ):
        options, path = storage.make_task_fs_factory(
            spark, "s3a://example-bucket/lake/"
        )()
    assert options == {
        "endpoint_override": "https://store.example",
        "access_key": "made-up",
    }
    assert path == "example-bucket/lake"


def test_manifest_supports_overwrite_and_append(spark, lake):
    path = lake.path("processed", "appids", "appids.txt")
    for appid, append in [(1, False), (2, False), (3, True)]:
        write_id_manifest(spark.range(appid, appid + 1).toDF("appid"), path, append)
    assert_same_rows(lake.read("processed", "appids"), [("2",), ("3",)])


def test_failed_overwrite_preserves_existing_table(spark, lake):
    lake.publish(spark.range(2), "numbers")
    with pytest.raises(PySparkException):
        lake.publish(with_failing_filter(spark.range(5)), "numbers")
    doubled_df = lake.publish(
        lake.read("transformed", "numbers").withColumn("id", F.col("id") * 2), "numbers"
    )
    assert_same_rows(doubled_df, [(0,), (2,)])


@pytest.mark.parametrize("n_renames", [0, 1])
def test_overwrite_interrupted_between_renames_stays_readable(
    spark, lake, monkeypatch, n_renames
):
    def write_manifest(appid):
        write_id_manifest(
            spark.range(appid, appid + 1).toDF("appid"), f"{ledger_path}/part"
        )

    def move_or_fail(*args):
        if not next(allowed_renames, False):
            raise OSError("stopped")
        original_move(*args)

    ledger_path = lake.catalog_journal.ledger_path
    original_move = storage.move
    write_manifest(1)
    for appid in (2, 3):
        allowed_renames = iter([True] * n_renames)
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(storage, "move", move_or_fail)
            write_manifest(appid)
        assert_same_rows(
            landed.read_id_manifest(spark, f"{ledger_path}/part"), [(str(appid),)]
        )
        assert_same_rows(lake.catalog_journal.finished_ids(), [(appid,)])
    write_manifest(4)
    assert read_part_file_lines(f"{ledger_path}/part") == ["4"]
    assert_same_rows(lake.catalog_journal.finished_ids(), [(4,)])


def test_publish_avoids_renames_on_object_store(spark, lake, monkeypatch):
    monkeypatch.setattr(storage, "ATOMIC_RENAMES", set())
    monkeypatch.delattr(storage, "move")
    for n in (1, 2, 3):
        assert lake.publish(spark.range(n), "numbers").count() == n
    with pytest.raises(PySparkException):
        lake.publish(with_failing_filter(spark.range(5)), "numbers")
    assert lake.read("transformed", "numbers").count() == 3


def test_ledger_part_retains_previously_recorded_ids(spark, lake):
    for appid in (7, 8, 8):
        lake.catalog_journal.record(
            spark.range(appid, appid + 1).toDF("appid"), "earlier"
        )
    assert_same_rows(lake.catalog_journal.finished_ids(), [(7,), (8,)])


def test_journal_recovers_ids_from_partially_committed_batch(spark, lake):
    journal = lake.review_journal
    json_line = F.to_json(F.struct("appid"))
    journal.append(spark.range(1, 3).toDF("appid"), json_line)
    partial_batch_dir = Path(journal.data_path, "batch-000002")
    (partial_batch_dir / "_temporary").mkdir(parents=True)
    (partial_batch_dir / "_temporary" / "unfinished").write_text('{"appid": "4"}\n')
    (partial_batch_dir / "part-0").write_text('{"appid": "3"}\n')
    for _ in range(2):
        assert_same_rows(journal.finished_ids(), [(1,), (2,), (3,)])
    journal.append(spark.range(4, 5).toDF("appid"), json_line)
    assert_same_rows(journal.finished_ids(), [(1,), (2,), (3,), (4,)])


def test_journal_migrates_single_file_ledger(spark, lake):
    journal = lake.catalog_journal
    Path(journal.ledger_path).parent.mkdir(parents=True)
    Path(journal.ledger_path).write_text("7\r\n\n8")
    journal.append(spark.range(1).toDF("appid"), F.to_json(F.struct("appid")))
    assert_same_rows(journal.finished_ids(), [(0,), (7,), (8,)])
    assert read_part_file_lines(journal.data_path) == ['{"appid":0}']


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "letters"), ["key"], "key int, value string"
    )


def test_keyed_table_supports_upsert_delete_and_time_travel(spark, table):
    assert table.read().isEmpty()
    table.upsert(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], table.schema))
    for _ in range(2):
        table.upsert(
            make_df(spark, [(1, None), (2, "x")], table.schema),
            version=1,
            remove=F.col("key") == 2,
        )
    assert_same_rows(table.read(), [(1, None), (3, "c")])
    assert_same_rows(table.read(before=1), [(1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(ValueError, match="at version 1"):
        table.upsert(table.read(), version=0)


def test_keyed_table_ignores_uncommitted_upsert(spark, table):
    for value in "ab":
        table.upsert(make_df(spark, [(1, value)], table.schema))
    success_marker = max(Path(table.path).glob("*/_SUCCESS"))
    success_marker.unlink()
    assert_same_rows(table.read(), [(1, "a")])
    table.upsert(make_df(spark, [(2, "c")], table.schema))
    assert_same_rows(table.read(), [(1, "a"), (2, "c")])


def test_keyed_table_compacts_automatically(spark, table):
    table = replace(table, buckets=1, max_commits=2)
    for key, value in [(1, "a"), (2, "b"), (1, "gone"), (3, "c")]:
        table.upsert(
            make_df(spark, [(key, value)], table.schema),
            remove=F.col("value") == "gone",
        )
    assert_same_rows(table.read(), [(2, "b"), (3, "c")])
    assert_same_rows(table.read(before=2), [(1, "a"), (2, "b")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, table):
    table = replace(table, buckets=8, max_commits=2)
    table.upsert(make_df(spark, [(key, "old") for key in range(100)], table.schema))
    for value in "ab":
        replace(table, buckets=None).upsert(make_df(spark, [(5, value)], table.schema))
    single_key_df = table.read(among=spark.range(5, 6).toDF("key"))
    assert_same_rows(single_key_df, [(5, "b")])
    [snapshot] = Path(table.path).glob("*snapshot*/bucket=*")
    assert {
        Path(file.removeprefix("file:")).parent.resolve()
        for file in single_key_df.inputFiles()
    } == {snapshot}
    assert table.read().count() == 100


def test_superseded_commits_expire_unless_written_by_another_run(
    spark, table, monkeypatch
):
    table = replace(table, buckets=2, max_commits=1, kept_versions=1)
    table.upsert(make_df(spark, [(1, "of an earlier run")], table.schema))
    [previous_run_commit] = Path(table.path).iterdir()
    monkeypatch.setattr(keyed_table, "_own_commits", set())
    for value in ("a", "gone", "c"):
        table.upsert(
            make_df(spark, [(1, value)], table.schema), remove=F.col("value") == "gone"
        )
    assert table.superseded() == [str(previous_run_commit)]
    assert sorted(int(folder.name[:10]) for folder in Path(table.path).iterdir()) == [
        0,
        2,
        3,
        3,
    ]
    assert table.read(before=3).isEmpty()
    assert_same_rows(table.read(), [(1, "c")])


@pytest.fixture
def removed(monkeypatch):
    """Stub out scratch cleanup and record the folders it would have deleted."""
    folders = []
    monkeypatch.setattr(
        "shelfmill.scratch._remove_own", lambda _, folder: folders.append(folder)
    )
    return folders


def test_local_scratch_requires_no_session_config(removed):
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )
    with temporary_scratch():
        folder = scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
    assert Path(folder).parents[1].is_dir() and removed == [folder]


def test_temporary_scratch_removes_only_folders_created_in_its_scope(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_data_dir(materialize(spark.range(1)))
    with temporary_scratch():
        temp_dir = get_data_dir(materialize(spark.range(1)))
        assert temp_dir.exists()
    assert persistent_dir.exists() and not temp_dir.exists()


def test_cluster_scratch_requires_checkpoint_dir(removed):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "table")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_folder(session, "table").startswith(
        "hdfs:///shared/shelfmill-app/table-"
    )
