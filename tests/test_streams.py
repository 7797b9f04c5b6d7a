"""Tests for streaming queries under restarts, micro-batch replays and late data, using synthetic rows."""

import os
import time
from pathlib import Path

import pytest

from shelfmill.streaming.assembly import STREAMS, build_stream
from shelfmill.streaming.base import LandingZone
from shelfmill.streaming.ingest import CatalogIngest, ReviewCollection
from shelfmill.streaming.monitors import CrawlHealth, NewAppIds
from shelfmill.streaming.replay import replay
from tests.odd_tables import ENGLISH_TEXT, STORE_PAGE, at, review_body
from tests.support import assert_same_rows, write_table


@pytest.fixture
def landing(tmp_path):
    return LandingZone(str(tmp_path / "landing"))


def write_and_process_file(stream, table, *rows):
    """Write a landing file with an mtime one year before the previous file's, process it and return the result."""
    folder = Path(stream.landing.path(table))
    age_years = len(list(folder.glob("*")))
    write_table(folder / f"{age_years}.parquet", table, rows)
    os.utime(
        folder / f"{age_years}.parquet", (0, time.time() - age_years * 365 * 86400)
    )
    stream.catch_up()
    return stream.result()


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    lake, landing, datasets, name
):
    stream = build_stream(STREAMS[name], lake, landing, datasets["odd"])
    expected = sorted(map(repr, replay(stream, datasets["odd"], waves=2).collect()))
    for commit_file in Path(
        lake.path("processed", "checkpoints", name, "commits")
    ).glob("*1*"):
        commit_file.unlink()
    restarted_query = stream.start()
    restarted_query.awaitTermination()
    assert (
        restarted_query.lastProgress["batchId"] == 1
        and restarted_query.lastProgress["numInputRows"] > 0
    )
    assert sorted(map(repr, stream.result().collect())) == expected != []


def test_rejected_page_leaves_app_pending_and_late_lower_attempt_takes_precedence(
    spark, lake, landing
):
    stream = CatalogIngest(lake, landing, done_apps=spark.range(9, 10).toDF("appid"))
    assert write_and_process_file(
        stream, "page_responses", (1, 1, at(0), 503, ""), (9, 1, at(0), 200, STORE_PAGE)
    ).isEmpty()
    for attempt in (3, 2):
        assert (
            write_and_process_file(
                stream, "page_responses", (1, attempt, at(1), 200, STORE_PAGE)
            )
            .first()
            .attempt
            == attempt
        )
    assert_same_rows(stream.done_ids(), [(1,), (9,)])
    assert_same_rows(
        lake.read("rejects", stream.name).select("appid", "reject_reason"),
        [(1, "no_name")],
    )

    files_before = set(Path(lake.root).rglob("*"))
    stream.catch_up()
    assert set(Path(lake.root).rglob("*")) == files_before


def test_late_page_completes_app_and_late_attempt_retracts_it(spark, lake, landing):
    stream = ReviewCollection(lake, landing, spark.range(2).toDF("appid"))
    table = "review_responses"
    assert write_and_process_file(
        stream, table, (1, 1, 1, "c", at(0), 200, review_body([], "d"))
    ).isEmpty()
    finished_df = write_and_process_file(
        stream, table, (1, 0, 2, "*", at(0), 200, review_body([ENGLISH_TEXT], "c"))
    )
    assert_same_rows(
        finished_df,
        [(1, "empty", [f'{{"extra": [null], "review": "{ENGLISH_TEXT}"}}'])],
    )
    assert_same_rows(stream.ledger(), [(1,)])
    write_and_process_file(stream, table, (1, 0, 1, "*", at(0), 200, '{"reviews": ['))
    assert stream.ledger().isEmpty()


def test_watermark_drops_only_requests_beyond_max_lateness(lake, landing):
    stream = CrawlHealth(lake, landing, slide="1 hour", max_lateness="1 day")
    write_and_process_file(stream, "page_responses", (1, 1, at(5000), 200, ""))
    windows_df = write_and_process_file(
        stream, "page_responses", (2, 1, at(4000), 429, ""), (3, 1, at(0), 429, "")
    )
    assert_same_rows(windows_df.select("n_requests", "n_throttled"), [(1, 0), (1, 1)])


def test_stream_sets_shuffle_partitions_without_changing_session_config(
    spark, lake, landing
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_table(
        f"{landing.path('page_responses')}/first.parquet",
        "page_responses",
        [(1, 1, at(0), 200, "")],
    )
    query = CrawlHealth(lake, landing).start(partitions=1)
    query.awaitTermination()
    assert {
        state["numShufflePartitions"] for state in query.lastProgress["stateOperators"]
    } == {1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_state_store_uses_rocksdb_and_tracks_only_new_apps(spark, lake, landing):
    page = (1, 7, 0, at(0), 200, '{"appids": [1, 2, 3, 4]}')
    write_table(
        f"{landing.path('listing_responses')}/first.parquet",
        "listing_responses",
        [page],
    )
    query = NewAppIds(lake, landing, known_apps=spark.range(4).toDF("appid")).start(
        partitions=1
    )
    query.awaitTermination()
    [state] = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 1 and any(
        name.startswith("rocksdb") for name in state["customMetrics"]
    )
