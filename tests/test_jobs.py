"""Tests for the data that jobs write to the lake and their behavior on reruns. All rows are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmill.analytics.estimates import estimate_apps_per_tag
from shelfmill.crawl.catalog import FIELDS, current_catalog
from shelfmill.crawl.review_walks import ReviewPolicy
from shelfmill.jobs import catalog, discovery, ledgers, marts, reviews
from shelfmill.schemas import TRANSFORMED_DATASETS
from shelfmill.sinks import journal
from tests.odd_tables import (
    ENGLISH_TEXT,
    STORE_PAGE,
    at,
    edited_page,
    paginated_review_responses,
)
from tests.support import assert_same_rows, make_input_df, read_part_file_lines


def make_appids_df(spark, *appids):
    return make_input_df(
        spark, "id_manifests", [(appid, "all") for appid in appids]
    ).select("appid")


def read_json_files(folder):
    return {
        str(file.relative_to(folder)): file.read_text()
        for file in Path(folder).rglob("*.json")
    }


def test_tag_snapshot_overwrites_previous_with_single_json_array(spark, lake):
    def run_snapshot(body):
        return discovery.snapshot_tags(
            lake, make_input_df(spark, "tag_responses", [(1, at(0), 200, body)])
        )

    run_snapshot('{"tags": [{"tagid": 1}]}')
    assert_same_rows(
        run_snapshot(json.dumps({"tags": [{"tagid": 2, "name": "é🎮", "x": None}]})),
        [(2, "é🎮")],
    )
    assert read_json_files(lake.path("raw", "tags")) == {
        "tags.json": '[{"tagid": 2, "name": "é🎮", "x": null}]'
    }
    assert run_snapshot("{").isEmpty()
    assert read_json_files(lake.path("raw", "tags")) == {"tags.json": "[]"}


def test_landed_pages_are_overwritten_only_by_higher_run_id(spark, lake):
    def land_pages(run_id, *pages):
        rows = [
            (run_id, 7, page_number, at(0), 200, json.dumps({"appids": ids}))
            for page_number, ids in enumerate(pages)
        ]
        tags_df = make_input_df(spark, "store_tags", [(7, "Indie")])
        discovery.land_listing_pages(
            lake, tags_df, make_input_df(spark, "listing_responses", rows)
        )

    land_pages(2, [1], [2], [], [3])
    land_pages(1, [9], [])
    land_pages(3, None, ["4", None])
    assert read_json_files(lake.path("raw", "appids")) == {
        "7/query_0.json": "[1]",
        "7/query_1.json": '["4",null]',
    }
    assert_same_rows(
        discovery.read_landed_listings(lake), [(7, 0, 2, ["1"]), (7, 1, 3, ["4", None])]
    )
    assert_same_rows(
        lake.read("rejects", "listing_pages"), [(3, 7, 0, 200, "bad_body")]
    )
    assert_same_rows(lake.read("rejects", "endless_walks"), [(3, 7)])

    Path(lake.path("raw", "appids", "7", "cut.json")).write_text("[5,")
    discovery.rebuild_id_manifest(lake)
    assert sorted(
        read_part_file_lines(lake.path("processed", "appids", "appids.txt"))
    ) == ["1", "4"]
    assert_same_rows(
        lake.read("rejects", "listing_files"), [("7/cut.json", "not_one_json_array")]
    )


def test_landing_preserves_id_types_without_storing_response_body(spark, lake):
    bodies = [
        '{"appids": [1, 123456789012345678901234567890]}',
        '{"appids": ["2", -3, 4.5, [6]]}',
        '{"appids": [7], "appids": ["8"]}',
        '{"other": {"appids": [9]}, "appids": ["10"]}',
    ]
    responses_df = make_input_df(
        spark,
        "listing_responses",
        [(1, 7, n, at(0), 200, body) for n, body in enumerate(bodies)],
    )
    landed_df = discovery.land_listing_pages(
        lake, make_input_df(spark, "store_tags", [(7, "Indie")]), responses_df
    )
    landed_files = {
        name: json.loads(text)
        for name, text in read_json_files(lake.path("raw", "appids")).items()
    }
    assert landed_files == {
        f"7/query_{n}.json": json.loads(body)["appids"] for n, body in enumerate(bodies)
    }
    assert (
        "body" not in landed_df.columns
        and landed_df.where("verbatim IS NULL").count() == 1
    )


def test_catalog_ingestion_appends_retried_pages_without_duplicates(spark, lake):
    initial_rows = [
        (1, 1, at(0), 200, edited_page({"Genre:": ""})),
        (2, 1, at(0), 503, ""),
        (3, 1, at(0), 200, STORE_PAGE),
    ]
    rows_with_retry = [*initial_rows, (2, 2, at(9), 200, STORE_PAGE)]
    lake.catalog_journal.record(make_appids_df(spark, 3), "earlier")
    for rows in (initial_rows, rows_with_retry, rows_with_retry):
        catalog.ingest_catalog_pages(
            lake,
            make_appids_df(spark, 1, 1, 2, 3, 4),
            make_input_df(spark, "page_responses", rows),
        )
    first, second = map(json.loads, read_part_file_lines(lake.path("raw", "contents")))
    assert list(first)[:14] == ["appid", *FIELDS] and first["genres"] is None
    assert (first["appid"], second["appid"], second["attempt"]) == ("1", "2", 2)
    assert sorted(read_part_file_lines(lake.catalog_journal.ledger_path)) == [
        "1",
        "2",
        "3",
    ]
    assert_same_rows(
        lake.read("rejects", "store_pages").select("appid", "reject_reason"),
        [(2, "no_name")],
    )


def test_reviews_are_written_exactly_once_after_crash_before_ledger_update(
    spark, lake, monkeypatch
):
    def run_job(rows):
        responses_df = make_input_df(spark, "review_responses", rows)
        return reviews.collect_reviews(
            lake, make_appids_df(spark, 1, 2, 3, 4), responses_df, ReviewPolicy(quota=2)
        )

    def raise_storage_error(*args, **kwargs):
        raise OSError("storage went away")

    response_rows = [
        *paginated_review_responses(1, [[ENGLISH_TEXT] * 3]),
        *paginated_review_responses(2, [[]]),
        *paginated_review_responses(3, [[ENGLISH_TEXT], []]),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(journal, "write_id_manifest", raise_storage_error)
        run_job(response_rows[:-1])
    assert_same_rows(
        lake.read("rejects", "review_walks"),
        [(3, "missing_page", 1), (4, "not_started", 0)],
    )

    assert_same_rows(run_job(response_rows).select("appid"), [(3,)])
    lines = sorted(
        map(json.loads, read_part_file_lines(lake.path("raw", "reviews"))),
        key=lambda line: line["appid"],
    )
    expected_review = {"review": ENGLISH_TEXT, "extra": [None]}
    expected_counts = (("1", 1, 3), ("2", 1, 0), ("3", 2, 1))
    assert lines == [
        {"appid": appid, "n_pages": n_pages, "reviews": [expected_review] * n_reviews}
        for appid, n_pages, n_reviews in expected_counts
    ]
    assert sorted(read_part_file_lines(lake.review_journal.ledger_path)) == [
        "1",
        "2",
        "3",
    ]


def test_compaction_merges_small_files_and_is_idempotent(lake, tmp_path):
    folder = tmp_path / "documents"
    folder.mkdir()
    for appid in range(50):
        (folder / f"{appid}.json").write_text(
            json.dumps({"appid": str(appid)}, indent=2) if appid else "{"
        )
    for _ in range(2):
        catalog.compact_documents(lake, str(folder))
    valid_ids = [(str(appid),) for appid in range(1, 50)]
    assert_same_rows(lake.read("raw", "contents").select("appid"), valid_ids)
    assert_same_rows(lake.read("processed", "appids", "done_appids.txt"), valid_ids)
    assert_same_rows(
        lake.read("rejects", "documents"), [("0", "not_one_json_object", "{")]
    )
    assert (
        len(list(Path(lake.path("raw", "contents", "compacted")).glob("part-*"))) == 1
    )


def test_parse_saved_pages_writes_all_fields_and_quarantines_rejects(lake, tmp_path):
    (tmp_path / "1.html").write_text(STORE_PAGE)
    (tmp_path / "2.html").write_text("")
    catalog.parse_saved_pages(lake, str(tmp_path))
    assert [
        list(json.loads(line))
        for line in read_part_file_lines(lake.path("raw", "contents"))
    ] == [["appid", *FIELDS]]
    assert_same_rows(lake.read("rejects", "saved_pages"), [("2", "no_name")])


def test_conformed_tables_match_declared_schemas_and_are_overwritten(spark, lake):
    for appid in (1, 2):
        catalog.import_visits(
            lake,
            make_input_df(
                spark, "app_contents", [{"appid": appid, "crawled_at": at(0)}]
            ),
        )
        contents_df = catalog.conform_contents(lake)
        lines = [f' {{"appid": {appid}, "reviews": [ ]}}', '{"appid": ']
        reviews.publish_review_file(
            lake, make_input_df(spark, "review_lines", list(enumerate(lines)))
        )
        reviews_df = reviews.conform_reviews(lake)
    assert_same_rows(contents_df.select("appid", "user_review"), [(2, None)])
    assert_same_rows(reviews_df, [(2, [])])
    assert read_part_file_lines(lake.path("raw", "reviews", "published")) == lines
    assert_same_rows(lake.read("rejects", "review_lines").select("text"), [(lines[1],)])
    for dataset, df in {"contents": contents_df, "reviews": reviews_df}.items():
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(TRANSFORMED_DATASETS[dataset]).simpleString()
        )


def test_deduplication_without_crawl_timestamp_is_order_independent(lake):
    names = set()
    Path(lake.path("raw", "contents")).mkdir(parents=True)
    for order in ("ab", "ba"):
        lines = [json.dumps({"appid": "1", "name": name}) for name in order]
        Path(lake.path("raw", "contents", "lines.txt")).write_text("\n".join(lines))
        names.add(catalog.conform_contents(lake).first().name)
    assert len(names) == 1


def test_merge_pages_is_idempotent(spark, lake):
    pages_df = make_input_df(
        spark,
        "page_responses",
        [(1, 1, at(0), 200, STORE_PAGE), (1, 2, at(5), 500, "")],
    )
    [first], [second] = (
        catalog.merge_pages(lake, pages_df).collect() for _ in range(2)
    )
    assert (first.action, second.action) == ("inserted", "kept")
    assert first[:-1] == second[:-1] and second.user_tags == ["Puzzle", "Relaxing"]


def test_merge_reviews_handles_late_and_duplicate_batches(spark, lake):
    for minute, text in [(5, None), (1, "older"), (5, None), (3, "between")]:
        row = {
            "review_id": 1,
            "appid": 2,
            "review": text,
            "created_at": at(0),
            "fetched_at": at(minute),
        }
        reviews.merge_reviews(lake, make_input_df(spark, "user_reviews", [row]))
    stored_df = lake.read("transformed", "current_reviews")
    assert_same_rows(
        stored_df.select("review", "first_fetched_at", "last_fetched_at"),
        [(None, at(1), at(5))],
    )


def test_invalid_review_lines_and_elements_are_quarantined(spark, lake):
    lines = [
        "{",
        '{"appid": 1}',
        '{"appid": "x", "reviews": []}',
        '{"appid": 1, "reviews": [{"review_id": 2}, 3]}',
    ]
    facts_df = reviews.build_review_facts(
        lake, make_input_df(spark, "review_lines", list(enumerate(lines)))
    )
    assert_same_rows(facts_df.select("review_id", "appid"), [(2, 1)])
    assert_same_rows(
        lake.read("rejects", "review_elements").select("problem", "source"),
        zip(
            ["broken_line", "no_reviews", "bad_appid", "bad_review_id"],
            [*lines[:3], "3"],
            strict=True,
        ),
    )


def test_ledgers_are_rebuilt_from_the_data(spark, lake):
    lake.catalog_journal.record(make_appids_df(spark, 9), "earlier")
    manifests_df = make_input_df(spark, "id_manifests", [(9, "done"), (2, "reviewed")])
    lines_df = make_input_df(
        spark, "review_lines", [(n, '{"appid": 2, "reviews": []}') for n in range(2)]
    )
    discrepancies_df = ledgers.repair_ledgers(
        lake, manifests_df, make_appids_df(spark, 1, 1), lines_df
    )
    assert_same_rows(discrepancies_df, [("done", 9, "lost"), ("done", 1, "unrecorded")])
    assert_same_rows(lake.catalog_journal.finished_ids(), [(1,)])
    assert_same_rows(lake.review_journal.finished_ids(), [(2,)])


def test_surrogate_keys_are_stable_when_names_are_added(spark, lake):
    keys = set()
    for genres in (["RPG"], ["Action", "RPG"]):
        visits_df = make_input_df(
            spark, "app_contents", [{"appid": 1, "crawled_at": at(0), "genres": genres}]
        )
        marts.build_bridge_tables(
            lake, visits_df, make_input_df(spark, "store_tags", [])
        )
        keys.add(
            lake.read("transformed", "dimensions", "role=genre")
            .where("name = 'RPG'")
            .first()
            .name_id
        )
    bridge_df = lake.read("transformed", "bridges", "role=genre")
    assert_same_rows(bridge_df.where(F.col("pos") == 1), [(1, *keys, 1)])


def test_listing_sketches_accumulate_across_runs(spark, lake):
    for run_id in (1, 2, 2):
        page = (run_id, 7, 0, at(0), 200, json.dumps({"appids": [0, run_id]}))
        sketches_df = marts.store_listing_sketches(
            lake, make_input_df(spark, "listing_responses", [page])
        )
    assert_same_rows(estimate_apps_per_tag(sketches_df), [("7", 4, 3), ("all", 4, 3)])


def test_crawl_frontier_contains_distinct_unknown_ids(spark, lake):
    visits = [
        {"appid": appid, "crawled_at": at(0), "dlc_list": ["2", "9"]}
        for appid in (1, 2)
    ]
    marts.extend_frontier(
        lake, current_catalog(make_input_df(spark, "app_contents", visits))
    )
    assert read_part_file_lines(
        lake.path("processed", "appids", marts.FRONTIER_IDS)
    ) == ["9"]
