"""Tests for the CLI, including an end-to-end crawl run in stages."""

from pathlib import Path

import pytest

from shelfmill.cli import main
from shelfmill.jobs.full_crawl import Crawl
from shelfmill.lake import Lake
from shelfmill.plans.registry import all_queries
from tests.brute_force import EXPECTED
from tests.odd_tables import at
from tests.support import Tables, assert_same_rows, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("shelfmill.cli.build_session", lambda: spark)


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "lake.toml"
    path.write_text(
        f'root = "{tmp_path}/lake"\nzones.raw = "bronze"\ndatasets.contents = "apps"\n'
    )
    return str(path)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_path(spark, datasets, tmp_path):
    main(
        [
            "query",
            "crawl_progress",
            "--data",
            datasets["tiny"],
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("stage"),
        [("catalog",), ("reviews",)],
    )


def test_job_writes_to_configured_lake_without_changing_session_default(
    spark, datasets, config, tmp_path
):
    main(["query", "review_upsert", "--data", datasets["tiny"], "--config", config])
    assert (
        not Lake(spark, f"{tmp_path}/lake")
        .read("transformed", "current_reviews")
        .isEmpty()
    )
    assert Lake.of_session(spark).root != f"{tmp_path}/lake"


def test_partial_crawl_resumes_and_populates_configured_lake(
    spark, datasets, config, tmp_path
):
    command = ["crawl", "--config", config, "--data", datasets["odd"]]
    main([*command, "--stage", "discover", "--stage", "catalog", "--stage", "reviews"])
    main(command)
    root = tmp_path / "lake"
    assert {folder.name for folder in (root / "bronze").iterdir()} == {
        "tags",
        "appids",
        "apps",
        "reviews",
    }
    assert {folder.name for folder in (root / "transformed").iterdir()} == {
        "tags",
        "apps",
        "reviews",
    }
    crawl = Crawl(
        Lake(spark, str(root), {"raw": "bronze"}, {"contents": "apps"}), datasets["odd"]
    )
    assert_same_rows(
        crawl.status(), EXPECTED["crawl_to_lake_job"](Tables(datasets["odd"]))
    )


def test_stream_processes_files_in_landing_directory(spark, datasets, config, tmp_path):
    page = (1, 7, 0, at(0), 200, '{"appids": [5]}')
    write_table(
        tmp_path / "in" / "listing_responses" / "first.parquet",
        "listing_responses",
        [page],
    )
    main(
        [
            "stream",
            "new_app_ids",
            "--config",
            config,
            "--data",
            datasets["empty"],
            "--landing",
            f"{tmp_path}/in",
        ]
    )
    [commit_dir] = Path(tmp_path, "lake", "transformed", "new_app_ids").iterdir()
    assert spark.read.parquet(str(commit_dir)).first().appid == 5


def test_missing_config_file_is_usage_error(datasets, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "crawl",
                "--config",
                str(tmp_path / "absent.toml"),
                "--data",
                datasets["tiny"],
            ]
        )
    assert "absent.toml" in capsys.readouterr().err
