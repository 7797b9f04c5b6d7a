"""The ready-made jobs, run one after another and again on a lake that is kept."""

import pytest

from shelfmill.jobs.catalog import conform_contents, import_visits
from shelfmill.lake import CONFIG_SETTING
from shelfmill.plans import catalog, jobs
from shelfmill.plans.views import CATALOG_SETTING
from shelfmill.session import overriding
from shelfmill.sources.tables import read_table
from tests.brute_force import EXPECTED
from tests.support import Tables, assert_same_rows, normalize_rows


@pytest.fixture(autouse=True)
def kept_lake(spark, lake, tmp_path):
    (tmp_path / "lake.toml").write_text(f'root = "{lake.root}"')
    with overriding(spark, {CONFIG_SETTING: str(tmp_path / "lake.toml")}):
        yield


def test_jobs_return_the_same_rows_on_a_used_lake_and_ledgers_keep_its_apps(
    spark, lake, datasets
):
    def run(job):
        rows = job(spark, datasets["tiny"]).collect()
        assert_same_rows(
            normalize_rows(rows), EXPECTED[job.__name__](Tables(datasets["tiny"]))
        )
        return {row.appid for row in rows}

    def recorded(journal):
        return {
            row.appid
            for row in lake.read(
                "processed", "appids", journal.ledger_path.split("/")[-1]
            ).collect()
        }

    jobs.conform_catalog_job(spark, datasets["tiny"])
    jobs.compact_documents_job(spark, datasets["tiny"])
    jobs.publish_reviews_job(spark, datasets["tiny"])
    for _ in range(2):
        cataloged = run(jobs.catalog_job)
        reviewed = run(jobs.review_job)
        run(jobs.repair_ledgers)
        assert cataloged and set(map(str, cataloged)) <= recorded(lake.catalog_journal)
        assert reviewed and set(map(str, reviewed)) <= recorded(lake.review_journal)


def test_reports_are_equal_from_the_input_table_and_from_both_zones(
    spark, lake, datasets
):
    import_visits(lake, read_table(spark, datasets["small"], "app_contents"))
    conform_contents(lake)
    for report in (
        catalog.top_games_per_tag,
        catalog.publisher_portfolio,
        catalog.dlc_bundle_cost,
    ):
        expected = report(spark, datasets["small"]).collect()
        assert expected
        for zone in ("raw", "transformed"):
            with overriding(spark, {CATALOG_SETTING: zone}):
                assert_same_rows(report(spark, datasets["empty"]), expected)
