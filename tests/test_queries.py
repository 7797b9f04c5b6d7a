"""Test each query against its equivalent SQL, Python reference or invariants on recorded, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from shelfmill.plans.registry import all_queries, load_equivalent_sql
from shelfmill.scratch import temporary_scratch
from tests.brute_force import EXPECTED
from tests.guarantees import GUARANTEES
from tests.support import (
    Tables,
    assert_same_rows,
    normalize_rows,
    physical_plan,
    run_sql,
)

QUERIES = all_queries()
STATEMENTS = load_equivalent_sql()

parametrize_datasets = pytest.mark.parametrize("dataset", ["small", "odd", "empty"])


def run(spark, name, data_dir):
    with temporary_scratch():
        result_df = QUERIES[name](spark, data_dir)
        rows = result_df.collect()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    return SimpleNamespace(
        columns=result_df.columns, rows=rows, tables=Tables(data_dir)
    )


@pytest.fixture(scope="module")
def runs(request, spark, datasets):
    """Run the selected tests' queries in a thread pool, since small queries spend most of their time waiting."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run, spark, name, datasets[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_datasets
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(runs, name, dataset):
    result = runs[name, dataset].result()
    expected_columns, expected_rows = run_sql(STATEMENTS[name], result.tables.folder)
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)


@parametrize_datasets
@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(runs, name, dataset):
    result = runs[name, dataset].result()
    assert_same_rows(normalize_rows(result.rows), EXPECTED[name](result.tables))


@parametrize_datasets
@pytest.mark.parametrize("name", GUARANTEES)
def test_query_satisfies_invariants(runs, name, dataset):
    result = runs[name, dataset].result()
    GUARANTEES[name](result.rows, result.tables)
