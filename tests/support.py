"""Helpers for building, reading and comparing small test tables."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill.schemas import INPUT_TABLES

# Columns that hold JSON strings, which are compared by parsed value.
JSON_COLUMNS = {"document", "review_json", "reviews"}


def _to_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, or from tuples in column order."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_input_df(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, rows, INPUT_TABLES[name])


def write_table(path, name, rows):
    """Write rows to a Parquet file with the schema of the named input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_TABLES[name], rows), path)


def write_tables(folder, **rows):
    """Write all input tables, leaving unspecified tables empty."""
    for name in INPUT_TABLES:
        write_table(f"{folder}/{name}.parquet", name, rows.get(name, []))
    return str(folder)


class Tables:
    """Expose each input table in a folder as an attribute holding a list of dicts."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        return _read_table(f"{self.folder}/{name}.parquet")


@cache
def _read_table(path):
    return pq.read_table(path).to_pylist()


def run_sql(statement, folder):
    """Run a DuckDB statement against the tables in a folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def canonical(value):
    """Serialize a value as canonical JSON with sorted keys."""
    return json.dumps(value, sort_keys=True)


def _canonicalize_json(text):
    if isinstance(text, list):
        return [_canonicalize_json(item) for item in text]
    return None if text is None else canonical(json.loads(text))


def normalize_rows(rows):
    """Convert collected rows to tuples, canonicalizing the JSON columns."""
    return [
        tuple(
            _canonicalize_json(value) if name in JSON_COLUMNS else value
            for name, value in zip(row.__fields__, row)
        )
        for row in rows
    ]


def _is_close(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring row order and floating-point rounding error."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(
        actual if isinstance(actual, list) else normalize_rows(actual.collect()),
        key=sort_key,
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def read_part_file_lines(folder):
    """Return the lines of all part files under a folder, recursively."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def physical_plan(df):
    """Return a DataFrame's physical plan as text (the final adaptive plan if it has been executed)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return physical_plan(df)
