"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in loops, and gives the optimizer accurate size stats.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from shelfmill import storage

_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)
_cleanup_stack: ContextVar[ExitStack] = ContextVar(
    "scratch_cleanup", default=_process_exit_stack
)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="shelfmill-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir().name


def _remove_own(spark: SparkSession, folder: str) -> None:
    # The JVM may already have shut down at process exit.
    with suppress(Py4JError, ConnectionError):
        filesystem, fs_path = storage.get_fs_and_path(spark, folder)
        filesystem.delete(fs_path, True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory and register it for cleanup."""
    application_id = spark.sparkContext.applicationId
    folder = (
        f"{_scratch_root(spark)}/shelfmill-{application_id}/{prefix}-{uuid.uuid4().hex}"
    )
    _cleanup_stack.get().callback(_remove_own, spark, folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the ``with`` block.

    Those created outside such a block are kept until process exit, because a returned DataFrame may still read them.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back."""
    folder = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete this table when the ``with`` block exits."""
    folder = scratch_folder(rows.sparkSession, "table")
    try:
        rows.write.parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    finally:
        _remove_own(rows.sparkSession, folder)


def materialize_measuring(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return the value of ``agg_expr`` over the materialized rows.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session unable to apply
    MLlib models.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(agg_expr).collect()[0][0]
