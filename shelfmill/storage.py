"""Directory-level operations that work across file systems.

The driver uses the session's Hadoop client. Executor tasks have no session, so they use Arrow's for the same URI.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# URI schemes with atomic directory renames. On an object store, a rename copies every file.
ATOMIC_RENAMES = {"file", "hdfs", "viewfs"}

_VERSIONS_FOLDER = "_versions"

# Maps Arrow S3 client options to the Hadoop config keys they are read from.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory of batches or commits, or an empty list if it is missing."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    hadoop_fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    hadoop_fs.mkdirs(target_path.getParent())
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _hidden_sibling_path(path: str, hidden_folder: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{hidden_folder}/{name}"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """List the version directories of ``path`` that have not been moved into place, oldest first."""
    folder = _hidden_sibling_path(path, _VERSIONS_FOLDER)
    return [
        f"{folder}/{version}"
        for version in list_child_names(spark, folder)
        if version.isdigit()
    ]


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of an output's latest committed version, falling back to ``path`` itself."""
    return next(
        (
            folder
            for folder in reversed(_versions(spark, path))
            if is_committed(spark, folder)
        ),
        path,
    )


def resolve_current_parts(spark: SparkSession, path: str) -> list[str]:
    """Return the existing paths that hold a directory's current data; its children may be versioned too."""
    path = resolve_current_path(spark, path)
    parts = [path]
    if versioned := list_child_names(spark, f"{path}/{_VERSIONS_FOLDER}"):
        visible = (
            name
            for name in list_child_names(spark, path)
            if not name.startswith(("_", "."))
        )
        parts = [
            resolve_current_path(spark, f"{path}/{name}")
            for name in sorted({*versioned, *visible})
        ]
    return [part for part in parts if exists(spark, part)]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path for one Spark write that, once committed, becomes the current version of ``path``.

    Spark's overwrite mode deletes before it writes. Instead, each replacement goes to a new numbered directory
    under a sibling ``_versions`` directory, so readers see either the old or the new output after a failure at
    any step. Where renames are atomic, the old output is then moved to ``_replaced`` and the new version to
    ``path``, so that other tools can find it.
    """
    old_versions = _versions(spark, path)
    if not old_versions and not exists(spark, path):
        yield path
        return
    next_version = int(old_versions[-1].rpartition("/")[2]) + 1 if old_versions else 1
    version_path = f"{_hidden_sibling_path(path, _VERSIONS_FOLDER)}/{next_version:010d}"
    yield version_path
    if qualify_path(spark, path).partition(":")[0] in ATOMIC_RENAMES:
        for stale_path in (*old_versions, path):
            if exists(spark, stale_path):
                move(
                    spark,
                    stale_path,
                    f"{_hidden_sibling_path(path, '_replaced')}-{uuid.uuid4().hex}",
                )
        move(spark, version_path, path)


def convert_file_to_folder(spark: SparkSession, path: str) -> None:
    """If ``path`` is a single text file, rewrite it as a directory of part files that can be appended to."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, resolve_current_path(spark, path))
    if hadoop_fs.isFile(hadoop_path):
        with replacing(spark, path) as target:
            spark.read.text(path).write.text(target)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def make_task_fs_factory(
    spark: SparkSession, path: str
) -> Callable[[], tuple[fs.FileSystem, str]]:
    """Return a factory that tasks call to get the Arrow file system for ``path`` and the path within it.

    On S3 it uses the endpoint, region and credentials from the session's Hadoop configuration, where set.
    """
    if s3_match := re.fullmatch(r"s3[an]?://(.*?)/*", path):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            option: value
            for option, key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(key))
        }
        s3_path = s3_match[1]
        return lambda: (
            (fs.S3FileSystem(**options), s3_path)
            if options
            else fs.FileSystem.from_uri(f"s3://{s3_path}")
        )
    uri = qualify_path(spark, path)
    if uri.startswith("file:"):
        return lambda: (fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri))
    return (
        make_task_fs_factory(spark, uri)
        if re.match("s3[an]?://", uri)
        else lambda: fs.FileSystem.from_uri(uri)
    )
