"""Utilities for small files and versioned directories on any Hadoop-compatible file system.

Rerunnable jobs never overwrite their output. They write to `create_version(root)` and call `publish_version` on
completion; readers use `find_latest_version(root)`, so they never see partial output from an interrupted attempt.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v\d{6}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_content_summary(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the qualified path, file count and total size in bytes for a path or glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    matches = (
        [hadoop_path]
        if fs.exists(hadoop_path)
        else [status.getPath() for status in fs.globStatus(hadoop_path) or ()]
    )
    summaries = [fs.getContentSummary(match) for match in matches]
    return {
        "path": qualify_path(spark, path),
        "files": sum(summary.getFileCount() for summary in summaries),
        "bytes": sum(summary.getLength() for summary in summaries),
    }


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return `path`, which may be a glob pattern, or raise FileNotFoundError if it matches nothing."""
    fs, hadoop_path = _locate(spark, path)
    if not (fs.exists(hadoop_path) or fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"{what} not found at {path}")
    return path


def make_scratch_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    scratch_dir = f"{parent}/txnrisk-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_dir(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Like `make_scratch_folder`, but delete the directory as soon as the context exits."""
    scratch_dir = make_scratch_folder(spark, parent, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class ManagedDirectory:
    """A directory created and owned by this instance, and therefore safe to delete. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    @classmethod
    def within(cls, spark: SparkSession, parent: str) -> ManagedDirectory:
        return cls(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically."""
    fs, target_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    if fs.exists(target_path):
        raise FileExistsError(path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, require_path(spark, path, "file"))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _list_versions(spark: SparkSession, root: str) -> list[str]:
    fs, hadoop_path = _locate(spark, root)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if _VERSION_PATTERN.fullmatch(name))


def create_version(spark: SparkSession, root: str) -> str:
    """Create the next version directory under `root`. Assumes no concurrent writers."""
    versions = _list_versions(spark, root)
    version_dir = f"{root}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    fs, hadoop_path = _locate(spark, version_dir)
    fs.mkdirs(hadoop_path)
    return version_dir


def publish_version(
    spark: SparkSession, version: str, manifest: dict[str, Any] | None = None
) -> None:
    """Mark a version directory as complete by writing its manifest."""
    write_json(spark, f"{version}/{_MANIFEST}", manifest or {})


def find_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the latest published version directory under `root`, or None if there is none."""
    version_dirs = (f"{root}/{name}" for name in reversed(_list_versions(spark, root)))
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/{_MANIFEST}")
        ),
        None,
    )


def read_manifest(spark: SparkSession, version: str) -> dict[str, Any]:
    return read_json(spark, f"{version}/{_MANIFEST}")
