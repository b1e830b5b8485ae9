"""Directory listings and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder in bytes, including subfolders."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority Spark would use. Only relative paths need a file system lookup."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    if not hadoop_path.isAbsolute():
        return _get_fs_and_path(spark, path)[0].makeQualified(hadoop_path).toString()
    default_uri = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getDefaultUri(
        spark._jsc.hadoopConfiguration()
    )
    is_default_fs = hadoop_path.toUri().getScheme() in (None, default_uri.getScheme())
    return (
        hadoop_path.makeQualified(default_uri, hadoop_path)
        if is_default_fs
        else hadoop_path
    ).toString()


class Journal:
    """An append-only log of versioned JSON documents in one folder. Documents are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its document, or ``(0, None)`` if the journal is empty.

        Versions are contiguous, so an exponential search avoids listing a long history.
        """
        version, step = 0, 1
        while self._has(version + step):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * self._has(version + step)
        return version, self.read(version) if version else None

    def read(self, version: int) -> dict:
        fs, hadoop_path = self._document(version)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write(self, version: int, document: dict) -> None:
        fs, hadoop_path = self._document(version)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(document).encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise MigrationError(
                f"another job wrote to {self._folder} at the same time"
            )

    def _has(self, version: int) -> bool:
        fs, hadoop_path = self._document(version)
        return fs.exists(hadoop_path)

    def _document(self, version: int):
        fs, folder = self._located
        return fs, folder.suffix(f"/{version:08d}.json")

    @cached_property
    def _located(self):
        return _get_fs_and_path(self._spark, self._folder)
