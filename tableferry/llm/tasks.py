"""Helpers for running Python over size-bounded Arrow batches and accessing shared storage on executors."""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from operator import length_hint
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.sources.filesystem import qualify_path

BATCH_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 200

# Maps Spark URI schemes to PyArrow schemes for the remote file systems that tasks can open.
_REMOTE_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    name: name for name in ("s3", "hdfs", "viewfs", "gs", "abfs", "abfss")
}


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``BATCH_BYTES`` or contains a single row."""
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and len(batch) > 1:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def values(column: pa.Array) -> list:
    """Convert a column to a Python list, using NumPy for simple types because it is much faster than Arrow."""
    if column.null_count == 0 and column.type in (
        pa.int32(),
        pa.int64(),
        pa.bool_(),
        pa.binary(),
        pa.string(),
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def map_columns(
    df: DataFrame, func: Callable[[Iterator[list[list]]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It takes an iterator of small batches (lists of columns) and yields rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, estimated_bytes = [], 0
        for row in func(
            list(map(values, batch.columns)) for batch in split_batches(batches)
        ):
            buffered_rows.append(row)
            estimated_bytes += sum(map(length_hint, row), _ROW_OVERHEAD_BYTES)
            if estimated_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)
                buffered_rows, estimated_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_columns``, but ``func`` iterates over the partition's rows in order."""
    return map_columns(
        df,
        lambda batches: func(row for columns in batches for row in zip(*columns)),
        schema,
    )


class WorkerCache:
    """Broadcasts a plain ``value``. Each Python worker builds an object from it once and reuses it across tasks."""

    def __init__(self, spark: SparkSession, value: object, factory: Callable):
        self._broadcast = spark.sparkContext.broadcast({"value": value})
        self._build = factory

    def local(self):
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = self._build(state["value"])
        return state["built"]


def resolve_shared_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so Spark and Python tasks resolve it identically. Raise ValueError if tasks cannot open it."""
    path = qualify_path(spark, path)
    remote_uri(path)
    return path


def remote_uri(path: str) -> str | None:
    """Convert a Spark path (not percent-encoded) to a PyArrow URI. Return None for a local or mounted file."""
    scheme, rest = re.fullmatch(r"(?s)(?:([A-Za-z][\w+.-]*):)?(.*)", path).groups()
    if scheme in (None, "file"):
        return None
    if scheme not in _REMOTE_SCHEMES or not re.match("//[^/]", rest):
        raise ValueError(
            f"tasks cannot open {path}; use a mounted folder, or {', '.join(_REMOTE_SCHEMES)} with a host"
        )
    return f"{_REMOTE_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = remote_uri(path)
    return (
        fs.FileSystem.from_uri(uri)
        if uri
        else (fs.LocalFileSystem(), re.sub("^file:(//)?", "", path))
    )


def open_input(path: str) -> io.BufferedReader:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 1 << 20)


@contextmanager
def open_output(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks publish no partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def create_output_folder(path: str) -> None:
    """Create an output directory. Fail if it is not empty, since existing files would be mistaken for output."""
    filesystem, fs_path = _resolve_filesystem(path)
    if filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.create_dir(fs_path)
