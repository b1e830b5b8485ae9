"""Read WARC files in parallel byte-range splits without mistaking archives embedded in payloads for records.

A task that starts mid-file cannot distinguish a top-level record from one embedded in a payload, so it emits every
*candidate*: the offset of a well-formed record and the offset of its successor. The actual records are the
candidates reachable from the start of the file. Pointer jumping finds them in a logarithmic number of steps, running
locally within each split and using joins across splits.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tableferry.llm.tasks import map_rows, open_input, resolve_shared_path
from tableferry.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    parse_records,
    find_record_end,
    sha1_base32,
    split_block,
)
from tableferry.session import materialize

DAMAGED = "damaged"

_CANDIDATE_SCHEMA = """path STRING, size BIGINT, start BIGINT, stop BIGINT, offsets ARRAY<BIGINT>, successors ARRAY<BIGINT>,
    exits ARRAY<BIGINT>"""
_RECORD_SCHEMA = """path STRING, offset BIGINT, length BIGINT, record_type STRING, target_uri STRING,
    fields MAP<STRING, STRING>, http_header STRING, payload BINARY, payload_sha1 STRING"""


def read_warc(
    spark: SparkSession, folder: str, *, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has the record's ``path``, ``offset``, stored ``length``, ``record_type`` and ``target_uri``, all header
    ``fields`` keyed by lowercase name, the ``http_header`` if any, and the raw ``payload`` with its Base32 SHA-1.

    If a file's record chain is broken, later records cannot be verified, so the rest of the file is reported as one
    row of type ``damaged``. A folder with no archives returns no rows. Records should be compressed individually, as
    the standard recommends: a file compressed as a whole is not splittable and must fit in one task.
    """
    folder = resolve_shared_path(spark, folder)
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    splits = files.filter("length > 0").selectExpr(
        "path",
        "length AS size",
        f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start",
    )
    splits = splits.selectExpr("*", f"least(start + {split_bytes}, size) AS stop")
    n_partitions = max(splits.count(), 1)
    candidates = materialize(
        map_rows(splits.repartition(n_partitions), _find_candidates, _CANDIDATE_SCHEMA)
    )

    def join_candidates(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"entry - entry % {split_bytes} AS start").join(
            candidates, ["path", "start"]
        )

    file_starts = candidates.filter("start = 0").selectExpr("path", "0L AS entry")
    split_exits_expr = (
        "filter(array_distinct(exits), exit -> exit >= stop AND exit < size)"
    )
    entries = (
        candidates.selectExpr("path", f"explode({split_exits_expr}) AS entry")
        .unionByName(file_starts)
        .distinct()
    )
    jumps = join_candidates(entries).selectExpr(
        "*", "get(exits, int(array_position(offsets, entry)) - 1) AS target"
    )
    reachable = _find_reachable_offsets(
        file_starts,
        jumps.filter("target >= stop AND target < size").select(
            "path", "entry", "target"
        ),
    )
    splits_to_read = join_candidates(reachable).select(
        "path", "size", "stop", "offsets", "successors", "entry"
    )
    return map_rows(
        splits_to_read.repartition(n_partitions), _read_chains, _RECORD_SCHEMA
    )


def _find_reachable_offsets(reachable: DataFrame, jumps: DataFrame) -> DataFrame:
    """Find all reachable offsets. Each iteration adds the known offsets' targets, then doubles every jump's length."""
    jumps = materialize(jumps)
    while jumps.count():
        new_offsets = reachable.join(jumps, ["path", "entry"]).selectExpr(
            "path", "target AS entry"
        )
        reachable = materialize(reachable.unionByName(new_offsets))
        next_hops = jumps.selectExpr("path", "entry AS target", "target AS beyond")
        jumps = materialize(
            jumps.join(next_hops, ["path", "target"]).selectExpr(
                "path", "entry", "beyond AS target"
            )
        )
    return reachable


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run pointer jumping within one split.

    Return the end offset of each candidate's chain and a mask of the candidates reachable from ``entry``.
    """
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return successors[pointers], reachable


def _find_candidates(splits: Iterator[tuple]) -> Iterator[tuple]:
    for path, size, start, stop in splits:
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with open_input(path) as stream:
            stream.seek(start)
            data = stream.read(stop - start + len(magic) - 1)
            magic_offsets = [
                start + match.start() for match in re.finditer(re.escape(magic), data)
            ]
            spans = [
                (pos, end)
                for pos in magic_offsets
                if (end := find_record_end(stream, pos, size, compressed))
            ]
        offsets, successors = np.array(spans, np.int64).reshape(-1, 2).T.copy()
        yield path, size, start, stop, offsets, successors, _follow_chains(
            offsets, successors, start
        )[0]


def _read_chains(splits: Iterator[tuple]) -> Iterator[tuple]:
    for path, size, stop, offsets, successors, offset in splits:
        offsets = np.array(offsets, np.int64)
        successors = np.array(successors, np.int64)
        with open_input(path) as stream:
            stream.seek(offset)
            for end in successors[
                _follow_chains(offsets, successors, offset)[1]
            ].tolist():
                parsed = parse_records(stream.read(end - offset), path.endswith(".gz"))
                records = [_record_values(*record) for record in parsed]
                yield from (
                    (path, offset, end - offset, *record)
                    for record in records or [_damaged_record_values()]
                )
                offset = end
        if offset < stop:
            yield path, offset, size - offset, *_damaged_record_values()


def _record_values(fields: dict[str, str], block: bytes) -> tuple:
    http_header, payload = split_block(fields, block)
    return (
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields,
        http_header,
        payload,
        sha1_base32(payload),
    )


def _damaged_record_values() -> tuple:
    return DAMAGED, None, None, None, None, None
