"""Versioned tables stored as folders of plain Parquet or JSON files. Writes never delete files.

Spark writes each change to a new folder, and a small versioned manifest then lists the folders that make
up the table. Readers use the latest manifest, so partial writes are never visible, and a snapshot is
just a manifest version. Each table should have a single writer at a time; a write fails if another
was committed after it began.
"""

import math
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError, MissingTableError
from tableferry.frames import Tables, aggregate, local_frame
from tableferry.functions.sql import ident
from tableferry.operators.ordering import latest_per_key
from tableferry.session import run_concurrently
from tableferry.sources.clustering import (
    ClusteringSpec,
    read_file_ranges,
    prune_files_by_range,
    write_clustered,
)
from tableferry.sources.filesystem import Journal, list_names, get_dir_size
from tableferry.sources.labels import holds, add_labels
from tableferry.sources.target import StagedWrite

COMPACTED_FILE_BYTES = 128 << 20

_DATA_FOLDER_PATTERN = re.compile(r".*-[0-9a-f]{32}")
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FORMAT_OPTIONS = {
    "json": {"ignoreNullFields": "false", **_MICROSECOND_TIMESTAMP_OPTIONS}
}
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class TableStore:
    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._format = file_format

    def table_names(self) -> list[str]:
        return [
            table
            for table in map(unquote, list_names(self.spark, self.root))
            if self.exists(table)
        ]

    def exists(self, table: str) -> bool:
        return self._versions(table).latest()[1] is not None

    def labels(self, table: str) -> list[str]:
        """Return the labels of the table's current writes, oldest first, excluding those merged by compaction."""
        manifest = self._versions(table).latest()[1]
        return list(manifest["parts"]) if manifest else []

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self.change(table).before(schema)

    def read_labelled(
        self, table: str, labels: Iterable[str], schema: str | StructType | None = None
    ) -> DataFrame:
        """Read the rows written under ``labels``, without listing or opening any other data files."""
        return self.change(table).labelled(labels, schema)

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a key in the single-column ``keys_df``; see ``Change.matching``."""
        return self.change(table).matching(keys_df)

    def read_if_exists(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def count(self, table: str) -> int:
        return self.read(table).count()

    def change(self, table: str) -> "Change":
        """Begin a transaction on the table's current snapshot."""
        return Change(
            self.spark,
            self._folder(table),
            self._format,
            f"{self.root} has no table {table}",
        )

    def prepare(
        self, table: str, df: DataFrame, increment_label: str | None = None
    ) -> StagedWrite:
        change = self.change(table)
        change.add(
            df, increment_label or "full", keep_others=increment_label is not None
        )
        return StagedWrite(change.publish)

    def replace(
        self,
        table: str,
        df: DataFrame,
        label: str = "full",
        clustering: ClusteringSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read the rows back. ``clustering`` also applies to later writes."""
        return self._write(table, df, label, keep_others=False, clustering=clustering)

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        written_dfs = run_concurrently(
            self.spark, (partial(self.replace, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and read the written rows back. Reusing a label never duplicates rows; see ``Change.add``."""
        return self._write(table, df, label, keep_others=True)

    def snapshot(self, table: str) -> int:
        """Return the table's current version, for use with ``restore``. No data is copied."""
        return self._current(table)[0]

    def restore(self, table: str, version: int) -> None:
        journal = self._versions(table)
        journal.write(self.snapshot(table) + 1, journal.read(version))

    def superseded_folders(self, table: str) -> list[str]:
        """List data folders unused by the current snapshot, for a retention job to delete while no writer is active."""
        _, manifest = self._current(table)
        active_folders = {*_get_part_folders(manifest), *_get_update_folders(manifest)}
        data_folders = filter(
            _DATA_FOLDER_PATTERN.fullmatch, list_names(self.spark, self._folder(table))
        )
        return [
            f"{self._folder(table)}/{name}"
            for name in data_folders
            if name not in active_folders
        ]

    def _folder(self, table: str) -> str:
        return f"{self.root}/{quote(table, safe='').replace('.', '%2E')}"

    def _versions(self, table: str) -> Journal:
        return Journal(self.spark, f"{self._folder(table)}/_versions")

    def _current(self, table: str) -> tuple[int, dict]:
        version, manifest = self._versions(table).latest()
        if manifest is None:
            raise MissingTableError(f"{self.root} has no table {table}")
        return version, manifest

    def _write(
        self, table: str, df: DataFrame, label: str | None, **kwargs
    ) -> DataFrame:
        change = self.change(table)
        written_df = change.add(df, label, **kwargs)
        change.publish()
        return written_df


class Change:
    """A transaction whose writes are committed atomically. The commit fails if the table has changed since it began."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str, not_found_message: str
    ):
        self._spark = spark
        self._folder = folder
        self._format = file_format
        self._if_missing = not_found_message
        self._options = _FORMAT_OPTIONS.get(file_format, {})
        self._versions = Journal(spark, f"{folder}/_versions")
        self._number, self._base = self._versions.latest()
        self._next = self._base or {"parts": {}}

    @property
    def is_new(self) -> bool:
        return self._base is None

    @property
    def has_writes(self) -> bool:
        return bool(self._next["parts"]) and self._next is not self._base

    @property
    def note(self) -> dict:
        """The custom metadata last committed with the data. Overwriting the table discards it."""
        return (self._base or {}).get("note", {})

    @property
    def clustering(self) -> ClusteringSpec | None:
        return (
            ClusteringSpec(*self._next["clustering"])
            if self._next.get("clustering")
            else None
        )

    @property
    def part_sizes(self) -> dict[str, int]:
        """The size in bytes of each part folder, including this transaction's writes."""
        return self._sizes(_get_part_folders(self._next))

    @property
    def update_sizes(self) -> dict[str, int]:
        """The size in bytes of each update folder, including this transaction's writes."""
        return self._sizes(_get_update_folders(self._next))

    def has(self, label: str) -> bool:
        """Return whether the table contains a write with this label, compacted or not."""
        return label in self._next["parts"] or holds(
            self._next.get("compacted", {}), label
        )

    def before(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the base snapshot: the table as of the start of the transaction, with its pending updates applied."""
        return self._resolved(
            self._read(_get_part_folders(self._existing), schema), self.updates_before()
        )

    def labelled(
        self, labels: Iterable[str], schema: str | StructType | None = None
    ) -> DataFrame:
        parts, labels = self._existing["parts"], list(labels)
        if missing_labels := [label for label in labels if label not in parts]:
            raise MissingTableError(
                f"{self._folder} has no write labelled {', '.join(missing_labels)}"
            )
        return self._read(
            [folder for label in labels for folder in parts[label]], schema
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows of the base snapshot that match a key in the single-column ``keys_df``.

        If the table is clustered by that column, files that cannot contain any of the keys are pruned. ``keys_df`` is
        then evaluated twice, so materialize it first if its source may change.
        """
        (key_col,), manifest = keys_df.columns, self._existing
        # Pruning is unsafe if updates use another key, as they could move a row outside its file's key range.
        pruning_keys_df = (
            keys_df
            if manifest.get("updates", {}).get("key", key_col) == key_col
            else None
        )
        base_df = self._read(
            self._holding(_get_part_folders(manifest), pruning_keys_df)
        )
        merged_df = self._resolved(base_df, self.updates_before(pruning_keys_df))
        return merged_df.join(keys_df, [key_col], "left_semi").select(
            *map(ident, base_df.columns)
        )

    def updates_before(self, keys_df: DataFrame | None = None) -> DataFrame | None:
        """Read the base snapshot's pending updates, if any, pruning files that cannot contain a key in ``keys_df``."""
        folders = _get_update_folders(self._base or {})
        return self._read(self._holding(folders, keys_df)) if folders else None

    def add(
        self,
        df: DataFrame,
        label: str | None = None,
        keep_others: bool = True,
        clustering: ClusteringSpec | None = None,
    ) -> DataFrame:
        """Write ``df`` and read it back, replacing rows with the same label, or all rows if ``keep_others`` is false.

        If that label has already been compacted, its rows are retained and nothing is written. A new or overwritten
        table uses the given ``clustering``, falling back to its existing one as long as that column is still present.
        """
        if not (keep_others and self._next["parts"]):
            inherited_clustering = (
                self.clustering
                if self.clustering and self.clustering.column in df.columns
                else None
            )
            self._next = {
                "schema": df.schema.jsonValue(),
                "parts": {},
                "clustering": clustering or inherited_clustering,
            }
        if label and holds(self._next.get("compacted", {}), label):
            return df
        if "updates" in self._next:
            raise MigrationError(
                f"{self._folder} has updates that could hide added rows; compact it first"
            )
        folder = self._write(df, label or "append")
        self._next = {
            **self._next,
            "parts": {**self._next["parts"], label or folder: [folder]},
        }
        return self._read([folder], df.schema)

    def update(self, df: DataFrame, key: str, version_cols: Sequence[str]) -> None:
        """Write ``df`` as merge-on-read upserts that supersede rows with the same ``key`` and a lower version."""
        updates = self._next.get(
            "updates", {"key": key, "version": list(version_cols), "folders": []}
        )
        if (updates["key"], updates["version"]) != (key, list(version_cols)):
            raise MigrationError(
                f"{self._folder} has updates by another key or version; compact it first"
            )
        observation = Observation()
        null_count = F.expr(
            f"count_if({ident(version_cols[0])} IS NULL) AS unversioned"
        )
        folders = [
            *updates["folders"],
            self._write(df.observe(observation, null_count), "update"),
        ]
        all_versioned = (
            updates.get("all_versioned", not updates["folders"])
            and not observation.get["unversioned"]
        )
        self._next = {
            **self._next,
            "updates": {**updates, "folders": folders, "all_versioned": all_versioned},
        }

    def merge_parts(self, folders: Sequence[str]) -> None:
        """Compact the given part folders into one."""
        num_files = math.ceil(sum(self._sizes(folders).values()) / COMPACTED_FILE_BYTES)
        self._supersede(folders, self._read(folders).coalesce(max(num_files, 1)))

    def merge_updates(self, folders: Sequence[str]) -> None:
        """Compact the given update folders into one, keeping the latest update per key."""
        updates = self._next["updates"]
        merged_folder = self._write(
            latest_per_key(self._read(folders), [updates["key"]], updates["version"]),
            "update",
        )
        remaining_folders = [
            folder for folder in updates["folders"] if folder not in folders
        ]
        self._next = {
            **self._next,
            "updates": {**updates, "folders": [*remaining_folders, merged_folder]},
        }

    def rewrite(self, clustering: ClusteringSpec | None = None) -> None:
        """Rewrite the base snapshot as one folder with all updates applied, optionally with a new ``clustering``."""
        snapshot_df = self.before()
        self._next = {
            name: value for name, value in self._next.items() if name != "updates"
        }
        self._next["clustering"] = clustering or self.clustering
        self._supersede(_get_part_folders(self._next), snapshot_df)

    def publish(self, metadata: dict | None = None) -> None:
        sizes = self.part_sizes | self.update_sizes
        self._versions.write(
            self._number + 1,
            self._next | {"bytes": sizes} | ({"note": metadata} if metadata else {}),
        )

    @property
    def _existing(self) -> dict:
        if self.is_new:
            raise MissingTableError(self._if_missing)
        return self._base

    def _resolved(self, base_df: DataFrame, updates_df: DataFrame | None) -> DataFrame:
        """Merge the latest update per key into the base rows, unless a base row has the same or a higher version.

        Full rows are scanned once. The check for stale updates reads only the key and version columns, and skips
        Parquet row groups older than every update, which is usually all of them.
        """
        if updates_df is None:
            return base_df
        key = self._base["updates"]["key"]
        version_cols = self._base["updates"]["version"]
        version_expr = f"struct({', '.join(map(ident, version_cols))})"
        leading_col = ident(version_cols[0])
        max_versions_df = aggregate(
            updates_df, [f"{ident(key)} AS _key"], f"max({version_expr}) AS _version"
        )
        candidates_df = base_df
        if self._base["updates"].get("all_versioned"):
            candidates_df = base_df.filter(
                F.expr(leading_col)
                >= updates_df.selectExpr(f"min({leading_col})").scalar()
            )
        superseding_df = candidates_df.join(
            max_versions_df,
            F.expr(f"{ident(key)} = _key AND {version_expr} >= _version"),
            "left_semi",
        )
        upserts_df = latest_per_key(updates_df, [key], version_cols).join(
            superseding_df.select(ident(key)), [key], "left_anti"
        )
        unchanged_df = base_df.join(
            max_versions_df,
            F.expr(f"{ident(key)} = _key AND {version_expr} < _version"),
            "left_anti",
        )
        return unchanged_df.unionByName(upserts_df.select(*map(ident, base_df.columns)))

    def _holding(
        self, folders: Sequence[str], keys_df: DataFrame | None
    ) -> Sequence[str]:
        """Return the files that may contain a key in ``keys_df``, or ``folders`` unchanged if pruning is impossible."""
        if keys_df is None or not self._base.get("clustering"):
            return folders
        field = StructType.fromJson(self._base["schema"])[
            ClusteringSpec(*self._base["clustering"]).column
        ]
        # Keys of a different type would have a different sort order.
        if keys_df.dtypes != [(field.name, field.dataType.simpleString())]:
            return folders
        return prune_files_by_range(
            read_file_ranges(self._spark, self._folder, folders, field.dataType),
            keys_df,
        )

    def _supersede(self, folders: Sequence[str], df: DataFrame) -> None:
        """Replace ``folders`` with ``df``, recording their labels as compacted."""
        merged_folder = self._write(df, "compacted")
        parts = self._next["parts"]
        labels = [
            label
            for label, part in parts.items()
            if part[0] in folders and label != part[0]
        ]
        other_parts = {
            label: part for label, part in parts.items() if part[0] not in folders
        }
        compacted = add_labels(self._next.get("compacted", {}), labels)
        self._next = {
            **self._next,
            "parts": {merged_folder: [merged_folder], **other_parts},
            "compacted": compacted,
        }

    def _sizes(self, folders: Iterable[str]) -> dict[str, int]:
        cache = self._next.get("bytes", {})
        return {
            name: (
                cache[name]
                if name in cache
                else get_dir_size(self._spark, self._path(name))
            )
            for name in folders
        }

    def _write(self, df: DataFrame, label: str) -> str:
        if (
            StructType.fromJson(self._next["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise MigrationError(
                f"the columns of {self._folder} have changed; replace it instead of adding to it"
            )
        folder = f"{re.sub('[^A-Za-z0-9]+', '-', label)[:60]}-{uuid.uuid4().hex}"
        if not self.clustering:
            df.write.save(self._path(folder), self._format, **self._options)
        elif self._format == "parquet" and self.clustering.column in df.columns:
            write_clustered(df, self._folder, folder, self.clustering)
        else:
            raise MigrationError(
                f"{self._folder} is no Parquet table with a column {self.clustering.column}"
            )
        return folder

    def _read(
        self, relative_paths: Iterable[str], schema: str | StructType | None = None
    ) -> DataFrame:
        paths = list(map(self._path, relative_paths))
        schema = schema or StructType.fromJson(self._existing["schema"])
        if not paths:
            return local_frame(self._spark, [], schema)
        return self._spark.read.load(
            paths, self._format, schema, **self._options, **_STRICT_READ_OPTIONS
        )

    def _path(self, relative_path: str) -> str:
        return f"{self._folder}/{relative_path}"


def _get_part_folders(manifest: dict) -> list[str]:
    return [folder for part in manifest["parts"].values() for folder in part]


def _get_update_folders(manifest: dict) -> list[str]:
    return manifest.get("updates", {}).get("folders", [])
