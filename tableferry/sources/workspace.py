"""A migration's working folder, containing intermediate tables, reports and high-water marks."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import Tables
from tableferry.functions.sql import literal
from tableferry.session import new_scratch_path, run_concurrently
from tableferry.sources.filesystem import Journal
from tableferry.sources.store import TableStore


@dataclass(frozen=True)
class Watermark:
    """The maximum value of ``column`` loaded so far, as a string, with the target's row count and rules digest.

    A watermark committed atomically with its data needs no row count for validation, so ``rows_in_target`` is None.
    """

    column: str
    value: str
    rows_in_target: int | None
    rules_digest: str


class WatermarkStore:
    """Persists one watermark per table. Reads are never cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def get(self, table: str) -> Watermark | None:
        document = self._journal(table).latest()[1]
        return Watermark(**document) if document else None

    def put(self, table: str, watermark: Watermark | None) -> None:
        journal = self._journal(table)
        version, current_document = journal.latest()
        document = asdict(watermark) if watermark else {}
        if document != (current_document or {}):
            journal.write(version + 1, document)

    def _journal(self, table: str) -> Journal:
        return Journal(self._spark, f"{self._folder}/table-{quote(table, safe='')}")


class Workspace:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = TableStore(spark, f"{self.folder}/tables")
        self.reports = TableStore(spark, f"{self.folder}/reports", "json")
        self.marks = WatermarkStore(spark, f"{self.folder}/marks")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def store(self, name: str = "target") -> TableStore:
        """Return an additional table store inside the workspace, such as the target of a trial run."""
        return TableStore(self.spark, f"{self.folder}/{name}")

    def within(self, name: str) -> "Workspace":
        """Return a nested workspace, for trial runs that must not overwrite the real results."""
        return Workspace(self.spark, f"{self.folder}/{name}")

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.folder}/progress/{stream_name}"

    def record(
        self,
        report: str,
        run_id: int | str,
        df: DataFrame,
        subjects: Iterable[str] = (),
    ) -> DataFrame:
        """Append a run to a report's JSON history. Recording the same run again overwrites only that run.

        The run is marked as the latest for each of its ``subjects``, such as the tables it loaded.
        """
        change = self.reports.change(report)
        written_df = change.add(
            df.selectExpr(f"{literal(run_id)} AS run_id", "*"), f"run-{run_id}"
        )
        change.publish(change.note | dict.fromkeys(subjects, run_id))
        return written_df.drop("run_id")

    def read_runs(self, report: str, *run_ids: int | str) -> DataFrame:
        """Read the given runs of a report, opening only their files regardless of the history's length."""
        return self.reports.read_labelled(
            report, (f"run-{run_id}" for run_id in dict.fromkeys(run_ids))
        )

    def latest_runs(self, report: str) -> dict[str, int | str]:
        """Return the latest run ID for each subject from metadata, without reading any report data."""
        return self.reports.change(report).note

    def record_all(self, run_id: int | str, reports: Tables) -> dict[str, DataFrame]:
        written_dfs = run_concurrently(
            self.spark,
            (partial(self.record, name, run_id, df) for name, df in reports.items()),
        )
        return dict(zip(reports, written_dfs))

    def next_run_id(self, report: str) -> int:
        return len(self.reports.labels(report)) + 1
