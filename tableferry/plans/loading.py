"""Extract, transform and load tables, either in full or incrementally from a high watermark.

Each table loads in one Spark job without a shuffle: scan, filter, select, write. The row count and the new
watermark are observed during that job, so they match the rows written even if the source changes afterwards.
A folder-backed target commits the watermark with every table version, and only that watermark is trusted, so it stays
correct after an interruption or a restore, and when targets share a workspace. Other targets use the workspace's
watermark as long as its recorded row count matches the table. It is saved last, so a load that fails earlier is rerun.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tableferry.errors import MigrationError, MissingTableError, RuleError
from tableferry.frames import Tables, local_frame
from tableferry.functions.sql import ident, literal
from tableferry.operators.conform import cast_columns_to_string
from tableferry.operators.ordering import latest_per_key
from tableferry.operators.rules import Projection, RuleSet, check_rules
from tableferry.plans.compaction import compact_full_tiers
from tableferry.session import run_concurrently
from tableferry.sources.store import Change, TableStore
from tableferry.sources.target import StagedWrite, Target
from tableferry.sources.workspace import Watermark, WatermarkStore, Workspace

logger = logging.getLogger(__name__)

# Columns that can serve as a table's cursor, in order of preference.
CURSOR_CANDIDATES = ("updated_ts", "created_ts", "enc_dt", "admit_dt", "discharge_dt")

LOAD_RESULTS_TABLE = "load_results"
_RESULT_SCHEMA = (
    "load_position INT, table_name STRING, load_mode STRING, rows_migrated BIGINT, rows_in_target BIGINT, "
    "cursor_column STRING, mark_before STRING, mark STRING, note STRING"
)


class LoadResult(NamedTuple):
    table_name: str
    load_mode: str
    rows_migrated: int | None
    rows_in_target: int | None
    cursor_column: str | None = None
    mark_before: str | None = None
    mark: str | None = None
    note: str | None = None


class LoadFailed(Exception):
    """Raised when a run fails at ``table``. Earlier tables are ``completed`` and keep their rows and watermarks."""

    def __init__(self, table: str, completed: Sequence[LoadResult]):
        completed_names = ", ".join(result.table_name for result in completed) or "none"
        super().__init__(
            f"loading {table} failed, and it keeps its earlier rows; completed before it: {completed_names}"
        )
        self.table = table
        self.completed = list(completed)


def results_to_df(spark: SparkSession, results: Iterable[LoadResult]) -> DataFrame:
    return local_frame(
        spark,
        [(position, *result) for position, result in enumerate(results, 1)],
        _RESULT_SCHEMA,
    )


def pick_cursor(source: DataFrame) -> str | None:
    """Return the first non-string cursor candidate. An all-null cursor yields no watermark, forcing full loads."""
    return next(
        (
            name
            for name in CURSOR_CANDIDATES
            if name in source.columns and not _is_text(source, name)
        ),
        None,
    )


def _is_text(source: DataFrame, column: str) -> bool:
    return isinstance(source.schema[column].dataType, StringType)


def serialize_watermark(expr: str, cursor: StructField) -> str:
    """Build SQL that formats a watermark as a string. Timestamps keep their offset to be portable across time zones."""
    if isinstance(cursor.dataType, TimestampType):
        return f"date_format({expr}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
    return f"CAST({expr} AS STRING)"


def watermark_to_literal(watermark: Watermark, cursor: StructField) -> str:
    """Return the watermark as a SQL literal of the cursor's type, which allows predicate pushdown."""
    return f"CAST({literal(watermark.value)} AS {cursor.dataType.simpleString()})"


def get_published_watermark(transaction: Change) -> Watermark | None:
    """Return the watermark committed with the table version that the transaction started from."""
    return (
        Watermark(**transaction.note["mark"]) if transaction.note.get("mark") else None
    )


def build_watermark_metadata(
    watermark: Watermark | None, stored_watermark: Watermark | None = None
) -> dict:
    """Build the commit metadata: the new watermark, and the value the workspace holds until the load finishes."""
    return {
        "mark": watermark and asdict(watermark),
        "stored": stored_watermark and stored_watermark.value,
    }


@dataclass(frozen=True)
class PreparedLoad:
    """A staged load. Call ``publish`` to commit the rows and then ``finish`` to save the watermark, or ``discard``."""

    publish: Callable[[], None]
    finish: Callable[[], LoadResult]
    discard: Callable[[], None]


@dataclass(frozen=True)
class Loader:
    """Loads tables into one target and tracks their watermarks. With ``as_text``, every column is cast to string."""

    target: Target
    marks: WatermarkStore
    as_text: bool = False

    def load(
        self,
        source: DataFrame,
        projection: Projection,
        full_reload: bool = False,
        cursor: str | None = None,
    ) -> LoadResult:
        """Append the rows strictly above a valid watermark, or else overwrite the table.

        Late-arriving rows and rows equal to the watermark are never appended, and an updated row creates a
        duplicate. See ``plans.changes`` for key-based loads.
        """
        prepared = self.prepare(source, projection, full_reload, cursor)
        prepared.publish()
        return prepared.finish()

    def prepare(
        self,
        source: DataFrame,
        projection: Projection,
        full_reload: bool = False,
        cursor: str | None = None,
    ) -> PreparedLoad:
        table = projection.table
        cursor = cursor or pick_cursor(source)
        if cursor and cursor not in source.columns:
            raise MigrationError(f"{table} has no column {cursor} to use as its cursor")
        if cursor and _is_text(source, cursor):
            raise MigrationError(
                f"{table}.{cursor} is text, in which 10 sorts before 9; give the cursor its real type"
            )
        transaction = self._change(table)
        stored_watermark = None if full_reload else self.marks.get(table)
        watermark, note = (
            (None, None)
            if full_reload
            else self._trusted_mark(table, stored_watermark, transaction)
        )
        if watermark and watermark.column != cursor:
            watermark, note = (
                None,
                f"mark dropped: it belongs to the column {watermark.column}",
            )
        if watermark and watermark.rules_digest != projection.digest:
            note = "earlier rows were loaded under other rules; only a full reload changes them"
        if not cursor and (
            string_cursors := [
                name for name in CURSOR_CANDIDATES if name in source.columns
            ]
        ):
            note = f"no cursor: {string_cursors[0]} is text; give the source its declared types to load incrementally"
        if note:
            logger.warning("%s: %s", table, note)
        if watermark:
            source = source.filter(
                f"{ident(cursor)} > {watermark_to_literal(watermark, source.schema[cursor])}"
            )
        # When resuming an interrupted load, report the watermark that the interrupted load started from.
        was_interrupted = (
            watermark
            and transaction
            and stored_watermark
            and stored_watermark.value == transaction.note.get("stored")
        )
        start_watermark = stored_watermark if was_interrupted else watermark

        observation = Observation()
        max_cursor_expr = (
            serialize_watermark(f"max({ident(cursor)})", source.schema[cursor])
            if cursor
            else "CAST(NULL AS STRING)"
        )
        watermark_expr = f"coalesce({max_cursor_expr}, {literal(watermark and watermark.value)}) AS mark"
        df = projection.apply(
            source.observe(
                observation, F.expr("count(*) AS rows"), F.expr(watermark_expr)
            )
        )
        df = cast_columns_to_string(df) if self.as_text else df

        def get_new_watermark() -> Watermark | None:
            value = observation.get["mark"]
            digest = watermark.rules_digest if watermark else projection.digest
            return None if value is None else Watermark(cursor, value, None, digest)

        with projection.naming_failures(source):
            if transaction:
                transaction.add(
                    df, None if watermark else "full", keep_others=watermark is not None
                )
                staged = StagedWrite(
                    lambda: transaction.publish(
                        build_watermark_metadata(get_new_watermark(), stored_watermark)
                    )
                )
            else:
                staged = self.target.prepare(
                    table, df, f"after {watermark.value}" if watermark else None
                )

        def publish() -> None:
            if not watermark:
                self.marks.put(table, None)
            staged.publish()

        def finish() -> LoadResult:
            new_watermark = get_new_watermark()
            rows_in_target = self.target.count(table)
            self.marks.put(
                table,
                new_watermark and replace(new_watermark, rows_in_target=rows_in_target),
            )
            if transaction and watermark:
                compact_full_tiers(self.target, table)
            mode = "incremental" if watermark else "full"
            watermark_range = (
                start_watermark and start_watermark.value,
                new_watermark and new_watermark.value,
            )
            return LoadResult(
                table,
                mode,
                observation.get["rows"],
                rows_in_target,
                cursor,
                *watermark_range,
                note,
            )

        return PreparedLoad(publish, finish, staged.discard)

    def mark_of(self, table: str) -> Watermark | None:
        """Return the watermark the table's next load would start from, assuming the same cursor column."""
        return self._trusted_mark(table, self.marks.get(table), self._change(table))[0]

    def _change(self, table: str) -> Change | None:
        return (
            self.target.change(table) if isinstance(self.target, TableStore) else None
        )

    def _trusted_mark(
        self, table: str, stored_watermark: Watermark | None, transaction: Change | None
    ) -> tuple[Watermark | None, str | None]:
        """Return the watermark that matches the target's current state, or the reason the stored one was discarded."""
        if transaction and (
            published_watermark := get_published_watermark(transaction)
        ):
            return published_watermark, None
        if stored_watermark is None:
            return None, None
        if not self.target.exists(table):
            return None, "mark dropped: the target table is missing"
        if transaction or self.target.count(table) != stored_watermark.rows_in_target:
            return (
                None,
                "mark dropped: the target has changed since the mark was stored",
            )
        return stored_watermark, None


def select_tables(
    load_order: Sequence[str], selection: str | Iterable[str] | None
) -> list[str]:
    """Return the selected tables in load order. Unknown names raise, so a typo cannot cause a silent no-op."""
    names = selection.split(",") if isinstance(selection, str) else selection or ()
    requested = {name.strip() for name in names} - {""}
    if not requested:
        return list(load_order)
    if unknown := requested.difference(load_order):
        raise MissingTableError(
            f"unknown tables {sorted(unknown)}; the source has {list(load_order)}"
        )
    selected = [table for table in load_order if table in requested]
    if skipped := [
        table
        for table in load_order[: load_order.index(selected[-1])]
        if table not in requested
    ]:
        logger.warning(
            "%s load earlier but are not selected; keys into them need an earlier load",
            skipped,
        )
    return selected


def check_rule_set(
    source: Tables, rule_set: RuleSet, tables: Iterable[str]
) -> list[Projection]:
    """Validate the rules of all tables and report every problem at once. Tables without usable rules are skipped."""
    if rule_set.violations:
        raise MigrationError(
            f"{rule_set.violations} low-confidence rule(s) have not been reviewed"
        )
    projections = [
        check_rules(table, source[table], rule_set.tables.get(table, ()))
        for table in tables
    ]
    if problems := [
        problem for projection in projections for problem in projection.problems()
    ]:
        raise RuleError(problems)
    for projection in projections:
        for rule in projection.skipped:
            logger.warning(
                "%s: %s is skipped: it lacks a target or an expression",
                projection.table,
                rule,
            )
        if not projection.rules:
            logger.warning("%s is skipped: it has no usable rule", projection.table)
    return [projection for projection in projections if projection.rules]


def migrate_tables(
    source: Tables,
    rule_set: RuleSet,
    load_order: Sequence[str],
    target: Target,
    workspace: Workspace,
    *,
    selection: str | Iterable[str] | None = None,
    full_reload: bool = False,
    as_text: bool = False,
    cursors: Mapping[str, str] | None = None,
) -> list[LoadResult]:
    """Load all or selected tables of a database, and append the results to the workspace's load history.

    Nothing is written unless the rule set has no violations and all of its rules are valid. Tables are staged in
    parallel, then committed in ``load_order``, parents first. A rule that fails on the data leaves the whole target
    unchanged. After any other failure, such as an outage, the tables before the failed one are completed and recorded,
    and ``LoadFailed`` is raised.
    """
    projections = check_rule_set(source, rule_set, select_tables(load_order, selection))
    loader, cursors = Loader(target, workspace.marks, as_text), cursors or {}
    prepared: dict[str, PreparedLoad] = {}
    failures: dict[str, Exception] = {}

    def prepare(projection: Projection) -> None:
        table = projection.table
        try:
            prepared[table] = loader.prepare(
                source[table], projection, full_reload, cursors.get(table)
            )
        except Exception as error:
            failures[table] = error

    tables = [projection.table for projection in projections]
    published = []
    try:
        run_concurrently(
            workspace.spark,
            (partial(prepare, projection) for projection in projections),
        )
        if migration_errors := [
            failures[table]
            for table in tables
            if isinstance(failures.get(table), MigrationError)
        ]:
            raise migration_errors[0]
        for table in tables:
            if table in failures:
                raise failures[table]
            prepared[table].publish()
            published.append(prepared.pop(table))
    except Exception as error:
        if isinstance(error, MigrationError) and not published:
            raise
        raise LoadFailed(
            tables[len(published)],
            _finalize_loads(published, workspace) if published else [],
        ) from error
    finally:
        for load in prepared.values():
            load.discard()
    return _finalize_loads(published, workspace)


def _finalize_loads(
    published: Sequence[PreparedLoad], workspace: Workspace
) -> list[LoadResult]:
    return record_results(
        run_concurrently(workspace.spark, (load.finish for load in published)),
        workspace,
    )


def record_results(results: list[LoadResult], workspace: Workspace) -> list[LoadResult]:
    """Append a run's results to the load history. Validation compares each table with its latest result."""
    report = results_to_df(workspace.spark, results).coalesce(1)
    tables = (result.table_name for result in results)
    workspace.record(
        LOAD_RESULTS_TABLE, workspace.next_run_id(LOAD_RESULTS_TABLE), report, tables
    )
    return results


def get_latest_results(workspace: Workspace) -> list[LoadResult]:
    """Return the latest load result for each table, reading only runs that are the latest for at least one table."""
    run_ids = workspace.latest_runs(LOAD_RESULTS_TABLE).values()
    results_df = (
        workspace.read_runs(LOAD_RESULTS_TABLE, *run_ids)
        if run_ids
        else workspace.reports.read(LOAD_RESULTS_TABLE)
    )
    latest_df = latest_per_key(results_df, ["table_name"], ["run_id"])
    return sorted(
        LoadResult(*row) for row in latest_df.select(*LoadResult._fields).collect()
    )
