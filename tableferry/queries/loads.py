"""Full, incremental and upsert loads of the core database into files or a relational warehouse."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import (
    Tables,
    aggregate,
    local_frame,
    get_spark_session,
    union_all,
)
from tableferry.functions.sql import ident, literal
from tableferry.functions.text import decode
from tableferry.operators.ordering import latest_per_key
from tableferry.operators.profile import row_counts
from tableferry.operators.rules import (
    Projection,
    Rule,
    RuleSet,
    apply_rules,
    bind_rules,
)
from tableferry.plans import changes as keyed
from tableferry.plans.compaction import compact
from tableferry.plans.loading import (
    LOAD_RESULTS_TABLE,
    Loader,
    LoadFailed,
    LoadResult,
    migrate_tables,
    results_to_df,
)
from tableferry.plans.recovery import Snapshot, reload_or_restore
from tableferry.queries.hospital import (
    CORE_DB_NAME,
    CORE_TABLES,
    ENCOUNTERS_TABLE,
    LOAD_ORDER,
    RULE_SET,
    RULES,
    read,
    read_core_tables,
)
from tableferry.session import checkpoint
from tableferry.sources.clustering import ClusteringSpec
from tableferry.sources.exports import read_exports
from tableferry.sources.files import read_table, read_tables
from tableferry.sources.jdbc import configured_or_embedded
from tableferry.sources.workspace import Workspace

LOOKBACK = timedelta(hours=72)

# For each table loaded as text: its key and the columns whose string conversion could be lossy.
TEXT_COLUMNS = {
    "patient_records": (
        "patient_id",
        [
            "date_of_birth",
            "admission_datetime",
            "discharge_datetime",
            "created_ts",
            "updated_at",
        ],
    ),
    "enc_log": ("encounter_id", ["encounter_datetime", "bill_amount"]),
    "dx_codes": ("dx_id", ["is_primary_diagnosis"]),
}
RUN_NUMBER_RULE = Rule("run_no", "run_no", "run_no")
STATUS_LABEL_RULE = Rule(
    "pat_st_cd",
    "patient_status_code",
    decode("pat_st_cd", {"A": "Active", "D": "Discharged"}),
)


def _migrate_single_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    source = read_table(spark, data_dir, table)
    workspace = Workspace.scratch(spark, "load")
    target = workspace.store()
    Loader(target, workspace.marks).load(
        source, bind_rules(table, source, RULES[table]), full_reload=True
    )
    return target.read(table)


def migrate_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the department table, trimming names and converting the active flag to a boolean."""
    return _migrate_single_table(spark, data_dir, "dept_master")


def migrate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the provider table, keeping full names and truncating NPI numbers to ten characters."""
    return _migrate_single_table(spark, data_dir, "prv_tbl")


def migrate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the patient table, normalizing names and status codes and decoding sex. Dates are unchanged."""
    return _migrate_single_table(spark, data_dir, "patient_records")


def migrate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the encounter table. Codes are normalized but not decoded because no lookup table is available."""
    return _migrate_single_table(spark, data_dir, ENCOUNTERS_TABLE)


def migrate_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the diagnosis table, keeping placeholder codes distinct from nulls."""
    return _migrate_single_table(spark, data_dir, "dx_codes")


def migrate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core database into an empty target in dependency order, and report row counts and watermarks."""
    workspace = Workspace.scratch(spark, "load")
    results = migrate_tables(
        read_core_tables(spark, data_dir),
        RULE_SET,
        LOAD_ORDER,
        workspace.store(),
        workspace,
    )
    return results_to_df(spark, results).selectExpr(
        *(
            "table_name",
            "load_position",
            "load_mode",
            "rows_migrated",
            "rows_in_target",
            "cursor_column",
        ),
        "CAST(mark AS TIMESTAMP_NTZ) AS mark",
        f"{sum(result.rows_migrated for result in results)}L AS total_rows",
    )


def load_then_reload(
    source: Tables, changed_source: Tables, selection: str
) -> DataFrame:
    """Load the core database, fully reload the selected tables, and return every table's row count and watermark."""
    workspace = Workspace.scratch(get_spark_session(source), "reload")
    target = workspace.store()
    migrate_tables(source, RULE_SET, LOAD_ORDER, target, workspace)
    results = migrate_tables(
        changed_source,
        RULE_SET,
        LOAD_ORDER,
        target,
        workspace,
        selection=selection,
        full_reload=True,
    )

    reload_stats = {
        result.table_name: (position, result.rows_migrated)
        for position, result in enumerate(results, 1)
    }
    watermarks = {table: workspace.marks.get(table) for table in CORE_TABLES}
    state_df = local_frame(
        workspace.spark,
        [
            (
                table,
                *reload_stats.get(table, (None, None)),
                watermark and watermark.value,
            )
            for table, watermark in watermarks.items()
        ],
        "table_name STRING, reload_position INT, rows_migrated BIGINT, mark STRING",
    )
    return state_df.join(
        row_counts({table: target.read(table) for table in CORE_TABLES}), "table_name"
    ).selectExpr(
        "* EXCEPT (mark, row_count)",
        "row_count AS rows_in_target",
        "CAST(mark AS TIMESTAMP_NTZ) AS mark",
    )


def run_with_shared_watermarks(
    spark: SparkSession, runs: Iterable[tuple[Tables, str]]
) -> DataFrame:
    """Load each source into its named target in order, and return the stored results of all runs.

    The runs share only their stored watermarks, which determine whether each table loads in full or incrementally.
    """
    workspace = Workspace.scratch(spark, "marks")
    for source, target_name in runs:
        migrate_tables(
            source, RULE_SET, LOAD_ORDER, workspace.store(target_name), workspace
        )
    return workspace.reports.read(LOAD_RESULTS_TABLE).selectExpr(
        "run_id AS run_no",
        *("table_name", "load_mode", "rows_migrated", "rows_in_target"),
        "CAST(mark AS TIMESTAMP_NTZ) AS mark",
    )


def run_with_rollback(
    source: Tables, failing_source: Tables, repaired_source: Tables
) -> DataFrame:
    """Load the core database and snapshot it. If the next run fails, restore the snapshot and rerun.

    Returns one row per phase and table with any completed load and the resulting row count, distinct key count
    and watermark.
    """
    workspace = Workspace.scratch(get_spark_session(source), "rollback")
    target = workspace.store()
    states = []
    key_dfs = []
    loader = Loader(target, workspace.marks)
    snapshot = Snapshot("after the first load", target, workspace)

    def run_migration(tables: Tables) -> list[LoadResult]:
        return migrate_tables(tables, RULE_SET, LOAD_ORDER, target, workspace)

    def record_phase(phase: str, results: Sequence[LoadResult] = ()) -> None:
        load_stats = {
            result.table_name: (result.load_mode, result.rows_migrated)
            for result in results
        }
        for table in LOAD_ORDER:
            df = target.read(table)
            watermark = loader.mark_of(table)
            key_dfs.append(
                df.selectExpr(
                    f"{len(states)} AS state_no", f"{ident(df.columns[0])} AS key"
                )
            )
            states.append(
                (
                    len(states),
                    phase,
                    table,
                    *load_stats.get(table, (None, None)),
                    watermark and watermark.value,
                )
            )

    record_phase("loaded", run_migration(source))
    snapshot.take(LOAD_ORDER)
    try:
        record_phase("completed", run_migration(failing_source))
    except LoadFailed as exc:
        record_phase("failed", exc.completed)
        snapshot.restore()
        record_phase("restored")
        record_phase("rerun", run_migration(repaired_source))

    schema = "state_no INT, phase STRING, table_name STRING, load_mode STRING, rows_migrated BIGINT, mark STRING"
    counts = aggregate(
        union_all(key_dfs),
        ["state_no"],
        "count(*) AS n_rows",
        "count(DISTINCT key) AS n_keys",
    )
    report = local_frame(workspace.spark, states, schema).join(
        counts, "state_no", "left"
    )
    return report.selectExpr(
        *("phase", "table_name", "load_mode", "rows_migrated"),
        "coalesce(n_rows, 0) AS rows_in_target",
        "coalesce(n_keys, 0) AS distinct_keys",
        "CAST(mark AS TIMESTAMP_NTZ) AS mark",
    )


def load_encounter_exports(
    export_dirs: Iterable[str], file_format: str, catalog: DataFrame
) -> DataFrame:
    """Load successive full CSV or JSON encounter exports, and return the target with each row's run number.

    The catalog schema makes the encounter timestamp usable as a cursor column, so every run after the first
    appends only newer rows.
    """
    workspace = Workspace.scratch(catalog.sparkSession, f"{file_format}-exports")
    target = workspace.store()
    rule_set = RuleSet({ENCOUNTERS_TABLE: [RUN_NUMBER_RULE, *RULES[ENCOUNTERS_TABLE]]})
    for run_no, export_dir in enumerate(export_dirs, 1):
        export_df = read_exports(
            export_dir, file_format, catalog, CORE_DB_NAME, [ENCOUNTERS_TABLE]
        )[ENCOUNTERS_TABLE]
        source = {ENCOUNTERS_TABLE: export_df.selectExpr(f"{run_no} AS run_no", "*")}
        migrate_tables(source, rule_set, [ENCOUNTERS_TABLE], target, workspace)
    return target.read(ENCOUNTERS_TABLE).selectExpr(
        f"{literal(file_format)} AS source_format", "*"
    )


def land_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables with all columns as strings, and return their dates, timestamps, amounts and flags unpivoted."""
    workspace = Workspace.scratch(spark, "text")
    target = workspace.store()
    source = read_tables(spark, data_dir, TEXT_COLUMNS)
    migrate_tables(source, RULE_SET, list(source), target, workspace, as_text=True)
    return union_all(
        target.read(table)
        .selectExpr(f"{literal(table)} AS table_name", f"{key} AS row_key", *columns)
        .unpivot(["table_name", "row_key"], columns, "column_name", "value_text")
        for table, (key, columns) in TEXT_COLUMNS.items()
    )


def load_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diagnoses into the database at ``spark.tableferry.target.url``, or an embedded one, and read them back.

    The load runs twice to simulate a rerun; the second load overwrites the first.
    """
    table = "dx_codes"
    source = read_table(spark, data_dir, table)
    projection = bind_rules(table, source, RULES[table])
    with configured_or_embedded(spark, "target") as warehouse:
        loader = Loader(warehouse, Workspace.scratch(spark, "warehouse").marks)
        for _ in range(2):
            loader.load(source, projection, full_reload=True)
        return checkpoint(warehouse.read(table, split_on="dx_id"))


@dataclass(frozen=True)
class EncounterRuns:
    """Inputs for successive encounter loads: a full snapshot, then one weekly change batch per run.

    Each batch is deduplicated to the latest change per encounter. Every row is tagged with its ``run_no``.
    """

    deliveries: list[DataFrame]
    projection: Projection

    @classmethod
    def of(cls, tables: Tables) -> "EncounterRuns":
        batches = keyed.split_batches(tables["enc_changes"], "batch_no").values()
        inputs = [
            tables[ENCOUNTERS_TABLE],
            *(latest_per_key(batch, ["enc_id"], ["change_id"]) for batch in batches),
        ]
        tagged_inputs = [
            df.selectExpr(f"{run_no} AS run_no", *inputs[0].columns)
            for run_no, df in enumerate(inputs)
        ]
        rules = [RUN_NUMBER_RULE, *RULES[ENCOUNTERS_TABLE]]
        return cls(tagged_inputs, bind_rules(ENCOUNTERS_TABLE, tagged_inputs[0], rules))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "EncounterRuns":
        return cls.of(read_tables(spark, data_dir, [ENCOUNTERS_TABLE, "enc_changes"]))


def load_encounters_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's rows above the stored watermark, and return the target with each row's run number."""
    runs = EncounterRuns.read(spark, data_dir)
    workspace = Workspace.scratch(spark, "increments")
    loader = Loader(workspace.store(), workspace.marks)
    for batch in runs.deliveries:
        loader.load(batch, runs.projection)
    return loader.target.read(ENCOUNTERS_TABLE)


def restart_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between run 1's append and its watermark commit, and a replay of the last batch.

    Every run starts from persisted state only. The report must match that of a failure-free load.
    """
    runs = EncounterRuns.read(spark, data_dir)
    workspace_dir = Workspace.scratch(spark, "restart").folder
    replayed_batch = runs.deliveries[-1].selectExpr(
        f"{len(runs.deliveries)} AS run_no", "* EXCEPT (run_no)"
    )

    def create_loader() -> Loader:
        workspace = Workspace(spark, workspace_dir)
        return Loader(workspace.store(), workspace.marks)

    results = []
    for run_no, batch in enumerate([*runs.deliveries, replayed_batch]):
        if run_no == 1:
            create_loader().prepare(batch, runs.projection).publish()
        results.append(create_loader().load(batch, runs.projection))

    counts_by_run = aggregate(
        create_loader().target.read(ENCOUNTERS_TABLE),
        ["run_no"],
        "count(*) AS rows_kept",
    )
    report = results_to_df(spark, results).selectExpr(
        "load_position - 1 AS run_no", "*"
    )
    return report.join(counts_by_run, "run_no", "left").selectExpr(
        "run_no",
        "CAST(mark_before AS TIMESTAMP_NTZ) AS mark_before",
        "CAST(mark AS TIMESTAMP_NTZ) AS mark_after",
        "coalesce(rows_kept, 0) AS rows_migrated",
        "rows_in_target",
    )


def load_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new encounters from each batch using a three-day watermark lookback, and return one row per run."""
    runs = EncounterRuns.read(spark, data_dir)
    workspace = Workspace.scratch(spark, "lookback")
    options = {"key": "encounter_id", "cursor": "enc_dt", "lookback": LOOKBACK}
    results = [
        (
            run_no,
            *keyed.load_with_lookback(
                batch, runs.projection, workspace.store(), workspace.marks, **options
            ),
        )
        for run_no, batch in enumerate(runs.deliveries)
    ]
    count_fields = ", ".join(
        f"{name} BIGINT" for name in keyed.LookbackResult._fields[:-1]
    )
    report = local_frame(spark, results, f"run_no INT, {count_fields}, mark STRING")
    return report.selectExpr(
        "* EXCEPT (mark)", "CAST(mark AS TIMESTAMP_NTZ) AS mark_after"
    )


class MergedEncounters:
    """An upsert target initialized from the full encounter snapshot, with weekly change ``batches`` to merge."""

    def __init__(self, spark: SparkSession, data_dir: str):
        encounters, changes = read(spark, data_dir, ENCOUNTERS_TABLE, "enc_changes")
        version_rules = [
            Rule("batch_no", "last_batch_no", "batch_no"),
            Rule("change_id", "last_change_id", "change_id"),
        ]
        self._projection = bind_rules(
            ENCOUNTERS_TABLE, changes, [*RULES[ENCOUNTERS_TABLE], *version_rules]
        )
        initial_df = encounters.selectExpr(
            "*", "CAST(NULL AS INT) AS batch_no", "CAST(NULL AS BIGINT) AS change_id"
        )
        self.target = Workspace.scratch(spark, "upsert").store()
        self.target.replace(ENCOUNTERS_TABLE, self._projection.apply(initial_df))
        self.batches = list(keyed.split_batches(changes, "batch_no").values())

    def merge(self, batches: Iterable[DataFrame]) -> None:
        for batch in map(self._projection.apply, batches):
            keyed.merge_changes(
                self.target,
                ENCOUNTERS_TABLE,
                batch,
                "encounter_id",
                ["last_batch_no", "last_change_id"],
            )

    def rows(self) -> DataFrame:
        return self.target.read(ENCOUNTERS_TABLE).drop("last_batch_no")


def upsert_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each change batch into the encounter table by key, so that corrections replace existing rows."""
    encounters = MergedEncounters(spark, data_dir)
    encounters.merge(encounters.batches)
    return encounters.rows()


def compact_merged_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged encounters before compaction, after compaction and after further merges.

    The last batch is merged only after the first compaction. The first batch is replayed after the second
    compaction and must be a no-op.
    """
    encounters = MergedEncounters(spark, data_dir)
    phases = {}
    encounters.merge(encounters.batches[:-1])
    phases["before"] = encounters.rows()
    compact(encounters.target, ENCOUNTERS_TABLE)
    phases["compacted"] = encounters.rows()
    encounters.merge(encounters.batches[-1:])
    compact(encounters.target, ENCOUNTERS_TABLE)
    encounters.merge(encounters.batches[:1])
    phases["final"] = encounters.rows()
    return union_all(
        df.selectExpr(f"'{phase}' AS phase", "*") for phase, df in phases.items()
    )


def preview_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which encounters the latest batch would insert or update, and which columns would change.

    The target is clustered by encounter ID, so the lookup skips files that cannot contain the batch's keys.
    """
    runs = EncounterRuns.read(spark, data_dir)
    target = Workspace.scratch(spark, "preview").store()
    initial_df, latest_df = (
        runs.projection.apply(runs.deliveries[index]).drop("run_no")
        for index in (0, -1)
    )
    target.replace(
        ENCOUNTERS_TABLE, initial_df, clustering=ClusteringSpec("encounter_id")
    )
    return keyed.preview_merge(
        target,
        ENCOUNTERS_TABLE,
        latest_df if runs.deliveries[1:] else latest_df.limit(0),
        "encounter_id",
    )


def restore_target_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the patients with status codes decoded to labels, and roll back if values are lost.

    Returns row counts by status code before the reload, after the reload and in the final state.
    """
    table = "patient_records"
    patients = read_table(spark, data_dir, table)
    workspace = Workspace.scratch(spark, "snapshot")
    target = workspace.store()
    initial_df = target.replace(table, apply_rules(patients, RULES[table], table))
    updated_rules = [
        STATUS_LABEL_RULE if rule.source_column == "pat_st_cd" else rule
        for rule in RULES[table]
    ]
    result = reload_or_restore(
        patients, bind_rules(table, patients, updated_rules), target, workspace
    )

    phases = {
        "before": initial_df,
        "reloaded": result.rows,
        "final": target.read(table),
    }
    codes = union_all(
        df.selectExpr(f"'{phase}' AS phase", "patient_status_code")
        for phase, df in phases.items()
    )
    return aggregate(
        codes,
        codes.columns,
        "count(*) AS row_count",
        f"{result.was_restored} AS was_restored",
    )
