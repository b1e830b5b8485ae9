"""Validation of the hospital loads: expectations, data tests and source-to-target reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import Tables, aggregate, get_spark_session, union_all
from tableferry.functions.sql import literal
from tableferry.functions.text import normalize_code
from tableferry.operators import data_tests, reconcile, review
from tableferry.operators import expectations as expect
from tableferry.operators.conform import cast_columns_to_string
from tableferry.operators.constraints import from_references
from tableferry.operators.data_tests import SEVERITY
from tableferry.operators.keys import Link
from tableferry.operators.links import collect_foreign_keys
from tableferry.operators.profile import row_counts
from tableferry.operators.rules import apply_rules, collect_rules
from tableferry.operators.sketches import few_valued_columns
from tableferry.plans import integrity, staging
from tableferry.plans.loading import (
    LOAD_RESULTS_TABLE,
    Loader,
    migrate_tables,
    results_to_df,
)
from tableferry.plans.profiling import profile_database
from tableferry.plans.validation import (
    LoadedTable,
    Verdict,
    check_extraction,
    loaded_tables,
    validate,
    validate_against_profile,
)
from tableferry.queries.hospital import (
    CORE_DB_NAME,
    CORE_TABLES,
    ENCOUNTERS_TABLE,
    PRIMARY_KEY_COLUMNS,
    LOAD_ORDER,
    RELATIONSHIPS,
    RULE_SET,
    RULES,
    read,
    read_core_tables,
)
from tableferry.queries.loads import EncounterRuns
from tableferry.sources.files import read_table, read_tables
from tableferry.sources.workspace import Workspace

TESTED_RELATIONSHIPS = [
    *RELATIONSHIPS,
    Link.between("enc_changes.pat_id", "patient_records.pat_id"),
    Link.between("enc_changes.prv_id", "prv_tbl.prv_id"),
]
COMPARED_COLUMNS = [
    "patient_status_code",
    "first_name",
    "last_name",
    "date_of_birth",
    "sex_code",
]


def _validate_all(spark: SparkSession, data_dir: str) -> Verdict:
    """Load the core database and validate it together with the previously loaded warehouse patients."""
    source = read_core_tables(spark, data_dir, "wh_patients")
    workspace = Workspace.scratch(spark, "validation")
    wh_patients = source.pop("wh_patients")
    target = workspace.store()
    results = migrate_tables(source, RULE_SET, LOAD_ORDER, target, workspace)
    loads = loaded_tables(source, RULE_SET, target, results, PRIMARY_KEY_COLUMNS)

    patient_load = loads[LOAD_ORDER.index("patient_records")]
    wh_result = patient_load.result._replace(table_name="wh_patients")
    column_pairs = reconcile.by_position(patient_load.source, wh_patients)
    wh_load = LoadedTable(
        wh_result,
        patient_load.source,
        patient_load.projection,
        wh_patients,
        column_pairs,
        patient_load.key_columns,
    )
    return validate([*loads, wh_load], workspace)


def validate_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's checkpoint results, hard failures and status, plus the pass/fail flag that gates the run."""
    verdict = _validate_all(spark, data_dir)
    return verdict.tables.selectExpr(
        *(
            "target_table",
            "source_rows",
            "target_rows",
            "baseline_ok",
            "extraction_ok",
            "load_ok",
        ),
        *("new_null_columns", "hard_failures", "status"),
        f"{verdict.passed} AS run_passed",
    )


def validation_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual expectation results for the source, the transformed rows and the target."""
    return _validate_all(spark, data_dir).expectations.drop(
        "expected_columns", "min_rows", "max_rows"
    )


def validate_after_source_change(
    profiled_source: Tables, changed_source: Tables
) -> DataFrame:
    """Profile the core database, load a later snapshot, and validate each column against the stored profile."""
    workspace = Workspace.scratch(get_spark_session(profiled_source), "stored-profile")
    profile_database(profiled_source, CORE_DB_NAME, workspace)
    migrate_tables(changed_source, RULE_SET, LOAD_ORDER, workspace.store(), workspace)
    verdict = validate_against_profile(RULE_SET, workspace.store(), workspace)
    return verdict.null_rates.join(verdict.tables, "target_table").selectExpr(
        *("target_table AS table_name", "source_column", "target_column"),
        *(
            f"source_{metric} AS profile_{metric}"
            for metric in ("rows", "nulls", "null_rate")
        ),
        *(
            "target_rows",
            "target_nulls",
            "target_null_rate",
            "flag",
            "load_ok AS count_ok",
            "status AS table_status",
        ),
        f"{verdict.passed} AS run_passed",
    )


def check_extraction_of_sources(
    sources: Mapping[str, Tables], proposals: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Check that each reviewed core rule still produces its target column for every named source snapshot."""
    core_proposals = proposals.filter(proposals.db_name == CORE_DB_NAME)
    workspace = Workspace.scratch(proposals.sparkSession, "extraction")
    rules = collect_rules(
        review.apply_reviews(
            core_proposals,
            review.filter_decisions_for_proposals(core_proposals, decisions),
        ),
        CORE_DB_NAME,
        CORE_TABLES,
    )
    return union_all(
        check_extraction(source, rules, workspace, state).selectExpr(
            f"{literal(state)} AS source_state", "*"
        )
        for state, source in sources.items()
    )


def build_and_test_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate data tests from the initial load, then run them after appending the encounter changes."""
    source = read_core_tables(spark, data_dir, "enc_changes")
    workspace = Workspace.scratch(spark, "staging")
    changes = source.pop("enc_changes")
    target = workspace.store()
    migrate_tables(source, RULE_SET, LOAD_ORDER, target, workspace)
    staging.store_tests(
        staging.create_staging_views(target, RULE_SET),
        staging.map_keys_to_target_names(RULE_SET, PRIMARY_KEY_COLUMNS),
        workspace,
    )
    target.append(
        ENCOUNTERS_TABLE,
        apply_rules(changes, RULES[ENCOUNTERS_TABLE], ENCOUNTERS_TABLE),
    )
    return staging.run_stored_tests(
        staging.create_staging_views(target, RULE_SET), workspace
    )


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage the core database, and return the row count of each staging view."""
    workspace = Workspace.scratch(spark, "staging")
    migrate_tables(
        read_core_tables(spark, data_dir),
        RULE_SET,
        LOAD_ORDER,
        workspace.store(),
        workspace,
    )
    return row_counts(staging.create_staging_views(workspace.store(), RULE_SET))


def run_expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row count, schema and not-null checks on the warehouse patients, and store the suite with its results."""
    patients, wh_patients = read(spark, data_dir, "patient_records", "wh_patients")
    suite = [
        expect.row_count_between(min_rows=1),
        expect.row_count_equal(patients.count()),
        expect.column_set(["patient_id", "first_name", "last_name"]),
        *map(expect.column_exists, ["sex_code", "middle_name"]),
        *map(
            expect.not_null,
            ["patient_id", "last_name", "admission_datetime", "created_ts"],
        ),
    ]
    results = Workspace.scratch(spark, "suite").reports.replace(
        "wh_patients_suite", expect.run_suite(wh_patients, suite)
    )
    return results.drop("expected_columns", "min_rows", "max_rows")


def rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse patients with a null ID, with enough columns to trace each record."""
    return data_tests.find_null_keys(
        read_table(spark, data_dir, "wh_patients"), "patient_id"
    ).selectExpr(
        "first_name",
        "last_name",
        "date_of_birth",
        "admission_datetime",
        f"'{SEVERITY['not_null']}' AS severity",
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the warehouse patients and in the union of encounters and their changes."""
    wh_patients, encounters, changes = read(
        spark, data_dir, "wh_patients", ENCOUNTERS_TABLE, "enc_changes"
    )
    keys_by_table = {
        "wh_patients": wh_patients.select("patient_id"),
        ENCOUNTERS_TABLE: encounters.select("enc_id").union(changes.select("enc_id")),
    }
    return union_all(
        data_tests.find_duplicate_keys(keys_df.toDF("key"), "key").selectExpr(
            f"{literal(table)} AS table_name",
            "CAST(key AS STRING) AS key_value",
            "occurrences",
            f"'{SEVERITY['unique']}' AS severity",
        )
        for table, keys_df in keys_by_table.items()
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key has no matching parent, across the core tables and the encounter changes."""
    tables = read_core_tables(spark, data_dir, "enc_changes")
    return union_all(
        data_tests.find_orphan_rows(
            tables[child.table], child.column, tables[parent.table], parent.column
        ).selectExpr(
            f"{literal(child.table)} AS child_table",
            f"{literal(child.column)} AS child_column",
            f"{literal(parent.table)} AS parent_table",
            f"{tables[child.table].columns[0]} AS child_key",
            f"{child.column} AS missing_value",
            f"'{SEVERITY['relationships']}' AS severity",
        )
        for child, parent in TESTED_RELATIONSHIPS
    )


def _verify_warehouse_links(spark: SparkSession, data_dir: str) -> Workspace:
    """Load the other core tables alongside the existing warehouse patients, and verify the catalog's foreign keys."""
    source = read_core_tables(spark, data_dir, "wh_patients", "source_catalog")
    workspace = Workspace.scratch(spark, "links")
    wh_patients = source.pop("wh_patients")
    catalog = source.pop("source_catalog").filter(f"db_name = {literal(CORE_DB_NAME)}")
    other_tables = [table for table in LOAD_ORDER if table != "patient_records"]
    target = workspace.store()
    migrate_tables(
        source,
        RULE_SET,
        LOAD_ORDER,
        target,
        workspace,
        selection=",".join(other_tables),
    )
    target_tables = {
        "patient_records": wh_patients,
        **{table: target.read(table) for table in other_tables},
    }
    foreign_keys = collect_foreign_keys(
        from_references(catalog, catalog), CORE_DB_NAME, source
    )
    integrity.verify_referential_integrity(
        source, target_tables, RULE_SET, foreign_keys, workspace
    )
    return workspace


def verify_foreign_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each declared foreign key in the warehouse, and attribute violations to the source or to a load."""
    return _verify_warehouse_links(spark, data_dir).reports.read(
        integrity.LINK_VERDICTS_TABLE
    )


def broken_foreign_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign key value that matches no parent or multiple parents, with its child row count."""
    return _verify_warehouse_links(spark, data_dir).reports.read(
        integrity.BROKEN_LINKS_TABLE
    )


def reconcile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates between source and warehouse patients, flagging columns where the load introduced nulls."""
    patients, wh_patients = read(spark, data_dir, "patient_records", "wh_patients")
    return reconcile.compare_nulls(
        patients, wh_patients, reconcile.by_position(patients, wh_patients)
    )


def reconcile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value counts of each low-cardinality column between source and warehouse patients."""
    patients, wh_patients = read(spark, data_dir, "patient_records", "wh_patients")
    code_columns = few_valued_columns({"patient_records": patients})[
        "patient_records"
    ].columns
    column_pairs = [
        (source_col, target_col)
        for source_col, target_col in reconcile.by_position(patients, wh_patients)
        if source_col in code_columns
    ]
    return reconcile.compare_distributions(
        {"wh_patients": (patients, wh_patients, column_pairs)}
    ).drop("target_table")


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse patients row by row with the approved rules' output to detect silent corruption."""
    patients, wh_patients = read(spark, data_dir, "patient_records", "wh_patients")
    expected_df = cast_columns_to_string(
        apply_rules(patients, RULES["patient_records"]).select(
            "patient_id", *COMPARED_COLUMNS
        )
    )
    return reconcile.compare_values(expected_df, wh_patients, "patient_id")


def code_mapping_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the status mapping applied by the previous load, and show source codes mapped to multiple targets."""
    patients, wh_patients = read(spark, data_dir, "patient_records", "wh_patients")
    return reconcile.observed_code_mapping(
        patients.selectExpr(
            "CAST(pat_id AS STRING) AS key",
            f"{normalize_code('pat_st_cd')} AS source_code",
        ),
        wh_patients.selectExpr(
            "patient_id AS key", "patient_status_code AS target_code"
        ),
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target row count after each encounter load against the stored load result and the source."""
    tables = read_tables(spark, data_dir, [ENCOUNTERS_TABLE, "enc_changes"])
    runs = EncounterRuns.of(tables)
    workspace = Workspace.scratch(spark, "row-counts")
    loader = Loader(workspace.store(), workspace.marks)
    target_counts = []
    for run_no, batch_df in enumerate(runs.deliveries):
        workspace.record(
            LOAD_RESULTS_TABLE,
            run_no,
            results_to_df(spark, [loader.load(batch_df, runs.projection)]),
        )
        target_counts.append(
            loader.target.read(ENCOUNTERS_TABLE).selectExpr(
                f"{run_no} AS run_no", "count(*) AS target_rows"
            )
        )

    first_seen = aggregate(
        union_all(runs.deliveries), ["enc_id"], "min(run_no) AS run_no"
    )
    cumulative_count_exprs = ", ".join(
        f"count_if(run_no <= {run_no})" for run_no in range(len(runs.deliveries))
    )
    source_counts = first_seen.selectExpr(
        f"posexplode(array({cumulative_count_exprs})) AS (run_no, source_rows)"
    )
    load_results = workspace.reports.read(LOAD_RESULTS_TABLE).withColumnRenamed(
        "run_id", "run_no"
    )
    return reconcile.assess_row_counts(
        load_results.join(union_all(target_counts), "run_no").join(
            source_counts, "run_no"
        )
    ).select(
        *(
            "run_no",
            "load_mode",
            "rows_migrated",
            "expected_rows",
            "target_rows",
            "count_ok",
        ),
        *("source_rows", "source_difference"),
    )


def reconcile_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters that a high-water mark load misses, duplicates or leaves stale."""
    encounters, changes = read(spark, data_dir, ENCOUNTERS_TABLE, "enc_changes")
    return reconcile.mark_load_gaps(
        encounters, changes, "enc_id", "enc_dt", "batch_no", "change_id"
    )
