"""End-to-end core database migrations: uninterrupted, resumed after review, and rerun after a failure."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import Tables, local_frame, union_all
from tableferry.operators import review
from tableferry.operators.profile import row_counts
from tableferry.operators.rules import RuleSet, collect_rules
from tableferry.plans.documentation import publish_dictionary
from tableferry.plans.loading import migrate_tables
from tableferry.plans.migration import Migration
from tableferry.plans.validation import loaded_tables, validate
from tableferry.queries.hospital import (
    CORE_DB_NAME,
    CORE_TABLES,
    PRIMARY_KEY_COLUMNS,
    read_core_tables,
    read_with_review,
)
from tableferry.sources.workspace import Workspace

_STAGE_SCHEMA = "stage_no INT, stage STRING, status STRING"


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_core_tables(
        spark, data_dir, "source_catalog", "mapping_proposals", "review_decisions"
    )


def _build_core_migration(
    tables: Tables, workspace: Workspace, decisions: DataFrame | None
) -> Migration:
    source = {table: tables[table] for table in CORE_TABLES}
    inputs = tables["source_catalog"], tables["mapping_proposals"], decisions
    return Migration(CORE_DB_NAME, source, workspace.store(), workspace, *inputs)


def run_migration_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core migration from profiling to data dictionary. Return one row per stage, up to the first that blocks."""
    tables = _read_inputs(spark, data_dir)
    outcomes = _build_core_migration(
        tables, Workspace.scratch(spark, "migration"), tables["review_decisions"]
    ).run()
    return local_frame(
        spark, outcomes, f"{_STAGE_SCHEMA}, item_count BIGINT, detail STRING"
    ).drop("detail")


def resume_run_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration without review decisions, then resume it in the same workspace with the decisions."""
    tables = _read_inputs(spark, data_dir)
    workspace_dir = Workspace.scratch(spark, "migration").folder
    report_rows = []
    for run_no, decisions in enumerate([None, tables["review_decisions"]], 1):
        migration = _build_core_migration(
            tables, Workspace(spark, workspace_dir), decisions
        )
        outcomes = migration.run()
        target_tables = {
            table: migration.target.read(table)
            for table in CORE_TABLES
            if migration.target.exists(table)
        }
        target_row_count = (
            row_counts(target_tables).selectExpr("sum(row_count)").first()[0]
            if target_tables
            else 0
        )
        report_rows += [
            (run_no, outcome.stage_no, outcome.stage, outcome.status, target_row_count)
            for outcome in outcomes
        ]
    return local_frame(
        spark, report_rows, f"run_no INT, {_STAGE_SCHEMA}, target_rows BIGINT"
    )


def rerun_after_failed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate patients with the initially approved rules, then again with the revised rules.

    Return null counts per rule and attempt. The data dictionary is published only when validation passes.
    """
    table = "patient_records"
    patients, proposals, decisions = read_with_review(spark, data_dir, table)
    source = {table: patients}
    workspace = Workspace.scratch(spark, "rerun")
    target = workspace.store()

    attempt_reports = []
    for attempt, attempt_decisions in enumerate(
        [review.first_decisions(decisions), decisions], 1
    ):
        mappings = review.apply_reviews(proposals, attempt_decisions)
        rule_set = RuleSet(collect_rules(mappings, CORE_DB_NAME, source))
        results = migrate_tables(
            source, rule_set, [table], target, workspace, full_reload=True
        )
        validation = validate(
            loaded_tables(source, rule_set, target, results, PRIMARY_KEY_COLUMNS),
            workspace,
        )
        if validation.passed:
            publish_dictionary(mappings, workspace, mappings)
        applied_rules = [
            (rule.prompt_id, rule.target_column)
            for rule in rule_set.tables.get(table, ())
            if not rule.is_empty
        ]
        prompt_lookup = local_frame(
            spark, applied_rules, "prompt_id STRING, target_column STRING"
        )
        attempt_reports.append(
            validation.null_rates.join(prompt_lookup, "target_column").selectExpr(
                f"{attempt} AS attempt",
                *(
                    "prompt_id",
                    "source_column",
                    "target_column",
                    "source_nulls",
                    "target_nulls",
                ),
                "flag IS NOT NULL AS hard_failure",
                f"{validation.passed} AS attempt_passed",
                f"{sum(result.rows_in_target for result in results)}L AS target_rows",
            )
        )
    return union_all(attempt_reports)
