"""End-to-end migration tests for the library API and the CLI."""

import pytest
from tableferry.errors import RuleError
from tableferry.plans.audit_trail import AuditTrail
from tableferry.plans.migration import Migration
from tableferry.queries import runs, transforms
from tableferry.queries.hospital import CORE_TABLES
from tests.support import (
    assert_same_rows,
    data_dir,
    make_decisions,
    connect_duckdb,
    make_proposals,
)

STAGES = """schema_profiler ai_mapper human_review_gate rule_generator dependency_resolver migration_executor
    validator doc_generator""".split()


@pytest.fixture(scope="module")
def core_rows():
    conn = connect_duckdb(data_dir("sf0.001"))
    return sum(
        conn.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for table in CORE_TABLES
    )


def test_core_migration_runs_end_to_end(spark, core_rows):
    counts = [32, 32, 0, 32, 5, core_rows, 0, 32]
    expected = [
        (stage_no, stage, "ran", count)
        for stage_no, (stage, count) in enumerate(zip(STAGES, counts), 1)
    ]
    assert_same_rows(
        runs.run_migration_end_to_end(spark, data_dir("sf0.001")), expected
    )


def test_core_migration_pauses_and_resumes_after_review(spark, core_rows):
    statuses = {1: ["ran", "ran", "paused"], 2: ["skipped", "skipped", *["ran"] * 6]}
    expected = [
        (run_no, stage_no, stage, status, core_rows if run_no == 2 else 0)
        for run_no in statuses
        for stage_no, (stage, status) in enumerate(zip(STAGES, statuses[run_no]), 1)
    ]
    assert_same_rows(runs.resume_run_after_review(spark, data_dir("sf0.001")), expected)


def test_incorrectly_approved_patient_rule_fails_only_first_attempt(spark):
    folder = data_dir("sf0.001")
    ((patient_count,),) = (
        connect_duckdb(folder).sql("SELECT count(*) FROM patient_records").fetchall()
    )
    attempts = runs.rerun_after_failed_validation(spark, folder)
    failures = attempts.filter("hard_failure").select(
        "attempt", "source_column", "source_nulls", "target_nulls"
    )
    assert_same_rows(failures, [(1, "created_ts", 0, patient_count)])
    totals = attempts.groupBy("attempt", "attempt_passed", "target_rows").count()
    assert_same_rows(
        totals, [(1, False, patient_count, 10), (2, True, patient_count, 10)]
    )


def test_invalid_and_empty_patient_rules(spark, awkward_dir, tmp_path):
    def write_dataset(name, *decisions):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "patient_records.parquet").symlink_to(
            f"{awkward_dir}/patient_records.parquet"
        )
        proposals = make_proposals(
            spark, {"pat_id": 0.1, "lst_nm": 0.1}, "core", "patient_records"
        )
        proposals.write.parquet(f"{folder}/mapping_proposals.parquet")
        make_decisions(spark, *decisions).write.parquet(
            f"{folder}/review_decisions.parquet"
        )
        return str(folder)

    duplicate_target_dir = write_dataset(
        "same", ("lst_nm", "override", "why", "PAT_ID")
    )
    assert (
        transforms.apply_stored_rules(spark, duplicate_target_dir)
        .select("prompt_id")
        .distinct()
        .count()
        == 2
    )
    with pytest.raises(RuleError, match="repeated"):
        runs.rerun_after_failed_validation(spark, duplicate_target_dir)

    failing_dir = write_dataset(
        "failing",
        ("lst_nm", "override", "why", None, "IF(pat_id < 0, raise_error('no'), '')"),
    )
    with pytest.raises(RuleError, match="rule lst_nm"):
        transforms.apply_stored_rules(spark, failing_dir)

    revisions = [
        ("lst_nm", "override", "why", None, rule)
        for rule in ("IF(pat_id < 0, NULL, lst_nm)", "-- dropped")
    ]
    attempts = runs.rerun_after_failed_validation(
        spark, write_dataset("dropped", *revisions)
    )
    assert_same_rows(
        attempts.select("attempt", "prompt_id", "hard_failure", "attempt_passed"),
        [
            (1, "pat_id", False, False),
            (1, "lst_nm", True, False),
            (2, "pat_id", False, True),
        ],
    )


def test_stage_failure_is_logged_without_exception_message(spark, workspace):
    source = {
        "t": spark.range(1).selectExpr(
            "CAST(raise_error('a made-up secret') AS INT) AS id"
        )
    }
    with pytest.raises(Exception, match="secret"):
        Migration("db", source, workspace.store(), workspace).run()
    (entry,) = AuditTrail(workspace.tables).read().collect()
    assert (entry.node, entry.status) == (
        "schema_profiler",
        "failed",
    ) and "secret" not in entry.detail
