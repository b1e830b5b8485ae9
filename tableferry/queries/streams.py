"""Streaming jobs for the hospital dataset.

Each job processes the rows that have arrived since its last run in the same workspace, then stops and
returns the stored result.
"""

from pyspark.sql import DataFrame

from tableferry.operators.review import EDITABLE_COLUMNS
from tableferry.operators.rules import Rule, apply_rules
from tableferry.plans.running_profile import IncrementalProfile
from tableferry.queries.hospital import CORE_DB_NAME, ENCOUNTERS_TABLE, RULES
from tableferry.queries.profiling import counts_and_samples
from tableferry.sources.workspace import Workspace
from tableferry.streaming import loads, monitors
from tableferry.streaming.arrivals import run_available_now
from tableferry.streaming.monitors import QualityCheck


def append_encounters(changes: DataFrame, workspace: Workspace) -> DataFrame:
    """Transform and append every incoming encounter row, including late and duplicate rows."""
    target = workspace.store()
    rules = [Rule("change_id", "change_id", "change_id"), *RULES[ENCOUNTERS_TABLE]]
    run_available_now(
        loads.append_stream(
            changes, rules, target, ENCOUNTERS_TABLE, workspace.progress("append")
        )
    )
    return target.read(ENCOUNTERS_TABLE)


def upsert_encounters(
    changes: DataFrame, workspace: Workspace, initial_snapshot: DataFrame
) -> DataFrame:
    """Upsert changes onto a full snapshot, keeping each encounter's highest ``change_id`` regardless of arrival order."""
    target = workspace.store()
    rules = [*RULES[ENCOUNTERS_TABLE], Rule("change_id", "last_change_id", "change_id")]
    if not target.exists(ENCOUNTERS_TABLE):
        target.replace(
            ENCOUNTERS_TABLE,
            apply_rules(
                initial_snapshot.selectExpr("*", "CAST(NULL AS BIGINT) AS change_id"),
                rules,
            ),
        )
    upsert_options = {"key": "encounter_id", "version": "last_change_id"}
    run_available_now(
        loads.upsert_stream(
            changes,
            rules,
            target,
            ENCOUNTERS_TABLE,
            workspace.progress("upsert"),
            **upsert_options
        )
    )
    return target.read(ENCOUNTERS_TABLE)


def profile_encounters(
    changes: DataFrame, workspace: Workspace, initial_snapshot: DataFrame
) -> DataFrame:
    """Profile a full snapshot, then maintain exact counts and samples as new rows arrive."""
    incremental_profile = IncrementalProfile(workspace, CORE_DB_NAME)
    encounter_stream = changes.select(*initial_snapshot.columns)
    incremental_profile.add(ENCOUNTERS_TABLE, initial_snapshot, "copy")
    run_available_now(
        monitors.monitor_profile(
            encounter_stream,
            incremental_profile,
            ENCOUNTERS_TABLE,
            workspace.progress("profile"),
        )
    )
    return counts_and_samples(incremental_profile)


def check_encounters(
    changes: DataFrame, workspace: Workspace, patients: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count null type codes, unknown patients and providers, and backdated encounters per capture date."""
    checks = [
        QualityCheck("null_type_rows", "error", condition="enc_typ_cd IS NULL"),
        QualityCheck("unknown_patient_rows", "warn", column="pat_id", parent=patients),
        QualityCheck(
            "unknown_provider_rows", "warn", column="prv_id", parent=providers
        ),
        QualityCheck(
            "backdated_rows", condition="enc_dt < captured_at - INTERVAL 24 HOURS"
        ),
    ]
    checkpoint_location = workspace.progress("quality")
    run_available_now(
        monitors.monitor_quality(
            changes, "captured_at", checks, workspace.tables, checkpoint_location
        )
    )
    return workspace.tables.read(monitors.DAILY_QUALITY_TABLE)


def stream_reviews(
    decisions: DataFrame, workspace: Workspace, proposals: DataFrame
) -> DataFrame:
    """Return the current values and latest decision for each reviewed mapping."""
    run_available_now(
        *monitors.track_reviews(
            decisions, proposals, workspace.tables, workspace.progress("reviews")
        )
    )
    return workspace.tables.read(monitors.DECIDED_MAPPINGS_TABLE).select(
        "prompt_id",
        *EDITABLE_COLUMNS,
        "last_decision_id",
        "review_decision",
        "override_note",
        "decision_count"
    )


def stream_audit_log(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Report altered audit log entries and the latest stage status for each database."""
    run_available_now(
        monitors.monitor_audit_log(
            entries, workspace.tables, workspace.progress("audit")
        )
    )
    return workspace.tables.read(monitors.CHAIN_STATUS_TABLE).drop("last_stage_line")
