"""Streaming monitors for table profiles, data quality, audit log integrity and review state."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tableferry.frames import aggregate, union_all
from tableferry.functions.sql import ident, literal
from tableferry.operators import audit, review
from tableferry.plans.changes import merge_changes
from tableferry.plans.mapping import REJECTED
from tableferry.plans.running_profile import IncrementalProfile
from tableferry.session import checkpoint, run_concurrently
from tableferry.sources.store import TableStore
from tableferry.streaming.arrivals import add_to_totals, append_batch, for_each_batch

DAILY_QUALITY_TABLE = "daily_quality"
CHAIN_STATUS_TABLE = "chain_status"
ALTERED_ENTRIES_TABLE = "altered_entries"
DECIDED_MAPPINGS_TABLE = "decided_mappings"


@dataclass(frozen=True)
class QualityCheck:
    """A check that counts rows matching ``condition``, or rows whose ``column`` value is missing from ``parent``.

    A day with violations gets the check's ``severity`` (error or warn). Without a severity they are only counted.
    """

    name: str
    severity: str | None = None
    condition: str | None = None
    column: str | None = None
    parent: DataFrame | None = None


def monitor_profile(
    stream_df: DataFrame, profile: IncrementalProfile, table: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Incrementally update a table's profile with each micro-batch. Replayed batches are not counted twice."""
    return for_each_batch(stream_df, checkpoint_dir, partial(profile.add, table))


def monitor_quality(
    stream_df: DataFrame,
    time_column: str,
    checks: Sequence[QualityCheck],
    store: TableStore,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Maintain one stored row per ``capture_date`` with each check's violation count and the overall status.

    Rows are pre-aggregated by day and value before joining a parent table, so hot keys do not skew the join.
    """
    date_expr = f"CAST({ident(time_column)} AS DATE) AS capture_date"
    count_columns = ["row_count", *(check.name for check in checks)]

    def aggregate_counts(
        df: DataFrame, group_key: str, count_exprs: dict[str, str]
    ) -> DataFrame:
        return aggregate(
            df,
            [group_key],
            *(
                f"{count_exprs.get(name, '0L')} AS {ident(name)}"
                for name in count_columns
            ),
        )

    def has_violations(severity: str) -> str:
        predicates = [
            f"sum({ident(check.name)}) > 0"
            for check in checks
            if check.severity == severity
        ]
        return " OR ".join(predicates) or "false"

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        condition_counts = {
            check.name: f"count_if({check.condition})"
            for check in checks
            if check.condition
        }
        count_dfs = [
            aggregate_counts(
                batch_df, date_expr, {"row_count": "count(*)", **condition_counts}
            )
        ]
        for check in checks:
            if check.parent is not None:
                keys_df = batch_df.filter(f"{ident(check.column)} IS NOT NULL")
                keys_df = aggregate(
                    keys_df, [date_expr, ident(check.column)], "count(*) AS occurrences"
                )
                orphans_df = keys_df.join(check.parent, [check.column], "left_anti")
                count_dfs.append(
                    aggregate_counts(
                        orphans_df, "capture_date", {check.name: "sum(occurrences)"}
                    )
                )
        sum_exprs = [f"sum({ident(name)}) AS {ident(name)}" for name in count_columns]
        status_expr = f"CASE WHEN {has_violations('error')} THEN 'error' WHEN {has_violations('warn')} THEN 'warn' ELSE 'pass' END AS status"
        add_to_totals(
            store,
            DAILY_QUALITY_TABLE,
            batch_label,
            union_all(count_dfs),
            ["capture_date"],
            *sum_exprs,
            status_expr,
        )

    return for_each_batch(stream_df, checkpoint_dir, write_batch)


def monitor_audit_log(
    entries_df: DataFrame, store: TableStore, checkpoint_dir: str
) -> DataStreamWriter:
    """Quarantine entries that fail hash verification and track the latest run status of each database.

    Entries are ordered by line id. Verifying chain links requires adjacent entries and is left to ``verify_chains``.
    """
    is_stage = f"status IN ({', '.join(map(literal, audit.STAGE_STATUSES))})"

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        output_columns = (
            "line_id",
            "db_name",
            "entry_id",
            "logged_at",
            "node",
            "status",
            "entry_hash",
        )
        checked_df = checkpoint(
            batch_df.selectExpr(*output_columns, f"{audit.is_altered()} AS is_altered")
        )
        metrics_df = checked_df.selectExpr(
            "db_name",
            "1L AS entries",
            "CAST(is_altered AS BIGINT) AS altered_entries",
            "IF(is_altered, line_id, NULL) AS first_altered_line",
            f"IF({is_stage}, line_id, NULL) AS last_stage_line",
            "node AS last_node",
            "status AS last_status",
        )
        agg_exprs = (
            "sum(entries) AS entries",
            "sum(altered_entries) AS altered_entries",
            "min(first_altered_line) AS first_altered_line",
            "max_by(last_node, last_stage_line) AS last_node",
            "max_by(last_status, last_stage_line) AS last_status",
            "max(last_stage_line) AS last_stage_line",
        )
        writes = (
            lambda: append_batch(
                store,
                ALTERED_ENTRIES_TABLE,
                checked_df.filter("is_altered").drop("is_altered"),
                batch_label,
            ),
            lambda: add_to_totals(
                store,
                CHAIN_STATUS_TABLE,
                batch_label,
                metrics_df,
                ["db_name"],
                *agg_exprs,
            ),
        )
        run_concurrently(store.spark, writes)

    return for_each_batch(entries_df, checkpoint_dir, write_batch)


def track_reviews(
    decisions_df: DataFrame,
    proposals_df: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Upsert the current state of each decided mapping and quarantine rejected decisions.

    Decisions are aggregated in Spark's state store. Only mappings updated by a micro-batch are merged into
    the stored table, and their monotonically increasing decision count makes replays idempotent.
    """

    def upsert_state(aggregated_df: DataFrame, _: str) -> None:
        mappings_df = review.with_decisions(
            proposals_df, checkpoint(aggregated_df), "inner"
        )
        merge_changes(
            store, DECIDED_MAPPINGS_TABLE, mappings_df, "prompt_id", ["decision_count"]
        )

    def write_rejected(batch_df: DataFrame, batch_label: str) -> None:
        append_batch(
            store,
            REJECTED,
            review.rejected_decisions(proposals_df, batch_df),
            batch_label,
        )

    return (
        for_each_batch(
            review.aggregate_decisions(decisions_df),
            f"{checkpoint_dir}/state",
            upsert_state,
        ).outputMode("update"),
        for_each_batch(decisions_df, f"{checkpoint_dir}/rejected", write_rejected),
    )
