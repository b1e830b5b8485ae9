"""Run the end-to-end migration of one database, from profiling to the data dictionary.

The run stops at the first stage that pauses, is blocked or fails. Each stage reads its input from the
workspace and writes its output there. To resume after a pause for review, rerun the migration: the
profile, the proposals and a completed review are reused, and the stages that move data always run.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import MigrationError
from tableferry.frames import Tables, local_frame
from tableferry.operators import audit, review
from tableferry.operators.language_model import Model
from tableferry.operators.proposals import propose_mappings
from tableferry.operators.rules import RuleSet, collect_rule_set
from tableferry.plans import mapping
from tableferry.plans.audit_trail import AuditTrail
from tableferry.plans.documentation import publish_dictionary, publish_markdown
from tableferry.plans.loading import get_latest_results, migrate_tables
from tableferry.plans.profiling import (
    PROFILE_TABLE,
    declared_keys,
    profile_database,
    read_profiled_constraints,
)
from tableferry.plans.validation import loaded_tables, validate
from tableferry.session import run_concurrently
from tableferry.sources.target import Target
from tableferry.sources.workspace import Workspace

logger = logging.getLogger(__name__)

REUSABLE_STAGES = ("schema_profiler", "ai_mapper", "human_review_gate")

_ENTRY_SCHEMA = (
    "db_name STRING, stage_no INT, node STRING, status STRING, detail STRING, logged_at STRING, "
    "payload STRING, prompt_id STRING"
)


class StageOutcome(NamedTuple):
    stage_no: int
    stage: str
    status: str
    item_count: int
    detail: str


class _StageReport(NamedTuple):
    """The result returned by a stage, with its audit events."""

    status: str
    item_count: int
    detail: str
    events: DataFrame | None = None


@dataclass
class Migration:
    """Migration pipeline for one database.

    Mappings come from ``proposals`` if given, otherwise from ``model``, and fall back to rule-based drafts.
    ``redo`` lists stages to rerun because their stored output is stale, such as the review after a revised decision.
    """

    db_name: str
    source: Tables
    target: Target
    workspace: Workspace
    catalog: DataFrame | None = None
    proposals: DataFrame | None = None
    decisions: DataFrame | None = None
    model: Model | None = None
    threshold: float = review.CONFIDENCE_THRESHOLD
    selection: str | Collection[str] | None = None
    full_reload: bool = False
    as_text: bool = False
    cursors: Mapping[str, str] | None = None
    redo: Collection[str] = ()
    collation: str | None = None
    constraints: DataFrame | None = None
    _unlogged: list[tuple[StageOutcome, str, DataFrame | None]] = field(
        default_factory=list, init=False
    )

    def run(self) -> list[StageOutcome]:
        """Run the stages in order and return the outcome of each stage reached.

        The audit trail is flushed before any data is loaded, and again at the end.
        """
        stages = {
            "schema_profiler": self._profile,
            "ai_mapper": self._propose,
            "human_review_gate": self._review,
            "rule_generator": self._compile,
            "dependency_resolver": self._order,
            "migration_executor": self._load,
            "validator": self._validate,
            "doc_generator": self._document,
        }
        outcomes = []
        try:
            for stage_no, (stage, stage_fn) in enumerate(stages.items(), 1):
                outcomes.append(self._run_stage(stage_no, stage, stage_fn))
                if outcomes[-1].status not in ("ran", "skipped"):
                    break
        finally:
            self._write_audit_entries()
        return outcomes

    def _run_stage(
        self, stage_no: int, stage: str, stage_fn: Callable[[], _StageReport]
    ) -> StageOutcome:
        try:
            return self._note(stage_no, stage, stage_fn())
        except MigrationError as migration_error:
            return self._note(
                stage_no, stage, _StageReport("blocked", 0, str(migration_error))
            )
        except Exception as error:
            # Log only the exception type: the message may contain a connection string or a data value.
            self._note(stage_no, stage, _StageReport("failed", 0, type(error).__name__))
            raise

    def _profile(self) -> _StageReport:
        profiled_dbs = self.workspace.tables.labels(PROFILE_TABLE)
        if profiled_dbs not in ([], [self.db_name]):
            raise MigrationError(
                f"the workspace belongs to the database {profiled_dbs[0]}"
            )
        reuse = profiled_dbs and "schema_profiler" not in self.redo
        if not reuse:
            profile_database(
                self.source,
                self.db_name,
                self.workspace,
                self.catalog,
                self.collation,
                self.constraints,
            )
        column_count = sum(len(df.columns) for df in self.source.values())
        return _StageReport(
            "skipped" if reuse else "ran",
            column_count,
            f"{column_count} column(s) in {len(self.source)} table(s).",
        )

    def _propose(self) -> _StageReport:
        tables = self.workspace.tables
        if reuse := tables.exists(mapping.PROPOSALS) and "ai_mapper" not in self.redo:
            proposals = tables.read(mapping.PROPOSALS)
        elif self.proposals is None:
            proposals = tables.replace(
                mapping.PROPOSALS,
                propose_mappings(tables.read(PROFILE_TABLE), self.model),
            )
        else:
            proposals = tables.replace(mapping.PROPOSALS, self._own(self.proposals))
        count = self._own(proposals).count()
        events = audit.build_suggestion_events(self._own(proposals))
        return _StageReport(
            "skipped" if reuse else "ran", count, f"{count} proposal(s).", events
        )

    def _review(self) -> _StageReport:
        """Apply review decisions. A completed review is reused only for the same proposals snapshot and threshold."""
        tables = self.workspace.tables
        review_label = (
            f"proposals {tables.snapshot(mapping.PROPOSALS)} at {self.threshold}"
        )
        if (
            reuse := tables.labels(mapping.REVIEWED) == [review_label]
            and "human_review_gate" not in self.redo
        ):
            reviewed = tables.read(mapping.REVIEWED)
        else:
            proposals = self._own(tables.read(mapping.PROPOSALS))
            decisions = (
                None
                if self.decisions is None
                else review.filter_decisions_for_proposals(proposals, self.decisions)
            )
            state = tables.replace(
                mapping.REVIEW_STATE, review.apply_reviews(proposals, decisions)
            )
            if pending := tables.replace(
                mapping.PENDING, review.pending_mappings(state, self.threshold)
            ).count():
                return _StageReport(
                    "paused",
                    pending,
                    f"{pending} mapping(s) wait for a decision; see {mapping.PENDING}.",
                )
            reviewed = tables.replace(mapping.REVIEWED, state, review_label)
        events = audit.build_decision_events(reviewed, self.threshold)
        return _StageReport(
            "skipped" if reuse else "ran", 0, "No mapping is pending.", events
        )

    def _compile(self) -> _StageReport:
        rules = mapping.store_rules(
            self.workspace.tables.read(mapping.REVIEWED), self.workspace, self.threshold
        )
        count, violations = rules.selectExpr(
            "count(*)", "count_if(is_violation)"
        ).first()
        return _StageReport(
            "blocked" if violations else "ran",
            count,
            f"{count} rule(s), {violations} violation(s).",
        )

    def _order(self) -> _StageReport:
        profile_df = self.workspace.tables.read(PROFILE_TABLE)
        load_order = mapping.store_load_order(
            profile_df, self.workspace, read_profiled_constraints(self.workspace)
        )
        unresolved_tables = sorted(
            row.table_name
            for row in load_order.filter("load_position IS NULL").collect()
        )
        detail = f"{len(self.source) - len(unresolved_tables)} table(s) ordered."
        if unresolved_tables:
            detail += f" On or below a cycle, and loaded last by name: {', '.join(unresolved_tables)}."
        return _StageReport("ran", len(self.source), detail)

    def _load(self) -> _StageReport:
        rule_set, load_order, _ = run_concurrently(
            self.workspace.spark,
            [
                self._rule_set,
                lambda: mapping.stored_sequence(
                    self.workspace, self.db_name, self.source
                ),
                self._write_audit_entries,
            ],
        )
        results = migrate_tables(
            self.source,
            rule_set,
            load_order,
            self.target,
            self.workspace,
            selection=self.selection,
            full_reload=self.full_reload,
            as_text=self.as_text,
            cursors=self.cursors,
        )
        row_count = sum(result.rows_migrated for result in results)
        return _StageReport(
            "ran", row_count, f"{row_count} row(s) loaded into {len(results)} table(s)."
        )

    def _validate(self) -> _StageReport:
        rule_set, results, primary_keys = run_concurrently(
            self.workspace.spark,
            [
                self._rule_set,
                lambda: get_latest_results(self.workspace),
                lambda: declared_keys(self.workspace),
            ],
        )
        loads = loaded_tables(self.source, rule_set, self.target, results, primary_keys)
        validation = validate(loads, self.workspace)
        detail = f"{validation.hard_failures} hard failure(s) in {len(loads)} table(s)."
        return _StageReport(
            "ran" if validation.passed else "blocked", validation.hard_failures, detail
        )

    def _document(self) -> _StageReport:
        rules, reviewed, profile_df = map(
            self.workspace.tables.read, (mapping.RULES, mapping.REVIEWED, PROFILE_TABLE)
        )
        dictionary = publish_dictionary(
            rules, self.workspace, reviewed, profile_df, self.model
        )
        publish_markdown(dictionary, self.workspace, self.model)
        count = dictionary.count()
        return _StageReport("ran", count, f"{count} column(s) documented.")

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("db_name") == self.db_name)

    def _rule_set(self) -> RuleSet:
        return collect_rule_set(
            self.workspace.tables.read(mapping.RULES), self.db_name, self.source
        )

    def _note(self, stage_no: int, stage: str, report: _StageReport) -> StageOutcome:
        outcome = StageOutcome(
            stage_no, stage, report.status, report.item_count, report.detail
        )
        logger.info("%s %s: %s", stage, report.status, report.detail)
        self._unlogged.append(
            (
                outcome,
                datetime.now(UTC).isoformat(timespec="microseconds"),
                report.events,
            )
        )
        return outcome

    def _write_audit_entries(self) -> None:
        """Flush buffered stage entries to the audit trail, each followed by that stage's events."""
        if not self._unlogged:
            return
        stage_rows = [
            (
                self.db_name,
                outcome.stage_no,
                outcome.stage,
                outcome.status,
                outcome.detail,
                logged_at,
                None,
                None,
            )
            for outcome, logged_at, _ in self._unlogged
        ]
        entries = local_frame(self.workspace.spark, stage_rows, _ENTRY_SCHEMA)
        for outcome, logged_at, events in self._unlogged:
            if events is not None:
                stage_events = events.withColumns(
                    {"stage_no": F.lit(outcome.stage_no), "logged_at": F.lit(logged_at)}
                )
                entries = entries.unionByName(stage_events.select(*entries.columns))
        AuditTrail(self.workspace.tables).start().append(
            entries, ["stage_no", "prompt_id"]
        )
        self._unlogged.clear()
