"""Apply human review decisions to proposed mappings and compile the result into rules.

Proposals are immutable. Decisions form an append-only log from which all state is derived.
Decisions are reduced by aggregation, and per-database summaries are computed separately and joined back, so
neither a mapping with many decisions nor a very large database is concentrated in a single task.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, local_frame, lookup_join
from tableferry.functions.casts import UNSUPPORTED_TYPES
from tableferry.functions.sql import literal, names_where, safe_ratio
from tableferry.functions.text import is_not_blank, strip_whitespace
from tableferry.operators.ordering import number_rows
from tableferry.session import materialize

# Mappings below this confidence require human review. A confidence equal to the threshold passes.
CONFIDENCE_THRESHOLD = 0.80

EDITABLE_COLUMNS = ("target_column", "transformation_rule", "null_handling")
SOURCE_COLUMN_KEY = ["db_name", "source_table", "source_column"]
PROPOSAL_ORDER = ["generated_at", "prompt_id"]
DECISION_SCHEMA = (
    "decision_id BIGINT, prompt_id STRING, decision STRING, override_note STRING, target_column STRING, "
    "transformation_rule STRING, null_handling STRING, reviewed_at TIMESTAMP_NTZ"
)

_DECISIONS_PER_BLOCK = 1 << 16
_BLOCK_COMMENT = literal(r"(?s)/\*.*?\*/")
_RULE_WITHOUT_COMMENTS = f"substring_index(regexp_replace(transformation_rule, {_BLOCK_COMMENT}, ' '), '--', 1)"
_TRAILING_ALIAS = literal(r"(?iU)(?<!\s)\s+AS\s+\w+\z")


def _is_pending(threshold: float) -> str:
    return f"confidence < {literal(threshold)} AND NOT human_reviewed"


def accepted_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return decisions with a non-blank note, trimming notes and edits. Edits are null unless set on an override."""
    edit_exprs = (
        f"IF(decision = 'override', nullif({strip_whitespace(name)}, ''), NULL) AS edited_{name}"
        for name in EDITABLE_COLUMNS
    )
    note_expr = f"{strip_whitespace('override_note')} AS override_note"
    return decisions_df.filter(is_not_blank("override_note")).selectExpr(
        "decision_id", "prompt_id", "decision", note_expr, "reviewed_at", *edit_exprs
    )


def rejected_decisions(proposals_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return decisions with a blank note or unknown prompt ID, as submitted, with the rejection ``reason``."""
    joined_df = decisions_df.join(
        proposals_df.selectExpr("prompt_id", "true AS is_known"), "prompt_id", "left"
    )
    reason_expr = f"IF({is_not_blank('override_note')}, 'unknown_prompt_id', 'blank_note') AS reason"
    return joined_df.filter(
        f"is_known IS NULL OR NOT {is_not_blank('override_note')}"
    ).selectExpr(*decisions_df.columns, reason_expr)


def filter_decisions_for_proposals(
    proposals_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Filter a shared decision log to a small set of materialized proposals to avoid aggregating the whole log."""
    return decisions_df.join(proposals_df.select("prompt_id"), "prompt_id", "left_semi")


def first_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the first accepted decision for each mapping, excluding all later revisions."""
    first_ids_df = aggregate(
        accepted_decisions(decisions_df),
        ["prompt_id"],
        "min(decision_id) AS decision_id",
    )
    return decisions_df.join(
        first_ids_df.select("decision_id"), "decision_id", "left_semi"
    )


def aggregate_decisions(decisions_df: DataFrame) -> DataFrame:
    """Aggregate each mapping's decisions into their net effect. Independent of arrival order, so it supports streaming."""
    return aggregate(
        accepted_decisions(decisions_df),
        ["prompt_id"],
        "count(*) AS decision_count",
        "max(decision_id) AS last_decision_id",
        "max_by(decision, decision_id) AS review_decision",
        "max_by(override_note, decision_id) AS override_note",
        "max_by(reviewed_at, decision_id) AS reviewed_at",
        "bool_or(decision <=> 'override') AS was_overridden",
        *(
            f"max_by(edited_{name}, IF(edited_{name} IS NULL, NULL, decision_id)) AS edited_{name}"
            for name in EDITABLE_COLUMNS
        ),
    )


def with_decisions(
    proposals_df: DataFrame, aggregated_decisions_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply aggregated decisions to proposals, keeping the original values in the ``proposed_`` columns."""
    final_exprs = {
        name: f"coalesce(edited_{name}, {name})" for name in EDITABLE_COLUMNS
    }
    return proposals_df.join(aggregated_decisions_df, "prompt_id", how).selectExpr(
        *(
            f"{final_exprs[name]} AS {name}" if name in final_exprs else name
            for name in proposals_df.columns
        ),
        *(f"{name} AS proposed_{name}" for name in EDITABLE_COLUMNS),
        "IF(target_column NOT IN ('', edited_target_column), target_column, NULL) AS original_target_column",
        "decision_count IS NOT NULL AS human_reviewed",
        "coalesce(decision_count, 0) AS decision_count",
        "coalesce(decision_count - 1, 0) AS revision_count",
        "last_decision_id",
        "review_decision",
        "override_note",
        "reviewed_at",
        "was_overridden",
    )


def apply_reviews(proposals_df: DataFrame, decisions_df: DataFrame | None) -> DataFrame:
    """Return one mapping per proposal, with all accepted decisions applied if there are any."""
    if decisions_df is None:
        decisions_df = local_frame(proposals_df.sparkSession, [], DECISION_SCHEMA)
    return with_decisions(proposals_df, aggregate_decisions(decisions_df))


def latest_mappings(mappings_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest mapping for each source column. Spark prunes any that are unused."""
    latest_exprs = (
        f"max_by({name}, struct({', '.join(PROPOSAL_ORDER)})) AS {name}"
        for name in columns
    )
    return aggregate(mappings_df, SOURCE_COLUMN_KEY, *latest_exprs)


def pending_mappings(
    mappings_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the review queue: mappings that need a human decision before their database can be migrated."""
    display_columns = "target_column", "transformation_rule", "confidence", "reasoning"
    return mappings_df.filter(_is_pending(threshold)).select(
        "prompt_id", *SOURCE_COLUMN_KEY, *display_columns
    )


def review_gate(
    mappings_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count auto-passed, resolved and pending mappings per database. A database is ready when none are pending."""
    is_below_threshold = f"confidence < {literal(threshold)}"
    return aggregate(
        mappings_df,
        ["db_name"],
        "count(*) AS total_mappings",
        f"count_if(NOT {is_below_threshold}) AS auto_passed",
        f"count_if({is_below_threshold} AND human_reviewed) AS resolved",
        f"count_if({_is_pending(threshold)}) AS pending",
        f"count_if({_is_pending(threshold)}) = 0 AS is_ready",
    )


def with_readiness(
    mappings_df: DataFrame, flag_column: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add a flag that is true when the row's database has no pending mappings."""
    pending_databases_df = (
        mappings_df.filter(_is_pending(threshold))
        .selectExpr("db_name", "true AS is_waiting")
        .distinct()
    )
    flagged_df = lookup_join(mappings_df, pending_databases_df, ["db_name"])
    return flagged_df.selectExpr(
        "* EXCEPT (is_waiting)", f"is_waiting IS NULL AS {flag_column}"
    )


def compile_rules(
    mappings_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compile one rule per mapping, numbered within its table. Any violation blocks all rules for that database."""
    required_columns = (
        *SOURCE_COLUMN_KEY,
        *PROPOSAL_ORDER,
        *EDITABLE_COLUMNS,
        "edge_cases",
        "confidence",
        "human_reviewed",
        "override_note",
    )
    materialized_df = materialize(mappings_df.select(*required_columns))
    numbered_df = number_rows(
        materialized_df, ["db_name", "source_table"], PROPOSAL_ORDER, "rule_no"
    )
    return with_readiness(numbered_df, "rules_ready", threshold).selectExpr(
        "prompt_id",
        *SOURCE_COLUMN_KEY,
        "CAST(rule_no AS INT) AS rule_no",
        "target_column",
        "transformation_rule AS logic",
        "null_handling",
        "edge_cases",
        "confidence",
        "human_reviewed",
        "override_note",
        f"{_is_pending(threshold)} AS is_violation",
        "rules_ready",
    )


def rule_set_status(rules_df: DataFrame) -> DataFrame:
    violation_count = "count_if(is_violation)"
    return aggregate(
        rules_df,
        ["db_name"],
        "count(*) AS rule_count",
        f"{violation_count} AS violation_count",
        f"{violation_count} = 0 AS rules_ready",
    )


def revision_history(
    proposals_df: DataFrame,
    decisions_df: DataFrame,
    block_size: int = _DECISIONS_PER_BLOCK,
) -> DataFrame:
    """Return every superseded decision with the state of the mapping as of that decision.

    Windows cover blocks of ``block_size`` decision IDs rather than a mapping's full history. Per-block
    summaries propagate the decision count and edits forward, and the next review time backward.
    """
    accepted_df = accepted_decisions(decisions_df).selectExpr(
        "*", f"decision_id DIV {block_size} AS block"
    )
    edit_columns = [f"edited_{name}" for name in EDITABLE_COLUMNS]
    block_summaries_df = aggregate(
        accepted_df,
        ["prompt_id", "block"],
        "count(*) AS decisions",
        "min_by(reviewed_at, decision_id) AS first_review",
        *(
            f"max_by({edit}, IF({edit} IS NULL, NULL, decision_id)) AS {edit}"
            for edit in edit_columns
        ),
    )
    block_window = "PARTITION BY prompt_id ORDER BY block"
    preceding_window = (
        f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    block_context_df = block_summaries_df.selectExpr(
        "prompt_id",
        "block",
        f"coalesce(sum(decisions) OVER ({preceding_window}), 0) AS decisions_before",
        f"lead(first_review) OVER ({block_window}) AS review_after",
        *(
            f"last({edit}, true) OVER ({preceding_window}) AS earlier_{edit}"
            for edit in edit_columns
        ),
    ).join(proposals_df.select("prompt_id", *EDITABLE_COLUMNS), "prompt_id")

    decision_window = "PARTITION BY prompt_id, block ORDER BY decision_id"
    revisions_df = accepted_df.join(
        block_context_df, ["prompt_id", "block"]
    ).selectExpr(
        "decision_id",
        "prompt_id",
        f"CAST(decisions_before + row_number() OVER ({decision_window}) AS INT) AS revision_no",
        "decision",
        "override_note",
        *(
            f"coalesce(last({edit}, true) OVER ({decision_window} ROWS UNBOUNDED PRECEDING), earlier_{edit}, {name}) AS {name}"
            for name, edit in zip(EDITABLE_COLUMNS, edit_columns)
        ),
        "reviewed_at",
        f"coalesce(lead(reviewed_at) OVER ({decision_window}), review_after) AS superseded_at",
    )
    return revisions_df.filter("superseded_at IS NOT NULL")


def stale_targets(
    proposals_df: DataFrame,
    decisions_df: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Find tables that need a full reload because target names or rules changed after their database was exported.

    A database counts as exported at the decision that resolves its last pending mapping, or before all decisions if
    none was ever pending. Reverted edits and edits to ``null_handling`` do not make a table stale.
    """
    tracked_columns = ("target_column", "transformation_rule")
    edit_columns = (f"edited_{name}" for name in tracked_columns)
    accepted_df = materialize(
        accepted_decisions(decisions_df).select(
            "prompt_id", "decision_id", *edit_columns
        )
    )
    first_ids_df = aggregate(accepted_df, ["prompt_id"], "min(decision_id) AS first_id")
    is_below_threshold = f"confidence < {literal(threshold)}"
    exports_df = aggregate(
        proposals_df.join(first_ids_df, "prompt_id", "left"),
        ["db_name"],
        f"max(first_id) FILTER (WHERE {is_below_threshold}) AS export_decision_id",
        f"count_if({is_below_threshold} AND first_id IS NULL) AS pending",
    )

    def has_changed_since_export(name: str) -> str:
        last_edit_prefix = f"max_by(edited_{name}, decision_id) FILTER (WHERE edited_{name} IS NOT NULL"
        exported_value = f"coalesce({last_edit_prefix} AND decision_id <= export_decision_id), max({name}))"
        return f"NOT (coalesce({last_edit_prefix}), max({name})) <=> {exported_value})"

    table_key = ["db_name", "source_table", "export_decision_id"]
    changes_df = aggregate(
        accepted_df.join(
            lookup_join(
                proposals_df, exports_df.filter("pending = 0"), ["db_name"], "inner"
            ),
            "prompt_id",
        ),
        [*table_key, "source_column", "struct(prompt_id)"],
        *(
            f"{has_changed_since_export(name)} AS {flag}"
            for name, flag in zip(tracked_columns, ("is_renamed", "is_rewritten"))
        ),
    )
    return aggregate(
        changes_df.filter("is_renamed OR is_rewritten"),
        table_key,
        "count_if(is_renamed) AS renamed_rules",
        "count_if(is_rewritten) AS rewritten_rules",
        "sort_array(collect_set(source_column)) AS source_columns",
    )


def compare_rounds(
    mappings_df: DataFrame,
    new_proposals_df: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compare each source column's latest typed proposal with its latest reviewed mapping.

    ``outcome`` is error, new, rewritten, renamed or same; SQL comments and aliases are ignored. Reviews do not carry over
    to new proposals, so ``undoes_review`` flags changes that meet the threshold and would silently replace a review.
    """
    logic_expr = f"regexp_replace({strip_whitespace(_RULE_WITHOUT_COMMENTS)}, {_TRAILING_ALIAS}, '')"

    def select_latest(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        prefixed_exprs = (
            f"prompt_id AS {prefix}_prompt_id",
            f"target_column AS {prefix}_target",
            f"{logic_expr} AS {prefix}_logic",
        )
        latest_df = latest_mappings(
            df, "prompt_id", "target_column", "transformation_rule", *extra_columns
        )
        return latest_df.selectExpr(*SOURCE_COLUMN_KEY, *prefixed_exprs, *extra_columns)

    new_df = select_latest(new_proposals_df, "new", "confidence", "is_error")
    old_df = select_latest(mappings_df, "old", "human_reviewed")
    outcome_expr = """CASE WHEN is_error THEN 'error' WHEN old_prompt_id IS NULL THEN 'new'
        WHEN NOT old_logic <=> new_logic THEN 'rewritten' WHEN NOT old_target <=> new_target THEN 'renamed'
        ELSE 'same' END AS outcome"""
    needs_review = f"confidence < {literal(threshold)} AS needs_review"
    comparison_df = new_df.join(old_df, SOURCE_COLUMN_KEY, "left").selectExpr(
        "*", outcome_expr, needs_review
    )
    return comparison_df.selectExpr(
        *(
            *SOURCE_COLUMN_KEY,
            "old_prompt_id",
            "new_prompt_id",
            "old_target",
            "new_target",
            "outcome",
            "needs_review",
        ),
        "outcome IN ('rewritten', 'renamed') AND human_reviewed AND NOT needs_review AS undoes_review",
    )


def threshold_sweep(
    mappings_df: DataFrame, percentages: Iterable[int] = range(50, 101, 5)
) -> DataFrame:
    """For each threshold, count the reviews it would require and the overridden mappings it would miss."""
    metric_structs = []
    for percent in percentages:
        is_below_threshold = f"confidence < {literal(percent / 100)}"
        metric_structs.append(
            f"struct({percent} AS threshold_pct, count_if({is_below_threshold}) AS gated,"
            f" count_if({is_below_threshold} AND was_overridden) AS overrides_caught)"
        )
    totals_df = mappings_df.selectExpr(
        "count(*) AS mappings",
        "count_if(was_overridden) AS overrides",
        f"array({', '.join(metric_structs)}) AS outcomes",
    )
    return totals_df.selectExpr("mappings", "overrides", "inline(outcomes)").selectExpr(
        "threshold_pct",
        "gated",
        "mappings - gated AS auto_passed",
        "overrides_caught",
        "overrides - overrides_caught AS overrides_missed",
        f"{safe_ratio('gated', 'mappings')} AS review_rate",
    )


def as_source_columns(catalog_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the catalog's key columns, aliased to the names used by mappings, plus any extra expressions."""
    return catalog_df.selectExpr(
        "db_name",
        "table_name AS source_table",
        "column_name AS source_column",
        *extra_exprs,
    )


def find_rule_problems(mappings_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Validate rules without connecting to the source database, returning one row per rule and problem."""
    target_key = ["db_name", "source_table", "target"]
    rules_df = mappings_df.selectExpr(
        "prompt_id",
        *SOURCE_COLUMN_KEY,
        "lower(coalesce(target_column, '')) AS target",
        f"{_RULE_WITHOUT_COMMENTS} AS logic",
    )
    duplicate_targets_df = aggregate(rules_df, target_key, "count(*) AS uses").filter(
        "uses > 1"
    )
    problem_conditions = {
        "no_target": "target = ''",
        "no_logic": f"NOT {is_not_blank('logic')}",
        "refused_type": "logic RLIKE "
        + literal(rf"(?iU)\bAS\s+({UNSUPPORTED_TYPES})\s*[()<]"),
        "unknown_column": "is_known IS NULL",
        "duplicate_target": "target != '' AND uses > 1",
    }
    joined_df = lookup_join(
        rules_df, as_source_columns(catalog_df, "true AS is_known"), SOURCE_COLUMN_KEY
    )
    problem_expr = f"explode({names_where(problem_conditions)}) AS problem"
    return lookup_join(joined_df, duplicate_targets_df, target_key).selectExpr(
        "prompt_id", problem_expr, *SOURCE_COLUMN_KEY
    )


def find_key_rename_conflicts(
    mappings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Find foreign keys whose child and parent columns map to different names and so would get no relationship test."""
    targets_df = latest_mappings(mappings_df, "target_column").filter(
        "target_column != ''"
    )
    child_key = ["db_name", "table_name", "column_name"]
    parent_key = ["db_name", "ref_table", "ref_column"]
    foreign_keys_df = catalog_df.filter("ref_table != table_name").join(
        targets_df.toDF(*child_key, "child_target"), child_key
    )
    conflicts_df = lookup_join(
        foreign_keys_df, targets_df.toDF(*parent_key, "parent_target"), parent_key
    ).filter("child_target != parent_target")
    return conflicts_df.select(
        *child_key, "ref_table", "ref_column", "child_target", "parent_target"
    )
