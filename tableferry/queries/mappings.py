"""Queries that propose and review column mappings, compile them into rules, and learn from review outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import learning, proposals, review
from tableferry.operators.language_model import get_configured_model
from tableferry.operators.review import EDITABLE_COLUMNS
from tableferry.plans import mapping
from tableferry.plans.dry_run import plan_migrations
from tableferry.queries.hospital import read, read_mappings
from tableferry.sources.files import read_table
from tableferry.sources.workspace import Workspace

# Proposals generated before this timestamp are used for training, and the rest for prediction.
TRAINING_CUTOFF = "TIMESTAMP_NTZ '2026-04-01 00:00:00'"


def mapping_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's mapping context: type, samples, sibling columns, and inbound and outbound foreign keys."""
    return proposals.with_mapping_context(
        read_table(spark, data_dir, "source_catalog")
    ).select(
        *(
            "column_id",
            "db_name",
            "table_name",
            "column_name",
            "data_type",
            "is_primary_key",
        ),
        *("sample_values", "sibling_columns", "refers_to", "referred_by"),
    )


def propose_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a proposal for every catalog column, using the configured model or falling back to naming rules."""
    catalog = read_table(spark, data_dir, "source_catalog")
    proposals_df = proposals.propose_mappings(catalog, get_configured_model(spark))
    return mapping.store_proposals(
        proposals_df, Workspace.scratch(spark, "proposals")
    ).drop("generated_at")


def normalize_mapper_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw model responses as typed proposals. Malformed responses become error rows that require review."""
    normalized_df = proposals.normalize_responses(
        read_table(spark, data_dir, "mapper_responses")
    )
    stored_df = mapping.store_proposals(
        normalized_df, Workspace.scratch(spark, "proposals")
    )
    return stored_df.select(
        "prompt_id",
        "target_column",
        "transformation_rule",
        "confidence",
        "edge_cases",
        "is_error",
    )


def apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mappings with review decisions applied, and export those of fully reviewed databases."""
    tables = read(spark, data_dir, "mapping_proposals", "review_decisions")
    return mapping.export_reviews(*tables, Workspace.scratch(spark, "review")).select(
        *("prompt_id", "db_name", *EDITABLE_COLUMNS),
        *(
            "human_reviewed",
            "review_decision",
            "override_note",
            "reviewed_at",
            "revision_count",
        ),
        *("original_target_column", "is_exported"),
    )


def compare_mapping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report name and rule changes in newer model responses, flagging any that would silently undo a review decision."""
    mappings, responses = read_mappings(spark, data_dir, "mapper_responses")
    return review.compare_rounds(mappings, proposals.normalize_responses(responses))


def review_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which databases pass the review gate, and store the blocking mappings as a review queue."""
    (mappings,) = read_mappings(spark, data_dir)
    outputs = {
        mapping.PENDING: review.pending_mappings(mappings),
        "review_gate": review.review_gate(mappings),
    }
    return Workspace.scratch(spark, "gate").tables.replace_all(outputs)["review_gate"]


def pending_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-confidence mappings awaiting review."""
    return review.pending_mappings(*read_mappings(spark, data_dir))


def rejected_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review decisions that were ignored because they lack a note or a matching proposal."""
    return review.rejected_decisions(
        *read(spark, data_dir, "mapping_proposals", "review_decisions")
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return superseded decisions, each with the mapping's state at that revision."""
    return review.revision_history(
        *read(spark, data_dir, "mapping_proposals", "review_decisions")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the review workload and missed corrections at each confidence threshold from 50% to 100%."""
    return review.threshold_sweep(*read_mappings(spark, data_dir))


def compile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each database's ordered rules, blocking databases with an unreviewed low-confidence rule."""
    rules = mapping.store_rules(
        *read_mappings(spark, data_dir), Workspace.scratch(spark, "rules")
    )
    return rules.drop("null_handling", "edge_cases")


def preflight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rules across all databases before any data is loaded."""
    return review.find_rule_problems(*read_mappings(spark, data_dir, "source_catalog"))


def plan_all_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every database migration and report readiness, blockers and each table's load plan."""
    mappings, catalog = read_mappings(spark, data_dir, "source_catalog")
    return plan_migrations(catalog, mappings, Workspace.scratch(spark, "plan"))


def find_stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that need a full reload because a name or rule changed after export. Row counts cannot detect this."""
    return review.stale_targets(
        *read(spark, data_dir, "mapping_proposals", "review_decisions")
    )


def key_rename_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared foreign keys whose referencing and referenced columns map to different target names."""
    return review.find_key_rename_conflicts(
        *read_mappings(spark, data_dir, "source_catalog")
    )


def learn_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest target names for newer proposals from approved mappings generated before the training cutoff."""
    proposals_df, decisions = read(
        spark, data_dir, "mapping_proposals", "review_decisions"
    )
    train_df = review.apply_reviews(
        proposals_df.filter(f"generated_at < {TRAINING_CUTOFF}"), decisions
    )
    test_df = proposals_df.filter(f"generated_at >= {TRAINING_CUTOFF}").select(
        "prompt_id", "source_table", "source_column"
    )
    return learning.suggest_target_names(
        learning.filter_approved_mappings(train_df), test_df
    )


def learn_override_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newer proposal's predicted override probability and its actual outcome, if known."""
    (mappings,) = read_mappings(spark, data_dir)
    train_df, test_df = (
        mappings.filter(f"generated_at {operator} {TRAINING_CUTOFF}")
        for operator in ("<", ">=")
    )
    return learning.predict_override_risk(train_df, test_df).select(
        "prompt_id", "was_overridden", "risk"
    )
