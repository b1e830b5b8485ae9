"""Queries for a migration's audit log and data dictionary."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import audit, dictionary, narratives, pii, review
from tableferry.operators.language_model import get_configured_model
from tableferry.plans.audit_trail import AuditTrail
from tableferry.plans.documentation import publish_dictionary, publish_markdown
from tableferry.queries.hospital import read, read_mappings
from tableferry.session import materialize
from tableferry.sources.files import read_table, read_tables, table_names
from tableferry.sources.workspace import Workspace


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping's suggestion event, plus its decision event if its database is fully reviewed."""
    proposals, decisions = read(
        spark, data_dir, "mapping_proposals", "review_decisions"
    )
    mappings = review.with_readiness(
        review.apply_reviews(proposals, decisions), "is_exported"
    )
    decision_events = audit.build_decision_events(mappings.filter("is_exported"))
    return decision_events.unionByName(
        audit.build_suggestion_events(proposals), allowMissingColumns=True
    ).select(
        *("prompt_id", "status", "db_name", "target_column", "confidence"),
        *("review_decision", "override_note", "detail", "payload"),
    )


def append_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing audit log, append all suggestion events to its hash chains, and return the new entries."""
    audit_log, proposals = read(spark, data_dir, "audit_log", "mapping_proposals")
    trail = AuditTrail(Workspace.scratch(spark, "audit").tables).start(audit_log)
    return trail.append(
        audit.build_suggestion_events(proposals), review.PROPOSAL_ORDER
    ).drop("line_id")


def verify_audit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each database's hash chain and report the position and cause of the first failure, if any."""
    return audit.verify_chains(read_table(spark, data_dir, "audit_log"))


def verify_audit_chains_against_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hash chain against its saved heads to detect truncation, rewriting or deletion."""
    return audit.verify_against_heads(
        *read(spark, data_dir, "audit_log", "saved_chain_heads")
    )


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged migration run: time range, skipped stages, suggestions, decisions and outcome."""
    return audit.build_run_history(read_table(spark, data_dir, "audit_log"))


def audit_chain_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's length and head hash. Store these separately to detect log truncation."""
    return audit.get_chain_heads(read_table(spark, data_dir, "audit_log"))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit entries by database and status."""
    return audit.count_by_status(read_table(spark, data_dir, "audit_log"))


def logged_human_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every human decision and its reason from the audit log."""
    return audit.human_decisions(read_table(spark, data_dir, "audit_log"))


def decision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column from proposal to final rule and reconcile it with the audit log."""
    mappings, audit_log = read_mappings(spark, data_dir, "audit_log")
    return audit.build_decision_trace(mappings, audit_log)


def _read_mappings_and_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    mappings, catalog = read_mappings(spark, data_dir, "source_catalog")
    return mappings, pii.flag_columns(catalog)


def build_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lineage of every target column. Review and catalog fields stay empty if their table is missing."""
    optional_tables = {"review_decisions", "source_catalog"}.intersection(
        table_names(spark, data_dir)
    )
    tables = read_tables(spark, data_dir, ["mapping_proposals", *optional_tables])
    mappings = materialize(
        review.apply_reviews(
            tables["mapping_proposals"], tables.get("review_decisions")
        )
    )
    columns = (
        pii.flag_columns(tables["source_catalog"])
        if "source_catalog" in tables
        else None
    )
    entries = publish_dictionary(
        mappings, Workspace.scratch(spark, "dictionary"), mappings, columns
    )
    return entries.drop(
        "reviewed_at",
        "reasoning",
        "null_handling",
        "edge_cases",
        "description",
        "origin",
    )


def column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target column's approved description, falling back to one derived from its rule."""
    (mappings,) = read_mappings(spark, data_dir)
    descriptions = dictionary.describe_columns(
        dictionary.build_dictionary(mappings, mappings)
    )
    return descriptions.select("prompt_id", "target_column", "description", "origin")


def human_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-reviewed dictionary entries with the reason and, if renamed, the original target name."""
    (mappings,) = read_mappings(spark, data_dir)
    return dictionary.human_overrides(dictionary.build_dictionary(mappings, mappings))


def sensitive_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse columns that need restricted access, by final target name and PII category."""
    return dictionary.sensitive_inventory(*_read_mappings_and_columns(spark, data_dir))


def dictionary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documented, sensitive, reviewed, renamed and unmapped columns per database."""
    mappings, columns = _read_mappings_and_columns(spark, data_dir)
    return dictionary.dictionary_totals(
        dictionary.build_dictionary(mappings, mappings, columns), columns
    )


def write_table_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an overview for each table and a description for each column that lacks an approved one.

    Uses the configured model, falling back to text derived from metadata. ``origin`` records which was used.
    """
    (mappings, columns), model = _read_mappings_and_columns(
        spark, data_dir
    ), get_configured_model(spark)
    entries = publish_dictionary(
        mappings, Workspace.scratch(spark, "dictionary"), mappings, columns, model
    )
    descriptions = entries.filter("origin != 'approved'").selectExpr(
        "db_name",
        "source_table AS table_name",
        "target_column",
        "prompt_id",
        "description AS text",
        "origin",
    )
    overviews = narratives.generate_overviews(entries, model).withColumnRenamed(
        "overview", "text"
    )
    texts = descriptions.unionByName(overviews, allowMissingColumns=True)
    return texts.selectExpr(
        "IF(target_column IS NULL, 'table_overview', 'column_description') AS kind", "*"
    )


def render_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the data dictionary as Markdown, sorted in document order."""
    (mappings, columns), model = _read_mappings_and_columns(
        spark, data_dir
    ), get_configured_model(spark)
    workspace = Workspace.scratch(spark, "dictionary")
    entries = publish_dictionary(mappings, workspace, mappings, columns, model)
    return publish_markdown(entries, workspace, model).orderBy(
        *narratives.MARKDOWN_SORT_COLUMNS
    )
