"""Run a full migration or a single stage from the command line.

Exit codes: 0 success, 1 migration error or failed check, 2 usage error, 3 awaiting review.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.frames import Tables, query_tables_in_batches
from tableferry.operators import audit, formats, proposals, review
from tableferry.operators.constraints import from_references
from tableferry.operators.language_model import get_configured_model
from tableferry.operators.links import collect_foreign_keys
from tableferry.operators.preview import nulled_formats, preview_rules
from tableferry.operators.rules import collect_rule_set, collect_rules
from tableferry.plans import (
    compaction,
    documentation,
    dry_run,
    integrity,
    mapping,
    staging,
)
from tableferry.plans.audit_trail import AuditTrail
from tableferry.plans.extraction import CATALOG, EXTRACTS, extract_database
from tableferry.plans.loading import (
    LoadFailed,
    check_rule_set,
    get_latest_results,
    migrate_tables,
    results_to_df,
    select_tables,
)
from tableferry.plans.migration import REUSABLE_STAGES, Migration
from tableferry.plans.profiling import (
    PROFILE_TABLE,
    declared_keys,
    profile_database,
    read_profiled_constraints,
)
from tableferry.plans.recovery import Snapshot
from tableferry.plans.running_profile import profile_delivery
from tableferry.plans.validation import (
    loaded_tables,
    validate,
    validate_against_profile,
)
from tableferry.session import build_session
from tableferry.sources.catalog import CatalogSchema
from tableferry.sources.clustering import ClusteringSpec
from tableferry.sources.exports import EXPORT_FORMATS, read_exports
from tableferry.sources.files import FILE_FORMATS, read_path, read_tables
from tableferry.sources.jdbc import Database
from tableferry.sources.store import TableStore
from tableferry.sources.target import Target
from tableferry.sources.workspace import Workspace
from tableferry.streaming.arrivals import read_file_stream, run_available_now
from tableferry.streaming.loads import append_stream, upsert_stream

DONE, FAILED, WAITING = 0, 1, 3
_MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("must lie between 0 and 1")
    return float(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must have the form NAME=VALUE")
    return key, value


_LOCATION_HELP = (
    "a folder, catalog:SCHEMA, or jdbc for the database at spark.tableferry.{}.url"
)
_OPTIONS = {
    "source": {
        "required": True,
        "help": _LOCATION_HELP.format("source")
        + "; extract for what the extract command stored",
    },
    "source-tables": {
        "type": _parse_names,
        "help": "the tables that make up the database (default: all)",
    },
    "source-format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "of a source folder's NAME.FORMAT tables",
    },
    "target": {"required": True, "help": _LOCATION_HELP.format("target")},
    "db-name": {
        "required": True,
        "help": "the database's name in catalog, proposals and audit log",
    },
    "catalog": {
        "help": "a table of declared columns and keys; it gives CSV and JSON sources their types"
    },
    "constraints": {
        "help": "a table with one row per foreign key, to use instead of the catalog's"
    },
    "collation": {
        "help": "compare text as the source database does, for example UNICODE_CI_AI"
    },
    "delivery": {
        "help": "the source holds only new rows; add them to the earlier deliveries, once per name"
    },
    "responses": {"help": "a table of raw model answers to use instead of asking"},
    "proposals": {"help": "a table of mapping proposals (default: the workspace's)"},
    "decisions": {"help": "a table of review decisions (default: the workspace's)"},
    "threshold": {
        "type": _parse_fraction,
        "default": review.CONFIDENCE_THRESHOLD,
        "help": "less confidence needs a decision",
    },
    "prompt-id": {
        "required": True,
        "nargs": "+",
        "help": "the mappings that the decision is about",
    },
    "note": {"required": True, "help": "the reason for the decision"},
    "target-column": {"help": "override the target name"},
    "transformation-rule": {"help": "override the rule"},
    "null-handling": {"help": "override the remark on nulls"},
    "tables": {"help": "load only these tables, separated by commas"},
    "full-reload": {
        "action": "store_true",
        "help": "ignore stored marks and replace the tables",
    },
    "as-text": {"action": "store_true", "help": "land every column as text"},
    "cursor": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "TABLE=COLUMN",
        "help": "choose a cursor",
    },
    "table": {
        "required": True,
        "help": "the source table whose columns the arriving files have",
    },
    "inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "merge-on": {
        "nargs": 2,
        "metavar": ("KEY", "VERSION"),
        "help": "target columns by which newer rows replace older",
    },
    "regenerate": {
        "action": "store_true",
        "help": "derive the tests anew from today's data",
    },
    "markdown": {"help": "a new folder for the dictionary as Markdown"},
    "log": {"help": "an audit log table (default: the workspace's)"},
    "heads": {
        "help": "a table of the db_name and head_hash at which each chain should end"
    },
    "saved-heads": {
        "help": "a table of db_name, entry_count and head_hash, noted at any earlier times"
    },
    "stored-profile": {
        "action": "store_true",
        "help": "compare with the stored profile, not with the source as it is",
    },
    "redo": {
        "choices": REUSABLE_STAGES,
        "action": "append",
        "default": [],
        "help": "do not reuse this stage's output",
    },
    "name": {"help": "a stored table or report (default: list them)"},
    "run": {"nargs": "+", "help": "read only these runs of a report"},
    "snapshot": {"required": True, "help": "the snapshot's name"},
    "cluster-by": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "TABLE=COLUMN to keep a table sorted by",
    },
}
_SOURCE_OPTIONS = "source source-tables source-format db-name catalog"
_LOAD_MODE_OPTIONS = "tables full-reload as-text cursor"
_COMMANDS: dict[str, tuple[Callable[[Workspace, Options], int], list[str]]] = {}


def _command(name: str, option_names: str):
    def register(handler):
        _COMMANDS[name] = handler, option_names.split()
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _get_database(spark: SparkSession, role: str) -> Database:
    if database := Database.from_settings(spark, role):
        return database
    raise MigrationError(f"set spark.tableferry.{role}.url to the database's JDBC URL")


def _resolve_location(
    spark: SparkSession, location: str, role: str
) -> Database | CatalogSchema | None:
    if location.startswith("catalog:"):
        return CatalogSchema(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        raise MigrationError(
            f"pass --{role} jdbc, and keep the URL in the setting spark.tableferry.{role}.url"
        )
    return _get_database(spark, role) if location == "jdbc" else None


def _read_source_tables(workspace: Workspace, options: Options) -> Tables:
    is_extract = options.source == "extract"
    source = (
        workspace.store(EXTRACTS)
        if is_extract
        else _resolve_location(workspace.spark, options.source, "source")
    )
    if source is None:
        if (
            options.source_format in EXPORT_FORMATS
            and (catalog := _read_catalog(workspace, options)) is not None
        ):
            if options.catalog:
                # Save the catalog so later commands use the same types, even without --catalog.
                catalog = workspace.tables.replace(
                    CATALOG, catalog.filter(catalog.db_name == options.db_name)
                )
            return read_exports(
                options.source,
                options.source_format,
                catalog,
                options.db_name,
                options.source_tables,
            )
        return read_tables(
            workspace.spark,
            options.source,
            options.source_tables,
            options.source_format,
        )
    return {
        table: source.read(table)
        for table in options.source_tables or source.table_names()
    }


def _resolve_target(workspace: Workspace, options: Options) -> Target:
    return _resolve_location(workspace.spark, options.target, "target") or TableStore(
        workspace.spark, options.target
    )


def _read_path_or_table(
    workspace: Workspace, path: str | None, table: str
) -> DataFrame | None:
    return (
        read_path(workspace.spark, path)
        if path
        else workspace.tables.read_if_exists(table)
    )


def _read_catalog(workspace: Workspace, options: Options) -> DataFrame | None:
    if options.source == "jdbc" and not options.catalog:
        return _get_database(workspace.spark, "source").catalog(options.db_name)
    return _read_path_or_table(workspace, options.catalog, CATALOG)


def _read_constraints(workspace: Workspace, options: Options) -> DataFrame | None:
    if options.constraints:
        return read_path(workspace.spark, options.constraints)
    if options.catalog:
        return None
    if options.source == "jdbc":
        return _get_database(workspace.spark, "source").constraints(options.db_name)
    return workspace.tables.read_if_exists(mapping.CONSTRAINTS)


def _read_schema_metadata(
    workspace: Workspace, options: Options
) -> tuple[DataFrame, DataFrame | None]:
    """Read column and constraint metadata from the paths in ``options``, falling back to the stored profile."""
    columns_df = (
        read_path(workspace.spark, options.catalog)
        if options.catalog
        else workspace.tables.read(PROFILE_TABLE)
    )
    has_override = options.catalog or options.constraints
    return columns_df, (
        _read_constraints(workspace, options)
        if has_override
        else read_profiled_constraints(workspace)
    )


def _read_review_inputs(
    workspace: Workspace, options: Options
) -> tuple[DataFrame, DataFrame | None]:
    spark, tables = workspace.spark, workspace.tables
    proposals_df = (
        read_path(spark, options.proposals)
        if options.proposals
        else tables.read(mapping.PROPOSALS)
    )
    return proposals_df, _read_path_or_table(
        workspace, options.decisions, mapping.DECISIONS
    )


@_command(
    "run",
    f"{_SOURCE_OPTIONS} target constraints proposals decisions threshold {_LOAD_MODE_OPTIONS} redo collation",
)
def run(workspace: Workspace, options: Options) -> int:
    """Run all stages, stopping at the first failed check or pending review. Rerun to resume."""
    outcomes = Migration(
        options.db_name,
        _read_source_tables(workspace, options),
        _resolve_target(workspace, options),
        workspace,
        catalog=_read_catalog(workspace, options),
        proposals=(
            read_path(workspace.spark, options.proposals) if options.proposals else None
        ),
        decisions=_read_path_or_table(workspace, options.decisions, mapping.DECISIONS),
        model=get_configured_model(workspace.spark),
        threshold=options.threshold,
        selection=options.tables,
        full_reload=options.full_reload,
        as_text=options.as_text,
        cursors=dict(options.cursor),
        redo=options.redo,
        collation=options.collation,
        constraints=_read_constraints(workspace, options),
    ).run()
    for outcome in outcomes:
        print(
            f"{outcome.stage_no}. {outcome.stage:<20}{outcome.status:<9}{outcome.detail}"
        )
    return {"ran": DONE, "paused": WAITING}.get(outcomes[-1].status, FAILED)


@_command("extract", "source-tables db-name")
def extract(workspace: Workspace, options: Options) -> int:
    """Copy the source database and its catalog into the workspace, for use as --source extract."""
    tables = extract_database(
        _get_database(workspace.spark, "source"),
        options.db_name,
        workspace,
        options.source_tables,
    )
    print("extracted:", ", ".join(tables))
    return DONE


@_command("profile", f"{_SOURCE_OPTIONS} constraints collation delivery")
def profile(workspace: Workspace, options: Options) -> int:
    """Profile every column of the source."""
    source = _read_source_tables(workspace, options)
    catalog = _read_catalog(workspace, options)
    constraints = _read_constraints(workspace, options)
    if options.delivery is None:
        profile_df = profile_database(
            source, options.db_name, workspace, catalog, options.collation, constraints
        )
    elif options.collation:
        raise MigrationError(
            "deliveries are compared exactly; a collation needs a profile of the whole source"
        )
    else:
        profile_df = profile_delivery(
            source, options.delivery, options.db_name, workspace, catalog, constraints
        )
    display_columns = (
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_rate",
        "cardinality",
        "pii_categories",
    )
    _show(profile_df.orderBy("table_name", "ordinal").select(*display_columns))
    return DONE


@_command("formats", _SOURCE_OPTIONS)
def show_formats(workspace: Workspace, options: Options) -> int:
    """List the value formats found in each text column, with counts and examples."""
    text_tables = formats.select_text_columns(_read_source_tables(workspace, options))
    formats_df = workspace.reports.replace(
        "value_formats",
        query_tables_in_batches(workspace.spark, text_tables, formats.sample_formats),
    )
    _show(formats_df.orderBy("table_name", "column_name", "format_rank"))
    return DONE


@_command("propose", "responses threshold")
def propose(workspace: Workspace, options: Options) -> int:
    """Propose a mapping for every profiled column."""
    if options.responses:
        proposals_df = proposals.normalize_responses(
            read_path(workspace.spark, options.responses)
        )
    else:
        proposals_df = proposals.propose_mappings(
            workspace.tables.read(PROFILE_TABLE), get_configured_model(workspace.spark)
        )
    stored_df = mapping.store_proposals(proposals_df, workspace, options.threshold)
    _show(
        stored_df.select(
            *review.SOURCE_COLUMN_KEY, *review.EDITABLE_COLUMNS[:2], "confidence"
        ).orderBy(*review.SOURCE_COLUMN_KEY)
    )
    return DONE


@_command("compare", "responses proposals decisions threshold")
def compare(workspace: Workspace, options: Options) -> int:
    """Compare new model responses with the current mappings before proposing them. Fails if any would undo a review decision."""
    if not options.responses:
        raise MigrationError("name the newer answers with --responses")
    responses_df = proposals.normalize_responses(
        read_path(workspace.spark, options.responses)
    )
    mappings_df = review.apply_reviews(*_read_review_inputs(workspace, options))
    changes_df = workspace.reports.replace(
        "mapping_changes",
        review.compare_rounds(mappings_df, responses_df, options.threshold),
    )
    _show(
        changes_df.filter("outcome != 'same'").orderBy(
            ~changes_df.undoes_review, *review.SOURCE_COLUMN_KEY
        )
    )
    return DONE if changes_df.filter("undoes_review").isEmpty() else FAILED


@_command("preview", f"{_SOURCE_OPTIONS} proposals decisions")
def preview(workspace: Workspace, options: Options) -> int:
    """Preview the current mappings on all source rows without loading any data."""
    source = _read_source_tables(workspace, options)
    rules = collect_rules(
        review.apply_reviews(*_read_review_inputs(workspace, options)),
        options.db_name,
        source,
    )
    preview_df = workspace.reports.replace("rule_preview", preview_rules(source, rules))
    _show(preview_df.orderBy("is_usable", "source_table", "source_column"))
    lossy_prompt_ids = {
        row.prompt_id
        for row in preview_df.filter("nulled_rows > 0").select("prompt_id").collect()
    }
    lossy_rules = {
        table: [rule for rule in table_rules if rule.prompt_id in lossy_prompt_ids]
        for table, table_rules in rules.items()
    }
    nulled_formats_df = workspace.reports.replace(
        "nulled_formats", nulled_formats(source, lossy_rules)
    )
    if lossy_prompt_ids:
        _show(nulled_formats_df.orderBy("source_table", "source_column", "format_rank"))
    return DONE if preview_df.filter("NOT is_usable").isEmpty() else FAILED


@_command("decide", "prompt-id note target-column transformation-rule null-handling")
def decide(workspace: Workspace, options: Options) -> int:
    """Approve mappings, or override them with new values."""
    overrides = {name: getattr(options, name) for name in review.EDITABLE_COLUMNS}
    _show(
        mapping.record_decision(workspace, options.prompt_id, options.note, **overrides)
    )
    return DONE


@_command("review", "proposals decisions threshold")
def show_review(workspace: Workspace, options: Options) -> int:
    """Apply review decisions, export mappings for fully reviewed databases, and list pending mappings."""
    mapping.export_reviews(
        *_read_review_inputs(workspace, options), workspace, options.threshold
    )
    pending_df = workspace.tables.read(mapping.PENDING)
    _show(pending_df.orderBy(*review.SOURCE_COLUMN_KEY))
    return DONE if pending_df.isEmpty() else WAITING


@_command("compile", "proposals decisions threshold")
def compile_rules(workspace: Workspace, options: Options) -> int:
    """Compile the reviewed mappings into rules."""
    rules_df = mapping.store_rules(
        review.apply_reviews(*_read_review_inputs(workspace, options)),
        workspace,
        options.threshold,
    )
    _show(workspace.reports.read(mapping.RULE_SETS).orderBy("rules_ready", "db_name"))
    return DONE if rules_df.filter("is_violation").isEmpty() else FAILED


@_command("order", "catalog constraints")
def order(workspace: Workspace, options: Options) -> int:
    """Compute the table load order, with parent tables first."""
    columns_df, constraints = _read_schema_metadata(workspace, options)
    load_order_df = mapping.store_load_order(columns_df, workspace, constraints)
    _show(load_order_df.orderBy("order_complete", "db_name", "load_position"))
    return DONE if load_order_df.filter("NOT order_complete").isEmpty() else FAILED


@_command("plan", "catalog constraints proposals decisions threshold")
def plan(workspace: Workspace, options: Options) -> int:
    """Report which databases are ready to migrate and what blocks the rest, without loading any data."""
    columns_df, constraints = _read_schema_metadata(workspace, options)
    mappings_df = review.apply_reviews(*_read_review_inputs(workspace, options))
    dry_run_workspace = workspace.within("dry_run")
    plan_df = dry_run.plan_migrations(
        columns_df, mappings_df, dry_run_workspace, options.threshold, constraints
    )
    _show(plan_df.orderBy("action", "db_name", "load_position"))
    print(
        f"the plan and the reasons for each hold are in the workspace {dry_run_workspace.folder}"
    )
    return DONE if plan_df.filter("action = 'hold'").isEmpty() else FAILED


@_command("load", f"{_SOURCE_OPTIONS} target {_LOAD_MODE_OPTIONS}")
def load(workspace: Workspace, options: Options) -> int:
    """Load the source tables into the target using the compiled rules."""
    source = _read_source_tables(workspace, options)
    results = migrate_tables(
        source,
        collect_rule_set(workspace.tables.read(mapping.RULES), options.db_name, source),
        mapping.stored_sequence(workspace, options.db_name, source),
        _resolve_target(workspace, options),
        workspace,
        selection=options.tables,
        full_reload=options.full_reload,
        as_text=options.as_text,
        cursors=dict(options.cursor),
    )
    _show(results_to_df(workspace.spark, results))
    return DONE if results else FAILED


@_command("follow", f"{_SOURCE_OPTIONS} target table inbox merge-on")
def follow(workspace: Workspace, options: Options) -> int:
    """Append or upsert rows into one table from files that have arrived since the last run."""
    table = options.table
    source = _read_source_tables(workspace, options)
    rule_set = collect_rule_set(
        workspace.tables.read(mapping.RULES), options.db_name, [table]
    )
    if not check_rule_set(source, rule_set, select_tables(list(source), [table])):
        raise MigrationError(f"{table} has no usable rule")
    stream_df = read_file_stream(workspace.spark, options.inbox, source[table].schema)
    target = _resolve_target(workspace, options)
    if not isinstance(target, TableStore):
        raise MigrationError("only a folder target can take each arrival exactly once")
    stream_args = stream_df, rule_set.tables[table], target, table
    if options.merge_on:
        key, version = options.merge_on
        run_available_now(
            upsert_stream(
                *stream_args,
                workspace.progress(f"merge-{table}"),
                key=key,
                version=version,
            )
        )
    else:
        run_available_now(
            append_stream(*stream_args, workspace.progress(f"append-{table}"))
        )
    print(f"{table} holds {target.count(table) if target.exists(table) else 0} row(s)")
    return DONE


@_command("compact", "target tables cluster-by")
def compact(workspace: Workspace, options: Options) -> int:
    """Compact each table in a folder target into a single directory, applying all upserts."""
    target = _resolve_target(workspace, options)
    clustering_specs = {
        table: ClusteringSpec(column) for table, column in options.cluster_by
    }
    if not isinstance(target, TableStore):
        raise MigrationError("only a folder target keeps its loads and changes apart")
    tables = select_tables(target.table_names(), options.tables)
    if unexpected_tables := sorted(clustering_specs.keys() - tables):
        raise MigrationError(f"{unexpected_tables} are not among the tables to compact")
    for table in tables:
        compaction.compact(target, table, clustering_specs.get(table))
    return DONE


@_command("snapshot", "target db-name snapshot")
def take_snapshot(workspace: Workspace, options: Options) -> int:
    """Snapshot the data and watermarks of all tables that have rules, so a later run can be rolled back."""
    rules_df = workspace.tables.read(mapping.RULES)
    tables_with_rules = (
        rules_df.filter(rules_df.db_name == options.db_name)
        .select("source_table")
        .distinct()
        .collect()
    )
    if not tables_with_rules:
        raise MigrationError(f"no table of {options.db_name} has rules")
    tables = mapping.stored_sequence(
        workspace, options.db_name, [row.source_table for row in tables_with_rules]
    )
    Snapshot(options.snapshot, _resolve_target(workspace, options), workspace).take(
        tables
    )
    return DONE


@_command("restore", "target snapshot")
def restore(workspace: Workspace, options: Options) -> int:
    """Restore the data and watermark of every table in a snapshot."""
    print(
        "restored:",
        ", ".join(
            Snapshot(
                options.snapshot, _resolve_target(workspace, options), workspace
            ).restore()
        ),
    )
    return DONE


@_command("validate", f"{_SOURCE_OPTIONS} target stored-profile")
def validate_load(workspace: Workspace, options: Options) -> int:
    """Reconcile the loaded tables with their sources."""
    source = _read_source_tables(workspace, options)
    rule_set = collect_rule_set(
        workspace.tables.read(mapping.RULES), options.db_name, source
    )
    target = _resolve_target(workspace, options)
    if options.stored_profile:
        result = validate_against_profile(rule_set, target, workspace)
    elif loads := loaded_tables(
        source,
        rule_set,
        target,
        get_latest_results(workspace),
        declared_keys(workspace),
    ):
        result = validate(loads, workspace)
    else:
        raise MigrationError(
            f"no loaded table of {options.db_name} has rules; there is nothing to validate"
        )
    _show(result.tables.orderBy("target_table"))
    if not result.passed:
        _show(result.failures)
    return DONE if result.passed else FAILED


@_command("test", "target db-name regenerate")
def run_staging_tests(workspace: Workspace, options: Options) -> int:
    """Run the target's key and relationship tests, generating them on first use."""
    loaded_table_names = [result.table_name for result in get_latest_results(workspace)]
    rule_set = collect_rule_set(
        workspace.tables.read(mapping.RULES), options.db_name, loaded_table_names
    )
    staging_views = staging.create_staging_views(
        _resolve_target(workspace, options), rule_set
    )
    if options.regenerate or not workspace.reports.exists(staging.TESTS_TABLE):
        keys = staging.map_keys_to_target_names(rule_set, declared_keys(workspace))
        staging.store_tests(staging_views, keys, workspace)
    results_df = staging.run_stored_tests(staging_views, workspace)
    _show(results_df.orderBy("table_name", "column_name", "test_name"))
    return DONE if results_df.filter("status = 'error'").isEmpty() else FAILED


@_command("verify-links", f"{_SOURCE_OPTIONS} target constraints")
def verify_links(workspace: Workspace, options: Options) -> int:
    """Check the declared foreign keys in the source and target. Fails if any was broken by the load or cannot be checked."""
    source = _read_source_tables(workspace, options)
    target = _resolve_target(workspace, options)
    columns_df, constraints = _read_schema_metadata(workspace, options)
    declared_constraints = (
        from_references(columns_df, columns_df) if constraints is None else constraints
    )
    if not (
        foreign_keys := collect_foreign_keys(
            declared_constraints, options.db_name, source
        )
    ):
        raise MigrationError(
            f"{options.db_name} declares no foreign key; there is nothing to verify"
        )
    rule_set = collect_rule_set(
        workspace.tables.read(mapping.RULES), options.db_name, source
    )
    target_tables = {
        table: target.read(table) for table in rule_set.tables if target.exists(table)
    }
    results_df = integrity.verify_referential_integrity(
        source, target_tables, rule_set, foreign_keys, workspace
    )
    _show(
        results_df.orderBy(
            results_df.status == "intact", "status", "from_table", "from_columns"
        )
    )
    return (
        DONE
        if results_df.filter("status IN ('broken_by_load', 'unchecked')").isEmpty()
        else FAILED
    )


@_command("document", "markdown")
def document(workspace: Workspace, options: Options) -> int:
    """Publish the data dictionary."""
    tables = workspace.tables
    model = get_configured_model(workspace.spark)
    metadata_dfs = tables.read_if_exists(mapping.REVIEWED), tables.read_if_exists(
        PROFILE_TABLE
    )
    dictionary_df = documentation.publish_dictionary(
        tables.read(mapping.RULES), workspace, *metadata_dfs, model
    )
    markdown_lines = documentation.publish_markdown(dictionary_df, workspace, model)
    if options.markdown:
        documentation.export_markdown(markdown_lines, options.markdown)
    _show(
        dictionary_df.select(
            *review.SOURCE_COLUMN_KEY, "target_column", "description"
        ).orderBy(*review.SOURCE_COLUMN_KEY)
    )
    return DONE


@_command("verify-audit", "log heads saved-heads")
def verify_audit(workspace: Workspace, options: Options) -> int:
    """Verify the hash chains of the audit log."""
    spark = workspace.spark
    log_df = (
        read_path(spark, options.log)
        if options.log
        else AuditTrail(workspace.tables).read()
    )
    if options.saved_heads:
        chains_df = audit.verify_against_heads(
            log_df, read_path(spark, options.saved_heads)
        )
        chains_df = chains_df.selectExpr(
            "*", "status IN ('ok', 'unanchored') AS is_intact"
        )
    else:
        chains_df = audit.verify_chains(
            log_df, read_path(spark, options.heads) if options.heads else None
        )
    chains_df = workspace.reports.replace("audit_verification", chains_df)
    _show(chains_df.orderBy("is_intact", "db_name"))
    return DONE if chains_df.filter("NOT is_intact").isEmpty() else FAILED


@_command("show", "name run")
def show(workspace: Workspace, options: Options) -> int:
    """Print the first rows of a stored table or report."""
    if options.name and options.run:
        _show(workspace.read_runs(options.name, *options.run))
    elif options.name:
        _show(
            (
                workspace.reports
                if workspace.reports.exists(options.name)
                else workspace.tables
            ).read(options.name)
        )
    else:
        print(
            "\n".join(
                sorted(workspace.tables.table_names() + workspace.reports.table_names())
            )
        )
    return DONE


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--workspace",
            required=True,
            help="the working folder, shared by all executors",
        )
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, as NAME=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        workspace = Workspace(
            spark or build_session(settings=dict(options.conf)), options.workspace
        )
        return options.handler(workspace, options)
    except (MigrationError, ConnectionError) as exc:
        print(f"tableferry: {exc}", file=sys.stderr)
        return FAILED
    except LoadFailed as exc:
        # Print only the cause's type: its message may contain a connection string or data. Spark logs the full error.
        print(f"tableferry: {exc} ({type(exc.__cause__).__name__})", file=sys.stderr)
        return FAILED
