"""Compare each built-in query that has a SQL equivalent against its reference SQL in DuckDB."""

import pytest

from tableferry.queries import (
    keys,
    keys_sql,
    lineage,
    lineage_sql,
    loads,
    loads_sql,
    mappings,
    mappings_sql,
    profiling,
    profiling_sql,
    transforms,
    transforms_sql,
    validation,
    validation_sql,
)
from tests.support import assert_matches_sql, parametrize_datasets

REFERENCE_QUERIES = {
    profiling.profile_source_database: profiling_sql.SOURCE_PROFILE,
    profiling.profile_with_collation: profiling_sql.COLLATED_PROFILE,
    profiling.profile_file_tables: profiling_sql.FILE_PROFILE,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.value_distribution: profiling_sql.VALUE_DISTRIBUTION,
    profiling.sample_column_values: profiling_sql.COLUMN_SAMPLES,
    profiling.sample_value_formats: profiling_sql.VALUE_FORMATS,
    profiling.code_columns: profiling_sql.CODE_COLUMNS,
    profiling.profile_drift: profiling_sql.PROFILE_DRIFT,
    profiling.profile_incrementally: profiling_sql.PROFILE_OF_ALL_DELIVERIES,
    profiling.profile_growth: profiling_sql.PROFILE_GROWTH,
    profiling.accumulate_run_reports: profiling_sql.RUN_REPORTS,
    profiling.latest_report_changes: profiling_sql.LATEST_REPORT_CHANGES,
    profiling.pii_evidence: profiling_sql.PII_EVIDENCE,
    profiling.pii_summary: profiling_sql.PII_SUMMARY,
    profiling.pii_full_scan: profiling_sql.PII_MATCHES,
    mappings.mapping_context: mappings_sql.MAPPING_CONTEXT,
    mappings.normalize_mapper_responses: mappings_sql.TYPED_RESPONSES,
    mappings.apply_reviews: mappings_sql.REVIEWED_MAPPINGS,
    mappings.review_gate: mappings_sql.GATE_STATUS,
    mappings.pending_mappings: mappings_sql.PENDING_MAPPINGS,
    mappings.rejected_decisions: mappings_sql.REJECTED_DECISIONS,
    mappings.revision_history: mappings_sql.REVISION_HISTORY,
    mappings.threshold_sweep: mappings_sql.THRESHOLD_SWEEP,
    mappings.compile_rules: mappings_sql.COMPILED_RULES,
    mappings.preflight_rules: mappings_sql.RULE_PROBLEMS,
    mappings.plan_all_migrations: mappings_sql.MIGRATION_PLAN,
    mappings.find_stale_targets: mappings_sql.STALE_TARGETS,
    mappings.compare_mapping_rounds: mappings_sql.MAPPING_CHANGES,
    mappings.key_rename_conflicts: mappings_sql.KEY_RENAME_CONFLICTS,
    transforms.decode_codes: transforms_sql.DECODED_PAYMENT_CODES,
    transforms.regex_rewrite: transforms_sql.REPAIRED_DIAGNOSIS_CODES,
    transforms.conform_types: transforms_sql.CONFORMED_ORDERS,
    transforms.conform_warehouse_types: transforms_sql.TYPED_WAREHOUSE_PATIENTS,
    transforms.resolve_type_names: transforms_sql.RESOLVED_TYPES,
    loads.migrate_all_tables: loads_sql.LOAD_REPORT,
    loads.migrate_departments: loads_sql.MIGRATED_DEPARTMENTS,
    loads.migrate_providers: loads_sql.MIGRATED_PROVIDERS,
    loads.migrate_patients: loads_sql.MIGRATED_PATIENTS,
    loads.migrate_encounters: loads_sql.MIGRATED_ENCOUNTERS,
    loads.migrate_diagnoses: loads_sql.MIGRATED_DIAGNOSES,
    loads.land_as_text: loads_sql.LANDED_TEXT,
    loads.load_into_database: loads_sql.MIGRATED_DIAGNOSES,
    loads.load_encounters_incrementally: loads_sql.INCREMENTAL_TARGET,
    loads.restart_incremental_load: loads_sql.RESTARTED_RUNS,
    loads.load_with_lookback: loads_sql.LOOKBACK_RUNS,
    loads.upsert_encounter_changes: loads_sql.MERGED_ENCOUNTERS,
    loads.compact_merged_target: loads_sql.COMPACTION_PHASES,
    loads.preview_latest_delivery: loads_sql.LATEST_DELIVERY_EFFECTS,
    loads.restore_target_snapshot: loads_sql.SNAPSHOT_PHASES,
    validation.validate_migration: validation_sql.VALIDATION_VERDICT,
    validation.validation_checkpoints: validation_sql.CHECKPOINT_RESULTS,
    validation.build_and_test_staging_layer: validation_sql.STAGING_TEST_RESULTS,
    validation.row_count_summary: validation_sql.STAGED_ROW_COUNTS,
    validation.run_expectation_suite: validation_sql.SUITE_RESULTS,
    validation.rows_without_key: validation_sql.MISSING_KEY_ROWS,
    validation.repeated_keys: validation_sql.DUPLICATE_KEYS,
    validation.orphan_rows: validation_sql.ORPHAN_ROWS,
    validation.verify_foreign_key_constraints: validation_sql.FOREIGN_KEY_VERDICTS,
    validation.broken_foreign_key_values: validation_sql.BROKEN_KEY_VALUES,
    validation.reconcile_nulls: validation_sql.NULL_COMPARISON,
    validation.reconcile_distributions: validation_sql.DISTRIBUTION_COMPARISON,
    validation.reconcile_values: validation_sql.VALUE_FINDINGS,
    validation.code_mapping_consistency: validation_sql.OBSERVED_CODE_MAPPING,
    validation.reconcile_row_counts: validation_sql.ROW_COUNT_CHECKS,
    validation.reconcile_incremental_load: validation_sql.INCREMENTAL_LOAD_GAPS,
    keys.verify_candidate_keys: keys_sql.CANDIDATE_KEYS,
    keys.discover_primary_keys: keys_sql.PRIMARY_KEYS,
    keys.discover_foreign_keys: keys_sql.FOREIGN_KEYS,
    keys.verify_inclusion: keys_sql.INCLUSIONS,
    keys.declared_foreign_keys: keys_sql.DECLARED_FOREIGN_KEYS,
    keys.resolve_load_order: keys_sql.LOAD_ORDER,
    keys.dependency_levels: keys_sql.LOAD_WAVES,
    keys.dependency_cycles: keys_sql.CYCLE_GROUPS,
    keys.required_parent_tables: keys_sql.REQUIRED_TABLES,
    lineage.audit_events: lineage_sql.AUDIT_EVENTS,
    lineage.append_audit_trail: lineage_sql.APPENDED_ENTRIES,
    lineage.verify_audit_chains: lineage_sql.CHAIN_VERDICTS,
    lineage.verify_audit_chains_against_heads: lineage_sql.CHAINS_AGAINST_HEADS,
    lineage.audit_run_history: lineage_sql.RUN_HISTORY,
    lineage.audit_chain_heads: lineage_sql.CHAIN_HEADS,
    lineage.audit_summary: lineage_sql.STATUS_COUNTS,
    lineage.logged_human_decisions: lineage_sql.HUMAN_DECISIONS,
    lineage.decision_trace: lineage_sql.DECISION_TRACE,
    lineage.build_data_dictionary: lineage_sql.DATA_DICTIONARY,
    lineage.column_descriptions: lineage_sql.COLUMN_DESCRIPTIONS,
    lineage.human_overrides: lineage_sql.HUMAN_OVERRIDES,
    lineage.sensitive_column_inventory: lineage_sql.SENSITIVE_INVENTORY,
    lineage.dictionary_totals: lineage_sql.DICTIONARY_TOTALS,
}


@parametrize_datasets("sf0.01")
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, REFERENCE_QUERIES[query])
