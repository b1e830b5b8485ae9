"""A staging layer over the migrated tables, with tests that are generated once and run as data arrives."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tableferry.frames import Tables, local_frame
from tableferry.functions.sql import ident
from tableferry.operators.data_tests import (
    TEST_SCHEMA,
    DataTest,
    generate_tests,
    run_tests,
)
from tableferry.operators.profile import row_counts
from tableferry.operators.rules import RuleSet
from tableferry.sources.target import Target
from tableferry.sources.workspace import Workspace

logger = logging.getLogger(__name__)

TESTS_TABLE = "staging_tests"
TEST_RESULTS_TABLE = "staging_test_results"


def create_staging_views(target: Target, rule_set: RuleSet) -> dict[str, DataFrame]:
    """Create or refresh a view ``stg_<table>`` over each loaded table, with its columns in rule order."""
    staging_tables = {}
    for table, rules in rule_set.tables.items():
        columns = dict.fromkeys(
            ident(rule.target_column) for rule in rules if not rule.is_empty
        )
        if columns and target.exists(table):
            staging_tables[table] = target.read(table).selectExpr(*columns)
            staging_tables[table].createOrReplaceTempView(ident(f"stg_{table}"))
    return staging_tables


def map_keys_to_target_names(
    rule_set: RuleSet, declared_keys: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Map declared key columns to their target names. Columns with multiple mappings are skipped as ambiguous."""
    target_keys: dict[str, list[str]] = {}
    for table, columns in declared_keys.items():
        for column in columns:
            rules = rule_set.tables.get(table, ())
            target_columns = [
                rule.target_column
                for rule in rules
                if rule.source_column == column and not rule.is_empty
            ]
            if len(target_columns) == 1:
                target_keys.setdefault(table, []).extend(target_columns)
    return target_keys


def store_tests(
    staging_tables: Tables,
    key_columns: Mapping[str, Sequence[str]],
    workspace: Workspace,
) -> list[DataTest]:
    """Generate and store data tests that the staging tables currently pass."""
    tests = generate_tests(staging_tables, key_columns)
    if not tests:
        logger.warning("no key could be confirmed, so the staging layer has no tests")
    workspace.reports.replace(
        TESTS_TABLE, local_frame(workspace.spark, tests, TEST_SCHEMA).coalesce(1)
    )
    return tests


def run_stored_tests(staging_tables: Tables, workspace: Workspace) -> DataFrame:
    """Run the stored tests and record the results with each table's row count. Test failures are non-blocking."""
    tests = [DataTest(*row) for row in workspace.reports.read(TESTS_TABLE).collect()]
    reports = {
        TEST_RESULTS_TABLE: run_tests(staging_tables, tests),
        "staging_row_counts": row_counts(staging_tables),
    }
    return workspace.record_all(workspace.next_run_id(TEST_RESULTS_TABLE), reports)[
        TEST_RESULTS_TABLE
    ]
