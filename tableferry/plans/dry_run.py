"""Run the review gate, load ordering and preflight checks for every database in a catalog, without loading data."""

from functools import partial

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import string_array
from tableferry.operators import dependencies, review
from tableferry.operators.constraints import table_links
from tableferry.operators.dependencies import NODE_KEY
from tableferry.plans import mapping
from tableferry.plans.loading import CURSOR_CANDIDATES
from tableferry.session import materialize, run_concurrently
from tableferry.sources.workspace import Workspace

PLAN_TABLE = "migration_plan"
RULE_PROBLEMS_TABLE = "rule_problems"
HELD_DATABASES_TABLE = "held_databases"


def plan_migrations(
    catalog: DataFrame,
    mappings: DataFrame,
    workspace: Workspace,
    threshold: float = review.CONFIDENCE_THRESHOLD,
    constraints: DataFrame | None = None,
) -> DataFrame:
    """Write and return the migration plan: whether each table in the catalog would be loaded, skipped or held.

    A database is ``unmapped``, ``paused`` for review, ``cyclic``, ``defective`` or ``ready``, whichever applies first.
    The load order and rules are saved for ready databases. For the others, the workspace records what blocks them.
    """
    relationships = (
        catalog if constraints is None else table_links(catalog, constraints)
    )
    jobs = partial(materialize, mappings), partial(
        dependencies.load_order, relationships
    )
    mappings, load_order = run_concurrently(workspace.spark, jobs)
    problems = workspace.tables.replace(
        RULE_PROBLEMS_TABLE, review.find_rule_problems(mappings, catalog)
    )
    tables = materialize(
        load_order.join(_rule_counts(mappings, problems), NODE_KEY, "left")
    )
    databases = materialize(
        _database_status(tables, review.review_gate(mappings, threshold))
    )
    plan = lookup_join(
        tables, databases.select("db_name", "db_status"), ["db_name"]
    ).selectExpr(
        *NODE_KEY,
        "load_position",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("active_rules", "skipped_rules", "defective_rules")
        ),
        "cursor_column",
        "db_status",
        "CASE WHEN db_status != 'ready' THEN 'hold' WHEN active_rules > 0 THEN 'load' ELSE 'skip' END AS action",
    )
    ready_mappings = lookup_join(
        mappings, databases.filter("db_status = 'ready'"), ["db_name"], "left_semi"
    )
    outputs = {
        PLAN_TABLE: plan,
        HELD_DATABASES_TABLE: databases.filter("db_status != 'ready'"),
        mapping.LOAD_ORDER: plan.filter("db_status = 'ready'").select(
            *NODE_KEY, "load_position"
        ),
        mapping.RULES: review.compile_rules(ready_mappings, threshold),
        mapping.PENDING: review.pending_mappings(mappings, threshold),
        mapping.UNPLACED: tables.filter("load_position IS NULL").select(*NODE_KEY),
    }
    return workspace.tables.replace_all(outputs)[PLAN_TABLE]


def _rule_counts(mappings: DataFrame, problems: DataFrame) -> DataFrame:
    invalid_rules = aggregate(
        problems,
        ["prompt_id"],
        "bool_or(problem IN ('no_target', 'no_logic')) AS is_skipped",
    )
    cursors = string_array(CURSOR_CANDIDATES)
    return aggregate(
        mappings.join(invalid_rules, "prompt_id", "left"),
        ["db_name", "source_table AS table_name"],
        "count_if(is_skipped IS NOT TRUE) AS active_rules",
        "count_if(is_skipped) AS skipped_rules",
        "count_if(NOT is_skipped) AS defective_rules",
        f"min_by(source_column, nullif(array_position({cursors}, source_column), 0)) AS cursor_column",
    )


def _database_status(tables: DataFrame, review_status: DataFrame) -> DataFrame:
    unplaced_count_expr = "count_if(load_position IS NULL) AS unplaced_tables"
    agg_exprs = (
        unplaced_count_expr,
        "coalesce(sum(defective_rules), 0) AS defective_rules",
    )
    status_expr = """CASE WHEN pending IS NULL THEN 'unmapped' WHEN pending > 0 THEN 'paused'
        WHEN unplaced_tables > 0 THEN 'cyclic' WHEN defective_rules > 0 THEN 'defective' ELSE 'ready' END"""
    databases = aggregate(tables, ["db_name"], *agg_exprs).join(
        review_status.select("db_name", "pending"), "db_name", "left"
    )
    return databases.selectExpr("*", f"{status_expr} AS db_status").withColumnRenamed(
        "pending", "pending_mappings"
    )
