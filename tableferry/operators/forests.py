"""Compute the load order of a forest (at most one parent per table), using fixed-width rows regardless of depth.

When a lexicographic topological sort emits a table, every other ready table has a greater name. The table is therefore
immediately followed by all smaller-named tables blocked only by it. After reparenting each table to its nearest
ancestor with a greater name, the load order is a depth-first traversal with siblings sorted by name. Both steps use
pointer doubling, so the number of joins is logarithmic in the number of tables.
"""

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.operators.ordering import number_rows
from tableferry.session import materialize, materialize_with_counts

NODE_KEY = ["db_name", "table_name"]
PARENT_KEY = ["db_name", "parent_table"]


def forest_ranks(forest: DataFrame) -> DataFrame:
    """Return each table's 1-based ``rank`` in its database, given its nullable ``parent_table``.

    Materialize the input first.
    """
    return _depth_first_ranks(
        _reparent_to_greater_ancestors(forest.select(*NODE_KEY, "parent_table"))
    )


def _reparent_to_greater_ancestors(forest: DataFrame) -> DataFrame:
    """Reparent each table to its nearest ancestor with a greater name, using binary lifting.

    For each table, jump level k holds the greatest name among the 2^k tables from it upward, and the next ancestor
    after them. Each table then skips over ancestors with smaller names, taking the longest jumps first.
    """
    has_smaller_parent = "parent_table < table_name"
    if forest.filter(has_smaller_parent).isEmpty():
        return forest
    jump_levels = [
        forest.selectExpr(
            "db_name",
            "table_name AS start",
            "table_name AS top",
            "parent_table AS beyond",
        )
    ]
    pending = True
    while pending:
        next_jumps = jump_levels[-1].toDF("db_name", "beyond", "far_top", "far_beyond")
        doubled = lookup_join(
            jump_levels[-1], next_jumps, ["db_name", "beyond"]
        ).selectExpr(
            "db_name", "start", "greatest(top, far_top) AS top", "far_beyond AS beyond"
        )
        doubled, (pending,) = materialize_with_counts(doubled, "beyond IS NOT NULL")
        jump_levels.append(doubled)
    for jumps in reversed(jump_levels):
        joined = lookup_join(
            forest, jumps.withColumnRenamed("start", "parent_table"), PARENT_KEY
        )
        forest = materialize(
            joined.selectExpr(
                *NODE_KEY, "IF(top < table_name, beyond, parent_table) AS parent_table"
            )
        )
    return forest


def _depth_first_ranks(forest: DataFrame) -> DataFrame:
    """Compute preorder ranks by list ranking an Euler tour of the forest.

    The tour enters and exits each table once. Each step points to its predecessor, and a table's rank is the number
    of enter steps up to and including its own.
    """

    def build_step(table: str, is_exit: bool) -> str:
        return f"IF({table} IS NULL, NULL, named_struct('name', {table}, 'leaves', {is_exit}))"

    siblings = number_rows(forest, PARENT_KEY, ["table_name"], "place")
    prev_siblings = siblings.selectExpr(
        *PARENT_KEY, "place + 1 AS place", "table_name AS elder"
    )
    last_children = aggregate(forest, PARENT_KEY, "max(table_name) AS youngest").toDF(
        *NODE_KEY, "youngest"
    )
    nodes = lookup_join(
        lookup_join(siblings, prev_siblings, [*PARENT_KEY, "place"]),
        last_children,
        NODE_KEY,
    )
    enter_row = f"{build_step('table_name', False)}, coalesce({build_step('elder', True)}, {build_step('parent_table', False)}), 1L"
    exit_row = f"{build_step('table_name', True)}, coalesce({build_step('youngest', True)}, {build_step('table_name', False)}), 0L"
    steps = materialize(
        nodes.selectExpr(
            "db_name", f"stack(2, {enter_row}, {exit_row}) AS (step, earlier, entered)"
        )
    )
    pending = True
    while pending:
        joined = lookup_join(
            steps,
            steps.toDF("db_name", "earlier", "far_earlier", "far_entered"),
            ["db_name", "earlier"],
        )
        jump_exprs = (
            "far_earlier AS earlier",
            "entered + coalesce(far_entered, 0) AS entered",
        )
        is_pending = "earlier IS NOT NULL AND NOT step.leaves"
        steps, (pending,) = materialize_with_counts(
            joined.selectExpr("db_name", "step", *jump_exprs), is_pending
        )
    return steps.filter("NOT step.leaves").selectExpr(
        "db_name", "step.name AS table_name", "entered AS rank"
    )
