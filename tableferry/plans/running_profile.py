"""Maintain an exact profile incrementally, without rescanning earlier rows.

Each delivery (a named batch of rows) stores three kinds of state per column, committed atomically:

- *counts*, which are additive across deliveries.
- The *smallest* values, which are sufficient for sampling: a value that is among the smallest overall is also among
  the smallest in every delivery that contains it.
- The *keys* of values first seen in this delivery, which later deliveries use to detect new distinct values.
"""

import re
from collections.abc import Callable
from functools import partial, reduce
from itertools import starmap
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError, MissingTableError
from tableferry.frames import (
    Tables,
    aggregate,
    query_tables_in_batches,
    local_frame,
    get_spark_session,
    union_all,
)
from tableferry.functions.sql import literal
from tableferry.operators import profile
from tableferry.plans.compaction import compact_full_tiers
from tableferry.plans.profiling import infer_catalog, describe_columns, store_profile
from tableferry.session import materialize, run_concurrently
from tableferry.sources.store import Change
from tableferry.sources.workspace import Workspace

_COUNT_COLUMNS = ("row_count", "null_count", "new_values")


class IncrementalProfile:
    """Cumulative profile of all rows delivered to the tables of one database. Strings are compared exactly.

    The profile is append-only: a corrected row is counted in addition to the original.
    """

    def __init__(self, workspace: Workspace, db_name: str):
        self._db_name = db_name
        self._store = workspace.store(f"running_profiles/db-{quote(db_name, safe='')}")

    def add(self, table: str, df: DataFrame, delivery: str) -> None:
        """Add a delivery, skipping it if one with this name was already processed for the table.

        The schema must match that of the table's first delivery.
        """
        if not delivery:
            raise MigrationError(
                "a delivery needs a name, by which a repeated one is recognised"
            )
        change = self._store.change(table)
        signature = _layout(df)
        if change.has(delivery):
            return
        if (expected_signature := change.note.get("layout", signature)) != signature:
            raise MigrationError(
                f"{table}: {delivery} comes as {signature}, but earlier deliveries came as {expected_signature}"
            )
        delivery_no = change.note.get("deliveries", 0) + 1
        state_df = _build_delivery_state(
            {table: df},
            None if change.is_new else change.before().filter("part = 'keys'"),
        )
        change.add(
            state_df.selectExpr(
                f"{delivery_no} AS delivery_no", f"{literal(delivery)} AS delivery", "*"
            ),
            delivery,
        )
        change.publish(
            {
                "deliveries": delivery_no,
                "layout": signature,
                "schema": df.schema.jsonValue(),
            }
        )
        compact_full_tiers(self._store, table)

    def columns(self, catalog: DataFrame | None = None) -> DataFrame:
        """Return the equivalent of ``profile_tables`` over all delivered rows, without reading the value keys."""
        return self._per_table(partial(_profile_from_state, self._db_name, catalog))

    def growth(self) -> DataFrame:
        """Return cumulative column statistics after each delivery, with the number of ``new_values`` it added.

        ``is_key`` is true while a column is unique and non-null, which shows the delivery that invalidated a key.
        """
        return self._per_table(_growth_from_state)

    def _per_table(
        self, report_fn: Callable[[Tables, DataFrame], DataFrame]
    ) -> DataFrame:
        def build_table_report(table: str, change: Change) -> DataFrame:
            empty_df = local_frame(
                self._store.spark, [], StructType.fromJson(change.note["schema"])
            )
            return report_fn({table: empty_df}, change.before())

        if not (
            tables := {
                table: self._store.change(table) for table in self._store.table_names()
            }
        ):
            raise MissingTableError(f"nothing has been delivered to {self._db_name}")
        return query_tables_in_batches(
            self._store.spark,
            tables,
            lambda batch: union_all(starmap(build_table_report, batch.items())),
        )


def profile_delivery(
    incoming_tables: Tables,
    delivery: str,
    db_name: str,
    workspace: Workspace,
    catalog: DataFrame | None = None,
    constraints: DataFrame | None = None,
) -> DataFrame:
    """Add new rows for the given tables and store the cumulative profile as ``profile_database`` would.

    Safe to retry after an interruption: tables that were already committed are not double-counted.
    """
    profiler = IncrementalProfile(workspace, db_name)
    run_concurrently(
        get_spark_session(incoming_tables),
        (
            partial(profiler.add, table, df, delivery)
            for table, df in incoming_tables.items()
        ),
    )
    return store_profile(profiler.columns(catalog), db_name, workspace, constraints)


def _layout(df: DataFrame) -> str:
    """Return the schema signature that the value keys depend on.

    Includes the session time zone if the schema has zone-aware timestamps, because they are formatted in that zone.
    """
    time_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    schema_str = df.schema.simpleString()
    return (
        f"{schema_str} in {time_zone}"
        if re.search("[:<,]timestamp[,>]", schema_str)
        else schema_str
    )


def _build_delivery_state(delivery: Tables, seen_keys: DataFrame | None) -> DataFrame:
    """Build one table's state rows, tagged by ``part``. An empty delivery still has counts for every column."""
    (df,) = delivery.values()
    keys = materialize(profile.value_keys(delivery))
    new_keys = keys.filter("bits != 0").drop("row_count")
    if seen_keys is not None:
        new_keys = materialize(profile.filter_unseen_keys(new_keys, seen_keys))
    count_dfs = [
        keys.selectExpr(
            "column_no",
            "row_count",
            "IF(bits = 0, row_count, 0) AS null_count",
            "0 AS new_values",
        ),
        new_keys.selectExpr(
            "column_no",
            "0 AS row_count",
            "0 AS null_count",
            "bit_count(bits) AS new_values",
        ),
    ]
    count_dfs.append(
        local_frame(
            df.sparkSession,
            ((n, 0, 0, 0) for n in range(len(df.columns))),
            count_dfs[0].schema,
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY column_no ORDER BY value_text) AS rank"
    ranked = profile.smallest_value_frequencies(delivery).selectExpr(
        "column_no", "value_text", "row_count", rank_expr
    )
    parts = {
        "counts": aggregate(
            union_all(count_dfs),
            ["column_no"],
            *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
        ),
        "smallest": ranked.filter(
            f"rank <= {profile.LOW_CARDINALITY_THRESHOLD + 1}"
        ).drop("rank"),
        "keys": new_keys,
    }
    tagged_parts = (
        part.selectExpr(f"'{name}' AS part", "*") for name, part in parts.items()
    )
    return reduce(
        lambda acc, part_df: acc.unionByName(part_df, allowMissingColumns=True),
        tagged_parts,
    )


def _profile_from_state(
    db_name: str, catalog: DataFrame | None, table: Tables, state_df: DataFrame
) -> DataFrame:
    totals = aggregate(
        state_df.filter("part = 'counts'"),
        ["column_no"],
        *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
    )
    stack_expr = "stack(2, null_count, 0L, row_count - null_count, new_values) AS (row_count, value_count)"
    summary = totals.selectExpr("column_no", stack_expr).selectExpr(
        "*", "value_count AS spellings"
    )
    smallest = aggregate(
        state_df.filter("part = 'smallest'"),
        ["column_no", "value_text"],
        "sum(row_count) AS row_count",
    )
    frequencies = smallest.selectExpr(
        "*", *profile.column_name_exprs(table), "1L AS spellings"
    )
    catalog = infer_catalog(table, db_name) if catalog is None else catalog
    return describe_columns(
        profile.summary_statistics(table, summary), frequencies, db_name, catalog
    )


def _growth_from_state(table: Tables, state_df: DataFrame) -> DataFrame:
    cumulative_window = "OVER (PARTITION BY column_no ORDER BY delivery_no)"
    running_totals = state_df.filter("part = 'counts'").selectExpr(
        *("delivery_no", "delivery", *profile.column_name_exprs(table)),
        f"sum(row_count) {cumulative_window} AS row_count",
        f"sum(null_count) {cumulative_window} AS null_count",
        f"sum(new_values) {cumulative_window} AS cardinality",
        "new_values",
    )
    return running_totals.selectExpr(
        "*", "row_count > 0 AND cardinality = row_count AS is_key"
    )
