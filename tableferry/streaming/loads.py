"""Streaming loads that apply a table's rules to incoming rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tableferry.operators.rules import Rule, apply_rules
from tableferry.plans.changes import merge_changes
from tableferry.sources.store import TableStore
from tableferry.streaming.arrivals import append_batch, for_each_batch


def append_stream(
    stream_df: DataFrame,
    rules: Sequence[Rule],
    target: TableStore,
    table: str,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append every incoming row, including late arrivals, to the target exactly once, even across restarts."""
    transformed_df = apply_rules(stream_df, rules, table)
    return for_each_batch(
        transformed_df, checkpoint_path, partial(append_batch, target, table)
    )


def upsert_stream(
    stream_df: DataFrame,
    rules: Sequence[Rule],
    target: TableStore,
    table: str,
    checkpoint_path: str,
    *,
    key: str,
    version: str
) -> DataStreamWriter:
    """Upsert incoming rows into the target, keeping the highest ``version`` per ``key`` regardless of arrival order.

    Versions are stored in the target, so the stream itself is stateless.
    """
    transformed_df = apply_rules(stream_df, rules, table)
    return for_each_batch(
        transformed_df,
        checkpoint_path,
        lambda df, _: merge_changes(target, table, df, key, [version]),
    )
