"""Key-based upserts and lookback loads, for sources with late-arriving or updated rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tableferry.frames import aggregate
from tableferry.functions.sql import ident, names_where
from tableferry.operators.ordering import latest_per_key
from tableferry.operators.rules import Projection
from tableferry.plans.compaction import compact_full_tiers
from tableferry.plans.loading import (
    watermark_to_literal,
    build_watermark_metadata,
    serialize_watermark,
    get_published_watermark,
)
from tableferry.session import materialize, materialize_with_counts
from tableferry.sources.clustering import ClusteringSpec
from tableferry.sources.store import TableStore
from tableferry.sources.workspace import Watermark, WatermarkStore


class LookbackResult(NamedTuple):
    rows_extracted: int
    rows_inserted: int
    rows_recovered: int
    rows_in_target: int
    mark_after: str | None


def split_batches(changes: DataFrame, batch_col: str) -> dict[object, DataFrame]:
    """Split a change log by batch ID, in ascending order. Only the batch IDs are collected to the driver."""
    batch_ids = sorted(
        row[0] for row in changes.selectExpr(ident(batch_col)).distinct().collect()
    )
    return {
        batch_id: changes.filter(F.expr(ident(batch_col)) == batch_id)
        for batch_id in batch_ids
    }


def merge_changes(
    store: TableStore,
    table: str,
    changes: DataFrame,
    key: str,
    version_cols: Sequence[str],
) -> None:
    """Upsert whole rows by ``key``, keeping the highest version according to ``version_cols``; nulls sort lowest.

    This is merge-on-read: changes are stored alongside the base table, which is neither read nor rewritten
    until they reach a significant fraction of its size. Changes already applied or superseded by earlier
    merges are skipped. Each merge is atomic, and if two run concurrently the later one fails.
    Every change must have a key.
    """
    transaction = store.change(table)
    latest_changes = latest_per_key(changes, [key], version_cols)
    keys = changes.select(ident(key))
    if (prior_updates := transaction.updates_before(keys)) is not None:
        version_expr = f"struct({', '.join(map(ident, version_cols))})"
        max_versions = aggregate(
            prior_updates.join(keys, [key], "left_semi"),
            [ident(key)],
            f"max({version_expr}) AS _merged",
        )
        newer_changes = latest_changes.join(max_versions, [key], "left").filter(
            f"_merged IS NULL OR {version_expr} > _merged"
        )
        latest_changes, (count,) = materialize_with_counts(
            newer_changes.select(*map(ident, changes.columns)), "true"
        )
        if not count:
            return
    if transaction.is_new:
        transaction.add(latest_changes)
    else:
        transaction.update(latest_changes, key, version_cols)
    transaction.publish()
    compact_full_tiers(store, table)


def preview_merge(
    store: TableStore, table: str, changes: DataFrame, key: str
) -> DataFrame:
    """Return each row's merge action (``insert``, ``update`` or ``unchanged``) and changed columns, without writing.

    Input keys must be unique. If the table is clustered by the key, only files that may contain these keys are read.
    """
    changes = materialize(changes)
    existing_df = store.read_matching(table, changes.select(ident(key))).selectExpr(
        ident(key), "struct(*) AS _stored"
    )
    diff_conditions = {
        name: f"_stored IS NOT NULL AND NOT {ident(name)} <=> _stored.{ident(name)}"
        for name in changes.columns
    }
    changed_cols = names_where(diff_conditions)
    action = f"CASE WHEN _stored IS NULL THEN 'insert' WHEN size({changed_cols}) > 0 THEN 'update' ELSE 'unchanged' END"
    joined_df = changes.join(existing_df, [key], "left")
    return joined_df.selectExpr(
        ident(key), f"{action} AS action", f"{changed_cols} AS changed_columns"
    )


def load_with_lookback(
    source: DataFrame,
    projection: Projection,
    store: TableStore,
    watermark_store: WatermarkStore,
    *,
    key: str,
    cursor: str,
    lookback: timedelta,
) -> LookbackResult:
    """Extract from ``lookback`` before the watermark, and insert the rows whose target ``key`` is not loaded yet.

    This picks up late-arriving rows and rows equal to the watermark without duplicates, so reruns are idempotent.
    Keys must be unique in the source. A table created by this load is clustered by the key, so that
    later runs can skip files that cannot contain their keys.
    """
    table = projection.table
    cursor_field = source.schema[cursor]
    transaction = store.change(table)
    watermark = get_published_watermark(transaction)
    if watermark and watermark.column != cursor:
        watermark = None
    watermark_literal = (
        watermark_to_literal(watermark, cursor_field) if watermark else "NULL"
    )
    if watermark:
        source = source.filter(
            f"{ident(cursor)} >= {watermark_literal} - INTERVAL {lookback.total_seconds():f} SECONDS"
        )

    df = projection.apply(source, keep=[F.expr(f"{ident(cursor)} AS _cursor")])
    if not transaction.is_new:
        df = materialize(df)
        existing_df = transaction.matching(df.select(ident(key)))
        df = df.join(
            existing_df.selectExpr(ident(key), "true AS _known").distinct(),
            [key],
            "left",
        )
    else:
        df = df.selectExpr("*", "CAST(NULL AS BOOLEAN) AS _known")

    observation = Observation()
    is_new = "_known IS NULL"
    watermark_expr = serialize_watermark(
        f"greatest(max(IF({is_new}, _cursor, NULL)), {watermark_literal})", cursor_field
    )
    metric_exprs = (
        "count(*) AS extracted",
        f"count_if({is_new}) AS inserted",
        f"count_if({is_new} AND _cursor <= {watermark_literal}) AS recovered",
        f"{watermark_expr} AS mark",
    )
    inserts = df.observe(observation, *map(F.expr, metric_exprs)).filter(is_new)
    columns = (ident(rule.target_column) for rule in projection.rules)
    transaction.add(inserts.selectExpr(*columns), clustering=ClusteringSpec(key))
    metrics = observation.get
    digest = watermark.rules_digest if watermark else projection.digest
    new_watermark = (
        None
        if metrics["mark"] is None
        else Watermark(cursor, metrics["mark"], None, digest)
    )
    transaction.publish(build_watermark_metadata(new_watermark))

    rows_in_target = store.count(table)
    watermark_store.put(
        table, new_watermark and replace(new_watermark, rows_in_target=rows_in_target)
    )
    compact_full_tiers(store, table)
    return LookbackResult(
        metrics["extracted"],
        metrics["inserted"],
        metrics["recovered"],
        rows_in_target,
        metrics["mark"],
    )
