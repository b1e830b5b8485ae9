"""Deduplication and row numbering that scale to skewed keys and large groups."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident
from tableferry.session import checkpoint, new_scratch_path


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Each task shuffles at most one row per key."""
    value_cols = ", ".join(ident(name) for name in df.columns if name not in keys)
    latest_expr = f"max_by(struct({value_cols}), struct({', '.join(map(ident, order))})) AS _latest"
    latest_df = aggregate(df, list(map(ident, keys)), latest_expr)
    return latest_df.selectExpr(
        *(
            ident(name) if name in keys else f"_latest.{ident(name)}"
            for name in df.columns
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group of ``keys``. Materialize ``df`` first if it is expensive to compute.

    Rows are range-partitioned and sorted, so a large group spans many tasks. Each partition is numbered locally,
    then offset by the group's row count in earlier partitions. Without keys, all rows form one group.
    """
    sort_cols = [ident(column) for column in (*keys, *order)]
    partitioned_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _place",
    )
    partitioned_df = checkpoint(partitioned_df.selectExpr("*", *id_exprs))
    partition_stats_df = aggregate(
        partitioned_df,
        [*map(ident, keys), "_range"],
        "count(*) AS _rows",
        "min(_place) AS _first",
    )
    partition_clause = f"PARTITION BY {', '.join(map(ident, keys))}" if keys else ""
    preceding_rows_expr = (
        f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _rows"
    )
    offsets_df = partition_stats_df.selectExpr(
        *map(ident, keys), "_range", f"{preceding_rows_expr} + 1 - _first AS _shift"
    )
    joined_df = lookup_join(partitioned_df, offsets_df, [*keys, "_range"])
    return joined_df.selectExpr(
        *map(ident, df.columns), f"_place + _shift AS {ident(name)}"
    )


def split_into_passes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_pass: int
) -> list[DataFrame]:
    """Split ``df`` into passes for sequential processing, each with the next ``rows_per_pass`` rows of every group.

    Multiple passes are written to separate Parquet partitions, so each pass scans only its own rows.
    """
    max_group_size = (
        aggregate(df, list(map(ident, keys)), "count(*) AS _rows")
        .selectExpr("max(_rows)")
        .first()[0]
    )
    if (num_passes := math.ceil((max_group_size or 0) / rows_per_pass)) <= 1:
        return [df]
    scratch_path = new_scratch_path(df.sparkSession, "passes")
    numbered_df = number_rows(df, keys, order, "_position")
    numbered_df.selectExpr(
        "*", f"(_position - 1) DIV {rows_per_pass} AS pass"
    ).write.parquet(scratch_path, partitionBy="pass")
    return [
        df.sparkSession.read.schema(df.schema).parquet(f"{scratch_path}/pass={n}")
        for n in range(num_passes)
    ]
