"""Small DataFrame helpers shared by all operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.errors import MissingTableError
from tableferry.functions.sql import ident
from tableferry.session import materialize, run_concurrently

T = TypeVar("T")
Tables = Mapping[str, DataFrame]

TABLES_PER_PLAN = 8


def get_spark_session(tables: Tables) -> SparkSession:
    if not tables:
        raise MissingTableError("the source has no tables")
    return next(iter(tables.values())).sparkSession


def aggregate(df: DataFrame, group_keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions, as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, group_keys)).agg(*map(F.expr, agg_exprs))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which must have at most one row per join key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed partitions
    across tasks. Skew handling requires both sides to come directly from a shuffle, which is not the case when the
    lookup table was just grouped by the same keys. Joining on a struct of the keys forces that shuffle.
    The join is null-safe.
    """
    key_expr = f"struct({', '.join(map(ident, join_keys))})"
    keyed_lookup_df = lookup_df.selectExpr(
        f"{key_expr} AS _key",
        *(ident(name) for name in lookup_df.columns if name not in join_keys),
    )
    return rows.join(keyed_lookup_df, F.expr(f"{key_expr} = _key"), how).drop("_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name in a balanced tree, keeping the query plan shallow for hundreds of tables."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def query_tables_in_batches(
    spark: SparkSession,
    tables: Mapping[str, T],
    query: Callable[[dict[str, T]], DataFrame],
) -> DataFrame:
    """Run a per-table ``query`` in batches, since one query over hundreds of tables takes longer to plan than to run."""
    if len(tables) <= TABLES_PER_PLAN:
        return query(dict(tables))

    def run_batch(batch: Iterable[tuple[str, T]]) -> DataFrame:
        return materialize(query(dict(batch)))

    return union_all(
        run_concurrently(
            spark,
            (
                partial(run_batch, batch)
                for batch in batched(tables.items(), TABLES_PER_PLAN)
            ),
        )
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, such as rules or load results. Reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
