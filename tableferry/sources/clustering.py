"""Range clustering on a single column, and file pruning based on min/max statistics.

Each clustered directory stores a small index of per-file min and max values alongside its data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tableferry.frames import aggregate
from tableferry.functions.sql import ident, literal
from tableferry.session import materialize

# Spark ignores names that start with an underscore when reading the data.
_RANGE_INDEX_PATH = "_index/ranges"


class ClusteringSpec(NamedTuple):
    column: str
    rows_per_file: int = 1_000_000


def write_clustered(
    df: DataFrame, root: str, subdir: str, clustering: ClusteringSpec
) -> None:
    """Write range-partitioned Parquet files and their min/max index. A skewed value can span multiple files.

    The input is materialized first, because range partitioning would otherwise compute it twice.
    """
    column = ident(clustering.column)
    path = f"{root}/{subdir}"
    df_with_id = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    sorted_df = (
        df_with_id.repartitionByRange(column, "_serial")
        .sortWithinPartitions(column)
        .drop("_serial")
    )
    sorted_df.write.option("maxRecordsPerFile", clustering.rows_per_file).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    values_df = written_df.selectExpr(
        f"concat({literal(subdir)}, '/', _metadata.file_name) AS file",
        f"{column} AS value",
    )
    aggregate(
        values_df, ["file"], "min(value) AS low", "max(value) AS high"
    ).write.parquet(f"{path}/{_RANGE_INDEX_PATH}")


def read_file_ranges(
    spark: SparkSession, root: str, subdirs: Sequence[str], data_type: DataType
) -> DataFrame:
    """Read the indexes of ``subdirs``: each ``file``, relative to ``root``, with its ``low`` and ``high`` bounds."""
    schema = (
        StructType().add("file", "string").add("low", data_type).add("high", data_type)
    )
    return spark.read.schema(schema).parquet(
        *(f"{root}/{subdir}/{_RANGE_INDEX_PATH}" for subdir in subdirs)
    )


def prune_files_by_range(ranges_df: DataFrame, values_df: DataFrame) -> list[str]:
    """Return the files whose range contains at least one value from the single-column ``values_df``.

    Values are bucketed by binary search over the files' lower bounds, and only each bucket's min and max are kept.
    This reduces any number of values to roughly one row per file before the shuffle.
    """
    data_type = ranges_df.schema["low"].dataType.simpleString()
    lower_bounds_df = ranges_df.selectExpr(
        "CAST(sort_array(collect_set(low)) AS ARRAY<STRING>) AS lows"
    )
    num_bounds, bounds_json = lower_bounds_df.selectExpr(
        "size(lows)", "to_json(lows)"
    ).first()
    bounds_expr = f"CAST(from_json({literal(bounds_json)}, 'ARRAY<STRING>') AS ARRAY<{data_type}>)"
    step_sizes = ", ".join(
        str(1 << bit) for bit in range(num_bounds.bit_length(), -1, -1)
    )
    bucket_expr = f"aggregate(array({step_sizes}), 0, (n, step) -> IF(get({bounds_expr}, n + step - 1) <= value, n + step, n)) AS slot"
    non_null_df = values_df.toDF("value").filter("value IS NOT NULL")
    bucket_ranges_df = aggregate(
        non_null_df, [bucket_expr], "min(value) AS first", "max(value) AS place"
    )
    # Among buckets whose max is >= a file's lower bound, the smallest min determines whether the file overlaps.
    events_df = ranges_df.withColumnRenamed("low", "place").unionByName(
        bucket_ranges_df, allowMissingColumns=True
    )
    nearest_df = events_df.selectExpr(
        "*",
        "min(first) OVER (PARTITION BY place IS NULL ORDER BY place DESC) AS nearest",
    )
    return sorted(
        row.file
        for row in nearest_df.filter("nearest <= high").select("file").collect()
    )
