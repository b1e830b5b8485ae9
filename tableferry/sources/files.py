"""Read source tables stored as ``NAME.parquet`` (or .orc, .json, .csv) files or folders."""

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MissingTableError
from tableferry.session import run_concurrently
from tableferry.sources.csv_lines import split_large_files
from tableferry.sources.filesystem import list_names

FILE_FORMATS = ("parquet", "orc", "json", "csv")
CSV_MULTILINE_CONF = "spark.tableferry.csv.multiLine"
CSV_MAX_TASK_BYTES_CONF = "spark.tableferry.csv.maxTaskBytes"

# Quotes are escaped by doubling. Unless both escape options are set, the parser treats NUL as an escape and drops it.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_DIALECT_COMPATIBLE_OPTIONS = {"mode", "enforceSchema", "nullValue"}


def read_path(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a table, inferring the format from its extension (Parquet by default) and passing ``options`` to the reader.

    CSV values may contain line breaks. Files larger than ``spark.tableferry.csv.maxTaskBytes`` (16 GiB) are still split
    across tasks, unless ``options`` change the dialect or drop rows. This costs a materialized copy and much more
    compute. If no value contains a line break, set ``spark.tableferry.csv.multiLine`` to false so that Spark splits
    the files natively, without a copy.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    file_format = extension if extension in FILE_FORMATS else "parquet"
    csv_options = {
        **_CSV_DIALECT,
        "multiLine": spark.conf.get(CSV_MULTILINE_CONF, "true"),
    }
    try:
        df = spark.read.load(
            path,
            format=file_format,
            **(csv_options if file_format == "csv" else {}),
            **options,
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(f"{path} does not exist") from None
        raise
    can_split = (
        options.keys() <= _DIALECT_COMPATIBLE_OPTIONS
        and options.get("mode", "").upper() != "DROPMALFORMED"
    )
    if (
        file_format == "csv"
        and csv_options["multiLine"].lower() == "true"
        and can_split
    ):
        max_task_bytes = int(spark.conf.get(CSV_MAX_TASK_BYTES_CONF, str(16 << 30)))
        return split_large_files(df, path, max_task_bytes, _CSV_DIALECT | options)
    return df


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    return read_path(spark, f"{folder}/{name}.{file_format}")


def table_names(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> list[str]:
    suffix = f".{file_format}"
    return [
        entry.removesuffix(suffix)
        for entry in list_names(spark, folder)
        if entry.endswith(suffix)
    ]


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named tables in a folder (all by default), inferring their columns from the files."""
    names = table_names(spark, folder, file_format) if names is None else list(names)
    if not names:
        raise MissingTableError(f"{folder} holds no {file_format} tables")
    dfs = run_concurrently(
        spark, (partial(read_table, spark, folder, name, file_format) for name in names)
    )
    return dict(zip(names, dfs))
