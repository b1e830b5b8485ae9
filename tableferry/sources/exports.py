"""Read untyped CSV and JSON exports using the column types declared in the source catalog.

Types are never inferred and data is never silently lost: strings are not truncated, and a value that cannot be cast
losslessly to its declared type fails the reading job with an error naming the column.
"""

import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import MigrationError, MissingTableError, UnsupportedSqlError
from tableferry.functions.casts import parse_as_declared_type
from tableferry.functions.sql import ident, literal
from tableferry.operators.conform import cast_columns_to_string
from tableferry.session import run_concurrently
from tableferry.sources.files import read_path, table_names

EXPORT_FORMATS = ("csv", "json")

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, folder: str, table: str, file_format: str) -> None:
    """Write a new export with all columns as strings. In CSV, null is an empty field and an empty string is ``""``."""
    options = (
        _CSV_WRITE_OPTIONS if file_format == "csv" else {"ignoreNullFields": False}
    )
    cast_columns_to_string(df).write.save(
        f"{folder}/{table}.{file_format}", file_format, **options
    )


def read_exports(
    folder: str,
    file_format: str,
    catalog_df: DataFrame,
    db_name: str,
    names: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Read the named exports in a folder (all by default), casting columns to the types in ``catalog_df``."""
    spark = catalog_df.sparkSession
    names = table_names(spark, folder, file_format) if names is None else list(names)
    if not names:
        raise MissingTableError(f"{folder} holds no {file_format} tables")
    types_by_table = {name: {} for name in names}
    columns_df = catalog_df.filter(
        (F.col("db_name") == db_name) & F.col("table_name").isin(names)
    )
    for column in sorted(
        columns_df.select("ordinal", "table_name", "column_name", "data_type").collect()
    ):
        types_by_table[column.table_name][column.column_name] = column.data_type

    def read_export(table: str) -> DataFrame:
        raw_df = _read_as_text(
            spark, f"{folder}/{table}.{file_format}", list(types_by_table[table])
        )
        return cast_to_declared_types(raw_df, table, types_by_table[table])

    return dict(
        zip(
            names,
            run_concurrently(spark, (partial(read_export, name) for name in names)),
        )
    )


def cast_to_declared_types(
    raw_df: DataFrame, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to their declared types, reporting all missing or unsupported types in a single error."""
    select_exprs, errors = [], []
    for name in raw_df.columns:
        if name not in column_types:
            errors.append(f"{table}.{name}: the catalog declares no type")
            continue
        try:
            cast_expr = parse_as_declared_type(ident(name), column_types[name])
        except UnsupportedSqlError as error:
            errors.append(f"{table}.{name}: {error}")
            continue
        # Omit the value from the error message because it may contain PII.
        error_expr = f"raise_error({literal(f'{table}.{name}: a value does not fit the type {column_types[name]}')})"
        select_exprs.append(
            f"coalesce({cast_expr}, IF(trim({ident(name)}) != '', {error_expr}, NULL)) AS {ident(name)}"
        )
    if errors or not select_exprs:
        raise MigrationError(
            "; ".join(errors) or f"the catalog declares no column of {table}"
        )
    return raw_df.selectExpr(*select_exprs)


def _read_as_text(
    spark: SparkSession, path: str, declared_cols: list[str]
) -> DataFrame:
    if path.endswith(".csv"):
        # With the default nullValue, a quoted empty string would also be read as null.
        return read_path(
            spark,
            path,
            mode="FAILFAST",
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
    # JSON may omit null fields, so entire columns can be missing. Discovering the fields present costs an extra scan.
    inferred_cols = read_path(
        spark, path, mode="FAILFAST", primitivesAsString=True
    ).columns
    schema = StructType(
        [
            StructField(name, StringType())
            for name in dict.fromkeys([*declared_cols, *inferred_cols])
        ]
    )
    return read_path(spark, path, mode="FAILFAST", schema=schema)
