"""Cast table columns to strings, from strings, and to types declared in other SQL dialects."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tableferry.functions.casts import (
    normalize_type_name,
    cast_to_declared_type,
    target_type,
    type_size,
)
from tableferry.functions.sql import ident, names_where, evaluate_once
from tableferry.functions.text import as_text


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Losslessly cast every column to string for an untyped target. Timestamps are formatted as ISO 8601."""
    return df.selectExpr(
        *(
            f"{as_text(ident(field.name), field.dataType, 'T')} AS {ident(field.name)}"
            for field in df.schema
        )
    )


def conform_types(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Build each output column from ``(source column, dialect type name)``, and count ``failed_casts`` per row.

    A type name without a safe equivalent is rejected before any row is read.
    """
    select_exprs, failure_flags = [], []
    for name, (source, declared_type) in columns.items():
        cast_expr = cast_to_declared_type(
            ident(source), declared_type, df.schema[source].dataType
        )
        select_exprs.append(f"{cast_expr} AS {ident(name)}")
        failure_flags.append(
            f"CAST({cast_expr} IS NULL AND {ident(source)} IS NOT NULL AS INT)"
        )
    return df.selectExpr(*select_exprs, f"{' + '.join(failure_flags)} AS failed_casts")


def parse_text_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Parse string columns into typed columns. Blanks become null; other unparseable values count as failures.

    Adds the array ``failed_columns`` and the struct ``original``, which holds the input row.
    """
    field_exprs = ", ".join(
        (
            f"{parsers[name](f'trim({ident(name)})')} AS {ident(name)}"
            if name in parsers
            else ident(name)
        )
        for name in df.columns
    )
    parsed = df.selectExpr(
        f"{evaluate_once(f'struct({field_exprs})')} AS _typed", "struct(*) AS original"
    )
    parsed = parsed.selectExpr("_typed.*", "original")
    failed_expr = names_where(
        {
            name: f"{ident(name)} IS NULL AND trim(original.{ident(name)}) != ''"
            for name in parsers
        }
    )
    return parsed.selectExpr("*", f"{failed_expr} AS failed_columns")


def resolve_type_names(catalog: DataFrame) -> DataFrame:
    """Add the ``resolved_type`` and ``type_size`` of each declared ``data_type``."""
    normalized = catalog.selectExpr(
        "*", f"{normalize_type_name('data_type')} AS bare_name"
    )
    resolved = normalized.selectExpr(
        "* EXCEPT (bare_name)", f"{target_type('bare_name')} AS resolved_type"
    )
    return resolved.selectExpr(
        "*", f"{type_size('data_type', 'resolved_type')} AS type_size"
    )
