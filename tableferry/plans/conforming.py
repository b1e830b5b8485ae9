"""Restore the column types of a table that was loaded as strings."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tableferry.functions.sql import literal
from tableferry.operators.conform import parse_text_columns
from tableferry.sources.store import TableStore


def retype_table(
    raw_df: DataFrame,
    parsers: Mapping[str, Callable[[str], str]],
    store: TableStore,
    table: str,
) -> DataFrame:
    """Write the rows that parse to ``table`` and the rest, with their original strings, to a quarantine table.

    Failure counts per column are also written. Returns all rows as read back, with their ``failed_columns``.
    """
    parsed_df = parse_text_columns(raw_df, parsers)
    outputs = {
        table: parsed_df.filter("size(failed_columns) = 0").drop(
            "original", "failed_columns"
        ),
        f"{table}_quarantine": parsed_df.filter("size(failed_columns) > 0"),
    }
    valid_df, quarantined_df = store.replace_all(outputs).values()
    counts = ", ".join(
        f"{name}, count_if(array_contains(failed_columns, {name}))"
        for name in map(literal, parsers)
    )
    failures_df = quarantined_df.selectExpr(f"map({counts}) AS counts")
    store.replace(
        f"{table}_failures",
        failures_df.selectExpr("explode(counts) AS (column_name, failures)"),
    )
    return quarantined_df.drop("original").unionByName(
        valid_df.selectExpr("*", "array() AS failed_columns")
    )
