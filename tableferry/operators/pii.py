"""Detect personal and health data (PII/PHI) from column names, sample values or a full scan."""

from pyspark.sql import DataFrame

from tableferry.frames import Tables, aggregate
from tableferry.functions.pii import classify_column_name, classify_value
from tableferry.functions.sql import ident
from tableferry.functions.text import strip_whitespace
from tableferry.operators.profile import SAMPLE_SIZE, column_name_exprs, unpivot_as_text


def _with_pii_matches(columns_df: DataFrame) -> DataFrame:
    samples_expr = f"transform(slice(coalesce(sample_values, array()), 1, {SAMPLE_SIZE}), v -> {strip_whitespace('v')})"
    return columns_df.selectExpr(
        "*",
        f"{classify_column_name('column_name')} AS name_matches",
        f"array_compact(transform({samples_expr}, v -> {classify_value('v')})) AS value_matches",
    )


def flag_columns(columns_df: DataFrame) -> DataFrame:
    """Add a sorted ``pii_categories`` array to rows with a ``column_name`` and ``sample_values``, without a shuffle."""
    categories_expr = (
        "array_sort(array_union(name_matches, value_matches)) AS pii_categories"
    )
    return _with_pii_matches(columns_df).selectExpr(
        "* EXCEPT (name_matches, value_matches)", categories_expr
    )


def find_pii_evidence(columns_df: DataFrame) -> DataFrame:
    """Return one row per column, detection method and detected category, with its match count."""
    name_matches_expr = "transform(name_matches, c -> struct('name' AS method, c AS category, 1 AS match_count))"
    value_matches_expr = (
        "transform(array_distinct(value_matches),"
        " c -> struct('value' AS method, c AS category, size(filter(value_matches, m -> m = c)) AS match_count))"
    )
    evidence_expr = f"inline(concat({name_matches_expr}, {value_matches_expr}))"
    return _with_pii_matches(columns_df).selectExpr(
        "* EXCEPT (name_matches, value_matches)", evidence_expr
    )


def sensitive_tables(flagged_df: DataFrame) -> DataFrame:
    """Summarize the output of ``flag_columns`` per table, keeping only tables with flagged columns."""
    pii_condition = "size(pii_categories) > 0"
    tables_df = aggregate(
        flagged_df,
        ["db_name", "table_name"],
        "count(*) AS column_count",
        f"count_if({pii_condition}) AS flagged_count",
        f"sort_array(collect_list(IF({pii_condition}, struct(ordinal, column_id, column_name), NULL))).column_name"
        " AS flagged_columns",
        "array_join(array_sort(array_distinct(flatten(collect_set(pii_categories)))), ',') AS categories",
    )
    return tables_df.filter("flagged_count > 0")


def scan_values(tables: Tables) -> DataFrame:
    """Scan all values of all string columns for PII. Only matching values are shuffled, and none are returned."""
    string_tables = {
        table: df.selectExpr(
            *(ident(name) for name, dtype in df.dtypes if dtype.startswith("string"))
        )
        for table, df in tables.items()
    }
    values_df = unpivot_as_text(string_tables).filter("value_text IS NOT NULL")
    values_df = values_df.selectExpr(
        "column_no", f"{strip_whitespace('value_text')} AS value"
    )
    values_df = values_df.selectExpr("*", f"{classify_value('value')} AS category")
    value_counts_df = aggregate(
        values_df,
        ["column_no", "category", "IF(category IS NULL, NULL, value)"],
        "count(*) AS row_count",
    )
    totals_df = aggregate(
        value_counts_df,
        ["column_no", "category"],
        "sum(row_count) AS matching_rows",
        "count(*) AS matching_values",
    )
    totals_df = totals_df.selectExpr(
        "*", "sum(matching_rows) OVER (PARTITION BY column_no) AS scanned_rows"
    )
    return totals_df.filter("category IS NOT NULL").selectExpr(
        *column_name_exprs(string_tables), "* EXCEPT (column_no)"
    )
