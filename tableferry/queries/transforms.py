"""Table transformations: stored mapping rules, code lookups, regex rewrites and type conversions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import local_frame
from tableferry.functions.casts import parse_date, parse_integer, parse_timestamp
from tableferry.functions.sql import string_array
from tableferry.functions.text import (
    as_text,
    normalize_code,
    decode,
    replace_full_match,
)
from tableferry.operators import conform, review
from tableferry.operators.preview import nulled_formats, preview_rules
from tableferry.operators.rules import bind_rules, collect_rules
from tableferry.plans.conforming import retype_table
from tableferry.queries.hospital import (
    CORE_DB_NAME,
    CORE_TABLES,
    PAYMENT_LABELS,
    read_core_tables,
    read_with_review,
)
from tableferry.sources.files import read_table
from tableferry.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# A letter and two digits, zero or more separators, then one to three digits.
DIAGNOSIS_CODE_PATTERN = r"([A-Z][0-9]{2})[-.,\x20]*([0-9]{1,3})"

ORDER_TYPES = {
    "order_id": ("o_orderkey", "INT8"),
    "customer_ref": ("o_custkey", "VARCHAR2(20)"),
    "total_price": ("o_totalprice", "NUMERIC(10,2)"),
    "short_price": ("o_totalprice", "NUMBER(6,1)"),
    "whole_price": ("o_totalprice", "MEDIUMINT"),
    "order_date": ("o_orderdate", "DATE"),
    "ordered_at": ("o_orderdate", "DATETIME2"),
    "priority_code": ("o_orderpriority", "NVARCHAR(5)"),
}
WAREHOUSE_PARSERS = {
    "patient_id": parse_integer,
    "date_of_birth": parse_date,
    "admission_datetime": parse_timestamp,
    "discharge_datetime": parse_timestamp,
    "created_ts": parse_timestamp,
    "updated_at": parse_timestamp,
}


def apply_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored, reviewed rules to the patients, returning one string value per patient and rule."""
    table = "patient_records"
    patients, proposals, decisions = read_with_review(spark, data_dir, table)
    rules = collect_rules(
        review.apply_reviews(proposals, decisions), CORE_DB_NAME, [table]
    ).get(table, [])
    projection = bind_rules(table, patients, rules, allow_repeated_targets=True)
    for rule in projection.skipped:
        logger.warning("%s is skipped: it lacks a target or an expression", rule)
    if not projection.rules:
        return local_frame(
            spark,
            [],
            "pat_id BIGINT, prompt_id STRING, target_column STRING, value_text STRING",
        )

    rule_columns = [f"rule_{i}" for i in range(len(projection.rules))]
    with projection.naming_failures(patients):
        results = projection.apply(patients, rule_columns, keep=[F.col("pat_id")])
        results = (
            Workspace.scratch(spark, "stored-rules").store().replace(table, results)
        )
    string_exprs = ", ".join(
        as_text(name, results.schema[name].dataType) for name in rule_columns
    )
    exploded_df = results.selectExpr(
        "pat_id", f"array({string_exprs}) AS texts"
    ).selectExpr("pat_id", "posexplode_outer(texts)")
    return exploded_df.selectExpr(
        "pat_id",
        f"{string_array(rule.prompt_id for rule in projection.rules)}[pos] AS prompt_id",
        f"{string_array(rule.target_column for rule in projection.rules)}[pos] AS target_column",
        "col AS value_text",
    )


def preview_proposed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the unreviewed core rules on all rows to show which would null out, introduce or merge values."""
    source = read_core_tables(spark, data_dir, "mapping_proposals")
    proposed_rules = collect_rules(
        source.pop("mapping_proposals"), CORE_DB_NAME, CORE_TABLES
    )
    return preview_rules(source, proposed_rules)


def formats_nulled_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value formats that the unreviewed core rules would null out, to help reviewers find the cause."""
    source = read_core_tables(spark, data_dir, "mapping_proposals")
    proposed_rules = collect_rules(
        source.pop("mapping_proposals"), CORE_DB_NAME, CORE_TABLES
    )
    return nulled_formats(source, proposed_rules)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map payment codes to labels, with one column per fallback for unmapped codes: null, the code or UNKNOWN."""
    fallbacks = {
        "label_or_null": "NULL",
        "label_or_code": "pmt_st_cd",
        "label_or_unknown": "'UNKNOWN'",
    }
    label_exprs = (
        f"{decode('pmt_st_cd', PAYMENT_LABELS, fallback)} AS {name}"
        for name, fallback in fallbacks.items()
    )
    return read_table(spark, data_dir, "enc_log").selectExpr(
        "enc_id", "pmt_st_cd", *label_exprs
    )


def regex_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dot in malformed diagnosis codes. Values that do not match the pattern are kept, not nulled."""
    normalized_expr = normalize_code("dx_cd")
    repaired_expr = replace_full_match(normalized_expr, DIAGNOSIS_CODE_PATTERN, "$1.$2")
    diagnoses = read_table(spark, data_dir, "dx_codes").selectExpr(
        "dx_id", "dx_cd", f"{repaired_expr} AS diagnosis_code"
    )
    return diagnoses.selectExpr(
        "*", f"NOT (diagnosis_code <=> {normalized_expr}) AS was_rewritten"
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order columns to types declared in other SQL dialects, and count the failed casts."""
    return conform.conform_types(read_table(spark, data_dir, "orders"), ORDER_TYPES)


def conform_warehouse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the warehouse patients' string columns into typed columns, and quarantine rows that fail to parse."""
    patients = read_table(spark, data_dir, "wh_patients")
    typed_df = retype_table(
        patients,
        WAREHOUSE_PARSERS,
        Workspace.scratch(spark, "retype").store(),
        "patients",
    )
    return typed_df.selectExpr(
        *WAREHOUSE_PARSERS, "array_join(failed_columns, ',') AS failed_columns"
    )


def resolve_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target type of each catalog column, or null if it must be mapped manually."""
    catalog = read_table(spark, data_dir, "source_catalog")
    return conform.resolve_type_names(catalog.select("column_id", "data_type"))
