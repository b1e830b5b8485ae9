"""The hospital group's core database: its tables, keys, relationships and approved rules."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.text import decode, flag_to_boolean
from tableferry.operators.keys import Link
from tableferry.operators.review import apply_reviews, filter_decisions_for_proposals
from tableferry.operators.rules import Rule, RuleSet
from tableferry.session import materialize
from tableferry.sources.files import read_tables

CORE_DB_NAME = "core"
ENCOUNTERS_TABLE = "enc_log"

PRIMARY_KEY_COLUMNS = {
    "dept_master": ["dept_id"],
    "prv_tbl": ["prv_id"],
    "patient_records": ["pat_id"],
    "enc_log": ["enc_id"],
    "dx_codes": ["dx_id"],
}
CORE_TABLES = list(PRIMARY_KEY_COLUMNS)

RELATIONSHIPS = [
    Link.between("prv_tbl.dept_id", "dept_master.dept_id"),
    Link.between("enc_log.pat_id", "patient_records.pat_id"),
    Link.between("enc_log.prv_id", "prv_tbl.prv_id"),
    Link.between("dx_codes.enc_id", "enc_log.enc_id"),
]
LOAD_ORDER = ["dept_master", "patient_records", "prv_tbl", "enc_log", "dx_codes"]

SEX_LABELS = {"M": "MALE", "F": "FEMALE", "U": "UNKNOWN"}
PAYMENT_LABELS = {"P": "Paid", "U": "Unpaid", "W": "Waived", "R": "Refunded"}

# Approved rules as (source column, target column, expression), in target column order.
RULES = {
    "dept_master": [
        Rule("dept_id", "dept_id", "CAST(dept_id AS BIGINT)"),
        Rule("dept_nm", "department_name", "TRIM(dept_nm)"),
        Rule("dept_loc", "dept_location", "TRIM(dept_loc)"),
        Rule("active_flg", "is_active", flag_to_boolean("active_flg")),
    ],
    "prv_tbl": [
        Rule("prv_id", "provider_id", "CAST(prv_id AS BIGINT)"),
        Rule("prv_nm", "provider_name", "TRIM(prv_nm)"),
        Rule("prv_typ_cd", "provider_type_code", "prv_typ_cd"),
        Rule("dept_id", "dept_id", "CAST(dept_id AS BIGINT)"),
        Rule("npi_num", "npi_number", "CAST(TRIM(npi_num) AS VARCHAR(10))"),
    ],
    "patient_records": [
        Rule("pat_id", "patient_id", "CAST(pat_id AS BIGINT)"),
        Rule("pat_st_cd", "patient_status_code", "UPPER(TRIM(pat_st_cd))"),
        Rule("fst_nm", "first_name", "TRIM(fst_nm)"),
        Rule("lst_nm", "last_name", "TRIM(lst_nm)"),
        Rule("dob", "date_of_birth", "CAST(dob AS DATE)"),
        Rule("sex_cd", "sex_code", decode("sex_cd", SEX_LABELS)),
        Rule("admit_dt", "admission_datetime", "CAST(admit_dt AS DATETIME)"),
        Rule("discharge_dt", "discharge_datetime", "CAST(discharge_dt AS DATETIME)"),
        Rule("created_ts", "created_ts", "CAST(created_ts AS DATETIME)"),
        Rule("updated_ts", "updated_at", "CAST(updated_ts AS DATETIME)"),
    ],
    "enc_log": [
        Rule("enc_id", "encounter_id", "CAST(enc_id AS BIGINT)"),
        Rule("pat_id", "patient_id", "CAST(pat_id AS BIGINT)"),
        Rule("prv_id", "provider_id", "CAST(prv_id AS BIGINT)"),
        Rule("enc_typ_cd", "encounter_type_code", "UPPER(TRIM(enc_typ_cd))"),
        Rule("enc_dt", "encounter_datetime", "CAST(enc_dt AS DATETIME)"),
        Rule("bill_amt", "bill_amount", "CAST(bill_amt AS DECIMAL(10,2))"),
        Rule("pmt_st_cd", "payment_status_code", "UPPER(TRIM(pmt_st_cd))"),
        Rule("notes_txt", "notes", "TRIM(notes_txt)"),
    ],
    "dx_codes": [
        Rule("dx_id", "dx_id", "CAST(dx_id AS BIGINT)"),
        Rule("enc_id", "encounter_id", "enc_id"),
        Rule("dx_cd", "diagnosis_code", "UPPER(TRIM(dx_cd))"),
        Rule("dx_desc", "dx_description", "TRIM(dx_desc)"),
        Rule("primary_flg", "is_primary_diagnosis", flag_to_boolean("primary_flg")),
    ],
}
RULE_SET = RuleSet(RULES)


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, table_names).values())


def read_core_tables(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, [*CORE_TABLES, *extra_tables])


def read_mappings(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    """Return all proposals with review decisions applied, followed by any extra tables."""
    proposals, decisions, *extra_dfs = read(
        spark, data_dir, "mapping_proposals", "review_decisions", *extra_tables
    )
    return [apply_reviews(proposals, decisions), *extra_dfs]


def read_with_review(spark: SparkSession, data_dir: str, table: str) -> list[DataFrame]:
    """Return a core table, its mapping proposals and their review decisions."""
    df, proposals, decisions = read(
        spark, data_dir, table, "mapping_proposals", "review_decisions"
    )
    table_proposals = materialize(
        proposals.filter(
            (proposals.db_name == CORE_DB_NAME) & (proposals.source_table == table)
        )
    )
    return [
        df,
        table_proposals,
        filter_decisions_for_proposals(table_proposals, decisions),
    ]
