"""Shared SQL fragments for the DuckDB reference queries."""

from collections.abc import Iterable, Mapping

from tableferry.functions.pii import NAME_PATTERNS, VALUE_PATTERNS
from tableferry.queries.hospital import RULES

CORE_COLUMNS = {
    table: [rule.source_column for rule in rules] for table, rules in RULES.items()
}
PATIENT_COLUMN_PAIRS = [
    (rule.source_column, rule.target_column) for rule in RULES["patient_records"]
]

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_TIMESTAMP_COLUMNS = {"admit_dt", "discharge_dt", "created_ts", "updated_ts", "enc_dt"}


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def is_non_blank(expr: str) -> str:
    return f"regexp_matches({expr}::VARCHAR, '[^{_WHITESPACE_CHARS}]')"


def rate(numerator: str, denominator: str) -> str:
    return f"coalesce(floor(({numerator}) * 10000 / nullif({denominator}, 0) + 0.5) / 10000, 0)"


def text(column: str, separator: str = " ") -> str:
    if column not in _TIMESTAMP_COLUMNS:
        return f"{column}::VARCHAR"
    return (
        f"replace(strftime({column}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '.000000', '')"
    )


def unpivot_columns(columns_by_table: Mapping[str, Iterable[str]]) -> str:
    return union(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {text(column)} AS value_text FROM {table}"
        for table, columns in columns_by_table.items()
        for column in columns
    )


def aggregate_per_column(tables: Iterable[str], **agg_exprs: str) -> str:
    """Build SQL returning one row of aggregates per column, for any schema. ``#`` is the column placeholder."""
    struct_fields = ", ".join(
        f"'{name}': {expr.replace('#', 'COLUMNS(*)')}"
        for name, expr in agg_exprs.items()
    )
    return union(
        f"""SELECT '{table}' AS table_name, column_name, ordinal, unnest(figures)
        FROM (UNPIVOT (SELECT {{{struct_fields}}} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE figures)
        JOIN (SELECT name AS column_name, (cid + 1)::INT AS ordinal FROM pragma_table_info('{table}'))
        USING (column_name)""" for table in tables
    )


def _matches_pattern(expr: str, pattern: str) -> str:
    """Build a case-insensitive regex match with explicit Unicode classes, as DuckDB's shorthands are ASCII-only."""
    pattern = (
        pattern.replace(r"\d", r"\p{Nd}")
        .replace(r"\s", _WHITESPACE_CHARS)
        .replace(r"\b", r"(^|$|[^\pL\pM\p{Nd}_])")
    )
    return f"regexp_matches({expr}, '{pattern}', 'i')"


def classify_value(expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN {_matches_pattern(expr, pattern)} THEN '{category or ''}'"
        for category, pattern in VALUE_PATTERNS
    )
    return f"nullif(CASE {when_clauses} END, '')"


def select_evidence(catalog_table: str, key_columns: str) -> str:
    name_queries = (
        f"SELECT {key_columns}, 'name', '{category}', 1 FROM {catalog_table} WHERE {_matches_pattern('column_name', pattern)}"
        for category, pattern in NAME_PATTERNS.items()
    )
    value_query = f"""SELECT {key_columns}, 'value' AS method, {classify_value(strip("v"))} AS category,
               count(*)::INT AS match_count
        FROM (SELECT {key_columns}, unnest(sample_values[1:10]) AS v FROM {catalog_table}) WHERE category IS NOT NULL GROUP BY ALL"""
    return union([value_query, *name_queries])


EVIDENCE_CTE = f"evidence AS ({select_evidence('source_catalog', 'column_id')})"

_OVERRIDE_COLUMNS = ("target_column", "transformation_rule", "null_handling")
_EFFECTIVE_VALUES = ", ".join(
    f"coalesce(last_value(if(decision = 'override', nullif({strip('d.' + name)}, ''), NULL) IGNORE NULLS) OVER so_far,"
    f" p.{name}) AS {name}"
    for name in _OVERRIDE_COLUMNS
)
REVIEW_STEPS_CTE = f"""steps AS (
    SELECT decision_id, prompt_id, (row_number() OVER so_far)::INT AS revision_no, decision,
           {strip("override_note")} AS override_note, {_EFFECTIVE_VALUES}, reviewed_at,
           lead(reviewed_at) OVER so_far AS superseded_at
    FROM review_decisions d JOIN mapping_proposals p USING (prompt_id) WHERE {is_non_blank("d.override_note")}
    WINDOW so_far AS (PARTITION BY prompt_id ORDER BY decision_id))"""

MAPPINGS_CTE = f"""{REVIEW_STEPS_CTE},
mappings AS (
    SELECT p.* REPLACE ({", ".join(f"coalesce(s.{name}, p.{name}) AS {name}" for name in _OVERRIDE_COLUMNS)}),
           p.transformation_rule AS proposed_rule,
           if(p.target_column != '' AND p.target_column != s.target_column, p.target_column, NULL)
               AS original_target_column,
           s.decision_id IS NOT NULL AS human_reviewed, s.decision_id AS last_decision_id,
           s.decision AS review_decision, s.override_note, s.reviewed_at,
           coalesce(s.revision_no, 0)::BIGINT AS decision_count, greatest(decision_count - 1, 0) AS revision_count,
           p.prompt_id IN (SELECT prompt_id FROM steps WHERE decision = 'override') AS overridden,
           p.confidence < 0.8::DOUBLE AND NOT human_reviewed AS is_pending
    FROM mapping_proposals p LEFT JOIN steps s ON s.prompt_id = p.prompt_id AND s.superseded_at IS NULL),
newest AS (
    FROM mappings QUALIFY row_number()
        OVER (PARTITION BY db_name, source_table, source_column ORDER BY generated_at DESC, prompt_id DESC) = 1)"""

ENCOUNTER_COLUMNS = """enc_id AS encounter_id, pat_id AS patient_id, prv_id AS provider_id,
    upper(trim(enc_typ_cd, ' ')) AS encounter_type_code, enc_dt AS encounter_datetime, bill_amt AS bill_amount,
    upper(trim(pmt_st_cd, ' ')) AS payment_status_code, trim(notes_txt, ' ') AS notes"""

INITIAL_LOAD_CTE = """first_load (table_name, load_position, n, cursor_column, mark) AS (
    SELECT 'dept_master', 1, count(*), NULL, NULL FROM dept_master
    UNION ALL SELECT 'patient_records', 2, count(*), 'updated_ts', max(updated_ts) FROM patient_records
    UNION ALL SELECT 'prv_tbl', 3, count(*), NULL, NULL FROM prv_tbl
    UNION ALL SELECT 'enc_log', 4, count(*), 'enc_dt', max(enc_dt) FROM enc_log
    UNION ALL SELECT 'dx_codes', 5, count(*), NULL, NULL FROM dx_codes)"""

# Each run's input encounters, its starting high-water mark, and the rows it loads as a result.
ENCOUNTER_RUNS_CTE = """seen AS (
    SELECT 0 AS run_no, * FROM enc_log
    UNION ALL BY NAME
    SELECT (dense_rank() OVER (ORDER BY batch_no))::INT AS run_no, * FROM enc_changes
    QUALIFY row_number() OVER (PARTITION BY batch_no, enc_id ORDER BY change_id DESC) = 1),
runs AS (
    SELECT run_no, (SELECT max(enc_dt) FROM seen WHERE seen.run_no < r.run_no) AS mark
    FROM (SELECT run_no FROM seen UNION SELECT 0) r),
loaded AS (SELECT seen.* FROM seen JOIN runs USING (run_no) WHERE mark IS NULL OR enc_dt > mark)"""


def to_json_string(expr: str) -> str:
    escape_expr = r"""CASE
        WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) BETWEEN 32 AND 126 THEN c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn_fr'[unicode(c) - 7]
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END"""
    escaped_chars = (
        f"list_transform(regexp_extract_all({expr}, '(?s).'), lambda c: {escape_expr})"
    )
    return f"""if({expr} IS NULL, 'null', concat('"', array_to_string({escaped_chars}, ''), '"'))"""


HASHED_LOG_CTE = f"""hashed AS (
    SELECT *, entry_hash IS DISTINCT FROM sha256(concat(
        '{{"detail": ', {to_json_string("detail")}, ', "entry_id": ', coalesce(entry_id::VARCHAR, 'null'),
        ', "node": ', {to_json_string("node")}, ', "payload": ' || payload, ', "prev_hash": ', {to_json_string("prev_hash")},
        ', "status": ', {to_json_string("status")}, ', "timestamp": ', {to_json_string("logged_at")}, '}}', prev_hash))
        AS altered
    FROM audit_log)"""
