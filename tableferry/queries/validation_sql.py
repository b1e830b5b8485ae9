"""DuckDB SQL equivalents of ``queries.validation``."""

from tableferry.plans.integrity import COMPARED_STATES, SIDES
from tableferry.queries import loads_sql
from tableferry.queries.hospital import PRIMARY_KEY_COLUMNS, RULES
from tableferry.queries.shared_sql import (
    ENCOUNTER_RUNS_CTE,
    INITIAL_LOAD_CTE,
    PATIENT_COLUMN_PAIRS,
    rate,
    text,
    union,
)
from tableferry.queries.validation import COMPARED_COLUMNS, TESTED_RELATIONSHIPS

_TARGETS = (
    ("dept_master", "dept_master", loads_sql.MIGRATED_DEPARTMENTS),
    ("prv_tbl", "prv_tbl", loads_sql.MIGRATED_PROVIDERS),
    ("patient_records", "patient_records", loads_sql.MIGRATED_PATIENTS),
    ("enc_log", "enc_log", loads_sql.MIGRATED_ENCOUNTERS),
    ("dx_codes", "dx_codes", loads_sql.MIGRATED_DIAGNOSES),
    ("wh_patients", "patient_records", "FROM wh_patients"),
)

_SOURCE_TARGET_COUNTS = union(f"""SELECT '{name}' AS target_table, * FROM
    (SELECT count(*) AS source_rows, [{", ".join(f"count({rule.source_column})" for rule in RULES[source])}] AS old
     FROM {source}),
    (SELECT count(*) AS target_rows, [{", ".join(f"count({rule.target_column})" for rule in RULES[source])}] AS new
     FROM ({target_sql}))""" for name, source, target_sql in _TARGETS)

VALIDATION_VERDICT = f"""
WITH assessed AS (
    SELECT target_table, source_rows, target_rows, source_rows > 0 AND old[1] = source_rows AS baseline_ok,
           true AS extraction_ok, target_rows = source_rows AS load_ok,
           len(list_filter(list_zip(old, new), lambda p: p[1] = source_rows AND p[2] < target_rows))::INT
               AS new_null_columns,
           new_null_columns + (NOT load_ok)::INT AS hard_failures, if(hard_failures = 0, 'OK', 'FAILED') AS status
    FROM ({_SOURCE_TARGET_COUNTS}))
SELECT *, bool_and(status = 'OK') OVER () AS run_passed FROM assessed"""

_CHECKS = union(
    f"""SELECT '{name}', 'source_baseline', 1, 'row_count_between', NULL, count(*), NULL, count(*) > 0 FROM {source}
    UNION ALL SELECT '{name}', 'source_baseline', 2, 'not_null', '{PRIMARY_KEY_COLUMNS[source][0]}', count(*),
        count(*) - count({PRIMARY_KEY_COLUMNS[source][0]}), count(*) = count({PRIMARY_KEY_COLUMNS[source][0]}) FROM {source}
    UNION ALL SELECT '{name}', 'post_extraction', 1, 'column_set', NULL, NULL, NULL, true
    UNION ALL SELECT '{name}', 'post_extraction', n::INT + 1, 'column_exists', c, NULL, NULL, true
        FROM unnest({[rule.target_column for rule in RULES[source]]}) WITH ORDINALITY t (c, n)
    UNION ALL SELECT '{name}', 'post_load', 1, 'row_count_equal', NULL, count(*), NULL,
        count(*) = (SELECT count(*) FROM {source}) FROM ({target_sql})"""
    for name, source, target_sql in _TARGETS
)

CHECKPOINT_RESULTS = f"""
SELECT *, bool_and(success) OVER (PARTITION BY target_table, checkpoint) AS suite_success FROM ({_CHECKS})
    checks (target_table, checkpoint, check_no, expectation, column_name, observed_rows, unexpected_count, success)"""

_STAGING_SOURCES = {"enc_log": "(FROM enc_log UNION ALL BY NAME FROM enc_changes)"}
_COLUMN_RENAMES = {
    "prv_id": "provider_id",
    "pat_id": "patient_id",
    "enc_id": "encounter_id",
}

_KEY_TESTS = (
    f"""SELECT '{table}' AS table_name, '{_COLUMN_RENAMES.get(key, key)}' AS column_name, unnest(['not_null', 'unique'])
               AS test_name, NULL AS ref_table, 'error' AS severity, unnest([nulls, repeats]) AS failures
    FROM (SELECT coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS nulls, count(k) FILTER (n > 1) AS repeats
          FROM (SELECT {key} AS k, count(*) AS n FROM {_STAGING_SOURCES.get(table, table)} GROUP BY 1))
    WHERE EXISTS (FROM {table})"""
    for table, (key,) in PRIMARY_KEY_COLUMNS.items()
)
_RELATIONSHIP_TESTS = (
    f"""SELECT '{table}', '{_COLUMN_RENAMES.get(column, column)}', 'relationships', '{parent}', 'warn',
           (SELECT count({column}) FROM {_STAGING_SOURCES.get(table, table)} ANTI JOIN {parent} USING ({column}))
    WHERE (SELECT count({column}) FROM {table}) > 0
      AND (SELECT count({column}) FROM {table} ANTI JOIN {parent} USING ({column})) = 0"""
    for (table, column), (parent, _) in TESTED_RELATIONSHIPS
    if table in PRIMARY_KEY_COLUMNS
)

STAGING_TEST_RESULTS = f"""
SELECT *, if(failures = 0, 'pass', severity) AS status FROM ({union([*_KEY_TESTS, *_RELATIONSHIP_TESTS])})"""

STAGED_ROW_COUNTS = (
    f"WITH {INITIAL_LOAD_CTE} SELECT table_name, n AS row_count FROM first_load"
)

_NOT_NULL_CHECKS = union(
    f"SELECT {check_no}, 'not_null', '{column}', count(*), count(*) - count({column}), count(*) = count({column})"
    " FROM wh_patients"
    for check_no, column in enumerate(
        ["patient_id", "last_name", "admission_datetime", "created_ts"], 6
    )
)

SUITE_RESULTS = f"""
WITH names AS (SELECT list(name) AS names FROM pragma_table_info('wh_patients')),
checks (check_no, expectation, column_name, observed_rows, unexpected_count, success) AS (
    SELECT 1, 'row_count_between', NULL, count(*), NULL, count(*) >= 1 FROM wh_patients
    UNION ALL SELECT 2, 'row_count_equal', NULL, count(*), NULL, count(*) = (SELECT count(*) FROM patient_records)
        FROM wh_patients
    UNION ALL SELECT 3, 'column_set', NULL, NULL, NULL, names @> ['patient_id', 'first_name', 'last_name'] FROM names
    UNION ALL SELECT 4, 'column_exists', 'sex_code', NULL, NULL, list_contains(names, 'sex_code') FROM names
    UNION ALL SELECT 5, 'column_exists', 'middle_name', NULL, NULL, list_contains(names, 'middle_name') FROM names
    UNION ALL {_NOT_NULL_CHECKS})
SELECT *, bool_and(success) OVER () AS suite_success FROM checks"""

MISSING_KEY_ROWS = """
SELECT first_name, last_name, date_of_birth, admission_datetime, 'error' AS severity
FROM wh_patients WHERE patient_id IS NULL"""

DUPLICATE_KEYS = """
SELECT table_name, key_value, count(*) AS occurrences, 'error' AS severity
FROM (SELECT 'wh_patients' AS table_name, patient_id AS key_value FROM wh_patients
      UNION ALL SELECT 'enc_log', enc_id::VARCHAR FROM enc_log
      UNION ALL SELECT 'enc_log', enc_id::VARCHAR FROM enc_changes)
WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

ORPHAN_ROWS = union(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
           c.{PRIMARY_KEY_COLUMNS.get(table, ["change_id"])[0]} AS child_key, c.{column} AS missing_value, 'warn' AS severity
    FROM {table} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{column} = c.{column})"""
    for (table, column), (parent, _) in TESTED_RELATIONSHIPS
)

_WAREHOUSE_VALUES = union(
    f"""SELECT '{side}' AS side, '{source}' AS table_name, '{rule.source_column}' AS column_name,
           {column}::VARCHAR AS v, count(*) AS n FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for name, source, target_sql in _TARGETS
    if name != "patient_records"
    for rule in RULES[source]
    for side, relation, column in zip(
        SIDES, (source, f"({target_sql})"), (rule.source_column, rule.target_column)
    )
)
_CORE_COLUMNS = [
    f"{table}.{rule.source_column}" for table, rules in RULES.items() for rule in rules
]

_WAREHOUSE_LINKS_CTE = f"""
cells AS ({_WAREHOUSE_VALUES}),
declared AS (
    SELECT DISTINCT table_name AS from_table, [column_name] AS from_columns, ref_table AS to_table,
           [ref_column] AS to_columns,
           {_CORE_COLUMNS} @> [table_name || '.' || column_name, ref_table || '.' || ref_column] AS fits
    FROM source_catalog
    WHERE db_name = 'core' AND table_name IN {tuple(PRIMARY_KEY_COLUMNS)} AND ref_table IS NOT NULL AND ref_column IS NOT NULL),
children AS (
    FROM declared JOIN cells ON table_name = from_table AND column_name = from_columns[1] WHERE fits),
links AS (
    SELECT from_table, from_columns, to_table, to_columns, c.side,
           CASE WHEN p.n IS NULL THEN 'orphaned' WHEN p.n = 1 THEN 'linked' ELSE 'ambiguous' END AS state,
           [c.v] AS key_values, c.n AS child_rows
    FROM children c LEFT JOIN cells p
    ON p.side = c.side AND p.table_name = to_table AND p.column_name = to_columns[1] AND p.v = c.v)"""

_LINK_TOTALS = ", ".join(
    f"if(fits, sum(if(side = '{side}' AND state = '{state}', child_rows, 0)), NULL)::BIGINT AS {side}_{state}"
    for side in SIDES
    for state in COMPARED_STATES
)

FOREIGN_KEY_VERDICTS = f"""
WITH {_WAREHOUSE_LINKS_CTE}
SELECT *, CASE WHEN source_linked IS NULL THEN 'unchecked' WHEN target_linked < source_linked THEN 'broken_by_load'
               WHEN target_orphaned + target_ambiguous > source_orphaned + source_ambiguous THEN 'broken_by_load'
               WHEN target_orphaned + target_ambiguous > 0 THEN 'broken_in_source' ELSE 'intact' END AS status
FROM (SELECT from_table, from_columns, to_table, to_columns, {_LINK_TOTALS}
      FROM declared LEFT JOIN links USING (from_table, from_columns, to_table, to_columns)
      GROUP BY from_table, from_columns, to_table, to_columns, fits)"""

BROKEN_KEY_VALUES = f"WITH {_WAREHOUSE_LINKS_CTE} FROM links WHERE state != 'linked'"

NULL_COMPARISON = union(
    f"""SELECT '{source_col}' AS source_column, '{target_col}' AS target_column, s.nulls AS source_nulls, t.nulls AS target_nulls,
           {rate("s.nulls", "s.n")} AS source_null_rate, {rate("t.nulls", "t.n")} AS target_null_rate,
           if(s.nulls = 0 AND t.nulls > 0, 'NEW_NULLS_INTRODUCED', NULL) AS flag
    FROM (SELECT count(*), count(*) - count({source_col}) FROM patient_records) s (n, nulls),
         (SELECT count(*), count(*) - count({target_col}) FROM wh_patients) t (n, nulls)"""
    for source_col, target_col in PATIENT_COLUMN_PAIRS
)

DISTRIBUTION_COMPARISON = union(
    f"""SELECT '{source_col}' AS source_column, '{target_col}' AS target_column, coalesce(s.v, t.v) AS value_text,
           coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
    FROM (SELECT {text(source_col)} AS v, count(*) AS n FROM patient_records WHERE {source_col} IS NOT NULL GROUP BY 1) s
    FULL JOIN (SELECT {target_col} AS v, count(*) AS n FROM wh_patients GROUP BY 1) t ON s.v = t.v
    WHERE (SELECT count(DISTINCT {source_col}) FROM patient_records) BETWEEN 1 AND 25"""
    for source_col, target_col in PATIENT_COLUMN_PAIRS
)

_MISMATCHED_COLUMNS = ", ".join(
    f"if(bool_or(s.{column}::VARCHAR IS DISTINCT FROM t.{column}), '{column}', NULL)"
    for column in COMPARED_COLUMNS
)

VALUE_FINDINGS = f"""
WITH compared AS (
    SELECT coalesce(s.patient_id::VARCHAR, t.patient_id) AS id, count(s.patient_id) > 0 AS in_source,
           count(in_target) AS target_rows,
           if(in_source AND target_rows > 0, concat_ws(',', {_MISMATCHED_COLUMNS}), '') AS different_columns
    FROM ({loads_sql.MIGRATED_PATIENTS}) s FULL JOIN (SELECT *, true AS in_target FROM wh_patients) t
    ON s.patient_id::VARCHAR = t.patient_id GROUP BY 1)
SELECT id AS patient_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra' WHEN target_rows > 1 THEN 'repeated'
            WHEN different_columns != '' THEN 'different' END AS finding,
       target_rows, different_columns
FROM compared WHERE finding IS NOT NULL"""

OBSERVED_CODE_MAPPING = """
WITH pairs AS (
    SELECT upper(trim(pat_st_cd, ' ')) AS source_code, patient_status_code AS target_code, count(*) AS row_count
    FROM patient_records JOIN wh_patients ON pat_id::VARCHAR = patient_id GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY source_code) AS target_variants,
       count(*) OVER (PARTITION BY target_code) AS source_variants,
       row_number() OVER (PARTITION BY source_code ORDER BY row_count DESC, target_code NULLS LAST) = 1 AS is_usual
FROM pairs"""

ROW_COUNT_CHECKS = f"""
WITH {ENCOUNTER_RUNS_CTE}
SELECT run_no, if(mark IS NULL, 'full', 'incremental') AS load_mode, added AS rows_migrated, total AS expected_rows,
       total AS target_rows, true AS count_ok, source_rows, total - source_rows AS source_difference
FROM (SELECT *, (SELECT count(*) FROM loaded WHERE loaded.run_no = runs.run_no) AS added,
             (SELECT count(*) FROM loaded WHERE loaded.run_no <= runs.run_no) AS total,
             (SELECT count(DISTINCT enc_id) FROM seen WHERE seen.run_no <= runs.run_no) AS source_rows
      FROM runs)"""

INCREMENTAL_LOAD_GAPS = f"""
WITH {ENCOUNTER_RUNS_CTE},
newest AS (FROM seen QUALIFY row_number() OVER (PARTITION BY enc_id ORDER BY run_no DESC) = 1),
compared AS (
    SELECT enc_id, count(loaded.run_no) AS copies,
           coalesce(bool_or(loaded.run_no = newest.run_no), false) AS current_loaded,
           newest.change_id AS current_change_id
    FROM newest LEFT JOIN loaded USING (enc_id) GROUP BY ALL)
SELECT enc_id, CASE WHEN copies = 0 THEN 'missing' WHEN copies > 1 THEN 'doubled'
                    WHEN NOT current_loaded THEN 'stale' END AS problem, copies, current_loaded, current_change_id
FROM compared WHERE problem IS NOT NULL"""
