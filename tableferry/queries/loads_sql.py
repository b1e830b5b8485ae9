"""DuckDB SQL equivalents of ``queries.loads``."""

from tableferry.queries.hospital import ENCOUNTERS_TABLE, RULES
from tableferry.queries.shared_sql import (
    ENCOUNTER_COLUMNS,
    ENCOUNTER_RUNS_CTE,
    INITIAL_LOAD_CTE,
    text,
    union,
)

MIGRATED_DEPARTMENTS = """
SELECT dept_id, trim(dept_nm, ' ') AS department_name, trim(dept_loc, ' ') AS dept_location,
       CASE active_flg WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_active
FROM dept_master"""

MIGRATED_PROVIDERS = """
SELECT prv_id AS provider_id, trim(prv_nm, ' ') AS provider_name, prv_typ_cd AS provider_type_code, dept_id,
       trim(npi_num, ' ')[1:10] AS npi_number
FROM prv_tbl"""

MIGRATED_PATIENTS = """
SELECT pat_id AS patient_id, upper(trim(pat_st_cd, ' ')) AS patient_status_code, trim(fst_nm, ' ') AS first_name,
       trim(lst_nm, ' ') AS last_name, dob AS date_of_birth,
       CASE sex_cd WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' WHEN 'U' THEN 'UNKNOWN' END AS sex_code,
       admit_dt AS admission_datetime, discharge_dt AS discharge_datetime, created_ts, updated_ts AS updated_at
FROM patient_records"""

MIGRATED_ENCOUNTERS = f"SELECT {ENCOUNTER_COLUMNS} FROM enc_log"

MIGRATED_DIAGNOSES = """
SELECT dx_id, enc_id AS encounter_id, upper(trim(dx_cd, ' ')) AS diagnosis_code, trim(dx_desc, ' ') AS dx_description,
       CASE primary_flg WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_primary_diagnosis
FROM dx_codes"""

LOAD_REPORT = f"""
WITH {INITIAL_LOAD_CTE}
SELECT table_name, load_position, 'full' AS load_mode, n AS rows_migrated, n AS rows_in_target, cursor_column, mark,
       (sum(n) OVER ())::BIGINT AS total_rows
FROM first_load"""

LANDED_TEXT = union(
    f"SELECT '{table}' AS table_name, {key}::VARCHAR AS row_key, '{column}' AS column_name, {value_expr} AS value_text"
    f" FROM {table}"
    for table, key, column, value_expr in (
        ("patient_records", "pat_id", "date_of_birth", text("dob")),
        ("patient_records", "pat_id", "admission_datetime", text("admit_dt", "T")),
        ("patient_records", "pat_id", "discharge_datetime", text("discharge_dt", "T")),
        ("patient_records", "pat_id", "created_ts", text("created_ts", "T")),
        ("patient_records", "pat_id", "updated_at", text("updated_ts", "T")),
        ("enc_log", "enc_id", "encounter_datetime", text("enc_dt", "T")),
        ("enc_log", "enc_id", "bill_amount", text("bill_amt")),
        (
            "dx_codes",
            "dx_id",
            "is_primary_diagnosis",
            "CASE primary_flg WHEN 'Y' THEN '1' WHEN 'N' THEN '0' END",
        ),
    )
)

INCREMENTAL_TARGET = (
    f"WITH {ENCOUNTER_RUNS_CTE} SELECT run_no, {ENCOUNTER_COLUMNS} FROM loaded"
)

RESTARTED_RUNS = f"""
WITH {ENCOUNTER_RUNS_CTE}
SELECT run_no,
       (SELECT max(enc_dt) FROM loaded WHERE loaded.run_no < r.run_no) AS mark_before,
       (SELECT max(enc_dt) FROM loaded WHERE loaded.run_no <= r.run_no) AS mark_after,
       (SELECT count(*) FROM loaded WHERE loaded.run_no = r.run_no) AS rows_migrated,
       (SELECT count(*) FROM loaded WHERE loaded.run_no <= r.run_no) AS rows_in_target
FROM (SELECT run_no FROM runs UNION SELECT max(run_no) + 1 FROM runs) r"""

# Each iteration of the recursive CTE holds the full target state after the next run.
LOOKBACK_RUNS = f"""
WITH RECURSIVE {ENCOUNTER_RUNS_CTE},
target AS (
    SELECT 0 AS run_no, coalesce(list(enc_id), []) AS ids, max(enc_dt) AS mark_after, count(*) AS rows_extracted,
           count(*) AS rows_inserted, 0::BIGINT AS rows_recovered
    FROM enc_log
    UNION ALL
    SELECT t.run_no + 1, ids || coalesce(new_ids, []), greatest(mark_after, newest), extracted, inserted, recovered
    FROM target t, (
        SELECT list(enc_id) FILTER (is_new) AS new_ids, max(enc_dt) FILTER (is_new) AS newest, count(*) AS extracted,
               count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_new AND enc_dt <= mark) AS recovered
        FROM (SELECT enc_id, enc_dt, mark, enc_id NOT IN (SELECT unnest(ids) FROM target) AS is_new
              FROM seen JOIN (SELECT run_no + 1 AS run_no, mark_after AS mark FROM target) USING (run_no)
              WHERE mark IS NULL OR enc_dt >= mark - INTERVAL 72 HOURS))
    WHERE t.run_no < (SELECT max(run_no) FROM runs))
SELECT run_no, rows_extracted, rows_inserted, rows_recovered, len(ids) AS rows_in_target, mark_after FROM target"""

MERGED_ENCOUNTERS = f"""
SELECT {ENCOUNTER_COLUMNS}, change_id AS last_change_id
FROM (FROM enc_log UNION ALL BY NAME FROM enc_changes)
QUALIFY row_number() OVER (PARTITION BY enc_id ORDER BY batch_no DESC NULLS LAST, change_id DESC) = 1"""

_BEFORE_LAST_BATCH = MERGED_ENCOUNTERS.replace(
    "FROM enc_changes",
    "FROM enc_changes WHERE batch_no < (SELECT max(batch_no) FROM enc_changes)",
)
COMPACTION_PHASES = f"""
SELECT unnest(['before', 'compacted']) AS phase, * FROM ({_BEFORE_LAST_BATCH})
UNION ALL SELECT 'final', * FROM ({MERGED_ENCOUNTERS})"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)"
    for name in (r.target_column for r in RULES[ENCOUNTERS_TABLE])
)
LATEST_DELIVERY_EFFECTS = f"""
WITH latest AS (
    SELECT {ENCOUNTER_COLUMNS} FROM enc_changes WHERE batch_no = (SELECT max(batch_no) FROM enc_changes)
    QUALIFY row_number() OVER (PARTITION BY enc_id ORDER BY change_id DESC) = 1),
compared AS (
    SELECT n.encounter_id, o.encounter_id IS NULL AS is_new,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL AND NOT is_new) AS changed_columns
    FROM latest n LEFT JOIN ({MIGRATED_ENCOUNTERS}) o ON o.encounter_id = n.encounter_id)
SELECT encounter_id, if(is_new, 'insert', if(changed_columns = [], 'unchanged', 'update')) AS action, changed_columns
FROM compared"""

SNAPSHOT_PHASES = """
WITH codes AS (
    SELECT upper(trim(pat_st_cd, ' ')) AS old,
           CASE pat_st_cd WHEN 'A' THEN 'Active' WHEN 'D' THEN 'Discharged' END AS new
    FROM patient_records),
verdict AS (SELECT count(old) = count(*) AND count(new) < count(*) AS was_restored FROM codes)
SELECT phase, if(phase = 'before' OR (phase = 'final' AND was_restored), old, new) AS patient_status_code,
       count(*) AS row_count, was_restored
FROM codes, verdict, (VALUES ('before'), ('reloaded'), ('final')) phases (phase) GROUP BY ALL"""
