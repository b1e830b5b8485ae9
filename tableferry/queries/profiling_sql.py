"""DuckDB SQL equivalents of ``queries.profiling``."""

from tableferry.queries.hospital import CORE_TABLES
from tableferry.queries.profiling import DRIFT_COLUMNS, FILE_TABLES
from tableferry.queries.shared_sql import (
    CORE_COLUMNS,
    EVIDENCE_CTE,
    unpivot_columns,
    select_evidence,
    aggregate_per_column,
    rate,
    strip,
    union,
    classify_value,
)

_COUNT_EXPRS = {
    "row_count": "count(*)",
    "null_count": "count(*) - count(#)",
    "cardinality": "count(DISTINCT #)",
}
_NULL_RATE_EXPR = f"{rate('null_count', 'row_count')} AS null_rate"

_SAMPLE_CTES = """frequencies AS (
    SELECT table_name, column_name, value_text, count(*) AS row_count,
           count(*) OVER same_column AS cardinality,
           (row_number() OVER (same_column ORDER BY count(*) DESC, value_text))::INT AS value_rank,
           (row_number() OVER (same_column ORDER BY value_text))::INT AS text_rank
    FROM cells WHERE value_text IS NOT NULL GROUP BY 1, 2, 3
    WINDOW same_column AS (PARTITION BY table_name, column_name)),
samples AS (
    SELECT table_name, column_name, if(cardinality <= 25, value_rank, text_rank) AS sample_no, value_text
    FROM frequencies WHERE cardinality <= 25 OR text_rank <= 10)"""
_FREQUENCY_CTES = f"cells AS ({unpivot_columns(CORE_COLUMNS)}), {_SAMPLE_CTES}"

SOURCE_PROFILE = f"""
WITH {_FREQUENCY_CTES},
counts AS ({aggregate_per_column(CORE_TABLES, **_COUNT_EXPRS)}),
sampled AS (
    SELECT table_name, column_name, list(value_text ORDER BY sample_no) AS sample_values
    FROM counts LEFT JOIN samples USING (table_name, column_name) GROUP BY ALL),
flags AS (
    SELECT table_name, column_name, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
    FROM ({select_evidence("sampled", "table_name, column_name")}) GROUP BY ALL)
SELECT table_name, column_name, data_type, is_nullable, is_primary_key, column_default, row_count, null_count,
       {_NULL_RATE_EXPR}, cardinality, categories IS NOT NULL AS is_pii, coalesce(categories, '') AS pii_categories
FROM counts
LEFT JOIN (FROM source_catalog WHERE db_name = 'core') USING (table_name, column_name)
LEFT JOIN flags USING (table_name, column_name)"""

FILE_PROFILE = f"""
SELECT table_name, column_name, ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'FLOAT[]' THEN 'array<float>' ELSE lower(data_type) END AS data_type,
       row_count, null_count, {_NULL_RATE_EXPR}, cardinality
FROM ({aggregate_per_column(FILE_TABLES, **_COUNT_EXPRS)}) JOIN information_schema.columns USING (table_name, column_name)"""

NULL_PROFILE = f"""
SELECT table_name, column_name, row_count, null_count, {_NULL_RATE_EXPR} FROM ({aggregate_per_column(CORE_TABLES, **_COUNT_EXPRS)})"""

VALUE_DISTRIBUTION = f"""
WITH {_FREQUENCY_CTES}
SELECT table_name, column_name, value_text, row_count, value_rank FROM frequencies WHERE cardinality <= 25"""

COLUMN_SAMPLES = f"WITH {_FREQUENCY_CTES} SELECT * FROM samples"

VALUE_FORMATS = rf"""
WITH cells AS (
    {unpivot_columns(CORE_COLUMNS)}
    UNION ALL SELECT 'wh_patients', * FROM (UNPIVOT wh_patients ON COLUMNS(*))),
texts AS (
    SELECT table_name, column_name, value_text,
           if(length(value_text) > 40, 'long text', translate(regexp_replace(regexp_replace(value_text,
              '[\p{{Ll}}\p{{Lt}}\p{{Lm}}\p{{Lo}}\pM]+', 'a', 'g'), '\p{{Lu}}+', 'A', 'g'), '012345678', '999999999'))
               AS value_format
    FROM cells JOIN information_schema.columns USING (table_name, column_name)
    WHERE data_type = 'VARCHAR' AND value_text IS NOT NULL),
counts AS (
    SELECT table_name, column_name, value_format, count(*) AS row_count, arg_min(value_text, md5(value_text)) AS example
    FROM texts GROUP BY ALL)
SELECT table_name, column_name,
       (row_number() OVER (same_column ORDER BY row_count DESC, value_format))::INT AS format_rank,
       value_format, row_count, {rate("row_count", "sum(row_count) OVER same_column")} AS share, example,
       count(*) OVER same_column AS format_count
FROM counts WINDOW same_column AS (PARTITION BY table_name, column_name) QUALIFY format_rank <= 25"""

_DELIVERED_CTE = """delivered AS (
    SELECT 1 AS delivery_no, 'copy' AS delivery, * FROM enc_log UNION ALL BY NAME
    SELECT (1 + dense_rank() OVER (ORDER BY batch_no))::INT AS delivery_no, 'batch ' || batch_no AS delivery, *
    FROM enc_changes)"""

_DELIVERED_COUNTS = union(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS cardinality FROM delivered"""
    for column in CORE_COLUMNS["enc_log"]
)
PROFILE_OF_ALL_DELIVERIES = f"""
WITH {_DELIVERED_CTE}, cells AS ({unpivot_columns({"delivered": CORE_COLUMNS["enc_log"]})}), {_SAMPLE_CTES}
SELECT column_name, row_count, null_count, {_NULL_RATE_EXPR}, cardinality, sample_no, value_text
FROM ({_DELIVERED_COUNTS}) LEFT JOIN samples USING (column_name)"""

_CUMULATIVE_COUNTS = union(
    f"""SELECT d.delivery_no, d.delivery, '{column}' AS column_name, count(r.delivery) AS row_count,
           count(r.delivery) - count({column}) AS null_count, count(DISTINCT {column}) AS cardinality,
           count(DISTINCT {column}) - count(DISTINCT {column}) FILTER (r.delivery_no < d.delivery_no) AS new_values
    FROM deliveries d LEFT JOIN delivered r ON r.delivery_no <= d.delivery_no GROUP BY 1, 2"""
    for column in CORE_COLUMNS["enc_log"]
)
PROFILE_GROWTH = f"""
WITH {_DELIVERED_CTE}, deliveries AS (SELECT delivery_no, delivery FROM delivered UNION SELECT 1, 'copy')
SELECT *, row_count > 0 AND cardinality = row_count AS is_key FROM ({_CUMULATIVE_COUNTS})"""

CODE_COLUMNS = f"""
SELECT table_name, column_name, count(DISTINCT value_text) AS cardinality,
       {rate("count(*) - count(value_text)", "count(*)")} AS null_rate,
       count(DISTINCT upper(trim(value_text, ' '))) AS clean_cardinality,
       count(*) FILTER (value_text != upper(trim(value_text, ' '))) AS variant_rows
FROM ({unpivot_columns(CORE_COLUMNS)}) GROUP BY 1, 2 HAVING count(DISTINCT value_text) BETWEEN 1 AND 25"""

PROFILE_DRIFT = union(
    f"""SELECT batch_no, '{column}' AS column_name, count(*) AS batch_rows,
           (SELECT {rate(f"count(*) - count({column})", "count(*)")} FROM enc_log) AS baseline_null_rate,
           {rate("count(*) - count(v)", "count(*)")} AS batch_null_rate,
           count(v) < count(*) AND NOT EXISTS (FROM enc_log WHERE {column} IS NULL) AS first_nulls,
           count(DISTINCT v) FILTER (known IS NULL) AS new_values, count(v) FILTER (known IS NULL) AS new_value_rows
    FROM (SELECT DISTINCT change_id, batch_no, {column} AS v FROM enc_changes)
    LEFT JOIN (SELECT DISTINCT {column} AS known FROM enc_log) ON known = v GROUP BY batch_no"""
    for column in DRIFT_COLUMNS
)

RUN_REPORTS = union(
    f"""SELECT batch_no AS run_id, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, {_NULL_RATE_EXPR}, max(enc_dt) AS mark
    FROM enc_changes GROUP BY batch_no""" for column in CORE_COLUMNS["enc_log"]
)

PII_EVIDENCE = f"WITH {EVIDENCE_CTE} SELECT * FROM evidence"

PII_SUMMARY = f"""
WITH {EVIDENCE_CTE},
by_table AS (
    SELECT db_name, table_name, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
    FROM evidence JOIN source_catalog USING (column_id) GROUP BY ALL)
SELECT db_name, table_name, count(*) AS column_count, count(*) FILTER (flagged) AS flagged_count,
       list(column_name ORDER BY ordinal, column_id) FILTER (flagged) AS flagged_columns, categories
FROM (SELECT *, column_id IN (SELECT column_id FROM evidence) AS flagged FROM source_catalog)
JOIN by_table USING (db_name, table_name) GROUP BY ALL"""

_TEXT_COLUMNS = {
    table: [
        name
        for name in names
        if not name.endswith(("_id", "_dt", "_ts", "_amt", "dob"))
    ]
    for table, names in CORE_COLUMNS.items()
}
PII_MATCHES = f"""
WITH scanned AS (
    SELECT table_name, column_name, {strip("value_text")} AS v,
           count(*) OVER (PARTITION BY table_name, column_name) AS scanned_rows
    FROM ({unpivot_columns(_TEXT_COLUMNS)}) WHERE value_text IS NOT NULL)
SELECT table_name, column_name, {classify_value("v")} AS category, count(*) AS matching_rows,
       count(DISTINCT v) AS matching_values, scanned_rows
FROM scanned WHERE category IS NOT NULL GROUP BY ALL"""

# DuckDB has no primary-strength collation, so emulate it for the characters present in the hospital dataset.
_ARABIC_INDIC_DIGITS = "".join(map(chr, range(0x660, 0x66A)))
_PRINTABLE_TEXT = (
    r"regexp_replace(value_text, '[\x00-\x08\x0e-\x1f\x7f\p{Cf}]', '', 'g')"
)
_NORMALIZED_TEXT = f"translate(lower(strip_accents({_PRINTABLE_TEXT})), 'đłø{_ARABIC_INDIC_DIGITS}' || chr(160), 'dlo0123456789 ')"
_COLLATION_KEY = f"replace({_NORMALIZED_TEXT}, 'ß', 'ss')"

COLLATED_PROFILE = f"""
WITH {_FREQUENCY_CTES},
merged AS (
    SELECT table_name, column_name, first(value_text ORDER BY row_count DESC, value_text) AS value_text,
           sum(row_count)::BIGINT AS row_count, count(*) AS spellings
    FROM frequencies GROUP BY table_name, column_name, {_COLLATION_KEY}),
totals AS (
    SELECT table_name, column_name, count(spellings) AS cardinality,
           coalesce(sum(spellings), 0)::BIGINT AS exact_cardinality
    FROM ({aggregate_per_column(CORE_TABLES, n="count(#)")}) LEFT JOIN merged USING (table_name, column_name) GROUP BY ALL)
SELECT t.*, value_text, row_count, spellings, if(spellings > 0, row_number() OVER (
           PARTITION BY t.table_name, t.column_name ORDER BY row_count DESC, value_text), NULL)::INT AS value_rank
FROM totals t
LEFT JOIN merged m ON m.table_name = t.table_name AND m.column_name = t.column_name AND cardinality <= 25"""

LATEST_REPORT_CHANGES = f"""
SELECT column_name, run_id, null_rate, lag(run_id) OVER runs AS earlier_run_id,
       lag(null_rate) OVER runs AS earlier_null_rate,
       coalesce(lag(null_count) OVER runs = 0 AND null_count > 0, false) AS nulls_appeared
FROM ({RUN_REPORTS}) WINDOW runs AS (PARTITION BY column_name ORDER BY run_id) QUALIFY lead(run_id) OVER runs IS NULL"""
