"""DuckDB SQL equivalents of ``queries.transforms``. Data-driven rules cannot be expressed as static SQL."""

DECODED_PAYMENT_CODES = """
SELECT enc_id, pmt_st_cd, label AS label_or_null, coalesce(label, pmt_st_cd) AS label_or_code,
       coalesce(label, 'UNKNOWN') AS label_or_unknown
FROM enc_log LEFT JOIN (VALUES ('P', 'Paid'), ('U', 'Unpaid'), ('W', 'Waived'), ('R', 'Refunded')) legend (code, label)
ON code = pmt_st_cd"""

REPAIRED_DIAGNOSIS_CODES = r"""
SELECT dx_id, dx_cd, regexp_replace(code, '^([A-Z][0-9]{2})[-., ]*([0-9]{1,3})$', '\1.\2') AS diagnosis_code,
       diagnosis_code IS DISTINCT FROM code AS was_rewritten
FROM (SELECT *, upper(trim(dx_cd, ' ')) AS code FROM dx_codes)"""

CONFORMED_ORDERS = """
SELECT o_orderkey AS order_id, o_custkey::VARCHAR AS customer_ref,
       TRY_CAST(round(price, 2) AS DECIMAL(10, 2)) AS total_price,
       TRY_CAST(round(price, 1) AS DECIMAL(6, 1)) AS short_price,
       TRY_CAST(round(price) AS BIGINT) AS whole_price,
       o_orderdate::DATE AS order_date, o_orderdate AS ordered_at, o_orderpriority[1:5] AS priority_code,
       if(o_totalprice IS NULL, 0,
          (total_price IS NULL)::INT + (short_price IS NULL)::INT + (whole_price IS NULL)::INT) AS failed_casts
FROM (SELECT *, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(38, 18)) AS price FROM orders)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TIMESTAMP_PARSER = rf"""CASE
    WHEN regexp_full_match(#, '{_DATE_PATTERN}[T ]{_TIME_PATTERN}') AND # NOT LIKE '0000%' THEN TRY_CAST(# AS TIMESTAMP)
    WHEN regexp_full_match(#, '1\d{{18}}') THEN make_timestamp(TRY_CAST(# AS BIGINT) // 1000) END"""
_PARSERS = {
    "patient_id": r"if(regexp_full_match(#, '[+-]?\d+(\.\d+)?'), TRY_CAST(# AS BIGINT), NULL)",
    "date_of_birth": f"if(regexp_full_match(#, '{_DATE_PATTERN}') AND # NOT LIKE '0000%', TRY_CAST(# AS DATE), NULL)",
    **dict.fromkeys(
        ["admission_datetime", "discharge_datetime", "created_ts", "updated_at"],
        _TIMESTAMP_PARSER,
    ),
}
_PARSED_COLUMNS = {
    name: parser.replace("#", f"w.{name}") for name, parser in _PARSERS.items()
}

TYPED_WAREHOUSE_PATIENTS = f"""
SELECT {", ".join(f"{expr} AS {name}" for name, expr in _PARSED_COLUMNS.items())},
       concat_ws(',', {", ".join(f"if(w.{name} != '' AND {expr} IS NULL, '{name}', NULL)" for name, expr in _PARSED_COLUMNS.items())})
           AS failed_columns
FROM (SELECT trim(COLUMNS(*), ' ') FROM wh_patients) w"""

RESOLVED_TYPES = r"""
SELECT column_id, data_type,
       CASE WHEN name IN ('BINARY', 'CHAR', 'DATE', 'DATETIME', 'DECIMAL', 'DOUBLE', 'FLOAT', 'JSON', 'NCHAR', 'REAL',
                          'SIGNED', 'TIME', 'UNSIGNED', 'YEAR') THEN name
            WHEN name IN ('SIGNED INTEGER', 'UNSIGNED INTEGER') THEN split_part(name, ' ', 1)
            WHEN name IN ('NVARCHAR', 'NVARCHAR2') THEN 'NCHAR'
            WHEN name IN ('LINESTRING', 'MULTILINESTRING') THEN NULL
            WHEN regexp_matches(name, '^(TINY|SMALL|MEDIUM|BIG)?INT(EGER)?[0-9]*$') THEN 'SIGNED'
            WHEN regexp_matches(name, '^(TIMESTAMP|DATETIME|SMALLDATETIME)') THEN 'DATETIME'
            WHEN regexp_matches(name, 'DECIMAL|NUMERIC|NUMBER|MONEY') THEN 'DECIMAL'
            WHEN regexp_matches(name, 'FLOAT|DOUBLE|REAL') THEN 'DOUBLE'
            WHEN regexp_matches(name, 'CHAR|TEXT|STRING|CLOB') THEN 'CHAR'
            WHEN regexp_matches(name, '^(BOOL|BIT)') THEN 'UNSIGNED'
            WHEN regexp_matches(name, 'BLOB|BINARY|BYTEA') THEN 'BINARY'
            WHEN contains(name, 'JSON') THEN 'JSON' END AS resolved_type,
       if(resolved_type IN ('CHAR', 'NCHAR', 'BINARY', 'DATETIME', 'TIME', 'DECIMAL', 'FLOAT'),
          nullif(regexp_replace(regexp_extract(data_type, '\(\s*(\d+(\s*,\s*\d+)?)\s*\)', 1), '\s', '', 'g'), ''),
          NULL) AS type_size
FROM (SELECT *, upper(trim(regexp_replace(regexp_replace(data_type, '(?s)\(.*\)', ''), '\s+', ' ', 'g'))) AS name
      FROM source_catalog)"""
