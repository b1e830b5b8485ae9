"""DuckDB SQL equivalents of ``queries.lineage``. Generated text and Markdown have no SQL equivalent."""

from tableferry.queries.shared_sql import (
    EVIDENCE_CTE,
    HASHED_LOG_CTE,
    MAPPINGS_CTE,
    to_json_string,
    strip,
)


def _json_members_expr(*columns: str) -> str:
    return ", ".join(f"""', "{name}": ', {to_json_string(name)}""" for name in columns)


def _format_utc_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f+00:00')"


_LABEL_EXPR = (
    "source_table || '.' || source_column || ' -> ' || coalesce(target_column, 'None')"
)
_CONFIDENCE_TEXT_EXPR = r"regexp_replace(confidence::VARCHAR::DECIMAL(38, 37)::VARCHAR, '(\.\d+?)0*$', '\1')"
_MAPPING_FIELDS = "source_column", "source_table", "target_column"

_SUGGESTIONS_CTE = f"""suggestions AS (
    SELECT *, {_LABEL_EXPR} || ' (confidence ' || {_CONFIDENCE_TEXT_EXPR} || ')' AS detail,
           concat('{{"confidence": ', {_CONFIDENCE_TEXT_EXPR},
                  {_json_members_expr("inferred_meaning", "prompt_id", "reasoning", *_MAPPING_FIELDS)}, '}}') AS payload
    FROM mapping_proposals)"""

AUDIT_EVENTS = f"""
WITH {MAPPINGS_CTE}, {_SUGGESTIONS_CTE}
SELECT prompt_id, 'ai_suggestion' AS status, db_name, target_column, confidence, NULL AS review_decision,
       NULL AS override_note, detail, payload
FROM suggestions
UNION ALL
SELECT prompt_id, if(human_reviewed, 'human_decision', 'auto_approved'), db_name, target_column, confidence,
       review_decision, override_note,
       {_LABEL_EXPR} || ': ' || coalesce(nullif(review_decision, ''), if(human_reviewed, 'human_reviewed', 'auto_approved')),
       concat('{{"confidence": ', {_CONFIDENCE_TEXT_EXPR}, ', "confidence_threshold": 0.8, "human_reviewed": ', human_reviewed,
              {_json_members_expr("override_note", "prompt_id", "review_decision", "reviewed_at", *_MAPPING_FIELDS)}, '}}')
FROM (SELECT * REPLACE ({_format_utc_timestamp("reviewed_at")} AS reviewed_at) FROM mappings)
WHERE db_name NOT IN (SELECT db_name FROM mappings WHERE is_pending)"""

APPENDED_ENTRIES = f"""
WITH RECURSIVE {_SUGGESTIONS_CTE},
heads AS (
    SELECT db_name, count(line_id) AS entries, last(entry_hash ORDER BY line_id) AS head
    FROM (SELECT DISTINCT db_name FROM mapping_proposals) LEFT JOIN audit_log USING (db_name) GROUP BY ALL),
events AS MATERIALIZED (
    SELECT db_name, entries + row_number() OVER (PARTITION BY db_name ORDER BY generated_at, prompt_id) AS entry_id,
           {_format_utc_timestamp("generated_at")} AS logged_at, detail, payload, {to_json_string("detail")} AS quoted
    FROM suggestions JOIN heads USING (db_name)),
chain AS (
    SELECT db_name, entries AS entry_id, NULL::VARCHAR AS prev_hash, head AS entry_hash FROM heads
    UNION ALL
    SELECT e.db_name, e.entry_id, c.entry_hash, sha256(concat(
        '{{"detail": ', quoted, ', "entry_id": ', e.entry_id, ', "node": "ai_mapper", "payload": ', payload,
        ', "prev_hash": ', {to_json_string("c.entry_hash")}, ', "status": "ai_suggestion", "timestamp": "', logged_at,
        '"}}', c.entry_hash))
    FROM chain c JOIN events e ON e.db_name = c.db_name AND e.entry_id = c.entry_id + 1)
SELECT db_name, entry_id, logged_at, 'ai_mapper' AS node, 'ai_suggestion' AS status, detail, payload, prev_hash,
       entry_hash
FROM events JOIN chain USING (db_name, entry_id)"""

CHAIN_VERDICTS = f"""
WITH {HASHED_LOG_CTE},
checked AS (
    SELECT db_name, row_number() OVER chain AS place,
           CASE WHEN prev_hash IS DISTINCT FROM lag(entry_hash) OVER chain THEN 'link'
                WHEN altered THEN 'content' END AS failure
    FROM hashed WINDOW chain AS (PARTITION BY db_name ORDER BY line_id))
SELECT db_name, count(*) AS entries, count(failure) = 0 AS is_intact,
       min(place) FILTER (failure IS NOT NULL) AS broken_at, arg_min(failure, place) AS reason
FROM checked GROUP BY db_name"""

CHAIN_HEADS = """
SELECT db_name, count(*) AS entries, last(entry_hash ORDER BY line_id) AS head_hash, max(line_id) AS last_line_id
FROM audit_log GROUP BY db_name"""

STATUS_COUNTS = """
SELECT db_name, status, count(*) AS entries, max(line_id) AS last_line_id,
       (sum(count(*)) OVER (PARTITION BY db_name))::BIGINT AS chain_entries
FROM audit_log GROUP BY db_name, status"""

_JSON_STRING_FIELDS = ", ".join(
    f"if(json_type(j, '$.{name}') = 'VARCHAR', j ->> '$.{name}', NULL) AS {name}"
    for name in (
        "prompt_id",
        "source_table",
        "source_column",
        "target_column",
        "review_decision",
        "override_note",
    )
)
_LOGGED_CTE = f"""logged AS (
    SELECT status, line_id, db_name, {_JSON_STRING_FIELDS},
           if(json_type(j, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), j ->> '$.confidence', NULL)::DOUBLE
               AS confidence
    FROM (SELECT *, if(json_valid(payload), payload, 'null')::JSON AS j FROM audit_log))"""

HUMAN_DECISIONS = f"WITH {_LOGGED_CTE} SELECT * EXCLUDE (status) FROM logged WHERE status = 'human_decision'"

DECISION_TRACE = f"""
WITH {MAPPINGS_CTE}, {_LOGGED_CTE}
SELECT prompt_id, db_name, m.source_table, m.source_column, m.confidence, proposed_rule,
       transformation_rule AS final_rule, m.review_decision, m.override_note, revision_count,
       count(line_id) AS logged_entries, coalesce(bool_or(l.confidence != m.confidence), false) AS confidence_differs
FROM mappings m LEFT JOIN logged l USING (db_name, prompt_id) GROUP BY ALL"""

_DICTIONARY_CTES = f"""{MAPPINGS_CTE}, {EVIDENCE_CTE},
dictionary AS (
    SELECT m.prompt_id, m.db_name, source_table, source_column, m.target_column,
           m.transformation_rule AS transformation,
           m.confidence, data_type, is_nullable, coalesce(is_primary_key, false) AS is_primary_key,
           (SELECT coalesce(string_agg(DISTINCT category, ',' ORDER BY category), '') FROM evidence e
            WHERE e.column_id = c.column_id) AS pii_categories,
           n.inferred_meaning, n.human_reviewed, n.review_decision, n.override_note, n.original_target_column
    FROM mappings m JOIN newest n USING (db_name, source_table, source_column)
    LEFT JOIN source_catalog c ON c.db_name = m.db_name AND table_name = source_table AND column_name = source_column
    WHERE m.target_column != '')"""

DATA_DICTIONARY = f"WITH {_DICTIONARY_CTES} SELECT * FROM dictionary"

COLUMN_DESCRIPTIONS = f"""
WITH {_DICTIONARY_CTES}
SELECT prompt_id, target_column,
       if(inferred_meaning != '', inferred_meaning, {strip("replace(target_column, '_', ' ')")} || ', ' || CASE
           WHEN transformation ILIKE '%case%' THEN 'derived by mapping source codes to explicit values.'
           WHEN transformation ILIKE '%cast%' AND transformation ILIKE '%date%'
               THEN 'parsed from the source value into a date/time type.'
           WHEN transformation ILIKE '%cast%' THEN 'type-cast from the source column.'
           WHEN regexp_matches(transformation, 'upper|lower|trim', 'i') THEN 'normalised from the source column.'
           ELSE 'carried over from the source column.' END) AS description,
       if(inferred_meaning != '', 'approved', 'derived') AS origin
FROM dictionary"""

HUMAN_OVERRIDES = f"""
WITH {_DICTIONARY_CTES}
SELECT prompt_id, db_name, source_table, source_column, original_target_column, target_column, confidence,
       review_decision, override_note
FROM dictionary WHERE human_reviewed"""

SENSITIVE_INVENTORY = f"""
WITH {MAPPINGS_CTE}, {EVIDENCE_CTE}
SELECT m.db_name, table_name, target_column, category, list_sort(list(DISTINCT source_column)) AS source_columns
FROM mappings m
JOIN source_catalog c ON c.db_name = m.db_name AND table_name = source_table AND column_name = source_column
JOIN evidence USING (column_id)
WHERE target_column != '' GROUP BY ALL"""

DICTIONARY_TOTALS = f"""
WITH {_DICTIONARY_CTES},
unmapped AS (
    SELECT c.db_name, count(*) AS n FROM source_catalog c
    ANTI JOIN dictionary d ON d.db_name = c.db_name AND source_table = table_name AND source_column = column_name
    GROUP BY ALL)
SELECT db_name, count(DISTINCT source_table) AS table_count, count(prompt_id) AS column_count,
       count(*) FILTER (pii_categories != '') AS sensitive_columns, count(*) FILTER (human_reviewed) AS human_overrides,
       count(*) FILTER (NOT human_reviewed AND confidence >= 0.8::DOUBLE) AS auto_approved,
       count(original_target_column) AS renamed_columns, coalesce(max(n), 0) AS unmapped_columns
FROM (SELECT db_name FROM source_catalog UNION SELECT db_name FROM mapping_proposals)
LEFT JOIN dictionary USING (db_name) LEFT JOIN unmapped USING (db_name) GROUP BY db_name"""

CHAINS_AGAINST_HEADS = f"""
WITH chains AS ({CHAIN_VERDICTS}),
heads AS (
    SELECT db_name, count(*) AS saved, max(entry_count) AS longest, count(*) FILTER (NOT EXISTS (
        FROM audit_log a WHERE a.db_name = h.db_name AND entry_hash = head_hash)) AS lost
    FROM saved_chain_heads h GROUP BY db_name),
vouched AS (
    SELECT db_name, max(place) AS confirmed
    FROM (SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY line_id) AS place FROM audit_log) a
    JOIN chains USING (db_name)
    WHERE (broken_at IS NULL OR place < broken_at)
      AND EXISTS (FROM saved_chain_heads h WHERE h.db_name = a.db_name AND head_hash = entry_hash)
    GROUP BY db_name)
SELECT db_name, coalesce(c.entries, 0) AS entries, broken_at, reason, coalesce(saved, 0) AS saved_heads,
       coalesce(lost, 0) AS lost_heads,
       if(saved > 0, greatest(longest - coalesce(c.entries, 0), 0), NULL) AS missing_entries,
       coalesce(confirmed, 0) AS confirmed_entries,
       CASE WHEN c.entries IS NULL THEN 'missing' WHEN broken_at > 0 THEN 'broken'
            WHEN saved_heads = 0 THEN 'unanchored'
            WHEN lost_heads > 0 AND missing_entries > 0 THEN 'truncated' WHEN lost_heads > 0 THEN 'rewritten'
            ELSE 'ok' END AS status
FROM chains c FULL JOIN heads USING (db_name) LEFT JOIN vouched USING (db_name)"""

RUN_HISTORY = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY line_id) = 1 OR node = 'schema_profiler' AS opens,
           status IN ('ran', 'skipped', 'paused', 'blocked', 'failed') AS is_stage
    FROM audit_log),
runs AS (
    SELECT db_name, run_no::INT AS run_no, first(logged_at ORDER BY line_id) AS started_at,
           last(logged_at ORDER BY line_id) AS ended_at, count(*) AS entries,
           count(*) FILTER (status = 'skipped') AS skipped_stages,
           count(*) FILTER (status = 'ai_suggestion') AS suggestions,
           count(*) FILTER (status = 'human_decision') AS human_decisions,
           count(*) FILTER (status = 'auto_approved') AS auto_approvals,
           last(node ORDER BY line_id) FILTER (is_stage) AS last_node,
           last(status ORDER BY line_id) FILTER (is_stage) AS ending
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY db_name ORDER BY line_id) AS run_no FROM marked)
    GROUP BY 1, 2)
SELECT * EXCLUDE (ending), CASE
    WHEN ending = 'paused' THEN 'PAUSED_FOR_HUMAN_REVIEW' WHEN ending = 'blocked' THEN 'BLOCKED'
    WHEN ending = 'failed' AND last_node = 'migration_executor' THEN 'MIGRATION_FAILED'
    WHEN ending = 'failed' AND last_node = 'validator' THEN 'VALIDATION_FAILED'
    WHEN ending = 'failed' AND last_node = 'doc_generator' THEN 'DOCUMENTATION_FAILED'
    WHEN ending = 'ran' AND last_node = 'doc_generator' THEN 'DOCUMENTATION_COMPLETE'
    ELSE 'INCOMPLETE' END AS outcome
FROM runs"""
