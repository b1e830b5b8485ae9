"""DuckDB SQL equivalents of ``queries.mappings``. Proposed and learned values cannot be expressed in SQL."""

from tableferry.functions.casts import UNSUPPORTED_TYPES
from tableferry.queries.keys_sql import LOAD_ORDER
from tableferry.queries.shared_sql import (
    MAPPINGS_CTE,
    REVIEW_STEPS_CTE,
    is_non_blank,
    rate,
    strip,
)

MAPPING_CONTEXT = """
SELECT column_id, db_name, table_name, column_name, data_type, is_primary_key,
       coalesce(sample_values, []) AS sample_values,
       (SELECT coalesce(list(s.column_name ORDER BY s.ordinal, s.column_id), []) FROM source_catalog s
        WHERE s.db_name = c.db_name AND s.table_name = c.table_name AND s.column_id != c.column_id) AS sibling_columns,
       ref_table || '.' || ref_column AS refers_to,
       (SELECT coalesce(list_sort(list(r.table_name || '.' || r.column_name)), []) FROM source_catalog r
        WHERE r.db_name = c.db_name AND r.ref_table = c.table_name AND r.ref_column = c.column_name) AS referred_by
FROM source_catalog c"""

TYPED_RESPONSES = rf"""
WITH parsed AS (SELECT prompt_id, if(json_valid(response), response, 'null')::JSON AS j FROM mapper_responses),
members AS (
    SELECT *, j ->> '$.confidence' AS given,
           CASE coalesce(json_type(j, '$.confidence'), 'NULL')
                WHEN 'NULL' THEN 0
                WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract(given, '^ *([+-]?(\d+\.?\d*|\.\d+))%? *$', 1) AS DOUBLE)
                ELSE TRY_CAST(given AS DOUBLE) END AS stated,
           if(stated > 1 OR contains(given, '%'), stated / 100, stated) AS scaled,
           CASE coalesce(json_type(j, '$.edge_cases'), 'NULL')
                WHEN 'ARRAY' THEN list_transform(j ->> '$.edge_cases[*]', lambda item: coalesce(item, 'null'))
                ELSE list_filter([j ->> '$.edge_cases'], lambda item: {is_non_blank("item")}) END AS cases,
           NOT coalesce(scaled BETWEEN 0 AND 1 AND json_type(j, ['$.inferred_meaning', '$.target_column',
               '$.transformation_rule', '$.null_handling']) = repeat(['VARCHAR'], 4), false) AS is_error
    FROM parsed)
SELECT prompt_id, if(is_error, NULL, j ->> '$.target_column') AS target_column,
       if(is_error, NULL, j ->> '$.transformation_rule') AS transformation_rule,
       if(is_error, 0, scaled) AS confidence, if(is_error, [], cases) AS edge_cases, is_error
FROM members"""

REVIEWED_MAPPINGS = f"""
WITH {MAPPINGS_CTE}
SELECT prompt_id, db_name, target_column, transformation_rule, null_handling, human_reviewed, review_decision,
       override_note, reviewed_at, revision_count, original_target_column,
       NOT bool_or(is_pending) OVER (PARTITION BY db_name) AS is_exported
FROM mappings"""

GATE_STATUS = f"""
WITH {MAPPINGS_CTE}
SELECT db_name, count(*) AS total_mappings, count(*) FILTER (confidence >= 0.8::DOUBLE) AS auto_passed,
       count(*) FILTER (confidence < 0.8::DOUBLE AND human_reviewed) AS resolved,
       count(*) FILTER (is_pending) AS pending, pending = 0 AS is_ready
FROM mappings GROUP BY db_name"""

PENDING_MAPPINGS = f"""
WITH {MAPPINGS_CTE}
SELECT prompt_id, db_name, source_table, source_column, target_column, transformation_rule, confidence, reasoning
FROM mappings WHERE is_pending"""

REJECTED_DECISIONS = f"""
WITH {REVIEW_STEPS_CTE}
SELECT *, if({is_non_blank("override_note")}, 'unknown_prompt_id', 'blank_note') AS reason
FROM review_decisions ANTI JOIN steps USING (decision_id)"""

REVISION_HISTORY = (
    f"WITH {REVIEW_STEPS_CTE} SELECT * FROM steps WHERE superseded_at IS NOT NULL"
)

THRESHOLD_SWEEP = f"""
WITH {MAPPINGS_CTE}
SELECT pct::INT AS threshold_pct, count(*) FILTER (confidence < pct / 100) AS gated,
       count(*) FILTER (confidence >= pct / 100) AS auto_passed,
       count(*) FILTER (confidence < pct / 100 AND overridden) AS overrides_caught,
       count(*) FILTER (confidence >= pct / 100 AND overridden) AS overrides_missed,
       {rate("gated", "count(prompt_id)")} AS review_rate
FROM range(50, 101, 5) thresholds (pct) LEFT JOIN mappings ON true GROUP BY pct"""

COMPILED_RULES = f"""
WITH {MAPPINGS_CTE}
SELECT prompt_id, db_name, source_table, source_column,
       (row_number() OVER (PARTITION BY db_name, source_table ORDER BY generated_at, prompt_id))::INT AS rule_no,
       target_column, transformation_rule AS logic, confidence, human_reviewed, override_note,
       is_pending AS is_violation, NOT bool_or(is_pending) OVER (PARTITION BY db_name) AS rules_ready
FROM mappings"""

RULE_PROBLEMS = rf"""
WITH {MAPPINGS_CTE},
rules AS (
    SELECT *, split_part(regexp_replace(coalesce(transformation_rule, ''), '(?s)/\*.*?\*/', ' ', 'g'), '--', 1)
               AS logic,
           count(*) OVER (PARTITION BY db_name, source_table, lower(target_column)) AS uses,
           (db_name, source_table, source_column) IN (SELECT (db_name, table_name, column_name) FROM source_catalog)
               AS is_known
    FROM mappings)
FROM (SELECT prompt_id, unnest([
          if(coalesce(target_column, '') = '', 'no_target', NULL),
          if({is_non_blank("logic")}, NULL, 'no_logic'),
          if(regexp_matches(logic, '\bAS\s+({UNSUPPORTED_TYPES})\s*[()<]', 'i'), 'refused_type', NULL),
          if(is_known, NULL, 'unknown_column'),
          if(target_column != '' AND uses > 1, 'duplicate_target', NULL)]) AS problem,
          db_name, source_table, source_column
      FROM rules)
WHERE problem IS NOT NULL"""

KEY_RENAME_CONFLICTS = f"""
WITH {MAPPINGS_CTE}
SELECT k.db_name, table_name, column_name, ref_table, ref_column, c.target_column AS child_target,
       p.target_column AS parent_target
FROM source_catalog k
JOIN newest c ON c.db_name = k.db_name AND c.source_table = table_name AND c.source_column = column_name
JOIN newest p ON p.db_name = k.db_name AND p.source_table = ref_table AND p.source_column = ref_column
WHERE ref_table != table_name AND '' NOT IN (c.target_column, p.target_column) AND c.target_column != p.target_column"""

MIGRATION_PLAN = f"""
WITH problems AS ({RULE_PROBLEMS}),
counted AS (
    SELECT db_name, source_table AS table_name, list(source_column) AS columns,
           count(*) FILTER (NOT skipped) AS active, count(*) FILTER (skipped) AS inactive,
           count(*) FILTER (NOT skipped AND prompt_id IN (SELECT prompt_id FROM problems)) AS defective
    FROM (SELECT *, prompt_id IN (SELECT prompt_id FROM problems WHERE problem IN ('no_target', 'no_logic')) AS skipped
          FROM mapping_proposals)
    GROUP BY 1, 2)
SELECT *, if(db_status != 'ready', 'hold', if(active_rules > 0, 'load', 'skip')) AS action FROM (
    SELECT db_name, table_name, load_position, coalesce(active, 0) AS active_rules,
           coalesce(inactive, 0) AS skipped_rules, coalesce(defective, 0) AS defective_rules,
           list_filter(['updated_ts', 'created_ts', 'enc_dt', 'admit_dt', 'discharge_dt'],
                       lambda c: list_contains(columns, c))[1] AS cursor_column,
           CASE WHEN pending IS NULL THEN 'unmapped' WHEN pending > 0 THEN 'paused'
                WHEN NOT order_complete THEN 'cyclic'
                WHEN sum(defective) OVER (PARTITION BY db_name) > 0 THEN 'defective' ELSE 'ready' END AS db_status
    FROM ({LOAD_ORDER}) LEFT JOIN counted USING (db_name, table_name) LEFT JOIN ({GATE_STATUS}) USING (db_name))"""

STALE_TARGETS = f"""
WITH {MAPPINGS_CTE},
exports AS (
    SELECT db_name, max(decision_id) FILTER (confidence < 0.8::DOUBLE) AS export_decision_id
    FROM mappings LEFT JOIN (SELECT prompt_id, decision_id FROM steps WHERE revision_no = 1) USING (prompt_id)
    GROUP BY db_name HAVING NOT bool_or(is_pending)),
exported AS (
    SELECT p.prompt_id, export_decision_id, coalesce(s.target_column, p.target_column) AS old_target,
           coalesce(s.transformation_rule, p.transformation_rule) AS old_rule
    FROM mapping_proposals p JOIN exports USING (db_name)
    LEFT JOIN steps s ON s.prompt_id = p.prompt_id AND s.decision_id <= export_decision_id
    QUALIFY row_number() OVER (PARTITION BY p.prompt_id ORDER BY s.decision_id DESC) = 1)
SELECT db_name, source_table, export_decision_id,
       count(*) FILTER (target_column IS DISTINCT FROM old_target) AS renamed_rules,
       count(*) FILTER (transformation_rule IS DISTINCT FROM old_rule) AS rewritten_rules,
       list(DISTINCT source_column ORDER BY source_column) AS source_columns
FROM mappings JOIN exported USING (prompt_id)
WHERE target_column IS DISTINCT FROM old_target OR transformation_rule IS DISTINCT FROM old_rule GROUP BY 1, 2, 3"""

_RULE_WITHOUT_COMMENTS = strip(
    r"split_part(regexp_replace(transformation_rule, '(?s)/\*.*?\*/', ' ', 'g'), '--', 1)"
)
_COMPARISON_COLUMNS = rf"""db_name, source_table, source_column, prompt_id, target_column, if(transformation_rule IS NULL, NULL,
    regexp_replace({_RULE_WITHOUT_COMMENTS}, '[\s\pZ]+AS[\s\pZ]+[\pL\pM\pN_]+$', '', 'i')) AS logic"""

MAPPING_CHANGES = f"""
WITH {MAPPINGS_CTE},
answers AS (
    SELECT {_COMPARISON_COLUMNS}, confidence, is_error FROM mapper_responses JOIN ({TYPED_RESPONSES}) USING (prompt_id)
    QUALIFY row_number()
        OVER (PARTITION BY db_name, source_table, source_column ORDER BY received_at DESC, prompt_id DESC) = 1)
SELECT db_name, source_table, source_column, o.prompt_id AS old_prompt_id, n.prompt_id AS new_prompt_id,
       o.target_column AS old_target, n.target_column AS new_target,
       CASE WHEN is_error THEN 'error' WHEN o.prompt_id IS NULL THEN 'new'
            WHEN o.logic IS DISTINCT FROM n.logic THEN 'rewritten'
            WHEN old_target IS DISTINCT FROM new_target THEN 'renamed' ELSE 'same' END AS outcome,
       confidence < 0.8::DOUBLE AS needs_review,
       coalesce(human_reviewed AND outcome LIKE 're%' AND NOT needs_review, false) AS undoes_review
FROM answers n
LEFT JOIN (SELECT {_COMPARISON_COLUMNS}, human_reviewed FROM newest) o USING (db_name, source_table, source_column)"""
