"""DuckDB SQL reference queries for ``queries.keys``."""

from tableferry.queries.hospital import CORE_TABLES
from tableferry.queries.keys import (
    KEY_SEARCH_TABLES,
    KEY_TEST_TABLES,
    LINK_SEARCH_TABLES,
    EXACT_INCLUSION_LINKS,
)
from tableferry.queries.shared_sql import aggregate_per_column, is_non_blank, union


def _key_check_cte(tables: list[str]) -> str:
    value_expr = f"if({is_non_blank('#')}, #, NULL)"
    counts_sql = aggregate_per_column(
        tables,
        row_count="count(*)",
        present_count=f"count({value_expr})",
        distinct_count=f"count(DISTINCT {value_expr})",
    )
    return f"tested AS (SELECT *, row_count > 0 AND distinct_count = row_count AS is_key FROM ({counts_sql}))"


_KEYS_CTE = f"""keys AS (
    SELECT table_name, column_name AS key_column,
           CASE WHEN ordinal = 1 AND table_name IN {tuple(CORE_TABLES)} THEN 1
                WHEN NOT ends_with(column_name, '_id') THEN 4
                WHEN stem != '' AND (contains(stem, letters) OR contains(letters, stem)) THEN 2 ELSE 3 END AS tier
    FROM (SELECT *, regexp_replace(column_name[:-4], '[^a-z]', '', 'g') AS stem,
                 regexp_replace(table_name, '[^a-z]', '', 'g') AS letters FROM tested WHERE is_key)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY tier, ordinal) = 1)"""

CANDIDATE_KEYS = (
    f"WITH {_key_check_cte(KEY_TEST_TABLES)} SELECT * EXCLUDE (ordinal) FROM tested"
)

PRIMARY_KEYS = f"""
WITH {_key_check_cte(KEY_SEARCH_TABLES)}, {_KEYS_CTE}
SELECT * FROM (SELECT DISTINCT table_name FROM tested) LEFT JOIN keys USING (table_name)"""

_DISTINCT_VALUES_SQL = union(
    f"""SELECT DISTINCT '{table}' AS table_name, column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v)
    WHERE column_name IN (SELECT key_column FROM keys) AND {is_non_blank("v")}"""
    for table in LINK_SEARCH_TABLES
)

FOREIGN_KEYS = f"""
WITH {_key_check_cte(LINK_SEARCH_TABLES)}, {_KEYS_CTE}, vals AS ({_DISTINCT_VALUES_SQL}),
candidates AS (
    SELECT t.table_name, t.column_name, k.table_name AS parent, count(c.v) > 0 AND count(c.v) = count(p.v) AS confirmed
    FROM tested t JOIN keys k ON k.key_column = t.column_name AND k.table_name != t.table_name
    LEFT JOIN vals c ON c.table_name = t.table_name AND c.column_name = t.column_name
    LEFT JOIN vals p ON p.table_name = k.table_name AND p.column_name = k.key_column AND p.v = c.v
    GROUP BY ALL)
SELECT table_name, column_name, count(*)::INT AS candidate_count, min(parent) FILTER (confirmed) AS ref_table
FROM candidates GROUP BY ALL"""

INCLUSIONS = union(
    f"""SELECT '{child}' AS child, '{parent}' AS parent,
           count(*) AS child_values, count(*) - count(p) AS missing_values,
           child_values > 0 AND missing_values = 0 AS is_included
    FROM (SELECT DISTINCT {child.column}::VARCHAR AS c FROM {child.table} WHERE {is_non_blank(child.column)})
    LEFT JOIN (SELECT DISTINCT {parent.column}::VARCHAR AS p FROM {parent.table}) ON c = p"""
    for child, parent in EXACT_INCLUSION_LINKS
)

DECLARED_FOREIGN_KEYS = """
SELECT c.db_name, c.table_name AS from_table, c.column_name AS from_column, c.ref_table AS to_table,
       c.ref_column AS to_column, c.ref_table = c.table_name AS is_self,
       EXISTS (FROM source_catalog t WHERE t.db_name = c.db_name AND t.table_name = c.ref_table) AS table_known,
       p.column_id IS NOT NULL AS column_known, coalesce(p.is_primary_key, false) AS refers_to_key
FROM source_catalog c LEFT JOIN source_catalog p
ON p.db_name = c.db_name AND p.table_name = c.ref_table AND p.column_name = c.ref_column
WHERE c.ref_table IS NOT NULL"""

_GRAPH_CTES = """nodes AS (SELECT DISTINCT db_name, table_name FROM source_catalog),
edges AS (
    SELECT DISTINCT c.db_name, c.table_name, ref_table AS parent
    FROM source_catalog c JOIN nodes p ON p.db_name = c.db_name AND p.table_name = ref_table
    WHERE ref_table != c.table_name),
reach AS (
    FROM edges UNION
    SELECT r.db_name, r.table_name, e.parent
    FROM reach r JOIN edges e ON e.db_name = r.db_name AND e.table_name = r.parent)"""

LOAD_ORDER = f"""
WITH RECURSIVE {_GRAPH_CTES},
needs AS (
    SELECT db_name, table_name, coalesce(list(parent) FILTER (parent IS NOT NULL), []) AS parents
    FROM nodes LEFT JOIN edges USING (db_name, table_name) GROUP BY ALL),
steps AS (
    SELECT DISTINCT db_name, []::VARCHAR[] AS placed FROM nodes
    UNION ALL
    SELECT db_name, list_append(placed, min(table_name)) FROM steps JOIN needs USING (db_name)
    WHERE NOT list_contains(placed, table_name) AND list_has_all(placed, parents) GROUP BY db_name, placed)
SELECT n.db_name, table_name, len(parents)::INT AS parent_count, len(placed)::INT AS load_position,
       bool_and(placed IS NOT NULL) OVER (PARTITION BY n.db_name) AS order_complete
FROM needs n LEFT JOIN steps s ON s.db_name = n.db_name AND placed[-1] = table_name"""

LOAD_WAVES = f"""
WITH RECURSIVE {_GRAPH_CTES},
stuck AS (
    SELECT r.db_name, r.table_name FROM reach r
    JOIN reach c ON c.db_name = r.db_name AND c.table_name = r.parent AND c.parent = c.table_name),
sound AS (FROM edges ANTI JOIN stuck USING (db_name, table_name)),
depths AS (
    SELECT db_name, table_name, 0 AS depth FROM nodes ANTI JOIN edges USING (db_name, table_name)
    UNION
    SELECT e.db_name, e.table_name, depth + 1
    FROM depths d JOIN sound e ON e.db_name = d.db_name AND e.parent = d.table_name),
levels AS (SELECT db_name, table_name, max(depth) AS load_level FROM nodes NATURAL LEFT JOIN depths GROUP BY ALL)
SELECT *, load_level IS NOT NULL AS is_resolved,
       if(is_resolved, count(*) OVER (PARTITION BY db_name, load_level), NULL) AS wave_size
FROM levels"""

CYCLE_GROUPS = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT a.db_name, a.table_name, min(a.parent) AS group_name, count(*) AS group_size, count(e.parent) AS parents_in_group
FROM reach a JOIN reach b ON b.db_name = a.db_name AND b.table_name = a.parent AND b.parent = a.table_name
LEFT JOIN edges e ON e.db_name = a.db_name AND e.table_name = a.table_name AND e.parent = a.parent
GROUP BY ALL"""

REQUIRED_TABLES = f"""
WITH RECURSIVE {_GRAPH_CTES},
bounds AS (SELECT db_name, table_name, count(*) AS longest FROM reach GROUP BY ALL),
walks AS (
    SELECT db_name, table_name, parent, 1 AS steps, longest FROM edges JOIN bounds USING (db_name, table_name)
    UNION
    SELECT w.db_name, w.table_name, e.parent, steps + 1, longest
    FROM walks w JOIN edges e ON e.db_name = w.db_name AND e.table_name = w.parent WHERE steps < longest)
SELECT db_name, table_name, parent AS required_table, min(steps) AS distance
FROM walks WHERE parent != table_name GROUP BY ALL"""
