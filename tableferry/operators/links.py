"""Declared foreign keys tested on the rows, whatever their number of columns and the names of their two ends."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tableferry.frames import Tables, aggregate, in_table_groups, session_of, union_all
from tableferry.functions.sql import ident

FOREIGN_KEY_SCHEMA = "from_table STRING, from_columns ARRAY<STRING>, to_table STRING, to_columns ARRAY<STRING>"
LINK_SCHEMA = "key_no INT, state STRING, key_values ARRAY<STRING>, child_rows BIGINT"

_PARENT = -1


class ForeignKey(NamedTuple):
    from_table: str
    from_columns: tuple[str, ...]
    to_table: str
    to_columns: tuple[str, ...]

    def fits(self, tables: Tables) -> bool:
        """Whether the tables have both of its ends."""
        ends = (self.from_table, self.from_columns), (self.to_table, self.to_columns)
        is_paired = len(self.from_columns) == len(self.to_columns) > 0
        return is_paired and all(
            table in tables and set(own) <= set(tables[table].columns)
            for table, own in ends
        )


class _ParentKey(NamedTuple):
    table: str
    columns: tuple[str, ...]
    as_text: tuple[bool, ...]


def collect_foreign_keys(
    constraints: DataFrame, db_name: str, tables: Iterable[str]
) -> list[ForeignKey]:
    """Fetch the distinct constraints that start at the given tables. Like rules, they become part of a plan."""
    own = constraints.filter(
        (F.col("db_name") == db_name) & F.col("from_table").isin(list(tables))
    )
    rows = own.select(*ForeignKey._fields).dropna().collect()
    found = {
        ForeignKey(child, tuple(columns), parent, tuple(keys))
        for child, columns, parent, keys in rows
    }
    return sorted(found, key=repr)


def count_links(tables: Tables, foreign_keys: Mapping[int, ForeignKey]) -> DataFrame:
    """The ``child_rows`` of one or more numbered foreign keys, by ``key_no`` and ``state``.

    A row is ``linked`` if exactly one parent has its key, ``orphaned`` if none has, and ``ambiguous`` if several have.
    As in SQL, a row with a null in any key column refers to nothing; it is ``unset``. Orphaned and ambiguous rows are
    counted for each of their ``key_values``, the others in total.

    Columns of different types compare as text, unless both are exact numbers. All foreign keys to one parent key share
    a shuffle, to which each task sends one row per distinct key, so a frequent key costs no more than a rare one.
    """
    by_parent: dict[_ParentKey, dict[int, ForeignKey]] = {}
    for number, key in foreign_keys.items():
        by_parent.setdefault(_parent_key(tables, key), {})[number] = key

    def count(parents: Mapping[_ParentKey, Mapping[int, ForeignKey]]) -> DataFrame:
        return union_all(
            _count_children(tables, parent, children)
            for parent, children in parents.items()
        )

    return in_table_groups(session_of(tables), by_parent, count)


def _parent_key(tables: Tables, key: ForeignKey) -> _ParentKey:
    def differ(own: str, theirs: str) -> bool:
        types = (
            tables[key.from_table].schema[own].dataType,
            tables[key.to_table].schema[theirs].dataType,
        )
        return types[0] != types[1] and not all(
            isinstance(each, (IntegralType, DecimalType)) for each in types
        )

    return _ParentKey(
        key.to_table,
        key.to_columns,
        tuple(map(differ, key.from_columns, key.to_columns)),
    )


def _count_children(
    tables: Tables, parent: _ParentKey, children: Mapping[int, ForeignKey]
) -> DataFrame:
    parts = [f"part_{place}" for place in range(len(parent.columns))]

    def keys_of(holder: int, table: str, columns: Sequence[str]) -> DataFrame:
        values = (
            f"string({ident(name)})" if text else ident(name)
            for name, text in zip(columns, parent.as_text)
        )
        return tables[table].selectExpr(*values, str(holder)).toDF(*parts, "holder")

    held = [
        keys_of(number, key.from_table, key.from_columns)
        for number, key in children.items()
    ]
    per_key = aggregate(
        union_all([keys_of(_PARENT, parent.table, parent.columns), *held]),
        parts,
        f"count_if(holder = {_PARENT}) AS parents",
        f"map({', '.join(f'{number}, count_if(holder = {number})' for number in children)}) AS children",
    )
    states = per_key.selectExpr(
        f"""CASE WHEN {" OR ".join(f"{part} IS NULL" for part in parts)} THEN 'unset'
            WHEN parents = 1 THEN 'linked' WHEN parents = 0 THEN 'orphaned' ELSE 'ambiguous' END AS state""",
        f"array({', '.join(f'string({part})' for part in parts)}) AS texts",
        "explode(children) AS (key_no, child_rows)",
    )
    groups = [
        "key_no",
        "state",
        "IF(state IN ('orphaned', 'ambiguous'), texts, NULL) AS key_values",
    ]
    return aggregate(
        states.filter("child_rows > 0"), groups, "sum(child_rows) AS child_rows"
    )
