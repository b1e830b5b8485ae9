"""Verify and discover primary and foreign keys from table data.

A value is present unless it is null, empty or only whitespace. Present values are compared exactly,
without trimming, and as strings when the types differ: ``7`` matches neither ``'007'`` nor ``' 7'``.
"""

import math
import re
from collections.abc import Container, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tableferry.frames import (
    Tables,
    aggregate,
    local_frame,
    lookup_join,
    get_spark_session,
    union_all,
)
from tableferry.functions.sql import ident
from tableferry.functions.text import as_text, is_not_blank
from tableferry.operators.constraints import column_pairs
from tableferry.operators.profile import COLUMN_KEY, column_statistics, null_profile
from tableferry.operators.sketches import estimate_cardinality
from tableferry.session import materialize

# At this sample size, the standard error of the inclusion ratio is below 0.008.
INCLUSION_SAMPLE_SIZE = 4_096


class TableColumn(NamedTuple):
    table: str
    column: str

    def __str__(self) -> str:
        return f"{self.table}.{self.column}"


class Link(NamedTuple):
    """An inclusion dependency: every value of the child column should exist in the parent column."""

    child: TableColumn
    parent: TableColumn

    @classmethod
    def between(cls, child: str, parent: str) -> "Link":
        """Build a link from two ``table.column`` names."""
        return cls(
            TableColumn(*child.split(".", 1)), TableColumn(*parent.split(".", 1))
        )


class Key(NamedTuple):
    """A candidate key. Tiers: 1 = declared, 2 = ``_id`` named after its table, 3 = other ``_id``, 4 = anything else."""

    column: str
    tier: int


def _blank_to_null_expr(field: StructField) -> str:
    name = ident(field.name)
    return (
        f"IF({is_not_blank(name)}, {name}, NULL)"
        if isinstance(field.dataType, StringType)
        else name
    )


def nullify_blanks(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Select ``columns`` (all by default), replacing blank strings with null."""
    fields = df.schema if columns is None else [df.schema[name] for name in columns]
    return df.selectExpr(
        *(f"{_blank_to_null_expr(field)} AS {ident(field.name)}" for field in fields)
    )


def verify_keys(tables: Tables) -> DataFrame:
    """Use exact counts to check whether each column is a key: unique, with no null or blank values."""
    stats_df = column_statistics(
        {table: nullify_blanks(df) for table, df in tables.items()}
    )
    return stats_df.selectExpr(
        *COLUMN_KEY,
        "row_count",
        "row_count - null_count AS present_count",
        "cardinality AS distinct_count",
        "row_count > 0 AND cardinality = row_count AS is_key",
    )


def rank_candidates(
    table: str, columns: Sequence[str], declared: Sequence[str] = ()
) -> list[Key]:
    """Rank primary key candidates by tier, so that a free-text column that happens to be unique comes last."""

    def normalize_name(name: str) -> str:
        return re.sub("[^a-z]", "", name.lower())

    def get_tier(column: str) -> int:
        if column in declared:
            return 1
        if not column.lower().endswith("_id"):
            return 4
        stem = normalize_name(column[:-3])
        return (
            2
            if stem and (stem in normalize_name(table) or normalize_name(table) in stem)
            else 3
        )

    return sorted(
        (Key(column, get_tier(column)) for column in columns), key=lambda key: key.tier
    )


def discover_primary_keys(
    tables: Tables, declared: Mapping[str, Sequence[str]] | None = None
) -> dict[str, Key | None]:
    """Return each table's highest-ranked candidate that is a valid key, or None if there is none.

    For most tables the first candidate is valid, so only that column is read. For the others, a
    shuffle-free scan excludes columns with nulls or blanks, and the rest are verified with exact counts.
    """
    candidates = {
        table: rank_candidates(table, df.columns, (declared or {}).get(table, ()))
        for table, df in tables.items()
    }

    def filter_columns(
        check, condition: str, columns: Iterable[tuple[str, str]]
    ) -> set[tuple[str, str]]:
        columns_by_table: dict[str, list[str]] = {}
        for table, column in sorted(columns):
            columns_by_table.setdefault(table, []).append(column)
        if not columns_by_table:
            return set()
        results_df = check(
            {
                table: nullify_blanks(tables[table], names)
                for table, names in columns_by_table.items()
            }
        )
        return set(
            map(tuple, results_df.filter(condition).select(*COLUMN_KEY).collect())
        )

    valid_keys = filter_columns(
        verify_keys,
        "is_key",
        ((table, keys[0].column) for table, keys in candidates.items()),
    )
    unresolved_tables = candidates.keys() - {table for table, _ in valid_keys}
    remaining = (
        (table, key.column)
        for table in unresolved_tables
        for key in candidates[table][1:]
    )
    valid_keys |= filter_columns(
        verify_keys,
        "is_key",
        filter_columns(null_profile, "row_count > 0 AND null_count = 0", remaining),
    )
    return {
        table: next((key for key in keys if (table, key.column) in valid_keys), None)
        for table, keys in candidates.items()
    }


def _unpivot_values(
    tables: Tables,
    columns: Sequence[TableColumn],
    subset: Container[TableColumn] | None = None,
) -> DataFrame:
    """Unpivot present values to ``(column_no, value)`` in one scan per table.

    Values are cast to BIGINT if all ``columns`` are integral, and to strings otherwise.
    """
    fields = [tables[column.table].schema[column.column] for column in columns]
    all_integral = all(isinstance(field.dataType, IntegralType) for field in fields)
    stack_args: dict[str, list[str]] = {}
    for column_no, (column, field) in enumerate(zip(columns, fields)):
        value_expr = (
            f"CAST({ident(field.name)} AS BIGINT)"
            if all_integral
            else as_text(_blank_to_null_expr(field), field.dataType)
        )
        if subset is None or column in subset:
            stack_args.setdefault(column.table, []).append(f"{column_no}, {value_expr}")
    values_df = union_all(
        tables[table].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (column_no, value)"
        )
        for table, args in stack_args.items()
    )
    return values_df.filter("value IS NOT NULL")


def _distinct_link_columns(links: Iterable[Link]) -> list[TableColumn]:
    return sorted({column for link in links for column in link})


def verify_inclusion(tables: Tables, links: Sequence[Link]) -> DataFrame:
    """For each link, count the distinct child values and those missing from the parent.

    Instead of joining on values, each value is aggregated to a bitset of the columns containing it. All
    links share one shuffle, each column is read only once, and partial aggregation limits skew from hot keys.
    """
    spark = get_spark_session(tables)
    columns = _distinct_link_columns(links)
    column_index = {column: column_no for column_no, column in enumerate(columns)}
    rows = {
        (str(child), str(parent), column_index[child], column_index[parent])
        for child, parent in links
    }
    links_df = local_frame(
        spark, rows, "child STRING, parent STRING, child_no INT, parent_no INT"
    )
    if links:
        overlaps_df = _count_value_overlaps(tables, columns)
    else:
        overlaps_df = local_frame(spark, [], "holders ARRAY<INT>, value_count BIGINT")
    counts_df = aggregate(
        links_df.join(
            overlaps_df.selectExpr("*", "explode_outer(holders) AS child_no"),
            "child_no",
            "left",
        ),
        ["child", "parent"],
        "coalesce(sum(value_count), 0) AS child_values",
        "coalesce(sum(IF(array_contains(holders, parent_no), 0, value_count)), 0) AS missing_values",
    )
    return counts_df.selectExpr(
        "*", "child_values > 0 AND missing_values = 0 AS is_included"
    )


def _count_value_overlaps(tables: Tables, columns: Sequence[TableColumn]) -> DataFrame:
    """Count the distinct values that occur in exactly the columns listed in ``holders``."""
    bitmask_exprs = ", ".join(
        f"bit_or(IF(column_no DIV 64 = {word_index}, shiftleft(1L, column_no % 64), 0L))"
        for word_index in range(math.ceil(len(columns) / 64))
    )
    bitsets_df = aggregate(
        _unpivot_values(tables, columns), ["value"], f"array({bitmask_exprs}) AS bits"
    )
    column_indices_expr = f"filter(sequence(0, {len(columns) - 1}), n -> getbit(bits[int(n DIV 64)], n % 64) = 1) AS holders"
    return aggregate(bitsets_df, ["bits"], "count(*) AS value_count").selectExpr(
        column_indices_expr, "value_count"
    )


def estimate_inclusion(
    tables: Tables, links: Sequence[Link], sample_size: int = INCLUSION_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the fraction of each child's distinct values found in its parent, without shuffling either column.

    Roughly ``sample_size`` child values with the lowest hashes form a uniform sample of its distinct
    values. The sample is broadcast and matched against the parent in one full scan.
    """
    links, columns = list(dict.fromkeys(links)), _distinct_link_columns(links)
    children = sorted({link.child for link in links})
    child_dfs = {
        str(child): nullify_blanks(tables[child.table], [child.column])
        for child in children
    }
    cardinality_df = estimate_cardinality(child_dfs)
    cardinalities = dict(
        map(tuple, cardinality_df.select("table_name", "approx_distinct").collect())
    )

    sample_rates = ", ".join(
        f"{sample_size / max(cardinalities.get(str(column), 0), sample_size)!r}D"
        for column in columns
    )
    sample_condition = f"shiftrightunsigned(xxhash64(value), 11) < array({sample_rates})[column_no] * {2**53}"
    sample_df = (
        _unpivot_values(tables, columns, children)
        .filter(sample_condition)
        .distinct()
        .toDF("child_no", "value")
    )
    rows = [
        (*map(str, link), cardinalities[str(link.child)], *map(columns.index, link))
        for link in links
    ]
    schema = "child STRING, parent STRING, approx_child_values BIGINT, child_no INT, column_no INT"
    link_samples_df = materialize(
        local_frame(get_spark_session(tables), rows, schema).join(
            sample_df, "child_no", "left"
        )
    )

    join_keys = ["column_no", "value"]
    parent_values_df = _unpivot_values(tables, columns, {link.parent for link in links})
    matched_df = (
        parent_values_df.join(F.broadcast(link_samples_df), join_keys, "left_semi")
        .distinct()
        .selectExpr("*", "true AS is_found")
    )
    ratio_expr = "try_divide(count(is_found), count(value)) AS approx_share"
    return aggregate(
        link_samples_df.join(matched_df, join_keys, "left"),
        ["child", "parent", "approx_child_values"],
        ratio_expr,
    )


def candidate_links(tables: Tables, keys: Mapping[str, Key | None]) -> list[Link]:
    """Return links for columns whose name exactly matches another table's key. No fuzzy matching is done."""
    tables_by_key: dict[str, list[str]] = {}
    for table, key in keys.items():
        if key:
            tables_by_key.setdefault(key.column, []).append(table)
    return [
        Link(TableColumn(table, column), TableColumn(parent, column))
        for table, df in tables.items()
        for column in df.columns
        for parent in tables_by_key.get(column, ())
        if parent != table
    ]


def discover_foreign_keys(tables: Tables, keys: Mapping[str, Key | None]) -> DataFrame:
    """Return one row per candidate foreign key column.

    ``ref_table`` is the first parent table, by name, that contains all of the column's values.
    """
    links = candidate_links(tables, keys)
    rows = [(*map(str, link), *link.child, link.parent.table) for link in links]
    schema = "child STRING, parent STRING, table_name STRING, column_name STRING, ref_table STRING"
    inclusion_df = verify_inclusion(tables, links).join(
        local_frame(get_spark_session(tables), rows, schema), ["child", "parent"]
    )
    return aggregate(
        inclusion_df,
        COLUMN_KEY,
        "CAST(count(*) AS INT) AS candidate_count",
        "min(IF(is_included, ref_table, NULL)) AS ref_table",
    )


def declared_foreign_keys(
    catalog: DataFrame, constraints: DataFrame | None = None
) -> DataFrame:
    """Return foreign key edges from ``constraints`` if given, otherwise from the catalog.

    Flags mark self-references, whether the referenced table and column exist, and whether that column is a primary key.
    """
    edge_exprs = (
        "table_name AS from_table",
        "column_name AS from_column",
        "ref_table AS to_table",
        "ref_column AS to_column",
    )
    catalog_edges_df = catalog.filter("ref_table IS NOT NULL").selectExpr(
        "db_name", *edge_exprs
    )
    edges_df = catalog_edges_df if constraints is None else column_pairs(constraints)
    known_tables_df = catalog.selectExpr(
        "db_name", "table_name AS to_table", "true AS has_table"
    ).distinct()
    known_columns_df = catalog.selectExpr(
        "db_name",
        "table_name AS to_table",
        "column_name AS to_column",
        "is_primary_key",
    )
    joined_df = lookup_join(edges_df, known_tables_df, ["db_name", "to_table"])
    return lookup_join(
        joined_df, known_columns_df, ["db_name", "to_table", "to_column"]
    ).selectExpr(
        *edges_df.columns,
        "to_table = from_table AS is_self",
        "has_table IS NOT NULL AS table_known",
        "is_primary_key IS NOT NULL AS column_known",
        "coalesce(is_primary_key, false) AS refers_to_key",
    )
