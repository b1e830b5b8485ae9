"""Exact column profiling.

Each scan covers all columns of a table. Values are pre-aggregated within each task before the shuffle, so
frequent values do not cause skew. When samples are needed, a lightweight first pass computes an upper bound
on the sample candidates, and only those candidates are shuffled as text.
"""

from collections.abc import Container, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    TimestampNTZType,
    VariantType,
)

from tableferry.frames import (
    Tables,
    aggregate,
    local_frame,
    lookup_join,
    get_spark_session,
    union_all,
)
from tableferry.functions.sql import ident, literal, safe_ratio, string_array
from tableferry.functions.text import as_text, normalize_code

# Columns with at most this many distinct values are listed in full; all others are sampled.
LOW_CARDINALITY_THRESHOLD = 25
SAMPLE_SIZE = 10

COLUMN_KEY = ["table_name", "column_name"]
_VALUE_KEY = ["column_no", "number", "moment", "text_key"]
_DIGEST_LENGTH = 64
_MAX_SAFE_BIGINT_DIGITS = 18

# Bounds are computed from hash bucket minima over a sample: each task's first rows plus about one in N of the rest.
_BOUND_SAMPLE_ROWS = 1024
_BOUND_SAMPLE_STRIDE = 16
_BUCKETS_PER_VALUE = 4


def column_catalog(tables: Tables) -> DataFrame:
    """Return one row of schema metadata per column."""
    rows = [
        (table, field.name, ordinal, field.dataType.simpleString())
        for table, df in tables.items()
        for ordinal, field in enumerate(df.schema, 1)
    ]
    return local_frame(
        get_spark_session(tables),
        rows,
        "table_name STRING, column_name STRING, ordinal INT, data_type STRING",
    )


def row_counts(tables: Tables) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(table)} AS table_name", "count(*) AS row_count")
        for table, df in tables.items()
    )


def null_counts_expr(columns: Sequence[str]) -> str:
    """Build an aggregate expression that maps each column name to its null count."""
    map_entries = ", ".join(
        f"{literal(name)}, count(*) - count({ident(name)})" for name in columns
    )
    return f"CAST(map({map_entries}) AS MAP<STRING, BIGINT>) AS null_counts"


def table_counts(df: DataFrame, columns: Container[str] | None = None) -> DataFrame:
    """Return a single row with ``row_count`` and the ``null_counts`` of the given columns (all by default)."""
    selected_columns = [
        name for name in df.columns if columns is None or name in columns
    ]
    return df.selectExpr("count(*) AS row_count", null_counts_expr(selected_columns))


def null_profile(tables: Tables) -> DataFrame:
    """Compute row count, null count and null rate per column without shuffling values. Empty strings are not null."""
    counts_df = union_all(
        table_counts(df).selectExpr(f"{literal(table)} AS table_name", "*")
        for table, df in tables.items()
    )
    exploded_df = counts_df.selectExpr(
        "table_name", "row_count", "explode(null_counts) AS (column_name, null_count)"
    )
    return exploded_df.selectExpr(
        *COLUMN_KEY,
        "row_count",
        "null_count",
        f"{safe_ratio('null_count', 'row_count')} AS null_rate",
    )


def column_name_exprs(tables: Tables) -> list[str]:
    """Build expressions that resolve the compact ``column_no`` used in shuffles to table and column names."""
    table_names = [table for table, df in tables.items() for _ in df.columns]
    column_names = [name for df in tables.values() for name in df.columns]
    return [
        f"{string_array(table_names)}[column_no] AS table_name",
        f"{string_array(column_names)}[column_no] AS column_name",
    ]


def _tables_with_column_offsets(tables: Tables) -> list[tuple[int, DataFrame]]:
    """Pair each table with the ``column_no`` of its first column, skipping tables without columns."""
    offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    return [(offset, df) for offset, df in zip(offsets, tables.values()) if df.columns]


def _text_cast_exprs(df: DataFrame) -> list[str]:
    return [as_text(ident(field.name), field.dataType) for field in df.schema]


def unpivot_as_text(tables: Tables) -> DataFrame:
    """Unpivot the tables to ``(column_no, value_text)`` rows, numbering columns across all tables."""
    unpivoted_dfs = [
        # A plain posexplode would make Spark evaluate each row's array twice, once to check whether it is empty.
        df.selectExpr(f"array({', '.join(_text_cast_exprs(df))}) AS texts")
        .selectExpr("posexplode_outer(texts)")
        .selectExpr(f"pos + {offset} AS column_no", "col AS value_text")
        for offset, df in _tables_with_column_offsets(tables)
    ]
    return union_all(
        unpivoted_dfs
        or [
            local_frame(
                get_spark_session(tables), [], "column_no INT, value_text STRING"
            )
        ]
    )


def value_frequencies(tables: Tables, collation: str | None = None) -> DataFrame:
    """Compute ``row_count`` per column and ``value_text``, treating null as a single value.

    Strings are compared exactly unless the source database's ``collation``, such as ``UNICODE_CI_AI``, is given.
    Equivalent ``spellings`` are then merged into the most frequent one, with ties going to the smallest.
    """
    return _count_frequencies(tables, unpivot_as_text(tables), collation)


def smallest_value_frequencies(
    tables: Tables,
    collation: str | None = None,
    num_values: int = LOW_CARDINALITY_THRESHOLD + 1,
) -> DataFrame:
    """Compute the ``value_frequencies`` needed for sampling: at least the ``num_values`` smallest values per column."""
    flagged_df = _flag_sample_candidates(
        unpivot_as_text(tables),
        _compute_sample_bounds(tables, collation, num_values),
        collation,
    )
    return _count_frequencies(tables, flagged_df.filter("is_candidate"), collation)


def _collate_expr(text_expr: str, collation: str | None) -> str:
    return f"{text_expr} COLLATE {ident(collation)}" if collation else text_expr


def _compute_sample_bounds(
    tables: Tables, collation: str | None, num_values: int
) -> DataFrame:
    """Compute an upper ``bound`` on the ``num_values`` smallest values of each column where that many are found.

    The maximum of any ``num_values`` distinct values is a valid bound. The sample affects only how tight the bound
    is, never the results: roughly 500 values fall below it, regardless of column size.
    """
    row_id = "monotonically_increasing_id()"
    is_sampled = f"({row_id} & {2**33 - 1}) < {_BOUND_SAMPLE_ROWS} OR pmod(xxhash64({row_id}), {_BOUND_SAMPLE_STRIDE}) = 0"
    sampled_df = unpivot_as_text(
        {table: df.filter(is_sampled) for table, df in tables.items()}
    )
    bucket_expr = f"pmod(xxhash64(value_text), {_BUCKETS_PER_VALUE * num_values})"
    min_expr = f"min({_collate_expr('value_text', collation)}) AS bound"
    minima_df = aggregate(
        sampled_df.filter("value_text IS NOT NULL"),
        ["column_no", bucket_expr],
        min_expr,
    )
    ranked_df = minima_df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY column_no ORDER BY bound) AS rank"
    )
    return aggregate(
        ranked_df.filter(f"rank = {num_values}"), ["column_no"], "min(bound) AS bound"
    )


def _flag_sample_candidates(
    cells_df: DataFrame, bounds_df: DataFrame, collation: str | None
) -> DataFrame:
    """Set ``is_candidate`` for non-null values that do not exceed a bound. Broadcasts only one value per column."""
    is_candidate = f"coalesce({_collate_expr('value_text', collation)} <= bound, value_text IS NOT NULL) AS is_candidate"
    return cells_df.join(F.broadcast(bounds_df), "column_no", "left").selectExpr(
        "* EXCEPT (bound)", is_candidate
    )


def _count_frequencies(
    tables: Tables, cells_df: DataFrame, collation: str | None
) -> DataFrame:
    counts_df = aggregate(
        cells_df,
        ["column_no", "value_text"],
        "count(*) AS row_count",
        "1L AS spellings",
    )
    if collation:
        counts_df = aggregate(
            counts_df,
            ["column_no", f"{_collate_expr('value_text', collation)} AS collated"],
            "min(struct(-row_count, value_text)).value_text AS value_text",
            "sum(row_count) AS row_count",
            "count(*) AS spellings",
        )
    return counts_df.selectExpr(
        "column_no", *column_name_exprs(tables), "value_text", "row_count", "spellings"
    )


def column_statistics(tables: Tables) -> DataFrame:
    """Compute each column's ordinal, type, row count, null count, null rate and exact cardinality.

    Empty tables are included. Values are counted in their native types, which is cheaper than casting to string.
    """
    return _aggregate_statistics(
        tables,
        union_all(
            _value_groups(df, offset)
            for offset, df in _tables_with_column_offsets(tables)
        ),
    )


def value_summary(
    tables: Tables,
    collation: str | None = None,
    num_values: int = LOW_CARDINALITY_THRESHOLD + 1,
) -> DataFrame:
    """Summarize everything a profile needs in a few hundred rows per column.

    Returns the rows of ``smallest_value_frequencies`` plus two with a null ``value_text``: one for nulls and one for
    all remaining values. ``value_count`` is the number of distinct values a row represents. The remaining values are
    shuffled only as compact keys: bitmaps for numbers and digests for long strings.
    """
    group_keys = [*_VALUE_KEY, "value_text"]
    distinct_count = "IF(number IS NULL AND moment IS NULL AND text_key IS NULL, 0, bit_count(bit_or(bit)))"
    count_exprs = (
        "count(*) AS row_count",
        f"{distinct_count} AS value_count",
        f"{distinct_count} AS spellings",
    )
    metrics = ("row_count", "value_count", "spellings")
    bounds_df = _compute_sample_bounds(tables, collation, num_values)
    grouped_dfs = []
    for is_collated, cell_dfs in _keyed_cells(tables, collation).items():
        keyed_df = _flag_sample_candidates(
            union_all(cell_dfs), bounds_df, collation
        ).selectExpr(
            *("column_no", "number", "moment", "bit", "value_text AS whole_text"),
            _text_key_expr(),
            "IF(is_candidate, value_text, NULL) AS value_text",
        )
        counts_df = (
            _group_by_collation(keyed_df, group_keys, count_exprs, collation)
            if is_collated
            else aggregate(keyed_df, group_keys, *count_exprs)
        )
        grouped_dfs.append(counts_df.select("column_no", "value_text", *metrics))
    sum_exprs = (f"sum({name}) AS {name}" for name in metrics)
    summary_df = aggregate(
        union_all(grouped_dfs),
        ["column_no", "value_text", "value_count = 0"],
        *sum_exprs,
    )
    return summary_df.selectExpr(
        "column_no", *column_name_exprs(tables), "value_text", *metrics
    )


def value_keys(tables: Tables) -> DataFrame:
    """Encode each column's distinct values as compact keys, each with a ``row_count`` and a ``bits`` bitmap.

    Each distinct value sets one bit. The key for a column's nulls has no bits set.
    """
    cells_df = union_all(_keyed_cells(tables, None)[False]).selectExpr(
        "*", _text_key_expr()
    )
    return aggregate(
        cells_df,
        _VALUE_KEY,
        "count(*) AS row_count",
        "bit_or(IF(value_text IS NULL, 0L, bit)) AS bits",
    )


def filter_unseen_keys(keys_df: DataFrame, previous_keys_df: DataFrame) -> DataFrame:
    """Filter materialized ``value_keys`` down to the ``bits`` that are not set in ``previous_keys_df``.

    Previous keys outside the range of a column's new keys, as most IDs and timestamps are, are pruned before the
    join. Pruning broadcasts only two keys per column.
    """
    key_struct = f"struct({', '.join(_VALUE_KEY)})"
    ranges_df = aggregate(
        keys_df,
        ["column_no AS spanned"],
        f"min({key_struct}) AS lowest",
        f"max({key_struct}) AS highest",
    )
    # With an inner join here, Spark would push the next join below it and shuffle every previous key.
    is_in_range = F.expr(
        f"column_no = spanned AND {key_struct} >= lowest AND {key_struct} <= highest"
    )
    in_range_df = previous_keys_df.join(
        F.broadcast(ranges_df), is_in_range, "left_semi"
    )
    matched_df = lookup_join(
        in_range_df.select(*_VALUE_KEY, "bits"),
        keys_df.select(*_VALUE_KEY),
        _VALUE_KEY,
        "left_semi",
    )
    joined_df = lookup_join(
        keys_df, aggregate(matched_df, _VALUE_KEY, "bit_or(bits) AS seen"), _VALUE_KEY
    )
    return joined_df.selectExpr(
        *_VALUE_KEY, "bits & ~coalesce(seen, 0) AS bits"
    ).filter("bits != 0")


def _text_key_expr() -> str:
    return f"IF(number IS NULL AND moment IS NULL, {_hash_if_long('value_text')}, NULL) AS text_key"


def _keyed_cells(tables: Tables, collation: str | None) -> dict[bool, list[DataFrame]]:
    """Unpivot each cell to its text and, where the type allows, an equivalent compact grouping key.

    A collation applies only to columns without such a key. If one is given, those columns are scanned separately.
    """
    cell_dfs = {}
    for offset, df in _tables_with_column_offsets(tables):
        cell_exprs = {}
        for column_no, (text_expr, field) in enumerate(
            zip(_text_cast_exprs(df), df.schema), offset
        ):
            key_expr, key_type, bit_expr = _encode_grouping_key(field)
            numeric_key = key_expr if key_type == LongType() else "CAST(NULL AS BIGINT)"
            timestamp_key = (
                key_expr
                if key_type == TimestampNTZType()
                else "CAST(NULL AS TIMESTAMP_NTZ)"
            )
            is_collated = bool(collation) and key_expr not in (
                numeric_key,
                timestamp_key,
            )
            cell_exprs.setdefault(is_collated, []).append(
                f"{column_no}, {text_expr}, {numeric_key}, {timestamp_key}, {bit_expr}"
            )
        for is_collated, stack_rows in cell_exprs.items():
            stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_no, value_text, number, moment, bit)"
            cell_dfs.setdefault(is_collated, []).append(df.selectExpr(stack_expr))
    return cell_dfs


def _group_by_collation(
    keyed_df: DataFrame,
    group_keys: list[str],
    count_exprs: Sequence[str],
    collation: str,
) -> DataFrame:
    """Count cells by ``group_keys``, then merge strings whose collation keys have the same 126-bit digest.

    Spark hashes a collation key only inside a theta sketch. A single-value sketch ends with the value's 63-bit hash,
    or has only a header if the value compares equal to the empty string. Long strings are sketched before the
    shuffle; short strings are sketched after it, once per distinct value.
    """

    def build_digest_expr(text_expr: str) -> str:
        sketches = (
            f"theta_sketch_agg({_collate_expr(salted, collation)}, 4)"
            for salted in (text_expr, f"concat('#', {text_expr})")
        )
        return f"concat({', '.join(f'substring(substring({sketch}, 9), -8)' for sketch in sketches)})"

    is_long = f"octet_length(text_key) = {_DIGEST_LENGTH}"
    exact_counts_df = aggregate(
        keyed_df,
        group_keys,
        *count_exprs,
        f"{build_digest_expr(f'IF({is_long}, whole_text, NULL)')} AS long_digest",
    )
    return aggregate(
        aggregate(
            exact_counts_df,
            exact_counts_df.columns,
            f"IF({is_long}, long_digest, {build_digest_expr('text_key')}) AS collated",
        ),
        ["column_no", "value_count", "collated"],
        "min(struct(-row_count, value_text)).value_text AS value_text",
        "sum(row_count) AS row_count",
        "sum(spellings) AS spellings",
    )


def summary_statistics(tables: Tables, summary_df: DataFrame) -> DataFrame:
    """Derive ``column_statistics`` from a ``value_summary``, adding the distinct spelling count as ``exact_cardinality``."""
    groups_df = summary_df.select("column_no", "row_count", "value_count", "spellings")
    return _aggregate_statistics(
        tables, groups_df, exact_cardinality="coalesce(sum(spellings), 0)"
    )


def _aggregate_statistics(
    tables: Tables, groups_df: DataFrame, **extra_metrics: str
) -> DataFrame:
    fields = [
        (ordinal, field)
        for df in tables.values()
        for ordinal, field in enumerate(df.schema, 1)
    ]
    column_numbers_df = get_spark_session(tables).range(0, len(fields), numPartitions=1)
    zero_counts_df = column_numbers_df.selectExpr(
        "int(id) AS column_no", "0 AS value_count", "0L AS row_count"
    )
    totals_df = aggregate(
        groups_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["column_no"],
        "sum(row_count) AS row_count",
        "sum(IF(value_count = 0, row_count, 0)) AS null_count",
        "sum(value_count) AS cardinality",
        *(f"{agg_expr} AS {name}" for name, agg_expr in extra_metrics.items()),
    )
    return totals_df.selectExpr(
        *column_name_exprs(tables),
        f"array({', '.join(str(ordinal) for ordinal, _ in fields)})[column_no] AS ordinal",
        f"{string_array(field.dataType.simpleString() for _, field in fields)}[column_no] AS data_type",
        "row_count",
        "null_count",
        f"{safe_ratio('null_count', 'row_count')} AS null_rate",
        "cardinality",
        *extra_metrics,
    )


def _value_groups(df: DataFrame, offset: int) -> DataFrame:
    """Group each column's values and count the rows and distinct values per group.

    Columns with the same key type share a slot in the grouping key.
    """
    key_exprs, key_types, bit_exprs = zip(*map(_encode_grouping_key, df.schema))
    slots_by_type = {
        key_type: f"slot_{index}"
        for index, key_type in enumerate(dict.fromkeys(key_types))
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(column_no),
                *(
                    key_expr if slot_type == key_type else "NULL"
                    for slot_type in slots_by_type
                ),
                bit_expr,
            ]
        )
        for column_no, (key_expr, key_type, bit_expr) in enumerate(
            zip(key_exprs, key_types, bit_exprs), offset
        )
    )
    group_keys = ["column_no", *slots_by_type.values()]
    stacked_df = df.selectExpr(
        f"stack({len(key_exprs)}, {stack_args}) AS ({', '.join(group_keys)}, bit)"
    )
    groups_df = aggregate(
        stacked_df, group_keys, "count(*) AS row_count", "bit_or(bit) AS bits"
    )
    is_null = " AND ".join(f"{slot} IS NULL" for slot in slots_by_type.values())
    return groups_df.selectExpr(
        "column_no", f"IF({is_null}, 0, bit_count(bits)) AS value_count", "row_count"
    )


def _hash_if_long(text_expr: str) -> str:
    return f"IF(octet_length({text_expr}) < {_DIGEST_LENGTH}, {text_expr}, sha2({text_expr}, 256))"


def _encode_grouping_key(field: StructField) -> tuple[str, DataType, str]:
    """Return a field's shuffle key expression, the key's type, and the value's bitmask expression.

    Every 64 consecutive integers, dates or decimals share a key, so an ID column is shuffled as a
    bitmap. Long strings are shuffled as the SHA-256 of their full content.
    """
    value_expr = ident(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType, VariantType, NullType)):
        return _hash_if_long(as_text(value_expr, data_type)), StringType(), "1L"
    if isinstance(data_type, DateType):
        value_expr = f"unix_date({value_expr})"
    elif (
        isinstance(data_type, DecimalType)
        and data_type.precision <= _MAX_SAFE_BIGINT_DIGITS
    ):
        value_expr = f"{value_expr} * {10**data_type.scale}"
    elif not isinstance(data_type, IntegralType):
        return value_expr, data_type, "1L"
    bigint_expr = f"CAST({value_expr} AS BIGINT)"
    return (
        f"shiftright({bigint_expr}, 6)",
        LongType(),
        f"shiftleft(1L, CAST({bigint_expr} & 63 AS INT))",
    )


def sample_values(
    frequencies_df: DataFrame,
    limit: int = LOW_CARDINALITY_THRESHOLD,
    size: int = SAMPLE_SIZE,
    collation: str | None = None,
) -> DataFrame:
    """Select deterministic sample values per column, numbered by ``sample_no``.

    Columns with at most ``limit`` distinct values return all of them, most frequent first, with ``is_complete`` set.
    Other columns return their ``size`` smallest strings, ordered by code point or by the ``collation`` used to count
    them. Spark applies the top-N limit within each task before the shuffle.
    """
    partition_by = "PARTITION BY column_no"
    sort_expr = _collate_expr("value_text", collation)
    smallest_df = frequencies_df.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY {sort_expr} NULLS LAST) AS by_text",
    )
    smallest_df = smallest_df.filter(
        f"by_text <= {max(limit + 1, size)} AND value_text IS NOT NULL"
    )
    ranked_df = smallest_df.selectExpr(
        "*",
        f"count(*) OVER ({partition_by}) <= {limit} AS is_complete",
        f"row_number() OVER ({partition_by} ORDER BY row_count DESC, value_text) AS by_count",
    )
    return ranked_df.filter(f"is_complete OR by_text <= {size}").selectExpr(
        *COLUMN_KEY,
        "IF(is_complete, by_count, by_text) AS sample_no",
        *("value_text", "row_count", "spellings", "is_complete"),
    )


def column_samples(
    tables: Tables,
    limit: int = LOW_CARDINALITY_THRESHOLD,
    size: int = SAMPLE_SIZE,
    collation: str | None = None,
) -> DataFrame:
    """Compute ``sample_values`` for the tables. The shuffle size does not grow with cardinality."""
    return sample_values(
        smallest_value_frequencies(tables, collation, max(limit + 1, size)),
        limit,
        size,
        collation,
    )


def value_distribution(
    frequencies_df: DataFrame, limit: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Rank all non-null values by frequency for columns with at most ``limit`` distinct values."""
    complete_df = sample_values(frequencies_df, limit).filter("is_complete")
    return complete_df.selectExpr(
        *COLUMN_KEY, "value_text", "row_count", "sample_no AS value_rank"
    )


def code_columns(
    frequencies_df: DataFrame, limit: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Find columns with 1 to ``limit`` distinct values and measure the variation due only to case and padding."""
    totals_df = aggregate(
        frequencies_df,
        COLUMN_KEY,
        "count(value_text) AS cardinality",
        f"{safe_ratio('sum(IF(value_text IS NULL, row_count, 0))', 'sum(row_count)')} AS null_rate",
        f"count(DISTINCT {normalize_code('value_text')}) AS clean_cardinality",
        f"sum(IF(value_text != {normalize_code('value_text')}, row_count, 0)) AS variant_rows",
    )
    return totals_df.filter(f"cardinality BETWEEN 1 AND {limit}")


def profile_drift(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    batch_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Report null rate drift and unseen values per batch and column, relative to the frequencies in ``baseline_df``."""
    stack_args = ", ".join(
        f"{literal(name)}, {as_text(ident(name), incoming_df.schema[name].dataType)}"
        for name in columns
    )
    cells_df = incoming_df.selectExpr(
        ident(batch_column),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value_text)",
    )
    frequencies_df = aggregate(
        cells_df,
        [ident(batch_column), "column_name", "value_text"],
        "count(*) AS row_count",
    )
    known_values_df = baseline_df.selectExpr(
        "column_name", "value_text", "true AS is_known"
    )
    is_new = "value_text IS NOT NULL AND is_known IS NULL"
    null_count = "sum(IF(value_text IS NULL, row_count, 0))"
    batch_stats_df = aggregate(
        frequencies_df.join(known_values_df, ["column_name", "value_text"], "left"),
        [ident(batch_column), "column_name"],
        "sum(row_count) AS batch_rows",
        f"{null_count} AS batch_nulls",
        f"count_if({is_new}) AS new_values",
        f"sum(IF({is_new}, row_count, 0)) AS new_value_rows",
    )
    baseline_stats_df = aggregate(
        baseline_df,
        ["column_name"],
        f"{null_count} AS baseline_nulls",
        f"{safe_ratio(null_count, 'sum(row_count)')} AS baseline_rate",
    )
    return batch_stats_df.join(baseline_stats_df, "column_name", "left").selectExpr(
        ident(batch_column),
        "column_name",
        "batch_rows",
        "coalesce(baseline_rate, 0D) AS baseline_null_rate",
        f"{safe_ratio('batch_nulls', 'batch_rows')} AS batch_null_rate",
        "coalesce(baseline_nulls, 0) = 0 AND batch_nulls > 0 AS first_nulls",
        "new_values",
        "new_value_rows",
    )
