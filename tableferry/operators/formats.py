"""Profile the format patterns of each column's values, with a count and an example per format.

A column's smallest values tend to look alike, so samples miss rare formats such as a few day-first dates. A *format*
uses 9 for each digit, A for a run of uppercase letters and a for a run of other letters: ``Q12.3`` becomes ``A99.9``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import Tables, aggregate
from tableferry.functions.sql import ident, literal, safe_ratio
from tableferry.operators.profile import (
    LOW_CARDINALITY_THRESHOLD,
    column_name_exprs,
    unpivot_as_text,
)
from tableferry.session import materialize

# Longer values are treated as free text and share a single format.
LONGEST_FORMAT, PROSE = 40, "long text"
CHAR_CLASS_PATTERNS = {
    "a": r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+",
    "A": r"\p{Lu}+",
    "9": "[0-9]",
}

_SAMPLING_HASH_EXPR = (
    "coalesce(bigint(conv(left(md5(value_text), 15), 16, 10)), 0) AS lot"
)


def format_pattern_expr(text: str) -> str:
    masked = text
    for symbol, pattern in CHAR_CLASS_PATTERNS.items():
        masked = f"regexp_replace({masked}, {literal(pattern)}, '{symbol}')"
    return f"IF(length({text}) > {LONGEST_FORMAT}, '{PROSE}', {masked})"


def select_text_columns(tables: Tables) -> dict[str, DataFrame]:
    """Select each table's string columns, since other types have a fixed format."""
    return {
        table: df.select(
            *(ident(name) for name, data_type in df.dtypes if data_type == "string")
        )
        for table, df in tables.items()
    }


def sample_formats(tables: Tables, count: int = LOW_CARDINALITY_THRESHOLD) -> DataFrame:
    """Return each column's ``count`` most frequent formats, with ``row_count``, ``share`` and an ``example``.

    ``format_count`` is the column's total number of formats. Nulls are ignored. The example is the value with the
    smallest hash, so it is deterministic and has no alphabetical bias. One scan counts the formats and finds their
    minimum hashes; a second fetches the matching values. No other values are shuffled, and only ``count`` short rows
    per column are broadcast.
    """
    cells = unpivot_as_text(tables).filter("value_text IS NOT NULL")
    format_expr = format_pattern_expr("value_text")
    hashed = cells.selectExpr("*", _SAMPLING_HASH_EXPR)
    counts = materialize(
        aggregate(
            hashed,
            ["column_no", f"{format_expr} AS value_format"],
            "count(*) AS row_count",
            "min(lot) AS lot",
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY column_no ORDER BY row_count DESC, value_format) AS format_rank"
    top_formats = counts.selectExpr("*", rank_expr).filter(f"format_rank <= {count}")
    samples = (
        hashed.join(F.broadcast(top_formats), ["column_no", "lot"])
        .filter(f"value_format = {format_expr}")
        .distinct()
    )
    totals = aggregate(
        counts, ["column_no"], "count(*) AS format_count", "sum(row_count) AS present"
    )
    format_stats = aggregate(
        samples, top_formats.columns, "min(value_text) AS example"
    ).join(totals, "column_no")
    return format_stats.selectExpr(
        *(*column_name_exprs(tables), "format_rank", "value_format", "row_count"),
        f"{safe_ratio('row_count', 'present')} AS share",
        *("example", "format_count"),
    )
