"""Parallel reads of large multiline CSV files.

Spark reads a multiline CSV file in a single task, because whether a line starts inside a quoted field depends on the
preceding lines. An "odd-quote line" has an odd number of quotes: a multiline record starts at one such line and ends at
the next. The file is therefore read as text in blocks, and each line is tagged with the count of preceding odd-quote
lines. This materializes the lines once, and only lines of multiline records are shuffled for reassembly.
"""

import logging
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate
from tableferry.functions.sql import ident, literal
from tableferry.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Match lines where quotes only enclose entire fields. Spark's single-record parser treats U+FFFF as end of input.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"\uFFFF]*+(?:""[^"\uFFFF]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\r\uFFFF]*+)'
_WELL_FORMED_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},)*+(?:{_OPEN_QUOTED_FIELD_PATTERN}|{_FIELD_PATTERN})\z"
)


def split_large_files(
    unsplit_df: DataFrame, path: str, max_task_bytes: int, options: Mapping[str, str]
) -> DataFrame:
    """Return the same rows as ``unsplit_df``, splitting files larger than ``max_task_bytes`` across tasks.

    ``unsplit_df`` reads ``path`` with one task per file. Quote counting is only valid if every quote encloses a field
    or is doubled inside one, so each line is validated. If validation fails or a header differs from the table's,
    log a warning and fall back to ``unsplit_df``.
    """
    text_df = unsplit_df.sparkSession.read.text(path, lineSep="\n")
    large_files_df = text_df.filter(
        text_df.metadataColumn("_metadata").file_size > max_task_bytes
    )
    if large_files_df.isEmpty():
        return unsplit_df
    partition_cols = list(map(ident, text_df.columns[1:]))
    data_cols = unsplit_df.columns[: len(unsplit_df.columns) - len(partition_cols)]
    lines_df = _index_lines(large_files_df, partition_cols)
    if not lines_df.filter(f"NOT ({_is_well_formed(data_cols)})").isEmpty():
        logging.getLogger(__name__).warning(
            "%s has irregular quotes or headers; each file is read by one task", path
        )
        return unsplit_df

    schema = ", ".join(f"{ident(name)} STRING" for name in data_cols)
    records_df = _assemble_records(lines_df.filter("NOT _is_header"), partition_cols)
    parsed_df = records_df.select(
        F.from_csv("_line", schema, dict(options)).alias("_record"), *partition_cols
    )
    small_files_df = unsplit_df.filter(
        unsplit_df.metadataColumn("_metadata").file_size <= max_task_bytes
    )
    return small_files_df.union(parsed_df.select("_record.*", *partition_cols))


def _count_odd_quote_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_count = 0
    for batch in batches:
        is_odd = batch["_is_odd"].to_numpy(zero_copy_only=False).astype(np.int64)
        yield batch.append_column(
            "_odd_in_task", pa.array(running_count + is_odd.cumsum() - is_odd)
        )
        running_count += is_odd.sum()


def _index_lines(text_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Tag each line with the number of preceding odd-quote lines in its file.

    The lines are materialized because Spark may split the same files differently on the next read.
    """
    tagged_df = text_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _place",
        "value AS _line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS _is_odd""",
        r"endswith(value, '\r') AS _has_return",
        *partition_cols,
    )
    lines_df = materialize(
        tagged_df.mapInArrow(
            _count_odd_quote_lines,
            tagged_df.selectExpr("*", "0L AS _odd_in_task").schema,
        )
    )
    blocks_df = aggregate(
        lines_df,
        ["_file", "_block"],
        "count_if(_is_odd) AS odd",
        "min(_odd_in_task) AS odd_elsewhere",
        "min(_place) AS _first",
        "min_by(_has_return, _place) AS has_return",
    ).selectExpr(
        *("_file", "_block", "_first"),
        "sum(odd) OVER (PARTITION BY _file ORDER BY _block) - odd - odd_elsewhere AS _shift",
        "sum(odd) OVER (PARTITION BY _file) % 2 = 0 AS _is_closed",
        "first(has_return) OVER (PARTITION BY _file ORDER BY _block) AS _is_crlf",
    )
    return lines_df.join(materialize(blocks_df), ["_file", "_block"]).selectExpr(
        *("_file", "_block", "_place", "_is_odd", "_is_closed"),
        "IF(_is_crlf AND _has_return, left(_line, length(_line) - 1), _line) AS _line",
        "_odd_in_task + _shift AS _odd_before",
        "_block = 0 AND _place = _first AS _is_header",
        *partition_cols,
    )


def _is_well_formed(columns: list[str]) -> str:
    requoted_line = """IF(_odd_before % 2 = 1, '"' || _line, _line)"""
    header_matches = f"""NOT _is_odd AND replace(_line, '"') = {literal(",".join(columns).replace('"', ""))}"""
    has_no_special_chars = " AND ".join(
        f"NOT contains(_line, {literal(char)})" for char in '"\r\uffff'
    )
    is_valid_line = f"{has_no_special_chars} OR {requoted_line} RLIKE {literal(_WELL_FORMED_LINE_PATTERN)}"
    return f"_is_closed AND ({is_valid_line}) AND (NOT _is_header OR {header_matches})"


def _assemble_records(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Reassemble lines into one string per CSV record, skipping empty lines between records."""
    is_single_line = "_odd_before % 2 = 0 AND NOT _is_odd"
    concat_expr = r"array_join(sort_array(collect_list(struct(_block, _place, _line)))._line, '\n') AS _line"
    multiline_df = aggregate(
        df.filter(f"NOT ({is_single_line})"),
        ["_file", "_odd_before DIV 2", *partition_cols],
        concat_expr,
    )
    return (
        df.filter(f"{is_single_line} AND _line != ''")
        .select("_line", *partition_cols)
        .union(multiline_df.select("_line", *partition_cols))
    )
