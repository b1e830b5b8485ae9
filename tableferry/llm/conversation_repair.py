"""Repair conversations for chat training: an optional system turn, then alternating user and assistant turns.

A row's fault is the first that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier
row) or *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are deleted. Other rows are kept,
relabeled with the expected role or deleted, and empty turns are inserted, minimizing the total edit cost. The *audit*
string records these edits as K, R, D and I; ties are broken by choosing the lexicographically smallest one.

Text is shuffled once and repaired without being sent to Python, which receives one digit per row. Conversations too
long for one task are split into segments. Their transfer functions are combined up a tree and the resulting contexts
propagated back down, so repairing each segment independently is equivalent to repairing the whole conversation.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident, literal
from tableferry.llm.documents import WORD, get_column_type, text_or_empty
from tableferry.llm.repair_tables import (
    CLOSING,
    OPENING,
    OTHER,
    ROLES,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    RepairTables,
)
from tableferry.llm.tasks import map_rows, values
from tableferry.operators.ordering import number_rows
from tableferry.session import materialize, materialize_with_counts

FAULTS = ("blank", "duplicate", "truncated")
SEGMENT_ROWS = 1024

_SENTENCE_END = r"[.!?][\x20\x09-\x0D]*+\z"
_SEGMENT_KEYS = ["conversation", "segment"]
_SUM_COLUMNS = ("distinct_turns", *FAULTS, "illegal", "cost")
_TRANSCRIPT = r"array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\n')"


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_rows: int = SEGMENT_ROWS,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> "Repairs":
    """Repair every conversation in a table with one row per turn.

    Rows are ordered by turn (nulls first), then role and text; repeated rows count as duplicates. Roles are matched by
    first letter. Null roles and texts are treated as empty, and rows with a null ID form one conversation. Texts are
    compared in full regardless of length. Other columns are ignored, and empty input yields no rows.
    """
    if segment_rows < 2:
        raise ValueError("a segment needs at least two rows")
    df = turns_df.selectExpr(
        f"{ident(id_column)} AS conversation",
        f"bigint({ident(turn_column)}) AS turn",
        f"{text_or_empty(role_column)} AS role",
        f"{text_or_empty(text_column)} AS text",
    )
    sizes_df = aggregate(df, ["conversation"], "count(*) AS n_rows")
    oversized_df, (n_oversized,) = materialize_with_counts(
        sizes_df.where(f"n_rows > {segment_rows}"), "true"
    )
    if not n_oversized:
        return Repairs(
            _repair_segments(_build_single_segments(df), costs), None, id_column
        )
    unsplit_df = _build_single_segments(
        lookup_join(df, oversized_df, ["conversation"], "left_anti")
    )
    split_df = materialize(
        _repair_segments(
            _split_conversations(df, oversized_df, segment_rows, costs), costs
        )
    )
    return Repairs(_repair_segments(unsplit_df, costs), split_df, id_column)


@dataclass(frozen=True)
class Repairs:
    """Repaired segments of single-segment (``whole``) and, if any, multi-segment (``split``) conversations."""

    whole: DataFrame
    split: DataFrame | None
    id_column: str

    def segments(self) -> DataFrame:
        """Return the ``audit`` and ``messages`` (``turn``, ``role``, ``text``) per conversation and ``segment``.

        Inserted messages have a null turn. A short conversation has a single segment, numbered 0.
        """
        segments_df = (
            self.whole if self.split is None else self.whole.unionByName(self.split)
        )
        return segments_df.selectExpr(
            f"conversation AS {ident(self.id_column)}", "segment", "audit", "messages"
        )

    def report(self) -> DataFrame:
        """Summarize each conversation: missing turns, fault counts, illegal role transitions, cost, audit and digest.

        The digest is the SHA-256 of the repaired ``role:text`` lines. Computing it for a split conversation streams
        all of its segments through a single task; ``segments`` avoids this step.
        """
        totals_df = self.whole.selectExpr(
            "*", f"sha2({_TRANSCRIPT}, 256) AS repaired_sha256"
        )
        if self.split is not None:
            sums = (f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
            turn_bounds = "min(first_turn) AS first_turn", "max(last_turn) AS last_turn"
            segments_df = self.split.selectExpr(
                *_SEGMENT_KEYS, "audit", f"binary({_TRANSCRIPT}) AS transcript"
            )
            schema = f"conversation {get_column_type(segments_df, 'conversation')}, audit STRING, repaired_sha256 STRING"
            merged_df = map_rows(
                segments_df.repartition("conversation").sortWithinPartitions(
                    *_SEGMENT_KEYS
                ),
                _merge_segments,
                schema,
            )
            split_totals_df = lookup_join(
                aggregate(self.split, ["conversation"], *sums, *turn_bounds),
                merged_df,
                ["conversation"],
            )
            totals_df = totals_df.select(*split_totals_df.columns).unionByName(
                split_totals_df
            )
        gaps = "coalesce(CAST(last_turn AS DECIMAL(20, 0)) - first_turn + 1 - distinct_turns, 0)"
        return totals_df.selectExpr(
            f"conversation AS {ident(self.id_column)}",
            f"TRY_CAST({gaps} AS BIGINT) AS gaps",
            *(*FAULTS, "illegal", "cost", "audit", "repaired_sha256"),
        )


def _merge_segments(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, segments in groupby(parts, itemgetter(0)):
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for *_, audit, transcript in segments:
            audits.append(audit)
            if transcript:
                digest.update(separator + transcript)
                separator = b"\n"
        yield conversation, "".join(audits), digest.hexdigest()


def _build_single_segments(df: DataFrame) -> DataFrame:
    is_repeat = "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1 AS is_repeat"
    return _aggregate_segments(
        df.repartition("conversation").selectExpr("*", "0L AS segment", is_repeat)
    ).selectExpr(
        "*",
        f"{CLOSING} AS ahead",
        f"{OPENING} AS state",
        "true AS is_last",
        "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS previous",
    )


def _split_conversations(
    df: DataFrame, sizes_df: DataFrame, segment_rows: int, costs: EditCosts
) -> DataFrame:
    """Split the conversations in ``sizes_df`` into segments, each with its preceding row and repair context."""
    # The serial number is a tiebreaker that lets identical rows fall into different range partitions.
    oversized_df = lookup_join(df, sizes_df, ["conversation"], "left_semi").selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    numbered_df = number_rows(
        materialize(oversized_df),
        ["conversation"],
        ["turn", "role", "text", "serial"],
        "position",
    )
    numbered_df = numbered_df.selectExpr(
        "*",
        f"(position - 1) DIV {segment_rows} AS segment",
        "sha2(text, 256) AS content",
    )
    dedup_keys = ["conversation", "role", "content"]
    joined_df = lookup_join(
        numbered_df,
        aggregate(numbered_df, dedup_keys, "min(position) AS first_position"),
        dedup_keys,
    )
    segments_df = materialize(
        _aggregate_segments(
            joined_df.selectExpr("*", "position > first_position AS is_repeat")
        )
    )

    transfers_df = segments_df.select(
        *_SEGMENT_KEYS,
        _apply_repair_method(RepairTables.transfer_of_rows, "BINARY", costs, "digits"),
    )
    max_segments = math.ceil(
        sizes_df.selectExpr("max(n_rows)").first()[0] / segment_rows
    )
    contexts_df = _compute_segment_contexts(
        transfers_df.toDF(*_SEGMENT_KEYS, "transfer"), max_segments, segment_rows, costs
    )
    last_row = "named_struct('turn', element_at(rows, -1).turn, 'role', element_at(rows, -1).role)"
    boundaries_df = segments_df.selectExpr(
        "conversation", "segment + 1 AS segment", f"{last_row} AS previous"
    )
    metadata_df = lookup_join(
        lookup_join(contexts_df, boundaries_df, _SEGMENT_KEYS),
        sizes_df,
        ["conversation"],
    )
    is_last = f"(segment + 1) * {segment_rows} >= n_rows AS is_last"
    return lookup_join(
        segments_df, metadata_df.selectExpr("* EXCEPT (n_rows)", is_last), _SEGMENT_KEYS
    )


def _compute_segment_contexts(
    parts: DataFrame, max_parts: int, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Compute each part's suffix costs (``ahead``) and start ``state``, for up to ``max_parts`` per conversation."""
    if max_parts <= 1:
        return parts.selectExpr(
            *_SEGMENT_KEYS, f"{CLOSING} AS ahead", f"{OPENING} AS state"
        )
    sorted_transfers = (
        "sort_array(collect_list(struct(segment, transfer))).transfer AS transfers"
    )
    groups_df = materialize(
        aggregate(
            parts,
            ["conversation", f"segment DIV {fan_in} AS segment"],
            sorted_transfers,
        )
    )
    parents_df = groups_df.select(
        *_SEGMENT_KEYS,
        _apply_repair_method(
            RepairTables.transfer_of_parts, "BINARY", costs, "transfers"
        ),
    )
    parent_contexts_df = _compute_segment_contexts(
        parents_df.toDF(*_SEGMENT_KEYS, "transfer"),
        math.ceil(max_parts / fan_in),
        fan_in,
        costs,
    )
    schema = "ARRAY<STRUCT<ahead: INT, state: INT>>"
    child_contexts = _apply_repair_method(
        RepairTables.contexts_of_parts, schema, costs, "transfers", "ahead", "state"
    )
    children_df = lookup_join(groups_df, parent_contexts_df, _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS, F.posexplode(child_contexts)
    )
    return children_df.selectExpr(
        "conversation", f"segment * {fan_in} + pos AS segment", "col.*"
    )


def _aggregate_segments(df: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted ``rows``, their ``digits`` encoding, and row counts per fault."""
    fault = f"""CASE WHEN NOT text RLIKE {literal(WORD)} THEN 'blank' WHEN is_repeat THEN 'duplicate'
        WHEN NOT text RLIKE {literal(_SENTENCE_END)} THEN 'truncated' END AS fault"""
    role_cases = " ".join(
        f"WHEN {literal(name[0])} THEN {index}" for index, name in enumerate(ROLES)
    )
    role = f"CASE left(role, 1) {role_cases} ELSE {OTHER} END"
    digit = f"IF(fault IS NULL, {role}, IF(fault = 'truncated', {role} + {TRUNCATED}, {UNUSABLE}))"
    segments_df = aggregate(
        df.selectExpr("*", fault),
        _SEGMENT_KEYS,
        f"sort_array(collect_list(struct(turn, role, text, is_repeat, string({digit}) AS digit))) AS rows",
        *(f"count_if(fault = '{name}') AS {name}" for name in FAULTS),
    )
    return segments_df.selectExpr("*", "array_join(rows.digit, '') AS digits")


def _repair_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    schema = (
        "STRUCT<cost: BIGINT, audit: STRING, sources: ARRAY<INT>, roles: ARRAY<STRING>>"
    )
    repair = _apply_repair_method(
        RepairTables.repair, schema, costs, "digits", "ahead", "state", "is_last"
    )
    transition = "concat(left(IF(place = 0, previous.role, get(rows, place - 1).role), 1), left(row.role, 1))"
    message = """named_struct('turn', get(rows, source).turn, 'role', coalesce(role, get(rows, source).role),
        'text', coalesce(get(rows, source).text, ''))"""
    return segments_df.select("*", repair.alias("repair")).selectExpr(
        *(*_SEGMENT_KEYS, *FAULTS, "repair.cost", "repair.audit"),
        "array_min(rows.turn) AS first_turn",
        "array_max(rows.turn) AS last_turn",
        "bigint(size(array_except(rows.turn, array(previous.turn, NULL)))) AS distinct_turns",
        f"bigint(size(filter(rows, (row, place) -> {transition} NOT IN ('su', 'ua', 'au')))) AS illegal",
        f"zip_with(repair.sources, repair.roles, (source, role) -> {message}) AS messages",
    )


def _apply_repair_method(
    method: Callable, schema: str, costs: EditCosts, *columns: str
) -> Column:
    """Apply a ``RepairTables`` method to the given columns as an Arrow UDF. Other columns stay in the JVM."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply_method(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = None
        for batch in batches:
            tables = tables or RepairTables(costs)
            yield pa.array(
                [method(tables, *row) for row in zip(*map(values, batch.flatten()))],
                arrow_type,
            )

    return apply_method(F.struct(*columns))
