"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from tableferry.llm import queries
from tableferry.llm.conversation_repair import repair_conversations
from tableferry.llm.repair_tables import CLOSING, OPENING, EditCosts, RepairTables
from tableferry.sources.files import read_table
from tests.llm.corpus import (
    find_min_cost_repair,
    generate_text,
    expected_repair_report,
    read_table_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def decode_rows(digits: str) -> list[tuple[str, str | None]]:
    return [
        ("suax"[int(digit) % 4], [None, "truncated", "blank"][int(digit) // 4])
        for digit in digits
    ]


def enumerate_repairs(rows: list, max_inserts: int):
    """Yield the cost, edit script and resulting role initials of every repair with up to ``max_inserts`` insertions."""
    if max_inserts:
        for cost, edit_script, roles in enumerate_repairs(rows, max_inserts - 1):
            yield from ((cost + 2, "I" + edit_script, role + roles) for role in "ua")
    if not rows:
        yield 0, "", ""
        return
    role, fault = rows[0]
    for cost, edit_script, roles in enumerate_repairs(rows[1:], max_inserts):
        yield cost + 3, "D" + edit_script, roles
        if fault != "blank":
            cost += fault == "truncated"
            yield cost, "K" + edit_script, role + roles
            yield from (
                (cost + 2, "R" + edit_script, new_role + roles) for new_role in "ua"
            )


def generate_random_turns(seed: int, sizes: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        None,
        "",
        " \t\r\n",
        " ",
        "Cut off",
        "Done. \n",
        "Done. ",
        *(f"Line {n}?" for n in range(40)),
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, size)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in zip([None, *range(len(sizes))], sizes)
        for _ in range(size)
    ]


def test_short_conversations_get_lexicographically_first_min_cost_repair():
    tables = RepairTables()
    for digits in [
        "",
        *"012345678",
        *map("".join, [*product("012345678", repeat=2), *product("01268", repeat=3)]),
    ]:
        valid_repairs = (
            repair[:2]
            for repair in enumerate_repairs(decode_rows(digits), 3)
            if re.fullmatch("(s?(ua)+)?", repair[2])
        )
        assert tables.repair(digits, CLOSING, OPENING, True)[:2] == min(valid_repairs)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 4, 3)]
)
def test_block_lookups_match_row_by_row_search(costs):
    rng = random.Random(0)
    tables = RepairTables(costs)
    for length in [*range(4, 30)] * 20 + [400]:
        digits = "".join(rng.choices("0111222345678", k=length))
        assert (
            tables.repair(digits, CLOSING, OPENING, True)[:2]
            == find_min_cost_repair(decode_rows(digits), costs)[:2]
        )


def test_repair_matches_hand_computed_example(documents):
    messages = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", " ", "And")),
    ]
    repairs = repair_conversations(
        documents([(7, 2 * n, *row) for n, row in enumerate(messages)], TURN_SCHEMA)
    )
    assert repairs.report().first()[:8] == (7, 5, 1, 1, 1, 4, 11, "KKDIKDR")
    expected_turns = [
        (0, *messages[0]),
        (2, *messages[1]),
        (None, "assistant", ""),
        (6, *messages[3]),
        (10, "assistant", "And"),
    ]
    assert_same_rows(repairs.segments(), [(7, 0, "KKDIKDR", expected_turns)])
    assert get_physical_plan(repairs.report()).count("Exchange") == 1


@pytest.mark.parametrize("segment_rows", [1024, 7])
def test_edge_case_report_is_independent_of_segment_size(documents, segment_rows):
    long_text = generate_text("long", 30_000)
    rows = generate_random_turns(
        1, [30, 400, 7, 8, 14, 49, 50, *range(1, 7), *range(1, 7)]
    )
    rows += [(-1, None, "user", long_text + suffix) for suffix in (".", "!", ".")] + [
        (-2, 5, "user", "Again.")
    ] * 60
    repairs = repair_conversations(
        documents(rows, TURN_SCHEMA), segment_rows=segment_rows
    )
    assert_same_rows(repairs.report(), expected_repair_report(rows))
    assert max(
        len(row.audit.replace("I", "")) for row in repairs.segments().collect()
    ) == min(segment_rows, 400)


def test_handles_empty_input_and_rejects_invalid_costs(documents):
    assert repair_conversations(documents([], TURN_SCHEMA)).report().collect() == []
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_job_reports_conversations_with_no_remaining_turns(spark):
    conversations_df = read_table(spark, data_dir("sf0.01"), "conversations")
    rows = read_table_rows("sf0.01", "conversations", "conv_id", "turn", "role", "text")
    expected = expected_repair_report(
        [row for row in rows if row[0] and row[1] != 2], {row[0] for row in rows}
    )
    assert_same_rows(
        queries.conversation_repair_report(
            conversations_df.filter("conv_id > 0 AND turn != 2"), conversations_df
        ),
        expected,
    )
