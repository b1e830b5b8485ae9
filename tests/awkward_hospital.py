"""Generate a small hospital dataset with edge-case values for every table and column type.

All names, notes, addresses, numbers and malformed responses are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tableferry.queries.hospital import PRIMARY_KEY_COLUMNS, RELATIONSHIPS, RULES
from tests.support import data_dir, entry_hash

BLANKS = [None, "", " ", "\t", "\N{NO-BREAK SPACE}\N{EM SPACE}", "\n"]
CODES = [
    None,
    "",
    " ",
    "A",
    "a",
    " D",
    "D ",
    "D",
    "Y",
    "N",
    "y",
    "M",
    "F",
    "U",
    "P",
    "\tP",
    "?",
    "é",
]
FREE_TEXT_VALUES = [
    *BLANKS,
    "plain",
    " padded ",
    'a "quote" and a \\',
    "two\nlines",
    "é → 😀",
    "\x01\x7f",
    "${x}",
    "long " * 9000,
]
PII_VALUES = [
    "kim@example.org",
    " KIM@example.org\t",
    "write to kim@example.org",
    "000-12-3456",
    "(555) 010-0199",
]
PII_VALUES += ["5550100199", "2024-01-02", "2024-01-02@example.org", "٠٠٠-١٢-٣٤٥٦"]

# The second timestamp falls in the daylight saving time gap in America/New_York.
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12, 0, 0, 0, 500),
]
TIMESTAMPS += [datetime(1969, 12, 31), datetime(2024, 3, 11, 23, 59, 59, 120000)]
TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00",
    " 2024-02-29 23:59:59.5 ",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    None,
    "",
]
TIMESTAMP_STRINGS += ["1710037800123456789", "171003780012345678", "2024-01-01"]
TIMESTAMP_STRINGS += ["2024-01-01T00:00:00Z", "2024-01-01 00:00:00\n"]
COLUMN_NAMES = [
    "id",
    "dob",
    "Pat DOB",
    "patient_dob",
    "e-mail",
    "größe",
    "a.b",
    "zip",
    "dx_nm",
    "npi",
    "NAME",
    "x`y",
]
DATA_TYPES = [
    "int(11)",
    " Date ",
    "NUMERIC( 12 , 4 )",
    "timestamp(6) with time zone",
    "POINT",
    "LineString",
    "varchar(max)",
]
DATA_TYPES += [
    "signed \t integer",
    "ENUM('a(1)','b')",
    "NVARCHAR2(9)",
    "FLOAT(24)",
    "float8",
    "bit",
    "jsonb",
    "",
]
RULE_TEXTS = [
    *BLANKS,
    "-- nothing",
    "/* a\nb */",
    "TRIM(x) AS y",
    "CAST(x AS point)",
    "cast(x as DATE) /* -- */",
    "x",
]
RULE_TEXTS += [
    "CASE x WHEN 1 THEN 2 END",
    "x -- CAST(x AS XML)",
    "CAST(x AS ARRAY<INT>)",
]


def write(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    catalog = list(_generate_catalog(rng))
    proposals = list(_generate_proposals(rng, catalog))
    tables = {
        **_generate_core_tables(rng),
        **_generate_file_tables(rng),
        "source_catalog": [
            (index * 7, *column) for index, column in enumerate(catalog)
        ],
        "mapping_proposals": proposals,
        "review_decisions": list(_generate_decisions(rng, proposals)),
        "mapper_responses": [
            (f"answer-{n}", "a", "t", "c", TIMESTAMPS[0], _generate_response(rng))
            for n in range(200)
        ],
        "audit_log": list(_generate_audit_log(rng, proposals)),
    }
    tables["saved_chain_heads"] = list(_generate_saved_heads(tables["audit_log"]))
    for name, rows in tables.items():
        schema = pq.read_schema(
            Path(data_dir("sf0.001")) / f"{name}.parquet"
        ).remove_metadata()
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _rows(rng: random.Random, keys, *choices) -> list[tuple]:
    return [(key, *map(rng.choice, choices)) for key in keys]


def _generate_core_tables(rng: random.Random) -> dict[str, list[tuple]]:
    ids = [*range(1, 40), -5, 2**40, 2**62]
    timestamps = [*TIMESTAMPS, None]
    amounts = [
        None,
        Decimal("0.00"),
        Decimal("-0.50"),
        Decimal("99999999.99"),
        Decimal("12.30"),
    ]
    encounter_choices = [
        [1, 1, 1, *ids[:5]],
        [None, *ids[:3]],
        CODES,
        TIMESTAMPS,
        amounts,
        CODES,
        FREE_TEXT_VALUES + PII_VALUES,
    ]
    change_times = [
        TIMESTAMPS[2] + timedelta(hours=hours)
        for hours in (-73, -72, 0, 1, 24, 73, 200)
    ]
    change_ids = rng.sample(range(10**12), 30)
    changes = _rows(
        rng,
        change_ids,
        [2, 5, 9],
        change_times,
        range(35, 48),
        [1, 99],
        [None, 1, 99],
        CODES,
        change_times,
        *encounter_choices[4:],
    )
    birth_dates = [None, date(1900, 1, 1), date(2024, 2, 29), date(999, 1, 1)]
    keys = [
        *map(str, ids[3:]),
        "7",
        "7",
        None,
        None,
        "",
        " ",
        "007",
        "7.0",
        " 8",
        "2.5",
        "-2.5",
        "+3",
        "1e3",
        "9" * 19,
    ]
    birth_date_strings = [
        None,
        "",
        "1900-01-01",
        "2024-02-29",
        "2023-02-29",
        "01/02/2003",
        "0000-01-01",
        "2024-2-9",
    ]
    return {
        "dept_master": _rows(
            rng, ids[:25], FREE_TEXT_VALUES[1:], FREE_TEXT_VALUES, CODES
        ),
        "prv_tbl": _rows(
            rng,
            ids[:26],
            FREE_TEXT_VALUES[1:],
            CODES,
            [None, 1, 2],
            [*PII_VALUES, "😀" * 12, None],
        ),
        "patient_records": _rows(
            rng,
            ids,
            CODES[1:],
            FREE_TEXT_VALUES,
            FREE_TEXT_VALUES[1:],
            birth_dates,
            CODES,
            timestamps,
            [None],
            TIMESTAMPS,
            timestamps,
        ),
        "enc_log": _rows(rng, ids, *encounter_choices),
        "dx_codes": _rows(
            rng,
            ids,
            [1, 2, 99],
            [None, "TBD", " q123", "Q12-.3", "Q123\n", "Q12.3456"],
            FREE_TEXT_VALUES,
            CODES,
        ),
        "enc_changes": changes + changes[:4],
        "wh_patients": _rows(
            rng,
            keys,
            CODES,
            FREE_TEXT_VALUES,
            FREE_TEXT_VALUES,
            birth_date_strings,
            ["MALE", None],
            *[TIMESTAMP_STRINGS] * 4,
        ),
    }


def _generate_file_tables(rng: random.Random) -> dict[str, list[tuple]]:
    floats = [
        None,
        0.0,
        -0.0,
        float("nan"),
        float("inf"),
        2.675,
        -2.5,
        99999.95,
        99999999.995,
        1e19,
    ]
    vectors = [
        None,
        [],
        [None],
        [0.0],
        [-0.0],
        [float("nan")],
        [1.0, None],
        [None, 1.0],
    ]
    small_ints = [None, 1, 2]
    timestamps = [None, *TIMESTAMPS]
    return {
        "orders": _rows(
            rng,
            range(60),
            [None, 1, 2**62],
            CODES,
            floats,
            timestamps,
            FREE_TEXT_VALUES,
        ),
        "lineitem": _rows(
            rng,
            [1, 1, *range(30)],
            small_ints,
            small_ints,
            small_ints,
            *[floats] * 4,
            CODES,
            CODES,
            timestamps,
        ),
        "events": [(n // 2, TIMESTAMPS[0], n, "view", 1.0, None) for n in range(9)],
        "documents": _rows(
            rng,
            range(30),
            [*FREE_TEXT_VALUES, "long " * 8999 + "tail "],
            CODES,
            CODES,
            small_ints,
        ),
        "embeddings": _rows(rng, range(40), vectors, small_ints),
        "labels": _rows(rng, range(5), small_ints, small_ints),
        "conversations": [(1, None, "user", f"made-up turn {n}") for n in range(5)],
    }


def _generate_catalog(rng: random.Random):
    parents = dict(RELATIONSHIPS)
    for table, rules in RULES.items():
        for ordinal, name in enumerate(
            (rule.source_column for rule in rules if rule.source_column != "dept_loc"),
            1,
        ):
            parent = parents.get((table, name), (None, None))
            yield "core", table, name, ordinal, "TEXT", True, name in PRIMARY_KEY_COLUMNS[
                table
            ], None, *parent, None
    for db_name in ("a", "b", "ü", "d"):
        tables = rng.sample(["t", "T", "u", "v", "w", "😀", "～", "z z"], 6)
        for table in tables:
            for name in rng.sample(COLUMN_NAMES, 4):
                parent = rng.choice([*tables, "gone", *[None] * 12]), rng.choice(
                    [*COLUMN_NAMES[:4], None]
                )
                samples = rng.choice([None, [], rng.choices(PII_VALUES + BLANKS, k=14)])
                column_metadata = (
                    rng.randint(1, 3),
                    rng.choice(DATA_TYPES),
                    True,
                    name == "id",
                    "'x'",
                )
                yield db_name, table, name, *column_metadata, *parent, samples


def _generate_proposals(rng: random.Random, catalog: list[tuple]):
    for table, rules in RULES.items():
        for rule in rules:
            mapping = (
                rule.source_column,
                "A meaning.",
                rule.target_column,
                rule.logic,
                None,
                [],
                0.8,
                "Why.",
                TIMESTAMPS[0],
            )
            yield f"{table}-{rule.source_column}", "core", table, *mapping
    columns = [column[:3] for column in catalog if column[0] not in ("core", "d")] + [
        ("e", "t", "unlisted")
    ]
    targets = [None, "", " ", "key", "KEY", "_a_b_", "é"]
    for index, column in enumerate(rng.choices(columns, k=120)):
        confidences = (
            [0.8, 1.0]
            if column[0] == "b"
            else [0.0, 0.00001, 0.55, 0.7999999999999999, 0.8, 1 / 3]
        )
        field_choices = (
            FREE_TEXT_VALUES[:-1],
            targets,
            RULE_TEXTS,
            BLANKS,
            [[], ["x"]],
            confidences,
            FREE_TEXT_VALUES[1:],
        )
        yield f"p{index}", *column, *map(rng.choice, field_choices), rng.choice(
            [*TIMESTAMPS, datetime(2026, 4, 1)]
        )


def _generate_decisions(rng: random.Random, proposals: list[tuple]) -> list[tuple]:
    prompt_ids = [proposal[0] for proposal in proposals if proposal[1] != "core"]
    actions = ["approve", "override", "override", "Override", "", None]
    override_values = [*BLANKS, "key", " new\t"]
    skewed_prompt_ids = [*prompt_ids, *prompt_ids[:2] * 30, "unknown"]
    decision_ids = rng.sample(range(-(10**5), 10**6), 200)
    return _rows(
        rng,
        decision_ids,
        skewed_prompt_ids,
        actions,
        FREE_TEXT_VALUES[:-1],
        override_values,
        RULE_TEXTS,
        override_values,
        TIMESTAMPS,
    )


def _generate_response(rng: random.Random) -> str | None:
    confidences = [
        None,
        0.8,
        1,
        80,
        150,
        -1,
        True,
        [1],
        "0.8",
        " 80 ",
        "80%",
        "1%",
        "high",
        "",
        "1e-1",
        1e-7,
    ]
    json_values = [
        None,
        "",
        "\t",
        "one",
        7,
        False,
        [],
        ["a", 7, None, [1], {"z": 1, "a": "é"}],
        {"z": 1, "a": 2},
    ]
    response = {
        name: " text "
        for name in (
            "inferred_meaning",
            "target_column",
            "transformation_rule",
            "null_handling",
        )
    }
    response |= {
        "confidence": rng.choice(confidences),
        "edge_cases": rng.choice(json_values),
        "reasoning": rng.choice(json_values),
    }
    if rng.random() < 0.2:
        del response[rng.choice(list(response))]
    if rng.random() < 0.1:
        response["target_column"] = rng.choice([None, 12, ["a"]])
    text = json.dumps(response, indent=rng.choice([None, 2]))
    malformed = [
        None,
        "",
        "null",
        text[:-1],
        text[:40],
        f"[{text}]",
        f"{text} Enjoy!",
        text + text,
        f"```{text}```",
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else f" {text}\n"


def _generate_audit_log(rng: random.Random, proposals: list[tuple]):
    head_hashes, entry_counts = {}, {}
    for line_id in sorted(
        rng.sample(range(-(2**15), 2**15), 60) + rng.sample(range(2**20, 2**36), 60)
    ):
        prompt_id, db_name = rng.choice(proposals)[:2]
        payload_fields = {
            "prompt_id": prompt_id,
            "confidence": rng.choice([0.8, 1, "0.8", None]),
            "source_table": 7,
        }
        payloads = [
            None,
            "[]",
            "{",
            json.dumps(
                {**payload_fields, "override_note": rng.choice(FREE_TEXT_VALUES[:-1])}
            ),
        ]
        entry_counts[db_name] = entry_counts.get(db_name, 0) + 1
        entry = {
            "entry_id": entry_counts[db_name],
            "logged_at": rng.choice(
                ["2026-01-01T00:00:00+00:00", "2026-03-01T00:00:00+00:00", None]
            ),
            "node": rng.choice(["validator", None]),
            "status": rng.choice(
                ["ran", "paused", "human_decision", "human_decision", "Ran", None]
            ),
            "detail": rng.choice(FREE_TEXT_VALUES),
            "payload": rng.choice(payloads + payloads[-1:] * 3),
            "prev_hash": head_hashes.get(db_name),
        }
        entry["entry_hash"] = head_hashes[db_name] = entry_hash(entry)
        if db_name in ("a", "ü") and rng.random() < 0.1:
            entry[rng.choice(["detail", "prev_hash", "entry_hash"])] = rng.choice(
                [None, "tampered"]
            )
        yield line_id, db_name, *entry.values()


def _generate_saved_heads(audit_log: list[tuple]):
    heads = [
        (db_name, count, head_hash)
        for _, db_name, count, *_, head_hash in audit_log[::7]
        if head_hash
    ]
    edge_case_heads = [
        heads[0],
        (heads[1][0], 999, "lost"),
        (heads[2][0], 1, "lost"),
        ("gone", 3, heads[0][2]),
    ]
    for head_id, (db_name, *head) in enumerate(heads + edge_case_heads):
        yield head_id, db_name, TIMESTAMPS[0], *head
