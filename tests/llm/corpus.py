"""Synthetic texts and pure-Python reference implementations of the operators."""

import heapq
import math
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import xxhash

from tableferry.llm.repair_tables import EditCosts
from tests.support import data_dir

CONFLICTING_COLUMN_NAMES = "id key row size words lines n_words kept fingerprint spans start stop position block score content a.b".split()


def generate_text(seed, num_words: int) -> str:
    """Generate random words, so that texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts, non-Latin scripts, Unicode spaces, duplicate rows, duplicate ids and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (
        903,
        "ÉCOLE no\N{NO-BREAK SPACE}break\N{EM SPACE}wide\x1fspace 日本語のテキスト 🙂 İstanbul",
    ),
    (904, generate_text("long", 30_000)),
    (905, generate_text("twice", 50)),
    (905, generate_text("twice", 50)),
    (906, generate_text("first", 45)),
    (906, generate_text("second", 45)),
    (None, generate_text("nameless", 40)),
    (None, generate_text("nameless too", 40)),
    (None, None),
    (-(2**62), "One"),
]

# Text fragments whose token boundaries depend on the adjacent fragments.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
    ),
    *(
        "the",
        "The",
        "ing",
        "é",
        "я",
        "語",
        "の",
        "🙂",
        "7",
        "2024",
        "'",
        "'s",
        "'ll",
        "s",
    ),
    *(".", "...", ",", "?!", ":", "-", "<", "<|endoftext|>"),
]


def read_table_rows(scale_factor: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{data_dir(scale_factor)}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: list[str], window_size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + window_size])
        for start in range(len(tokens) - window_size + 1)
    ]


def find_duplicate_positions(
    tokens: list[str], window_size: int, counts: Counter
) -> set[int]:
    """Return the token positions covered by any window that occurs more than once in ``counts``."""
    starts = [
        start
        for start, window in enumerate(sliding_windows(tokens, window_size))
        if counts[window] > 1
    ]
    return {start + offset for start in starts for offset in range(window_size)}


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_training_triples(rows: list[tuple], every: int) -> list[tuple]:
    """Mine hard negatives from ``(id, vector, label)`` rows by brute-force pairwise scoring."""
    quantized_rows = [
        (row_id, [math.floor(256 * x) for x in vector], label)
        for row_id, vector, label in rows
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantized_rows if row[0] % every == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, vector)), row_id, label)
            for row_id, vector, label in quantized_rows
        )
        positives = [
            (row_id, -score)
            for score, row_id, label in ranked
            if label == anchor_label and row_id != anchor_id
        ]
        negatives = [
            (row_id, -score) for score, row_id, label in ranked if label != anchor_label
        ]
        for pos_id, pos_score in positives[:5]:
            hard_negatives = [
                negative
                for negative in negatives
                if 50 * pos_score <= 100 * negative[1] <= 95 * pos_score
            ][:3]
            triples += [
                (anchor_id, pos_id, rank, row_id, pos_score, neg_score)
                for rank, (row_id, neg_score) in enumerate(hard_negatives, 1)
            ]
    return triples


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Repair ``(initial, fault)`` rows with uniform-cost search and return the cost, edit script and role initials."""
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, edit_script, roles, index = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", roles) or (index, roles[-1:]) in visited:
            continue
        if index == len(rows) and roles[-1:] in ("", "a"):
            return cost, edit_script, roles
        visited.add((index, roles[-1:]))
        edits = [(costs.insert, "I", role) for role in "ua"]
        for initial, fault in rows[index : index + 1]:
            edits.append((costs.delete, "D", ""))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits += [
                    (penalty, "K", initial or "?"),
                    *((penalty + costs.rerole, "R", role) for role in "ua"),
                ]
        for edit_cost, edit, role in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    roles + role,
                    index + (edit != "I"),
                ),
            )


def expected_repair_report(rows: list[tuple], conv_ids=None) -> list[tuple]:
    """Compute the expected repair report for ``(conv_id, turn, role, text)`` rows."""
    report = []
    for conv_id in conv_ids or {row[0] for row in rows}:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        conv_rows = sorted(
            (-math.inf if turn is None else turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        messages, turns = [row[1:] for row in conv_rows], {
            row[0] for row in conv_rows
        } - {-math.inf}
        faults = [_detect_fault(messages, index) for index in range(len(messages))]
        initials = [role[:1] for role, _ in messages]
        cost, edit_script, roles = find_min_cost_repair(list(zip(initials, faults)))
        message_iter = iter(messages)
        new_roles = map({"u": "user", "a": "assistant"}.get, roles)
        lines = []
        for edit in edit_script:
            role, text = ("", "") if edit == "I" else next(message_iter)
            if edit != "D":
                new_role = next(new_roles)
                lines.append(f"{role if edit == 'K' else new_role}:{text}")
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])
        )
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                invalid_transitions,
                cost,
                edit_script,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return report


def _detect_fault(messages: list[tuple[str, str]], index: int) -> str | None:
    if not (tokens := words(messages[index][1])):
        return "blank"
    if messages[index] in messages[:index]:
        return "duplicate"
    return None if tokens[-1][-1] in ".!?" else "truncated"
