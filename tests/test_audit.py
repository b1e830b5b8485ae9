from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tableferry.errors import MissingTableError
from tableferry.operators import audit
from tableferry.plans.audit_trail import AuditTrail
from tests.support import assert_same_rows, entry_hash, make_proposals


def make_hash_chain(db_name: str, first_line_id: int, step: int) -> list[dict]:
    entries = []
    for i in range(5):
        entry = {
            "line_id": first_line_id + i * step,
            "db_name": db_name,
            "entry_id": i + 1,
            "logged_at": "2026-01-02T00:00:00+00:00",
            "node": "human_review_gate",
            "status": "human_decision",
            "detail": "made up for this test → ✓",
            "payload": '{"confidence": 0.5, "human_reviewed": false}',
            "prev_hash": entries[-1]["entry_hash"] if entries else None,
        }
        entries.append({**entry, "entry_hash": entry_hash(entry)})
    return entries


def make_tamper_fn(index: int, rehash: bool = False, **changes):
    def tamper(entries):
        entries[index].update(changes)
        if rehash:
            entries[index]["entry_hash"] = entry_hash(entries[index])

    return tamper


def swapped(entries):
    entries[1]["line_id"], entries[2]["line_id"] = (
        entries[2]["line_id"],
        entries[1]["line_id"],
    )


ATTACKS = {
    "none": (make_tamper_fn(0), None, None),
    "edited note": (make_tamper_fn(2, detail="nothing happened"), 3, "content"),
    "flipped flag": (
        make_tamper_fn(1, payload='{"confidence": 0.5, "human_reviewed": true}'),
        2,
        "content",
    ),
    "back-dated": (
        make_tamper_fn(4, logged_at="2025-01-02T00:00:00+00:00"),
        5,
        "content",
    ),
    "edited and hashed again": (
        make_tamper_fn(1, rehash=True, detail="nothing happened"),
        3,
        "link",
    ),
    "hash erased": (make_tamper_fn(3, entry_hash=None), 4, "content"),
    "link erased": (make_tamper_fn(3, prev_hash=None), 4, "link"),
    "first removed": (lambda entries: entries.pop(0), 1, "link"),
    "middle removed": (lambda entries: entries.pop(2), 3, "link"),
    "swapped": (swapped, 2, "link"),
}


def make_audit_log(table, entries):
    return table([tuple(entry.values()) for entry in entries], audit.LOG_SCHEMA)


@pytest.mark.parametrize(
    "step", [20, 2**13, 2**33], ids=["one stretch", "several", "far apart"]
)
def test_verify_chains_reports_tampering_position_and_reason(table, step):
    entries = []
    for i, (name, (tamper, _, _)) in enumerate(ATTACKS.items()):
        chain = make_hash_chain(name, i, step)
        tamper(chain)
        entries += chain
    result_df = audit.verify_chains(make_audit_log(table, entries)).select(
        "db_name", "broken_at", "reason"
    )
    assert_same_rows(
        result_df, [(name, *expected) for name, (_, *expected) in ATTACKS.items()]
    )


def test_saved_heads_detect_truncated_log(table):
    intact, truncated, missing = (
        make_hash_chain(name, i, 10) for i, name in enumerate(["whole", "cut", "gone"])
    )
    heads_df = audit.get_chain_heads(
        make_audit_log(table, intact + truncated + missing)
    )
    result_df = audit.verify_chains(
        make_audit_log(table, intact + truncated[:3]), heads_df
    )
    expected = [
        ("whole", 5, True, None, None),
        ("cut", 3, False, 4, "head"),
        ("gone", 0, False, 1, "head"),
    ]
    assert_same_rows(result_df, expected)


def test_multi_pass_append_matches_single_pass_and_preserves_existing_entries(
    spark, table, workspace
):
    existing_df = make_audit_log(table, make_hash_chain("db", 1, 1))
    proposals_df = make_proposals(spark, {f"c{n}": n / 8 for n in range(7)}).union(
        make_proposals(spark, {"x": 1.0}, "new")
    )
    results = []
    for per_pass in (100, 3):
        trail = AuditTrail(workspace.tables, f"log_{per_pass}").start(existing_df)
        results.append(
            trail.append(
                audit.build_suggestion_events(proposals_df), ["prompt_id"], per_pass
            ).drop("line_id")
        )
        assert_same_rows(
            trail.verify().select("db_name", "entries", "is_intact"),
            [("db", 12, True), ("new", 1, True)],
        )
        assert_same_rows(trail.read().filter("line_id <= 5"), existing_df)
        assert trail.read().select("line_id").distinct().count() == 13
    assert_same_rows(*results)


def test_append_interrupted_between_passes_leaves_log_unchanged(
    spark, table, workspace, monkeypatch
):
    existing_df = make_audit_log(table, make_hash_chain("db", 1, 1))
    original_link_events = audit.link_events
    head_files = []
    trail = AuditTrail(workspace.tables).start(existing_df)

    def interrupt_third_pass(events, order, heads, *args):
        head_files.append(set(heads.inputFiles()))
        if len(head_files) == 3:
            raise KeyboardInterrupt
        return original_link_events(events, order, heads, *args)

    monkeypatch.setattr(audit, "link_events", interrupt_third_pass)
    with pytest.raises(KeyboardInterrupt):
        trail.append(
            audit.build_suggestion_events(
                make_proposals(spark, dict.fromkeys("abcde", 0.5))
            ),
            ["prompt_id"],
            2,
        )
    assert_same_rows(trail.read(), existing_df)
    assert all(files.isdisjoint(trail.read().inputFiles()) for files in head_files)


def test_chain_status_accounts_for_all_saved_heads(table):
    names = ["grown", "unanchored", "truncated", "rewritten", "broken", "missing"]
    chains = {name: make_hash_chain(name, i, 10) for i, name in enumerate(names)}
    heads = [
        (name, count, chains[name][count - 1]["entry_hash"])
        for name in names
        for count in (2, 2, 4)
    ]
    make_tamper_fn(3, rehash=True, detail="nothing happened")(chains["rewritten"])
    make_tamper_fn(3, detail="nothing happened")(chains["broken"])
    truncated_lengths = {"truncated": 3, "rewritten": 4, "missing": 0}
    log_df = make_audit_log(
        table,
        [
            entry
            for name in names
            for entry in chains[name][: truncated_lengths.get(name)]
        ],
    )
    schema = "db_name STRING, entry_count BIGINT, head_hash STRING"
    saved_heads_df = table([head for head in heads if head[0] != "unanchored"], schema)
    assert_same_rows(
        audit.verify_against_heads(log_df, saved_heads_df),
        [
            ("grown", 5, None, None, 3, 0, 0, 4, "ok"),
            ("unanchored", 5, None, None, 0, 0, None, 0, "unanchored"),
            ("truncated", 3, None, None, 3, 1, 1, 2, "truncated"),
            ("rewritten", 4, None, None, 3, 1, 0, 2, "rewritten"),
            ("broken", 5, 4, "content", 3, 0, 0, 2, "broken"),
            ("missing", 0, None, None, 3, 3, 4, 0, "missing"),
        ],
    )


@pytest.mark.parametrize("step", [1, 2**13])
def test_runs_start_at_first_entry_and_each_schema_profiler_entry(table, step):
    entries = [
        (None, "validator", "failed"),
        ("b", "schema_profiler", "skipped"),
        ("c", "human_review_gate", "paused"),
        ("d", "ai_mapper", "ai_suggestion"),
        (None, None, "human_decision"),
        ("f", "schema_profiler", None),
        ("g", "schema_profiler", "ran"),
        ("h", "doc_generator", "ran"),
    ]
    rows = [("db", step * i - 2, *entry) for i, entry in enumerate(entries)]
    schema = (
        "db_name STRING, line_id BIGINT, logged_at STRING, node STRING, status STRING"
    )
    history_df = audit.build_run_history(table(rows, schema))
    assert_same_rows(
        history_df.drop("db_name"),
        [
            (1, None, None, 1, 0, 0, 0, 0, "validator", "VALIDATION_FAILED"),
            (
                2,
                "b",
                None,
                4,
                1,
                1,
                1,
                0,
                "human_review_gate",
                "PAUSED_FOR_HUMAN_REVIEW",
            ),
            (3, "f", "f", 1, 0, 0, 0, 0, None, "INCOMPLETE"),
            (4, "g", "h", 2, 0, 0, 0, 0, "doc_generator", "DOCUMENTATION_COMPLETE"),
        ],
    )


def test_missing_or_corrupt_log_is_not_reinitialized(spark, table, workspace):
    events_df = audit.build_suggestion_events(make_proposals(spark, {"a": 0.5}))
    trail = AuditTrail(workspace.tables)
    with pytest.raises(MissingTableError):
        trail.append(events_df, ["prompt_id"])

    trail.start(make_audit_log(table, make_hash_chain("db", 1, 1)))
    for path in Path(workspace.folder).rglob("*.parquet"):
        path.write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Py4JJavaError):
        trail.start().append(events_df, ["prompt_id"])
    assert workspace.tables.snapshot("audit_log") == 1
