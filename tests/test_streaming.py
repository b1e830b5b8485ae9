"""Streaming tests that stop after each input batch and replay the last micro-batch to simulate crash recovery."""

from datetime import datetime

import pytest

from tableferry.operators import audit
from tableferry.operators.rules import Rule
from tableferry.streaming import loads, monitors
from tableferry.streaming.arrivals import read_file_stream, run_available_now
from tests.support import assert_same_rows, entry_hash

STREAM_SCHEMA = "id INT, code STRING, version INT"
RULES = [
    Rule("id", "key", "id"),
    Rule("code", "code", "UPPER(code)"),
    Rule("version", "version", "version"),
]


@pytest.fixture
def stream(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    checkpoint = tmp_path / "progress"

    def run_with_replay(build_writers, *batches):
        def run_once():
            writers = build_writers(
                read_file_stream(spark, input_dir, batches[0].schema), str(checkpoint)
            )
            run_available_now(*(writers if isinstance(writers, tuple) else [writers]))

        for batch_df in batches:
            batch_df.coalesce(1).write.parquet(input_dir, mode="append")
            run_once()
        last_batch = len(batches) - 1
        for commit in [
            *checkpoint.rglob(f"commits/{last_batch}"),
            *checkpoint.rglob(f"commits/.{last_batch}.crc"),
        ]:
            commit.unlink()
        run_once()
        run_once()

    return run_with_replay


def test_append_stream_writes_each_row_exactly_once(table, workspace, stream):
    target = workspace.store()
    stream(
        lambda df, checkpoint: loads.append_stream(df, RULES, target, "t", checkpoint),
        table([(1, "a", 2)], STREAM_SCHEMA),
        table([(1, "a", 2), (2, None, 1)], STREAM_SCHEMA),
    )
    assert_same_rows(target.read("t"), [(1, "A", 2), (1, "A", 2), (2, None, 1)])


def test_append_stream_with_new_checkpoint_preserves_existing_rows(
    spark, table, workspace, tmp_path
):
    target = workspace.store()
    checkpoint = tmp_path / "progress"
    for key in (1, 2):
        input_dir = str(tmp_path / f"inbox-{key}")
        table([(key, "a", 1)], STREAM_SCHEMA).write.parquet(input_dir)
        run_available_now(
            loads.append_stream(
                read_file_stream(spark, input_dir, STREAM_SCHEMA),
                RULES,
                target,
                "t",
                str(checkpoint),
            )
        )
        checkpoint.rename(tmp_path / f"retired-{key}")
    assert_same_rows(target.read("t").select("key"), [(1,), (2,)])


def test_upsert_stream_ignores_late_arriving_older_version(table, workspace, stream):
    target = workspace.store()
    stream(
        lambda df, checkpoint: loads.upsert_stream(
            df, RULES, target, "t", checkpoint, key="key", version="version"
        ),
        table([(1, None, 5), (2, "a", 1)], STREAM_SCHEMA),
        table([(1, "late", 4), (2, "b", 6), (3, "c", 2)], STREAM_SCHEMA),
    )
    assert_same_rows(target.read("t"), [(1, None, 5), (2, "B", 6), (3, "C", 2)])


def test_daily_quality_metrics_include_late_arriving_rows(table, workspace, stream):
    schema = "at TIMESTAMP_NTZ, ward INT, code STRING"
    days = [datetime(2024, 3, day, 23, 30) for day in (1, 2, 3)]
    checks = [
        monitors.QualityCheck("no_code", "error", condition="code IS NULL"),
        monitors.QualityCheck(
            "no_ward", "warn", column="ward", parent=table([(1,), (1,)], "ward INT")
        ),
    ]
    stream(
        lambda df, checkpoint: monitors.monitor_quality(
            df, "at", checks, workspace.tables, checkpoint
        ),
        table(
            [(days[0], 9, ""), (days[1], 9, ""), (days[1], 9, ""), (days[2], None, "")],
            schema,
        ),
        table([(days[0], 1, None)], schema),
    )
    assert_same_rows(
        workspace.tables.read(monitors.DAILY_QUALITY_TABLE),
        [
            (days[0].date(), 2, 1, 1, "error"),
            (days[1].date(), 2, 0, 2, "warn"),
            (days[2].date(), 1, 0, 0, "pass"),
        ],
    )


def test_altered_audit_entries_are_written_exactly_once(table, workspace, stream):
    def make_entry(line_id, status, has_valid_hash):
        fields = dict(
            zip(
                audit.LOG_COLUMNS,
                (line_id, "db", line_id, None, "validator", status, None, None, None),
            )
        )
        return *fields.values(), entry_hash(fields) if has_valid_hash else None

    stream(
        lambda df, checkpoint: monitors.monitor_audit_log(
            df, workspace.tables, checkpoint
        ),
        table(
            [make_entry(3, "blocked", False), make_entry(4, "ai_suggestion", True)],
            audit.LOG_SCHEMA,
        ),
        table(
            [make_entry(1, "ran", True), make_entry(2, "paused", False)],
            audit.LOG_SCHEMA,
        ),
    )
    assert_same_rows(
        workspace.tables.read(monitors.CHAIN_STATUS_TABLE),
        [("db", 4, 2, 2, "validator", "blocked", 3)],
    )
    assert_same_rows(
        workspace.tables.read(monitors.ALTERED_ENTRIES_TABLE).select("line_id"),
        [(2,), (3,)],
    )
