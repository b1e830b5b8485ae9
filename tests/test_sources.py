import os
import re
import uuid
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tableferry.errors import MigrationError, MissingTableError
from tableferry.session import new_scratch_path, get_shared_dir
from tableferry.sources.files import CSV_MULTILINE_CONF, read_path, read_tables
from tableferry.sources.filesystem import Journal
from tests.support import assert_same_rows


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_read_tables_discovers_csv_and_orc_tables(spark, table, tmp_path):
    df = table([("1", 'a "b", c\nd')], "id STRING, note STRING")
    df.write.csv(str(tmp_path / "notes.csv"), header=True, escape='"')
    df.write.orc(str(tmp_path / "other.orc"))
    for file_format, name in (("csv", "notes"), ("orc", "other")):
        (table_entry,) = read_tables(
            spark, str(tmp_path), file_format=file_format
        ).items()
        assert table_entry[0] == name
        assert_same_rows(table_entry[1], df)


def test_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "id\n" + "".join(f"{row_id}\n" for row_id in range(2000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    session.conf.set(CSV_MULTILINE_CONF, "false")
    rows = (
        read_path(session, str(tmp_path / "t.csv"))
        .selectExpr("int(id)", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        sorted(row.id for row in rows) == list(range(2000))
        and len({row.task for row in rows}) == 3
    )


def test_failed_write_leaves_table_unchanged(spark, workspace):
    workspace.tables.replace("t", spark.range(3))
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('stop'), id) AS id"
    )
    for write in (workspace.tables.replace, workspace.tables.append):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write("t", failing_df)
    assert workspace.tables.count("t") == 3


def test_labeled_append_is_idempotent(spark, workspace):
    for label, df in (
        ("a", spark.range(2)),
        ("b", spark.range(5, 9)),
        ("a", spark.range(1)),
    ):
        workspace.tables.append("t", df, label)
    assert_same_rows(workspace.tables.read("t"), [(0,), (5,), (6,), (7,), (8,)])
    with pytest.raises(MigrationError, match="columns"):
        workspace.tables.append("t", spark.range(1).toDF("renamed"))


def test_snapshot_can_be_restored_after_replace(spark, workspace):
    store, name = workspace.tables, "../odd näme*"
    store.replace(name, spark.range(3))
    snapshot = store.snapshot(name)
    assert store.replace(name, spark.range(0).toDF("other")).count() == 0
    store.restore(name, snapshot)
    assert_same_rows(store.read(name), spark.range(3))
    assert store.table_names() == [name]
    assert [os.path.isdir(folder) for folder in store.superseded_folders(name)] == [
        True
    ]


def test_second_concurrent_write_is_rejected(spark, workspace):
    publish_first, publish_second = (
        workspace.tables.prepare("t", spark.range(count)).publish for count in (1, 2)
    )
    publish_first()
    with pytest.raises(MigrationError, match="same time"):
        publish_second()
    assert workspace.tables.count("t") == 1


def test_json_reports_preserve_values_and_types(table, workspace):
    rows = [
        (2**62, 0.0313, datetime(2024, 3, 10, 2, 30, 0, 7), "é\n"),
        (None, None, None, ""),
    ]
    report = table(rows, "n BIGINT, rate DOUBLE, mark TIMESTAMP_NTZ, note STRING")
    for run_id in (1, 2, 1):
        assert_same_rows(workspace.record("report", run_id, report), rows)
    assert_same_rows(
        workspace.reports.read("report"),
        [(run_id, *row) for run_id in (1, 2) for row in rows],
    )


def test_read_runs_scans_only_files_of_requested_runs(spark, workspace):
    for run_id in (1, 2, 11, 1):
        workspace.record("report", run_id, spark.range(0, run_id, numPartitions=1))
    assert_same_rows(workspace.read_runs("report", 2, 1, 2), [(1, 0), (2, 0), (2, 1)])
    (input_file,) = workspace.read_runs("report", 1).inputFiles()
    assert "/run-1-" in input_file
    with pytest.raises(MissingTableError, match="run-3"):
        workspace.read_runs("report", 3)


def test_journal_returns_latest_entry_after_each_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "a journal"))
    assert journal.latest() == (0, None)
    for version in range(1, 20):
        journal.write(version, {"number": version})
        assert journal.latest() == (version, {"number": version})


_MINUTE_TIMESTAMP_EXPR = (
    "TIMESTAMP_NTZ '2024-03-09 00:00:00.000001' + make_dt_interval(0, 0, int(id))"
)
