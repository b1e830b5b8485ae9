"""Tests that a profile built incrementally from batches matches a full profile of the same rows."""

import pytest

from tableferry.cli import DONE, FAILED, main
from tableferry.errors import MigrationError, MissingTableError
from tableferry.operators.profile import filter_unseen_keys, value_keys
from tableferry.plans import compaction
from tableferry.plans.profiling import PROFILE_TABLE, profile_tables
from tableferry.plans.running_profile import IncrementalProfile
from tableferry.session import materialize
from tableferry.sources.filesystem import Journal
from tests.support import assert_same_rows, measure_scans, measure_shuffle


@pytest.fixture
def running(workspace):
    return IncrementalProfile(workspace, "../db")


def collect_by_column(profile_df) -> dict:
    return {
        (row.table_name, row.column_name): row.asDict() for row in profile_df.collect()
    }


def test_incremental_profile_matches_full_profile(spark, running):
    # The email addresses are synthetic.
    df = spark.range(-300, 3000).selectExpr(
        "id",
        "IF(id % 3 = 0, 1, xxhash64(id % 700)) AS `hot key`",
        "nullif(array('a', 'A', 'a ', '', 'é', '?')[abs(id) % 6], '?') AS part",
        "string(greatest(id, 0) DIV 116) AS codes_one_too_many",
        "string(greatest(id, 0) DIV 120) AS codes_just_few",
        "concat(repeat('long ', 30), 9000 - id DIV 2) AS bits",
        "IF(id > 2500, concat('user', id, '@example.org'), NULL) AS late",
        "CAST(id % 450 / 4 AS DECIMAL(10, 2)) AS amount",
        "date_add(DATE '2024-01-01', int(id % 400)) AS day",
        "TIMESTAMP_NTZ '2024-03-10 01:00:00' + make_dt_interval(0, 0, int(id % 900)) AS moment",
        "double(id % 40) / 3 AS ratio",
        "array(id % 2, NULL) AS list",
        "CAST(NULL AS STRING) AS nothing",
    )
    for batch_filter in (
        "id < 1000 AND id % 2 = 0",
        "false",
        "id < 1000 AND id % 2 != 0",
        "id >= 1000",
    ):
        running.add("t", df.filter(batch_filter), batch_filter)
    assert collect_by_column(running.columns()) == collect_by_column(
        profile_tables({"t": df}, "../db")
    )


def test_batch_is_counted_once_after_interruption_replay_or_compaction(
    spark, running, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "FOLDERS_PER_TIER", 2)
    running.add("t", spark.range(5), "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "write", raise_interrupt)
        running.add("t", spark.range(5, 8), "second")
    for batch_name, start, end in (
        ("second", 5, 8),
        ("first", 0, 5),
        ("third", 7, 9),
        ("third", 7, 9),
    ):
        running.add("t", spark.range(start, end), batch_name)
    assert_same_rows(
        running.growth().select(
            "delivery_no",
            "delivery",
            "row_count",
            "cardinality",
            "new_values",
            "is_key",
        ),
        [
            (1, "first", 5, 5, 5, True),
            (2, "second", 8, 8, 3, True),
            (3, "third", 10, 9, 1, False),
        ],
    )


def test_existing_keys_are_not_shuffled_when_batch_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing_keys, incoming_keys = (
        materialize(
            value_keys({"t": session.range(*bounds).selectExpr("id * 1000 AS id")})
        )
        for bounds in ((0, 50_000), (49_990, 50_020))
    )
    unseen_keys = filter_unseen_keys(incoming_keys, existing_keys)
    assert measure_shuffle(unseen_keys)[0] < 200 and unseen_keys.count() == 20


def test_reading_profile_does_not_scan_value_keys(spark, running):
    running.add("t", spark.range(20_000).selectExpr("md5(string(id)) AS text"), "first")
    assert max(measure_scans(running.columns()))[0] == 26


def test_batches_with_incompatible_keys_are_rejected(spark, running):
    with pytest.raises(MissingTableError):
        running.columns()
    running.add("t", spark.range(2).selectExpr("timestamp_seconds(id) AS at"), "first")
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for df in (
        spark.range(2).toDF("at"),
        tokyo_session.range(2).selectExpr("timestamp_seconds(id) AS at"),
    ):
        with pytest.raises(MigrationError, match="earlier deliveries"):
            running.add("t", df, "second")
    with pytest.raises(MigrationError, match="needs a name"):
        running.add("other", spark.range(2), "")


def test_profile_command_keeps_tables_missing_from_later_batch(
    spark, workspace, tmp_path
):
    def run_cli(batch_name, *extra_args):
        path_args = (
            "--source",
            str(tmp_path / batch_name),
            "--workspace",
            workspace.folder,
        )
        return main(
            [
                "profile",
                "--db-name",
                "db",
                *path_args,
                "--delivery",
                batch_name,
                *extra_args,
            ],
            spark,
        )

    for path, bounds in (
        ("monday/wards", (0, 3)),
        ("monday/beds", (0, 4)),
        ("tuesday/beds", (2, 9)),
    ):
        spark.range(*bounds).write.parquet(f"{tmp_path}/{path}.parquet")
    assert [
        run_cli("monday"),
        run_cli("tuesday"),
        run_cli("tuesday", "--collation", "UNICODE"),
    ] == [DONE, DONE, FAILED]
    profile_df = workspace.tables.read(PROFILE_TABLE).select(
        "table_name", "row_count", "cardinality"
    )
    assert_same_rows(profile_df, [("wards", 3, 3), ("beds", 11, 9)])
