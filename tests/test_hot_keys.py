"""Tests that skewed join partitions are split when broadcast joins are off and a third of the rows share one key."""

import pytest

from tableferry.operators import data_tests, review
from tests.support import get_physical_plan

NUM_ROWS = 30_000
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def keyed(spark):
    session = spark.newSession()
    for name, value in SKEW_JOIN_SETTINGS.items():
        session.conf.set(name, value)
    df = session.range(0, NUM_ROWS, numPartitions=8)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS id")


@pytest.fixture(scope="module")
def mappings(keyed):
    string_columns = (
        *review.SOURCE_COLUMN_KEY,
        *review.EDITABLE_COLUMNS,
        "inferred_meaning",
        "reasoning",
    )
    proposals_df = keyed.selectExpr(
        "id AS prompt_id",
        *(f"string(key) AS {name}" for name in string_columns),
        "array('') AS edge_cases",
        "0.5D AS confidence",
        "TIMESTAMP_NTZ '2026-01-01' AS generated_at",
    )
    return review.apply_reviews(proposals_df, None)


@pytest.fixture(scope="module")
def catalog(keyed):
    string_exprs = (
        f"string(key) AS {name}"
        for name in ("db_name", "table_name", "column_name", "data_type")
    )
    constant_exprs = (
        "true AS is_nullable",
        "false AS is_primary_key",
        "array('') AS sample_values",
    )
    return keyed.select("key").distinct().selectExpr(*string_exprs, *constant_exprs)


def assert_skew_joins(df, num_rows: int, joins: int = 1) -> None:
    assert len(df.collect()) == num_rows
    assert get_physical_plan(df).count("Join(skew=true)") == joins


def test_find_orphan_rows_handles_skewed_foreign_key(keyed):
    orphans_df = data_tests.find_orphan_rows(keyed, "key", keyed.filter("key % 3 = 1"))
    assert (
        get_physical_plan(orphans_df).count("Range (")
        == get_physical_plan(orphans_df).count("Exchange")
        == 2
    )
    assert_skew_joins(orphans_df, NUM_ROWS * 2 // 3)


def test_with_readiness_handles_skewed_database(mappings):
    assert_skew_joins(review.with_readiness(mappings, "is_ready"), NUM_ROWS)


def test_find_rule_problems_handles_skewed_target(mappings, catalog):
    assert_skew_joins(
        review.find_rule_problems(mappings, catalog), NUM_ROWS // 3, joins=2
    )
