"""Skew tests: with broadcast joins disabled, a group holding a third of the rows must be split across tasks."""

from collections import Counter

import pytest

from tableferry.llm.simhash import find_near_duplicate_groups
from tableferry.llm.warc_reader import read_warc
from tableferry.llm.warc_writer import write_warc
from tests.test_hot_keys import SKEW_JOIN_SETTINGS

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def copies(spark):
    session = spark.newSession()
    for name, value in SKEW_JOIN_SETTINGS.items():
        session.conf.set(name, value)
    ids_df = session.range(0, NUM_ROWS, numPartitions=8)
    return ids_df.selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'the same text', sha2(string(id), 256)) AS text"
    )


def test_skewed_duplicate_group_is_labelled_by_multiple_tasks(copies):
    # AQE would otherwise coalesce these small partitions back into a single task.
    copies.sparkSession.conf.set(
        coalesce_key := "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    groups = (
        find_near_duplicate_groups(copies)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    copies.sparkSession.conf.unset(coalesce_key)
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in groups
    )
    assert (
        max(Counter(row.task for row in groups if row.component_id == 0).values())
        < NUM_ROWS / 12
    )


def test_revisits_of_skewed_payload_are_written_by_multiple_tasks(
    spark, copies, tmp_path
):
    pages_df = copies.selectExpr(
        "doc_id AS page_id", "sha2(string(doc_id), 512) AS url", "text AS html"
    )
    write_warc(pages_df, str(tmp_path))
    revisit_counts_df = (
        read_warc(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .groupBy("path")
        .count()
    )
    revisits_per_archive = [row["count"] for row in revisit_counts_df.collect()]
    assert (
        sum(revisits_per_archive) == NUM_ROWS // 3 - 1
        and max(revisits_per_archive) < NUM_ROWS / 6
    )
