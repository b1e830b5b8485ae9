"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
import os
from collections import Counter
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tableferry.frames import local_frame
from tableferry.operators.review import DECISION_SCHEMA


def data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(root, scale)


def parametrize_datasets(scale: str):
    """Parametrize the ``folder`` fixture with the given scale factor and the edge-case dataset."""
    return pytest.mark.parametrize("folder", [scale, "awkward"], indirect=True)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def collect_plan_nodes(df: DataFrame, prefix: str) -> list:
    """Run the query and return the nodes of its final plan whose names start with ``prefix``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        nodes += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return [node for node in nodes if node.nodeName().startswith(prefix)]


def _sum_metric(nodes: list, metric: str) -> int:
    return sum(node.metrics().apply(metric).value() for node in nodes)


def measure_shuffle(df: DataFrame) -> tuple[int, int]:
    """Run the query and return the total rows and uncompressed bytes shuffled."""
    shuffles = collect_plan_nodes(df, "Exchange")
    return _sum_metric(shuffles, "shuffleRecordsWritten"), _sum_metric(
        shuffles, "dataSize"
    )


def count_single_partition_rows(df: DataFrame) -> int:
    """Run the query and count the rows shuffled to a single partition by global windows and aggregates."""
    shuffles = [
        node for node in collect_plan_nodes(df, "Exchange") if node.numPartitions() == 1
    ]
    return _sum_metric(
        [node for node in shuffles if "ENSURE" in node.shuffleOrigin().toString()],
        "shuffleRecordsWritten",
    )


def measure_scans(df: DataFrame) -> list[tuple[int, int]]:
    """Run the query and return the row and column counts of each Parquet scan, largest first."""
    scans = collect_plan_nodes(df, "Scan parquet")
    return sorted(
        (
            (_sum_metric([scan], "numOutputRows"), scan.output().size())
            for scan in scans
        ),
        reverse=True,
    )


def entry_hash(entry: dict) -> str:
    """Compute an audit entry's hash using only the standard library."""
    fields = {
        name: json.dumps(entry[name])
        for name in ("detail", "entry_id", "node", "prev_hash", "status")
    }
    fields["timestamp"] = json.dumps(entry["logged_at"])
    if entry["payload"] is not None:
        fields["payload"] = entry["payload"]
    body = ", ".join(f'"{name}": {fields[name]}' for name in sorted(fields))
    return sha256(f"{{{body}}}{entry['prev_hash'] or ''}".encode()).hexdigest()


def make_proposals(
    spark, confidences: dict[str, float], db_name: str = "db", table: str = "t"
) -> DataFrame:
    """Build one proposal per key in ``confidences``, using the key as its prompt ID, source column, target and rule."""
    rows = [
        (
            name,
            db_name,
            table,
            name,
            None,
            name,
            name,
            None,
            ["padding"],
            confidence,
            "Why.",
            datetime(2026, 1, 1),
        )
        for name, confidence in confidences.items()
    ]
    schema = """prompt_id STRING, db_name STRING, source_table STRING, source_column STRING, inferred_meaning STRING,
        target_column STRING, transformation_rule STRING, null_handling STRING, edge_cases ARRAY<STRING>,
        confidence DOUBLE, reasoning STRING, generated_at TIMESTAMP_NTZ"""
    return local_frame(spark, rows, schema)


def make_decisions(spark, *decisions: tuple) -> DataFrame:
    """Build decisions from ``(prompt_id, decision, note)`` tuples, optionally extended with a new target and rule."""
    rows = [
        (n, *decision, *[None] * (6 - len(decision)), datetime(2026, 1, 2))
        for n, decision in enumerate(decisions, 1)
    ]
    return local_frame(spark, rows, DECISION_SCHEMA)
