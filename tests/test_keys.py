import pytest

from tableferry.operators import data_tests, keys
from tableferry.operators.keys import Key, Link
from tableferry.queries import keys as queries
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    parametrize_datasets,
    get_physical_plan,
)


def test_key_must_be_unique_non_null_and_non_blank(table):
    rows = [("1", "1", "1", "a"), (" 1", "\t", None, "A")]
    schema = "padded STRING, blank STRING, missing STRING, cased STRING"
    tables = {"t": table(rows, schema), "empty": table([], "id INT")}
    result_df = keys.verify_keys(tables).select("column_name", "is_key")
    assert_same_rows(
        result_df,
        [
            ("padded", True),
            ("blank", False),
            ("missing", False),
            ("cased", True),
            ("id", False),
        ],
    )


def test_primary_key_discovery_selects_highest_ranked_valid_column(table):
    schema = "note STRING, ward_id INT, visit_id INT, code INT"
    tables = {
        "visits": table([("a", 1, 1, 1), ("b", 2, 2, 2)], schema),
        "declared": table([("a", 1, 1, 1), ("b", 2, 2, 2)], schema),
        "visit_copy": table([("a", 1, 1, 1), ("b", 2, 1, 1)], schema),
        "by_chance": table([("a", 1, None, 1), ("b", 1, 2, 2)], schema),
        "doubled": table([("a", 1, 1, 1)] * 2, schema),
    }
    assert keys.discover_primary_keys(
        tables, {"declared": ["code"], "visit_copy": ["code"]}
    ) == {
        "visits": Key("visit_id", 2),
        "declared": Key("code", 1),
        "visit_copy": Key("ward_id", 3),
        "by_chance": Key("note", 4),
        "doubled": None,
    }


def test_inclusion_compares_as_strings_and_requires_non_empty_child(table):
    tables = {
        "c": table(
            [(7, "007", None), (7, " ", None), (None, "7", None)],
            "number INT, text STRING, nothing INT",
        ),
        "p": table([("7",), ("7",)], "id STRING"),
    }
    links = [Link.between(f"c.{name}", "p.id") for name in tables["c"].columns]
    assert_same_rows(
        keys.verify_inclusion(tables, links).drop("parent"),
        [("c.number", 1, 0, True), ("c.text", 2, 1, False), ("c.nothing", 0, 0, False)],
    )


def test_inclusion_supports_more_than_64_columns(spark):
    tables = {
        "t": spark.range(100).selectExpr(*(f"id + {n * n} AS c{n}" for n in range(80)))
    }
    links = [Link.between(f"t.c{n}", f"t.c{n + 1}") for n in range(0, 80, 2)]
    missing_df = keys.verify_inclusion(tables, links).select("child", "missing_values")
    assert_same_rows(
        missing_df, [(f"t.c{n}", min(2 * n + 1, 100)) for n in range(0, 80, 2)]
    )


def test_estimate_inclusion_handles_large_tiny_and_empty_child_tables(spark):
    tables = {
        "parent": spark.range(600_000),
        "large": spark.range(300_000, 900_000),
        "tiny": spark.range(599_997, 600_001),
        "empty": spark.range(0),
    }
    links = [
        Link.between(f"{child}.id", "parent.id") for child in ("large", "tiny", "empty")
    ]
    estimates = {
        row.child: row[2:] for row in keys.estimate_inclusion(tables, links).collect()
    }
    assert estimates.pop("large.id") == pytest.approx((600_000, 0.5), rel=0.03)
    assert estimates == {"tiny.id": (4, 0.75), "empty.id": (0, None)}


def test_estimate_inclusion_does_not_shuffle_parent_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = {
        "parent": session.range(1_000_000),
        "child": session.range(965_000, 1_035_000),
    }
    estimate_df = keys.estimate_inclusion(
        tables, [Link.between("child.id", "parent.id")]
    )
    assert estimate_df.first().approx_share == pytest.approx(0.5, abs=0.03)
    plan_above_parent = (
        get_physical_plan(estimate_df)
        .partition("Range (0, 1000000")[0]
        .rpartition("BroadcastHashJoin")
    )
    assert "LeftSemi" in plan_above_parent[2] and "Exchange" not in plan_above_parent[2]


def test_primary_key_discovery_does_not_use_cardinality_estimates(spark, monkeypatch):
    monkeypatch.delattr(keys, "estimate_cardinality")
    columns = (
        "0 AS a_id",
        "nullif(id, 5) AS holed",
        "greatest(id, 1) AS one_repeat",
        "string(id) AS code",
    )
    assert keys.discover_primary_keys(
        {"t": spark.range(50_000).selectExpr(*columns)}
    ) == {"t": Key("code", 4)}


@parametrize_datasets("sf0.1")
def test_approx_inclusion_is_within_tolerance_on_hospital_data(spark, folder):
    connection = connect_duckdb(folder)

    def get_distinct_values(column: str) -> set[str]:
        rows = connection.sql(
            f"SELECT DISTINCT {column}::VARCHAR FROM {column.split('.')[0]}"
        ).fetchall()
        return {value for (value,) in rows if value and value.strip()}

    estimates = queries.approx_inclusion(spark, folder).collect()
    assert len(estimates) == len(queries.APPROX_INCLUSION_LINKS)
    for row in estimates:
        child_values = get_distinct_values(row.child)
        assert row.approx_child_values == pytest.approx(len(child_values), rel=0.03)
        assert row.approx_share == pytest.approx(
            len(child_values & get_distinct_values(row.parent)) / len(child_values),
            abs=0.03,
        )


def test_generated_data_tests_detect_new_constraint_violations(table):
    wards_df = table([(1,), (2,)], "ward_id INT")
    beds_df = table([(1, 1), (2, 1), (3, None)], "bed_id INT, ward_id INT")
    extras_df = table([(1,)], "ward_id INT")
    tests = data_tests.generate_tests(
        {"wards": wards_df, "beds": beds_df, "x_extras": extras_df}
    )
    assert [test[:4] for test in tests if test.ref_table] == [
        ("beds", "ward_id", "relationships", "wards")
    ]

    invalid_beds_df = beds_df.union(table([(1, 9), (1, 9), (None, 2)], beds_df.schema))
    result_df = data_tests.run_tests(
        {"wards": wards_df, "beds": invalid_beds_df, "x_extras": extras_df}, tests
    )
    assert_same_rows(
        result_df.filter("status != 'pass'").select(
            "table_name", "test_name", "failures", "status"
        ),
        [
            ("beds", "not_null", 1, "error"),
            ("beds", "unique", 1, "error"),
            ("beds", "relationships", 2, "warn"),
        ],
    )
