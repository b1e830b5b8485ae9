import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tableferry.errors import RuleError
from tableferry.operators.preview import preview_rules
from tableferry.operators.rules import Rule, apply_rules, bind_rules, check_rules
from tableferry.queries import loads_sql, transforms
from tests.support import (
    assert_same_rows,
    data_dir,
    make_decisions,
    connect_duckdb,
    parametrize_datasets,
    get_physical_plan,
    make_proposals,
)

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def visits(table):
    rows = [(2**40, " ab--c ", Decimal("2.50"), DST_GAP_TIMESTAMP)]
    return table(
        rows, "id BIGINT, `the code` STRING, amount DECIMAL(10,2), seen TIMESTAMP_NTZ"
    )


@pytest.mark.parametrize(
    "logic, expected",
    [
        ("CAST(id AS INTEGER) -- it's the key", 2**40),
        ("cast (id as signed) AS other_name", 2**40),
        (
            "SELECT CAST(id AS INT8) AS visit_id FROM visits -- copied from a query",
            2**40,
        ),
        ("CAST(id AS SMALLINT)", None),
        ("CAST(amount AS INT)", 3),
        ("CAST(`the code` AS DATE)", None),
        ("CAST(TRIM(`the code`) AS VARCHAR(2)) /* bounded */ AS 'short code'", "ab"),
        ("REPLACE(`the code`, '--', ' AS (') renamed", " ab AS (c "),
        (
            "CASE -- first line\n WHEN visits.id IN (1, 2) THEN 'few' ELSE 'many' END",
            "many",
        ),
        ("CAST(CAST(seen AS CHAR) AS TIMESTAMP)", DST_GAP_TIMESTAMP),
        ("NULL", None),
        ("`the code`::INT", None),
        ("id::SMALLINT AS narrow", None),
        ("(amount + 1)::INT -- rounded like any cast", 4),
        ("'a::b' || id::STRING", f"a::b{2**40}"),
        ("TRIM(`the code`)::VARCHAR(2) AS 'short code'", "ab"),
        ("seen::TEXT::DATETIME", DST_GAP_TIMESTAMP),
        ("amount::double precision * 2", 5.0),
        ("CASE WHEN id > 0 THEN id END::TINYINT", None),
        ("CAST(id::CHAR AS VARCHAR(3)) || CAST(seen AS DATETIME)::YEAR", "1092024"),
        ("CAST(id AS INT(11))", 2**40),
        ("transform(array(id), n -> SMALLINT(n))[0]", None),
        ("DATE(`the code`)", None),
        ("TO_DATE(`the code`)", None),
        ("TO_TIMESTAMP(`the code`, 'dd/MM/yyyy')", None),
        ("`the code` = 1", None),
        ("COALESCE(seen, TIMESTAMP '1900-01-01 00:00:00')", DST_GAP_TIMESTAMP),
        ("date_format(seen, 'HH:mm')", "02:30"),
        ("date_trunc('HOUR', seen)", DST_GAP_TIMESTAMP.replace(minute=0)),
        ("TO_TIMESTAMP('2024-03-10 02:30:00')", DST_GAP_TIMESTAMP),
        ("COALESCE(NULL, 'no identifier (legacy)')", "no identifier (legacy)"),
        ("\"reflect -- \" || 'java_method('", "reflect -- java_method("),
    ],
)
def test_rules_from_other_sql_dialects(visits, logic, expected):
    result = apply_rules(visits, [Rule("id", "value", logic)], "visits")
    assert [row.asDict() for row in result.collect()] == [{"value": expected}]


@pytest.mark.parametrize(
    "logic",
    [
        "max(id)",
        "explode(array(1, 2))",
        "row_number() OVER (ORDER BY id)",
        "*",
        "id, amount",
        "first_result + 1",
        "(SELECT 1)",
        "SELECT id FROM visits WHERE id > 1",
        "reflect('java.lang.System', 'getProperty', 'user.name')",
        "`Reflect` /* hidden */ ('java.lang.System', 'getProperty', 'user.name')",
        r"r'\' || java_method('java.lang.System', 'getProperty', 'user.name') || r'\'",
        "IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.name')",
        "EXISTS (FROM range(1))",
        "id IN (VALUES (1))",
        "'${env:HOME}'",
        "CAST(id AS POINT)",
        "id::POINT",
        "array(id)::ARRAY<INT>",
        "transform(array(id), n -> n::INT)",
        "TRIM(id",
        "id) + (1",
        "no_such_function(id)",
    ],
)
def test_invalid_rules_are_rejected_and_named_in_error(visits, logic):
    rules = [
        Rule("id", "first_result", "id AS first_result", "sound"),
        Rule("id", "value", logic, "unsound"),
    ]
    with pytest.raises(RuleError) as exc_info:
        apply_rules(visits, rules, "visits")
    assert [problem.split()[2] for problem in exc_info.value.problems] == ["unsound"]


def test_rules_resolve_session_functions_and_preserve_session_config(spark, visits):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION doubled(n BIGINT) RETURNS BIGINT RETURN n * 2"
    )
    result = apply_rules(
        visits,
        [Rule("id", "twice", "doubled(id)"), Rule("the code", "code", "`the code`")],
    )
    assert result.sparkSession is spark and result.first().twice == 2**41
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        result.selectExpr("code::INT").collect()


def test_casts_do_not_wrap_on_overflow_regardless_of_syntax_or_comments(
    spark, table, tmp_path
):
    wide = [
        "CAST(i AS INT)",
        "i::INT",
        "i :: integer",
        "i::SIGNED",
        "INT(i)",
        "`int` (i)",
        "BIGINT(string(i))",
    ]
    narrow = [
        "CAST(i AS SMALLINT)",
        "i::SMALLINT",
        "SMALLINT(i)",
        "TINYINT(i)",
        "i::BYTE",
        "BIGINT(i * 1E30)",
    ]
    templates = [
        "{}",
        "{} -- id -> number",
        "/* a -> ${{b}} */ {} AS n",
        "SELECT {} AS 'n' FROM patient_records",
    ]
    values = (
        dict.fromkeys(wide, "5000000000")
        | dict.fromkeys(narrow)
        | {"IF('->' = '', 0, i::INT)": "5000000000"}
    )
    expected_by_rule = {
        template.format(cast): value
        for cast, value in values.items()
        for template in templates
    }
    table([(1, 5_000_000_000)], "pat_id BIGINT, i BIGINT").write.parquet(
        f"{tmp_path}/patient_records.parquet"
    )
    proposals = make_proposals(
        spark, dict.fromkeys(expected_by_rule, 0.9), "core", "patient_records"
    )
    proposals.write.parquet(f"{tmp_path}/mapping_proposals.parquet")
    make_decisions(spark).write.parquet(f"{tmp_path}/review_decisions.parquet")
    result = transforms.apply_stored_rules(spark, str(tmp_path))
    assert_same_rows(result.select("prompt_id", "value_text"), expected_by_rule.items())


def test_stored_rules_return_null_for_invalid_casts_and_preserve_timestamps(
    spark, table, tmp_path
):
    expected_by_rule = {
        "code::INT": None,
        "DATE(code)": None,
        "TO_DATE(code)": None,
        "code = 1": None,
        "COALESCE(seen, TIMESTAMP '1900-01-01 00:00:00')": "2024-03-10 02:30:00",
        "date_format(seen, 'HH:mm')": "02:30",
        "date_trunc('HOUR', seen)": "2024-03-10 02:00:00",
        "COALESCE(code,'no identifier (legacy)')": "abc",
    }
    patients = table(
        [(1, "abc", DST_GAP_TIMESTAMP)],
        "pat_id BIGINT, code STRING, seen TIMESTAMP_NTZ",
    )
    patients.write.parquet(f"{tmp_path}/patient_records.parquet")
    proposals = make_proposals(
        spark, dict.fromkeys(expected_by_rule, 0.9), "core", "patient_records"
    )
    proposals.write.parquet(f"{tmp_path}/mapping_proposals.parquet")
    make_decisions(spark).write.parquet(f"{tmp_path}/review_decisions.parquet")
    result = transforms.apply_stored_rules(spark, str(tmp_path))
    assert_same_rows(result.select("prompt_id", "value_text"), expected_by_rule.items())

    tables = {"t": spark.read.parquet(f"{tmp_path}/patient_records.parquet")}
    preview = preview_rules(
        tables, {"t": [Rule("code", None, logic, logic) for logic in expected_by_rule]}
    )
    expected = [
        (logic, True, int(value is None)) for logic, value in expected_by_rule.items()
    ]
    assert_same_rows(preview.select("prompt_id", "is_usable", "nulled_rows"), expected)


def test_sql_keywords_are_allowed_as_column_names(table):
    source = table([("a", "b")], "identifier STRING, table STRING")
    assert_same_rows(
        apply_rules(source, [Rule("table", "both", "TRIM(identifier) || table")]),
        [("ab",)],
    )


def test_empty_rules_are_skipped(visits):
    empty_rules = [
        Rule("id", None, "id"),
        Rule("id", "", "id"),
        Rule("id", "a", None),
        Rule("id", "b", " /* x */ -- y"),
    ]
    projection = bind_rules("visits", visits, [*empty_rules, Rule("id", "key", "id")])
    assert projection.skipped == empty_rules
    assert projection.apply(visits).columns == ["key"]


def test_source_column_takes_precedence_over_target_with_same_name(visits):
    assert_same_rows(
        apply_rules(visits, [Rule("id", "id", "1"), Rule("id", "copy", "id")]),
        [(1, 2**40)],
    )


def test_duplicate_targets_are_rejected_case_insensitively(visits):
    projection = check_rules(
        "visits", visits, [Rule("id", "key", "id"), Rule("amount", "KEY", "amount")]
    )
    assert len(projection.problems()) == 2
    assert projection.problems(allow_repeated_targets=True) == []


def test_apply_rules_prunes_columns_and_avoids_shuffle(spark):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/enc_log.parquet")
    plan = get_physical_plan(
        apply_rules(source, [Rule("enc_id", "key", "CAST(enc_id AS SIGNED)")])
    )
    assert "ReadSchema: struct<enc_id:bigint>" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_preview_counts_nulled_filled_and_distinct_values(table):
    codes = table([("a",), ("A",), ("7",), (None,), ("a",)], "code STRING")
    exprs = {
        "merges": "UPPER(code)",
        "nulls": "CAST(code AS INT)",
        "invents": "COALESCE(code, '?')",
        "empty": "-- nothing",
        "aggregates": "min(code)",
        "fails on a row": "IF(code = '7', raise_error('no'), code)",
        "bad group": "REGEXP_REPLACE(code, 'a', '$9')",
    }
    preview = preview_rules(
        {"t": codes},
        {"t": [Rule("code", None, expr, name) for name, expr in exprs.items()]},
    )
    expected = [
        ("merges", True, 0, 0, 3, 2),
        ("nulls", True, 3, 0, 3, 1),
        ("invents", True, 0, 1, 3, 4),
    ]
    unusable = "empty", "aggregates", "fails on a row", "bad group"
    expected += [(name, False, None, None, None, None) for name in unusable]
    assert_same_rows(preview.drop("source_table", "source_column"), expected)


@parametrize_datasets("sf0.01")
def test_core_proposal_preview_matches_per_rule_duckdb_results(spark, folder):
    conn, expected = connect_duckdb(folder), []
    proposals_query = "SELECT prompt_id, source_table, source_column, transformation_rule FROM mapping_proposals"
    for prompt_id, table, column, rule in conn.sql(
        f"{proposals_query} WHERE db_name = 'core'"
    ).fetchall():
        counts = conn.sql(
            f"""
            SELECT count(a) FILTER (b IS NULL), count(b) FILTER (a IS NULL), count(DISTINCT a), count(DISTINCT b)
            FROM (SELECT {column}, {_to_duckdb_sql(rule)}\nFROM {table}) pairs (a, b)"""
        )
        expected.append((prompt_id, table, column, True, *counts.fetchall()[0]))
    assert_same_rows(transforms.preview_proposed_rules(spark, folder), expected)


def _to_duckdb_sql(rule: str) -> str:
    rule = re.sub(r"CAST\((.*) AS VARCHAR\((\d+)\)\)", r"LEFT(\1, \2)", rule)
    return re.sub(
        r"TRIM\((\w+)\)", r"TRIM(\1, ' ')", rule.replace("CAST(", "TRY_CAST(")
    )


@parametrize_datasets("sf0.001")
def test_stored_patient_rules_match_reference_query(spark, folder):
    reference = connect_duckdb(folder).sql(loads_sql.MIGRATED_PATIENTS)
    expected = [
        (row[0], name, None if value is None else str(value))
        for row in reference.fetchall()
        for name, value in zip(reference.columns, row)
    ]
    assert_same_rows(
        transforms.apply_stored_rules(spark, folder).drop("prompt_id"), expected
    )
