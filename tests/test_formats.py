"""Tests for sampling by format, which finds patterns missed by sampling only a column's smallest values."""

from collections import Counter
from hashlib import md5

from tableferry.cli import DONE, main
from tableferry.operators.formats import PROSE, format_pattern_expr, sample_formats
from tableferry.operators.preview import nulled_formats
from tableferry.operators.rules import Rule
from tableferry.queries import transforms
from tests.support import assert_same_rows, data_dir, make_proposals, measure_shuffle


def test_format_pattern_expr_returns_expected_patterns(evaluate):
    formats = {
        "Q12.3": "A99.9",
        " ER\t": " A\t",
        "31/12/1999": "99/99/9999",
        "d'Émile": "a'Aa",
        "Renée": "Aa",
        "東京 7": "a 9",
        "": "",
        None: None,
        "x" * 40: "a",
        "x" * 41: PROSE,
        PROSE: "a a",
    }
    assert evaluate(format_pattern_expr("x"), formats) == list(formats.values())


def test_finds_rare_format_without_shuffling_values(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'n/a' WHEN id = 7 THEN '7.0' WHEN id != 8 THEN string(100000 + id) END AS code"
    formats_df = sample_formats(
        {
            "t": spark.range(30_000).selectExpr(
                code_expr, "CAST(NULL AS STRING) AS nothing"
            )
        }
    )
    numeric_codes = [
        str(100_000 + n) for n in range(30_000) if n % 3 and n not in (7, 8)
    ]
    sample = min(numeric_codes, key=lambda code: md5(code.encode()).digest())
    assert measure_shuffle(formats_df)[0] < 100
    assert_same_rows(
        formats_df.drop("table_name", "column_name"),
        [
            (1, "999999", 19_998, 0.6666, sample, 3),
            (2, "a/a", 10_000, 0.3333, "n/a", 3),
            (3, "9.9", 1, 0.0, "7.0", 3),
        ],
    )


def test_counts_include_formats_beyond_limit(table):
    formats_df = sample_formats(
        {"t": table([("b",), ("1",), ("B",), ("2",)], "x STRING")}, count=2
    )
    assert_same_rows(
        formats_df.select("value_format", "share", "format_count"),
        [("9", 0.5, 3), ("A", 0.25, 3)],
    )


def test_nulled_formats_reports_only_values_nulled_by_rule(table):
    df = table(
        [("2024-01-31",), ("31/01/2024",), ("31/01/2024",), ("2024-02-30",), (None,)],
        "day STRING",
    )
    exprs = {
        "cast": "CAST(day AS DATE)",
        "safe": "TRIM(day)",
        "unknown": "no_such(day)",
        "fails": "raise_error(day)",
    }
    nulled_df = nulled_formats(
        {"t": df},
        {"t": [Rule("day", None, expr, name) for name, expr in exprs.items()]},
    )
    assert_same_rows(
        nulled_df.select("prompt_id", "value_format", "row_count", "example"),
        [
            ("cast", "99/99/9999", 2, "31/01/2024"),
            ("cast", "9999-99-99", 1, "2024-02-30"),
        ],
    )
    assert nulled_formats({"t": df}, {}).collect() == []


def test_nulled_format_counts_match_preview_counts(spark):
    nulled_counts = Counter()
    for row in transforms.formats_nulled_by_rules(spark, data_dir("sf0.01")).collect():
        nulled_counts[row.prompt_id] += row.row_count
    lossy_rules = (
        transforms.preview_proposed_rules(spark, data_dir("sf0.01"))
        .filter("nulled_rows > 0")
        .collect()
    )
    assert nulled_counts and nulled_counts == {
        row.prompt_id: row.nulled_rows for row in lossy_rules
    }


def test_formats_and_preview_commands_write_reports(spark, table, workspace, tmp_path):
    table([(1, "12"), (2, "twelve")], "id INT, size STRING").write.parquet(
        f"{tmp_path}/old/t.parquet"
    )
    proposals_df = make_proposals(spark, {"size": 0.9}).replace(
        "size", "CAST(size AS INT)", "transformation_rule"
    )
    proposals_df.write.parquet(f"{tmp_path}/proposals.parquet")
    common_args = (
        "--db-name",
        "db",
        "--source",
        f"{tmp_path}/old",
        "--workspace",
        workspace.folder,
    )
    assert main(["formats", *common_args], spark) == DONE
    assert (
        main(
            ["preview", "--proposals", f"{tmp_path}/proposals.parquet", *common_args],
            spark,
        )
        == DONE
    )
    assert_same_rows(
        workspace.reports.read("value_formats").select("value_format"),
        [("99",), ("a",)],
    )
    assert_same_rows(
        workspace.reports.read("nulled_formats").select("prompt_id", "example"),
        [("size", "twelve")],
    )
