import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tableferry.errors import MissingTableError
from tableferry.frames import TABLES_PER_PLAN, aggregate
from tableferry.operators import pii, profile
from tableferry.plans.profiling import profile_database, profile_tables
from tableferry.queries import profiling, profiling_sql
from tableferry.queries.shared_sql import unpivot_columns
from tableferry.session import checkpoint
from tableferry.sources.files import read_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    data_dir,
    connect_duckdb,
    get_final_plan,
    parametrize_datasets,
    get_physical_plan,
    measure_shuffle,
)


@pytest.mark.parametrize("collation", [None, "UNICODE_CI_AI"])
def test_profile_scans_each_column_once_for_bounds_and_once_for_statistics(
    spark, collation
):
    source = read_tables(spark, data_dir("sf0.001"), ["prv_tbl", "enc_log"])
    plan = get_final_plan(profile.value_summary(source, collation))
    plan += get_final_plan(profile_tables(source, "core", collation=collation))
    scan_counts = Counter(
        re.findall(r"(\w+)#", "".join(re.findall(r"FileScan parquet \[.*?\]", plan)))
    )
    assert scan_counts == Counter(
        2 * [name for df in source.values() for name in df.columns]
    )
    assert "Arrow" not in plan and "Python" not in plan
    assert "Arrow" not in get_physical_plan(
        profiling.sample_column_values(spark, data_dir("sf0.001"))
    )


@pytest.fixture
def varied(spark):
    """Build columns of varying cardinality, some with minimums in a few late rows not used to compute bounds."""
    columns = {
        "falling": "20000 - id",
        "few": "id % 25",
        "just_too_many": "IF(id = 8999, -1, id % 25)",
        "mostly_one": "IF(id % 300 = 299, string(id), 'same')",
        "nothing": "CAST(NULL AS STRING)",
        "spelled": "concat(array('e', 'E', 'é', 'F', '')[id % 5], nullif(id % 701, 7))",
        "few_when_collated": "concat(array('e', 'E', 'é')[id % 3], id % 25)",
        "empty_when_collated": "array('', chr(1), repeat(chr(1), 70), NULL)[id % 4]",
        "around_the_digest_length": "concat(id % 997, repeat(array('e', 'É', 'E')[id % 3], 40))",
        "amount": "CAST(id % 4000 / 100 - 20 AS DECIMAL(6, 2))",
        "moment": "TIMESTAMP_NTZ '2024-03-10 01:00:00' + make_dt_interval(0, 0, 0, id % 5000 * 2.5)",
        "ratio": "array(-0D, 0D, id / 7D)[id % 3]",
        "nested": "array(id % 50)",
    }
    df = spark.range(0, 9000, numPartitions=2).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    return {"t": df, "empty": df.select("few").filter("few < 0")}


@pytest.mark.parametrize("collation", [None, "UNICODE_CI_AI", "UTF8_LCASE"])
def test_summary_with_bounds_and_compact_keys_matches_full_value_counts(
    varied, collation
):
    frequencies = checkpoint(profile.value_frequencies(varied, collation))
    samples = profile.sample_values(frequencies, collation=collation).collect()
    assert_same_rows(profile.column_samples(varied, collation=collation), samples)

    summary = checkpoint(profile.value_summary(varied, collation))
    assert_same_rows(profile.sample_values(summary, collation=collation), samples)
    agg_exprs = (
        "sum(nvl2(value_text, 0, row_count))",
        "count(value_text)",
        "sum(nvl2(value_text, spellings, 0))",
    )
    statistics = profile.summary_statistics(varied, summary).filter("row_count = 9000")
    assert_same_rows(
        statistics.select(
            "column_name", "null_count", "cardinality", "exact_cardinality"
        ),
        aggregate(frequencies, ["column_name"], *agg_exprs),
    )


def test_bound_adjusts_when_sample_size_exceeds_value_limit(varied):
    expected = profile.sample_values(
        profile.value_frequencies(varied), limit=3, size=300
    )
    assert_same_rows(profile.column_samples(varied, limit=3, size=300), expected)


def test_sampling_unique_column_shuffles_bounded_row_count(spark):
    for size in (50_000, 1_000_000):
        unique_df = spark.range(0, size, numPartitions=4).selectExpr(
            "xxhash64(id) AS key"
        )
        assert measure_shuffle(profile.column_samples({"t": unique_df}))[0] < 5000


@pytest.mark.parametrize("collation", [None, "UNICODE_CI_AI"])
def test_value_counts_avoid_shuffling_long_strings(spark, collation):
    def measure_shuffle_bytes(length: int) -> int:
        notes = spark.range(0, 10_000, numPartitions=4).selectExpr(
            f"lpad(id, {length}, 'Same start. ') AS note"
        )
        summary = profile.value_summary({"t": notes}, collation)
        assert sum(row.value_count for row in summary.collect()) == 10_000
        return measure_shuffle(summary)[1]

    shuffled_string_count = (
        measure_shuffle_bytes(2400) - measure_shuffle_bytes(480)
    ) / (2400 - 480)
    assert shuffled_string_count < 1000


def test_collated_values_use_most_frequent_spelling(table):
    texts = [
        "Straße",
        "STRASSE",
        "strasse",
        "strasse",
        "ø",
        "O",
        "ł",
        "L",
        "a\u00a0b",
        "a b",
        "ı",
        "i",
        "i ",
        "",
    ]
    frequencies = profile.value_frequencies(
        {"t": table(zip(texts), "name STRING")}, profiling.CI_AI_COLLATION
    )
    assert_same_rows(
        frequencies.select("value_text", "row_count", "spellings"),
        [
            ("strasse", 4, 3),
            ("O", 2, 2),
            ("L", 2, 2),
            ("a b", 2, 2),
            *((text, 1, 1) for text in ("ı", "i", "i ", "")),
        ],
    )


def test_samples_are_limited_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        profile.sample_values(profile.value_frequencies({"t": spark.range(100)}))
    )


def test_empty_table_has_statistics_for_every_column(table):
    statistics = profile.column_statistics(
        {"t": table([], "a INT, `b.c` ARRAY<STRING>")}
    )
    assert_same_rows(
        statistics,
        [
            ("t", "a", 1, "int", 0, 0, 0.0, 0),
            ("t", "b.c", 2, "array<string>", 0, 0, 0.0, 0),
        ],
    )


def test_adjacent_numbers_in_same_bitmap_count_as_distinct(table):
    numbers = [-(2**63), -65, -64, -63, -1, 0, 0, 63, 64, 127, 2**63 - 1]
    amounts = [Decimal(n % 10**18).scaleb(-9) * (1 if n > 0 else -1) for n in numbers]
    days = [date(1970, 1, 1) + timedelta(days=max(-70, min(n, 70))) for n in numbers]
    rows = [*zip(numbers, amounts, days), (None, None, None)]
    statistics = profile.column_statistics(
        {"t": table(rows, "n BIGINT, amount DECIMAL(18,9), day DATE")}
    )
    expected = [
        (ordinal, 1, len(set(values)))
        for ordinal, values in enumerate((numbers, amounts, days), 1)
    ]
    assert_same_rows(
        statistics.select("ordinal", "null_count", "cardinality"), expected
    )


def test_collation_ignores_case_and_accents_but_not_padding(table, workspace):
    codes = {"t": table([("e",), ("E",), ("é",), (" e",), (None,)], "code STRING")}
    frequencies = profile.value_frequencies(codes, "UNICODE_CI_AI").select(
        "value_text", "row_count"
    )
    assert_same_rows(frequencies, [("E", 3), (" e", 1), (None, 1)])
    (column,) = profile_database(
        codes, "db", workspace, collation="UNICODE_CI_AI"
    ).collect()
    assert (column.null_count, column.cardinality, column.value_counts) == (
        1,
        2,
        {"E": 3, " e": 1},
    )


def test_stored_profile_has_samples_counts_foreign_keys_and_pii_flags(spark, workspace):
    source = read_tables(
        spark, data_dir("sf0.001"), ["dept_master", "prv_tbl", "source_catalog"]
    )
    catalog = source.pop("source_catalog")
    profile_database(source, "core", workspace, catalog)

    flag_profile = (
        workspace.tables.read("profile").filter("column_name = 'active_flg'").first()
    )
    expected_counts = to_multiset(source["dept_master"].select("active_flg").dropna())
    assert flag_profile.value_counts == {
        value: row_count for (value,), row_count in expected_counts.items()
    }
    assert set(flag_profile.sample_values) == set(flag_profile.value_counts)
    foreign_keys = workspace.tables.read("foreign_keys").select(
        "from_table", "to_table", "refers_to_key"
    )
    assert_same_rows(foreign_keys, [("prv_tbl", "dept_master", True)])
    sensitive_tables = workspace.tables.read("sensitive_tables").select(
        "table_name", "flagged_columns"
    )
    assert_same_rows(
        sensitive_tables,
        [("dept_master", ["dept_nm"]), ("prv_tbl", ["prv_nm", "npi_num"])],
    )


def test_database_with_many_tables_is_profiled_in_batches(spark, workspace):
    source = {f"t{size}": spark.range(size) for size in range(TABLES_PER_PLAN + 2)}
    counts = profile_database(source, "db", workspace).select(
        "table_name", "cardinality"
    )
    assert_same_rows(counts, [(table, size) for size, table in enumerate(source)])


def test_source_without_tables_raises_error(spark, workspace, tmp_path):
    with pytest.raises(MissingTableError):
        read_tables(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        profile_database({}, "core", workspace)


def test_flags_pii_by_column_name_and_sample_values(table):
    # All addresses and numbers are synthetic test data.
    columns = [
        ("dept_nm", None, ["person_name"]),
        ("c_name", [], []),
        ("patient_dob", ["1990-01-02"], []),
        ("Patient DOB", ["write to kim@example.org"], ["date_of_birth"]),
        (
            "npi",
            ["5550100199", " kim@example.org "],
            ["email", "phone", "provider_identifier"],
        ),
        ("late", [None] * 10 + ["000-12-3456"], []),
    ]
    catalog = table(
        [column[:2] for column in columns],
        "column_name STRING, sample_values ARRAY<STRING>",
    )
    assert_same_rows(pii.flag_columns(catalog), columns)


@parametrize_datasets("sf0.1")
def test_approx_cardinality_is_within_tolerance_and_finds_all_keys(spark, folder):
    exact = connect_duckdb(folder).sql(profiling_sql.SOURCE_PROFILE)
    exact = exact.project("table_name, column_name, row_count, null_count, cardinality")
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = profiling.approx_cardinality(spark, folder).collect()
    assert {row[:2] for row in estimates} == set(exact)
    for row in estimates:
        row_count, null_count, distinct_count = exact[row[:2]]
        assert (row.row_count, row.null_count) == (row_count, null_count)
        assert row.approx_distinct == pytest.approx(distinct_count, rel=0.03)
        assert row.maybe_key or distinct_count < row_count


@parametrize_datasets("sf0.1")
def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    exact = connect_duckdb(folder).sql(
        f"""
        SELECT table_name, column_name, value_text, count(*), sum(count(*)) OVER (PARTITION BY table_name, column_name)
        FROM ({unpivot_columns(profiling.PLACEHOLDER_CANDIDATE_COLUMNS)}) GROUP BY 1, 2, 3"""
    )
    exact = {row[:3]: row[3:] for row in exact.fetchall() if row[2] is not None}
    estimates = {
        row[:3]: row[3:]
        for row in profiling.approx_frequent_values(spark, folder).collect()
    }
    assert {
        value
        for value, (row_count, total) in exact.items()
        if row_count >= 0.01 * total
    } <= set(estimates)
    for value, (estimate, table_rows) in estimates.items():
        row_count, total = exact[value]
        assert (
            table_rows == total
            and row_count >= 0.005 * total
            and abs(estimate - row_count) <= 0.005 * total
        )
