"""Language model tests using stub models and synthetic responses."""

import json
import uuid

import pytest

from tableferry.operators import language_model, proposals, review
from tableferry.operators.rules import Rule, check_rules
from tableferry.queries import lineage, lineage_sql, mappings
from tableferry.sources.files import read_table
from tests.support import assert_same_rows, data_dir, connect_duckdb, make_proposals


@pytest.fixture
def departments(spark):
    catalog = read_table(spark, data_dir("sf0.001"), "source_catalog")
    return catalog.filter(
        "db_name = 'core' AND table_name IN ('dept_master', 'prv_tbl') AND column_name LIKE 'dept%'"
    )


def test_inference_runs_once_per_prompt_and_retries_failures(table, tmp_path):
    def flaky_model(instructions, prompt):
        is_first_attempt = not list(tmp_path.glob(f"{prompt}-*"))
        (tmp_path / f"{prompt}-{uuid.uuid4()}").touch()
        if prompt == "never" or (prompt == "second" and is_first_attempt):
            raise TimeoutError("a message with a made-up secret")
        return f"{instructions} {prompt}"

    prompts = table([("first",), ("second",), ("never",)], "prompt_text STRING")
    responses = language_model.run_inference(prompts, flaky_model, "say", waits=(0, 0))
    for _ in range(2):
        assert_same_rows(
            responses,
            [
                ("first", "say first", None),
                ("second", "say second", None),
                ("never", None, "TimeoutError"),
            ],
        )
    assert len(list(tmp_path.iterdir())) == 1 + 2 + 3


def test_model_is_resolved_from_spark_config(spark):
    assert language_model.get_configured_model(spark) is None
    session = spark.newSession()
    session.conf.set(language_model.MODEL_CONFIG_KEY, "operator:concat")
    assert language_model.get_configured_model(session)("a", "b") == "ab"


def test_model_receives_context_and_invalid_responses_are_flagged_for_review(
    departments,
):
    def model(_, prompt):
        column = json.loads(prompt)
        if column["column_name"] == "dept_loc":
            return "Sorry, no idea."
        text_fields = dict.fromkeys(
            ["inferred_meaning", "transformation_rule", "null_handling"], "text"
        )
        related_columns = column["referred_by"] + column["sibling_columns"]
        parent = column.get("refers_to", "")
        return json.dumps(
            {
                **text_fields,
                "target_column": parent,
                "edge_cases": related_columns,
                "confidence": 90,
            }
        )

    proposals_df = proposals.propose_mappings(departments, model)
    assert_same_rows(
        proposals_df.select(
            "source_table",
            "source_column",
            "target_column",
            "edge_cases",
            "confidence",
            "is_error",
        ),
        [
            (
                "dept_master",
                "dept_id",
                "",
                ["prv_tbl.dept_id", "dept_nm", "dept_loc"],
                0.9,
                False,
            ),
            ("dept_master", "dept_nm", "", ["dept_id", "dept_loc"], 0.9, False),
            ("dept_master", "dept_loc", None, [], 0.0, True),
            ("prv_tbl", "dept_id", "dept_master.dept_id", [], 0.9, False),
        ],
    )
    assert_same_rows(
        proposals_df.select("prompt_id"),
        proposals.propose_mappings(departments).select("prompt_id"),
    )


def test_draft_mappings_cover_every_column_with_valid_rules(spark, table, awkward_dir):
    drafts = mappings.propose_column_mappings(spark, awkward_dir).collect()
    columns = (
        connect_duckdb(awkward_dir)
        .sql("SELECT db_name, table_name, column_name FROM source_catalog")
        .fetchall()
    )
    assert_same_rows([row[1:4] for row in drafts], columns)
    assert len({row.prompt_id for row in drafts}) == len(drafts)
    assert {(row.is_error, row.proposed_by) for row in drafts} == {
        (False, "naming_rules")
    }

    by_name = {row.source_column: row for row in drafts}
    assert by_name["pat_st_cd"].target_column == "patient_status_code"
    assert all(row.confidence == 0 < review.CONFIDENCE_THRESHOLD for row in drafts)
    source = table([], ", ".join(f"c{n} STRING" for n in range(len(by_name)))).toDF(
        *by_name
    )
    rules = {
        Rule(row.source_column, row.target_column, row.transformation_rule)
        for row in drafts
    }
    assert not check_rules("t", source, rules).refused


def test_generates_table_overviews_and_missing_column_descriptions(spark, awkward_dir):
    entries = connect_duckdb(awkward_dir).sql(lineage_sql.DATA_DICTIONARY)
    tables = entries.aggregate(
        "db_name, source_table, count(DISTINCT target_column)"
    ).fetchall()
    docs_df = lineage.write_table_overviews(spark, awkward_dir)
    column_count = "int(regexp_extract(text, 'has ([0-9]+) migrated', 1))"
    assert_same_rows(
        docs_df.filter("kind = 'table_overview'").selectExpr(
            "db_name", "table_name", column_count
        ),
        tables,
    )
    undescribed = (
        entries.filter("coalesce(inferred_meaning, '') = ''")
        .project("prompt_id")
        .fetchall()
    )
    assert_same_rows(
        docs_df.filter("kind = 'column_description' AND text != ''").select(
            "prompt_id"
        ),
        undescribed,
    )


def test_markdown_has_one_well_formed_line_per_entry(spark, awkward_dir):
    entries = connect_duckdb(awkward_dir).sql(lineage_sql.DATA_DICTIONARY)
    document = "\n".join(
        row.markdown for row in lineage.render_dictionary(spark, awkward_dir).collect()
    )
    sections = [section.split("\n") for section in document.split("\n## ")[1:]]
    markdown_tables = {
        lines[0]: [line for line in lines if line.startswith("|")] for lines in sections
    }
    expected = entries.aggregate("db_name || '.' || source_table, count(*)").fetchall()
    assert_same_rows(
        [(name, len(lines) - 2) for name, lines in markdown_tables.items()], expected
    )
    assert (
        len({line.count(" | ") for lines in markdown_tables.values() for line in lines})
        == 1
    )


def test_data_dictionary_uses_empty_defaults_for_missing_inputs(spark, tmp_path):
    make_proposals(spark, {"a": 0.5}).write.parquet(
        str(tmp_path / "mapping_proposals.parquet")
    )
    (entry,) = lineage.build_data_dictionary(spark, str(tmp_path)).collect()
    assert (
        entry.target_column,
        entry.data_type,
        entry.is_primary_key,
        entry.pii_categories,
    ) == ("a", None, False, "")
