import pytest
from tableferry.functions.casts import parse_integer
from tableferry.operators.rules import Rule, RuleSet
from tableferry.plans import staging
from tableferry.plans.conforming import retype_table
from tableferry.queries.validation import check_extraction_of_sources
from tests.support import assert_same_rows, make_decisions, make_proposals


def test_rules_are_validated_independently_for_each_source_version(spark, table):
    df = table([(1, ""), (2, None)], "id INT, code STRING")
    proposals = make_proposals(
        spark, dict.fromkeys(["id", "code", "-- nothing"], 0.9), "core", "enc_log"
    )
    decisions = make_decisions(spark, ("code", "override", "why", "id"))
    versions = {"old": df, "new": df.drop("code"), "other": df.toDF("a", "b")}
    tables_by_version = {
        version: {"enc_log": version_df} for version, version_df in versions.items()
    }
    result = check_extraction_of_sources(tables_by_version, proposals, decisions)
    assert_same_rows(
        result.drop("table_name"),
        [
            ("old", "id", "id", True, 0, 2, True),
            ("old", "code", "id", True, 1, 2, True),
            ("new", "id", "id", True, 0, 2, False),
            ("new", "code", "id", False, None, 2, False),
            ("other", "id", "id", False, None, 2, False),
            ("other", "code", "id", False, None, 2, False),
        ],
    )


def test_rows_with_failed_casts_are_quarantined_with_raw_values(table, workspace):
    store = workspace.store()
    raw_df = table([(" 7 ", "a"), ("", "b"), ("seven", "c")], "id STRING, name STRING")
    retype_table(raw_df, {"id": parse_integer}, store, "t")
    assert_same_rows(store.read("t"), [(7, "a"), (None, "b")])
    assert_same_rows(store.read("t_quarantine"), [(None, "c", ("seven", "c"), ["id"])])
    assert_same_rows(store.read("t_failures"), [("id", 1)])


def test_staging_views_follow_rule_order_and_warn_without_tests(
    spark, table, workspace, caplog
):
    target = workspace.store()
    target.replace("wards", table([(1, 1, 1)] * 2, "a INT, b INT, unruled INT"))
    rule_set = RuleSet(
        {
            "wards": [Rule("x", "b", "x"), Rule("y", "a", "y"), Rule("y", "", "y")],
            "unloaded": [],
        }
    )
    staging_views = staging.create_staging_views(target, rule_set)
    assert spark.table("stg_wards").columns == ["b", "a"]
    assert (
        staging.store_tests(staging_views, {}, workspace) == []
        and "no tests" in caplog.text
    )
    assert staging.run_stored_tests(staging_views, workspace).count() == 0
    assert_same_rows(workspace.reports.read("staging_row_counts"), [(1, "wards", 2)])


def test_declared_key_mapped_to_multiple_targets_is_excluded():
    rule_set = RuleSet(
        {
            "a": [Rule("id", "key", "id")],
            "b": [Rule("id", "key", "id"), Rule("id", "copy", "id")],
        }
    )
    assert staging.map_keys_to_target_names(rule_set, {"a": ["id"], "b": ["id"]}) == {
        "a": ["key"]
    }
