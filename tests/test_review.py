import pytest
from tableferry.operators import review
from tableferry.operators.ordering import number_rows
from tableferry.sources.files import read_tables
from tests.support import assert_same_rows, data_dir, make_decisions, make_proposals


def test_threshold_is_inclusive_and_blank_note_leaves_mapping_pending(spark):
    proposals = make_proposals(
        spark, {"at": 0.8, "under": 0.7999, "noted": 0.1, "blank": 0.1}
    )
    decisions = make_decisions(
        spark,
        ("noted", None, "why"),
        ("blank", "approve", "\t"),
        ("unknown", "approve", "why"),
    )
    mappings = review.apply_reviews(proposals, decisions)
    assert_same_rows(review.review_gate(mappings), [("db", 4, 1, 1, 2, False)])
    assert_same_rows(
        review.pending_mappings(mappings).select("prompt_id"), [("under",), ("blank",)]
    )
    assert_same_rows(
        review.review_gate(mappings, threshold=0.1), [("db", 4, 4, 0, 0, True)]
    )


def test_approval_keeps_earlier_overrides_and_ignores_its_own_edits(spark):
    decisions = make_decisions(
        spark,
        ("kept", "override", "first", " renamed "),
        ("kept", "approve", " second ", "ignored"),
        ("back", "override", "away", "renamed"),
        ("back", "override", "and back", "back"),
    )
    mappings = review.apply_reviews(
        make_proposals(spark, {"kept": 0.5, "back": 0.5}), decisions
    )
    assert_same_rows(
        mappings.select(
            "target_column",
            "proposed_target_column",
            "original_target_column",
            "override_note",
        ),
        [("renamed", "kept", "kept", "second"), ("back", "back", None, "and back")],
    )


def test_revision_history_is_independent_of_block_size(spark):
    tables = read_tables(
        spark, data_dir("sf0.01"), ["mapping_proposals", "review_decisions"]
    ).values()
    assert_same_rows(
        review.revision_history(*tables, block_size=3), review.revision_history(*tables)
    )


def test_number_rows_matches_row_number_for_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS key", "id % 2 AS tie", "xxhash64(id) AS rank"
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY tie, rank)"
    )
    assert_same_rows(number_rows(df, ["key"], ["tie", "rank"], "position"), expected)


def test_compile_rules_evaluates_mappings_once(spark):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    mappings = review.apply_reviews(make_proposals(spark, {"a": 0.9, "b": 0.5}), None)
    rules = review.compile_rules(mappings.mapInArrow(count_rows, mappings.schema))
    assert_same_rows(
        rules.select("prompt_id", "rule_no", "rules_ready"),
        [("a", 1, False), ("b", 2, False)],
    )
    assert evaluated_rows.value == 2


def test_new_proposals_are_compared_with_reviewed_mappings(spark, table):
    reviewed = ["same", "aliased", "renamed", "rewritten", "doubtful", "broken"]
    previous = make_proposals(spark, dict.fromkeys([*reviewed, "unreviewed"], 0.5))
    mappings = review.apply_reviews(
        previous,
        make_decisions(spark, *((name, "approve", "fine") for name in reviewed)),
    )
    new_proposals = [
        ("same", "older", "superseded", 0.9),
        ("same", "same", "same", 0.9),
        ("aliased", "aliased", "/* as is */ aliased\u00a0as\tnéw -- kept", 0.9),
        ("renamed", "other", "renamed", 0.8),
        ("rewritten", "other", "TRIM(rewritten)", 0.9),
        ("doubtful", "other", "doubtful", 0.79),
        ("broken", None, None, 0.0),
        ("unreviewed", "other", "unreviewed", 0.9),
        ("unknown", "unknown", "unknown", 0.9),
    ]
    rows = [(f"n{index}", *proposal) for index, proposal in enumerate(new_proposals)]
    fields = "prompt_id STRING, source_column STRING, target_column STRING, transformation_rule STRING"
    defaults = (
        "'db' AS db_name",
        "'t' AS source_table",
        "0 AS generated_at",
        "confidence = 0 AS is_error",
    )
    diff_df = review.compare_rounds(
        mappings, table(rows, f"{fields}, confidence DOUBLE").selectExpr("*", *defaults)
    )
    assert_same_rows(
        diff_df.select("source_column", "outcome", "needs_review", "undoes_review"),
        [
            ("same", "same", False, False),
            ("aliased", "same", False, False),
            ("renamed", "renamed", False, True),
            ("rewritten", "rewritten", False, True),
            ("doubtful", "renamed", True, False),
            ("broken", "error", True, False),
            ("unreviewed", "renamed", False, False),
            ("unknown", "new", False, False),
        ],
    )
