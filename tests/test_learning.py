"""Test model accuracy on held-out proposals."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tableferry.operators import learning, review
from tableferry.queries import mappings
from tableferry.queries.shared_sql import MAPPINGS_CTE
from tests.support import (
    assert_same_rows,
    data_dir,
    make_decisions,
    connect_duckdb,
    make_proposals,
)


def compute_roc_auc(scores: dict, labels: dict) -> float:
    positive, negative = (
        np.array([scores[k] for k in labels if labels[k] is label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggested_names_outperform_lookup_baseline(spark, scale):
    resolved_mappings = connect_duckdb(data_dir(scale)).sql(
        f"""
        WITH {MAPPINGS_CTE} SELECT prompt_id, lower(source_column), target_column, generated_at < '2026-04-01'
        FROM mappings WHERE target_column != '' AND NOT is_pending ORDER BY target_column"""
    )
    counts, holdout = defaultdict(Counter), []
    for prompt_id, name, label, is_training in resolved_mappings.fetchall():
        if is_training:
            counts[name][label] += 1
        else:
            holdout.append((prompt_id, name, label))

    suggestions = {
        row.prompt_id: row
        for row in mappings.learn_target_names(spark, data_dir(scale)).collect()
    }
    lookup_hits = sum(
        label == (counts[name].most_common(1)[0][0] if counts[name] else name)
        for _, name, label in holdout
    )
    model_hits = sum(
        label == suggestions[prompt_id].suggested_target
        for prompt_id, _, label in holdout
    )
    assert model_hits > lookup_hits
    assert all(
        row.suggested_target and 0 <= row.score <= 1 for row in suggestions.values()
    )


def test_unseen_names_are_translated_token_by_token(table):
    train_df = table(
        [("PAT_ID", "patient_id"), ("wrd_nm", "ward_name")],
        "source_column STRING, target_column STRING",
    )
    test_df = table(
        [("pat_nm",), ("Pat_Id",), ("zz top",), ("wrd_zz",), ("",), ("--",)],
        "source_column STRING",
    )
    assert_same_rows(
        learning.suggest_target_names(train_df, test_df),
        [
            ("pat_nm", "patient_name", 0.5),
            ("Pat_Id", "patient_id", 0.5),
            ("zz top", "zz top", 0),
            ("wrd_zz", "ward_zz", 0),
            ("", "", 0),
            ("--", "--", 0),
        ],
    )


def test_override_risk_ranks_better_than_confidence_alone(spark):
    folder = data_dir("sf0.1")
    predictions = mappings.learn_override_risk(spark, folder).collect()
    labels = {row.prompt_id: row.was_overridden for row in predictions}
    risks = {row.prompt_id: row.risk for row in predictions}
    baseline = dict(
        connect_duckdb(folder)
        .sql("SELECT prompt_id, 1 - confidence FROM mapping_proposals")
        .fetchall()
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert compute_roc_auc(risks, labels) > compute_roc_auc(baseline, labels) + 0.05


def test_override_risk_follows_past_outcomes_and_ignores_later_decisions(spark):
    train_proposals = make_proposals(spark, {"low": 0.2, "high": 0.9})
    test_proposals = make_proposals(spark, {"new_low": 0.2, "new_high": 0.9})

    def predict_risks(*train_decisions, test_decisions=()):
        train_df = review.apply_reviews(
            train_proposals, make_decisions(spark, *train_decisions)
        )
        test_df = review.apply_reviews(
            test_proposals, make_decisions(spark, *test_decisions)
        )
        return [
            row.risk
            for row in learning.predict_override_risk(train_df, test_df)
            .orderBy("confidence")
            .collect()
        ]

    history = ("low", "override", "why"), ("high", "approve", "why")
    low, high = predict_risks(*history)
    assert low > high
    assert (
        predict_risks(("low", "approve", "why"), ("high", "override", "why"))[0] < 0.5
    )
    assert predict_risks(
        *history, test_decisions=[("new_high", "override", "why", "x", "1 + 1")]
    ) == pytest.approx([low, high])
    assert (
        len(set(predict_risks(("low", "approve", "why"))))
        == len(set(predict_risks()))
        == 1
    )
