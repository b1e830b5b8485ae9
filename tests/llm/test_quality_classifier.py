import math
import re
import statistics
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tableferry.llm import quality_classifier, queries
from tableferry.llm.ordinal import fit_cumulative_link
from tableferry.llm.quality_classifier import GradeModel, grade_documents, train_grader
from tableferry.llm.terms import extract_terms
from tableferry.sources.files import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, sliding_windows, words
from tests.support import assert_same_rows, data_dir

RATING_SCHEMA = "doc_id BIGINT, grade DOUBLE"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.5, 0.0, 0.5, 2.0])
    examples = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, examples @ weights + rng.logistic(size=len(examples))
    )
    row_offsets = np.arange(0, examples.size + 1, 3)
    feature_indices = np.tile(np.arange(3), len(examples))
    fitted = fit_cumulative_link(
        row_offsets, feature_indices, examples.ravel(), levels, 0.01, 200
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.07)


def test_predicts_grades_for_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr("doc_id", "quality * (2 - toxic) AS grade")
    model = train_grader(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = ratings_df.filter("doc_id % 4 = 0")
    graded = (
        grade_documents(docs_df.join(held_out_df, "doc_id", "left_semi"), model, 2)
        .join(held_out_df, "doc_id")
        .collect()
    )
    mean_grades, keep_rates = (
        [
            statistics.mean(float(row[name]) for row in graded if row.grade == grade)
            for grade in range(3)
        ]
        for name in ("expected_grade", "kept")
    )
    assert model.thresholds[0] < model.thresholds[1]
    assert mean_grades == pytest.approx([0, 1, 2], abs=0.25)
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.2 and keep_rates[2] > 0.98


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    ratings_df = queries.graded_labels(labels_df)
    model = train_grader(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    graded = (
        grade_documents(docs_df.filter("doc_id % 4 = 0"), model, queries.CLEAN)
        .join(ratings_df, "doc_id")
        .collect()
    )
    keep_rates = {
        grade: statistics.mean(float(row.kept) for row in graded if row.grade == grade)
        for grade in range(3)
    }
    assert (
        keep_rates[queries.OFFENSIVE] < 0.02
        and keep_rates[queries.JUNK] < 0.1
        and keep_rates[queries.CLEAN] > 0.98
    )


def test_graded_labels_handles_null_flags(table):
    flags = [
        (1, 0),
        (1, 1),
        (0, 1),
        (None, 1),
        (0, 0),
        (0, None),
        (1, None),
        (None, 0),
        (None, None),
    ]
    labels_df = table(
        [(doc_id, *pair) for doc_id, pair in enumerate(flags)],
        "doc_id BIGINT, quality INT, toxic INT",
    )
    assert_same_rows(
        queries.graded_labels(labels_df),
        list(enumerate([2, 0, 0, 0, 1, 1, None, None, None])),
    )


def test_generalizes_to_words_with_unseen_suffixes(documents, table):
    rows = [
        (
            n,
            f"{generate_text(n, 10)} {('dread', 'splendid')[n % 2]}{generate_text(f'ending {n}', 1)}",
        )
        for n in range(240)
    ]
    model = train_grader(
        documents(rows), table([(n, n % 2) for n in range(200)], RATING_SCHEMA)
    )
    graded_df = grade_documents(documents(rows[200:]), model, 1).select(
        "doc_id", "kept"
    )
    assert_same_rows(graded_df, [(n, n % 2 == 1) for n in range(200, 240)])


def test_handles_unevenly_spaced_grades_edge_cases_and_sample_limit(documents, table):
    markers = {-1: "awful", 2.5: "decent", 10: "superb"}
    ratings = [(n, list(markers)[n % 3]) for n in range(120)]
    rows = [
        *(
            (n, f"{generate_text(n, 10)} {f'{markers[grade]} ' * 5}")
            for n, grade in ratings
        ),
        *EDGE_CASE_ROWS,
    ]
    ratings_df = table(
        [*ratings, (0, 10), (900, None), (None, 1), (7777, 99)], RATING_SCHEMA
    )
    model = train_grader(documents(rows), ratings_df, max_examples=60)
    assert model.grades == (-1, 2.5, 10)
    graded = grade_documents(documents(rows), model, 2).collect()
    assert_same_rows([(row.doc_id,) for row in graded], [row[:1] for row in rows])
    assert all(
        -1 <= row.expected_grade <= 10 and 0 <= row.tail_probability <= 1
        for row in graded
    )
    assert all(
        row.kept == (row.doc_id % 3 > 0) for row in graded if row.doc_id in range(120)
    )


def test_max_feature_bytes_limits_training_sample(documents, table, monkeypatch):
    captured_offsets = []

    def fit_spy(row_offsets, *args):
        captured_offsets.append(row_offsets.tolist())
        return fit_cumulative_link(row_offsets, *args)

    monkeypatch.setattr(quality_classifier, "fit_cumulative_link", fit_spy)
    docs_df = documents([(n, generate_text(n, 2000)) for n in range(40)])
    ratings_df = table([(n, n % 2) for n in range(40)], RATING_SCHEMA)
    train_grader(docs_df, ratings_df, max_steps=1)
    train_grader(
        docs_df,
        ratings_df,
        max_steps=1,
        max_feature_bytes=8 * captured_offsets[0][13] - 1,
    )
    assert (
        len(captured_offsets[0]) == 41
        and captured_offsets[1] == captured_offsets[0][:13]
    )


@pytest.mark.parametrize(
    ("ratings", "outcome"), [([], (None, None, True)), ([(900, 1)], (1, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(documents, table, ratings, outcome):
    model = train_grader(documents(EDGE_CASE_ROWS), table(ratings, RATING_SCHEMA))
    graded_df = grade_documents(documents(EDGE_CASE_ROWS), model, 2).select(
        "expected_grade", "tail_probability", "kept"
    )
    assert_same_rows(graded_df, [outcome] * len(EDGE_CASE_ROWS))
    assert grade_documents(documents([]), model, 2).collect() == []


def test_job_grades_every_document(spark):
    graded = queries.quality_grades(spark, data_dir("sf0.01")).collect()
    assert (
        len({row.doc_id for row in graded}) == 1000
        and 0.6 < statistics.mean(row.kept for row in graded) < 0.9
    )


def test_grades_match_python_reference(documents):
    weights = np.random.default_rng(3).normal(0, 0.2, 4099).astype(np.float32)

    def compute_reference_grade(text: str) -> tuple:
        terms = extract_terms(text)
        shapes = [
            re.sub("[0-9]", "D", re.sub(r"[a-zA-Z]|[^\x00-\x7f]", "A", word))
            for word in words(text)
        ]
        bigram_counts = Counter(sliding_windows(terms, 2))
        feature_groups = [
            [crc32(b"Length") + len(shapes).bit_length()],
            [crc32(term) for term in terms],
            [
                int.from_bytes(term[:5], "little") * 0x9E3779B97F4A7C15 % 2**64 >> 32
                for term in terms
            ],
            [crc32(shape.encode()) for shape in shapes],
            [
                crc32(b"Recurrence") + bigram_counts[bigram].bit_length()
                for bigram in bigram_counts.elements()
            ],
        ]
        frequencies = (
            (bucket, n / len(group))
            for group in feature_groups
            for bucket, n in Counter(h % 4099 for h in group).items()
        )
        score = sum(
            float(weights[bucket]) * math.sqrt(frequency)
            for bucket, frequency in frequencies
        )
        p_at_least_two, p_five = (
            1 / (1 + math.exp(threshold - score)) for threshold in (-0.1, 0.4)
        )
        return (
            score,
            1 * (1 - p_at_least_two) + 2 * (p_at_least_two - p_five) + 5 * p_five,
            p_at_least_two,
            p_at_least_two >= 0.5,
        )

    texts = [*(text for _, text in EDGE_CASE_ROWS), "No. 42: la la la la la, É!"]
    actual = grade_documents(
        documents(enumerate(texts)),
        GradeModel((1.0, 2.0, 5.0), (-0.1, 0.4), weights),
        2,
    ).collect()
    for row in actual:
        assert row[1:] == pytest.approx(
            compute_reference_grade(texts[row.doc_id] or ""), abs=1e-5
        )
