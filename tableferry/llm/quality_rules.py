"""Interpretable quality filters: two fixed rules, followed by a decision list learned from labelled documents.

Statistics and rules are built-in SQL expressions that run in one stage without a shuffle. Each row is evaluated
independently on its full text, so duplicate rows and null ids need no special handling. Null or empty text has no
words and fails. Long texts with repeats require sorting their word n-grams. Other columns may have any name, and
empty input yields no rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tableferry.functions.sql import ident, literal
from tableferry.llm.decision_list import (
    RejectionRule,
    learn_decision_list,
    first_match_expr,
)
from tableferry.llm.documents import (
    WORD,
    bind,
    sample_labelled_documents,
    text_or_empty,
    extract_words,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to learned rules in addition to n_words, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    min_precision: float = 0.9,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[RejectionRule]:
    """Learn rules that reject documents labelled 0, training on the documents that pass the fixed rules.

    Statistics for at most ``max_examples`` labelled documents are collected to the driver. Null labels are ignored; if
    a document has several, the lowest is used. Returns no rules unless both classes are present.
    """
    feature_names = ["n_words", *RATIOS]
    sample_df = sample_labelled_documents(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    stats_df = _compute_text_statistics(sample_df, "text", "rank", "label").filter(
        "NOT base_failed"
    )
    examples = sorted(stats_df.select("rank", "label", *feature_names).collect())
    statistics = {
        name: np.array([example[name] for example in examples], float)
        for name in feature_names
    }
    return learn_decision_list(
        statistics,
        np.array([example.label <= 0 for example in examples], bool),
        min_precision,
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[RejectionRule],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``BASE_COUNTS``, ``base_failed``, ``kept``, ``rejected_by`` and ``RATIOS``.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    8-gram. The fixed rules reject texts with fewer than 20 words or with over 30% of their words in repeated 8-grams.
    ``rejected_by`` identifies the learned rule that rejected the row, if any.
    """
    evaluated_df = _apply_rules(
        _compute_text_statistics(docs, text_column, f"{ident(id_column)} AS id"), rules
    )
    return evaluated_df.selectExpr(
        f"id AS {ident(id_column)}",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "rejected_by",
        *RATIOS,
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[RejectionRule], *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass both the fixed and the learned rules, preserving all columns."""
    return (
        _apply_rules(
            _compute_text_statistics(docs, text_column, "struct(*) AS row"), rules
        )
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(stats_df: DataFrame, rules: Sequence[RejectionRule]) -> DataFrame:
    evaluated_df = stats_df.selectExpr(
        "*", f"IF(base_failed, NULL, {first_match_expr(rules)}) AS rejected_by"
    )
    return evaluated_df.selectExpr(
        "*", "NOT base_failed AND rejected_by IS NULL AS kept"
    )


def _compute_text_statistics(
    docs: DataFrame, text_column: str, *passthrough_exprs: str
) -> DataFrame:
    texts_df = docs.selectExpr(
        *passthrough_exprs, f"{text_or_empty(text_column)} AS text"
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) > {REPEAT_WINDOW}, {_words_in_repeated_windows('words')}, 0)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_stops": "regexp_count(text, '[.!?]')",
        "n_digits": "regexp_count(text, '[0-9]')",
        "n_lines": "size(lines)",
    }
    fields = ", ".join(
        f"'{name}', CAST({expr} AS BIGINT)" for name, expr in count_exprs.items()
    )
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD)})"
    stats_expr = f"zip_with(array({extract_words('text')}), array({lines}), (words, lines) -> named_struct({fields}))"
    # Using a generator prevents Spark from duplicating these expressions in every downstream predicate.
    return texts_df.selectExpr("* EXCEPT (text)", f"inline({stats_expr})").selectExpr(
        "*",
        *(
            f"{numerator} / greatest({denominator}, 1) AS {name}"
            for name, (numerator, denominator) in RATIOS.items()
        ),
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
    )


def _words_in_repeated_windows(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each is counted only up to the next repeated n-gram, so overlaps count once.
    """
    ngram_words = ", ".join(
        f"{words}[place + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    ngrams = f"transform(sequence(0, size({words}) - {REPEAT_WINDOW}), place -> concat_ws(' ', {ngram_words}))"
    sorted_ngrams = "sort_array(transform(windows, (run, place) -> named_struct('run', run, 'place', place)))"
    repeated_ngrams = "filter(ordered, (this, k) -> this.run IN (get(ordered, k - 1).run, get(ordered, k + 1).run))"
    start_positions = bind(
        "ordered", sorted_ngrams, f"sort_array({repeated_ngrams}.place)"
    )
    span_length = f"least({REPEAT_WINDOW}, get(places, k + 1) - place)"
    span_lengths = bind(
        "places", start_positions, f"transform(places, (place, k) -> {span_length})"
    )
    covered_count = f"aggregate({span_lengths}, 0, (total, covered) -> total + covered)"
    return bind(
        "windows",
        ngrams,
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
    )
