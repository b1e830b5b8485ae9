import math
import random
from collections import Counter

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.decontamination import Benchmark, LeakCriteria, find_leaks
from tableferry.llm.terms import extract_terms
from tableferry.llm.wand import InvertedIndex
from tableferry.sources.files import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    read_table_rows,
    sliding_windows,
    words,
)
from tests.support import assert_same_rows, data_dir

ITEM_SCHEMA = "item_id STRING, question STRING, answer STRING"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 5.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(7)
    term_mask = rng.random((150, 300)) < 1 / np.arange(1, 151)[:, None] ** 0.9
    term_mask[np.arange(150), rng.integers(0, 300, 150)] = True
    weights = (
        term_mask * rng.random(term_mask.shape) * np.linspace(0.2, 1, 150)[:, None]
    )
    weights /= weights.sum(axis=0)
    query_terms = rng.integers(-1, 150, (200, 60))
    query_terms[0] = -1

    actual = {
        hit[:2]: hit[2]
        for hit in InvertedIndex(*np.nonzero(weights), weights[term_mask]).search(
            query_terms, threshold
        )
    }
    scores = np.array(
        [weights[np.unique(terms[terms >= 0])].sum(axis=0) for terms in query_terms]
    )
    expected = {
        pair: scores[pair]
        for pair in map(tuple, np.argwhere(scores >= threshold).tolist())
    }
    assert actual == pytest.approx(expected) and bool(actual) == (threshold < 1)


def test_terms_ignore_case_punctuation_and_width():
    assert [term.decode() for term in extract_terms("“Straße”—ＡＢ's é 日本。")] == [
        "strasse",
        "ab",
        "s",
        "é",
        "日",
        "本",
    ]


@pytest.mark.parametrize("index_terms", [500_000, 20])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(
    documents, table, index_terms
):
    question = generate_text("question", 30)
    answer = generate_text("answer", 10)
    essay = generate_text("essay", 200)
    items = [
        *[("quiz", question, answer)] * 2,
        ("essay", generate_text("title", 9), essay),
        (None, generate_text("unnamed", 12), None),
        ("tiny", "One", ""),
        ("void", None, None),
    ]
    quiz_words = words(f"{question} {answer}")
    perturbed_text = " ".join(
        "changed" if index % 15 == 7 else word for index, word in enumerate(quiz_words)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                prefix_len,
                f"{generate_text(prefix_len, prefix_len)} {question}\nA: {answer} {generate_text(0.5, 50)}",
            )
            for prefix_len in range(10, 150, 7)
        ),
        (1, f"{generate_text(1, 20_000)} {question.upper().replace(' ', ', ')}?"),
        (2, perturbed_text),
        (3, " ".join(random.Random(0).sample(words(f"{question} {answer}"), 40))),
        (4, f"{generate_text(4, 80)} {answer}"),
        (5, f"{generate_text(5, 33)} {essay}"),
        (6, generate_text("title", 9)),
        *[(None, f"{generate_text('unnamed', 12)} {question}")] * 2,
    ]
    docs_df = documents(rows)
    leaks = find_leaks(
        docs_df,
        Benchmark(table(items, ITEM_SCHEMA), "item_id", "question", "answer"),
        index_terms=index_terms,
    )
    assert_same_rows(
        leaks.pairs().select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        [
            *((offset, "quiz", 1, 1) for offset in range(10, 150, 7)),
            (1, "quiz", 1, 0),
            (2, "quiz", 28 / 30, 0.7),
            (5, "essay", 0, 1),
            (6, "essay", 1, 0),
            (None, None, 1, None),
            (None, "quiz", 1, 0),
            (-(2**62), "tiny", 1, None),
        ],
    )
    clean_rows = [
        *(row for row in EDGE_CASE_ROWS if row[1] != "One"),
        *(row for row in rows if row[0] in (3, 4)),
    ]
    assert leaks.clean_documents().columns == docs_df.columns
    assert_same_rows(leaks.clean_documents().select("doc_id", "text"), clean_rows)
    assert_same_rows(
        leaks.verdicts().select("doc_id", "contaminated"),
        [(row[0], row not in clean_rows) for row in rows],
    )


def test_detects_leak_when_half_of_item_is_quoted(spark, documents):
    rng, rows = random.Random(0), []
    for item_id, text in read_table_rows("sf0.01", "benchmark", "item_id", "text"):
        half_len = (len(words(text)) + 1) // 2
        start = rng.randint(0, len(words(text)) - half_len)
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(item_id, item_id * 7),
                        *words(text)[start : start + half_len],
                        "end",
                    ]
                ),
            )
        )
    leaks = find_leaks(
        documents(rows), Benchmark(read_table(spark, data_dir("sf0.01"), "benchmark"))
    )
    assert_same_rows(
        leaks.pairs().select("doc_id", "item_id"),
        [(item_id, item_id) for item_id, _ in rows],
    )


def test_flags_contiguous_excerpts_of_long_item_but_not_scattered_phrases(
    documents, table
):
    item_words = words(generate_text("story", 1500))
    starts = range(0, len(item_words) - 64, 41)
    excerpts = [
        (
            start,
            " ".join(
                [
                    generate_text(start, start % 90),
                    *item_words[start : start + 64],
                    "end",
                ]
            ),
        )
        for start in starts
    ]
    phrases = " and ".join(
        " ".join(item_words[start : start + 8]) for start in range(0, 400, 8)
    )
    benchmark = Benchmark(
        table([(7, " ".join(item_words))], "item_id BIGINT, text STRING")
    )
    leaks = find_leaks(
        documents([*excerpts, (-1, phrases), (-2, " ".join(item_words[:63]))]),
        benchmark,
    )
    assert_same_rows(
        leaks.pairs().select("doc_id", "item_id"), [(start, 7) for start in starts]
    )


def test_short_items_require_full_match_and_boilerplate_alone_is_not_flagged(
    documents, table
):
    boilerplate = (
        "Which of the following statements about the passage above is correct?"
    )
    items = [
        ("capital", "Capital of Australia?", "Canberra"),
        ("choice", "Which of the following is true?", "B"),
        ("word", "One", None),
        ("first", boilerplate, "Owls hunt"),
        ("second", boilerplate, generate_text("second answer", 12)),
    ]
    leaks_by_text = {
        "Quiz night. Capital of Australia? Canberra! Next round.": ["capital"],
        "The capital of Australia is not Sydney. One might visit Canberra.": [],
        "Which of the following is true? Salt your pasta water.": [],
        "Which of the following is true? B.": ["choice"],
        f"{boilerplate} Bread needs yeast.": [],
        f"{boilerplate} Owls hunt.": ["first"],
        f"Answer: {generate_text('second answer', 12)}": ["second"],
    }
    leaks = find_leaks(
        documents(enumerate(leaks_by_text)),
        Benchmark(table(items, ITEM_SCHEMA), "item_id", "question", "answer"),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, leaked_ids in enumerate(leaks_by_text.values())
        for item_id in leaked_ids
    ]
    assert_same_rows(leaks.pairs().select("doc_id", "item_id"), expected)


def test_sharded_scores_match_brute_force_bm25(documents, table):
    rng = random.Random(5)
    items, texts = (
        [rng.choices("abcdef", k=rng.randint(8, max_len)) for _ in range(40)]
        for max_len in (60, 120)
    )
    item_ngrams = [Counter(sliding_windows(item, 3)) for item in items]
    doc_freqs = Counter(ngram for term_freqs in item_ngrams for ngram in term_freqs)
    avg_len = sum(map(Counter.total, item_ngrams)) / len(items)

    def bm25(term_freqs: Counter, query_ngrams) -> float:
        norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_len)
        idf = {
            ngram: math.log((len(items) + 1) / (doc_freqs[ngram] + 0.5))
            for ngram in term_freqs
        }
        return sum(
            idf[ngram] * count * 2.2 / (count + norm)
            for ngram, count in term_freqs.items()
            if ngram in query_ngrams
        )

    scores = {
        (doc_id, item_id): bm25(term_freqs, set(sliding_windows(text, 3)))
        / bm25(term_freqs, term_freqs)
        for doc_id, text in enumerate(texts)
        for item_id, term_freqs in enumerate(item_ngrams)
    }
    benchmark = Benchmark(
        table(enumerate(map(" ".join, items)), "item_id BIGINT, text STRING")
    )
    score_only_criteria = LeakCriteria(min_overlap=0, min_found_terms=0)
    pairs_df = find_leaks(
        documents(enumerate(map(" ".join, texts))),
        benchmark,
        score_only_criteria,
        index_terms=150,
    ).pairs()
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= score_only_criteria.min_score
    }
    assert {row[:2]: row.score for row in pairs_df.collect()} == pytest.approx(
        expected
    ) and len(expected) > 100


def test_handles_empty_benchmark_and_empty_corpus(documents, table):
    schema = "item_id BIGINT, text STRING"
    assert find_leaks(
        documents(EDGE_CASE_ROWS), Benchmark(table([], schema))
    ).clean_documents().count() == len(EDGE_CASE_ROWS)
    assert (
        find_leaks(documents([]), Benchmark(table([(1, generate_text(1, 20))], schema)))
        .verdicts()
        .collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark):
    items = [
        b" ".join(extract_terms(text))
        for (text,) in read_table_rows("sf0.01", "benchmark", "text")
    ]
    rows = read_table_rows("sf0.01", "documents", "doc_id", "text")
    texts = [(doc_id, b" ".join(extract_terms(text))) for doc_id, text in rows]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
