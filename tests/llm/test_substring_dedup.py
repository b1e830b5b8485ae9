import random
from collections import Counter
from hashlib import sha256

import pytest

from tableferry.llm import queries
from tableferry.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_duplicate_positions,
    generate_text,
    read_table_rows,
    sliding_windows,
    words,
)
from tests.support import assert_same_rows, data_dir


def brute_force_dedup(rows, window: int) -> list[tuple]:
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(words(text), window)
    )
    results = []
    for doc_id, text in rows:
        duplicate_positions = find_duplicate_positions(
            words(text), window, ngram_counts
        )
        kept_text = " ".join(
            word
            for position, word in enumerate(words(text))
            if position not in duplicate_positions
        )
        results.append((doc_id, len(words(text)), len(duplicate_positions), kept_text))
    return results


def test_handles_edge_case_rows_and_passages_at_length_threshold(documents):
    shared = generate_text("shared", 35)
    short = generate_text("short", 34)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 10)} {shared} {generate_text(2, 10)} {short}"),
        (2, f"{short} x {shared}".replace(" ", "\n\t")),
        (3, shared.upper()),
        (4, "a " * 35),
        (5, "b " * 36),
        (6, f"start {'c d e ' * 400}end"),
        (7, f"{generate_text(7, 60)} between {generate_text(7, 60)}"),
    ]
    deduplicated = remove_repeated_passages(documents(rows)).collect()
    assert_same_rows([row[:4] for row in deduplicated], brute_force_dedup(rows, 35))
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in deduplicated}
    assert [spans[doc_id] for doc_id in (1, 3, 4, 5, 7)] == [
        [(10, 45)],
        [],
        [],
        [(0, 36)],
        [(0, 60), (61, 121)],
    ]


def test_detects_duplicate_window_spanning_two_factors(documents):
    tokens = words(generate_text("whole", 120))
    parts = [tokens[:60], tokens[60:], tokens[43:78], tokens]
    rows = [(doc_id, " ".join(part)) for doc_id, part in enumerate(parts)]
    assert all(
        row.kept_text == ""
        for row in remove_repeated_passages(documents(rows)).collect()
    )


@pytest.mark.parametrize(
    ("window", "block_words"), [(1, 50), (7, 100_000), (7, 30), (12, 60)]
)
def test_dense_duplicates_match_brute_force_at_any_block_size(
    documents, window, block_words
):
    rng = random.Random(window)
    vocabulary = range(3000) if window == 1 else range(4 if window == 7 else 2)
    rows = [
        (n, " ".join(map(str, rng.choices(vocabulary, k=rng.randint(0, 40)))))
        for n in range(80)
    ]
    expected = brute_force_dedup(rows, window)
    assert 0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.9
    deduplicated_df = remove_repeated_passages(
        documents(rows), window=window, block_words=block_words
    )
    assert_same_rows(deduplicated_df.drop("spans"), expected)


def test_removes_frequent_passage_across_blocks(documents):
    passages = [
        generate_text("hot" if n % 3 == 0 else f"cold {n}", 55) for n in range(300)
    ]
    rows = [
        (n, f"{generate_text(n, 40)} {passage} {generate_text(n + 0.25, 40)}")
        for n, passage in enumerate(passages)
    ]
    assert_same_rows(
        remove_repeated_passages(documents(rows), block_words=200).drop("spans"),
        brute_force_dedup(rows, 35),
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_job_matches_brute_force(spark):
    expected = brute_force_dedup(
        read_table_rows("sf0.01", "documents", "doc_id", "text"), 35
    )
    digests = [
        (*fields, sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in expected
    ]
    assert_same_rows(
        queries.repeated_passage_removal(spark, data_dir("sf0.01")), digests
    )


def test_deduplicates_million_word_templated_log(documents):
    rng = random.Random(4)
    template = generate_text("log line", 19)
    rows = [
        (1, "\n".join(f"{template} {rng.randrange(200_000)}" for _ in range(50_000)))
    ]
    (result,) = remove_repeated_passages(documents(rows)).collect()
    assert [result[:4]] == brute_force_dedup(
        rows, 35
    ) and 0 < result.n_removed < result.n_words
