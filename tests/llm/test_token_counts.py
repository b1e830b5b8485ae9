import random

import numpy as np

from tableferry.llm.count_tree import CountTree
from tableferry.llm.encoding import resolve_tokenizer_path
from tableferry.llm.token_counts import apply_edits, count_tokens
from tableferry.session import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_FRAGMENTS, generate_text
from tests.support import assert_same_rows

EDIT_SCHEMA = (
    "doc_id BIGINT, edit_no INT, start BIGINT, stop BIGINT, replacement STRING"
)


def test_count_tree_finds_leaves_and_maintains_sums():
    tree = CountTree.over(np.array([[4, 1], [0, 0], [3, 2], [5, 3], [1, 1]]))
    leaves = [tree.leaf_at(offset) for offset in (-2, 3, 4, 12, 99)]
    assert leaves == [(0, 0, 4), (0, 0, 4), (2, 4, 7), (4, 12, 13), (4, 12, 13)]
    tree.replace(2, 4, np.array([[1, 10], [1, 20]]))
    assert (tree.tokens, tree.leaf_at(6)) == (32, (4, 6, 7))
    tree.replace(0, 1, np.ones((9, 2)))
    tree = CountTree.from_bytes(tree.to_bytes())
    assert (tree.tokens, tree.leaf_at(99)) == (40, (11, 11, 12))


def test_stored_counts_stay_exact_across_random_edit_batches(documents, table, encode):
    rng = random.Random(3)

    def make_random_text(num_fragments: int) -> str:
        return "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, *[" a"] * 30], k=num_fragments)
        )

    texts = {
        doc_id: make_random_text(rng.choice([0, 1, 40, 600])) for doc_id in range(150)
    }
    counts_df = count_tokens(documents(texts.items()), resolve_tokenizer_path())
    for edits_per_pass in (100, 15):
        edits = []
        for doc_id in texts:
            for edit_no in range(rng.randint(0, 40)):
                start = rng.randint(0, len(texts[doc_id]))
                stop = start + rng.choice([0, 0, 1, 1, 2, 5, 5, 300])
                replacement = make_random_text(rng.choice([0, 0, 1, 1, 1, 2, 3, 250]))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][stop:]
                )
                edits.append((doc_id, edit_no, start, stop, replacement))
        edited_df = apply_edits(
            counts_df,
            table(edits[::-1], EDIT_SCHEMA),
            resolve_tokenizer_path(),
            edits_per_pass=edits_per_pass,
        )
        counts_df = materialize(edited_df)
        assert counts_df.selectExpr("sum(n_edits)").first()[0] == len(edits)
        expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()]
        assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_handles_edge_case_rows_and_edits(documents, table, encode):
    edits = [
        (900, 1, 50, None, "Inserted."),
        (901, 1, -5, 3, None),
        (902, None, 0, 99, None),
        *[(904, 1, 80_000, 80_003, " ")] * 2,
        (905, 1, 5, 2, "B"),
        (905, 1, 5, 2, "A"),
        (None, 1, 0, 5, ""),
        (906, 1, None, 5, ""),
        (77, 1, 0, 0, "unknown"),
    ]
    long_text = generate_text("long", 30_000)
    duplicate_text = generate_text("twice", 50)
    updated_texts = {
        900: "Inserted.",
        902: "",
        904: f"{long_text[:80_000]} {long_text[80_003:]}",
        905: f"{duplicate_text[:5]}BA{duplicate_text[5:]}",
    }
    counts_df = count_tokens(documents(EDGE_CASE_ROWS), resolve_tokenizer_path())
    edited = apply_edits(
        counts_df, table(edits, EDIT_SCHEMA), resolve_tokenizer_path()
    ).collect()
    expected_texts = [
        (doc_id, text, updated_texts.get(doc_id, text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_tokens_before, row.n_tokens) for row in edited],
        [
            (doc_id, new, len(encode(old)), len(encode(new)))
            for doc_id, old, new in expected_texts
        ],
    )
    assert [
        (row.n_edits, 0 < row.reencoded_chars < 600)
        for row in edited
        if row.doc_id == 904
    ] == [(1, True)]


def test_edits_in_text_without_spaces_are_exact_with_bounded_reencoding(
    documents, table, encode
):
    rng = random.Random(6)
    fragments = [
        *"语言模型の，。7'",
        "'s",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "é",
        "=",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=8000)) for doc_id in range(10)}
    counts_df = count_tokens(documents(texts.items()), resolve_tokenizer_path())
    edits = []
    for edit_no in range(600):
        doc_id, start, replacement = (
            edit_no % 10,
            rng.randrange(8000),
            rng.choice(fragments),
        )
        texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][start + 1 :]
        edits.append((doc_id, edit_no, start, start + 1, replacement))
    edited = apply_edits(
        counts_df, table(edits, EDIT_SCHEMA), resolve_tokenizer_path()
    ).collect()
    assert_same_rows(
        [row[:3] for row in edited],
        [(n, text, len(encode(text))) for n, text in texts.items()],
    )
    assert all(row.reencoded_chars < 400 * row.n_edits for row in edited)


def test_empty_input_returns_no_rows(documents, table):
    counts_df = count_tokens(documents([]), resolve_tokenizer_path())
    assert (
        apply_edits(
            counts_df, table([], EDIT_SCHEMA), resolve_tokenizer_path()
        ).collect()
        == []
    )
