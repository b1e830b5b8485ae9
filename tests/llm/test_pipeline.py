from collections import Counter

import corpus_pipeline
from tableferry.llm.token_output import read_tokens
from tableferry.session import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, words
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_side_tables(table, directory, labels, benchmark_items):
    table(labels, "doc_id BIGINT, quality INT").coalesce(1).write.parquet(
        f"{directory}/labels.parquet"
    )
    table(benchmark_items, "item_id BIGINT, text STRING").coalesce(1).write.parquet(
        f"{directory}/benchmark.parquet"
    )


def test_each_stage_transforms_previous_stage_output(
    spark, documents, table, encode, tmp_path
):
    clean = [(n, generate_text(n, 400)) for n in range(40)]
    low_quality = [
        (n, generate_text(n, 400).replace(" ", "### ")) for n in range(40, 60)
    ]
    duplicates = [(60, clean[0][1]), (61, clean[1][1].upper())]
    contaminated = (
        62,
        f"{generate_text(62, 300)} {generate_text('item', 25)} {generate_text(63, 80)}",
    )
    labels = [(n, int(n < 40)) for n in range(0, 60, 2)]
    write_side_tables(
        table, tmp_path, labels, [(1, generate_text("item", 25)), (None, None)]
    )
    rows = [*clean, *low_quality, *duplicates, contaminated, *EDGE_CASE_ROWS]
    docs_df = documents(
        [(*row, None, ("a", "b", None)[len(row[1] or "") % 3], None) for row in rows],
        DOCUMENT_SCHEMA,
    )

    outputs, mix_order_path = [], None
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs.append(docs_df.collect())
        mix_order_path = docs_df.schema["doc_id"].metadata.get(
            corpus_pipeline.MIX_ORDER, mix_order_path
        )
    *filtered, mixed, index = outputs

    well_formed = [
        *clean,
        *duplicates,
        contaminated,
        *(row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 20),
    ]
    deduplicated = set(well_formed) - set(duplicates)
    for actual, expected in zip(
        filtered,
        [well_formed, deduplicated, deduplicated - {contaminated}],
        strict=True,
    ):
        assert_same_rows([row[:2] for row in actual], expected)

    available_counts, sampled_counts = (
        Counter((row.doc_id, word) for row in output for word in words(row.text))
        for output in (filtered[-1], mixed)
    )
    assert abs(sampled_counts.total() - 1.5 * available_counts.total()) <= 1.5
    assert all(
        count <= 2 * available_counts[key] for key, count in sampled_counts.items()
    )
    assert all(row.n_chars == len(row.text) for row in mixed)

    tokens_df = read_tokens(spark, index[0].folder).select("doc_id", "token_ids")
    assert_same_rows(tokens_df, [(row.doc_id, [*encode(row.text), 0]) for row in mixed])
    mix_order = sorted(
        (position, row.id)
        for row in spark.read.parquet(mix_order_path).collect()
        for position in row.places
    )
    written_ids = [
        row.doc_id
        for row in sorted(index, key=lambda row: row.start)
        if row.doc_id is not None
    ]
    assert written_ids == [doc_id for _, doc_id in mix_order] != sorted(written_ids)


def test_downstream_stages_handle_null_and_blank_text(
    spark, documents, table, tmp_path
):
    write_side_tables(table, tmp_path, [], [(1, generate_text("item", 25)), (2, " ")])
    docs_df = documents(
        [
            (n, text, None, None, None)
            for n, text in enumerate([None, "", " \n", "two words"])
        ],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df, decontaminated_df, mixed_df, index_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (3,)])
    assert_same_rows(
        decontaminated_df, docs_df.select(*corpus_pipeline.DOCUMENT_COLUMNS)
    )
    assert_same_rows(mixed_df.select("doc_id", "text"), [(3, "two words"), (3, "two ")])
    assert_same_rows(
        index_df.select("doc_id", "start", "n_tokens"),
        [(0, 0, 1), (1, 1, 1), (2, 2, 3), (3, 5, 3)],
    )


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    write_side_tables(table, tmp_path, [], [])
    table([], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
