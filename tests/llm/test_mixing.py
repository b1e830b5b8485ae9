import re
import statistics
from collections import Counter, defaultdict

import pytest

from tableferry.llm import mixing, queries
from tableferry.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_table_rows, words
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    count_single_partition_rows,
)

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def expected_allocation(
    sizes: dict, weights: dict, total_share: float, max_epochs: float
) -> dict:
    """Return each source's word target by iteratively capping sources at max_epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def check_usage(usage: list, rows: list):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_allocation(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size) for row in usage],
        [(doc_id, len(words(text)), sizes[source]) for doc_id, text, source in rows],
    )
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 2) * row.size
        sampled_counts[row.source] += row.taken
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)


def test_job_meets_word_count_targets(spark):
    usage_df = queries.source_mix(spark, data_dir("sf0.01"))
    check_usage(
        usage_df.collect(),
        read_table_rows("sf0.01", "documents", "doc_id", "text", "source"),
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(usage_df)
    )


def test_mixture_of_edge_cases_is_independent_of_partitioning(documents):
    rows = [
        (doc_id, text, source)
        for doc_id, text in EDGE_CASE_ROWS
        for source in (None, "", "é")
    ]
    rows += [
        (1, None, "wordless"),
        (2, "tiny source", "Z"),
        *((n, generate_text(n, 300), "hot") for n in range(3, 200)),
    ]
    usage = queries.weighted_mixture(documents(rows, DOCUMENT_SCHEMA)).usage().collect()
    check_usage(usage, rows)
    assert_same_rows(
        queries.weighted_mixture(
            documents(rows[::-1], DOCUMENT_SCHEMA).repartition(5)
        ).usage(),
        usage,
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(documents, table):
    rows = [
        (n, "\n".join(f"{n}:{k}" for k in range(n % 40)), "ab"[n % 3 == 0])
        for n in range(300)
    ]
    rows += [rows[30], (999, "999:0", "unweighted")]
    weights_df = table(
        [("a", 1.0), ("a", None), ("b", 1.0), ("b", 0.5), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    docs_df = documents(rows, DOCUMENT_SCHEMA)
    mixture = mix_sources(docs_df, weights_df, block_words=16, shard_blocks=20)
    blocks = mixture.blocks().collect()
    mixed_df = mixture.documents()

    packed_words = Counter(word for block in blocks for word in block.words)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(
            word
            for row in mixed_df.collect()
            for word in row.text.strip("\n").split("\n")
        )
        == packed_words
    )
    sampled_counts = Counter()
    for row in mixture.usage().collect():
        sampled_counts[row.doc_id] += row.taken
    assert (
        Counter(int(word.split(":")[0]) for word in packed_words.elements())
        == +sampled_counts
        and sampled_counts[999] == 0
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)


def test_document_word_counts_and_shards_match_sampled_slots(documents, table):
    docs_df = documents(
        [(n, generate_text(n, n % 50), "ab"[n % 4 == 0]) for n in range(200)],
        DOCUMENT_SCHEMA,
    )
    mixture = mix_sources(
        docs_df,
        table([("a", 1.0), ("b", 1.0)], WEIGHT_SCHEMA),
        block_words=16,
        shard_blocks=10,
    )
    streams = defaultdict(list)
    sampled_counts = Counter()
    shards = defaultdict(set)
    for row in sorted(mixture.layout.collect(), key=lambda row: row.position):
        streams[row.stream] += [row.key.id] * row.size
    for slot in mixture.slots.collect():
        for doc_id in streams[slot.stream][16 * slot.block :][: slot.n_words]:
            sampled_counts[doc_id] += 1
            shards[doc_id].add(slot.shard)
    expected = [
        (doc_id, sampled_counts[doc_id], sorted(shards[doc_id]))
        for doc_id in range(200)
    ]
    assert_same_rows(mixture.usage().select("doc_id", "taken", "shards"), expected)


def test_shard_counts_have_multinomial_variance(documents, table):
    docs_df = documents(
        [(1, "w " * 30_000, "a"), (2, "w " * 30_000, "b")], DOCUMENT_SCHEMA
    )
    slots_df = mix_sources(
        docs_df,
        table([("a", 3.0), ("b", 1.0)], WEIGHT_SCHEMA),
        block_words=2,
        shard_blocks=100,
    ).slots
    counts = defaultdict(list)
    for row in slots_df.groupBy("stream", "shard").count().collect():
        counts[row.stream].append(row["count"])
    low_weight_counts, high_weight_counts = sorted(counts.values(), key=sum)
    assert (
        sum(low_weight_counts),
        sum(high_weight_counts),
        len(high_weight_counts),
    ) == (7_500, 22_500, 300)
    assert statistics.variance(high_weight_counts) == pytest.approx(
        100 * 0.75 * 0.25, rel=0.3
    )


def test_permute_index_is_bijective_for_any_count(spark):
    domains_df = spark.range(1, 3).selectExpr(
        "id AS key", "explode(array(1, 2, 3, 64, 1009)) AS count"
    )
    indexes_df = domains_df.selectExpr("*", "explode(sequence(0, count - 1)) AS index")
    permuted_rows = indexes_df.selectExpr(
        "*", f"{permute_index('index', 'count', 'key')} AS place"
    ).collect()
    permutations = defaultdict(list)
    for row in sorted(permuted_rows, key=lambda row: row["index"]):
        permutations[row["count"], row.key].append(row.place)
    assert all(
        sorted(permutation) == list(range(count))
        for (count, _), permutation in permutations.items()
    )
    assert (
        abs(statistics.correlation(permutations[1009, 1], permutations[1009, 2])) < 0.1
    )
    assert abs(statistics.correlation(permutations[1009, 1], range(1009))) < 0.1


def test_empty_input_returns_empty_mixture(documents):
    mixture = queries.weighted_mixture(documents([], DOCUMENT_SCHEMA))
    assert mixture.usage().collect() == mixture.documents().collect() == []


def test_many_sources_are_not_shuffled_to_single_partition(documents, monkeypatch):
    single_partition_counts = []
    original_materialize = mixing.materialize

    def materialize_spy(df):
        single_partition_counts.append(count_single_partition_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    rows = [
        (n, "w " * (n * n % 23), f"site {n}" if n % 3 else None) for n in range(15_000)
    ]
    check_usage(
        queries.weighted_mixture(documents(rows, DOCUMENT_SCHEMA)).usage().collect(),
        rows,
    )
    assert 0 < max(single_partition_counts) <= 101


@pytest.mark.parametrize("share", [0, 1.9, 5])
def test_redistributes_excess_for_weights_of_any_magnitude(documents, table, share):
    weights = {f"s{n}": 10.0 ** (12 - 3 * n) for n in range(7)} | {"faint": 1e-200}
    invalid_weights = {"endless": float("inf"), "undefined": float("nan")}
    sizes = {source: 10 + 7 * n for n, source in enumerate(weights | invalid_weights)}
    docs_df = documents(
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        DOCUMENT_SCHEMA,
    )
    layout_df = mix_sources(
        docs_df,
        table((weights | invalid_weights).items(), WEIGHT_SCHEMA),
        total_share=share,
        max_epochs=3,
    ).layout
    expected = expected_allocation(sizes, weights, share, 3) | dict.fromkeys(
        invalid_weights, 0
    )
    assert {row.source: row.target for row in layout_df.collect()} == pytest.approx(
        expected
    )
