import random
from itertools import combinations

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.components import find_component_roots
from tableferry.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tableferry.llm.vantage_tree import (
    _build_shards,
    find_close_pairs,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    generate_text,
    simhash,
    read_table_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan


def expected_groups(rows, max_distance: int = 2, shingle_size: int = 3) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text, shingle_size)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )

    def get_min_doc_id(group: set):
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(groups[value]))
        for doc_id, value in doc_fingerprints
    ]


def make_clustered_fingerprints() -> np.ndarray:
    """Generate scattered fingerprints with a few neighbours each, plus a dense cluster holding a third of the total."""
    rng = random.Random(5)

    def flip_random_bits(centre: int, flips: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), flips))

    scattered = [
        flip_random_bits(centre, flips)
        for centre in (rng.getrandbits(64) for _ in range(700))
        for flips in (0, 1, 2, 3)
    ]
    dense = [flip_random_bits(scattered[0], rng.randint(1, 4)) for _ in range(2000)]
    return np.unique(np.array(scattered + dense, np.uint64).view(np.int64))


def find_pairs_within_distance(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple]:
    bits = fingerprints.view(np.uint64)
    high, low = np.nonzero(
        np.tril(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, -1)
    )
    return list(zip(fingerprints[high].tolist(), fingerprints[low].tolist()))


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(2, 900), (3, 2500), (0, None)]
)
def test_overlapping_shards_find_every_pair_exactly_once(
    table, max_distance, shard_size
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = table(zip(fingerprints.tolist()), "fingerprint BIGINT")
    assert_same_rows(
        find_close_pairs(fingerprints_df, max_distance, shard_size),
        find_pairs_within_distance(fingerprints, max_distance),
    )


def test_spanning_edges_preserve_components_with_fewer_edges(table):
    fingerprints = make_clustered_fingerprints()
    edges = find_spanning_edges(
        table(zip(fingerprints.tolist()), "fingerprint BIGINT"), 2, 2500
    ).collect()
    pairs = find_pairs_within_distance(fingerprints, 2)
    assert (
        find_connected_components(fingerprints.tolist(), edges)
        == find_connected_components(fingerprints.tolist(), pairs)
        and len(edges) < len(pairs) / 2
    )


def test_dense_cluster_is_sharded_with_bounded_replication(table):
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for flips in range(4)
        for bits in combinations(range(63), flips)
    ]
    shards_df = _build_shards(table(zip(hamming_ball), "fingerprint BIGINT"), 2, 4096)
    sizes = [row["count"] for row in shards_df.groupBy("node").count().collect()]
    assert max(sizes) <= 4 * 4096 and sum(sizes) < 4 * len(hamming_ball)


def test_finds_component_roots_of_chain_and_star_graphs(table):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(100, 400)
    ]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 400), 500)
    ]
    assert_same_rows(
        find_component_roots(table(edges, "high BIGINT, low BIGINT")), expected
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(documents):
    base = generate_text("base", 6000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, base),
        (3, base.upper()),
        (4, f"{base} more"),
        (5, f"other {base}"),
        (6, "two words"),
    ]
    expected = expected_groups(rows)
    assert_same_rows(find_near_duplicate_groups(documents(rows)), expected)
    assert {group for doc_id, _, group in expected if doc_id in (3, 4, 5)} == {3}

    deduplicated_df = drop_near_duplicates(documents(rows))
    assert deduplicated_df.columns == documents(
        rows
    ).columns and "cast(key" not in get_physical_plan(deduplicated_df)
    dropped = {
        (901, ""),
        EDGE_CASE_ROWS[2],
        (None, None),
        (None, base),
        rows[-3],
        rows[-2],
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(rows) - dropped)


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_job_matches_brute_force(spark):
    expected = expected_groups(read_table_rows("sf0.01", "documents", "doc_id", "text"))
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir("sf0.01")), expected)
