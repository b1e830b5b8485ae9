"""Tests that compare the graph operators with naive reference implementations."""

import random
from collections import Counter

import pytest

from tableferry.operators import dependencies
from tableferry.operators.forests import forest_ranks
from tests.support import assert_same_rows

CATALOG_SCHEMA = "db_name STRING, table_name STRING, ref_table STRING"


@pytest.fixture(scope="module")
def links():
    rng = random.Random(7)
    rows = []
    for db_index in range(60):
        names = rng.sample("abcdefgAB😀～", rng.randint(1, 9))
        for i, name in enumerate(names):
            choices = [*(names if db_index % 2 else names[:i]), None, "gone"]
            rows += [
                (f"db{db_index}", name, parent)
                for parent in rng.choices(choices, k=rng.randint(1, 3))
            ]
    wide_graph_names = [f"t{n}" for n in rng.sample(range(40), 40)]
    for i, name in enumerate(wide_graph_names):
        rows += [
            ("wide", name, parent)
            for parent in [None, *wide_graph_names[: i // 10 * 10]]
        ]
    return rows


@pytest.fixture(scope="module")
def graphs(links):
    graphs = {}
    for db_name, name, _ in links:
        graphs.setdefault(db_name, {})[name] = set()
    for db_name, name, parent in links:
        graphs[db_name][name] |= {parent} & graphs[db_name].keys() - {name}
    return graphs


def naive_topological_sort(parents):
    order = []
    while ready := [
        name for name in parents if name not in order and parents[name] <= set(order)
    ]:
        order.append(min(ready))
    return order


def naive_distances(parents, start):
    distances, frontier = {}, {start}
    for distance in range(len(parents)):
        distances = dict.fromkeys(frontier, distance) | distances
        frontier = {parent for table in frontier for parent in parents[table]}
    return distances


@pytest.mark.parametrize("key_names", [dependencies.MAX_SORT_KEY_NAMES, 1])
def test_load_order(table, links, graphs, key_names):
    expected = []
    for db_name, parents in graphs.items():
        positions = {
            name: position
            for position, name in enumerate(naive_topological_sort(parents), 1)
        }
        is_complete = len(positions) == len(parents)
        expected += [
            (db_name, name, len(parents[name]), positions.get(name), is_complete)
            for name in parents
        ]
    assert_same_rows(
        dependencies.load_order(table(links, CATALOG_SCHEMA), key_names), expected
    )


def test_deep_forest_ranks_match_naive_topological_sort(table):
    rng, rows, expected = random.Random(3), [], []
    for db_name, max_parent_offset in (("chain", 1), ("deep", 3), ("bushy", 60)):
        names = rng.sample([f"t{n}" for n in range(60)], 60)
        parents = {
            name: rng.choice([None, *names[:i]][-max_parent_offset:])
            for i, name in enumerate(names)
        }
        rows += [(db_name, *edge) for edge in parents.items()]
        order = naive_topological_sort(
            {name: {parent} - {None} for name, parent in parents.items()}
        )
        expected += [(db_name, name, rank) for rank, name in enumerate(order, 1)]
    assert_same_rows(
        forest_ranks(
            table(rows, CATALOG_SCHEMA).toDF("db_name", "table_name", "parent_table")
        ),
        expected,
    )


def test_row_size_is_bounded_for_long_chain_of_descending_names(spark, monkeypatch):
    num_tables = 100_000
    row_sizes = []
    original_number_rows = dependencies.number_rows

    def number_rows_spy(df, *args):
        row_sizes.append(df.selectExpr("max(length(to_json(struct(*))))").first()[0])
        return original_number_rows(df, *args)

    monkeypatch.setattr(dependencies, "number_rows", number_rows_spy)
    name_exprs = "lpad(id, 6, '0') AS table_name", "lpad(id + 1, 6, '0') AS ref_table"
    order_df = dependencies.load_order(
        spark.range(num_tables).selectExpr("'db' AS db_name", *name_exprs)
    )
    assert (
        order_df.filter(f"load_position = {num_tables} - int(table_name)").count()
        == num_tables
        and max(row_sizes) < 400
    )


def test_compute_load_levels(table, links, graphs):
    expected = []
    for db_name, parents in graphs.items():
        levels = {}
        for name in naive_topological_sort(parents):
            levels[name] = max([0, *(levels[parent] + 1 for parent in parents[name])])
        sizes = dict(Counter(levels.values()))
        expected += [
            (
                db_name,
                name,
                levels.get(name),
                name in levels,
                sizes.get(levels.get(name)),
            )
            for name in parents
        ]
    assert_same_rows(
        dependencies.compute_load_levels(table(links, CATALOG_SCHEMA)), expected
    )


def test_find_cycle_groups(table, links, graphs):
    expected = []
    for db_name, parents in graphs.items():
        for name in parents:
            group = {
                other
                for other in naive_distances(parents, name)
                if name in naive_distances(parents, other)
            }
            if len(group) > 1:
                expected.append(
                    (db_name, name, min(group), len(group), len(parents[name] & group))
                )
    assert expected
    assert_same_rows(
        dependencies.find_cycle_groups(table(links, CATALOG_SCHEMA)), expected
    )


def test_find_transitive_dependencies(table, links, graphs):
    expected = [
        (db_name, name, ancestor, distance)
        for db_name, parents in graphs.items()
        for name in parents
        for ancestor, distance in naive_distances(parents, name).items()
        if distance
    ]
    assert_same_rows(
        dependencies.find_transitive_dependencies(table(links, CATALOG_SCHEMA)),
        expected,
    )


def test_handles_long_chain_and_long_cycle(spark):
    chain_df = spark.range(5000).selectExpr(
        "'chain' db_name", "'t' || id table_name", "'t' || (id - 1) ref_table"
    )
    cycle_df = spark.range(5000).selectExpr(
        "'ring'", "'t' || id", "'t' || ((id + 1) % 5000)"
    )
    levels_df = (
        dependencies.compute_load_levels(chain_df.union(cycle_df))
        .groupBy("db_name")
        .max("load_level")
    )
    assert_same_rows(levels_df, [("chain", 4999), ("ring", None)])
    groups_df = (
        dependencies.find_cycle_groups(chain_df.union(cycle_df))
        .drop("table_name")
        .distinct()
    )
    assert_same_rows(groups_df, [("ring", "t0", 5000, 1)])
