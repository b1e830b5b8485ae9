"""Tests that reads and key lookups stay efficient on tables that receive many small writes."""

import random
from datetime import timedelta
from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.errors import MigrationError
from tableferry.operators.rules import Rule, bind_rules
from tableferry.plans import compaction
from tableferry.plans.changes import load_with_lookback, merge_changes, preview_merge
from tableferry.plans.compaction import compact, compact_full_tiers
from tableferry.plans.loading import Loader
from tableferry.sources.clustering import ClusteringSpec
from tableferry.sources.filesystem import Journal
from tableferry.sources.labels import holds, add_labels
from tableferry.sources.store import Change
from tableferry.streaming.arrivals import (
    append_batch,
    read_file_stream,
    run_available_now,
)
from tableferry.streaming.loads import append_stream
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    measure_scans,
    measure_shuffle,
)

LABELS = st.text("ab-:019", max_size=4)


@pytest.fixture
def store(workspace):
    return workspace.store()


@pytest.fixture
def small_tiers(monkeypatch):
    """Make two similarly sized folders fill a compaction tier, and put all tiny test folders in the same tier."""
    monkeypatch.setattr(compaction, "FOLDERS_PER_TIER", 2)
    monkeypatch.setattr(compaction, "SMALLEST_TIER_BYTES", 10_000)


@given(st.lists(LABELS), LABELS)
def test_label_set_contains_exactly_the_added_labels(added, candidate):
    labels = add_labels(add_labels({}, added[::2]), added[1::2])
    assert all(holds(labels, label) for label in added) and holds(
        labels, candidate
    ) == (candidate in added)


def test_many_small_batches_are_compacted_and_replay_is_idempotent(spark, store):
    def write_batch(batch_id):
        append_batch(
            store,
            "t",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"batch-{batch_id}-of-7f3a",
        )

    for batch_id in [*range(200), 0, 117, 199]:
        write_batch(batch_id)
    assert_same_rows(store.read("t"), spark.range(200))
    assert len(store.read("t").inputFiles()) < compaction.FOLDERS_PER_TIER
    assert len(str(Journal(spark, f"{store.root}/t/_versions").latest())) < 2000


def test_large_folders_are_rewritten_about_once_per_tier():
    folder_sizes = {}
    rewritten_bytes = 0
    batch_bytes = 20 << 20
    for batch_id in range(5000):
        folder_sizes[batch_id] = batch_bytes
        while tier := compaction._find_lowest_full_tier(folder_sizes):
            folder_sizes[batch_id] = sum(map(folder_sizes.pop, tier))
            rewritten_bytes += folder_sizes[batch_id]
        assert len(folder_sizes) <= 5 * compaction.FOLDERS_PER_TIER
    assert (
        sum(folder_sizes.values()) == 5000 * batch_bytes
        and rewritten_bytes <= 4 * 5000 * batch_bytes
    )


def test_stream_replay_of_compacted_batch_is_idempotent(
    spark, store, tmp_path, small_tiers
):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"

    def run_stream():
        stream_df = read_file_stream(spark, input_dir, "id BIGINT", files_per_batch=1)
        run_available_now(
            append_stream(
                stream_df, [Rule("id", "id", "id")], store, "t", str(checkpoint_dir)
            )
        )

    spark.range(0, 9, numPartitions=3).write.parquet(input_dir)
    run_stream()
    assert len(store.labels("t")) == 1
    for commit_file in ("2", ".2.crc"):
        (checkpoint_dir / "commits" / commit_file).unlink()
    run_stream()
    assert_same_rows(store.read("t"), spark.range(9))


def test_compaction_is_idempotent_and_preserves_rows_watermark_and_labels(
    spark, store, workspace
):
    loader = Loader(store, workspace.marks)
    projection = bind_rules("t", spark.range(1), [Rule("id", "id", "id")])
    for num_rows in (3, 5):
        loader.load(spark.range(num_rows), projection, cursor="id")
    store.append("t", spark.range(1), "by hand")
    compact(store, "t")
    compacted_snapshot = store.snapshot("t")
    compact(store, "t")
    compact_full_tiers(store, "t")
    assert store.snapshot("t") == compacted_snapshot and len(store.labels("t")) == 1
    store.append("t", spark.range(1), "by hand")
    assert loader.load(spark.range(6), projection, cursor="id")[1:4] == (
        "incremental",
        1,
        7,
    )


def test_interrupted_compaction_leaves_table_unchanged(spark, store, monkeypatch):
    store.replace("t", spark.range(3).selectExpr("id", "0 AS version"))
    merge_changes(
        store,
        "t",
        spark.range(2, 4).selectExpr("id", "1 AS version"),
        "id",
        ["version"],
    )

    def interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Journal, "write", interrupt)
    with pytest.raises(KeyboardInterrupt):
        compact(store, "t")
    assert_same_rows(store.read("t"), [(0, 0), (1, 0), (2, 1), (3, 1)])


def test_updates_are_compacted_separately_until_large_enough_to_merge_into_base(
    spark, store, small_tiers
):
    def make_df(num_rows, version):
        return (
            spark.range(num_rows)
            .coalesce(1)
            .selectExpr("id", f"{version} AS version", "md5(string(id)) AS text")
        )

    base_files = set(store.replace("t", make_df(4000, 0)).inputFiles())
    for version in (2, 3, 1):
        merge_changes(store, "t", make_df(10 - version, version), "id", ["version"])
    assert (
        base_files < set(store.read("t").inputFiles())
        and len(store.change("t").update_sizes) == 1
    )
    assert_same_rows(
        store.read("t").groupBy("version").count(), [(0, 3991), (1, 1), (2, 1), (3, 7)]
    )
    for version in (4, 5):
        merge_changes(store, "t", make_df(1000, version), "id", ["version"])
    assert "Join" not in get_physical_plan(store.read("t"))
    assert_same_rows(store.read("t").groupBy("version").count(), [(0, 3000), (5, 1000)])


def test_merge_on_read_scans_base_once_without_shuffling_it(spark, store):
    def make_df(start, stop, version):
        return spark.range(start, stop).selectExpr(
            "id", f"int({version}) AS version", "md5(string(id)) AS text"
        )

    store.replace("t", make_df(0, 20_000, "nullif(id % 3, 0)"))
    merge_changes(store, "t", make_df(19_995, 20_005, 3), "id", ["version"])
    base_scan, *other_scans = measure_scans(store.read("t"))
    assert (
        base_scan == (20_000, 3)
        and max(other_scans)[0] == 10
        and measure_shuffle(store.read("t"))[0] < 100
    )

    merge_changes(store, "t", make_df(0, 3, 1), "id", ["version"])
    assert [
        num_columns
        for num_rows, num_columns in measure_scans(store.read("t"))
        if num_rows > 13
    ] == [3, 2]
    assert_same_rows(
        store.read("t").filter("id < 3").select("id", "version"),
        [(0, 1), (1, 1), (2, 2)],
    )


def test_out_of_order_merges_keep_highest_version_and_first_row_on_tie(table, store):
    rng = random.Random(5)
    schema = "id INT, major INT, minor INT, delivery INT"
    expected = {}
    for batch_id, majors in enumerate([(None, 0, 1, 2), (1, 2), (None, 0, 3), (2, 3)]):
        rows = [
            (key, rng.choice(majors), rng.choice((None, 0, 1)), batch_id)
            for key in rng.sample(range(90), 60)
        ]
        merge_changes(store, "t", table(rows, schema), "id", ["major", "minor"])
        for row in rows:
            candidates = expected.get(row[0], row), row
            expected[row[0]] = max(
                candidates,
                key=lambda record: [
                    -1 if part is None else part for part in record[1:3]
                ],
            )
        assert_same_rows(store.read("t"), expected.values())


@pytest.mark.parametrize(
    "key",
    [
        "IF(id % 3 = 0, 5, xxhash64(id))",
        "nullif(concat(array('', 'é', '😀', '\\'\"')[id % 4], id), '0')",
        "timestamp_seconds(1730610000 + id * 13)",
    ],
)
def test_read_matching_prunes_files_by_key_range(spark, store, key):
    df = spark.range(600).selectExpr(f"{key} AS `the key`", "id")
    store.replace(
        "t", df.filter("id % 5 > 1"), clustering=ClusteringSpec("the key", 30)
    )
    store.append("t", df.filter("id % 5 = 1"))
    keys_df = df.filter(
        df.id.isin(0, *random.Random(key).sample(range(600), 4))
    ).select("the key")
    matched_df = store.read_matching("t", keys_df)
    assert_same_rows(matched_df, store.read("t").join(keys_df, "the key", "left_semi"))

    files_df = store.read("t").selectExpr(
        "_metadata.file_name AS file", "`the key` AS k"
    )
    query = "SELECT file FROM {files}, {wanted} GROUP BY file, `the key` HAVING `the key` BETWEEN min(k) AND max(k)"
    expected = {
        row.file for row in spark.sql(query, files=files_df, wanted=keys_df).collect()
    }
    assert {path.rpartition("/")[2] for path in matched_df.inputFiles()} == expected
    assert len(expected) < len(store.read("t").inputFiles()) == 16
    assert store.read_matching("t", keys_df.limit(0)).collect() == []


def test_small_lookback_increment_reads_only_candidate_files(
    spark, store, workspace, monkeypatch
):
    source_df = spark.range(0, 2000).selectExpr(
        "id * 7919 % 2000 AS id", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS at"
    )
    projection = bind_rules("t", source_df, [Rule("id", "id", "id")])
    added_dfs = []
    original_add = Change.add

    def load(df):
        settings = {"key": "id", "cursor": "at", "lookback": timedelta(days=1)}
        return load_with_lookback(df, projection, store, workspace.marks, **settings)

    load(source_df)
    assert store.change("t").clustering.column == "id"
    compact(store, "t", ClusteringSpec("id", 100))
    monkeypatch.setattr(
        Change,
        "add",
        lambda change, df, **kwargs: added_dfs.append(df)
        or original_add(change, df, **kwargs),
    )
    increment_df = source_df.filter("id IN (3, 1950, 1999)").selectExpr(
        "id + 1 AS id", "at"
    )
    assert load(increment_df)[:4] == (3, 1, 1, 2001)
    assert sum(store.root in unquote(path) for path in added_dfs[0].inputFiles()) == 2


def test_lookups_include_merged_changes_for_any_clustering_column(table, store):
    schema = "id INT, day INT, version INT"
    for column, expected in (("id", [(1, 9, 1), (2, 2, 5)]), ("day", [(2, 2, 5)])):
        store.replace(
            "t",
            table([(1, 1, 0), (2, 2, 5), (3, 3, 5)], schema),
            clustering=ClusteringSpec(column, 1),
        )
        merge_changes(
            store, "t", table([(1, 9, 1), (3, 1, 1)], schema), "id", ["version"]
        )
        assert_same_rows(
            store.read_matching("t", table([(1,), (2,), (None,)], f"{column} INT")),
            expected,
        )
    preview_df = preview_merge(
        store, "t", table([(1, 9, 1), (2, None, 5), (4, 4, 4)], schema), "id"
    )
    assert_same_rows(
        preview_df, [(1, "unchanged", []), (2, "update", ["day"]), (4, "insert", [])]
    )


def test_clustering_spec_persists_until_its_column_is_dropped(spark, store):
    store.replace("t", spark.range(0), clustering=ClusteringSpec("id"))
    assert store.read_matching("t", spark.range(2)).count() == 0
    store.replace("t", spark.range(3))
    assert store.change("t").clustering == ClusteringSpec("id")
    store.replace("t", spark.range(3).toDF("other"))
    assert store.change("t").clustering is None
    with pytest.raises(MigrationError, match="column id"):
        compact(store, "t", ClusteringSpec("id"))
