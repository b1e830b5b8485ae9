from datetime import datetime, timedelta
from urllib.parse import unquote

import pytest

from tableferry.errors import MigrationError, MissingTableError, RuleError
from tableferry.operators.rules import Rule, RuleSet, bind_rules
from tableferry.plans.changes import load_with_lookback, merge_changes
from tableferry.plans.compaction import compact
from tableferry.plans.loading import Loader, get_latest_results, migrate_tables
from tableferry.sources.files import read_path
from tableferry.sources.filesystem import Journal
from tableferry.sources.store import Change
from tableferry.sources.workspace import Workspace
from tests.support import assert_same_rows, get_physical_plan

RULES = [Rule("id", "key", "id"), Rule("updated_ts", "updated_at", "updated_ts")]


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2024, 3, day_of_month, 2, 30, 0, 5)


@pytest.fixture
def source(table):
    """Return a factory that builds a source DataFrame from ``{id: day}``."""
    return lambda rows: table(
        [(key, day(day_no)) for key, day_no in rows.items()],
        "id INT, updated_ts TIMESTAMP_NTZ",
    )


@pytest.fixture
def projection(source):
    return bind_rules("t", source({}), RULES)


def test_initial_and_incremental_loads_match_full_load(source, projection, workspace):
    loader = Loader(workspace.store(), workspace.marks)
    for size in (3, 4, 4, 12):
        source_df = source({key: key for key in range(1, size)})
        loader.load(source_df, projection)
    assert_same_rows(loader.target.read("t"), projection.apply(source_df))


def test_timestamp_watermark_is_independent_of_session_time_zone(spark, workspace):
    for zone, hours, new_rows in (("Asia/Tokyo", 2, 2), ("America/Lima", 3, 1)):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", zone)
        df = session.range(hours).selectExpr(
            "id", "timestamp_seconds(id * 3600) AS updated_ts"
        )
        reopened = Workspace(session, workspace.folder)
        assert (
            Loader(reopened.store(), reopened.marks)
            .load(df, bind_rules("t", df, RULES))
            .rows_migrated
            == new_rows
        )


def test_string_column_is_never_used_as_cursor(spark, workspace, tmp_path):
    loader = Loader(workspace.store(), workspace.marks)
    for size in (9, 12):
        path = tmp_path / f"{size}.csv"
        path.write_text(
            "id,updated_ts\n"
            + "".join(f"{key},{key}/1/2024\n" for key in range(1, size + 1))
        )
        df = read_path(spark, str(path))
        with pytest.raises(MigrationError, match="is text"):
            loader.load(df, bind_rules("t", df, RULES), cursor="id")
        assert loader.load(df, bind_rules("t", df, RULES))[1:5] == (
            "full",
            size,
            size,
            None,
        )


def test_watermark_is_ignored_when_target_is_missing_or_cursor_changes(
    source, projection, workspace
):
    Loader(workspace.store(), workspace.marks).load(source({1: 1}), projection)
    other_loader = Loader(workspace.store("other"), workspace.marks)
    result = other_loader.load(source({1: 1}), projection)
    assert (result.load_mode, result.rows_in_target) == (
        "full",
        1,
    ) and "missing" in result.note
    assert (
        other_loader.load(source({1: 1, 9: 1}), projection, cursor="id").load_mode
        == "full"
    )
    assert other_loader.load(source({9: 1, 10: 1}), projection, cursor="id")[1:4] == (
        "incremental",
        1,
        3,
    )


def test_append_with_changed_rules_warns_until_full_reload(
    source, projection, workspace
):
    loader = Loader(workspace.store(), workspace.marks)
    df = source({1: 1})
    loader.load(df, projection)
    changed_projection = bind_rules("t", df, [Rule("id", "key", "-id"), RULES[1]])
    notes = [
        loader.load(df, changed_projection, full_reload).note
        for full_reload in (False, False, True, False)
    ]
    assert [note is not None for note in notes] == [True, True, False, False]


def test_load_pushes_down_watermark_filter_and_avoids_shuffle(
    source, projection, workspace, monkeypatch
):
    source_df = workspace.tables.replace("source", source({1: 1}))
    target = workspace.store()
    plans = []
    loader = Loader(target, workspace.marks)
    loader.load(source_df, projection)
    monkeypatch.setattr(
        Change,
        "add",
        lambda _, df, *args, **kwargs: plans.append(get_physical_plan(df)),
    )
    loader.prepare(source_df, projection)
    assert "GreaterThan(updated_ts" in plans[0] and "Exchange" not in plans[0]


@pytest.mark.parametrize(
    "child_logic, violations, selection, refusal",
    [
        ("id", 1, None, MigrationError),
        ("id", 0, "parent, typo", MissingTableError),
        ("no_such_column", 0, None, RuleError),
        ("IF(id = 2, raise_error('no'), id)", 0, None, RuleError),
    ],
)
def test_rejected_run_leaves_no_table_or_watermark(
    source, workspace, child_logic, violations, selection, refusal
):
    df = workspace.tables.replace("source", source({1: 1, 2: 2}))
    target = workspace.store()
    rule_set = RuleSet(
        {"parent": RULES, "child": [Rule("id", "key", child_logic)]}, violations
    )
    load_order = ["parent", "child"]
    with pytest.raises(refusal):
        migrate_tables(
            dict.fromkeys(load_order, df),
            rule_set,
            load_order,
            target,
            workspace,
            selection=selection,
        )
    assert target.table_names() == [] and workspace.marks.get("parent") is None


def test_commits_parents_before_children_and_tables_before_watermarks(
    source, workspace, monkeypatch
):
    original_write = Journal.write
    committed_paths = []

    def record_write(journal, *args):
        original_write(journal, *args)
        committed_paths.append(journal._folder.removeprefix(workspace.folder))

    monkeypatch.setattr(Journal, "write", record_write)
    load_order = ["parent", "child"]
    rule_set = RuleSet(dict.fromkeys(load_order, RULES))
    migrate_tables(
        dict.fromkeys(load_order, source({1: 1})),
        rule_set,
        load_order,
        workspace.store(),
        workspace,
    )
    assert committed_paths[:2] == [
        "/target/parent/_versions",
        "/target/child/_versions",
    ]
    assert set(committed_paths[2:4]) == {"/marks/table-parent", "/marks/table-child"}


def make_source_up_to(source, max_id: int):
    return source({key: key for key in range(1, max_id + 1)})


def with_read_failure(df):
    """Append a row that raises an error when read, simulating a source outage."""
    failing_df = df.sparkSession.range(1).selectExpr(
        "CAST(raise_error('made-up outage') AS INT) AS id"
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def test_latest_results_read_only_the_latest_run_per_table(
    source, workspace, monkeypatch
):
    rule_set = RuleSet(dict.fromkeys("ab", RULES))
    scanned = []
    read = Change._read
    for max_id, selection in enumerate(["a, b", "a", "b", "b"], 1):
        tables = dict.fromkeys("ab", make_source_up_to(source, max_id))
        migrate_tables(
            tables,
            rule_set,
            ["a", "b"],
            workspace.store(),
            workspace,
            selection=selection,
        )
    monkeypatch.setattr(
        Change,
        "_read",
        lambda change, *args: scanned.extend(args[0]) or read(change, *args),
    )
    assert [result.rows_in_target for result in get_latest_results(workspace)] == [2, 4]
    assert sorted(folder[:5] for folder in scanned) == ["run-2", "run-4"]


def test_lookback_loads_late_arriving_rows_once(source, projection, workspace):
    def run_load(rows):
        settings = {
            "key": "key",
            "cursor": "updated_ts",
            "lookback": timedelta(hours=72),
        }
        return load_with_lookback(
            source(rows), projection, workspace.store(), workspace.marks, **settings
        )

    assert run_load({}) == (0, 0, 0, 0, None)
    assert run_load({1: 12}) == (1, 1, 0, 1, str(day(12)))
    late_rows = {1: 20, 2: 12, 3: 9, 4: 8}
    assert run_load(late_rows) == (3, 2, 2, 3, str(day(12)))
    assert run_load(late_rows) == (3, 0, 0, 3, str(day(12)))


def test_merge_keeps_highest_version_per_key(table, workspace):
    schema = "key INT, value STRING, version INT"
    store = workspace.store()
    store.append("t", table([(1, "old", None)], schema))
    store.append(
        "t",
        table(
            [(2, "old", None), (3, "newer", 9), (4, "old", None), (6, "same", 5)],
            schema,
        ),
    )
    pre_merge_df = store.read("t")

    changes = [
        (2, "first", 1),
        (2, None, 2),
        (2, None, 2),
        (3, "late", 3),
        (5, "new", 4),
        (6, "tied", 5),
    ]
    merge_changes(store, "t", table(changes, schema), "key", ["version"])
    expected = [
        (1, "old", None),
        (2, None, 2),
        (3, "newer", 9),
        (4, "old", None),
        (5, "new", 4),
        (6, "same", 5),
    ]
    assert_same_rows(store.read("t"), expected)
    assert pre_merge_df.count() == 5 and store.superseded_folders("t") == []

    merged_snapshot = store.snapshot("t")
    merge_changes(store, "t", table(changes, schema), "key", ["version"])
    assert store.snapshot("t") == merged_snapshot

    with pytest.raises(MigrationError, match="compact"):
        store.append("t", table([(2, "would be hidden", None)], schema))
    compact(store, "t")
    assert (
        "Join" not in get_physical_plan(store.read("t"))
        and len(store.superseded_folders("t")) == 3
    )
    merge_changes(store, "t", table(changes, schema), "key", ["version"])
    assert_same_rows(store.read("t"), expected)


def test_sparse_updates_do_not_read_or_rewrite_base_files(
    spark, workspace, monkeypatch
):
    store = workspace.store()
    scanned = []
    read = Change._read
    base_files = store.replace(
        "t", spark.range(0, 400, numPartitions=20).selectExpr("id", "0 AS version")
    ).inputFiles()
    with monkeypatch.context() as patch:
        patch.setattr(
            Change,
            "_read",
            lambda change, *args: scanned.extend(args[0]) or read(change, *args),
        )
        for version in (1, 2):
            changes = spark.range(0, 400, 10 * version).selectExpr(
                "id", f"{version} AS version"
            )
            merge_changes(store, "t", changes, "id", ["version"])
    assert scanned and all(folder.startswith("update-") for folder in scanned)
    added_files = set(store.read("t").inputFiles()) - set(base_files)
    assert (
        len(base_files) == 20
        and spark.read.parquet(*map(unquote, added_files)).count() == 60
    )
    assert_same_rows(
        store.read("t").groupBy("version").count(), [(0, 360), (1, 20), (2, 20)]
    )


def test_interrupted_merge_leaves_target_readable(table, workspace, monkeypatch):
    schema = "key INT, version INT"
    store = workspace.store()
    store.replace("t", table([(1, 1)], schema))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Journal, "write", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        merge_changes(store, "t", table([(1, 2)], schema), "key", ["version"])
    assert_same_rows(store.read("t"), [(1, 1)])
