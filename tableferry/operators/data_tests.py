"""Key and relationship tests for targets that enforce no constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.frames import Tables, aggregate, local_frame, session_of, union_all
from tableferry.functions.sql import ident, literal
from tableferry.operators.keys import discover_foreign_keys, discover_primary_keys

# A broken key is an error. An orphan is only a warning, since its parent may simply load later.
SEVERITY = {"not_null": "error", "unique": "error", "relationships": "warn"}

TEST_SCHEMA = "table_name STRING, column_name STRING, test_name STRING, ref_table STRING, severity STRING"


class DataTest(NamedTuple):
    """A relationship test looks for the column of the same name in ``ref_table``."""

    table_name: str
    column_name: str
    test_name: str
    ref_table: str | None
    severity: str


def null_keys(frame: DataFrame, column: str) -> DataFrame:
    """The rows without a key. Blank text is not null."""
    return frame.filter(f"{ident(column)} IS NULL")


def repeated_keys(frame: DataFrame, column: str) -> DataFrame:
    """The non-null values held by more than one row, with their ``occurrences``."""
    counts = aggregate(
        frame.filter(f"{ident(column)} IS NOT NULL"),
        [ident(column)],
        "count(*) AS occurrences",
    )
    return counts.filter("occurrences > 1")


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """The child rows whose non-null value has no parent, from one join in which a hot value can be split."""
    parents = parent.selectExpr(f"{ident(parent_column or column)} AS {ident(column)}")
    unmatched = child.filter(f"{ident(column)} IS NOT NULL").join(
        parents, [column], "left_anti"
    )
    return unmatched.select(*map(ident, child.columns))


def generate_tests(
    tables: Tables, declared_keys: Mapping[str, Sequence[str]] | None = None
) -> list[DataTest]:
    """The key and relationship tests that the tables pass today, so that a later failure means a change."""
    keys = discover_primary_keys(tables, declared_keys)
    links = (
        discover_foreign_keys(tables, keys).filter("ref_table IS NOT NULL").collect()
    )
    own_keys = {(table, key.column) for table, key in keys.items() if key}
    tests = [(*key, name, None) for key in own_keys for name in ("not_null", "unique")]
    tests += [
        (link.table_name, link.column_name, "relationships", link.ref_table)
        for link in links
        if (link.table_name, link.column_name) not in own_keys
    ]
    return sorted(DataTest(*test, SEVERITY[test[2]]) for test in tests)


def run_tests(tables: Tables, tests: Sequence[DataTest]) -> DataFrame:
    """Each test with its number of ``failures`` and a ``status`` of pass or its severity. Nothing is raised."""
    by_key: dict[tuple[str, str], list[DataTest]] = {}
    for test in tests:
        by_key.setdefault(
            (test.ref_table or test.table_name, test.column_name), []
        ).append(test)
    results = [_test_one_key(tables, *key, related) for key, related in by_key.items()]
    counted = union_all(
        results
        or [local_frame(session_of(tables), [], f"{TEST_SCHEMA}, failures BIGINT")]
    )
    return counted.selectExpr("*", "IF(failures = 0, 'pass', severity) AS status")


def _test_one_key(
    tables: Tables, owner: str, column: str, tests: Sequence[DataTest]
) -> DataFrame:
    """Count each value's rows in the key's table and in its children. That one shuffle decides all their tests."""
    holders = list(dict.fromkeys([owner, *(test.table_name for test in tests)]))
    values = union_all(
        tables[table].selectExpr(f"{ident(column)} AS value", f"{number} AS holder")
        for number, table in enumerate(holders)
    )
    rows = aggregate(
        values,
        ["value"],
        *(f"count_if(holder = {n}) AS rows_{n}" for n in range(len(holders))),
    )

    def outcome(test: DataTest) -> str:
        failures = {
            "not_null": "IF(value IS NULL, rows_0, 0)",
            "unique": "IF(value IS NOT NULL AND rows_0 > 1, 1, 0)",
            "relationships": f"IF(value IS NOT NULL AND rows_0 = 0, rows_{holders.index(test.table_name)}, 0)",
        }
        definition = ", ".join(
            f"CAST({literal(text)} AS STRING) AS {name}"
            for name, text in test._asdict().items()
        )
        return f"struct({definition}, coalesce(sum({failures[test.test_name]}), 0) AS failures)"

    return rows.selectExpr(
        f"array({', '.join(map(outcome, tests))}) AS tests"
    ).selectExpr("inline(tests)")
