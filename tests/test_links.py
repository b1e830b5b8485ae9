import random
from collections import Counter
from decimal import Decimal
from tableferry.operators.links import ForeignKey, count_links
from tableferry.operators.rules import Rule, RuleSet, apply_rules
from tableferry.plans.integrity import BROKEN_LINKS_TABLE, verify_referential_integrity
from tests.support import assert_same_rows, measure_shuffle

BED_WARD_FK = ForeignKey("beds", ("ward",), "wards", ("no",))


def test_composite_and_self_referencing_keys_match_reference_counts(table):
    rng = random.Random(7)
    wards = [tuple(rng.choice([None, *range(6)]) for _ in range(3)) for _ in range(30)]
    beds = [tuple(rng.choice([None, *range(7)]) for _ in range(3)) for _ in range(400)]
    tables = {
        "wards": table(wards, "no INT, site INT, above INT"),
        "beds": table(beds, "`a.b` INT, holder INT, c INT"),
    }
    foreign_keys = {
        0: ForeignKey("beds", ("a.b", "holder"), "wards", ("no", "site")),
        1: ForeignKey("beds", ("c", "holder"), "wards", ("no", "site")),
        5: ForeignKey("wards", ("above", "site"), "wards", ("no", "site")),
    }
    parent_counts = Counter(row[:2] for row in wards)
    expected = Counter()
    for fk_id, rows, key_index in ((0, beds, 0), (1, beds, 2), (5, wards, 2)):
        for key in ((row[key_index], row[1]) for row in rows):
            state = (
                "unset"
                if None in key
                else {0: "orphaned", 1: "linked"}.get(parent_counts[key], "ambiguous")
            )
            expected[
                fk_id,
                state,
                None if state in ("unset", "linked") else tuple(map(str, key)),
            ] += 1
    assert len({state for _, state, _ in expected}) == 4
    assert_same_rows(
        count_links(tables, foreign_keys),
        [(*group, row_count) for group, row_count in expected.items()],
    )


def test_exact_numeric_keys_compare_by_value_and_other_types_as_strings(table):
    tables = {
        "wards": table([(7,)], "no BIGINT"),
        "beds": table(
            [(Decimal("7.00"), "7"), (Decimal("7.50"), "07"), (None, "x")],
            "ward DECIMAL(4,2), sign STRING",
        ),
    }
    link_counts = count_links(
        tables, {0: BED_WARD_FK, 1: BED_WARD_FK._replace(from_columns=("sign",))}
    )
    orphans = [
        (0, "orphaned", ["7.50"], 1),
        (1, "orphaned", ["07"], 1),
        (1, "orphaned", ["x"], 1),
    ]
    assert_same_rows(
        link_counts,
        [
            (0, "linked", None, 1),
            (0, "unset", None, 1),
            (1, "linked", None, 1),
            *orphans,
        ],
    )


def test_skewed_key_shuffles_one_row_per_task(spark):
    tables = {
        "wards": spark.range(5).toDF("no"),
        "beds": spark.range(0, 300_000, 1, 4).selectExpr("9L AS ward"),
    }
    link_counts = count_links(tables, {0: BED_WARD_FK})
    assert measure_shuffle(link_counts)[0] <= 10
    assert_same_rows(link_counts, [(0, "orphaned", ["9"], 300_000)])


def test_integrity_check_distinguishes_load_violations_from_source_violations(
    table, workspace
):
    names = "kept", "stray", "lowered", "nulled", "dropped", "twice", "merged"
    source = {
        "wards": table([("A", "A"), ("a", "a"), ("B", "B")], "no STRING, code STRING"),
        "beds": table(
            [("B", "Z", "B", "B", "B", "B", "A")],
            ", ".join(f"{name} STRING" for name in names),
        ),
    }
    logic = {
        "lowered": "lower(lowered)",
        "nulled": "nullif(nulled, 'B')",
        "dropped": "-- not needed",
    }
    rules = {
        "wards": [
            Rule("no", "ward_no", "no"),
            Rule("code", "ward_code", "upper(code)"),
        ],
        "beds": [
            *(Rule(name, f"new_{name}", logic.get(name, name)) for name in names),
            Rule("twice", "again", "1"),
        ],
    }
    foreign_keys = [
        ForeignKey("beds", (name,), "wards", ("code" if name == "merged" else "no",))
        for name in names
    ]
    target = {name: apply_rules(df, rules[name]) for name, df in source.items()}
    results = verify_referential_integrity(
        source, target, RuleSet(rules), [*foreign_keys, BED_WARD_FK], workspace
    )
    assert {row.from_columns[0]: row.status for row in results.collect()} == {
        "kept": "intact",
        "stray": "broken_in_source",
        **dict.fromkeys(["lowered", "nulled", "merged"], "broken_by_load"),
        **dict.fromkeys(["dropped", "twice", "ward"], "unchecked"),
    }
    assert_same_rows(
        workspace.reports.read(BROKEN_LINKS_TABLE).selectExpr(
            "from_columns[0]", "side", "state", "key_values[0]"
        ),
        [
            ("stray", "source", "orphaned", "Z"),
            ("stray", "target", "orphaned", "Z"),
            ("lowered", "target", "orphaned", "b"),
            ("merged", "target", "ambiguous", "A"),
        ],
    )
    assert verify_referential_integrity(
        source, {}, RuleSet({}), [], workspace
    ).isEmpty()
