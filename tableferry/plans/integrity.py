"""Check referential integrity after loading into a target that does not enforce the source's foreign keys.

Row counts and null rates cannot detect a rule that cleans only one side of a foreign key or merges two parent keys.
Neither can tests generated from the target's data, as they only cover relationships that still hold there.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tableferry.frames import Tables, aggregate, local_frame, union_all
from tableferry.functions.sql import ident
from tableferry.operators.links import (
    FOREIGN_KEY_SCHEMA,
    LINK_COUNT_SCHEMA,
    ForeignKey,
    count_links,
)
from tableferry.operators.rules import Rule, RuleSet
from tableferry.session import materialize
from tableferry.sources.workspace import Workspace

LINK_VERDICTS_TABLE = "link_verdicts"
BROKEN_LINKS_TABLE = "broken_links"

SIDES = ("source", "target")
COMPARED_STATES = ("linked", "orphaned", "ambiguous")

_STATUS_EXPR = """CASE WHEN source_linked IS NULL OR target_linked IS NULL THEN 'unchecked'
    WHEN target_linked < source_linked OR target_orphaned + target_ambiguous > source_orphaned + source_ambiguous
        THEN 'broken_by_load'
    WHEN target_orphaned + target_ambiguous > 0 THEN 'broken_in_source' ELSE 'intact' END"""


def verify_referential_integrity(
    source: Tables,
    loaded_tables: Tables,
    rule_set: RuleSet,
    foreign_keys: Sequence[ForeignKey],
    workspace: Workspace,
) -> DataFrame:
    """Write and return each foreign key's linked, orphaned and ambiguous row counts on both sides, with a ``status``.

    A key is ``broken_by_load`` if the target has fewer linked rows or more violations than the source, otherwise
    ``broken_in_source`` if it has any violations, otherwise ``intact``. It is ``unchecked``, with null counts, if a
    side lacks one of its tables or columns; a column without exactly one rule counts as missing from the target.
    Violating key values from both sides go to the ``broken_links`` report. Tables and columns use their source names.
    """
    rules_by_table = {
        table: rules
        for table, rules in rule_set.tables.items()
        if table in loaded_tables
    }
    target = {
        table: _rename_to_source_columns(loaded_tables[table], rules)
        for table, rules in rules_by_table.items()
    }
    count_dfs = [local_frame(workspace.spark, [], f"side STRING, {LINK_COUNT_SCHEMA}")]
    for side, tables in zip(SIDES, (source, target)):
        if applicable_keys := {
            key_no: key for key_no, key in enumerate(foreign_keys) if key.fits(tables)
        }:
            count_dfs.append(
                count_links(tables, applicable_keys).selectExpr(
                    f"'{side}' AS side", "*"
                )
            )
    link_counts = materialize(union_all(count_dfs))

    rows = [
        (key_no, *key, key.fits(source), key.fits(target))
        for key_no, key in enumerate(foreign_keys)
    ]
    keys = local_frame(
        workspace.spark,
        rows,
        f"key_no INT, {FOREIGN_KEY_SCHEMA}, in_source BOOLEAN, in_target BOOLEAN",
    )
    metrics = [
        (side, state, f"{side}_{state}")
        for side, state in product(SIDES, COMPARED_STATES)
    ]
    sum_exprs = (
        f"sum(IF(side = '{side}' AND state = '{state}', child_rows, 0)) AS {name}"
        for side, state, name in metrics
    )
    metric_exprs = (
        f"IF(in_{side}, coalesce({name}, 0), NULL) AS {name}"
        for side, _, name in metrics
    )
    totals = keys.join(
        aggregate(link_counts, ["key_no"], *sum_exprs), "key_no", "left"
    ).selectExpr(*ForeignKey._fields, *metric_exprs)
    violations = link_counts.filter("key_values IS NOT NULL").join(keys, "key_no")
    reports = {
        LINK_VERDICTS_TABLE: totals.selectExpr("*", f"{_STATUS_EXPR} AS status"),
        BROKEN_LINKS_TABLE: violations.select(
            *ForeignKey._fields, "side", "state", "key_values", "child_rows"
        ),
    }
    return workspace.reports.replace_all(reports)[LINK_VERDICTS_TABLE]


def _rename_to_source_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    target_cols = {name.lower() for name in df.columns}
    applied_rules = [
        rule
        for rule in rules
        if not rule.is_empty and rule.target_column.lower() in target_cols
    ]
    rule_counts = Counter(rule.source_column for rule in applied_rules)
    one_to_one_rules = [
        rule for rule in applied_rules if rule_counts[rule.source_column] == 1
    ]
    return df.selectExpr(
        *(
            f"{ident(rule.target_column)} AS {ident(rule.source_column)}"
            for rule in one_to_one_rules
        )
    )
