"""Dry-run proposed rules on full tables to preview their effect before approval."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import JOB_ERRORS
from tableferry.frames import Tables, aggregate, local_frame, get_spark_session
from tableferry.functions.sql import ident
from tableferry.operators.formats import sample_formats
from tableferry.operators.profile import COLUMN_KEY, column_statistics
from tableferry.operators.rules import Projection, Rule, check_rules
from tableferry.session import checkpoint


def preview_rules(tables: Tables, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Count the values each rule would nullify, the nulls it would fill, and the distinct values before and after.

    All rules for a table share one scan, whether or not they have a target yet. A rule that cannot be
    evaluated is reported with ``is_usable`` false. Rules whose source column is missing are skipped.
    """
    return _run_with_valid_rules(tables, rules, _build_preview)


def nulled_formats(tables: Tables, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Return the ``sample_formats`` of the values that each rule would nullify, to help fix the rule.

    A rule that nullifies nothing, or cannot be evaluated, produces no rows.
    """
    return _run_with_valid_rules(tables, rules, _build_nulled_formats)


def _run_with_valid_rules(
    tables: Tables,
    rules: Mapping[str, Sequence[Rule]],
    build_report: Callable[..., DataFrame],
) -> DataFrame:
    """Build a report. If the job fails, retry once without the rules that fail on the data."""
    rules = {
        table: [
            rule for rule in rules[table] if rule.source_column in tables[table].columns
        ]
        for table in rules
    }
    projections = {
        table: check_rules(
            table,
            tables[table],
            (replace(rule, target_column="trial") for rule in table_rules),
        )
        for table, table_rules in rules.items()
    }
    try:
        return checkpoint(build_report(tables, rules, projections))
    except JOB_ERRORS:
        valid_projections = {
            table: projection.without(projection.failures_on(tables[table]))
            for table, projection in projections.items()
        }
        return build_report(tables, rules, valid_projections)


def _evaluate_projection(source_df: DataFrame, projection: Projection) -> DataFrame:
    """Apply the projection, returning ``source_N`` and ``result_N`` columns for the rule at each index N."""
    source_cols = [
        F.expr(f"{ident(rule.source_column)} AS source_{n}")
        for n, rule in enumerate(projection.rules)
    ]
    return projection.apply(
        source_df, [f"result_{n}" for n in range(len(source_cols))], source_cols
    )


def _build_nulled_formats(
    tables: Tables,
    rules: Mapping[str, Sequence[Rule]],
    projections: Mapping[str, Projection],
) -> DataFrame:
    nulled_tables = {table: df.select() for table, df in tables.items()}
    rule_rows = []
    for table in rules:
        if valid_rules := projections[table].rules:
            nulled_exprs = (
                f"IF(result_{n} IS NULL, source_{n}, NULL) AS lost_{n}"
                for n in range(len(valid_rules))
            )
            nulled_tables[table] = _evaluate_projection(
                tables[table], projections[table]
            ).selectExpr(*nulled_exprs)
            rule_rows += [
                (table, f"lost_{n}", rule.prompt_id, table, rule.source_column)
                for n, rule in enumerate(valid_rules)
            ]
    schema = "table_name STRING, column_name STRING, prompt_id STRING, source_table STRING, source_column STRING"
    return (
        local_frame(get_spark_session(tables), rule_rows, schema)
        .join(sample_formats(nulled_tables), COLUMN_KEY)
        .drop(*COLUMN_KEY)
    )


def _build_preview(
    tables: Tables,
    rules: Mapping[str, Sequence[Rule]],
    projections: Mapping[str, Projection],
) -> DataFrame:
    """Profile each rule's source, result and nullified rows as three columns of one wide table."""
    preview_tables, rule_rows = {}, []
    for table, projection in projections.items():
        rule_rows += [
            (rule.prompt_id, table, rule.source_column, None, None)
            for rule in rules[table]
        ]
        if not projection.rules:
            continue
        rule_indices = range(len(projection.rules))
        nulled_exprs = (
            f"IF(source_{n} IS NOT NULL AND result_{n} IS NULL, NULL, 0L) AS nulled_{n}"
            for n in rule_indices
        )
        preview_tables[table] = _evaluate_projection(
            tables[table], projection
        ).selectExpr("*", *nulled_exprs)
        rule_rows += [
            (rule.prompt_id, table, rule.source_column, role, f"{role}_{n}")
            for n, rule in zip(rule_indices, projection.rules)
            for role in ("source", "result", "nulled")
        ]

    spark = get_spark_session(tables)
    schema = "prompt_id STRING, table_name STRING, source_column STRING, role STRING, column_name STRING"
    stats_df = local_frame(spark, rule_rows, schema)
    if preview_tables:
        stats_df = stats_df.join(column_statistics(preview_tables), COLUMN_KEY, "left")
    else:
        stats_df = stats_df.selectExpr(
            "*",
            "CAST(NULL AS BIGINT) AS null_count",
            "CAST(NULL AS BIGINT) AS cardinality",
        )

    def metric_expr(role: str, metric: str = "null_count") -> str:
        return f"max(IF(role = '{role}', {metric}, NULL))"

    return aggregate(
        stats_df,
        ["prompt_id", "table_name AS source_table", "source_column"],
        "count(role) > 0 AS is_usable",
        f"{metric_expr('nulled')} AS nulled_rows",
        f"{metric_expr('source')} + {metric_expr('nulled')} - {metric_expr('result')} AS filled_rows",
        f"{metric_expr('source', 'cardinality')} AS source_distinct",
        f"{metric_expr('result', 'cardinality')} AS result_distinct",
    )
