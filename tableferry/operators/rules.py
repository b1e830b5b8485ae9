"""Apply transformation rules: one SQL expression per target column, one output row per input row."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from operator import itemgetter

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, TimestampType

from tableferry.errors import JOB_ERRORS, RuleError, UnsupportedSqlError
from tableferry.functions.dialect import to_spark_sql, strip_comments
from tableferry.operators.review import PROPOSAL_ORDER
from tableferry.operators.rule_session import RuleSession
from tableferry.session import run_concurrently

_STORAGE_TYPE_CASTS = {NullType(): "string", TimestampType(): "timestamp_ntz"}


@dataclass(frozen=True)
class Rule:
    source_column: str
    target_column: str | None
    logic: str | None
    prompt_id: str | None = None

    @property
    def is_empty(self) -> bool:
        return not self.target_column or not strip_comments(self.logic)

    def __str__(self) -> str:
        return f"rule {self.prompt_id + ' ' if self.prompt_id else ''}({self.source_column} -> {self.target_column})"


@dataclass(frozen=True)
class RuleSet:
    """One database's rules, keyed by source table. The database can be loaded only if there are no violations."""

    tables: Mapping[str, Sequence[Rule]]
    violations: int = 0


def collect_rules(
    stored: DataFrame, db_name: str, tables: Iterable[str]
) -> dict[str, list[Rule]]:
    """Collect the given tables' rules to the driver, in order, from compiled rules, mappings or proposals.

    There is roughly one rule per column. The rules become the select lists of the load.
    """
    logic_col, sort_cols = (
        ("logic", ["rule_no"])
        if "logic" in stored.columns
        else ("transformation_rule", PROPOSAL_ORDER)
    )
    rules_df = stored.filter(
        (F.col("db_name") == db_name) & F.col("source_table").isin(list(tables))
    )
    rows = rules_df.selectExpr(
        "source_table",
        "source_column",
        "target_column",
        logic_col,
        "prompt_id",
        *sort_cols,
    ).collect()
    rules_by_table: dict[str, list[Rule]] = {}
    for row in sorted(rows, key=itemgetter(*sort_cols)):
        rule = Rule(row.source_column, row.target_column, row[logic_col], row.prompt_id)
        rules_by_table.setdefault(row.source_table, []).append(rule)
    return rules_by_table


def collect_rule_set(
    compiled_rules: DataFrame, db_name: str, tables: Iterable[str]
) -> RuleSet:
    """Collect the given tables' compiled rules and count the violations across their whole database."""
    violations = compiled_rules.filter(F.col("db_name") == db_name).filter(
        "is_violation"
    )
    jobs = partial(collect_rules, compiled_rules, db_name, tables), violations.count
    return RuleSet(*run_concurrently(compiled_rules.sparkSession, jobs))


@dataclass(frozen=True)
class Projection:
    """A table's rules, validated against its schema. Applying them is a single select, without a shuffle."""

    table: str
    rules: Sequence[Rule]
    values: Sequence[Column]
    skipped: Sequence[Rule]
    refused: Mapping[Rule, str]
    session: RuleSession

    @property
    def column_pairs(self) -> list[tuple[str, str]]:
        return [(rule.source_column, rule.target_column) for rule in self.rules]

    @property
    def digest(self) -> str:
        """A hash of the rules that changes whenever a target column name or an expression changes."""
        definitions = [
            (rule.target_column, strip_comments(rule.logic)) for rule in self.rules
        ]
        return sha256(repr(definitions).encode()).hexdigest()

    def apply(
        self,
        source: DataFrame,
        aliases: Iterable[str] | None = None,
        keep: Sequence[Column] = (),
    ) -> DataFrame:
        """Select the ``keep`` columns, then the target columns in rule order, renamed to ``aliases`` if given."""
        aliases = aliases or (rule.target_column for rule in self.rules)
        return self._select(
            source,
            *keep,
            *(expr.alias(name) for expr, name in zip(self.values, aliases)),
        )

    def without(self, failures: Mapping[Rule, str]) -> "Projection":
        """Return a copy of this projection with the failed rules moved to ``refused``."""
        valid_indices = [i for i, rule in enumerate(self.rules) if rule not in failures]
        rules = [self.rules[i] for i in valid_indices]
        exprs = [self.values[i] for i in valid_indices]
        return replace(
            self, rules=rules, values=exprs, refused={**self.refused, **failures}
        )

    def problems(self, allow_repeated_targets: bool = False) -> list[str]:
        reasons = dict(self.refused)
        if not allow_repeated_targets:
            counts = Counter(rule.target_column.lower() for rule in self.rules)
            reasons |= {
                rule: "its target is repeated"
                for rule in self.rules
                if counts[rule.target_column.lower()] > 1
            }
        return [f"{self.table}: {rule}: {reason}" for rule, reason in reasons.items()]

    def failures_on(self, source: DataFrame) -> dict[Rule, str]:
        """Evaluate each rule separately and return those that fail on the data. Raises if reading the source fails."""

        def get_failure_reason(expr: Column) -> str | None:
            try:
                _force_evaluation(self._select(source, expr.alias("value")))
            except JOB_ERRORS as error:
                # Omit the error message: it quotes the offending value, which may be PII.
                condition = (
                    error.getCondition()
                    if isinstance(error, PySparkException)
                    else None
                )
                return f"it fails on some rows ({condition or 'unclassified error'})"
            return None

        _force_evaluation(source)
        reasons = run_concurrently(
            source.sparkSession,
            (partial(get_failure_reason, expr) for expr in self.values),
        )
        return {rule: reason for rule, reason in zip(self.rules, reasons) if reason}

    @contextmanager
    def naming_failures(self, source: DataFrame) -> Iterator[None]:
        """Convert a Spark job failure into a ``RuleError`` listing the failing rules, or re-raise if no rule fails."""
        try:
            yield
        except JOB_ERRORS:
            if failures := self.failures_on(source):
                raise RuleError(
                    [
                        f"{self.table}: {rule}: {reason}"
                        for rule, reason in failures.items()
                    ]
                ) from None
            raise

    def _select(self, source: DataFrame, *columns: Column) -> DataFrame:
        return self.session.transform(
            source, lambda df: df.alias(self.table).select(*columns)
        )


def _force_evaluation(df: DataFrame) -> None:
    df.write.save(format="noop", mode="append")


def check_rules(table: str, source: DataFrame, rules: Iterable[Rule]) -> Projection:
    """Classify rules as valid, empty or rejected by having Spark analyse them. No data is read."""
    rules = list(rules)
    skipped = [rule for rule in rules if rule.is_empty]
    candidates = [rule for rule in rules if not rule.is_empty]
    source, session = source.alias(table), RuleSession(source.sparkSession)
    try:
        return Projection(
            table,
            candidates,
            _resolve_rules(source, candidates, session),
            skipped,
            {},
            session,
        )
    except (PySparkException, UnsupportedSqlError):
        valid_rules, exprs, rejected_rules = [], [], {}
        for rule in candidates:
            try:
                exprs += _resolve_rules(source, [rule], session)
                valid_rules.append(rule)
            except (PySparkException, UnsupportedSqlError) as error:
                rejected_rules[rule] = str(error).strip().splitlines()[0]
        return Projection(table, valid_rules, exprs, skipped, rejected_rules, session)


def _resolve_rules(
    source: DataFrame, rules: Sequence[Rule], session: RuleSession
) -> list[Column]:
    column_types = {field.name: field.dataType for field in source.schema}
    exprs = [
        F.expr(to_spark_sql(rule.logic, column_types, session.respell))
        for rule in rules
    ]

    def validate_and_select(df: DataFrame) -> DataFrame:
        # Inside a filter's lambda, Spark rejects aggregates, windows, generators, subqueries and lateral aliases.
        df.filter(F.exists(F.expr("array(0)"), lambda _: F.struct(*exprs).isNull()))
        return df.select(*exprs)

    output_schema = session.transform(source, validate_and_select).schema
    if len(output_schema) != len(exprs):
        raise UnsupportedSqlError("it gives more than one value per row")
    return [
        (
            expr.cast(_STORAGE_TYPE_CASTS[field.dataType])
            if field.dataType in _STORAGE_TYPE_CASTS
            else expr
        )
        for expr, field in zip(exprs, output_schema)
    ]


def bind_rules(
    table: str,
    source: DataFrame,
    rules: Iterable[Rule],
    allow_repeated_targets: bool = False,
) -> Projection:
    """Like ``check_rules``, but raise a ``RuleError`` listing every rejected rule."""
    projection = check_rules(table, source, rules)
    if problems := projection.problems(allow_repeated_targets):
        raise RuleError(problems)
    return projection


def apply_rules(
    source: DataFrame, rules: Iterable[Rule], table: str = "source"
) -> DataFrame:
    """Transform a batch or streaming DataFrame. Columns without a rule are dropped, and empty rules are skipped."""
    return bind_rules(table, source, rules).apply(source)
