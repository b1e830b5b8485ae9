"""Translate a stored rule into Spark SQL, leaving parsing and validation to Spark.

Rules are written by people and models for other SQL dialects, so they contain comments, aliases
and casts such as ``AS DATETIME`` or ``AS VARCHAR(10)``. Only that syntax is rewritten here.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql.types import DataType

from tableferry.errors import UnsupportedSqlError
from tableferry.functions.casts import cast_to_declared_type, to_integer

_QUOTED = r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_SQL_TOKEN = re.compile(rf"{_QUOTED}|--[^\r\n]*|/\*.*?\*/|\w+|.", re.DOTALL)
_SELECT_STATEMENT = re.compile(
    r"SELECT\b(.*?)(?:\bFROM\s+[\w.`]+)?\s*;?", re.DOTALL | re.IGNORECASE
)
_TYPE_NAME = r"`?\w+`?(?:\s+(?:PRECISION|VARYING|INTEGER)\b)?(?:\s*\([\d\s,]*\))?"
_CAST_TYPE = re.compile(
    rf"{_QUOTED}|::\s*({_TYPE_NAME})|\bAS\s+({_TYPE_NAME})\s*\)",
    re.DOTALL | re.IGNORECASE,
)

# Functions that can call into the JVM. Matches inside string literals are harmless.
_UNSAFE_CALLS = re.compile(
    r"(?:reflect|java_method|\bidentifier)[`\s]*(?:\(|/\*|--)", re.IGNORECASE
)

# Integer types that keep their Spark range. All other integer types are treated as 64-bit.
_SPARK_INTEGERS = {"TINYINT", "BYTE", "SMALLINT", "SHORT", "LONG"}
# Shorthand functions for integer casts, which would also wrap around on overflow.
_CAST_FUNCTIONS = {"TINYINT", "SMALLINT", "INT", "BIGINT"}


def strip_comments(rule_sql: str | None) -> str:
    """Remove SQL comments from a rule, preserving comment markers inside quotes."""
    tokens = _SQL_TOKEN.findall(rule_sql or "")
    return "".join(
        " " if token.startswith(("--", "/*")) else token for token in tokens
    ).strip()


def to_spark_sql(
    rule_sql: str,
    column_types: Mapping[str, DataType],
    normalize_sql: Callable[[str], str],
) -> str:
    """Translate a rule into one Spark expression in which every form of cast returns null on invalid input.

    ``normalize_sql`` round-trips an expression through Spark's parser.
    """
    sql = strip_comments(rule_sql)
    if select_match := _SELECT_STATEMENT.fullmatch(sql):
        sql = select_match[1]
    sql = _require_safe_sql(
        _normalize_casts(_strip_alias(_require_safe_sql(sql)), normalize_sql)
    )

    stack: list[list[str]] = [[]]
    for token in _SQL_TOKEN.findall(sql):
        if token == "(":
            stack.append([])
        elif token == ")" and len(stack) > 1:
            inner = stack.pop()
            _close_parenthesis(stack[-1], inner, column_types)
        else:
            stack[-1].append(token)
    if len(stack) > 1:
        raise UnsupportedSqlError("a parenthesis is never closed")
    return "".join(stack[0]).strip()


def _strip_string_literals(sql: str) -> str:
    return "".join(token for token in _SQL_TOKEN.findall(sql) if token[-1] not in "'\"")


def _require_safe_sql(sql: str) -> str:
    if "${" in sql or _UNSAFE_CALLS.search(_strip_string_literals(sql)):
        raise UnsupportedSqlError("a rule may not call into the JVM or read settings")
    return sql


def _strip_alias(sql: str) -> str:
    tokens = [match for match in _SQL_TOKEN.finditer(sql) if not match[0].isspace()]
    return (
        sql[: tokens[-2].start()]
        if len(tokens) > 2 and tokens[-2][0].upper() == "AS"
        else sql
    )


def _normalize_casts(sql: str, normalize_sql: Callable[[str], str]) -> str:
    """Rewrite ``x::T`` as ``CAST(x AS T)`` via Spark, using placeholders because it may not support the types."""
    if "::" not in _strip_string_literals(sql):
        return sql
    if "->" in _strip_string_literals(sql):
        raise UnsupportedSqlError(
            "beside a lambda, a cast with :: cannot be made safe; write CAST(... AS ...)"
        )
    declared_types = []

    def to_placeholder(match: re.Match) -> str:
        if not match.lastindex:
            return match[0]
        declared_types.append(match[match.lastindex])
        return f"{'::VOID' if match[1] else 'AS VOID)'}[{len(declared_types) - 1}]"

    normalized = normalize_sql(_CAST_TYPE.sub(to_placeholder, sql))
    return re.sub(
        r"AS VOID\)\[(\d+)\]",
        lambda match: f"AS {declared_types[int(match[1])]})",
        normalized,
    )


def _close_parenthesis(
    outer: list[str], inner: list[str], column_types: Mapping[str, DataType]
) -> None:
    """Append a parenthesized group to the enclosing token list, rewriting it if it is part of a cast."""
    while outer and outer[-1].isspace():
        outer.pop()
    (value, declared_type), function_name = _split_at_as(inner), (
        outer[-1].strip("`").upper() if outer else None
    )
    # After AS, the parentheses hold a display width, as in INT(11).
    if (
        function_name in _CAST_FUNCTIONS
        and not declared_type
        and not _split_at_as(outer)[1]
    ):
        declared_type = function_name
    elif not (declared_type and function_name in ("CAST", "TRY_CAST")):
        outer.append(f"({''.join(inner)})")
        return
    source_type = column_types.get(value.strip("`"))
    if declared_type.upper() in _SPARK_INTEGERS:
        outer[-1] = to_integer(value, source_type, declared_type)
    else:
        outer[-1] = cast_to_declared_type(value, declared_type, source_type)


def _split_at_as(tokens: list[str]) -> tuple[str, str]:
    as_index = next(
        (i for i, token in enumerate(tokens) if token.upper() == "AS"), len(tokens)
    )
    return "".join(tokens[:as_index]).strip(), "".join(tokens[as_index + 1 :]).strip()
