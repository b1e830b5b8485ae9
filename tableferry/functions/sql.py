"""SQL identifier and literal quoting, plus common expressions shared across reports."""

from collections.abc import Iterable


def ident(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${...} to prevent Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, rounding half up to four decimals; a zero denominator yields 0. Integer arithmetic keeps ties exact."""
    return f"IF({denominator} = 0, 0D, ((({numerator}) * 20000 + {denominator}) DIV (2 * ({denominator}))) / 10000D)"


def evaluate_once(value: str) -> str:
    """Wrap an expensive select expression so that Spark does not inline it into every downstream filter."""
    return f"explode(array({value}))"


def names_where(conditions: dict[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving their order."""
    items = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(CAST(array({items}) AS ARRAY<STRING>))"
