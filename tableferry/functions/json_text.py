"""SQL expressions for strict JSON parsing and for the canonical JSON serialization used in audit hashes.

``to_json`` cannot produce the canonical form: it drops nulls, leaves non-ASCII text unescaped and writes
small numbers in scientific notation.
"""

from collections.abc import Iterable, Mapping

from tableferry.functions.sql import ident, literal

# JSON's two-character escapes. The backslash must come first to avoid double escaping.
_SHORT_ESCAPES = {
    "\\": "\\\\",
    '"': '\\"',
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
    "\b": "\\b",
    "\f": "\\f",
}
_NEEDS_NO_ESCAPES = r"\A[ !#-\[\]-~]*+\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def json_string(text: str) -> str:
    """Serialize text as a quoted, ASCII-only JSON string, or ``null``. Most text needs only quoting, not escaping."""
    escaped = text
    for character, escape in _SHORT_ESCAPES.items():
        escaped = f"replace({escaped}, {literal(character)}, {literal(escape)})"
    runs = f"regexp_extract_all({escaped}, '[ -~]+|[^ -~]+', 0)"
    unicode_escapes = (
        "regexp_replace(lower(hex(encode(run, 'UTF-16BE'))), '(....)', "
        + literal(r"\\u$1")
        + ")"
    )
    escaped = f"array_join(transform({runs}, run -> IF(ascii(run) BETWEEN 32 AND 126, run, {unicode_escapes})), '')"
    return f"""coalesce(concat('"', IF({text} RLIKE {literal(_NEEDS_NO_ESCAPES)}, {text}, {escaped}), '"'), 'null')"""


def format_plain_decimal(number: str) -> str:
    """Format a double in its shortest decimal form, with no exponent and at least one fractional digit."""
    text = f"CAST({number} AS STRING)"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    exponent = f"CAST(substring_index({text}, 'E', -1) AS INT)"
    small = f"concat('0.', repeat('0', -{exponent} - 1), {digits})"
    fraction = f"coalesce(nullif(substring({digits}, {exponent} + 2), ''), '0')"
    large = f"concat(rpad({digits}, {exponent} + 1, '0'), '.', {fraction})"
    expanded = (
        f"concat(IF({number} < 0, '-', ''), IF({exponent} < 0, {small}, {large}))"
    )
    return f"IF(contains({text}, 'E'), {expanded}, {text})"


def json_object(members: Mapping[str, str]) -> str:
    """Build a JSON object with sorted keys from already serialized member values."""
    pairs = (
        f"concat({literal(f'"{key}": ')}, coalesce({members[key]}, 'null'))"
        for key in sorted(members)
    )
    return f"concat('{{', concat_ws(', ', {', '.join(pairs)}), '}}')"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one well-formed JSON object.

    Spark's parsers stop after the first value and tolerate truncated input. The text is therefore parsed as
    the first element of an array, followed by a sentinel that is only reached after a single complete value.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    wrapped = f"""concat('[', {text}, ',{{"__end__":"', {sentinel}, '"}}]')"""
    items = f"from_json({wrapped}, 'ARRAY<STRUCT<__end__: STRING>>', {_STRICT_JSON_OPTIONS})"
    is_expected_item = f"IF(position = 0, item IS NOT NULL, item.__end__ = {sentinel})"
    return f"(transform({items}, (item, position) -> {is_expected_item}) <=> array(true, true))"


def json_members(text: str, names: Iterable[str]) -> str:
    """Parse the named top-level members into a struct of variants, or null if the text is not one JSON object."""
    schema = ", ".join(f"{ident(name)} VARIANT" for name in names)
    return f"IF({is_json_object(text)}, from_json({text}, {literal(schema)}), NULL)"


def string_member(member: str) -> str:
    """Extract the variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({member}) = 'STRING', TRY_CAST({member} AS STRING), NULL)"


def number_member(member: str) -> str:
    """Extract the variant's value as a double if it is a JSON number, otherwise null."""
    is_number = f"schema_of_variant({member}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, TRY_CAST({member} AS DOUBLE), NULL)"
