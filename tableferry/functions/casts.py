"""Type mappings for other SQL dialects, and safe casts that return null on failure."""

import re

from pyspark.sql.types import (
    BinaryType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from tableferry.errors import UnsupportedSqlError
from tableferry.functions.sql import literal
from tableferry.functions.text import as_text, truncate_text

# Supported target types, and the subset that retains a length or precision.
TARGET_TYPES = "BINARY CHAR DATE DATETIME DECIMAL DOUBLE FLOAT JSON NCHAR REAL SIGNED TIME UNSIGNED YEAR".split()
SIZED_TYPES = "BINARY CHAR DATETIME DECIMAL FLOAT NCHAR TIME".split()

# All other type names map to the target type of the first matching pattern.
TYPE_FAMILIES = (
    (r"^SIGNED INTEGER$", "SIGNED"),
    (r"^UNSIGNED INTEGER$", "UNSIGNED"),
    (r"^NVARCHAR2?$", "NCHAR"),
    (r"^(MULTI)?LINESTRING$", None),
    (r"^(TINY|SMALL|MEDIUM|BIG)?INT(EGER)?[0-9]*$", "SIGNED"),
    (r"^(TIMESTAMP|DATETIME|SMALLDATETIME)", "DATETIME"),
    (r"DECIMAL|NUMERIC|NUMBER|MONEY", "DECIMAL"),
    (r"FLOAT|DOUBLE|REAL", "DOUBLE"),
    (r"CHAR|TEXT|STRING|CLOB", "CHAR"),
    (r"^(BOOL|BIT)", "UNSIGNED"),
    (r"BLOB|BINARY|BYTEA", "BINARY"),
    (r"JSON", "JSON"),
)

# Types with no well-defined conversion.
UNSUPPORTED_TYPES = (
    r"GEOMETRY|GEOGRAPHY|GEOMETRYCOLLECTION|(MULTI)?(POINT|LINESTRING|POLYGON)"
    r"|VARIANT|OBJECT|ARRAY|STRUCT|MAP|INTERVAL|XML|UUID|ENUM|SET|HSTORE|VECTOR"
)

_PARENTHESES = r"(?s)\(.*\)"
_SIZE = r"\(\s*([0-9]+(?:\s*,\s*[0-9]+)?)\s*\)"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def normalize_type_name(declared_type: str) -> str:
    """Normalize a column of declared types by uppercasing and removing size parameters and extra whitespace."""
    return f"upper(trim(regexp_replace(regexp_replace({declared_type}, {literal(_PARENTHESES)}, ''), '(?U)\\\\s+', ' ')))"


def target_type(type_name: str) -> str:
    """Map a column of normalized type names to target types, or null where manual review is required."""
    when_clauses = " ".join(
        f"WHEN {type_name} RLIKE {literal(pattern)} THEN {literal(target)}"
        for pattern, target in TYPE_FAMILIES
    )
    return f"CASE WHEN {type_name} IN ({', '.join(map(literal, TARGET_TYPES))}) THEN {type_name} {when_clauses} END"


def type_size(declared_type: str, resolved_type: str) -> str:
    """Extract the length or ``precision,scale`` from a column of declared types, if the target type retains one."""
    size = f"regexp_replace(regexp_extract({declared_type}, {literal('(?U)' + _SIZE)}, 1), '[^0-9,]', '')"
    return f"IF({resolved_type} IN ({', '.join(map(literal, SIZED_TYPES))}), nullif({size}, ''), NULL)"


def resolve_type(declared_type: str) -> tuple[str, list[int]]:
    """Return the target type and size of a declared type. Raise ``UnsupportedSqlError`` if it has no safe equivalent."""
    type_name = " ".join(re.sub(_PARENTHESES, "", declared_type).upper().split())
    family = next(
        (target for pattern, target in TYPE_FAMILIES if re.search(pattern, type_name)),
        None,
    )
    resolved_type = type_name if type_name in TARGET_TYPES else family
    if resolved_type is None or re.match(rf"({UNSUPPORTED_TYPES})\b", type_name):
        raise UnsupportedSqlError(
            f"type {declared_type.strip()} has no safe equivalent"
        )
    size_match = (
        re.search(_SIZE, declared_type) if resolved_type in SIZED_TYPES else None
    )
    return resolved_type, (
        [int(number) for number in size_match[1].split(",")] if size_match else []
    )


def to_integer(
    value: str, source_type: DataType | None = None, integer_type: str = "BIGINT"
) -> str:
    """Round to the nearest integer, with ties away from zero. A plain cast would truncate."""
    if not isinstance(source_type, IntegralType):
        value = f"TRY_CAST({value} AS DECIMAL(38, 0))"
    return f"TRY_CAST({value} AS {integer_type})"


def cast_to_declared_type(
    value: str, declared_type: str, source_type: DataType | None = None
) -> str:
    """Cast ``value`` to the Spark equivalent of another dialect's ``declared_type``, or null if the cast fails."""
    resolved_type, size = resolve_type(declared_type)
    type_name = declared_type.strip().upper()
    text = (
        as_text(value, source_type) if source_type else f"TRY_CAST({value} AS STRING)"
    )
    match resolved_type:
        case "SIGNED":
            return to_integer(value, source_type)
        case "UNSIGNED" if type_name.startswith(("BOOL", "BIT")):
            return f"TRY_CAST({value} AS BOOLEAN)"
        case "UNSIGNED":
            decimal_expr = f"TRY_CAST({value} AS DECIMAL(20, 0))"
            return f"IF({decimal_expr} >= 0, {decimal_expr}, NULL)"
        case "DECIMAL":
            precision, scale = (
                [*size, 0][:2] if size else (19, 4) if "MONEY" in type_name else (10, 0)
            )
            if not scale <= precision <= 38:
                raise UnsupportedSqlError(
                    f"type {declared_type.strip()} needs more digits than a Spark decimal has"
                )
            if isinstance(source_type, FractionalType):
                # TRY_CAST throws and catches an exception for every overflow, which costs far more than the cast.
                value = f"IF(abs({value}) <= 1E{precision - scale}, {value}, NULL)"
            return f"TRY_CAST({value} AS DECIMAL({precision}, {scale}))"
        case "FLOAT" if not size or size[0] <= 24:
            return f"TRY_CAST({value} AS FLOAT)"
        case "FLOAT" | "DOUBLE" | "REAL":
            return f"TRY_CAST({value} AS DOUBLE)"
        case "CHAR" | "NCHAR":
            return truncate_text(text, size[0]) if size else text
        case "BINARY":
            binary_expr = f"CAST({value if isinstance(source_type, BinaryType) else text} AS BINARY)"
            return truncate_text(binary_expr, size[0]) if size else binary_expr
        case "DATE":
            return f"TRY_CAST({value} AS DATE)"
        case "DATETIME":
            return f"TRY_CAST({value} AS TIMESTAMP_NTZ)"
        case "TIME":
            time_pattern = literal(r"(^-)?[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
            return f"TRY_CAST(regexp_substr({text}, {time_pattern}) AS INTERVAL HOUR TO SECOND)"
        case "YEAR":
            return (
                f"TRY_CAST(regexp_substr({text}, '^[0-9]{{4}}(?![0-9])') AS SMALLINT)"
            )
        case _:
            return f"to_json(try_parse_json({text}))"


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def parse_integer(text: str) -> str:
    """Parse ASCII digits with an optional sign and fractional part as a 64-bit integer. Exponents are not supported."""
    is_integer = _full_match(text, r"[+-]?[0-9]+")
    is_decimal = _full_match(text, r"[+-]?[0-9]+\.[0-9]+")
    return f"CASE WHEN {is_integer} THEN TRY_CAST({text} AS BIGINT) WHEN {is_decimal} THEN {to_integer(text)} END"


def parse_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format. Day-first dates are ambiguous, so they return null."""
    return f"IF({_full_match(text, _ISO_DATE)}, TRY_CAST({text} AS DATE), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp without a time zone, or epoch nanoseconds as written by bulk loaders."""
    is_iso = _full_match(text, f"{_ISO_DATE}[T ]{_ISO_TIME}")
    is_epoch_nanos = _full_match(text, "1[0-9]{18}")
    from_epoch = f"timestampadd(MICROSECOND, TRY_CAST({text} AS BIGINT) DIV 1000, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({text} AS TIMESTAMP_NTZ) WHEN {is_epoch_nanos} THEN {from_epoch} END"


def parse_as_declared_type(text: str, declared_type: str) -> str:
    """Parse exported text as ``declared_type``, or null if the conversion fails or is lossy. Text types are unchanged."""
    resolved_type, _ = resolve_type(declared_type)
    cast_expr = cast_to_declared_type(text, declared_type, StringType())
    date_pattern = r" *[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
    match resolved_type:
        case "CHAR" | "NCHAR" | "JSON":
            return text
        case "BINARY":
            return f"try_to_binary({text}, 'hex')"
        case "SIGNED":
            return f"coalesce(TRY_CAST({text} AS BIGINT), TRY_CAST(regexp_replace({text}, '[.]0* *$', '') AS BIGINT))"
        case "DECIMAL" | "UNSIGNED":
            return f"IF(double({cast_expr}) != TRY_CAST({text} AS DOUBLE), NULL, {cast_expr})"
        case "DATE":
            return f"IF({_full_match(text, date_pattern + '([T ][0:.]+)? *')}, {cast_expr}, NULL)"
        case "DATETIME":
            return f"IF({_full_match(text, date_pattern + '([T ][0-9:]+([.][0-9]{1,6}0*)?)? *')}, {cast_expr}, NULL)"
        case _:
            return cast_expr
