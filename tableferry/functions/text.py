"""SQL expressions for cleaning text and codes, and for converting any value to a string."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tableferry.functions.sql import literal

# The code points with the Unicode White_Space property.
_SPACES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACES))

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; SQL's ``trim`` removes only plain spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_not_blank(text: str) -> str:
    """Check that the text is not null, empty or whitespace-only."""
    return f"coalesce({text} RLIKE '(?U)\\\\S', false)"


def normalize_code(code: str) -> str:
    """Trim and uppercase a code. Invalid and placeholder codes are preserved so that they stay visible."""
    return f"upper(trim({code}))"


def truncate_text(text: str, max_length: int) -> str:
    """Truncate to ``max_length`` code points; Spark's own VARCHAR cast does not truncate."""
    return f"substring({text}, 1, {max_length})"


def decode(code: str, labels: Mapping[str, str | bool], otherwise: str = "NULL") -> str:
    """Map a code to its label by exact match.

    ``otherwise`` is the fallback expression for unmapped and null codes: ``NULL``, the code itself or a constant.
    """
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {otherwise} END" if labels else otherwise


def flag_to_boolean(flag: str, true_value: str = "Y", false_value: str = "N") -> str:
    return decode(flag, {true_value: True, false_value: False})


def replace_full_match(text: str, pattern: str, replacement: str) -> str:
    """Replace text that fully matches ``pattern``, leaving all other text unchanged."""
    anchored = rf"\A(?:{pattern})\z"
    return f"regexp_replace({text}, {literal(anchored)}, {literal(replacement)})"


def as_text(value: str, data_type: DataType, time_separator: str = " ") -> str:
    """Convert a value to a string losslessly: decimals keep their scale, booleans become 1 or 0, and null stays null.

    Timestamps have six fractional digits, or none for whole seconds.
    """
    if isinstance(data_type, BooleanType):
        return f"CAST(CAST({value} AS INT) AS STRING)"
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    if isinstance(data_type, _NESTED_TYPES):
        return f"to_json({value})"
    if isinstance(data_type, DecimalType):
        # Outside ANSI mode, a plain CAST formats small decimals in scientific notation.
        return f"TRY_CAST({value} AS STRING)"
    text = f"CAST({value} AS STRING)"
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        # Avoid date_format: it converts via the session time zone and shifts times that fall in a DST gap.
        text = f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
        return (
            text
            if time_separator == " "
            else f"replace({text}, ' ', {literal(time_separator)})"
        )
    return text


def to_hashable(value: str, data_type: DataType) -> str:
    """Serialize nested values for ``xxhash64``, which rejects maps and ignores nulls inside arrays."""
    return as_text(value, data_type) if isinstance(data_type, _NESTED_TYPES) else value
