"""PII and PHI detection patterns. They deliberately favor false positives, since missing a column is costlier."""

from tableferry.functions.sql import literal, names_where

# Patterns matched against column names. All matching categories are reported.
NAME_PATTERNS = {
    "person_name": r"nm$|^name$|full_?name",
    "date_of_birth": r"\bdob\b|date_of_birth|birth_?dt",
    "ssn": r"\bssn\b|social_?security",
    "email": r"e[-_]?mail",
    "phone": r"phone|tel_?num|mobile",
    "address": r"\baddr\b|street|\bzip\b|postal",
    "medical_record_number": r"\bmrn\b|medical_record",
    "provider_identifier": r"(^|_)npi(_|$)",
    "diagnosis_phi": r"^dx_|diagnos",
    "service_date_phi": r"admit_?dt|discharge_?dt|enc_?dt",
}

# Patterns matched against values. The first match wins, and dates are not flagged.
VALUE_PATTERNS = (
    (None, r"^\d{4}-\d{2}-\d{2}"),
    ("email", r"^[^@\s]+@[^@\s]+\.[a-z]{2,}$"),
    ("ssn", r"^\d{3}-\d{2}-\d{4}$"),
    ("phone", r"^\+?\d{0,3}[-.\s]?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}$"),
)


def _contains_pattern(text: str, pattern: str) -> str:
    """Match case-insensitively, with Unicode character classes and line feed as the only line terminator."""
    return f"{text} RLIKE {literal('(?iUd)' + pattern)}"


def classify_column_name(name: str) -> str:
    return names_where(
        {
            category: _contains_pattern(name, pattern)
            for category, pattern in NAME_PATTERNS.items()
        }
    )


def classify_value(stripped_value: str) -> str:
    cases = (
        f"WHEN {_contains_pattern(stripped_value, pattern)} THEN {literal(category)}"
        for category, pattern in VALUE_PATTERNS
    )
    return f"CASE {' '.join(cases)} END"
