from datetime import date

import pytest
from tableferry.functions.casts import parse_as_declared_type
from tableferry.sources.exports import EXPORT_FORMATS

parametrize_export_formats = pytest.mark.parametrize("file_format", EXPORT_FORMATS)


@pytest.mark.parametrize(
    "declared, fitting, unfitting",
    [
        ("INT", ["7", " -7 ", "7.00"], ["7.5", "seven", "9223372036854775808"]),
        ("DECIMAL(4,2)", ["12.340", "1e1"], ["12.345", "123.4"]),
        (
            "DATE",
            ["2024-02-29", "2024-02-29 00:00:00"],
            ["2023-02-29", "2024", "2024-02-29 08:00:00", "29/02/2024"],
        ),
        (
            "TIMESTAMP",
            ["2024-02-29", "2024-02-29T08:00"],
            ["2024-02-29 08:00:00+02:00", "2024-02-29 8:0:0.1234567"],
        ),
    ],
)
def test_parse_as_declared_type_accepts_only_lossless_casts(
    evaluate, declared, fitting, unfitting
):
    is_valid = evaluate(
        f"{parse_as_declared_type('x', declared)} IS NOT NULL", fitting + unfitting
    )
    assert is_valid == [True] * len(fitting) + [False] * len(unfitting)
