"""Parse manually entered text into dates, amounts and ids.

Spark's casts are more lenient than the billing system (``1e4``, ``2024-3``, tabs), so each value is
validated with a regex before casting. Surrounding spaces are trimmed, and invalid values become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim, when

# The billing system's defaults for blank strings.
BLANK_DATE = "1900-01-01"
BLANK_ID = 0


def parse_timestamp(text: Column, date_formats: Sequence[tuple[str, str]]) -> Column:
    """Parse a date with an optional time using ``date_formats`` (see ``config``). Blanks become 1900-01-01."""
    trimmed = trim(text)
    iso = when(trimmed == "", BLANK_DATE)
    for pattern, replacement in date_formats:
        iso = iso.when(
            trimmed.rlike(_anchor_pattern(pattern)),
            regexp_replace(trimmed, _anchor_pattern(pattern), replacement),
        )
    return iso.try_cast("timestamp_ntz")


def normalize_decimal_separator(text: Column) -> Column:
    """Replace decimal commas with decimal points."""
    return replace(text, lit(","), lit("."))


def parse_amount(text: Column) -> Column:
    """Parse a signed amount with a decimal comma or point and up to ten integer digits, rounding to cents."""
    number = normalize_decimal_separator(trim(text))
    return when(
        number.rlike(_anchor_pattern(r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)")), number
    ).try_cast("decimal(12,2)")


def parse_id(text: Column) -> Column:
    """Parse a signed 64-bit integer. Blanks become 0."""
    trimmed = trim(text)
    return when(trimmed == "", BLANK_ID).when(
        trimmed.rlike(_anchor_pattern(r"[+-]?\d++")), trimmed.try_cast("long")
    )


def _anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, ``\\z`` does not match before a trailing newline."""
    return rf"\A{pattern}\z"
