"""Strict, error-free parsing of landed transaction text.

Raw files carry every business column as text.  Spark 4 runs with ANSI mode,
where a plain ``cast`` of bad text raises; these helpers never raise.  They
first check the text against the exact accepted shape with a regular
expression and only then convert, so malformed values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes.  A plain decimal number may be surrounded by white space.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(?:\.[0-9]+)?\s*$"
NAN_TEXT = r"^\s*NaN\s*$"
# White space trimmed around numbers (the characters of the regex class \s).
SPACE_CHARS = " \t\n\r\f\u000b"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount_text(c: Column | str) -> Column:
    """Text to double: a plain decimal number, or ``NaN``; anything else NULL.

    One pattern check per value; the conversion itself is Spark's cast of
    the trimmed text.
    """
    c = _col(c)
    trimmed = F.trim(c, F.lit(SPACE_CHARS))
    return (
        F.when(c.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
        .when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_label_text(c: Column | str) -> Column:
    """Fraud label text to int: parsed like an amount, truncated toward zero."""
    return parse_amount_text(c).try_cast("int")


def parse_timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' naming a real time, read as UTC wall-clock time.

    The instant does not depend on the session time zone.  Any other text,
    including a valid time in another layout, gives NULL.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    matches = c.rlike(TIMESTAMP_TEXT)
    return F.when(
        matches & (part(18, 2) < 60),
        F.try_make_timestamp(
            part(1, 4),
            part(6, 2),
            part(9, 2),
            part(12, 2),
            part(15, 2),
            part(18, 2),
            timezone=F.lit("UTC"),
        ),
    )


def parse_date_text(c: Column | str) -> Column:
    """'YYYY-MM-DD' naming a real calendar date; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))
