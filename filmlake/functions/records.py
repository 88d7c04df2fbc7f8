"""Column expressions over raw movie lines: splitting, field access and field checks.

All checks are built-in Spark expressions (regular expressions run in the JVM,
``try_*`` casts that return null instead of failing under ANSI mode), so they
stay inside whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \A and \z anchor the whole text, so a trailing newline never passes.
DIGITS_RE = r"\A[0-9]+\z"
DECIMAL_RE = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
MDY_DATE_RE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary payload to text, byte for byte; null stays null."""
    return as_column(value).cast("string")


def split_fields(line: Column | str, delimiter: str = "\t") -> Column:
    """Split on every delimiter, keeping empty fields (n delimiters give n+1 fields)."""
    return F.split(as_column(line), _regex_literal(delimiter), -1)


def field(fields: Column | str, position: int) -> Column:
    """Zero-based field access that yields null instead of failing when out of range."""
    return F.get(as_column(fields), F.lit(position))


def is_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits; false for empty, signs, spaces or points."""
    return F.coalesce(text.rlike(DIGITS_RE), F.lit(False))


def positive_long(text: Column) -> Column:
    """The value of an all-digit text in 1..2^63-1, else null (leading zeros allowed)."""
    value = text.try_cast("bigint")
    return F.when(is_digits(text) & (value > 0), value)


def digits_long(text: Column) -> Column:
    """The value of an all-digit text within BIGINT, else null."""
    return F.when(is_digits(text), text.try_cast("bigint"))


def digits_int(text: Column) -> Column:
    """The value of an all-digit text within INT, else null."""
    return F.when(is_digits(text), text.try_cast("int"))


def decimal_double(text: Column) -> Column:
    """A decimal number (optional sign, digits, optional fraction) as a double, else null."""
    return F.when(F.coalesce(text.rlike(DECIMAL_RE), F.lit(False)), text.try_cast("double"))


def mdy_date(text: Column) -> Column:
    """A real calendar date written month/day/four-digit year, one or two digits for month and day.

    ISO dates, impossible days such as 2/30, two-digit years and year 0 give null.
    """
    parsed = F.try_to_date(text, MDY_FORMAT)
    shaped = F.coalesce(text.rlike(MDY_DATE_RE), F.lit(False))
    return F.when(shaped & (F.year(parsed) >= 1), parsed)


def _regex_literal(delimiter: str) -> str:
    """Escape a delimiter so ``split`` treats it as plain text."""
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in delimiter)
