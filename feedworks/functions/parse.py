"""Tolerant text-to-value conversions for raw feed columns.

Every feed column arrives as nullable text. These helpers turn that text into
typed values with built-in Spark expressions only, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off:
unreadable text becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal number: "12", "-12.7", "5.", ".5".
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
# The same, with an optional exponent: "1e2", "-3.5E-1".
FLOAT_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?\d+)?"
# Day-first calendar date with two-digit day and month and a four-digit year.
DATE_TEXT_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
# Clock time HH:mm, hours 00 to 23 and minutes 00 to 59.
TIME_TEXT_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal number, white space around allowed.

    NULL stays NULL, so callers decide how a missing value counts.
    """
    return _col(c).rlike(rf"^\s*{DECIMAL_PATTERN}\s*$")


def is_float_text(c: Column | str) -> Column:
    """True when the text is a decimal number, optionally with an exponent."""
    return _col(c).rlike(rf"^\s*{FLOAT_PATTERN}\s*$")


def lower_text(c: Column | str) -> Column:
    """Lower-case text without trimming; NULL stays NULL."""
    return F.lower(_col(c))


def to_int(c: Column | str) -> Column:
    """Integer part of an optionally signed decimal number as a 32-bit INT.

    The fraction is cut toward zero ("12.7" -> 12, "-12.7" -> -12, ".5" -> 0).
    Text that is not such a number ("n/a", "1e2", "1,234", "$45") or whose
    value does not fit 32 bits gives NULL. One regular-expression check
    validates the text; the integer part is the text before the first '.',
    and Spark's cast trims the surrounding white space.
    """
    text = _col(c)
    whole = F.substring_index(text, ".", 1)
    return F.when(
        is_decimal(text),
        F.when(whole.rlike(r"\d"), whole.try_cast("int")).otherwise(F.lit(0)),
    )


def to_float(c: Column | str) -> Column:
    """Text as a 32-bit FLOAT: plain or exponent notation with '.', or 'NaN'.

    White space around the value is allowed; anything else ("1,5", "lejos",
    "1.5f") gives NULL.
    """
    text = _col(c)
    readable = text.rlike(rf"^\s*({FLOAT_PATTERN}|NaN)\s*$")
    return F.when(readable, text.try_cast("float"))


def to_double(c: Column | str) -> Column:
    """Text as a DOUBLE in plain or exponent notation; NULL when unreadable."""
    text = _col(c)
    return F.when(is_float_text(text), text.try_cast("double"))


def scale_to_int(c: Column | str, factor: int) -> Column:
    """Read text as a double, multiply by `factor` and cut toward zero to INT.

    The product is computed in binary floating point, so "4.35" * 100 gives
    434, not 435. NULL when unreadable or beyond 32 bits.
    """
    return (to_double(c) * F.lit(float(factor))).try_cast("int")


def parse_date(c: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """Day-first text to DATE; NULL unless it is a real calendar date in `fmt`.

    The shape is checked first, so unpadded ("1/2/2021"), ISO or two-digit-year
    text gives NULL rather than an error under any parser policy.
    """
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, fmt))


def parse_time(c: Column | str) -> Column:
    """Clock text kept as 'HH:mm' when it is a valid time of day, else NULL.

    Rejects "9:05", "24:00", "12:60" and "09:05:00"; no time zone is applied.
    """
    text = _col(c)
    return F.when(text.rlike(TIME_TEXT_PATTERN), text)


def zero_if_missing(c: Column | str, data_type: str = "int") -> Column:
    """Replace NULL, and NaN for floating types, by zero of the column's type."""
    value = _col(c)
    zero = F.lit(0).cast(data_type)
    if data_type in ("float", "double"):
        value = F.nanvl(value, zero)
    return F.coalesce(value, zero).cast(data_type)
