"""Strict, null-on-failure parsers built from JVM-side expressions.

Raw payloads and landed text carry junk ('n/a', '.', '12.0' in an integer
column, day 32). These parsers accept only the exact textual forms and
return NULL for anything else, so bad values never raise mid-job and never
slip through a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# yyyy-MM-dd with exactly four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Optionally signed digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal number, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_date(t) -> Column:
    """UTC calendar date of an epoch-millisecond timestamp.

    Pure integer arithmetic, so the session time zone never shifts the day
    and negative instants floor to the previous day.
    """
    t = _col(t)
    days = (t - F.pmod(t, F.lit(MS_PER_DAY))).cast("long") / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def is_iso_date(text) -> Column:
    """True when text is a real calendar date written yyyy-MM-dd."""
    text = _col(text)
    return F.coalesce(
        text.rlike(ISO_DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def parse_iso_date(text) -> Column:
    """yyyy-MM-dd text to DATE; NULL for any other text or an impossible day."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_decimal_number(text) -> Column:
    """True when text is a decimal number (not '.', empty, 'NaN' or words)."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text) -> Column:
    """Decimal-number text to DOUBLE; NULL otherwise."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_int(text) -> Column:
    """Signed-digit text to INT; NULL for fractions such as '12.0' or overflow."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text) -> Column:
    """Signed-digit text to BIGINT; NULL otherwise."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
