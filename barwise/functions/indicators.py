"""Per-bar indicators as plain column expressions.

Divisions use ``try_divide`` so a zero divisor yields NULL instead of an
error (Spark's ANSI mode raises on plain ``/``) or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_return(close, previous_close) -> Column:
    """(close - previous close) / previous close, a fraction.

    NULL when either close is NULL or the previous close is 0.
    """
    close, previous_close = _col(close), _col(previous_close)
    return F.try_divide(close - previous_close, previous_close)


def price_change(close, open_) -> Column:
    """Close minus open of the same bar."""
    return _col(close) - _col(open_)


def intraday_volatility(high, low) -> Column:
    """The day's range as a percentage of its low; NULL when the low is 0."""
    high, low = _col(high), _col(low)
    return F.try_divide(high - low, low) * F.lit(100.0)
