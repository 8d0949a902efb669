"""Column-level functions: strict text parsing, time conversions and bar indicators."""

from barwise.functions.indicators import (
    daily_return,
    intraday_volatility,
    price_change,
)
from barwise.functions.parsing import (
    epoch_ms_to_date,
    is_decimal_number,
    is_iso_date,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_long,
)

__all__ = [
    "daily_return",
    "epoch_ms_to_date",
    "intraday_volatility",
    "is_decimal_number",
    "is_iso_date",
    "parse_decimal",
    "parse_int",
    "parse_iso_date",
    "parse_long",
    "price_change",
]
