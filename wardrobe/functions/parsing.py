"""Parsing raw feed text into typed values, as JVM-side column expressions.

Rental start dates arrive as text; only the ISO layout ``yyyy-MM-dd`` naming a real
calendar day is accepted. Prices arrive as text with a decimal comma (``8,75``);
a dot is never a decimal mark. Anything else becomes null and is reported as a
parse failure. All of this stays inside whole-stage code generation: no UDFs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardrobe.sources.schemas import MONEY

# Whole-value patterns. ``\z`` (not ``$``) so that a trailing newline fails.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """ISO day text to ``timestamp_ntz`` at 00:00; null when it is not a real ISO day."""
    text = _col(text)
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date")).cast("timestamp_ntz")


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; passed as text, since a Python datetime would be shifted by the session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_price(text: Column | str) -> Column:
    """Decimal-comma text to ``decimal(10,2)``; null unless it is ``-?digits(,d{1,2})?``
    with an absolute value below 10^8 (larger values overflow the cast to null)."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_COMMA_PATTERN),
                  F.translate(text, ",", ".").try_cast(MONEY))


def failed(raw: Column | str, parsed: Column) -> Column:
    """True when a non-null input did not parse."""
    # The parsed value comes first, so that other checks of the same row can share it.
    return parsed.isNull() & _col(raw).isNotNull()


def parse_error(rented_at: Column | str = "rented_at", price: Column | str = "price") -> Column:
    """Null, ``rented_at``, ``price`` or ``rented_at,price``: the columns that failed to parse."""
    names = F.concat_ws(
        ",",
        F.when(failed(rented_at, parse_day(rented_at)), F.lit("rented_at")),
        F.when(failed(price, parse_price(price)), F.lit("price")),
    )
    return F.nullif(names, F.lit(""))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (time of day dropped)."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
