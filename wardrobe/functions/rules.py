"""Column rules of the register, as boolean column expressions.

Every ``*_ok`` function returns a column that is true when the value passes and null
when the value is null; ``violates`` turns such a predicate into "fails", treating
null as a pass, the way a SQL CHECK constraint rejects only FALSE.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardrobe.sources.schemas import MONEY, MONEY_LIMIT

# Register patterns. Phone: optional '+' then ASCII digits.
PHONE_PATTERN = r"^\+?[0-9]+\z"
# E-mail: local part, '@', domain, then ANY one character (the final dot is not
# escaped in the register's rule), then two or more ASCII letters.
EMAIL_PATTERN = r"(?s)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}\z"
# House number: two digit runs with an optional '/' or backslash between them.
HOUSE_NUMBER_PATTERN = r"^[0-9]+[/\\]?[0-9]+\z"
# Postal code: exactly five ASCII digits.
POSTAL_CODE_PATTERN = r"^[0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def violates(ok: Column) -> Column:
    """A failing value: the predicate is false (null passes)."""
    return ~F.coalesce(ok, F.lit(True))


def missing(c: Column | str, is_text: bool = True) -> Column:
    """A missing required value: null, or zero-length text."""
    c = _col(c)
    return (c.isNull() | (F.length(c) == 0)) if is_text else c.isNull()


def too_wide(c: Column | str, max_bytes: int) -> Column:
    """Text longer than ``max_bytes`` UTF-8 bytes (null passes)."""
    return F.coalesce(F.octet_length(_col(c)) > max_bytes, F.lit(False))


def phone_ok(c: Column | str) -> Column:
    return _col(c).rlike(PHONE_PATTERN)


def email_ok(c: Column | str) -> Column:
    """E-mail shape; null and empty pass (an empty address counts as absent)."""
    c = _col(c)
    return F.when(F.length(c) == 0, F.lit(True)).otherwise(c.rlike(EMAIL_PATTERN))


def house_number_ok(c: Column | str) -> Column:
    return _col(c).rlike(HOUSE_NUMBER_PATTERN)


def postal_code_ok(c: Column | str) -> Column:
    return _col(c).rlike(POSTAL_CODE_PATTERN)


def one_of(c: Column | str, values: Iterable) -> Column:
    return _col(c).isin(list(values))


def money(c: Column | str) -> Column:
    """An amount rounded half-up to two decimals (NUMBER(10,2) semantics, unbounded)."""
    return F.round(_col(c), 2)


def positive_ok(amount: Column) -> Column:
    return amount > 0


def fits_money(amount: Column) -> Column:
    """Absolute value below 10^8, the range of ten digits with two decimals."""
    return F.abs(amount) < F.lit(MONEY_LIMIT)


def to_money(c: Column | str) -> Column:
    """Round half-up to two decimals and narrow to ``decimal(10,2)``."""
    return money(c).cast(MONEY)
