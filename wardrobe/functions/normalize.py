"""Normalising contact data for matching customers.

Phone numbers are compared after formatting is removed and the Slovak country
prefix is folded into the national trunk prefix (``+421 9..`` and ``00421 9..``
both become ``09..``). E-mail addresses are compared trimmed and lower-cased.
Empty addresses and phones without a digit never match anything, so they become null.
Names are compared by their letters alone, without case and accents.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_phone(c: Column | str) -> Column:
    """Keep digits and '+', then replace a leading '+421' or '00421' by '0'; null without a digit."""
    kept = F.regexp_replace(_col(c), r"[^0-9+]", "")
    folded = F.regexp_replace(kept, r"^(\+421|00421)", "0")
    return F.when(folded.rlike("[0-9]"), folded)


def normalized_email(c: Column | str) -> Column:
    """Trimmed of surrounding white space and lower-cased; '' -> null."""
    cleaned = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.nullif(cleaned, F.lit(""))


@F.pandas_udf(StringType())
def letters_only(words: pd.Series) -> pd.Series:
    """Lower-case letters without accents; null where none are left."""
    def plain(word: str | None) -> str | None:
        return "".join(c for c in unicodedata.normalize("NFD", word.lower()) if c.isalpha()) or None if word else None

    return words.map(plain)
