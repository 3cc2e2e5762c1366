"""Column expressions that read ids and ratings typed by people or request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = r"\A[0-9]+\z"
ONE_TO_TEN = r"\A0*([1-9](\.[0-9]+)?|10(\.0+)?)\z"


def strip_chars(col: Column, chars: str) -> Column:
    """Remove leading and trailing characters of the set ``chars`` (a regex class body)."""
    return F.regexp_replace(col, f"\\A[{chars}]+|[{chars}]+\\z", "")


def id_from_text(text: Column, blanks: str = " ") -> Column:
    """A bigint id from text, or null.

    The text counts after removing leading and trailing ``blanks``; it must then be
    one or more ASCII digits, leading zeros allowed. Signs, decimals, exponents,
    other digit scripts and empty text give null, never an error. Values beyond
    bigint also give null, since no id can equal them.
    """
    s = strip_chars(text, blanks)
    return F.when(s.rlike(ASCII_DIGITS), s.try_cast("bigint"))


def stars_from_text(text: Column) -> Column:
    """The value of a typed star rating, or null when it is not valid.

    After removing leading and trailing spaces and tabs, the text must be ASCII
    digits, optionally a dot and more digits, with a value from 1 to 10. The digits
    themselves are checked, so a value just outside is not rounded into the range.
    """
    s = strip_chars(text, " \t")
    return F.when(s.rlike(ONE_TO_TEN), s.try_cast("double"))
