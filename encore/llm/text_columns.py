"""Column expressions on texts that several corpus jobs share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_list(text: Column) -> Column:
    """The words of a text in order: runs of characters other than ASCII blanks.  A null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unit_hash(*columns: Column) -> Column:
    """A repeatable number from 0 up to 1, evenly spread over distinct values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` calculated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
