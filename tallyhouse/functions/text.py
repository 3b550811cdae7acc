"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """Trim spaces, then capitalise each space-separated word.

    Only the space character separates words, so ``T-SHIRT`` becomes
    ``T-shirt`` and ``o'BRIEN`` becomes ``O'brien``.
    """
    return F.initcap(F.trim(c))


def lower_trimmed(c: Column) -> Column:
    """Trim spaces and lower-case (used for e-mail addresses)."""
    return F.lower(F.trim(c))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL parts are skipped."""
    return F.concat_ws(" ", first, last)


def email_domain(email: Column) -> Column:
    """Text after the last ``@``, or the whole address when it has none."""
    return F.substring_index(email, "@", -1)


def equals_flag(c: Column, value: str) -> Column:
    """Case-sensitive exact match; NULL stays NULL."""
    return c == F.lit(value)
