"""Typing raw feed text.  Every parser gives NULL for text that does not fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Spellings accepted for boolean flags, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date, else NULL (``2023-02-30`` fails)."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_clock_time_ok(c: Column) -> Column:
    """True when the text has the exact ``HH:mm:ss`` shape."""
    return c.rlike(CLOCK_TIME)


def combine_date_time(date: Column, time_text: Column) -> Column:
    """UTC timestamp from a date and ``HH:mm:ss`` text; NULL if either fails.

    The text is parsed with an explicit UTC offset so the instant does not
    depend on the session time zone.
    """
    stamp = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time_text, F.lit("+0000"))
    return F.when(
        date.isNotNull() & time_text.rlike(CLOCK_TIME),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ssZ")),
    )


def parse_flag(c: Column) -> Column:
    """Boolean from flag text in any case; unknown words give NULL."""
    t = F.lower(F.trim(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Number text as a decimal, rounded half-up to ``scale``; NULL if it does not fit."""
    return c.try_cast(DecimalType(precision, scale))


def parse_truncated_int(c: Column) -> Column:
    """Number text truncated toward zero (``2.5`` gives 2); NULL for non-numbers."""
    return c.try_cast(DecimalType(38, 10)).try_cast(IntegerType())


def is_number(c: Column) -> Column:
    """True when the text parses as a decimal number."""
    return c.try_cast(DecimalType(38, 10)).isNotNull()


def utc_timestamp(text: str) -> Column:
    """Literal timestamp from ``yyyy-MM-dd HH:mm:ss`` text, read as UTC."""
    return F.to_timestamp(F.lit(f"{text}+0000"), "yyyy-MM-dd HH:mm:ssZ")


def date_of(text: str) -> Column:
    """Literal date from the first ten characters of a ``yyyy-MM-dd ...`` text."""
    return F.to_date(F.lit(text[:10]), "yyyy-MM-dd")
