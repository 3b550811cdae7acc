"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import calendar, money, parse, text
from tallyhouse.functions.keys import surrogate_key


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_splits_on_spaces_only(spark):
    got = one_column(spark, [" aNNa ", "T-SHIRT", "o'BRIEN", "ilká  ÉLAN", None], "string", text.title_case)
    assert got == ["Anna", "T-shirt", "O'brien", "Ilká  Élan", None]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([(None, "Lee"), (None, None), ("Ada", "Lee")], "a string, b string")
    assert [r[0] for r in df.select(text.full_name(F.col("a"), F.col("b"))).collect()] == ["Lee", "", "Ada Lee"]


def test_email_domain_after_last_at(spark):
    assert one_column(spark, ["a@b@c.d", "nope", None], "string", text.email_domain) == ["c.d", "nope", None]


def test_strict_dates(spark):
    got = one_column(spark, ["2024-02-29", "2023-02-30", "2023-2-3", "2023/07/15", "15-07-2023",
                             " 2023-01-01", None], "string", parse.parse_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_date_and_time_make_a_utc_timestamp(spark):
    df = spark.createDataFrame([("2023-07-15", "14:30:05"), ("2023-07-15", "9:5"),
                                ("2023-07-15", "25:00:00"), ("2023-07-15", None), (None, "10:00:00")],
                               "d string, t string")
    got = [r[0] for r in df.select(parse.combine_date_time(parse.parse_date(F.col("d")), F.col("t"))).collect()]
    assert got == [dt.datetime(2023, 7, 15, 14, 30, 5), None, None, None, None]


def test_flags(spark):
    got = one_column(spark, ["Y", "0", "maybe", " TRUE ", "no", None], "string", parse.parse_flag)
    assert got == [True, False, None, True, False, None]


def test_numbers(spark):
    assert one_column(spark, ["2.5", "-1", "abc", "7"], "string", parse.parse_truncated_int) == [2, -1, None, 7]
    assert one_column(spark, ["12.345", "N/A", "99999999999"], "string",
                      lambda c: parse.parse_decimal(c, 10, 2)) == [Decimal("12.35"), None, None]


def test_calendar_of_new_years_day_2021(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    d = F.col("d")
    r = df.select(F.year(d), F.weekofyear(d), F.dayofweek(d), calendar.is_weekend(d), calendar.date_key(d),
                  calendar.year_quarter(d)).first()
    assert tuple(r) == (2021, 53, 6, False, 20210101, "2021-Q1")


def test_margin_and_tiers(spark):
    df = spark.createDataFrame([(Decimal("200"), Decimal("150")), (Decimal("10"), Decimal("250")),
                                (Decimal("0"), Decimal("5")), (None, Decimal("5"))],
                               "p decimal(10,2), c decimal(10,2)")
    got = [r[0] for r in df.select(money.gross_margin_pct(F.col("p"), F.col("c"))).collect()]
    assert got == [Decimal("25.00"), Decimal("-2400.00"), None, None]
    tiers = one_column(spark, [Decimal("49.99"), Decimal("50"), Decimal("299.99"), Decimal("300"), None],
                       "decimal(10,2)", money.price_tier)
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_line_amounts_round_half_up(spark):
    df = spark.createDataFrame([(1, Decimal("10.05"), Decimal("0.10"))],
                               "q int, p decimal(10,2), d decimal(7,4)")
    r = df.select(money.discount_amount(F.col("q"), F.col("p"), F.col("d")),
                  money.gross_revenue(F.col("q"), F.col("p"))).first()
    assert tuple(r) == (Decimal("1.01"), Decimal("10.05"))


def test_return_flag_is_exact(spark):
    got = one_column(spark, ["Returned", "returned", "Returned ", "Cancelled", None], "string",
                     lambda c: text.equals_flag(c, "Returned"))
    assert got == [True, False, False, False, None]


def test_surrogate_keys_are_sha256_prefixes(spark):
    df = spark.createDataFrame([("PROD000001", dt.date(2023, 7, 15))], "id string, d date")
    r = df.select(surrogate_key(F.col("id")), surrogate_key(F.col("id"), F.col("d")),
                  surrogate_key(F.col("id"), F.lit(None).cast("date"))).first()
    assert r[0] == hashlib.sha256(b"PROD000001").hexdigest()[:16]
    assert r[1] == hashlib.sha256(b"PROD000001|2023-07-15").hexdigest()[:16]
    assert r[2] == r[0]
