"""Cleaning and money rules against plain-Python versions on random values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import money, parse, text

CENT = Decimal("0.01")


def py_title(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.strip(" ").split(" "))


def py_margin(price, cost):
    if price is None or cost is None or price == 0:
        return None
    return ((price - cost) * 100 / price).quantize(CENT, rounding=ROUND_HALF_UP)


WORD = st.text(alphabet="abcXYZ -'éÉ", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(WORD, min_size=50, max_size=50))
def test_title_case_matches_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(text.title_case(F.col("v"))).collect()]
    assert got == [py_title(w) for w in words]


def test_money_rules_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        price = Decimal(rng.randint(0, 200000)) / 100
        cost = Decimal(rng.randint(0, 300000)) / 100
        qty = rng.randint(1, 500)
        pct = Decimal(rng.choice([0, 5, 10, 125, 150, 200, 333, 1000])) / 10000 * 10
        rows.append((price, cost, qty, pct))
    df = spark.createDataFrame(rows, "p decimal(10,2), c decimal(10,2), q int, d decimal(7,4)")
    out = df.select("p", "c", "q", "d",
                    money.gross_margin_pct(F.col("p"), F.col("c")).alias("m"),
                    money.discount_amount(F.col("q"), F.col("p"), F.col("d")).alias("disc"),
                    money.gross_revenue(F.col("q"), F.col("p")).alias("gross"),
                    money.price_tier(F.col("p")).alias("tier")).collect()
    for r in out:
        assert r["m"] == py_margin(r["p"], r["c"])
        assert r["disc"] == (r["q"] * r["p"] * r["d"]).quantize(CENT, rounding=ROUND_HALF_UP)
        assert r["gross"] == (r["q"] * r["p"]).quantize(CENT, rounding=ROUND_HALF_UP)
        assert r["tier"] == ("Budget" if r["p"] < 50 else "Mid-Range" if r["p"] < 300 else "Premium")


def test_flags_and_numbers_match_python(spark):
    values = ["true", " T ", "Yes", "y", "1", "false", "F", "no", "N", "0", "maybe", "", "2", None,
              "2.5", "-1", "1e3", "abc", " 7 ", "-0.9"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", parse.parse_flag(F.col("v")).alias("flag"),
                    parse.parse_truncated_int(F.col("v")).alias("int")).collect()
    truthy, falsy = {"true", "t", "yes", "y", "1"}, {"false", "f", "no", "n", "0"}
    for r in out:
        v = r["v"]
        key = None if v is None else v.strip(" ").lower()
        assert r["flag"] == (True if key in truthy else False if key in falsy else None)
        try:
            expected = int(Decimal(v.strip()))
        except Exception:
            expected = None
        assert r["int"] == expected, v
