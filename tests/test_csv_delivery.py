"""The exact CSV form: every value comes back as it was.  All values are made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tallyhouse.jobs import pipeline
from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.sources.csv import read_exact_csv, write_exact_csv
from tallyhouse.sources.feeds import LOAD_FEEDS, all_columns, feed_schema, read_feed
from tests.compare import assert_same_rows, rows_of_spark

PIECES = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "é", "a", "#", "\u2028", "\x00", "'", '""', '\\"', "\ufeff", "NULL", "\\N"]


def test_odd_values_in_every_column_survive(spark, tmp_path):
    chance = random.Random(5)
    value = lambda: None if chance.random() < 0.1 else "".join(chance.choices(PIECES, k=chance.randrange(5)))
    for name in LOAD_FEEDS:
        rows = [(*(value() for _ in all_columns(name)[:-1]), dt.datetime(2023, 1, 1, 0, 0, 0, k)) for k in range(800)] * 2
        rows.append((*[None] * len(all_columns(name)),))
        write_exact_csv(spark.createDataFrame(rows, feed_schema(name)), f"{tmp_path}/{name}.csv", 300)
        back = read_exact_csv(spark, str(tmp_path), name)
        assert back.schema == feed_schema(name)
        assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_files_take_a_fraction_of_their_text(spark, tmp_path):
    rows = [(*[f"{column} {k}" for column in all_columns("store_feed")[:-1]], dt.datetime(2023, 1, 1)) for k in range(2000)]
    write_exact_csv(spark.createDataFrame(rows, feed_schema("store_feed")), f"{tmp_path}/store_feed.csv")
    stored = sum(path.stat().st_size for path in (tmp_path / "store_feed.csv").glob("*.csv*"))
    assert 0 < stored < sum(len(value) for row in rows for value in row[:-1]) / 3


def test_a_load_from_csv_equals_one_from_the_feeds(spark, odd_dir, tmp_path):
    for name in LOAD_FEEDS:
        write_exact_csv(read_feed(spark, odd_dir, name), f"{tmp_path}/csv/{name}.csv", 5_000)
    assert pipeline.load_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/warehouse").count() == 13
    stored = pipeline.read_stored(spark, f"{tmp_path}/warehouse", "gold", "fact_sales")
    assert_same_rows(rows_of_spark(stored)[1], rows_of_spark(FeedWarehouse(spark, odd_dir).fact_sales)[1])
