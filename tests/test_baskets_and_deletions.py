"""Baskets, deletions and restated months on small rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse.jobs.deletions import PERSONAL_COLUMNS, apply_deletions, erase_customers, erase_deleted_customers
from tallyhouse.plans import gold, restatement
from tallyhouse.plans.silver import clean_customers
from tallyhouse.sources.bronze import with_lineage
from tallyhouse.sources.feeds import OTHER_FEEDS
from tallyhouse.session import checkpoint_root
from tallyhouse.sources.tables import overwrite_table, read_table, subfolders
from tests.compare import rows_of_spark
from tests.feeds import customers, transactions

DAY = lambda d, month=1: dt.datetime(2023, month, d, 12)


def order(number, lines, day=1, customer="C1", source="a.json"):
    return number, customer, None, "2023-01-05", lines, source, DAY(day)


def basket_feed(spark, rows):
    return spark.createDataFrame(rows, OTHER_FEEDS["basket_feed"])


def test_deletions_close_open_versions_once(spark, tmp_path):
    feed = customers(spark, [{"customer_id": c} for c in ("C1", "C2", "C3", "C4")])
    start = lambda day, ids: gold.customer_versions(clean_customers(feed, day).filter(f"customer_id IN ({ids})"), day)
    dim = start("2022-01-01 00:00:00", "'C1', 'C2', 'C4'").unionByName(start("2022-06-01 00:00:00", "'C3'"))
    overwrite_table(dim, f"{tmp_path}/dim")
    overwrite_table(with_lineage(feed, "2022-01-01"), f"{tmp_path}/bronze")
    rows = [("C1", "2022-09-01"), ("C1", "2022-03-01"), ("C1", "2021-03-01"), ("C2", "2022/03/01"), ("c2", "2022-03-01"),
            ("C3", "2022-05-31"), ("C4", "2022-01-01"), ("C4", None), ("C9", "2022-03-01")]
    deletions = lambda rows: spark.createDataFrame([(*r, "f.csv", DAY(1)) for r in rows], OTHER_FEEDS["customer_deletion_feed"])
    once = apply_deletions(spark, deletions(rows), f"{tmp_path}/dim", f"{tmp_path}/bronze", f"{tmp_path}/once")
    ends = {r.customer_id: (r.effective_end_date, r.is_current, r.dw_updated_at) for r in once.dimension.collect()}
    closed = lambda *day: (dt.date(*day), False, dt.datetime(*day))
    assert ends["C1"] == closed(2022, 3, 1) and ends["C4"] == closed(2022, 1, 1)
    assert ends["C2"][:2] == ends["C3"][:2] == (gold.OPEN_END, True)
    assert {r.customer_id for r in once.bronze.filter("_is_deleted").collect()} == {"C1", "C4"}
    again = apply_deletions(spark, deletions(rows[::-1] * 2), f"{tmp_path}/once/dim_customer", f"{tmp_path}/once/bronze_customers", f"{tmp_path}/again")
    for before, after in ((once.dimension, again.dimension), (once.bronze, again.bronze)):
        assert sorted(map(repr, rows_of_spark(before)[1])) == sorted(map(repr, rows_of_spark(after)[1]))


def test_erased_customers_leave_no_name_behind(spark, odd_dir, tmp_path):
    dim = erase_deleted_customers(spark, odd_dir, f"{tmp_path}/out")
    ids = lambda condition: {r.customer_id for r in dim.filter(condition).select("customer_id").distinct().collect()}
    gone = ids("true") - ids("is_current")
    assert gone
    for name in ("gold/dim_customer", "silver/customers", "bronze/customers"):
        table = read_table(spark, f"{tmp_path}/out/{name}")
        personal = [c for c in table.columns if c in PERSONAL_COLUMNS]
        named = table.filter(" OR ".join(f"{c} IS NOT NULL" for c in personal)).select("customer_id").distinct().collect()
        assert named and not gone & {r.customer_id for r in named}
        assert erase_customers(table, dim).exceptAll(table).isEmpty()
    assert not subfolders(spark, checkpoint_root(spark), "before-erasure")


def test_months_are_restated_line_by_line(spark):
    sale = lambda number, day, received, **values: {"transaction_id": f"T{number}", "transaction_date": day, "received_at": received, **values}
    rows = [
        sale(1, "2023-01-10", DAY(11)),                                     # known at closing and unchanged
        sale(2, "2023-01-10", DAY(7, 2)),                                   # late
        sale(3, "2023-01-10", DAY(11)), sale(3, "2023-01-10", DAY(7, 2), status="Returned"),
        sale(4, "2023-01-10", DAY(11)), sale(4, "2023-01-10", DAY(7, 2), total_amount="7.00"),
        sale(5, "2023-01-10", DAY(11)), sale(5, "2023-02-10", DAY(12, 2)),  # moved to the next month
        sale(6, None, DAY(11)),
        sale(7, "2023-01-10", DAY(11), status="Returned"), sale(7, "2023-01-10", DAY(7, 2)),
    ]
    got = [[tuple(r) for r in restatement.revenue_restatement(transactions(spark, rows * n)).orderBy("year_month").collect()] for n in (1, 3)]
    assert got[0] == got[1]
    assert [tuple(map(float, r[1:])) for r in got[0]] == [(40, 37, -3, 4, 4, 1, 2), (10, 10, 0, 1, 1, 0, 0)]
