"""What an incremental run writes, and what it does after a stop.  All rows are made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyhouse.jobs.incremental import IncrementalLoad
from tallyhouse.jobs.silver_state import SilverState
from tallyhouse.plans import gold, silver
from tallyhouse.sources.cells import CellTable
from tallyhouse.sources.tables import overwrite_table, read_table
from tests.compare import rows_of_spark
from tests.feeds import customers, feed, transactions

DAYS = [dt.date(2023, 1, 2), dt.date(2023, 1, 3), dt.date(2023, 1, 4)]
AT = lambda day: dt.datetime(2023, 1, day, 12)


def line(number, month, day=1, **values):
    return {"transaction_id": f"T{number}", "transaction_date": f"2022-{month:02d}-10", "received_at": AT(day), **values}


def write_feeds(spark, folder, lines, updates=(), products=()):
    tables = {
        "transaction_feed": transactions(spark, lines),
        "customer_feed": customers(spark, [{"received_at": dt.datetime(2022, 1, 1)}, {"customer_id": "C2", "received_at": dt.datetime(2022, 1, 1)}]),
        "customer_update_feed": customers(spark, list(updates), "2023-01-02"),
        "product_feed": feed(spark, "product_feed", [{"product_id": "PROD000001", "received_at": dt.datetime(2022, 1, 1)}, *products]),
        "store_feed": feed(spark, "store_feed", [{"store_id": "STORE0001", "received_at": dt.datetime(2022, 1, 1)}]),
    }
    for name, rows in tables.items():
        overwrite_table(rows, f"{folder}/{name}.parquet")
    return str(folder)


def cells_of(out, table, day):
    return {name.split("=")[1] for name in os.listdir(f"{out}/{table}/t={day}") if name.startswith("_cell=")}


HISTORY = [line(month, month) for month in range(1, 13)]


def test_a_run_writes_only_the_months_it_touches(spark, tmp_path):
    changes = [line(3, 4, 2, quantity="5"), line(90, 7, 2), line(91, 7, 3, transaction_date=None)]
    out = str(tmp_path / "out")
    load = IncrementalLoad(spark, write_feeds(spark, tmp_path / "feeds", HISTORY + changes), out)
    for day in DAYS:
        load.run(day)
    assert len(cells_of(out, "silver_state", DAYS[0])) == 12
    # Line 3 moved from March, where no row is left, to April.
    assert cells_of(out, "silver_state", DAYS[1]) == cells_of(out, "fact_sales", DAYS[1]) == {"2022-04", "2022-07"}
    assert cells_of(out, "silver_state", DAYS[2]) == {"undated"}
    fact = {r.transaction_id: r for r in load.fact().collect()}
    assert len(fact) == 14 and fact["T3"].txn_month == 4 and fact["T3"].quantity == 5
    assert {r.dw_created_at for r in fact.values()} == {dt.datetime(2023, 1, 4)}


def test_lines_follow_keys_that_change_later(spark, tmp_path):
    sales = HISTORY + [line(50, 5, customer_id="C2"), line(60, 6, product_id="PNEW")]
    moved = {"customer_id": "C2", "city": "Newtown", "received_at": AT(2)}
    folder = write_feeds(spark, tmp_path / "feeds", sales, [moved], [{"product_id": "PNEW", "received_at": AT(2)}])
    load = IncrementalLoad(spark, folder, str(tmp_path / "out"))
    keys = lambda: {r.transaction_id: (r.customer_key, r.product_key) for r in load.fact().collect()}
    load.run(DAYS[0])
    first = keys()
    load.run(DAYS[1])
    assert {name for name, key in keys().items() if key != first[name]} == {"T50", "T60"}
    assert first["T60"][1] is None and keys()["T60"][1] is not None
    assert cells_of(tmp_path / "out", "fact_sales", DAYS[1]) == {"2022-05", "2022-06"}


def test_only_lines_with_changed_keys_look_them_up_again(spark, tmp_path, monkeypatch):
    sales = HISTORY + [line(50, 5, customer_id="C2"), line(60, 6, product_id="PNEW")]
    moved = {"customer_id": "C2", "city": "Newtown", "received_at": AT(2)}
    folder = write_feeds(spark, tmp_path / "feeds", sales, [moved], [{"product_id": "PNEW", "received_at": AT(2)}])
    load, looked_up, lookup = IncrementalLoad(spark, folder, str(tmp_path / "out")), [], gold.keyed_transactions
    load.run(DAYS[0])

    def recorded(lines, *dimensions):
        looked_up.extend(r.transaction_id for r in lines.select("transaction_id").collect())
        return lookup(lines, *dimensions)
    monkeypatch.setattr(gold, "keyed_transactions", recorded)
    load.run(DAYS[1])
    assert sorted(looked_up) == ["T50", "T60"] and load.fact().count() == 14


def test_a_stopped_run_is_repeated_whole(spark, tmp_path, monkeypatch):
    updates = [{"customer_id": "C2", "city": "Newtown", "received_at": AT(2)}]
    folder = write_feeds(spark, tmp_path / "feeds", HISTORY + [line(50, 5, customer_id="C2"), line(3, 4, 2)], updates)
    clean, stopped = (IncrementalLoad(spark, folder, str(tmp_path / name)) for name in ("clean", "stopped"))
    for load in (clean, stopped):
        load.run(DAYS[0])
    clean.run(DAYS[1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        def fail(*_):
            raise OSError("made up")
        patch.setattr(stopped.fact_table, "replace", fail)
        stopped.run(DAYS[1])
    assert stopped.last_cutoff() == DAYS[0]
    stopped.run(DAYS[1])
    assert rows_of_spark(stopped.fact())[1] == rows_of_spark(clean.fact())[1]


def test_a_repeated_upsert_reads_what_stood_before_it(spark, tmp_path):
    state = SilverState(spark, str(tmp_path / "state"))
    for tag, lines in (("1", HISTORY), ("2", [line(3, 4, 2)]), ("2", [line(3, 4, 2)])):
        overwrite_table(silver.valid_typed_transactions(transactions(spark, lines)), f"{tmp_path}/valid{tag}")
        state.upsert(read_table(spark, f"{tmp_path}/valid{tag}"), tag)
    assert sorted(r.transaction_date.month for r in state.rows().collect()) == [1, 2, 4, 4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_cells_without_a_run_are_empty(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "none"), silver.F.lit("x"))
    assert table.last_tag() is None and table.read("id int").count() == 0
