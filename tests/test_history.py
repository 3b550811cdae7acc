"""Type-2 customer history on hand-made batches: load 2024-01-01, apply 2024-01-15."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.history import apply_batch
from tallyhouse.operators import scd2
from tallyhouse.operators.lookup import lookup_key_as_of
from tallyhouse.plans import gold, silver
from tests.feeds import customers

LOAD = "2024-01-01 00:00:00"
BATCH = "2024-01-15 00:00:00"
OPEN = dt.date(9999, 12, 31)

# Customers and batch rows below are made up for the tests.
INITIAL = [
    {"customer_id": "C1", "city": "Oldtown"},
    {"customer_id": "C2", "city": None},
    {"customer_id": "C3", "city": "Oldtown"},
    {"customer_id": "C4", "city": "Oldtown"},
    {"customer_id": "C5", "city": "Oldtown"},
    {"customer_id": "C6", "city": "Oldtown"},
    {"customer_id": "C8", "city": "Oldtown"},
]
CHANGES = [
    {"customer_id": "C1", "city": "Newtown"},                                    # city changes
    {"customer_id": "C2", "city": "Newtown"},                                    # from NULL
    {"customer_id": "C3", "city": None},                                         # to NULL
    {"customer_id": "C4", "city": "Oldtown", "email": "other@example.test"},                        # untracked only
    {"customer_id": "C5", "email": "other@example.test", "city": "Newtown"},     # email and city
    {"customer_id": "C7", "city": "Newtown"},                                    # new customer
    {"customer_id": "C8", "city": "Oldtown", "segment": "Premium", "is_active": "True"},            # two rows, one kept
    {"customer_id": "C8", "city": "Oldtown", "segment": "Budget", "is_active": "True",
     "received_at": dt.datetime(2024, 1, 16, 1, 0)},
]


@pytest.fixture(scope="module")
def dims(spark):
    initial = gold.dim_customer_initial(silver.silver_customers(customers(spark, INITIAL), LOAD), LOAD)
    batch = silver.clean_customers(customers(spark, CHANGES), BATCH)
    after = apply_batch(initial, batch, BATCH).cache()
    return initial, batch, after


def versions(dim, cid):
    return sorted((r["effective_start_date"], r["effective_end_date"], r["is_current"], r["city"],
                   r["segment"], r["email"]) for r in dim.filter(F.col("customer_id") == cid).collect())


def test_changes_open_new_versions(dims):
    _, _, after = dims
    for cid, city in [("C1", "Newtown"), ("C2", "Newtown"), ("C3", None)]:
        old, new = versions(after, cid)
        assert old[1] == dt.date(2024, 1, 15) and old[2] is False
        assert new[:4] == (dt.date(2024, 1, 15), OPEN, True, city)


def test_untracked_change_and_absent_customers_keep_their_row(dims):
    _, _, after = dims
    assert len(versions(after, "C4")) == 1 and versions(after, "C4")[0][5] == "ada@example.test"
    assert len(versions(after, "C6")) == 1


def test_new_version_carries_all_batch_attributes(dims):
    _, _, after = dims
    old, new = versions(after, "C5")
    assert old[5] == "ada@example.test" and new[5] == "other@example.test" and new[3] == "Newtown"


def test_new_customer_and_duplicate_batch_rows(dims):
    _, _, after = dims
    assert versions(after, "C7") == [(dt.date(2024, 1, 15), OPEN, True, "Newtown", "Standard",
                                      "ada@example.test")]
    c8 = versions(after, "C8")
    assert len(c8) == 2 and c8[1][4] == "Budget"


def test_counts_and_invariants(dims):
    _, batch, after = dims
    assert after.count() == 7 + 5 + 1
    assert {r["check_name"]: r["violations"] for r in scd2.integrity_checks(after).collect()} == {
        "open_versions": 0, "open_end": 0, "bad_interval": 0, "overlap": 0, "gap": 0, "duplicate_key": 0}
    changes = {r["customer_id"] for r in scd2.detect_changes(batch, dims[0], "customer_id",
                                                             gold.TRACKED_CUSTOMER_COLUMNS).collect()}
    assert changes == {"C1", "C2", "C3", "C5", "C8"}


def test_replaying_the_batch_changes_nothing(dims):
    _, batch, after = dims
    again = scd2.scd2_apply(after, batch, BATCH, "customer_id", gold.TRACKED_CUSTOMER_COLUMNS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))


def test_a_batch_not_later_than_the_newest_version_is_refused(dims):
    _, batch, after = dims
    with pytest.raises(ValueError):
        apply_batch(after, batch, BATCH)


def test_as_of_lookup_picks_the_version_valid_on_the_day(spark, dims):
    _, _, after = dims
    sales = spark.createDataFrame([("S1", "C1", dt.date(2023, 6, 1)), ("S2", "C1", dt.date(2024, 1, 14)),
                                   ("S3", "C1", dt.date(2024, 1, 15)), ("S4", "C1", None),
                                   ("S5", "C9", dt.date(2024, 1, 15))],
                                  "sale string, customer_id string, d date")
    keyed = lookup_key_as_of(sales, after, "customer_id", "customer_key", "d")
    starts = {r["customer_key"]: r["effective_start_date"] for r in after.collect()}
    got = {r["sale"]: starts.get(r["customer_key"]) for r in keyed.collect()}
    assert got == {"S1": dt.date(2024, 1, 1), "S2": dt.date(2024, 1, 1), "S3": dt.date(2024, 1, 15),
                   "S4": None, "S5": None}
