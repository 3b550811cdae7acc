"""Registering stored tables must not cost anybody data."""

from __future__ import annotations

import pytest

from tallyhouse.plans.contracts import declare_table


def test_a_managed_table_is_never_dropped(spark, tmp_path):
    spark.range(3).write.mode("overwrite").saveAsTable("dim_store")
    try:
        with pytest.raises(ValueError, match="managed"):
            declare_table(spark, "dim_store", spark.range(1), str(tmp_path))
        assert spark.table("dim_store").count() == 3
    finally:
        spark.sql("DROP TABLE dim_store")
