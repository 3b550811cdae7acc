"""CSV sources, table writes and appends, round-tripped through files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyhouse.sources.csv import read_csv_inferred, read_csv_typed, read_feed_csv
from tallyhouse.sources.tables import append_table, overwrite_table, read_table, table_exists

# Made-up store rows for the tests.
STORE_CSV = ("store_id,store_name,store_type,city,region,open_date\n"
             "STORE0001,Web Store, Online ,Online,Central,2014-11-13\n"
             "STORE0002,  high street ,Physical,,North,03/15/2012\n")


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tallyhouse-csv-")
    with open(os.path.join(folder, "stores_full_20211231.csv"), "w") as f:
        f.write(text)
    return folder


def test_feed_csv_keeps_text_and_adds_lineage(spark):
    df = read_feed_csv(spark, write(STORE_CSV), "store_feed")
    rows = df.orderBy("store_id").collect()
    assert df.columns[-2:] == ["source_file", "received_at"]
    assert rows[0]["store_type"] == " Online " and rows[1]["open_date"] == "03/15/2012"
    assert rows[1]["city"] is None
    assert {r["source_file"] for r in rows} == {"stores_full_20211231.csv"}
    assert all(r["received_at"] is not None for r in rows)


def test_typed_csv_rejects_a_reordered_header(spark):
    folder = write("b,a\n1,2\n")
    schema = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])
    with pytest.raises(Exception):
        read_csv_typed(spark, folder, schema).collect()


def test_inferred_csv_types_numbers(spark):
    df = read_csv_inferred(spark, write("a,b\n1,x\n2,y\n"))
    assert dict(df.dtypes) == {"a": "int", "b": "string"}


def test_append_checks_the_schema_and_reads_need_a_commit(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tallyhouse-table-"), "t")
    assert not table_exists(spark, path)
    one = spark.createDataFrame([("a", 1)], "k string, v int")
    overwrite_table(one, path)
    append_table(one, path)
    assert read_table(spark, path).count() == 2
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([("a",)], StructType([StructField("k", StringType())])), path)


def test_stored_tables_are_compressed_well(spark, tmp_path):
    overwrite_table(spark.range(10), str(tmp_path / "t"))
    part = next((tmp_path / "t").glob("*.parquet"))
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"
