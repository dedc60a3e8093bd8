"""Headed text files and arrays written as text. All contents are made up for the tests."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from custlens.sources import text_files as tf

SCHEMA = "Invoice string, Quantity long, Price double, CustomerID long, InvoiceDate timestamp_ntz"


@pytest.fixture(scope="module")
def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_extracts_with_other_headers_append(spark, schema, tmp_path):
    (tmp_path / "2021.csv").write_text('Invoice, Quantity ,Price,Customer ID,InvoiceDate\nA1,2,1.5,17.0,2021-03-04 10:00:00\nA1,2,1.5,17.0,2021-03-04 10:00:00\n')
    (tmp_path / "2022.csv").write_text('CustomerID,InvoiceDate,Invoice,Price,extra\n18,2022-01-01 00:00:00,"B ""x"",1",n/a,7\n,bad, C,2e1,7\n')
    got = tf.append_extracts(spark, [f"file://{tmp_path}/{y}.csv" for y in (2021, 2022)], schema).collect()
    assert [(r["Invoice"], r["Quantity"], r["Price"], r["CustomerID"]) for r in got] == [
        ("A1", 2, 1.5, 17), ("A1", 2, 1.5, 17), ('B "x",1', None, None, 18), (" C", None, 20.0, None)]
    assert got[0]["InvoiceDate"].year == 2021 and got[3]["InvoiceDate"] is None


def test_a_compressed_file_reaches_many_tasks(spark, schema, tmp_path):
    folder = tmp_path / "deep" / "er"
    folder.mkdir(parents=True)
    with gzip.open(folder / "lines.csv.gz", "wt") as out:
        out.write("Price,Other,Quantity\n" + "".join(f"{i}.5,x,{i if i % 10 else '--'}\n" for i in range(4000)))
    got = tf.find_text_table(spark, f"file://{tmp_path}", ["rows.csv", "lines.csv.gz"], schema, tasks=6)
    assert got.select(F.spark_partition_id()).distinct().count() == 6
    assert got.agg(F.sum("Price"), F.count("Quantity"), F.count("Invoice")).first()[:] == (sum(i + 0.5 for i in range(4000)), 3600, 0)
    with pytest.raises(FileNotFoundError):
        tf.find_text_table(spark, f"file://{tmp_path}", ["none.csv"], schema)


def test_arrays_written_as_text(spark):
    long = str([float(i) for i in range(30)])
    texts = ["[np.float64(1.5), np.float64(-2e-05), 3]", "[1, 2]", None, "", "junk", "[1, x]", "[1, null]", "[]", "7", long, "[NaN]"]
    zeros = [0.0] * 18
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(tf.number_array(F.col("t"))).collect()]
    assert got == [[1.5, -2e-05, 3.0], [1.0, 2.0], zeros, zeros, zeros, zeros, zeros, [], zeros, [float(i) for i in range(18)], zeros]
