"""Values and orders of events that once gave wrong results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.errors import SchemaValidationError
from tillroll.operators.ranking import global_row_number
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.contracts import DatasetContract
from tillroll.sources.csv import infer_column_types
from tillroll.sources.extract import validated_extract
from tillroll.streaming.jobs import hourly_arrivals, read_hourly_arrivals


def test_trailing_newline_makes_a_column_text(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "3")], "a string, b string, c string")
    assert [row.inferred_type for row in infer_column_types(df).collect()] == ["string", "string", "bigint"]


def test_fraction_in_an_integer_column_fails(spark):
    contract = DatasetContract("stock", ("id", "count"), {"count": "int"})
    rows = spark.createDataFrame([("a", 2.0), ("b", 2.5)], "id string, count double")
    with pytest.raises(SchemaValidationError, match="stock.count: cast"):
        validated_extract(rows, contract)


def test_ranks_are_long(spark):
    ranked = global_row_number(spark.range(5), [F.desc("id")])
    assert dict(ranked.dtypes)["rank"] == "bigint"


def test_replace_after_a_version_can_be_read(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_version("t", spark.range(3))
    warehouse.replace("t", spark.range(5))
    assert warehouse.read("t").count() == 5


def test_hourly_arrivals_count_files_read_out_of_order(spark, tmp_path):
    schema = "received_at timestamp, store_id string, file_name string, sales_amount double"
    for n, day in enumerate((20, 21, 3)):  # the oldest file lands last
        row = (dt.datetime(2024, 1, day, 9), "S1", f"day{day}.csv", 2.0)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        for file in (tmp_path / "in").glob("*.parquet"):
            if file.stat().st_mtime > 1e9 + 100:
                os.utime(file, (1e9 + n, 1e9 + n))
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    hourly_arrivals(lines, warehouse, f"{tmp_path}/checkpoint")
    assert read_hourly_arrivals(warehouse).agg(F.sum("lines")).first()[0] == 3
