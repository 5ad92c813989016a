"""Stream jobs: final tables equal their batch definitions, over one micro-batch and
over many, and a run stopped part way and started again neither loses nor
repeats results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tillroll.functions.dates import utc_date
from tillroll.sinks.warehouse import Warehouse
from tillroll.streaming import jobs as sj
from tillroll.streaming import stream_sql
from tillroll.streaming.landing import read_landed

NAMES = ["stream_dedup_lines", "stream_baskets_watermark", "stream_hourly_arrivals",
         "stream_household_running_spend", "stream_late_files", "stream_store_day_totals"]


@pytest.mark.parametrize("name", NAMES)
def test_stream_final_table_matches_oracle(spark, sf_small, name):
    sql = getattr(stream_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(sj, name)(spark, sf_small), duck(sf_small), sql)


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """The sf0.001 lines laid out as one landing folder per UTC arrival day."""
    root = tempfile.mkdtemp(prefix="tillroll-landing-")
    raw = spark.read.parquet(os.path.join(sf_small, "txn_lines.parquet"))
    days = sorted(r[0] for r in raw.select(utc_date(F.col("received_at"))).distinct().collect())
    for i, day in enumerate(days):
        (raw.where(utc_date(F.col("received_at")) == F.lit(day)).coalesce(1).write
         .parquet(os.path.join(root, f"day={i:04d}")))
    files = []
    for dirpath, _, names in os.walk(root):
        files += [os.path.join(dirpath, n) for n in names if n.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix="tillroll-landing-flat-")
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    return flat


RUNNERS = {
    "stream_dedup_lines": (sj.dedup_lines, lambda spark, wh: sj.read_dedup_lines(spark, wh)),
    "stream_household_running_spend": (sj.household_running_spend,
                                       lambda spark, wh: wh.read("stream_household_spend")),
    "stream_store_day_totals": (sj.store_day_totals,
                                lambda spark, wh: wh.read("stream_store_day_totals")),
    "stream_baskets_watermark": (sj.baskets_with_cutoff,
                                 lambda spark, wh: wh.read("stream_baskets")),
    "stream_hourly_arrivals": (sj.hourly_arrivals, lambda spark, wh: sj.read_hourly_arrivals(wh)),
    "stream_late_files": (sj.late_files, lambda spark, wh: sj.read_late_files(wh)),
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_stop_and_restart_over_many_batches_matches_oracle(spark, sf_small, landing, name):
    run, read = RUNNERS[name]
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    live = tempfile.mkdtemp(prefix="tillroll-live-")
    files = sorted(os.listdir(landing))
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(landing, f), os.path.join(live, f))
    ck = f"{root}/checkpoint"
    # The first run drains the files landed so far, many micro-batches, then stops.
    run(read_landed(spark, live, max_files_per_trigger=15), Warehouse(spark, f"{root}/tables"), ck)
    for f in files[half:]:
        os.link(os.path.join(landing, f), os.path.join(live, f))
    # Started again from the same checkpoint, it continues with the new files only.
    run(read_landed(spark, live, max_files_per_trigger=15), Warehouse(spark, f"{root}/tables"), ck)
    sql = getattr(stream_sql, name.upper() + "_SQL")
    assert_same_rows(read(spark, Warehouse(spark, f"{root}/tables")), duck(sf_small), sql)


@pytest.mark.parametrize("name", ["stream_store_day_totals", "stream_baskets_watermark", "stream_household_running_spend", "stream_dedup_lines"])
def test_remembered_ids_take_no_executor_memory(spark, landing, name):
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    query = RUNNERS[name][0](read_landed(spark, landing), Warehouse(spark, f"{root}/tables"), f"{root}/checkpoint")
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]


def test_a_batch_version_is_applied_once(spark):
    from tillroll.streaming.landing import BatchVersionedTable
    table = BatchVersionedTable(Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-bv-")), "t")
    one = spark.createDataFrame([("a", 1)], "k string, n long")

    def add(cur):
        return one if cur is None else cur.unionByName(one).groupBy("k").agg(F.sum("n").alias("n"))

    table.apply(0, add)
    table.apply(1, add)
    table.apply(1, add)  # a replay of batch 1 after a restart
    assert table.read().collect()[0]["n"] == 2


def test_an_id_whose_older_line_lands_later_is_passed_on_once(spark, sf_small):
    live = tempfile.mkdtemp(prefix="tillroll-late-")
    raw = spark.read.parquet(os.path.join(sf_small, "txn_lines.parquet"))
    line = raw.where("transaction_id is not null").limit(1)
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    for shift in ("0 days", "-3 days"):
        (line.withColumn("received_at", F.expr(f"received_at + interval '{shift}'"))
         .write.mode("append").parquet(live))
        wh = Warehouse(spark, f"{root}/tables")
        sj.dedup_lines(read_landed(spark, live), wh, f"{root}/checkpoint")
    assert sj.read_dedup_lines(spark, wh).count() == 1


def test_dropped_late_lines_are_counted(spark):
    # Made-up lines of 4 March: with three days' delay, those landing from 8 March on are late.
    landed = ["2025-03-05 10:00:00", "2025-03-07 23:59:59", "2025-03-08 00:00:00", "2025-03-12 08:00:00"]
    rows = [(f"t{i}", "h1", "p1", "s1", "2025-03-04", 1, 2.0, "o1", None, at, "f", i)
            for i, at in enumerate(landed)]
    lines = spark.createDataFrame(rows, """transaction_id string, household_id string,
        product_id string, store_id string, transaction_date string, quantity long,
        sales_amount double, order_id string, discount double, received_at string,
        file_name string, line_no long""").withColumn("received_at", F.to_timestamp("received_at"))
    live = tempfile.mkdtemp(prefix="tillroll-late-")
    lines.write.mode("append").parquet(live)
    root = tempfile.mkdtemp(prefix="tillroll-stream-")
    wh = Warehouse(spark, f"{root}/tables")
    sj.baskets_with_cutoff(read_landed(spark, live), wh, f"{root}/checkpoint")
    assert sj.read_late_line_count(wh) == 2
    assert wh.read("stream_baskets").first()["lines"] == 2
