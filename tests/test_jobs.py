"""Whole jobs: gates before writes, verified and repeatable replaces, resumes,
partition-scoped reloads, idempotent upserts and exactly-once file loads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import session
from tillroll.errors import DataQualityError, SchemaValidationError
from tillroll.functions.text import null_missing_values, strip_unicode
from tillroll.operators import rollups
from tillroll.plans import core, erasure, jobs
from tillroll.plans.tables import Tables
from tillroll.sinks import warehouse
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import TXN_ORDER


def _wh(spark, label):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"tillroll-{label}-"))


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_refresh_stores_the_three_tables_and_is_repeatable(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = _wh(spark, "refresh")
    first = jobs.refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    assert first.status == "SUCCESS" and list(first.rows) == list(jobs.REFRESH_TABLES)
    for name in jobs.REFRESH_TABLES:
        assert first.rows[name] == getattr(core, name)(spark, sf_small).count()
    clean = core.transactions_clean(spark, sf_small)
    _same(wh.read("transactions_clean"), clean)
    assert first.lines_without_department == clean.where("department is null").count() > 0
    before = {n: wh.read(n).collect() for n in jobs.REFRESH_TABLES}
    second = jobs.refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    assert second.rows == first.rows
    for n in jobs.REFRESH_TABLES:
        assert sorted(map(tuple, wh.read(n).collect()), key=repr) == \
            sorted(map(tuple, before[n]), key=repr)
    stats = {r["table_name"]: r for r in jobs.table_stats(wh).collect()}
    assert stats["baskets"]["columns"][:3] == ["basket_id", "household_id", "transaction_date"]


def _largest_part(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_jobs_roll_lines_up_in_parts_of_bounded_size(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(warehouse, "ROWS_PER_FILE", 100)
    basket_summary, replace, lines, parts = rollups.basket_summary, Warehouse.replace, [], []

    def summary(enriched, *order):
        lines.append(enriched)
        return basket_summary(enriched, *order)

    def measured(self, name, rows, *partition_by):
        if name == "baskets" and len(lines) > len(parts):
            parts.append(_largest_part(lines[-1].select("*")))
        return replace(self, name, rows, *partition_by)

    monkeypatch.setattr(rollups, "basket_summary", summary)
    monkeypatch.setattr(Warehouse, "replace", measured)
    t = Tables(spark, sf_small)
    raw = (t.raw_transactions, t.raw_products, t.raw_households)
    jobs.refresh_warehouse(spark, *raw, _wh(spark, "parts"))
    jobs.refresh_warehouse_resumable(spark, *raw, _wh(spark, "parts"), _wh(spark, "parts-state"))
    erasure.store_tables(t, _wh(spark, "parts-erasure"))
    # Files are shared out by their size in bytes, so a part may have a few hundred lines more.
    assert len(parts) == 3 and max(parts) < 1000 < t.raw_transactions.count() / 4
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_refresh_gates_fail_before_any_write(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    wh = _wh(spark, "gated")
    with pytest.raises(DataQualityError):
        jobs.refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    assert not any(wh.exists(n) for n in jobs.REFRESH_TABLES)


@pytest.mark.parametrize("stop_after", ["typed_products", "clean_transactions", "baskets"])
def test_resume_ends_with_the_uninterrupted_tables(spark, sf_small, stop_after):
    t = Tables(spark, sf_small)
    wh, state = _wh(spark, "resume"), _wh(spark, "state")
    args = (spark, t.raw_transactions, t.raw_products, t.raw_households, wh, state)
    with pytest.raises(jobs.StopRequested):
        jobs.refresh_warehouse_resumable(*args, stop_after=stop_after)
    done = jobs.refresh_warehouse_resumable(*args)
    ref = _wh(spark, "ref")
    plain = jobs.refresh_warehouse(spark, t.raw_transactions, t.raw_products, t.raw_households, ref)
    assert done.rows == plain.rows
    for n in jobs.REFRESH_TABLES:
        _same(wh.read(n), ref.read(n))


def test_star_schema_tables_match_their_queries(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = _wh(spark, "star")
    out = jobs.refresh_star_schema(spark, t.raw_transactions, t.raw_products, t.raw_households, wh)
    assert list(out.rows) == list(jobs.STAR_TABLES)
    _same(wh.read("dim_products"), core.dim_products(spark, sf_small))
    assert out.rows["fact_transactions"] == core.fact_transactions(spark, sf_small).count()


def test_partitioned_fact_reload_replaces_only_its_months(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = _wh(spark, "facts")
    fact = core.fact_transactions(spark, sf_small)
    jobs.load_fact_partitions(fact, wh)
    full = sorted(map(tuple, jobs.read_fact_partitions(wh).collect()), key=repr)
    assert len(full) == fact.count()
    march = dt.date(2025, 3, 1)
    # A March-only run rewrites March alone; its rows come back unchanged.
    written = jobs.load_fact_partitions(fact, wh, months=[march])
    assert 0 < written < len(full)
    again = sorted(map(tuple, jobs.read_fact_partitions(wh).collect()), key=repr)
    assert again == full


def test_a_reloaded_month_without_rows_is_emptied(spark):
    wh = _wh(spark, "facts")
    rows = [("o1", dt.date(2025, 3, 4)), ("o2", dt.date(2025, 4, 1)), ("o3", dt.date(2025, 5, 1))]
    fact = spark.createDataFrame(rows, "order_id string, transaction_date date")
    jobs.load_fact_partitions(fact, wh)
    months = [dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 6, 1)]
    assert jobs.load_fact_partitions(fact.where("order_id = 'o2'"), wh, months=months) == 1
    assert {r["order_id"] for r in jobs.read_fact_partitions(wh).collect()} == {"o2", "o3"}


def test_a_finished_resumable_run_is_not_reused(spark, sf_small):
    t = Tables(spark, sf_small)
    wh, state = _wh(spark, "rerun"), _wh(spark, "rerun-state")
    first = jobs.refresh_warehouse_resumable(spark, t.raw_transactions, t.raw_products,
                                             t.raw_households, wh, state)
    fewer = t.raw_transactions.where("store_id < 'S030'")
    second = jobs.refresh_warehouse_resumable(spark, fewer, t.raw_products, t.raw_households, wh,
                                              state)
    assert 0 < second.rows["transactions_clean"] < first.rows["transactions_clean"]


def _latest_lines(raw):
    """The latest line in source order per trimmed id, by one window over all lines."""
    keyed = null_missing_values(raw).withColumn("transaction_id",
                                                strip_unicode(F.col("transaction_id")))
    w = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc() for c in TXN_ORDER])
    return (keyed.where("transaction_id is not null")
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def test_upsert_keeps_the_latest_line_per_key(spark, sf_small):
    raw = Tables(spark, sf_small).raw_transactions
    wh = _wh(spark, "upsert")
    table = jobs.upsert_by_arrival_day(raw, wh)
    _same(table.read(), _latest_lines(raw))
    # An early day merged again changes nothing, neither before nor after the next compaction.
    early = raw.orderBy("received_at").limit(50)
    table.merge("again", null_missing_values(early).withColumn(
        "transaction_id", strip_unicode(F.col("transaction_id"))))
    _same(table.read(), _latest_lines(raw))
    table.compact()
    _same(table.read(), _latest_lines(raw))


def test_file_load_is_exactly_once_across_a_stopped_run(spark, sf_small):
    landing = Tables(spark, sf_small).raw_transactions
    loader = jobs.FileLoadLedger(_wh(spark, "files"))
    first = landing.agg(F.min("received_at")).first()[0]
    loader.run(landing, available_until=first + dt.timedelta(days=30))
    loader.run(landing, stop_before_record=True)
    loader.run(landing)
    loader.run(landing)
    got = loader.read()
    expected = landing.dropDuplicates(["file_name", "line_no"])
    assert got.count() == expected.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()


def test_file_load_takes_all_lines_of_files_that_overlap_in_time(spark):
    at = lambda day: dt.datetime(2024, 1, day, 12)
    lines = [("a", 1, at(1)), ("a", 2, at(9)), ("b", 1, at(2)), ("b", 2, None), ("b", 2, None), ("c", 1, at(5))]
    landing = spark.createDataFrame(lines, "file_name string, line_no bigint, received_at timestamp")
    loader = jobs.FileLoadLedger(_wh(spark, "overlap"))
    assert [loader.run(landing, available_until=at(day)) for day in (1, 1, 2, 9)] == [1, 0, 1, 1]
    assert sorted(row[:2] for row in loader.read().collect()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1)]


def test_csv_round_trip_restores_text_and_order(spark, sf_small):
    back = jobs.csv_round_trip(spark, sf_small)
    raw = Tables(spark, sf_small).raw_transactions
    assert back.count() == raw.count()
    assert back.select("_ord").distinct().count() == raw.count()
    cols = [c for c in back.columns if c != "_ord"]
    _same(back.select(*cols), null_missing_values(raw.select(*cols)))


def test_infer_column_types_on_landed_lines(spark, sf_small):
    got = {r["column_name"]: r["inferred_type"] for r in jobs.infer_column_types(spark, sf_small)
           .collect()}
    assert got["quantity"] == "bigint" and got["line_no"] == "bigint"
    assert got["sales_amount"] == "double" and got["discount"] == "double"
    assert {got[c] for c in got if c not in ("quantity", "line_no", "sales_amount",
                                             "discount")} == {"string"}


def test_conform_rejects_missing_columns(spark, sf_small):
    raw = Tables(spark, sf_small).raw_transactions
    with pytest.raises(SchemaValidationError, match="store_id.*quantity"):
        jobs.conform(raw.drop("store_id", "quantity"))
    out = jobs.conform(raw)
    assert out.columns == [f.name for f in jobs.WAREHOUSE_INPUT_SCHEMA.fields]
    assert out.count() == raw.count()


def test_upsert_of_an_empty_landing_area_is_empty(spark, sf_small):
    raw = Tables(spark, sf_small).raw_transactions.limit(0)
    table = jobs.upsert_by_arrival_day(raw, Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-upsert-")))
    assert table.read().count() == 0 and table.read().columns == raw.columns
