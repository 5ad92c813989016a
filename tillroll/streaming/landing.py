"""Streaming reads of landed lines and the building blocks shared by the stream jobs.

Landed lines are read with Spark's file stream source from a folder (or a
glob) of Parquet files; files are taken in arrival order.  Exactly-once output
comes from the checkpoint plus sinks that are idempotent per micro-batch:
keyed tables are written as one version per batch id, and a replayed batch
whose version already exists is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import deduplicated_transactions
from tillroll.sinks.warehouse import Warehouse, list_dirs
from tillroll.sources.tables import TXN_ORDER

_BATCH = "batch"

LINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("household_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def read_landed(spark: SparkSession, path: str, schema: T.StructType = LINE_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from Parquet files under ``path``.

    ``path`` may be a folder of landing files or a single Parquet file, which
    is then streamed as one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        # A single file is matched with a one-character glob under its folder.
        return reader.option("basePath", os.path.dirname(path)).parquet(path[:-1] + "[t]")
    return reader.parquet(path)


def store_first_lines(batch: DataFrame, batch_id: int, path: str,
                      order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Keep the lines of a micro-batch whose ids are new under ``path`` and return them from there.

    Of the lines with one transaction id, the first in source order of the first micro-batch with
    the id is new.  Lines without an id are dropped.  Ids are remembered without a time limit: those
    of earlier micro-batches are read from their own folders and joined, so memory does not grow with
    them.  A replayed batch rewrites its own folder with the same rows.
    """
    spark, first = batch.sparkSession, deduplicated_transactions(batch, order)
    if any(name.startswith(f"{_BATCH}=") for name in list_dirs(spark, path)):
        stored = spark.read.schema(f"transaction_id string, {_BATCH} long").parquet(path)
        earlier = stored.where(F.col(_BATCH) < batch_id).select("transaction_id")
        first = first.join(earlier, "transaction_id", "left_anti")
    target = f"{path}/{_BATCH}={batch_id}"
    first.write.mode("overwrite").parquet(target)
    return spark.read.schema(first.schema).parquet(target)


class BatchVersionedTable:
    """A keyed table rewritten once per micro-batch, as version ``batch_id + 1``.

    ``apply`` skips a batch whose version is already stored, so replaying a
    batch after a restart changes nothing.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.wh = warehouse
        self.name = name

    def applied(self, batch_id: int) -> bool:
        latest = self.wh.latest_version(self.name)
        return latest is not None and latest >= batch_id + 1

    def current(self) -> DataFrame | None:
        return self.wh.read(self.name) if self.wh.exists(self.name) else None

    def apply(self, batch_id: int, build) -> None:
        """Store ``build(current_or_None)`` as this batch's version, unless already stored."""
        if self.applied(batch_id):
            return
        self.wh.write_version(self.name, build(self.current()), verify=False,
                              version=batch_id + 1)

    def read(self) -> DataFrame:
        return self.wh.read(self.name)


def run_until_drained(query_writer, checkpoint: str):
    """Start a stream writer with an available-now trigger and wait for it to finish."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
