"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task; larger sides
# are joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000
# The same for hashes of repeated keys, which take a few bytes each.
MAX_REPEATED_KEYS = 4_000_000
# Rows that one task of a large job reads; it can sort so many in memory.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh folder is made and set as the
    checkpoint folder.  On a cluster the setting is required: executors do not
    see each other's disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run's files."""
    return os.path.join(shared_dir(spark), "tillroll", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` computed once, written under the shared folder and read back.

    Columnar files take less room than a checkpoint, and readers take only the columns they need.
    """
    path = new_work_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def read_in_parts(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this lasts, files that hold ``rows`` rows are read by tasks of about ROWS_PER_TASK rows at most.

    Aggregations that collect values sort the rows of a task.  Tasks as large as Spark makes them by default would
    write most of these rows to disk.
    """
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    parts = max(int(before or spark.sparkContext.defaultParallelism), math.ceil(rows / ROWS_PER_TASK))
    spark.conf.set(setting, str(parts))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows whose ``key`` may occur more than once, and all others, which no row has to be compared with.

    Keys are counted by a 64-bit hash; keys that share one only put more rows among the first.  When very many keys
    repeat, all rows are among the first and the others are None.
    """
    digest = F.xxhash64(key)
    repeated = stored(rows.groupBy(digest.alias("_digest")).count().where("count > 1").select("_digest"), "repeated")
    if repeated.count() > MAX_REPEATED_KEYS:
        return rows, None
    hashed = rows.withColumn("_digest", digest)
    return tuple(hashed.join(F.broadcast(repeated), "_digest", how).select(*rows.columns)
                 for how in ("left_semi", "left_anti"))


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact side to a dimension, broadcasting the dimension only if it is small.

    The dimension's row count is measured first; within the limit it is
    broadcast, so the fact side is never shuffled on the (possibly skewed)
    key.  Beyond it, Spark's shuffle join is used and adaptive execution
    splits skewed partitions.  With no limit given (None), Spark chooses by the
    dimension's stored size.
    """
    if max_broadcast_rows is None:
        return fact.join(dim, on, how)
    rows = dim.count()
    side = F.broadcast(dim) if rows <= max_broadcast_rows else dim
    return fact.join(side, on, how)
