"""Exact global ranking without funnelling all rows through one task.

A window ordered over a whole table runs in a single task.  Instead the rows
are range-partitioned and sorted by the ranking key across the cluster,
numbered within each partition, and offset by the sizes of the partitions
before them.  The numbered rows are checkpointed to the shared checkpoint
folder first, so partition numbers stay fixed even if executors are lost and
tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (break ties with a key column).
    """
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumns({"_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
                           "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)})
    # One row per partition: a few hundred rows at most, so one small window is fine.
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))
