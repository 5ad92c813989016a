"""Column helpers of the corpus operators that run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"  # a run of anything but ASCII white space
_SPREAD_BITS = 10
_MOST_HOT_KEYS = 1000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row for each non-null ``key`` and the number of its rows in ``size``.

    A key with over a thousandth of all rows is hot.  Fewer than a thousand can be, and together they are
    no larger than a thousand average keys, so they are broadcast and their rows stay where they are.
    ``rows`` is read twice; pass it stored.
    """
    groups = checkpointed(groups)
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * _MOST_HOT_KEYS > F.lit(total)
    often = F.broadcast(groups.where(hot))
    seldom = rows.join(often.select(key), key, "left_anti").join(groups.where(~hot), key)
    return rows.join(often, key).unionByName(seldom)


def running_total(rows: DataFrame, group: str, key: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one, in ``key`` order.

    ``key`` is a uniform 64-bit hash and ``group`` is never null.  The top bits of the key cut every
    group into equal ranges, so a group with most of the rows is summed by many tasks: first one
    total per range, then a window inside each range.  Rows with equal keys follow each other in any
    order.
    """
    ranged = rows.withColumns({"_range": F.shiftright(key, 64 - _SPREAD_BITS), "_value": value})
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.sum("_value").alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_range").orderBy(key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(starts, [group, "_range"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_range", "_value", "_start"))


def row_identity() -> Column:
    """A non-null, ordered stand-in for ``doc_id``: the id, then a hash of the text.

    Decisions made per document find their rows again by it, also where ids are null or repeated.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def take_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_identity`` is in ``chosen.identity``, once each.

    Rows that repeat both id and text count as one document, of which one row is returned.
    """
    once = Window.partitionBy("identity").orderBy(F.lit(1))
    # Whole rows travel as one column, so no name of theirs can clash.
    rows = docs.select(row_identity().alias("identity"), F.struct("*").alias("row"))
    return (rows.join(chosen.select("identity").distinct(), "identity")
            .withColumn("copy", F.row_number().over(once)).where("copy = 1")
            .select(*[F.col("row")[name].alias(name) for name in docs.columns]))
