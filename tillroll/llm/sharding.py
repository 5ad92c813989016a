"""Shards of near-equal bytes that each hold similar documents, by a k-d tree over metadata.

Equal texts form one group, which stays whole unless no shard could hold it.  A node of the tree is split at
the weighted median of its widest dimension, until every leaf is one shard.  The median is found digit by
digit: bytes are summed per value of the dimension, then per range of the text hash among groups on the
median value, then per finer range.  Each step is one grouped sum over the cluster; no task sorts a node.

Large groups take their side of the median first.  The others are then cut where they make up for the
bytes that this moved, so shards stay near equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import checkpointed, read_documents, row_identity, running_total

SHARDS = 8
LARGE_GROUP = 0.002  # of a shard's bytes; larger groups take their side first
_BROADCAST_SHARDS = 1_000


def document_dimensions() -> list[Column]:
    """Language (its first two letters) and length (sixteen steps to a doubling), as integers."""
    letters = [F.coalesce(F.ascii(F.substring("lang", n, 1)), F.lit(0)) for n in (1, 2)]
    length = F.log2((F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double"))
    return [letters[0] * 256 + letters[1], F.floor(length * 16).cast("int")]


def _small(table: DataFrame, shards: int) -> DataFrame:
    """Nodes are fewer than shards and large groups a few hundred to a shard: broadcast unless shards are very many."""
    return F.broadcast(table) if shards <= _BROADCAST_SHARDS else table


def _beside_nodes(groups: DataFrame, nodes: DataFrame, shards: int, how: str = "inner") -> DataFrame:
    """Groups with the columns of their node and their own digits in its dimension."""
    return groups.join(_small(nodes, shards), "first_shard", how).withColumn(
        "digits", F.array(F.col("place")[F.col("dimension")], "high_digit", "low_digit"))


def _targets(groups: DataFrame, widths: Sequence[int]) -> DataFrame:
    """``first_shard, left, dimension`` for every node of several shards: the bytes that go left, and the widest dimension."""
    spans = [F.struct(((F.max(F.col("place")[n]) - F.min(F.col("place")[n])) / F.lit(max(width, 1))).alias("span"),
                      F.lit(-n).alias("order")) for n, width in enumerate(widths)]
    half = F.floor(F.first("shards") / 2) / F.first("shards")
    return (groups.where("shards > 1").groupBy("first_shard")
            .agg((F.sum("size") * half).alias("left"), F.array_max(F.array(*spans)).alias("widest"))
            .select("first_shard", "left", (-F.col("widest.order")).alias("dimension")))


def _cuts(groups: DataFrame, targets: DataFrame, shards: int) -> DataFrame:
    """``first_shard, dimension, cut``: groups whose digits come before ``cut`` have about ``left`` bytes."""
    cuts = checkpointed(targets.withColumn("cut", F.array().cast("array<int>")))
    for depth in range(3):
        on_cut = _beside_nodes(groups, cuts, shards).where(F.slice("digits", 1, depth) == F.col("cut") if depth else F.lit(True))
        node = Window.partitionBy("first_shard")
        found = (on_cut.groupBy("first_shard", "left", F.col("digits")[depth].alias("digit"))
                 .agg(F.sum("size").alias("bytes"))
                 .withColumns({"upto": F.sum("bytes").over(node.orderBy("digit")),
                               "last": F.max("digit").over(node)})
                 .where("upto >= left or digit = last").groupBy("first_shard")
                 .agg(F.min(F.struct("digit", "bytes", "upto")).alias("cell")))
        rest = F.col("left") - (F.col("cell.upto") - F.col("cell.bytes"))
        past = F.when(2 * rest > F.col("cell.bytes"), 1).otherwise(0) if depth == 2 else F.lit(0)
        cuts = checkpointed(cuts.join(found, "first_shard").select(
            "first_shard", rest.alias("left"), "dimension", F.concat("cut", F.array(F.col("cell.digit") + past)).alias("cut")))
    return cuts.select("first_shard", "dimension", "cut")


def _sides(groups: DataFrame, cuts: DataFrame, shards: int) -> DataFrame:
    """The groups with ``goes_left``, null in nodes that are one shard already."""
    return _beside_nodes(groups, cuts, shards, "left").withColumn("goes_left", F.col("digits") < F.col("cut")).drop(
        "digits", "dimension", "cut")


def _split(groups: DataFrame, widths: Sequence[int], shards: int) -> DataFrame:
    """The groups in the nodes one level further down."""
    targets = checkpointed(_targets(groups, widths))
    large = checkpointed(_sides(groups.where("large"), _cuts(groups, targets, shards), shards))
    taken = large.where("goes_left").groupBy("first_shard").agg(F.sum("size").alias("taken"))
    others = groups.where("not large")
    remaining = targets.join(taken, "first_shard", "left").select(
        "first_shard", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"), "dimension")
    half = F.floor(F.col("shards") / 2).cast("int")
    left = F.col("goes_left")
    return checkpointed(large.unionByName(_sides(others, _cuts(others, remaining, shards), shards)).withColumns({
        "first_shard": F.when(~left, F.col("first_shard") + half).otherwise(F.col("first_shard")),
        "shards": F.when(left, half).when(~left, F.col("shards") - half).otherwise(F.col("shards"))}).drop("goes_left"))


def shard_by_tree(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                  dimensions: Sequence[Column] | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's bytes plus one.  The tree has ``shards`` leaves, or as many as bring a leaf
    to ``target_bytes``.  ``dimensions`` are integer columns; a group of equal texts has the least values of
    its rows.  ``slot`` numbers a shard's documents from 0, in an order that depends on ids and texts only.
    Null text weighs one byte and is grouped with empty text; null metadata sorts first; only equal texts
    that together exceed a shard's share are spread over shards; repeated rows get slots of their own; an
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    count = len(dimensions or document_dimensions())
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*(dimensions or document_dimensions())).cast("array<int>").alias("place"),
        F.xxhash64(text).alias("text_key"), F.xxhash64(row_identity()).alias("row_key")))
    total, *widths = rows.agg(F.sum("size"), *[
        F.max(F.col("place")[n]) - F.min(F.col("place")[n]) for n in range(count)]).first()
    shards = shards or max(1, math.ceil((total or 0) / (target_bytes or 1)))
    share = (total or 0) / shards
    sizes = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    # At most one for each shard.
    too_large = checkpointed(sizes.where(F.col("bytes") > share).select(
        "text_key", F.ceil(F.col("bytes") / F.lit(max(LARGE_GROUP * share, 1))).alias("parts")))
    rows = rows.join(_small(too_large, shards), "text_key", "left").withColumn(
        "part", F.coalesce(F.pmod("row_key", F.col("parts")), F.lit(0))).drop("parts")
    digit = lambda shift: F.shiftrightunsigned(F.xxhash64("text_key", "part"), shift).bitwiseAND(0xFFFF).cast("int")
    groups = checkpointed(
        rows.groupBy("text_key", "part").agg(F.sum("size").alias("size"), *[F.min(F.col("place")[n]).alias(f"p{n}") for n in range(count)])
        .select("text_key", "part", "size", F.array(*[f"p{n}" for n in range(count)]).alias("place"),
                digit(48).alias("high_digit"), digit(32).alias("low_digit"), (F.col("size") > LARGE_GROUP * share).alias("large"),
                F.lit(0).alias("first_shard"), F.lit(shards).alias("shards")))
    for _ in range((shards - 1).bit_length() if total else 0):
        groups = _split(groups, widths, shards)
    key = ["text_key", "part"]
    large, others = (groups.where(which).select(*key, "first_shard") for which in ("large", "not large"))
    placed = (rows.join(_small(large, shards), key)
              .unionByName(rows.join(_small(large.select(*key), shards), key, "left_anti").join(others, key)))
    return (running_total(placed, "first_shard", "row_key", F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", F.col("first_shard").alias("shard"),
                    F.col("slot").cast("long").alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes over all documents, each of similar language and length."""
    return shard_by_tree(read_documents(spark, data_dir), shards=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
