"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are put in the random order of a hash, running
word counts are summed over the cluster, and the order is cut at exactly the budget; a budget above
the source's size takes whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD, checkpointed, read_documents, row_identity, running_total

SOURCE_WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """The word budget of each source: ``source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times all
    words.  A target stops at ``most_epochs`` times its source's size, and what is over goes to the
    other sources by weight.  So every target is its weight times one common level, or its cap: with
    sources sorted by cap per weight, the level is the first that exceeds no later cap.  The windows
    here order one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)).cast("array<double>"),
                                                 (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
              .withColumn("reach", F.col("cap") / F.col("weight")))
    before = Window.orderBy("reach", "place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("reach", "place").rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(
        F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))
    common = F.coalesce(F.min(fits).over(every)["level"], F.lit(float("inf")))
    return levels.select("source", "source_size",
                         F.least("cap", common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size, target, epochs, taken``.
    ``taken`` counts repeats; per source it sums to the rounded target, so at most one document of a
    source is taken in part.  The order depends only on ``seed``, ids and texts, so reruns agree.
    Null and empty texts have size 0 and are never taken; a null source is a source of its own;
    repeated rows count separately; an empty table gives no rows.
    """
    sizes = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), row_identity()).alias("order_key")))
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))  # null sources join, too
    targets = source_targets(sizes, weights, share, most_epochs).select(
        named.alias("source_name"), "source_size", "target")
    placed = running_total(sizes.withColumn("source_name", named), "source_name", "order_key",
                           F.col("size"), "words_before")
    budget = F.round("target").cast("long")
    # One row per source: the broadcast is left to Spark, which knows the measured size.
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = F.least("size", F.greatest(
        F.lit(0), budget - F.col("epochs") * F.col("source_size") - F.col("words_before")))
    return (placed.join(targets, "source_name").withColumn("epochs", epochs.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "epochs",
                    (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated per epoch, one document per source cut at the budget.

    A document taken in part keeps its first words and, where there is one, gets its own ``n_chars``.
    """
    # Whole rows travel as one column, so no name of theirs can clash.
    keyed = docs.select(row_identity().alias("identity"), F.struct("*").alias("row"))
    wanted = (mix_sources(keyed.select(F.col("identity").alias("doc_id"), "row.source", "row.text"), **options)
              .where("taken > 0").groupBy(F.col("doc_id").alias("identity"))
              .agg(F.sum("taken").alias("taken"), F.max("size").alias("size")))
    once = Window.partitionBy("identity").orderBy(F.lit(1))
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    lengths = F.concat(F.array_repeat(F.lit(-1), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    text = F.when(F.col("words") < 0, F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("words")))
    rows = (keyed.join(wanted, "identity").withColumn("copy", F.row_number().over(once)).where("copy = 1")
            .withColumn("words", F.explode(lengths)).withColumn("text", text))
    own = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(F.col("words") < 0, F.col("row.n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[own.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2 to 150% of the corpus."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")
