"""Exact duplicates by content-defined chunk recipes.

White space is removed from every text, and the rest is cut where its own bytes say so, so equal
texts are cut alike.  Each distinct chunk moves once to be verified: a digest that names more than one
chunk gets a number for each.  A text's recipe is the ordered list of its chunks' identifiers, and
texts are equal when their recipes are.  Long texts themselves are never grouped or sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import checkpointed, join_groups, read_documents, row_identity, take_rows
from tillroll.llm.words import slices, texts_of

LEAST_CHUNK = 512
USUAL_CHUNK = 2048  # bytes between cuts, on average, beyond the least
LARGEST_CHUNK = 32768
DIGEST_BYTES = 16
_WHITE_SPACE = b" \t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def cut_chunks(text: bytes) -> list[bytes]:
    """Chunks of a text whose ends depend on the eight bytes before them; one empty chunk if empty."""
    if len(text) <= LEAST_CHUNK:
        return [text]
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    ends = np.flatnonzero((eight * _MIX) >> np.uint64(53) == 0) + 8  # one of 2,048
    chunks, start = [], 0
    while start < len(text):
        at = np.searchsorted(ends, start + LEAST_CHUNK)
        end = min(int(ends[at]) if at < len(ends) else len(text), start + LARGEST_CHUNK)
        chunks.append(text[start:end])
        start = end
    return chunks


def _digest(chunk: bytes, digest_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=digest_bytes).digest()


def _plain(column: pa.Array) -> list[bytes]:
    return [text.translate(None, _WHITE_SPACE) for text in texts_of(column)]


def recipes(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """``doc_id, n_points, text_sha256, recipe`` of every row; the recipe lists chunk digests."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            plain = _plain(batch["text"])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["n_points"],
                pa.array([hashlib.sha256(text).hexdigest() for text in plain]),
                pa.array([[_digest(chunk, digest_bytes) for chunk in cut_chunks(text)] for text in plain],
                         pa.list_(pa.binary()))], ["doc_id", "n_points", "text_sha256", "recipe"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_points", T.IntegerType()),
                           T.StructField("text_sha256", T.StringType()),
                           T.StructField("recipe", T.ArrayType(T.BinaryType()))])
    return (docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("n_points"))
            .mapInArrow(of_batches, schema))


def _chunk_contents(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """``digest, content`` of every chunk, once per task slice however often it occurs there."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            distinct = list({chunk for text in _plain(batch["text"]) for chunk in cut_chunks(text)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(chunk, digest_bytes) for chunk in distinct], pa.binary()),
                 pa.array(distinct, pa.binary())], ["digest", "content"])

    return docs.select("text").mapInArrow(of_batches, "digest binary, content binary")


def shared_digests(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """Digests that name different chunks, as ``digest``: none, unless a digest has collided.

    A chunk that many texts share leaves each task once.
    """
    return (_chunk_contents(docs, digest_bytes)
            .groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("most"))
            .where("least <> most").select("digest"))


def _numbered(found: DataFrame, docs: DataFrame, shared: DataFrame, digest_bytes: int) -> DataFrame:
    """Recipes in which every collided digest carries the number of its chunk."""
    identity = Window.partitionBy("digest").orderBy("content")
    numbers = (_chunk_contents(docs, digest_bytes).join(shared, "digest", "left_semi").distinct()
               .withColumn("number", F.row_number().over(identity)))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chunks = [cut_chunks(text) for text in _plain(batch["text"])]
            rows = np.repeat(np.arange(len(chunks)), [len(own) for own in chunks])
            flat = [chunk for own in chunks for chunk in own]
            yield pa.RecordBatch.from_arrays([
                batch["text_hash"].take(pa.array(rows)),
                pa.array([n for own in chunks for n in range(len(own))], pa.int32()),
                pa.array([_digest(chunk, digest_bytes) for chunk in flat], pa.binary()),
                pa.array(flat, pa.binary())], ["text_sha256", "place", "digest", "content"])

    texts = docs.select("text", F.sha2(F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", ""), 256).alias("text_hash"))
    fixes = (texts.mapInArrow(places, "text_sha256 string, place int, digest binary, content binary")
             .join(numbers, ["digest", "content"]).groupBy("text_sha256")
             .agg(F.map_from_entries(F.collect_set(F.struct("place", "number"))).alias("numbers")))

    def identifier(digest: Column, place: Column) -> Column:
        return F.concat(digest, F.coalesce(F.col("numbers")[place].cast("string"), F.lit("")).cast("binary"))

    return found.join(fixes, "text_sha256", "left").withColumn("recipe", F.transform("recipe", identifier))


def duplicate_groups(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical without ASCII white space; null counts as empty, and all
    empty texts are equal.  The text of most code points stays, ties go to the smallest ``doc_id``
    (null first).  Rows that repeat a kept id within its group are all marked as kept.  An empty table
    gives no rows.
    """
    found = recipes(docs, digest_bytes)
    shared = checkpointed(shared_digests(docs, digest_bytes))
    if not shared.isEmpty():
        found = _numbered(found, docs, shared, digest_bytes)
    found = checkpointed(found.select("doc_id", "n_points", "text_sha256", "recipe"))
    best = F.min(F.struct((-F.col("n_points")).alias("shortness"), F.col("doc_id").alias("keep_id")))
    groups = found.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return (join_groups(found, groups, "recipe", "group_size")
            .select("doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(F.col("best.keep_id")).alias("kept"), "text_sha256"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when every group of equal texts keeps one."""
    keyed = docs.select(row_identity().alias("doc_id"), "text")
    return take_rows(docs, duplicate_groups(keyed).where("kept").select(F.col("doc_id").alias("identity")))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, among those equal but for white space."""
    return duplicate_groups(read_documents(spark, data_dir))
