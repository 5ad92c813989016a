"""SimHash near-duplicates.

A document's fingerprint has a bit set where most of its word shingles' hashes have it.  Fingerprints
that differ in few bits are linked, and documents form groups along the links.

Pairs to compare come from buckets: the 64 bits are cut into blocks, and two fingerprints within
``max_bits`` agree on all bits of at least ``blocks - max_bits`` blocks, so every choice of that many
blocks gives one bucket key, and no link is lost.  Inside a bucket a pivot table holds the Hamming
distances to fixed reference fingerprints.  By the triangle inequality, close fingerprints have close
distances to every reference; pairs with a larger difference in any coordinate are discarded, and the
survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import checkpointed, read_documents, row_identity, take_rows
from tillroll.llm.components import connected_components
from tillroll.llm.words import slices, texts_of

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 6  # 15 keys of 21 or 22 bits: about 5,000 fingerprints a bucket at ten thousand million
_SMALL_BUCKET = 512
_REFERENCES = np.array([xxhash.xxh64_intdigest(str(n)) for n in range(16)], np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[n:] for n in range(shingle_words)), strict=False))
                if len(words) > shingle_words else [b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, HASH_SEED) for shingle in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` (a signed 64-bit integer) for every row; null text counts as empty."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text, shingle_words) for text in texts_of(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("print", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks, as signed integers."""
    edges = [64 * n // blocks for n in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of sorted rows, cut only between buckets."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.append(keys, batch["key"].to_numpy())
        prints = np.append(prints, batch["print"].to_numpy().view(np.uint64))
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield keys[:cut], prints[:cut]
            keys, prints = keys[cut:], prints[cut:]
    yield keys, prints


def _close(prints: np.ndarray, pivots: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (a, b) of rows differ in at most ``max_bits`` bits."""
    left = np.arange(len(a))
    for column in pivots.T:  # the largest coordinate difference, one coordinate at a time
        left = left[np.abs(column[a[left]] - column[b[left]]) <= max_bits]
    return left[np.bitwise_count(prints[a[left]] ^ prints[b[left]]) <= max_bits]


def _small_bucket_links(keys, prints, pivots, max_bits):
    """Links between rows of one bucket, all buckets at once: row i with i + 1, i + 2, ..."""
    found, rows, step = [], np.arange(len(keys)), 1
    while True:
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        near = rows[_close(prints, pivots, rows, rows + step, max_bits)]
        found.append(np.stack([near, near + step]))
        step += 1
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def _large_bucket_links(prints, pivots, max_bits):
    """Links that connect a large bucket's groups, one per reached row.

    Grows a group from any row and drops what it reaches, so a dense group costs one comparison a row.
    """
    unseen, found = np.arange(len(prints)), []
    while len(unseen):
        frontier, unseen = [unseen[:1]], unseen[1:]
        while frontier and len(unseen):
            row, *rest = frontier.pop()
            if rest:
                frontier.append(np.array(rest))
            near = _close(prints, pivots, np.full(len(unseen), row), unseen, max_bits)
            if len(near):
                found.append(np.stack([np.full(len(near), row), unseen[near]]))
                frontier.append(unseen[near])
                unseen = np.delete(unseen, near)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def _stars(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of each row's group, given links between rows."""
    first = np.arange(count)
    while True:
        before = first.copy()
        np.minimum.at(first, b, first[a])
        np.minimum.at(first, a, first[b])
        first = first[first]
        if (first == before).all():
            return first


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``) within ``max_bits``.

    Pairs that other links already connect may be left out, so the links stay in proportion to the
    fingerprints, however dense a group is.
    """
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be below the number of blocks")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in _whole_buckets(batches):
            _, bucket, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            size = sizes[bucket]
            small = np.flatnonzero((size > 1) & (size <= _SMALL_BUCKET))
            for rows in [small, *(np.flatnonzero(bucket == n) for n in np.flatnonzero(sizes > _SMALL_BUCKET))]:
                own = found[rows]
                pivots = np.bitwise_count(own[:, None] ^ _REFERENCES).astype(np.int8)
                a, b = (_small_bucket_links(keys[rows], own, pivots, max_bits) if rows is small
                        else _large_bucket_links(own, pivots, max_bits))
                first = _stars(len(own), a, b)
                moved = np.flatnonzero(first != np.arange(len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[moved].view(np.int64)), pa.array(own[first[moved]].view(np.int64))], ["a", "b"])

    masks = F.array(*[F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(mask)))
                      for n, mask in enumerate(block_masks(max_bits, blocks))])
    return (prints.select("print", F.explode(masks).alias("key")).repartition("key")
            .sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits`` bits.
    Exact copies share a fingerprint and are compared once, however many there are.  Texts without
    words, null included, have fingerprint zero and are linked like any other.  Repeated rows fall in
    one component; a null ``doc_id`` never names one unless all of its ids are null; an empty table
    gives no rows.
    """
    printed = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits, blocks))
    rooted = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (printed.join(rooted.join(groups, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its document of smallest id."""
    keyed = docs.select(row_identity().alias("doc_id"), "text")
    found = near_duplicates(keyed, **options)
    return take_rows(docs, found.select(F.col("component_id").alias("identity")))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, four bits."""
    return near_duplicates(read_documents(spark, data_dir))
