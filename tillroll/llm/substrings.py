"""Removing passages that already occur earlier in the corpus.

A window is a run of consecutive words.  Neighbouring windows that share their minimiser, the least
hash of the short word runs in them, travel as one packed string (a super-k-mer) to the bucket of that
minimiser, so equal windows always meet.  There windows are sorted by hash, runs of equal hashes are
compared word for word, and all but the first occurrence of each window are marked.  Strings that
repeat within a task are marked there and sent once.

Short runs that are common in the corpus come last in the choice of minimisers.  Windows made of nothing
else, as in widespread notices, travel one by one to buckets of their own hashes.  So no bucket grows with
how common a phrase is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import checkpointed, read_documents
from tillroll.llm.words import (
    Words,
    first_equal,
    hash_runs,
    locate_words,
    ranges,
    slices,
    sliding_least,
    texts_of,
)

WINDOW_WORDS = 20
ANCHOR_WORDS = 3
BUCKET_WINDOWS = 4_000_000  # windows of a usual bucket at most
LARGEST_COMMON = 1_000_000  # common short runs known to every task: eight bytes each
_BUCKETS_PER_PARTITION = 4
_COUNTED_RUNS = 64  # one short run of so many is counted to find the common ones
_KNOWN_WINDOWS = 100_000  # windows of common runs alone that a task remembers having sent
_LATE = np.uint64(1 << 63)
_MARKS = ["id_key", "text_key", "start", "windows"]


def _anchors(words: Words, anchor: int) -> np.ndarray:
    return hash_runs(words.hashes(), anchor) >> np.uint64(1)


def _super_kmers(words: Words, window: int, anchor: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows and bucket hash of each run of windows that travel together.

    The last value says which of them are single windows of ``common`` short runs only.
    """
    firsts = np.cumsum(words.counts) - words.counts
    valid = ranges(firsts, np.maximum(words.counts - window + 1, 0))
    anchors = _anchors(words, anchor)
    if len(common):
        found = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
        anchors = np.where(found, anchors | _LATE, anchors)
    least = sliding_least(anchors, window - anchor + 1)[valid]
    alone = least >= _LATE
    if alone.any():
        least[alone] = hash_runs(words.hashes(), window)[valid[alone]]
    breaks = np.flatnonzero((np.diff(valid) != 1) | (np.diff(least) != 0) | alone[1:] | alone[:-1]) + 1
    starts = np.append(0, breaks) if len(valid) else breaks
    return valid[starts], np.diff(np.append(starts, len(valid))), least[starts], alone[starts]


def _plan_buckets(docs: DataFrame, anchor: int) -> tuple[int, np.ndarray]:
    """The number of buckets and the sorted hashes of short runs common enough to overload one.

    Only the spread of the work depends on them, so one short run of ``_COUNTED_RUNS`` is counted, in all texts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            chosen = _anchors(locate_words(texts_of(batch["text"])), anchor)[number % _COUNTED_RUNS::_COUNTED_RUNS]
            runs, counts = np.unique(chosen, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int64)), pa.array(counts)], ["run", "times"])

    counted = checkpointed(docs.select("text").mapInArrow(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times")))
    total = counted.agg(F.sum("times")).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(_BUCKETS_PER_PARTITION * partitions, total * _COUNTED_RUNS // BUCKET_WINDOWS)
    # A short run leads at most as many windows as it has places in one, fewer than 20 by default.
    least = total / min(16 * buckets, LARGEST_COMMON)
    common = counted.where(F.col("times") > least).select("run").toPandas()["run"]
    return buckets, np.sort(common.to_numpy(np.int64)).astype(np.uint64)


def _row_batch(bucket, packed, marks) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(packed, pa.binary()),
         *(pa.array(column, pa.list_(pa.int64())) for column in marks)], ["bucket", "packed", *_MARKS])


def _sent_before(strings: list[bytes], places: list[tuple], known: dict[bytes, tuple]) -> list[bool]:
    """Which strings the task has already sent from an earlier place; the others are remembered."""
    if len(known) > _KNOWN_WINDOWS:
        known.clear()
    before = [known.get(string, place) < place for string, place in zip(strings, places, strict=True)]
    known.update((string, place) for string, place, sent in zip(strings, places, before, strict=True) if not sent)
    return before


def _sent_strings(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Per task slice and bucket, its packed strings and where each comes from.

    Rows without ``packed`` are windows already known to repeat.
    """
    buckets, runs = _plan_buckets(docs, anchor)
    common = docs.sparkSession.sparkContext.broadcast(runs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, known = zstandard.ZstdCompressor(level=3), {}
        for number, batch in enumerate(slices(batches)):
            keys = [batch[name].to_numpy() for name in ("id_key", "text_key")]
            order = np.lexsort(keys[::-1])  # so that the first of equal strings is the earliest
            texts = texts_of(batch["text"])
            words = locate_words([texts[n] for n in order])
            first, windows, least, alone = _super_kmers(words, window, anchor, common.value)
            begin, end = words.starts[first], words.ends[first + windows + window - 2]
            strings = [words.joined[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            owner = np.repeat(np.arange(len(texts)), words.counts)[first]
            start = first - (np.cumsum(words.counts) - words.counts)[owner]
            marks = [keys[0][order][owner], keys[1][order][owner], start, windows]
            repeated = first_equal(strings) != np.arange(len(strings))
            single = np.flatnonzero(alone & ~repeated)
            places = list(zip(*(column[single].tolist() for column in marks[:3]), strict=True))
            repeated[single] = _sent_before([strings[n] for n in single], places, known)
            if repeated.any():
                yield _row_batch([number % buckets], [None], [[column[repeated]] for column in marks])
            bucket = (least % np.uint64(buckets)).astype(np.int64)
            sent = np.flatnonzero(~repeated)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            groups = np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1) if len(sent) else []
            yield _row_batch([bucket[own[0]] for own in groups],
                             [packer.compress(b"\n".join([strings[n] for n in own])) for own in groups],
                             [[column[own] for own in groups] for column in marks])

    return docs.select("text", "id_key", "text_key").mapInArrow(
        cut, "bucket int, packed binary, " + ", ".join(f"{name} array<bigint>" for name in _MARKS))


def _repeats_in_bucket(table: pa.Table, window: int) -> Iterator[list[np.ndarray]]:
    """Marks (id_key, text_key, start, windows) of every window that occurred earlier."""
    known = table.filter(table["packed"].is_null())
    if known.num_rows:
        yield [known[name].combine_chunks().flatten().to_numpy() for name in _MARKS]
    sent = table.filter(table["packed"].is_valid())
    if not sent.num_rows:
        return
    unpacker = zstandard.ZstdDecompressor()
    strings = [string for packed in sent["packed"].to_pylist() for string in unpacker.decompress(packed).split(b"\n")]
    marks = [sent[name].combine_chunks().flatten().to_numpy() for name in _MARKS]
    order = np.lexsort(marks[2::-1])
    marks, strings = [column[order] for column in marks], [strings[n] for n in order]
    repeated = first_equal(strings) != np.arange(len(strings))
    yield [column[repeated] for column in marks]

    left = np.flatnonzero(~repeated)
    words = locate_words([strings[n] for n in left])
    first = ranges(np.cumsum(words.counts) - words.counts, words.counts - window + 1)
    hashes = hash_runs(words.hashes(), window)[first]
    by_hash = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[by_hash]) == 0
    doubtful = np.sort(by_hash[np.append(same, False) | np.append(False, same)])
    found = [words.joined[a:b] for a, b in zip(words.starts[first[doubtful]].tolist(),
                                               words.ends[first[doubtful] + window - 1].tolist(), strict=True)]
    again = first[doubtful[first_equal(found) != np.arange(len(found))]]  # by word number, earliest first
    owner = np.repeat(np.arange(len(left)), words.counts)[again]
    start = marks[2][left][owner] + again - (np.cumsum(words.counts) - words.counts)[owner]
    yield [marks[0][left][owner], marks[1][left][owner], start, np.ones(len(again), np.int64)]


def _marked_windows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    names = _MARKS

    def judged(table: pa.Table) -> pa.Table:
        parts = [pa.table([pa.array(column, pa.int64()) for column in marks], names)
                 for marks in _repeats_in_bucket(table, window)]
        return pa.concat_tables(parts)

    return (_sent_strings(docs, window, anchor).groupBy("bucket")
            .applyInArrow(judged, ", ".join(f"{name} long" for name in names)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``, whose ids are integers.

    A word goes when a window over it also starts earlier: in a document of smaller ``doc_id``, or
    earlier in its own.  Windows are judged on the input texts.  ``kept_text`` joins the other words by
    single spaces.  Null and empty texts have no words.  Null ids come first; rows with one id are
    ordered by a hash of their texts, and rows that repeat id and text count as one and lose the same
    words.  An empty table gives no rows.
    """
    if not 0 < anchor <= window:
        raise ValueError("anchor must be between 1 and the window length")
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id_key"),
                        F.hash("text").cast("long").alias("text_key"))
    once = F.collect_list(F.struct("start", "windows")).alias("spans")
    spans = (_marked_windows(keyed, window, anchor).groupBy("id_key", "text_key").agg(once)
             .select("id_key", "text_key", F.col("spans.start").alias("starts"), F.col("spans.windows").alias("windows")))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, texts = [], [], []
            for text, starts, windows in zip(texts_of(batch["text"]), batch["starts"].to_pylist(),
                                             batch["windows"].to_pylist(), strict=True):
                words = text.split()
                keep = bytearray(b"\1") * len(words)
                for start, count in zip(starts or (), windows or (), strict=True):
                    keep[start:start + count + window - 1] = bytes(count + window - 1)
                counts.append(len(words))
                removed.append(len(words) - sum(keep))
                texts.append(b" ".join(compress(words, keep)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    schema = T.StructType([docs.schema["doc_id"],
                           *T._parse_datatype_string("n_words long, n_removed long, kept_text string")])
    return (keyed.join(spans, ["id_key", "text_key"], "left").select("doc_id", "text", "starts", "windows")
            .mapInArrow(kept, schema))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because a passage of 20 words occurred before."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
