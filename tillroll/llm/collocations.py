"""Collocations: phrases whose words occur together far more often than by chance.

Frequent phrases are found one word at a time.  Those of the words so far lie in a double-array trie
that every task has; numpy advances the states of all text positions at once.  Where the states of a
position and of the one after it both accept, a phrase one word longer may be frequent, as its parts
are.  Only such candidates are counted, per task and then over all tasks.  A trie never holds more than
``TRIE_PHRASES`` phrases; further ones go through the texts in tries of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import checkpointed, read_documents
from tillroll.llm.words import slices, texts_of
from tillroll.operators.ranking import global_row_number
from tillroll.session import join_dimension, new_work_path

MOST_WORDS = 5
LEAST_COUNT = 100
BEST_PHRASES = 2000
TRIE_PHRASES = 1_000_000
_COUNTED_WORDS = 300_000  # distinct words that a task counts before it passes them on
_STRETCH = 1 << 10  # words per stored row, about: readers hold thousands of rows at a time
_AT_ONCE = 1 << 21  # text positions that numpy handles together
_TEXT_BYTES = 4 << 20
_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")
_SPREAD = 32
_POSITIONS = "words array<int>, states array<int>"


class _Known(dict):
    """Numbers of words; 0 for all others."""

    def __missing__(self, word: bytes) -> int:
        return 0


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, with a full stop wherever a phrase cannot go on."""
    text, start = text.lower().translate(_BREAKS), 0
    while start < len(text):
        end = text.find(b" ", start + _TEXT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].replace(b".", b" . ").split()
        start = end


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n``; the row without a word counts all words of the language."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, own in seen.items():
                own.pop(b".", None)
                own[None] = own.total()
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.binary()).cast(pa.string()),
                    pa.array(own.values(), pa.int64())], ["lang", "word", "n"])
            seen.clear()

        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), texts_of(batch["text"]), strict=True):
                for words in _tokens(text):
                    seen[lang].update(words)
            if sum(map(len, seen.values())) > _COUNTED_WORDS:
                yield from counts()
        yield from counts()

    return docs.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _stretches(words: np.ndarray, states: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What the accepted phrases of ``length`` words cover, with a 0 after every gap, in rows that end in 0."""
    words, states = np.append(words, 0), np.append(states, 0)
    live = np.flatnonzero(states)
    edges = np.zeros(len(words) + length, np.int64)
    edges[live] += 1
    edges[live + length] -= 1
    covered = np.cumsum(edges)[:len(words)] > 0
    words = np.where(covered, words, 0)
    kept = covered | np.append(False, covered[:-1])
    words, states = words[kept].astype(np.int32), states[kept].astype(np.int32)
    gaps = np.flatnonzero(words == 0) + 1
    cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(_STRETCH, len(words), _STRETCH))]) if len(gaps) else gaps
    for part in zip(np.split(words, cuts), np.split(states, cuts), strict=True):
        if len(part[0]):
            yield part


def _lists(rows: Iterable[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One column of lists per name."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    ends = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*column, np.zeros(0, np.int32)]), pa.int32()))
         for column in columns], names)


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_AT_ONCE`` text positions, so that memory does not follow the files."""
    for batch in batches:
        ends, start = batch["words"].offsets.to_numpy(), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _AT_ONCE, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _stored(rows: DataFrame) -> DataFrame:
    """Rows kept as Parquet in the shared folder, where numbers that repeat take little room."""
    path = new_work_path(rows.sparkSession, "phrases")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _blocks(numbered: DataFrame, size: int) -> list[DataFrame]:
    """The rows in blocks of ``size`` consecutive ids; one empty block if there are none."""
    count = numbered.agg(F.max("id")).first()[0] or 1
    return [numbered.where(F.col("id").between(start, start + size - 1)) for start in range(1, count + 1, size)]


def _number_words(docs: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """``words, states`` of all texts: numbers of the frequent words, 0 for others and for breaks."""
    rows, blocks = docs.withColumn("ids", F.array().cast("array<int>")), _blocks(words, most)
    for block in blocks:
        known: dict[str, _Known] = defaultdict(_Known)
        for row in block.select("lang", "phrase", "id").toLocalIterator():
            known[row.lang][row.phrase.encode()] = row.id
        shared, last = docs.sparkSession.sparkContext.broadcast(dict(known)), block is blocks[-1]

        def numbered(batches: Iterable[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = []
                for lang, text, ids in zip(batch["lang"].to_pylist(), texts_of(batch["text"]), batch["ids"], strict=True):
                    numbers = shared.value.get(lang, _Known())
                    parts = [np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)) for part in _tokens(text)]
                    own, before = np.concatenate([*parts, np.zeros(1, np.int32)]), ids.values.to_numpy()
                    found.append(own + before if len(before) else own)
                if last:
                    ids = np.concatenate(found)
                    yield _lists(_stretches(ids, ids, 1), ["words", "states"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [batch["lang"], batch["text"], _lists([(ids,) for ids in found], ["ids"])["ids"]], ["lang", "text", "ids"])

        rows = _stored(rows.mapInArrow(numbered, _POSITIONS if last else rows.schema))
    return rows


class Trie:
    """One level of a double-array trie: where the words of known phrases lead on to longer ones.

    The phrase that follows ``parent`` by ``word`` lies in slot ``base[parent] + word``, which names its
    parent, as slots of different parents are mixed.
    """

    def __init__(self, parents: np.ndarray, words: np.ndarray, phrases: np.ndarray):
        """All arrays are sorted by parent; numbers start at 1."""
        self.first = int(parents[0]) if len(parents) else 1
        heads = np.flatnonzero(np.diff(parents, prepend=0))
        sizes = np.diff(np.append(heads, len(parents)))
        self.base = np.zeros(int(parents[-1]) - self.first + 1 if len(parents) else 0, np.int64)
        self.reach = reach = int(words.max(initial=0)) + 1  # words beyond lead nowhere
        random = np.random.default_rng(0)
        self.owner = np.zeros(4 * len(parents) + reach, np.int32)
        for run in np.argsort(-sizes, kind="stable"):
            own = words[heads[run]:heads[run] + sizes[run]]
            tries = random.integers(0, len(self.owner) - reach + 1, 16)
            free = np.flatnonzero(~self.owner[tries[:, None] + own].any(axis=1))
            if len(free):
                base = tries[free[0]]
            else:
                base = len(self.owner)
                self.owner = np.append(self.owner, np.zeros(max(reach, len(self.owner) // 4), np.int32))
            self.base[parents[heads[run]] - self.first] = base
            self.owner[base + own] = parents[heads[run]]
        self.phrase = np.zeros(len(self.owner), np.int32)
        if len(parents):
            self.phrase[self.base[parents - self.first] + words] = phrases

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; 0 where no known phrase goes on."""
        row = states.astype(np.int64) - self.first
        here = np.flatnonzero((row >= 0) & (row < len(self.base)) & (words > 0) & (words < self.reach))
        slots = self.base[row[here]] + words[here]
        after = np.zeros(len(states), np.int32)
        after[here] = np.where(self.owner[slots] == states[here], self.phrase[slots], 0)
        return after


def _advance(rows: DataFrame, phrases: DataFrame, length: int, most: int) -> DataFrame:
    """``words, states`` where each state stands for the frequent phrase of ``length`` words there."""
    rows, blocks = rows.withColumn("after", F.array().cast("array<int>")), _blocks(phrases, most)
    for block in blocks:
        table = np.array([tuple(row) for row in block.select("parent", "last_word", "id").toLocalIterator()], np.int32).reshape(-1, 3)
        shared = rows.sparkSession.sparkContext.broadcast(Trie(*table[np.lexsort(table.T[::-1])].T))
        last = block is blocks[-1]

        def advanced(batches: Iterable[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in _portions(batches):
                words, states, before = (batch[name].flatten().to_numpy() for name in ("words", "states", "after"))
                after = shared.value.advance(states, np.append(words[length - 1:], np.zeros(length - 1, np.int32))[:len(words)])
                after = after + before if len(before) else after
                if last:
                    yield _lists(_stretches(words, after, length), ["words", "states"])
                else:
                    ends = pc.subtract(batch["words"].offsets, batch["words"].offsets[0])
                    yield pa.RecordBatch.from_arrays(
                        [batch["words"], batch["states"], pa.ListArray.from_arrays(ends.cast(pa.int32()), pa.array(after))],
                        ["words", "states", "after"])

        rows = _stored(rows.mapInArrow(advanced, _POSITIONS if last else rows.schema))
    return rows


def _longer_phrases(rows: DataFrame, length: int, least: int) -> DataFrame:
    """``parent, last_word, n`` of the phrases of ``length`` words that occur ``least`` times or more."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            words, states = batch["words"].flatten().to_numpy(), batch["states"].flatten().to_numpy()
            at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            keys, n = np.unique(states[at].astype(np.int64) << 32 | words[at + length - 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["key", "n"])

    return (rows.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.shiftright("key", 32).cast("int").alias("parent"), F.col("key").bitwiseAND((1 << 32) - 1).cast("int").alias("last_word"), "n"))


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n_words, n`` of all phrases of up to ``most_words`` words that occur ``least_count``
    times in a language, and ``lang, total`` with each language's words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = checkpointed(_word_counts(docs).where((F.col("n") >= least_count) | F.col("word").isNull()))
    words = global_row_number(counts.where("word is not null").withColumnRenamed("word", "phrase"),
                              [F.desc("n"), F.col("lang"), F.col("phrase")], "id")
    found, rows = [words], _number_words(docs, words, trie_phrases)
    for length in range(2, most_words + 1):
        before = found[-1].select(F.col("id").alias("parent"), "lang", F.col("phrase").alias("start"))
        longer = (_longer_phrases(rows, length, least_count).join(before, "parent")
                  .join(words.select(F.col("id").alias("last_word"), F.col("phrase").alias("end")), "last_word")
                  .select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n", "parent", "last_word"))
        found.append(global_row_number(longer, [F.col("parent"), F.col("last_word")], "id"))
        if length < most_words:
            rows = _advance(rows, found[-1], length, trie_phrases)
    tables = [table.select("lang", "phrase", F.lit(n).alias("n_words"), "n") for n, table in enumerate(found, 1)]
    return reduce(DataFrame.unionByName, tables), counts.where("word is null").select("lang", F.col("n").alias("total"))


def association(count: str, total: str, first: str, rest: str) -> F.Column:
    """floor(1000 * count * total / (first * rest)), exact beyond 64 bits."""
    wide = [F.col(name).cast("decimal(19,0)") for name in (count, total, first, rest)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])


def mine_collocations(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                      best: int = BEST_PHRASES, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two words or more per language.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r`` times among ``n``
    words; its score is 1000 * a * n / (l * r), rounded down, for the cut where that is lowest.  Phrases
    that occur only inside one longer phrase are left out.  Ties go to the more frequent phrase, then by
    bytes.  A null language is ``und``; null and empty texts have no words; repeated rows count again;
    an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, most_words, least_count, trie_phrases)
    words, cut = F.split("phrase", " "), F.col("cut")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = checkpointed(
        phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"),
                                            F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
        .withColumns({"first": F.array_join(F.slice(words, F.lit(1), cut), " "),
                      "rest": F.array_join(F.slice(words, cut + 1, F.col("n_words") - cut), " ")})
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    inside = (cuts.where("cut = n_words - 1 and l = a").select("lang", F.col("first").alias("phrase"))
              .unionByName(cuts.where("cut = 1 and r = a").select("lang", F.col("rest").alias("phrase"))).distinct())
    lowest = (join_dimension(cuts, totals, "lang", "inner").withColumnRenamed("total", "n")
              .withColumn("score", association("a", "n", "l", "r"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("cell"))
              .select("lang", "phrase", "cell.*").join(inside, ["lang", "phrase"], "left_anti"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # A language's best phrases are among the best of each of its parts, so no task ranks them all.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))).orderBy(*order)
    return (lowest.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to five words in each language of the documents."""
    return mine_collocations(read_documents(spark, data_dir))
