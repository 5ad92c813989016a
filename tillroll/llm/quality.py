"""Quality filters as learned decision lists over text statistics.

Sequential covering: a rule is a conjunction of thresholds, grown on two thirds of the labelled rows
until it covers no good document, then pruned on the last third.  What it covers is set aside, and the
next rule is grown.  The rules become one ordered Spark conditional expression, so the filter itself
runs inside the JVM and can be read and edited.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import read_documents
from tillroll.llm.words import first_equal, hash_runs, locate_words, ranges, scatter, slices, texts_of

TRAINING_DOCUMENTS = 20_000  # the rules are learned from at most so many labelled documents
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MOST_RULES = 12
LEAST_PRECISION = 0.95  # of a rule, on the rows that prune it
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims"]
_BYTES = {"word_chars": [b for b in range(256) if b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r"],
          "n_symbols": b"#*$%&|<>", "n_capitals": range(65, 91), "n_exclaims": b"!"}


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def features() -> dict[str, Column]:
    """What rules may look at, from the statistics."""
    return {
        "words": F.col("n_words").cast("double"),
        "letters per word": _ratio("word_chars", "n_words"),
        "symbols per word": _ratio("n_symbols", "n_words"),
        "repeated lines per line": _ratio("n_dup_lines", "n_lines"),
        "repeated words per word": _ratio("n_repeat_words", "n_words"),
        "words per line": _ratio("n_words", "n_lines"),
        "capitals per letter": _ratio("n_capitals", "word_chars"),
        "exclamation marks per word": _ratio("n_exclaims", "n_words"),
    }


def _repeated_words(words, window: int) -> np.ndarray:
    """Words of each text under a window that its text has twice or more."""
    firsts = np.cumsum(words.counts) - words.counts
    first = ranges(firsts, np.maximum(words.counts - window + 1, 0))
    owner = words.owners()
    hashes = hash_runs(words.hashes(), window)[first] ^ scatter(owner[first].astype(np.uint64))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    maybe = first[order[np.append(same, False) | np.append(False, same)]] if len(first) else first
    found = [(text, words.joined[a:b]) for text, a, b in zip(
        owner[maybe].tolist(), words.starts[maybe].tolist(), words.ends[maybe + window - 1].tolist(), strict=True)]
    group = first_equal(found)
    twice = maybe[np.bincount(group, minlength=len(found))[group] > 1] if found else maybe
    change = np.bincount(twice, minlength=len(owner) + 1) - np.bincount(twice + window, minlength=len(owner) + 1)
    return np.bincount(owner[np.cumsum(change)[:len(owner)] > 0], minlength=len(words.counts))


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, then counts over the whole text (0 for null and empty texts).

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in eight-word windows that the text has at least twice, ``n_lines`` lines
    with a word.
    """
    other = [name for name in docs.columns if name != "text"]
    tables = {}
    for name, values in _BYTES.items():
        tables[name] = np.zeros(256, np.int64)
        tables[name][list(values)] = 1

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20):
            texts = texts_of(batch["text"])
            words = locate_words(texts)
            found = {"n_words": words.counts, "n_repeat_words": _repeated_words(words, REPEAT_WINDOW)}
            full = np.flatnonzero(words.counts)
            begin = words.starts[(np.cumsum(words.counts) - words.counts)[full]]
            for name, table in tables.items():
                found[name] = np.zeros(len(texts), np.int64)
                if len(full):
                    found[name][full] = np.add.reduceat(table[np.frombuffer(words.joined, np.uint8)], begin)
            lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
            found["n_lines"] = np.array([len(own) for own in lines])
            found["n_dup_lines"] = np.array([len(own) - len(set(own)) for own in lines])
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in other), *(pa.array(found[name], pa.int64()) for name in _STATISTICS)],
                [*other, *_STATISTICS])

    schema = T.StructType([*(docs.schema[name] for name in other), *(T.StructField(name, T.LongType()) for name in _STATISTICS)])
    return docs.select(*other, "text").mapInArrow(counted, schema)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(condition.holds(rows) for condition in rule)])


def _grow(rows: pd.DataFrame, bad: np.ndarray, names: list[str]) -> Rule:
    """Add the condition of greatest information gain until only bad rows are left."""
    rule: Rule = ()
    while bad.any() and not bad.all():
        best, before = (0.0, None), np.log2(bad.mean())
        for name in names:
            values = rows[name].to_numpy()
            for limit in np.unique(np.quantile(values, np.linspace(0, 1, 65))):
                for above in (True, False):
                    inside = values > limit if above else values <= limit
                    hits = int(bad[inside].sum())
                    if hits:
                        gain = hits * (np.log2(hits / inside.sum()) - before)
                        best = max(best, (gain, Condition(name, above, float(limit))), key=lambda pair: pair[0])
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[1].holds(rows)
        rows, bad = rows[inside], bad[inside]
    return rule


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, most: int = MOST_RULES) -> list[Rule]:
    """Ordered rules that pick out the bad rows; a random third of the rows prunes, the others grow."""
    names, rules = list(rows.columns), []
    pruning = np.random.default_rng(0).random(len(rows)) < 1 / 3
    while len(rules) < most and bad[~pruning].any():
        rule = _grow(rows[~pruning], bad[~pruning], names)
        scores = []
        for length in range(1, len(rule) + 1):
            hit = bad[pruning][_covered(rule[:length], rows[pruning])]
            scores.append((((2 * hit.sum() - len(hit)) / len(hit) if len(hit) else -1.0), -length, len(hit)))
        worth, length, hits = max(scores, default=(-1.0, 0, 0))
        if hits < 3 or (worth + 1) / 2 < LEAST_PRECISION:
            break
        rules.append(rule[:-length])
        left = ~_covered(rules[-1], rows)
        rows, bad, pruning = rows[left], bad[left], pruning[left]
    return rules


def rules_of_labels(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> list[Rule]:
    """Rules learned from ``labels (doc_id, quality)``, 0 for bad; none when nothing is labelled bad."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    # The limit bounds the broadcast and what is collected: a few numbers a document.
    rows = (text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
            .select("doc_id", "quality", *(column.alias(name) for name, column in features().items()))
            .toPandas().sort_values("doc_id", ignore_index=True))
    return learn_rules(rows[list(features())].astype(float), rows["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a row of statistics meets, in words; null if it meets none."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        found = F.when(meets, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``rejected_by`` and ``kept`` for every row of ``docs``.

    Short texts (also null and empty ones) and texts that mostly repeat themselves fail the base checks;
    the others are kept unless a rule rejects them.  Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (text_statistics(docs.select("doc_id", "text"))
            .withColumns({"base_failed": failed, "rejected_by": verdict(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, by rules learned from the folder's labels."""
    docs = read_documents(spark, data_dir)
    return judge(docs, rules_of_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
