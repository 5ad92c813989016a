"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  A document is taken to be toxic when at least one of its sentences
is, so sentence probabilities are combined by a noisy-or, and the sentence model is fitted through it to
the document labels.  A leak term, the chance of a toxic label without a toxic sentence, takes up wrong
labels.  Afterwards the sentence probabilities tell which sentences offend.

A text is as toxic as its worst passage, in the fit as in the scores: over a whole book, the small chances
that the model leaves to harmless sentences would add up and make any long text toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import checkpointed, read_documents
from tillroll.llm.words import hash_runs, locate_words, slices, texts_of

TRAINING_DOCUMENTS = 20_000  # the fit reads at most so many labelled documents, chosen by a hash
MOST_FEATURES = 2_000
LEAST_DOCUMENTS = 10  # that a feature word occurs in
LEAST_DEVIATION = 5.0  # standard errors between a word's toxic share and the overall share
HELD_OUT_FOLDS = 5
PASSAGE_SENTENCES = 50  # neighbours whose probabilities are combined
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 6)


def _lower(text: str) -> str:
    """Lower case of the same length, so positions stay; only one letter would grow."""
    return text.replace("\u0130", "i").lower()


def _features(lower: str) -> set[str]:
    """Distinct words, and the first letters of longer ones, which also know unseen endings."""
    words = set(_WORD.findall(lower))
    return words.union(*({word[:n] + "-" for word in words if len(word) > n} for n in _STEMS))


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct features."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentence(self, words: set[str]) -> float:
        return 1 / (1 + np.exp(-self.bias - sum(self.weights[word] for word in words)))

    def document(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and (start, end, probability) of sentences above one half."""
        known, lower = self.weights.keys(), _lower(text)
        toxic, offending = [0.0], []  # running sum of -log(1 - probability) over the sentences
        if not known.isdisjoint(_features(lower)):
            for match in _SENTENCE.finditer(lower):
                found = known & _features(match[0])
                score = min(float(self.sentence(found)), 1 - 1e-12) if found else 0.0
                toxic.append(toxic[-1] - np.log1p(-score))
                if score > 0.5:
                    offending.append((*match.span(), score))
        sums = np.array(toxic)
        worst = np.max(sums - sums[np.maximum(np.arange(len(sums)) - PASSAGE_SENTENCES, 0)])
        return float(-np.expm1(np.log1p(-self.leak) - worst)), offending


def _training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, toxic`` of at most ``most`` labelled documents, near copies once.

    Copies share the least hash of their five-word runs almost always; without them, one text that was
    copied a thousand times would make all of its words look toxic.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [hash_runs(locate_words([text.lower()]).hashes(), 5) for text in texts_of(batch["text"])]
            least = [int(own.min() >> np.uint64(1)) if len(own) else None for own in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], [*batch.schema.names, "sketch"])

    # The limit bounds the broadcast.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    schema = T.StructType([*found.schema, T.StructField("sketch", T.LongType())])
    once = F.coalesce("sketch", F.xxhash64("doc_id")).alias("sketch")
    return checkpointed(found.mapInArrow(sketched, schema).groupBy(once)
                        .agg(F.min(F.struct("doc_id", "text", "toxic")).alias("row")).select("row.text", "row.toxic"))


def _telling_features(texts: DataFrame) -> list[str]:
    """Features whose documents are toxic far more or less often than all."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen, toxic = Counter(), Counter()
            for text, label in zip(texts_of(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                words = _features(_lower(text.decode()))
                seen.update(words)
                if label:
                    toxic.update(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen)), pa.array(list(seen.values()), pa.int64()), pa.array([toxic[w] for w in seen], pa.int64())],
                ["word", "documents", "toxic"])

    rate = texts.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not rate or rate == 1:
        return []
    counts = (texts.mapInArrow(counted, "word string, documents long, toxic long").groupBy("word")
              .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")))
    deviation = F.abs(F.col("toxic") - rate * F.col("documents")) / F.sqrt(rate * (1 - rate) * F.col("documents"))
    return [row.word for row in counts.where(F.col("documents") >= LEAST_DOCUMENTS)
            .withColumn("deviation", deviation).where(F.col("deviation") >= LEAST_DEVIATION)
            .orderBy(F.desc("deviation"), "word").limit(MOST_FEATURES).collect()]


def _fit(bags: list[list[list[int]]], places: list[list[int]], toxic: np.ndarray, features: int,
         steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak of greatest penalised likelihood.

    ``bags`` hold the feature numbers of each document's sentences that have any, ``places`` the numbers of
    these sentences in their document.  With softplus s, a document is clean with probability
    exp(-sum of s(log-odds)), summed over its worst passage as the weights stand.
    """
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    sentences = [sentence for bag in bags for sentence in bag]
    row = np.repeat(np.arange(len(sentences)), [len(sentence) for sentence in sentences])
    column = np.array([feature for sentence in sentences for feature in sentence], np.int64)
    place = (owner << 40) + np.array([n for own in places for n in own], np.int64)
    first = np.searchsorted(place, place - PASSAGE_SENTENCES + 1)  # of the passage that a sentence ends
    known = np.concatenate([np.zeros(features), [-6.0, -3.0]])
    mean, square = np.zeros_like(known), np.zeros_like(known)
    centre, stiffness = np.concatenate([np.zeros(features), [-9.0, -3.0]]), np.concatenate([np.full(features, 0.05), [0.5, 0.01]])
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for step in range(1, steps + 1):
        bias, leak = known[-2:]
        odds = bias + np.bincount(row, known[column], len(sentences))
        sums = np.append(0, np.cumsum(np.logaddexp(0, odds)))
        passages = sums[1:] - sums[first]
        order = np.lexsort((-passages, owner))
        worst = order[np.unique(owner[order], return_index=True)[1]]
        edges = np.zeros(len(sentences) + 1)
        np.add.at(edges, first[worst], 1)
        np.add.at(edges, worst + 1, -1)
        total = np.full(len(bags), np.logaddexp(0, leak))
        total[owner[worst]] += passages[worst]
        slope = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        pull = slope[owner] * sigmoid(odds) * np.cumsum(edges)[:-1]
        gradient = np.append(np.bincount(column, pull[row], features), [pull.sum(), slope.sum() * sigmoid(leak)])
        gradient += stiffness * (known - centre)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        known = known - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return known[:-2], float(known[-2]), float(sigmoid(known[-1]))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model to ``labels (doc_id, toxic)``; without labels of both kinds it finds nothing toxic.

    Null labels and ids are skipped; of repeated labels the toxic one counts.
    """
    texts = _training_texts(docs, labels, most_documents)
    words = _telling_features(texts)
    if not words:
        return ToxicityModel({}, -20.0, 0.0)
    number = {word: n for n, word in enumerate(words)}

    def bagged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bags, places = [], []
            for text in texts_of(batch["text"]):
                found = [number.keys() & _features(part) for part in _SENTENCE.findall(_lower(text.decode()))]
                places.append([n for n, own in enumerate(found) if own])
                bags.append([sorted(number[word] for word in own) for own in found if own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bags, pa.list_(pa.list_(pa.int32()))), pa.array(places, pa.list_(pa.int32())), batch["toxic"].cast(pa.int32())],
                ["bag", "places", "toxic"])

    rows = texts.mapInArrow(bagged, "bag array<array<int>>, places array<int>, toxic int").collect()
    weights, bias, leak = _fit([row.bag for row in rows], [row.places for row in rows],
                               np.array([row.toxic for row in rows]) > 0, len(words))
    return ToxicityModel(dict(zip(words, weights.tolist(), strict=True)), bias, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs``, then ``toxic_score`` and ``offending (start, end, score)`` in characters.

    Empty and null texts score the leak; repeated rows score alike.
    """
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.document(text.decode()) for text in texts_of(batch["text"])]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in own] for _, own in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([score for score, _ in found], pa.float64()), pa.array(spans, span_type)],
                names)

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    names = [*docs.columns, "toxic_score", "offending"]
    schema = T.StructType([*docs.schema, T.StructField("toxic_score", T.DoubleType()),
                           *T._parse_datatype_string("offending array<struct<start int, end int, score double>>")])
    return docs.mapInArrow(scored, schema)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def train_on_folder(spark: SparkSession, data_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model of the folder's labels, but for those held out to measure it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    return train(docs, labels)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences; a fifth of the labels is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_toxicity(docs, train_on_folder(spark, data_dir, docs)).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"), "offending")
