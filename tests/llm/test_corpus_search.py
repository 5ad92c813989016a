"""Collocations, document fingerprints and hard negatives against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations, fingerprints, hard_negatives


def _phrases_by_hand(rows, most, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = []
    for (lang, phrase), a in frequent.items():
        longer = (key[1] for key, n in frequent.items() if key[0] == lang and len(key[1]) > len(phrase) and n >= a)
        if any(phrase == other[i:i + len(phrase)] for other in longer for i in range(len(other))):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        found.append((lang, " ".join(phrase), a, *cuts[k], totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((row for row in found if row[0] == lang), key=lambda row: (-row[6], -row[2], row[1].encode()))
        ranked += [(lang, n, *row[1:]) for n, row in enumerate(own[:best], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("trie_phrases", [1_000_000, 9])  # few phrases make many tries
def test_collocations_equal_a_count_of_all_phrases(spark, trie_phrases):
    rnd = random.Random(1)
    words = ["Of", "the", "new", "york", "city", "é", "a\x1cb", "x", "state", "A"]
    rows = [(rnd.choice(["en", "en", "fr", None]), " ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", "\n"])
                                                            for _ in range(rnd.randint(0, 60))) + " new york city" * rnd.randint(0, 2))
            for _ in range(120)] + [("en", None), ("en", ""), ("xx", "\t"), ("long", "so it goes " * 30_000)]
    rows += rows[:5]
    docs = spark.createDataFrame([(*row, 1, "") for row in rows], "lang string, text string, n long, word string").repartition(3)
    found = collocations.mine_collocations(docs, 5, 4, 30, trie_phrases).collect()
    assert sorted(map(tuple, found)) == _phrases_by_hand(rows, 5, 4, 30)


def test_stored_words_are_read_in_small_portions():
    words = np.arange(1, 5_000_001, dtype=np.int32) % 10
    rows = list(collocations._stretches(words, words, 1))
    assert max(len(row) for row, _ in rows) < 2000
    portions = list(collocations._portions([collocations._lists(rows, ["words", "states"])]))
    assert max(len(portion["words"].flatten()) for portion in portions) <= 1 << 21
    assert (np.concatenate([portion["words"].flatten() for portion in portions])[:len(words)] == words).all()


def test_collocations_of_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(7 * 10**12 + 1, 3 * 10**13 + 7, 9 * 10**12 + 5, 8 * 10**12 + 3), (100, 10**13, 100, 100)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").select(collocations.association("a", "n", "l", "r")).collect()
    assert [row[0] for row in found] == [1000 * a * n // (left * right) for a, n, left, right in rows]


TEXTS = ["", "word", "One. Two! Three?\nFour.\n\nFive\n", "a" * 5000, "中文。" * 300, " \n\n\n ", "x\n" * 400, "Sentence here. " * 90]


def test_fingerprints_of_equal_texts_only_are_equal(spark):
    texts = [*TEXTS, *[text + "!" for text in TEXTS], *TEXTS, None]
    found = [row[0] for row in spark.createDataFrame([(text,) for text in texts], "text string")
             .select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert all((a == b) == ((s or "") == (t or "")) for a, s in zip(found, texts) for b, t in zip(found, texts))
    node = lambda text: hashlib.sha256(text.encode()).hexdigest()
    sections = [node(node("One. Two! Three?\n") + node("Four.\n") + node("\n") + node("")), node(node("Five\n") + node(""))]
    assert found[2].startswith(node("".join(sections)))


def test_likeness_follows_the_share_of_sentences_and_locates_edits(spark):
    rnd = random.Random(4)
    sentence = lambda: " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(8)) + "."
    lines = [" ".join(sentence() for _ in range(3)) for _ in range(20)]
    edited = [*lines[:4], sentence(), *lines[5:11], lines[11] + " " + sentence(), *lines[12:]]
    rows = [("\n".join(lines), "\n".join(edited)), ("\n".join(lines), " ".join(sentence() for _ in range(60))), ("", None), ("", "text")]
    one, other = (fingerprints.fingerprint(F.col(name)) for name in ("one", "other"))
    near, far, same, none = spark.createDataFrame(rows, "one string, other string").select(
        fingerprints.likeness(one, other).alias("likeness"), fingerprints.edited_paragraphs(one, other).alias("edited")).collect()
    shared = Fraction(2 * 57, 60 + 59)
    assert near.likeness == pytest.approx(float(shared), abs=0.02) and near.edited == [5, 12]
    assert far.likeness == 0 and same.likeness == 1 and none.likeness == 0


def _negatives_by_hand(rows):
    rows = sorted((key, label, [int(np.floor(256 * x)) for x in vector]) for key, label, vector in rows
                  if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector))
    found = []
    for key, label, vector in rows:
        if key % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), n, own) for n, own, other in rows if n != key)
        for positive, n, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(other, score) for score, other, own in scored
                       if own != label and 30 * -positive <= 100 * -score <= 90 * -positive][:10]
            found += [(key, n, rank, other, -positive, -score) for rank, (other, score) in enumerate(fitting, 1)]
    return sorted(found)


def test_hard_negatives_equal_a_comparison_with_all_rows(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 150, "ANCHOR_BLOCK": 9}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(9, 6))
    vectors = [(centres[n % 9] + rnd.normal(scale=0.2, size=6)).tolist() for n in range(400)]
    rows = [(n, n % 4, vector) for n, vector in enumerate(vectors)] + [(400 + n, n % 3, vectors[1]) for n in range(60)]  # copies
    rows += [(500, None, vectors[0]), (510, 1, None), (520, 1, [float("nan")] * 6), (530, 1, [None] * 6), (540, 1, [float("inf")] * 6),
             (550, 1, [0.0] * 6), (560, 2, vectors[3][:4]), (-10, 1, vectors[9]), (570, 7, vectors[2])]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, label int, embedding array<double>, leaf int").repartition(4)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == _negatives_by_hand(rows)


def test_distance_ranges_pass_over_far_leaves():
    rnd = np.random.default_rng(1)
    rows = np.floor(256 * (10 * rnd.normal(size=(8, 4))[rnd.integers(0, 8, 3000)] + rnd.normal(scale=0.1, size=(3000, 4))))
    tree = hard_negatives.SplitTree(rows[:1000])
    leaf, low, high = tree.place(rows)
    tree.learn_ranges(low, high)
    least, greatest = tree.score_bounds(rows[:50])
    scores = rows[:50] @ rows.T
    assert ((least[:, leaf] <= scores) & (scores <= greatest[:, leaf])).all()
    assert (greatest < scores.max(1)[:, None] * 0.9).mean() > 0.5


def test_no_embeddings_give_no_negatives(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(frame, F.lit(True)).count() == 0
