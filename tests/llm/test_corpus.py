"""Corpus operators against brute force, on small rows that are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import (
    exact_dedup,
    licenses,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tillroll.llm.columns import join_groups
from tillroll.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, score string, kept string"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["alpha", "Beta,", "gamma", "delta.", "été", "中文", "x", "y|", "the", "of"]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 80))) for _ in range(60)]
    texts += [texts[3], texts[3] + " ", texts[7].replace(" ", "\n"), texts[9] + " more", None, None, "", " \t\n",
              "a" * 40_000, "z " * 9_000, "one", "<|endoftext|> one"]
    return [(None if n == 11 else n, text, rnd.choice(["en", "fr", None]), rnd.choice(["a", "a", "b", None]), "s", "s", "s")
            for n, text in enumerate(texts)] + [(5, texts[5], "en", "a", "s", "s", "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_takes_each_budget_exactly(docs, empty):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == docs.count() and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg({"taken": "sum", "size": "sum", "source_size": "first", "target": "first"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 0.5).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * found["size"].sum())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(row.text)) for row in mixed.collect()) == found["taken"].sum()
    assert mixing.mix_sources(empty).count() == 0


def test_simhash_components_equal_all_pairs(spark, docs, empty):
    prints = [0, 1, 3, 0xF, 0x1F, 0x3FF, 1 << 63, (1 << 64) - 1, 0xFF00FF00FF00FF00, 0xFF00FF00FF00FF0F]
    prints += [1 << n for n in range(40)]
    signed = [value - (1 << 64) if value >> 63 else value for value in prints]
    roots = {row.node: row.root for row in simhash.connected_components(simhash.near_links(
        spark.createDataFrame([(value,) for value in signed], "print long"))).collect()}
    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= simhash.MAX_BITS:
                assert roots.get(a, a) == roots.get(b, b)
    assert len({roots.get(value, value) for value in signed}) == 4
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert found[3].component_id == found[60].component_id == found[61].component_id == 3
    assert found[66].fingerprint == "0" * 16
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("digest_bytes", [16, 1])  # one byte makes digests collide
def test_exact_groups(docs, rows, empty, digest_bytes):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", row[1] or "") for row in rows]
    best = {}
    for row, text in zip(rows, plain, strict=True):
        rank = (-len(row[1] or ""), -1 if row[0] is None else row[0])
        best[text] = min(best.get(text, rank), rank)
    found = exact_dedup.duplicate_groups(docs, digest_bytes).collect()
    keep = {row.text_sha256: row.keep_id for row in found}
    assert len(found) == len(rows)
    assert all((keep[hashlib.sha256(text.encode()).hexdigest()] or 0) == max(rank[1], 0) for text, rank in best.items())
    assert exact_dedup.without_duplicates(docs).count() == len(best)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_shards_are_even_and_gapless(spark, empty):
    docs = spark.createDataFrame([(n, f"text {n} " * (n % 40 + 1), "en" if n % 3 else "fr") for n in range(900)],
                                 "doc_id long, text string, lang string")
    found = sharding.shard_by_tree(docs, shards=5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert sharding.shard_by_tree(empty, shards=8).count() == 0


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    # Groups of many sizes in two languages, one of them larger than a shard; null and repeated rows among them.
    texts = [(f"text {n} " * (n % 9 + 1), copies) for n, copies in enumerate([*range(1, 60), 150, 300, *[1] * 900])]
    texts += [("large " * 20, 900), (None, 40), ("", 3)]
    rows = [(n, text, lang) for n, (text, lang) in enumerate((text, "en" if k % 3 else None) for text, copies in texts for k in range(copies))]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string").repartition(5)
    found = sharding.shard_by_tree(docs, shards=6).toPandas()
    assert len(found) == len(rows) + 1
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.02 * sizes.min()
    text_of = {row[0]: row[1] or "" for row in rows}
    shards = found.assign(text=found["doc_id"].map(text_of)).groupby("text")["shard"].nunique()
    assert shards[shards > 1].index.tolist() == ["large " * 20]
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])


def test_repeated_windows_equal_brute_force(spark, empty):
    rnd = random.Random(3)
    texts = {n: " ".join(rnd.choice("ab") for _ in range(rnd.randint(0, 60))) for n in range(200)} | {900: None, 901: "a " * 400}
    seen, removed = set(), {}
    for key, text in texts.items():
        words = (text or "").split()
        gone = set()
        for start in range(len(words) - 5):
            window = tuple(words[start:start + 6])
            gone.update(range(start, start + 6) if window in seen else ())
            seen.add(window)
        removed[key] = len(gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {row.doc_id: row.n_removed for row in substrings.remove_repeats(docs, 6, 2).collect()} == removed
    assert substrings.remove_repeats(empty).count() == 0


def test_long_texts_have_the_tokens_of_the_whole(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = tokens.TokenCounter(file.read(), chunk=100, overlap=10)
    texts = [row[1] or "" for row in rows if len(row[1] or "") < 20_000] + ["a" * 3000, " " * 900, "中文字" * 400, "é\n\n" * 500]
    assert counter.counts(texts) == [len(whole.encode(text)) for text in texts]


def test_packed_pieces_cover_every_document(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    found = packing.pack_sequences(docs, path, tokens=64, windows=4, gap=3).toPandas()
    ids = {row[0]: array("I", [*whole.encode(row[1] or "", add_special_tokens=False).ids, 2]).tobytes() for row in rows}
    for row in found.itertuples():
        own = ids[None if row.doc_id != row.doc_id else int(row.doc_id)][4 * row.start:4 * (row.start + row.length)]
        assert own == row.ids and zlib.crc32(own) == row.ids_crc32
    assert found["length"].sum() == sum(len(own) // 4 for own in ids.values()) + len(ids[5]) // 4
    lengths = found.groupby("sequence_id")["length"].sum()
    assert all(61 <= length <= 64 or length & (length - 1) == 0 for length in lengths)
    assert packing.pack_sequences(empty, path).count() == 0


def test_toxicity_finds_the_offending_sentence(spark, empty):
    # Invented insults: "grumbox" marks the toxic texts.
    rnd = random.Random(2)
    clean = lambda: " ".join(rnd.choice("sun rain tree river stone cloud path hill".split()) for _ in range(6))
    texts = [f"{clean()}. {clean() + ' grumbox' if n % 4 == 0 else clean()}. {clean()}" for n in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("doc_id >= 300").collect()
    assert all((row.toxic_score >= 0.5) == (row.doc_id % 4 == 0 and row.text is not None) for row in found)
    assert all("grumbox" in row.text[span.start:span.end] for row in found for span in row.offending)
    assert toxicity.score_toxicity(docs, toxicity.train(empty, labels)).where("toxic_score > 0.1").count() == 0


def test_length_alone_is_not_toxic(spark):
    # Invented insults: "grumbox" marks the toxic texts, "storm" is a weak hint.
    texts = [(n, "rain on the hill. " * 3 + ("you grumbox" if n % 4 == 0 else "a tree")) for n in range(400)]
    model = toxicity.train(spark.createDataFrame([(n, f"{n} {text} {n}") for n, text in texts], "doc_id long, text string"),
                           spark.createDataFrame([(n, int(n % 4 == 0)) for n, _ in texts], "doc_id long, toxic int"))
    clean = "rain on the hill. " * 50_000
    assert model.document(clean)[0] < 0.5 <= model.document(clean + "you grumbox")[0]
    hinted = toxicity.ToxicityModel({"grumbox": 12.0, "storm": 1.0}, -9.0, 0.01)
    assert hinted.document("a storm on the hill. " * 50_000)[0] < 0.1


def test_quality_statistics_and_rules(spark, docs, rows, empty):
    found = {row.doc_id: row for row in quality.judge(docs, []).collect()}
    for row in rows:
        text = row[1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        own = found[row[0]]
        assert (own.n_words, own.word_chars, own.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
    texts = [(n, "plain words " * 15 + ("## " * 9 if n % 3 == 0 else "")) for n in range(300)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)], "doc_id long, quality int")
    rules = quality.rules_of_labels(labelled, labels)
    rejected = quality.judge(labelled, rules).where("rejected_by is not null").collect()
    assert {row.doc_id for row in rejected} == set(range(0, 300, 3))
    assert quality.judge(empty, rules).count() == 0


def test_nearest_licence_file_is_inherited(spark, empty):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
             ("main.c", "int x;"), ("a/b/c/d.c", "int y;"), ("a/own.c", "Licensed under the Apache License, Version 2.0.\nint z;"),
             (None, None)]
    found = {row.path: row for row in licenses.license_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[path].license for path in ("main.c", "a/b/c/d.c", "a/own.c", None)] == ["MIT", "CC-BY-NC-4.0", "Apache-2.0", None]
    assert found["a/b/c/d.c"].license_path == "a/b/COPYING.txt"


def test_notices_do_not_depend_on_the_number_of_files(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3."] + [f"plain words {n}" for n in range(199)]
    files = spark.createDataFrame([(text,) for text in texts], "text string")
    many = files.crossJoin(spark.range(100).select())
    assert licenses.term_weights(many) == pytest.approx(licenses.term_weights(files))
    found = licenses.find_notices(many).where("license is not null").groupBy("license").count().collect()
    assert [tuple(row) for row in found] == [("GPL-3.0", 100)]


def test_notice_inside_a_long_line():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, {"": 5.6, "the": 1.1, "under": 2.0}, licenses.LEAST_COSINE)
    around = "Rain fell on the hill and the river rose. "
    assert finder.nearest(around + "Released under the MIT License. " + around) == ("MIT", 1.0)
    minified = "function(a,b){return a+b};" * 2_000
    assert finder.nearest(f"/*! Licensed under the Apache License,\n * Version 2.0. */{minified}")[0] == "Apache-2.0"
    assert finder.nearest(around * 50 + "Written under the MIT professor.") == (None, 0.0)


def test_licence_texts_headers_and_reworded_notices():
    finder = licenses.NoticeFinder(licenses.TEMPLATES, {"": 5.6, "the": 1.1, "of": 1.1, "to": 1.2, "and": 1.2, "a": 1.2},
                                   licenses.LEAST_COSINE)
    texts = licenses.license_texts()
    for name, text in texts.items():
        assert finder.nearest("Copyright (c) 2020 The Authors\n\n" + text)[0] == name
    assert finder.nearest("/* " + texts["BSD-2-Clause"] + " */\n" + "int a = b + c;\n" * 3_000)[0] == "BSD-2-Clause"
    header = ("This file is part of Foo. Foo is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
              "{} Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n"
              "(at your option) any later version.")
    notices = {
        "This project is licensed under the MIT License.": "MIT", "MIT License": "MIT", '"license": "MIT"': "MIT",
        "Permission is hereby granted, free of charge...": "MIT", "BSD 3-Clause License": "BSD-3-Clause",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0",
        header.format("General", "3"): "GPL-3.0", header.format("General", "2"): "GPL-2.0", header.format("Lesser General", "2.1"): "LGPL-2.1",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "Available under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0", "The river is free of ice.": None}
    assert {text: finder.nearest(text)[0] for text in notices} == notices


def test_unknown_terms_are_not_replaced_by_those_further_up(spark):
    files = [("LICENSE", "This project is licensed under the MIT License."), ("a.c", "int a;"),
             ("vendor/LICENSE", "All rights reserved. Do not copy."), ("vendor/a.c", "int a;"), ("vendor/deep/b.c", "int b;"),
             ("notes/NOTICE", "Written by many people."), ("notes/c.c", "int c;")]
    found = {row.path: (row.license, row.license_path) for row in
             licenses.license_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a.c"] == found["notes/c.c"] == ("MIT", "LICENSE")
    assert found["vendor/a.c"] == found["vendor/deep/b.c"] == found["vendor/LICENSE"] == (None, "vendor/LICENSE")


def test_columns_of_any_name_survive(spark, docs):
    extra = ["_identity", "identity", "_copy", "copy", "_words", "words", "_row", "row", "_taken", "taken", "n.dots"]
    wide = docs.select("doc_id", "text", "source", *[F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in extra])
    for frame in (exact_dedup.without_duplicates(wide), simhash.one_of_each_group(wide), mixing.mixed_documents(wide)):
        rows = frame.collect()
        assert frame.columns == wide.columns and rows
        assert all(row[name] == f"{name} {-1 if row.doc_id is None else row.doc_id}" for row in rows for name in extra)


def test_offending_spans_fit_the_original_text():
    # An invented insult; the first letter would grow when lower-cased.
    text = "İİİİ harmless words. You GRUMBOX! Bye."
    (start, end, _), = toxicity.ToxicityModel({"grumbox": 12.0}, -6.0, 0.01).document(text)[1]
    assert text[start:end] == " You GRUMBOX"


def test_groups_join_alike_whether_hot_or_not(spark):
    # Made-up keys: "a" has most rows, 1,200 others have one or two.
    keys = ["a"] * 3000 + [f"k{n}" for n in range(1200)] + ["k7", ""]
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, key string").repartition(4)
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("first"))
    found = join_groups(rows, groups, "key", "size").collect()
    assert sorted((r.n, r.size, r.first) for r in found) == [
        (n, keys.count(key), keys.index(key)) for n, key in enumerate(keys)]
    assert join_groups(rows.limit(0), groups.limit(0), "key", "size").isEmpty()


def test_components_of_a_star_a_chain_and_a_loop(spark):
    links = [(500, n) for n in range(1000, 3000)] + [(n, n + 1) for n in range(100, 130)] + [(7, 7), (9, 8), (8, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == (
        dict.fromkeys(range(1000, 3000), 500) | dict.fromkeys(range(101, 131), 100) | {9: 8})
    assert len(found) == 2031
