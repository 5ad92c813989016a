"""Licences of repository files.

Notices are found by the cosine of sparse TF-IDF vectors between passages of a file and licence
templates.  Files without a notice of their own inherit the licence file of the nearest directory
above them, by joins over paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import checkpointed
from tillroll.llm.words import slices, texts_of

LEAST_COSINE = 0.7
LEAST_SHARE = 0.01  # of the files; rarer terms weigh alike
LEAST_FULL_COSINE = 0.9  # of full licence texts, which are copied rather than reworded
SHORT_NOTICE = 8  # terms; shorter notices must match in full
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
TERMS_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"  # states terms even if they are not recognised
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices(name: str, kind: str, version: str) -> list[str]:
    short, full = name.split("-")[0], f"GNU {kind} Public License"
    spelled = [version, f"v{version}"] + ([f"{version}.0", f"v{version}.0"] if "." not in version else [])
    return [f"This program is licensed under the {full}, version {version}.",
            "you can redistribute it and/or modify it under the terms of the " + full + " as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later version.",
            f"{short}v{version}", *(text for number in spelled for text in (
                f"{full} {number}", f"{full} version {number}", f"{short} {number}", f"{short} version {number}"))]


# Names, usual notices and standard headers by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "BSD 3-Clause", "New BSD License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright. CC0 1.0 Universal.", "CC0 1.0"],
    "MIT": ["Released under the MIT License.", "MIT License", "SPDX-License-Identifier: MIT", "Licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "Permission is hereby granted, free of charge"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL 2.0"],
    **{name: _gnu_notices(name, *words) for name, words in _GNU.items()},
    **{f"CC-{short}-4.0": [f"This work is licensed under a Creative Commons {full} 4.0 International License.",
                           f"Creative Commons {full} 4.0", f"CC {short} 4.0"] for short, full in _CREATIVE_COMMONS.items()},
}


def license_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    folder = resources.files("tillroll.llm") / "license_texts"
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}


_TERM = re.compile(r"[^\W_]+(?:\.\d+)*")


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def term_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequencies of the terms in at least ``LEAST_SHARE`` of all files; '' stands for all rarer ones.

    They follow from shares of the files, so a notice is found alike in a small and a large repository.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Counter({"": batch.num_rows})
            for text in texts_of(batch["text"]):
                found.update(set(_terms(text.decode())))
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], ["term", "files"])

    counts = checkpointed(files.select("text").mapInArrow(counted, "term string, files long")
                          .groupBy("term").agg(F.sum("files").alias("files")))
    total = (counts.where("term = ''").agg(F.max("files")).first()[0]) or 0
    # At most the terms of an average file, divided by the least share.
    common = counts.where((F.col("term") != "") & (F.col("files") >= LEAST_SHARE * total)).collect()
    return {row.term: 1 - math.log(row.files / total) for row in common} | {"": 1 - math.log(LEAST_SHARE)}


@dataclass
class _Template:
    license: str
    length: int  # in terms
    vector: dict[str, float]
    least: float


class NoticeFinder:
    """The template nearest to any run of as many words of a text, so a notice may stand inside a line or span several.

    Short notices must be there in full, as one other word makes another licence of them.  Where a notice
    is part of a full licence text, the text decides, since licences also name each other.
    """

    def __init__(self, templates: Mapping[str, Iterable[str]], weights: Mapping[str, float], least: float):
        self.weights = weights
        self.templates = [self._template(name, _terms(text), least) for name, texts in templates.items() for text in texts]
        self.full = [self._template(name, _terms(text), LEAST_FULL_COSINE) for name, text in sorted(license_texts().items())]
        self.telling = {term for template in self.templates for term in self._needed(template.vector, template.least)}

    def _template(self, name: str, terms: list[str], least: float) -> _Template:
        return _Template(name, len(terms), self._vector(terms), least if len(terms) >= SHORT_NOTICE else 1 - 1e-9)

    @staticmethod
    def _needed(vector: dict[str, float], least: float) -> list[str]:
        """Terms of which a passage must have one to reach the least cosine: all but the lightest."""
        light, mass = 0, 0.0
        terms = sorted(vector, key=vector.get)
        while light < len(terms) and mass + vector[terms[light]] ** 2 < least**2:
            mass, light = mass + vector[terms[light]] ** 2, light + 1
        return terms[light:]

    def _vector(self, terms: Iterable[str]) -> dict[str, float]:
        rare = self.weights[""]
        found = {term: count * self.weights.get(term, rare) for term, count in Counter(terms).items()}
        norm = math.sqrt(sum(value * value for value in found.values())) or 1.0
        return {term: value / norm for term, value in found.items()}

    def _cosine(self, template: _Template, terms: Iterable[str]) -> float:
        own = self._vector(terms)
        return sum(value * own.get(term, 0.0) for term, value in template.vector.items())

    def _full_text(self, terms: list[str], notice: int) -> tuple[str | None, float]:
        """The full licence text around a notice that starts at a term."""
        present, best = set(terms), (0.0, None)
        for template in self.full:
            if sum(value * value for term, value in template.vector.items() if term in present) < template.least**2:
                continue
            last = max(len(terms) - template.length, 0)
            first, step = max(notice - template.length, 0), template.length // 16 + 1
            for start in {min(start, last) for start in (*range(first, notice, step), notice)}:
                cosine = round(self._cosine(template, terms[start:start + template.length]), 9)
                if cosine >= template.least:
                    best = max(best, (cosine, template.license), key=lambda found: found[0])
        return best[1], best[0]

    def nearest(self, text: str) -> tuple[str | None, float]:
        """Licence and cosine of the best passage; none when no passage is near enough to its template."""
        terms = _terms(text)
        if self.telling.isdisjoint(terms):
            return None, 0.0
        number = {term: n for n, term in enumerate(dict.fromkeys(terms))}
        places = np.array([number[term] for term in terms])
        weights = np.array([self.weights.get(term, self.weights[""]) for term in number])
        squares = np.append(0.0, np.cumsum(weights[places] ** 2))
        best = (0.0, 0, None, 0)
        for template in self.templates:
            shared = {number[term]: value for term, value in template.vector.items() if term in number}
            if sum(value * value for value in shared.values()) < template.least**2 - 1e-9:
                continue
            values = np.zeros(len(number))
            values[list(shared)] = list(shared.values())
            products = np.append(0.0, np.cumsum((values * weights)[places]))
            size = min(template.length, len(terms))
            # Not below the cosine, and equal to it where no term repeats.
            bound = (products[size:] - products[:-size]) / np.sqrt(squares[size:] - squares[:-size]) + 1e-6
            starts = np.flatnonzero(bound >= max(template.least, best[0]))
            compared = set()  # a notice may be repeated on thousands of lines
            for start in starts[np.argsort(-bound[starts], kind="stable")].tolist():
                if bound[start] < best[0] or best[0] > 1 - 1e-9 and best[1] >= size:
                    break
                passage = tuple(terms[start:start + size])
                if passage in compared:
                    continue
                compared.add(passage)
                cosine = round(self._cosine(template, passage), 9)
                if cosine >= template.least:
                    best = max(best, (cosine, size, template.license, start), key=lambda found: found[:2])
        full = self._full_text(terms, best[3]) if best[2] else (None, 0.0)
        return full if full[0] else (best[2], best[0])


def find_notices(files: DataFrame, templates: Mapping[str, Iterable[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """All columns of ``files`` but ``text``, then ``license`` and ``cosine``; null and 0 when nothing reaches ``least``."""
    finder = NoticeFinder(templates, term_weights(files), least)
    other = [name for name in files.columns if name != "text"]

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [finder.nearest(text.decode()) for text in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in other), pa.array([name for name, _ in found], pa.string()),
                 pa.array([cosine for _, cosine in found], pa.float64())], [*other, "license", "cosine"])

    schema = T.StructType([*(files.schema[name] for name in other),
                           *T._parse_datatype_string("license string, cosine double")])
    return files.select(*other, "text").mapInArrow(scanned, schema)


def _ancestors(directory: Column) -> Column:
    """The directory and all above it, the root as an empty string."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def license_files(files: DataFrame, templates: Mapping[str, Iterable[str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of ``files (path, text, ...)``.

    Returns its columns but ``text``, then ``license``, ``cosine`` (of its own notice, else 0), ``origin``
    (``own``, ``inherited`` or null) and ``license_path``.  Of several licence files in a directory, the
    nearest to its template counts, then the first path.  A directory whose licence file matches no template
    has terms of its own: files there have a null licence, not the one further up, and ``license_path``
    names that file.  Null paths inherit nothing; null and empty
    texts have no notice of their own; repeated rows are judged alike; an empty table gives no rows.
    """
    parts = F.split("path", "/")
    found = checkpointed(find_notices(files, templates, least).withColumns({
        "directory": F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"),
        "is_license": F.coalesce(F.rlike(F.element_at(parts, -1), F.when(F.col("license").isNull(), TERMS_FILE)
                                         .otherwise(LICENSE_FILE)), F.lit(False))}))
    stated = (found.where("is_license")
              .groupBy(F.col("directory").alias("above"))
              .agg(F.min(F.struct((-F.col("cosine")).alias("order"), F.col("path").alias("license_path"), "license")).alias("best"))
              .select("above", "best.license_path", F.col("best.license").alias("inherited")))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "license_path", "inherited")).alias("nearest")
    # Joined per directory, so a directory with most of the files is looked up once.
    inherited = (found.where("license is null and directory is not null").select("directory").distinct()
                 .withColumn("above", F.explode(_ancestors(F.col("directory")))).join(stated, "above")
                 .groupBy("directory").agg(nearest).select("directory", "nearest.license_path", "nearest.inherited"))
    own = F.col("license").isNotNull()
    kept = [name for name in files.columns if name != "text"]
    return found.join(inherited, "directory", "left").select(
        *kept, F.coalesce("license", "inherited").alias("license"), "cosine",
        F.when(own, "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        F.when(own, F.col("path")).otherwise(F.col("license_path")).alias("license_path"))
