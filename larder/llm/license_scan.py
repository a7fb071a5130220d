"""Licence notices in documents, by a trained classifier of paragraphs.

A logistic regression over word n-grams tells the licence families and ``unknown``
apart.  It learns from the notices below, whole and in part, from the usual wordings
with each licence's names, and from the corpus for ``unknown``: every line counts there,
save those that speak of licences.  Only n-grams of the notices carry weight, so the
model is sparse, and lines that hold the same ones are learnt as one.  Half of the lines
teach; a notice has to score above nearly all lines of the other half.  A prediction counts
only if the paragraph also holds most n-grams of one of the family's notices.

A paragraph is a run of lines that are not blank.  A notice may be wrapped over
several lines and stand among other text: wherever a paragraph has word sequences
of a notice, the words that the notice would take there are scored.  Words are runs of
letters and digits, so punctuation and the marks of comments in source files don't
count, and a line of these is blank.

Null and empty texts hold no notice.  Repeated notices are all reported, one row
for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import grams, slices, split_words, text_bytes
from larder.session import fresh_path, remove_own_folder

UNKNOWN = "unknown"
#: Notices that name each family's licence, or begin its text.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "All rights reserved": ["All rights reserved."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL": ["Released under the Mozilla Public License 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
WORDINGS = [
    "Released under the {}",
    "Licensed under the {}",
    "Distributed under the {}",
    "This project is licensed under the {}",
    "Available under the terms of the {}",
]
NAMES = {
    "AGPL": ["GNU Affero General Public License v3.0", "GNU AGPLv3 License"],
    "Apache": ["Apache License 2.0", "Apache 2.0 License"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "CC-BY": ["Creative Commons Attribution 4.0 License"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC0": ["Creative Commons Zero 1.0 License"],
    "GPL": ["GNU General Public License v3.0", "GNU General Public License v2.0", "GNU GPLv3 License"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License v2.1"],
    "MIT": ["MIT License"],
    "MPL": ["Mozilla Public License 2.0"],
}
#: Identifiers that follow "SPDX-License-Identifier:".
SPDX = {
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC0": ["CC0-1.0"],
    "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    "Unlicense": ["Unlicense"],
}
#: Lines with one of these may be notices in other words and don't stand for ``unknown``.
NOTICE_LIKE = r"(?i)licen[cs]|copyright|copyleft|spdx|rights reserved|redistribut|creative commons|\bcc[ -]by"
#: Bytes between words; all beyond ASCII count as letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LONGEST_GRAM = 3
#: All corpus lines together weigh as much as so many notices at most.
UNKNOWN_WEIGHT = 4_000
FALSE_ALARMS = 0.001
MATCH = 0.8


@dataclass
class TextWords:
    """Words: hashes, and the text, line (from 1) and paragraph of each."""

    hashes: np.ndarray
    text: np.ndarray
    line: np.ndarray
    paragraph: np.ndarray

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of up to ``LONGEST_GRAM`` words inside a paragraph, and the first word of each."""
        found = []
        for n in range(1, LONGEST_GRAM + 1):
            h = grams(self.hashes, n)
            first = np.flatnonzero(self.paragraph[: len(h)] == self.paragraph[n - 1 :]) if len(h) else np.zeros(0, np.int64)
            found.append((h[first], first))
        hashes, firsts = (np.concatenate(x) for x in zip(*found))
        return hashes, firsts


def text_words(texts: pa.Array) -> TextWords:
    words = split_words(texts, lower=True, blank=BETWEEN)
    feeds = np.append(0, np.cumsum(words.data == 10))
    text, line = words.text_of_word(), feeds[words.starts]
    begins = (np.diff(text, prepend=-1) != 0) | (np.diff(line, prepend=-1) > 1)
    return TextWords(words.hashes, text, line - feeds[text_bytes(texts)[1][text]] + 1, np.cumsum(begins) - 1)


@dataclass
class LicenceModel:
    families: list[str]
    #: Known n-grams, sorted; their weights, a column for each family; the family's value without any n-gram.
    known: np.ndarray
    weights: np.ndarray
    base: np.ndarray
    #: For each notice its family's column and its n-grams' places in ``known``.
    notices: list[tuple[int, np.ndarray]]
    #: Where the notices have their longest n-grams: place in ``known``, notice, first word; sorted. And each notice's words.
    places: np.ndarray
    sizes: list[int]
    least: float = 0.5

    def features(self, texts: pa.Array) -> np.ndarray:
        """Pairs of paragraph and known n-gram, each once."""
        words = text_words(texts)
        first, gram = self.hits(words)
        return np.stack(np.divmod(np.unique(words.text[first] * len(self.known) + gram), len(self.known)), axis=1)

    def hits(self, words: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """First word and place in ``known`` of each known n-gram, in the order of the words."""
        hashes, first = words.grams()
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[at] == hashes)
        hit = hit[np.argsort(first[hit], kind="stable")]
        return first[hit], at[hit]

    def find(self, texts: pa.Array) -> list[tuple[int, int, str, float, float]]:
        """Row, line, family, probability and match of each notice; of those that overlap, the best match."""
        words = text_words(texts)
        first, gram = self.hits(words)
        low, high = (np.searchsorted(self.places[:, 0], gram, side) for side in ("left", "right"))
        hit = np.repeat(np.arange(len(gram)), high - low)
        place = self.places[np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]]
        # Each shared n-gram tells where the notice would begin; words put in or left out shift that.
        begins = np.stack([words.paragraph[first[hit]], place[:, 1], first[hit] - place[:, 2]], axis=1)
        begins, votes = np.unique(begins, axis=0, return_counts=True)
        found = []
        for (paragraph, notice, begin), n in zip(begins.tolist(), votes.tolist()):
            size, (family, wanted) = self.sizes[notice], self.notices[notice]
            if n < min(2, size - LONGEST_GRAM + 1):
                continue
            a, b = np.searchsorted(words.paragraph, [paragraph, paragraph + 1])
            a, b = max(begin - size // 4, a), min(begin + size + size // 4, b)
            held = np.unique(gram[slice(*np.searchsorted(first, [a, b]))])
            match = np.isin(wanted, held).mean()
            if match < MATCH:
                continue
            chance = self.probabilities(np.stack([np.zeros_like(held), held], axis=1), np.zeros(1, np.int64))[0]
            if 1 - chance[0] > self.least and chance[1:].argmax() + 1 == family:
                found.append((-match, -n, max(begin, a), begin + size, family, chance[family]))
        taken, out = np.zeros(len(words.text), bool), []
        for match, _, a, b, family, chance in sorted(found):
            if not taken[a:b].any():
                taken[a:b] = True
                out.append((int(words.text[a]), int(words.line[a]), self.families[family], float(chance), float(-match)))
        return sorted(out)

    def probabilities(self, pairs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        total = np.tile(self.base, (len(rows), 1))
        np.add.at(total, np.searchsorted(rows, pairs[:, 0]), self.weights[pairs[:, 1]])
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def templates() -> list[tuple[str, str]]:
    """All notices that are looked for, with their family."""
    found = [(f, n) for f, notices in NOTICES.items() for n in notices]
    found += [(f, wording.format(name)) for f, names in NAMES.items() for name in names for wording in WORDINGS]
    return found + [(f, f"SPDX-License-Identifier: {name}") for f, names in SPDX.items() for name in names]


def gram_lists(model: LicenceModel, texts: pa.Array) -> pa.Array:
    """The places in ``known`` of each text's n-grams."""
    pairs = model.features(texts)
    cuts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs[:, 1], pa.int32()))


def unknown_lines(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(grams, teaches, n)``: all lines that speak of no licence, counted by the known n-grams they hold.

    Every other line of a document teaches; the rest are there to calibrate on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        for part in (part for batch in batches for part in slices(batch)):
            lines = pc.split_pattern(part.column("text"), "\n")
            text, lines = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
            place = np.arange(len(text)) - np.searchsorted(text, text)
            teaches = pa.array((place + part.column("shift").to_numpy()[text]) % 2 == 0)
            plain = pc.invert(pc.or_(pc.match_substring_regex(lines, NOTICE_LIKE), pc.equal(pc.utf8_trim_whitespace(lines), "")))
            yield pa.record_batch({"grams": gram_lists(shared.value, lines.filter(plain)), "teaches": teaches.filter(plain)})

    shift = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("shift")
    found = docs.where("text IS NOT NULL").select("text", shift).mapInArrow(find, "grams array<int>, teaches boolean")
    return found.groupBy("grams", "teaches").agg(F.count("*").alias("n"))


def least_chance(lines: DataFrame, model: LicenceModel) -> float:
    """The chance of being a notice that all but ``FALSE_ALARMS`` of the ``lines`` stay below, its odds to one percent."""
    shared = lines.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            grams, rows = batch.column("grams"), np.arange(batch.num_rows)
            pairs = np.stack([np.repeat(rows, grams.value_lengths()), grams.flatten()], axis=1)
            unknown = shared.value.probabilities(pairs, rows)[:, 0]
            odds = np.log(np.clip(1 - unknown, 1e-15, 1)) - np.log(np.clip(unknown, 1e-15, 1))
            yield pa.record_batch({"odds": pa.array(np.rint(100 * odds).astype(np.int32)), "n": batch.column("n")})

    # Some thousand rows at most, however many lines there are.
    counts = sorted(lines.select("grams", "n").mapInArrow(judge, "odds int, n bigint").groupBy("odds").agg(F.sum("n")).collect())
    if not counts:
        return 0.0
    odds, n = np.array(counts).T
    return float(1 / (1 + np.exp(-odds[np.searchsorted(np.cumsum(n), (1 - FALSE_ALARMS) * n.sum())] / 100)))


def fit(docs: DataFrame) -> LicenceModel:
    """Learn from the notices and from all lines of the corpus."""
    spark, families = docs.sparkSession, [UNKNOWN, *NOTICES]
    texts = [(families.index(f), n) for f, n in templates()]
    words = [text_words(pa.array([n])) for _, n in texts]
    notices = [np.unique(w.grams()[0]) for w in words]
    known = np.unique(np.concatenate(notices))
    places = sorted((int(np.searchsorted(known, h)), i, k) for i, w in enumerate(words) for k, h in enumerate(grams(w.hashes, min(LONGEST_GRAM, len(w.hashes)))))
    model = LicenceModel(families, known, np.zeros((len(known), len(families))), np.zeros(len(families)), [(f, np.searchsorted(known, g)) for (f, _), g in zip(texts, notices)], np.array(places), [len(w.hashes) for w in words])
    path = fresh_path(spark, "licence_lines")
    unknown_lines(docs, model).write.parquet(path)
    lines = spark.read.parquet(path)
    learnt = [(f, part) for f, n in texts for part in (n, "Note: " + n, n + " All rights reserved.")]
    learnt += [(f, " ".join(n.split()[: len(n.split()) // 2])) for f, n in texts if len(n.split()) > 12]
    learnt = learnt * 10 + [(0, w) for _, n in texts for w in n.split()]
    held = gram_lists(model, pa.array([t for _, t in learnt])).to_pylist()
    taught = spark.createDataFrame([(g, float(f), 1.0) for g, (f, _) in zip(held, learnt)], "grams array<int>, label double, weight double")
    total = lines.where("teaches").agg(F.sum("n")).first()[0] or 1
    weight = F.col("n") * min(1.0, UNKNOWN_WEIGHT / total)
    taught = taught.union(lines.where("teaches").select("grams", F.lit(0.0), weight)).withColumn("grams", F.col("grams").cast("array<string>"))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(known))], "grams", "features")
    regression = LogisticRegression(family="multinomial", regParam=1e-4, elasticNetParam=0.5, standardization=False, weightCol="weight")
    fitted = regression.fit(vectors.transform(taught))
    model.weights, model.base = fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray()
    model.least = max(model.least, least_chance(lines.where("NOT teaches"), model))
    remove_own_folder(spark, path)
    return model


def notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, match)``: every confirmed notice, and the line it begins in, from 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = shared.value
        for part in (part for batch in batches for part in slices(batch)):
            out = model.find(part.column("text"))
            row, line, family, probability, match = zip(*out) if out else [()] * 5
            found = {"doc_id": part.column("doc_id").take(pa.array(row, pa.int64())), "paragraph": pa.array(line, pa.int32()), "family": pa.array(family, pa.string())}
            yield pa.record_batch({**found, "probability": pa.array(probability, pa.float64()), "match": pa.array(match, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, paragraph int, family string, probability double, match double")
