"""Licence scans: which paragraphs of a corpus state a licence, and which one.

A multinomial logistic regression over word and word-pair features names the
licence family of a paragraph. It is trained on notices that are cut, extended
and thinned out at random, against a bounded sample of the corpus as background.
Its probabilities are calibrated on held-out paragraphs, and one below the
threshold found there means "no licence". A prediction counts as confirmed once a
known notice of that family is found in the paragraph; licence talk without such
a notice is reported as ``unknown``.

Long paragraphs are read in overlapping stretches, so a notice inside one is not
drowned by the words around it.

Defined results for odd input: null and empty texts hold no licence; rows that
repeat a document get equal results; an empty table gives an empty result;
further columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import tokens as words
from fleetlake.llm.rows import bodies, bounded_sample

# Customary notices by licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "distributed under the License is distributed on an AS IS basis without warranties or conditions"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL": ["This work is licensed under the GNU General Public License",
            "under the terms of the GNU General Public License",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "ISC": ["Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "EPL": ["made available under the terms of the Eclipse Public License 2.0"],
    "ODbL": ["made available under the Open Database License",
             "Any rights in individual contents of the database are licensed under the Database Contents License"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "public domain": ["dedicated to the public domain under CC0 1.0 Universal",
                      "This work is in the public domain",
                      "This is free and unencumbered software released into the public domain"],
    "all rights reserved": ["All rights reserved", "Copyright. All rights reserved. No part may be reproduced"],
}
FAMILIES = ["", *NOTICES]
STRETCH = 60
OVERLAP = 20
MAX_BACKGROUND = 3000
COPIES = 60
CONFIRMED = 0.6
FALSE_ALARMS = 0.001


def _grams(tokens: list[bytes]) -> set[bytes]:
    return {*tokens, *(a + b" " + b for a, b in zip(tokens, tokens[1:]))}


@dataclass(frozen=True)
class LicenceModel:
    """Weights of one row per feature and one column per family; the first column is "no licence".

    ``lift`` is the most that a feature can add to any family's lead over "no
    licence"; features that add less than ``least`` cannot make a licence.
    """

    vocabulary: dict[bytes, int]
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    threshold: float
    notices: tuple[tuple[int, frozenset[bytes]], ...]
    lift: dict[bytes, float]
    least: float

    def classify(self, tokens: list[bytes]) -> tuple[str, float, float] | None:
        """(family, probability, share of its best notice found), or None without a licence."""
        lift, pairs = self.lift, zip(tokens, tokens[1:])
        known = lift.keys() & {*tokens, *(a + b" " + b for a, b in pairs if a in lift and b in lift)}
        if sum(map(lift.__getitem__, known)) < self.least:
            return None
        known = [self.vocabulary[gram] for gram in known]
        z = (self.weights[known].sum(axis=0) + self.bias) * self.scale
        p = np.exp(z - z.max())
        p /= p.sum()
        if 1 - p[0] < self.threshold:
            return None
        family, grams = 1 + int(p[1:].argmax()), _grams(tokens)
        match = max(len(notice & grams) / len(notice) for k, notice in self.notices if k == family)
        return (FAMILIES[family] if match >= CONFIRMED else "unknown"), float(1 - p[0]), match


def train(background: list[bytes], seed: int = 7) -> LicenceModel:
    """Fit and calibrate the model on varied notices against paragraphs of the corpus."""
    rng = np.random.default_rng(seed)
    notices = [(k, words(text.encode())) for k, family in enumerate(FAMILIES) if k for text in NOTICES[family]]
    known = [frozenset(_grams(tokens)) for _, tokens in notices]
    vocabulary = {gram: i for i, gram in enumerate(sorted(frozenset().union(*known)))}
    plain = [tokens for tokens in ([*words(text)][:STRETCH] for text in background) if tokens and not any(
        len(notice & _grams(tokens)) >= CONFIRMED * len(notice) for notice in known)] or [[b"text"]]
    rows, target = [], []
    for k, tokens in notices:
        for copy in range(COPIES):
            kept = [w for w in tokens if copy == 0 or len(tokens) < 6 or rng.random() > 0.1]
            before, after = (plain[rng.integers(len(plain))][:rng.integers(12)] for _ in range(2))
            rows.append([*before, *kept, *after] if copy else kept)
            target.append(k)
    loose = sorted({w for _, tokens in notices for w in tokens})
    for tokens in plain:
        rows.append([*tokens, *(loose[i] for i in rng.integers(len(loose), size=rng.integers(4)))])
        target.append(0)
    x = np.zeros((len(rows), len(vocabulary)), dtype=np.float32)
    for i, tokens in enumerate(rows):
        x[i, [vocabulary[g] for g in _grams(tokens) if g in vocabulary]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[target]
    held_out = rng.random(len(rows)) < 0.2
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)

    def probabilities(part: np.ndarray, scale: float = 1.0) -> np.ndarray:
        z = (part @ weights + bias) * scale
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    fit_x, fit_y = x[~held_out], y[~held_out]
    for _ in range(300):
        error = (fit_y - probabilities(fit_x)) / len(fit_x)
        weights += 4 * (fit_x.T @ error - 1e-5 * weights)
        bias += 4 * error.sum(axis=0)
    test_x, test_y = x[held_out], y[held_out]
    loss = lambda scale: -np.log((probabilities(test_x, scale) * test_y).sum(axis=1) + 1e-9).mean()
    scale = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=loss)
    p = 1 - probabilities(test_x, scale)[:, 0]
    alarms = np.sort(p[test_y[:, 0] == 1])
    threshold = float(np.quantile(alarms, 1 - FALSE_ALARMS)) if len(alarms) else 0.5
    lead = (weights[:, 1:] - weights[:, :1]).max(axis=1).tolist()
    least = -np.log(len(FAMILIES)) / scale - float((bias[1:] - bias[0]).max())
    return LicenceModel(vocabulary, weights, bias, float(scale), min(max(threshold, 0.5), 0.95),
                        tuple((k, notice) for (k, _), notice in zip(notices, known)),
                        {gram: lead[i] for gram, i in vocabulary.items()}, float(least))


def paragraphs(text: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """(line number, words) of each paragraph, long ones in overlapping stretches."""
    for number, line in enumerate(text.split(b"\n")):
        tokens = words(line)
        for start in range(0, max(1, len(tokens) - OVERLAP), STRETCH - OVERLAP):
            if tokens:
                yield number, tokens[start:start + STRETCH]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         max_background: int = MAX_BACKGROUND) -> DataFrame:
    """(doc, licence, confidence, found) for every document.

    ``found`` lists line, family, probability and match of every licence
    paragraph; ``licence`` is the family of the most certain one, null if none.
    """
    texts = bodies(docs, id_col, text_col)
    # A paragraph from anywhere in each text, and 1,000 characters from anywhere in it.
    draw, lines = F.xxhash64("doc"), F.split(F.col("body").cast("string"), "\n")
    line = F.element_at(lines, (F.pmod(draw, F.size(lines)) + 1).cast("int"))
    begin = F.pmod(F.shiftrightunsigned(draw, 20), F.greatest(F.length("line") - 999, F.lit(1))) + 1
    drawn = texts.select("doc", line.alias("line")).select(
        "doc", F.substring("line", begin.cast("int"), F.lit(1000)).cast("binary").alias("line"))
    sample = bounded_sample(drawn, F.col("doc"), max_background)
    model = train([bytes(row.line) for row in sample.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                                   ("match", pa.float64())]))
        for batch in batches:
            rows = []
            for body in batch.column(1):
                best: dict[tuple[int, str], dict] = {}
                for line, tokens in paragraphs(body.as_py()):
                    if verdict := model.classify(tokens):
                        family, probability, match = verdict
                        if (line, family) not in best or match > best[line, family]["match"]:
                            best[line, family] = {"line": line, "family": family, "probability": probability, "match": match}
                rows.append(list(best.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc", "found"])

    doc = texts.schema["doc"].dataType.simpleString()
    found = texts.select("doc", "body").mapInArrow(
        run, f"doc {doc}, found array<struct<line:int,family:string,probability:double,match:double>>")
    top = F.array_max(F.transform("found", lambda f: F.struct(
        (f["family"] != "unknown").alias("named"), f["match"], f["probability"], f["family"])))
    return found.select("doc", top["family"].alias("licence"), top["probability"].alias("confidence"), "found")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence it states, if any, and all its licence paragraphs."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        F.col("doc.id").alias("doc_id"), "licence", "confidence", "found")
