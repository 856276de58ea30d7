"""Licence notices in documents, recognised by a trained paragraph classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table
from kiln.llm.words import MIX, slices, split_words

#: Notices by which each licence family is usually granted.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "public domain": [
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0).",
    ],
    "all rights reserved": ["All rights reserved.", "Copyright by the author. All rights reserved."],
}
#: Wordings by which other licences are granted. ``*`` stands for any name.
GRANTS = [
    "Licensed under the * License.",
    "Licensed under *.",
    "Distributed under the * License, Version *.",
    "This software is released under the terms of the * License.",
    "This work is licensed under a * License.",
    "This program and the accompanying materials are made available under the terms of the * License.",
    "This file is subject to the terms and conditions of the * License.",
    "You may use, copy and redistribute this * under the * License.",
    "Permission to use, copy, modify and distribute this * is hereby granted, provided that the copyright notice appears in all copies.",
    "SPDX-License-Identifier: *",
]
FAMILIES = ["none", *NOTICES, "unknown"]
#: Log odds by which a paragraph of unknown words is taken for none rather than a given family.
PRIOR = 5.0


def paragraph_grams(paragraphs: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word one-, two- and three-grams of paragraphs, and where each paragraph's begin.

    A blank word before every paragraph keeps the empty ones; n-grams don't cross paragraphs.
    """
    found = split_words(paragraphs)
    n = len(found.starts) - 1
    owner = np.repeat(np.arange(n), np.diff(found.starts))
    words = np.zeros(len(found.codes) + n, np.uint64)
    words[np.arange(len(found.codes)) + owner + 1] = found.hashes()
    starts = found.starts + np.arange(n + 1)
    grams = np.zeros((len(words), 3), np.uint64)
    grams[:, 0] = words
    grams[1:, 1] = words[:-1] * MIX[1] + words[1:] * MIX[2]
    grams[2:, 2] = words[:-2] * MIX[3] + words[1:-1] * MIX[4] + words[2:] * MIX[5]
    grams = (grams ^ (grams >> np.uint64(32))) % np.uint64(buckets - 1) + np.uint64(1)
    grams[starts[:-1]] = 0
    grams[np.minimum(starts[:-1] + 1, starts[1:] - 1), 2] = 0
    return grams.astype(np.int32), starts


@dataclass
class LicenceModel:
    """Logistic regression over paragraph n-grams; ``cut`` is the least chance of being a notice that counts."""

    buckets: int = 1 << 15
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << 15, len(FAMILIES)), np.float32))
    cut: float = 0.5

    def chances(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of every family for each paragraph."""
        sums = sum(self.weights[grams[:, i]] for i in range(3))
        logits = np.add.reduceat(sums, starts[:-1], axis=0) / np.sqrt(np.diff(starts))[:, None]
        logits[:, 0] += PRIOR
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def fit(self, paragraphs: list[str], families: np.ndarray, epochs: int = 100, rate: float = 5.0) -> None:
        """Full-batch gradient descent with equal weight for notices and other paragraphs."""
        grams, starts = paragraph_grams(pa.array(paragraphs, pa.string()), self.buckets)
        scale = np.sqrt(np.diff(starts))
        owner = np.repeat(np.arange(len(paragraphs)), np.diff(starts))
        balance = np.where(families == 0, 0.5 / max((families == 0).sum(), 1), 0.5 / max((families > 0).sum(), 1))
        used, place = np.unique(grams, return_inverse=True)
        for _ in range(epochs):
            error = self.chances(grams, starts)
            error[np.arange(len(families)), families] -= 1
            each = (error * (balance / scale)[:, None])[owner]
            step = np.stack(
                [sum(np.bincount(place[:, i], each[:, c], len(used)) for i in range(3)) for c in range(len(FAMILIES))], axis=1
            )
            self.weights[used] -= rate * (step + 1e-5 * self.weights[used])


def word_pairs(text: str) -> set:
    """Neighbouring words, the first one with the start of the text; none across a ``*``."""
    pairs = set()
    for i, part in enumerate(text.split("*")):
        words = split_words(pa.array([part])).hashes().tolist()
        pairs |= set(zip(["^", *words], words) if i == 0 else zip(words, words[1:]))
    return pairs


TEMPLATES = {f: [word_pairs(n) for n in notices] for f, notices in [*NOTICES.items(), ("unknown", GRANTS)]}


def template_similarity(paragraph: str, families: Iterable[str] = tuple(TEMPLATES)) -> float:
    """Largest share of a notice's word pairs, or of the paragraph's if it is shorter, that both have.

    Less than three words never reach the full share. For ``unknown``, notices are the :data:`GRANTS`.
    """
    own, notices = word_pairs(paragraph.replace("*", " ")), [known for f in families for known in TEMPLATES[f]]
    return max(len(own & known) / max(min(len(own), len(known)), 3) for known in notices)


def training_paragraphs(background: list[str], rng: np.random.Generator, families: Iterable[str] = NOTICES) -> tuple[list[str], list[int]]:
    """Variants of notices with their families, and paragraphs that are none.

    Variants lack some words. Grants of other licences get names drawn from the background.
    Each background paragraph comes twice: as it is, and with words of notices strewn in,
    so that such words count only in the order in which notices have them.
    """
    names = np.array([w for p in background for w in p.split()] or ["Some"])
    known = [(n, FAMILIES.index(f)) for f in families for n in NOTICES[f]]
    strewn = np.array([w for n in [*(n for n, _ in known), *GRANTS] for w in n.split() if "*" not in w])
    texts, labels = [], []
    for notice, family in known + [(n, FAMILIES.index("unknown")) for n in GRANTS for _ in range(3)]:
        for _ in range(20):
            words = [w for w in notice.split() if rng.random() > 0.08] or notice.split()
            name = lambda: " ".join(rng.choice(names, rng.integers(1, 4))).title()
            texts.append(" ".join(w.replace("*", name()) if "*" in w else w for w in words))
            labels.append(family)
    for paragraph in background:
        words = paragraph.split()
        for place in sorted(rng.integers(0, len(words) + 1, 1 + len(words) // 4), reverse=True):
            words.insert(place, str(rng.choice(strewn)))
        texts += [paragraph, " ".join(words)]
        labels += [0, 0]
    return texts, labels


def train_licences(docs: DataFrame, sample_rows: int = 300, seed: int = 0, families: Iterable[str] = NOTICES) -> LicenceModel:
    """Train on variants of the notices of ``families`` against paragraphs of about ``sample_rows`` documents.

    Paragraphs that share a third of their word pairs with a notice are left out of the background.
    A quarter of the background isn't trained on but sets ``cut``, which one in a hundred of its paragraphs exceeds.
    """
    rng = np.random.default_rng(seed)
    total = docs.count()
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_rows / max(total, 1)))
    texts = docs.filter(drawn).select("doc_id", "text").toArrow().sort_by("doc_id")["text"].to_pylist()
    background = [p for t in texts if t for p in t.split("\n") if template_similarity(p) < 0.35]
    kept = len(background) * 3 // 4
    examples, labels = training_paragraphs(background[:kept], rng, families)
    model = LicenceModel()
    model.fit([*examples, ""], np.array([*labels, 0]))
    if background[kept:]:
        others, labels = training_paragraphs(background[kept:], rng, [])
        others = [p for p, family in zip(others, labels) if family == 0]
        chances = 1 - model.chances(*paragraph_grams(pa.array(others), model.buckets))[:, 0]
        model.cut = float(max(0.5, np.quantile(chances, 0.99)))
    return model


def find_licences(docs: DataFrame, model: LicenceModel, confirm: float = 0.6, resembles: float = 0.5) -> DataFrame:
    """One row per licence notice: ``doc_id, paragraph, family, probability, similarity, notice``.

    Paragraphs are lines, numbered from 0. The classifier tells notices from other paragraphs and
    names the family, or ``unknown`` for other licences. A known family is kept if the paragraph shares at
    least ``confirm`` of its word pairs with a notice of that family. Every other notice is ``unknown``,
    and must share more than ``resembles`` with some notice or usual wording of a grant. Null and empty texts have no notices.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = LicenceModel(**sent.value)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                lists = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
                paragraphs, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
                chances = fitted.chances(*paragraph_grams(paragraphs, fitted.buckets))
                hits = np.nonzero(1 - chances[:, 0] > fitted.cut)[0]
                if not len(hits):
                    continue
                family = chances[hits, 1:].argmax(axis=1) + 1
                notices = paragraphs.take(pa.array(hits))
                names, similarity = np.array(FAMILIES)[family], np.zeros(len(hits))
                for i, paragraph in enumerate(notices.to_pylist()):
                    similarity[i] = template_similarity(paragraph, [names[i]])
                    if names[i] == "unknown" or similarity[i] < confirm:
                        names[i], similarity[i] = "unknown", template_similarity(paragraph)
                hits, names, similarity = (a[similarity > resembles] for a in (hits, names, similarity))
                notices = paragraphs.take(pa.array(hits, pa.int64()))
                number = hits - np.searchsorted(owner, owner[hits])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner[hits])),
                        pa.array(number.astype(np.int32)),
                        pa.array(names),
                        pa.array(1.0 - chances[hits, 0].astype(np.float64)),
                        pa.array(similarity),
                        notices,
                    ],
                    ["doc_id", "paragraph", "family", "probability", "similarity", "notice"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(found, f"doc_id {kind}, paragraph int, family string, probability double, similarity double, notice string")


def licences_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the stored documents."""
    docs = corpus_table(spark, base, "documents")
    return find_licences(docs, train_licences(docs))
