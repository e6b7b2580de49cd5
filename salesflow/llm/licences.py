"""Finding the licence of every file from notices, licence files and parent directories.

A notice is any line or paragraph, or a whole text, whose TF-IDF vector is close to that of a known
licence template. A file without a notice of its own inherits from the licence files (named LICENSE,
LICENCE or COPYING) of the nearest directory above it. A licence file whose text fits no template
counts too: it and what lies below it have the licence ``unknown``, not that of a higher directory.

Nulls and odd rows: a null or blank text holds no notice and declares nothing; a null path lies in no
directory and inherits nothing; repeated rows are judged each on its own; an empty table gives no
rows. Only the key, path and text columns are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.folding import fold_words
from salesflow.sources.scratch import stored

CLOSE = 0.6
UNKNOWN = "unknown"
# Customary notices of common licences, standard file headers and opening paragraphs, one a line.
TEMPLATES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Released under the MIT License.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This work is licensed under the GNU Lesser General Public License, version 2.1.
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This work is licensed under the GNU Affero General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": """This file is subject to the terms of the Mozilla Public License, version 2.0.
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def _words(text: str) -> list[str]:
    return fold_words(text.encode()).decode().split()


class NoticeFinder:
    """Compares texts with templates; ``rarity`` weighs the templates' words, ``other`` the rest."""

    def __init__(self, templates: dict[str, str], rarity: dict[str, float]):
        self.rarity = rarity
        self.other = sum(rarity.values()) / max(len(rarity), 1)
        self.vectors = [
            (name, self._vector(_words(notice))) for name, text in templates.items() for notice in text.split("\n")
        ]
        # A line without any of these words cannot be close to a template: the weights that are
        # left do not add up to the least similarity.
        self.needed = set()
        for _, vector in self.vectors:
            rest = 1.0
            for word, weight in sorted(vector.items(), key=lambda x: -x[1]):
                if math.sqrt(max(rest, 0)) < CLOSE - 1e-9:
                    break
                self.needed.add(word)
                rest -= weight * weight

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {w: n * self.rarity.get(w, self.other) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / norm for w, x in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The closest template over the whole text, its paragraphs and its lines, if close enough."""
        found = (0.0, "")
        lowered = text.lower()
        if any(w in lowered for w in self.needed):
            # A paragraph ends at a line without a word, which may still hold a comment's marks.
            for part in {text, *text.split("\n"), *re.split(r"\n[^\w\n]*\n", text)}:
                words = _words(part)
                if self.needed.isdisjoint(words):
                    continue
                own = self._vector(words)
                for name, vector in self.vectors:
                    found = max(found, (sum(x * own.get(w, 0.0) for w, x in vector.items()), name))
        return (found[1], found[0]) if found[0] >= CLOSE else (None, 0.0)


def word_rarity(files: DataFrame, vocabulary: set[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of the vocabulary over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            found[""] += len(batch)
            for t in batch[0].to_pylist():
                found.update(vocabulary.intersection(_words(t or "")))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())}
        )

    rows = files.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(rows.collect())  # at most one row per word of the templates
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) + 0.1 for w in vocabulary}


def scan_licences(
    files: DataFrame,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: dict[str, str] | None = None,
) -> DataFrame:
    """``key, path, licence, similarity, found_in`` for every file.

    ``found_in`` is the file's own path for a notice in it, the directory it inherits from
    otherwise, and null with a null ``licence`` when there is neither. ``templates`` maps licences to
    notices, one a line.
    """
    templates = templates or TEMPLATES
    finder = NoticeFinder(templates, word_rarity(files, {w for t in templates.values() for w in _words(t)}, text))
    kind = files.schema[key].dataType.simpleString()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[2].to_pylist()
            best = [finder.best(t or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0],
                    batch[1],
                    pa.array([name for name, _ in best], pa.string()),
                    pa.array([x for _, x in best], pa.float64()),
                    pa.array([bool(t and t.strip()) for t in texts]),
                ],
                ["key", "path", "own", "similarity", "written"],
            )

    scanned = files.select(F.col(key), F.col(path), F.col(text)).mapInArrow(
        match, f"key {kind}, path string, own string, similarity double, written boolean"
    )
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    is_licence = F.regexp_extract("path", "([^/]*)$", 1).rlike("(?i)^(licen[cs]e|copying)")
    own = F.coalesce("own", F.when(is_licence & F.col("written"), UNKNOWN))
    # Stored, since the texts would be compared again for each use below.
    scanned = stored(scanned.select("key", "path", own.alias("own"), "similarity", folder.alias("folder")), "licences")
    declared = (
        scanned.where(is_licence & F.col("own").isNotNull())
        .groupBy(F.col("folder").alias("above"))
        .agg(F.max(F.struct("similarity", "own")).alias("d"))
    )
    # Every folder with itself and the folders above it; the deepest that declares a licence wins.
    steps = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")
    inherited = (
        scanned.where("own IS NULL AND folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", steps.alias("steps"), depth)
        .select("folder", "depth", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/").alias("above"))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "above", "d")).alias("from"))
    )
    return scanned.join(inherited, "folder", "left").select(
        F.col("key").alias(key),
        "path",
        F.coalesce("own", "from.d.own").alias("licence"),
        F.when(F.col("own").isNull(), F.col("from.d.similarity")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(F.col("own").isNull(), F.col("from.above")).otherwise(F.col("path")).alias("found_in"),
    )
