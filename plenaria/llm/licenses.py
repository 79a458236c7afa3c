"""Licences of files: from their own text, or inherited from a directory.

Stretches of a file are compared with licence templates by the cosine of sparse
TF-IDF vectors.  A file without a licence of its own takes that of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.words import text_groups

# Notices and clauses by which common licences are recognised, by SPDX
# identifier.  Where a licence's text shares its opening with a relative's, the
# clauses in which the two differ are templates of their own.
TEMPLATES = {
    "0BSD": [
        "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
        "Licensed under the BSD Zero Clause License",
    ],
    "Apache-1.1": ["The Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
    ],
    "Artistic-1.0": [
        "such that the Copyright Holder maintains some semblance of artistic control over the development of the package",
    ],
    "Artistic-2.0": ["licensed under the Artistic License 2.0"],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        "Licensed under the Simplified BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Licensed under the New BSD License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "BSD-4-Clause": [
        "Licensed under the BSD 4-Clause License",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC0-1.0": [
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Licensed under CC0 1.0",
        "http://creativecommons.org/publicdomain/zero/1.0",
    ],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License v2.0", "Eclipse Public License - v 2.0"],
    "ISC": [
        "Released under the ISC License",
        "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "MIT-0": [
        "Released under the MIT No Attribution License",
        "to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED AS IS",
    ],
    "MPL-1.1": [
        "subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License",
        "Mozilla Public License Version 1.1",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "released under the Unlicense",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
        "Released under the zlib License",
    ],
}
# The text of the first is that of the second with a clause added or left out.
REFINES = {"BSD-3-Clause": "BSD-2-Clause", "BSD-4-Clause": "BSD-3-Clause", "MIT-0": "MIT"}

for _short, _title, _versions in [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
    ("GFDL", "Free Documentation License", ["1.1", "1.2", "1.3"]),
]:
    for _version in _versions:
        TEMPLATES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
            f"GNU {_title} Version {_version}",
            f"This work is licensed under the GNU {_title}, version {_version}",
            f"redistribute it and/or modify it under the terms of the GNU {_title}, version {_version}",
            f"under the terms of the GNU {_title} as published by the Free Software Foundation; either version {_version} of the License",
            f"Licensed under the {_short}v{_version}",
            f"Licensed under the {_short} version {_version}",
        ]
for _short, _title in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
        TEMPLATES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}",
            f"licensed under a Creative Commons {_title} {_version} International License",
            f"http://creativecommons.org/licenses/{_short.lower()}/{_version}",
        ]
for _name, _texts in TEMPLATES.items():
    _texts += [f"SPDX-License-Identifier: {_name}", f"{_name} license"]

# Every template holds such a term; only its surroundings are compared.
ANCHOR = re.compile(rb"licen[sc]|permi[st]|redistribut|disclaims|endorse|advertis|artistic|unencumbered|publicdomain|cc0|gplv\d")
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
# Words that name a licence.  Like version numbers and the parts of the SPDX
# identifier, they must stand in the text if they stand in the template.
NAMES = set(
    b"gnu general lesser library affero documentation mozilla eclipse boost zero simplified new attribution"
    b" noncommercial sharealike noderivatives advertising".split()
)
# Other spellings of such words.
SPELLINGS = [
    (b"licence", b"license"),
    (b"non commercial", b"noncommercial"),
    (b"share alike", b"sharealike"),
    (b"no deriv", b"noderiv"),
    (b"noderivs", b"noderivatives"),
]
LONGEST_TERM = 64  # bytes; longer ones are no words and weigh as rare ones

# Lower-cases A-Z and turns ASCII signs other than letters and digits to spaces.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[bytes]:
    plain = text.encode("utf-8", "surrogatepass").translate(_PLAIN)
    for other, usual in SPELLINGS:
        plain = plain.replace(other, usual)
    return plain.split()


def document_frequencies(files: DataFrame, text_col: str = "text") -> tuple[int, dict[bytes, int]]:
    """The number of files, and of those that hold each term, for the terms that
    at least one file in a thousand holds.  So their number depends on the
    length of the files, not on how many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                for text in texts:
                    found.update([t for t in set(terms(text)) if len(t) <= LONGEST_TERM])
                if len(found) > 300_000:
                    yield counted()
                    found.clear()
        yield counted()

    n_files = files.count()
    counts = files.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "term binary, n long")
    often = counts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= n_files / 1000)
    return n_files, {bytes(r["term"]): r["n"] for r in often.collect()}


class LicenseMatcher:
    """TF-IDF cosines of stretches of a text with the templates."""

    def __init__(self, files: int, frequencies: dict[bytes, int], templates: dict[str, list[str]] = TEMPLATES):
        # Terms that fewer than one file in a thousand holds weigh alike, so a
        # match does not depend on the size of the corpus.
        self._rare = math.log((1 + files) / (1 + files / 1000)) + 1
        self._weight = {t: min(self._rare, math.log((1 + files) / (1 + n)) + 1) for t, n in frequencies.items()}
        self._templates = [(name, terms(x)) for name, texts in sorted(templates.items()) for x in texts]
        self._telling = [{t for t in x if t in NAMES or t in terms(name) or re.search(rb"\d", t)} for name, x in self._templates]
        self._row = {t: i for i, t in enumerate(sorted({t for _, x in self._templates for t in x}), 1)}
        # What each occurrence of a term adds to the product with each template.
        self._product = np.zeros((len(self._row) + 1, len(self._templates)))
        for j, (_, x) in enumerate(self._templates):
            counts = Counter(x)
            length = math.sqrt(sum((n * self._weight_of(t)) ** 2 for t, n in counts.items()))
            for t, n in counts.items():
                self._product[self._row[t], j] = n * self._weight_of(t) ** 2 / length
        # A stretch is as long as the template, or longer by a few inserted words.
        self._lengths = [(len(x), len(x) + 1 + len(x) // 4) for _, x in self._templates]
        self._reach = max(b for _, b in self._lengths)

    def _weight_of(self, term: bytes) -> float:
        return self._weight.get(term, self._rare)

    def _norms(self, words: list[bytes], longest: int) -> np.ndarray:
        """Lengths of the vectors of all stretches: [number of terms, start]."""
        n = len(words)
        number = {t: i for i, t in enumerate(dict.fromkeys(words))}
        ids = np.concatenate([np.array([number[t] for t in words]), np.arange(-longest, 0)])
        squares = np.concatenate([np.array([self._weight_of(t) ** 2 for t in words]), np.zeros(longest)])
        before = np.zeros(n + longest)  # equal terms among the last ones before each
        norms = np.zeros((longest + 1, n))
        for k in range(longest):
            norms[k + 1] = norms[k] + squares[k : k + n] * (2 * before[k : k + n] + 1)
            before[k + 1 :] += ids[k + 1 :] == ids[: -k - 1]
        return np.sqrt(norms)

    def _alike(self, words: list[bytes], threshold: float) -> Iterator[tuple[float, int, int, int]]:
        """(cosine, start, end, template number) of all stretches that come within
        ``threshold`` of a template and hold its telling terms."""
        present = set(words)
        live = [j for j, telling in enumerate(self._telling) if telling <= present]
        if not live:
            return
        n, longest = len(words), max(self._lengths[j][1] for j in live)
        norms = self._norms(words, longest)
        rows = np.array([self._row.get(t, 0) for t in words] + [0] * longest)
        sums = np.concatenate([np.zeros((1, len(live))), np.cumsum(self._product[rows][:, live], axis=0)])
        for column, j in enumerate(live):
            for size in self._lengths[j]:
                cosines = (sums[size : size + n, column] - sums[:n, column]) / norms[size]
                for start in np.flatnonzero(cosines >= threshold).tolist():
                    end = min(start + size, n)
                    if self._telling[j].issubset(words[start:end]):
                        yield min(1.0, float(cosines[start])), start, end, j

    def best(self, text: str, threshold: float = 0.6) -> tuple[str | None, float]:
        """The licence whose template a stretch of the text comes closest to, and
        the cosine; null and 0 if none comes within ``threshold``.  Of equals the
        longest template counts, then the first place in the text."""
        if not ANCHOR.search(text.encode("utf-8", "surrogatepass").lower()):
            return None, 0.0
        words = terms(text)
        found = []
        # Anchors whose surroundings touch are compared together, up to a length
        # that keeps the arrays small.
        groups: list[list[int]] = []
        for i in (i for i, t in enumerate(words) if ANCHOR.search(t)):
            if groups and i - groups[-1][1] <= 2 * self._reach and i - groups[-1][0] <= 2000:
                groups[-1][1] = i
            else:
                groups.append([i, i])
        for first, last in groups:
            start = max(0, first - self._reach)
            for cosine, a, b, j in self._alike(words[start : last + self._reach], threshold):
                found.append((-round(cosine, 9), -len(self._templates[j][1]), start + a, start + b, self._templates[j][0]))
        # Relatives resemble each other's templates: each place in the text counts
        # for the one that it comes closest to.
        scores: dict[str, float] = {}
        taken = bytearray(len(words))
        for score, _, start, end, name in sorted(found):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                scores.setdefault(name, -score)
        best = next(iter(scores), None)
        while finer := next((name for name in scores if REFINES.get(name) == best), None) if best else None:
            best = finer
        return best, scores.get(best, 0.0)


def own_licenses(files: DataFrame, text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """``files`` with ``own_license`` and ``own_score``; null and 0 where nothing
    comes within ``threshold`` of a template."""
    shared = files.sparkSession.sparkContext.broadcast(LicenseMatcher(*document_frequencies(files, text_col)))

    @F.arrow_udf("struct<license:string,score:double>")
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.best(t, threshold) for _, texts in text_groups(column) for t in texts]
            names, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["license", "score"])

    matched = files.withColumn("_match", match.asNondeterministic()(F.col(text_col).cast("string")))
    return matched.withColumns({"own_license": F.col("_match.license"), "own_score": F.col("_match.score")}).drop("_match")


def scan_licenses(
    files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", threshold: float = 0.6
) -> DataFrame:
    """One row per file: ``id_col``, ``path``, ``license``, ``score`` (cosine of
    the stretch it was recognised by) and ``license_path``, the file that it comes
    from: its own path, or the licence file of the nearest directory above.
    Of several licence files in a directory the best match counts, then the
    smallest path.

    ``license``, ``score`` and ``license_path`` are null where none is found.
    A null path has no directory, a null text no licence of its own."""
    plain = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    scored = own_licenses(plain, "text", threshold).select(
        "id",
        "path",
        F.col("own_license").alias("license"),
        F.col("own_score").alias("score"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
    ).checkpoint(eager=True)
    name = F.element_at(F.split("path", "/"), -1)
    granted = (
        scored.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILE))
        .groupBy(F.col("dir").alias("above"))
        .agg(F.min_by(F.struct("license", "score", "path"), F.struct(-F.col("score"), "path")).alias("grant"))
    )
    # Each directory once, with every directory above it and the root.
    steps = F.split("dir", "/")
    depths = F.sequence(F.lit(0), F.size(steps))
    above = F.transform(depths, lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(steps, 1, d), "/").alias("above")))
    inherited = (
        scored.where(F.col("license").isNull() & F.col("dir").isNotNull())
        .select("dir")
        .distinct()
        .select("dir", F.inline(above))
        .join(granted, "above")
        .groupBy("dir")
        .agg(F.max_by("grant", "depth").alias("grant"))
        .checkpoint(eager=True)
    )
    own = F.struct("license", "score", "path")
    return (
        scored.join(inherited, "dir", "left")
        .withColumn("from", F.when(F.col("license").isNotNull(), own).otherwise(F.col("grant")))
        .select(
            F.col("id").alias(id_col),
            "path",
            F.col("from.license").alias("license"),
            F.col("from.score").alias("score"),
            F.col("from.path").alias("license_path"),
        )
    )
