"""Licences of files: template matching by TF-IDF cosine, then inheritance from ancestor directories.

The passages of a file that speak of a licence (sentences, paragraphs, the comment it opens with and, in
a licence file, the whole text) become sparse vectors of TF-IDF weights, and the most similar template
names the licence.  An SPDX line names it without comparison.  A licence file speaks for its directory:
files that state nothing inherit from the nearest directory above them that has one.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.session import ensure_checkpoint_dir

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
#: How a licence is declared in a sentence, and the names by which it then goes.
NOTICES = ("Released under the {}.", "Licensed under the {}.", "This work is licensed under the {}.", "This project is licensed under the terms of the {}.")
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}
#: Standard headers, titles of long licences and the wording of short ones.
TEXTS = {
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007", _GPL_HEADER.format("Affero General Public License", "3")),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at"),
    "BSD-2-Clause": (_BSD_CLAUSES, _BSD_CLAUSES + _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD_CLAUSES + _BSD_THIRD_CLAUSE, _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991", _GPL_HEADER.format("General Public License", "2")),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007", _GPL_HEADER.format("General Public License", "3")),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999", _GPL_HEADER.format("Lesser General Public License", "2.1")),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007", _GPL_HEADER.format("Lesser General Public License", "3")),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
}
#: What a passage that states a licence contains, and names of files that hold one.
STATEMENT = r"(?i)\blicen[sc]|\bspdx\b|redistribution and use|permission is hereby granted"
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|notice)[^/]*$"
_SPDX = r"(?i)\bSPDX-License-Identifier:\s*([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*)"
#: Join keys for each passage.
_SPREAD = 64
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_SENTENCE_END = r"\R|(?<=[.!?])\s+"
_EMPTY_LINES = r"\R(?:[^\p{L}\p{N}\r\n]*+\R)++"
_OPENING_COMMENT = r'^(?:#!.*+\R)?\s*+(?:/\*[\s\S]*?\*/|"""[\s\S]*?"""|<!--[\s\S]*?-->|(?:[^\S\r\n]*+(?:#|//|--|;|%).*+(?:\R|$))++)'


def _template_vectors() -> tuple[dict[str, float], float, list[tuple[str, int, str, float]]]:
    """Weight of every template word, that of all other words, and the templates as vectors of length 1."""
    texts = [(name, notice.format(called)) for name, names in NAMES.items() for called in names for notice in NOTICES]
    texts += [(name, text) for name, several in TEXTS.items() for text in several]
    counted = [(name, Counter(re.findall(_WORD, text.lower()))) for name, text in texts]
    uses = Counter(term for _, terms in counted for term in terms)
    idf = lambda n: log((1 + len(counted)) / (1 + n)) + 1
    weights = {term: idf(n) for term, n in uses.items()}
    rows = []
    for number, (name, terms) in enumerate(counted):
        vector = {term: (1 + log(n)) * weights[term] for term, n in terms.items()}
        length = sqrt(sum(w * w for w in vector.values()))
        rows += [(name, number, term, w / length) for term, w in vector.items()]
    return weights, idf(0), rows


def _passages(text: Column, licence_file: Column) -> Column:
    """The different passages of a text that may state a licence."""
    parts = F.concat(
        F.split(text, _SENTENCE_END), F.split(text, _EMPTY_LINES), F.array(F.regexp_extract(text, _OPENING_COMMENT, 0)),
        F.when(licence_file, F.array(text)).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.filter(parts, lambda p: p.rlike(STATEMENT)))


def stated_licenses(files: DataFrame, least: float = 0.7, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """`path`, `license` and cosine `similarity` of every file with a passage at least that like a template.

    Word weights come from the templates alone, so a file's licence does not depend on the other files.
    An SPDX line goes before any likeness.  Ties go to the first identifier in alphabetical order.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    named = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where(F.col("path").isNotNull() & F.col("text").rlike(STATEMENT))
    said = named.select("path", F.explode(_passages(F.col("text"), F.col("path").rlike(LICENSE_FILE))).alias("said"))
    said = said.withColumn("key", F.sha2("said", 256)).checkpoint()

    # each different passage is compared once; the templates' words, some hundreds, are broadcast
    weights, other, vectors = _template_vectors()
    weighing = F.broadcast(spark.createDataFrame(list(weights.items()), "term string, idf double"))
    templates = F.broadcast(spark.createDataFrame(vectors, "license string, template int, term string, share double"))
    terms = said.select("key", "said").dropDuplicates(["key"]).select("key", F.explode(F.regexp_extract_all(F.lower("said"), F.lit(_WORD), F.lit(0))).alias("term"))
    terms = terms.groupBy("key", "term").count().join(weighing, "term", "left")
    terms = terms.select("key", "term", ((1 + F.log("count")) * F.coalesce("idf", F.lit(other))).alias("weight"))
    lengths = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    products = terms.join(templates, "term").groupBy("key", "license", "template").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    similar = products.join(lengths, "key").select("key", "license", F.round(F.col("product") / F.col("length"), 6).alias("similarity")).where(F.col("similarity") >= least)
    best = lambda *first: F.min(F.struct(*first, (-F.col("similarity")).alias("distance"), "license")).alias("best")
    alike = similar.groupBy("key").agg(best()).select("key", "best.license", (-F.col("best.distance")).alias("similarity"))

    # one notice may stand in a third of all files, so its rows are spread over `_SPREAD` join keys
    salted = said.select("path", "key", F.pmod(F.xxhash64("path"), F.lit(_SPREAD)).alias("salt"))
    compared = salted.join(alike.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)).cast("array<bigint>"))), ["key", "salt"])
    declared = said.select("path", F.regexp_replace(F.regexp_extract("said", _SPDX, 1), r"-(?:only|or-later)\b|\+", "").alias("license")).where("license <> ''")
    found = compared.select("path", "license", "similarity", F.lit(True).alias("guessed")).unionByName(declared.select("path", "license", F.lit(1.0).alias("similarity"), F.lit(False).alias("guessed")))
    return found.groupBy("path").agg(best("guessed")).select("path", "best.license", (-F.col("best.distance")).alias("similarity"))


def file_licenses(files: DataFrame, least: float = 0.7, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """`path`, `license`, `similarity` and `inherited_from` (a directory) of every different path of `files`.

    A path is split at `/`.  A file that states no licence gets that of the nearest directory above it
    with a licence file, else null.  Null texts state nothing; null paths are left out; of several
    texts or licence files at one place the most alike counts.
    """
    parent = lambda path: F.regexp_extract(path, "^(.*)/", 1)
    stated = stated_licenses(files, least, path_col, text_col)
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), "license"))
    speaks = stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(parent(F.col("path")).alias("ancestor")).agg(best.alias("spoken"))
    paths = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path")).distinct().withColumn("directory", parent(F.col("path")))
    # directories are few beside files, and each is resolved once
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("ancestor")))
    above = paths.select("directory").distinct().select("directory", F.explode(ancestors).alias("up")).select("directory", "up.*")
    nearest = above.join(speaks, "ancestor").groupBy("directory").agg(F.max_by(F.struct("ancestor", "spoken.license"), "depth").alias("inherited"))
    found = paths.join(stated, "path", "left").join(nearest, "directory", "left")
    return found.select(
        "path", F.coalesce("license", "inherited.license").alias("license"), "similarity", F.when(F.col("license").isNull(), F.col("inherited.ancestor")).alias("inherited_from"))
