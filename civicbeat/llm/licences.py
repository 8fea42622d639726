"""Licences of files: notices in their text, else those of the nearest directory above that has a licence file.

Every sentence with a word that is typical of licence notices is compared
with short notices, by the cosine of their TF-IDF vectors.  Whole licence
files, comments at the head of a file and paragraphs are compared likewise with
the texts and standard headers of the licences, by their runs of three words:
single words hardly tell one long legal text from another.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicbeat.sources.storage import stage

#: Short notices as they stand in file headers.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
}
TYPICAL = r"(?i)licen[cs]|copyright|public domain|\bCC0\b"
SENTENCES = r"\n|(?<=[.!?])\s+"
TERM = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"
#: Source code is no licence file, whatever its name.
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)(?![^/]*\.(py|js|mjs|ts|tsx|jsx|java|kt|scala|c|cc|cpp|h|hpp|cs|go|rs|rb|php|sh|css|sql)$)[^/]*$"
LEGAL = TYPICAL + "|permission|redistribut"
PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*\n"
COMMENT = r'^\s*(?:#![^\n]*\s+)?(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?""")'
CODE_LINE = r"(?m)^(?!\s*(?:#|//|--|;|%))"
TEXTS = Path(__file__).with_name("licence_texts")

GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))
GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
    "version {1} as published by the Free Software Foundation.")
GNU_WARRANTY = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details. "
    "You should have received a copy of the GNU {0} Public License along with this program.")
APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at",
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
    "express or implied. See the License for the specific language governing permissions and limitations under the License.")
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
REMOTE_USE = (
    " Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your "
    "modified version must prominently offer all users interacting with it remotely through a computer network an "
    "opportunity to receive the Corresponding Source of your version.")
#: What the other Creative Commons licences add to the one that only asks for attribution.
ELEMENTS = {
    "NC": ("NonCommercial", " NonCommercial means not primarily intended for or directed towards commercial advantage or "
           "monetary compensation. reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only"),
    "ND": ("NoDerivatives", " produce and reproduce, but not Share, Adapted Material. You do not have permission under this "
           "Public License to Share Adapted Material."),
    "SA": ("ShareAlike", " ShareAlike. The Adapter's License You apply must be a Creative Commons license with the same "
           "License Elements, this version or later, or a Compatible License."),
}


def licence_texts() -> list[tuple[str, str]]:
    """Licences with their texts and standard headers; close relatives of a stored text are made from it."""
    texts = {p.stem: p.read_text("utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL") + REMOTE_USE
    bsd = texts["BSD-3-Clause"]
    texts["BSD-2-Clause"] = bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]
    texts["ISC"] = texts["0BSD"].replace("hereby granted.", "hereby granted, provided that the above copyright notice and "
                                         "this permission notice appear in all copies.")
    for kind in ("NC", "ND", "SA", "NC-ND", "NC-SA"):
        names, added = zip(*(ELEMENTS[x] for x in kind.split("-")))
        texts[f"CC-BY-{kind}-4.0"] = texts["CC-BY-4.0"].replace(
            "Attribution 4.0", f"Attribution-{'-'.join(names)} 4.0") + "".join(added)
    found = [*texts.items(), ("MIT", texts["MIT"].split("\n\n")[0]), ("MPL-2.0", MPL_HEADER),
             ("Apache-2.0", APACHE_HEADER[0]), ("Apache-2.0", "".join(APACHE_HEADER))]
    for licence, name, version in GNU:
        for header in GNU_HEADERS:
            for text in (header, header + GNU_WARRANTY):
                found += [(licence, text.format(name, version)),
                          (licence, text.format(name, version).replace("program", "library"))]
    return found


def best_licences(found: DataFrame, patterns: list[tuple[str, str]], similarity: float, run: int) -> DataFrame:
    """``path`` and ``best`` (similarity, license) of the notices (``path``, ``key``, ``notice``) that are like a pattern.

    Terms are runs of so many words.  Document frequencies are those of all
    notices and patterns.
    """
    # Equal notices are compared once; ``n`` says how many there are.
    different = found.groupBy("key").agg(F.count("*").alias("n"), F.first("notice").alias("notice"))
    templates = found.sparkSession.createDataFrame(
        [(f"{k} {i}", v, 1) for i, (k, v) in enumerate(patterns)], "key string, notice string, n bigint")

    def terms(rows: DataFrame) -> DataFrame:
        rows = rows.select("key", "n", F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0)).alias("words"))
        words: Column = F.col("words")
        if run > 1:
            words = F.transform(F.slice("words", 1, F.greatest(F.size("words") - run + 1, F.lit(0))), lambda _, i: F.concat_ws(
                " ", *(F.get("words", i + k) for k in range(run))))
        return rows.select("key", "n", F.explode(words).alias("term")).groupBy("key", "n", "term").agg(F.count("*").alias("tf"))

    ours, theirs = stage(terms(different), "notice_terms"), terms(templates)
    total = (different.agg(F.sum("n")).first()[0] or 0) + len(patterns)
    rarity = ours.union(theirs).groupBy("term").agg((F.log(F.lit(float(total)) / F.sum("n")) + 1).alias("idf"))

    def weighted(rows: DataFrame) -> DataFrame:
        return rows.join(rarity, "term").select("key", "term", (F.col("tf") * F.col("idf")).alias("w"))

    def lengths(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))

    ours, theirs = weighted(ours), weighted(theirs)
    pattern = theirs.join(lengths(theirs), "key").select(
        F.col("key").alias("pattern"), "term", (F.col("w") / F.col("length")).alias("v"))
    matches = (
        ours.join(F.broadcast(pattern), "term").groupBy("key", "pattern").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
        .join(lengths(ours), "key").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6))
        .where(F.col("similarity") >= similarity).withColumn("license", F.substring_index("pattern", " ", 1)).groupBy("key")
        .agg(F.max(F.struct("similarity", "license")).alias("best"))
    )
    return found.join(matches, "key").groupBy("path").agg(F.max("best").alias("best"))


def file_licences(files: DataFrame, notices: Mapping[str, str] = NOTICES, similarity: float = 0.7) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``inherited_from`` of every file (``path``, ``text``).

    A file's own best notice counts first (``inherited_from`` is null), and a
    licence text or standard header before single sentences.  Then counts
    the licence file in its directory or the nearest one above; if that is of
    no known licence, nothing is inherited.  The rest have null in all three.
    Files with a null path or text are files without a notice; files that
    share a path are taken together, and give one row each.  Further columns are
    kept, except those named like one of the results.
    """
    def notices_in(parts: Column, typical: str, name: str) -> DataFrame:
        rows = files.where(F.col("text").rlike(typical)).select(
            "path", F.explode(F.filter(parts, lambda s: s.rlike(typical))).alias("notice"))
        return stage(rows.withColumn("key", F.md5(F.lower("notice"))), name)

    is_licence_file = F.col("path").rlike(LICENCE_FILE)
    blocks = F.array_distinct(F.concat(
        F.split("text", PARAGRAPHS), F.array(F.regexp_extract("text", COMMENT, 1), F.split("text", CODE_LINE, 2)[0]),
        F.when(is_licence_file, F.array("text")).otherwise(F.array().cast("array<string>"))))
    by_sentence = best_licences(
        notices_in(F.split("text", SENTENCES), TYPICAL, "notices"), sorted(notices.items()), similarity, 1)
    by_text = best_licences(notices_in(blocks, LEGAL, "legal_texts"), licence_texts(), similarity, 3)
    own = stage(by_sentence.withColumnRenamed("best", "sentence").join(by_text, "path", "full").select(
        "path", F.coalesce("best", "sentence").alias("best")), "own_licences")

    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    licensed = files.where(is_licence_file).select("path").distinct().join(own, "path", "left").groupBy(
        parent.alias("above")).agg(F.max("best").alias("given"))
    # Directories look upwards, not files: a directory with very many files asks once.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = files.select(parent.alias("directory")).distinct()
    inherited = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
        .groupBy("directory").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("near"))
    )
    others = [c for c in files.columns if c not in ("text", "license", "similarity", "inherited_from")]
    known = files.select(F.struct(*others).alias("file"), "path", parent.alias("directory")).join(
        own, "path", "left").join(inherited, "directory", "left")
    best = F.coalesce("best", "near.given")
    return known.select(
        *(F.col("file")[c].alias(c) for c in others),
        best["license"].alias("license"), best["similarity"].alias("similarity"),
        F.when(F.col("best").isNull() & F.col("near.given").isNotNull(), F.col("near.above")).alias("inherited_from"))
