"""Recognise known licences by a digest of their canonical text.

The same licence appears in many spellings: other case, punctuation, line
breaks and copyright lines, British or American words.  The canonical form
removes these differences, so that a hash join with the digests of the known
licences finds a text that is a licence as a whole.  A document may also carry
a licence notice; each of its lines and paragraphs is looked up the same way.

Everything is built from Spark expressions; texts never leave the JVM.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices of a line or paragraph and the licence each one grants.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU General Public License v3.0.": "GPL-3.0",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "Apache-2.0",
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at"): "Apache-2.0",
    "The ASF licenses this file to You under the Apache License, Version 2.0": "Apache-2.0",
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."): "MPL-2.0",
}
for _family, _name, _versions in (("GPL", "GNU General Public License", "123"), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                                  ("LGPL", "GNU Library General Public License", "2"), ("AGPL", "GNU Affero General Public License", "3")):
    for _version in _versions:
        _licence = f"{_family}-{_version}" if "." in _version else f"{_family}-{_version}.0"
        NOTICES |= {f"SPDX-License-Identifier: {_licence}{end}": _licence for end in ("", "+", "-only", "-or-later")}
        NOTICES |= {f"This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the {_name} as published by "
                    f"the Free Software Foundation{which}": _licence
                    for work in ("program", "library", "file") for sign in ":;"
                    for which in (f"; either version {_version} of the License, or (at your option) any later version.",
                                  f", version {_version}.", f"; version {_version} of the License.", f"; version {_version}.")}
for _terms, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NOTICES |= {notice: f"CC-{_terms}-4.0" for notice in (
        f"Licensed under CC {_terms} 4.0.", f"SPDX-License-Identifier: CC-{_terms}-4.0",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"This work is licensed under the Creative Commons {_name} 4.0 International License.")}
NOTICES |= {f"SPDX-License-Identifier: {name}": name for name in ("0BSD", "BSD-2-Clause", "CC0-1.0", "ISC", "MPL-1.1", "MPL-2.0", "Zlib")}

#: Spellings that mean the same, in canonical text.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "sub licenses": "sublicenses",
    "sub licensed": "sublicensed", "https": "http", "non commercial": "noncommercial",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "organisation": "organization", "per cent": "percent",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "v2 0": "version 2 0", "v3 0": "version 3", "version 3 0": "version 3",
}

#: Every known text has one of these words, so that other texts need no canonical form.
TELLTALE = r"(?i)licen[cs]e|permission|permitted"

#: Lines that name who holds the rights, but not wrapped lines that go on with a sentence about copyright.
_COPYRIGHT_LINE = (r"(?im)^[ \t/*#;-]*(?:copyright\b(?![ \t]+(?:notices?|licen[cs]es?|laws?|holders?|owners?|on|in|and|or|interests?|permission|"
                   r"statements?|treaty|disclaimer|resulting|status)\b)|\(c\)[ \t]+(?:[0-9]{4}|<|\[|copyright)|©|all rights reserved)[^\n]*$"
                   r"|copyright \(c\) (?:[0-9]{4}|<year>)[^\n]*$")
#: The Free Software Foundation's postal addresses, in canonical text.
_POSTAL = r" (?:51 franklin|59 temple|675 mass)[a-z0-9 ]{1,60}? usa "
_PARAGRAPH_END = r"\r?\n[ \t/*#;-]*\r?\n"
_TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words in one spelling, parted by single blanks, without copyright lines."""
    words = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " "))
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, spelling in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {spelling} "))
    return F.btrim(F.regexp_replace(F.regexp_replace(words, _POSTAL, " "), " +", " "))


def digest(text: Column) -> Column:
    """Digest of the canonical text."""
    return F.sha2(canonical(text).cast("binary"), 256)


def known_licences(spark: SparkSession, more: dict[str, str] | None = None) -> DataFrame:
    """``digest`` and ``licence`` of the built-in texts and notices, and of ``more``, which maps texts to names."""
    texts = {f.read_text(): f.name.removesuffix(".txt") for f in files("encore.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    # The title line is often left out.
    texts |= {t.split("\n", 1)[1]: name for t, name in texts.items() if t.split("\n", 1)[0].endswith("License")}
    # So is the advice on how to apply a licence, after its terms.
    texts |= {t.split(_TERMS_END)[0] + end: name for t, name in texts.items() if _TERMS_END in t for end in ("", _TERMS_END)}
    rows = [(text, name) for text, name in {**texts, **NOTICES, **(more or {})}.items()]
    return spark.createDataFrame(rows, "text string, licence string").select(digest(F.col("text")).alias("digest"), "licence").distinct()


def scan_licences(documents: DataFrame, known: DataFrame, telltale: str = TELLTALE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document id: ``licence`` if the whole text is a known one, and ``notices``, the licences its lines and paragraphs grant.

    ``licence`` is null and ``notices`` empty where nothing is known, also for
    null and empty texts.  Rows that share an id count as one document.
    """
    text = F.col(f"`{text_col}`")
    lines = F.filter(F.array_distinct(F.concat(F.split(text, r"\r?\n"), F.split(text, _PARAGRAPH_END))), lambda line: F.regexp_like(line, F.lit(telltale)))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), digest(text).alias("digest"))),
                     F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest"))))
    found = documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.explode_outer(F.when(F.regexp_like(text, F.lit(telltale)), parts)).alias("part"))
    named = found.select("doc_id", "part.whole", "part.digest").join(known, "digest", "left")
    return named.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
                                       F.array_sort(F.collect_set("licence")).alias("notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document is or grants."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet"), known_licences(spark))
