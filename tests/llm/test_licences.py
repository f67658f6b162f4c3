"""Licences in other spellings, and texts that only resemble them."""

from importlib.resources import files

import pytest

from encore.llm import licences


@pytest.fixture(scope="module")
def known(spark):
    return licences.known_licences(spark)


def _scan(documents, known, texts):
    return {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(documents(texts), known).collect()}


def test_each_text_is_found_in_other_dress(documents, known):
    names = [f.name for f in files("encore.llm").joinpath("licence_texts").iterdir()]
    texts = {i: (files("encore.llm") / "licence_texts" / n).read_text() for i, n in enumerate(sorted(names))}
    changed = {i: "/* " + t.replace("\n", "\r\n * ").replace("sublicense", "Sub-Licence").replace("<year>", "1999-2024").upper() + " */" for i, t in texts.items()}
    expected = {i: n.removesuffix(".txt") for i, n in enumerate(sorted(names))}
    for variant in (texts, changed):
        assert {i: found[0] for i, found in _scan(documents, known, variant).items()} == expected


def test_notices_and_near_misses(documents, known):
    texts = {1: "Prose.\nreleased under the MIT Licence", 2: "Released under the MIT License, but only on Sundays.", 3: None, 4: "", 5: "plain",
             6: "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.\n" * 3, 7: "license " * 30_000}
    assert _scan(documents, known, texts) == {
        1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, ["Apache-2.0", "CC-BY-NC-4.0"]), 7: (None, [])}
    assert _scan(documents, known, {}) == {}


def test_long_licences_as_they_are_often_shipped(documents, known):
    gpl, apache = ((files("encore.llm") / "licence_texts" / f"{n}.txt").read_text() for n in ("GPL-2.0", "Apache-2.0"))
    old_address = gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
    rewrapped = "\n\n".join(" ".join(part.split()) for part in apache.split("END OF TERMS")[0].split("\n\n"))
    found = _scan(documents, known, {1: old_address, 2: gpl.split("END OF TERMS")[0], 3: rewrapped, 4: gpl[: len(gpl) // 2]})
    assert {i: licence for i, (licence, _) in found.items()} == {1: "GPL-2.0", 2: "GPL-2.0", 3: "Apache-2.0", 4: None}


def test_standard_file_headers(documents, known):
    apache = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.

x = 1
"""
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful. */
int x;"""
    assert _scan(documents, known, {1: apache, 2: gpl}) == {1: (None, ["Apache-2.0"]), 2: (None, ["GPL-3.0"])}


def test_repeated_rows_count_once_and_all_known_texts_have_a_telltale_word(spark, documents, known):
    found = licences.scan_licences(documents([(1, "Released under the MIT License."), (1, None), (None, "x")]), known).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (None, None)} and len(found) == 2
    texts = [f.read_text() for f in files("encore.llm").joinpath("licence_texts").iterdir()] + list(licences.NOTICES)
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert frame.where(licences.F.regexp_like("t", licences.F.lit(licences.TELLTALE))).count() == len(texts)
