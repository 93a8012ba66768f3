import re

import pytest
from wayline.llm import licences as lc
from wayline.llm.licence_templates import TEMPLATES

SCHEMA = "doc_id long, text string, licences string"


def words(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def plain_dice(wording, text):
    """Best Dice coefficient between the template and any part of the text."""
    pairs = lambda w: list(zip(w, w[1:]))
    template, found = set(pairs(words(wording))), pairs(words(text))
    best = 0.0
    for i in range(len(found)):
        for j in range(i + 1, min(len(found), i + 2 * len(template)) + 1):
            part = set(found[i:j])
            best = max(best, 2 * len(part & template) / (len(part) + len(template)))
    return best


@pytest.mark.parametrize("text", [
    "Some words. Released under the MIT License. More words of the text",
    "This work is licensed under the GNU General Public License, version 3 or so",
    "licensed by CC under BY-NC 4.0; licensed under cc by-nc 4.0 too",
    "the License the License under the MIT of the General Public",
    "Released today under the MIT License and the Apache License, Version 2.0",
])
def test_matches_a_plain_search(text):
    known = lc.Templates(TEMPLATES[6:], 0.8)
    grams, _ = lc.bigrams([text.encode()])
    parts = {n: [p[0] for p in known.parts(grams[:-1], n, hits)] for n, hits in known.hits(grams[:-1])}
    found = {n: max(dice) for n, dice in parts.items() if dice}
    expected = {n: plain_dice(w, text) for n, (_, w) in enumerate(TEMPLATES[6:])}
    assert found == pytest.approx({n: d for n, d in expected.items() if d >= 0.8})


def licences(text, templates=TEMPLATES):
    grams, _ = lc.bigrams([text.encode()])
    return [found["licence"] for found in lc.Templates(templates, 0.8).licences(grams[:-1])]


def test_every_place_of_a_text_counts():
    notice = next(wording for name, wording in TEMPLATES if name == "GPL-3.0" and "redistribute" in wording)
    older = notice.replace("either version 3 of the License, or", "version 2, or")
    assert licences(older) == ["GPL-2.0"]
    for text in (f"{notice} Some more words. {older}", f"{older} {notice}", f"{notice} {older} {notice} {older}"):
        assert licences(text) == ["GPL-2.0", "GPL-3.0"]


GNU = "it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize("licence, text", [
    ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify " + GNU.format("Affero General Public License", 3)),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify " + GNU.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify " + GNU.format("Lesser General Public License", 3)),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify " + GNU.format("General Public License", 2)),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify " + GNU.format("General Public License", 3)),
    ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt or copy at\n// https://www.boost.org/LICENSE_1_0.txt)"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies\nof this license document, but changing it is not allowed.\n\nPreamble"),
])
def test_the_nearest_licence_is_the_right_one(licence, text):
    assert licences(f"Some words before. {text} Some words after.") == [licence]


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_each_wording_is_its_own_licence(number):
    licence, wording = TEMPLATES[number]
    assert licences(wording) == [licence]


def test_many_notices_in_one_text():
    assert licences("Released under the MIT License. Licensed under CC BY 4.0. " * 1000) == ["CC-BY-4.0", "MIT"]


def test_documents(spark):
    mit = dict(reversed(TEMPLATES))["MIT"]
    rows = [
        (1, "x " * 40_000 + mit.upper().replace(" ", "\n * ") + " y" * 10), (2, None), (3, ""), (4, "MIT"), (5, "no licence of the text"),
        (6, "Licensed under CC BY-NC 4.0. Und Text. Licensed under the Apache License, Version 2.0."), (None, mit), (None, mit),
    ]
    found = lc.find_licences(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()
    assert sorted(((r[0], [x["licence"] for x in r[1]]) for r in found), key=str) == sorted(
        [(1, ["MIT"]), (2, []), (3, []), (4, []), (5, []), (6, ["Apache-2.0", "CC-BY-NC-4.0"]), (None, ["MIT"]), (None, ["MIT"])], key=str
    )
    assert lc.find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
