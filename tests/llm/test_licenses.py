"""Licence scan: statements in texts, and inheritance from the nearest folder above."""

import math
import random
import re
import textwrap
from collections import Counter

from canvass.llm.licenses import SIMILARITY, TEMPLATES, scan_licenses

SCHEMA = "doc_id long, path string, text string, license string"
APACHE, MIT = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."


def test_own_statement_comes_before_the_nearest_file(spark):
    rows = [
        (1, "LICENSE", f"Some words.\n{APACHE}"),
        (2, "src/LICENSE.txt", MIT),
        (3, "src/a/b.py", "code " * 20_000),
        (4, "src/a/c.py", f"code\n# {APACHE}\nmore code"),
        (5, "docs/d.md", None),
        (6, None, "text"),
        (7, "docs/e.md", "We got permission to look at the license of the building."),
        (7, "docs/e.md", "We got permission to look at the license of the building."),
    ]
    got = [(r.doc_id, r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (1, "Apache-2.0", None),
            (2, "MIT", None),
            (3, "MIT", "src/LICENSE.txt"),
            (4, "Apache-2.0", None),
            (5, "Apache-2.0", "LICENSE"),
            (6, None, None),
            (7, "Apache-2.0", "LICENSE"),
            (7, "Apache-2.0", "LICENSE"),
        ],
        key=str,
    )


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


#: Openings of licence files as they are published, wrapped as usual.
WRAPPED = {
    "BSD-3-Clause": """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
""",
    "GPL-3.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
""",
}


def test_wrapped_licence_files(spark):
    """Real openings, and every known statement broken into short lines between other words."""
    files = [(name, text) for name, text in WRAPPED.items()]
    files += [(name, "Some notes first.\n# " + "\n# ".join(textwrap.wrap(text, 30)) + "\nand more") for name, text, _ in TEMPLATES]
    rows = [(i, f"{i}/LICENSE", text, "own") for i, (_, text) in enumerate(files)]
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(files))] == [name for name, _ in files]


def test_names_alone_and_other_licences_state_nothing(spark):
    texts = [
        "He studied at MIT and has a driving license.", "Released under the XYZ License.", "SPDX-License-Identifier: ISC",
        "The apache is a helicopter; version 2 flew in 1975.", "The GNU is a large antelope. In general, 3 of them graze together.",
    ]
    rows = [(i, f"{i}/a.txt", text, "own") for i, text in enumerate(texts)]
    assert {r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}


def brute_force(texts):
    """Compare every statement with every stretch of its length, wherever it starts."""
    split = lambda text: re.findall("[a-z0-9]+", text.lower())
    vocabulary = {t for _, text, _ in TEMPLATES for t in split(text)}
    files = [split(t) for t in texts]
    idf = {t: math.log((len(files) + 2) / (sum(t in f for f in files) + 1)) for t in vocabulary}
    rarest = max(idf.values())

    def vector(words):
        return {t: n * idf.get(t, rarest) for t, n in Counter(words).items()}

    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    for words in files:
        best = None
        for license, statement, names in TEMPLATES:
            known = split(statement)
            for start in range(max(len(words) - len(known), 0) + 1):
                part = words[start : start + len(known)]
                if part and set(names.split()) <= set(part) and (near := cosine(vector(part), vector(known))) >= SIMILARITY:
                    best = min(best or (1,), (-len(known), -round(near, 6), license))
        yield best and (best[2], -best[1])


def test_equals_comparing_every_stretch(spark):
    draw = random.Random(5)
    other = "data model table license the of version public software under 2 3 copy terms notes".split()
    texts = []
    for _ in range(40):
        said = draw.choice(TEMPLATES)[1] if draw.random() < 0.7 else ""
        before, after = (" ".join(draw.choices(other, k=draw.randrange(30))) for _ in range(2))
        texts.append(f"{before} {said} {after}")
    rows = [(i, f"{i}.txt", text, "own") for i, text in enumerate(texts)]
    got = {r.doc_id: r.license and (r.license, r.similarity) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = list(brute_force(texts))
    assert [got[i] and got[i][0] for i in range(len(texts))] == [w and w[0] for w in want]
    assert all(abs(g[1] - w[1]) < 2e-6 for g, w in zip((got[i] for i in range(len(texts))), want) if w)
