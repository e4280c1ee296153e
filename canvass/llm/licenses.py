"""Licence of each file: its own statement, or that of the nearest licence file above it.

Known statements, from one-line notices to whole licence texts, are compared with the
passages of a file that name the same licence.  A passage has as many words as the
statement and lies as the statement would around the words that name the licence, so
line breaks, comment signs and the length of the file make no difference.  Both are
compared by the cosine of their TF-IDF vectors; how common a word is, is counted over all
files.  The longest statement that is similar enough decides, since it says most; then
the most similar one.  A file without a statement takes the licence of the licence file
(``LICENSE``, ``COPYING``, ...) in its own directory or the nearest one above, found by
joining paths.

Defined cases: a null text counts as empty; a null path is a file without
directories; of two licence files in one directory the first by name counts; of
equally long and similar licences the first by identifier; rows that repeat a path and a
text give equal rows; files under no licence file have a null licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.session import write_stage

#: Least cosine at which a passage states a licence.
SIMILARITY = 0.6

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_GPL_TITLE = """GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and
distribute verbatim copies of this license document, but changing it is not allowed."""

#: Statements of common licences: SPDX identifier, text, and the words without which a
#: passage does not mean this licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0", "identifier apache 2"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
     "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "apache 2"),
    ("MIT", "Released under the MIT License", "mit license"),
    ("MIT", "SPDX-License-Identifier: MIT", "identifier mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "granted charge"),
    ("MIT", _MIT, "granted sublicense"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general 3"),
    ("GPL-3.0", _GPL_NOTICE.format("General Public License", 3), "gnu general 3"),
    ("GPL-3.0", _GPL_TITLE.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007"), "gnu general 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "gnu general 2"),
    ("GPL-2.0", _GPL_NOTICE.format("General Public License", 2), "gnu general 2"),
    ("GPL-2.0", _GPL_TITLE.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991"), "gnu general 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    ("LGPL-3.0", _GPL_NOTICE.format("Lesser General Public License", 3), "gnu lesser 3"),
    ("LGPL-3.0", _GPL_TITLE.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007"), "gnu lesser 3"),
    ("AGPL-3.0", _GPL_NOTICE.format("Affero General Public License", 3), "gnu affero 3"),
    ("AGPL-3.0", _GPL_TITLE.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007"), "gnu affero 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license", "bsd license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("BSD-2-Clause", _BSD_2, "redistribution reproduce"),
    ("BSD-3-Clause", _BSD_3, "redistribution reproduce endorse"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "mozilla 2"),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "cc by 4"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4"),
]

LICENSE_FILE = r"(?i)^(license|licence|copying|unlicense)([.-].*)?$"

_NO_TERM = r"[^a-z0-9]+"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NO_TERM), lambda term: term != "")


def term_weights(files: DataFrame) -> DataFrame:
    """``term, idf`` for the words of the statements, counted over all files."""
    vocabulary = sorted({t for _, text, _ in TEMPLATES for t in re.split(_NO_TERM, text.lower()) if t})
    found = F.array_intersect(_terms(text_or_empty()), F.lit(vocabulary))
    counts = files.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    counts = write_stage(counts, "terms")  # at most one row per word of the statements
    total = counts.where("term = ''").select(F.col("files").alias("total"))
    known = files.sparkSession.createDataFrame([(t,) for t in vocabulary], "term string")
    return (
        known.join(counts, "term", "left")
        .join(F.broadcast(total), F.lit(True), "left")  # one row
        .select("term", F.log((F.coalesce("total", F.lit(0)) + 2) / (F.coalesce("files", F.lit(0)) + 1)).alias("idf"))
    )


def naming_passages(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``file_key, template, passage``: where a file could hold a statement, by the words that name its licence."""
    places = (
        templates.select("template", "names", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
        .where(F.array_contains("names", F.col("term")))
    )
    words = files.select("file_key", _terms(text_or_empty()).alias("terms"))
    named = words.select("file_key", "terms", F.posexplode("terms").alias("at", "term")).join(F.broadcast(places), "term")
    start = F.col("at") - F.col("offset")
    passage = F.slice("terms", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
    return (
        named.select("file_key", "template", "names", passage.alias("passage"))
        .where(F.size(F.array_except("names", "passage")) == 0)
        .select("file_key", "template", F.array_join("passage", " ").alias("passage"))
        .distinct()
    )


def stated_licenses(files: DataFrame) -> DataFrame:
    """``file_key, license, similarity`` of files that state a licence."""
    weights = write_stage(term_weights(files), "weights")
    rarest = weights.agg(F.max("idf").alias("rarest"))

    def vectors(rows: DataFrame, key: list[str], text: str) -> DataFrame:
        """Weight of each term; a word that no statement has weighs as much as the rarest."""
        counts = rows.select(*key, F.explode(_terms(F.col(text))).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
        weighed = counts.join(F.broadcast(weights), "term", "left").join(F.broadcast(rarest), F.lit(True), "left")
        return weighed.select(*key, "term", (F.col("tf") * F.coalesce("idf", "rarest")).alias("weight"))

    templates = files.sparkSession.createDataFrame(
        [(i, name, text, names.split()) for i, (name, text, names) in enumerate(TEMPLATES)],
        "template int, license string, statement string, names array<string>",
    ).withColumn("terms", _terms(F.col("statement")))
    template_terms = vectors(templates, ["template"], "statement")
    norms = template_terms.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("t_norm"))
    known = template_terms.join(norms, "template").select("template", "term", (F.col("weight") / F.col("t_norm")).alias("share"))
    known = write_stage(known, "statements")

    found = write_stage(naming_passages(files, templates), "passages")
    # A passage that many files repeat is compared once.
    passage_terms = vectors(found.select("template", "passage").distinct(), ["template", "passage"], "passage")
    cosine = F.sum(F.col("weight") * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(F.col("weight") ** 2))
    similar = (
        passage_terms.join(F.broadcast(known), ["template", "term"], "left")  # the statements' words
        .groupBy("template", "passage")
        .agg(F.round(cosine, 6).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .join(F.broadcast(templates.select("template", "license", F.size("terms").alias("length"))), "template")
    )
    best = F.min(F.struct((-F.col("length")).alias("shorter"), (-F.col("similarity")).alias("less"), "license")).alias("best")
    stated = found.join(similar, ["template", "passage"]).groupBy("file_key").agg(best)
    return stated.select("file_key", "best.license", (-F.col("best.less")).alias("similarity"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file: ``doc_id, path, license, similarity, inherited_from``.

    ``files`` has ``doc_id, path`` (parted by slashes) and ``text``.
    ``inherited_from`` is the licence file, null for a file's own statement.
    """
    key = F.xxhash64("doc_id", "path", F.sha2(text_or_empty(), 256))
    keyed = files.select("doc_id", F.col("path").cast("string"), text_or_empty().alias("text"), key.alias("file_key"))
    stated = write_stage(stated_licenses(keyed), "stated")
    placed = write_stage(keyed.drop("text").join(stated, "file_key", "left"), "placed")

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    above = (
        placed.where("license is not null")
        .where(F.regexp_like(F.element_at(parts, -1), F.lit(LICENSE_FILE)))
        .groupBy(folder.alias("above"))
        .agg(F.min(F.struct("path", "license")).alias("source"))
    )
    # The way up is walked once for each folder, not for each file.
    steps = F.split("folder", "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = placed.where("license is null and path is not null").select(folder.alias("folder")).distinct()
    nearest = (
        folders.select("folder", F.inline(ups))
        .join(above, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "source")).alias("nearest"))
        .select("folder", F.col("nearest.source.license").alias("above_license"), F.col("nearest.source.path").alias("above_path"))
    )
    open_folder = F.when(F.col("license").isNull(), folder)
    return placed.withColumn("folder", open_folder).join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "above_license").alias("license"), "similarity", F.col("above_path").alias("inherited_from")
    )
