"""Licences of files, from notices in their text and from licence files above them.

Texts that speak of a licence are compared with known notices and with the full
texts of licences, by the cosine of their TF-IDF vectors: the text as a whole,
its comments wherever they stand, its sentences, and the lines around a word
like "licence", since notices are wrapped.  A file without a licence of its own takes that of the nearest folder
above it that holds a licence file.  All of it is joins and aggregates over the
few passages that speak of a licence.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.cleaning import let

# Usual notices of common licences, by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "MPL-2.0": ("This file is subject to the terms of the Mozilla Public License, version 2.0",),
    "CC0-1.0": ("Dedicated to the public domain under the CC0 1.0 license",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
}
# Names of the GNU licences and their versions: their titles and the header they ask for are alike.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
TITLES = {"Apache-2.0": "Apache License Version 2.0, January 2004", "MPL-2.0": "Mozilla Public License Version 2.0", "MIT": "The MIT License (MIT)"}
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
TEXTS = Path(__file__).parent / "license_texts"
# Words that a passage must have one of to be compared.
SIGNAL = r"(?i)licen[cs]|permission is hereby|public domain|redistribution and use"
# A comment: lines with a mark each, or all between two marks; one that is never closed ends with the text.
COMMENT = (
    r"(?m)/\*(?s:.*?)(?:\*/|\z)|<!--(?s:.*?)(?:-->|\z)|\"{3}(?s:.*?)(?:\"{3}|\z)"
    r"|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++"
)
# Where a licence begins behind other text.
FROM_SIGNAL = rf"(?s)^.*?((?:{SIGNAL}).*)$"
SENTENCE_BREAK = r"(?<=[.!?])\s+(?![0-9])|\n[ \t#/*;%-]*\n"
# Notices without an end mark are found in runs of up to this many lines; longer ones are sentences, comments or whole texts.
RUN_LINES = 8
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)\b"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
MIN_SIMILARITY = 0.8


def _terms(line: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0))


def _vectors(lines: DataFrame, keys: list[str], idf: DataFrame, unknown: float) -> DataFrame:
    """Unit TF-IDF vectors of ``line``, one row for each term."""
    counts = lines.select(*keys, F.explode(_terms("line")).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.join(F.broadcast(idf), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    norms = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, keys).select(*keys, "term", (F.col("w") / F.col("norm")).alias("w"))


def known_texts() -> list[tuple[str, bool, str]]:
    """``(license, full, text)``: usual notices, and the full texts of licences."""
    notices = [(license, notice) for license, several in NOTICES.items() for notice in several]
    notices += [*TITLES.items(), *HEADERS.items()]
    for license, (name, version, date) in GNU.items():
        notices += [(license, f"{name} version {version}"), (license, f"{name} Version {version}, {date}")]
        for work in ("program", "library"):
            notices.append((license, (
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
                f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
            )))
    full = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # The Affero licence is the general one under its own name, but for a section.
    affero = full["GPL-3.0"].replace("GNU General Public License", "GNU Affero General Public License")
    full["AGPL-3.0"] = affero.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE")
    for license in sorted({*NOTICES, *GNU, *full}):
        endings = ("", "-only", "-or-later") if license in GNU else ("",)
        notices += [(license, f"SPDX-License-Identifier: {license}{ending}") for ending in endings]
    return [(license, False, notice) for license, notice in notices] + [(license, True, text) for license, text in full.items()]


def match_texts(passages: DataFrame) -> DataFrame:
    """``(key, full, license, similarity)`` for each ``(key, line)`` like a known text; full texts first, then the most similar, ties by name."""
    known = [(i, *row) for i, row in enumerate(known_texts())]
    texts = passages.sparkSession.createDataFrame(known, "text_id int, license string, full boolean, line string")
    frequency = texts.select(F.explode(F.array_distinct(_terms("line"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = len(known)
    idf = frequency.select("term", F.log(F.lit(1.0 + n) / F.col("df")).alias("idf"))
    unknown = math.log(1.0 + n)
    theirs = _vectors(texts, ["text_id", "license", "full"], idf, unknown)
    ours = _vectors(passages, ["key"], idf, unknown)
    similar = (
        ours.join(F.broadcast(theirs.withColumnRenamed("w", "v")), "term")
        .groupBy("key", "text_id", "license", "full").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
    )
    best = F.min(F.struct((~F.col("full")).alias("part"), (-F.col("similarity")).alias("distance"), "license")).alias("best")
    return similar.groupBy("key").agg(best).select("key", (~F.col("best.part")).alias("full"), "best.license", (-F.col("best.distance")).alias("similarity"))


def _passages(text: Column) -> Column:
    """What is compared of a text: all of it, its comments, either from where they first speak of a licence, its sentences, and lines in a row."""
    speaks = lambda passage: passage.rlike(SIGNAL)

    def runs(lines: Column) -> Column:
        # Only lines close to one that speaks of a licence are repeated.
        near = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.exists(F.slice(lines, i, RUN_LINES), speaks))
        from_line = lambda i: F.transform(F.sequence(F.lit(1), F.lit(RUN_LINES)), lambda n: F.array_join(F.slice(lines, i, n), "\n"))
        return F.flatten(F.transform(near, from_line))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    blocks = F.concat(F.array(text), F.filter(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), speaks))
    begun = F.transform(blocks, lambda block: F.regexp_extract(block, FROM_SIGNAL, 1))
    several = F.concat(blocks, begun, F.split(text, SENTENCE_BREAK), let(lines, runs))
    return F.array_distinct(F.filter(several, speaks))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``(path, license, similarity, inherited_from)`` for each file.

    The file itself comes first: the full text of a licence, or else the most
    similar notice; then the
    licence file of the nearest folder above, named in ``inherited_from``.  Files
    with neither have NULLs.  Missing texts have no notice, and a missing path
    inherits nothing.  Paths are separated by slashes; repeated rows are
    reported each.
    """
    read = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    told = read.where(F.col("text").rlike(SIGNAL)).select("path", F.explode(_passages(F.col("text"))).alias("line")).withColumn("key", F.md5("line"))
    found = match_texts(told.select("key", "line").dropDuplicates(["key"]))
    own = told.select("path", "key").join(found, "key").groupBy("path").agg(
        F.min(F.struct((~F.col("full")).alias("part"), (-F.col("similarity")).alias("distance"), "license")).alias("best")
    ).select("path", "best.license", (-F.col("best.distance")).alias("similarity"))

    folder = lambda p: F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    licensed = own.where(name.rlike(LICENSE_FILE)).groupBy(folder("path").alias("above")).agg(F.min("license").alias("folder_license"))
    # Folders are few next to files: each looks for its nearest licensed ancestor once.
    folders = read.select(folder("path").alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above"))
    )).alias("a")).select("folder", "a.*")
    nearest = above.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "folder_license")).alias("nearest"))
    return (
        read.select("path", folder("path").alias("folder"))
        .join(own, "path", "left").join(nearest, "folder", "left")
        .select(
            "path", F.coalesce("license", "nearest.folder_license").alias("license"), "similarity",
            F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"),
        )
    )
