"""Scan of documents for licence notices.

Notices are compared by shingles of five words. A text is cut into overlapping windows a
little longer than the notices sought, so that each notice lies whole in some window. A
window's MinHash values are looked up among those of the notices: any of ``BANDS`` equal
values makes a candidate. A window that holds four fifths of a notice resembles it by at
least 0.25, so it is found with a probability of 1 - 0.75 ** 32, over 0.9998. The share of
the notice's own shingles inside the window then decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.binding import let

SHINGLE_WORDS = 5
BANDS = 32
LEAST_CONTAINMENT = 0.8

#: Common licence notices as authors put them into texts and source files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL", "GNU General Public License as published by"),
    ("LGPL", "GNU Lesser General Public License as published by"),
    ("LGPL", "GNU Library General Public License as published by"),
    ("AGPL", "GNU Affero General Public License as published by"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "governed by a BSD-style license that can be found in"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    *((name, f"{lead} under the {name} License") for name in ("ISC", "zlib") for lead in ("Licensed", "Released", "Distributed")),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CDDL", "subject to the terms of the Common Development and Distribution License"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("EPL", "under the terms of the Eclipse Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Names that follow "under the" or "of the". With these two words, a name has at most eight
#: words: one word less in common, such as another version, then already falls below the limit.
NAMES = [
    *((f"GPL-{n}.0", f"GNU General Public License{mark}{n}") for n in (2, 3) for mark in (" version ", " v")),
    *((f"GPL-{n}.0", f"GNU GPL{mark}{n}") for n in (2, 3) for mark in (" version ", " v")),
    *((f"LGPL-{n}", f"GNU LGPL{mark}{n}") for n in ("2.1", "3") for mark in (" version ", " v")),
    *((f"AGPL-{n}.0", f"GNU AGPL{mark}{n}") for n in (3,) for mark in (" version ", " v")),
    *((f"EPL-{n}", f"Eclipse Public License{mark}{n}") for n in ("1.0", "2.0") for mark in (" version ", " v", " v. ", " ")),
    *(("MPL-2.0", f"Mozilla Public License{mark}2.0") for mark in (" version ", " v", " v. ", " ")),
    *(("BSL-1.0", f"Boost Software License{mark}1.0") for mark in (" version ", " v", " ")),
    *(("OFL-1.1", f"SIL Open Font License{mark}1.1") for mark in (" version ", " v", " ")),
    *(("Apache-2.0", f"Apache License{mark}2.0") for mark in (" version ", " v", " ")),
    *(("Artistic-2.0", f"Artistic License{mark}2.0") for mark in (" version ", " ")),
    *(("EUPL-1.2", f"EUPL{mark}1.2") for mark in (" version ", " v", " ")),
    *((f"BSD-{n}-Clause", f"BSD {n}-Clause License") for n in (2, 3)),
    *((f"BSD-{n}-Clause", f"{n}-Clause BSD License") for n in (2, 3)),
]
NOTICES += [(license, f"{lead} the {name}") for license, name in NAMES for lead in ("under", "of")]

#: Names of seven or eight words stand for themselves.
for version in ("2.1", "3"):
    NOTICES += [(f"LGPL-{version}", f"GNU Lesser General Public License{mark}{version}") for mark in (" version ", " v")]
NOTICES += [("AGPL-3.0", f"GNU Affero General Public License{mark}3") for mark in (" version ", " v")]

#: Creative Commons licences by their short name, their long name and the address of their text.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES += [
    (f"CC-{short}-{version}", text)
    for short, long in CREATIVE_COMMONS.items()
    for version in ("2.0", "2.5", "3.0", "4.0")
    for text in (f"under CC {short} {version}", f"Creative Commons {long} {version}", f"creativecommons.org/licenses/{short}/{version}")
]

#: Tags of source files; those of one-word licences are too short to compare.
NOTICES += [(license, f"SPDX-License-Identifier: {license}") for license in sorted({name for name, _ in NOTICES}) if "-" in license]


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.btrim(F.regexp_replace(text, r"[\s\p{Punct}]+", " "))), " ")


def _shingles(words: str, make: Callable[[Column], Column]) -> Column:
    """``make`` of every run of five words; an empty array for fewer words."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda i: F.slice(words, i, SHINGLE_WORDS)), lambda run: F.size(run) == SHINGLE_WORDS)

    return let(F.col(words), lambda words: F.transform(runs(words), make))


def _band_values(hashes: str) -> Column:
    """One MinHash value for each band."""
    return let(F.col(hashes), lambda all_: F.array(*(F.array_min(F.transform(all_, lambda h: F.xxhash64(h, F.lit(n)))) for n in range(BANDS))))


def find_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Licences whose notices a document holds, with the best containment and its place.

    ``notices`` is a list of (licence, text) of at least five words each; case and
    punctuation do not matter. Several notices may name one licence. Null and shorter texts
    hold none. Rows with the same id count as one document. Only the two named columns are
    read.

    Returns (id_column, license, containment, first_word), a row for each pair; first_word
    is where the best window starts.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(notices or NOTICES, "license string, notice string").select("license", words_of(F.col("notice")).alias("words"))
    templates = templates.select(
        "license",
        F.array_distinct(_shingles("words", lambda s: F.array_join(s, " "))).alias("shingles"),
        _shingles("words", lambda s: F.xxhash64(s)).alias("hashes"),
    )
    known = templates.collect()
    size_class = {len(r["hashes"]): 1 << (len(r["hashes"]) - 1).bit_length() for r in known if r["hashes"]}
    sought = sorted({h for r in known for h in r["hashes"]})
    classes = F.create_map(*(F.lit(x) for item in size_class.items() for x in item))
    templates = templates.withColumn("class", classes[F.size("hashes")]).select(
        "license", "shingles", "class", F.posexplode(_band_values("hashes")).alias("band", "value")
    )

    texts = docs.select(F.col(id_column).alias("id"), words_of(F.col(text_column).cast("string")).alias("words"))
    places = F.filter(F.transform(_shingles("words", lambda s: F.xxhash64(s)), lambda h, n: F.when(h.isin(sought), n)), lambda n: n.isNotNull())
    texts = texts.select("id", "words", places.alias("places")).where(F.size("places") > 0)

    def windows(size: int) -> Column:
        step, width = max(1, size // 2), size + max(1, size // 2) - 1
        first = lambda place: F.greatest(F.lit(0), F.ceil((place - width + 1) / step).cast("int"))
        around = F.transform("places", lambda p: F.sequence(first(p), F.floor(p / step).cast("int")))
        return F.transform(
            F.array_distinct(F.flatten(around)),
            lambda k: F.struct(
                F.lit(size).alias("class"), (k * step).alias("start"), F.slice("words", k * step + 1, width + SHINGLE_WORDS - 1).alias("words")
            ),
        )

    cut = texts.select("id", F.explode(F.concat(*(windows(size) for size in sorted(set(size_class.values()))))).alias("window"))
    cut = cut.select("id", "window.*").withColumn("hashes", _shingles("words", lambda s: F.xxhash64(s)))
    enough = F.size(F.filter("hashes", lambda h: h.isin(sought))) >= LEAST_CONTAINMENT * F.col("class") / 2
    banded = cut.where(enough).select("id", "class", "start", "words", F.posexplode(_band_values("hashes")).alias("band", "value"))
    candidates = banded.join(F.broadcast(templates), ["class", "band", "value"])
    held = F.size(F.array_intersect(_shingles("words", lambda s: F.array_join(s, " ")), "shingles")) / F.size("shingles")
    found = candidates.select("id", "license", "start", held.alias("containment")).where(F.col("containment") >= LEAST_CONTAINMENT)
    best = found.groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("start")).alias("place"))).alias("best"))
    return best.select(
        F.col("id").alias(id_column), "license", F.col("best.containment").alias("containment"), (-F.col("best.place")).cast("long").alias("first_word")
    )
