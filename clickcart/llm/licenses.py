"""Licences of files: their own notices, else those of the nearest directory above.

A text that is a whole licence is recognised by the words it shares with the
licence texts in ``license_texts``. Else an SPDX identifier counts, and then every
passage that mentions licensing is compared with notice templates by the cosine
of sparse TF-IDF vectors, whose document frequencies come from the texts
themselves. Licences that begin alike are told apart by their differing clauses.

Files named like licence files speak for their directory. A file without a notice
takes the licence of the nearest ancestor directory that has such a file, found
by joining on paths. A notice that is not recognised still is one: its file, or
the directory it speaks for, inherits nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt
from pkgutil import get_data

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.text import text_column

LEAST_SIMILARITY = 0.7

# Share of words in common from which a text is a whole licence.
LEAST_SHARED = 0.9


def gnu(name: str, version: str) -> tuple[str, ...]:
    """Usual notices of a licence of the GNU project."""
    return (f"This work is licensed under the GNU {name} License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.",
            f"Licensed under the GNU {name} License v{version}.")


def creative_commons(short: str, name: str, version: str) -> tuple[str, ...]:
    """Usual notices of a Creative Commons licence."""
    return (f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} International License.",
            f"Creative Commons {name} {version} International Public License")


REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met.")
ANY_PURPOSE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
               "is hereby granted")

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "GPL-3.0": gnu("General Public", "3"),
    "GPL-2.0": gnu("General Public", "2"),
    "LGPL-3.0": gnu("Lesser General Public", "3"),
    "LGPL-2.1": gnu("Lesser General Public", "2.1"),
    "AGPL-3.0": gnu("Affero General Public", "3"),
    "BSD-2-Clause": (REDISTRIBUTION, "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (f"{REDISTRIBUTION} Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software.",
                     "Licensed under the BSD 3-Clause License."),
    "0BSD": (f"{ANY_PURPOSE}.",),
    "ISC": (f"{ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License."),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions.",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
                "Eclipse Public License - v 2.0"),
    "EPL-1.0": ("All rights reserved. This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html", "Eclipse Public License - v 1.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC-BY-4.0": creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-ND-4.0": creative_commons("BY-ND", "Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-NC-ND-4.0": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "4.0"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
}

# Names and versions: a passage without those of a notice is of another licence.
NAMING = frozenset(("mit", "apache", "gnu", "lesser", "affero", "bsd", "isc", "boost", "mozilla", "eclipse", "cc", "cc0", "sa", "nc",
                    "nd", "sharealike", "noncommercial", "noderivatives", "1", "2", "3", "4"))

# Licences with a text of their own in license_texts.
WHOLE_TEXTS = ("Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0",
               "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0")

# Words that only one of several similar licences has; the first found decides.
CLAUSES = {
    **dict.fromkeys(("BSD-2-Clause", "BSD-3-Clause"), (
        ("advertising materials mentioning features", "BSD-4-Clause"), ("endorse or promote products", "BSD-3-Clause"))),
    "0BSD": (("permission notice appear in all copies", "ISC"),),
    "GPL-3.0": (("remote network interaction", "AGPL-3.0"),),
}

SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)")
# Words of a notice, whatever the licence, and those that point to a licence file instead.
NOTICE = re.compile(
    r"(?:licen[cs]ed|released|distributed|available|published) under|under the terms of|subject to the terms|"
    r"permission (?:is|to use)|redistribution and use|public domain|spdx license identifier")
SEE_FILE = re.compile(r"(?:see|in) (?:the )?(?:accompanying )?(?:file )?(?:licen[cs]e|copying)(?: file| txt| md|$)")

LICENSING = re.compile(r"licen[cs]|permission|redistribut|public domain|copyleft|spdx", re.IGNORECASE)
TERM = re.compile(r"[a-z]+|\d+")
BLOCK_END = re.compile(r"\n[ \t\r]*\n")
SENTENCE_END = re.compile(r"(?<=[.;!?])\s+|\n")
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"

VOCABULARY = frozenset(t for notices in TEMPLATES.values() for n in notices for t in TERM.findall(n.lower()))


def passages(text: str) -> set[str]:
    """Blocks, lines and sentences that mention licensing, in lower case."""
    blocks = [b for b in BLOCK_END.split(text.lower()) if LICENSING.search(b)]
    parts = {p for b in blocks for p in (*b.split("\n"), *SENTENCE_END.split(b)) if LICENSING.search(p)}
    return parts.union(blocks)


def shared(a: Counter, b: Counter) -> float:
    """Share of the words of two texts that both have; 0 if their lengths alone keep it below LEAST_SHARED."""
    short, both = min(a.total(), b.total()), a.total() + b.total()
    return 2 * (a & b).total() / both if 2 * short >= LEAST_SHARED * both else 0.0


class Notices:
    """TF-IDF vectors of the templates, and the comparison of texts with them and with whole licences.

    A term that ``frequency`` does not hold counts as found in one text.
    """

    def __init__(self, texts: int, frequency: dict[str, int]):
        self.weights = {t: log((texts + 1) / (frequency.get(t, 0) + 1)) + 1 for t in VOCABULARY}
        self.rare = log((texts + 1) / 2) + 1
        self.templates = [(name, NAMING.intersection(TERM.findall(n.lower())), self.vector(n.lower()))
                          for name, ns in TEMPLATES.items() for n in ns]
        self.whole = {name: Counter(TERM.findall(get_data(__package__, f"license_texts/{name}.txt").decode().lower()))
                      for name in WHOLE_TEXTS}

    def vector(self, passage: str) -> dict[str, float]:
        terms = Counter(TERM.findall(passage))
        raw = {t: n * self.weights.get(t, self.rare) for t, n in terms.items()}
        length = sqrt(sum(w * w for w in raw.values())) or 1.0
        return {t: w / length for t, w in raw.items()}

    def best(self, text: str) -> tuple[str | None, float, bool]:
        """The licence that ``text`` states, its similarity, and whether there is a notice at all; ties go by name."""
        if not LICENSING.search(text):
            return None, 0.0, False
        terms = TERM.findall(text.lower())
        words, counts = " ".join(terms), Counter(terms)
        similarity, name = max((shared(counts, own), name) for name, own in self.whole.items())
        if similarity < LEAST_SHARED:
            if spdx := SPDX.search(text):
                return spdx[1], 1.0, True
            scored = [(sum(w * own.get(t, 0.0) for t, w in template.items()), name)
                      for own in map(self.vector, passages(text)) for name, needed, template in self.templates
                      if needed <= own.keys()]
            similarity, name = max(scored, key=lambda s: (round(s[0], 9), s[1]), default=(0.0, None))
            if similarity < LEAST_SIMILARITY:
                return None, similarity, bool(NOTICE.search(words)) and not SEE_FILE.search(words)
        return next((other for clause, other in CLAUSES.get(name, ()) if clause in words), name), similarity, True


def learn_notices(files: DataFrame) -> Notices:
    """Templates weighted by how many of all texts hold each of their terms."""
    terms = text_column(
        lambda: lambda t: sorted(VOCABULARY.intersection(TERM.findall(t.decode("utf-8", "replace").lower()))),
        "array<string>")
    counts = (files.select(F.explode(F.concat(F.array(F.lit("")), terms)).alias("term"))
              .groupBy("term").count().collect())  # a row per template term, and one for all texts
    frequency = {r.term: r["count"] for r in counts}
    return Notices(frequency.pop("", 0), frequency)


def parent(path: str | Column) -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def with_licenses(files: DataFrame) -> DataFrame:
    """Adds the licence of each file from its ``path`` and ``text``.

    ``own_license`` and ``similarity`` come from the file's own notices.
    ``license`` is that, or for files without any notice the licence of the
    nearest ancestor directory, which ``inherited_from`` names (empty: the top
    directory). Where a directory has several licence files, the closest to its
    template counts, then the first by name. Null and empty texts have no notice, and files without a path
    inherit none. Repeated rows each give a row. Returns ``doc_id``, ``path`` and
    these columns.
    """
    notices = learn_notices(files)
    best = text_column(lambda: lambda t: notices.best(t.decode("utf-8", "replace")),
                       "own_license string, similarity double, noticed boolean")
    scanned = (files.select("doc_id", "path", best.alias("best"))
               .select("doc_id", "path", "best.*", parent("path").alias("folder"))).checkpoint()
    stated = (scanned.where(F.col("noticed")
                            & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
              .groupBy("folder")
              .agg(F.min(F.struct(F.col("own_license").isNull(), -F.col("similarity"), "path", "own_license")).own_license.alias("stated"))
              .withColumnRenamed("folder", "above")).checkpoint()

    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (scanned.where("folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(stated, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated")).alias("nearest"))
               ).checkpoint()
    inherits = ~F.col("noticed") & F.col("nearest.stated").isNotNull()
    return scanned.join(nearest, "folder", "left").select(
        "doc_id", "path", "own_license", "similarity",
        F.when(inherits, F.col("nearest.stated")).otherwise(F.col("own_license")).alias("license"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
