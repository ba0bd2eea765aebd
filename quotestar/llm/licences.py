"""Licence statements in documents, recognised sentence by sentence in Spark's own functions.

A text is cut into sentences, each is normalised and looked up among the sentences that licence
texts and notices are known for. What remains is a sequence of sentence identifiers per document,
and a licence is found where its rule's identifiers stand in it in order, one right after another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.winnowing import let

GPL_TERMS = (
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation"
)
MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files"
)
MIT_RIGHTS = (
    "the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions"
)
AS_IS = "the software is provided as is without warranty of any kind express or implied"


def creative_commons(short: str, long: str) -> list[str]:
    """The wordings in which a work names its Creative Commons licence."""
    names = [f"cc {short} 4 0", *(f"{the} creative commons {long} 4 0 international license" for the in ("a", "the"))]
    return [f"{subject}licensed under {name}" for name in names for subject in ("", "this work is ")]


def notice(*names: str) -> list[str]:
    """The sentences in which a project names its licence."""
    plain = [f"{subject}{verb} under {name}" for name in names for verb in ("licensed", "released")
             for subject in ("", "this project is ", "this software is ")]
    files = ("license", "license md", "license license", "license md license md")  # the latter from links
    return plain + [f"this project is licensed under {name} see the {file} file for details" for name in names for file in files]


def lesser_terms(subject: str, name: str, version: str) -> str:
    """The first sentence of the headers for GNU licences other than the GPL."""
    return (f"this {subject} is free software you can redistribute it and or modify it under the terms of the gnu {name} general "
            f"public license as published by the free software foundation either version {version} of the license or at your "
            "option any later version")


# Identifiers that source files state in a line of their own.
SPDX = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only",
    "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0",
    "Unlicense", "Zlib",
]

# The wordings of known sentences by identifier, as normalisation leaves them: lower case, words by
# single spaces. Each is a whole sentence of a licence's standard text or header, or of a short notice.
SENTENCES = {
    "apache-notice": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        *notice("the apache license 2 0", "the apache 2 0 license"),
        *notice("the apache license version 2 0")[1:],
    ],
    "apache-compliance": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at"],
    "mit-notice": notice("the mit license"),
    "mit-grant": [MIT_GRANT, f"{MIT_GRANT} {MIT_RIGHTS}"],
    "mit-condition": [
        f"the above copyright notice and this permission notice {next_paragraph}shall be included in all copies or "
        "substantial portions of the software"
        for next_paragraph in ("", "including the next paragraph ")
    ],
    "as-is": [
        AS_IS,
        f"{AS_IS} including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "noninfringement",
    ],
    "gpl-3-notice": ["this work is licensed under the gnu general public license version 3"],
    "gpl-free": [GPL_TERMS, f"{GPL_TERMS} either version 2 of the license or at your option any later version"],
    "gpl-2-free": [f"{GPL_TERMS} version 2 of the license"],
    "gpl-3-free": [f"{GPL_TERMS} version 3 of the license"],
    "gpl-3-later-free": [f"{GPL_TERMS} either version 3 of the license or at your option any later version"],
    "gpl-hope": ["this program is distributed in the hope that it will be useful but without any warranty"],
    "cc-by-nc-notice": creative_commons("by nc", "attribution noncommercial"),
    "cc-by-notice": creative_commons("by", "attribution"),
    "cc-by-sa-notice": creative_commons("by sa", "attribution sharealike"),
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ],
    "mpl-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "agpl-3-later-free": [lesser_terms("program", "affero", "3")],
    "bsd-2-notice": notice("the bsd 2 clause license"),
    "bsd-3-notice": notice("the bsd 3 clause license"),
    "cc0-notice": notice("cc0 1 0", "cc0 1 0 universal"),
    "epl-notice": [
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 "
        "which is available at https www eclipse org legal epl 2 0",
        *notice("the eclipse public license 2 0"),
    ],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "isc-notice": notice("the isc license"),
    "lgpl-2-later-free": [lesser_terms("library", "lesser", "2 1")],
    "lgpl-3-later-free": [lesser_terms(subject, "lesser", "3") for subject in ("library", "program")],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    **{f"spdx-{name.lower()}": [re.sub("[-.]", " ", f"spdx license identifier {name.lower()}")] for name in SPDX},
}
# Longest first, each with a space after every word.
WORDINGS = sorted(((f"{words} ", name) for name, all_words in SENTENCES.items() for words in all_words), key=lambda w: -len(w[0]))
# A sentence has no more lines than words.
MOST_LINES = max(words.count(" ") for words, _ in WORDINGS)

# Rules: a licence and the sentences that state it, in order. Longer rules are tried first.
RULES = [
    ("Apache-2.0", ["apache-notice", "apache-compliance", "apache-copy"]),
    ("Apache-2.0", ["apache-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("GPL-2.0", ["gpl-2-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0", ["gpl-3-free", "gpl-hope"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-3-later-free", "gpl-hope"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("AGPL-3.0-or-later", ["agpl-3-later-free"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("EPL-2.0", ["epl-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-2-later-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later-free"]),
    ("Unlicense", ["unlicense-grant"]),
    *((name.removesuffix("-only"), [f"spdx-{name.lower()}"]) for name in SPDX),
]

# A sentence ends at a full stop, question or exclamation mark before white space, at a semicolon
# or colon, and at a blank line or the end of a short line.
SENTENCE_END = r"(?<=[.!?])\s+|[;:]\s|\n"
# Every known sentence holds one of these; other texts have nothing to look up.
HINT = r"(?i)licen[sc]e|permission|warranty|redistribution|copyright|free software|public domain"


def normalised(sentence: Column) -> Column:
    """The sentence's words in lower case, each with a space after it."""
    return F.ltrim(F.regexp_replace(F.concat(F.lower(sentence), F.lit(" ")), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column) -> Column:
    """Known sentences of a text in order: ``sentence`` (identifier) and ``at`` (its number in the text).

    Notices are often wrapped, so a known sentence may take up any number of lines. The longest
    that starts at a line counts, and none that stands inside another.
    """
    wordings = F.array(*(F.struct(F.lit(words).alias("words"), F.lit(name).alias("sentence")) for words, name in WORDINGS))

    def longest(lines: Column, at: Column) -> Column:
        ahead = F.slice(lines, at + 1, MOST_LINES)

        def hit(wording: Column) -> Column:
            def take(taken: Column, line: Column) -> Column:
                more = F.struct((taken["chars"] + F.length(line)).alias("chars"), (taken["lines"] + 1).alias("lines"))
                return F.when(taken["chars"] < F.length(wording["words"]), more).otherwise(taken)

            taken = F.aggregate(ahead, F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines")), take)
            found = F.struct(wording["sentence"].alias("sentence"), at.alias("at"), (at + taken["lines"]).alias("end"))
            return F.when(taken["chars"] == F.length(wording["words"]), found)

        begun = let(F.array_join(ahead, ""), lambda joined: F.filter(wordings, lambda w: F.startswith(joined, w["words"])))
        return F.get(F.array_compact(F.transform(begun, hit)), F.lit(0))

    def look_up(lines: Column) -> Column:
        def at_line(line: Column, at: Column) -> Column:
            return F.when(F.exists(wordings, lambda w: F.startswith(w["words"], line)), longest(lines, at))

        return F.array_compact(F.transform(lines, at_line))

    def outermost(hits: Column) -> Column:
        def apart(hit: Column, n: Column) -> Column:  # no wording holds more than one other
            before = F.get(hits, n - 1)
            return (n == 0) | (before["end"] <= hit["at"])

        return F.transform(F.filter(hits, apart), lambda hit: F.struct(hit["sentence"].alias("sentence"), hit["at"].alias("at")))

    lines = F.filter(F.transform(F.split(text, SENTENCE_END), normalised), lambda line: line != "")
    return let(let(lines, look_up), outermost)


def licences(sentences: Column) -> Column:
    """Licences whose rule's sentences stand in ``sentences`` (identifiers) one after another.

    Sentences that a longer rule has used count for no shorter one.
    """
    left = F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" "))
    found = []
    for licence, rule in sorted(RULES, key=lambda rule: -len(rule[1])):
        stated = F.lit(" " + "  ".join(rule) + " ")
        found.append(F.when(F.contains(left, stated), F.lit(licence)))
        left = F.replace(left, stated, F.lit(" - "))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (sorted names) and ``sentences`` (identifier and place) per document.

    Both are empty for documents that state no known licence, null and empty texts among them.
    Repeated rows and null ids stay as they are; other columns are ignored. Texts stay where they
    are read: nothing is shuffled.
    """
    none = F.filter(known_sentences(F.lit("")), lambda hit: F.lit(False))
    found = F.when(F.col("text").rlike(HINT), known_sentences(F.col("text"))).otherwise(none)
    return documents.select("doc_id", found.alias("sentences")).select(
        "doc_id", licences(F.col("sentences.sentence")).alias("licences"), "sentences"
    )
