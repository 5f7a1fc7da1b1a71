"""Licence statements in texts, recognised by their words.

A text is reduced to its words, so that line breaks, comment signs and
punctuation do not matter.  Known sentences of licence texts, some with parts
that vary such as a version or an organisation, are mapped to identifiers.
Ordered rules over the identifiers then name the licence, so a licence text is
only reported when its sentences stand in the right order, and a clause that two
licences share does not name either.  Statements such as "released under the ...
licence" are recognised by their form, whatever follows in the sentence.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyforge.llm.texts import with_text_columns
from keyforge.sources.tables import read_table

# Known sentences of licence texts, normalised, by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Parts of known sentences that vary, and the patterns that stand for them.
_VARIABLE = {
    "bsd-names": (
        "the copyright holder nor the names of its contributors",
        r"\w+(?: \w+){0,15}? nor the names? of (?:(?:its|his|her|their|the|any) )?(?:\w+ )?contributors",
    ),
    "gpl-hope": ("this program is", r"(?:this )?\w+ (?:is|are)"),
}
# Grants that name their licence and its version themselves.
_GRANTS = (
    re.compile(
        r" is free software you can redistribute it and or modify it under the terms of (?:version (?P<first>\d(?: \d)?) of )?the gnu "
        r"(?P<family>(?:lesser |library |affero )?)general public license(?: version (?P<second>\d(?: \d)?))?"
        r"(?: as published by the free software foundation)?(?:(?: either)? version (?P<third>\d(?: \d)?))?(?: of the license)?"
        r"(?P<later> or at your option any later version)?(?= )"
    ),
    re.compile(r" subject to (?:the terms of )?the (?P<family>mozilla )public license (?:v|version) ?(?P<first>\d(?: \d)?)(?= )"),
)
_GNU = ("named:GPL", "named:LGPL", "named:AGPL")
_FAMILIES = {"": "GPL", "lesser": "LGPL", "library": "LGPL", "affero": "AGPL", "mozilla": "MPL"}

# Identifiers in order, longest rules first; sentences in between that are not known do not matter.
RULES = (
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("mit-grant", "mit-notice", "mit-as-is"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-grant", "apache-use"), "Apache-2.0"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-grant",), "Apache-2.0"),
    (("isc-grant",), "ISC"),
    (("unlicense",), "Unlicense"),
)

# How one-line statements name a licence; a version may follow as "v2", "version 2" or "2 0".
_NAMES = (
    (r"apache(?: software)?", "Apache"),
    (r"(?:gnu )?affero general public|(?:gnu )?agpl", "AGPL"),
    (r"(?:gnu )?(?:lesser|library) general public|(?:gnu )?lgpl", "LGPL"),
    (r"(?:gnu )?general public|(?:gnu )?gpl", "GPL"),
    (r"mozilla public|mpl", "MPL"),
    (r"eclipse public|epl", "EPL"),
    (r"(?:creative commons|cc) (?P<cc>(?:by|attribution)(?: (?:nc|noncommercial|sa|sharealike|nd|noderivatives))*)", "CC"),
    (r"(?:creative commons zero|cc0|cc 0)", "CC0"),
    (r"(?:mit|expat)", "MIT"),
    (r"isc", "ISC"),
    (r"(?:3|three) clause bsd|bsd 3 clause|new bsd", "BSD-3-Clause"),
    (r"(?:2|two) clause bsd|bsd 2 clause|simplified bsd", "BSD-2-Clause"),
    (r"bsd", "BSD"),
)
_CC_TERMS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd"}
_VERBS = ("licensed", "released", "distributed", "published", "provided", "available", "shared")
# Between words stand a blank, "," for a comma or bracket, a line break, or "|" for the end of a sentence.
_BLANK = r"[ ,\n]"
# A licence that is named without the word "licence" or a version must end the phrase.
_PHRASE_END = r"(?=[,\n|]|[ ](?:and|or|as|but|by|for|from|in|on|see|since|to|unless|which|with|without)\b)"


def _form(name: str) -> re.Pattern:
    """What follows "under" when it names the licence that ``name`` matches."""
    number = r"(?: (?:version |v )?v?(?P<version>[1-9](?: \d)?)(?![a-z0-9]))?"
    later = "(?: licen[sc]e| international| unported)*(?P<later> or later| or any later version| or at your option any later version)?"
    pattern = rf"(?:the )?(?:terms of )?(?:the |an? )?(?:{name})(?![a-z0-9])(?P<licence> licen[sc]e)?{number}(?(licence)|(?(version)|END)){later}"
    return re.compile(pattern.replace(" ", _BLANK).replace("END", _PHRASE_END))


_FORMS = tuple((_form(form), name) for form, name in _NAMES)
_SPDX = re.compile(r"SPDX-License-Identifier:\s*([A-Za-z0-9.+-]+)")
# A text without any of these has no statement that we know.
_HINTS = ("license", "licence", " under", "\nunder", "\tunder", "permission", "redistribution", "free software", "unencumbered")
_WORD = re.compile(r"[A-Za-z0-9]+")
_SENTENCE_END = re.compile(r"[.;:!?]\S*\s|\n\s*\n")
_CLOSING = re.compile(r"[.;:!?]*")


def _sentence_pattern(name: str, text: str) -> re.Pattern:
    """The words of a known sentence, with its variable part if it has one."""
    return re.compile(rf" {text.replace(*_VARIABLE[name]) if name in _VARIABLE else text}(?= )")


_SENTENCES = tuple((name, _sentence_pattern(name, text)) for name, text in SENTENCES.items())


@dataclass(frozen=True)
class Licence:
    """A licence named in a text, and the span of its sentences in code points."""

    name: str
    start: int
    end: int


def _gap(between: str) -> str:
    """The sign for what stands between two words."""
    if between == " ":
        return " "
    if _SENTENCE_END.search(between):
        return "|"
    return "\n" if "\n" in between else "," if any(c in between for c in ",()[]") else " "


def _versioned(name: str, version: str | None, suffix: str) -> str:
    """A licence's name with its version, given as "2" or "2 1"."""
    if not version:
        return name
    version = version.replace(" ", ".")
    return f"{name}-{version if '.' in version else version + '.0'}{suffix}"


def statement_licence(marked: str, at: int) -> tuple[str, int] | None:
    """The licence that the words from ``at`` on name, and where its name ends; words are joined as for ``_BLANK``."""
    for form, name in _FORMS:
        found = form.match(marked, at)
        if found:
            if name == "MIT":
                return name, found.end()
            if name == "CC":
                name = "CC-" + "-".join(_CC_TERMS.get(t, t) for t in re.split(_BLANK, found["cc"])).upper()
            version = re.sub(_BLANK, " ", found["version"] or "")
            return _versioned(name, version, "-or-later" if found["later"] else ""), found.end()
    return None


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of the known sentences of a text, in order.

    The identifier of a statement or grant that names its licence is ``named:``
    and the licence.
    """
    spans = [m.span() for m in _WORD.finditer(text)]
    if not spans:
        return []
    words = [text[a:b].lower() for a, b in spans]
    gaps = [_gap(text[a[1] : b[0]]) for a, b in zip(spans, spans[1:])]
    # Both have a sign in front of each word and one at the end.
    plain = f" {' '.join(words)} "
    marked = "|" + "".join(w + g for w, g in zip(words, [*gaps, "|"]))
    places = list(accumulate((len(w) + 1 for w in words), initial=0))

    def span(start: int, end: int) -> tuple[int, int]:
        """Positions in the text of the words between two signs, with the punctuation that closes them."""
        last = spans[bisect_left(places, end) - 1][1]
        return spans[bisect_right(places, start) - 1][0], _CLOSING.match(text, last).end()

    found = [(name, *span(*m.span())) for name, pattern in _SENTENCES for m in pattern.finditer(plain)]
    for grant in _GRANTS:
        for m in grant.finditer(plain):
            parts = m.groupdict()
            version = parts["first"] or parts.get("second") or parts.get("third")
            name = _FAMILIES[parts["family"].strip()]
            suffix = "" if name == "MPL" else "-or-later" if parts["later"] else "-only"
            # The grant starts with its sentence: "This program is free software".
            start = max(marked.rfind("|", 0, m.start() + 1), marked.rfind("\n", 0, m.start()), 0)
            found.append((f"named:{_versioned(name, version, suffix)}", *span(start, m.end())))
    whole = list(found)
    at = plain.find(" under ")
    while at >= 0:
        verb = plain.rfind(" ", 0, at)
        named = statement_licence(marked, at + 7) if plain[verb + 1 : at] in _VERBS and marked[at] != "|" and marked[at + 6] != "|" else None
        if named:
            start = max(marked.rfind("|", 0, verb + 1), marked.rfind("\n", 0, verb + 1))
            end = next((i for i in range(named[1], len(marked)) if marked[i] in "|\n"), len(marked) - 1)
            first, last = span(start, end)
            # A known sentence replaces a statement that it looks like.
            if not any(a < last and first < b for _, a, b in whole):
                found.append((f"named:{named[0]}", first, last))
        at = plain.find(" under ", at + 1)
    found += [(f"named:{m[1]}", m.start(), m.end()) for m in _SPDX.finditer(text)]
    return sorted(found, key=lambda f: f[1:])


def find_licences(text: str | None) -> list[Licence]:
    """Licences named in a text, in order; none for a null text."""
    if not text:
        return []
    lower = text.lower()
    if not any(hint in lower for hint in _HINTS):
        return []
    sentences = known_sentences(text)
    out, at = [], 0
    while at < len(sentences):
        name, start, end = sentences[at]
        if name.startswith("named:"):
            at += 1
            if name.startswith(_GNU) and at < len(sentences) and sentences[at][0] == "gpl-hope":
                end = sentences[at][2]
                at += 1
            out.append(Licence(name.removeprefix("named:"), start, end))
            continue
        for rule, licence in RULES:
            if tuple(s[0] for s in sentences[at : at + len(rule)]) == rule:
                at += len(rule)
                out.append(Licence(licence, start, sentences[at - 1][2]))
                break
        else:
            at += 1
    return out


def with_licences(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``licences``: an array of ``(name, start, end)``, empty where a text names none."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        kind = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return lambda texts: [pa.array([[vars(f) for f in find_licences(t)] for t in texts.to_pylist()], kind)]

    return with_text_columns(docs, make, "licences array<struct<name:string,start:int,end:int>>")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in every document: ``doc_id, n_licences, names`` (distinct, sorted) and where they stand."""
    found = with_licences(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.selectExpr(
        "doc_id", "size(licences) AS n_licences", "array_join(array_sort(array_distinct(licences.name)), ',') AS names", "licences"
    )
