"""License notices and license texts in documents, found by patience alignment with templates.

A text and a template are aligned by anchors: words that occur once in each, in
their longest common order.  The gaps between anchors are aligned the same way.
The share of the template's words that find a partner is its coverage.  The
words that tell a license from its relatives, such as its name and version, must
all be there, side by side.

Alignment runs only where words of a template lie at the distances they have in
it, so whole texts are scanned but only few stretches are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

# Names by SPDX identifier.  Where a name leaves the version open, so does the identifier.
NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "version 3 of the GNU Affero General Public License", "GNU AGPL version 3", "AGPL version 3", "AGPLv3"),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache Software License, Version 2.0", "Apache 2.0 License", "Apache 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD-style license"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License - v 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "EUPL-1.2": ("European Union Public Licence 1.2", "EUPL 1.2"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0-or-later": ("GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "version 2 of the GNU General Public License", "GNU GPL version 2", "GPL version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "version 3 of the GNU General Public License", "GNU GPL version 3", "GPL version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1", "version 2.1 of the GNU Lesser General Public License", "GNU LGPL version 2.1",
        "LGPL version 2.1", "LGPLv2.1"),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3", "version 3 of the GNU Lesser General Public License", "GNU LGPL version 3",
        "LGPL version 3", "LGPLv3"),
    "LicenseRef-Apache": ("Apache License",),
    "LicenseRef-BSD": ("BSD License",),
    "LicenseRef-CC": ("Creative Commons License",),
    "MIT": ("MIT License", "MIT"),
    "MIT-0": ("MIT No Attribution License", "MIT-0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "MPL 2.0"),
    "PSF-2.0": ("Python Software Foundation License", "PSF License Version 2"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL",),
    "Zlib": ("zlib License",),
} | {
    f"CC-{short}-{version}": (f"CC {short} {version}", f"Creative Commons {name} {version}")
    for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
# How a work says which license it is under; the name follows.
LEADS = tuple(f"{verb} under" for verb in "licensed released distributed available published provided covered".split()) + (
    "under the terms of", "subject to the terms of", "governed by", "License:")
# Longer notices: identifier, wording, and what of it must be there word by word.
WORDINGS = tuple(
    (spdx, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
     f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.", (name, f"version {version}"))
    for spdx, name, version in (
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"))
) + (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction", ("deal in the Software",)),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", ("source and binary forms",)),
)
# What tells a full text from that of a near relative.
TELLING = {
    "AGPL-3.0": ("Remote Network Interaction",), "GPL-3.0": ("Use with the GNU Affero General Public License",),
    "BSD-3-Clause": ("Neither the name",), "ISC": ("appear in all copies",), "MIT": ("this permission notice shall be included",),
}
# Words that notices put in or leave out at will.
LOOSE = frozenset("the version v".split())
# A notice may hold this many words more than its template, as where it names two licenses.
REACH = 8
# Words that may come between the lead and a name, besides other names before an "or".
JOINS = frozenset("a an and both either of or".split())
# "License" as a label or as the heading above a name; it counts as a word of its own.
_LABEL = re.compile(r"\blicen[sc]e(?=[ \t]*:\s)|^[ \t#=*]*licen[sc]e[ \t:#=*]*$", re.MULTILINE)
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(_LABEL.sub(" licenselabel ", (text or "").lower()))


def _plain(words: Iterable[str]) -> tuple[list[str], list[int]]:
    """Words without loose ones, versions written alike (v2.0 as 2), and the position of each."""
    kept = [(m[1] if (w[0] in "v0123456789") and (m := _VERSION.fullmatch(w)) else w, i) for i, w in enumerate(words) if w not in LOOSE]
    return [w for w, _ in kept], [i for _, i in kept]


def _places(words: Sequence[str], phrase: Sequence[str]) -> list[int]:
    """Where ``phrase`` begins in ``words``."""
    found, at, n = [], -1, len(phrase)
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if list(words[at:at + n]) == list(phrase):
                found.append(at)
    except ValueError:
        return found


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before[k] = ends[at - 1] if at else -1
        tops[at:at + 1], ends[at:at + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Matched (text position, template position) pairs, rising in both."""
    matched: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: j for j, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        if not anchors:
            continue
        matched += anchors
        corners = [(a - 1, c - 1), *anchors, (b, d)]
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(corners, corners[1:])]
    return sorted(matched)


@dataclass(frozen=True)
class Template:
    license: str
    words: tuple[str, ...]
    # Runs of words that must be matched side by side.
    telling: tuple[tuple[str, ...], ...] = ()

    @classmethod
    def of(cls, license: str, text: str, telling: Iterable[str] = ()) -> Template:
        return cls(license, tuple(_plain(words_of(text))[0]), tuple(tuple(_plain(words_of(t))[0]) for t in telling))

    @cached_property
    def counts(self) -> Counter:
        return Counter(self.words)

    @cached_property
    def single(self) -> dict[str, int]:
        return {w: j for j, w in enumerate(self.words) if self.counts[w] == 1}

    def match(self, text: Sequence[str], start: int, end: int) -> tuple[int, int, int] | None:
        """(matched words, first, last position) in a stretch of ``text``, or None where telling words are missing."""
        start = max(start, 0)
        partner = {j: start + i for i, j in align(text[start:end], self.words)}
        for phrase in self.telling:
            if not any(all(partner.get(j + k, -1) == partner.get(j, -9) + k for k in range(len(phrase))) for j in _places(self.words, phrase)):
                return None
        return (len(partner), min(partner.values()), max(partner.values())) if partner else None


def templates() -> tuple[list[Template], list[Template]]:
    """Short notices, whose first telling words are the license's name, and full texts."""
    notices = [Template.of(spdx, f"{lead} {name}", (name,)) for spdx, names in NAMES.items() for name in names for lead in LEADS]
    notices += [Template.of(spdx, f"SPDX-License-Identifier: {spdx}", (f"Identifier: {spdx}",)) for spdx in NAMES if "Ref" not in spdx]
    # "MIT licensed", and full titles with their version, need no lead.
    alone = [(spdx, f"{name} licensed") for spdx, names in NAMES.items() for name in names]
    alone += [(spdx, name) for spdx, names in NAMES.items() for name in names if "License" in name and re.search("[0-9]", name)]
    notices += [Template.of(spdx, text, (text,)) for spdx, text in [*alone, ("MIT", "The MIT License (MIT)")]]
    notices += [Template.of(spdx, text, telling) for spdx, text, telling in WORDINGS]
    folder = files("reelscope.llm") / "license_texts"
    texts = [Template.of(f.name[:-4], f.read_text("utf-8"), TELLING.get(f.name[:-4], ())) for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    return notices, texts


class Notices:
    """Templates prepared for scanning."""

    def __init__(self, notices: Sequence[Template], texts: Sequence[Template]):
        self.by_name: dict[tuple[str, ...], list[Template]] = {}
        for t in notices:
            self.by_name.setdefault(t.telling[0], []).append(t)
        # A name is looked for only in texts that hold its longest word.
        self.keys: dict[str, list[tuple[str, ...]]] = {}
        for name in self.by_name:
            self.keys.setdefault(max((w for w in name if not w.isdigit()), key=len), []).append(name)
        self.texts = sorted(texts, key=lambda t: len(t.words))

    def scan(self, text: str | None, least: float) -> list[tuple[str, float, int]]:
        """(license, coverage, word position) of every notice and license text, in their order.

        Of overlapping finds, the one that explains most words stays.
        """
        raw = words_of(text)
        present = set(raw)
        names = [n for key in self.keys.keys() & present for n in self.keys[key]]
        # A text lacking too many of a template's different words cannot cover it.
        full = []
        for t in self.texts:
            if len(raw) < least * len(t.words):
                break
            if len(t.counts.keys() - present) <= (1 - least) * len(t.words) + 4:
                full.append(t)
        if not names and not full:
            return []
        words, places = _plain(raw)
        found = []
        for name in names:
            for at in _places(words, name):
                for t in self.by_name[name]:
                    before = _places(t.words, name)[0]
                    is_name = before + len(name) == len(t.words)
                    if before and is_name and not (at and (words[at - 1] in JOINS or words[at - 1] == t.words[before - 1])):
                        continue
                    m = t.match(words, at - before - REACH, at - before + len(t.words) + REACH * (not is_name))
                    if m and m[0] >= least * len(t.words) and m[2] - m[1] < len(t.words) + REACH:
                        # Two names may share one lead.
                        found.append((m, t, at if is_name else m[1]))
        for t in full:
            if sum(n for w, n in t.counts.items() if w in present) >= least * len(t.words) - 4:
                found += [(m, t, m[1]) for m in self._copies(words, t) if m[0] >= least * len(t.words)]
        found.sort(key=lambda f: (-f[0][0], -f[0][0] / len(f[1].words), f[2]))
        kept: list[tuple[int, int, int, str, float]] = []
        for (n, first, last), t, core in found:
            at = bisect_left(kept, (core,))
            if not (at < len(kept) and kept[at][0] <= last or at > 0 and kept[at - 1][1] >= core):
                kept.insert(at, (core, last, first, t.license, n / len(t.words)))
        return [(license, coverage, places[first]) for _, _, first, license, coverage in kept]

    @staticmethod
    def _copies(words: Sequence[str], t: Template) -> Iterable[tuple[int, int, int]]:
        """Matches where words that are single in the template lie at the distances they have there."""
        starts = sorted(i - t.single[w] for i, w in enumerate(words) if w in t.single)
        slack, k = len(t.words) // 4, 0
        while k < len(starts):
            end = bisect_right(starts, starts[k] + slack)
            if end - k < len(t.single) / 4:
                k += 1
                continue
            m = t.match(words, starts[k] - slack, starts[end - 1] + len(t.words) + slack)
            if m:
                yield m
            k = end


def scan_licenses(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, license, coverage, at_word and notices for every row of ``docs`` (doc_id, text).

    ``notices`` lists all finds with coverage ``least`` or more in their order; the
    columns before it repeat the best covered one.  Without any, ``license`` is
    null, ``coverage`` 0 and ``at_word`` -1.
    """
    prepared = Notices(*templates())
    notice = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("at_word", pa.int64())])

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                found = [prepared.scan(t, least) for t in part.column(1).to_pylist()]
                best = [max(f, key=lambda n: n[1], default=(None, 0.0, -1)) for f in found]
                rows = [[dict(zip(("license", "coverage", "at_word"), n)) for n in f] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, notice.field(k).type) for k, c in enumerate(zip(*best))], pa.array(rows, pa.list_(notice))],
                    ["doc_id", "license", "coverage", "at_word", "notices"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, at_word long, "
        "notices array<struct<license: string, coverage: double, at_word: long>>")
