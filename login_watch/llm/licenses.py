"""Licence texts and notices found in documents by patience alignment with templates.

Words that occur once in both text and template are anchors. The longest run of anchors in the
same order in both is kept, and the gaps between them are aligned in the same way. The share of
template words that align is the coverage.

Templates are whole licence texts (``license_texts``), the standard headers of source files and
short notices. Callers can pass their own.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from login_watch.llm.common import table


class Template(NamedTuple):
    """A text that stands for a licence. The words in ``names`` must align, whatever the coverage."""

    license: str
    text: str
    names: str = ""


WHOLE_TEXTS = "Apache-2.0 BSD-2-Clause BSD-3-Clause CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MPL-2.0".split()
# Licences known by their headers, titles and notices only.
NOTICES_ONLY = ["AGPL-3.0", "CC-BY-4.0", "CC-BY-NC-4.0"]
# A word of a whole text that its near twins lack: AGPL-3.0 shares most of GPL-3.0, the other CC licences most of BY-SA.
TELLING = {"GPL-3.0": "threatened", "CC-BY-SA-4.0": "Attribution-ShareAlike"}
NOTICES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2.0"),
    Template(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache 2.0",
    ),
    Template("MIT", "Released under the MIT License", "MIT"),
    Template("ISC", "Released under the ISC License", "ISC"),
    Template("BSD-2-Clause", "Released under the BSD 2-Clause License", "BSD 2-Clause"),
    Template("BSD-3-Clause", "Released under the BSD 3-Clause License", "BSD 3-Clause"),
    Template("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0", "Mozilla 2.0"),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla 2.0",
    ),
]
for _license, _kind, _version in [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    _title = f"GNU {_kind} Public License"
    NOTICES += [
        Template(_license, f"This work is licensed under the {_title}, version {_version}", f"{_kind} Public {_version}"),
        Template(_license, f"Licensed under the {_title}, version {_version}", f"{_kind} Public {_version}"),
        Template(_license, f"Licensed under the {_title} v{_version}", f"{_kind} Public v{_version}"),
        Template(
            _license,
            f"you can redistribute it and/or modify it under the terms of the {_title} as published by the Free Software "
            f"Foundation, either version {_version} of the License, or (at your option) any later version",
            f"{_kind} Public {_version}",
        ),
    ]
    NOTICES += [Template(_license, f"SPDX-License-Identifier: {_license}-{x}", f"{_license}-{x}") for x in ("only", "or-later")]
for _license, _short, _long in [
    ("CC-BY-4.0", "BY", "Attribution"),
    ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial"),
]:
    NOTICES += [
        Template(_license, f"Licensed under CC {_short} 4.0", f"CC {_short} 4.0"),
        Template(_license, f"licensed under a Creative Commons {_long} 4.0 International License", f"{_long} 4.0"),
        Template(_license, f"Creative Commons {_long} 4.0 International Public License", f"{_long} 4.0 Public"),
    ]
NOTICES.append(Template("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "Affero 3 2007"))
NOTICES += [Template(name, f"SPDX-License-Identifier: {name}", f"SPDX-License-Identifier {name}") for name in WHOLE_TEXTS + NOTICES_ONLY]
TEMPLATES = NOTICES + [
    Template(name, pkgutil.get_data("login_watch.llm", f"license_texts/{name}.txt").decode(), TELLING.get(name, "")) for name in WHOLE_TEXTS
]
MIN_COVERAGE = 0.9
WORD = re.compile(r"\w+(?:[.-]\w+)*")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places in ``text`` and ``template`` that hold the same word, in order in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a >= b or c >= d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        where = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = [(where[w], j) for j, w in enumerate(template[c:d], c) if in_template[w] == 1 and w in where]
        if not anchors:
            continue
        tails, piles, back = [], [], []  # patience piles: last text place, its anchor, its predecessor
        for n, (i, _) in enumerate(anchors):
            pile = bisect_left(tails, i)
            tails[pile : pile + 1], piles[pile : pile + 1] = [i], [n]
            back.append(piles[pile - 1] if pile else -1)
        chain, n = [], piles[-1]
        while n >= 0:
            chain.append(anchors[n])
            n = back[n]
        low = (a, c)
        for i, j in reversed(chain):
            pairs.append((i, j))
            gaps.append((low[0], i, low[1], j))
            low = (i + 1, j + 1)
        gaps.append((low[0], b, low[1], d))
    return sorted(pairs)


def prepared(templates: Iterable[Template], min_coverage: float) -> list[tuple[str, list[str], set[str], set[str], int]]:
    """Licence, words, required words, distinct words and number of words that may be missing, per template.

    Below full coverage, one word may be missing from any template that names its licence.
    """
    out = []
    for name, text, names in templates:
        words = WORD.findall(text.lower())
        spare = max(len(words) - int(-(-min_coverage * len(words) // 1)), int(min_coverage < 1 and bool(names)))
        out.append((name, words, set(WORD.findall(names.lower())), set(words), spare))
    return out


def search(text: str | None, templates: list[tuple[str, list[str], set[str], set[str], int]]) -> list[tuple[str, float, int, int]]:
    """``find_licenses`` for ``prepared`` templates."""
    words = [w.lower() for w in WORD.findall(text or "")]
    present = set(words)
    likely = [t for t in templates if t[2] <= present and len(t[3] & present) >= len(t[3]) - t[4]]
    if not likely:
        return []
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    found = []
    for name, template, names, vocabulary, spare in likely:
        size = len(template)
        # a match holds all required words, and one of any spare + 1 words
        rare = sorted(names or vocabulary, key=lambda w: (len(places.get(w, ())), w))[: 1 if names else spare + 1]
        counts = Counter(template)
        step = size // 8 if size > 200 else 0  # one window serves all places up to so many words on
        done = tried = -1
        for i in sorted({i for w in rare for i in places.get(w, ())}):
            if i <= max(done, tried):
                continue
            stretches, tried = [(done + 1, max(done + 1, i - size), i + size + step + 1)], i + step
            while stretches:
                free, low, high = stretches.pop()
                window = words[low:high]
                enough = (counts & Counter(window)).total() >= size - spare
                pairs = align(window, template) if enough else []
                if len(pairs) < size - spare or not names <= {template[j] for _, j in pairs}:
                    continue
                first, last = low + pairs[0][0], low + pairs[-1][0]
                naming = {low + k for k, j in pairs if not names or template[j] in names}
                found.append((len(pairs), len(pairs) / size, name, {low + k for k, _ in pairs}, naming))
                done, tried = max(done, last), -1
                # another copy may lie before this one, or between it and the place in question
                stretches.append((free, max(free, first - 2 * size), first))
                if last < i:
                    stretches.append((last + 1, last + 1, high))
    # a notice inside a longer one, which takes the words that name it, is part of that one
    whole: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    for _, coverage, name, aligned, naming in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
        if 2 * len(naming & taken) <= len(naming):
            whole.append((name, coverage, min(aligned), max(aligned)))
            taken |= aligned
    spans = [m.span() for m in WORD.finditer(text)] if whole else []
    return sorted(((name, coverage, spans[a][0], spans[b][1]) for name, coverage, a, b in whole), key=lambda f: (f[2], f[0]))


def find_licenses(text: str | None, templates: Iterable[Template] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) of every licence text or notice in a whole text, in character places.

    A template is aligned around the occurrences of its rarest words in the text. Null and empty
    texts hold none.
    """
    return search(text, prepared(templates, min_coverage))


def scan_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE, templates: Iterable[Template] = TEMPLATES) -> DataFrame:
    """(doc_id, license, coverage, start, end) for each licence text or notice in ``docs`` (doc_id, text).

    Documents without a notice give no row, repeated rows give theirs each, and other columns are
    ignored.
    """
    wanted = prepared(templates, min_coverage)
    scan = F.udf(
        lambda text: search(text, wanted),
        "array<struct<license:string,coverage:double,start:long,end:long>>",
        useArrow=True,
    )
    return docs.select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*")


def run_scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, root, "documents"))
