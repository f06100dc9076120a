"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Every line of a text, every paragraph of several lines, and the text as a whole
are compared with licence templates after both are reduced to lower-case words, so
notices wrapped over lines or set in comment marks are found too. Twice the
common bigrams over all bigrams of both is the score, which sizes alone bound from
above, so most of them never meet a template.

Notices of different licences often differ in a word or a number. So a notice must hold its template's
version numbers, and of the words that tell licences apart or deny one exactly those of the template.

Notices amid other prose are found in windows as long as a template, laid where the
text has one of its rare bigrams: so many of them that no notice can lack them all.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.words import bound

# Usual wordings of licence notices, by licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                     "and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of "
                "the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved"),
]
# Words that tell licences apart or deny one: a notice has exactly those of its template.
TELLING = ["affero", "alike", "commercial", "derivatives", "lesser", "library", "nc", "nd", "never", "no", "noderivatives",
           "noderivs", "non", "noncommercial", "not", "sa", "share", "sharealike"]
DENIALS = ["never", "no", "not"]
# A licence whose text holds all of another one's conditions, which then say nothing.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
MIN_DICE = 0.8


def _bigrams(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat_ws(
        " ", F.get(words, i), F.get(words, i + 1))))


def _words(wording: str) -> list[str]:
    return re.findall(r"[^\W_]+", wording.lower())


def _template(licence: str, wording: str) -> Column:
    words = _words(wording)
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    strings = lambda found: F.array(*map(F.lit, found)).cast("array<string>")
    return F.struct(F.lit(licence).alias("licence"), strings(pairs).alias("bigrams"), F.lit(len(words) - 1).alias("size"),
                    strings([p for p in pairs if p.split(" ")[1][0].isdigit()]).alias("numbers"),
                    strings([w for w in TELLING if w in words]).alias("own"),
                    strings([w for w in TELLING if w not in words]).alias("rivals"))


def _windows(words: Column, templates: list[tuple[str, str]], min_dice: float) -> Column:
    """Runs of ``words`` as long as a template, laid so that a rare bigram of both is at the same place."""
    rare = []
    for wording in (_words(w) for _, w in templates):
        pairs = {f"{a} {b}": i for i, (a, b) in enumerate(zip(wording, wording[1:]))}
        # A notice lacks at most this many bigrams of its template.
        lacking = int((1 - min_dice) * (len(wording) - 1) + 1e-9)
        rare += [(pair, pairs[pair], len(wording)) for pair in sorted(pairs, key=len, reverse=True)[:lacking + 1]]
    if not rare:
        return F.array().cast("array<array<string>>")
    known = F.array(*(F.struct(F.lit(a).alias("pair"), F.lit(b).alias("at"), F.lit(c).alias("length")) for a, b, c in rare))
    firsts = F.array(*map(F.lit, sorted({pair.split(" ")[0] for pair, _, _ in rare})))
    pairs = F.array(*map(F.lit, sorted({pair for pair, _, _ in rare})))
    pair = lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.array_contains(pairs, pair(i)))
    laid = F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(known, lambda k: k["pair"] == pair(i)),
        lambda k: F.struct(F.greatest(i - k["at"], F.lit(0)).alias("start"), k["length"].alias("length"))))))
    denied = lambda x: F.coalesce(F.get(words, x["start"] - 1).isin(DENIALS), F.lit(False))
    laid = F.filter(laid, lambda x: ~denied(x))
    return F.when((F.size(words) > 1) & F.arrays_overlap(words, firsts), F.transform(
        laid, lambda x: F.slice(words, x["start"] + 1, x["length"]))).otherwise(F.array().cast("array<array<string>>"))


def licence_notices(text: Column, templates: list[tuple[str, str]] | None = None,
                    min_dice: float = MIN_DICE) -> Column:
    """Per line, paragraph or whole text that is a licence notice a struct ``score``, ``licence`` of its best template.

    A licence found only amid other words gives one struct more, its best window's.
    Both sizes count repeated bigrams, common ones count once. NULL and empty
    texts have no notices. Template wordings need two words or more.
    """
    templates = TEMPLATES if templates is None else templates
    known = F.array(*(_template(*t) for t in templates))
    # Dice is at most 2 min(a, b) / (a + b), so sizes may differ by this factor at most.
    widest = (2 - min_dice) / min_dice
    sizes = F.transform(known, lambda t: t["size"])
    line_words = lambda line: F.array_remove(F.split(line, "[^\\p{L}\\p{N}]+"), "")
    # Lines without a letter or digit part paragraphs.
    paragraphs = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n[^\\p{L}\\p{N}]*\n"), lambda p: F.filter(
        F.transform(F.split(p, "\n"), line_words), lambda w: F.size(w) > 0))

    def parts(ps: Column) -> Column:
        found = F.concat(F.flatten(ps), F.transform(F.filter(ps, lambda p: F.size(p) > 1), F.flatten))
        return F.when(F.size(ps) > 1, F.concat(found, F.array(F.flatten(F.flatten(ps))))).otherwise(found)

    def fitting(units: Column) -> Column:
        return F.filter(units, lambda w: (F.size(w) - 1 >= F.array_min(sizes) / widest)
                        & (F.size(w) - 1 <= F.array_max(sizes) * widest) & (F.size(w) >= 2))

    def best(words: Column) -> Column:
        n = F.size(words) - 1
        near = lambda t: (n <= t["size"] * widest) & (t["size"] <= n * widest)
        dice = lambda pairs, t: 2 * F.size(F.array_intersect(pairs, t["bigrams"])) / (n + t["size"])
        same = lambda pairs, m: ((F.size(F.array_except(m["of"]["numbers"], pairs)) == 0)
                                 & (F.size(F.array_except(m["of"]["own"], words)) == 0)
                                 & ~F.arrays_overlap(words, m["of"]["rivals"]))
        scored = lambda pairs: F.filter(F.transform(F.filter(known, near), lambda t: F.struct(
            dice(pairs, t).alias("score"), t.alias("of"))), lambda m: (m["score"] >= min_dice) & same(pairs, m))
        return bound(_bigrams(words), lambda pairs: F.array_max(F.transform(
            scored(pairs), lambda m: F.struct(m["score"].alias("score"), m["of"]["licence"].alias("licence")))))

    def notices(units: Column) -> Column:
        return F.filter(F.transform(fitting(units), best), lambda m: m.isNotNull())

    def with_windows(whole: Column, amid: Column) -> Column:
        licences = lambda ms: F.transform(ms, lambda m: m["licence"])
        return F.concat(whole, F.transform(F.array_except(licences(amid), licences(whole)), lambda x: F.array_max(
            F.filter(amid, lambda m: m["licence"] == x))))

    def found(ps: Column) -> Column:
        amid = notices(bound(F.flatten(F.flatten(ps)), lambda words: _windows(words, templates, min_dice)))
        return bound(F.struct(notices(parts(ps)).alias("whole"), amid.alias("amid")),
                     lambda both: with_windows(both["whole"], both["amid"]))

    def names(licence: str) -> Callable[[Column], Column]:
        return lambda m: m["licence"] == licence

    def without_extended(notices: Column) -> Column:
        for licence, other in EXTENDED.items():
            more = F.exists(notices, names(other))
            notices = F.when(more, F.filter(notices, lambda m: ~names(licence)(m))).otherwise(notices)
        return notices

    return bound(bound(paragraphs, found), without_extended)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences that each document of ``docs`` (``doc_id``, ``text``) declares.

    Returns one row per document: ``doc_id``, ``licences`` (distinct, sorted, empty
    if none), ``licence`` and ``score`` of the closest notice (NULL if none), and
    ``n_notices``.
    """
    found = docs.select("doc_id", licence_notices(F.col("text")).alias("notices"))
    return found.select(
        "doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda m: m["licence"]))).alias("licences"),
        F.array_max("notices")["licence"].alias("licence"), F.array_max("notices")["score"].alias("score"),
        F.size("notices").alias("n_notices"))
