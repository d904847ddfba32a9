"""Licence scan: passages compared with licence templates by shared word pairs.

Text and templates are normalised to lower-case words and compared by the Dice
coefficient of their word pairs: twice the different pairs they share over the
different pairs of both. Sizes alone bound that coefficient: a passage with too few
of a template's pairs cannot reach the threshold. So each passage that can reach
it holds one of the template's telling pairs, and only the places of those are
compared, with a passage of the template's length laid over the text so that the
pair falls on its place in the template. Line ends and the text around a notice
play no part. All of it is column expressions on one row per document: no
shuffle and no Python.

Defined results: a NULL or empty text has no licences. Of passages that overlap
the best counts, the first by name on a tie. Repeated rows each get their own
result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

THRESHOLD = 0.8

# Licence notices as projects and articles carry them, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
                   "this file except in compliance with the License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found "
                     "in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in "
            "all copies or substantial portions of the Software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def template_pairs(text: str) -> list[str]:
    """Word pairs of a template in their order, normalised as texts are."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def telling_pairs(pairs: list[str], threshold: float) -> list[str]:
    """Pairs of which every passage near enough to the template has at least one.

    Dice >= t needs t / (2 - t) of the template's different pairs, so one more
    than may be missing is enough. Pairs that begin with a long word are taken: such
    words are rare, so few places of a text need a second look.
    """
    different = sorted(set(pairs), key=lambda pair: (-len(pair.split()[0]), pair))
    return different[:int(len(different) * (1 - threshold / (2 - threshold)) + 1e-9) + 1]


def _word_pair(at: Column) -> Column:
    """The word at a place (from 0) of the text and the one after it."""
    return F.concat_ws(" ", F.get("words", at), F.get("words", at + 1))


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per document the licence notices found: ``licenses`` (distinct) and ``matches``.

    A match has its first word (from 1), its number of words, the licence and
    the Dice coefficient.
    """
    listed = [(name, template_pairs(text))
              for name, texts in sorted((templates or TEMPLATES).items()) for text in texts]
    places = defaultdict(list)
    for number, (_, pairs) in enumerate(listed):
        for pair in telling_pairs(pairs, threshold):
            places[pair] += [(number, at) for at, other in enumerate(pairs) if other == pair]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("size"),
                               F.array(*map(F.lit, dict.fromkeys(pairs))).alias("pairs"))
                      for name, pairs in listed])
    lookup = F.create_map(*[part for pair, found in places.items() for part in (
        F.lit(pair), F.array(*[F.struct(F.lit(number).alias("template"), F.lit(at).alias("at"))
                               for number, at in found]))])

    def compare(passage: Column) -> Column:
        template = F.get(known, passage["template"])
        # Reading single words costs the same in a long text; slicing one copies it whole.
        end = F.least(passage["word"] + template["size"], F.size("words")) - 1
        pairs = F.array_distinct(F.transform(F.sequence(passage["word"] - 1, end - 1), _word_pair))
        return F.struct(
            passage["word"].alias("word"), (template["size"] + 1).alias("words"),
            template["license"].alias("license"),
            (2.0 * F.size(F.array_intersect(template["pairs"], pairs))
             / (F.size(template["pairs"]) + F.size(pairs))).alias("dice"))

    def keep_better(kept: Column, match: Column) -> Column:
        """Matches come in order of their first word, so only the last one kept can overlap."""
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (last["word"] + last["words"] <= match["word"])
        better = (match["dice"] > last["dice"]) | (
            (match["dice"] == last["dice"]) & (match["license"] < last["license"]))
        return (F.when(apart, F.concat(kept, F.array(match)))
                .when(better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(match)))
                .otherwise(kept))

    none = F.array().cast("array<struct<word:int,words:int,license:string,dice:double>>")
    starts = F.array_compact(F.transform("words", lambda word, i: F.when(
        word.isin(*{pair.split()[0] for pair in places}), i)))
    telling = F.filter(F.transform("starts", lambda i: F.struct(
        _word_pair(i).alias("pair"), i.alias("at"))),
        lambda x: x["pair"].isin(*places))
    # A notice that begins with the text may lie before its first word; it is moved there.
    passages = F.array_distinct(F.flatten(F.transform("telling", lambda x: F.transform(
        F.element_at(lookup, x["pair"]), lambda t: F.struct(
            F.greatest(x["at"] - t["at"] + 1, F.lit(1)).alias("word"), t["template"].alias("template"))))))
    near = F.array_sort(F.filter(F.transform(passages, compare), lambda m: m["dice"] >= threshold))
    matches = F.when(F.size("telling") > 0, F.aggregate(near, none, keep_better)).otherwise(none)
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9]+"), F.lit(0))
    return (documents.select("doc_id", words.alias("words"))
            .select("doc_id", "words", starts.alias("starts"))
            .select("doc_id", "words", telling.alias("telling"))
            .select("doc_id", matches.alias("matches"))
            .select("doc_id", F.array_distinct(F.transform("matches", lambda m: m["license"]))
                    .alias("licenses"), "matches"))


def run_license_scan(spark: SparkSession, base: str) -> DataFrame:
    return scan_licenses(read_table(spark, base, "documents"))
