"""Find licence notices and full licence texts in documents.

Passages of a text are normalised to lower-case words and compared with licence
templates by the Dice coefficient of their sets of word pairs.  Passages are
the whole text, its paragraphs, lines and sentences, and runs of a template's
length that may begin and end anywhere, also across lines.

A passage can only be similar enough if it has most of a template's pairs, so
it has at least one of any few of them that are more than the rest may lack.
Pairs that a template has once, the longest first, serve as such anchors: texts
without any are left out at once, and each anchor found tells where a run of
the template's length would begin.  Templates are literals of the projection:
the scan needs no join and no user function, and shuffles only what it found.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import computed_once

# Notices by SPDX identifier, as they stand in files and at the end of texts.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    "CC0-1.0": ("Released under CC0 1.0 Universal.",),
}


def full_texts() -> dict[str, tuple[str, ...]]:
    """Whole licence texts by SPDX identifier."""
    folder = files("stowage.llm") / "licenses"
    return {x.name.removesuffix(".txt"): (x.read_text("utf-8"),) for x in folder.iterdir() if x.name.endswith(".txt")}


def template_pairs(text: str) -> list[str]:
    """The word pairs of a template in text order, normalised like the passages."""
    words = re.sub(r"[^\w]+|_", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _anchors(templates: list[list[str]], reach: float) -> dict[str, set[tuple[int, int]]]:
    """Pairs of which every similar passage has one, with their places in templates and the templates' words."""
    found: dict[str, set[tuple[int, int]]] = {}
    for pairs in templates:
        times = Counter(pairs)
        distinct = sorted(times, key=lambda p: (times[p], -len(p), p))
        chosen = set(distinct[:len(distinct) - ceil(reach * len(distinct) - 1e-9) + 1])
        for place, pair in enumerate(pairs):
            if pair in chosen:
                found.setdefault(pair, set()).add((place, len(pairs) + 1))
    return found


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _cut_after(ending: str) -> Column:
    """Spans of words that end where the characters after a word match ``ending``."""
    n = F.size("tokens")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | F.get("tokens", i - 1).rlike(ending))
    return F.filter(F.zip_with(F.concat(F.array(F.lit(0)), ends), ends, _span), lambda x: x.end.isNotNull())


def scan_licenses(docs: DataFrame, similarity: float = 0.8,
                  templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Licence notices found: ``doc_id``, ``license``, ``similarity``, ``n_passages``, ``passage``.

    One row per document and licence: the best Dice coefficient, how many
    passages without overlap reach ``similarity``, and the best passage (the
    first in text order of equals).  A passage counts for its most similar
    template only; on a tie, for the first licence by name.  Documents without
    a notice, and null or empty texts, have no row.  Only ``doc_id`` and
    ``text`` are read.  Without ``templates``, notices and full texts of common
    licences are looked for.
    """
    if templates is None:
        full = full_texts()
        templates = {name: TEMPLATES.get(name, ()) + full.get(name, ()) for name in {*TEMPLATES, *full}}
    known = [(name, template_pairs(t)) for name, texts in sorted(templates.items()) for t in texts]
    reach = similarity / (2 - similarity)
    anchors = _anchors([p for _, p in known], reach)
    pairs = [(name, sorted(set(p))) for name, p in known]
    fewest, most = min(len(p) for _, p in pairs) * reach, max(len(p) for _, p in pairs) / reach

    plain = F.trim(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")))
    worded = docs.select("doc_id", F.col("text").cast("string").alias("text")).select(
        "doc_id", "text", computed_once(F.split(plain, " ")).alias("words")).where(F.size("words") > fewest)
    pair_at = lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))
    every = F.transform(F.sequence(F.lit(0), F.size("words") - 1), pair_at)
    present = F.array_intersect(F.split(F.lit("|".join(anchors)), r"\|"), every)
    marked = worded.select("doc_id", "text", "words", computed_once(present).alias("present")).where(F.size("present") > 0)
    tokens = F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}]+[^\p{L}\p{N}]*)"), F.lit(1))
    rows = marked.select("doc_id", F.monotonically_increasing_id().alias("row"), "words", "present",
                         computed_once(tokens).alias("tokens"))

    n = F.size("words")
    places = F.str_to_map(F.lit("|".join(
        f"{pair}=" + " ".join(f"{place}:{length}" for place, length in sorted(where)) for pair, where in anchors.items())),
        F.lit(r"\|"), F.lit("="))

    def run(i: Column, where: Column) -> Column:
        start = i - F.substring_index(where, ":", 1).cast("int")
        return _span(F.greatest(start, F.lit(0)), F.least(start + F.substring_index(where, ":", -1).cast("int"), n))

    hits = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.array_contains("present", pair_at(i)))
    runs = F.flatten(F.transform(hits, lambda i: F.transform(
        F.split(F.element_at(places, pair_at(i)), " "), lambda where: run(i, where))))
    spans = F.array_distinct(F.concat(
        F.array(_span(F.lit(0), n)), _cut_after(r"\n\s*\n"), _cut_after(r"\n"), _cut_after(r"\n|[.!?:][ \t]"),
        _cut_after(r"\n\s*\n|[.!?:]\s"), runs))
    part = lambda x: F.slice(x, F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))
    sized = rows.select("doc_id", "row", "words", "tokens", F.explode(
        F.filter(spans, lambda x: x.end - x.start > fewest)).alias("span")).select(
        "doc_id", "row", "span", computed_once(part("words")).alias("words"), part("tokens").alias("tokens"))
    # A passage within the size bounds may still repeat pairs, so only the distinct ones are counted.
    own = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - 2), pair_at))
    candidates = sized.where(F.size("words") >= 2).select(
        "doc_id", "row", "span", "tokens", computed_once(own).alias("own")).where(F.size("own").between(fewest, most))
    best = F.array_max(F.array(*(_dice(F.col("own"), name, -k, p, reach) for k, (name, p) in enumerate(pairs))))
    passage = F.regexp_replace(F.array_join("tokens", ""), r"\s[^\p{L}\p{N}]*$", "")
    scored = candidates.select("doc_id", "row", "span", "tokens", computed_once(best).alias("best")).where(
        F.col("best.dice") >= similarity)
    found = scored.select(
        "doc_id", "row", F.struct("span.start", "span.end", "best.dice", "best.license", passage.alias("passage")).alias("x")
    ).groupBy("doc_id", "row").agg(F.collect_list("x").alias("all"))
    # Part of a licence may resemble another licence more than its own; the better passage about there decides.
    kept = F.filter("all", lambda x: ~F.exists("all", lambda y: (
        (y.license != x.license) & (y.dice > x.dice) & _same_place(x, y))))
    return found.select("doc_id", "row", F.explode(kept).alias("x")).groupBy(
        "doc_id", F.col("x.license").alias("license")).agg(
        F.max("x.dice").alias("similarity"),
        _separate(F.sort_array(F.collect_list(F.struct("row", "x.end", "x.start")))).alias("n_passages"),
        F.max_by("x.passage", F.struct("x.dice", -F.col("row"), -F.col("x.start"), -F.col("x.end"))).alias("passage"),
    )


def _same_place(x: Column, y: Column) -> Column:
    """Whether two spans share more than half of the longer one's words."""
    shared = F.least(x.end, y.end) - F.greatest(x.start, y.start)
    return 2 * shared > F.greatest(x.end - x.start, y.end - y.start)


def _separate(places: Column) -> Column:
    """The most spans without overlap in a list sorted by their ends."""
    def add(so_far: Column, x: Column) -> Column:
        apart = (x.row != so_far.row) | (x.start >= so_far.end)
        return F.when(apart, F.struct(x.row.alias("row"), x.end.alias("end"), (so_far.n + 1).alias("n"))).otherwise(so_far)

    none = F.struct(F.lit(-1).cast("long").alias("row"), F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, none, add, lambda x: x.n.cast("long"))


def _dice(own: Column, license_name: str, order: int, pairs: list[str], reach: float) -> Column:
    """Similarity to one template; null where the sizes alone rule it out."""
    shared = F.size(F.array_intersect(own, F.split(F.lit("|".join(pairs)), r"\|")))
    dice = 2 * shared / (F.size(own) + len(pairs))
    near = F.size(own).between(len(pairs) * reach, len(pairs) / reach)
    return F.when(near, F.struct(dice.alias("dice"), F.lit(order).alias("order"), F.lit(license_name).alias("license")))
