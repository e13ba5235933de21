"""Find licence notices in documents by the Dice coefficient over word bigrams.

Each paragraph of a text, and the whole text if it has several, is normalised and compared with the
notices below. Dice = 2 x shared bigrams / (bigrams of both), so a paragraph can reach the threshold only
with notices of similar size; the others are never compared. Texts without any of the few words that a
match must hold are passed over before that.

Notices that are wrapped over lines or stand inside other text, and full licence texts, are found as windows of
words. A window's score can only grow if it takes in a neighbouring bigram of the notice, so the best windows
begin and end where a run of such bigrams does, and only those are scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.sources.tables import read_table

#: Usual short notices of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]

#: Full texts of the short licences, without title and copyright line. Apache, GPL and MPL files are known by the
#: notices that they hold.
FULL_TEXTS = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def bigrams_of(text: str) -> set[str]:
    """The distinct word bigrams of a notice; one word alone counts as a bigram."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return {" ".join(words[i:i + 2]) for i in range(max(1, len(words) - 1))}


def telling_words(notices: list[set[str]], threshold: float) -> list[str]:
    """Few words of which every passage that reaches the threshold with a notice holds at least one.

    Such a passage shares at least threshold / (2 - threshold) of the notice's bigrams, so it is enough that
    fewer bigrams than that do without these words. Words that serve many notices come first; words of
    up to four letters are too common to help.
    """
    chosen: set[str] = set()

    def missing(grams, words):
        alone = sum(words.isdisjoint(g.split()) for g in grams)
        return max(0, alone + 1 - math.ceil(len(grams) * threshold / (2 - threshold)))

    lacking = lambda words: sum(missing(g, words) / len(g) for g in notices)
    vocabulary = sorted({w for grams in notices for g in grams for w in g.split()})
    while lacking(chosen):
        chosen.add(max(vocabulary, key=lambda w: (lacking(chosen) - lacking(chosen | {w})) * (len(w) > 4)))
    return sorted(chosen)


def covering_words(notices: list[set[str]], threshold: float) -> list[str]:
    """Like ``telling_words``, for long texts: adds the word that stands in most bigrams still without one."""
    chosen: set[str] = set()
    for grams in sorted(notices, key=len):
        alone = [w for w in (g.split() for g in grams) if chosen.isdisjoint(w)]
        while len(alone) >= math.ceil(len(grams) * threshold / (2 - threshold)):
            counts = Counter(w for words in alone for w in set(words))
            best = max(sorted(counts), key=lambda w: (len(w) > 4, counts[w]))
            chosen.add(best)
            alone = [words for words in alone if best not in words]
    return sorted(chosen)


def _has_word(text, words: list[str]):
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])")


def _words(text):
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _once(value, use):
    """``use(value)`` with the value computed once a row, also where lambda functions refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def notice_windows(docs: DataFrame, id_col: str, text_col: str, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """(id, license, score) of the best window of words for each licence that reaches the threshold in a text.

    Windows are up to (2 - threshold) / threshold times as long as the notice. Where windows of several
    licences overlap, the one that shares most bigrams with its notice counts.
    """
    spark, share = docs.sparkSession, threshold / (2 - threshold)
    telling = sorted({*telling_words([bigrams_of(t) for _, t in notices if len(t) < 1000], threshold),
                      *covering_words([bigrams_of(t) for _, t in notices if len(t) >= 1000], threshold)})
    hashed = lambda text: _once(_words(text), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i))))
    known = (spark.createDataFrame(notices, "license string, notice string").select("license", hashed("notice").alias("n")).select(
                 "license", F.size("n").alias("length"), F.array_distinct("n").alias("known")).withColumn("least", F.size("known") * share))
    texts = (docs.where(_has_word(text_col, telling)).select(F.col(id_col).alias("id"), hashed(text_col).alias("grams")))
    met = texts.join(F.broadcast(known), (F.size("grams") >= F.col("least"))
                     & (F.size(F.array_intersect("known", "grams")) >= F.col("least")))
    hit = lambda hits, i: F.coalesce(F.get(hits, i), F.lit(False))
    at = F.sequence(F.lit(0), F.size("grams") - 1)

    def scored(start, end):
        window = F.array_distinct(F.slice("grams", start + 1, end - start + 1))
        shared = F.size(F.array_intersect(window, F.col("known")))
        return F.struct((2 * shared / (F.size(window) + F.size("known"))).alias("score"), shared.alias("shared"),
                        start.alias("start"), end.alias("end"))

    longest = F.ceil(F.col("length") / share).cast("int")
    # Every window lies in one of these stretches of twice the longest window; only those that share enough with the
    # notice are searched. The n-th run of hits has the n-th start and end, and runs lie two apart or more, so a window
    # that begins a run ends in one of the next longest / 2.
    promising = F.transform(F.sequence(F.lit(0), F.size("grams") - 1, longest), lambda i: F.size(
        F.array_intersect("known", F.slice("grams", i + 1, 2 * longest))) >= F.col("least"))
    starts = lambda hits: F.filter(at, lambda i: hit(hits, i) & ((i == 0) | ~hit(hits, F.greatest(i - 1, F.lit(0)))))
    ends = lambda hits: F.filter(at, lambda i: hit(hits, i) & ~hit(hits, i + 1))

    def windows(starts, ends, promising):
        def of(start, n):
            runs = F.when(F.get(promising, F.floor(start / longest).cast("int")), F.floor(longest / 2) + 1).otherwise(0).cast("int")
            fits = lambda end: (end - start + 1).between(F.col("least"), longest)
            return F.transform(F.filter(F.slice(ends, n + 1, runs), fits), lambda end: scored(start, end))
        return F.flatten(F.transform(starts, of))

    hits = F.transform("grams", lambda g: F.array_contains("known", g))
    best = F.array_max(_once(promising, lambda p: _once(hits, lambda h: _once(ends(h), lambda e: windows(starts(h), e, p)))))
    found = (met.select("id", F.xxhash64("grams").alias("text"), "license", best.alias("best")).groupBy("id", "text")
             .agg(F.collect_list(F.struct("best.shared", "best.score", "license", "best.start", "best.end")).alias("all"))
             .select("id", F.filter("all", lambda a: a["score"] >= threshold).alias("all")))
    beaten = lambda a: F.exists("all", lambda b: (a["license"] != b["license"]) & (a["start"] <= b["end"]) & (b["start"] <= a["end"])
                                & ((b["shared"] > a["shared"]) | ((b["shared"] == a["shared"]) & (
                                    (b["score"] > a["score"]) | ((b["score"] == a["score"]) & (b["license"] < a["license"]))))))
    return (found.select("id", F.explode(F.filter("all", lambda a: ~beaten(a))).alias("one"))
            .groupBy("id", "one.license").agg(F.max("one.score").alias("score")))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8,
                    full_texts: list[tuple[str, str]] = FULL_TEXTS) -> DataFrame:
    """One row per document and licence found in it: the id, ``license``, the best Dice ``score`` and the
    number of ``passages`` that reach the threshold.

    A passage counts for its best-scoring licence only; ties go to the first by name. A licence that no single
    line and no whole text shows is looked for in windows of words (see ``notice_windows``), as are
    ``full_texts``; the best window then counts as its one passage. Documents without a
    notice have no row, and neither have null or empty texts. Rows with the same id count as one document.
    Other columns play no part. The notices are a constant list, so only they are broadcast.
    """
    spark = docs.sparkSession
    grams = [(i, name, len(b), g) for i, (name, text) in enumerate(notices) for b in [bigrams_of(text)] for g in sorted(b)]
    known = F.broadcast(spark.createDataFrame(grams, "notice int, license string, notice_size int, gram string"))
    sizes = [len(bigrams_of(text)) for _, text in notices]
    least, most = min(sizes) * threshold / (2 - threshold), max(sizes) * (2 - threshold) / threshold

    telling = "|".join(telling_words([bigrams_of(text) for _, text in notices], threshold))
    may_match = lambda text: F.lower(text).rlike(f"(?<![a-z0-9])(?:{telling})(?![a-z0-9])")
    lines = F.split(text_col, r"\n")
    passages = F.when(F.size(lines) > 1, F.concat(lines, F.array(text_col))).otherwise(lines)
    words = F.split(F.trim(F.regexp_replace(F.lower("passage"), r"[^\p{L}\p{N}]+", " ")), " ")
    gram = F.when(F.size("words") < 2, F.col("words")).otherwise(F.zip_with(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(1))), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(1))),
        lambda a, b: F.concat_ws(" ", a, b)))
    candidates = (
        docs.where(may_match(text_col)).select(F.col(id_col).alias("id"), F.posexplode(passages).alias("place", "passage"))
        .where(may_match("passage"))
        .select("id", "place", words.alias("words"))
        .select("id", "place", F.array_distinct(gram).alias("grams"))
        .withColumn("size", F.size("grams")).where(F.col("size").between(least, most)))
    shared = (
        candidates.select("id", "place", "size", F.explode("grams").alias("gram")).join(known, "gram")
        .where(F.col("size").between(F.col("notice_size") * threshold / (2 - threshold),
                                     F.col("notice_size") * (2 - threshold) / threshold))
        .groupBy("id", "place", "size", "notice", "license", "notice_size").agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("score", 2 * F.col("shared") / (F.col("size") + F.col("notice_size")))
        .where(F.col("score") >= threshold))
    best = shared.groupBy("id", "place").agg(F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("best"))
    lines = best.select("id", "best.license", (-F.col("best.minus")).alias("score"), F.lit(1).alias("line"))
    windows = notice_windows(docs, id_col, text_col, notices + full_texts, threshold).withColumn("line", F.lit(0))
    found = lines.unionByName(windows).groupBy(F.col("id").alias(id_col), "license").agg(
        F.max(F.struct("line", "score")).alias("best"), F.sum("line").alias("lines"))
    return found.select(id_col, "license", F.col("best.score").alias("score"), F.greatest("lines", F.lit(1)).cast("bigint").alias("passages"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices that documents carry."""
    return license_notices(read_table(spark, root, "documents"))
