"""Licence notices in documents, found by MinHash over overlapping windows.

Documents are read in overlapping windows about as long as the notices sought. A
window whose minimum hashes meet those of a notice in any of 16 bands is a
candidate; a notice that fills a third of its window is missed once in 600 times,
and it lies in four windows of every length. Candidates are then held against the
notice exactly, by the share of its five-word shingles that the window contains.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.llm.common import sized
from revload.llm.decontamination import words
from revload.sources.layers import cut_lineage

SHINGLE, BANDS = 5, 16
#: Windows begin at every quarter of their length.
STEPS = 4

#: Wordings by which texts state their licence, and whole texts of short licences, under SPDX identifiers.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-1.0": ["licensed under the GNU General Public License, version 1.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3.",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3.",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3.",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0 which is available at"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC0-1.0": ["Released under CC0 1.0 Universal.", "dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def shingles(text: Column) -> Column:
    """Hashes of the runs of five words, in order; none for shorter texts."""
    runs = lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(w) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))
    # The words are bound to a name, or they would be cut anew for every run.
    return F.coalesce(F.transform(F.array(words(text)), runs)[0], F.array().cast("array<long>"))


def numbered(text: Column) -> Column:
    """Hashes of the runs of five words that hold a number; a licence's version is told by them alone."""
    runs = lambda w: F.when(F.size(w) >= SHINGLE, F.filter(
        F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE + 1), lambda i: F.slice(w, i, SHINGLE)),
        lambda run: F.exists(run, lambda word: word.rlike("^[0-9]+$"))))
    return F.coalesce(F.transform(F.transform(F.array(words(text)), runs)[0], lambda run: F.xxhash64(run)), F.array().cast("array<long>"))


def band_keys(hashes: Column) -> Column:
    """One minimum hash for each band, marked with the band's number."""
    return F.array(*[F.xxhash64(F.lit(b), F.array_min(F.transform(hashes, lambda h: F.xxhash64(F.lit(b), h)))) for b in range(BANDS)])


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``word``, a row for each licence a document states.

    ``containment`` is the best share of a notice's shingles found in one window, and ``word`` the
    number of the word at which the notice begins there (from 0). Case and punctuation don't
    matter, but every number of the notice must stand where the notice has it, so that no other version
    passes for it. Of wordings that begin at the same word the closest counts, then the one with the greatest name.
    Documents without a notice, null and empty ones have no row; rows equal in ``doc_id``
    and text count once. Notices need five words at least. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    known = cut_lineage(spark.createDataFrame(rows, "license string, notice string")
                        .select("license", F.array_distinct(shingles(F.col("notice"))).alias("sought"), numbered(F.col("notice")).alias("numbered"))
                        .where(F.size("sought") > 0).withColumn("keys", band_keys(F.col("sought"))))
    sought = known.select(F.explode("sought").alias("hash")).distinct()
    listed = [r.hash for r in sought.collect()]  # bounded by the notices
    # A notice lies whole in some window if a step more than its own length fits in.
    lengths = sorted({1 << (-(-STEPS * r.n // (STEPS - 1)) - 1).bit_length() for r in known.select(F.size("sought").alias("n")).distinct().collect()})

    # A window can only meet a notice if they share a shingle; others are passed over.
    hashed = (docs.select("doc_id", F.xxhash64("text").alias("mark"), shingles(F.col("text")).alias("hashes"))
              .where(F.arrays_overlap("hashes", F.array(*map(F.lit, listed)).cast("array<long>"))))
    places = hashed.select("doc_id", "mark", "hashes", F.posexplode("hashes").alias("at", "hash")).join(sized(sought), "hash")
    windows = [F.struct(F.lit(n).alias("length"), ((F.floor(F.col("at") / step) - k) * step).cast("int").alias("start"))
               for n in lengths for step in [max(1, n // STEPS)] for k in range(-(-n // step))]
    cut = (places.select("doc_id", "mark", "hashes", F.explode(F.array(*windows)).alias("w")).where("w.start + w.length > 0")
           .select("doc_id", "mark", F.greatest("w.start", F.lit(0)).alias("start"),
                   F.slice("hashes", F.greatest(F.col("w.start"), F.lit(0)) + 1, F.col("w.length") + F.least(F.col("w.start"), F.lit(0))).alias("window"))
           .distinct())
    candidates = (cut.withColumn("key", F.explode(band_keys(F.col("window"))))
                  .join(sized(known.select("license", "sought", "numbered", F.explode("keys").alias("key"))), "key"))
    found = F.array_intersect("sought", "window")
    first = F.array_min(F.transform(found, lambda h: F.array_position("window", h)))
    best = F.max(F.struct("containment", (-F.col("word")).alias("back")))
    return (candidates.withColumns({"containment": F.size(found) / F.size("sought"), "word": F.col("start") + first - 1})
            .where((F.col("containment") >= containment) & (F.size(F.array_except("numbered", "window")) == 0))
            .groupBy("doc_id", "mark", "license").agg(best.alias("best"))
            # Wordings that differ in a few words begin at the same place; the closest one counts.
            .groupBy("doc_id", "mark", (-F.col("best.back")).alias("word"))
            .agg(F.max(F.struct("best.containment", "license")).alias("closest"))
            .select("doc_id", "closest.license", "closest.containment", "word"))
