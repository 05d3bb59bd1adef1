"""License notices in texts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import written

#: What the headers of the GNU licenses share.
GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
       "Foundation, either version {} of the License")
#: Notices as their licenses' stewards ask to print them, by SPDX identifier, each with the phrases that tell it from
#: other licenses and versions. The three-clause BSD license has the notice of the one with two clauses too.
NOTICES = [
    ("MIT", "Released under the MIT License.", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    ("GPL-3.0", GNU.format("General Public License", 3), "GNU General Public License; version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License, version 2", "GNU General Public License, version 2"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2", "GNU General Public License, version 2"),
    ("GPL-2.0", GNU.format("General Public License", 2), "GNU General Public License; version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General; version 3"),
    ("LGPL-3.0", GNU.format("Lesser General Public License", 3), "GNU Lesser General; version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General; version 2.1"),
    ("LGPL-2.1", GNU.format("Lesser General Public License", 2.1), "GNU Lesser General; version 2.1"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3", "GNU Affero General; version 3"),
    ("AGPL-3.0", GNU.format("Affero General Public License", 3), "GNU Affero General; version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0.", "v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Version 1.1"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission", ""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose", ""),
    ("CC-BY-4.0", "licensed under CC BY 4.0", "BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "Attribution 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0", "BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     "Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0", "BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     "Attribution-NonCommercial 4.0"),
]

#: The most notices that a search takes.
MAX_NOTICES = 2000

#: Bands of one minimum each: a window and a notice with half of all shingles in common miss with 2^-20.
BANDS = 20


def _words(text: str) -> list[str]:
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def _shingles(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _bands(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def _anchors(words: list[str], percent: int) -> list[str]:
    """The longest words of a notice, as many that no text has ``percent`` of its pairs without one of them."""
    pairs, chosen = set(zip(words, words[1:], strict=False)), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        chosen.append(word)
        if 100 * sum(not {a, b} & set(chosen) for a, b in pairs) < percent * len(pairs):
            return chosen
    return chosen


def default_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, notice string, phrases string")


def license_notices(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text", percent: int = 80) -> DataFrame:
    """Find the licenses whose notice a text contains, word for word or nearly.

    ``notices`` (license, notice, phrases) is a list kept by hand, of at most
    ``MAX_NOTICES`` rows; more are an error. ``phrases``, separated by
    semicolons, must stand in the text word for word, such as "version 2".
    Overlapping windows of a text, each as long as a notice, retrieve
    notices by bands of MinHash values. A notice is found when the window holds
    ``percent`` percent (over 50) of its pairs of neighbouring words, compared
    exactly. A notice can't be that complete without one of its longest words,
    so windows are laid only around those.

    Returns a row per text and license: ``id_col``, license, containment,
    first_word and n_words of the best window, the first one if several are as
    good. Words are runs of ASCII letters and digits in lower case. Null texts,
    and notices of a single word, match nothing. Repeated rows are each reported.
    """
    spark = docs.sparkSession
    given = (notices or default_notices(spark)).limit(MAX_NOTICES + 1).collect()
    if len(given) > MAX_NOTICES:
        raise ValueError(f"more than {MAX_NOTICES} notices")
    rows = [(r["license"], _words(r["notice"]), [f"{a} {b}" for phrase in (r["phrases"] or "").split(";")
                                                 for a, b in pairwise(_words(phrase))])
            for r in given if r["license"] and r["notice"]]
    rows = [row for row in rows if len(row[1]) > 1]
    known = spark.createDataFrame(rows, "license string, words array<string>, exact array<string>")
    known = known.select("license", F.size("words").alias("size"), _shingles(F.col("words")).alias("parts"), "exact")
    anchors = sorted({a for _, words, _ in rows for a in _anchors(words, percent)})
    sizes = sorted({len(words) for _, words, _ in rows})

    lowered = F.lower(text_col)
    possible = F.lit(False)
    for anchor in anchors:
        possible = possible | lowered.contains(anchor)
    texts = (
        docs.where(possible)
        .select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                F.filter(F.split(lowered, "[^a-z0-9]+"), lambda w: w != "").alias("words")))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
    reach = max(sizes, default=0)
    around = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(
        F.greatest(p - (reach - 1), F.lit(0)), p))))
    near = written(
        texts.select("id", "row", "words", F.explode(around).alias("start"))
        .select("id", "row", "start", F.slice("words", F.col("start") + 1, reach).alias("words")), "license-windows")
    windows = near.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).where(
        F.size("words") >= 2).select("id", "row", "start", "size",
                                     _shingles(F.slice("words", F.lit(1), F.col("size"))).alias("found"))
    retrieved = (
        windows.withColumn("band", F.explode(_bands(F.col("found"))))
        .join(F.broadcast(known.withColumn("band", F.explode(_bands(F.col("parts"))))), ["size", "band"]))
    containment = F.size(F.array_intersect("found", "parts")) / F.size("parts")
    return (
        retrieved.withColumn("containment", containment).where(
            (F.col("containment") * 100 >= percent) & (F.size(F.array_except("exact", "found")) == 0))
        .groupBy("id", "row", "license")
        .agg(F.max(F.struct("containment", (-F.col("start")).alias("start"), "size")).alias("best"))
        .select(F.col("id").alias(id_col), "license", "best.containment", (-F.col("best.start")).alias("first_word"),
                F.col("best.size").alias("n_words")))
