"""Licence notices in texts.

Notices are sets of five-word shingles; a shorter notice is one shingle of its own length.  A text is read in overlapping windows twice as long
as a notice, so each occurrence lies whole in one of them and makes up half of it or more.
Window and notice are compared by MinHash in bands of one value: with BANDS bands an exact
notice is missed once in 2**BANDS times, one of which a fifth has changed less than once in 7,000.
A window can only collide if it holds the smallest shingle of a band, so texts without one
are passed over.  What collides is verified by exact containment of the notice's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import checkpointed

SHINGLE_WORDS = 5
BANDS = 20
MIN_CONTAINMENT = 0.8
# Licence (SPDX identifier) and notice.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied."),
    # Notices of one family are kept so short that another version or variant has too little of them.
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL", "modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("LGPL", "licensed under the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("AGPL", "licensed under the GNU Affero General Public License"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "under the Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def shingles(text: Column, widths: list[int]) -> Column:
    """For each width the hashes of all runs of so many words, in order; letters are lower-cased, signs dropped."""
    def hashed(words: Column, width: int) -> Column:
        last = F.size(words) - width + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, width))))

    # As the item of an array the words are extracted once, not once per shingle.
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))
    return F.transform(F.array(words), lambda found: F.array(*[hashed(found, width) for width in widths]))[0]


def smallest(hashes: Column, band: int, value: bool) -> Column:
    """The smallest rehashed shingle of a band, or the shingle it comes from."""
    return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("rank"), h.alias("of"))))[
        "rank" if value else "of"]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Notices with their shingles, MinHash values and, per band, the shingle that gives it."""
    table = spark.createDataFrame([(k, *notice) for k, notice in enumerate(notices)], "notice int, license string, text string")
    widths = list(range(SHINGLE_WORDS, 0, -1))
    runs = table.withColumn("runs", shingles(F.col("text"), widths))
    widest = F.coalesce(*[F.when(F.col("runs")[k].isNotNull(), F.lit(width)) for k, width in enumerate(widths)])
    hashed = (runs.withColumn("width", widest).where("width is not null")
              .withColumn("wanted", F.array_distinct(F.get("runs", SHINGLE_WORDS - F.col("width")))))
    return checkpointed(hashed.select(
        "notice", "license", "width", "wanted", F.size("wanted").alias("length"),
        F.array(*[smallest(F.col("wanted"), band, True) for band in range(BANDS)]).alias("signature"),
        F.array_distinct(F.array(*[smallest(F.col("wanted"), band, False) for band in range(BANDS)])).alias("anchors")))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per document and notice found: ``doc_id``, ``license``, ``notice`` (its position in
    the list), ``containment`` (the share of its shingles found together, MIN_CONTAINMENT or
    more) and ``word`` (where the first window that holds it begins, in words).  Texts that are
    null or shorter than a notice have none; repeated rows of a document count once.
    ``notices`` is a list the caller holds in memory, which bounds what is broadcast.
    """
    table = notice_table(docs.sparkSession, NOTICES if notices is None else notices)
    found = table.select("width", F.explode("anchors").alias("anchor")).distinct().collect()
    anchors, widths = [row["anchor"] for row in found], sorted({row["width"] for row in found}) or [SHINGLE_WORDS]
    # The row number keeps Spark from hashing a text again for each filter on the hashes.
    hashed = docs.select(F.col(doc_id).alias("doc_id"), shingles(F.col(text), widths).alias("runs"),
                         F.monotonically_increasing_id().alias("row")).select("doc_id", "row", F.explode("runs").alias("hashes"))
    at = F.filter(F.transform("hashes", lambda h, at: F.struct(at.alias("at"), h.alias("anchor"))),
                  lambda s: s["anchor"].isin(anchors))
    hits = (
        hashed.where(F.arrays_overlap("hashes", F.array(*map(F.lit, anchors)))) if anchors else hashed.limit(0)
    ).select("doc_id", "hashes", F.explode(at).alias("hit"))
    index = table.withColumn("anchor", F.explode("anchors"))
    block = F.floor(F.col("hit.at") / F.col("length")).cast("int")
    windows = (
        hits.join(F.broadcast(index), F.col("hit.anchor") == F.col("anchor"))
        .withColumn("window", F.explode(F.array(block - 1, block))).where("window >= 0")
        .withColumn("word", F.col("window") * F.col("length"))
        .withColumn("found", F.slice("hashes", F.col("word") + 1, F.col("length") * 2)))
    collides = F.lit(False)
    for band in range(BANDS):
        collides = collides | (smallest(F.col("found"), band, True) == F.col("signature")[band])
    containment = F.size(F.array_intersect("wanted", "found")) / F.col("length")
    return (
        windows.where(collides).select("doc_id", "license", "notice", "word", containment.alias("containment"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy("doc_id", "license", "notice").agg(F.max("containment").alias("containment"), F.min("word").alias("word")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
