"""Licence notices in texts: MinHash bands find candidate templates, shared word n-grams confirm them.

Texts are cut into overlapping windows, for each template length its own.  A window
twice as long as a template, moved by half its length, holds the whole notice somewhere, so the
two n-gram sets have a similarity of a quarter or more.  With ``BANDS`` bands of one hash, the
chance that no band agrees is at most 0.75 ** BANDS, one in ten thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BANDS = 32

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = _BSD + (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = _BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License"
_GNU = "This work is licensed under the GNU {} License, version {}"
#: Starts after "This program is", for which some write "This library is" or a name.
_GNU_LATER = "free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"

#: Names and texts of common licence notices.  "BSD" is the opening that both BSD licences share.
NOTICES = (
    ("AGPL-3.0", _GNU.format("Affero General Public", 3)),
    ("AGPL-3.0-or-later", _GNU_LATER.format("Affero General Public", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", _CC.format("Attribution")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-ND-4.0", _CC.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", _CC.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-ND-4.0", _CC.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike")),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", _GNU.format("General Public", 2)),
    ("GPL-2.0-or-later", _GNU_LATER.format("General Public", 2)),
    ("GPL-3.0", _GNU.format("General Public", 3)),
    ("GPL-3.0-or-later", _GNU_LATER.format("General Public", 3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.0-or-later", _GNU_LATER.format("Library General Public", 2)),
    ("LGPL-2.1", _GNU.format("Lesser General Public", 2.1)),
    ("LGPL-2.1-or-later", _GNU_LATER.format("Lesser General Public", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General Public", 3)),
    ("LGPL-3.0-or-later", _GNU_LATER.format("Lesser General Public", 3)),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: license, text."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _grams(words: str, size: int) -> Column:
    """Hashes of the word n-grams in order; none if there are fewer words."""
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, grams).otherwise(F.array().cast("array<long>"))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    As the output of a generator it cannot be merged into the expressions and filters that read
    it, where it would be computed again for every array element.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _bands(grams: str) -> Column:
    """One MinHash value for each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(grams, lambda g: F.xxhash64(g, band))))


def _best_of_place(matched: DataFrame) -> DataFrame:
    """Leave out matches that another one at the same place explains better.

    That is so if the other template has all n-grams that were found of this one, and more of its own
    were found or, if they are the same, they are a greater share of it.  N-grams count in the stretch
    of about the template's length that has most of them, so that two notices in one window do not look like a third.
    """
    once = matched.select("id", "license", "template", "share", "word", "window", "grams").distinct()
    hits = F.filter(F.transform("window", lambda g, i: F.when(F.array_contains("grams", g), i + 1)), lambda i: i.isNotNull())
    length = F.ceil(F.size("grams") * 1.25).cast("int")
    fullest = F.array_max(F.transform("hits", lambda s: F.struct(F.size(F.filter("hits", lambda i: (i >= s) & (i < s + length))), -s))).getField("col2")
    spots = _once(_once(once, "hits", hits), "at", -fullest)
    found = F.array_intersect(F.slice("window", F.col("at"), length), "grams")
    start = F.col("word") + F.col("at")
    places = spots.select("id", "license", "template", "share", "word", found.alias("found"), start.alias("start"), (start + length - 1).alias("end"))
    better = lambda y, x: (
        (y["start"] <= x["end"]) & (x["start"] <= y["end"]) & (F.size(F.array_except(x["found"], y["found"])) == 0)
        & ((F.size(y["found"]) > F.size(x["found"])) | (y["share"] > x["share"]))
    )
    every = places.groupBy("id").agg(F.collect_list(F.struct("license", "template", "share", "word", "found", "start", "end")).alias("all"))
    return every.select("id", F.explode(F.filter("all", lambda x: ~F.exists("all", lambda y: better(y, x)))).alias("m")).select("id", "m.license", "m.template", "m.share", "m.word")


def license_notices(docs: DataFrame, templates: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Find licence notices: one row for each document and template text that it holds.

    A notice is found if a window of the text holds ``percent`` or more of the template's distinct
    ``size``-word n-grams; case and punctuation do not matter.  Returns the id, ``license``,
    ``template`` (its text), ``share`` (of its n-grams, 0 to 1) and ``word``, where the window starts.
    Of similar templates that match the same notice, such as versions of one licence, the one that fits best is
    reported, or all that fit equally well.

    ``templates`` (license, text) is a short list: its hashes become literals of the query.  Templates
    with fewer than ``size`` words find nothing.  Null, empty and short texts hold no notice; repeated rows
    count once, and rows with a null id are left out.  Other columns are ignored.
    """
    known = templates.where("text is not null").distinct().withColumn("words", _words("text")).withColumn("grams", F.array_distinct(_grams("words", size))).where("size(grams) > 0")
    known = known.withColumns({"bands": _bands("grams"), "length": F.pow(F.lit(2), F.ceil(F.log2(F.size("words") - size + 1))).cast("int")})
    listed = known.select("license", F.col("text").alias("template"), "grams", "bands", "length").collect()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    found = _once(_once(found, "words", _words("text")), "held", _grams("words", size)).select("id", "held")
    every = F.array(*[F.lit(g) for g in sorted({g for t in listed for g in t["grams"]})]).cast("array<long>")
    found = found.where(F.arrays_overlap("held", every))  # a band can only agree on an n-gram of the template
    spans = F.array(*[F.lit(n) for n in sorted({t["length"] for t in listed})]).cast("array<int>")
    starts = found.select("id", "held", F.explode(spans).alias("length"))
    starts = starts.select("id", "held", "length", F.explode(F.sequence(F.lit(1), F.size("held"), F.col("length"))).alias("word"))
    windows = starts.select("id", "length", "word", F.slice("held", F.col("word"), 2 * F.col("length")).alias("window")).where(F.arrays_overlap("window", every))
    banded = windows.select("id", "length", "word", "window", F.posexplode(_bands("window")).alias("band", "least"))
    index = docs.sparkSession.createDataFrame([(t["license"], t["template"], t["length"], t["grams"], k, v) for t in listed for k, v in enumerate(t["bands"])], "license string, template string, length int, grams array<long>, band int, least long")
    share = F.size(F.array_intersect("window", "grams")) / F.size("grams")
    matched = banded.join(F.broadcast(index), ["length", "band", "least"]).withColumn("share", share).where(F.col("share") * 100 >= percent)
    best = _best_of_place(matched).groupBy("id", "license", "template").agg(F.max_by(F.struct("share", F.col("word") - 1), F.struct("share", -F.col("word"))).alias("best"))
    return best.select(F.col("id").alias(id_column), "license", "template", F.col("best.share").alias("share"), F.col("best.col2").alias("word"))
