"""License scan: known notices found by voting along diagonals.

All hashes of consecutive words of a document are joined with their places in license
templates. A copied notice gives many hits with the same offset between document and
template (a diagonal); a few inserted or missing words only shift it to a neighbouring one.
Hits are counted by diagonal, neighbouring diagonals are merged, and a span counts when
enough of its words and of the template are covered. Names of licenses in running text are
found by plain phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import text_key

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 4

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Passages of the standard notices, as their authors publish them.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version."),
    ("gpl", "This program is licensed under the GNU General Public License, version 3."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)

#: Templates up to this many characters in all are sent to every executor; larger sets are shuffled.
SMALL = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _grams(words: Column, size: int) -> Column:
    """Hashes of each run of `size` words; none for shorter texts."""
    whole = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return F.transform(whole, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))


def _base_table(base: DataFrame) -> DataFrame:
    """Number of words and the places of license names per document."""
    words = F.when(F.col("text").rlike("(?i)license"), _words(F.col("text"))).otherwise(F.array().cast("array<string>"))
    rows = base.select("id", "key", F.regexp_count(F.lower("text"), F.lit(WORD)).cast("long").alias("n_words"), words.alias("w"))

    def stands(i: Column, phrase: str) -> Column:
        test = F.lit(True)
        for k, word in enumerate(phrase.split()):
            test = test & F.coalesce(F.get(F.col("w"), i + k) == word, F.lit(False))
        return test

    def places(label: str, phrase: str) -> Column:
        at = F.filter(F.transform("w", lambda w, i: F.when(stands(i, phrase), i)), lambda i: i.isNotNull())
        return F.transform(at, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))

    return rows.select("id", "key", "n_words", F.concat(*(places(k, p) for k, p in PHRASES.items())).alias("base"))


def license_spans(
    docs: DataFrame, templates: tuple[tuple[str, str], ...], gram: int = GRAM, drift: int = 3,
    min_density: float = 0.5, min_coverage: float = 0.6,
) -> DataFrame:
    """Verified notices in (id, key, text): id, key, template, label, begin, until, coverage.

    Diagonals at most `drift` words apart are merged. A span counts when hits make up
    `min_density` of its word runs and `min_coverage` of those of the template.
    """
    spark: SparkSession = docs.sparkSession
    known = spark.createDataFrame([(i, a, t) for i, (a, t) in enumerate(templates)], "template int, label string, text string")
    known = known.withColumn("grams", _grams(_words(F.col("text")), gram))
    known = known.select("template", "label", F.size("grams").alias("length"), F.posexplode("grams").alias("place", "gram"))
    if sum(len(t) for _, t in templates) <= SMALL:
        known = F.broadcast(known)
    hits = (
        docs.select("id", "key", _words(F.col("text")).alias("w"))
        .select("id", "key", F.posexplode(_grams(F.col("w"), gram)).alias("at", "gram"))
        .join(known, "gram")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    # A diagonal meets each place of the template once, so its hits are bounded by the template.
    lines = hits.groupBy("id", "key", "template", "label", "length", "diagonal").agg(
        F.count_distinct("place").alias("votes"), F.min("at").alias("begin"), (F.max("at") + gram).alias("until")
    )
    order = Window.partitionBy("id", "key", "template").orderBy("diagonal")
    first = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > drift, F.lit(True))
    merged = lines.withColumn("first", first.cast("int")).withColumn("group", F.sum("first").over(order))
    spans = merged.groupBy("id", "key", "template", "label", "length", "group").agg(
        F.sum("votes").alias("votes"), F.min("begin").alias("begin"), F.max("until").alias("until")
    )
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("length"))
    dense = F.col("votes") >= min_density * (F.col("until") - F.col("begin") - gram + 1)
    return spans.withColumn("coverage", coverage).where(dense & (F.col("coverage") >= min_coverage)).drop("group", "length", "votes")


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES
) -> DataFrame:
    """License labels per document, with the places of license names and a score.

    The score is the largest share of a notice that the text holds; a name alone scores
    0.25. NULL and empty texts have no words and no labels. Each input row gives one row;
    rows that repeat id and text get the same result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text_key(text).alias("key"), text.alias("text"))
    found = license_spans(base, templates).groupBy("id", "key").agg(
        F.collect_set("label").alias("more"), F.max("coverage").alias("coverage"),
        F.array_sort(F.collect_list(F.struct("begin", "until", "label"))).alias("notices"),
    ).withColumnsRenamed({"id": "_id", "key": "_key"})
    rows = _base_table(base).join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    names = F.array_distinct(F.transform("base", lambda x: x["label"]))
    labels = F.array_union(names, F.coalesce("more", F.array().cast("array<string>")))
    places = F.transform("base", lambda x: x["at"])
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce("coverage", F.lit(0.0)), F.when(F.size("base") > 0, 0.25).otherwise(0.0)).alias("score"),
        "notices",
    )
