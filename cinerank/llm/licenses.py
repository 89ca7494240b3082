"""License notices in documents, found as an exact containment join.

A template is a known notice.  A document contains it where a stretch of text holds at
least ``threshold`` of the template's distinct words.  Short names (phrases) count only
where all of their words stand consecutively; every such place is reported.

The text is cut into blocks of 128 words, a new one every 64 words, so that any stretch
of up to 65 words lies within one block.  The templates' words are ordered by the number
of documents of the corpus that hold them, rarest first.  A block that contains a template
must hold one of its first words, as many as it may lack and one more (prefix filter), must
have enough distinct words (length filter), and enough template words must follow the shared
one in that order (positional filter).  The join runs on these rare words; what passes
is verified on the whole block.  All steps are DataFrame functions, and the text itself
is never shuffled.

Words are runs of ASCII letters and digits and of all characters beyond ASCII.  Capitals
count as small letters.  A null text is an empty one: no words, no labels, score 0.
Rows that repeat an id stay rows of their own.  Other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 64

# Names of licenses, by label, as they stand in running text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences of well-known license notices and declarations, by label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution 4 0 international license": "creative-commons",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}


def split_words(text) -> F.Column:
    """The words of a text, in small letters."""
    # The Kelvin sign is the one character beyond ASCII whose small letter is an ASCII one.
    small = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _strings(words) -> F.Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _rarest_first(docs: DataFrame, words: list[str]) -> list[str]:
    """The templates' ``words`` by the number of documents that hold them."""
    held = docs.select(F.explode(F.array_intersect(_strings(words), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row for each word of the templates
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def find_licenses(docs: DataFrame, *, threshold: float = 0.8, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``n_words``, ``n_base`` (places of phrases),
    the words (from 0) where the first and the last of them start, ``base_labels`` (of
    phrases), ``labels`` (of phrases and notices) and ``score``, the largest share of a
    template found."""
    known = [(p.split(), label, True) for p, label in phrases.items()] + [(p.split(), label, False) for p, label in notices.items()]
    if max(len(words) for words, _, _ in known) > STEP + 1:
        raise ValueError(f"a template may have {STEP + 1} words at most")
    split = docs.select(F.col(doc_id).alias("_id"), split_words(F.col(text)).alias("words"))
    order = _rarest_first(split, sorted({w for words, _, _ in known for w in words}))

    rows, prefixes = [], set()
    for number, (words, label, phrase) in enumerate(known):
        ranked = sorted(set(words), key=order.index)
        needed = len(ranked) if phrase else math.ceil(threshold * len(ranked) - 1e-9)
        for place, word in enumerate(ranked[: len(ranked) - needed + 1]):
            prefixes.add(word)
            rows.append(F.struct(
                F.lit(word).alias("shared"), F.lit(label).alias("label"), F.lit(needed).alias("needed"),
                _strings(ranked).alias("template"), _strings(ranked[:place]).alias("rarer"), _strings(words if phrase else []).alias("phrase")))
    templates = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    rare = _strings(sorted(prefixes, key=order.index))

    # Blocks with a rare word; a document without any keeps one row.
    block = lambda b: F.struct((b * STEP).alias("start"), F.slice("words", b * STEP + 1, F.lit(2 * STEP)).alias("words"))
    blocks = F.when(F.arrays_overlap("words", rare), F.filter(
        F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / STEP).cast("int")), block),
        lambda b: F.arrays_overlap(b["words"], rare)))
    # Rows are numbered before they are multiplied.
    blocks = split.withColumn("_row", F.monotonically_increasing_id()).select("_id", "_row", F.size("words").cast("long").alias("n_words"), F.explode_outer(blocks).alias("b"))
    shared = blocks.select("_id", "_row", "n_words", "b.*", F.explode_outer(F.array_intersect(rare, F.col("b.words"))).alias("shared"))

    # The template words of a block in the order of rarity, from the shared one on.
    ordered = F.array_intersect(_strings(order), "words")
    following = F.size(ordered) - F.array_position(ordered, F.col("shared")) + 1
    passes = (F.size(F.array_distinct("words")) >= F.col("needed")) & (following >= F.col("needed")) & ~F.arrays_overlap("rarer", "words")
    pairs = shared.join(F.broadcast(templates), "shared", "left")
    held = F.when(passes, F.size(F.array_intersect("template", "words")))
    places = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    verified = pairs.withColumn("held", held).withColumn(
        "places", F.when((F.col("held") >= F.col("needed")) & (F.size("phrase") > 0), places)
    ).withColumn("found", (F.col("held") >= F.col("needed")) & ((F.size("phrase") == 0) | (F.size("places") > 0)))

    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    is_phrase = F.col("found") & (F.size("phrase") > 0)
    return verified.groupBy("_row", "_id", "n_words").agg(
        F.coalesce(F.sum(F.when(is_phrase, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(is_phrase, F.col("start") + F.element_at("places", 1))).cast("long").alias("first_word"),
        F.max(F.when(is_phrase, F.col("start") + F.element_at("places", -1))).cast("long").alias("last_word"),
        joined(F.when(is_phrase, F.col("label"))).alias("base_labels"), joined(F.when(F.col("found"), F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("held") / F.size("template"))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("_id", doc_id).drop("_row")
