"""Finding license texts in documents, as a set-similarity join of text blocks with templates.

Documents are cut into half-overlapping blocks, twice as long as a template may be,
so that every passage of a template's length lies whole in some block.  A block
matches a template when it holds a large enough share of the template's distinct
words (its containment).  All words have one order, rarest in the corpus first, and
only pairs that pass three filters are compared:

* prefix: a matching block has one of the template's first ``size - need + 1`` words;
* length: it has ``need`` template words at all;
* position: enough words follow the shared one, in the template and in the block.

Short phrases need all their words, one after another, which is tested last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import stored

#: Phrases that name a license, with its label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
}

#: Openings of widespread license notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "public-domain",
}

#: Share of a notice's distinct words that a block must hold.
MIN_SHARE = 0.8

#: Shortest step between blocks, in words.
LEAST_STEP = 16

MATCH = "struct<label string, start long, phrase string, share double>"


def words(text: Column) -> Column:
    """Runs of letters and digits; case is ignored, and every character beyond ASCII counts as a letter.

    The Kelvin sign is the one such character whose lower case is an ASCII letter, so it is replaced first.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))
    return F.regexp_extract_all(plain, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def license_matches(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, min_share: float = MIN_SHARE) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: ``doc_id``, ``n_words`` and ``matches``, an array of ``MATCH``.

    ``phrases`` and ``notices`` map texts to labels.  A phrase gives one match for every
    place (``start``, in words from 0) where its words follow each other, with share 1.
    A notice gives one match for every block that holds at least ``min_share`` of its
    distinct words, at the start of the block and with ``phrase`` null.

    Null and empty texts have no words and no matches.  Long texts are searched whole,
    block by block.  Repeated rows each keep their own result, other columns are
    ignored, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    templates = _templates(spark, BASE_PHRASES | MORE_PHRASES if phrases is None else phrases, NOTICES if notices is None else notices, min_share)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    order = _rarest_first(texts, sorted({w for t in templates for w in t["words"]}))
    for t in templates:
        t["ranked"] = sorted(set(t["words"]), key=order.index)
    starters = sorted({w for t in templates for w in t["ranked"][: len(t["ranked"]) - t["need"] + 1]})
    read = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", F.lit(starters)), F.col("words")).alias("words"),
    )
    read = stored(read, "license-words")
    found = None
    for step in sorted({t["step"] for t in templates}):
        part = _join(read.where("words is not null"), [t for t in templates if t["step"] == step], step, order)
        found = part if found is None else found.unionByName(part)
    matches = found.groupBy("row").agg(F.sort_array(F.collect_set("match")).alias("matches"))
    return read.join(matches, "row", "left").select("doc_id", "n_words", F.coalesce("matches", F.array().cast(f"array<{MATCH}>")).alias("matches"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], min_share: float) -> list[dict]:
    """The templates' words, how many distinct ones a block needs, and the step between its blocks."""
    named = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    split = spark.range(1).select(*[words(F.lit(text)).alias(str(n)) for n, (text, _, _) in enumerate(named)]).first()
    found = []
    for (text, label, phrase), own in zip(named, split):
        if not own:
            raise ValueError(f"no words in the template {text!r}")
        step = max(LEAST_STEP, 1 << (len(own) - 1).bit_length())
        need = len(set(own)) if phrase else -int(-min_share * len(set(own)) // 1)
        found.append({"text": text, "label": label, "phrase": phrase, "words": own, "need": need, "step": step})
    return found


def _rarest_first(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of documents that have them, ties by spelling."""
    counts = texts.select(F.explode(F.array_intersect(F.lit(vocabulary), "words")).alias("word")).groupBy("word").count().collect()
    count = {row["word"]: row["count"] for row in counts}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def _join(read: DataFrame, templates: list[dict], step: int, order: list[str]) -> DataFrame:
    """Matches ``(row, match)`` of all blocks of ``2 * step`` words with templates of up to ``step`` words.

    The index of the templates' rarest words is as small as the list of templates, so all tasks get it.
    """
    vocabulary = [w for w in order if any(w in t["ranked"] for t in templates)]
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(step))
    blocks = read.select("row", F.posexplode(F.transform(starts, lambda s: F.slice("words", s + 1, 2 * step))).alias("number", "block"))
    blocks = blocks.withColumn("ranked", F.array_intersect(F.lit(vocabulary), "block"))
    blocks = blocks.where(F.size("ranked") >= min(t["need"] for t in templates))
    blocks = blocks.select("*", F.posexplode("ranked").alias("at", "word"))
    entries = [
        F.struct(
            F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(t["need"]).alias("need"), F.lit(t["ranked"]).alias("distinct"),
            F.lit(t["words"]).alias("template"), F.lit(t["text"] if t["phrase"] else None).cast("string").alias("phrase"), F.lit(t["label"]).alias("label"),
        )
        for t in templates
        for place, word in enumerate(t["ranked"][: len(t["ranked"]) - t["need"] + 1])
    ]
    index = read.sparkSession.range(1).select(F.inline(F.array(*entries)))
    pairs = blocks.join(F.broadcast(index), "word")
    pairs = pairs.where(F.least(F.size("distinct") - F.col("place"), F.size("ranked") - F.col("at")) >= F.col("need"))
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("distinct", "ranked"))).where("shared >= need")
    begin = F.col("number").cast("long") * step
    places = F.filter(F.sequence(F.lit(0), F.lit(step - 1)), lambda p: F.slice("block", p + 1, F.size("template")) == F.col("template"))
    found = F.when(F.col("phrase").isNull(), F.array(F.lit(0))).otherwise(places)
    match = F.transform(found, lambda p: F.struct(
        F.col("label").alias("label"), (begin + p).alias("start"), F.col("phrase").alias("phrase"), (F.col("shared") / F.size("distinct")).alias("share"),
    ).cast(MATCH))
    return pairs.select("row", F.explode(match).alias("match"))
