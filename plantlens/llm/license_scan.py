"""Find license phrases and license notices in texts.

Phrases name a license ("mit license"). Notices are longer and often altered,
so they are found as sets: a block of text matches a template if it holds at
least ``percent`` % of the template's distinct words. Blocks are twice as long
as the template and start every template length, so every stretch of template
length lies within one.

Template words are ordered by how many texts hold them, rarest first. A text
can only match if it holds one of the template's first words in that order
(prefix), enough template words in all (length), and if enough of them are
left from the first one it holds (position). Blocks are only cut and counted
in texts that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.llm.native_words import lower_ascii, words_of
from plantlens.llm.tables import small_side, written

#: Phrases by the license they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The opening words of common license notices, by license.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction including without limitation the rights to use "
        "copy modify merge publish distribute sublicense and or sell copies of the software"
    ),
    "apache": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at unless "
        "required by applicable law or agreed to in writing software distributed under the license is distributed on an as "
        "is basis without warranties or conditions of any kind either express or implied"
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version"
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer"
    ),
}


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` stand one after another, each place with the label."""
    parts = phrase.split()
    first = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - len(parts), F.lit(0))), lambda at: F.get(words, at) == parts[0])
    whole = F.filter(first, lambda at: F.concat_ws(" ", F.slice(words, at + 1, len(parts))) == phrase)
    return F.transform(whole, lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))


def license_scan(docs: DataFrame, percent: int = 80) -> DataFrame:
    """License phrases and notices of every text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words have A-Z in
    lower case. One row per input row: doc_id, n_words, n_base (places of
    phrases), first_word and last_word (their smallest and largest start, from
    0; null if none), base_labels (licenses named by phrases), labels (those
    and the licenses whose notice a block matches), score (1 if a phrase is
    found, else the largest share of a template's words in a matching block,
    else 0). Labels are sorted and joined by commas. A null text has no words.
    """
    vocabularies = {label: sorted(set(text.split())) for label, text in TEMPLATES.items()}
    vocabulary = sorted({word for words in vocabularies.values() for word in words})
    lowered = F.lower(F.coalesce("text", F.lit("")))
    words = words_of(lower_ascii("text"))
    # Only texts with the last word of a phrase are worth an exact search.
    likely = F.lit(False)
    for ending in sorted({phrase.split()[-1] for phrase in PHRASES}):
        likely = likely | F.contains(lowered, F.lit(ending))
    places = [_phrase_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()]
    none = F.array().cast("array<struct<at:int,label:string>>")
    row = ["doc_id", "print"]
    scanned = written(
        docs.select("doc_id", "text", F.xxhash64("text").alias("print"), F.when(likely, words).alias("words")).select(
            *row,
            F.size(words_of("text")).cast("long").alias("n_words"),
            F.when(F.col("words").isNotNull(), F.concat(*places)).otherwise(none).alias("phrases"),
            F.array_intersect(words_of(lowered), F.array(*map(F.lit, vocabulary))).alias("held"),
        ),
        "license-words",
    )

    spark = docs.sparkSession
    # At most one row for each template word.
    counts = dict(scanned.select(F.explode("held").alias("word")).groupBy("word").count().collect())
    prefixes, needs = [], []
    for label, own in vocabularies.items():
        need = -(-len(own) * percent // 100)
        ranked = sorted(own, key=lambda word: (counts.get(word, 0), word))
        prefixes += [(label, word, rank, len(own) - rank >= need) for rank, word in enumerate(ranked)]
        needs.append((label, len(own), need, len(TEMPLATES[label].split())))
    tokens = F.broadcast(spark.createDataFrame(prefixes, "label string, word string, rank int, prefix boolean"))
    needs = F.broadcast(spark.createDataFrame(needs, "label string, n int, need int, length int"))
    rare = [word for _, word, _, prefix in prefixes if prefix]
    hopeful = scanned.where(F.arrays_overlap("held", F.array(*map(F.lit, rare)))).select(*row, F.explode("held").alias("word")).distinct()
    candidates = hopeful.join(tokens, "word").groupBy(*row, "label").agg(F.count("*").alias("held"), F.min("rank").alias("first"))
    candidates = candidates.join(needs, "label").where((F.col("held") >= F.col("need")) & (F.col("n") - F.col("first") >= F.col("need")))
    candidates = written(candidates.select(F.col("doc_id").alias("id"), F.col("print").alias("of"), "label", "n", "need", "length"), "license-candidates")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("print")).join(small_side(candidates), same)
    blocks = texts.select(*row, "label", "n", "need", "length", F.posexplode_outer(words).alias("at", "word")).join(tokens, ["label", "word"])
    block = F.floor(F.col("at") / F.col("length"))
    blocks = blocks.withColumn("block", F.explode(F.array(block - 1, block))).groupBy(*row, "label", "n", "need", "block")
    matches = blocks.agg(F.count_distinct("word").alias("shared")).where("shared >= need")
    matches = matches.groupBy(F.col("doc_id").alias("id"), F.col("print").alias("of")).agg(
        F.collect_set("label").alias("notices"), F.max(F.col("shared") / F.col("n")).alias("share")
    )

    found, base = F.col("phrases.at"), F.array_sort(F.array_distinct("phrases.label"))
    labels = F.array_sort(F.array_union(base, F.coalesce("notices", F.array().cast("array<string>"))))
    return scanned.join(matches, same, "left").select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(found).cast("long").alias("first_word"),
        F.array_max(found).cast("long").alias("last_word"),
        F.concat_ws(",", base).alias("base_labels"),
        F.concat_ws(",", labels).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
