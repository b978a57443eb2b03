"""License notices in documents, found by diagonal voting of word triples against templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.words import lower_word, word_array

K = 3
# Phrases that name a license by themselves, in words as `words.py` splits them.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Openings of the standard notices; documents may quote them with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}


def _templates(spark: SparkSession) -> DataFrame:
    """(template, label, exact, n_grams, place, a, b, c): the word triples of every template."""
    texts = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()]
    rows = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(n).alias("label"), F.lit(e).alias("exact")) for t, n, e in texts])
    words = F.split("template", " ")
    found = spark.range(1).select(F.inline(rows)).withColumn("n_grams", F.size(words) - K + 1)
    found = found.select("template", "label", "exact", "n_grams", F.posexplode(F.expr("slice(split(template, ' '), 1, n_grams)")).alias("place", "a"))
    return found.withColumns({"b": F.get(words, F.col("place") + 1), "c": F.get(words, F.col("place") + 2)})


def scan_licenses(docs: DataFrame, drift: int = 3, coverage: float = 0.6) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for each row of ``docs``.

    Each run of three words that a template has votes for the diagonal (place in the document less
    place in the template).  A phrase of PHRASES stands where a diagonal has all its votes:
    ``n_base`` counts these places, ``first_word`` and ``last_word`` are the smallest and largest
    (from 0, NULL if none) and ``base_labels`` their labels.  For NOTICES, diagonals that differ by
    up to ``drift`` words are merged, so inserted or missing words do not break a match.  A span counts
    if ``coverage`` of the template's triples stand in it and it is at most twice as long as the
    template, which may have up to 65 words.  ``labels`` holds both kinds; ``score`` is
    the best coverage of any template, from 0 to 1.  Label lists are sorted and joined by commas.
    NULL and empty texts have no words and no labels.
    """
    templates = stored(_templates(docs.sparkSession), "templates")
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_array("text").alias("words"))
    triples = F.arrays_zip(
        F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"), F.expr("slice(words, 3, size(words))").alias("c")
    )
    places = words.select("doc_id", "text_key", F.posexplode(triples).alias("at", "t"))
    places = places.select("doc_id", "text_key", "at", *[lower_word(f"t.{x}").alias(x) for x in "abc"])
    votes = places.join(templates, ["a", "b", "c"]).select(
        "doc_id", "text_key", "template", "label", "exact", "n_grams", "place", "at", (F.col("at") - F.col("place")).alias("diagonal")
    )
    of = ["doc_id", "text_key", "template", "label", "exact", "n_grams"]
    # Every place of the template is a bit, so a phrase repeated in the document counts once.
    seen = F.bit_or(F.expr("shiftleft(1L, place)")).alias("seen")
    diagonals = votes.groupBy(*of, "diagonal").agg(seen, F.min("at").alias("first"), F.max("at").alias("last"))
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(near) > drift)
    spans = diagonals.withColumn("span", F.sum(apart.cast("int")).over(near)).groupBy(*of, "span").agg(
        F.min("diagonal").alias("start"), (F.bit_count(F.bit_or("seen")) / F.col("n_grams")).alias("share"),
        (F.max("last") - F.min("first") + 1).alias("width"),
    )
    spans = spans.where(F.col("width") <= 2 * F.col("n_grams"))
    base = F.col("exact") & (F.col("share") == 1)
    labelled = base | (~F.col("exact") & (F.col("share") >= coverage))

    def names(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    found = spans.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(labelled).alias("labels"), F.max("share").alias("score"),
    )
    found = stored(found, "licenses")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(word_array("text")).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
