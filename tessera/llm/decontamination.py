"""Finding passages of benchmark items in documents by a prefix-filtered join of word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.words import lower_word, word_array


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(window, item_id, length, n_words, pairs): each run of ``size`` words of each item.

    ``pairs`` are the window's neighbouring words; a window of one word pairs it with NULL.
    """
    words = F.transform(word_array("text"), lower_word)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("run"))
    runs = runs.groupBy("run").agg(F.collect_set("item_id").alias("items"))
    pairs = F.arrays_zip(F.col("run").alias("first"), F.slice("run", 2, size).alias("second"))
    pairs = F.when(F.size("run") == 1, pairs).otherwise(F.slice(pairs, 1, F.size("run") - 1))
    return runs.select(F.xxhash64("run").alias("window"), "items", F.size("run").alias("length"), pairs.alias("pairs"))


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, text_key, n_hit, items) of documents that contain a window of a benchmark item.

    A window is ``size`` consecutive words of an item, or a shorter item whole; it occurs where
    its words stand consecutively in the document.  ``n_hit`` counts document words inside any
    occurrence, ``items`` holds the ids of the items with an occurring window.  ``text_key`` is
    the ``xxhash64`` of the text, which tells rows with one doc_id apart; equal rows give one row.

    Only neighbouring words that some item has are taken from the documents.  Of each window the
    pair that is rarest in the documents is looked up first; where it occurs and the window fits
    between the document's ends, the window's other pairs are checked at their positions.  NULL or
    empty texts and items match nothing; an item without id counts towards ``n_hit`` only.
    """
    windows = stored(_windows(items, size), "windows")
    placed = windows.select("window", F.posexplode("pairs").alias("at", "pair")).select("window", "at", "pair.first", "pair.second")
    placed = stored(placed.withColumn("pair", F.xxhash64("first", "second")), "pairs")
    wanted = stored(placed.select("pair", "first", "second").distinct(), "wanted")

    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_array("text").alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.expr("slice(words, 2, size(words))").alias("second"))
    places = words.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode(pairs).alias("at", "pair"))
    places = places.select(
        "doc_id", "text_key", "n_words", "at", lower_word("pair.first").alias("first"), lower_word("pair.second").alias("second")
    )
    columns = ["doc_id", "text_key", "n_words", "at", "pair"]
    found = places.join(wanted.where("second is not null"), ["first", "second"]).select(columns).unionAll(
        places.drop("second").join(wanted.where("second is null"), "first").select(columns)
    )
    found = stored(found, "found")

    counts = found.groupBy("pair").count()
    ranked = placed.join(counts, "pair").groupBy("window").agg(F.min(F.struct("count", "pair", "at")).alias("rarest"))
    prefixes = stored(windows.join(ranked, "window").select("window", "length", "rarest.pair", F.col("rarest.at").alias("before")), "prefixes")
    fits = (F.col("at") >= F.col("before")) & (F.col("at") - F.col("before") + F.col("length") <= F.col("n_words"))
    candidates = found.join(prefixes, "pair").where(fits).select(
        "doc_id", "text_key", "window", "length", (F.col("at") - F.col("before")).alias("start")
    )
    checks = candidates.join(placed.select("window", "at", "pair"), "window").withColumn("at", F.col("start") + F.col("at"))
    here = found.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), F.col("at").alias("a"), F.col("pair").alias("p"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")) & (F.col("at") == F.col("a")) & (F.col("pair") == F.col("p"))
    seen = checks.join(here.distinct(), same).groupBy("doc_id", "text_key", "window", "length", "start").agg(F.countDistinct("at").alias("n"))
    seen = seen.where(F.col("n") == F.greatest(F.col("length") - 1, F.lit(1)))
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    return seen.join(windows.select("window", "items"), "window").groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def mark_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for each row of ``docs``; see ``find_contamination``."""
    found = stored(find_contamination(docs, items, size), "contamination").withColumnRenamed("doc_id", "d").withColumnRenamed("text_key", "t")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(word_array("text")).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the rows that contain a window of an item; other rows and columns stay."""
    found = stored(find_contamination(docs, items, size).select("doc_id", "text_key"), "contamination")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    return docs.join(found, same, "left_anti")
