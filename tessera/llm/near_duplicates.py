"""Join of documents on the Jaccard similarity of their word n-grams, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import Chunk, band_count, chunks, min_hash_bands, shingles, whole_hashes, word_hashes
from tessera.llm.neighbours import link
from tessera.llm.storage import stored


def _signatures(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                hashes, offsets = word_hashes(chunk)
                keys = min_hash_bands(*shingles(hashes, offsets, words), bands, rows)
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "text_key": part["text_key"],
                    "id": pa.array(whole_hashes(hashes, offsets), pa.binary()),
                    "n_words": np.diff(offsets).astype(np.int64),
                    "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), bands).cast(pa.list_(pa.int64())),
                })

    return run


def _classify(docs: DataFrame, threshold: float, words: int, rows: int, recall: float) -> DataFrame:
    """(doc_id, text_key, n_words, text_id, component, class_id, n_links) for each row; see ``join_similar``."""
    bands = band_count(threshold, rows, recall)
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    signed = source.mapInArrow(
        _signatures(words, bands, rows), "doc_id long, text_key long, id binary, n_words long, bands array<long>"
    )
    signed = stored(signed, "signatures")
    texts = signed.where("n_words > 0").groupBy("id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
        F.min("doc_id").alias("text_id"), F.any_value("bands").alias("bands"),
    )
    texts = stored(texts, "texts")

    def fetch(ids: DataFrame) -> DataFrame:
        wanted = stored(texts.join(ids, "id").select("id", "sample.doc_id", "sample.text_key"), "wanted")
        same = (source["text_key"] == wanted["text_key"]) & source["doc_id"].eqNullSafe(wanted["doc_id"])
        # The wanted texts grow with the corpus, so they are never broadcast.
        return source.join(wanted.hint("merge"), same).select("id", "text").dropDuplicates(["id"])

    def measure(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return shingles(*word_hashes(chunk), words)

    links = link(texts.select("id", "copies", "bands"), fetch, measure, threshold)
    known = texts.join(links, "id", "left").select(
        "id", "text_id", F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    classes = known.groupBy("component").agg(F.min("text_id").alias("class_id"))
    known = stored(known.join(classes, "component"), "classes")
    columns = ["doc_id", "text_key", "n_words", "text_id", "component", "class_id", "n_links"]
    alone = signed.where("n_words = 0").withColumns({
        "text_id": F.col("doc_id"), "component": F.lit(None).cast("binary"), "class_id": F.col("doc_id"), "n_links": F.lit(0).cast("long"),
    })
    return signed.where("n_words > 0").join(known, "id").select(columns).unionAll(alone.select(columns))


def join_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, rows: int = 4, recall: float = 0.999) -> DataFrame:
    """(doc_id, text_id, class_id, n_links): one row per document of ``docs`` (doc_id, text).

    Two documents are linked if the sets of their runs of ``words`` words have a Jaccard
    similarity of ``threshold`` or more; a shorter text counts as one run.  The number of min-hash
    bands is the least that finds a pair at the threshold with probability ``recall``; every found
    pair is verified on the full sets.

    ``text_id`` is the smallest doc_id with the same words in the same order, ``class_id`` the
    smallest doc_id connected by links, ``n_links`` the number of other documents linked to it.
    Texts that are NULL or hold no word resemble nothing: their text_id and class_id are their own
    doc_id.  Repeated rows are copies of each other.  A NULL doc_id yields a row like any other
    and is never chosen as an id while the class has another.
    """
    return _classify(docs, threshold, words, rows, recall).select("doc_id", "text_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5, rows: int = 4, recall: float = 0.999) -> DataFrame:
    """One row of ``docs`` (doc_id, text) for each class of ``join_similar``, with all its columns.

    The row with the smallest doc_id stays (NULL counts as largest), of several with that id the
    one with the smallest text hash, of equal ones any.  Rows without words resemble nothing and
    all stay.
    """
    classified = _classify(docs, threshold, words, rows, recall)
    repeats = classified.groupBy("component", "doc_id", "text_key", "n_words").count()
    order = F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "text_key", "count")
    kept = repeats.where("n_words > 0").groupBy("component").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_key", "kept.count")
    wordless = repeats.where("n_words = 0").select("doc_id", "text_key", F.lit(1).cast("long").alias("count"))
    kept = stored(kept.unionAll(wordless).withColumnsRenamed({"doc_id": "kept_id", "text_key": "kept_key", "count": "kept_rows"}), "kept")
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_key"))
    found = keyed.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_key") == F.col("kept_key")))
    repeated = found.where("kept_rows > 1").dropDuplicates(["kept_id", "kept_key"])
    return found.where("kept_rows = 1").unionAll(repeated).select("doc.*")
