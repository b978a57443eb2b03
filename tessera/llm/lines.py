"""Removal of lines that repeat or nearly repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import CODES, Chunk, band_count, chunks, min_hash_bands, shingles, whole_hashes
from tessera.llm.neighbours import link
from tessera.llm.storage import stored

NEWLINE = 10
PLACES = "doc_id long, text_key long, line int, id binary, bands array<long>"


def line_units(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes without line ends as hash codes, each line's offset, its row in the chunk and its number."""
    ends = np.flatnonzero(chunk.data == NEWLINE)
    rows = np.concatenate([np.arange(len(chunk.offsets) - 1), np.searchsorted(chunk.offsets, ends, "right") - 1])
    starts = np.concatenate([chunk.offsets[:-1], ends + 1])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    offsets = np.append(starts - np.searchsorted(ends, starts), len(chunk.data) - len(ends))
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return CODES[chunk.data[chunk.data != NEWLINE]], offsets, rows, numbers


def _signatures(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                codes, offsets, owner, number = line_units(chunk)
                full = np.flatnonzero(np.diff(offsets) > 0)
                keys = min_hash_bands(*shingles(codes, offsets, size), bands, rows)[full]
                at = pa.array(owner[full] + chunk.first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(at), "text_key": batch["text_key"].take(at),
                    "line": number[full].astype(np.int32),
                    "id": pa.array(whole_hashes(codes, offsets), pa.binary()).take(pa.array(full)),
                    "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), bands).cast(pa.list_(pa.int64())),
                })

    return run


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, size: int = 8, rows: int = 4, recall: float = 0.99) -> DataFrame:
    """``docs`` (doc_id, text) with repeated lines taken out of the texts, and ``n_dropped``, their number.

    Lines are compared as sets of runs of ``size`` UTF-8 bytes, ASCII letters lower-cased; a
    shorter line is one run.  Lines with a Jaccard similarity of ``threshold`` or more are linked,
    and of all lines connected by links the first stays: that of the smallest doc_id (NULL counts
    as largest), text hash and line number.  Empty lines are no lines and stay.  Rows that repeat
    doc_id and text count as one document and are treated alike; a NULL text stays NULL.  A column
    named ``n_dropped`` is replaced.
    """
    bands = band_count(threshold, rows, recall)
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    source = keyed.select(F.col("doc_id").cast("long").alias("doc_id"), "text_key", "text")
    places = stored(source.mapInArrow(_signatures(size, bands, rows), PLACES), "lines")
    place = F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "text_key", "line")
    lines = places.groupBy("id").agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.any_value("bands").alias("bands"))
    lines = stored(lines, "distinct-lines")

    def fetch(ids: DataFrame) -> DataFrame:
        wanted = lines.join(ids, "id").groupBy(F.col("first.doc_id").alias("d"), F.col("first.text_key").alias("t"))
        wanted = stored(wanted.agg(F.collect_list(F.struct("id", "first.line")).alias("wanted")), "wanted")
        same = source["doc_id"].eqNullSafe(wanted["d"]) & (source["text_key"] == wanted["t"])
        found = source.join(wanted.hint("merge"), same).select(F.split("text", "\n").alias("lines"), "wanted")
        found = found.select(F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), F.get("lines", w["line"]).alias("text"))).alias("found"))
        return found.select(F.inline("found")).dropDuplicates(["id"])

    def measure(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return shingles(CODES[chunk.data], chunk.offsets, size)

    links = link(lines.select("id", "copies", "bands"), fetch, measure, threshold)
    known = lines.join(links, "id", "left").select("id", "copies", "first", F.coalesce("component", "id").alias("component"))
    groups = known.groupBy("component").agg(F.sum("copies").alias("copies"), F.min("first").alias("kept")).where("copies > 1")
    repeated = stored(known.join(groups.drop("copies"), "component").select("id", "kept"), "repeated")
    dropped = places.join(repeated, "id").where(place != F.col("kept")).groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t"))
    dropped = stored(dropped.agg(F.collect_set("line").alias("dropped")), "dropped")
    joined = keyed.join(dropped, keyed["doc_id"].eqNullSafe(dropped["d"]) & (keyed["text_key"] == dropped["t"]), "left")
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.greatest(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
