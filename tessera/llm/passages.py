"""Passages that repeat, exactly or nearly, across documents, found by compact windows of min-hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import FACTORS, band_count, chunks, mix, shingles, word_hashes
from tessera.llm.storage import stored
from tessera.llm.words import word_array

PLACE_BITS = 28
# Texts that are compared with each other at once.
BLOCK = 256
# The lowest bits of a signature tell where it stands in its text, in steps of so many words.
STEP_BITS = 16
STEP = 16


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, from running minima of blocks of that size."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def compact_windows(values: np.ndarray, starts: np.ndarray, width: int, *others: np.ndarray) -> np.ndarray:
    """Rows of (left, center, right) that tell where the runs of ``width`` values have their minima.

    ``starts`` says where each row's values begin.  Every run of ``width`` values between left and
    right has its minimum at the center, the first of equal ones.  With ``others``, values of
    further hashes, it also has their minima at the centers that follow in the same row.
    """
    place = np.uint64((1 << PLACE_BITS) - 1)
    last = np.repeat(starts[1:], np.diff(starts)) - width
    runs = np.flatnonzero(np.arange(len(values)) <= last)
    if not len(runs):
        return np.zeros((0, 3 + len(others)), np.int64)
    ranked = ((x & ~place) | np.arange(len(x), dtype=np.uint64) for x in (values, *others))
    centers = np.stack([(sliding_minima(x, width)[runs] & place).astype(np.int64) for x in ranked], 1)
    begins = np.flatnonzero(np.append(True, (centers[1:] != centers[:-1]).any(1)))
    right = runs[np.append(begins[1:], len(runs)) - 1] + width - 1
    return np.column_stack([runs[begins], centers[begins, 0], right, centers[begins, 1:]])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, row, n_words) of each text."""
    for batch in batches:
        counts = [np.diff(word_hashes(chunk)[1]) for chunk in chunks(batch["text"])]
        n_words = pa.array(np.concatenate(counts or [np.zeros(0)]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], n_words], ["doc_id", "row", "n_words"])


def _signatures(words: int, width: int, pairs: int):
    """(row, signature): the minima under each pair of hashes of all runs of ``width`` shingles, and their place."""
    last_step = (1 << STEP_BITS) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                values, starts = shingles(*word_hashes(chunk), words)
                owner = np.repeat(batch["row"].slice(chunk.first, chunk.last - chunk.first).to_numpy(), np.diff(starts))
                step = np.minimum((np.arange(len(values)) - np.repeat(starts[:-1], np.diff(starts))) // STEP, last_step).astype(np.uint64)
                for pair in range(pairs):
                    one, two = (mix(values * factor) for factor in FACTORS[2 * pair : 2 * pair + 2])
                    _, center, _, other = compact_windows(one, starts, width, two).T
                    keys = mix(one[center] + mix(two[other] + np.uint64(pair))) & ~np.uint64(last_step) | step[center]
                    yield pa.RecordBatch.from_pydict({"row": owner[center], "signature": keys.view(np.int64)})

    return run


def _spans(good: np.ndarray, length: int) -> list[tuple[int, int]]:
    """First and last word of what stretches of ``length`` words cover that begin at the words ``good``."""
    cuts = np.flatnonzero(np.diff(good) > length)
    return list(zip(good[np.append(0, cuts + 1)].tolist(), (good[np.append(cuts, len(good) - 1)] + length - 1).tolist()))


def _compare(words: int, width: int, share: float):
    """Compare every stretch of one block with every stretch of the other, or all stretches of a single block."""

    def run(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("row")
        rows, block, begin = unit["row"].to_numpy(), unit["block"].to_numpy(), unit["begin"].to_numpy()
        two_blocks = unit["first"][0] != unit["second"][0]
        texts = [shingles(*word_hashes(chunk), words) for chunk in chunks(unit["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(starts) for _, starts in texts])
        ends = np.cumsum(sizes)
        _, code = np.unique(np.concatenate([values for values, _ in texts]), return_inverse=True)
        holders = np.unique(code * len(rows) + np.repeat(np.arange(len(rows)), sizes))
        uses = np.bincount(holders // len(rows))
        listed, holders = np.cumsum(uses) - uses, holders % len(rows)
        out: list[tuple[int, int, int, int]] = []
        for i, (size, end) in enumerate(zip(sizes, ends)):
            mine = code[end - size : end]
            shared = np.concatenate([[0], np.cumsum(uses[mine] > 1)])
            maybe = np.flatnonzero(shared[width:] - shared[:-width] >= share * width)
            if not len(maybe):
                continue
            mine = mine[maybe[0] : maybe[-1] + width]
            n = uses[mine]
            entries = np.arange(n.sum()) + np.repeat(listed[mine] - np.cumsum(n) + n, n)
            hits = np.zeros((len(rows), len(mine) + 1), np.int32)
            hits[holders[entries], np.repeat(np.arange(len(mine)), n) + 1] = 1
            np.cumsum(hits, 1, out=hits)
            good = hits[:, width:] - hits[:, :-width] >= share * width
            good[block == block[i] if two_blocks else i] = False
            if good.any():
                for first, last in _spans(np.flatnonzero(good.any(0)), width + words - 1):
                    out.append((rows[i], good[:, first].argmax(), begin[i] + first + maybe[0], begin[i] + last + maybe[0]))
        row, other, first, last = (pa.array(c) for c in np.array(out, np.int64).reshape(-1, 4).T)
        return pa.table([row, unit["least_id"].take(other), first, last], ["row", "other_id", "first_word", "last_word"])

    return run


def find_repeated_passages(docs: DataFrame, length: int = 50, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """(doc_id, first_word, last_word, other_id): passages of ``docs`` (doc_id, text) that another document repeats.

    A passage has ``length`` words or more, counted from 0, and every stretch of ``length`` words in
    it shares so many of its runs of ``words`` words with the document ``other_id`` that two such
    stretches have a Jaccard similarity of ``threshold``.  Overlapping passages are one, whose parts
    may stand in several documents; ``other_id`` is one of them.  Documents without such a passage, NULL and short texts give no row.

    Stretches with the same minima under two hashes share a signature, which depends on no text
    around them.  Equal stretches always share one; the number of pairs of hashes is the least that
    finds two stretches at the threshold with probability ``recall``.  All texts
    of a signature are compared with each other, in blocks of bounded size over many tasks, so a
    passage shared by m different texts costs m^2 comparisons.  Only the part of a text where its
    shared signatures stand is sent to a comparison.  Equal texts are handled as one and reported whole, with the smallest doc_id among
    them (the largest for that document itself); rows that repeat a doc_id and text are equal texts.
    """
    width = length - words + 1
    share = 2 * threshold / (1 + threshold)
    pairs = band_count(threshold, 2, recall) if threshold < 1 else 1
    source = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    ids = stored(source.select("doc_id", "row", "text").mapInArrow(_count_words, "doc_id long, row long, n_words long"), "ids")
    sample = ids.groupBy("row").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("copies"))
    signatures = source.select("row", "text").mapInArrow(_signatures(words, width, pairs), "row long, signature long")
    key = F.shiftright("signature", STEP_BITS)
    step = F.col("signature").bitwiseAND((1 << STEP_BITS) - 1)
    # Dealt by the expression, so that the key does not travel beside the signature.
    signatures = signatures.repartition(key).select("row", key.alias("key"), step.alias("step"))
    same = Window.partitionBy("key")
    shared = signatures.withColumns({"least": F.min("row").over(same), "most": F.max("row").over(same)}).where("least < most")
    # Signatures with the same first text are compared as one, so that few copies of a text travel.
    begin = F.greatest(F.min("step") * STEP - 2 * width, F.lit(0)).alias("begin")
    end = F.when(F.max("step") < (1 << STEP_BITS) - 1, (F.max("step") + 1) * STEP + 2 * width + words).otherwise(2**31 - 1).alias("end")
    members = stored(shared.groupBy("row", F.col("least").alias("key")).agg(begin, end), "members")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    members = members.join(sample.select("row", F.col("least").alias("least_id")).hint("merge"), "row")
    members = members.join(members.groupBy("key").agg(blocks).hint("merge"), "key")
    members = members.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    units = members.withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "row", "least_id", "key", "begin", "end", "block", F.least("block", "against").alias("first"), F.greatest("block", "against").alias("second")
    )
    units = stored(units, "units")
    texts = source.join(units.select("row").distinct().hint("merge"), "row").groupBy("row").agg(F.any_value("text").alias("text"))
    texts = texts.select("row", word_array("text").alias("words"))
    stretch = F.array_join(F.slice("words", (F.col("begin") + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int")), " ").alias("text")
    compared = units.join(texts.hint("merge"), "row").select("row", "least_id", "key", "begin", "block", "first", "second", stretch)
    spans = stored(compared.groupBy("key", "first", "second").applyInArrow(_compare(words, width, share), "row long, other_id long, first_word long, last_word long"), "spans")
    near = ids.select("doc_id", "row").join(_merge(spans), "row").select("doc_id", "first_word", "last_word", "other_id")
    equal = ids.where(F.col("n_words") >= length).join(sample.where("copies > 1"), "row").select(
        "doc_id", F.lit(0).cast("long").alias("first_word"), (F.col("n_words") - 1).alias("last_word"),
        F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least")).alias("other_id"),
    )
    return near.unionAll(equal)


def _merge(spans: DataFrame) -> DataFrame:
    """Overlapping spans of each row as one, with the ``other_id`` of its first part.

    The longest span from each word is picked first, so that a row repeated by very many others
    has no more spans to merge than words.
    """
    longest = F.max(F.struct("last_word", "other_id")).alias("longest")
    spans = spans.groupBy("row", "first_word").agg(longest).select("row", "first_word", "longest.*")
    order = Window.partitionBy("row").orderBy("first_word")
    reached = F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("apart", F.coalesce(F.col("first_word") > reached + 1, F.lit(True)).cast("int"))
    merged = parted.withColumn("passage", F.sum("apart").over(order)).groupBy("row", "passage")
    return merged.agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.min_by("other_id", "first_word").alias("other_id"))
