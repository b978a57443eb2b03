"""Vectors compressed to one small number per part: the nearest entry of that part's codebook.

Codebooks are trained on all vectors in whole numbers, so that every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

BLOCK_ROWS = 1024
KEY_BITS = 60
LARGEST = 1 << 25
BLOCK = "part int, rows array<long>, points binary, low array<int>, high array<int>, sums array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points whose coordinates are whole numbers of ``bits`` bits.

    Coordinates are turned into the curve's own frame from the highest bit down, then into Gray
    code; the key takes one bit of every coordinate in turn.
    """
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inverted = (axis >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(inverted, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> bit & 1)
    return keys


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Indexes of the entries that can be nearest to a point of the box from ``low`` to ``high``."""
    nearest = (np.maximum(low - entries, 0) + np.maximum(entries - high, 0)) ** 2
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2
    return np.flatnonzero(nearest.sum(1) <= farthest.sum(1).min())


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest entry, ties to the lower one, and its squared distance.

    Products are taken in floating point where it is exact, else in whole numbers.
    """
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    partial = (entries**2).sum(1) - 2 * (points @ entries.T)
    found = partial.argmin(1)
    return found, (partial[np.arange(len(points)), found] + (points**2).sum(1)).astype(np.int64)


def _cut(parts: int, width: int, low: int, high: int) -> Callable:
    """Cuts vectors into parts, each with its place along a Hilbert curve through the parts at its position."""
    size = width // parts
    bits = max(1, KEY_BITS // size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.zeros((len(batch), width), np.int32)
            for row, vector in zip(points, batch["points"]):
                values = vector.values.to_numpy()
                row[: len(values)] = values
            for part in range(parts):
                piece = np.ascontiguousarray(points[:, part * size : (part + 1) * size])
                cells = ((piece[:, :KEY_BITS].astype(np.int64) - low) << bits) // (high - low + 1)
                columns = [pa.array(np.full(len(piece), part, np.int32)), pa.array(hilbert_keys(cells, bits)), batch["row"]]
                columns.append(pa.array([row.tobytes() for row in piece], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["part", "key", "row", "piece"])

    return cut


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs neighbouring pieces into blocks with their bounding box and sums."""
    for batch in batches:
        part, rows = batch["part"].to_numpy(), batch["row"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        blocks = []
        for first, last in zip(edges, edges[1:]):
            for start in range(first, last, BLOCK_ROWS):
                end = min(start + BLOCK_ROWS, last)
                data = b"".join(batch["piece"][start : end].to_pylist())
                points = np.frombuffer(data, np.int32).reshape(end - start, -1)
                box = points.min(0).tolist(), points.max(0).tolist(), points.sum(0, dtype=np.int64).tolist()
                blocks.append((int(part[start]), rows[start:end].tolist(), data, *box))
        types = [pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        names = ["part", "rows", "points", "low", "high", "sums"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), types)], names)


def _assign(block: dict, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's points, and for each its nearest entry and squared distance."""
    entries = books[block["part"]]
    points = np.frombuffer(block["points"], np.int32).reshape(len(block["rows"]), -1).astype(np.int64)
    near = shortlist(np.array(block["low"]), np.array(block["high"]), entries)
    found, distances = nearest_entries(points, entries[near])
    return points, near[found], distances


def _totals(books: np.ndarray) -> Callable:
    """Sums and counts of the points assigned to each entry, one row per task and entry.

    A block with a single candidate is added as a whole, by its stored sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                part = block["part"]
                near = shortlist(np.array(block["low"]), np.array(block["high"]), books[part])
                if len(near) == 1:
                    sums[part, near[0]] += np.array(block["sums"])
                    counts[part, near[0]] += len(block["rows"])
                else:
                    points, found, _ = _assign(block, books)
                    np.add.at(sums[part], found, points)
                    counts[part] += np.bincount(found, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "count", "sums"])

    return add


def _codes(books: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                _, found, distances = _assign(block, books)
                part = np.full(len(found), block["part"])
                columns = [pa.array(c) for c in (block["rows"], part, found, distances)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "part", "entry", "distance"])

    return assign


def compress(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) for each vector, and the codebooks (part, entry, component).

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  Components are taken as
    floor(``scale`` * x), at most 2**25 in size, and vectors are cut into ``parts`` equal parts.  The
    codebooks start as the parts of the vectors with the ``entries`` smallest ids (NULL last, equal
    ids by their components).  Each round assigns all parts and moves every entry that is in use to
    the mean of its parts, rounded down.  ``codes`` has the index of the nearest entry for each part,
    ties to the lower one, and ``error`` the sum of the squared distances.

    Vectors that are NULL or hold a NULL or non-finite component take no part.  Shorter vectors count
    as padded by zeros to the length of the longest, or to the next multiple of ``parts``.  Repeated
    ids and vectors are rows of their own.  No vectors give no rows and empty codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        "embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    )
    kept = vectors.where(finite).select("vec_id", "label", whole.alias("points"), F.monotonically_increasing_id().alias("row"))
    kept = stored(kept, "vectors")
    bounds = kept.agg(F.max(F.size("points")), F.min(F.array_min("points")), F.max(F.array_max("points"))).first()
    longest, low, high = (value or 0 for value in bounds)
    size = max(1, -(-longest // parts))
    # Ids are compared before whole vectors, or every task would send ``entries`` vectors to the driver.
    order = F.asc_nulls_last("vec_id")
    last = kept.select("vec_id").orderBy(order).limit(entries).agg(F.max("vec_id"), F.count("*"), F.count("vec_id")).first()
    seeds = kept if last[1] > last[2] else kept.where(F.col("vec_id") <= last[0])
    seeds = [row.points for row in seeds.select("vec_id", "points").orderBy(order, "points").limit(entries).collect()]
    flat = np.array([point + [0] * (size * parts - len(point)) for point in seeds], np.int64).reshape(len(seeds), parts, size)
    books = np.ascontiguousarray(flat.transpose(1, 0, 2))

    pieces = kept.select("row", "points").mapInArrow(_cut(parts, size * parts, low, high), "part int, key long, row long, piece binary")
    pieces = pieces.repartitionByRange("part", "key", "row").sortWithinPartitions("part", "key", "row")
    blocks = stored(pieces.mapInArrow(_pack, BLOCK), "vector-blocks")
    for _ in range(rounds):
        totals = blocks.mapInArrow(_totals(books), "part long, entry long, count long, sums array<long>")
        means = totals.groupBy("part", "entry").agg(F.sum("count"), *[F.sum(F.col("sums")[i]) for i in range(size)])
        books = books.copy()
        for part, entry, count, *sums in means.collect():
            books[part, entry] = np.array(sums) // count
    coded = blocks.mapInArrow(_codes(books), "row long, part long, entry long, distance long")
    in_order = F.array_sort(F.collect_list(F.struct("part", "entry")))["entry"]
    coded = coded.groupBy("row").agg(in_order.alias("codes"), F.sum("distance").alias("error"))
    return kept.select("row", "vec_id", "label").join(coded, "row").drop("row"), books
