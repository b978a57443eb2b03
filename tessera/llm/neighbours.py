"""Verified similarity links between sets that share a min-hash band.

Sets that share a band hash form a bucket.  A bucket is cut into blocks of bounded size and every
pair of blocks is compared by one task, so a bucket of any size spreads over the cluster and no
pair is left out.  Tasks return one row per set, not one per pair: how many copies it links to,
and the smallest set it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import Chunk, chunks
from tessera.llm.storage import stored

# Hashed values of each row of a chunk, and where each row's begin.
Measure = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]

BLOCK = 1000
COLUMNS = 4096
# Rows from which on further units are compared separately.
TOGETHER = 64


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of all pairwise intersections of ``n`` sets given as (value, owner) entries."""
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((n, n), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = (column >= at) & (column < at + COLUMNS)
        grid = np.zeros((n, min(COLUMNS, int(column.max()) + 1 - at)), np.float32)
        grid[owner[here], column[here] - at] = 1
        out += grid @ grid.T
    return out


def _sets(texts: pa.Array, measure: Measure) -> list[np.ndarray]:
    """The distinct values of each text."""
    measured = (measure(chunk) for chunk in chunks(texts))
    return [np.unique(values[a:b]) for values, starts in measured for a, b in zip(starts, starts[1:])]


def _compare(work: pa.Table, unit: np.ndarray, measure: Measure, threshold: float) -> pa.Table | None:
    """Links among the sets of whole units of work: pairs of a unit's two blocks whose first common band this is.

    ``unit`` tells the units apart.
    """
    band, first, second, block, copies = (work[c].to_numpy() for c in ("band", "first", "second", "block", "copies"))
    bands = work["bands"].combine_chunks().flatten().to_numpy().reshape(len(work), -1)
    wanted = (unit[:, None] == unit[None, :]) & ((first == second)[:, None] | (block[:, None] != block[None, :]))
    np.fill_diagonal(wanted, False)
    for earlier in range(band.max()):
        wanted &= (bands[:, earlier][:, None] != bands[:, earlier][None, :]) | (band <= earlier)[:, None]
    if not wanted.any():
        return None
    sets = _sets(work["text"].combine_chunks(), measure)
    sizes = np.array([len(values) for values in sets])
    common = _overlaps(np.concatenate(sets), np.repeat(np.arange(len(work)), sizes), len(work))
    linked = wanted & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3)
    label, before = np.arange(len(work)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label[None, :], len(work)).min(1))
    some = linked.any(1)
    links = linked @ copies
    return pa.table({"id": work["id"].filter(some), "root": work["id"].take(label[some]), "links": links[some].astype(np.int64)})


def _compare_all(measure: Measure, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the units of a partition that is sorted by unit, small ones together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.Table] = []
        for batch in batches:
            table = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
            unit = _units(table)
            begin = 0
            for end in (np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist():
                if end - begin >= TOGETHER:
                    yield from _batches(_compare(table.slice(begin, end - begin), unit[begin:end], measure, threshold))
                    begin = end
            rest = [table.slice(begin)]
        if rest and len(rest[0]):
            yield from _batches(_compare(rest[0], _units(rest[0]), measure, threshold))

    return run


def _units(table: pa.Table) -> np.ndarray:
    """A number for each row that rises where a new unit begins."""
    key = np.stack([table[c].to_numpy() for c in ("key", "first", "second")], 1)
    return np.concatenate([np.zeros(min(len(key), 1), np.int64), np.cumsum((key[1:] != key[:-1]).any(1))])


def _batches(found: pa.Table | None) -> list[pa.RecordBatch]:
    return found.to_batches() if found is not None else []


def shared_buckets(items: DataFrame) -> DataFrame:
    """(band, key, size, id, copies, bands): members of every bucket with two sets or more.

    Buckets of several bands with the same members are one bucket, that of the first band.
    """
    entries = items.select("id", F.posexplode("bands").alias("band", "key"))
    sizes = entries.groupBy("key").agg(
        F.min("band").alias("band"),
        F.count("*").alias("size"),
        F.min(F.xxhash64("id")).alias("least"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"),
    )
    sizes = sizes.where("size > 1").groupBy("size", "least", "members").agg(F.min(F.struct("band", "key")).alias("first"))
    kept = stored(sizes.select("first.band", "first.key", "size"), "buckets")
    return stored(entries.select("id", "key").join(kept, "key"), "members")


def link(items: DataFrame, fetch: Callable[[DataFrame], DataFrame], measure: Measure, threshold: float) -> DataFrame:
    """(id, links, component) of every set that resembles another one.

    ``items`` has ``id``, ``copies`` (rows that the set stands for) and ``bands``, one row per id;
    ``fetch`` takes a frame of ids and returns (id, text), and ``measure`` gives a text's values.
    Two sets are linked if they share a band and their Jaccard similarity reaches ``threshold``;
    ``links`` counts the copies of all linked sets.
    """
    members = shared_buckets(items)
    texts = fetch(members.select("id").distinct())
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = members.select("id", "band", "key", "block", other.alias("other")).select(
        "id", "band", "key", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    sets = items.join(texts, "id").select("id", "copies", "bands", "text")
    work = units.join(sets, "id").repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")
    kind = dict(items.dtypes)["id"]
    found = stored(work.mapInArrow(_compare_all(measure, threshold), f"id {kind}, root {kind}, links long"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
