"""Links between bookings and the resource that hosts them, one after another.

A booking is linked when it starts after the latest linked end, which it then sets.  So a run of
bookings turns the latest end before it into the latest end after it, by a function that has at most
one step per start date.  Rows are range partitioned, so that a resource with most bookings spreads
over many tasks; each task describes its share by that function, the functions are chained, and then
all tasks decide their rows at once.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.admission import epoch_day
from tessera.session import checkpoint_dir

NEVER = -(1 << 31)


def end_after(limits: list[int], ends: list[int], before: int) -> int:
    """The latest end after a run of bookings, whose steps are ``limits`` (negative, ascending) and ``ends``."""
    at = bisect.bisect_left(limits, -before) - 1
    return before if at < 0 else ends[at]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of each resource's run in this partition, whose rows come latest first."""
    names = ["_place", "_part", "limits", "ends"]
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    current, limits, ends = None, [], []

    def described() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*current, limits, ends), types)], names)

    for batch in batches:
        for place, part, start, end in zip(*[batch[c].to_pylist() for c in ("_place", "_part", "_s", "_e")]):
            if (place, part) != current:
                if current:
                    yield described()
                current, limits, ends = (place, part), [], []
            after = end_after(limits, ends, end)
            while limits and -limits[-1] <= start:
                limits.pop()
                ends.pop()
            limits.append(-start)
            ends.append(after)
    if current:
        yield described()


def _chain(runs: pd.DataFrame) -> pd.DataFrame:
    """The latest end before each run of one resource."""
    runs = runs.sort_values("_part")
    latest, before = int(runs["_latest"].iloc[0]), []
    for limits, ends in zip(runs["limits"], runs["ends"]):
        before.append(latest)
        latest = int(end_after(list(limits), list(ends), latest))
    return pd.DataFrame({"_place": runs["_place"], "_part": runs["_part"], "_entered": before})


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, latest = None, NEVER
    for batch in batches:
        linked = []
        for place, before, start, end in zip(*[batch[c].to_pylist() for c in ("_place", "_latest", "_s", "_e")]):
            if place != current:
                current, latest = place, before
            linked.append(start > latest)
            if start > latest:
                latest = end
        yield pa.RecordBatch.from_arrays([batch["_seq"], batch["_place"], pa.array(linked)], ["_seq", "_place", "linked"])


def derive_hosting(
    batch: DataFrame,
    seq: str = "conference_id",
    resource: str = "venue_id",
    start: str = "start_date",
    end: str = "end_date",
    latest: DataFrame | None = None,
) -> DataFrame:
    """Link each row to its resource when it starts strictly after the latest linked end there.

    Rows arrive in ``seq`` order; unlinked rows do not move the latest end.  Rows without a resource
    or a date, and inverted intervals, are never linked.  ``latest`` (optional) has (resource,
    latest_end) from links stored earlier, one row per resource.  Returns (seq, resource, linked).
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    valid = F.coalesce((F.col(end) >= F.col(start)) & F.col(resource).isNotNull(), F.lit(False))
    others = batch.where(~valid).select(seq, resource, F.lit(False).alias("linked"))
    rows = batch.where(valid)
    known = F.lit(NEVER)
    if latest is not None:
        rows, known = rows.join(latest.select(resource, "latest_end"), resource, "left"), F.coalesce(epoch_day("latest_end"), known)
    rows = rows.select(
        F.col(seq).alias("_seq"), F.col(resource).cast("long").alias("_place"), epoch_day(start).alias("_s"), epoch_day(end).alias("_e"), known.alias("_latest")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "_place", "_seq").withColumn("_part", F.spark_partition_id()).checkpoint()
    # Only a partition's first and last resource can go on in another one, so these tables stay small.
    spread = rows.groupBy("_place").agg(F.min("_part").alias("a"), F.max("_part").alias("b"), F.first("_latest").alias("_latest")).where("a < b")
    spread = spread.select("_place", "_latest").checkpoint()
    shared = rows.drop("_latest").join(F.broadcast(spread.select("_place")), "_place", "left_semi")
    runs = shared.sortWithinPartitions("_place", F.desc("_seq")).select("_place", "_part", "_s", "_e")
    runs = runs.mapInArrow(_steps, "_place long, _part int, limits array<long>, ends array<long>").join(F.broadcast(spread), "_place")
    entered = runs.groupBy("_place").applyInPandas(_chain, "_place long, _part int, _entered long")
    rows = rows.join(F.broadcast(entered), ["_place", "_part"], "left").withColumn("_latest", F.coalesce("_entered", "_latest"))
    rows = rows.sortWithinPartitions("_place", "_seq").select("_seq", "_place", "_latest", "_s", "_e")
    kinds = batch.select(seq, resource).dtypes
    linked = rows.mapInArrow(_link, f"_seq {kinds[0][1]}, _place long, linked boolean")
    return linked.select(F.col("_seq").alias(seq), F.col("_place").cast(kinds[1][1]).alias(resource), "linked").unionByName(others)
