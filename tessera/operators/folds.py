"""Order-dependent calendar rules, computed as one streaming fold per key.

Whether a row is accepted depends on which earlier rows of the same key were accepted, so a
window (which would also count rejected rows) cannot express these rules.  The rows are hash
partitioned by key and sorted by (key, seq); ``mapInPandas`` then walks each partition once
in that order, keeping only a small state per key:

* changes of dates: how many bookings hold each calendar day, and the dates moved so far;
* free dates: the free stretches ahead, of which only longer and longer ones matter.

No key's rows are ever gathered into memory at once; Arrow batches stream through the fold.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.admission import epoch_day


def _fold_layout(df: DataFrame, key, seq: str) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).sortWithinPartitions(*keys, seq)


# Days from 0001-01-01 to 1970-01-01, and from there to the end of 9999.
_FIRST_DAY, _LAST_DAY = 719162, 2932896


def move_bookings(
    requests: DataFrame, stored: DataFrame, seq: str = "change_id", key: str = "conference_id", resource: str = "venue_id"
) -> DataFrame:
    """Decide requests for new dates of stored bookings in ``seq`` order; returns (seq, accepted).

    ``requests`` has ``seq``, ``key``, start_date and end_date, and each names a row of ``stored``
    and has its dates in order.  A request is refused when its closed interval shares a day with
    the current dates of another booking of the same resource.  Current dates are those of the
    latest accepted request, else the stored ones; inverted stored dates hold no day.  A booking
    without a resource meets no other.

    The stored bookings reach the fold as one row per resource and day on which their number
    changes, so a crowded resource costs no more than its calendar.
    """
    days = stored.where(F.col(resource).isNotNull()).select(key, resource, epoch_day("start_date").alias("_os"), epoch_day("end_date").alias("_oe"))
    held = days.where("_oe >= _os")
    changes = held.select(resource, F.col("_os").alias("_s"), F.lit(1).alias("_n")).unionAll(
        held.select(resource, F.col("_oe") + 1, F.lit(-1))
    )
    changes = changes.groupBy(resource, "_s").agg(F.sum("_n").alias("_n")).select(
        resource, F.lit(0).alias("_asked"), F.col("_s").cast("bigint").alias(seq), F.lit(0).cast("bigint").alias(key),
        "_s", F.lit(0).alias("_e"), F.lit(0).alias("_os"), F.lit(0).alias("_oe"), "_n",
    )
    wanted = requests.select(seq, key, epoch_day("start_date").alias("_s"), epoch_day("end_date").alias("_e")).join(days, key)
    wanted = wanted.select(resource, F.lit(1).alias("_asked"), seq, key, "_s", "_e", "_os", "_oe", F.lit(0).cast("bigint").alias("_n"))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders = np.zeros(_FIRST_DAY + _LAST_DAY + 2, np.int32)
        current, since, count, low, high = object(), 0, 0, 0, 0
        moved: dict[int, tuple[int, int]] = {}
        for pdf in batches:
            seqs, accepted = [], []
            for row in pdf.itertuples(index=False, name=None):
                venue, asked, number, booking, s, e, old_s, old_e, n = row
                s, e = s + _FIRST_DAY, e + _FIRST_DAY + 1
                if venue != current:
                    holders[low:high] = 0
                    current, since, count, low, high, moved = venue, s, 0, s, s, {}
                if not asked:
                    holders[since:s] = count
                    since, count, high = s, count + n, s
                    continue
                own = slice(*moved.get(booking, (old_s + _FIRST_DAY, old_e + _FIRST_DAY + 1)))
                holders[own] -= 1
                free = not holders[s:e].any()
                if free:
                    own = slice(s, e)
                    moved[booking] = (s, e)
                    low, high = min(low, s), max(high, e)
                holders[own] += 1
                seqs.append(number)
                accepted.append(free)
            yield pd.DataFrame({seq: pd.Series(seqs, dtype="int64"), "accepted": pd.Series(accepted, dtype="bool")})

    rows = changes.unionByName(wanted).repartition(resource).sortWithinPartitions(resource, "_asked", seq)
    free = requests.join(stored.where(F.col(resource).isNull()).select(key), key, "left_semi").select(seq, F.lit(True).alias("accepted"))
    return rows.mapInPandas(fold, f"{seq} bigint, accepted boolean").unionByName(free)


def next_free_dates(refused: DataFrame, admitted: DataFrame, key: str = "conference_id", resource: str = "venue_id") -> DataFrame:
    """(key, resource, free_start, free_end): the first free dates for each refused booking.

    Both frames have ``key``, ``resource``, start_date and end_date.  ``admitted`` bookings of a
    resource share no day, and each refused one meets an admitted one, so its first free dates
    begin right after an admitted booking ends: at the first stretch from there on that is long
    enough.  The fold walks each resource's calendar backwards.
    """
    following = F.lead("start_date").over(Window.partitionBy(resource).orderBy("start_date"))
    room = F.coalesce(F.datediff(following, "end_date") - 1, F.lit(2 * _LAST_DAY))
    gaps = admitted.select(resource, F.lit(None).cast("bigint").alias(key), (epoch_day("end_date") + 1).alias("_s"), room.alias("_n"))
    wanted = refused.select(resource, key, epoch_day("start_date").alias("_s"), (F.datediff("end_date", "start_date") + 1).alias("_n"))
    rows = gaps.where("_n > 0").unionByName(wanted).select(
        resource, F.col(key).isNull().alias("_gap"), F.coalesce(key, F.lit(0)).alias(key), "_s", "_n", (-F.col("_s")).alias("_back")
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Free stretches ahead, nearest last; a stretch hides the shorter ones behind it.
        current, lengths, starts = object(), [], []
        for pdf in batches:
            out = []
            for venue, gap, booking, s, n, _ in pdf.itertuples(index=False, name=None):
                if venue != current:
                    current, lengths, starts = venue, [], []
                if gap:
                    while lengths and -lengths[-1] <= n:
                        lengths.pop()
                        starts.pop()
                    lengths.append(-n)
                    starts.append(s)
                else:
                    out.append((booking, venue, starts[bisect.bisect_right(lengths, -n) - 1], n))
            yield pd.DataFrame(out, columns=[key, resource, "_s", "_n"]).astype("int64")

    found = _fold_layout(rows, resource, "_back").mapInPandas(fold, f"{key} bigint, {resource} bigint, _s bigint, _n bigint")
    start = F.date_add(F.lit("1970-01-01").cast("date"), F.col("_s").cast("int"))
    return found.select(key, resource, start.alias("free_start"), F.date_add(start, (F.col("_n") - 1).cast("int")).alias("free_end"))
