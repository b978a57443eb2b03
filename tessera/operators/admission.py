"""Requests admitted one after another, while money and dates last.

A request is refused when its payer has too little money left after the requests admitted before it,
or when its dates meet those of one admitted before it at the same place.  Refused requests spend no
money and hold no dates, so each decision depends on earlier ones, of the same payer and of the same
place.

Up to ``WALK_ROWS`` requests are walked in order by one task.  More are settled in passes, each of
which spreads over the cluster even if one payer or place has most requests:

* the money is surely there if it would be even after admitting all undecided requests before;
* it is surely not there if what is left now, which only shrinks, is too little;
* the dates are surely free if the request came first on each of its days.

Requests that pass both are admitted, and those that meet them drop out.  The first undecided request
is always settled, and usually most are.  When all admitted requests are known, a running total of
their costs gives the reason of every refusal.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.prefix import prefix_by_key
from tessera.operators.rules import meets_any
from tessera.session import checkpoint_dir

WALK_ROWS = 200_000


def epoch_day(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def _walk(rows: DataFrame) -> DataFrame:
    """Decide the rows in the order of ``_seq`` and ``_no``, one by one: (_no, _won, _over, _before)."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent: dict = {}
        booked: dict = {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                before = spent.get(row["_payer"], 0)
                over = row["_left"] is not None and row["_cost"] > row["_left"] - before
                starts, ends = booked.setdefault(row["_place"], ([], [])) if row["_place"] is not None else ([], [])
                at = bisect.bisect_right(starts, row["_e"]) if starts else 0
                won = not over and not row["_barred"] and not (at and ends[at - 1] >= row["_s"])
                if won and row["_payer"] is not None:
                    spent[row["_payer"]] = before + row["_cost"]
                if won and row["_place"] is not None:
                    starts.insert(at, row["_s"])
                    ends.insert(at, row["_e"])
                out.append((row["_no"], won, over, before))
            types = {"_no": pa.int64(), "_won": pa.bool_(), "_over": pa.bool_(), "_before": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.values())], list(types))

    ordered = rows.repartition(1).sortWithinPartitions("_seq", "_no")
    return ordered.mapInArrow(walk, "_no long, _won boolean, _over boolean, _before long")


def _pass(live: DataFrame) -> DataFrame:
    """Settle what one look at all rows can settle; ``_won`` rows stay while undecided ones come before them."""
    ran = prefix_by_key(live, "_payer", ["_no"], "_cost", "sum", "_before").withColumn("_before", F.coalesce("_before", F.lit(0)))
    undecided = F.when(~F.col("_won"), F.struct("_no", "_before"))
    payers = ran.where("_left IS NOT NULL").groupBy("_payer").agg(F.min(undecided).alias("_next"), F.sum("_cost").alias("_total"))
    ran = ran.join(payers, "_payer", "left")
    enough = F.coalesce(F.col("_total") <= F.col("_left"), F.lit(True))
    ran = ran.withColumn("_left", F.when(~enough, F.col("_left") - F.col("_next._before")))
    ran = ran.withColumn("_before", F.col("_before") - F.col("_next._before"))
    ran = ran.where(F.when(F.col("_won"), F.col("_no") > F.col("_next._no")).otherwise(F.coalesce(F.col("_cost") <= F.col("_left"), F.lit(True))))
    ran = ran.where("NOT (_won AND _left IS NULL)").drop("_next", "_total").checkpoint()

    days = ran.where("NOT _won AND _place IS NOT NULL").select("_no", "_place", F.explode(F.sequence("_s", "_e")).alias("_day"))
    first = days.groupBy("_place", "_day").agg(F.min("_no").alias("_first"))
    met = days.join(first, ["_place", "_day"]).where("_no <> _first").select("_no", "_first").distinct().checkpoint()
    affordable = F.col("_left").isNull() | (F.col("_before") + F.col("_cost") <= F.col("_left"))
    admitted = ran.where(~F.col("_won") & affordable).join(met, "_no", "left_anti").select("_no").checkpoint()
    taken = met.join(admitted.withColumnRenamed("_no", "_first"), "_first", "left_semi").select("_no").distinct()
    marked = ran.drop("_before").join(taken, "_no", "left_anti").join(admitted.withColumn("_new", F.lit(True)), "_no", "left")
    return marked.withColumn("_won", F.col("_won") | F.coalesce("_new", F.lit(False))).checkpoint()


def _settle(rows: DataFrame) -> DataFrame:
    """Decide any number of rows in passes: (_no, _won, _over, _before).  ``_no`` must follow the order."""
    live = rows.where("NOT _barred").withColumn("_won", F.lit(False))
    won = rows.select("_no").limit(0)
    while live.count() > WALK_ROWS:
        settled = _pass(live)
        won = won.union(settled.where("_new").select("_no"))
        live = settled.drop("_new")
    won = won.union(_walk(live.drop("_won")).where("_won").select("_no")).distinct()
    ran = rows.join(won.withColumn("_won", F.lit(True)), "_no", "left").withColumn("_won", F.coalesce("_won", F.lit(False)))
    ran = prefix_by_key(ran.withColumn("_spent", F.when(F.col("_won"), F.col("_cost"))), "_payer", ["_no"], "_spent", "sum", "_before")
    before = F.when(F.col("_payer").isNull(), 0).otherwise(F.coalesce("_before", F.lit(0)))
    over = F.coalesce(F.col("_cost") > F.col("_left") - before, F.lit(False))
    return ran.select("_no", "_won", over.alias("_over"), before.cast("long").alias("_before"))


def _admit(requests: DataFrame, seq: str) -> DataFrame:
    """(seq, accepted, over_budget, before) for rows with ``seq``, payer, cost, money left, place and days."""
    checkpoint_dir(requests.sparkSession)
    rows = requests.withColumnRenamed(seq, "_seq").withColumn("_no", F.monotonically_increasing_id()).checkpoint()
    if rows.count() <= WALK_ROWS:
        decided = _walk(rows)
    else:
        one = rows.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1).cast("long"))
        rows = prefix_by_key(one, "_all", ["_seq", "_no"], "_one", "sum", "_earlier").drop("_all", "_one", "_no")
        rows = rows.withColumn("_no", F.coalesce("_earlier", F.lit(0).cast("long"))).drop("_earlier")
        decided = _settle(rows)
    return rows.select("_no", F.col("_seq").alias(seq)).join(decided, "_no").select(
        seq, F.col("_won").alias("accepted"), F.col("_over").alias("over_budget"), F.col("_before").alias("before")
    )


def _with_budget(rows: DataFrame, budgets: DataFrame, spent: DataFrame | None, funder: str, cost: str) -> DataFrame:
    """Add ``_payer``, ``_cost`` and ``_left``, the budget less what stored rows spent."""
    rows = rows.join(budgets.select(F.col("funder").alias(funder), F.col("budget").alias("_budget")), funder, "left")
    left = F.col("_budget")
    if spent is not None:
        rows = rows.join(spent.select(F.col("funder").alias(funder), F.col("spent").alias("_stored")), funder, "left")
        left = left - F.coalesce("_stored", F.lit(0))
    return rows.select("*", F.col(funder).alias("_payer"), F.col(cost).cast("long").alias("_cost"), left.cast("long").alias("_left"))


def admit_within_budget(
    candidates: DataFrame, budgets: DataFrame, seq: str = "conference_id", funder: str = "funder", cost: str = "cost"
) -> DataFrame:
    """Accept rows in ``seq`` order while the funder's budget covers their cost.

    ``budgets`` has (funder, budget), one row per funder.  Meeting the budget exactly passes, and an
    unknown or NULL funder or a NULL budget always passes.  Costs must be non-negative and not NULL.
    Returns (seq, accepted, spent_before); ``spent_before`` is 0 for a NULL funder.
    """
    rows = _with_budget(candidates.select(seq, funder, cost), budgets, None, funder, cost)
    nowhere = [F.lit(None).cast(kind).alias(name) for name, kind in (("_place", "long"), ("_s", "int"), ("_e", "int"))]
    decided = _admit(rows.select(seq, "_payer", "_cost", "_left", *nowhere, F.lit(False).alias("_barred")), seq)
    return decided.select(seq, "accepted", F.col("before").alias("spent_before"))


def _dated(batch: DataFrame, seq: str, resource: str, start: str, end: str, stored: DataFrame | None) -> DataFrame:
    """Add ``_place``, ``_s``, ``_e`` and ``_barred``: whether the dates meet those of a stored row."""
    rows = batch.select("*", F.col(resource).alias("_place"), epoch_day(start).alias("_s"), epoch_day(end).alias("_e"))
    if stored is None:
        return rows.withColumn("_barred", F.lit(False))
    taken = meets_any(batch.select(seq, resource, start, end), stored, seq, resource, start, end)
    return rows.join(taken.select(seq, F.lit(True).alias("_barred")), seq, "left").withColumn("_barred", F.coalesce("_barred", F.lit(False)))


def admit_bookings(
    batch: DataFrame,
    seq: str = "conference_id",
    resource: str = "venue_id",
    start: str = "start_date",
    end: str = "end_date",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Accept bookings in ``seq`` order unless they meet a booking already accepted for the resource.

    Inverted intervals and those without a date are rejected as ``invalid_interval``; the rest as
    ``venue_taken`` when they meet an accepted booking (closed intervals: sharing a day is a clash).
    ``stored`` (optional) holds bookings accepted earlier; a batch row meeting one is rejected,
    except its own stored version (same ``seq``).  Bookings of no resource meet no other.  Returns
    (seq, accepted, rule).
    """
    valid = F.coalesce(F.col(end) >= F.col(start), F.lit(False))
    invalid = batch.where(~valid).select(seq, F.lit(False).alias("accepted"), F.lit("invalid_interval").alias("rule"))
    dated = _dated(batch.where(valid).select(seq, resource, start, end), seq, resource, start, end, stored)
    free = [F.lit(None).cast("string").alias("_payer"), F.lit(0).cast("long").alias("_cost"), F.lit(None).cast("long").alias("_left")]
    decided = _admit(dated.select(seq, *free, "_place", "_s", "_e", "_barred"), seq)
    return decided.select(seq, "accepted", F.when(~F.col("accepted"), "venue_taken").alias("rule")).unionByName(invalid)


def admit_requests(batch: DataFrame, budgets: DataFrame, spent: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Decide conference requests by budget and dates together: (conference_id, accepted, rule).

    The rules are those of :func:`admit_within_budget` and :func:`admit_bookings`, with
    ``over_budget`` before ``venue_taken``; a request refused by either spends nothing and holds no
    dates.  Deciding a batch in parts, each with what the earlier ones accepted as ``spent`` and
    ``stored``, gives the same decisions.
    """
    rows = batch.select("conference_id", "funder", "cost", "venue_id", "start_date", "end_date")
    rows = _with_budget(rows, budgets, spent, "funder", "cost")
    rows = _dated(rows, "conference_id", "venue_id", "start_date", "end_date", stored)
    decided = _admit(rows.select("conference_id", "_payer", "_cost", "_left", "_place", "_s", "_e", "_barred"), "conference_id")
    rule = F.when(F.col("over_budget"), "over_budget").when(~F.col("accepted"), "venue_taken")
    return decided.select("conference_id", "accepted", rule.alias("rule"))
