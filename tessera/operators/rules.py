"""Business rules that do not depend on arrival order.

Self-joins of the row-at-a-time rules are rewritten as counts, so their cost is linear.
Interval rules work on a per-resource calendar: counts of starts and ends per (resource,
day) are aggregated first, so a resource with a huge share of the bookings contributes a
number of rows bounded by its calendar, never by its bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def opening_day_conflicts(conference: DataFrame, session: DataFrame, hosting: DataFrame) -> DataFrame:
    """Conferences linked to their own main venue with two or more sessions, one on the opening day."""
    at_home = conference.select("conference_id", "venue_id", "start_date").join(
        hosting.select("conference_id", "venue_id"), ["conference_id", "venue_id"], "left_semi"
    )
    counted = (
        session.select("conference_id", "session_date")
        .join(at_home.select("conference_id", "start_date"), "conference_id")
        .groupBy("conference_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.when(F.col("session_date") == F.col("start_date"), 1).otherwise(0)).cast("bigint").alias("opening_sessions"),
        )
    )
    return counted.filter((F.col("sessions") >= 2) & (F.col("opening_sessions") >= 1))


def oversized_teams(management: DataFrame, min_peers: int = 3) -> DataFrame:
    """Members of teams in which a member has at least ``min_peers`` co-organizers."""
    pairs = management.select("conference_id", "organizer_id").distinct()
    sizes = pairs.groupBy("conference_id").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") - 1 >= min_peers)
    return pairs.join(sizes, "conference_id").select("conference_id", "organizer_id", (F.col("size") - 1).alias("peers"))


def unadmitted_participants(participant: DataFrame, admission: DataFrame) -> DataFrame:
    """Participants that no admission row names."""
    named = admission.select("participant_id").distinct()
    return participant.select("participant_id").join(named, "participant_id", "left_anti")


def valid_intervals(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows whose closed interval is not inverted."""
    return df.filter(F.col(end) >= F.col(start))


def overlap_counts(df: DataFrame, key: str, resource: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """For each valid interval, how many other valid intervals of its resource it meets.

    b meets a when b.start <= a.end and b.end >= a.start.  Among valid intervals,
    #meeting = #(b.start <= a.end) - #(b.end < a.start) - 1 (a itself), and both counts are
    read off running totals over the resource's calendar.
    """
    v = valid_intervals(df, start, end).select(key, resource, start, end)
    starts = v.groupBy(resource, F.col(start).alias("day")).agg(F.count(F.lit(1)).alias("n_start"))
    ends = v.groupBy(resource, F.col(end).alias("day")).agg(F.count(F.lit(1)).alias("n_end"))
    probes = v.select(resource, F.col(end).alias("day")).union(v.select(resource, F.date_sub(F.col(start), 1).alias("day")))
    days = (
        starts.select(resource, "day", "n_start", F.lit(0).cast("bigint").alias("n_end"))
        .unionByName(ends.select(resource, "day", F.lit(0).cast("bigint").alias("n_start"), "n_end"))
        .unionByName(probes.distinct().select(resource, "day", F.lit(0).cast("bigint").alias("n_start"), F.lit(0).cast("bigint").alias("n_end")))
        .groupBy(resource, "day")
        .agg(F.sum("n_start").alias("n_start"), F.sum("n_end").alias("n_end"))
    )
    w = Window.partitionBy(resource).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        resource, "day", F.sum("n_start").over(w).alias("started"), F.sum("n_end").over(w).alias("ended")
    )
    s = running.select(resource, F.col("day").alias("_end_day"), "started")
    e = running.select(resource, F.date_add(F.col("day"), 1).alias("_start_day"), "ended")
    return (
        v.withColumn("_end_day", F.col(end))
        .withColumn("_start_day", F.col(start))
        .join(s, [resource, "_end_day"])
        .join(e, [resource, "_start_day"])
        .select(key, resource, (F.col("started") - F.col("ended") - 1).alias("clashes"))
    )


def booking_overlaps(conference: DataFrame, key: str = "conference_id", resource: str = "venue_id") -> DataFrame:
    """Bookings that meet at least one other booking of the same resource, with the count."""
    return overlap_counts(conference, key, resource).filter(F.col("clashes") > 0)


def overlap_pairs(
    df: DataFrame,
    key: str,
    resource: str,
    start: str = "start_date",
    end: str = "end_date",
    bucket_days: int = 7,
) -> DataFrame:
    """Pairs (a < b) of valid intervals of one resource that meet, with the shared days.

    An equi-join on (resource, calendar bucket) with the overlap as residual condition.  Each
    interval is listed in every bucket it touches; a pair is kept only in the bucket holding
    the later of the two starts, which both intervals contain, so it is produced once.
    """
    v = valid_intervals(df, start, end).select(key, resource, start, end)
    epoch = F.lit("1970-01-01").cast("date")
    b_first = F.floor(F.datediff(F.col(start), epoch) / bucket_days).cast("bigint")
    b_last = F.floor(F.datediff(F.col(end), epoch) / bucket_days).cast("bigint")
    bucketed = v.withColumn("bucket", F.explode(F.sequence(b_first, b_last)))
    a = bucketed.select(
        F.col(key).alias("a_key"), resource, "bucket", F.col(start).alias("a_start"), F.col(end).alias("a_end")
    )
    b = bucketed.select(
        F.col(key).alias("b_key"), resource, "bucket", F.col(start).alias("b_start"), F.col(end).alias("b_end")
    )
    later_start = F.greatest("a_start", "b_start")
    pairs = a.join(b, [resource, "bucket"]).filter(
        (F.col("a_key") < F.col("b_key"))
        & (F.col("a_start") <= F.col("b_end"))
        & (F.col("a_end") >= F.col("b_start"))
        & (F.floor(F.datediff(later_start, epoch) / bucket_days).cast("bigint") == F.col("bucket"))
    )
    return pairs.select(
        F.col("a_key").alias(key),
        F.col("b_key").alias("other_id"),
        resource,
        (F.datediff(F.least("a_end", "b_end"), later_start) + 1).cast("int").alias("overlap_days"),
    )


def _bucketed(df: DataFrame, start: str, end: str, bucket_days: int) -> DataFrame:
    epoch = F.lit("1970-01-01").cast("date")
    first = F.floor(F.datediff(F.col(start), epoch) / bucket_days).cast("bigint")
    last = F.floor(F.datediff(F.col(end), epoch) / bucket_days).cast("bigint")
    return df.withColumn("bucket", F.explode(F.sequence(first, last)))


def meets_any(
    left: DataFrame,
    right: DataFrame,
    key: str,
    resource: str,
    start: str = "start_date",
    end: str = "end_date",
    bucket_days: int = 7,
) -> DataFrame:
    """Keys of valid ``left`` intervals that meet a valid ``right`` interval of the same
    resource with a different key (a range semi join on calendar buckets)."""
    lv = _bucketed(valid_intervals(left, start, end).select(key, resource, start, end), start, end, bucket_days)
    rv = _bucketed(valid_intervals(right, start, end).select(key, resource, start, end), start, end, bucket_days).select(
        F.col(key).alias("_rk"), resource, "bucket", F.col(start).alias("_rs"), F.col(end).alias("_re")
    )
    cond = [
        lv[resource] == rv[resource],
        lv["bucket"] == rv["bucket"],
        lv[key] != rv["_rk"],
        lv[start] <= rv["_re"],
        lv[end] >= rv["_rs"],
    ]
    return lv.join(rv, cond, "left_semi").select(key).distinct()


def calendar_usage(df: DataFrame, resource: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Per resource: valid bookings, days covered by at least one, and days covered by two or more.

    A difference array over the calendar: +1 on each start day, -1 the day after each end;
    the running sum is the number of bookings covering each stretch of days.
    """
    v = valid_intervals(df, start, end)
    counts = v.groupBy(resource).agg(F.count(F.lit(1)).alias("conferences"))
    deltas = (
        v.select(resource, F.col(start).alias("day"), F.lit(1).alias("d"))
        .union(v.select(resource, F.date_add(F.col(end), 1).alias("day"), F.lit(-1).alias("d")))
        .groupBy(resource, "day")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.partitionBy(resource).orderBy("day")
    cover = deltas.select(
        resource,
        "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cover"),
        F.lead("day").over(w).alias("next_day"),
    )
    span = F.datediff(F.col("next_day"), F.col("day"))
    days = cover.filter(F.col("next_day").isNotNull()).groupBy(resource).agg(
        F.sum(F.when(F.col("cover") >= 1, span).otherwise(0)).cast("bigint").alias("booked_days"),
        F.sum(F.when(F.col("cover") >= 2, span).otherwise(0)).cast("bigint").alias("clash_days"),
    )
    return counts.join(days, resource, "left")


def roll_up_costs(conference: DataFrame, session: DataFrame, talks: DataFrame) -> DataFrame:
    """Each conference's cost plus the costs of its sessions' talks (NULL talk cost adds 0).

    Talk costs are summed per session before the join to sessions, so a crowded session is
    one row by the time it reaches the join.
    """
    per_session = talks.groupBy("session_id").agg(F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("s"))
    per_conf = (
        per_session.join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.sum("s").alias("talk_cost"))
    )
    return conference.select("conference_id", "cost").join(per_conf, "conference_id", "left").select(
        "conference_id",
        "cost",
        (F.col("cost") + F.coalesce(F.col("talk_cost"), F.lit(0))).cast("bigint").alias("new_cost"),
    )
