"""Reports for planning: money and room that are left, free dates, and the printed programme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import admission, folds
from tessera.operators.ingest import typed_time
from tessera.plans._run import Run, tables


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,0)"))


def conference_budget_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Per funder, budget year and month: committed conference cost and what the budgets leave.

    ``headroom`` is what remains of the year's budget after the month, ``approvable`` the highest
    cost that the funder's total budget still admits.  Negative and NULL costs do not count.
    """
    t = tables(spark, root, "funder_budget", "funder", "conference")
    costs = t["conference"].where("cost >= 0 and funder is not null").groupBy(
        "funder", F.year("start_date").alias("budget_year"), F.month("start_date").alias("month")
    ).agg(_exact_sum("cost").alias("committed"))
    months = t["funder_budget"].groupBy("funder", "budget_year").agg(_exact_sum("amount").alias("year_budget"))
    months = months.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    spent = costs.groupBy("funder").agg(F.sum("committed").alias("spent"))
    total = t["funder"].select("funder", "budget").join(spent, "funder", "left").select(
        "funder", (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("approvable")
    )
    rows = months.join(costs, ["funder", "budget_year", "month"], "left").join(total, "funder", "left")
    rows = rows.withColumn("committed", F.coalesce("committed", F.lit(0)))
    so_far = F.sum("committed").over(Window.partitionBy("funder", "budget_year").orderBy("month"))
    figures = {"year_budget": F.col("year_budget"), "committed": F.col("committed"), "headroom": F.col("year_budget") - so_far, "approvable": F.col("approvable")}
    return rows.select("funder", F.col("budget_year").cast("int"), "month", *[c.cast("bigint").alias(n) for n, c in figures.items()])


def session_capacity_check(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that admit more distinct participants than their conference's main venue holds."""
    t = tables(spark, root, "conf_session", "conference", "admission", "venue_capacity")
    admitted = t["admission"].select("session_id", "participant_id").distinct().groupBy("session_id").agg(F.count("participant_id").alias("participants"))
    places = t["conference"].select("conference_id", "venue_id").join(t["venue_capacity"].select("venue_id", "capacity"), "venue_id")
    sessions = t["conf_session"].select("session_id", "conference_id").join(places, "conference_id").join(admitted, "session_id")
    return sessions.where("participants > capacity").select(
        "session_id", "conference_id", "venue_id", F.col("capacity").cast("int"), "participants", (F.col("participants") - F.col("capacity")).alias("excess")
    )


def _texts_by_session(df: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """(session_id, name): the texts of each session in the order of their keys, NULLs kept."""
    ordered = F.array_sort(F.collect_list(F.struct(key, text)))
    return df.groupBy("session_id").agg(F.transform(ordered, lambda x: x[text]).alias(name))


def conference_programme(spark: SparkSession, root: str) -> DataFrame:
    """The programme of every conference: one row per session with its place, chair, talks and extras.

    Sessions are numbered by date, then start time (unreadable ones last), then id.
    """
    t = tables(spark, root, "conference", "venue", "conf_session", "coordinator", "talk", "extra")
    session = t["conf_session"].select("session_id", "conference_id", "coordinator_id", "session_date", typed_time("start_time").alias("start_time"))
    place = t["conference"].select("conference_id", "venue_id").join(t["venue"].select("venue_id", "street", "street_no", "city"), "venue_id", "left")
    chair = t["coordinator"].select("coordinator_id", F.col("first_name").alias("chair_first_name"), F.col("last_name").alias("chair_last_name"))
    order = Window.partitionBy("conference_id").orderBy("session_date", F.col("start_time").asc_nulls_last(), "session_id")
    numbered = session.join(place, "conference_id").withColumn("position", F.row_number().over(order))
    full = (
        numbered.join(chair, "coordinator_id", "left")
        .join(_texts_by_session(t["talk"], "talk_id", "abstract", "talks"), "session_id", "left")
        .join(_texts_by_session(t["extra"], "extra_id", "description", "extras"), "session_id", "left")
    )
    none = F.array().cast("array<string>")
    return full.select(
        "conference_id", "position", "session_id", "session_date", "start_time", "street", "street_no", "city",
        "chair_first_name", "chair_last_name", F.coalesce("talks", none).alias("talks"), F.coalesce("extras", none).alias("extras"),
    )


def suggest_free_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each booking refused because its venue is taken, the next dates that are free for as long."""
    booked = tables(spark, root, "conference")["conference"].select("conference_id", "venue_id", "start_date", "end_date")
    run = Run(spark, "suggest_free_dates", out)
    decided = run.result(admission.admit_bookings(booked).join(booked, "conference_id"), "decided")
    return folds.next_free_dates(decided.where("rule = 'venue_taken'"), decided.where("accepted"))


def forecast_attendance(spark: SparkSession, root: str, since: str = "2026-01-01") -> DataFrame:
    """Expected participants of each conference that starts on or after ``since``, learned from earlier ones.

    The forecast is the median attendance of earlier conferences with as many sessions.  If there were
    fewer than ten, it is the number of sessions times the median attendance per session.  Medians are
    little moved by a few huge conferences.  No admission to a forecast conference is looked at.
    """
    t = tables(spark, root, "conference", "conf_session", "admission")
    sessions = t["conf_session"].select("session_id", "conference_id")
    sizes = sessions.groupBy("conference_id").agg(F.count("*").alias("sessions"))
    conferences = t["conference"].select("conference_id", "start_date").join(sizes, "conference_id", "left").fillna(0, ["sessions"])
    start = F.lit(since).cast("date")
    earlier = conferences.where(F.col("start_date") < start)
    attended = t["admission"].select("session_id", "participant_id").join(sessions.join(earlier, "conference_id", "left_semi"), "session_id")
    attended = attended.select("conference_id", "participant_id").distinct().groupBy("conference_id").agg(F.count("participant_id").alias("attendance"))
    known = earlier.where("sessions > 0").join(attended, "conference_id", "left").fillna(0, ["attendance"])
    alike = known.groupBy("sessions").agg(F.percentile_approx("attendance", 0.5).alias("_typical"), F.count("*").alias("_n")).where("_n >= 10")
    rate = known.agg(F.percentile_approx(F.col("attendance") / F.col("sessions"), 0.5)).scalar()
    expected = F.coalesce("_typical", F.col("sessions") * F.coalesce(rate, F.lit(0.0)))
    coming = conferences.where(F.col("start_date") >= start).join(alike, "sessions", "left")
    return coming.select("conference_id", expected.cast("double").alias("expected_participants"))
