"""Changes to stored records: booking forms loaded, conferences re-dated, repeated participants merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import folded_text, text_length
from tessera.operators import admission, folds, hosting
from tessera.operators import ingest as G
from tessera.operators import keys as K
from tessera.plans._run import Run, tables
from tessera.sources import load_typed

FORM = {
    "form_id": T.LongType(), "sponsor": T.StringType(), "description": T.StringType(), "funder": T.StringType(), "cost": T.LongType(),
    "start_date": T.DateType(), "end_date": T.DateType(), "venue_id": T.LongType(),
}
# How people write numbers and dates in forms, and nothing that Spark's casts accept beyond that.
WRITTEN = {T.LongType: r"^[+-]?[0-9]+\z", T.DateType: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def load_booking_forms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type the text fields of booking forms; ``bad_fields`` names those that do not fit.

    Forms without bad fields are written as a typed table, the others go to the quarantine with
    their original text.
    """
    form = tables(spark, root, "booking_form")["booking_form"]
    run = Run(spark, "load_booking_forms", out)
    result = run.result(load_typed(form, FORM, WRITTEN))
    run.snapshot("booking_form", result.where("size(bad_fields) = 0").drop("bad_fields", "original"))
    bad = result.where("size(bad_fields) > 0").select("original.*", "bad_fields", F.lit("bad_type").alias(G.RULE))
    run.quarantine("booking_form", bad)
    return result.drop("original")


def book_conferences_from_forms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book conferences from forms in order of arrival, next to those already stored.

    Rules, first failure wins: ``bad_value`` (text that does not fit its type), ``not_null`` (all but
    the sponsor), ``max_length``, ``range`` (negative cost), ``invalid_interval``, ``foreign_key``
    (unknown venue), ``over_budget``, ``venue_taken``.  Accepted forms get conference ids after the
    highest stored one.  Writes the conferences and hosting links with the new ones, and the refused
    forms with their original text and rule.
    """
    t = tables(spark, root, "booking_form", "conference", "venue", "funder", "hosting")
    run = Run(spark, "book_conferences_from_forms", out)
    stored, texts = t["conference"], {"sponsor": 30, "funder": 30, "description": 100}
    forms = G.with_parent_flag(load_typed(t["booking_form"], FORM, WRITTEN), "venue_id", t["venue"], "venue_id", "_venue")
    judged = run.result(G.first_failing(forms, [
        ("bad_value", F.size("bad_fields") > 0),
        ("not_null", F.greatest(*[F.col(c).isNull() for c in FORM if c != "sponsor"])),
        ("max_length", F.greatest(*[F.coalesce(text_length(c) > limit, F.lit(False)) for c, limit in texts.items()])),
        ("range", F.col("cost") < 0),
        ("invalid_interval", F.col("end_date") < F.col("start_date")),
        ("foreign_key", ~F.col("_venue")),
    ]).drop("_venue", "bad_fields"), "judged")

    # Requests are told apart from stored bookings by ids beyond all of theirs.
    top = stored.agg(F.coalesce(F.max("conference_id"), F.lit(0))).first()[0]
    first = F.coalesce(judged.agg(F.min("form_id")).scalar(), F.lit(0))
    asked = judged.where(F.col(G.RULE).isNull()).withColumn("conference_id", F.col("form_id") - first + 1 + top)
    spent = stored.where("cost >= 0 AND funder IS NOT NULL").groupBy("funder").agg(F.sum("cost").alias("spent"))
    gated = admission.admit_requests(asked.drop(G.RULE), t["funder"], spent, stored)
    gated = gated.join(asked.select("conference_id", "form_id"), "conference_id").select("form_id", F.col(G.RULE).alias("_gate"))
    decided = run.result(judged.join(gated, "form_id", "left").withColumn(G.RULE, F.coalesce(G.RULE, "_gate")).drop("_gate"), "decided")

    new = run.result(K.assign_keys(decided.where(F.col(G.RULE).isNull()), ["form_id"], "conference_id", after=top), "booked")
    run.snapshot("conference", stored.unionByName(new.select(*[c for c in stored.columns if c in new.columns]), allowMissingColumns=True))
    ends = t["hosting"].join(stored.select("conference_id", "end_date"), "conference_id").groupBy("venue_id").agg(F.max("end_date").alias("latest_end"))
    links = hosting.derive_hosting(new, latest=ends).where("linked").select("conference_id", "venue_id")
    run.snapshot("hosting", t["hosting"].unionByName(links))
    run.quarantine("booking_form", decided.where(F.col(G.RULE).isNotNull()).select("original.*", G.RULE))
    ids = new.select("form_id", "conference_id")
    return run.result(decided.join(ids, "form_id", "left").select("form_id", F.col(G.RULE).isNull().alias("accepted"), G.RULE, "conference_id"))


def reschedule_conferences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply requests for new conference dates in order of arrival, unless the venue is taken then.

    Rules, first failure wins: ``not_null`` (a date), ``foreign_key`` (no such conference),
    ``invalid_interval``, ``venue_taken``.  Writes the conferences with their new dates, and the
    refused requests with their rule.
    """
    t = tables(spark, root, "booking_change", "conference")
    run = Run(spark, "reschedule_conferences", out)
    asked = G.with_parent_flag(t["booking_change"], "conference_id", t["conference"], "conference_id", "_known")
    judged = G.first_failing(asked, [
        ("not_null", F.col("start_date").isNull() | F.col("end_date").isNull()),
        ("foreign_key", ~F.col("_known")),
        ("invalid_interval", F.col("end_date") < F.col("start_date")),
    ]).drop("_known")
    valid, _ = G.split_by_rule(judged)
    free = folds.move_bookings(valid, t["conference"])
    rule = F.coalesce(G.RULE, F.when(~F.col("accepted"), F.lit("venue_taken")))
    decided = judged.join(free, "change_id", "left").withColumn(G.RULE, rule).withColumn("accepted", F.col(G.RULE).isNull())
    decided = run.result(decided)
    latest = decided.where("accepted").groupBy("conference_id").agg(F.max(F.struct("change_id", "start_date", "end_date")).alias("_new"))
    moved = t["conference"].join(latest, "conference_id", "left")
    dates = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in ("start_date", "end_date")}
    run.snapshot("conference", moved.select(*[dates[c].alias(c) if c in dates else F.col(c) for c in t["conference"].columns]))
    run.quarantine("booking_change", decided.where("not accepted").drop("accepted"))
    return decided.select("change_id", "accepted", G.RULE)


def merge_participant_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge participants registered more than once into the record with the lowest id.

    Two rows are one person when their texts agree apart from Unicode form, outer spaces and case,
    and their street number and birth date are equal.  Admissions and feedback move to the record
    that stays, which keeps its earliest admission to each session (a missing time counts as
    latest).  Writes the three tables after the merge.
    """
    t = tables(spark, root, "participant", "admission", "talk")
    run = Run(spark, "merge_participant_records", out)
    texts = [folded_text(c).alias(f"_{c}") for c in ("first_name", "last_name", "email", "title", "institution")]
    people = t["participant"].groupBy(*texts, "street_no", "birth_date").agg(F.array_sort(F.collect_set("participant_id")).alias("ids"))
    people = run.result(people.where("size(ids) > 1").select(F.col("ids")[0].alias("kept"), "ids"), "repeated")
    member = people.select("kept", F.explode("ids").alias("participant_id"))
    merged = member.where("participant_id <> kept")
    run.snapshot("participant", t["participant"].join(merged, "participant_id", "left_anti"))

    columns = t["admission"].columns
    theirs = t["admission"].join(member, "participant_id").withColumn("participant_id", F.col("kept")).select(columns)
    rest = [c for c in columns if c not in ("session_id", "participant_id", "admitted_at")]
    first, _ = G.keep_first(theirs, ["session_id", "participant_id"], ["admitted_at", *rest])
    others = t["admission"].join(member, "participant_id", "left_anti").select(columns)
    run.snapshot("admission", others.unionByName(first))

    entries = t["talk"].select("talk_id", F.explode("feedback").alias("entry")).select("talk_id", F.col("entry.participant_id").alias("participant_id"))
    entries = entries.join(member, "participant_id")
    renamed = entries.where("participant_id <> kept").groupBy("talk_id").agg(
        F.map_from_entries(F.collect_set(F.struct("participant_id", "kept"))).alias("_renamed")
    )
    new_id = lambda x: F.coalesce(F.try_element_at("_renamed", x["participant_id"]), x["participant_id"])
    rewritten = F.transform("feedback", lambda x: x.withField("participant_id", new_id(x)))
    talks = t["talk"].join(renamed, "talk_id", "left")
    feedback = F.when(F.col("_renamed").isNull(), F.col("feedback")).otherwise(rewritten).alias("feedback")
    run.snapshot("talk", talks.select(*[feedback if c == "feedback" else F.col(c) for c in t["talk"].columns]))

    sessions = theirs.select("participant_id", "session_id").distinct().groupBy("participant_id").agg(F.count("session_id").alias("sessions"))
    left = entries.groupBy(F.col("kept").alias("participant_id")).agg(F.count("*").alias("feedback"))
    summary = people.select(F.col("kept").alias("participant_id"), F.expr("slice(ids, 2, size(ids))").alias("merged_ids"))
    summary = summary.join(sessions, "participant_id", "left").join(left, "participant_id", "left")
    return run.result(summary.select("participant_id", "merged_ids", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sessions", "feedback")]))
