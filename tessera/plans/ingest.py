"""Guarded batch ingest jobs: every table's incoming rows are checked in a fixed rule order.

Each job writes the accepted rows as a new snapshot and the rejected rows, each with the
rule that rejected it, as a quarantine partitioned by rule; accepted plus rejected rows are
exactly the input rows.  The returned DataFrame is read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import flag_or_null, flag_yes, text_length
from tessera.operators import ingest as G
from tessera.operators import rules as T
from tessera.plans._run import Run, tables
from tessera.session import checkpoint_dir

ADMISSION_ORDER = ("admitted_at", "is_special", "is_keynote")


def judge_admissions(admission: DataFrame, session: DataFrame, participant: DataFrame) -> DataFrame:
    """Admission rows with ``rule``: not_null, then foreign_key; NULL when both pass."""
    a = G.with_parent_flag(admission, "session_id", session, "session_id", "_has_session")
    a = G.with_parent_flag(a, "participant_id", participant, "participant_id", "_has_participant")
    judged = G.first_failing(
        a,
        [
            ("not_null", F.col("is_special").isNull() | F.col("is_keynote").isNull()),
            ("foreign_key", ~F.col("_has_session") | ~F.col("_has_participant")),
        ],
    )
    return judged.select(*admission.columns, G.RULE)


def settle_admissions(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First arrival per (session, participant): smallest admitted_at, then the flags as text.

    An unknown arrival time sorts after every known one.
    """
    return G.keep_first(valid, ["session_id", "participant_id"], ADMISSION_ORDER)


def typed_admissions(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "session_id",
        "participant_id",
        flag_yes("is_special").alias("is_special"),
        flag_yes("is_keynote").alias("is_keynote"),
        "admitted_at",
    )


def ingest_admission_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admissions with their references checked, one per key, flags read as booleans."""
    t = tables(spark, root, "admission", "conf_session", "participant")
    checkpoint_dir(spark)
    judged = judge_admissions(t["admission"], t["conf_session"], t["participant"]).checkpoint()
    valid, failed = G.split_by_rule(judged)
    accepted, repeats = settle_admissions(valid)
    run = Run(spark, "ingest_admission_batch", out)
    run.quarantine("admission", failed.unionByName(repeats.withColumn(G.RULE, F.lit("primary_key"))))
    return spark.read.parquet(run.snapshot("admission", typed_admissions(accepted)))


def ingest_talk_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Talks checked for abstract and references; each accepted talk's cost rolls up to its conference."""
    t = tables(spark, root, "talk", "conf_session", "conference")
    sessions = G.with_parent_flag(
        t["conf_session"].select("session_id", "conference_id"), "conference_id", t["conference"], "conference_id", "_conf"
    )
    # A session is usable when it names a conference; a repeated session id is usable when any copy is.
    usable = sessions.groupBy("session_id").agg(F.max("_conf").alias("_usable"))
    talks = t["talk"].join(usable, "session_id", "left")
    judged = G.first_failing(
        talks,
        [
            ("not_null", F.col("abstract").isNull()),
            ("max_length", text_length("abstract") > 100),
            ("foreign_key", ~F.coalesce(F.col("_usable"), F.lit(False))),
        ],
    ).select(*t["talk"].columns, G.RULE)
    accepted, failed = G.split_by_rule(judged)
    run = Run(spark, "ingest_talk_batch", out)
    run.quarantine("talk", failed)
    stored = run.spark.read.parquet(run.snapshot("talk", accepted))
    per_session = stored.groupBy("session_id").agg(
        F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("s"), F.count(F.lit(1)).alias("n")
    )
    named = sessions.filter("_conf").select("session_id", "conference_id").distinct()
    per_conf = (
        per_session.join(named, "session_id")
        .groupBy("conference_id")
        .agg(F.sum("s").alias("talk_cost"), F.sum("n").alias("accepted_talks"))
    )
    rolled = t["conference"].select("conference_id", "cost").join(per_conf, "conference_id", "left").select(
        "conference_id",
        "cost",
        F.coalesce(F.col("talk_cost"), F.lit(0)).cast("bigint").alias("talk_cost"),
        (F.col("cost") + F.coalesce(F.col("talk_cost"), F.lit(0))).cast("bigint").alias("new_cost"),
        F.coalesce(F.col("accepted_talks"), F.lit(0)).cast("bigint").alias("accepted_talks"),
    )
    result = run.result(rolled)
    updated = t["conference"].join(result.select("conference_id", "new_cost"), "conference_id", "left")
    run.snapshot("conference", updated.withColumn("cost", F.col("new_cost")).drop("new_cost"))
    return result


def ingest_session_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions with start times typed as HH:mm:ss and both references checked."""
    t = tables(spark, root, "conf_session", "conference", "coordinator")
    s = G.with_parent_flag(t["conf_session"], "conference_id", t["conference"], "conference_id", "_conf")
    s = G.with_parent_flag(s, "coordinator_id", t["coordinator"], "coordinator_id", "_coord")
    s = s.withColumn("_time", G.typed_time("start_time"))
    judged = G.first_failing(
        s,
        [
            ("not_null", F.col("start_time").isNull()),
            ("bad_time", F.col("_time").isNull()),
            ("foreign_key", ~F.col("_conf") | ~F.col("_coord")),
        ],
    )
    run = Run(spark, "ingest_session_batch", out)
    result = run.result(
        judged.select(
            "session_id",
            F.col("_time").alias("start_time"),
            F.col(G.RULE).isNull().alias("accepted"),
            G.RULE,
        )
    )
    raw = judged.select(*t["conf_session"].columns, "_time", G.RULE)
    accepted, failed = G.split_by_rule(raw)
    run.snapshot("conf_session", accepted.withColumn("start_time", F.col("_time")).drop("_time"))
    run.quarantine("conf_session", failed.drop("_time"))
    return result


def _ingest_pairs(spark: SparkSession, root: str, table: str, parents: dict[str, str], job: str, out: str | None):
    """Link rows with both references checked and repeated pairs rejected after the first."""
    t = tables(spark, root, table, *parents.values())
    rows = t[table]
    flags = []
    for column, parent in parents.items():
        flag = f"_has_{parent}"
        rows = G.with_parent_flag(rows, column, t[parent], column, flag)
        flags.append(~F.col(flag))
    missing = flags[0]
    for f in flags[1:]:
        missing = missing | f
    judged = G.first_failing(rows, [("foreign_key", missing)]).select(*t[table].columns, G.RULE)
    valid, failed = G.split_by_rule(judged)
    accepted, repeats = G.keep_first(valid, list(parents), [])
    repeats = repeats.withColumn(G.RULE, F.lit("primary_key"))
    run = Run(spark, job, out)
    run.quarantine(table, failed.unionByName(repeats))
    stored = run.spark.read.parquet(run.snapshot(table, accepted))
    return run, t, stored


def ingest_management_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Organizer-conference pairs checked and made unique, with each team's size; oversized teams are reported."""
    run, _, stored = _ingest_pairs(
        spark, root, "management", {"conference_id": "conference", "organizer_id": "organizer"}, "ingest_management_batch", out
    )
    sizes = stored.groupBy("conference_id").agg(F.count(F.lit(1)).alias("team_size"))
    result = run.result(stored.join(sizes, "conference_id").select("conference_id", "organizer_id", "team_size"))
    run.snapshot("oversized_teams", T.oversized_teams(stored))
    return result


def ingest_hosting_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Venue-conference links checked and made unique, marked where the venue is the conference's own."""
    run, t, stored = _ingest_pairs(
        spark, root, "hosting", {"conference_id": "conference", "venue_id": "venue"}, "ingest_hosting_batch", out
    )
    own = t["conference"].select("conference_id", F.col("venue_id").alias("_own")).distinct()
    linked = stored.join(own, "conference_id", "left").groupBy("conference_id", "venue_id").agg(
        F.coalesce(F.max(F.col("_own") == F.col("venue_id")), F.lit(False)).alias("main")
    )
    return run.result(linked)


def ingest_extra_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extras with description and session checked; flags stored as booleans."""
    t = tables(spark, root, "extra", "conf_session")
    e = G.with_parent_flag(t["extra"], "session_id", t["conf_session"], "session_id", "_has_session")
    judged = G.first_failing(
        e,
        [
            ("not_null", F.col("description").isNull()),
            ("max_length", text_length("description") > 30),
            ("foreign_key", ~F.col("_has_session")),
        ],
    ).select(*t["extra"].columns, G.RULE)
    accepted, failed = G.split_by_rule(judged)
    run = Run(spark, "ingest_extra_batch", out)
    run.quarantine("extra", failed)
    typed = accepted.select(
        "extra_id",
        flag_or_null("is_social").alias("is_social"),
        flag_or_null("is_break").alias("is_break"),
        "session_id",
        "description",
        "extra_cost",
    )
    stored = run.spark.read.parquet(run.snapshot("extra", typed))
    return stored.select("extra_id", "is_social", "is_break", "session_id", "extra_cost")
