"""Attendance, cost and staffing reports.

Every per-conference report starts from the conference table and left joins aggregates, so
conferences without activity get zeros.  Admissions are reduced before they meet sessions
wherever the report allows (rows per session, distinct pairs), and distinct counts are left
to Spark's two-phase distinct aggregation, which shuffles on (group, value) and therefore
spreads even a conference holding a large share of the admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import completed_years, flag_yes

# Rows that one task aggregates at a time.
TASK_ROWS = 500_000


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _zero_fill(base: DataFrame, agg: DataFrame, key: str, cols) -> DataFrame:
    out = base.join(agg, key, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), _zero()).cast("bigint"))
    return out


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` many, dealt by ``keys`` to tasks of about ``TASK_ROWS`` rows.

    An aggregation that groups by ``keys`` and more columns runs in these tasks without another
    shuffle, so its hash tables stay small however large the tables are.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-size // TASK_ROWS)), *keys)


def admissions_by_conference(session: DataFrame, admission: DataFrame, cols=("participant_id",)) -> DataFrame:
    """Admissions whose session exists, tagged with that session's conference."""
    return admission.select("session_id", *cols).join(session.select("session_id", "conference_id"), "session_id")


def distinct_participants(conference: DataFrame, session: DataFrame, admission: DataFrame) -> DataFrame:
    """Distinct participant ids admitted to any session of each conference; 0 if none."""
    agg = (
        admissions_by_conference(session, admission)
        .groupBy("conference_id")
        .agg(F.count_distinct("participant_id").alias("participants"))
    )
    return _zero_fill(conference.select("conference_id"), agg, "conference_id", ["participants"])


def conference_team_sizes(conference: DataFrame, management: DataFrame) -> DataFrame:
    """Distinct organizers managing each conference; 0 if none."""
    agg = management.groupBy("conference_id").agg(F.count_distinct("organizer_id").alias("organizers"))
    return _zero_fill(conference.select("conference_id"), agg, "conference_id", ["organizers"])


def extra_cost_per_conference(session: DataFrame, extra: DataFrame) -> DataFrame:
    per_session = extra.groupBy("session_id").agg(F.sum(F.coalesce("extra_cost", _zero())).alias("_c"))
    return (
        per_session.join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.sum("_c").alias("extra_cost"))
    )


def conference_total_cost(conference: DataFrame, session: DataFrame, extra: DataFrame) -> DataFrame:
    """Base cost (NULL as 0) counted once plus the costs of extras in the conference's sessions."""
    extras = extra_cost_per_conference(session, extra)
    return conference.select("conference_id", "cost").join(extras, "conference_id", "left").select(
        "conference_id",
        (F.coalesce("cost", _zero()) + F.coalesce("extra_cost", _zero())).cast("bigint").alias("total_cost"),
    )


def flagged_admissions(conference: DataFrame, session: DataFrame, admission: DataFrame) -> DataFrame:
    """Admission rows marking a special participant, per conference; rows, not people."""
    per_session = (
        admission.filter(flag_yes("is_special")).groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    agg = (
        per_session.join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.sum("_n").alias("flagged"))
    )
    return _zero_fill(conference.select("conference_id"), agg, "conference_id", ["flagged"])


def top_coordinator(conference: DataFrame, session: DataFrame, coordinator: DataFrame) -> DataFrame:
    """Per conference, the existing coordinator chairing most of its sessions (ties: lowest id)."""
    counts = (
        session.select("conference_id", "coordinator_id")
        .join(coordinator.select("coordinator_id"), "coordinator_id", "left_semi")
        .groupBy("conference_id", "coordinator_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = counts.groupBy("conference_id").agg(
        F.max(F.struct(F.col("sessions"), (-F.col("coordinator_id")).alias("neg_id"))).alias("b")
    ).select("conference_id", (-F.col("b.neg_id")).alias("coordinator_id"), F.col("b.sessions").alias("sessions"))
    person = coordinator.select("coordinator_id", "first_name", "last_name", "birth_date")
    return (
        conference.select("conference_id")
        .join(best, "conference_id", "left")
        .join(person, "coordinator_id", "left")
        .select("conference_id", "coordinator_id", "first_name", "last_name", "birth_date", "sessions")
    )


def counted_ages(participant: DataFrame, as_of: str) -> DataFrame:
    """Participants that count for mean ages (an email, even empty, and a birth date), with age."""
    return participant.filter(F.col("email").isNotNull() & F.col("birth_date").isNotNull()).select(
        "participant_id", completed_years("birth_date", as_of).alias("age")
    )


def mean_age_by_conference(participant: DataFrame, admission: DataFrame, session: DataFrame, as_of: str) -> DataFrame:
    """Mean completed-years age of counted participants per conference; each person once per conference."""
    people = (
        admissions_by_conference(session, admission)
        .select("conference_id", "participant_id")
        .distinct()
        .join(counted_ages(participant, as_of), "participant_id")
    )
    return people.groupBy("conference_id").agg(
        F.avg("age").cast("double").alias("mean_age"), F.count(F.lit(1)).alias("participants")
    )


def mean_age_for_conference(
    conference: DataFrame, participant: DataFrame, admission: DataFrame, session: DataFrame, as_of: str, ids: DataFrame | None = None
) -> DataFrame:
    """Mean age for each requested conference (all by default); NULL when none counts."""
    requested = (ids if ids is not None else conference).select("conference_id").distinct()
    by_conf = mean_age_by_conference(participant, admission, session, as_of).select("conference_id", "mean_age")
    return requested.join(by_conf, "conference_id", "left")


def check_presence(probes: DataFrame, admission: DataFrame, session: DataFrame) -> DataFrame:
    """Answer (participant_id, conference_id, probe_date) probes: is the person admitted to a
    session of that conference on that day?  Adds ``present`` and an English ``message``."""
    days = (
        admission.select("session_id", "participant_id")
        .join(session.select("session_id", "conference_id", F.col("session_date").alias("probe_date")), "session_id")
        .select("participant_id", "conference_id", "probe_date")
        .distinct()
        .withColumn("present", F.lit(True))
    )
    answered = probes.select("participant_id", "conference_id", "probe_date").distinct().join(
        days, ["participant_id", "conference_id", "probe_date"], "left"
    )
    return presence_message(answered.withColumn("present", F.coalesce("present", F.lit(False))))


def presence_message(df: DataFrame) -> DataFrame:
    verb = F.when(F.col("present"), F.lit(" is registered at conference ")).otherwise(F.lit(" is not registered at conference "))
    msg = F.concat(
        F.lit("Participant "),
        F.col("participant_id").cast("string"),
        verb,
        F.col("conference_id").cast("string"),
        F.lit(" on "),
        F.date_format("probe_date", "yyyy-MM-dd"),
    )
    return df.select("participant_id", "conference_id", "probe_date", "present", msg.alias("message"))


def presence_of_admissions(admission: DataFrame, session: DataFrame) -> DataFrame:
    """Probes built from the admissions themselves: each admitted day and the day after.

    A probe is present exactly when it is an admitted day, so the answer is one aggregation
    over the union of both probe kinds, without joining probes back to admissions.
    """
    days = (
        admission.select("session_id", "participant_id")
        .join(session.select("session_id", "conference_id", "session_date"), "session_id")
        .select("participant_id", "conference_id", "session_date")
    )
    probes = days.select("participant_id", "conference_id", F.col("session_date").alias("probe_date"), F.lit(True).alias("hit")).union(
        days.select("participant_id", "conference_id", F.date_add("session_date", 1).alias("probe_date"), F.lit(False).alias("hit"))
    )
    answered = probes.groupBy("participant_id", "conference_id", "probe_date").agg(F.bool_or("hit").alias("present"))
    return presence_message(answered)


def organizers_per_committee(organizer: DataFrame) -> DataFrame:
    """Organizer rows per non-NULL committee id."""
    return organizer.filter(F.col("committee_id").isNotNull()).groupBy("committee_id").agg(
        F.count(F.lit(1)).alias("organizers")
    )


def committee_directory(organizer: DataFrame) -> DataFrame:
    """One record per committee from organizer rows: the most common (kind, name) pair
    (ties: smaller kind, then name, NULLs last) and how many distinct pairs occur."""
    pairs = (
        organizer.filter(F.col("committee_id").isNotNull())
        .groupBy("committee_id", "committee_kind", "committee_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.struct(
        (-F.col("n")).alias("a"),
        F.col("committee_kind").isNull().alias("b"),
        F.col("committee_kind").alias("c"),
        F.col("committee_name").isNull().alias("d"),
        F.col("committee_name").alias("e"),
    )
    return pairs.groupBy("committee_id").agg(F.min(rank).alias("r"), F.count(F.lit(1)).alias("variants")).select(
        "committee_id", F.col("r.c").alias("kind"), F.col("r.e").alias("name"), "variants"
    )


def feedback_per_talk(talk: DataFrame) -> DataFrame:
    """Feedback entries and written (non-blank) comments per talk."""
    comments = F.filter(F.col("feedback"), lambda e: e["comment"].isNotNull() & (F.trim(e["comment"]) != F.lit("")))
    return talk.select(
        "talk_id",
        F.coalesce(F.array_size("feedback"), F.lit(0)).cast("bigint").alias("feedback"),
        F.coalesce(F.array_size(comments), F.lit(0)).cast("bigint").alias("comments"),
    )


def feedback_per_participant(participant: DataFrame, talk: DataFrame) -> DataFrame:
    """Feedback entries each participant left, across all talks; 0 if none."""
    entries = talk.select(F.explode(F.transform("feedback", lambda e: e["participant_id"])).alias("participant_id")).filter(
        F.col("participant_id").isNotNull()
    )
    agg = entries.groupBy("participant_id").agg(F.count(F.lit(1)).alias("num_feedback"))
    return _zero_fill(participant.select("participant_id"), agg, "participant_id", ["num_feedback"])


def conference_attendance_report(
    conference: DataFrame, session: DataFrame, talk: DataFrame, extra: DataFrame, admission: DataFrame
) -> DataFrame:
    """Sessions, talks, distinct participants, special admissions and total cost per conference."""
    sessions = session.groupBy("conference_id").agg(F.count(F.lit(1)).alias("sessions"))
    talks = (
        talk.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("_t"))
        .join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.sum("_t").alias("talks"))
    )
    adm = (
        admission.select("session_id", "participant_id", flag_yes("is_special").cast("int").alias("_f"))
        .join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(F.count_distinct("participant_id").alias("participants"), F.sum("_f").alias("flagged"))
    )
    extras = extra_cost_per_conference(session, extra)
    out = conference.select("conference_id", "cost")
    for agg in (sessions, talks, adm, extras):
        out = out.join(agg, "conference_id", "left")
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), _zero()).cast("bigint")

    return out.select(
        "conference_id",
        z("sessions").alias("sessions"),
        z("talks").alias("talks"),
        z("participants").alias("participants"),
        z("flagged").alias("flagged"),
        (F.coalesce("cost", _zero()) + F.coalesce("extra_cost", _zero())).cast("bigint").alias("total_cost"),
    )


def funder_spend_report(funder: DataFrame, conference: DataFrame) -> DataFrame:
    """Per funder: budget, conferences paid for (exact name), committed cost and what remains."""
    agg = conference.groupBy("funder").agg(
        F.count(F.lit(1)).alias("conferences"),
        F.sum(F.when(F.col("cost") >= 0, F.col("cost")).otherwise(_zero())).alias("committed"),
    )
    out = _zero_fill(funder.select("funder", "budget"), agg, "funder", ["conferences", "committed"])
    remaining = (F.col("budget") - F.col("committed")).cast("bigint")
    return out.select(
        "funder", "budget", "conferences", "committed", remaining.alias("remaining"), (remaining < 0).alias("over_budget")
    )


def daily_attendance(session: DataFrame, admission: DataFrame) -> DataFrame:
    """Distinct participants and distinct admitted sessions per conference and session day."""
    days = session.select("session_id", "conference_id", F.col("session_date").alias("day"))
    people = admission.select("session_id", "participant_id").join(days, "session_id").select("conference_id", "day", "participant_id")
    people = spread(people, admission.count(), "conference_id", "day", "participant_id").distinct()
    held = admission.select("session_id").distinct().join(days, "session_id").distinct()
    return people.unionByName(held, allowMissingColumns=True).groupBy("conference_id", "day").agg(
        F.count("participant_id").alias("participants"), F.count("session_id").alias("sessions")
    )


def top_ranked(df: DataFrame, by: str, tie: str, k: int) -> DataFrame:
    """The first ``k`` rows by ``by`` descending then ``tie`` ascending, with their 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-k merged on the driver side of
    the stage, so only k rows per partition move.
    """
    top = df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(tie).asc())).cast("int"))


def session_sizes(session: DataFrame, admission: DataFrame) -> DataFrame:
    """Distinct participants per existing session (0 when none), with its conference."""
    agg = admission.groupBy("session_id").agg(F.count_distinct("participant_id").alias("participants"))
    return _zero_fill(session.select("session_id", "conference_id"), agg, "session_id", ["participants"])


def coordinator_workload(coordinator: DataFrame, session: DataFrame) -> DataFrame:
    """Sessions chaired, conferences covered and first and last session day per coordinator."""
    agg = session.groupBy("coordinator_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("conference_id").alias("conferences"),
        F.min("session_date").alias("first_day"),
        F.max("session_date").alias("last_day"),
    )
    out = _zero_fill(coordinator.select("coordinator_id"), agg, "coordinator_id", ["sessions", "conferences"])
    return out.select("coordinator_id", "sessions", "conferences", "first_day", "last_day")


def keynote_speakers(session: DataFrame, admission: DataFrame) -> DataFrame:
    """(conference, participant) pairs flagged keynote at least once, with the distinct sessions."""
    rows = admission.filter(flag_yes("is_keynote")).select("session_id", "participant_id").join(
        session.select("session_id", "conference_id"), "session_id"
    )
    return rows.groupBy("conference_id", "participant_id").agg(F.count_distinct("session_id").alias("keynote_sessions"))


def participant_activity(participant: DataFrame, admission: DataFrame, session: DataFrame) -> DataFrame:
    """Per participant: sessions, conferences, keynote sessions, first and last admission time."""
    size = admission.count()
    rows = admission.select("participant_id", "session_id", flag_yes("is_keynote").alias("_keynote"), "admitted_at")
    visits = spread(rows, size, "participant_id", "session_id").groupBy("participant_id", "session_id").agg(
        F.max("_keynote").alias("_keynote"), F.min("admitted_at").alias("_first"), F.max("admitted_at").alias("_last")
    )
    visits = visits.join(session.select("session_id", "conference_id"), "session_id", "left")
    visited = spread(visits, size, "participant_id", "conference_id").groupBy("participant_id", "conference_id").agg(
        F.count("session_id").alias("sessions"),
        F.count_if(F.col("_keynote") & F.col("session_id").isNotNull()).alias("keynote_sessions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    agg = visited.groupBy("participant_id").agg(
        F.sum("sessions").alias("sessions"),
        F.count("conference_id").alias("conferences"),
        F.sum("keynote_sessions").alias("keynote_sessions"),
        F.min("_first").alias("first_admitted_at"),
        F.max("_last").alias("last_admitted_at"),
    )
    out = _zero_fill(participant.select("participant_id"), agg, "participant_id", ["sessions", "conferences", "keynote_sessions"])
    return out.select("participant_id", "sessions", "conferences", "keynote_sessions", "first_admitted_at", "last_admitted_at")


def extra_cost_by_kind(session: DataFrame, extra: DataFrame) -> DataFrame:
    """Extra costs per conference split into social events, breaks and untyped extras."""
    s = flag_yes("is_social")
    b = flag_yes("is_break")
    c = F.coalesce(F.col("extra_cost"), _zero())
    rows = extra.select(
        "session_id",
        F.when(s, c).otherwise(_zero()).alias("_s"),
        F.when(b, c).otherwise(_zero()).alias("_b"),
        F.when(~s & ~b, c).otherwise(_zero()).alias("_u"),
    )
    per_session = rows.groupBy("session_id").agg(
        F.sum("_s").alias("_s"), F.sum("_b").alias("_b"), F.sum("_u").alias("_u"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per_session.join(session.select("session_id", "conference_id"), "session_id")
        .groupBy("conference_id")
        .agg(
            F.sum("_s").cast("bigint").alias("social_cost"),
            F.sum("_b").cast("bigint").alias("break_cost"),
            F.sum("_u").cast("bigint").alias("untyped_cost"),
            F.sum("_n").cast("bigint").alias("extras"),
        )
    )


def repeated_records(df: DataFrame, id_col: str, folded_cols, exact_cols, first_name: str = "first_id") -> DataFrame:
    """Rows describing the same entity under different ids: equal after folding text columns
    (NFC, trimmed, lower-cased) and equal exact columns, NULL equal to NULL."""
    from tessera.functions import folded_text

    keyed = df.select(id_col, *[folded_text(c).alias(f"_f_{c}") for c in folded_cols], *[F.col(c).alias(f"_x_{c}") for c in exact_cols])
    kcols = [f"_f_{c}" for c in folded_cols] + [f"_x_{c}" for c in exact_cols]
    groups = keyed.groupBy(*kcols).agg(F.min(id_col).alias(first_name), F.count(F.lit(1)).alias("group_size")).filter(
        F.col("group_size") >= 2
    )
    g = groups.select(*[F.col(c).alias(f"g{c}") for c in kcols], first_name, "group_size")
    cond = [keyed[c].eqNullSafe(g[f"g{c}"]) for c in kcols]
    return keyed.join(g, cond).select(id_col, first_name, "group_size")
