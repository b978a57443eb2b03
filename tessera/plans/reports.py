"""Report jobs: attendance, cost, staffing and feedback summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import normalize as N
from tessera.operators import reports as R
from tessera.plans._run import tables

# Reference date for ages and birth-date checks.
AS_OF = "2027-01-01"


def distinct_participants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct participants admitted to any session of each conference."""
    t = tables(spark, root, "conference", "conf_session", "admission")
    return R.distinct_participants(t["conference"], t["conf_session"], t["admission"])


def conference_team_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct organizers managing each conference."""
    t = tables(spark, root, "conference", "management")
    return R.conference_team_sizes(t["conference"], t["management"])


def conference_total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Base cost plus the costs of extras in each conference's sessions."""
    t = tables(spark, root, "conference", "conf_session", "extra")
    return R.conference_total_cost(t["conference"], t["conf_session"], t["extra"])


def flagged_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admission rows marking a special participant, per conference."""
    t = tables(spark, root, "conference", "conf_session", "admission")
    return R.flagged_admissions(t["conference"], t["conf_session"], t["admission"])


def top_coordinator(spark: SparkSession, root: str) -> DataFrame:
    """The coordinator chairing most sessions of each conference, with the full record."""
    t = tables(spark, root, "conference", "conf_session", "coordinator")
    return R.top_coordinator(t["conference"], t["conf_session"], t["coordinator"])


def mean_age_by_conference(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Mean age of counted participants per conference, where any count."""
    t = tables(spark, root, "participant", "admission", "conf_session")
    return R.mean_age_by_conference(t["participant"], t["admission"], t["conf_session"], as_of)


def mean_age_for_conference(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Mean age for every conference, NULL where none counts."""
    t = tables(spark, root, "conference", "participant", "admission", "conf_session")
    return R.mean_age_for_conference(t["conference"], t["participant"], t["admission"], t["conf_session"], as_of)


def check_presence(spark: SparkSession, root: str) -> DataFrame:
    """Presence probes for every admitted day and the day after it."""
    t = tables(spark, root, "admission", "conf_session")
    return R.presence_of_admissions(t["admission"], t["conf_session"])


def organizers_per_committee(spark: SparkSession, root: str) -> DataFrame:
    """Organizer rows per committee."""
    return R.organizers_per_committee(tables(spark, root, "organizer")["organizer"])


def committee_directory(spark: SparkSession, root: str) -> DataFrame:
    """One record per committee derived from organizer rows."""
    return R.committee_directory(tables(spark, root, "organizer")["organizer"])


def feedback_per_talk(spark: SparkSession, root: str) -> DataFrame:
    """Feedback entries and written comments per talk."""
    return R.feedback_per_talk(tables(spark, root, "talk")["talk"])


def feedback_per_participant(spark: SparkSession, root: str) -> DataFrame:
    """Feedback entries each participant left on talks."""
    t = tables(spark, root, "participant", "talk")
    return R.feedback_per_participant(t["participant"], t["talk"])


def conference_attendance_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per conference."""
    t = tables(spark, root, "conference", "conf_session", "talk", "extra", "admission")
    return R.conference_attendance_report(t["conference"], t["conf_session"], t["talk"], t["extra"], t["admission"])


def funder_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Budget, committed cost and remaining money per funder."""
    t = tables(spark, root, "funder", "conference")
    return R.funder_spend_report(t["funder"], t["conference"])


def daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct participants and sessions per conference and session day."""
    t = tables(spark, root, "conf_session", "admission")
    return R.daily_attendance(t["conf_session"], t["admission"])


def top_conferences_by_attendance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The conferences with the most distinct admitted participants."""
    counts = distinct_participants(spark, root)
    return R.top_ranked(counts, "participants", "conference_id", k).select("rank", "conference_id", "participants")


def largest_sessions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The sessions with the most distinct admitted participants."""
    t = tables(spark, root, "conf_session", "admission")
    sizes = R.session_sizes(t["conf_session"], t["admission"])
    return R.top_ranked(sizes, "participants", "session_id", k).select("rank", "session_id", "conference_id", "participants")


def coordinator_workload(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conferences and session-day span per coordinator."""
    t = tables(spark, root, "coordinator", "conf_session")
    return R.coordinator_workload(t["coordinator"], t["conf_session"])


def keynote_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Keynote speakers of each conference."""
    t = tables(spark, root, "conf_session", "admission")
    return R.keynote_speakers(t["conf_session"], t["admission"])


def participant_activity(spark: SparkSession, root: str) -> DataFrame:
    """Attendance summary per participant."""
    t = tables(spark, root, "participant", "admission", "conf_session")
    return R.participant_activity(t["participant"], t["admission"], t["conf_session"])


def extra_cost_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Extra costs per conference split by kind."""
    t = tables(spark, root, "conf_session", "extra")
    return R.extra_cost_by_kind(t["conf_session"], t["extra"])


def repeated_participant_records(spark: SparkSession, root: str) -> DataFrame:
    """Participant rows registering the same person under different ids."""
    p = tables(spark, root, "participant")["participant"]
    return R.repeated_records(
        p, "participant_id", ["first_name", "last_name", "email", "title", "institution"], ["street_no", "birth_date"]
    )


def explode_sponsors(spark: SparkSession, root: str) -> DataFrame:
    """One row per conference and sponsor."""
    c = tables(spark, root, "conference")["conference"]
    return N.explode_multivalued(c, "conference_id", "sponsor")


def explode_funders(spark: SparkSession, root: str) -> DataFrame:
    """One row per conference and funder name, marking names of known funders."""
    t = tables(spark, root, "conference", "funder")
    pieces = N.explode_multivalued(t["conference"], "conference_id", "funder")
    known = t["funder"].select("funder").distinct().withColumn("known", F.lit(True))
    return pieces.join(known, "funder", "left").select(
        "conference_id", "funder", F.coalesce("known", F.lit(False)).alias("known")
    )


def normalize_extra_flags(spark: SparkSession, root: str) -> DataFrame:
    """Extras with boolean flags and a kind."""
    e = N.normalize_subtype_flags(tables(spark, root, "extra")["extra"], ["is_social", "is_break"])
    return e.select("extra_id", "is_social", "is_break", N.extra_kind(F.col("is_social"), F.col("is_break")).alias("kind"))


def admission_flag_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of the admission flags with reading and frequency."""
    a = tables(spark, root, "admission")["admission"]
    return N.flag_spellings(a, ["is_special", "is_keynote"])


def flatten_feedback(spark: SparkSession, root: str) -> DataFrame:
    """One row per feedback entry of each talk."""
    t = tables(spark, root, "talk")["talk"]
    return N.flatten_list(t, "talk_id", "feedback").select("talk_id", "position", "participant_id", "comment", "posted_at")
