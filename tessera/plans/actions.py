"""Referential-action jobs: deletes and key updates with restrict and cascade semantics.

Each job plans the statement for every requested key at once, writes the tables as they
are after the statement into new snapshots, and returns one outcome row per requested key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import CONFERENCES
from tessera.operators.referential import DeletePlan, UpdatePlan, delete_plan, update_plan
from tessera.plans._run import Run, tables

# Offset added to a key to re-key it in the update jobs.
REKEY_OFFSET = 1_000_000_000_000


def _requested(df: DataFrame, key: str, modulus: int | None, remainder: int | None) -> DataFrame:
    roots = df.select(key)
    if modulus is not None:
        roots = roots.filter(F.col(key) % modulus == remainder)
    return roots


def _settle(run: Run, plan: DeletePlan | UpdatePlan) -> Run:
    """Write the plan's outcome, so that the snapshots and the answer are built from it without another run."""
    plan.outcome = run.result(plan.outcome)
    return run


def delete_restrict_venues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each venue judged alone: deletable unless a conference or hosting row names it."""
    t = tables(spark, root, "venue", "conference", "hosting")
    plan = delete_plan(CONFERENCES, t, "venue", t["venue"].select("venue_id"), "venue_id")
    run = _settle(Run(spark, "delete_restrict_venues", out), plan)
    run.snapshot("venue", plan.remaining("venue", t["venue"]))
    return plan.outcome.select(F.col("root").alias("venue_id"), "deleted", "blocked_by")


def delete_restrict_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each session judged alone: deletable unless a talk, extra or admission names it."""
    t = tables(spark, root, "conf_session", "talk", "extra", "admission")
    plan = delete_plan(CONFERENCES, t, "conf_session", t["conf_session"].select("session_id"), "session_id")
    run = _settle(Run(spark, "delete_restrict_sessions", out), plan)
    run.snapshot("conf_session", plan.remaining("conf_session", t["conf_session"]))
    return plan.outcome.select(F.col("root").alias("session_id"), "deleted", "blocked_by")


def delete_cascade_coordinators(spark: SparkSession, root: str) -> DataFrame:
    """Each coordinator judged alone: its sessions go with it unless their children block it."""
    t = tables(spark, root, "coordinator", "conf_session", "talk", "extra", "admission")
    plan = delete_plan(CONFERENCES, t, "coordinator", t["coordinator"].select("coordinator_id"), "coordinator_id")
    return plan.outcome.select(
        F.col("root").alias("coordinator_id"), "deleted", "blocked_by", F.col("removed_conf_session").alias("removed_sessions")
    )


def delete_cascade_organizers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete organizers with id % 10 = 7 and, by cascade, their management rows."""
    t = tables(spark, root, "organizer", "management")
    roots = _requested(t["organizer"], "organizer_id", 10, 7)
    plan = delete_plan(CONFERENCES, t, "organizer", roots, "organizer_id")
    run = _settle(Run(spark, "delete_cascade_organizers", out), plan)
    run.snapshot("organizer", plan.remaining("organizer", t["organizer"]))
    run.snapshot("management", plan.remaining("management", t["management"]))
    return plan.outcome.select(F.col("root").alias("organizer_id"), "removed_management")


def delete_participants_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete participants with id % 10 = 1 and, by cascade, every admission naming them."""
    t = tables(spark, root, "participant", "admission")
    roots = _requested(t["participant"], "participant_id", 10, 1)
    plan = delete_plan(CONFERENCES, t, "participant", roots, "participant_id")
    run = _settle(Run(spark, "delete_participants_cascade", out), plan)
    run.snapshot("participant", plan.remaining("participant", t["participant"]))
    run.snapshot("admission", plan.remaining("admission", t["admission"]))
    return plan.outcome.select(F.col("root").alias("participant_id"), F.col("removed_admission").alias("removed_admissions"))


def delete_conferences_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete conferences with id % 10 = 3 with their sessions and hosting links, unless blocked."""
    t = tables(spark, root, "conference", "conf_session", "hosting", "management", "talk", "extra", "admission")
    roots = _requested(t["conference"], "conference_id", 10, 3)
    plan = delete_plan(CONFERENCES, t, "conference", roots, "conference_id")
    run = _settle(Run(spark, "delete_conferences_cascade", out), plan)
    for name in ("conference", "conf_session", "hosting"):
        run.snapshot(name, plan.remaining(name, t[name]))
    return plan.outcome.select(
        F.col("root").alias("conference_id"),
        "deleted",
        "blocked_by",
        F.col("removed_conf_session").alias("removed_sessions"),
        "removed_hosting",
    )


def _key_map(df: DataFrame, key: str, modulus: int, remainder: int) -> DataFrame:
    return _requested(df, key, modulus, remainder).select(F.col(key).alias("old"), (F.col(key) + REKEY_OFFSET).alias("new"))


def update_restrict_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key sessions with id % 100 = 1 where no child row names them."""
    t = tables(spark, root, "conf_session", "talk", "extra", "admission")
    plan = update_plan(CONFERENCES, t, "conf_session", _key_map(t["conf_session"], "session_id", 100, 1), "session_id")
    run = _settle(Run(spark, "update_restrict_sessions", out), plan)
    run.snapshot("conf_session", plan.rekeyed(t["conf_session"]))
    return plan.outcome.select(F.col("old").alias("session_id"), F.col("new").alias("new_id"), "updated", "blocked_by")


def update_cascade_organizers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key organizers with id % 10 = 3 and rewrite their management rows."""
    t = tables(spark, root, "organizer", "management")
    plan = update_plan(CONFERENCES, t, "organizer", _key_map(t["organizer"], "organizer_id", 10, 3), "organizer_id")
    run = _settle(Run(spark, "update_cascade_organizers", out), plan)
    run.snapshot("organizer", plan.rekeyed(t["organizer"]))
    run.snapshot("management", plan.rewritten("management", t["management"]))
    return plan.outcome.select(
        F.col("old").alias("organizer_id"), F.col("new").alias("new_id"), "updated", "rewritten_management"
    )


def update_cascade_participants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key participants with id % 10 = 3 and rewrite their admission rows."""
    t = tables(spark, root, "participant", "admission")
    plan = update_plan(CONFERENCES, t, "participant", _key_map(t["participant"], "participant_id", 10, 3), "participant_id")
    run = _settle(Run(spark, "update_cascade_participants", out), plan)
    run.snapshot("participant", plan.rekeyed(t["participant"]))
    run.snapshot("admission", plan.rewritten("admission", t["admission"]))
    return plan.outcome.select(
        F.col("old").alias("participant_id"),
        F.col("new").alias("new_id"),
        "updated",
        F.col("rewritten_admission").alias("rewritten_admissions"),
    )


def update_cascade_coordinators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key coordinators with id % 10 = 5 and rewrite the sessions they chair."""
    t = tables(spark, root, "coordinator", "conf_session")
    plan = update_plan(CONFERENCES, t, "coordinator", _key_map(t["coordinator"], "coordinator_id", 10, 5), "coordinator_id")
    run = _settle(Run(spark, "update_cascade_coordinators", out), plan)
    run.snapshot("coordinator", plan.rekeyed(t["coordinator"]))
    run.snapshot("conf_session", plan.rewritten("conf_session", t["conf_session"]))
    return plan.outcome.select(
        F.col("old").alias("coordinator_id"),
        F.col("new").alias("new_id"),
        "updated",
        F.col("rewritten_conf_session").alias("rewritten_sessions"),
    )


def update_restrict_conferences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-key conferences with id % 10 = 9 unless sessions or management name them; hosting follows."""
    t = tables(spark, root, "conference", "conf_session", "management", "hosting")
    plan = update_plan(CONFERENCES, t, "conference", _key_map(t["conference"], "conference_id", 10, 9), "conference_id")
    run = _settle(Run(spark, "update_restrict_conferences", out), plan)
    run.snapshot("conference", plan.rekeyed(t["conference"]))
    run.snapshot("hosting", plan.rewritten("hosting", t["hosting"]))
    return plan.outcome.select(
        F.col("old").alias("conference_id"), F.col("new").alias("new_id"), "updated", "blocked_by", "rewritten_hosting"
    )
