"""Booking, budget, hosting and registration jobs.

The admission rules walk conferences in arrival order (ascending ``conference_id``) from an
empty store; they are in :mod:`tessera.operators.admission` and :mod:`tessera.operators.hosting`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import admission, hosting
from tessera.operators import keys as K
from tessera.operators import rules as T
from tessera.plans._run import Run, tables


def booking_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Conferences whose dates meet another conference at the same main venue, with the count."""
    c = tables(spark, root, "conference")["conference"]
    return T.booking_overlaps(c)


def booking_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of conferences at one main venue whose dates meet, with the shared days."""
    c = tables(spark, root, "conference")["conference"]
    return T.overlap_pairs(c, "conference_id", "venue_id").select("conference_id", "other_id", "venue_id", "overlap_days")


def venue_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: conferences hosted as main venue, booked days and double-booked days."""
    t = tables(spark, root, "venue", "conference")
    usage = T.calendar_usage(t["conference"].join(t["venue"].select("venue_id"), "venue_id", "left_semi"), "venue_id")
    out = t["venue"].select("venue_id").join(usage, "venue_id", "left")
    return out.select(
        "venue_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("conferences", "booked_days", "clash_days")],
    )


def admit_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit bookings in arrival order, rejecting those meeting an admitted booking at the venue."""
    c = tables(spark, root, "conference")["conference"]
    decided = admission.admit_bookings(c)
    run = Run(spark, "admit_bookings", out)
    result = run.result(decided.select("conference_id", "accepted", "rule"))
    run.snapshot("conference", c.join(result.filter("accepted").select("conference_id"), "conference_id", "left_semi"))
    run.quarantine("conference", c.join(result.filter(~F.col("accepted")).select("conference_id", "rule"), "conference_id"))
    return result


def admit_within_budget(spark: SparkSession, root: str) -> DataFrame:
    """Admit conferences in arrival order while the funder's remaining budget covers the cost."""
    t = tables(spark, root, "conference", "funder")
    candidates = t["conference"].filter(F.col("cost").isNotNull() & (F.col("cost") >= 0))
    return admission.admit_within_budget(candidates, t["funder"]).select("conference_id", "accepted", "spent_before")


def derive_hosting(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Derive hosting links for conferences arriving in order, from no links."""
    c = tables(spark, root, "conference")["conference"]
    run = Run(spark, "derive_hosting", out)
    result = run.result(hosting.derive_hosting(c).select("conference_id", "venue_id", "linked"))
    run.snapshot("hosting", result.filter("linked").select("conference_id", "venue_id"))
    return result


def roll_up_costs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each conference's cost plus the costs of its talks; the new costs become a snapshot."""
    t = tables(spark, root, "conference", "conf_session", "talk")
    run = Run(spark, "roll_up_costs", out)
    result = run.result(T.roll_up_costs(t["conference"], t["conf_session"], t["talk"]))
    updated = t["conference"].join(result.select("conference_id", "new_cost"), "conference_id", "left")
    run.snapshot("conference", updated.withColumn("cost", F.col("new_cost")).drop("new_cost"))
    return result


def register_venues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Venue rows as successive registration requests; a request repeating an accepted address is rejected."""
    v = tables(spark, root, "venue")["venue"]
    empty = v.limit(0)
    accepted, rejected = K.insert_if_absent(empty, v, ["street", "street_no", "city"], "venue_id")
    run = Run(spark, "register_venues", out)
    run.snapshot("venue", accepted)
    result = accepted.select("venue_id", F.lit(True).alias("accepted")).unionByName(
        rejected.select("venue_id", F.lit(False).alias("accepted"))
    )
    return run.result(result)


def register_participants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registrations of 2026 appended to the other participants under fresh increasing ids."""
    p = tables(spark, root, "participant")["participant"]
    in_batch = F.year("registered_at") == 2026
    batch = p.filter(in_batch)
    stored = p.filter(~in_batch | F.col("registered_at").isNull())
    keyed = K.append_returning(stored, batch, "participant_id", ["registered_at", "participant_id"])
    run = Run(spark, "register_participants", out)
    result = run.result(keyed.select(F.col("participant_id").alias("old_id"), "new_id"))
    rekeyed = batch.join(result.withColumnRenamed("old_id", "participant_id"), "participant_id").withColumn(
        "participant_id", F.col("new_id")
    ).drop("new_id")
    run.snapshot("participant", stored.unionByName(rekeyed.select(*p.columns)))
    return result
