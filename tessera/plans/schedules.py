"""Schedule clashes: people expected in two sessions that start at the same date and time.

Start times are read as ``HH:mm:ss`` by :func:`tessera.operators.ingest.typed_time`; sessions
whose start time does not read are left out, since they cannot be placed.  Both audits
aggregate over a key that spreads well (a person and a start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ingest import typed_time
from tessera.operators.reports import spread
from tessera.plans._run import tables


def _placed_sessions(session: DataFrame) -> DataFrame:
    return session.select(
        "session_id", "coordinator_id", "session_date", typed_time("start_time").alias("start_time")
    ).filter(F.col("start_time").isNotNull())


def coordinator_schedule_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Coordinators chairing two or more sessions that start at the same date and time."""
    s = _placed_sessions(tables(spark, root, "conf_session")["conf_session"])
    return (
        s.groupBy("coordinator_id", "session_date", "start_time")
        .agg(F.count_distinct("session_id").alias("sessions"), F.min("session_id").alias("first_session_id"))
        .filter(F.col("sessions") >= 2)
    )


def participant_schedule_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Participants admitted to two or more sessions that start at the same date and time."""
    t = tables(spark, root, "conf_session", "admission")
    start = ["session_date", "start_time"]
    placed = _placed_sessions(t["conf_session"]).groupBy("session_id", *start).agg(F.count(F.lit(1)).alias("rows"))
    admitted = t["admission"].select("session_id", "participant_id").join(placed, "session_id")
    admitted = spread(admitted, t["admission"].count(), "participant_id", *start)
    return (
        admitted.groupBy("participant_id", *start, "session_id")
        .agg(F.max("rows").alias("rows"))
        .groupBy("participant_id", *start)
        .agg(F.sum("rows").alias("sessions"), F.min("session_id").alias("first_session_id"))
        .filter(F.col("sessions") >= 2)
    )
