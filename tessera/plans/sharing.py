"""Tables that can be given away without giving away who is in them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keys as K
from tessera.plans._run import Run, tables

_ENTRIES = "array<struct<pseudonym:bigint,posted_at:timestamp_ntz>>"


def _frequent(people: DataFrame, columns: list[str], least: int) -> DataFrame:
    """Add ``_enough``: whether at least ``least`` rows agree in ``columns``, NULL being equal to NULL."""
    counts = people.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.count("*").alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return people.join(counts, same).withColumn("_enough", F.col("_n") >= least).drop("_n", *[f"_{c}" for c in columns])


def share_anonymous_data(spark: SparkSession, root: str, out: str | None = None, least: int = 5) -> DataFrame:
    """Write participants, admissions and talks under pseudonyms; returns the confidential key.

    Every id gets one pseudonym: its rank by a hash with a secret that is not kept.  Of a participant
    only birth year and institution are shared, if at least ``least`` participants have both in common;
    else the institution goes, and the birth year too if it is still too rare.
    """
    t = tables(spark, root, "participant", "admission", "talk")
    run = Run(spark, "share_anonymous_data", out)
    talk = t["talk"]
    ids = t["participant"].select("participant_id").union(t["admission"].select("participant_id"))
    ids = ids.union(talk.select(F.explode("feedback.participant_id"))).where("participant_id IS NOT NULL").distinct()
    order = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("participant_id").cast("string")), 256)
    key = run.result(K.assign_keys(ids.withColumn("_order", order), ["_order"], "pseudonym").drop("_order"), "confidential/pseudonym")

    institution = F.trim("institution")
    people = t["participant"].select("participant_id", F.year("birth_date").alias("birth_year"), F.when(institution != "", institution).alias("institution"))
    people = _frequent(people, ["birth_year", "institution"], least).withColumn("institution", F.when(F.col("_enough"), F.col("institution")))
    # Rows that still name an institution were frequent enough, and keep their birth year.
    people = _frequent(people.drop("_enough"), ["birth_year", "institution"], least)
    people = people.withColumn("birth_year", F.when(F.col("institution").isNotNull() | F.col("_enough"), F.col("birth_year"))).drop("_enough")
    result = run.result(key.join(people, "participant_id", "left"), "confidential/key")
    known = people.select("participant_id").distinct()
    run.snapshot("participant", result.join(known, "participant_id", "left_semi").select("pseudonym", "birth_year", "institution"))
    run.snapshot("admission", t["admission"].join(key, "participant_id", "left").select("session_id", "pseudonym", "is_special", "is_keynote", "admitted_at"))

    entries = talk.select("talk_id", F.posexplode("feedback").alias("at", "entry")).select("talk_id", "at", "entry.participant_id", "entry.posted_at")
    ordered = F.array_sort(F.collect_list(F.struct("at", "pseudonym", "posted_at")))
    shared = F.transform(ordered, lambda x: F.struct(x["pseudonym"].alias("pseudonym"), x["posted_at"].alias("posted_at")))
    lists = entries.join(key, "participant_id", "left").groupBy("talk_id").agg(shared.alias("_entries"))
    feedback = F.when(F.col("feedback").isNotNull(), F.coalesce("_entries", F.array().cast(_ENTRIES)))
    run.snapshot("talk", talk.join(lists, "talk_id", "left").select("talk_id", "abstract", "session_id", "cost", feedback.alias("feedback")))
    return result.select("participant_id", "pseudonym", "birth_year", "institution")
