"""Guarded conference ingest: row checks, the funder budget gate, the venue gate and hosting links.

Rows are judged in arrival order (ascending ``conference_id``) against what is already stored:

1. row rules, first failure wins: ``not_null`` (a required column), ``max_length`` (declared
   text limits), ``range`` (negative cost), ``invalid_interval`` (end before start),
   ``foreign_key`` (main venue unknown), ``primary_key`` (id already stored or repeated);
2. ``over_budget``: the cost exceeds what the funder has left after earlier accepted rows;
3. ``venue_taken``: the dates meet a booking already accepted at the same main venue;
4. accepted rows get a hosting link to their main venue when they start after the latest
   linked conference there ends.

Budget and dates are decided together: a refused request spends nothing and holds no dates, so the
same requests get the same answers however they are split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text_length
from tessera.model import TABLES
from tessera.operators import admission, hosting
from tessera.operators import ingest as G
from tessera.plans._run import Run, tables

CONFERENCE = TABLES["conference"]


@dataclass(frozen=True)
class Stored:
    """What earlier batches left behind, as far as it matters to a new one.

    ``ids`` has conference_id, ``spent`` (funder, spent), ``bookings`` (conference_id, venue_id,
    start_date, end_date) and ``latest`` (venue_id, latest_end), the last end among linked conferences.
    """

    ids: DataFrame
    spent: DataFrame
    bookings: DataFrame
    latest: DataFrame


def judge_conferences(batch: DataFrame, venue: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Batch rows with the first failed row rule in ``rule`` (NULL when all pass); ``stored`` has taken ids."""
    c = G.with_parent_flag(batch, "venue_id", venue, "venue_id", "_venue")
    if stored is not None:
        c = G.with_parent_flag(c, "conference_id", stored, "conference_id", "_stored")
    else:
        c = c.withColumn("_stored", F.lit(False))
    missing = None
    for col in CONFERENCE.required:
        missing = F.col(col).isNull() if missing is None else missing | F.col(col).isNull()
    too_long = None
    for col, limit in CONFERENCE.limits:
        t = text_length(col) > limit
        too_long = t if too_long is None else too_long | t
    judged = G.first_failing(
        c,
        [
            ("not_null", missing),
            ("max_length", too_long),
            ("range", F.col("cost") < 0),
            ("invalid_interval", F.col("end_date") < F.col("start_date")),
            ("foreign_key", ~F.col("_venue")),
            ("primary_key", F.col("_stored")),
        ],
    )
    return judged.select(*batch.columns, G.RULE)


def guard_conferences(batch: DataFrame, funder: DataFrame, venue: DataFrame, stored: Stored | None = None) -> DataFrame:
    """Decide every batch row: (conference_id, accepted, rule, linked, then the row's columns).

    Of several valid rows with one id, the first by the whole row is decided and the others are
    ``primary_key``; a row that fails a row rule does not stand in the way of a corrected one.
    """
    judged = judge_conferences(batch, venue, stored and stored.ids)
    valid, failed = G.split_by_rule(judged)
    valid, repeats = G.keep_first(valid, ["conference_id"], [c for c in batch.columns if c != "conference_id"])
    failed = failed.unionByName(repeats.withColumn(G.RULE, F.lit("primary_key")))
    gated = admission.admit_requests(valid, funder, stored and stored.spent, stored and stored.bookings)
    decided = valid.join(gated, "conference_id").checkpoint()
    links = hosting.derive_hosting(decided.where("accepted"), latest=stored and stored.latest).select("conference_id", "linked")
    rest = [c for c in batch.columns if c != "conference_id"]
    gated = decided.join(links, "conference_id", "left").select(
        "conference_id", "accepted", G.RULE, F.coalesce(F.col("linked"), F.lit(False)).alias("linked"), *rest
    )
    refused = failed.select("conference_id", F.lit(False).alias("accepted"), G.RULE, F.lit(False).alias("linked"), *rest)
    return gated.unionByName(refused)


def write_outcome(run: Run, decided: DataFrame, hosting: DataFrame | None = None) -> DataFrame:
    """Snapshot accepted conferences and hosting links, quarantine the rest; return the decisions."""
    result = run.result(decided)
    columns = CONFERENCE.column_names
    run.snapshot("conference", result.filter("accepted").select(*columns))
    run.quarantine("conference", result.filter(~F.col("accepted")).select(*columns, G.RULE))
    links = result.filter("linked").select("conference_id", "venue_id")
    if hosting is not None:
        links = links.unionByName(hosting.select("conference_id", "venue_id")).distinct()
    run.snapshot("hosting", links)
    return result.select("conference_id", "accepted", G.RULE, "linked")


def ingest_conference_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every conference as one batch of requests in id order, judged against an empty store.

    Hosting rows that link an accepted conference to a known venue are kept beside the
    derived links.
    """
    t = tables(spark, root, "conference", "funder", "venue", "hosting")
    decided = guard_conferences(t["conference"], t["funder"], t["venue"])
    run = Run(spark, "ingest_conference_batch", out)
    accepted_ids = decided.filter("accepted").select("conference_id")
    kept = (
        t["hosting"].join(accepted_ids, "conference_id", "left_semi").join(t["venue"].select("venue_id"), "venue_id", "left_semi")
    )
    return write_outcome(run, decided, kept)
