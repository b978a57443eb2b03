"""A clean, consistent snapshot of all twelve tables, with every violating row quarantined.

Tables are judged parents first.  A child row must name a row of its parent's *clean*
snapshot, so a row refused anywhere takes every row that depends on it into the quarantine
(a session of a refused conference, the talks of that session, ...).  Each clean table is
written and read back before its children are judged, which also cuts the lineage.

Conferences that pass are then taken in id order, as if they were being booked: those that their
funder cannot pay, or whose venue is taken, go to the quarantine too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import COMMITTEE_KINDS, LOAD_ORDER, RANGES, REFERENCES, TABLES
from tessera.operators import admission
from tessera.operators import ingest as G
from tessera.plans._run import Run, tables

AS_OF = "2027-01-01"

# Natural keys that must be unique besides the primary key.
UNIQUE = {"venue": ("street", "street_no", "city")}


def _row_checks(name: str, as_of: str) -> list[tuple[str, F.Column]]:
    checks = []
    for table, column, _, lo, hi in RANGES:
        if table == name:
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (F.col(column) < F.lit(lo))
            if hi is not None:
                bad = bad | (F.col(column) > F.lit(hi))
            checks.append(("range", bad))
    if name == "organizer":
        checks.append(("domain", F.col("committee_kind").isNotNull() & ~F.col("committee_kind").isin(*COMMITTEE_KINDS)))
    if name == "coordinator":
        checks.append(("future_date", F.col("birth_date") > F.lit(as_of).cast("date")))
    if name == "conference":
        checks.append(("invalid_interval", F.col("end_date") < F.col("start_date")))
    return checks


def build_clean_snapshot(spark: SparkSession, root: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Judge all tables, write the clean snapshot and the quarantine; count rows per table and outcome."""
    raw = tables(spark, root, *LOAD_ORDER)
    run = Run(spark, "build_clean_snapshot", out)
    clean: dict[str, DataFrame] = {}
    counts = []
    for name in LOAD_ORDER:
        meta = TABLES[name]
        parents = [(r.column, clean[r.parent], r.parent_column) for r in REFERENCES if r.child == name]
        accepted, rejected = G.guard_table(
            raw[name],
            meta.key,
            required=meta.required,
            limits=meta.limits,
            checks=_row_checks(name, as_of),
            parents=parents,
            unique=UNIQUE.get(name, ()),
        )
        if name == "conference":
            refused = admission.admit_requests(accepted, clean["funder"]).where("NOT accepted").select("conference_id", G.RULE)
            rejected = rejected.unionByName(accepted.join(refused, "conference_id"))
            accepted = accepted.join(refused, "conference_id", "left_anti")
        clean[name] = spark.read.parquet(run.snapshot(name, accepted))
        quarantined = spark.read.schema(rejected.schema).parquet(run.quarantine(name, rejected))
        counts.append(clean[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.lit("clean").alias("outcome"), "rows"))
        counts.append(quarantined.groupBy(F.col(G.RULE).alias("outcome")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return run.result(reduce(DataFrame.unionByName, counts))
