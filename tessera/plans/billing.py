"""Bills: what each funder owes for the conferences that it pays for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import split_multivalued
from tessera.operators import ingest as G
from tessera.plans._run import Run, tables


def bill_funders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split each conference's full cost among its funders; returns their shares.

    The bill is the conference's cost and those of the talks and extras in its sessions.  All named
    funders pay the same whole amount, and units left over go one each to those named first.  Writes one
    total per funder.  Conferences that cannot be billed go to the quarantine: ``no_cost`` (NULL or
    negative), ``negative_bill`` or ``no_funder``.
    """
    t = tables(spark, root, "conference", "conf_session", "talk", "extra", "funder")
    # Costs are summed per session before they meet the sessions, so a crowded session is one row by then.
    items = t["talk"].select("session_id", "cost").union(t["extra"].select("session_id", "extra_cost"))
    added = items.groupBy("session_id").agg(F.sum("cost").alias("cost"))
    added = t["conf_session"].join(added, "session_id").groupBy("conference_id").agg(F.sum("cost").alias("_added"))
    bills = t["conference"].join(added, "conference_id", "left").withColumn("_bill", F.col("cost") + F.coalesce("_added", F.lit(0)))
    bills = G.first_failing(bills.withColumn("_funders", split_multivalued("funder")), [
        ("no_cost", F.col("cost").isNull() | (F.col("cost") < 0)),
        ("negative_bill", F.col("_bill") < 0),
        ("no_funder", F.size("_funders") == 0),
    ])
    run = Run(spark, "bill_funders", out)
    run.quarantine("conference", bills.where(F.col(G.RULE).isNotNull()).select(*t["conference"].columns, G.RULE))
    named = bills.where(F.col(G.RULE).isNull()).select("conference_id", "_bill", F.size("_funders").alias("_n"), F.posexplode("_funders").alias("_at", "funder"))
    share = F.expr("_bill div _n") + F.when(F.col("_at") < F.col("_bill") % F.col("_n"), 1).otherwise(0)
    shares = G.with_parent_flag(named.select("conference_id", "funder", share.cast("bigint").alias("share")), "funder", t["funder"], "funder", "known")
    result = run.result(shares.select("conference_id", "funder", "share", "known"))
    run.snapshot("funder_total", result.groupBy("funder").agg(F.sum("share").alias("total")))
    return result
