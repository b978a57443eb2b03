"""Audit jobs: every declared rule checked over whole tables, violations returned as rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import COMMITTEE_KINDS, RANGES, REFERENCES, TABLES
from tessera.operators import constraints as C
from tessera.operators import rules as T
from tessera.plans._run import tables

AS_OF = "2027-01-01"

ENTITY_TABLES = tuple(TABLES)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every NULL in a required column, per table, row key and column."""
    t = tables(spark, root, *ENTITY_TABLES)
    return _union(
        [C.check_not_null(t[n], n, TABLES[n].key, TABLES[n].required) for n in ENTITY_TABLES]
    ).select("table_name", "row_key", "column_name", "rows")


def max_length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values over their declared character limit."""
    names = [n for n in ENTITY_TABLES if TABLES[n].limits]
    t = tables(spark, root, *names)
    return _union([C.check_max_length(t[n], n, TABLES[n].key, TABLES[n].limits) for n in names])


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared numeric ranges."""
    names = sorted({r[0] for r in RANGES})
    t = tables(spark, root, *names)
    frames = []
    for n in names:
        rules = [(col, rule, lo, hi) for tbl, col, rule, lo, hi in RANGES if tbl == n]
        frames.append(C.check_range(t[n], n, TABLES[n].key, rules))
    return _union(frames)


def future_birth_dates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Coordinators born after the reference date."""
    c = tables(spark, root, "coordinator")["coordinator"]
    return C.check_not_future(c, "birth_date", as_of).select("coordinator_id", "birth_date")


def committee_kind_violations(spark: SparkSession, root: str) -> DataFrame:
    """Organizer rows whose committee kind is neither scientific nor local."""
    o = tables(spark, root, "organizer")["organizer"]
    return C.check_domain(o, "committee_kind", COMMITTEE_KINDS).select("organizer_id", "committee_id", "committee_kind")


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row."""
    t = tables(spark, root, *ENTITY_TABLES)
    return _union([C.check_primary_key(t[n], n, TABLES[n].key) for n in ENTITY_TABLES])


def venue_address_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Venues sharing one exact address."""
    v = tables(spark, root, "venue")["venue"]
    return C.check_unique(v, "venue_id", ["street", "street_no", "city"]).withColumnRenamed("first_id", "first_venue_id")


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Reference ids naming no parent row, with how many child rows name each."""
    names = sorted({r.child for r in REFERENCES} | {r.parent for r in REFERENCES})
    t = tables(spark, root, *names)
    frames = [
        C.check_foreign_key(t[r.child], r.column, t[r.parent], r.parent_column).select(
            F.lit(r.child).alias("child_table"), F.lit(r.column).alias("child_column"), "missing_id", "rows"
        )
        for r in REFERENCES
    ]
    return _union(frames)


# Lower bounds of one child per parent that the data model states: (parent, key, child, column).
REQUIRED_CHILDREN = (
    ("conference", "conference_id", "conf_session", "conference_id"),
    ("conf_session", "session_id", "talk", "session_id"),
    ("coordinator", "coordinator_id", "conf_session", "coordinator_id"),
)


def multiplicity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Parents lacking a required child."""
    t = tables(spark, root, "conference", "conf_session", "coordinator", "talk")
    frames = [
        C.check_multiplicity(t[p], key, t[c], col).select(
            F.lit(p).alias("parent_table"), F.col(key).alias("parent_id"), F.lit(c).alias("child_table")
        )
        for p, key, c, col in REQUIRED_CHILDREN
    ]
    return _union(frames)


def inverted_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Conferences ending before they start."""
    c = tables(spark, root, "conference")["conference"]
    return c.filter(F.col("end_date") < F.col("start_date")).select("conference_id", "start_date", "end_date")


def opening_day_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Conferences at their own main venue with several sessions, one on the opening day."""
    t = tables(spark, root, "conference", "conf_session", "hosting")
    return T.opening_day_conflicts(t["conference"], t["conf_session"], t["hosting"])


def oversized_teams(spark: SparkSession, root: str, min_peers: int = 3) -> DataFrame:
    """Organizers sharing a conference with at least ``min_peers`` co-organizers."""
    return T.oversized_teams(tables(spark, root, "management")["management"], min_peers)


def unadmitted_participants(spark: SparkSession, root: str) -> DataFrame:
    """Participants without any admission."""
    t = tables(spark, root, "participant", "admission")
    return T.unadmitted_participants(t["participant"], t["admission"])
