"""The generic table guard on made-up rows: each rule in order, and every row accounted for."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ingest import guard_table


def test_rules_apply_in_order(spark):
    parent = spark.createDataFrame([(1,), (2,)], "pid long")
    rows = [
        (1, "ok", 5, 1),          # primary_key: loses key 1 to "later"
        (2, None, 5, 1),          # not_null
        (3, "x" * 31, 5, 1),      # max_length
        (4, "neg", -1, 1),        # range check
        (5, "orphan", 5, 9),      # foreign_key
        (1, "later", 5, 1),       # key 1 again: kept, being first by its other columns ("later" < "ok")
        (6, "same", 7, 2),        # accepted
        (7, "same", 7, 2),        # unique: repeats (name, n) of 6
        (8, "same ", 7, 2),       # trailing space makes another value: accepted
        (9, "null n", None, None),  # NULL passes the check and the reference
    ]
    df = spark.createDataFrame(rows, "id long, name string, n int, pid long")
    accepted, rejected = guard_table(
        df,
        ["id"],
        required=["name"],
        limits=[("name", 30)],
        checks=[("range", F.col("n") < 0)],
        parents=[("pid", parent, "pid")],
        unique=["name", "n"],
    )
    assert sorted(r["id"] for r in accepted.collect()) == [1, 6, 8, 9]
    assert [r["name"] for r in accepted.filter("id = 1").collect()] == ["later"]
    assert [r["name"] for r in rejected.filter("id = 1").collect()] == ["ok"]
    got = sorted((r["id"], r["rule"]) for r in rejected.collect())
    assert got == [(1, "primary_key"), (2, "not_null"), (3, "max_length"), (4, "range"), (5, "foreign_key"), (7, "unique")]
    assert accepted.count() + rejected.count() == df.count()
