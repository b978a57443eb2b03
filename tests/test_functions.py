"""Column functions on small made-up values, including the awkward spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import completed_years, flag_or_null, flag_yes, folded_text, split_multivalued, text_length
from tessera.operators.ingest import typed_time

YES = ["si", "Si", "S\u00ec", "Si\u0300", "SI", "s\u00ec", " s ", "S"]
NO = ["No", "NO", "no", "n", "", "x", "sino"]


def test_flags(spark):
    rows = [(v,) for v in YES + NO] + [(None,)]
    df = spark.createDataFrame(rows, "f string").select("f", flag_yes("f").alias("yes"), flag_or_null("f").alias("maybe"))
    got = {r["f"]: (r["yes"], r["maybe"]) for r in df.collect()}
    assert all(got[v] == (True, True) for v in YES)
    assert all(got[v] == (False, False) for v in NO)
    assert got[None] == (False, None)


def test_completed_years_around_leap_day(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2023, 2, 28), 22), (dt.date(2000, 2, 29), dt.date(2023, 3, 1), 23),
            (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24), (dt.date(1990, 12, 31), dt.date(2024, 12, 30), 33)]
    df = spark.createDataFrame(rows, "b date, a date, want int").select(completed_years("b", F.col("a")).alias("got"), "want")
    assert all(r["got"] == r["want"] for r in df.collect())


def test_lengths_and_folding(spark):
    rows = [("abc   ", 3), ("  abc", 5), ("e\u0301", 2), ("\u00e9", 1), (None, None)]
    df = spark.createDataFrame(rows, "t string, want int").select(text_length("t").alias("got"), "want")
    assert all(r["got"] == r["want"] for r in df.collect())
    same = spark.createDataFrame([("Caf\u00e9 ",), ("  CAFE\u0301",)], "t string").select(folded_text("t").alias("f")).distinct()
    assert same.count() == 1


def test_multivalued_split(spark):
    df = spark.createDataFrame([("A SpA , B Srl;C / A SpA",), (None,), (" ; ",)], "t string")
    got = [sorted(r[0]) for r in df.select(split_multivalued("t")).collect()]
    assert got == [["A SpA", "B Srl", "C"], [], []]


def test_typed_time(spark):
    rows = [("9:30", "09:30:00"), ("09:05:07", "09:05:07"), (" 14:00:00", "14:00:00"), ("23:59", "23:59:00"),
            ("24:00", None), ("25:00:00", None), ("noon", None), ("", None), ("10.30", None), ("9:5", None),
            ("12:60", None), ("12:00:60", None), (None, None)]
    df = spark.createDataFrame(rows, "t string, want string").select(typed_time("t").alias("got"), "want")
    assert all(r["got"] == r["want"] for r in df.collect())
