"""Forecasts beat the overall median by far, and do not look at what they forecast."""

from __future__ import annotations

import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from tessera.plans.planning import forecast_attendance
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_are_close_and_independent_of_the_future(spark, tmp_path, folder):
    root = data_dir(folder)
    found = {r.conference_id: r.expected_participants for r in forecast_attendance(spark, root).collect()}
    conference, session, admission = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("conference", "conf_session", "admission"))
    seen = admission.join(session, "session_id").groupBy("conference_id").agg(F.count_distinct("participant_id").alias("n"))
    rows = conference.join(seen, "conference_id", "left").select("conference_id", F.coalesce("n", F.lit(0)).alias("n"), F.col("start_date") >= "2026-01-01").collect()
    actual, typical = {i: n for i, n, later in rows if later}, median(n for _, n, later in rows if not later)
    assert set(found) == set(actual) and min(found.values()) >= 0
    assert sum(abs(found[i] - n) for i, n in actual.items()) <= 0.6 * sum(abs(typical - n) for n in actual.values())

    for name in ("conference", "conf_session"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    coming = session.join(conference.where("start_date >= '2026-01-01'"), "conference_id", "left_semi").select("session_id")
    admission.join(coming, "session_id", "left_anti").write.parquet(str(tmp_path / "admission.parquet"))
    assert {r.conference_id: r.expected_participants for r in forecast_attendance(spark, str(tmp_path)).collect()} == found
