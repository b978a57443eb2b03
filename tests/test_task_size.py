"""Reports that count distinct pairs: more rows mean more tasks, not larger ones, and repeated and NULL keys count as before."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tessera.operators import reports as R
from tessera.plans import schedules

DAY = dt.date(2026, 5, 1)
SESSIONS = [(1, 10, DAY, "09:00"), (2, 10, DAY, "09:00"), (2, 10, DAY, "09:00"), (3, 20, DAY, "9:00:00"), (4, None, None, "late")]
ADMISSIONS = [(1, 7, "si"), (1, 7, "no"), (2, 7, "no"), (3, 7, None), (3, 8, "s"), (4, 8, "no"), (9, 8, "si"), (1, None, "no")]


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(R, "TASK_ROWS", 1)
    at = dt.datetime(2026, 4, 1)
    admissions = [(s, p, "no", k, at + dt.timedelta(days=i)) for i, (s, p, k) in enumerate(ADMISSIONS * 5)]
    return {
        "conf_session": spark.createDataFrame(SESSIONS, "session_id bigint, conference_id bigint, session_date date, start_time string").selectExpr(
            "*", "1L as coordinator_id"
        ),
        "admission": spark.createDataFrame(
            admissions, "session_id bigint, participant_id bigint, is_special string, is_keynote string, admitted_at timestamp_ntz"
        ),
        "participant": spark.createDataFrame([(7,), (8,), (9,)], "participant_id bigint"),
    }


def rows_and_tasks(df):
    """The rows of ``df``, and over how many tasks its aggregations are spread."""
    plan = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return {tuple(r) for r in df.collect()}, {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)}


def test_daily_attendance(tables):
    rows, tasks = rows_and_tasks(R.daily_attendance(tables["conf_session"], tables["admission"]))
    assert rows == {(10, DAY, 1, 2), (20, DAY, 2, 1), (None, None, 1, 1)}
    assert tasks == {40}


def test_participant_activity(tables):
    rows, tasks = rows_and_tasks(R.participant_activity(tables["participant"], tables["admission"], tables["conf_session"]))
    first = dt.datetime(2026, 4, 1)
    assert rows == {
        (7, 4, 2, 1, first, first + dt.timedelta(days=35)),
        (8, 3, 1, 2, first + dt.timedelta(days=4), first + dt.timedelta(days=38)),
        (9, 0, 0, 0, None, None),
    }
    assert tasks == {40}


def test_participant_schedule_clashes(tables, spark, monkeypatch):
    monkeypatch.setattr(schedules, "tables", lambda *_: tables)
    rows, tasks = rows_and_tasks(schedules.participant_schedule_clashes(spark, ""))
    assert rows == {(7, DAY, "09:00:00", 4, 1)}
    assert tasks == {40}
