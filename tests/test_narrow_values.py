"""Values at the edges of what the rules accept."""

from __future__ import annotations

import datetime as dt

from tessera.functions.flags import flag_yes
from tessera.model import CONFERENCES
from tessera.operators.admission import admit_within_budget
from tessera.operators.ingest import typed_time
from tessera.operators.referential import delete_plan
from tessera.operators.reports import feedback_per_talk, participant_activity
from tessera.plans.conferences import guard_conferences


def test_both_combining_grave_accents_read_yes(spark):
    rows = spark.createDataFrame([("sì",), ("Sì",), ("sà",)], "flag string")
    assert [r[0] for r in rows.select(flag_yes("flag")).collect()] == [True, True, False]


def test_time_with_a_final_newline_is_malformed(spark):
    rows = spark.createDataFrame([(" 9:30 ",), ("9:30\n",)], "at string")
    assert [r[0] for r in rows.select(typed_time("at")).collect()] == ["09:30:00", None]


def test_cost_meets_a_budget_beyond_double_precision(spark):
    large = 2**53 + 1
    rows = spark.createDataFrame([(1, "a", large), (2, "b", 5), (3, "a", 1)], "conference_id long, funder string, cost long")
    budgets = spark.createDataFrame([("a", large), ("b", None)], "funder string, budget long")
    got = {r.conference_id: r.accepted for r in admit_within_budget(rows, budgets).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_null_feedback_counts_as_none_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        talks = spark.createDataFrame([(1, None)], "talk_id long, feedback array<struct<comment: string>>")
        assert feedback_per_talk(talks).first() == (1, 0, 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_cascade_removes_rows_whose_other_key_is_null(spark):
    tables = {
        "participant": spark.createDataFrame([(1,), (2,)], "participant_id long"),
        "admission": spark.createDataFrame([(None, 1), (5, 1), (None, 2)], "session_id long, participant_id long"),
    }
    roots = spark.createDataFrame([(1,)], "participant_id long")
    plan = delete_plan(CONFERENCES, tables, "participant", roots, "participant_id")
    assert plan.outcome.first()["removed_admission"] == 2
    assert plan.remaining("admission", tables["admission"]).collect() == [(None, 2)]


def test_a_corrected_conference_is_not_blocked_by_its_invalid_copy(spark):
    day = dt.date(2025, 3, 1)
    schema = "conference_id long, sponsor string, description string, funder string, cost long, start_date date, end_date date, venue_id long, requested_at timestamp"
    at = dt.datetime(2025, 1, 1)
    batch = spark.createDataFrame([(1, "s", None, "f", 5, day, day, 1, at), (1, "s", "ready", "f", 5, day, day, 1, at)], schema)
    funder = spark.createDataFrame([("f", 10)], "funder string, budget long")
    venue = spark.createDataFrame([(1,)], "venue_id long")
    got = {(r.description, r.accepted, r.rule) for r in guard_conferences(batch, funder, venue).collect()}
    assert got == {(None, False, "not_null"), ("ready", True, None)}


def test_activity_counts_each_session_once(spark):
    people = spark.createDataFrame([(1,), (2,)], "participant_id long")
    sessions = spark.createDataFrame([(1, 9), (2, 9)], "session_id long, conference_id long")
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [(1, 1, "no", at[1]), (1, 1, "si", at[0]), (2, 1, "no", at[2]), (None, 1, "si", at[1])]
    admission = spark.createDataFrame(rows, "session_id long, participant_id long, is_keynote string, admitted_at timestamp")
    got = {r.participant_id: tuple(r)[1:] for r in participant_activity(people, admission, sessions).collect()}
    assert got == {1: (2, 1, 1, at[0], at[2]), 2: (0, 0, 0, None, None)}
