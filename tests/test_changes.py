"""Changes of dates, free dates, booking forms and merged participants, against plain models."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tessera.operators import folds
from tessera.plans import changes, planning
from tests.conftest import data_dir

DAY = dt.timedelta(1)
BOOKING = "conference_id long, venue_id long, start_date date, end_date date"


def jan(day: int) -> dt.date:
    return dt.date(2026, 1, 1) + (day - 1) * DAY


def meets(a, b) -> bool:
    return a[0] <= b[1] and b[0] <= a[1] and a[0] <= a[1] and b[0] <= b[1]


def model_of_moves(requests, stored):
    venue, dates, out = {c: v for c, v, *_ in stored}, {c: (s, e) for c, _, s, e in stored}, {}
    for change, booking, start, end in sorted(requests):
        taken = any(venue[c] == venue[booking] and c != booking and meets((start, end), d) for c, d in dates.items())
        out[change] = not taken
        if not taken:
            dates[booking] = (start, end)
    return out


def moves(spark, requests, stored):
    asked = spark.createDataFrame(requests, "change_id long, conference_id long, start_date date, end_date date")
    return dict(map(tuple, folds.move_bookings(asked, spark.createDataFrame(stored, BOOKING)).collect()))


def test_a_booking_can_move_to_dates_that_another_has_left(spark):
    stored = [(1, 1, jan(1), jan(3)), (2, 1, jan(5), jan(6))]
    requests = [(1, 1, jan(6), jan(8)), (2, 2, jan(10), jan(11)), (3, 1, jan(6), jan(8)), (4, 1, jan(7), jan(9))]
    assert moves(spark, requests, stored) == {1: False, 2: True, 3: True, 4: True}


@pytest.mark.parametrize("seed", [1, 2])
def test_moves_equal_the_one_by_one_model(spark, seed):
    draw = random.Random(seed)
    stored = [(i, 1 if i % 3 else i % 7, jan(s := draw.randint(1, 300)), jan(s + draw.randint(-1, 4))) for i in range(1, 90)]
    stored.append((90, 2, dt.date(1, 1, 1), dt.date(1, 1, 2)))
    stored.append((91, 3, dt.date(2026, 12, 1), dt.date(9999, 12, 31)))
    stored.append((92, None, jan(1), jan(3)))
    requests = [(i, draw.randint(1, 92), jan(s := draw.randint(1, 340)), jan(s + draw.randint(0, 4))) for i in range(300)]
    assert moves(spark, requests, stored) == model_of_moves(requests, stored)


def test_rescheduled_snapshot_and_quarantine(spark, tmp_path):
    root = data_dir("sf0.01")
    rows = changes.reschedule_conferences(spark, root, str(tmp_path / "run")).collect()
    requests = {r.change_id: r for r in spark.read.parquet(f"{root}/booking_change.parquet").collect()}
    stored = {r.conference_id: r for r in spark.read.parquet(f"{root}/conference.parquet").collect()}
    assert {r.change_id for r in rows} == set(requests) and len(rows) == len(requests)
    valid = [tuple(requests[r.change_id]) for r in rows if r.rule in (None, "venue_taken")]
    expected = model_of_moves(valid, [(c, r.venue_id, r.start_date, r.end_date) for c, r in stored.items()])
    assert {r.change_id: r.accepted for r in rows if r.change_id in expected} == expected
    dates = {c: (r.start_date, r.end_date) for c, r in stored.items()}
    for change in sorted(c for c, accepted in expected.items() if accepted):
        dates[requests[change].conference_id] = requests[change].start_date, requests[change].end_date
    written = spark.read.parquet(str(tmp_path / "run/snapshot/conference")).collect()
    assert {r.conference_id: (r.start_date, r.end_date) for r in written} == dates
    refused = spark.read.parquet(str(tmp_path / "run/quarantine/booking_change"))
    assert refused.count() == sum(not r.accepted for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_free_dates_are_the_first_that_fit(spark, folder):
    booked = sorted(spark.read.parquet(f"{data_dir(folder)}/conference.parquet").select(*[c.split()[0] for c in BOOKING.split(", ")]).collect())
    admitted, refused, expected = {}, [], set()
    for row in booked:
        if row.start_date <= row.end_date:
            dates = row.start_date, row.end_date
            held = admitted.setdefault(row.venue_id, [])
            refused.append(row) if any(meets(dates, d) for d in held) else held.append(dates)
    for row in refused:
        start, length = row.start_date, row.end_date - row.start_date
        while any(meets((start, start + length), d) for d in admitted[row.venue_id]):
            start += DAY
        expected.add((row.conference_id, row.venue_id, start, start + length))
    found = [tuple(r) for r in planning.suggest_free_dates(spark, data_dir(folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_forms_are_typed_or_quarantined(spark, tmp_path):
    # Made-up forms with badly written numbers and dates.
    cases = [
        ("0007", "2026-01-02", "2026-01-01", " -5 ", []),
        ("+9223372036854775807", " 0001-01-01 ", "9999-12-31", None, []),
        ("9223372036854775808", "2026-02-30", "2026-2-03", "1.0", ["cost", "start_date", "end_date", "venue_id"]),
        ("", "0000-01-01", " ", "\t7", ["cost", "start_date", "end_date", "venue_id"]),
        ("0" * 60 + "12", "2026-01-02\n", None, "7\n", ["start_date", "venue_id"]),
    ]
    forms = [(i, "s", None, "f", *case[:4]) for i, case in enumerate(cases)]
    schema = "form_id long, sponsor string, description string, funder string, cost string, start_date string, end_date string, venue_id string"
    spark.createDataFrame(forms, schema).write.parquet(str(tmp_path / "booking_form.parquet"))
    rows = changes.load_booking_forms(spark, str(tmp_path), str(tmp_path / "run")).orderBy("form_id").collect()
    assert [r.bad_fields for r in rows] == [case[4] for case in cases]
    assert [r.cost for r in rows] == [7, 2**63 - 1, None, None, 12] and rows[0].venue_id == -5
    assert rows[1].start_date == dt.date(1, 1, 1) and rows[1].end_date == dt.date(9999, 12, 31)
    assert spark.read.parquet(str(tmp_path / "run/snapshot/booking_form")).count() == 2
    bad = spark.read.parquet(str(tmp_path / "run/quarantine/booking_form")).orderBy("form_id").collect()
    assert [tuple(r)[:8] for r in bad] == forms[2:]


def whole(text):
    text = text and text.strip(" ")
    return int(text) if text and re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63 else None


def real_day(text):
    try:
        return dt.date.fromisoformat(text.strip(" ")) if text and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text.strip(" ")) else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forms_are_booked_one_by_one(spark, tmp_path, folder):
    root, out = data_dir(folder), str(tmp_path / "run")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ("booking_form", "conference", "venue", "funder", "hosting")}
    budget, venues = {r.funder: r.budget for r in t["funder"]}, {r.venue_id for r in t["venue"]}
    held, spent, ends = {}, {}, {}
    for r in t["conference"]:
        held.setdefault(r.venue_id, []).append((r.start_date, r.end_date))
        spent[r.funder] = spent.get(r.funder, 0) + max(r.cost or 0, 0)
    last = {r.conference_id: r.end_date for r in t["conference"]}
    for r in t["hosting"]:
        if r.conference_id in last:
            ends[r.venue_id] = max(ends.get(r.venue_id, dt.date.min), last[r.conference_id])
    expected, links, new = [], [], max(last)
    for f in sorted(t["booking_form"], key=lambda f: f.form_id):
        typed = {"cost": whole(f.cost), "start_date": real_day(f.start_date), "end_date": real_day(f.end_date), "venue_id": whole(f.venue_id)}
        cost, start, end, venue = typed.values()
        long = any(text and len(text.rstrip(" ")) > n for text, n in ((f.sponsor, 30), (f.funder, 30), (f.description, 100)))
        rule = (
            "bad_value" if any(f[c] is not None and v is None for c, v in typed.items())
            else "not_null" if None in (f.description, f.funder, *typed.values())
            else "max_length" if long else "range" if cost < 0 else "invalid_interval" if end < start
            else "foreign_key" if venue not in venues
            else "over_budget" if budget.get(f.funder) is not None and cost > budget[f.funder] - spent.get(f.funder, 0)
            else "venue_taken" if any(meets((start, end), d) for d in held.get(venue, [])) else None
        )
        if rule is None:
            new += 1
            held.setdefault(venue, []).append((start, end))
            spent[f.funder] = spent.get(f.funder, 0) + cost
            if venue not in ends or start > ends[venue]:
                ends[venue] = end
                links.append((new, venue))
        expected.append((f.form_id, rule is None, rule, None if rule else new))
    assert sorted(map(tuple, changes.book_conferences_from_forms(spark, root, out).collect())) == expected
    written = spark.read.parquet(f"{out}/snapshot/conference")
    assert written.columns == list(t["conference"][0].__fields__) and written.count() == len(t["conference"]) + sum(e[1] for e in expected)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/snapshot/hosting").collect())) == sorted([*map(tuple, t["hosting"]), *links])
    assert spark.read.parquet(f"{out}/quarantine/booking_form").count() == sum(not e[1] for e in expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_ids_are_gone_and_nothing_else_is(spark, tmp_path, folder):
    root = data_dir(folder)
    rows = changes.merge_participant_records(spark, root, str(tmp_path / "run")).collect()
    kept = {m: r.participant_id for r in rows for m in r.merged_ids}
    members = set(kept) | set(kept.values())
    before, after = ({n: spark.read.parquet(f"{p}/{n}{x}").collect() for n in ("participant", "admission", "talk")}
                     for p, x in ((root, ".parquet"), (str(tmp_path / "run/snapshot"), "")))
    assert rows and {r.participant_id for r in after["participant"]} == {r.participant_id for r in before["participant"]} - set(kept)
    first, others = {}, []
    for r in before["admission"]:
        if r.participant_id in members:
            key = r.session_id, kept.get(r.participant_id, r.participant_id)
            first[key] = min(first.get(key, dt.datetime.max), r.admitted_at or dt.datetime.max)
        else:
            others.append(tuple(r))
    theirs = [r for r in after["admission"] if r.participant_id in members]
    assert len(theirs) == len(first) and {(r.session_id, r.participant_id): r.admitted_at or dt.datetime.max for r in theirs} == first
    assert sorted(map(str, others)) == sorted(str(tuple(r)) for r in after["admission"] if r.participant_id not in members)

    def entries(talk, names):
        return talk.feedback and [f and (names.get(f.participant_id, f.participant_id), f.comment, f.posted_at) for f in talk.feedback]

    assert sorted(str((t.talk_id, entries(t, kept))) for t in before["talk"]) == sorted(str((t.talk_id, entries(t, {}))) for t in after["talk"])
