"""Order-dependent folds equal a plain sequential walk over the rows, on generated inputs.

Inputs are small rows made up by hypothesis: a few funders and venues so keys repeat, tight
budgets, NULL funders and budgets, zero costs, inverted and one-day intervals.
"""

from __future__ import annotations

import datetime as dt
import random
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import admission, hosting
from tessera.operators.prefix import prefix_by_key

FUNDERS = ["A", "B", "C", None]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

budget_rows = st.lists(
    st.tuples(st.sampled_from(FUNDERS), st.integers(min_value=0, max_value=60)), min_size=1, max_size=40
)
budget_table = st.fixed_dictionaries({f: st.one_of(st.none(), st.integers(min_value=0, max_value=150)) for f in ["A", "B"]})


@SETTINGS
@given(rows=budget_rows, budgets=budget_table)
def test_budget_gate_equals_sequential(spark, rows, budgets):
    batch = spark.createDataFrame([(i + 1, f, c) for i, (f, c) in enumerate(rows)], "conference_id long, funder string, cost long")
    funder = spark.createDataFrame(list(budgets.items()), "funder string, budget long")
    got = {r["conference_id"]: (r["accepted"], r["spent_before"]) for r in admission.admit_within_budget(batch, funder).collect()}
    spent: dict[str, int] = {}
    expected = {}
    for i, (f, c) in enumerate(rows):
        budget = budgets.get(f) if f is not None else None
        before = spent.get(f, 0) if f is not None else 0
        ok = budget is None or c <= budget - before
        if ok and f is not None:
            spent[f] = before + c
        expected[i + 1] = (ok, before)
    assert got == expected


day = st.integers(min_value=0, max_value=30)
booking_rows = st.lists(st.tuples(st.sampled_from([1, 2, None]), day, st.integers(min_value=-2, max_value=5)), min_size=1, max_size=30)
BASE = dt.date(2024, 1, 1)


def _bookings(spark, rows):
    data = [(i + 1, v, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for i, (v, s, n) in enumerate(rows)]
    return data, spark.createDataFrame(data, "conference_id long, venue_id long, start_date date, end_date date")


@SETTINGS
@given(rows=booking_rows)
def test_venue_gate_equals_sequential(spark, rows):
    data, df = _bookings(spark, rows)
    got = {r["conference_id"]: r["accepted"] for r in admission.admit_bookings(df).collect()}
    taken: dict[int, list] = {}
    expected = {}
    for cid, v, s, e in data:
        if e < s:
            expected[cid] = False
            continue
        clash = v is not None and any(a <= e and b >= s for a, b in taken.get(v, []))
        if not clash:
            taken.setdefault(v, []).append((s, e))
        expected[cid] = not clash
    assert got == expected


def one_by_one(rows, budgets):
    """Rules of requests (id, funder, cost, venue, start, end), of which refused ones leave no trace."""
    spent, taken, out = {}, {}, {}
    for i, f, c, v, s, e in rows:
        budget = budgets.get(f)
        if budget is not None and c > budget - spent.get(f, 0):
            out[i] = "over_budget"
        elif v is not None and any(a <= e and b >= s for a, b in taken.get(v, [])):
            out[i] = "venue_taken"
        else:
            out[i] = None
            spent[f] = spent.get(f, 0) + c
            taken.setdefault(v, []).append((s, e))
    return out


REQUEST = "conference_id long, funder string, cost long, venue_id long, start_date date, end_date date"


def requests(seed: int, n: int, days: int):
    """Made-up requests of which two thirds share one funder and half share one venue."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(days=rng.randrange(days))
        rows.append((i, rng.choice(["A", "A", "B"]), rng.randrange(100), rng.choice([1, 1, 2, 3]), start, start + dt.timedelta(days=rng.randrange(5))))
    return rows, {"A": 12 * n, "B": None if seed % 2 else 2 * n}


@pytest.mark.parametrize("seed, n, days, walk_rows", [(2, 300, 300, 0), (3, 2000, 4000, 200), (4, 300, 300, 1000)])
def test_budget_and_dates_are_decided_together(spark, seed, n, days, walk_rows):
    rows, budgets = requests(seed, n, days)
    funder = spark.createDataFrame(list(budgets.items()), "funder string, budget long")
    with patch.object(admission, "WALK_ROWS", walk_rows):
        got = admission.admit_requests(spark.createDataFrame(rows, REQUEST), funder).collect()
    expected = one_by_one(rows, budgets)
    assert set(expected.values()) == {None, "over_budget", "venue_taken"}
    assert {r.conference_id: r.rule for r in got} == expected
    assert all(r.accepted == (r.rule is None) for r in got)


def test_many_rows_are_settled_like_few(spark):
    """Each gate on its own gives the same answers in passes over the cluster as in one task."""
    rows, budgets = requests(6, 400, 300)
    batch = spark.createDataFrame(rows, REQUEST)
    funder = spark.createDataFrame(list(budgets.items()), "funder string, budget long")
    answers = []
    for walk_rows in (1000, 20):
        with patch.object(admission, "WALK_ROWS", walk_rows):
            answers.append([sorted(map(tuple, x.collect())) for x in (admission.admit_within_budget(batch, funder), admission.admit_bookings(batch))])
    assert answers[0] == answers[1]


def test_decisions_do_not_depend_on_batches(spark):
    rows, budgets = requests(5, 300, 200)
    funder = spark.createDataFrame(list(budgets.items()), "funder string, budget long")
    expected = one_by_one(rows, budgets)
    found = {}
    for a, b in ((0, 7), (7, 90), (90, 300)):
        stored = spark.createDataFrame([r for r in rows[:a] if found[r[0]] is None], REQUEST)
        spent = stored.groupBy("funder").agg(F.sum("cost").alias("spent"))
        got = admission.admit_requests(spark.createDataFrame(rows[a:b], REQUEST), funder, spent, stored)
        found |= {r.conference_id: r.rule for r in got.collect()}
    assert found == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, None]), day, st.integers(min_value=-2, max_value=5)), min_size=1, max_size=40))
def test_hosting_links_equal_sequential(spark, rows):
    data, df = _bookings(spark, rows)
    stored = {2: BASE + dt.timedelta(days=9)}
    latest = spark.createDataFrame(list(stored.items()), "venue_id long, latest_end date")
    for last, known in (({}, None), (dict(stored), latest)):
        got = {r["conference_id"]: r["linked"] for r in hosting.derive_hosting(df, latest=known).collect()}
        expected = {}
        for cid, v, s, e in data:
            ok = e >= s and v is not None and (v not in last or s > last[v])
            if ok:
                last[v] = e
            expected[cid] = ok
        assert got == expected


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.one_of(st.none(), st.integers(min_value=-(10**12), max_value=10**12))),
        min_size=1,
        max_size=60,
    )
)
def test_prefix_equals_sequential(spark, rows):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k long, seq long, v long")
    for how in ("sum", "max"):
        got = {r["seq"]: r["before"] for r in prefix_by_key(df, "k", ["seq"], "v", how).collect()}
        acc: dict[int, int] = {}
        expected = {}
        for i, (k, v) in enumerate(rows):
            expected[i] = acc.get(k)
            if v is not None:
                acc[k] = v if k not in acc else (acc[k] + v if how == "sum" else max(acc[k], v))
        assert got == expected


def test_results_do_not_depend_on_partitioning(spark):
    """The running totals and the folds give the same answer for 1, 3 and 17 shuffle partitions."""
    rows = [(1 if i % 3 == 0 else i % 7, i, (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    bookings = spark.createDataFrame(
        [(i, i % 3, dt.date(2024, 1, 1) + dt.timedelta(days=(i * 5) % 60), dt.date(2024, 1, 1) + dt.timedelta(days=(i * 5) % 60 + i % 4)) for i in range(1, 200)],
        "conference_id long, venue_id long, start_date date, end_date date",
    )
    costs = spark.createDataFrame([(i, ["A", "B", None][i % 3], (i * 13) % 9) for i in range(1, 200)], "conference_id long, funder string, cost long")
    funder = spark.createDataFrame([("A", 120), ("B", 40)], "funder string, budget long")
    original = spark.conf.get("spark.sql.shuffle.partitions")
    answers = []
    try:
        for n in (1, 3, 17):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            answers.append(
                (
                    sorted(tuple(r) for r in prefix_by_key(df, "k", ["seq"], "v", "sum").collect()),
                    sorted(tuple(r) for r in admission.admit_bookings(bookings).collect()),
                    sorted(tuple(r) for r in hosting.derive_hosting(bookings).collect()),
                    sorted(tuple(r) for r in admission.admit_within_budget(costs, funder).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert answers[0] == answers[1] == answers[2]
