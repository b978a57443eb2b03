"""Conference ingest against a plain sequential model of the same rules, row by row in id order."""

from __future__ import annotations

import glob
import os
import tempfile

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import conferences as C
from tessera.plans import streams as S
from tests.conftest import data_dir

LIMITS = {"description": 100, "sponsor": 30, "funder": 30}
REQUIRED = ("conference_id", "description", "funder", "cost", "start_date", "end_date", "venue_id")


def sequential(root: str) -> dict[int, tuple]:
    """Decisions (accepted, rule, linked) per conference id, one row at a time."""
    rows = pq.read_table(os.path.join(root, "conference.parquet")).to_pylist()
    venues = {r["venue_id"] for r in pq.read_table(os.path.join(root, "venue.parquet")).to_pylist()}
    budgets = {r["funder"]: r["budget"] for r in pq.read_table(os.path.join(root, "funder.parquet")).to_pylist()}
    seen: set[int] = set()
    spent: dict[str, int] = {}
    booked: dict[int, list] = {}
    last_end: dict[int, object] = {}
    out = {}
    for r in sorted(rows, key=lambda r: r["conference_id"]):
        rule = None
        if any(r[c] is None for c in REQUIRED):
            rule = "not_null"
        elif any(r[c] is not None and len(r[c].rstrip(" ")) > n for c, n in LIMITS.items()):
            rule = "max_length"
        elif r["cost"] < 0:
            rule = "range"
        elif r["end_date"] < r["start_date"]:
            rule = "invalid_interval"
        elif r["venue_id"] not in venues:
            rule = "foreign_key"
        elif r["conference_id"] in seen:
            rule = "primary_key"
        if rule is None:
            seen.add(r["conference_id"])
            budget = budgets.get(r["funder"])
            if budget is not None and r["cost"] > budget - spent.get(r["funder"], 0):
                rule = "over_budget"
        if rule is None:
            clash = any(s <= r["end_date"] and e >= r["start_date"] for s, e in booked.get(r["venue_id"], []))
            if clash:
                rule = "venue_taken"
            else:
                booked.setdefault(r["venue_id"], []).append((r["start_date"], r["end_date"]))
                spent[r["funder"]] = spent.get(r["funder"], 0) + r["cost"]
        linked = False
        if rule is None:
            prev = last_end.get(r["venue_id"])
            if prev is None or r["start_date"] > prev:
                linked = True
                last_end[r["venue_id"]] = r["end_date"] if prev is None else max(prev, r["end_date"])
        out[r["conference_id"]] = (rule is None, rule, linked)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_batch_ingest_matches_sequential_model(spark, folder):
    root = data_dir(folder)
    got = {r["conference_id"]: (r["accepted"], r["rule"], r["linked"]) for r in C.ingest_conference_batch(spark, root).collect()}
    assert got == sequential(root)


def land(rows: pa.Table, root: str, i: int) -> None:
    """Write file ``i`` of the conference table, a minute younger than the one before: files are read by age."""
    path = os.path.join(root, "conference.parquet", f"part-{i}.parquet")
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + 60 * i,) * 2)


def test_stream_ingest_matches_batch_decisions(spark):
    """Spread over micro-batches, the decisions equal the batch run's decisions."""
    source = data_dir("sf0.1")
    root = tempfile.mkdtemp(prefix="tessera-conf-stream-")
    for name in ("funder", "venue", "hosting"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(os.path.join(source, "conference.parquet")).sort_by("conference_id")
    os.makedirs(os.path.join(root, "conference.parquet"))
    step = -(-table.num_rows // 3)
    for i in range(3):
        land(table.slice(i * step, step), root, i)
    streamed = {r["conference_id"]: (r["accepted"], r["rule"], r["linked"]) for r in S.stream_conference_ingest(spark, root, max_files_per_trigger=1).collect()}
    batch = {r["conference_id"]: (r["accepted"], r["rule"], r["linked"]) for r in C.ingest_conference_batch(spark, root).collect()}
    assert set(streamed) == set(batch)
    differing = [k for k in batch if streamed[k] != batch[k]]
    assert not differing, [(k, batch[k], streamed[k]) for k in differing[:5]]


def small_root() -> str:
    """Made-up tables: tight budgets, a shared venue, an unknown funder and a NULL budget."""
    root = tempfile.mkdtemp(prefix="tessera-conf-small-")
    d = dt.date

    def write(name, rows, schema):
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema(schema)), os.path.join(root, f"{name}.parquet"))

    write("venue", [{"venue_id": 1, "street": "Via Roma", "street_no": 1, "city": "Napoli"},
                    {"venue_id": 2, "street": "Via Po", "street_no": 2, "city": "Torino"}],
          [("venue_id", pa.int64()), ("street", pa.string()), ("street_no", pa.int32()), ("city", pa.string())])
    write("funder", [{"funder": "A", "budget": 100}, {"funder": "B", "budget": None}, {"funder": "C", "budget": 50}],
          [("funder", pa.string()), ("budget", pa.int64())])
    write("hosting", [], [("conference_id", pa.int64()), ("venue_id", pa.int64())])
    rows = [
        (1, "A", 60, d(2024, 1, 1), d(2024, 1, 3), 1),    # accepted, A has 40 left
        (2, "A", 50, d(2024, 2, 1), d(2024, 2, 2), 2),    # over budget
        (3, "A", 40, d(2024, 1, 3), d(2024, 1, 4), 1),    # fits exactly, but meets 1 on its last day
        (4, "A", 40, d(2024, 3, 1), d(2024, 3, 1), 1),    # 3 was refused and spent nothing
        (5, "B", 10**9, d(2024, 4, 1), d(2024, 4, 2), 2),  # NULL budget passes
        (6, "Z", 10**9, d(2024, 5, 1), d(2024, 5, 2), 2),  # unknown funder passes
        (7, "C", 0, d(2024, 6, 2), d(2024, 6, 1), 2),     # inverted interval
        (8, "C", -1, d(2024, 6, 1), d(2024, 6, 1), 2),    # negative cost
        (9, "C", 50, d(2024, 7, 1), d(2024, 7, 1), 9),    # unknown venue
        (10, "C", 50, d(2024, 5, 2), d(2024, 5, 5), 2),   # meets 6 on one day
        (11, "C", 50, d(2024, 8, 1), d(2024, 8, 1), 2),   # 10 was refused, so C still has 50
    ]
    write("conference", [
        {"conference_id": i, "sponsor": None, "description": f"conference {i}", "funder": f, "cost": c,
         "start_date": s, "end_date": e, "venue_id": v, "requested_at": None}
        for i, f, c, s, e, v in rows
    ], [("conference_id", pa.int64()), ("sponsor", pa.string()), ("description", pa.string()), ("funder", pa.string()),
        ("cost", pa.int64()), ("start_date", pa.date32()), ("end_date", pa.date32()), ("venue_id", pa.int64()),
        ("requested_at", pa.timestamp("us"))])
    return root


def test_budget_and_venue_gates_on_small_rows(spark):
    root = small_root()
    got = {r["conference_id"]: (r["accepted"], r["rule"], r["linked"]) for r in C.ingest_conference_batch(spark, root).collect()}
    assert got == sequential(root)
    assert got[2] == (False, "over_budget", False)
    assert got[3] == (False, "venue_taken", False)
    assert got[4] == (True, None, True)
    assert got[10] == (False, "venue_taken", False)
    assert got[11] == (True, None, True)
    assert got[5][0] and got[6][0] and got[1] == (True, None, True)


def test_stream_ingest_survives_restart_and_replay(spark):
    from tests.test_streams import drop_last_commit

    source = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="tessera-conf-restart-")
    for name in ("funder", "venue", "hosting"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(os.path.join(source, "conference.parquet")).sort_by("conference_id")
    os.makedirs(os.path.join(root, "conference.parquet"))
    step = -(-table.num_rows // 3)
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-conf-restart-out-"), "run")

    def arrive(i):
        land(table.slice(i * step, step), root, i)

    arrive(0)
    arrive(1)
    S.stream_conference_ingest(spark, root, out=out, max_files_per_trigger=1)
    arrive(2)
    S.stream_conference_ingest(spark, root, out=out, max_files_per_trigger=1)
    drop_last_commit(out)
    result = S.stream_conference_ingest(spark, root, out=out, max_files_per_trigger=1)
    streamed = {r["conference_id"]: (r["accepted"], r["rule"], r["linked"]) for r in result.collect()}
    assert len(streamed) == result.count() == table.num_rows
    assert streamed == sequential(source)

    def written(name):
        paths = glob.glob(os.path.join(out, name, "batch=*", "attempt=*", "**", "*.parquet"), recursive=True)
        return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]

    decided = sequential(source)
    rows = {r["conference_id"]: r for r in table.to_pylist()}
    assert sorted(r["conference_id"] for r in written("conference")) == sorted(i for i, d in decided.items() if d[0])
    assert sorted(r["conference_id"] for r in written("quarantine")) == sorted(i for i, d in decided.items() if not d[0])
    links = [(r["conference_id"], r["venue_id"]) for r in written("hosting")]
    assert sorted(links) == sorted((i, rows[i]["venue_id"]) for i, d in decided.items() if d[2])
