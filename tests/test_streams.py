"""Streaming jobs over admissions and talks that arrive as several files, with stops and replays.

The arriving files are cut from the sf0.01 tables by the test: the newest rows arrive first,
so later files carry rows with older times that must displace or join earlier results.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tessera.plans import streams as S
from tests.oracle import diff

STATIC = ("conference", "conf_session", "participant", "venue_capacity")


def arrival_root(source: str, table: str, parts: int, order_by: str) -> tuple[str, list]:
    """A fresh folder with the static tables and ``table`` cut into ``parts`` files, newest first."""
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    for name in STATIC:
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    order = pc.sort_indices(rows, sort_keys=[(order_by, "descending")], null_placement="at_start")
    rows = rows.take(order)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * size, size) for i in range(parts)]
    return root, chunks


def land(root: str, table: str, chunks, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(root, f"{table}.parquet", f"part-{i:03d}.parquet"))


def drop_last_commit(out: str) -> None:
    """Forget that the last micro-batch committed, so the next run replays it."""
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "*", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert commits
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_sessions_are_not_copied_for_a_broadcast(spark):
    sessions = spark.createDataFrame([(1, 10), (2, 20)], "session_id bigint, conference_id bigint")
    admissions = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, 5)], "session_id bigint, participant_id bigint")
    joined = S._with_session(admissions, sessions)
    assert sorted(tuple(r) for r in joined.select("session_id", "participant_id", "conference_id").collect()) == [(1, 5, 10), (1, 6, 10), (2, 5, 20)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_admissions_of_one_batch_are_settled_once(spark, tmp_path, monkeypatch):
    """Rows already settled within their batch are not grouped again for the result; repeats go to the quarantine."""
    rows = [(1, 5, "si", "no", 2), (1, 5, "no", "no", 1), (1, 5, "no", "no", 1), (2, 5, "no", "s", 3), (9, 5, "no", "no", 1), (2, 6, None, "no", 1)]
    admissions = spark.createDataFrame(rows, "session_id bigint, participant_id bigint, is_special string, is_keynote string, at int")
    at = "timestamp_ntz'2026-04-01 00:00:00' + make_dt_interval(at) as admitted_at"
    admissions.selectExpr("session_id", "participant_id", "is_special", "is_keynote", at).coalesce(1).write.parquet(f"{tmp_path}/admission.parquet")
    spark.range(1, 3).selectExpr("id as session_id").write.parquet(f"{tmp_path}/conf_session.parquet")
    spark.range(5, 7).selectExpr("id as participant_id").write.parquet(f"{tmp_path}/participant.parquet")
    settled, keep_first = [], S.G.keep_first
    monkeypatch.setattr(S.G, "keep_first", lambda *args: settled.append(args) or keep_first(*args))
    out = f"{tmp_path}/out"
    result = S.stream_admission_ingest(spark, str(tmp_path), out)
    assert {tuple(r)[:4] + (r.admitted_at.day,) for r in result.collect()} == {(1, 5, False, False, 2), (2, 5, False, True, 4)}
    rules = [r.rule for r in spark.read.parquet(f"{out}/quarantine/batch=0").collect()]
    assert sorted(rules) == ["foreign_key", "not_null", "primary_key", "primary_key"]
    assert len(settled) == 2
