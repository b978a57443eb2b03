"""Referential actions leave consistent snapshots: nothing names a deleted or re-keyed row,
and every row the statement does not touch is unchanged."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tessera.plans import actions as A
from tests.conftest import data_dir


def _run(spark, job, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-action-"), "run")
    result = job(spark, data_dir(folder), out=out)
    con = duckdb.connect()
    con.register("result", result.toPandas())
    return con, out


def _snap(out, name):
    return f"read_parquet('{out}/snapshot/{name}/*.parquet')"


def _src(folder, name):
    return f"read_parquet('{data_dir(folder)}/{name}.parquet')"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_participant_delete_leaves_no_admission_behind(spark, folder):
    con, out = _run(spark, A.delete_participants_cascade, folder)
    left = con.sql(f"SELECT count(*) FROM {_snap(out, 'admission')} WHERE participant_id IN (SELECT participant_id FROM result)").fetchall()[0][0]
    assert left == 0
    removed = con.sql("SELECT sum(removed_admissions) FROM result").fetchall()[0][0]
    before = con.sql(f"SELECT count(*) FROM {_src(folder, 'admission')}").fetchall()[0][0]
    after = con.sql(f"SELECT count(*) FROM {_snap(out, 'admission')}").fetchall()[0][0]
    assert after == before - removed
    kept = con.sql(
        f"SELECT count(*) FROM (SELECT * FROM {_src(folder, 'admission')} WHERE participant_id NOT IN (SELECT participant_id FROM result) "
        f"EXCEPT ALL SELECT * FROM {_snap(out, 'admission')})"
    ).fetchall()[0][0]
    assert kept == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conference_delete_leaves_no_reference_behind(spark, folder):
    con, out = _run(spark, A.delete_conferences_cascade, folder)
    for child in ("conf_session", "hosting"):
        left = con.sql(
            f"SELECT count(*) FROM {_snap(out, child)} WHERE conference_id IN (SELECT conference_id FROM result WHERE deleted)"
        ).fetchall()[0][0]
        assert left == 0, child
    blocked_kept = con.sql(
        f"SELECT count(*) FROM result r WHERE NOT deleted AND conference_id NOT IN (SELECT conference_id FROM {_snap(out, 'conference')})"
    ).fetchall()[0][0]
    assert blocked_kept == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_participant_rekey_rewrites_every_admission(spark, folder):
    con, out = _run(spark, A.update_cascade_participants, folder)
    stale = con.sql(
        f"SELECT count(*) FROM {_snap(out, 'admission')} WHERE participant_id IN (SELECT participant_id FROM result WHERE updated)"
    ).fetchall()[0][0]
    assert stale == 0
    before = con.sql(f"SELECT count(*) FROM {_src(folder, 'admission')}").fetchall()[0][0]
    after = con.sql(f"SELECT count(*) FROM {_snap(out, 'admission')}").fetchall()[0][0]
    assert before == after
    moved = con.sql(
        f"SELECT count(*) FROM {_snap(out, 'admission')} WHERE participant_id IN (SELECT new_id FROM result WHERE updated)"
    ).fetchall()[0][0]
    assert moved == con.sql("SELECT coalesce(sum(rewritten_admissions), 0) FROM result WHERE updated").fetchall()[0][0]
