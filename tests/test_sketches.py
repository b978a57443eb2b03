"""Approximate jobs stay within their error bounds against exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

from tessera.plans import sketches as S
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    root = data_dir(folder)
    est = dict(S.approx_distinct_participants(spark, root).collect())
    exact = dict(
        duck(root)
        .sql(
            "SELECT s.conference_id, count(DISTINCT a.participant_id) FROM admission a "
            "JOIN conf_session s USING (session_id) JOIN conference USING (conference_id) GROUP BY 1"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_quantiles_rank_bound(spark, folder):
    root = data_dir(folder)
    got = S.approx_session_size_quantiles(spark, root).collect()
    sizes = sorted(r[0] for r in duck(root).sql("SELECT count(DISTINCT participant_id) FROM admission GROUP BY session_id").fetchall())
    n = len(sizes)
    assert sorted(r["q"] for r in got) == list(S.SIZE_QUANTILES)
    for r in got:
        below = sum(1 for s in sizes if s < r["size"])
        upto = sum(1 for s in sizes if s <= r["size"])
        assert r["size"] in sizes
        assert below - 0.01 * n <= r["q"] * n <= upto + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_sessions_bounds(spark, folder):
    root = data_dir(folder)
    got = dict(S.approx_heavy_sessions(spark, root).collect())
    con = duck(root)
    total = con.sql("SELECT count(*) FROM admission").fetchall()[0][0]
    exact = dict(con.sql("SELECT session_id, count(*) FROM admission GROUP BY 1").fetchall())
    for k, v in exact.items():
        if v >= 0.01 * total:
            assert k in got
        if v < 0.005 * total:
            assert k not in got
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
