"""The clean snapshot is whole and consistent: every input row is either clean or quarantined,
keys are unique and every reference in the clean tables names a clean parent row."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tessera.model import REFERENCES, TABLES
from tessera.plans import snapshots as P
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_snapshot_is_whole_and_consistent(spark, folder):
    root = data_dir(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-clean-"), "run")
    counts = {}
    for r in P.build_clean_snapshot(spark, root, out=out).collect():
        counts.setdefault(r["table_name"], {})[r["outcome"]] = r["rows"]
    con = duckdb.connect()
    for name, meta in TABLES.items():
        con.execute(f"CREATE VIEW clean_{name} AS SELECT * FROM read_parquet('{out}/snapshot/{name}/*.parquet')")
        total = con.sql(f"SELECT count(*) FROM read_parquet('{root}/{name}.parquet')").fetchall()[0][0]
        assert sum(counts[name].values()) == total, name
        assert con.sql(f"SELECT count(*) FROM clean_{name}").fetchall()[0][0] == counts[name]["clean"]
        key = ", ".join(meta.key)
        assert con.sql(f"SELECT count(*) FROM (SELECT {key} FROM clean_{name} GROUP BY {key} HAVING count(*) > 1)").fetchall()[0][0] == 0
    for ref in REFERENCES:
        orphans = con.sql(
            f"SELECT count(*) FROM clean_{ref.child} c WHERE c.{ref.column} IS NOT NULL AND c.{ref.column} NOT IN "
            f"(SELECT {ref.parent_column} FROM clean_{ref.parent})"
        ).fetchall()[0][0]
        assert orphans == 0, ref
    long_text = con.sql("SELECT count(*) FROM clean_participant WHERE length(rtrim(email, ' ')) > 30").fetchall()[0][0]
    assert long_text == 0
    overlaps = con.sql(
        "SELECT count(*) FROM clean_conference a JOIN clean_conference b USING (venue_id) "
        "WHERE a.conference_id < b.conference_id AND a.start_date <= b.end_date AND a.end_date >= b.start_date"
    ).fetchall()[0][0]
    overspent = con.sql(
        "SELECT count(*) FROM (SELECT funder, sum(cost) AS spent FROM clean_conference GROUP BY funder) JOIN clean_funder USING (funder) WHERE spent > budget"
    ).fetchall()[0][0]
    assert overlaps == overspent == 0
