"""Shared tables name nobody, keep every row, and show no rare detail."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.plans.sharing import share_anonymous_data
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_tables(spark, tmp_path, folder):
    root, out = data_dir(folder), str(tmp_path / "run")
    key = {r.participant_id: r for r in share_anonymous_data(spark, root, out).collect()}
    before = {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ("participant", "admission", "talk")}
    after = {n: spark.read.parquet(f"{out}/snapshot/{n}").collect() for n in before}
    feedback = {e.participant_id for t in before["talk"] for e in t.feedback or [] if e}
    assert set(key) == ({r.participant_id for n in ("participant", "admission") for r in before[n]} | feedback) - {None}
    assert len({r.pseudonym for r in key.values()}) == len(key)
    assert {n: len(rows) for n, rows in after.items()} == {n: len(rows) for n, rows in before.items()}

    own = [(r.birth_date and r.birth_date.year, (r.institution or "").strip(" ") or None) for r in before["participant"]]
    common = Counter(own)
    own = [(year, name if common[(year, name)] >= 5 else None) for year, name in own]
    common = Counter(own)
    own = [(year if name or common[(year, None)] >= 5 else None, name) for year, name in own]
    assert {r.participant_id: x for r, x in zip(before["participant"], own)} == {
        i: (r.birth_year, r.institution) for i, r in key.items() if i in {p.participant_id for p in before["participant"]}
    }
    names = {i: r.pseudonym for i, r in key.items()} | {None: None}
    assert Counter((r.session_id, names[r.participant_id]) for r in before["admission"]) == Counter((r.session_id, r.pseudonym) for r in after["admission"])
    told = {r.talk_id: r.feedback and [(e.pseudonym, e.posted_at) for e in r.feedback] for r in after["talk"]}
    assert told == {r.talk_id: r.feedback and [(names[e.participant_id], e.posted_at) for e in r.feedback] for r in before["talk"]}
