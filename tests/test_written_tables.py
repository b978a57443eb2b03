"""The tables that ingest and booking jobs write: together they hold every input row once, and they fit the answer."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.model import TABLES
from tessera.plans import bookings, conferences, ingest
from tests.conftest import data_dir


def rows(spark, path: str, columns) -> Counter:
    return Counter(map(tuple, spark.read.parquet(path).select(*columns).collect()))


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.ingest_admission_batch, "admission"),
        (ingest.ingest_talk_batch, "talk"),
        (ingest.ingest_session_batch, "conf_session"),
        (ingest.ingest_management_batch, "management"),
        (ingest.ingest_hosting_batch, "hosting"),
        (ingest.ingest_extra_batch, "extra"),
        (conferences.ingest_conference_batch, "conference"),
        (bookings.admit_bookings, "conference"),
    ],
)
def test_snapshot_and_quarantine_hold_all_rows(spark, tmp_path, job, table):
    root, out, key = data_dir("odd"), str(tmp_path / "run"), TABLES[table].key
    job(spark, root, out=out)
    accepted, refused = rows(spark, f"{out}/snapshot/{table}", key), rows(spark, f"{out}/quarantine/{table}", key)
    assert accepted + refused == rows(spark, f"{root}/{table}.parquet", key)
    assert max(accepted.values()) == 1 and refused
    assert spark.read.parquet(f"{out}/quarantine/{table}").where("rule IS NULL").count() == 0


def test_written_links_costs_and_registrations_fit_the_answers(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "run")
    linked = bookings.derive_hosting(spark, root, out=f"{out}/a").where("linked").select("conference_id", "venue_id")
    assert rows(spark, f"{out}/a/snapshot/hosting", ["conference_id", "venue_id"]) == Counter(map(tuple, linked.collect()))
    costs = bookings.roll_up_costs(spark, root, out=f"{out}/b").select("conference_id", "new_cost")
    assert rows(spark, f"{out}/b/snapshot/conference", ["conference_id", "cost"]) == Counter(map(tuple, costs.collect()))
    venues = bookings.register_venues(spark, root, out=f"{out}/c").where("accepted").select("venue_id")
    assert rows(spark, f"{out}/c/snapshot/venue", ["venue_id"]) == Counter(map(tuple, venues.collect()))
    new = {r.old_id: r.new_id for r in bookings.register_participants(spark, root, out=f"{out}/d").collect()}
    before = rows(spark, f"{root}/participant.parquet", ["participant_id", "registered_at"])
    expected = Counter({(new.get(i, i), at): n for (i, at), n in before.items()})
    assert new and rows(spark, f"{out}/d/snapshot/participant", ["participant_id", "registered_at"]) == expected
