"""Typed loading: whole tables survive a round trip through text; bad literals are rejected."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.model import TABLES
from tessera.sources import load_typed, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["conference", "venue", "participant", "conf_session", "admission"])
def test_round_trip_through_text(spark, name):
    typed = read_table(spark, data_dir("odd"), name)
    raw = typed.select(*[F.col(c).cast("string").alias(c) for c in TABLES[name].column_names])
    loaded = load_typed(raw, dict(TABLES[name].columns))
    assert loaded.where("size(bad_fields) > 0").count() == 0
    back = loaded.drop("bad_fields", "original")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_bad_literals_are_rejected(spark):
    # Made-up raw rows: an id that is not a number, a date that does not exist, a cost with a unit.
    cols = TABLES["conference"].column_names
    rows = [
        ("7", "S", "d", "F", "100", "2024-01-01", "2024-01-02", "1", "2024-01-01 10:00:00"),
        ("x7", "S", "d", "F", "100", "2024-01-01", "2024-01-02", "1", None),
        ("8", "S", "d", "F", "100", "2024-02-30", "2024-03-01", "1", None),
        ("9", None, None, "F", "100 EUR", "2024-01-01", "2024-01-02", "1", None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    loaded = load_typed(raw, dict(TABLES["conference"].columns)).collect()
    assert {r.original.conference_id: r.bad_fields for r in loaded} == {"7": [], "x7": ["conference_id"], "8": ["start_date"], "9": ["cost"]}
    assert [r.cost for r in loaded if r.bad_fields == ["cost"]] == [None]
