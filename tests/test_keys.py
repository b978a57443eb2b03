"""Fresh ids have no gaps or repeats, whatever columns travel along."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.keys import append_returning, assign_keys, insert_if_absent


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_many_wide_rows_get_every_id_once(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(60_000).select(F.col("id"), F.xxhash64("id").alias("at"), F.repeat(F.lit("x"), 50).alias("note"))
        got = assign_keys(rows, ["at", "id"], "key", after=100)
        low, high, distinct, n = got.agg(F.min("key"), F.max("key"), F.count_distinct("key"), F.count("*")).first()
        assert (low, high, distinct, n) == (101, 60_100, 60_000, 60_000)
        assert [r.key for r in got.orderBy("at", "id").limit(3).collect()] == [101, 102, 103]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_ids_continue_after_the_largest_stored_one(spark):
    stored = spark.createDataFrame([(7,), (3,)], "key long")
    got = append_returning(stored, spark.createDataFrame([("b",), ("a",)], "name string"), "key", ["name"])
    assert {r.name: r.new_id for r in got.collect()} == {"a": 8, "b": 9}


def test_stored_and_repeated_addresses_are_not_inserted_again(spark):
    schema = "venue_id long, street string, street_no int, city string"
    stored = spark.createDataFrame([(1, "Via Roma", 1, "Napoli"), (2, "Via Po", None, "Torino")], schema)
    rows = [
        (10, "Via Roma", 1, "Napoli"), (11, "Via Roma", 2, "Napoli"), (12, "Via Roma", 2, "Napoli"),
        (13, "Via Po", None, "Torino"), (14, "Via Po", None, "Torino"), (15, "via roma", 1, "Napoli"),
    ]
    accepted, rejected = insert_if_absent(stored, spark.createDataFrame(rows, schema), ["street", "street_no", "city"], "venue_id")
    assert sorted(r.venue_id for r in accepted.collect()) == [11, 13, 14, 15]
    assert sorted(r.venue_id for r in rejected.collect()) == [10, 12]
