"""Table writes: upsert keeps first-insert times, replays change nothing, repeated keys fail."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolake.functions.columns import ntz_lit
from aerolake.operators import merge

SCHEMA = "k string, v int, inserted_at_utc timestamp_ntz, part string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def table_path(spark):
    return tempfile.mkdtemp(prefix="aerolake-test-") + "/t"


def test_upsert_replaces_values_and_keeps_first_insert(spark, table_path):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    merge.upsert(spark, table_path, _rows(spark, [("a", 1, t0, "p1"), ("b", 2, t0, "p2")]), ["k"],
                 preserve=["inserted_at_utc"], partition_by=["part"])
    merge.upsert(spark, table_path, _rows(spark, [("a", 10, t1, "p1"), ("c", 3, t1, "p1")]), ["k"],
                 preserve=["inserted_at_utc"], partition_by=["part"])
    got = {r.k: (r.v, r.inserted_at_utc) for r in spark.read.parquet(table_path).collect()}
    assert got == {"a": (10, t0), "b": (2, t0), "c": (3, t1)}


def test_replaying_a_batch_changes_nothing(spark, table_path):
    t0 = dt.datetime(2024, 1, 1)
    batch = _rows(spark, [("a", 1, t0, "p1"), ("b", 2, t0, "p2")])
    merge.upsert(spark, table_path, batch, ["k"], preserve=["inserted_at_utc"], partition_by=["part"])
    first = sorted(spark.read.parquet(table_path).collect())
    merge.upsert(spark, table_path, batch, ["k"], preserve=["inserted_at_utc"], partition_by=["part"])
    assert sorted(spark.read.parquet(table_path).collect()) == first


def test_repeated_key_in_batch_fails_and_writes_nothing(spark, table_path):
    t0 = dt.datetime(2024, 1, 1)
    merge.upsert(spark, table_path, _rows(spark, [("a", 1, t0, "p1")]), ["k"], partition_by=["part"])
    with pytest.raises(Exception, match="repeated"):
        merge.upsert(spark, table_path, _rows(spark, [("b", 1, t0, "p1"), ("b", 2, t0, "p1")]), ["k"],
                     partition_by=["part"])
    assert [r.k for r in spark.read.parquet(table_path).collect()] == ["a"]


def test_insert_if_absent_keeps_existing_rows(spark, table_path):
    t0 = dt.datetime(2024, 1, 1)
    merge.insert_if_absent(spark, table_path, _rows(spark, [("a", 1, t0, "p")]), ["k"])
    merge.insert_if_absent(spark, table_path, _rows(spark, [("a", 9, t0, "p"), ("b", 2, t0, "p"),
                                                            ("b", 3, t0, "p")]), ["k"])
    got = sorted((r.k, r.v) for r in spark.read.parquet(table_path).collect())
    assert got[0] == ("a", 1) and [k for k, _ in got] == ["a", "b"]


def test_replace_keys_deletes_touched_keys_missing_from_rows(spark, table_path):
    t0 = dt.datetime(2024, 1, 1)
    merge.upsert(spark, table_path, _rows(spark, [("a", 1, t0, "p"), ("b", 2, t0, "p")]), ["k"], partition_by=["part"])
    touched = spark.createDataFrame([("a", "p"), ("b", "p")], "k string, part string")
    merge.replace_keys(spark, table_path, _rows(spark, [("a", 5, dt.datetime(2025, 1, 1), "p")]), touched, ["k"],
                       ["part"], preserve=["inserted_at_utc"])
    got = [(r.k, r.v, r.inserted_at_utc) for r in spark.read.parquet(table_path).collect()]
    assert got == [("a", 5, t0)]


def test_column_backfill_and_cleanup_are_idempotent(spark, table_path):
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(table_path)
    assert merge.add_column_with_default(spark, table_path, "inserted_at_utc", ntz_lit(dt.datetime(2024, 4, 2)), "c")
    assert not merge.add_column_with_default(spark, table_path, "inserted_at_utc",
                                             ntz_lit(dt.datetime(2025, 1, 1)), "c")
    df = spark.read.parquet(table_path)
    assert df.first().inserted_at_utc == dt.datetime(2024, 4, 2)
    assert df.schema["inserted_at_utc"].metadata.get("comment") == "c"
    assert merge.drop_columns(spark, table_path, ["v", "missing"]) == ["v"]
    assert merge.drop_columns(spark, table_path, ["v"]) == []
    assert spark.read.parquet(table_path).columns == ["k", "inserted_at_utc"]


def test_surrogate_keys_are_stable(spark):
    df = spark.createDataFrame([("PARIS_1",), ("PARIS_1",), ("LYON_2",)], "station_code string")
    ids = [r[0] for r in df.select(merge.surrogate_key("station_code")).collect()]
    assert ids[0] == ids[1] != ids[2]
    again = [r[0] for r in df.select(F.xxhash64("station_code")).collect()]
    assert ids == again


def test_column_changes_keep_the_partitions(spark, tmp_path):
    path = str(tmp_path / "parted")
    rows = spark.createDataFrame([(1, "a", "2024-01"), (2, "b", "2024-02")], "k long, v string, m string")
    merge.write_table(rows, path, "overwrite", ["m"])
    merge.add_column_with_default(spark, path, "added", ntz_lit(dt.datetime(2024, 4, 2)), "c", ["m"])
    merge.drop_columns(spark, path, ["v"], ["m"])
    batch = spark.createDataFrame([(3, dt.datetime(2024, 4, 3), "2024-02")], "k long, added timestamp_ntz, m string")
    merge.upsert(spark, path, batch, ["k"], partition_by=["m"])
    assert sorted(r.k for r in merge.read_table(spark, path).collect()) == [1, 2, 3]
