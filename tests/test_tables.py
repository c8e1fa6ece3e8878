"""Upsert, snapshot and column-update laws on small tables written to a scratch folder."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sellerlake.operators.tables import (DuplicateKeyError, PartitionedTable, SchemaError, SnapshotTable,
                                         conform_schema, update_columns)
from sellerlake.schemas import _schema

SCHEMA = _schema("k bigint, v string, date date")
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def table(spark, path):
    return PartitionedTable(spark, path, SCHEMA, ["k", "date"], "date")


def rows(t):
    return sorted(((r.k, r.v, r.date) for r in t.read().collect()), key=repr)


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def digest(folder):
    h = hashlib.sha256()
    for base, _, files in sorted(os.walk(folder)):
        for f in sorted(files):
            with open(os.path.join(base, f), "rb") as fh:
                h.update(f.encode() + fh.read())
    return h.hexdigest()


def test_upsert_inserts_replaces_and_keeps_untouched(spark, scratch):
    t = table(spark, scratch + "/t")
    t.upsert(frame(spark, [(1, "a", D1), (2, "b", D1), (3, "c", D2)]))
    untouched = f"{scratch}/t/date=2025-01-02"
    before = digest(untouched)
    t.upsert(frame(spark, [(1, None, D1), (4, "d", D1), (5, "e", D3)]))
    assert rows(t) == sorted([(1, None, D1), (2, "b", D1), (3, "c", D2), (4, "d", D1), (5, "e", D3)], key=repr)
    # the untouched partition is byte-identical
    assert digest(untouched) == before
    # any Parquet reader sees the same table
    assert sorted(((r.k, r.v, r.date) for r in spark.read.parquet(f"{scratch}/t").collect()), key=repr) == rows(t)


def test_upsert_is_idempotent_and_handles_null_keys(spark, scratch):
    t = table(spark, scratch + "/t")
    batch = frame(spark, [(None, "x", D1), (1, "a", None)])
    t.upsert(batch)
    t.upsert(batch)
    assert rows(t) == sorted([(None, "x", D1), (1, "a", None)], key=repr)


def test_empty_batch_and_empty_target(spark, scratch):
    t = table(spark, scratch + "/t")
    assert t.upsert(frame(spark, [])) == []
    assert rows(t) == []
    t.upsert(frame(spark, [(1, "a", D1)]))
    t.upsert(frame(spark, []))
    assert rows(t) == [(1, "a", D1)]


def test_duplicate_keys_fail_without_writing(spark, scratch):
    t = table(spark, scratch + "/t")
    t.upsert(frame(spark, [(1, "a", D1)]))
    with pytest.raises(DuplicateKeyError):
        t.upsert(frame(spark, [(1, "b", D1), (1, "c", D1)]))
    assert rows(t) == [(1, "a", D1)]


def test_rerun_after_a_stopped_load_leaves_the_same_table(spark, scratch, monkeypatch):
    t = table(spark, scratch + "/t")
    t.upsert(frame(spark, [(1, "a", D1), (2, "b", D2)]))
    old, second = rows(t), frame(spark, [(1, "z", D1), (3, "c", D2), (4, "d", D3)])
    want = sorted([(1, "z", D1), (2, "b", D2), (3, "c", D2), (4, "d", D3)], key=repr)

    def stopped(*_):
        raise RuntimeError("stopped")

    for step in ("_merge", "_replace"):
        with monkeypatch.context() as patch:
            patch.setattr(t, step, stopped)
            with pytest.raises(RuntimeError):
                t.upsert(second)
        assert rows(t) == old  # nothing has been replaced yet
    # stopped halfway: one partition is gone and not written again
    os.rename(f"{scratch}/t/date=2025-01-02", f"{scratch}/lost")
    t.upsert(second)
    assert rows(t) == want
    t.upsert(second)
    assert rows(t) == want


def test_rows_that_move_to_another_partition_leave_the_old_one(spark, scratch):
    t = PartitionedTable(spark, scratch + "/t", SCHEMA, ["k"], "date")
    t.upsert(frame(spark, [(1, "a", D1), (2, "b", D2), (3, "c", None)]))
    t.upsert(frame(spark, [(1, "a2", D2), (3, "c2", D3)]))  # nothing else was in their partitions
    assert rows(t) == sorted([(1, "a2", D2), (2, "b", D2), (3, "c2", D3)], key=repr)
    t.upsert(frame(spark, [(4, "d", D1), (2, "b2", D1)]))
    t.upsert(frame(spark, [(1, "a3", D1), (3, None, None)]))  # and back
    assert rows(t) == sorted([(1, "a3", D1), (2, "b2", D1), (3, None, None), (4, "d", D1)], key=repr)


def test_snapshot_versions_keep_previous_readable(spark, scratch):
    s = SnapshotTable(spark, scratch + "/s", _schema("k bigint, v string"), ["k"])
    s.replace(spark.createDataFrame([(1, "a")], "k bigint, v string"))
    old = s.current_version()
    s.upsert(spark.createDataFrame([(1, "b"), (2, "c")], "k bigint, v string"))
    assert s.current_version() != old
    assert sorted(tuple(r) for r in s.read().collect()) == [(1, "b"), (2, "c")]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/s/{old}").collect()) == [(1, "a")]
    s.insert_new(spark.createDataFrame([(2, "x"), (3, "d")], "k bigint, v string"))
    assert sorted(tuple(r) for r in s.read().collect()) == [(1, "b"), (2, "c"), (3, "d")]


def test_conform_schema_adds_drops_and_casts(spark):
    df = spark.createDataFrame([(1.005, "x", 9)], "price double, name string, extra int")
    out = conform_schema(df, _schema("name string, price decimal(12,2), missing date"))
    assert out.columns == ["name", "price", "missing"]
    assert tuple(out.first()) == ("x", __import__("decimal").Decimal("1.01"), None)
    with pytest.raises(Exception):
        conform_schema(spark.createDataFrame([("x" * 300,)], "name string"), _schema("name string"),
                       {"name": 255}).collect()


def test_update_columns_by_row(spark):
    plan = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "row_no long, id string, vat string")
    vals = spark.createDataFrame([(2, "20")], "row_no long, vat string")
    out = sorted(tuple(r) for r in update_columns(plan, vals, ["vat"]).collect())
    assert out == [(1, "a", None), (2, "b", "20")]
    with pytest.raises(SchemaError):
        update_columns(plan, vals, ["nope"])


def test_partition_filter_reaches_scan(spark, scratch):
    t = table(spark, scratch + "/t")
    t.upsert(frame(spark, [(1, "a", D1), (2, "b", D2)]))
    plan = t.read().where(F.col("date") == F.lit(D2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-01-02" in plan


def test_last_wins_append_and_derived(spark, scratch):
    from sellerlake.operators.tables import append_rows, refresh_derived, upsert_last_wins
    t = table(spark, scratch + "/t")
    batch = spark.createDataFrame([(1, "old", D1, 1), (1, "new", D1, 2)], "k bigint, v string, date date, seq int")
    upsert_last_wins(t, batch, ["seq"])
    assert rows(t) == [(1, "new", D1)]
    append_rows(spark.createDataFrame([(1,)], "x int"), scratch + "/log")
    append_rows(spark.createDataFrame([(1,)], "x int"), scratch + "/log")
    assert spark.read.parquet(scratch + "/log").count() == 2
    out = refresh_derived(spark, scratch + "/d", lambda: spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in out.collect()] == [3]


def test_tariffs_from_csv(spark, scratch):
    from sellerlake.plans.pnl import load_tariffs
    from sellerlake.sources.tables import read_tariffs
    path = scratch + "/tariffs.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("subject_name,fbo_individual_conditions,fbs_individual_conditions,date_from\n"
                 " Футболки,10,\"12,5\",2025-01-01\nКружки,8,,2025-10-01\n")
    out = {r.subject_name: r for r in load_tariffs(spark, read_tariffs(spark, path), scratch + "/ic").collect()}
    assert str(out[" Футболки"].fbs_individual_conditions) == "12.50"
    assert out["Кружки"].fbs_individual_conditions is None and out["Кружки"].date_to == dt.date(2100, 12, 31)


def test_number_rows_within_groups_matches_brute_force(spark):
    from sellerlake.operators.relational import number_rows
    data = [(g, i) for g in ("a", "b", None) for i in range(0, 300, 3 if g == "a" else 7)]
    df = spark.createDataFrame(data, "g string, i int").repartition(5)
    got = {(r.g, r.i): r.n for r in number_rows(df, [F.col("i")], "n", partition_by=["g"]).collect()}
    want = {}
    for g in ("a", "b", None):
        for n, i in enumerate(sorted(i for gg, i in data if gg == g), 1):
            want[(g, i)] = n
    assert got == want
    whole = [r.n for r in number_rows(df, [F.col("g").asc_nulls_last(), F.col("i")], "n").orderBy("n").collect()]
    assert whole == list(range(1, len(data) + 1))
