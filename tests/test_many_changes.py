"""Changes too many for their keys to be broadcast.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

import pytest
from support import normalized, spark_rows

from telco_warehouse import schemas, warehouse
from telco_warehouse.operators.joins import split_by_keys, split_unmatched, without_keys
from telco_warehouse.operators.versions import keyed_upsert, superseding_rows
from telco_warehouse.plans.replay import FolderReplay, merge_newest, winning_candidates
from telco_warehouse.warehouse import Warehouse

NOON = dt.datetime(2023, 1, 1, 12)
DAY = dt.date(2023, 1, 2)
VERSIONED = "k bigint, v timestamp_ntz, x string"


@contextmanager
def no_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_key_stay_out_of_the_join(spark):
    big = spark.range(2000).selectExpr("if(id = 7, null, id) AS k", "id")
    keys = spark.createDataFrame([(3,), (3,), (1999,), (5000,), (None,)], "k int")
    apart, near = split_by_keys(big, keys, "k")
    assert {3, 7, 1999} <= {r["id"] for r in near.collect()}
    assert near.count() < 10 and apart.count() + near.count() == 2000


def test_whole_rows_with_a_match_stay_out_of_the_join(spark):
    big = spark.range(2000).selectExpr("if(id = 7, null, id) AS k", "id")
    keys = spark.range(1000).selectExpr("if(id = 8, null, id) AS k")
    apart, doubtful = split_unmatched(big, keys, "k")
    assert doubtful.count() < 10
    assert sorted(r["id"] for r in without_keys(big, keys, "k").collect()) == [7, 8, *range(1000, 2000)]


def test_upsert_of_many_keys(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    incoming = spark.createDataFrame([("b", 4), ("c", 5)], "k string, x int")
    assert spark_rows(keyed_upsert(current, incoming, "k", small=False)) == normalized([("a", 1), ("b", 4), ("c", 5), (None, 3)])


def test_only_candidates_that_win_are_changes(spark):
    final = spark.createDataFrame([(1, NOON, "old"), (2, NOON, "newer"), (3, NOON, "untouched")], VERSIONED)
    late = dt.datetime(2022, 1, 1)
    rows = [(1, NOON, "tie", DAY), (1, late, "late", DAY), (2, late, "late", DAY), (4, None, "new", DAY)]
    candidates = spark.createDataFrame(rows, VERSIONED + ", batch_date date")
    changes = [(1, NOON, "tie"), (4, dt.datetime(1970, 1, 1), "new")]
    assert spark_rows(winning_candidates(final, candidates, "k", "v")) == normalized(changes)
    for small in (True, False):
        merged = merge_newest(final, candidates, "k", "v", small=small)
        assert spark_rows(merged) == normalized([*changes, (2, NOON, "newer"), (3, NOON, "untouched")])


def test_candidates_are_shuffled_once(spark):
    final = spark.createDataFrame([(1, NOON, "old")], VERSIONED)
    candidates = spark.createDataFrame([(1, NOON, "tie", DAY)], VERSIONED + ", batch_date date")
    with no_broadcasts(spark):
        plan = physical_plan(winning_candidates(final, candidates, "k", "v"))
    assert plan.count("Exchange hashpartitioning") == 2  # candidates, and the final table's versions


def test_rebuilt_rows_are_compared_without_shuffling_final_ones(spark):
    final = spark.createDataFrame([(1, NOON, "same"), (2, NOON, "old"), (3, NOON, "newer"), (4, NOON, None)], VERSIONED)
    late = dt.datetime(2022, 1, 1)
    rows = [(1, NOON, "same"), (2, NOON, "new"), (3, late, "late"), (4, NOON, ""), (5, late, None)]
    with no_broadcasts(spark):
        changed = superseding_rows(final, spark.createDataFrame(rows, VERSIONED), "k", "v")
        plan = physical_plan(changed)
    assert spark_rows(changed) == normalized([(2, NOON, "new"), (4, NOON, ""), (5, late, None)])
    assert plan.count("Exchange hashpartitioning") == 2  # whole rebuilt rows, and marks of the final ones


@pytest.mark.parametrize("limit", [1, 1000])
def test_rows_near_some_keys_are_merged_like_all(spark, monkeypatch, limit):
    monkeypatch.setattr(warehouse, "MAX_MERGED_ROWS", limit)
    wh = Warehouse.fresh(spark, "near_keys")
    wh.write("t", spark.createDataFrame([(i, "old") for i in range(5)], "k int, x string"))
    for text in ("new", "newest"):
        rows = spark.createDataFrame([(1, text), (2, text), (9, text)], "k int, x string")
        wh.commit({}, changes={"t": wh.stage_change("t", rows, "k")})
    keys = spark.createDataFrame([(1,), (3,), (9,), (9,), (20,)], "k int")
    for small in (True, False):
        assert spark_rows(wh.read_near("t", keys, "k", small)) == normalized([(1, "newest"), (3, "old"), (9, "newest")])


def test_table_with_many_changed_rows(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_MERGED_ROWS", 1)
    wh = Warehouse.fresh(spark, "many_changes")
    wh.write("t", spark.createDataFrame([(i, "old") for i in range(5)], "k int, x string"))
    for text in ("new", "newest"):
        rows = spark.createDataFrame([(1, text), (9, text)], "k int, x string")
        wh.commit({}, changes={"t": wh.stage_change("t", rows, "k")})
        assert spark_rows(wh.read("t")) == normalized([(0, "old"), (1, text), (2, "old"), (3, "old"), (4, "old"), (9, text)])
    assert not wh.needs_folding("t")  # four changed rows on a base of five
    wh.commit({}, changes={"t": wh.stage_change("t", rows, "k")})
    assert wh.needs_folding("t")


def test_complaints_of_all_folders_are_ordered_once(spark):
    first, second = DAY, DAY + dt.timedelta(days=3)
    rows = [(1, 7, "a", None, "Open", None, NOON, NOON, first), (1, 7, "a", None, "Closed", None, NOON, None, second),
            (2, 8, "b", None, "Open", None, NOON, NOON, first)]
    feed = spark.createDataFrame(rows, schemas.COMPLAINT_FEED.schema)
    run = FolderReplay(None, {"complaint_delta": feed})
    kept = run.complaint_rows.persist()
    changes = run.landing_changes("complaint")
    assert "InMemoryTableScan" in physical_plan(changes)
    assert spark_rows(changes) == normalized([r[:-1] for r in rows[1:]])
    assert spark_rows(kept.select("cmp_id", "until", "alone")) == normalized([(1, second, False), (1, None, False), (2, None, True)])
    kept.unpersist()
