"""The daily job where no feed is small enough to be broadcast."""

from __future__ import annotations

from brute_force import run as loop_run
from support import duck, normalized, spark_rows

from telco_warehouse import jobs, schemas, warehouse
from telco_warehouse.plans import replay
from telco_warehouse.warehouse import Warehouse


def test_large_feeds_match_loop(spark, odd, monkeypatch):
    monkeypatch.setattr(replay, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(warehouse, "MAX_MERGED_ROWS", 0)
    final_sd, final_cd, reports, _ = loop_run(duck(odd))
    wh = Warehouse.fresh(spark, "large_feeds")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, odd))
    jobs.run_daily(wh, jobs.feed_frames(spark, odd), folders_per_commit=45)
    assert spark_rows(wh.read(schemas.SUBSCRIBER_DETAILS.name)) == normalized(final_sd)
    assert spark_rows(wh.read(schemas.COMPLAINT_DETAILS.name)) == normalized(final_cd)
    assert spark_rows(wh.read("revenue_snapshots")) == normalized(reports)


def test_first_build_writes_details_once(spark, odd):
    wh = Warehouse.fresh(spark, "details_once")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, odd))
    for spec in (schemas.SUBSCRIBER_DETAILS, schemas.COMPLAINT_DETAILS):
        staging = spec.name + jobs.STAGING_SUFFIX
        assert f"/{staging}/" in wh.path(spec.name) != wh.path(staging)
        assert wh.read(staging).isEmpty() and not wh.read(spec.name).isEmpty()


def test_late_rows_leave_stored_tables_in_place(spark, sf0001):
    wh = Warehouse.fresh(spark, "late_in_place")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, sf0001))
    feeds = jobs.feed_frames(spark, sf0001)
    names = ("subscriber", "address", "complaint", "staff", "subscriber_details", "complaint_details")
    paths = {n: wh.path(n) for n in names}
    on_time = feeds | {"address_delta": feeds["address_delta"].where("dayofweek(batch_date) != 2")}
    for delivery in (on_time, feeds):
        jobs.run_daily(wh, delivery)
        assert {n: wh.path(n) for n in names} == paths
        assert {wh.delta_count(n) for n in names} == {1}
