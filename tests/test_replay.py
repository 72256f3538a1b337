"""The set-based daily run equals a literal folder-by-folder loop."""

from __future__ import annotations

import pytest
from brute_force import run as loop_run
from pyspark.sql import functions as F
from support import duck, normalized, spark_rows

from telco_warehouse import jobs, schemas
from telco_warehouse.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, sf0001, odd):
    root = sf0001 if request.param == "sf0.001" else odd
    wh = Warehouse.fresh(spark, "replay_test")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))
    jobs.run_daily(wh, jobs.feed_frames(spark, root), reports_root=f"{wh.root}/reports")
    return root, wh, loop_run(duck(root))


def test_final_subscriber_details_match_loop(both):
    _, wh, (final_sd, _, _, _) = both
    assert spark_rows(wh.read(schemas.SUBSCRIBER_DETAILS.name)) == normalized(final_sd)


def test_final_complaint_details_match_loop(both):
    _, wh, (_, final_cd, _, _) = both
    assert spark_rows(wh.read(schemas.COMPLAINT_DETAILS.name)) == normalized(final_cd)


def test_reports_after_each_folder_match_loop(both):
    _, wh, (_, _, reports, _) = both
    got = wh.read("revenue_snapshots").select("batch_date", "country", "total_subscriber", "total_revenue")
    assert spark_rows(got) == normalized(reports)


def test_daily_changes_match_loop(both, spark):
    root, _, (_, _, _, changes) = both
    from telco_warehouse import queries

    assert spark_rows(queries.daily_subscriber_changes(spark, root)) == normalized(changes)


def test_every_folder_recorded_once(both, spark):
    root, wh, _ = both
    folders = jobs.feed_folders(jobs.feed_frames(spark, root))
    assert wh.processed_folders == {d.isoformat() for d in folders}
    again = jobs.run_daily(wh, jobs.feed_frames(spark, root))
    assert spark_rows(again) == spark_rows(wh.read(schemas.SUBSCRIBER_DETAILS.name))


class Stop(RuntimeError):
    pass


def test_resumed_run_equals_uninterrupted_run(spark, odd, both):
    import os

    if both[0] != odd:
        pytest.skip("checked once, on the odd copy")
    _, straight, _ = both
    wh = Warehouse.fresh(spark, "resume_test")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, odd))
    fds = jobs.feed_frames(spark, odd)
    stops = ["staged", "export:", "commit", "export:", "staged"]
    reports = f"{wh.root}/reports"

    def hook(step):
        if stops and step.startswith(stops[0]):
            stops.pop(0)
            raise Stop(step)

    attempts = 0
    while True:
        attempts += 1
        current = Warehouse(spark, wh.root, wh.database)
        try:
            jobs.run_daily(current, fds, reports, folders_per_commit=25, on_step=hook)
            break
        except Stop:
            continue
    assert attempts == 6
    done = Warehouse(spark, wh.root, wh.database)
    for name in ("subscriber", "address", "complaint", "staff", "subscriber_details", "complaint_details",
                 "revenue_report"):
        assert spark_rows(done.read(name)) == spark_rows(straight.read(name)), name
    for folder in os.listdir(reports):
        assert len([f for f in os.listdir(os.path.join(reports, folder)) if f.endswith(".csv")]) == 1
    assert done.processed_folders == straight.processed_folders


def test_changes_fold_into_the_base_without_changing_results(spark, sf0001, both):
    if both[0] != sf0001:
        pytest.skip("checked once, on the small snapshot")
    _, straight, (final_sd, final_cd, reports, _) = both
    wh = Warehouse.fresh(spark, "fold_test")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, sf0001))
    folding = Warehouse(spark, wh.root, wh.database, max_deltas=2)
    jobs.run_daily(folding, jobs.feed_frames(spark, sf0001), folders_per_commit=20)
    assert folding.delta_count("subscriber_details") <= 2  # five commits, so at least one fold
    assert spark_rows(folding.read(schemas.SUBSCRIBER_DETAILS.name)) == normalized(final_sd)
    assert spark_rows(folding.read(schemas.COMPLAINT_DETAILS.name)) == normalized(final_cd)
    for name in ("subscriber", "address", "complaint", "staff"):
        assert spark_rows(folding.read(name)) == spark_rows(straight.read(name)), name
    view = spark.table(folding.view_name(schemas.SUBSCRIBER_DETAILS.name))
    assert spark_rows(view) == normalized(final_sd)
    history = folding.read("revenue_snapshots").select("batch_date", "country", "total_subscriber", "total_revenue")
    assert spark_rows(history) == normalized(reports)
    assert spark_rows(spark.table(folding.view_name("revenue_snapshots")).select(*history.columns)) == normalized(reports)
    quarantined = folding.read("subscriber_delta_quarantine").count()
    assert quarantined == straight.read("subscriber_delta_quarantine").count()


def test_late_rows_count_as_if_on_time(spark, odd, both):
    if both[0] != odd:
        pytest.skip("checked once, on the odd copy")
    _, straight, _ = both
    wh = Warehouse.fresh(spark, "late_test")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, odd))
    feeds = jobs.feed_frames(spark, odd)
    folders = jobs.feed_folders(feeds)
    # Three deliveries: without one whole folder and all Mondays' addresses, then without that folder, then all.
    some = {n: f.where(F.col("batch_date") != folders[5]) for n, f in feeds.items()}
    first = some | {"address_delta": some["address_delta"].where(F.dayofweek("batch_date") != 2)}
    for delivery in (first, some, feeds):
        jobs.run_daily(wh, delivery)
    for name in ("subscriber", "address", "complaint", "staff", "subscriber_details", "complaint_details",
                 "revenue_snapshots", "subscriber_delta_quarantine", "delivered_rows"):
        assert spark_rows(wh.read(name)) == spark_rows(straight.read(name)), name
    paths = {n: wh.path(n) for n in wh.tables}
    jobs.run_daily(wh, feeds)
    assert {n: wh.path(n) for n in wh.tables} == paths
    with pytest.raises(ValueError, match="arrived late"):
        day = {n: f.where(F.col("batch_date") == folders[0]) for n, f in feeds.items()}
        jobs.run_daily(wh, {n: f.unionByName(f) for n, f in day.items()})
