"""What is delivered: change feeds from compared tables, profiles of text files,
late and replaced rows, and lookups loaded again.  All values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import normalized, spark_rows

from telco_warehouse import jobs, schemas
from telco_warehouse.operators.versions import changed_rows, keyed_upsert
from telco_warehouse.plans.replay import asof_value
from telco_warehouse.sources import read_feed_folders
from telco_warehouse.warehouse import Warehouse

ADDRESSES = "add_id string, street string, ct_id string"


def test_changed_rows_turn_the_old_table_into_the_new_one(spark):
    before = spark.createDataFrame([("a", "x", None), ("b", None, "1"), ("c", "y", "2"), ("d", "z", "3")], ADDRESSES)
    after = spark.createDataFrame([("a", "x", None), ("b", "1", None), ("c", "y ", "2"), ("d", "z", "3"), ("e", None, None)], ADDRESSES)
    changed = changed_rows(before, after, "add_id")
    assert [r[0] for r in spark_rows(changed)] == ["b", "c", "e"]
    assert spark_rows(keyed_upsert(before, changed, "add_id")) == spark_rows(after)
    assert changed_rows(after, after, "add_id").isEmpty()
    assert changed_rows(before, after.where("false"), "add_id").isEmpty()


def test_change_feeds_are_read_by_the_daily_job(spark, tmp_path):
    before = spark.createDataFrame([("a", "x", None)], ADDRESSES)
    after = spark.createDataFrame([("a", 'line\nbreak, "quoted"', ""), ("b", " ", None)], ADDRESSES)
    day = dt.date(2023, 4, 1)
    jobs.extract_change_feeds({"address": before}, {"address": after}, str(tmp_path), day)
    feed = read_feed_folders(spark, str(tmp_path), schemas.ADDRESS_FEED)
    assert spark_rows(feed) == normalized([(*r, day) for r in after.collect()])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.extract_change_feeds({"address": before}, {"address": after}, str(tmp_path), day)


def test_values_as_of_a_folder(spark):
    def day(n: int) -> dt.date:
        return dt.date(2023, 1, n)

    rows = spark.createDataFrame([(i, k, day(d)) for i, (k, d) in enumerate([("a", 1), ("a", 2), ("a", 3), ("a", 9), ("b", 2), ("c", 2), (None, 2), ("a", 3)])], "i int, k string, batch_date date")
    versions = spark.createDataFrame([("a", day(2), "new", None), ("a", day(4), None, "late")], "k string, batch_date date, x string, y string")
    base = spark.createDataFrame([("a", "old", "old"), ("b", None, "old")], "k string, x string, y string")
    got = asof_value(rows, "k", versions, base, ["x", "y"], known="known").select("i", "x", "y", "known")
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, "old", "old", True), (1, "new", None, True), (2, "new", None, True), (3, None, "late", True),
        (4, None, "old", True), (5, None, None, False), (6, None, None, False), (7, "new", None, True),
    ]


@pytest.fixture(scope="module")
def warehouse(spark, odd):
    wh = Warehouse.fresh(spark, "deliveries_test")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, odd))
    return wh


def test_late_and_replaced_rows_are_noticed(spark, odd, warehouse):
    feeds = jobs.feed_frames(spark, odd)
    folders = jobs.feed_folders(feeds)[:3]
    feeds = {n: f.where(F.col("batch_date").isin(folders)) for n, f in feeds.items()}
    replaced = feeds | {"subscriber_delta": feeds["subscriber_delta"].withColumn("name", F.when(F.col("batch_date") == folders[1], "Made Up").otherwise(F.col("name")))}
    jobs.run_daily(warehouse, replaced)
    delivered = jobs.delivered_rows(feeds)
    assert jobs.late_folders(warehouse, delivered) == {folders[1]}
    # The same rows in another order are the same delivery.
    assert jobs.delivered_rows({n: f.repartition(3) for n, f in feeds.items()}) == delivered
    # Only some rows of a day that had more: nothing can be undone from those.
    with pytest.raises(ValueError, match="arrived late"):
        jobs.run_daily(warehouse, {n: f.where(F.col("batch_date") == folders[1]).limit(1) for n, f in feeds.items()})
    jobs.run_daily(warehouse, feeds)
    assert warehouse.read("subscriber_details").where("subscribername = 'Made Up'").isEmpty()


def test_refreshed_lookups_reach_the_details_once(spark, warehouse):
    before = warehouse.read("subscriber_details")
    lookups = {s.name: warehouse.read(s.name) for s in schemas.LOOKUPS}
    lookups["plan_prepaid"] = lookups["plan_prepaid"].withColumn("amount", F.col("amount") + 10)
    after = jobs.refresh_subscriber_details(warehouse, lookups)
    assert spark_rows(after.select("subscriberid")) == spark_rows(before.select("subscriberid"))
    raised = after.join(before.select("subscriberid", F.col("pre_amount").alias("old")), "subscriberid").where("pre_amount = old + 10")
    assert raised.count() > 0
    path = warehouse.path("subscriber_details")
    jobs.refresh_subscriber_details(warehouse, lookups)
    assert warehouse.path("subscriber_details") == path
