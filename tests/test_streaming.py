"""Streaming jobs over hand-built daily folders (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from support import spark_rows

from telco_warehouse import schemas
from telco_warehouse.plans import feeds
from telco_warehouse.streaming import feeds as st

T0 = dt.datetime(2021, 1, 1)
T1 = dt.datetime(2021, 6, 1)


def _write_folder(spark, root, name, rows, spec, pieces=2):
    df = spark.createDataFrame(rows, spec.schema)
    df.repartition(pieces).write.mode("append").partitionBy("batch_date").parquet(f"{root}/{name}")


def test_stream_upsert_applies_each_piece_once(spark, tmp_path):
    root = str(tmp_path / "delivery")
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    base = spark.createDataFrame(
        [(1, "base", 1, None, "AD1", T0, T1, "A", None, None), (2, "keep", 2, None, "AD1", T0, T1, "A", None, None)],
        schemas.SUBSCRIBER.schema,
    )
    spec = schemas.SUBSCRIBER_FEED
    day1 = [
        (1, "day1", 1, None, "AD1", T0, T1, "A", None, None, d1),
        (3, "new", 3, None, "AD2", T0, None, "A", None, None, d1),
        (None, "no key", 3, None, "AD2", T0, None, "A", None, None, d1),
    ]
    day2 = [
        (1, "day2 older", 1, None, "AD1", T0, T0, "I", None, None, d2),
        (1, "day2 oldest", 1, None, "AD1", T0, None, "I", None, None, d2),
        (3, "x" * 50, 3, None, "AD2", T0, T1, "A", None, None, d2),
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_folder(spark, root, spec.name, day1, spec)
    first = st.stream_upsert(st.read_feed_stream(spark, root, spec, 1), base, schemas.SUBSCRIBER, out, ckpt)
    assert {r["sid"]: r["name"] for r in first.collect()} == {1: "day1", 2: "keep", 3: "new"}
    _write_folder(spark, root, spec.name, day2, spec)
    second = st.stream_upsert(st.read_feed_stream(spark, root, spec, 1), base, schemas.SUBSCRIBER, out, ckpt)
    expected = feeds.apply_feed(base, spark.createDataFrame(day1 + day2, spec.schema), spec)
    assert spark_rows(second) == spark_rows(expected)
    # a restart with nothing new delivered changes nothing
    third = st.stream_upsert(st.read_feed_stream(spark, root, spec, 1), base, schemas.SUBSCRIBER, out, ckpt)
    assert spark_rows(third) == spark_rows(second)
    quarantined = spark.read.parquet(f"{out}/quarantine").select("reason").collect()
    assert sorted(r["reason"] for r in quarantined) == ["null_key", "too_long"]


def test_stream_counts_keep_days_open_for_late_rows(spark, tmp_path):
    root = str(tmp_path / "delivery")
    spec = schemas.COMPLAINT_FEED
    early = dt.datetime(2023, 1, 1, 9)

    def row(k, cre, folder, cat="Balance"):
        return (k, 1, cat, "d", "Open", None, cre, None, folder)

    _write_folder(spark, root, spec.name, [row(1, early, dt.date(2023, 1, 1)), row(2, None, dt.date(2023, 1, 1))], spec)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.stream_daily_complaint_counts(st.read_feed_stream(spark, root, spec, 1), out, ckpt)
    late = [row(3, early, dt.date(2023, 3, 1), " BALANCE"), row(4, dt.datetime(2023, 2, 1), dt.date(2023, 3, 1))]
    _write_folder(spark, root, spec.name, late, spec)
    got = st.stream_daily_complaint_counts(st.read_feed_stream(spark, root, spec, 1), out, ckpt)
    assert spark_rows(got) == [(dt.date(2023, 1, 1), "balance", 2), (dt.date(2023, 2, 1), "balance", 1)]


def test_stream_complaint_details_newest_wins_later_folder_breaks_ties(spark, tmp_path):
    root = str(tmp_path / "delivery")
    spec = schemas.COMPLAINT_FEED
    subscriber = spark.createDataFrame(
        [(1, "Ann", None, None, None, T0, T0, "A", None, None), (2, "Bob", None, None, None, T0, T0, "A", None, None)],
        schemas.SUBSCRIBER.schema,
    )
    snapshot = spark.createDataFrame(
        [(10, 1, "Balance", "d", "Open", None, T0, T1), (11, 2, "Billing", "d", "Open", None, T0, None)],
        schemas.COMPLAINT.schema,
    )
    from telco_warehouse.plans.details import complaint_details

    final = complaint_details(snapshot, subscriber)
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    _write_folder(spark, root, spec.name, [
        (10, 1, "Balance", "d", "Checking", None, T0, T1, d1),  # ties the snapshot row: the feed wins
        (11, 2, "Billing", "d", "Closed", None, T0, None, d1),  # NULL time, stored as the epoch
        (12, 9, "Roaming", "d", "Open", None, T0, T1, d1),  # unknown subscriber: left out
    ], spec)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    st.stream_complaint_details(st.read_feed_stream(spark, root, spec, 1), final, subscriber, out, ckpt)
    _write_folder(spark, root, spec.name, [
        (10, 1, "Balance", "d", "Closed", None, T0, T1, d2),  # ties again: the later folder wins
        (11, 2, "Billing", "d", "Reopened", None, T0, None, d2),  # NULL stays the epoch, ties, later wins
    ], spec)
    got = st.stream_complaint_details(st.read_feed_stream(spark, root, spec, 1), final, subscriber, out, ckpt)
    rows = {r["complaintid"]: (r["status"], r["com_upd_date"]) for r in got.collect()}
    assert rows == {10: ("Closed", T1), 11: ("Reopened", dt.datetime(1970, 1, 1))}
    again = st.stream_complaint_details(st.read_feed_stream(spark, root, spec, 1), final, subscriber, out, ckpt)
    assert spark_rows(again) == spark_rows(got)
