"""Properties that hold for any input: compaction against a brute force on
random rows (made up by the generator), and count invariants on snapshots."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from support import spark_rows

from telco_warehouse import queries, schemas
from telco_warehouse.operators.versions import compact, latest_per_key

EPOCH = dt.datetime(1970, 1, 1)
TIMES = [None, dt.datetime(1969, 12, 31), dt.datetime(2021, 1, 1), dt.datetime(2021, 6, 1)]
row = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from(TIMES),
    st.sampled_from([None, "Open", "Closed", "closed ", ""]),
)


def brute_compact(final, staging):
    """The newest row per key by (version, staged, other columns descending, NULLs last)."""
    best = {}
    for stage, rows in ((0, final), (1, staging)):
        for key, upd, status in rows:
            upd = upd or EPOCH
            rank = (upd, stage, (status is not None, status or ""))
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (key, status, upd))
    return sorted((v for _, v in best.values()), key=lambda r: (r[0] is None, str(r[0])))


def frame(spark, rows, parts):
    data = [(1, "n", k, "Balance", "d", EPOCH, u, s) for k, u, s in rows]
    return spark.createDataFrame(data, schemas.COMPLAINT_DETAILS.schema).repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    final=st.lists(row, max_size=6, unique_by=lambda r: r[0]),
    staging=st.lists(row, max_size=8),
    parts=st.integers(1, 4),
)
def test_compaction_matches_brute_force(spark, final, staging, parts):
    got = compact(frame(spark, final, parts), frame(spark, staging, 5 - parts), "complaintid", "com_upd_date")
    rows = spark_rows(got.select("complaintid", "status", "com_upd_date"))
    assert rows == brute_compact(final, staging)
    keys = [r[0] for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r[0] for r in final} | {r[0] for r in staging}
    again = compact(got, got.limit(0), "complaintid", "com_upd_date")
    assert spark_rows(again.select("complaintid", "status", "com_upd_date")) == rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=30))
def test_latest_per_key_keeps_each_keys_maximum(spark, values):
    df = spark.createDataFrame(values, "k int, v int").repartition(3)
    got = spark_rows(latest_per_key(df, "k", [F.col("v").desc()]))
    expected = sorted({k: max(v for kk, v in values if kk == k) for k, _ in values}.items())
    assert got == expected


def test_detail_and_report_counts_add_up(spark, odd):
    src = queries._src(spark, odd)
    details = queries._details(src)
    assert details.count() == src.subscriber.count()
    active = src.subscriber.where(F.col("active_flag") == "A").count()
    report = queries.revenue_report(spark, odd)
    assert report.agg(F.sum("total_subscriber")).first()[0] == active
    by_plan = queries.revenue_by_plan(spark, odd).agg(F.sum("revenue")).first()[0]
    assert by_plan == report.agg(F.sum("total_revenue")).first()[0]
    mix = queries.plan_mix_by_country(spark, odd).select(
        (F.col("prepaid_only") + F.col("postpaid_only") + F.col("both_plans") + F.col("no_plan")).alias("n")
    )
    assert mix.agg(F.sum("n")).first()[0] == active
    complaints = queries.complaints_by_country_and_status(spark, odd).agg(F.sum("complaints")).first()[0]
    missing = queries.complaints_without_subscriber(spark, odd).count()
    assert complaints + missing == src.complaint.count()
