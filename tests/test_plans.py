"""Physical plans: lookups are broadcast, filters reach the scan, the top row
per key is limited before the shuffle, and no Python runs per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from support import normalized, spark_rows

from telco_warehouse import queries, schemas
from telco_warehouse.operators.versions import latest_per_key
from telco_warehouse.plans import details


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_report_plan(spark, sf001):
    plan = plan_text(queries.revenue_report(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "EqualTo(active_flag,A)" in plan
    assert "partial_sum" in plan or "partial_count" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(queries.revenue_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "subscriber.parquet" in line][0]
    assert "email" not in scan and "name" not in scan


def test_top_row_per_key_is_limited_before_the_shuffle(spark, sf001):
    feed = queries._src(spark, sf001).subscriber_delta
    df = latest_per_key(feed, "sid", [F.col("sys_upd_date").desc_nulls_last()])
    assert "WindowGroupLimit" in plan_text(df)


def test_complaint_counts_aggregate_before_the_join(spark, sf001):
    plan = plan_text(queries.complaints_by_country_and_status(spark, sf001))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Join")


def test_no_python_in_detail_tables(spark, sf001):
    src = queries._src(spark, sf001)
    from telco_warehouse.plans import details

    for df in (queries._details(src), details.complaint_details(src.complaint, src.subscriber)):
        plan = plan_text(df)
        assert "Python" not in plan
        assert df.columns == (schemas.SUBSCRIBER_DETAILS.names if len(df.columns) == 14 else schemas.COMPLAINT_DETAILS.names)


def test_compaction_shuffles_once(spark, tmp_path):
    from telco_warehouse.operators.versions import compact

    rows = [(1, "n", k, "Balance", "d", None, None, "Open") for k in range(50)]
    final_path, staging_path = str(tmp_path / "final"), str(tmp_path / "staging")
    spark.createDataFrame(rows, schemas.COMPLAINT_DETAILS.schema).write.parquet(final_path)
    spark.createDataFrame(rows[:5], schemas.COMPLAINT_DETAILS.schema).write.parquet(staging_path)
    final = spark.read.parquet(final_path)
    staging = spark.read.parquet(staging_path)
    plan = plan_text(compact(final, staging, "complaintid", "com_upd_date"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "LeftAnti" in plan and "WindowGroupLimit" in plan


def test_complaints_pass_many_names_unsorted(spark, monkeypatch):
    noon = dt.datetime(2023, 1, 1, 12)
    complaint = spark.createDataFrame([(10, 1, noon), (11, 2, noon), (12, None, noon)], "cmp_id bigint, sid bigint, sys_upd_date timestamp_ntz")
    for column in ("regarding", "descr", "status", "sys_cre_date"):
        complaint = complaint.withColumn(column, F.lit("x"))
    subscriber = spark.createDataFrame([(1, "Ada"), (3, "Bo")], "sid bigint, name string")
    monkeypatch.setattr(details, "is_bounded", lambda df: False)
    found = details.complaint_details(complaint, subscriber)
    plan = plan_text(found)
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert spark_rows(found.select("complaintid", "subscribername")) == normalized([(10, "Ada")])
