"""Approximate, sampled, graph and model queries against exact or brute-force
answers (hand-built rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from support import duck

from telco_warehouse import queries, schemas
from telco_warehouse.operators.sampling import stratified_sample
from telco_warehouse.plans import complaints, feeds, households, models


def test_heavy_hitters_find_a_hot_key(spark):
    # one value holds a third of the rows, a few hold one to two percent
    rows = [(7,)] * 3000 + [(11,)] * 200 + [(13,)] * 95 + [(17,)] * 30
    rows += [(1000 + i,) for i in range(5675)]
    df = spark.createDataFrame(rows, "sid bigint").repartition(6)
    got = {r["sid"]: r["approx_complaints"] for r in complaints.approx_heavy_complainers(df).collect()}
    assert {7, 11}.issubset(got)
    assert 17 not in got
    for sid, true in ((7, 3000), (11, 200)):
        assert abs(got[sid] - true) / true <= 0.05


def test_heavy_complainers_on_snapshot(spark, sf001):
    got = {r["sid"]: r["approx_complaints"] for r in queries.approx_heavy_complainers(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT sid, count(*), count(*) / sum(count(*)) OVER () FROM complaint WHERE sid IS NOT NULL GROUP BY sid"
    ).fetchall()
    for sid, c, share in exact:
        if share >= 0.01:
            assert sid in got and abs(got[sid] - c) / c <= 0.05
        if share < 0.005:
            assert sid not in got


def test_approx_distinct_complainants_within_five_percent(spark, odd):
    got = dict((r[0], r[1]) for r in queries.approx_distinct_complainants_by_country(spark, odd).collect())
    exact = dict(duck(odd).execute(complaints.APPROX_DISTINCT_COMPLAINANTS_BY_COUNTRY_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) / exact[k] <= 0.05 for k in exact)


def test_quantiles_within_two_percent_of_nearest_rank(spark, sf001):
    got = {r["category"]: r for r in queries.approx_resolution_hours_quantiles(spark, sf001).collect()}
    exact = {r[0]: r for r in duck(sf001).execute(complaints.APPROX_RESOLUTION_HOURS_QUANTILES_SQL).fetchall()}
    assert set(got) == set(exact)
    for cat, (_, p50, p90, p99) in exact.items():
        for q, e in (("p50", p50), ("p90", p90), ("p99", p99)):
            assert abs(got[cat][q] - e) <= 0.02 * abs(e) + 1e-9


def test_stratified_sample_exact_sizes_with_a_hot_stratum(spark):
    rows = [(i, "big" if i % 3 else None) for i in range(30000)] + [(100000 + i, "small") for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, country string").repartition(5)
    size = F.greatest(F.lit(1), F.round(F.col("n") / 100))
    out = stratified_sample(df, "country", size, seed=7).collect()
    counts = Counter(r["country"] for r in out)
    assert counts == {"big": 200, None: 100, "small": 1}
    assert len({r["id"] for r in out}) == len(out)
    again = {r["id"] for r in stratified_sample(df, "country", size, seed=7).collect()}
    assert again == {r["id"] for r in out}


def test_stratified_subscriber_sample_counts(spark, odd):
    sample = queries.stratified_subscriber_sample(spark, odd).toPandas()
    con = duck(odd)
    from telco_warehouse.plans.details import SUBSCRIBER_DETAILS_SQL

    active = con.execute(f"SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) WHERE active_flag = 'A'").df()
    n = active.groupby(active.country.fillna("\0")).size()
    want = n.apply(lambda x: max(1, math.floor(x / 100 + 0.5)))
    have = sample.groupby(sample.country.fillna("\0")).size().reindex(want.index).fillna(0)
    assert (have == want).all()
    merged = sample.merge(active, how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def _union_find(df: pd.DataFrame) -> dict:
    parent = {s: s for s in df.sid}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    df = df.assign(e=df.email.str.strip().str.lower())
    for col in ("add_id", "mob", "e"):
        for _, g in df[df[col].notna() & (df[col] != "")].groupby(col):
            ids = list(g.sid)
            for x in ids[1:]:
                a, b = find(ids[0]), find(x)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {s: find(s) for s in df.sid}
    size = Counter(comp.values())
    return {s: (comp[s], size[comp[s]]) for s in df.sid}


def test_households_follow_chains(spark):
    rows = [
        (1, "AD1", None, None),
        (2, "AD1", 555, None),
        (3, None, 555, " X@example.org"),
        (4, None, None, "x@EXAMPLE.org "),
        (5, None, None, ""),
        (6, None, None, ""),
        (7, "AD7", 777, "solo@example.org"),
    ]
    df = spark.createDataFrame(rows, "sid bigint, add_id string, mob bigint, email string")
    got = {r["sid"]: (r["group_id"], r["group_size"]) for r in households.household_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_households_match_union_find(spark, odd):
    got = {r["sid"]: (r["group_id"], r["group_size"]) for r in queries.household_groups(spark, odd).collect()}
    assert got == _union_find(pd.read_parquet(f"{odd}/subscriber.parquet"))


def test_repeat_complainers_brute_force(spark):
    base = dt.datetime(2023, 1, 1)
    times = {1: [0, 10, 30, 31, 90], 2: [0, 31, 62], 3: [5, 5, 5], 4: [0, 30, 30.0001]}
    rows, k = [], 0
    for sid, days in times.items():
        for d in days:
            k += 1
            rows.append((k, sid, "Balance", "d", "Open", None, base + dt.timedelta(days=d), None))
    rows.append((999, None, "Balance", "d", "Open", None, base, None))
    df = spark.createDataFrame(rows, schemas.COMPLAINT.schema)
    got = {r["sid"]: r["max_in_30_days"] for r in complaints.repeat_complainers(df).collect()}
    assert got == {1: 3, 3: 3}


def test_churn_scores_rank_deactivations(spark, sf001):
    src = queries._src(spark, sf001)
    scores = queries.churn_risk_scores(spark, sf001)
    labels = models.churn_labels(feeds.latest_subscriber_change(src.subscriber_delta))
    held_out = scores.join(labels, "sid", "left").fillna(0.0, ["label"]).where(F.col("sid") % 2 == 1)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held_out)
    assert auc >= 0.65
    active = src.subscriber.where(F.col("active_flag") == "A").count()
    assert scores.count() == active
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_topic_classifier_accuracy(spark, sf001):
    src = queries._src(spark, sf001)
    pred = queries.complaint_topic_classifier(spark, sf001)
    rows = src.complaint_delta.select("descr", F.lower(F.trim("regarding")).alias("cat")).where(
        F.col("descr").isNotNull() & F.col("cat").isin(*models.CATEGORIES)
    )
    acc = rows.join(pred, "descr", "left").agg(F.avg((F.col("cat") == F.col("predicted_category")).cast("double")))
    assert acc.first()[0] >= 0.9
    assert pred.count() == src.complaint_delta.where(F.col("descr").isNotNull()).select("descr").distinct().count()


def test_volume_forecast_uses_all_history_and_complaints_without_category(spark):
    day = dt.datetime(2020, 1, 1)
    # Two complaints each Wednesday for a year, then none but one a year later.
    rows = [(i, None, day + dt.timedelta(days=7 * (i // 2))) for i in range(104)] + [(999, "Balance", day + dt.timedelta(days=730))]
    known = spark.createDataFrame(rows, "cmp_id long, regarding string, sys_cre_date timestamp_ntz")
    feed = spark.createDataFrame([], "cmp_id long, regarding string, sys_cre_date timestamp_ntz, sys_upd_date timestamp_ntz, batch_date date")
    got = [r for r in models.complaint_volume_forecast(known, feed).collect() if r["category"] is None]
    assert len(got) == 28
    assert {r["day"].isoweekday() for r in got if r["expected_complaints"] > 0} == {3}


def test_volume_forecast_covers_four_weeks_per_category(spark, sf0001):
    fc = queries.complaint_volume_forecast(spark, sf0001).toPandas()
    per = fc.groupby(fc.category.fillna("\0")).day.nunique()
    assert (per == 28).all()
    assert (fc.expected_complaints >= 0).all()
