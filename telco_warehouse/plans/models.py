"""Predictive views: churn risk, complaint topics and complaint volume.

All three train and score with Spark ML on distributed DataFrames; features
are built with joins and aggregations, never by collecting rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import category, earning_amount, epoch_if_null, is_active, status_is
from ..functions.columns import ntz_literal

# The categories complaints are filed under, after trimming and lower-casing.
CATEGORIES = ("balance", "recharge", "network", "billing", "roaming")


def _days_between(start, end):
    return F.datediff(F.to_date(end), F.to_date(start))


def churn_features(subscriber: DataFrame, details: DataFrame, complaint: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per active subscriber: numeric features from the snapshot only."""
    cutoff = ntz_literal(as_of)
    active = subscriber.where(is_active("active_flag")).select("sid", "sys_cre_date", "sys_upd_date", "mob", "email")
    d = details.select(
        F.col("subscriberid").alias("sid"),
        earning_amount().cast("double").alias("amount"),
        F.col("pre_amount").isNotNull().cast("double").alias("prepaid"),
        F.col("pos_amount").isNotNull().cast("double").alias("postpaid"),
        F.col("country").isNull().cast("double").alias("no_geo"),
    )
    c = complaint.where(F.col("sid").isNotNull()).select(
        "sid",
        category().alias("cat"),
        status_is("open").alias("open"),
        status_is("closed").alias("closed"),
        _days_between(F.col("sys_cre_date"), cutoff).alias("age"),
    )
    per = c.groupBy("sid").agg(
        F.count(F.lit(1)).alias("n_complaints"),
        F.count(F.when(F.col("open"), 1)).alias("n_open"),
        F.count(F.when(F.col("closed"), 1)).alias("n_closed"),
        F.count(F.when(F.col("age") <= 90, 1)).alias("n_recent"),
        F.count(F.when(F.col("age") <= 30, 1)).alias("n_month"),
        *[F.count(F.when(F.col("cat") == F.lit(k), 1)).alias(f"n_{k}") for k in CATEGORIES],
        F.min("age").alias("days_since_complaint"),
    )
    f = active.join(d, "sid", "left").join(per, "sid", "left")
    counts = ["n_complaints", "n_open", "n_closed", "n_recent", "n_month"] + [f"n_{k}" for k in CATEGORIES]
    cols = [F.log1p(F.coalesce(F.col(x), F.lit(0)).cast("double")).alias(x) for x in counts]
    cols += [
        F.coalesce(F.col("days_since_complaint"), F.lit(3650)).cast("double").alias("days_since_complaint"),
        F.coalesce(_days_between(F.col("sys_cre_date"), cutoff), F.lit(0)).cast("double").alias("tenure_days"),
        _days_between(epoch_if_null("sys_upd_date"), cutoff).cast("double").alias("days_since_update"),
        F.col("sys_upd_date").isNull().cast("double").alias("no_update"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("prepaid", F.lit(0.0)).alias("prepaid"),
        F.coalesce("postpaid", F.lit(0.0)).alias("postpaid"),
        F.coalesce("no_geo", F.lit(1.0)).alias("no_geo"),
        F.col("mob").isNull().cast("double").alias("no_mob"),
    ]
    return f.select("sid", *cols)


def churn_labels(latest_change: DataFrame) -> DataFrame:
    """``(sid, label)``: 1 where the newest delivered change deactivates (flag 'I')."""
    return latest_change.select("sid", F.coalesce(F.col("active_flag") == F.lit("I"), F.lit(False)).cast("double").alias("label"))


def churn_risk_scores(
    subscriber: DataFrame,
    details: DataFrame,
    complaint: DataFrame,
    latest_change: DataFrame,
    as_of: _dt.datetime = _dt.datetime(2023, 1, 1),
) -> DataFrame:
    """``(sid, churn_score)`` for every active subscriber; a logistic
    regression fitted on subscribers with even sid, scoring everyone."""
    feats = churn_features(subscriber, details, complaint, as_of)
    data = feats.join(churn_labels(latest_change), "sid", "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )
    inputs = [c for c in feats.columns if c != "sid"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipe.fit(data.where(F.col("sid") % 2 == 0))
    scored = model.transform(data)
    return scored.select("sid", vector_to_array("probability")[1].alias("churn_score"))


def topic_training_rows(complaint: DataFrame) -> DataFrame:
    """Snapshot complaints with a description and one of the known categories."""
    return complaint.select("descr", category().alias("category")).where(
        F.col("descr").isNotNull() & F.col("category").isin(*CATEGORIES)
    )


def complaint_topic_classifier(complaint: DataFrame, complaint_delta: DataFrame) -> DataFrame:
    """``(descr, predicted_category)`` per distinct description in the feed.

    Words and word pairs of the lower-cased description are hashed into a
    TF-IDF vector and a multinomial naive Bayes model learns the category.
    """
    train = topic_training_rows(complaint)
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label"),
            RegexTokenizer(inputCol="descr", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 16),
            HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 16),
            VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5),
        ]
    )
    model = pipe.fit(train)
    labels = model.stages[0].labels
    distinct = complaint_delta.where(F.col("descr").isNotNull()).select("descr").distinct()
    scored = model.stages[1:]
    out = distinct
    for stage in scored:
        out = stage.transform(out)
    names = F.array(*[F.lit(x) for x in labels])
    return out.select("descr", names[F.col("prediction").cast("int")].alias("predicted_category"))


def new_complaints_per_day(complaint: DataFrame, complaint_delta: DataFrame) -> DataFrame:
    """``(category, day, complaints)``: complaints by creation day, the snapshot
    plus complaints first delivered in the feed."""
    snap = complaint.select("cmp_id", "regarding", "sys_cre_date")
    known = complaint.select("cmp_id")
    fresh = complaint_delta.where(F.col("cmp_id").isNotNull()).join(known, "cmp_id", "left_anti")
    w = Window.partitionBy("cmp_id").orderBy(F.col("batch_date"), F.col("sys_upd_date").asc_nulls_first())
    first = (
        fresh.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select("cmp_id", "regarding", "sys_cre_date")
    )
    allc = snap.unionByName(first).where(F.col("sys_cre_date").isNotNull())
    return allc.groupBy(category().alias("category"), F.to_date("sys_cre_date").alias("day")).agg(
        F.count(F.lit(1)).alias("complaints")
    )


def complaint_volume_forecast(
    complaint: DataFrame, complaint_delta: DataFrame, horizon_days: int = 28, half_life_weeks: float = 8
) -> DataFrame:
    """Expected new complaints per category and day for the next
    ``horizon_days`` after the last observed day.

    Seasonal average over the whole history: for each category (no category
    is one too) and weekday, the mean daily count, in which a day weighs half
    as much for every ``half_life_weeks`` that it lies back and a day without
    complaints counts as zero.
    """
    daily = new_complaints_per_day(complaint, complaint_delta)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    spark = daily.sparkSession
    if last is None:
        return spark.createDataFrame([], "category string, day date, expected_complaints double")
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), F.col("day")) / (7 * half_life_weeks))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    weekdays = days.groupBy(F.dayofweek("day").alias("dow")).agg(F.sum(weight).alias("weights"))
    seen = daily.groupBy("category", F.dayofweek("day").alias("dow")).agg(F.sum(weight * F.col("complaints")).alias("weighted"))
    ahead = F.sequence(F.lit(last + _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=horizon_days)))
    future = seen.select("category").distinct().select("category", F.explode(ahead).alias("day")).alias("f")
    s, w, dow = seen.alias("s"), weekdays.alias("w"), F.dayofweek("f.day")
    return (
        future.join(s, F.col("f.category").eqNullSafe(F.col("s.category")) & (dow == F.col("s.dow")), "left")
        .join(w, dow == F.col("w.dow"), "left")
        .select("f.category", "f.day", F.coalesce(F.col("weighted") / F.col("weights"), F.lit(0.0)).alias("expected_complaints"))
    )
