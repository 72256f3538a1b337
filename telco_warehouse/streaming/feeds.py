"""Structured Streaming over daily feed folders.

Feeds arrive as folders ``<root>/<feed>/batch_date=YYYY-MM-DD/`` that may be
delivered in several pieces.  The streaming jobs here never rewrite a large
table per micro-batch.  Instead each micro-batch writes only its own, already
reduced changes to ``<out>/changes/epoch=<id>`` (overwritten if Spark replays
the epoch after a failure, so a replay is idempotent), and the current table
is the merge of the base table with all change folders:

* the merge is a maximum over an order that puts the folder date first (or
  the version first, for final details), so it is associative, commutative
  and idempotent - pieces may arrive in any order or twice and the result
  is the same;
* the maximum is a partial aggregation, so a hot key is reduced per task.

Progress lives in the stream's checkpoint; with ``availableNow`` the job
processes everything delivered so far and stops, which is how a daily
scheduler runs it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import category, epoch_if_null
from ..plans.feeds import ACCEPTED, with_reason
from ..plans.replay import merge_newest
from ..schemas import TableSpec


def read_feed_stream(
    spark: SparkSession, root: str, spec: TableSpec, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's folders as a stream of Parquet files, with ``batch_date``
    taken from the folder names and every other type declared."""
    reader = spark.readStream.schema(spec.schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{root.rstrip('/')}/{spec.name}")


def read_feed_folders(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The same folders read as a batch."""
    return spark.read.schema(spec.schema).parquet(f"{root.rstrip('/')}/{spec.name}")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything delivered so far through ``handler`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _rank(df: DataFrame, first: list[str], key: str) -> F.Column:
    others = [c for c in df.columns if c not in (key, *first)]
    return F.struct(*[F.col(c) for c in first], *[F.col(c) for c in others])


def _max_per_key(df: DataFrame, key: str, first: list[str]) -> DataFrame:
    cols = df.columns
    best = df.groupBy(key).agg(F.max(_rank(df, first, key)).alias("__w"))
    return best.select(*[F.col(key) if c == key else F.col("__w")[c].alias(c) for c in cols])


# -- landing upsert ------------------------------------------------------------------
def stream_upsert(
    stream: DataFrame, base: DataFrame, spec: TableSpec, out: str, checkpoint: str
) -> DataFrame:
    """Keep a landing table current from a versioned feed stream.

    Each folder's rows reduce to one per key (latest version, NULL lowest,
    then the greatest other columns) and replace the landing row whatever its
    age; invalid rows go to ``<out>/quarantine``.  Returns the landing table
    after everything delivered so far.
    """
    feed_spec = schemas.FEEDS[spec.name + "_delta"]
    order = ["batch_date", spec.version]

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = with_reason(batch, feed_spec)
        tagged.where(F.col("reason") != F.lit(ACCEPTED)).write.mode("overwrite").parquet(
            f"{out}/quarantine/epoch={epoch}"
        )
        valid = tagged.where(F.col("reason") == F.lit(ACCEPTED)).drop("reason")
        _max_per_key(valid, spec.key, order).write.mode("overwrite").parquet(f"{out}/changes/epoch={epoch}")

    run_available(stream, handle, checkpoint)
    changes = _read_epochs(base.sparkSession, f"{out}/changes", feed_spec.schema).drop("epoch")
    merged = base.select(*spec.names).withColumn("batch_date", F.lit(None).cast("date")).unionByName(changes)
    return _max_per_key(merged, spec.key, order).select(*spec.names)


# -- final complaint details -----------------------------------------------------------
def stream_complaint_details(
    stream: DataFrame, final: DataFrame, subscriber: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Keep final complaint details current from the complaint feed stream.

    Feed rows are enriched with the subscriber's name (rows with a NULL or
    unknown sid drop out) and merged by the newest ``com_upd_date`` (NULL
    stored as the epoch), then the later folder, then the greatest other
    columns; the snapshot row loses every tie.
    """
    cd = schemas.COMPLAINT_DETAILS

    def handle(batch: DataFrame, epoch: int) -> None:
        detail = batch.join(subscriber.select("sid", F.col("name").alias("subscribername")), "sid", "inner").select(
            F.col("sid").alias("subscriberid"),
            "subscribername",
            F.col("cmp_id").alias("complaintid"),
            F.col("regarding").alias("complaintreg"),
            F.col("descr").alias("description"),
            F.col("sys_cre_date").alias("com_cre_date"),
            epoch_if_null("sys_upd_date").alias("com_upd_date"),
            "status",
            "batch_date",
        )
        _max_per_key(detail, cd.key, [cd.version, "batch_date"]).write.mode("overwrite").parquet(
            f"{out}/changes/epoch={epoch}"
        )

    run_available(stream, handle, checkpoint)
    schema = T.StructType(list(cd.schema.fields) + [T.StructField("batch_date", T.DateType())])
    changes = _read_epochs(final.sparkSession, f"{out}/changes", schema).drop("epoch")
    return merge_newest(final, changes, cd.key, cd.version)


# -- complaint counts with late rows ---------------------------------------------------
def stream_daily_complaint_counts(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Feed rows per creation day and category, however late a row arrives.

    A streaming aggregation in update mode: each micro-batch emits the groups
    it changed with their running totals.  No watermark is set, so every
    (day, category) group stays open for late rows; the state holds one row
    per group, which grows with the time span, not with the data.
    """
    counts = (
        stream.where(F.col("sys_cre_date").isNotNull())
        .groupBy(F.to_date("sys_cre_date").alias("day"), category().alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/epoch={epoch}")

    run_available(counts, handle, checkpoint, output_mode="update")
    schema = T.StructType(
        [T.StructField("day", T.DateType()), T.StructField("category", T.StringType()), T.StructField("rows", T.LongType())]
    )
    updates = _read_epochs(stream.sparkSession, f"{out}/updates", schema)
    latest = updates.groupBy("day", "category").agg(F.max_by("rows", "epoch").alias("rows"))
    return latest.select("day", "category", "rows")


# -- revenue report driven by completed folders ------------------------------------------
MARKER_SCHEMA = T.StructType([T.StructField("ready", T.BooleanType()), T.StructField("batch_date", T.DateType())])


def read_ready_folders(spark: SparkSession, markers: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of folder dates announced as complete: one marker folder
    ``<markers>/batch_date=YYYY-MM-DD/`` per day, written by the delivery
    once all four feeds of that day have landed."""
    reader = spark.readStream.schema(MARKER_SCHEMA).format("json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(markers)


def stream_revenue_by_country(ready: DataFrame, wh, feed_root: str, reports_root: str, checkpoint: str) -> DataFrame:
    """Run the daily job for each batch of folders announced complete and
    keep the per-country revenue report current.

    The daily job records processed folders in the warehouse commit, so a
    replayed micro-batch finds its folders done and changes nothing.  The
    report moves each changed subscriber's contribution from its old country
    to its new one (see ``FolderReplay.revenue_snapshots``).
    """
    from ..jobs import run_daily

    spark = ready.sparkSession
    feeds = {n: read_feed_folders(spark, feed_root, spec) for n, spec in schemas.FEEDS.items()}

    def handle(batch: DataFrame, epoch: int) -> None:
        dates = [r["batch_date"] for r in batch.select("batch_date").distinct().collect()]
        if not dates:
            return
        part = {n: f.where(F.col("batch_date").isin(dates)) for n, f in feeds.items()}
        run_daily(wh, part, reports_root)

    run_available(ready, handle, checkpoint)
    return wh.read("revenue_report")



def _complaint_details_stream_sql() -> str:
    cd = schemas.COMPLAINT_DETAILS
    others = [c for c in cd.names if c not in (cd.key, cd.version)]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return f"""
WITH u AS (
  SELECT s.sid AS subscriberid, s.name AS subscribername, c.cmp_id AS complaintid, c.regarding AS complaintreg,
         c.descr AS description, c.sys_cre_date AS com_cre_date,
         coalesce(c.sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') AS com_upd_date, c.status,
         CAST(NULL AS DATE) AS batch_date
  FROM complaint c JOIN subscriber s ON s.sid = c.sid
  UNION ALL
  SELECT s.sid, s.name, c.cmp_id, c.regarding, c.descr, c.sys_cre_date,
         coalesce(c.sys_upd_date, TIMESTAMP '1970-01-01 00:00:00'), c.status, c.batch_date
  FROM complaint_delta c JOIN subscriber s ON s.sid = c.sid
)
SELECT {", ".join(cd.names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY complaintid
         ORDER BY com_upd_date DESC, batch_date DESC NULLS LAST, {order}) AS rn FROM u
) WHERE rn = 1
"""


# Reference SQL (DuckDB).
STREAM_COMPLAINT_DETAILS_SQL = _complaint_details_stream_sql()

STREAM_DAILY_COMPLAINT_COUNTS_SQL = """
SELECT CAST(sys_cre_date AS DATE) AS day, lower(trim(regarding)) AS category, count(*) AS rows
FROM complaint_delta WHERE sys_cre_date IS NOT NULL GROUP BY 1, 2
"""


def _revenue_stream_sql() -> str:
    from ..plans.replay import DAILY_DELTA_RUN_SQL

    return f"""
SELECT country, count(subscriberid) AS total_subscriber,
       CAST(sum(coalesce(pre_amount, pos_amount, 0)) AS BIGINT) AS total_revenue
FROM ({DAILY_DELTA_RUN_SQL}) WHERE active_flag = 'A' GROUP BY country
"""


STREAM_REVENUE_BY_COUNTRY_SQL = _revenue_stream_sql()
