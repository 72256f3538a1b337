"""Complaint analytics.

Complaints are the largest table and one corporate subscriber may file a
large share of them, so every report here aggregates complaints *before*
joining them to anything: per-subscriber (or per-staff) partial counts shrink
the hot key to one row per map task, and only those small counts meet the
subscriber side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import category, hours_between, is_active, status_is
from ..operators.joins import is_bounded, restrict_to_keys
from .details import COMPLAINT_DETAILS_SQL, SUBSCRIBER_DETAILS_SQL


def subscriber_countries(details: DataFrame) -> DataFrame:
    """``(sid, country)`` from subscriber details."""
    return details.select(F.col("subscriberid").alias("sid"), "country")


def complaints_by_country_and_status(complaint: DataFrame, details: DataFrame) -> DataFrame:
    """Complaint counts per subscriber country and stored status.

    Counts complaints per (sid, status) first, then joins the counts (not the
    complaints) to the subscriber's country; unknown and NULL sids drop out
    in the inner join, as in complaint details.
    """
    per_sid = complaint.where(F.col("sid").isNotNull()).groupBy("sid", "status").agg(F.count(F.lit(1)).alias("n"))
    joined = per_sid.join(subscriber_countries(details), on="sid", how="inner")
    return joined.groupBy("country", "status").agg(F.sum("n").cast("bigint").alias("complaints"))


def staff_complaint_workload(staff: DataFrame, complaint: DataFrame) -> DataFrame:
    """Per staff row: complaints assigned, still open and closed."""
    per_staff = (
        complaint.where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(
            F.count(F.lit(1)).alias("assigned"),
            F.count(F.when(status_is("open"), 1)).alias("open_complaints"),
            F.count(F.when(status_is("closed"), 1)).alias("closed_complaints"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return staff.select("staff_id", "name").join(per_staff, on="staff_id", how="left").select(
        "staff_id",
        "name",
        F.coalesce("assigned", zero).alias("assigned"),
        F.coalesce("open_complaints", zero).alias("open_complaints"),
        F.coalesce("closed_complaints", zero).alias("closed_complaints"),
    )


def _timed(df: DataFrame) -> DataFrame:
    """Closed complaints with a usable duration (update not before creation)."""
    return df.where(
        F.col("sys_upd_date").isNotNull()
        & F.col("sys_cre_date").isNotNull()
        & (F.col("sys_upd_date") >= F.col("sys_cre_date"))
    )


def complaint_resolution_hours(complaint: DataFrame) -> DataFrame:
    """Per category: closed complaints, how many are timed, mean hours to close."""
    closed = complaint.where(status_is("closed")).select(
        category().alias("category"),
        F.when(
            F.col("sys_upd_date").isNotNull() & (F.col("sys_upd_date") >= F.col("sys_cre_date")),
            hours_between("sys_cre_date", "sys_upd_date"),
        ).alias("hours"),
    )
    return closed.groupBy("category").agg(
        F.count(F.lit(1)).alias("closed_complaints"),
        F.count("hours").alias("timed_complaints"),
        F.avg("hours").alias("avg_hours"),
    )


def approx_resolution_hours_quantiles(complaint: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of hours to close per category.

    ``percentile_approx`` keeps a bounded-size sketch per category and task
    and merges the sketches, so a hot category never gathers its values in one
    place; the rank error is at most n / ``accuracy``.
    """
    timed = _timed(complaint.where(status_is("closed"))).select(
        category().alias("category"), hours_between("sys_cre_date", "sys_upd_date").alias("hours")
    )
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def top_complaining_subscribers(complaint: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sids with most complaint rows, ties to the smaller sid."""
    counts = complaint.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("complaints"))
    order = [F.col("complaints").desc(), F.col("sid").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "sid", "complaints")


def complaint_category_counts(complaint: DataFrame) -> DataFrame:
    """Complaints and distinct complaining subscribers per category."""
    return complaint.groupBy(category().alias("category")).agg(
        F.count(F.lit(1)).alias("complaints"), F.countDistinct("sid").alias("subscribers")
    )


def complaints_without_subscriber(complaint: DataFrame, subscriber: DataFrame) -> DataFrame:
    """Complaints whose sid is NULL or matches no subscriber, unchanged."""
    return complaint.join(subscriber.select("sid"), on="sid", how="left_anti").select(*complaint.columns)


def complaints_per_plan(details: DataFrame, complaint: DataFrame) -> DataFrame:
    """Complaint rate of active subscribers per earning plan."""
    active = details.where(is_active("active_flag")).select(
        F.col("subscriberid").alias("sid"),
        F.when(F.col("pre_amount").isNotNull(), F.lit("prepaid"))
        .when(F.col("pos_amount").isNotNull(), F.lit("postpaid"))
        .otherwise(F.lit("none"))
        .alias("plan_type"),
        F.when(F.col("pre_amount").isNotNull(), F.col("prepaid_desc"))
        .when(F.col("pos_amount").isNotNull(), F.col("postpaid_desc"))
        .alias("plan_desc"),
    )
    per_sid = complaint.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("n"))
    joined = active.join(per_sid, on="sid", how="left")
    out = joined.groupBy("plan_type", "plan_desc").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("complaints"),
    )
    return out.withColumn("complaints_per_subscriber", F.col("complaints") / F.col("subscribers"))


def daily_new_complaints(complaint: DataFrame, complaint_delta: DataFrame) -> DataFrame:
    """Per feed folder: new complaints first delivered there, rows changing
    known complaints, and the remaining rows.

    Only snapshot complaints whose id appears in the feed are looked up: with
    few feed ids the big complaint table is filtered on the map side."""
    known, small = restrict_to_keys(complaint.select("cmp_id"), complaint_delta, "cmp_id")
    known = known.select(F.col("cmp_id").alias("__known")).distinct()
    if small:
        known = F.broadcast(known)
    tagged = complaint_delta.join(known, complaint_delta["cmp_id"] == known["__known"], "left").select(
        "batch_date", "cmp_id", F.col("__known").isNotNull().alias("is_change")
    )
    firsts = (
        tagged.where(~F.col("is_change") & F.col("cmp_id").isNotNull())
        .groupBy("cmp_id")
        .agg(F.min("batch_date").alias("batch_date"))
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("new_complaints"))
    )
    per_folder = tagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_change"), 1)).alias("change_rows")
    )
    zero = F.lit(0).cast("bigint")
    return per_folder.join(firsts, on="batch_date", how="left").select(
        "batch_date",
        F.coalesce("new_complaints", zero).alias("new_complaints"),
        "change_rows",
        (F.col("rows") - F.col("change_rows") - F.coalesce("new_complaints", zero)).alias("other_rows"),
    )


def complaint_status_timeline(complaint: DataFrame, complaint_delta: DataFrame) -> DataFrame:
    """Each complaint's distinct versions and its statuses in delivery order.

    Identical versions collapse first (a partial aggregation, so a complaint
    delivered many times over is reduced on the map side); the ordered status
    list then holds one entry per distinct version.
    """
    cols = complaint.columns
    snap = complaint.select(*cols, F.lit(None).cast("date").alias("batch_date"))
    feed = complaint_delta.where(F.col("cmp_id").isNotNull()).select(*cols, "batch_date")
    versions = (
        snap.unionByName(feed)
        .groupBy(*cols)
        .agg(
            # earliest delivery, a snapshot row (NULL batch_date) first
            F.when(F.count(F.lit(1)) > F.count("batch_date"), F.lit(None).cast("date"))
            .otherwise(F.min("batch_date"))
            .alias("batch_date")
        )
    )
    entry = F.struct(
        F.col("sys_upd_date").alias("u"), F.col("batch_date").alias("b"), F.col("status").alias("s")
    )
    grouped = versions.groupBy("cmp_id").agg(
        F.count(F.lit(1)).alias("versions"), F.collect_list(entry).alias("entries")
    )

    def cmp(x, y):
        def one(a, b):
            return (
                F.when(a.isNull() & b.isNull(), F.lit(0))
                .when(a.isNull(), F.lit(-1))
                .when(b.isNull(), F.lit(1))
                .when(a < b, F.lit(-1))
                .when(a > b, F.lit(1))
                .otherwise(F.lit(0))
            )

        u = one(x["u"], y["u"])
        b = one(x["b"], y["b"])
        s = one(x["s"], y["s"])
        return F.when(u != 0, u).when(b != 0, b).otherwise(s)

    ordered = F.array_sort("entries", cmp)
    return grouped.select("cmp_id", "versions", F.transform(ordered, lambda e: e["s"]).alias("statuses"))


def repeat_complainers(complaint: DataFrame, span_days: int = 30, at_least: int = 3) -> DataFrame:
    """Subscribers with at least ``at_least`` complaints created within some
    ``span_days``-day span, and their largest such burst.

    Complaints are first counted per (sid, creation time) - a partial
    aggregation, so repeated times collapse on the map side.  The complaints
    in [t, t + span] are those up to t + span less those before t.  Both are
    running totals per subscriber, made of a total per day and the running
    total within a day, so even a subscriber who files a large part of all
    complaints is spread over as many tasks as they have days.
    """
    day_us, span_us = 86_400_000_000, span_days * 86_400_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    base = (
        complaint.where(F.col("sid").isNotNull() & F.col("sys_cre_date").isNotNull())
        .groupBy("sid", F.timestamp_diff("MICROSECOND", epoch, F.col("sys_cre_date")).alias("start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Every time appears twice: where its span starts, with its complaints, and where it ends.
    ends = F.array(
        F.struct(F.col("start").alias("t"), F.col("n").alias("filed"), F.lit(-1).alias("sign")),
        F.struct((F.col("start") + span_us).alias("t"), F.lit(0).cast("long").alias("filed"), F.lit(1).alias("sign")),
    )
    marks = base.select("sid", "start", F.inline(ends)).withColumn("day", F.floor(F.col("t") / F.lit(day_us)))
    earlier_days = Window.partitionBy("sid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy("sid", "day").agg(F.sum("filed").alias("of_day"))
    days = days.select("sid", "day", F.coalesce(F.sum("of_day").over(earlier_days), F.lit(0)).alias("before_day"))
    in_day = Window.partitionBy("sid", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    up_to = F.col("before_day") + F.col("in_day") - F.when(F.col("sign") < 0, F.col("filed")).otherwise(0)
    bursts = (
        marks.withColumn("in_day", F.sum("filed").over(in_day))
        .join(days, ["sid", "day"])
        .groupBy("sid", "start")
        .agg(F.sum(F.col("sign") * up_to).alias("burst"))
        .groupBy("sid")
        .agg(F.max("burst").cast("bigint").alias("max_in_30_days"))
    )
    return bursts.where(F.col("max_in_30_days") >= at_least)


# Reference SQL (DuckDB).
_SD = f"({SUBSCRIBER_DETAILS_SQL})"
_CD = f"({COMPLAINT_DETAILS_SQL})"

COMPLAINTS_BY_COUNTRY_AND_STATUS_SQL = f"""
SELECT sd.country, cd.status, count(*) AS complaints
FROM {_CD} cd JOIN {_SD} sd ON sd.subscriberid = cd.subscriberid
GROUP BY sd.country, cd.status
"""

STAFF_COMPLAINT_WORKLOAD_SQL = """
SELECT s.staff_id, s.name,
       count(c.cmp_id) AS assigned,
       count(c.cmp_id) FILTER (WHERE lower(trim(c.status)) = 'open') AS open_complaints,
       count(c.cmp_id) FILTER (WHERE lower(trim(c.status)) = 'closed') AS closed_complaints
FROM staff s LEFT JOIN complaint c ON c.staff_id = s.staff_id
GROUP BY s.staff_id, s.name
"""

COMPLAINT_RESOLUTION_HOURS_SQL = """
SELECT lower(trim(regarding)) AS category,
       count(*) AS closed_complaints,
       count(*) FILTER (WHERE sys_upd_date IS NOT NULL AND sys_upd_date >= sys_cre_date) AS timed_complaints,
       avg(CASE WHEN sys_upd_date IS NOT NULL AND sys_upd_date >= sys_cre_date
                THEN epoch_us(sys_upd_date) - epoch_us(sys_cre_date) END) / 3600000000.0 AS avg_hours
FROM complaint WHERE lower(trim(status)) = 'closed'
GROUP BY 1
"""

TOP_COMPLAINING_SUBSCRIBERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, sid) AS INTEGER) AS rank, sid, complaints
FROM (SELECT sid, count(*) AS complaints FROM complaint WHERE sid IS NOT NULL GROUP BY sid)
ORDER BY complaints DESC, sid LIMIT 10
"""

COMPLAINT_CATEGORY_COUNTS_SQL = """
SELECT lower(trim(regarding)) AS category, count(*) AS complaints, count(DISTINCT sid) AS subscribers
FROM complaint GROUP BY 1
"""

COMPLAINTS_WITHOUT_SUBSCRIBER_SQL = """
SELECT c.* FROM complaint c WHERE NOT EXISTS (SELECT 1 FROM subscriber s WHERE s.sid = c.sid)
"""

COMPLAINTS_PER_PLAN_SQL = f"""
WITH a AS (
  SELECT subscriberid AS sid,
         CASE WHEN pre_amount IS NOT NULL THEN 'prepaid' WHEN pos_amount IS NOT NULL THEN 'postpaid' ELSE 'none' END AS plan_type,
         CASE WHEN pre_amount IS NOT NULL THEN prepaid_desc WHEN pos_amount IS NOT NULL THEN postpaid_desc END AS plan_desc
  FROM {_SD} sd WHERE active_flag = 'A'
), n AS (SELECT sid, count(*) AS n FROM complaint WHERE sid IS NOT NULL GROUP BY sid)
SELECT plan_type, plan_desc, count(*) AS subscribers, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS complaints,
       CAST(coalesce(sum(n.n), 0) AS DOUBLE) / count(*) AS complaints_per_subscriber
FROM a LEFT JOIN n ON a.sid = n.sid GROUP BY plan_type, plan_desc
"""

DAILY_NEW_COMPLAINTS_SQL = """
WITH t AS (
  SELECT d.batch_date, d.cmp_id, (c.cmp_id IS NOT NULL) AS is_change
  FROM complaint_delta d LEFT JOIN (SELECT DISTINCT cmp_id FROM complaint) c ON d.cmp_id = c.cmp_id
), f AS (
  SELECT batch_date, count(*) AS new_complaints FROM (
    SELECT cmp_id, min(batch_date) AS batch_date FROM t WHERE NOT is_change AND cmp_id IS NOT NULL GROUP BY cmp_id
  ) GROUP BY batch_date
), p AS (
  SELECT batch_date, count(*) AS rows, count(*) FILTER (WHERE is_change) AS change_rows FROM t GROUP BY batch_date
)
SELECT p.batch_date, coalesce(f.new_complaints, 0) AS new_complaints, p.change_rows,
       p.rows - p.change_rows - coalesce(f.new_complaints, 0) AS other_rows
FROM p LEFT JOIN f ON p.batch_date = f.batch_date
"""

COMPLAINT_STATUS_TIMELINE_SQL = """
WITH v AS (
  SELECT cmp_id, sid, regarding, descr, status, staff_id, sys_cre_date, sys_upd_date,
         CASE WHEN count(*) > count(batch_date) THEN NULL ELSE min(batch_date) END AS batch_date
  FROM (
    SELECT *, CAST(NULL AS DATE) AS batch_date FROM complaint
    UNION ALL
    SELECT cmp_id, sid, regarding, descr, status, staff_id, sys_cre_date, sys_upd_date, batch_date
    FROM complaint_delta WHERE cmp_id IS NOT NULL
  ) GROUP BY ALL
)
SELECT cmp_id, count(*) AS versions,
       list(status ORDER BY sys_upd_date ASC NULLS FIRST, batch_date ASC NULLS FIRST, status ASC NULLS FIRST) AS statuses
FROM v GROUP BY cmp_id
"""

REPEAT_COMPLAINERS_SQL = """
WITH c AS (
  SELECT sid, sys_cre_date AS t, row_number() OVER () AS id
  FROM complaint WHERE sid IS NOT NULL AND sys_cre_date IS NOT NULL
),
b AS (
  SELECT a.sid, count(*) AS burst
  FROM c a JOIN c m ON a.sid = m.sid AND m.t >= a.t AND m.t <= a.t + INTERVAL 30 DAY
  GROUP BY a.sid, a.id
)
SELECT sid, max(burst) AS max_in_30_days FROM b GROUP BY sid HAVING max(burst) >= 3
"""

APPROX_DISTINCT_COMPLAINANTS_BY_COUNTRY_SQL = f"""
SELECT sd.country, CAST(count(DISTINCT cd.subscriberid) AS DOUBLE) AS approx_subscribers
FROM {_CD} cd JOIN {_SD} sd ON sd.subscriberid = cd.subscriberid
GROUP BY sd.country
"""

APPROX_RESOLUTION_HOURS_QUANTILES_SQL = """
WITH t AS (
  SELECT lower(trim(regarding)) AS category,
         (epoch_us(sys_upd_date) - epoch_us(sys_cre_date)) / 3600000000.0 AS h
  FROM complaint
  WHERE lower(trim(status)) = 'closed' AND sys_upd_date IS NOT NULL AND sys_upd_date >= sys_cre_date
), r AS (
  SELECT category, h, row_number() OVER (PARTITION BY category ORDER BY h) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM t
)
SELECT category,
       max(h) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       max(h) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
       max(h) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY category
"""


def approx_distinct_complainants_by_country(complaint: DataFrame, details: DataFrame, rsd: float = 0.003) -> DataFrame:
    """Approximate distinct complaining subscribers per subscriber country.

    Complaints are first reduced to their distinct subscriber ids (a partial
    aggregation), joined to countries, and counted with HyperLogLog++
    (relative standard deviation ``rsd``), whose per-task sketches have a
    fixed size however large a country is.
    """
    complainants = complaint.where(F.col("sid").isNotNull()).select("sid").distinct()
    joined = complainants.join(subscriber_countries(details), on="sid", how="inner")
    return joined.groupBy("country").agg(F.approx_count_distinct("sid", rsd).cast("double").alias("approx_subscribers"))


def approx_heavy_complainers(complaint: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Subscriber ids filing at least ``share`` of all complaints, found in one
    pass with a sketch of at most ``tracked`` ids per task."""
    most = math.ceil(1 / share)  # no more ids can have that share
    found = complaint.where(F.col("sid").isNotNull()).agg(
        F.expr(f"approx_top_k(sid, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        found.select(F.explode("top").alias("t"), "n")
        .where(F.col("t.count") >= F.col("n") * share)
        .select(F.col("t.item").alias("sid"), F.col("t.count").alias("approx_complaints"))
    )


# Statuses that leave a complaint waiting on the operator (trimmed, lower-cased).
OPEN_STATUSES = ("open", "checking", "reopened")


def open_complaint_backlog(landing_complaint: DataFrame, as_of: F.Column) -> DataFrame:
    """Per category: complaints still waiting (open, checking or reopened,
    ignoring case and edge spaces), their mean age in days at ``as_of`` (a
    date column or literal) and the oldest creation time among them."""
    waiting = landing_complaint.where(F.lower(F.trim("status")).isin(*OPEN_STATUSES))
    return waiting.groupBy(category().alias("category")).agg(
        F.count(F.lit(1)).alias("open_complaints"),
        F.avg(F.datediff(as_of, F.to_date("sys_cre_date")).cast("double")).alias("avg_age_days"),
        F.min("sys_cre_date").alias("oldest_created"),
    )


def _backlog_sql() -> str:
    from .feeds import APPLY_COMPLAINT_DELTA_SQL

    statuses = ", ".join(f"'{s}'" for s in OPEN_STATUSES)
    return f"""
SELECT lower(trim(regarding)) AS category, count(*) AS open_complaints,
       avg(CAST(date_diff('day', CAST(sys_cre_date AS DATE), (SELECT max(batch_date) FROM complaint_delta)) AS DOUBLE))
         AS avg_age_days,
       min(sys_cre_date) AS oldest_created
FROM ({APPLY_COMPLAINT_DELTA_SQL}) WHERE lower(trim(status)) IN ({statuses})
GROUP BY 1
"""


OPEN_COMPLAINT_BACKLOG_SQL = _backlog_sql()


def complaint_reopen_rate(complaint: DataFrame, complaint_delta: DataFrame) -> DataFrame:
    """Per category of the snapshot complaints: how many there are, how many
    the quarter's feed reopened (a delivered status 'reopened', ignoring case
    and edge spaces), and the share reopened.

    The reopened ids come from the feed, so they are few: once proven so they
    are broadcast and the large complaint table is never shuffled for them.
    """
    reopened = (
        complaint_delta.where(F.col("cmp_id").isNotNull() & status_is("reopened"))
        .select("cmp_id")
        .distinct()
        .withColumn("__reopened", F.lit(True))
    )
    if is_bounded(reopened):
        reopened = F.broadcast(reopened)
    flagged = complaint.select("cmp_id", "regarding").join(reopened, on="cmp_id", how="left")
    counts = flagged.groupBy(category().alias("category")).agg(
        F.count(F.lit(1)).alias("complaints"), F.count("__reopened").alias("reopened")
    )
    return counts.withColumn("reopen_rate", F.col("reopened") / F.col("complaints"))


COMPLAINT_REOPEN_RATE_SQL = """
SELECT lower(trim(c.regarding)) AS category, count(*) AS complaints,
       count(r.cmp_id) AS reopened, CAST(count(r.cmp_id) AS DOUBLE) / count(*) AS reopen_rate
FROM complaint c LEFT JOIN (
  SELECT DISTINCT cmp_id FROM complaint_delta WHERE cmp_id IS NOT NULL AND lower(trim(status)) = 'reopened'
) r ON c.cmp_id = r.cmp_id
GROUP BY 1
"""
