"""Named queries and jobs over a snapshot export.

Each function takes a Spark session and the folder holding the export
(``<root>/<table>.parquet`` for the eight source tables and four change
feeds) and returns a DataFrame.  Jobs that write (staging tables, landing
tables, exports) do so in a fresh warehouse under the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs, schemas
from .functions import dash_joined
from .operators.joins import is_bounded, left_join_many
from .plans import changes, complaints, details, feeds, replay, reports
from .sources import SourceSet
from .warehouse import Warehouse, shared_dir

# Country whose subscribers and complaints the per-country table holds by
# default (matched upper-cased; edge spaces still matter).
DEFAULT_COUNTRY = "Vexabrin"


def _src(spark: SparkSession, root: str) -> SourceSet:
    return SourceSet(spark, root)


def _details(src: SourceSet, plan_flags: bool = False) -> DataFrame:
    return details.subscriber_details(
        src.subscriber, src.address, src.city, src.country, src.plan_prepaid, src.plan_postpaid, plan_flags=plan_flags
    )


def _all_feeds(src: SourceSet) -> dict[str, DataFrame]:
    return {n: src.table(n) for n in schemas.FEEDS}


# -- detail tables -------------------------------------------------------------
def build_subscriber_details(spark: SparkSession, root: str) -> DataFrame:
    """One enriched row per subscriber, written to the subscriber staging table."""
    wh = Warehouse.fresh(spark, "subscriber_details")
    return wh.write("subscriber_details_staging", _details(_src(spark, root)))


def build_complaint_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per complaint of a known subscriber, written to the complaint staging table."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "complaint_details")
    return wh.write("complaint_details_staging", details.complaint_details(src.complaint, src.subscriber))


def preview_subscriber_details(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty subscriber detail rows by subscriber id."""
    return _details(_src(spark, root)).orderBy("subscriberid").limit(20)


def country_subscriber_complaints(spark: SparkSession, root: str, country_name: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's subscribers with each complaint and an address line, kept as a table."""
    src = _src(spark, root)
    subs = _details(src).where(F.upper("country") == F.upper(F.lit(country_name)))
    per = subs.select(
        "subscriberid", "subscribername", dash_joined("address", "city", "country").alias("address_line")
    )
    comp = src.complaint.select(
        F.col("sid").alias("subscriberid"),
        F.col("cmp_id").alias("complaintid"),
        F.col("regarding").alias("complaintreg"),
        "status",
    )
    out = left_join_many(per, comp, "subscriberid")
    wh = Warehouse.fresh(spark, "country_complaints")
    return wh.write("country_subscriber_complaints", out)


# -- revenue and subscriber reports ------------------------------------------------
def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Active subscribers and monthly revenue per country."""
    return reports.revenue_report(_details(_src(spark, root)))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_city(_details(_src(spark, root)))


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_plan(_details(_src(spark, root)))


def subscriber_status_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.subscriber_status_by_country(_details(_src(spark, root)))


def plan_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_mix_by_country(_details(_src(spark, root), plan_flags=True))


def subscribers_without_plan(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return reports.subscribers_without_plan(src.subscriber, src.plan_prepaid, src.plan_postpaid)


def top_cities_by_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cities_by_active_subscribers(revenue_by_city(spark, root))


# -- complaints --------------------------------------------------------------------
def complaints_by_country_and_status(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.complaints_by_country_and_status(src.complaint, _details(src))


def staff_complaint_workload(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.staff_complaint_workload(src.staff, src.complaint)


def complaint_resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    return complaints.complaint_resolution_hours(_src(spark, root).complaint)


def approx_resolution_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return complaints.approx_resolution_hours_quantiles(_src(spark, root).complaint)


def top_complaining_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return complaints.top_complaining_subscribers(_src(spark, root).complaint)


def daily_new_complaints(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.daily_new_complaints(src.complaint, src.complaint_delta)


def complaint_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.complaint_status_timeline(src.complaint, src.complaint_delta)


def repeat_complainers(spark: SparkSession, root: str) -> DataFrame:
    return complaints.repeat_complainers(_src(spark, root).complaint)


def complaint_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return complaints.complaint_category_counts(_src(spark, root).complaint)


def complaints_per_plan(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.complaints_per_plan(_details(src), src.complaint)


def complaints_without_subscriber(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.complaints_without_subscriber(src.complaint, src.subscriber)


# -- feeds --------------------------------------------------------------------------
def _apply(spark: SparkSession, root: str, name: str) -> DataFrame:
    src = _src(spark, root)
    feed_name = name + "_delta"
    wh = Warehouse.fresh(spark, "apply_" + name)
    spec = schemas.FEEDS[feed_name]
    small = is_bounded(src.table(feed_name))
    wh.write(name, src.table(name))
    tagged = feeds.with_reason(src.table(feed_name), spec, small=small)
    staged = {
        feed_name + "_quarantine": tagged.where(F.col("reason") != F.lit(feeds.ACCEPTED)),
        name: feeds.apply_feed(wh.read(name), src.table(feed_name), spec, small=small),
    }
    if name == "address":
        staged["address_delta_refused"] = feeds.refused_address_keys(src.table(feed_name))
    wh.commit(wh.stage_many(staged))
    return wh.read(name)


def apply_subscriber_delta(spark: SparkSession, root: str) -> DataFrame:
    """Landing subscriber after upserting every feed folder in date order."""
    return _apply(spark, root, "subscriber")


def apply_address_delta(spark: SparkSession, root: str) -> DataFrame:
    """Landing address after every folder; keys with conflicting rows in a folder are refused there."""
    return _apply(spark, root, "address")


def apply_complaint_delta(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, "complaint")


def apply_staff_delta(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, "staff")


def latest_subscriber_change(spark: SparkSession, root: str) -> DataFrame:
    return feeds.latest_subscriber_change(_src(spark, root).subscriber_delta)


def _enriched_delta(src: SourceSet, addresses: DataFrame) -> DataFrame:
    return feeds.enrich_subscriber_rows(
        src.subscriber_delta, addresses, src.city, src.country, src.plan_prepaid, src.plan_postpaid
    )


def enrich_subscriber_delta(spark: SparkSession, root: str) -> DataFrame:
    """Feed subscribers enriched with feed addresses only, into subscriber staging."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "enrich_delta")
    return wh.write("subscriber_details_staging", _enriched_delta(src, src.address_delta))


def enrich_subscriber_delta_current_scope(spark: SparkSession, root: str) -> DataFrame:
    """Feed subscribers enriched against current addresses, into subscriber staging."""
    src = _src(spark, root)
    current = feeds.apply_feed(src.address, src.address_delta, schemas.ADDRESS_FEED)
    wh = Warehouse.fresh(spark, "enrich_current")
    return wh.write("subscriber_details_staging", _enriched_delta(src, current))


def delta_freshness_by_folder(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return feeds.delta_freshness_by_folder(src.subscriber, src.subscriber_delta)


def redelivered_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feeds.redelivered_feed_rows(_all_feeds(_src(spark, root)))


def conflicting_address_delta_rows(spark: SparkSession, root: str) -> DataFrame:
    return feeds.conflicting_address_delta_rows(_src(spark, root).address_delta)


def quarantine_delta_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counts per feed, folder and reason; quarantined rows go to quarantine tables."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "quarantine")
    tagged = {}
    for name in schemas.FEEDS:
        stored = wh.write(name + "_tagged", feeds.with_reason(src.table(name), schemas.FEEDS[name]))
        wh.write(name + "_quarantine", stored.where(F.col("reason") != F.lit(feeds.ACCEPTED)))
        wh.write(name + "_accepted", stored.where(F.col("reason") == F.lit(feeds.ACCEPTED)).drop("reason"))
        tagged[name] = stored
    return feeds.quarantine_counts(tagged)


def bulk_append_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """A stored copy of subscriber with every feed row appended in one write."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "bulk_append")
    wh.write("subscriber", src.subscriber)
    delta = src.subscriber_delta
    return wh.append("subscriber", delta.select(*[c for c in delta.columns if c != "batch_date"]))


def subscriber_version_history(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return feeds.subscriber_version_history(src.subscriber, src.subscriber_delta)


# -- compaction and warehouse jobs ----------------------------------------------------
def compact_subscriber_details(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot details as final, feed enrichment as staging, compacted and published."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "compact_subscribers")
    wh.commit(wh.stage_many({
        "subscriber_details": _details(src),
        "subscriber_details_staging": _enriched_delta(src, src.address_delta),
    }))
    return jobs.compact_into_final(wh, schemas.SUBSCRIBER_DETAILS)


def compact_complaint_details(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot complaint details as final, feed complaint details as staging, compacted."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "compact_complaints")
    delta = src.complaint_delta.select(*schemas.COMPLAINT.names)
    wh.commit(wh.stage_many({
        "complaint_details": details.complaint_details(src.complaint, src.subscriber),
        "complaint_details_staging": details.complaint_details(delta, src.subscriber),
    }))
    return jobs.compact_into_final(wh, schemas.COMPLAINT_DETAILS)


def load_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "lookups")
    return jobs.load_lookup_tables(wh, jobs.source_frames(spark, root, [s.name for s in schemas.LOOKUPS]))


def load_history_tables(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "history")
    return jobs.load_history_tables(wh, jobs.source_frames(spark, root, [s.name for s in schemas.HISTORY]))


def initial_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "initial_build")
    return jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))


def stage_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber and complaint row counts at source, staging and final."""
    src = _src(spark, root)
    wh = Warehouse.fresh(spark, "reconcile")
    sd = wh.write("subscriber_details_staging", _details(src))
    cd = wh.write("complaint_details_staging", details.complaint_details(src.complaint, src.subscriber))
    fs = jobs.compact_into_final(wh, schemas.SUBSCRIBER_DETAILS)
    fc = jobs.compact_into_final(wh, schemas.COMPLAINT_DETAILS)

    def counts(entity: str, frames: dict[str, DataFrame]) -> DataFrame:
        parts = [
            df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("entity"), F.lit(m).alias("m"), "n")
            for m, df in frames.items()
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    stacked = counts("subscriber", {"source_rows": src.subscriber, "staging_rows": sd, "final_rows": fs}).unionByName(
        counts("complaint", {"source_rows": src.complaint, "staging_rows": cd, "final_rows": fc})
    )

    def pick(m: str):
        return F.sum(F.when(F.col("m") == m, F.col("n"))).cast("bigint")

    wide = stacked.groupBy("entity").agg(
        pick("source_rows").alias("source_rows"),
        pick("staging_rows").alias("staging_rows"),
        pick("final_rows").alias("final_rows"),
    )
    return wide.withColumn("unmatched_rows", F.col("source_rows") - F.col("staging_rows"))


# Tables whose landed rows decide the subscriber details.
_DETAIL_SOURCES = ("subscriber", "address", "city", "country", "plan_prepaid", "plan_postpaid")


def _replay(spark: SparkSession, root: str) -> tuple[replay.FolderReplay, list]:
    """The quarter's folders replayed over the initial build, as plans.

    The initial final details and the per-key timeline each feed several
    outputs; they are checkpointed to the shared folder once, so the large
    subscriber-address join is not run again for every consumer.
    """
    src = _src(spark, root)
    sources = {n: src.table(n) for n in schemas.SOURCES}
    state = replay.initial_state(sources, refused=_refused({n: sources[n] for n in _DETAIL_SOURCES}))
    shared_dir(spark)
    state.final_subscriber = state.final_subscriber.checkpoint(eager=True)
    fds = _all_feeds(src)
    r = replay.FolderReplay(state, fds)
    r.materialize()
    return r, jobs.feed_folders(fds)


def _refused(sources: dict[str, DataFrame]) -> set[str]:
    """Source tables the initial build refuses for NULL or repeated keys."""
    return {n for n, (_, bad_keys, _) in jobs.check_sources(sources).items() if bad_keys > 0}


def daily_delta_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job over every feed folder after the initial build; final subscriber details."""
    wh = Warehouse.fresh(spark, "daily_run")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))
    return jobs.run_daily(wh, jobs.feed_frames(spark, root), reports_root=f"{wh.root}/reports")


def complaint_details_after_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Final complaint details after the daily job over every feed folder."""
    wh = Warehouse.fresh(spark, "complaints_after_run")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))
    jobs.run_daily(wh, jobs.feed_frames(spark, root))
    return wh.read(schemas.COMPLAINT_DETAILS.name)


def daily_job_single_folder(spark: SparkSession, root: str) -> DataFrame:
    """The newest folder alone, on a warehouse that has processed all earlier
    ones; final subscriber details."""
    wh = Warehouse.fresh(spark, "single_folder")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))
    fds = jobs.feed_frames(spark, root)
    folders = jobs.feed_folders(fds)
    reports = f"{wh.root}/reports"
    if folders:
        newest = F.lit(folders[-1])
        jobs.run_daily(wh, {n: f.where(F.col("batch_date") < newest) for n, f in fds.items()}, reports)
        jobs.run_daily(wh, {n: f.where(F.col("batch_date") == newest) for n, f in fds.items()}, reports)
    return wh.read(schemas.SUBSCRIBER_DETAILS.name)


def run_sql(spark: SparkSession, query: str, tables: dict[str, str]) -> DataFrame:
    """The result of a SQL text over Parquet tables, given as name to path.

    The names live in a session of their own, so they end with the query and
    never meet views or tables of the same name elsewhere."""
    session = spark.newSession()
    for name, path in tables.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    return session.sql(query)


def sql_over_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber details as an analyst's SQL over the six source tables."""
    names = ("subscriber", "address", "city", "country", "plan_prepaid", "plan_postpaid")
    return run_sql(spark, details.SUBSCRIBER_DETAILS_SQL, {n: f"{root}/{n}.parquet" for n in names})


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a run part-way."""


def resume_delta_run_after_stop(
    spark: SparkSession, root: str, stops: tuple[str, ...] = ("staged", "export:", "commit", "staged")
) -> DataFrame:
    """The daily job stopped at several points and restarted each time from
    what is durably committed; ends with the final subscriber details."""
    wh = Warehouse.fresh(spark, "resume")
    jobs.initial_warehouse_build(wh, jobs.source_frames(spark, root))
    fds = jobs.feed_frames(spark, root)
    folders = jobs.feed_folders(fds)
    per_commit = max(1, -(-len(folders) // 2))
    remaining = list(stops)

    def hook(step: str) -> None:
        if remaining and step.startswith(remaining[0]):
            remaining.pop(0)
            raise StopRequested(step)

    while True:
        reopened = Warehouse(spark, wh.root, wh.database)
        try:
            return jobs.run_daily(reopened, fds, f"{wh.root}/reports", folders_per_commit=per_commit, on_step=hook)
        except StopRequested:
            continue


def daily_revenue_snapshots(spark: SparkSession, root: str) -> DataFrame:
    r, dates = _replay(spark, root)
    return r.revenue_snapshots(dates)


def daily_subscriber_changes(spark: SparkSession, root: str) -> DataFrame:
    r, dates = _replay(spark, root)
    return r.daily_subscriber_changes(dates)


def deactivations_by_country(spark: SparkSession, root: str) -> DataFrame:
    r, _ = _replay(spark, root)
    return changes.deactivations_by_country(r.touched_before_after())


def plan_switches(spark: SparkSession, root: str) -> DataFrame:
    r, _ = _replay(spark, root)
    return changes.plan_switches(r.touched_before_after())


def subscribers_moved_country(spark: SparkSession, root: str) -> DataFrame:
    r, _ = _replay(spark, root)
    return changes.subscribers_moved_country(r.touched_before_after())


def revenue_change_after_deltas(spark: SparkSession, root: str) -> DataFrame:
    r, _ = _replay(spark, root)
    return reports.revenue_change(r.state.final_subscriber, r.final_subscriber_details())


# Reference SQL (DuckDB).
COUNTRY_SUBSCRIBER_COMPLAINTS_SQL = f"""
SELECT sd.subscriberid, sd.subscribername, sd.address || '-' || sd.city || '-' || sd.country AS address_line,
       c.cmp_id AS complaintid, c.regarding AS complaintreg, c.status
FROM ({details.SUBSCRIBER_DETAILS_SQL}) sd LEFT JOIN complaint c ON c.sid = sd.subscriberid
WHERE upper(sd.country) = upper('{DEFAULT_COUNTRY}')
"""

BULK_APPEND_SUBSCRIBERS_SQL = f"""
SELECT * FROM subscriber
UNION ALL
SELECT {", ".join(schemas.SUBSCRIBER.names)} FROM subscriber_delta
"""


def _compact_sql(final: str, staging: str, spec) -> str:
    others = [c for c in spec.names if c not in (spec.key, spec.version)]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return f"""
WITH u AS (SELECT *, 0 AS __stg FROM ({final}) UNION ALL SELECT *, 1 AS __stg FROM ({staging})),
e AS (SELECT * REPLACE (coalesce({spec.version}, TIMESTAMP '1970-01-01 00:00:00') AS {spec.version}) FROM u)
SELECT {", ".join(spec.names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {spec.version} DESC, __stg DESC, {order}) AS __rn
  FROM e
) WHERE __rn = 1
"""


COMPACT_SUBSCRIBER_DETAILS_SQL = _compact_sql(
    details.SUBSCRIBER_DETAILS_SQL, feeds.ENRICH_SUBSCRIBER_DELTA_SQL, schemas.SUBSCRIBER_DETAILS
)
COMPACT_COMPLAINT_DETAILS_SQL = _compact_sql(
    details.COMPLAINT_DETAILS_SQL,
    details.COMPLAINT_DETAILS_SQL.replace("FROM complaint c", "FROM complaint_delta c"),
    schemas.COMPLAINT_DETAILS,
)

STAGE_RECONCILIATION_SQL = f"""
SELECT 'subscriber' AS entity, (SELECT count(*) FROM subscriber) AS source_rows,
       (SELECT count(*) FROM ({details.SUBSCRIBER_DETAILS_SQL})) AS staging_rows,
       (SELECT count(DISTINCT subscriberid) + CAST(count(*) FILTER (WHERE subscriberid IS NULL) > 0 AS INTEGER)
          FROM ({details.SUBSCRIBER_DETAILS_SQL})) AS final_rows,
       (SELECT count(*) FROM subscriber) - (SELECT count(*) FROM ({details.SUBSCRIBER_DETAILS_SQL})) AS unmatched_rows
UNION ALL
SELECT 'complaint', (SELECT count(*) FROM complaint),
       (SELECT count(*) FROM ({details.COMPLAINT_DETAILS_SQL})),
       (SELECT count(DISTINCT complaintid) + CAST(count(*) FILTER (WHERE complaintid IS NULL) > 0 AS INTEGER)
          FROM ({details.COMPLAINT_DETAILS_SQL})),
       (SELECT count(*) FROM complaint) - (SELECT count(*) FROM ({details.COMPLAINT_DETAILS_SQL}))
"""


# -- approximate and sampled views -------------------------------------------------
def approx_distinct_complainants_by_country(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return complaints.approx_distinct_complainants_by_country(src.complaint, _details(src))


def approx_heavy_complainers(spark: SparkSession, root: str) -> DataFrame:
    return complaints.approx_heavy_complainers(_src(spark, root).complaint)


def stratified_subscriber_sample(spark: SparkSession, root: str) -> DataFrame:
    """One percent of the active subscribers of every country, drawn at random."""
    from .plans import households

    return households.stratified_subscriber_sample(_details(_src(spark, root)))


def household_groups(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers grouped into households by shared address, phone or e-mail."""
    from .plans import households

    return households.household_groups(_src(spark, root).subscriber)


# -- models --------------------------------------------------------------------------
def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Deactivation risk of each active subscriber, learnt from the quarter's feed."""
    from .plans import models

    src = _src(spark, root)
    latest = feeds.latest_subscriber_change(src.subscriber_delta)
    return models.churn_risk_scores(src.subscriber, _details(src), src.complaint, latest)


def complaint_topic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category for every distinct complaint description in the feed."""
    from .plans import models

    src = _src(spark, root)
    return models.complaint_topic_classifier(src.complaint, src.complaint_delta)


def complaint_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily new complaints per category for the next four weeks."""
    from .plans import models

    src = _src(spark, root)
    return models.complaint_volume_forecast(src.complaint, src.complaint_delta)


def open_complaint_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Complaints still waiting on the operator after the quarter's feed has
    landed, per category, with their mean age at the last folder's date."""
    src = _src(spark, root)
    landing = feeds.apply_feed(src.complaint, src.complaint_delta, schemas.COMPLAINT_FEED)
    last = src.complaint_delta.agg(F.max("batch_date")).first()[0]
    return complaints.open_complaint_backlog(landing, F.lit(last))


def complaint_reopen_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category's snapshot complaints that the quarter's feed reopened."""
    src = _src(spark, root)
    return complaints.complaint_reopen_rate(src.complaint, src.complaint_delta)
