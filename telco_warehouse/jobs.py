"""End-to-end warehouse jobs: landing loads, staging builds, compaction and
the initial build.

Jobs read and write through a :class:`~telco_warehouse.warehouse.Warehouse`,
so every published table appears atomically and a failed job leaves the
previous tables readable.  Only scalar check results (row counts) ever reach
the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .functions import any_over_length, epoch_if_null
from .operators.joins import without_keys
from .operators.versions import changed_rows, compact, keyed_upsert, superseding_rows
from .plans import details
from .plans.feeds import ACCEPTED
from .plans.replay import FolderReplay, WarehouseState
from .sources.files import export_report, write_csv_folder
from .schemas import TableSpec
from .sources import cast_to_schema
from .warehouse import Warehouse

STAGING_SUFFIX = "_staging"


LOAD_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, key_violations bigint, length_violations bigint, rows_landed bigint"
)


def _check_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: rows read, rows whose key is NULL or shared, and rows with an
    over-long value (keys are counted by a partial aggregation)."""
    flagged = df.select(F.col(spec.key).alias("k"), any_over_length(spec.lengths).alias("long"))
    per_key = flagged.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("long"), 1)).alias("long_rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("bad_keys"),
        F.coalesce(F.sum("long_rows"), F.lit(0)).cast("bigint").alias("long"),
    ).select(F.lit(spec.name).alias("table_name"), "rows", "bad_keys", "long")


def check_sources(frames: dict[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """(rows, bad keys, over-long rows) per source table, in one Spark job."""
    parts = [_check_frame(df, schemas.SOURCES[n]) for n, df in frames.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["table_name"]: (int(r["rows"]), int(r["bad_keys"]), int(r["long"])) for r in rows}


def check_source(df: DataFrame, spec: TableSpec) -> tuple[int, int, int]:
    """(rows, bad keys, over-long rows) of one table."""
    r = _check_frame(df, spec).first()
    return int(r["rows"]), int(r["bad_keys"]), int(r["long"])


def load_tables(wh: Warehouse, sources: dict[str, DataFrame], specs: tuple[TableSpec, ...], replace: bool = False) -> DataFrame:
    """Land several source tables into keyed landing tables, one report row each.

    All checks run first, in one job, before anything is written.  A table
    with a NULL or repeated key is refused whole; otherwise rows with an
    over-long value are set aside (into ``<name>_rejected``) and the rest
    upsert into landing by key, or with ``replace`` take the place of all rows.  The landing tables are written side by side
    and published in one commit.
    """
    frames = {s.name: cast_to_schema(sources[s.name], s) for s in specs}
    checks = check_sources(frames)
    staged: dict[str, DataFrame] = {}
    known_counts: dict[str, int] = {}
    for spec in specs:
        df = frames[spec.name]
        rows, bad_keys, long_rows = checks[spec.name]
        if bad_keys == 0:
            too_long = any_over_length(spec.lengths)
            if long_rows:
                staged[spec.name + "_rejected"] = df.where(too_long)
            if wh.has(spec.name) and not replace:
                staged[spec.name] = keyed_upsert(wh.read(spec.name), df.where(~too_long), spec.key)
            else:
                staged[spec.name] = df.where(~too_long)
                known_counts[spec.name] = rows - long_rows
        elif not wh.has(spec.name):
            staged[spec.name] = df.sparkSession.createDataFrame([], spec.schema)
            known_counts[spec.name] = 0
    wh.commit(wh.stage_many(staged))
    results = []
    for spec in specs:
        rows, bad_keys, long_rows = checks[spec.name]
        landed = known_counts.get(spec.name)
        if landed is None:
            landed = wh.read(spec.name).count()
        results.append((spec.name, rows, bad_keys, long_rows, landed))
    return wh.spark.createDataFrame(results, LOAD_REPORT_SCHEMA)


def extract_change_feeds(last: dict[str, DataFrame], today: dict[str, DataFrame], root: str, day: _dt.date) -> None:
    """Compare source tables with their last extract and deliver what changed.

    Every table named in ``today`` gets a change feed for the daily job, as CSV
    with a header in ``<root>/<table>_delta/batch_date=<day>``: the whole rows
    that are new or differ from those in ``last``.  Deleted rows leave no trace
    there.  An existing folder is refused.  The feeds are written side by side."""
    with ThreadPoolExecutor(max_workers=max(len(today), 1)) as pool:
        jobs = []
        for name, now in today.items():
            spec = schemas.SOURCES[name]
            changed = changed_rows(last[name].select(*spec.names), now.select(*spec.names), spec.key)
            jobs.append(pool.submit(write_csv_folder, changed, f"{root.rstrip('/')}/{name}_delta/batch_date={day.isoformat()}"))
        for job in jobs:
            job.result()


def refresh_subscriber_details(wh: Warehouse, lookups: dict[str, DataFrame]) -> DataFrame:
    """Replace the landed lookups and bring final subscriber details up to date.

    Details are rebuilt from landing, but only those that a lookup or address has
    changed are staged and merged; one whose final row is newer than its landing
    row stays as it is.  If nothing has changed, nothing is published.
    Returns the final subscriber details."""
    spec = schemas.SUBSCRIBER_DETAILS
    load_tables(wh, lookups, schemas.LOOKUPS, replace=True)
    final = wh.read(spec.name, short_plan=True)
    rebuilt = landed_subscriber_details(wh).withColumn(spec.version, epoch_if_null(spec.version))
    current = superseding_rows(final, rebuilt.select(*final.columns), spec.key, spec.version)
    staged = wh.write(spec.name + STAGING_SUFFIX, current)
    if not staged.isEmpty():
        # Every staged row takes the place of its key's final row.
        wh.write(spec.name, without_keys(final, staged.select(spec.key), spec.key).unionByName(staged))
        wh.truncate(spec.name + STAGING_SUFFIX)
    return wh.read(spec.name)


def load_lookup_tables(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Land country, city and both plan tables."""
    return load_tables(wh, sources, schemas.LOOKUPS)


def load_history_tables(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Land subscriber, address, staff and complaint."""
    return load_tables(wh, sources, schemas.HISTORY)


def landed_subscriber_details(wh: Warehouse) -> DataFrame:
    r = wh.read
    return details.subscriber_details(
        r("subscriber"), r("address"), r("city"), r("country"), r("plan_prepaid"), r("plan_postpaid")
    )


def landed_complaint_details(wh: Warehouse) -> DataFrame:
    return details.complaint_details(wh.read("complaint"), wh.read("subscriber"))


def build_subscriber_staging(wh: Warehouse) -> DataFrame:
    """Replace the subscriber staging table with details over landing."""
    return wh.write(schemas.SUBSCRIBER_DETAILS.name + STAGING_SUFFIX, landed_subscriber_details(wh))


def build_complaint_staging(wh: Warehouse) -> DataFrame:
    """Replace the complaint staging table with details over landing."""
    return wh.write(schemas.COMPLAINT_DETAILS.name + STAGING_SUFFIX, landed_complaint_details(wh))


def _empty(wh: Warehouse, spec: TableSpec) -> DataFrame:
    return wh.spark.createDataFrame([], spec.schema)


def compact_many(wh: Warehouse, specs: tuple[TableSpec, ...], final_unique: bool = True, staging_unique: bool = False) -> None:
    """Merge each detail table's staging rows into its final table and publish.

    ``staging_unique`` says that no key is staged twice, which spares a first
    build the search for the newest row of each.  If no staged version is NULL
    either, the stored staging rows are the final ones and are published as they are.

    New final tables are written as new versions and committed together
    before anything else changes; staging is emptied only in a later commit.
    A failure before the first commit leaves the old final tables and the
    staging rows as they were, so the job can simply run again; a failure
    between the two commits leaves staging rows that compact again to the
    same result, since compaction is idempotent.
    """
    merged, published = {}, {}
    for spec in specs:
        staging_name = spec.name + STAGING_SUFFIX
        if staging_unique and not wh.has(spec.name) and wh.has(staging_name) and not wh.delta_count(staging_name):
            if wh.read(staging_name).where(F.col(spec.version).isNull()).isEmpty():
                published[spec.name] = wh.version(staging_name)
                continue
        final = wh.read(spec.name) if wh.has(spec.name) else _empty(wh, spec)
        staging = wh.read(staging_name) if wh.has(staging_name) else _empty(wh, spec)
        merged[spec.name] = compact(
            final, staging, spec.key, spec.version, final_unique=final_unique, final_empty=not wh.has(spec.name),
            staging_unique=staging_unique,
        )
    wh.commit(wh.stage_many(merged) | published)
    emptied = {s.name + STAGING_SUFFIX: _empty(wh, s) for s in specs if wh.has(s.name + STAGING_SUFFIX)}
    if emptied:
        wh.commit(wh.stage_many(emptied))


def compact_into_final(wh: Warehouse, spec: TableSpec, final_unique: bool = True) -> DataFrame:
    """Compact one detail table (see :func:`compact_many`); returns the final table."""
    compact_many(wh, (spec,), final_unique=final_unique)
    return wh.read(spec.name)


def initial_warehouse_build(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """First full run: land the eight source tables, build both staging
    tables from the landed rows, compact them into the (empty) final tables
    and empty staging.  Returns the final subscriber details."""
    load_tables(wh, sources, schemas.LOOKUPS + schemas.HISTORY)
    built = {schemas.SUBSCRIBER_DETAILS: landed_subscriber_details(wh), schemas.COMPLAINT_DETAILS: landed_complaint_details(wh)}
    wh.commit(
        wh.stage_many({s.name + STAGING_SUFFIX: df.withColumn(s.version, epoch_if_null(s.version)) for s, df in built.items()})
    )
    # Landing refuses tables with repeated keys, and details keep the keys of landing.
    compact_many(wh, (schemas.SUBSCRIBER_DETAILS, schemas.COMPLAINT_DETAILS), staging_unique=True)
    return wh.read(schemas.SUBSCRIBER_DETAILS.name)


def source_frames(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """The named source tables (default all eight) under a snapshot root."""
    from .sources import SourceSet

    src = SourceSet(spark, root)
    return {n: src.table(n) for n in (names or schemas.SOURCES)}


def load_from_database(
    wh: Warehouse,
    url: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    predicates: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Land all eight source tables straight from the operational database,
    with the usual key and length checks; one report row per table.

    Integer keys are read in parallel ranges; ``predicates`` splits the reads
    of other tables (see :func:`~.sources.read_database_tables`).  Every table
    is read once, into storage, and checked there: a live database may change
    between two reads.
    """
    from .sources import read_database_tables

    frames = read_database_tables(wh.spark, url, properties, num_partitions=num_partitions, predicates=predicates)
    copies = wh.stage_many({f"{name}_extract": df for name, df in frames.items()})
    read = {n: wh.spark.read.schema(df.schema).parquet(copies[f"{n}_extract"][0]) for n, df in frames.items()}
    return load_tables(wh, read, schemas.LOOKUPS + schemas.HISTORY)


def feed_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four change feeds under a snapshot root, with their folder dates."""
    from .sources import SourceSet

    src = SourceSet(spark, root)
    return {n: src.table(n) for n in schemas.FEEDS}


def csv_feed_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four change feeds as delivered: ``<root>/<feed>/batch_date=.../*.csv``."""
    from .sources import read_feed_folders

    return {n: read_feed_folders(spark, root, spec) for n, spec in schemas.FEEDS.items()}


def warehouse_state(wh: Warehouse, lookups: Warehouse | None = None) -> WarehouseState:
    """The tables that the daily run starts from; lookups may come from another state."""
    r, look = partial(wh.read, short_plan=True), (lookups or wh).read
    stored = {"final_subscriber": schemas.SUBSCRIBER_DETAILS.name, "final_complaint": schemas.COMPLAINT_DETAILS.name}
    return WarehouseState(
        subscriber=r("subscriber"),
        address=r("address"),
        complaint=r("complaint"),
        staff=r("staff"),
        city=look("city"),
        country=look("country"),
        plan_prepaid=look("plan_prepaid"),
        plan_postpaid=look("plan_postpaid"),
        final_subscriber=r(schemas.SUBSCRIBER_DETAILS.name),
        final_complaint=r(schemas.COMPLAINT_DETAILS.name),
        reader=lambda table, *keys: wh.read_near(stored.get(table, table), *keys),
    )


def feed_folders(feeds: dict[str, DataFrame]) -> list[_dt.date]:
    """Every folder date of the feeds, ascending (one small distinct query)."""
    dates = reduce(DataFrame.unionByName, [f.select("batch_date") for f in feeds.values()]).distinct()
    return sorted(r["batch_date"] for r in dates.collect())


#: What each feed delivered for each folder that the warehouse has taken in.
DELIVERED = "delivered_rows"
DELIVERED_SCHEMA = "feed string, batch_date date, n bigint, mark bigint"
#: Per feed and folder: its number of rows, and a mark that changes with their contents.
Delivered = dict[tuple[str, _dt.date], tuple[int, int]]


def delivered_rows(feeds: dict[str, DataFrame]) -> Delivered:
    """Number and mark of the rows per feed and folder (two numbers for each).

    The mark is a sum of row hashes, so it does not depend on the order of the
    rows.  Hashes skip NULLs, so which values are NULL is hashed too."""
    parts = []
    for name, feed in feeds.items():
        nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in feed.columns))
        mark = F.sum(F.shiftright(F.xxhash64(*feed.columns, nulls), 32))
        counted = feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"), mark.alias("mark"))
        parts.append(counted.select(F.lit(name).alias("feed"), "batch_date", "n", "mark"))
    return {(r["feed"], r["batch_date"]): (r["n"], r["mark"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def recorded_rows(wh: Warehouse) -> Delivered:
    """What :func:`delivered_rows` gave when the folders were processed."""
    rows = wh.read(DELIVERED).collect() if wh.has(DELIVERED) else []
    return {(r["feed"], r["batch_date"]): (r["n"], r["mark"]) for r in rows}


def late_folders(wh: Warehouse, delivered: Delivered) -> set[_dt.date]:
    """Folders whose rows differ from those that ``wh`` has processed, though it
    has processed them or a later one."""
    known, newest = recorded_rows(wh), max(wh.processed_folders, default="")
    return {d for (feed, d), rows in delivered.items() if d.isoformat() <= newest and rows != known.get((feed, d))}


def state_before_late_rows(wh: Warehouse, delivered: Delivered, late: set[_dt.date]) -> tuple[Warehouse, list[_dt.date]]:
    """The newest committed state that none of the late rows concern, and all
    folders to process again on top of it."""
    first = min(late)
    while late:
        past = wh.before_folder(min(late).isoformat())
        late = late_folders(past, delivered)
    kept, newest = past.processed_folders, max(wh.processed_folders)
    missing = sorted({d for (feed, d), (n, _) in recorded_rows(wh).items() if d.isoformat() not in kept and delivered.get((feed, d), (0, 0))[0] < n})
    if missing:
        raise ValueError(
            f"rows arrived late for folder {first}; to process again what followed, "
            f"pass all rows of every folder since then (some of {missing[0]} are missing)"
        )
    return past, sorted({d for _, d in delivered if d.isoformat() not in kept and d.isoformat() <= newest})


def export_missing_reports(wh: Warehouse, reports_root: str, step: Callable[[str], None] = lambda name: None) -> None:
    """Export the committed report of every processed folder that has none yet.

    A stop between an export and its mark leaves a finished file, which is
    recognised and not written again.  A report stays as it was sent when late
    rows change its day; ``revenue_snapshots`` has the corrected figures."""
    missing = sorted(wh.processed_folders - wh.reported_folders)
    if not missing or not wh.has("revenue_snapshots"):
        return
    snapshots = wh.read("revenue_snapshots")

    def export(date: str) -> None:
        try:
            finished = bool(wh.spark.read.text(f"{reports_root.rstrip('/')}/{date}").take(1))
        except AnalysisException:
            finished = False
        if not finished:
            day = snapshots.where(F.col("batch_date") == F.lit(date).cast("date")).drop("batch_date")
            export_report(day, reports_root, date)

    with ThreadPoolExecutor(max_workers=8) as pool:
        for date, done in [(d, pool.submit(export, d)) for d in missing]:
            done.result()
            step(f"export:{date}")
    wh.mark_reported(set(missing))


def _process_folders(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    chunk: list[_dt.date],
    delivered: Delivered,
    step: Callable[[str], None],
    past: Warehouse | None = None,
) -> None:
    """Apply the folders of ``chunk`` and commit them (see :func:`run_daily`).

    With ``past``, an earlier state of ``wh``, they start from that one, and
    their changes replace those that followed it."""
    before = past or wh
    fold = before.needs_folding
    part = {n: f.where(F.col("batch_date").isin(chunk)) for n, f in feeds.items()}
    replay = FolderReplay(warehouse_state(before, wh), part)
    # The enriched subscriber changes feed two outputs, and the complaints' plan
    # needs the folders' complaints and names, and the complaints with new names,
    # several times; keep them in executor memory (spilling to disk) for this commit only.
    reused = (
        "subscriber_candidates", "complaint_rows", "names", "renamed", "renamed_complaints", "newer_complaints",
        "replaced_complaints", "final_versions", "standing_complaints",
    )
    cached = [getattr(replay, name).persist(StorageLevel.MEMORY_AND_DISK) for name in reused]
    try:
        frames: dict[str, DataFrame] = {}
        changed: dict[str, tuple[DataFrame, str]] = {}
        for name in ("subscriber", "address", "complaint", "staff"):
            if fold(name):
                frames[name] = replay.landing(name)
            else:
                changed[name] = (replay.landing_changes(name), schemas.SOURCES[name].key)
        for feed_name in schemas.FEEDS:
            rejected = replay.tagged(feed_name).where(F.col("reason") != F.lit(ACCEPTED))
            q_name = feed_name + "_quarantine"
            if not before.has(q_name):
                frames[q_name] = rejected
            elif fold(q_name):
                frames[q_name] = before.read(q_name).unionByName(rejected)
            else:
                changed[q_name] = (rejected, None)
        sd, cd = schemas.SUBSCRIBER_DETAILS, schemas.COMPLAINT_DETAILS
        if fold(sd.name):
            frames[sd.name] = replay.final_subscriber_details()
        else:
            changed[sd.name] = (replay.final_subscriber_changes(), sd.key)
        if fold(cd.name):
            frames[cd.name] = replay.final_complaint_details()
        else:
            changed[cd.name] = (replay.final_complaint_changes(), cd.key)
        # The report after every folder, kept for all folders ever processed.
        snapshots = replay.revenue_snapshots(chunk)
        if not before.has("revenue_snapshots"):
            frames["revenue_snapshots"] = snapshots
        elif fold("revenue_snapshots"):
            frames["revenue_snapshots"] = before.read("revenue_snapshots").unionByName(snapshots)
        else:
            changed["revenue_snapshots"] = (snapshots, None)
        with ThreadPoolExecutor(max_workers=8) as pool:
            change_jobs = {n: pool.submit(wh.stage_change, n, df, key) for n, (df, key) in changed.items()}
            versions = wh.stage_many(frames)
            changes = {n: f.result() for n, f in change_jobs.items()}
        step("staged")
        written = versions.get("revenue_snapshots") or changes["revenue_snapshots"]
        stored = wh.spark.read.schema(snapshots.schema).parquet(written[0])
        # The running report: as it stands after the last folder of the commit.
        latest = stored.where(F.col("batch_date") == F.lit(chunk[-1]))
        versions["revenue_report"] = wh.stage("revenue_report", latest.drop("batch_date"))
        known = recorded_rows(before) | {k: v for k, v in delivered.items() if k[1] in chunk}
        rows = wh.spark.createDataFrame([(*k, *v) for k, v in known.items()], DELIVERED_SCHEMA)
        versions[DELIVERED] = wh.stage(DELIVERED, rows.coalesce(1))
        wh.commit(versions, folders={d.isoformat() for d in chunk}, changes=changes, onto=past)
    finally:
        for df in cached:
            df.unpersist()
    step("commit")


def run_daily(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    reports_root: str | None = None,
    *,
    folders_per_commit: int | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Process every feed folder not yet processed, in ascending date order.

    For the folders of one commit it lands the four feeds, sets invalid feed
    rows aside into ``<feed>_quarantine``, compacts the enriched subscriber
    changes into final subscriber details and the rebuilt complaints into
    final complaint details, and exports each folder's revenue report under
    its date.  Landing and final tables receive only their changed rows, as
    change versions merged on read; every ``max_deltas`` runs (or when the
    changes outgrow their table) a run writes them whole again, folding the changes.
    All of it becomes visible in one commit that also records the
    folders as processed, so a run stopped anywhere can simply be started
    again: it resumes at the first unprocessed folder, and a half-done commit is
    redone from the unchanged previous state.  Reports are exported from what
    is committed, once for each folder.

    Rows that arrive for a folder already processed (or a whole folder that
    does), and rows that are no longer the ones processed, are noticed by the
    marks kept with each commit.  Everything committed since the last state that
    they don't concern is then processed again from there, in one commit, so the
    outcome is that of a delivery on time.  ``feeds`` must then hold all rows of
    those folders; if some are missing, the run stops with an error.  Lookups are taken as they are now; a
    landing table loaded anew in between has to be loaded again.

    ``folders_per_commit`` bounds how many folders share one commit (default:
    all pending folders at once, the cheapest); ``on_step`` is called with
    the name of each finished step.
    """
    step = on_step or (lambda name: None)
    delivered = delivered_rows(feeds)
    late = late_folders(wh, delivered)
    if late:
        past, again = state_before_late_rows(wh, delivered, late)
        _process_folders(wh, feeds, again, delivered, step, past)
    done = wh.processed_folders
    pending = sorted({d for _, d in delivered if d.isoformat() not in done})
    if reports_root is not None:
        export_missing_reports(wh, reports_root, step)
    size = folders_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), size):
        _process_folders(wh, feeds, pending[i : i + size], delivered, step)
        if reports_root is not None:
            export_missing_reports(wh, reports_root, step)
    return wh.read(schemas.SUBSCRIBER_DETAILS.name)


# Reference SQL (DuckDB).
def _load_sql(spec: TableSpec) -> str:
    from .plans.feeds import sql_fits

    bad = f"({spec.key} IS NULL OR __n > 1)"
    return f"""
SELECT '{spec.name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE {bad}) AS key_violations,
       count(*) FILTER (WHERE NOT ({sql_fits(spec)})) AS length_violations,
       CASE WHEN count(*) FILTER (WHERE {bad}) = 0 THEN count(*) FILTER (WHERE {sql_fits(spec)}) ELSE 0 END
         AS rows_landed
FROM (SELECT *, count(*) OVER (PARTITION BY {spec.key}) AS __n FROM {spec.name})
"""


LOAD_LOOKUP_TABLES_SQL = " UNION ALL ".join(_load_sql(s) for s in schemas.LOOKUPS)
LOAD_HISTORY_TABLES_SQL = " UNION ALL ".join(_load_sql(s) for s in schemas.HISTORY)


def _initial_build_sql() -> str:
    from .plans.replay import INITIAL_FINAL_SUBSCRIBER_SQL

    return INITIAL_FINAL_SUBSCRIBER_SQL


INITIAL_WAREHOUSE_BUILD_SQL = _initial_build_sql()
