"""Daily change feeds: validation, folder-ordered upserts and enrichment.

A feed row is a full image of a record after a change and carries the
``batch_date`` of the folder it arrived in.  Feeds promise nothing: keys may
be NULL or repeat, files may be delivered twice and rows may arrive late.

Applying folders one after another has a closed form, which is what these
plans compute in a single pass:

* each key's row in a folder is its best valid row there (latest version,
  NULL lowest, then the greatest other columns); addresses, which have no
  version, are accepted only when all of a key's valid rows in the folder
  agree;
* since the incoming row always wins in landing, a key ends with its row from
  the latest folder that had one, else its original row.

So "replay 90 folders" is one ``row_number`` over ``(key)`` ordered by
``batch_date`` first, not 90 rounds of rewriting the landing table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import any_over_length, epoch_if_null
from ..operators.joins import BROADCAST_MAX_ROWS, is_bounded, restrict_to_keys
from ..operators.versions import greatest_first, keyed_upsert, latest_per_key, least_first
from ..schemas import TableSpec
from .details import subscriber_details

ACCEPTED = "accepted"


def base_columns(spec: TableSpec) -> list[str]:
    return [c for c in spec.names if c != "batch_date"]


def with_reason(feed: DataFrame, spec: TableSpec, small: bool | None = None) -> DataFrame:
    """Every feed row with the first reason that sets it aside, or 'accepted':
    'null_key', 'too_long' and, for addresses, 'conflict' (a key whose
    remaining rows in the folder are not all identical; all of them get it).
    ``small`` says the feed is known to be small enough to broadcast its
    conflicting keys (they are never more than its rows)."""
    first = (
        F.when(F.col(spec.key).isNull(), F.lit("null_key"))
        .when(any_over_length(spec.lengths), F.lit("too_long"))
        .otherwise(F.lit(ACCEPTED))
    )
    tagged = feed.withColumn("reason", first)
    if spec.name != schemas.ADDRESS_FEED.name:
        return tagged
    conflicts = conflicting_keys(tagged.where(F.col("reason") == ACCEPTED))
    if small is None:
        small = is_bounded(conflicts, BROADCAST_MAX_ROWS)
    if small:
        conflicts = F.broadcast(conflicts)
    j = tagged.join(conflicts, on=["batch_date", "add_id"], how="left")
    return j.select(
        *feed.columns,
        F.when((F.col("reason") == ACCEPTED) & F.col("__conflict"), F.lit("conflict"))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )


def valid_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with a key and no over-long value (conflicts are settled later)."""
    return feed.where(F.col(spec.key).isNotNull() & ~any_over_length(spec.lengths))


def _address_versions(valid: DataFrame) -> DataFrame:
    """Per (batch_date, add_id): whether all valid rows agree, and that row."""
    row = F.struct("street", "ct_id")
    return valid.groupBy("batch_date", "add_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def conflicting_keys(valid_address: DataFrame) -> DataFrame:
    """``(batch_date, add_id, __conflict=True)`` for keys whose rows disagree."""
    v = _address_versions(valid_address)
    return v.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "batch_date", "add_id", F.lit(True).alias("__conflict")
    )


def folder_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """One valid row per (key, folder), with ``batch_date``.

    Versioned feeds keep the latest version (NULL lowest), then the greatest
    other columns; addresses keep a folder's row only where all agree.
    """
    valid = valid_rows(feed, spec)
    if spec.version is None:
        v = _address_versions(valid)
        return v.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
            "add_id", F.col("lo.street").alias("street"), F.col("lo.ct_id").alias("ct_id"), "batch_date"
        )
    order = [F.col(spec.version).desc_nulls_last()] + greatest_first(
        valid, exclude=(spec.key, spec.version, "batch_date")
    )
    return latest_per_key(valid, [spec.key, "batch_date"], order)


def latest_folder_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's row from the latest folder holding a valid row for it."""
    order = [F.col("batch_date").desc()]
    if spec.version is None:
        return latest_per_key(folder_rows(feed, spec), spec.key, order)
    # The best row of the latest folder comes first in one order over all rows.
    rows = valid_rows(feed, spec)
    order += [F.col(spec.version).desc_nulls_last()] + greatest_first(rows, exclude=(spec.key, spec.version, "batch_date"))
    return latest_per_key(rows, spec.key, order)


def apply_feed(landing: DataFrame, feed: DataFrame, spec: TableSpec, small: bool | None = None) -> DataFrame:
    """The landing table after applying every folder in ascending order.

    ``small`` says the feed is small enough to broadcast its keys."""
    winners = latest_folder_rows(feed, spec).select(*base_columns(spec))
    return keyed_upsert(landing, winners, spec.key, small=small)


def refused_address_keys(address_delta: DataFrame) -> DataFrame:
    """``(batch_date, add_id)`` refused because its rows in the folder differ."""
    return conflicting_keys(valid_rows(address_delta, schemas.ADDRESS_FEED)).drop("__conflict")


def latest_subscriber_change(subscriber_delta: DataFrame) -> DataFrame:
    """The newest delivered row per non-NULL sid, whole, ``batch_date`` kept."""
    rows = subscriber_delta.where(F.col("sid").isNotNull())
    order = [F.col("sys_upd_date").desc_nulls_last(), F.col("batch_date").desc()] + greatest_first(
        rows, exclude=("sid", "sys_upd_date", "batch_date")
    )
    return latest_per_key(rows, "sid", order)


def enrich_subscriber_rows(
    subscribers: DataFrame,
    addresses: DataFrame,
    city: DataFrame,
    country: DataFrame,
    plan_prepaid: DataFrame,
    plan_postpaid: DataFrame,
) -> DataFrame:
    """Subscriber details for feed rows (``batch_date`` dropped) against the
    given addresses; a row matching k address rows yields k rows."""
    sub = subscribers.select(*schemas.SUBSCRIBER.names)
    addr = addresses.select(*schemas.ADDRESS.names)
    return subscriber_details(sub, addr, city, country, plan_prepaid, plan_postpaid)


def delta_freshness_by_folder(subscriber: DataFrame, subscriber_delta: DataFrame) -> DataFrame:
    """Per folder: feed rows with a NULL key, a new key, or a version newer
    than, tied with or older than the snapshot row (NULL as the epoch)."""
    sub, small = restrict_to_keys(subscriber, subscriber_delta, "sid")
    snap = sub.select("sid", epoch_if_null("sys_upd_date").alias("__snap"), F.lit(True).alias("__known"))
    if small:
        snap = F.broadcast(snap)
    j = subscriber_delta.select("batch_date", "sid", epoch_if_null("sys_upd_date").alias("__upd")).join(
        snap, on="sid", how="left"
    )
    known = F.col("__known").isNotNull()

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return j.groupBy("batch_date").agg(
        n(F.col("sid").isNull()).alias("null_key_rows"),
        n(F.col("sid").isNotNull() & ~known).alias("new_key_rows"),
        n(known & (F.col("__upd") > F.col("__snap"))).alias("newer_rows"),
        n(known & (F.col("__upd") == F.col("__snap"))).alias("tied_rows"),
        n(known & (F.col("__upd") < F.col("__snap"))).alias("stale_rows"),
    )


def redelivered_rows(feed: DataFrame, name: str) -> DataFrame:
    """Per folder: rows, and rows exactly repeating an earlier delivery.

    Identical rows are first counted per folder (a partial aggregation, so a
    row delivered a million times is one row per map task); the first folder
    of each distinct row is then found among at most one entry per folder.
    """
    cols = [c for c in feed.columns if c != "batch_date"]
    per_folder = feed.groupBy(*cols, "batch_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("batch_date").over(Window.partitionBy(*cols))
    tagged = per_folder.withColumn(
        "repeats", F.when(F.col("batch_date") == first, F.col("n") - 1).otherwise(F.col("n"))
    )
    return tagged.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("repeats").cast("bigint").alias("repeated_rows")
    ).select(F.lit(name).alias("feed"), "batch_date", "rows", "repeated_rows")


def redelivered_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [redelivered_rows(df, n) for n, df in feeds.items()])


def conflicting_address_delta_rows(address_delta: DataFrame) -> DataFrame:
    """Per (folder, add_id) with differing rows: row count and distinct rows."""
    return (
        address_delta.where(F.col("add_id").isNotNull())
        .groupBy("batch_date", "add_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct("street", "ct_id")).alias("distinct_rows"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def quarantine_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """Rows per (feed, folder, reason) from feeds tagged by :func:`with_reason`."""
    parts = [
        df.groupBy("batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("feed"), "batch_date", "reason", "rows")
        for name, df in tagged.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def subscriber_version_history(subscriber: DataFrame, subscriber_delta: DataFrame) -> DataFrame:
    """Every distinct version of each subscriber with its validity interval.

    Versions are the snapshot row and the feed rows (NULL sids dropped,
    ``batch_date`` ignored); identical versions count once.  They are ordered
    by ``valid_from`` (the update time, NULL as the epoch), then snapshot
    before feed, then the other columns ascending with NULLs first.
    """
    cols = schemas.SUBSCRIBER.names
    snap = subscriber.select(*cols, F.lit(0).alias("src"))
    feed = subscriber_delta.where(F.col("sid").isNotNull()).select(*cols, F.lit(1).alias("src"))
    versions = snap.unionByName(feed).groupBy(*cols).agg(F.min("src").alias("src"))
    versions = versions.withColumn("valid_from", epoch_if_null("sys_upd_date"))
    order = [F.col("valid_from").asc(), F.col("src").asc()] + least_first(
        versions, exclude=("sid", "src", "valid_from")
    )
    w = Window.partitionBy("sid").orderBy(*order)
    numbered = versions.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "valid_to", F.lead("valid_from").over(w)
    )
    return numbered.select(
        "sid",
        "version",
        "name",
        "add_id",
        "active_flag",
        "prepaid_plan_id",
        "postpaid_plan_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# Reference SQL (DuckDB).
def sql_fits(spec: TableSpec, alias: str = "") -> str:
    """SQL predicate: no text value of the row exceeds its declared length."""
    a = f"{alias}." if alias else ""
    checks = [f"coalesce(length({a}{c}), 0) <= {n}" for c, n in spec.lengths.items()]
    return " AND ".join(checks) if checks else "TRUE"


def _order_desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _apply_sql(spec: TableSpec) -> str:
    base = spec.name
    feed = spec.name + "_delta"
    cols = schemas.SOURCES[base].names
    others = [c for c in cols if c not in (spec.key, spec.version)]
    checks = " AND ".join(f"(length({c}) <= {n} OR {c} IS NULL)" for c, n in spec.lengths.items())
    col_list = ", ".join(cols)
    return f"""
WITH v AS (SELECT * FROM {feed} WHERE {spec.key} IS NOT NULL AND {checks}),
w AS (
  SELECT {col_list}, row_number() OVER (PARTITION BY {spec.key}
         ORDER BY batch_date DESC, {spec.version} DESC NULLS LAST, {_order_desc(others)}) AS rn
  FROM v
)
SELECT {col_list} FROM {base} b WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.rn = 1 AND w.{spec.key} = b.{spec.key})
UNION ALL
SELECT {col_list} FROM w WHERE rn = 1
"""


APPLY_SUBSCRIBER_DELTA_SQL = _apply_sql(schemas.SUBSCRIBER)
APPLY_COMPLAINT_DELTA_SQL = _apply_sql(schemas.COMPLAINT)
APPLY_STAFF_DELTA_SQL = _apply_sql(schemas.STAFF)

CURRENT_ADDRESS_SQL = """
WITH v AS (
  SELECT * FROM address_delta
  WHERE add_id IS NOT NULL AND (length(add_id) <= 10) AND (length(street) <= 45 OR street IS NULL)
    AND (length(ct_id) <= 10 OR ct_id IS NULL)
), f AS (
  SELECT batch_date, add_id, min(street) AS street, min(ct_id) AS ct_id
  FROM v GROUP BY batch_date, add_id HAVING count(DISTINCT (street, ct_id)) = 1
), w AS (
  SELECT *, row_number() OVER (PARTITION BY add_id ORDER BY batch_date DESC) AS rn FROM f
)
SELECT add_id, street, ct_id FROM address a WHERE NOT EXISTS (SELECT 1 FROM w WHERE rn = 1 AND w.add_id = a.add_id)
UNION ALL
SELECT add_id, street, ct_id FROM w WHERE rn = 1
"""
APPLY_ADDRESS_DELTA_SQL = CURRENT_ADDRESS_SQL

LATEST_SUBSCRIBER_CHANGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY sys_upd_date DESC NULLS LAST, batch_date DESC,
         name DESC NULLS LAST, mob DESC NULLS LAST, email DESC NULLS LAST, add_id DESC NULLS LAST,
         sys_cre_date DESC NULLS LAST, active_flag DESC NULLS LAST, prepaid_plan_id DESC NULLS LAST,
         postpaid_plan_id DESC NULLS LAST) AS rn
  FROM subscriber_delta WHERE sid IS NOT NULL
) WHERE rn = 1
"""


def _enrich_sql(addresses: str) -> str:
    return f"""
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber,
       s.email AS emailid, a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, s.sys_upd_date AS update_date, s.active_flag,
       pr.plan_desc AS prepaid_desc, pr.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM subscriber_delta s
LEFT JOIN ({addresses}) a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pr ON s.prepaid_plan_id = pr.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""


ENRICH_SUBSCRIBER_DELTA_SQL = _enrich_sql("SELECT add_id, street, ct_id FROM address_delta")
ENRICH_SUBSCRIBER_DELTA_CURRENT_SCOPE_SQL = _enrich_sql(CURRENT_ADDRESS_SQL)

DELTA_FRESHNESS_BY_FOLDER_SQL = """
SELECT d.batch_date,
  count(*) FILTER (WHERE d.sid IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE d.sid IS NOT NULL AND s.sid IS NULL) AS new_key_rows,
  count(*) FILTER (WHERE s.sid IS NOT NULL AND coalesce(d.sys_upd_date, TIMESTAMP '1970-01-01') > coalesce(s.sys_upd_date, TIMESTAMP '1970-01-01')) AS newer_rows,
  count(*) FILTER (WHERE s.sid IS NOT NULL AND coalesce(d.sys_upd_date, TIMESTAMP '1970-01-01') = coalesce(s.sys_upd_date, TIMESTAMP '1970-01-01')) AS tied_rows,
  count(*) FILTER (WHERE s.sid IS NOT NULL AND coalesce(d.sys_upd_date, TIMESTAMP '1970-01-01') < coalesce(s.sys_upd_date, TIMESTAMP '1970-01-01')) AS stale_rows
FROM subscriber_delta d LEFT JOIN subscriber s ON d.sid = s.sid
GROUP BY d.batch_date
"""


def _redelivered_sql(feed: str) -> str:
    cols = ", ".join(base_columns(schemas.FEEDS[feed]))
    return f"""
SELECT '{feed}' AS feed, batch_date, count(*) AS rows, count(*) FILTER (WHERE rn > 1) AS repeated_rows
FROM (SELECT batch_date, row_number() OVER (PARTITION BY {cols} ORDER BY batch_date) AS rn FROM {feed})
GROUP BY batch_date
"""


REDELIVERED_FEED_ROWS_SQL = " UNION ALL ".join(_redelivered_sql(f) for f in schemas.FEEDS)

CONFLICTING_ADDRESS_DELTA_ROWS_SQL = """
SELECT batch_date, add_id, count(*) AS rows, count(DISTINCT (street, ct_id)) AS distinct_rows
FROM address_delta WHERE add_id IS NOT NULL GROUP BY batch_date, add_id
HAVING count(DISTINCT (street, ct_id)) >= 2
"""


def _quarantine_sql(spec: TableSpec) -> str:
    too_long = "(" + " OR ".join(f"coalesce(length({c}), 0) > {n}" for c, n in spec.lengths.items()) + ")"
    reason = f"CASE WHEN {spec.key} IS NULL THEN 'null_key' WHEN {too_long} THEN 'too_long'"
    src = spec.name
    if spec.name == "address_delta":
        reason += " WHEN conflict THEN 'conflict'"
        src = f"""(SELECT a.*, coalesce(c.conflict, false) AS conflict FROM address_delta a LEFT JOIN (
            SELECT batch_date, add_id, count(DISTINCT (street, ct_id)) > 1 AS conflict FROM address_delta
            WHERE add_id IS NOT NULL AND NOT {too_long}
            GROUP BY batch_date, add_id) c ON a.batch_date = c.batch_date AND a.add_id = c.add_id)"""
    reason += " ELSE 'accepted' END"
    return f"SELECT '{spec.name}' AS feed, batch_date, {reason} AS reason, count(*) AS rows FROM {src} GROUP BY ALL"


QUARANTINE_DELTA_ROWS_SQL = " UNION ALL ".join(_quarantine_sql(s) for s in schemas.FEEDS.values())

SUBSCRIBER_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT sid, name, mob, email, add_id, sys_cre_date, sys_upd_date, active_flag, prepaid_plan_id,
         postpaid_plan_id, min(src) AS src
  FROM (
    SELECT *, 0 AS src FROM subscriber
    UNION ALL
    SELECT sid, name, mob, email, add_id, sys_cre_date, sys_upd_date, active_flag, prepaid_plan_id,
           postpaid_plan_id, 1 AS src FROM subscriber_delta WHERE sid IS NOT NULL
  ) GROUP BY ALL
), o AS (
  SELECT *, coalesce(sys_upd_date, TIMESTAMP '1970-01-01') AS valid_from FROM v
), n AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to
  FROM o WINDOW w AS (PARTITION BY sid ORDER BY valid_from, src, name ASC NULLS FIRST, mob ASC NULLS FIRST,
    email ASC NULLS FIRST, add_id ASC NULLS FIRST, sys_cre_date ASC NULLS FIRST, sys_upd_date ASC NULLS FIRST,
    active_flag ASC NULLS FIRST, prepaid_plan_id ASC NULLS FIRST, postpaid_plan_id ASC NULLS FIRST)
)
SELECT sid, version, name, add_id, active_flag, prepaid_plan_id, postpaid_plan_id, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM n
"""
