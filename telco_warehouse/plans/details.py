"""Subscriber and complaint detail tables.

``subscriber_details`` gives one 14-column row per subscriber with its
address, city, country and both plans; ``complaint_details`` gives one
8-column row per complaint of a known subscriber.

Plan: the four lookups (city, country and both plan tables) have a fixed size
and are broadcast after a size check, city and country pre-joined into one
small geography lookup.  The only join between two growing tables,
subscriber to address, is a shuffle join on ``add_id``; adaptive execution
splits a hot address (or the NULL key) across tasks.
Complaint details join complaints to the subscriber ``(sid, name)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import BROADCAST_MAX_ROWS, is_bounded, row_counts
from ..schemas import COMPLAINT_DETAILS, SUBSCRIBER_DETAILS


def places(city: DataFrame, country: DataFrame, *, small: bool = False) -> DataFrame:
    """``(ct_id, ct_name, cn_name)`` per city; an unmatched country is NULL.

    ``small`` says city and country were proven small (see
    :func:`checked_lookups`); their pairs, at most cities x countries rows,
    are then broadcast.
    """
    out = city.select("ct_id", "ct_name", "cn_id").join(
        country.select("cn_id", "cn_name"), on="cn_id", how="left"
    ).select("ct_id", "ct_name", "cn_name")
    return F.broadcast(out) if small else out


def checked_lookups(
    city: DataFrame, country: DataFrame, plan_prepaid: DataFrame, plan_postpaid: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, bool]:
    """The four lookups, each marked for broadcast if proven small (one Spark
    job), and whether city and country both were."""
    frames = [city, country, plan_prepaid, plan_postpaid]
    counts = row_counts(frames)
    marked = [F.broadcast(df) if n <= BROADCAST_MAX_ROWS else df for df, n in zip(frames, counts, strict=True)]
    geo_small = counts[0] <= BROADCAST_MAX_ROWS and counts[1] <= BROADCAST_MAX_ROWS
    return marked[0], marked[1], marked[2], marked[3], geo_small


def attach_address(subscriber: DataFrame, address: DataFrame) -> DataFrame:
    """Subscriber rows with ``street`` and ``ct_id`` of their address; a
    subscriber matching k address rows yields k rows, none gives NULLs."""
    return subscriber.join(address.select("add_id", "street", "ct_id"), on="add_id", how="left")


def finish_subscriber_details(
    rows: DataFrame,
    city: DataFrame,
    country: DataFrame,
    plan_prepaid: DataFrame,
    plan_postpaid: DataFrame,
    *,
    plan_flags: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Subscriber rows that already carry ``street`` and ``ct_id`` become
    14-column detail rows: city and country from the city id, both plans
    from the plan ids.  ``keep`` names extra input columns to carry along."""
    city, country, pre, post, geo_small = checked_lookups(city, country, plan_prepaid, plan_postpaid)
    pre = pre.select(
        F.col("plan_id").alias("__pre_id"),
        F.col("plan_desc").alias("prepaid_desc"),
        F.col("amount").alias("pre_amount"),
    )
    post = post.select(
        F.col("plan_id").alias("__pos_id"),
        F.col("plan_desc").alias("postpaid_desc"),
        F.col("amount").alias("pos_amount"),
    )
    s = rows.join(places(city, country, small=geo_small), on="ct_id", how="left")
    s = s.join(pre, s["prepaid_plan_id"] == pre["__pre_id"], "left")
    s = s.join(post, s["postpaid_plan_id"] == post["__pos_id"], "left")
    cols = [
        F.col("sid").alias("subscriberid"),
        F.col("name").alias("subscribername"),
        F.col("mob").alias("contactnumber"),
        F.col("email").alias("emailid"),
        F.col("street").alias("address"),
        F.col("ct_name").alias("city"),
        F.col("cn_name").alias("country"),
        F.col("sys_cre_date").alias("create_date"),
        F.col("sys_upd_date").alias("update_date"),
        F.col("active_flag"),
        F.col("prepaid_desc"),
        F.col("pre_amount"),
        F.col("postpaid_desc"),
        F.col("pos_amount"),
    ]
    if plan_flags:
        cols += [
            F.col("__pre_id").isNotNull().alias("has_prepaid"),
            F.col("__pos_id").isNotNull().alias("has_postpaid"),
        ]
    return s.select(*cols, *keep)


def subscriber_details(
    subscriber: DataFrame,
    address: DataFrame,
    city: DataFrame,
    country: DataFrame,
    plan_prepaid: DataFrame,
    plan_postpaid: DataFrame,
    *,
    plan_flags: bool = False,
) -> DataFrame:
    """One enriched row per subscriber row, active or not.

    Geography follows add_id to address, ct_id to city and cn_id to country;
    a NULL or unmatched link makes its value and every later one NULL.  Keys
    match by exact text: 'null', 'pr_1' or ' PR_2' match no plan and give
    NULL plan columns, while the row stays.  With ``plan_flags`` two extra
    boolean columns, ``has_prepaid`` and ``has_postpaid``, say whether a plan
    id matched at all.
    """
    return finish_subscriber_details(
        attach_address(subscriber, address), city, country, plan_prepaid, plan_postpaid, plan_flags=plan_flags
    )


def complaint_details(complaint: DataFrame, subscriber: DataFrame) -> DataFrame:
    """One row per complaint whose sid belongs to a subscriber row.

    Complaints with a NULL or unknown sid drop out.  The dates are the
    complaint's own; values are copied unchanged.

    Names too many to broadcast are hashed in each task, so that the much larger
    and wider complaints pass by unsorted.
    """
    names = subscriber.select("sid", F.col("name").alias("subscribername"))
    if not is_bounded(names):
        names = names.hint("shuffle_hash")
    joined = complaint.join(names, on="sid", how="inner")
    return joined.select(
        F.col("sid").alias("subscriberid"),
        "subscribername",
        F.col("cmp_id").alias("complaintid"),
        F.col("regarding").alias("complaintreg"),
        F.col("descr").alias("description"),
        F.col("sys_cre_date").alias("com_cre_date"),
        F.col("sys_upd_date").alias("com_upd_date"),
        "status",
    )


def empty_subscriber_details(spark) -> DataFrame:
    return spark.createDataFrame([], SUBSCRIBER_DETAILS.schema)


def empty_complaint_details(spark) -> DataFrame:
    return spark.createDataFrame([], COMPLAINT_DETAILS.schema)


# Reference SQL (DuckDB) for the subscriber details over the source tables.
SUBSCRIBER_DETAILS_SQL = """
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber,
       s.email AS emailid, a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, s.sys_upd_date AS update_date, s.active_flag,
       pr.plan_desc AS prepaid_desc, pr.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM subscriber s
LEFT JOIN address a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pr ON s.prepaid_plan_id = pr.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""

# Reference SQL (DuckDB) for the complaint details over the source tables.
COMPLAINT_DETAILS_SQL = """
SELECT s.sid AS subscriberid, s.name AS subscribername, c.cmp_id AS complaintid,
       c.regarding AS complaintreg, c.descr AS description,
       c.sys_cre_date AS com_cre_date, c.sys_upd_date AS com_upd_date, c.status
FROM complaint c
JOIN subscriber s ON s.sid = c.sid
"""

PREVIEW_SUBSCRIBER_DETAILS_SQL = f"""
SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) ORDER BY subscriberid LIMIT 20
"""

ACTIVE_SUBSCRIBER_EXTRACT_SQL = f"""
SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) WHERE active_flag = 'A'
"""
