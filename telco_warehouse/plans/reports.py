"""Revenue and subscriber reports over subscriber details.

Every report filters on the exact flag 'A' first; the filter sits on a column
of the subscriber side of the left joins, so Catalyst pushes it below the
joins down to the subscriber scan.  Aggregations run partial-then-final, so a
hot country (one holding a third of all subscribers) is pre-reduced on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import earning_amount, earning_plan_desc, is_active, plan_type
from ..operators.joins import broadcast_checked
from .details import SUBSCRIBER_DETAILS_SQL


def revenue_report(details: DataFrame) -> DataFrame:
    """Active subscribers and monthly revenue per country.

    Only the exact flag 'A' counts; a NULL country is one group; revenue takes
    the prepaid amount, else the postpaid amount, else 0, never both.
    """
    return (
        details.where(is_active("active_flag"))
        .groupBy("country")
        .agg(
            F.count("subscriberid").alias("total_subscriber"),
            F.sum(earning_amount()).cast("bigint").alias("total_revenue"),
        )
    )


def revenue_by_city(details: DataFrame) -> DataFrame:
    """Active subscribers and revenue per (country, city), text as stored."""
    return (
        details.where(is_active("active_flag"))
        .groupBy("country", "city")
        .agg(
            F.count("subscriberid").alias("total_subscriber"),
            F.sum(earning_amount()).cast("bigint").alias("total_revenue"),
        )
    )


def revenue_by_plan(details: DataFrame) -> DataFrame:
    """Active subscribers and revenue per earning plan (prepaid first)."""
    return (
        details.where(is_active("active_flag"))
        .select(
            plan_type().alias("plan_type"),
            earning_plan_desc().alias("plan_desc"),
            earning_amount().alias("amount"),
        )
        .groupBy("plan_type", "plan_desc")
        .agg(F.count(F.lit(1)).alias("subscribers"), F.sum("amount").cast("bigint").alias("revenue"))
    )


def subscriber_status_by_country(details: DataFrame) -> DataFrame:
    """Subscriber rows per (country, stored flag), every flag its own group."""
    return details.groupBy("country", "active_flag").agg(F.count(F.lit(1)).alias("subscribers"))


def plan_mix_by_country(details_with_flags: DataFrame) -> DataFrame:
    """Per country, active subscribers holding prepaid only, postpaid only,
    both plans or none.  Needs the ``has_prepaid``/``has_postpaid`` flags."""
    pre = F.col("has_prepaid")
    pos = F.col("has_postpaid")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return (
        details_with_flags.where(is_active("active_flag"))
        .groupBy("country")
        .agg(
            n(pre & ~pos).alias("prepaid_only"),
            n(~pre & pos).alias("postpaid_only"),
            n(pre & pos).alias("both_plans"),
            n(~pre & ~pos).alias("no_plan"),
        )
    )


def active_subscribers(details: DataFrame) -> DataFrame:
    """The full detail rows of active subscribers, unchanged."""
    return details.where(is_active("active_flag"))


def top_cities_by_active_subscribers(by_city: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (country, city) pairs with most active subscribers, ranked.

    Ties go to country, then city, ascending by code point, NULLs last.  The
    top-n is taken per partition before one small final merge.
    """
    order = [
        F.col("total_subscriber").desc(),
        F.col("country").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    top = by_city.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        "city",
        "total_subscriber",
    )


def subscribers_without_plan(subscriber: DataFrame, plan_prepaid: DataFrame, plan_postpaid: DataFrame) -> DataFrame:
    """Subscriber rows whose plan ids match neither plan table (exact text)."""
    pre, post = broadcast_checked(
        [
            plan_prepaid.select(F.col("plan_id").alias("prepaid_plan_id")).distinct(),
            plan_postpaid.select(F.col("plan_id").alias("postpaid_plan_id")).distinct(),
        ]
    )
    return (
        subscriber.join(pre, "prepaid_plan_id", "left_anti")
        .join(post, "postpaid_plan_id", "left_anti")
        .select("sid", "prepaid_plan_id", "postpaid_plan_id", "active_flag")
    )


def revenue_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per country, active subscribers and revenue before and after.

    A country missing on one side reports 0 there; NULL is a country.
    """
    b = revenue_report(before).select(
        "country",
        F.col("total_subscriber").alias("subscribers_before"),
        F.col("total_revenue").alias("revenue_before"),
    )
    a = revenue_report(after).select(
        F.col("country").alias("__country"),
        F.col("total_subscriber").alias("subscribers_after"),
        F.col("total_revenue").alias("revenue_after"),
    )
    j = b.join(a, b["country"].eqNullSafe(a["__country"]), "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.coalesce(F.col("country"), F.col("__country")).alias("country"),
        F.coalesce("subscribers_before", zero).alias("subscribers_before"),
        F.coalesce("revenue_before", zero).alias("revenue_before"),
        F.coalesce("subscribers_after", zero).alias("subscribers_after"),
        F.coalesce("revenue_after", zero).alias("revenue_after"),
    )


# Reference SQL (DuckDB).
_SD = f"({SUBSCRIBER_DETAILS_SQL})"

REVENUE_REPORT_SQL = f"""
SELECT country, count(subscriberid) AS total_subscriber,
       CAST(sum(coalesce(pre_amount, pos_amount, 0)) AS BIGINT) AS total_revenue
FROM {_SD} sd WHERE active_flag = 'A' GROUP BY country
"""

REVENUE_BY_CITY_SQL = f"""
SELECT country, city, count(subscriberid) AS total_subscriber,
       CAST(sum(coalesce(pre_amount, pos_amount, 0)) AS BIGINT) AS total_revenue
FROM {_SD} sd WHERE active_flag = 'A' GROUP BY country, city
"""

REVENUE_BY_PLAN_SQL = f"""
SELECT plan_type, plan_desc, count(*) AS subscribers, CAST(sum(amount) AS BIGINT) AS revenue
FROM (
  SELECT CASE WHEN pre_amount IS NOT NULL THEN 'prepaid'
              WHEN pos_amount IS NOT NULL THEN 'postpaid' ELSE 'none' END AS plan_type,
         CASE WHEN pre_amount IS NOT NULL THEN prepaid_desc
              WHEN pos_amount IS NOT NULL THEN postpaid_desc END AS plan_desc,
         coalesce(pre_amount, pos_amount, 0) AS amount
  FROM {_SD} sd WHERE active_flag = 'A'
) GROUP BY plan_type, plan_desc
"""

SUBSCRIBER_STATUS_BY_COUNTRY_SQL = f"""
SELECT country, active_flag, count(*) AS subscribers FROM {_SD} sd GROUP BY country, active_flag
"""

PLAN_MIX_BY_COUNTRY_SQL = """
WITH f AS (
  SELECT cn.cn_name AS country,
         EXISTS (SELECT 1 FROM plan_prepaid p WHERE p.plan_id = s.prepaid_plan_id) AS pre,
         EXISTS (SELECT 1 FROM plan_postpaid p WHERE p.plan_id = s.postpaid_plan_id) AS pos
  FROM subscriber s
  LEFT JOIN address a ON s.add_id = a.add_id
  LEFT JOIN city ct ON a.ct_id = ct.ct_id
  LEFT JOIN country cn ON ct.cn_id = cn.cn_id
  WHERE s.active_flag = 'A'
)
SELECT country,
       count(*) FILTER (WHERE pre AND NOT pos) AS prepaid_only,
       count(*) FILTER (WHERE pos AND NOT pre) AS postpaid_only,
       count(*) FILTER (WHERE pre AND pos) AS both_plans,
       count(*) FILTER (WHERE NOT pre AND NOT pos) AS no_plan
FROM f GROUP BY country
"""

TOP_CITIES_BY_ACTIVE_SUBSCRIBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_subscriber DESC, country ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
       country, city, total_subscriber
FROM ({REVENUE_BY_CITY_SQL})
ORDER BY total_subscriber DESC, country ASC NULLS LAST, city ASC NULLS LAST
LIMIT 20
"""

SUBSCRIBERS_WITHOUT_PLAN_SQL = """
SELECT sid, prepaid_plan_id, postpaid_plan_id, active_flag FROM subscriber s
WHERE NOT EXISTS (SELECT 1 FROM plan_prepaid p WHERE p.plan_id = s.prepaid_plan_id)
  AND NOT EXISTS (SELECT 1 FROM plan_postpaid p WHERE p.plan_id = s.postpaid_plan_id)
"""
