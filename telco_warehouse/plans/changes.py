"""What the quarter's feeds changed in the final subscriber details.

These reports take, per subscriber some folder touched, its final row before
and after the run (see ``FolderReplay.touched_before_after``).  Untouched
subscribers cannot have changed, so the large final table is never joined
to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import active_or_false, earning_amount, earning_plan_desc, plan_type


def _plan(side: str) -> tuple[Column, Column]:
    s = F.col(side)
    pre, pos = s["pre_amount"], s["pos_amount"]
    return plan_type(pre, pos), earning_plan_desc(pre, pos, s["prepaid_desc"], s["postpaid_desc"])


def deactivations_by_country(pairs: DataFrame) -> DataFrame:
    """Per country before: subscribers active before and not after, and the
    revenue they carried before."""
    b, a = F.col("before"), F.col("after")
    lost = pairs.where(b.isNotNull() & active_or_false(b["active_flag"]) & ~active_or_false(a["active_flag"]))
    return lost.groupBy(b["country"].alias("country")).agg(
        F.count(F.lit(1)).alias("lost_subscribers"),
        F.sum(earning_amount(b["pre_amount"], b["pos_amount"])).cast("bigint").alias("lost_revenue"),
    )


def plan_switches(pairs: DataFrame) -> DataFrame:
    """Subscribers per (earning plan before, earning plan after) where they differ."""
    ft, fd = _plan("before")
    tt, td = _plan("after")
    moved = pairs.where(F.col("before").isNotNull()).select(
        ft.alias("from_type"), fd.alias("from_desc"), tt.alias("to_type"), td.alias("to_desc")
    )
    differs = ~(F.col("from_type").eqNullSafe(F.col("to_type")) & F.col("from_desc").eqNullSafe(F.col("to_desc")))
    return moved.where(differs).groupBy("from_type", "from_desc", "to_type", "to_desc").agg(
        F.count(F.lit(1)).alias("subscribers")
    )


def subscribers_moved_country(pairs: DataFrame) -> DataFrame:
    """Subscribers whose country differs before and after (NULL is a value)."""
    b, a = F.col("before")["country"], F.col("after")["country"]
    return pairs.where(F.col("before").isNotNull() & ~b.eqNullSafe(a)).select(
        F.col("subscriberid"), b.alias("country_before"), a.alias("country_after")
    )


def _pairs_sql() -> str:
    from .replay import DAILY_DELTA_RUN_SQL, INITIAL_FINAL_SUBSCRIBER_SQL

    return f"""
WITH b AS ({INITIAL_FINAL_SUBSCRIBER_SQL}), a AS ({DAILY_DELTA_RUN_SQL}),
p AS (
  SELECT b.subscriberid, b.country AS b_country, a.country AS a_country, b.active_flag AS b_flag,
         a.active_flag AS a_flag, b.pre_amount AS b_pre, b.pos_amount AS b_pos,
         b.prepaid_desc AS b_pre_desc, b.postpaid_desc AS b_pos_desc,
         a.pre_amount AS a_pre, a.pos_amount AS a_pos, a.prepaid_desc AS a_pre_desc, a.postpaid_desc AS a_pos_desc
  FROM b JOIN a ON a.subscriberid = b.subscriberid
)
"""


def _plan_type_sql(pre: str, pos: str) -> str:
    return f"CASE WHEN {pre} IS NOT NULL THEN 'prepaid' WHEN {pos} IS NOT NULL THEN 'postpaid' ELSE 'none' END"


def _plan_desc_sql(pre: str, pos: str, pre_d: str, pos_d: str) -> str:
    return f"CASE WHEN {pre} IS NOT NULL THEN {pre_d} WHEN {pos} IS NOT NULL THEN {pos_d} END"


# Reference SQL (DuckDB).
DEACTIVATIONS_BY_COUNTRY_SQL = _pairs_sql() + """
SELECT b_country AS country, count(*) AS lost_subscribers,
       CAST(sum(coalesce(b_pre, b_pos, 0)) AS BIGINT) AS lost_revenue
FROM p WHERE b_flag = 'A' AND a_flag IS DISTINCT FROM 'A' GROUP BY b_country
"""

PLAN_SWITCHES_SQL = _pairs_sql() + f"""
SELECT from_type, from_desc, to_type, to_desc, count(*) AS subscribers FROM (
  SELECT {_plan_type_sql("b_pre", "b_pos")} AS from_type,
         {_plan_desc_sql("b_pre", "b_pos", "b_pre_desc", "b_pos_desc")} AS from_desc,
         {_plan_type_sql("a_pre", "a_pos")} AS to_type,
         {_plan_desc_sql("a_pre", "a_pos", "a_pre_desc", "a_pos_desc")} AS to_desc
  FROM p
) WHERE from_type IS DISTINCT FROM to_type OR from_desc IS DISTINCT FROM to_desc
GROUP BY ALL
"""

SUBSCRIBERS_MOVED_COUNTRY_SQL = _pairs_sql() + """
SELECT subscriberid, b_country AS country_before, a_country AS country_after
FROM p WHERE b_country IS DISTINCT FROM a_country
"""


def _revenue_change_sql() -> str:
    from .replay import DAILY_DELTA_RUN_SQL, INITIAL_FINAL_SUBSCRIBER_SQL

    def rep(src: str) -> str:
        return f"""SELECT country, count(subscriberid) AS n, CAST(sum(coalesce(pre_amount, pos_amount, 0)) AS BIGINT) AS r
                   FROM ({src}) WHERE active_flag = 'A' GROUP BY country"""

    return f"""
WITH b AS ({rep(INITIAL_FINAL_SUBSCRIBER_SQL)}), a AS ({rep(DAILY_DELTA_RUN_SQL)})
SELECT coalesce(b.country, a.country) AS country,
       coalesce(b.n, 0) AS subscribers_before, coalesce(b.r, 0) AS revenue_before,
       coalesce(a.n, 0) AS subscribers_after, coalesce(a.r, 0) AS revenue_after
FROM b FULL OUTER JOIN a ON b.country IS NOT DISTINCT FROM a.country
"""


REVENUE_CHANGE_AFTER_DELTAS_SQL = _revenue_change_sql()
