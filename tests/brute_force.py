"""A literal, folder-by-folder daily job in DuckDB, used to check the
set-based replay: apply each folder's feeds to landing, enrich that folder's
subscriber rows against landing addresses, compact into final details
(staging beats final on equal update time), rebuild complaint details from
landing and compact them, and record each folder's report and changes."""

from __future__ import annotations

from telco_warehouse import schemas

EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def fits(spec, alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    parts = [f"coalesce(length({a}{c}), 0) <= {n}" for c, n in spec.lengths.items()]
    return " AND ".join(parts) or "TRUE"


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _details(sub: str, addr: str) -> str:
    return f"""
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber, s.email AS emailid,
       a.street AS address, ct.ct_name AS city, cn.cn_name AS country, s.sys_cre_date AS create_date,
       s.sys_upd_date AS update_date, s.active_flag, pr.plan_desc AS prepaid_desc, pr.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM {sub} s LEFT JOIN {addr} a ON s.add_id = a.add_id
LEFT JOIN l_city ct ON a.ct_id = ct.ct_id LEFT JOIN l_country cn ON ct.cn_id = cn.cn_id
LEFT JOIN l_plan_prepaid pr ON s.prepaid_plan_id = pr.plan_id
LEFT JOIN l_plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""


def _complaint_details() -> str:
    return """
SELECT s.sid AS subscriberid, s.name AS subscribername, c.cmp_id AS complaintid, c.regarding AS complaintreg,
       c.descr AS description, c.sys_cre_date AS com_cre_date, c.sys_upd_date AS com_upd_date, c.status
FROM l_complaint c JOIN l_subscriber s ON s.sid = c.sid
"""


def _compact(con, final: str, staging_sql: str, spec) -> None:
    others = [c for c in spec.names if c not in (spec.key, spec.version)]
    cols = ", ".join(spec.names)
    con.execute(f"""
CREATE OR REPLACE TABLE {final} AS
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {spec.version} DESC, __stg DESC, {_desc(others)}) AS __rn
  FROM (
    SELECT * REPLACE (coalesce({spec.version}, {EPOCH}) AS {spec.version}) FROM (
      SELECT {cols}, 0 AS __stg FROM {final} UNION ALL SELECT {cols}, 1 AS __stg FROM ({staging_sql})
    )
  )
) WHERE __rn = 1
""")


def _upsert(con, spec, folder_rows_sql: str) -> None:
    cols = ", ".join(spec.names)
    con.execute(f"CREATE OR REPLACE TEMP TABLE __in AS {folder_rows_sql}")
    con.execute(f"DELETE FROM l_{spec.name} WHERE {spec.key} IN (SELECT {spec.key} FROM __in)")
    con.execute(f"INSERT INTO l_{spec.name} SELECT {cols} FROM __in")


def run(con):
    """Runs the loop over every folder; returns (final subscriber details,
    final complaint details, per-folder reports, per-folder change counts)
    as lists of tuples."""
    for spec in schemas.SOURCES.values():
        con.execute(f"CREATE OR REPLACE TABLE l_{spec.name} AS SELECT * FROM {spec.name} WHERE {fits(spec)}")
    sd, cd = schemas.SUBSCRIBER_DETAILS, schemas.COMPLAINT_DETAILS
    con.execute(f"CREATE OR REPLACE TABLE f_sd AS SELECT * FROM ({_details('l_subscriber', 'l_address')}) LIMIT 0")
    con.execute(f"CREATE OR REPLACE TABLE f_cd AS SELECT * FROM ({_complaint_details()}) LIMIT 0")
    _compact(con, "f_sd", _details("l_subscriber", "l_address"), sd)
    _compact(con, "f_cd", _complaint_details(), cd)
    dates = [r[0] for r in con.execute(
        "SELECT DISTINCT batch_date FROM (SELECT batch_date FROM subscriber_delta UNION ALL SELECT batch_date FROM "
        "address_delta UNION ALL SELECT batch_date FROM complaint_delta UNION ALL SELECT batch_date FROM staff_delta) "
        "ORDER BY 1").fetchall()]
    reports, changes = [], []
    for d in dates:
        lit = f"DATE '{d.isoformat()}'"
        for spec in (schemas.SUBSCRIBER, schemas.COMPLAINT, schemas.STAFF):
            feed = schemas.FEEDS[spec.name + "_delta"]
            others = [c for c in spec.names if c not in (spec.key, spec.version)]
            _upsert(con, spec, f"""
SELECT * EXCLUDE (__rn) FROM (
  SELECT {", ".join(spec.names)}, row_number() OVER (PARTITION BY {spec.key}
         ORDER BY {spec.version} DESC NULLS LAST, {_desc(others)}) AS __rn
  FROM {feed.name} WHERE batch_date = {lit} AND {spec.key} IS NOT NULL AND {fits(feed)}
) WHERE __rn = 1""")
        _upsert(con, schemas.ADDRESS, f"""
SELECT add_id, min(street) AS street, min(ct_id) AS ct_id FROM address_delta
WHERE batch_date = {lit} AND add_id IS NOT NULL AND {fits(schemas.ADDRESS_FEED)}
GROUP BY add_id HAVING count(DISTINCT (street, ct_id)) = 1""")
        con.execute("CREATE OR REPLACE TEMP TABLE before_sd AS SELECT * FROM f_sd")
        staging = _details(
            f"(SELECT * FROM subscriber_delta WHERE batch_date = {lit} AND sid IS NOT NULL "
            f"AND {fits(schemas.SUBSCRIBER_FEED)})",
            "l_address",
        )
        _compact(con, "f_sd", staging, sd)
        _compact(con, "f_cd", _complaint_details(), cd)
        reports += [(d, *r) for r in con.execute(
            "SELECT country, count(subscriberid), CAST(sum(coalesce(pre_amount, pos_amount, 0)) AS BIGINT) "
            "FROM f_sd WHERE active_flag = 'A' GROUP BY country").fetchall()]
        differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in sd.names)
        row = con.execute(f"""
SELECT count(*) FILTER (WHERE b.subscriberid IS NULL),
       count(*) FILTER (WHERE b.subscriberid IS NOT NULL AND ({differs})),
       count(*) FILTER (WHERE b.active_flag = 'A' AND a.active_flag IS DISTINCT FROM 'A'),
       count(*) FILTER (WHERE b.subscriberid IS NOT NULL AND b.active_flag IS DISTINCT FROM 'A' AND a.active_flag = 'A')
FROM f_sd a LEFT JOIN before_sd b ON a.subscriberid = b.subscriberid""").fetchone()
        changes.append((d, *row))
    final_sd = con.execute("SELECT * FROM f_sd").fetchall()
    final_cd = con.execute("SELECT * FROM f_cd").fetchall()
    return final_sd, final_cd, reports, changes
