"""Business rules on small hand-built rows (all names, numbers and e-mails
below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from support import spark_rows

from telco_warehouse import jobs, schemas
from telco_warehouse.operators import storage
from telco_warehouse.operators.versions import compact, keyed_upsert
from telco_warehouse.plans import details, feeds, reports
from telco_warehouse.warehouse import Warehouse

T0 = dt.datetime(2021, 1, 1)
T1 = dt.datetime(2021, 6, 1)
T2 = dt.datetime(2021, 9, 1)
EPOCH = dt.datetime(1970, 1, 1)


def sd_rows(spark, rows):
    """Subscriber detail rows from (id, country, flag, pre_amount, pos_amount, update_date, name)."""
    full = [
        (i, name, 9000000000 + i, f"u{i}@example.org", "1 Road", "Town", c, T0, upd, flag, None, pre, None, pos)
        for i, c, flag, pre, pos, upd, name in rows
    ]
    return spark.createDataFrame(full, schemas.SUBSCRIBER_DETAILS.schema)


def test_worked_revenue_example(spark):
    rows = [
        (1, "IND", "A", 100, None, T0, "a"),
        (2, "IND", "A", None, 200, T0, "b"),
        (3, "IND", "I", None, 400, T0, "c"),
        (4, "USA", "A", 100, None, T0, "d"),
        (5, "USA", "A", None, 500, T0, "e"),
        (6, "USA", "A", None, None, T0, "f"),
    ]
    got = spark_rows(reports.revenue_report(sd_rows(spark, rows)))
    assert got == [("IND", 2, 300), ("USA", 3, 600)]


def test_amount_falls_back_and_is_never_added(spark):
    rows = [
        (1, "IN", "A", 100, None, T0, "a"),
        (2, "IN", "A", None, 200, T0, "b"),
        (3, "IN", "A", None, None, T0, "c"),
        (4, "IN", "A", 300, None, T0, "d"),
        (5, "XX", "A", 100, 200, T0, "e"),
        (6, "YY", "A", 0, 200, T0, "f"),
    ]
    got = dict((c, r) for c, _, r in spark_rows(reports.revenue_report(sd_rows(spark, rows))))
    assert got == {"IN": 600, "XX": 100, "YY": 0}


def test_only_exact_active_flag_counts_and_null_country_is_a_group(spark):
    rows = [
        (1, None, "A", 10, None, T0, "a"),
        (2, None, "a", 10, None, T0, "b"),
        (3, None, " A", 10, None, T0, "c"),
        (4, None, None, 10, None, T0, "d"),
        (5, "Z", "S", 10, None, T0, "e"),
    ]
    assert spark_rows(reports.revenue_report(sd_rows(spark, rows))) == [(None, 1, 10)]


def _sources(spark):
    country = spark.createDataFrame([("CN1", "Alpha, Republic of"), ("CN2", None)], schemas.COUNTRY.schema)
    city = spark.createDataFrame(
        [("CT1", "Town ", "CN1"), ("CT2", "Ville", "CN9"), ("CT3", "Nowhere", None)], schemas.CITY.schema
    )
    address = spark.createDataFrame(
        [("AD1", "1 Road", "CT1"), ("AD2", "", "CT2"), ("AD3", None, "CT3"), ("AD4", "4 Lane", None)],
        schemas.ADDRESS.schema,
    )
    pre = spark.createDataFrame([("PR_1", "Talk  199", 199), ("PR_6", "Free", 0)], schemas.PLAN_PREPAID.schema)
    post = spark.createDataFrame([("PO_1", "Lite", 249), ("PO_5", "Legacy", None)], schemas.PLAN_POSTPAID.schema)
    subs = [
        (1, "Ann", 9876543210, "a@example.org", "AD1", T0, T1, "A", "PR_1", "PO_1"),
        (2, "Bob", 12345, "B@EXAMPLE.ORG ", "AD2", T0, None, "A", "null", None),
        (3, "Cy", None, None, "AD9", T0, T1, "I", "pr_1", " PO_1"),
        (4, "Di", 9876543210, None, None, T0, T1, "A", "PR_6", "PO_5"),
        (5, "Ed", 5, "e@example.org", "AD3", T0, T1, "A", None, "PO_5"),
    ]
    subscriber = spark.createDataFrame(subs, schemas.SUBSCRIBER.schema)
    return subscriber, address, city, country, pre, post


def test_subscriber_details_follow_links_exactly(spark):
    subscriber, address, city, country, pre, post = _sources(spark)
    got = {r["subscriberid"]: r for r in details.subscriber_details(subscriber, address, city, country, pre, post).collect()}
    assert len(got) == 5
    assert (got[1]["address"], got[1]["city"], got[1]["country"]) == ("1 Road", "Town ", "Alpha, Republic of")
    assert (got[1]["pre_amount"], got[1]["pos_amount"]) == (199, 249)
    assert got[1]["contactnumber"] == 9876543210
    assert (got[2]["address"], got[2]["city"], got[2]["country"]) == ("", "Ville", None)
    assert (got[2]["prepaid_desc"], got[2]["postpaid_desc"]) == (None, None)
    assert (got[3]["address"], got[3]["city"], got[3]["pre_amount"], got[3]["pos_amount"]) == (None, None, None, None)
    assert (got[4]["address"], got[4]["pre_amount"], got[4]["postpaid_desc"], got[4]["pos_amount"]) == (None, 0, "Legacy", None)
    assert (got[5]["address"], got[5]["city"], got[5]["country"]) == (None, "Nowhere", None)


def test_plan_flags_tell_a_matched_plan_without_amount(spark):
    subscriber, address, city, country, pre, post = _sources(spark)
    d = details.subscriber_details(subscriber, address, city, country, pre, post, plan_flags=True)
    got = {r["subscriberid"]: (r["has_prepaid"], r["has_postpaid"]) for r in d.collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False), 4: (True, True), 5: (False, True)}


def _cd(spark, rows):
    """Complaint detail rows from (complaintid, status, update_date)."""
    return spark.createDataFrame(
        [(1, "n", k, "Balance", "d", T0, upd, st) for k, st, upd in rows], schemas.COMPLAINT_DETAILS.schema
    )


@pytest.mark.parametrize("final_unique,max_keys", [(True, 1_000_000), (False, 1_000_000), (True, 0)])
def test_compaction_rules(spark, final_unique, max_keys):
    final = _cd(spark, [(1, "Open", T1), (2, "Open", T1), (3, "Open", T2), (4, "Open", None), (5, "Open", T1)])
    staging = _cd(
        spark,
        [
            (1, "Closed", T1),  # tie: staging wins
            (2, "Closed", T0),  # stale: final stays
            (4, "Closed", dt.datetime(1969, 12, 31)),  # before the epoch loses to a NULL stored as epoch
            (6, "Open", None),  # new key with no update time
            (None, "x", T0),
            (None, "y", T1),  # NULL keys form one group
        ],
    )
    got = spark_rows(
        compact(final, staging, "complaintid", "com_upd_date", final_unique=final_unique, max_broadcast_keys=max_keys)
        .select("complaintid", "status", "com_upd_date")
    )
    assert got == sorted(
        [(1, "Closed", T1), (2, "Open", T1), (3, "Open", T2), (4, "Open", EPOCH), (5, "Open", T1), (6, "Open", EPOCH),
         (None, "y", T1)],
        key=lambda r: (r[0] is None, str(r[0])),
    )


def test_compaction_is_idempotent_and_handles_empty_inputs(spark):
    final = _cd(spark, [(1, "Open", T1), (2, "Open", None)])
    empty = final.limit(0)
    once = compact(final, empty, "complaintid", "com_upd_date")
    assert spark_rows(compact(once, empty, "complaintid", "com_upd_date")) == spark_rows(once)
    assert spark_rows(compact(empty, final, "complaintid", "com_upd_date")) == spark_rows(once)
    assert compact(empty, empty, "complaintid", "com_upd_date").count() == 0


def test_keyed_upsert_inserts_replaces_and_keeps(spark):
    current = spark.createDataFrame([("AD1", "old", "CT1"), ("AD2", "keep", "CT2")], schemas.ADDRESS.schema)
    incoming = spark.createDataFrame([("AD1", "new", "CT1"), ("AD3", "added", "CT3")], schemas.ADDRESS.schema)
    got = spark_rows(keyed_upsert(current, incoming, "add_id"))
    assert got == [("AD1", "new", "CT1"), ("AD2", "keep", "CT2"), ("AD3", "added", "CT3")]


def test_folder_order_beats_version_age_in_landing(spark):
    base = spark.createDataFrame([(1, "n", 1, None, "AD1", T0, T2, "A", None, None)], schemas.SUBSCRIBER.schema)
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    feed = spark.createDataFrame(
        [
            (1, "newer but earlier folder", 1, None, "AD1", T0, T2, "A", None, None, d1),
            (1, "stale but later folder", 1, None, "AD1", T0, T0, "I", None, None, d2),
            (1, "older in same folder", 1, None, "AD1", T0, None, "I", None, None, d2),
            (None, "no key", 1, None, "AD1", T0, T2, "A", None, None, d2),
            (2, "x" * 46, 1, None, "AD1", T0, T2, "A", None, None, d2),
            (3, "new", 1, None, "AD1", T0, None, "A", None, None, d1),
        ],
        schemas.SUBSCRIBER_FEED.schema,
    )
    got = {r["sid"]: r["name"] for r in feeds.apply_feed(base, feed, schemas.SUBSCRIBER_FEED).collect()}
    assert got == {1: "stale but later folder", 3: "new"}


def test_conflicting_address_rows_are_refused_for_their_folder(spark):
    base = spark.createDataFrame([("AD1", "base", "CT1"), ("AD2", "base", "CT2")], schemas.ADDRESS.schema)
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    feed = spark.createDataFrame(
        [
            ("AD1", "first", "CT1", d1),
            ("AD1", "a", "CT1", d2),
            ("AD1", "b", "CT1", d2),  # conflicts with the row above in the same folder
            ("AD2", None, "CT2", d2),
            ("AD2", None, "CT2", d2),  # identical repeats agree
            ("AD3", "new", "CT3", d1),
        ],
        schemas.ADDRESS_FEED.schema,
    )
    got = spark_rows(feeds.apply_feed(base, feed, schemas.ADDRESS_FEED))
    assert got == [("AD1", "first", "CT1"), ("AD2", None, "CT2"), ("AD3", "new", "CT3")]
    reasons = spark_rows(feeds.with_reason(feed, schemas.ADDRESS_FEED).select("add_id", "reason"))
    assert reasons.count(("AD1", "conflict")) == 2


def test_load_refuses_bad_keys_and_sets_aside_long_rows(spark):
    wh = Warehouse.fresh(spark, "load_test")
    country = spark.createDataFrame([("CN1", "A"), ("CN1", "B"), (None, "C")], schemas.COUNTRY.schema)
    city = spark.createDataFrame([("CT1", "x" * 46, "CN1"), ("CT2", "Ok", "CN1")], schemas.CITY.schema)
    pre = spark.createDataFrame([("PR_1", "p", 1)], schemas.PLAN_PREPAID.schema)
    post = spark.createDataFrame([], schemas.PLAN_POSTPAID.schema)
    report = spark_rows(jobs.load_lookup_tables(wh, {"country": country, "city": city, "plan_prepaid": pre,
                                                     "plan_postpaid": post}))
    assert report == sorted([("city", 2, 0, 1, 1), ("country", 3, 3, 0, 0), ("plan_postpaid", 0, 0, 0, 0),
                             ("plan_prepaid", 1, 0, 0, 1)])
    assert wh.read("country").count() == 0
    assert spark_rows(wh.read("city_rejected").select("ct_id")) == [("CT1",)]


def test_failed_publish_keeps_old_final_and_staging(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "publish_test")
    spec = schemas.COMPLAINT_DETAILS
    wh.write(spec.name, _cd(spark, [(1, "Open", T0)]))
    wh.write(spec.name + "_staging", _cd(spark, [(1, "Closed", T1)]))

    def fail(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(wh, "commit", fail)
    with pytest.raises(RuntimeError):
        jobs.compact_into_final(wh, spec)
    monkeypatch.undo()
    reopened = Warehouse(spark, wh.root, wh.database)
    assert [r["status"] for r in reopened.read(spec.name).collect()] == ["Open"]
    assert [r["status"] for r in reopened.read(spec.name + "_staging").collect()] == ["Closed"]
    assert [r["status"] for r in spark.table(reopened.view_name(spec.name)).collect()] == ["Open"]
    jobs.compact_into_final(reopened, spec)
    assert [r["status"] for r in reopened.read(spec.name).collect()] == ["Closed"]
    assert reopened.read(spec.name + "_staging").count() == 0


def test_sql_form_equals_dataframe_form(spark, sf0001):
    """The detail tables and the report, written as SQL over named frames,
    give the same rows as the DataFrame plans."""
    from telco_warehouse import queries
    from telco_warehouse.sources import SourceSet

    src = SourceSet(spark, sf0001)
    frames = {n: src.table(n) for n in schemas.SOURCES}
    sql_details = spark.sql(details.SUBSCRIBER_DETAILS_SQL.replace("FROM subscriber s", "FROM {subscriber} s")
                            .replace("JOIN address a", "JOIN {address} a").replace("JOIN city ct", "JOIN {city} ct")
                            .replace("JOIN country cn", "JOIN {country} cn")
                            .replace("JOIN plan_prepaid pr", "JOIN {plan_prepaid} pr")
                            .replace("JOIN plan_postpaid po", "JOIN {plan_postpaid} po"), **frames)
    assert spark_rows(sql_details) == spark_rows(queries._details(src))
    sql_complaints = spark.sql(details.COMPLAINT_DETAILS_SQL.replace("FROM complaint c", "FROM {complaint} c")
                               .replace("JOIN subscriber s", "JOIN {subscriber} s"), **frames)
    assert spark_rows(sql_complaints) == spark_rows(details.complaint_details(src.complaint, src.subscriber))


def test_table_operations(spark):
    wh = Warehouse.fresh(spark, "table_ops")
    wh.create("country", schemas.COUNTRY.schema)
    assert wh.read("country").count() == 0
    assert spark.table(wh.view_name("country")).schema == schemas.COUNTRY.schema
    rows = spark.createDataFrame([("CN1", "Alpha")], "a string, b string")
    assert spark_rows(wh.insert_overwrite("country", rows)) == [("CN1", "Alpha")]
    assert wh.read("country").columns == ["cn_id", "cn_name"]
    wh.append("country", spark.createDataFrame([("CN2", "Beta")], "x string, y string"))
    assert spark_rows(wh.read("country")) == [("CN1", "Alpha"), ("CN2", "Beta")]
    wh.drop("country")
    assert not wh.has("country")
    assert not Warehouse(spark, wh.root, wh.database).has("country")


def test_commits_survive_an_unfinished_record_and_a_failed_drop(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "crash")
    rows = spark.createDataFrame([(1, "a")], "id int, v string")
    wh.write("one", rows)
    wh.write("two", rows)
    # A run that died while it wrote its record leaves a folder without rows.
    Path(f"{wh.root.removeprefix('file:')}/_log/seq=3/_temporary").mkdir(parents=True)
    again = Warehouse(spark, wh.root, wh.database)
    again.write("one", rows.unionByName(rows))
    assert Warehouse(spark, wh.root, wh.database).read("one").count() == 2

    def fail(record):
        raise OSError("no space")

    monkeypatch.setattr(again, "_write_record", fail)
    with pytest.raises(OSError):
        again.drop("two")
    assert again.tables == ["one", "two"]


def test_only_one_of_two_writers_commits(spark):
    first = Warehouse.fresh(spark, "writers")
    rows = spark.createDataFrame([(1,)], "id int")
    second = Warehouse(spark, first.root, first.database)
    first.write("one", rows)
    with pytest.raises(RuntimeError, match="another run"):
        second.write("two", rows)


def test_intermediate_tables_go_on_request(spark, monkeypatch):
    monkeypatch.setattr(storage, "_written", [])
    tables = [storage.stored(spark.range(n), "numbers") for n in (0, 5)]
    assert [t.count() for t in tables] == [0, 5]
    folders = {Path(unquote(urlparse(f).path)).parent for f in tables[1].inputFiles()}
    assert all(f.exists() for f in folders)
    assert (storage.remove_stored(spark), storage.remove_stored(spark)) == (2, 0)
    assert not any(f.exists() for f in folders)
