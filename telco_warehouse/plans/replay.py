"""Applying daily folders in order, computed as one set-based plan.

The daily job applies each folder's four feeds to landing, enriches that
folder's subscriber rows against the landing addresses *as they stand after
the folder*, compacts them into the final subscriber details (newest update
wins, a later folder wins a tie), rebuilds complaint details from landing
and compacts those too.

Running that loop folder by folder rewrites every large table once per
folder.  Its outcome has a closed form, which is what this module builds:

* landing: each key's row from the latest folder that had one (see
  :mod:`.feeds`);
* addresses "as of folder d": the latest version not after ``d``, else the
  landing row from before the run, found once for each (address, folder) that
  a row asks for;
* final subscriber details: per key, the greatest
  ``(update_date, folder, other columns)`` among the old final row and every
  enriched feed row - a partial aggregation, so a hot key is reduced on the
  map side;
* the final row *after each folder* (for daily reports and change counts): a
  running maximum over at most one candidate per (key, folder), so windows
  stay bounded by the number of folders;
* complaint details: a complaint's rebuilt row only changes in a folder
  where its own landing row or its subscriber's name changes, so only
  those (complaint, folder) events are built and compacted.

Old final rows of keys that no folder touches pass straight through a
broadcast anti-join (when the touched keys are few, which is checked) and are
never shuffled.  When they are many, a bitmap of them takes that part.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import earning_amount, epoch_if_null, is_active
from ..operators.joins import BROADCAST_MAX_ROWS, is_bounded, row_counts, split_by_keys
from ..operators.versions import latest_per_key
from . import details
from .feeds import apply_feed, folder_rows, valid_rows, with_reason

SD = schemas.SUBSCRIBER_DETAILS
CD = schemas.COMPLAINT_DETAILS


@dataclass
class WarehouseState:
    """Landing and final tables as committed before a run."""

    subscriber: DataFrame
    address: DataFrame
    complaint: DataFrame
    staff: DataFrame
    city: DataFrame
    country: DataFrame
    plan_prepaid: DataFrame
    plan_postpaid: DataFrame
    final_subscriber: DataFrame
    final_complaint: DataFrame
    #: Reads a table's rows that may have one of some keys, for tables that are
    #: merged on read: ``(field, keys, key column, whether the keys are few)``.
    reader: Callable[[str, DataFrame, str, bool], DataFrame] | None = None

    def near(self, table: str, keys: DataFrame, key: str, small: bool = False) -> DataFrame:
        """The rows of ``table`` that may have one of ``keys`` (see :func:`~..operators.joins.split_by_keys`)."""
        if self.reader is not None:
            return self.reader(table, keys, key, small)
        return split_by_keys(getattr(self, table), keys, key, small)[1]


def version_struct(df: DataFrame, key: str, version: str, rank: str = "batch_date") -> Column:
    """``(version, rank, other columns...)``: its maximum is the winning row
    (NULL compares lowest in every field)."""
    others = [c for c in df.columns if c not in (key, version, rank)]
    return F.struct(F.col(version).alias(version), F.col(rank).alias(rank), *[F.col(c) for c in others])


def best_candidates(candidates: DataFrame, columns: list[str], key: str, version: str) -> DataFrame:
    """``columns`` of the best candidate of every key; a NULL version becomes the epoch."""
    c = candidates.select(*columns, "batch_date").withColumn(version, epoch_if_null(version))
    best = c.groupBy(key).agg(F.max(version_struct(c, key, version)).alias("__w"))
    return best.select(*[F.col(key) if n == key else F.col("__w")[n].alias(n) for n in columns])


def winning_candidates(final: DataFrame, candidates: DataFrame, key: str, version: str) -> DataFrame:
    """The final rows that candidates (with a ``batch_date``) change or add: the
    best candidate of every key, unless its final row has a newer version.

    Candidates have a key.  They are shuffled once, by that key, and of the final
    table no more than keys and versions are; it may lack rows without a candidate."""
    rows = best_candidates(candidates, final.columns, key, version)
    old = final.select(F.col(key).alias("__key"), epoch_if_null(version).alias("__version"))
    return rows.join(old, (F.col(key) == F.col("__key")) & (F.col("__version") > F.col(version)), "left_anti")


def newest_for_touched(
    final: DataFrame,
    candidates: DataFrame,
    key: str,
    version: str,
    max_broadcast_keys: int = BROADCAST_MAX_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """The winning row of every key that has a candidate: the greatest
    ``(version, batch_date, other columns)`` among its final row (unique per
    key, no ``batch_date``) and its candidates (with a ``batch_date``).  NULL
    versions are stored as the epoch.  ``small`` passes in a proof that the
    candidate keys are few enough to broadcast."""
    cols = final.columns
    f = final.withColumn(version, epoch_if_null(version)).withColumn("batch_date", F.lit(None).cast("date"))
    c = candidates.select(*cols, "batch_date").withColumn(version, epoch_if_null(version))
    keys = c.select(key)
    if small is None:
        small = is_bounded(keys, max_broadcast_keys)
    if small:
        keys = F.broadcast(keys)
    contested = f.join(keys, f[key].eqNullSafe(keys[key]), "left_semi").unionByName(c)
    best = contested.groupBy(key).agg(F.max(version_struct(contested, key, version)).alias("__w"))
    return best.select(*[F.col(key) if n == key else F.col("__w")[n].alias(n) for n in cols])


def merge_newest(
    final: DataFrame,
    candidates: DataFrame,
    key: str,
    version: str,
    max_broadcast_keys: int = BROADCAST_MAX_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """The whole final table after merging candidates (see
    :func:`newest_for_touched`): keys without candidates pass through a
    broadcast anti-join when the candidate keys are proven few."""
    cols = final.columns
    keys = candidates.select(key)
    if small is None:
        small = is_bounded(keys, max_broadcast_keys)
    if not small:
        apart, near = split_by_keys(final, keys, key)
        f = near.withColumn(version, epoch_if_null(version))
        c = candidates.select(*cols, "batch_date").withColumn(version, epoch_if_null(version))
        allr = f.withColumn("batch_date", F.lit(None).cast("date")).unionByName(c)
        best = allr.groupBy(key).agg(F.max(version_struct(allr, key, version)).alias("__w"))
        merged = best.select(*[F.col(key) if n == key else F.col("__w")[n].alias(n) for n in cols])
        return apart.withColumn(version, epoch_if_null(version)).select(*cols).unionByName(merged)
    touched = newest_for_touched(final, candidates, key, version, small=small)
    keys = F.broadcast(keys)
    untouched = final.join(keys, final[key].eqNullSafe(keys[key]), "left_anti").withColumn(
        version, epoch_if_null(version)
    )
    return untouched.select(*cols).unionByName(touched)


def asof_value(
    rows: DataFrame, key: str, versions: DataFrame, base: DataFrame, fields: list[str], prefix: str = "", known: str | None = None
) -> DataFrame:
    """Attach ``fields`` of a keyed table as it stood after each row's folder.

    ``versions`` holds one row per (key, folder) with ``batch_date``; ``base`` the
    table before the run.  Adds ``<prefix><field>`` columns, and with ``known`` a
    column of that name: whether the key existed then.

    The keys and folders that rows ask for are merged with the versions first, at
    most two entries per key and folder.  Rows then join on both key and folder,
    so those of one much used key are dealt over many tasks.
    """
    struct = F.struct(*fields)
    asked = rows.select(key, "batch_date").where(F.col(key).isNotNull()).distinct()
    entries = asked.select(key, "batch_date", F.lit(None).cast(versions.select(struct.alias("v")).schema["v"].dataType).alias("__v")).unionByName(
        versions.select(key, "batch_date", struct.alias("__v"))
    )
    until = Window.partitionBy(key).orderBy("batch_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = entries.withColumn("__last", F.last("__v", ignorenulls=True).over(until)).where(F.col("__v").isNull())
    found = merged.join(base.select(key, struct.alias("__b")), key, "left").select(
        F.col(key).alias("__k"), F.col("batch_date").alias("__d"), F.coalesce("__last", "__b").alias("__f")
    )
    joined = rows.join(found, (rows[key] == F.col("__k")) & (rows["batch_date"] == F.col("__d")), "left")
    out = [F.col("__f")[f].alias(prefix + f) for f in fields]
    return joined.select(*(rows[c] for c in rows.columns), *out, *([F.col("__f").isNotNull().alias(known)] if known else []))


def _detail_struct_fields() -> list[str]:
    return [c for c in SD.names if c not in (SD.key, SD.version)]


class FolderReplay:
    """The outcome of applying ``feeds`` (already limited to the folders of
    this run) to a committed warehouse state, folder by folder."""

    def __init__(self, state: WarehouseState, feeds: dict[str, DataFrame]):
        self.state = state
        self.feeds = feeds

    @cached_property
    def small(self) -> dict[str, bool]:
        """Whether each feed has at most ``BROADCAST_MAX_ROWS`` rows, counted
        once on the raw feeds.  Keys derived from a feed (its winners, its
        conflicts, the subscribers it touches) are never more than its rows,
        so this proves them small without running the plans that make them."""
        names = sorted(self.feeds)
        counts = row_counts([self.feeds[n] for n in names])
        return {n: c <= BROADCAST_MAX_ROWS for n, c in zip(names, counts, strict=True)}

    # -- landing ---------------------------------------------------------------
    def landing(self, name: str) -> DataFrame:
        feed = name + "_delta"
        return apply_feed(getattr(self.state, name), self.feeds[feed], schemas.FEEDS[feed], small=self.small[feed])

    def landing_changes(self, name: str) -> DataFrame:
        """Only the landing rows the folders replace or add: each key's row
        from the latest folder that had one."""
        from .feeds import base_columns, latest_folder_rows

        feed = name + "_delta"
        spec = schemas.FEEDS[feed]
        if name == "complaint":  # their folders are in order already
            return self.complaint_rows.where(F.col("until").isNull()).select(*base_columns(spec))
        return latest_folder_rows(self.feeds[feed], spec).select(*base_columns(spec))

    def tagged(self, feed_name: str) -> DataFrame:
        return with_reason(self.feeds[feed_name], schemas.FEEDS[feed_name], small=self.small[feed_name])

    # -- subscriber details ------------------------------------------------------
    @cached_property
    def subscriber_candidates(self) -> DataFrame:
        """Every valid subscriber feed row, enriched as of its folder."""
        s = self.state
        rows = valid_rows(self.feeds["subscriber_delta"], schemas.SUBSCRIBER_FEED)
        addr_rows = folder_rows(self.feeds["address_delta"], schemas.ADDRESS_FEED)
        with_addr = asof_value(rows, "add_id", addr_rows, s.address, ["street", "ct_id"])
        return details.finish_subscriber_details(
            with_addr, s.city, s.country, s.plan_prepaid, s.plan_postpaid, keep=("batch_date",)
        )

    def final_subscriber_details(self) -> DataFrame:
        return merge_newest(
            self.state.final_subscriber,
            self.subscriber_candidates,
            SD.key,
            SD.version,
            small=self.small["subscriber_delta"],
        )

    def final_subscriber_changes(self) -> DataFrame:
        """Only the final subscriber rows the folders change or add."""
        touched = self.subscriber_candidates.select(SD.key)
        final = self.state.near("final_subscriber", touched, SD.key, self.small["subscriber_delta"])
        return winning_candidates(final, self.subscriber_candidates, SD.key, SD.version)

    @cached_property
    def subscriber_timeline(self) -> DataFrame:
        return self._timeline(SD.names)

    def _timeline(self, columns: list[str]) -> DataFrame:
        """Per touched key and folder: the final row before and after it, with
        the key, the version and those of ``columns``.

        Columns: ``subscriberid, batch_date, before, after`` (structs of
        ``(update_date, batch_date, other columns)``; ``before`` is NULL for a
        key that did not exist yet).  Only folders that hold a candidate for
        the key appear; the initial row has a NULL ``batch_date``.
        """
        key, ver = SD.key, SD.version
        cand = self.subscriber_candidates.withColumn(ver, epoch_if_null(ver))
        order = [F.col(ver).desc()] + [F.col(c).desc_nulls_last() for c in _detail_struct_fields()]
        columns = [c for c in SD.names if c in (key, ver, *columns)]
        best = latest_per_key(cand, [key, "batch_date"], order).select(*columns, "batch_date")
        init = self.state.near("final_subscriber", cand.select(key), key, self.small["subscriber_delta"])
        init = init.select(*columns).withColumn(ver, epoch_if_null(ver)).withColumn("batch_date", F.lit(None).cast("date"))
        allv = init.unionByName(best)
        w = Window.partitionBy(key).orderBy(F.col("batch_date").asc_nulls_first())
        running = F.max(version_struct(allv, key, ver)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        t = allv.select(key, "batch_date", running.alias("after"))
        t = t.withColumn("before", F.lag("after").over(w))
        return t.where(F.col("batch_date").isNotNull())

    def materialize(self) -> None:
        """Checkpoint the per-key timeline (eagerly, to the shared folder),
        so that several reports over it compute it once."""
        self.__dict__["subscriber_timeline"] = self.subscriber_timeline.checkpoint(eager=True)

    def touched_before_after(self) -> DataFrame:
        """Per key some folder offered a row for: its final row before the run
        (NULL for a new key) and after it, as structs of detail columns.
        Keys no folder touched are unchanged and left out."""
        t = self.subscriber_timeline
        return t.groupBy(SD.key).agg(
            F.min_by("before", "batch_date").alias("before"), F.max_by("after", "batch_date").alias("after")
        )

    def subscriber_changes(self) -> DataFrame:
        """Per folder and key where the final row changed: before and after."""
        return self._changed(self.subscriber_timeline)

    @staticmethod
    def _changed(t: DataFrame) -> DataFrame:
        return t.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("after")))

    # -- reports after each folder --------------------------------------------------
    def revenue_snapshots(self, dates: list) -> DataFrame:
        """The revenue report after each folder of ``dates``:
        ``(batch_date, country, total_subscriber, total_revenue)``.

        Each change moves one subscriber's contribution from its old country to
        its new one; the sums per folder and country, and the report from before
        the run, count for every date from their own on.
        """
        from .reports import revenue_report

        def contribution(side: str, sign: int) -> Column:
            s = F.col(side)
            counts = s.isNotNull() & is_active(s["active_flag"])
            revenue = F.lit(sign) * earning_amount(s["pre_amount"], s["pos_amount"])
            return F.when(
                counts,
                F.struct(s["country"].alias("country"), F.lit(sign).cast("bigint").alias("n"), revenue.cast("bigint").alias("r")),
            )

        if "subscriber_timeline" in self.__dict__:
            changes = self.subscriber_changes()
        else:
            changes = self._changed(self._timeline(["active_flag", "country", "pre_amount", "pos_amount"]))
        moved = (
            changes.select("batch_date", F.explode(F.array(contribution("after", 1), contribution("before", -1))).alias("c"))
            .where(F.col("c").isNotNull())
            .groupBy("batch_date", "c.country")
            .agg(F.sum("c.n").alias("n"), F.sum("c.r").alias("r"))
        )
        days = F.array(*[F.lit(d) for d in sorted(dates)])
        base = revenue_report(self.state.final_subscriber).select(
            F.explode(days).alias("batch_date"), "country", F.col("total_subscriber").alias("n"), F.col("total_revenue").alias("r")
        )
        since = F.filter(days, lambda d: d >= F.col("batch_date"))
        snap = (
            moved.select(F.explode(since).alias("batch_date"), "country", "n", "r")
            .unionByName(base)
            .groupBy("batch_date", "country")
            .agg(F.sum("n").alias("total_subscriber"), F.coalesce(F.sum("r"), F.lit(0).cast("bigint")).alias("total_revenue"))
        )
        return snap.where(F.col("total_subscriber") > 0)

    def daily_subscriber_changes(self, dates: list) -> DataFrame:
        """Per folder: keys added, changed, deactivated and reactivated."""
        t = self.subscriber_changes()
        content = [c for c in _detail_struct_fields() if c != "batch_date"] + [SD.version]
        differs = F.lit(False)
        for c in content:
            differs = differs | ~F.col("before")[c].eqNullSafe(F.col("after")[c])
        was_a = F.coalesce(is_active(F.col("before")["active_flag"]), F.lit(False))
        is_a = F.coalesce(is_active(F.col("after")["active_flag"]), F.lit(False))
        present = F.col("before").isNotNull()

        def n(cond):
            return F.count(F.when(cond, 1)).cast("bigint")

        per = t.groupBy("batch_date").agg(
            n(~present).alias("added"),
            n(present & differs).alias("changed"),
            n(present & was_a & ~is_a).alias("deactivated"),
            n(present & ~was_a & is_a).alias("reactivated"),
        )
        spark = t.sparkSession
        all_dates = spark.createDataFrame([(d,) for d in sorted(dates)], "batch_date date")
        zero = F.lit(0).cast("bigint")
        return all_dates.join(per, on="batch_date", how="left").select(
            "batch_date", *[F.coalesce(c, zero).alias(c) for c in ("added", "changed", "deactivated", "reactivated")]
        )

    # -- complaint details ------------------------------------------------------------
    @property
    def complaint_candidates(self) -> DataFrame:
        """Rebuilt complaint detail rows at the folders where they can change."""
        cf = self.complaint_rows.drop("alone").unionByName(self.replaced_complaints)
        return self._rebuilt(self._named(cf)).unionByName(self.renamed_complaints)

    @cached_property
    def _landed_complaints(self) -> tuple[DataFrame, DataFrame]:
        """Landed complaints whose subscriber may have another name now: those that no
        folder holds, and those that one may hold."""
        landed = split_by_keys(self.state.complaint, self.renamed, "sid", self.small["subscriber_delta"])[1]
        return split_by_keys(landed, self.complaint_rows, "cmp_id", self.small["complaint_delta"])

    @cached_property
    def renamed_complaints(self) -> DataFrame:
        """Rebuilt rows of landed complaints that no folder holds: their only change is
        the last name of their subscriber, so there is one row for each."""
        last = latest_per_key(self.renamed, "sid", [F.col("batch_date").desc()])
        last = last.select("sid", "batch_date", F.col("name").alias("subscribername"))
        if self.small["subscriber_delta"]:
            last = F.broadcast(last)
        return self._rebuilt(self._landed_complaints[0].join(last, on="sid", how="inner"))

    @cached_property
    def newer_complaints(self) -> DataFrame:
        """Keys of ``renamed_complaints`` whose final row is newer and stays."""
        key = CD.key
        landed = self.renamed_complaints.select(key, epoch_if_null(CD.version).alias("__landed"))
        old = self.state.near("final_complaint", landed, key).select(key, epoch_if_null(CD.version).alias("__final"))
        return landed.join(old, key).where(F.col("__final") > F.col("__landed")).select(key)

    @cached_property
    def replaced_complaints(self) -> DataFrame:
        """Landed complaints that may have had a new name before a folder replaced them,
        in the form of ``complaint_rows``."""
        first = self.complaint_rows.groupBy("cmp_id").agg(F.min("batch_date").alias("until"))
        landed = self._landed_complaints[1].join(first, on="cmp_id", how="left")
        return landed.select(*schemas.COMPLAINT.names, F.lit(None).cast("date").alias("batch_date"), "until")

    def _named(self, versions: DataFrame) -> DataFrame:
        """Versions of complaints with the last name that their subscriber had while they
        were the landed ones; those of a subscriber unknown until then drop out.

        Earlier names need no rows: they have the complaint's version too, and lose to
        the later one."""
        last = F.coalesce(F.date_sub("until", 1), F.lit(_dt.date.max))
        rows = versions.withColumn("__folder", F.coalesce("batch_date", last)).withColumn("batch_date", last)
        named = asof_value(rows, "sid", self.names, self.state.subscriber, ["name"], "subscriber", known="__known")
        return named.where(F.col("__known")).withColumn("batch_date", F.col("__folder"))

    @cached_property
    def final_versions(self) -> DataFrame:
        """Keys and versions of the final rows of complaints that folders hold."""
        held = self.complaint_rows.select(F.col("cmp_id").alias(CD.key))
        final = self.state.near("final_complaint", held, CD.key, self.small["complaint_delta"])
        return final.select(F.col(CD.key).alias("__key"), epoch_if_null(CD.version).alias("__version"))

    @cached_property
    def standing_complaints(self) -> DataFrame:
        """Named versions of complaints that folders hold, without those older than the
        final row; ``one`` marks those that have no other version to compete with."""
        newer = (F.col("cmp_id") == F.col("__key")) & (F.col("__version") > epoch_if_null("sys_upd_date"))
        rows = self.complaint_rows.join(self.final_versions, newer, "left_anti")
        replaced = self.replaced_complaints.join(self.final_versions, newer, "left_anti")
        landed = self.replaced_complaints.select("cmp_id", F.lit(True).alias("__landed"))
        rows = rows.join(landed, on="cmp_id", how="left").withColumn("one", F.col("alone") & F.col("__landed").isNull())
        return self._named(rows.drop("alone", "__landed").unionByName(replaced.withColumn("one", F.lit(False))))

    def _delivered_changes(self) -> DataFrame:
        """The final rows of complaints that folders hold, where they change.

        Most complaints have one version only, and are shuffled whole for their name alone."""
        named = self.standing_complaints
        one = self._rebuilt(named.where("one")).withColumn(CD.version, epoch_if_null(CD.version))
        several = best_candidates(self._rebuilt(named.where("NOT one")), CD.names, CD.key, CD.version)
        return one.select(*CD.names).unionByName(several)

    @staticmethod
    def _rebuilt(df: DataFrame) -> DataFrame:
        """Complaints with their subscriber's name as detail rows, with ``batch_date``."""
        return df.select(
            F.col("sid").alias("subscriberid"),
            "subscribername",
            F.col("cmp_id").alias("complaintid"),
            F.col("regarding").alias("complaintreg"),
            F.col("descr").alias("description"),
            F.col("sys_cre_date").alias("com_cre_date"),
            F.col("sys_upd_date").alias("com_upd_date"),
            "status",
            "batch_date",
        )

    @cached_property
    def complaint_rows(self) -> DataFrame:
        """One valid row per complaint and folder, with ``until``, the next folder that
        holds the complaint (NULL: none does), and whether it is ``alone``, in no other."""
        rows = folder_rows(self.feeds["complaint_delta"], schemas.COMPLAINT_FEED)
        path = Window.partitionBy("cmp_id").orderBy("batch_date")
        rows = rows.withColumn("until", F.lead("batch_date").over(path)).withColumn("__last", F.lag("batch_date").over(path))
        return rows.withColumn("alone", F.col("until").isNull() & F.col("__last").isNull()).drop("__last")

    @cached_property
    def names(self) -> DataFrame:
        """``(sid, name, batch_date)`` of every subscriber and folder that has a row for it.

        The name decides first between rows of one version, so no other column is needed."""
        rows = valid_rows(self.feeds["subscriber_delta"], schemas.SUBSCRIBER_FEED)
        best = rows.groupBy("sid", "batch_date").agg(F.max(F.struct("sys_upd_date", "name")).alias("__w"))
        return best.select("sid", F.col("__w.name").alias("name"), "batch_date")

    @cached_property
    def renamed(self) -> DataFrame:
        """``(sid, name, batch_date)`` of the folders in which a subscriber was new to
        landing or changed name: no other change of one reaches complaint details."""
        rows = self.names
        before = self.state.near("subscriber", rows, "sid", self.small["subscriber_delta"])
        before = before.select("sid", "name", F.lit(None).cast("date").alias("batch_date"))
        path = Window.partitionBy("sid").orderBy(F.col("batch_date").asc_nulls_first())
        names = rows.unionByName(before).withColumn("__last", F.lag(F.struct("name")).over(path))
        new = F.col("__last").isNull() | ~F.col("__last.name").eqNullSafe(F.col("name"))
        return names.where(F.col("batch_date").isNotNull() & new).drop("__last")

    def final_complaint_changes(self) -> DataFrame:
        """Only the final complaint rows the folders change or add.

        Most of them are old complaints with a new name.  Those whose final row is
        newer are found by key and version, so that whole rows need no shuffle for it."""
        key, version, newer = CD.key, CD.version, self.newer_complaints
        delivered = self._delivered_changes()
        renamed = self.renamed_complaints.withColumn(version, epoch_if_null(version)).select(*delivered.columns)
        apart, near = split_by_keys(renamed, newer, key)
        return delivered.unionByName(apart).unionByName(near.join(newer, key, "left_anti").select(*delivered.columns))

    def final_complaint_details(self) -> DataFrame:
        return merge_newest(self.state.final_complaint, self.complaint_candidates, CD.key, CD.version)


def initial_state(sources: dict[str, DataFrame], refused: set[str] = frozenset()) -> WarehouseState:
    """The state right after the initial build, as a lazy plan.

    Landing holds each source table without its over-long rows (a table in
    ``refused``, one with bad keys, lands nothing); the final detail tables
    are the details over landing with NULL versions stored as the epoch.
    """
    from ..functions import any_over_length

    def landed(name: str) -> DataFrame:
        spec = schemas.SOURCES[name]
        df = sources[name].select(*spec.names)
        if name in refused:
            return df.limit(0)
        return df.where(~any_over_length(spec.lengths))

    t = {n: landed(n) for n in schemas.SOURCES}
    sd = details.subscriber_details(
        t["subscriber"], t["address"], t["city"], t["country"], t["plan_prepaid"], t["plan_postpaid"]
    ).withColumn(SD.version, epoch_if_null(SD.version))
    cd = details.complaint_details(t["complaint"], t["subscriber"]).withColumn(CD.version, epoch_if_null(CD.version))
    return WarehouseState(final_subscriber=sd, final_complaint=cd, **t)


def landed_sql(name: str) -> str:
    from .feeds import sql_fits

    return f"(SELECT * FROM {name} WHERE {sql_fits(schemas.SOURCES[name])})"


def details_sql(subscribers: str, addresses: str, extra: str = "") -> str:
    """Subscriber details over the given subscriber and address relations."""
    return f"""
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber,
       s.email AS emailid, a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, s.sys_upd_date AS update_date, s.active_flag,
       pr.plan_desc AS prepaid_desc, pr.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount{extra}
FROM {subscribers} s
LEFT JOIN {addresses} a ON s.add_id = a.add_id
LEFT JOIN {landed_sql("city")} ct ON a.ct_id = ct.ct_id
LEFT JOIN {landed_sql("country")} cn ON ct.cn_id = cn.cn_id
LEFT JOIN {landed_sql("plan_prepaid")} pr ON s.prepaid_plan_id = pr.plan_id
LEFT JOIN {landed_sql("plan_postpaid")} po ON s.postpaid_plan_id = po.plan_id
"""


_EPOCH_SQL = "TIMESTAMP '1970-01-01 00:00:00'"
_SD_COLS = ", ".join(SD.names)

# Reference SQL (DuckDB): the final subscriber details of the initial build.
INITIAL_FINAL_SUBSCRIBER_SQL = f"""
SELECT * REPLACE (coalesce(update_date, {_EPOCH_SQL}) AS update_date)
FROM ({details_sql(landed_sql("subscriber"), landed_sql("address"))})
"""


def _daily_run_sql() -> str:
    from .feeds import sql_fits

    sub_v = f"(SELECT * FROM subscriber_delta WHERE sid IS NOT NULL AND {sql_fits(schemas.SUBSCRIBER_FEED)})"
    addr_f = f"""(SELECT batch_date, add_id, min(street) AS street, min(ct_id) AS ct_id FROM address_delta
        WHERE add_id IS NOT NULL AND {sql_fits(schemas.ADDRESS_FEED)}
        GROUP BY batch_date, add_id HAVING count(DISTINCT (street, ct_id)) = 1)"""
    enriched_sub = f"""(SELECT s.*, CASE WHEN af.add_id IS NOT NULL THEN af.street ELSE la.street END AS __street,
            CASE WHEN af.add_id IS NOT NULL THEN af.ct_id ELSE la.ct_id END AS __ct
        FROM {sub_v} s
        ASOF LEFT JOIN {addr_f} af ON s.add_id = af.add_id AND s.batch_date >= af.batch_date
        LEFT JOIN {landed_sql("address")} la ON s.add_id = la.add_id)"""
    cand = f"""
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber,
       s.email AS emailid, s.__street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, coalesce(s.sys_upd_date, {_EPOCH_SQL}) AS update_date, s.active_flag,
       pr.plan_desc AS prepaid_desc, pr.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount, s.batch_date
FROM {enriched_sub} s
LEFT JOIN {landed_sql("city")} ct ON s.__ct = ct.ct_id
LEFT JOIN {landed_sql("country")} cn ON ct.cn_id = cn.cn_id
LEFT JOIN {landed_sql("plan_prepaid")} pr ON s.prepaid_plan_id = pr.plan_id
LEFT JOIN {landed_sql("plan_postpaid")} po ON s.postpaid_plan_id = po.plan_id
"""
    others = [c for c in SD.names if c not in (SD.key, SD.version)]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    return f"""
WITH allr AS (
  SELECT *, CAST(NULL AS DATE) AS batch_date FROM ({INITIAL_FINAL_SUBSCRIBER_SQL})
  UNION ALL
  {cand}
)
SELECT {_SD_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriberid
         ORDER BY update_date DESC, batch_date DESC NULLS LAST, {order}) AS rn
  FROM allr
) WHERE rn = 1
"""


# Reference SQL (DuckDB): final subscriber details after every folder, in the
# closed form described above (as-of addresses, newest row per key).
DAILY_DELTA_RUN_SQL = _daily_run_sql()
