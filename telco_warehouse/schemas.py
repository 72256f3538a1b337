"""Declared shapes of every table the warehouse reads or writes.

Each source table has a one-column primary key, a declared Spark type per
column and, for text columns, a declared maximum length in characters.
Change feeds carry their base table's columns plus the ``batch_date`` of the
daily folder a row arrived in.  The detail tables are the enriched outputs
that the final, compacted tables keep one version of per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
BIGINT = T.LongType()
TS = T.TimestampNTZType()
DATE = T.DateType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in order, its key and (if any) its version column."""

    name: str
    columns: tuple[Column, ...]
    key: str
    version: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def feed(self) -> "TableSpec":
        """The spec of this table's daily change feed."""
        return TableSpec(
            self.name + "_delta",
            self.columns + (Column("batch_date", DATE),),
            self.key,
            self.version,
        )


def _c(name: str, dtype: T.DataType, max_length: int | None = None) -> Column:
    return Column(name, dtype, max_length)


# Declared text lengths of the operational source database, in characters.
ID_LENGTH = 10
PLAN_REF_LENGTH = 20
FLAG_LENGTH = 1
TEXT_LENGTH = 45

COUNTRY = TableSpec("country", (_c("cn_id", STRING, 10), _c("cn_name", STRING, 45)), "cn_id")
CITY = TableSpec(
    "city",
    (_c("ct_id", STRING, 10), _c("ct_name", STRING, 45), _c("cn_id", STRING, 10)),
    "ct_id",
)
PLAN_PREPAID = TableSpec(
    "plan_prepaid",
    (_c("plan_id", STRING, 10), _c("plan_desc", STRING, 45), _c("amount", BIGINT)),
    "plan_id",
)
PLAN_POSTPAID = TableSpec(
    "plan_postpaid",
    (_c("plan_id", STRING, 10), _c("plan_desc", STRING, 45), _c("amount", BIGINT)),
    "plan_id",
)
ADDRESS = TableSpec(
    "address",
    (_c("add_id", STRING, 10), _c("street", STRING, 45), _c("ct_id", STRING, 10)),
    "add_id",
)
SUBSCRIBER = TableSpec(
    "subscriber",
    (
        _c("sid", BIGINT),
        _c("name", STRING, 45),
        _c("mob", BIGINT),
        _c("email", STRING, 45),
        _c("add_id", STRING, 10),
        _c("sys_cre_date", TS),
        _c("sys_upd_date", TS),
        _c("active_flag", STRING, 1),
        _c("prepaid_plan_id", STRING, 20),
        _c("postpaid_plan_id", STRING, 20),
    ),
    "sid",
    "sys_upd_date",
)
STAFF = TableSpec(
    "staff",
    (
        _c("staff_id", BIGINT),
        _c("name", STRING, 45),
        _c("mob", BIGINT),
        _c("email", STRING, 45),
        _c("sys_cre_date", TS),
        _c("sys_upd_date", TS),
        _c("active_flag", STRING, 1),
        _c("add_id", STRING, 10),
        _c("prepaid_plan_id", STRING, 20),
        _c("postpaid_plan_id", STRING, 20),
    ),
    "staff_id",
    "sys_upd_date",
)
COMPLAINT = TableSpec(
    "complaint",
    (
        _c("cmp_id", BIGINT),
        _c("sid", BIGINT),
        _c("regarding", STRING, 45),
        _c("descr", STRING, 45),
        _c("status", STRING, 45),
        _c("staff_id", BIGINT),
        _c("sys_cre_date", TS),
        _c("sys_upd_date", TS),
    ),
    "cmp_id",
    "sys_upd_date",
)

LOOKUPS = (COUNTRY, CITY, PLAN_PREPAID, PLAN_POSTPAID)
HISTORY = (SUBSCRIBER, ADDRESS, STAFF, COMPLAINT)
SOURCES = {s.name: s for s in LOOKUPS + HISTORY}
# The row-count audit lists the source tables in this order.
AUDIT_ORDER = ("country", "city", "address", "staff", "complaint", "subscriber", "plan_prepaid", "plan_postpaid")

SUBSCRIBER_FEED = SUBSCRIBER.feed()
ADDRESS_FEED = ADDRESS.feed()
COMPLAINT_FEED = COMPLAINT.feed()
STAFF_FEED = STAFF.feed()
FEEDS = {s.name: s for s in (SUBSCRIBER_FEED, ADDRESS_FEED, COMPLAINT_FEED, STAFF_FEED)}

SUBSCRIBER_DETAILS = TableSpec(
    "subscriber_details",
    (
        _c("subscriberid", BIGINT),
        _c("subscribername", STRING),
        _c("contactnumber", BIGINT),
        _c("emailid", STRING),
        _c("address", STRING),
        _c("city", STRING),
        _c("country", STRING),
        _c("create_date", TS),
        _c("update_date", TS),
        _c("active_flag", STRING),
        _c("prepaid_desc", STRING),
        _c("pre_amount", BIGINT),
        _c("postpaid_desc", STRING),
        _c("pos_amount", BIGINT),
    ),
    "subscriberid",
    "update_date",
)
COMPLAINT_DETAILS = TableSpec(
    "complaint_details",
    (
        _c("subscriberid", BIGINT),
        _c("subscribername", STRING),
        _c("complaintid", BIGINT),
        _c("complaintreg", STRING),
        _c("description", STRING),
        _c("com_cre_date", TS),
        _c("com_upd_date", TS),
        _c("status", STRING),
    ),
    "complaintid",
    "com_upd_date",
)
REVENUE_REPORT = T.StructType(
    [
        T.StructField("country", STRING),
        T.StructField("total_subscriber", BIGINT),
        T.StructField("total_revenue", BIGINT),
    ]
)
# Header of the exported revenue file, as downstream consumers expect it.
REPORT_HEADER = ("Country", "Total_Subscriber", "total_revenue")
