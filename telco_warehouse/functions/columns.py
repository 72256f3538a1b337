"""Column expressions shared by the jobs and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value a missing version time is stored as before versions are compared:
# midnight of 1970-01-01, without a time zone.
EPOCH = _dt.datetime(1970, 1, 1, 0, 0, 0)

# The only activity flag that counts a subscriber as active (exact text).
ACTIVE_FLAG = "A"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone ever shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_literal() -> Column:
    return ntz_literal(EPOCH)


def epoch_if_null(c: str | Column) -> Column:
    """A version time, with NULL replaced by the epoch (and then stored so)."""
    return F.coalesce(col(c), epoch_literal())


def is_active(flag: str | Column = "active_flag") -> Column:
    """True only for the exact flag 'A'; 'a', ' A', 'I' and NULL are not active.

    A plain equality (NULL for a NULL flag), so that as a filter it is pushed
    into the Parquet scan; use :func:`active_or_false` where NULL must read
    as false, as under a negation.
    """
    return col(flag) == F.lit(ACTIVE_FLAG)


def active_or_false(flag: str | Column = "active_flag") -> Column:
    """Like :func:`is_active`, but false (never NULL) for a NULL flag."""
    return F.coalesce(col(flag) == F.lit(ACTIVE_FLAG), F.lit(False))


def earning_amount(pre: str | Column = "pre_amount", pos: str | Column = "pos_amount") -> Column:
    """Monthly revenue of one subscriber: the prepaid amount if known, else the
    postpaid amount, else 0.  The two amounts are never added."""
    return F.coalesce(col(pre), col(pos), F.lit(0).cast("bigint"))


def plan_type(pre: str | Column = "pre_amount", pos: str | Column = "pos_amount") -> Column:
    """Which plan a subscriber earns from: 'prepaid', 'postpaid' or 'none'."""
    return (
        F.when(col(pre).isNotNull(), F.lit("prepaid"))
        .when(col(pos).isNotNull(), F.lit("postpaid"))
        .otherwise(F.lit("none"))
    )


def earning_plan_desc(
    pre: str | Column = "pre_amount",
    pos: str | Column = "pos_amount",
    pre_desc: str | Column = "prepaid_desc",
    pos_desc: str | Column = "postpaid_desc",
) -> Column:
    return F.when(col(pre).isNotNull(), col(pre_desc)).when(col(pos).isNotNull(), col(pos_desc))


def normalized(c: str | Column) -> Column:
    """Text with edge spaces trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def category(regarding: str | Column = "regarding") -> Column:
    """A complaint's category: its topic trimmed and lower-cased."""
    return normalized(regarding)


def status_is(value: str, status: str | Column = "status") -> Column:
    """Status comparison that ignores case and edge spaces; NULL matches nothing."""
    return F.coalesce(normalized(status) == F.lit(value.lower()), F.lit(False))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def text_length(c: str | Column) -> Column:
    """Length in characters (Unicode code points), edge spaces counted."""
    return F.char_length(col(c))


def over_length(c: str, max_length: int) -> Column:
    """True when a value is longer than its declared length; NULL never is."""
    return F.coalesce(text_length(c) > F.lit(max_length), F.lit(False))


def any_over_length(lengths: Mapping[str, int]) -> Column:
    """True when any of the columns holds a value over its declared length."""
    checks = [over_length(c, n) for c, n in lengths.items()]
    if not checks:
        return F.lit(False)
    out = checks[0]
    for chk in checks[1:]:
        out = out | chk
    return out


def dash_joined(*cols: str | Column) -> Column:
    """Parts joined with '-', NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(col(c))
    return F.concat(*parts)


def key_text(c: str | Column) -> Column:
    """A key value as text: integers in plain decimal digits, text as stored."""
    return col(c).cast("string")


def rows_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """NULL-safe equality of two column lists."""
    out = F.lit(True)
    for a, b in zip(left, right, strict=True):
        out = out & a.eqNullSafe(b)
    return out
