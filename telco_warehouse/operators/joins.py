"""Join helpers that broadcast a side only after proving it is small.

Fixed-size lookups (countries, cities, plans) are broadcast so the large side
never shuffles for them.  The proof is a count, for which every task sends one
number.  Past the bound the plain join is used, and
Spark picks a shuffle join (with adaptive execution splitting skewed keys).
Where most rows of the large side have no match, ``split_by_keys`` keeps those
out of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.  Lookup rows are short
# (an id and a name), so this stays far below executor memory.
BROADCAST_MAX_ROWS = 1_000_000

# Keys that are too many to broadcast as rows are broadcast as a bitmap of at
# most 16 MB, stored in rows of as many bits as Spark's bitmap functions use.
KEY_BITS = 1 << 27
BITS_PER_ROW = 1 << 15


def row_counts(frames: list[DataFrame]) -> list[int]:
    """Every frame's number of rows, in one Spark job."""
    if not frames:
        return []
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, df in enumerate(frames)]
    by_index = {r["i"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}
    return [by_index[i] for i in range(len(frames))]


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return row_counts([df])[0] <= max_rows


def broadcast_checked(frames: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """Mark each frame for broadcast if it has at most ``max_rows`` rows."""
    counts = row_counts(frames)
    return [F.broadcast(df) if n <= max_rows else df for df, n in zip(frames, counts, strict=True)]


def restrict_to_keys(big: DataFrame, keys: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``big`` limited to the ``key`` values present in ``keys``, and whether
    that happened.

    When the keys are proven few they are broadcast and the large table is
    filtered on the map side (a broadcast semi-join), so only its matching
    rows ever reach a shuffle; otherwise ``big`` comes back unchanged.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if is_bounded(distinct, max_rows):
        return big.join(F.broadcast(distinct), on=key, how="left_semi").select(*big.columns), True
    return big, False


def split_by_keys(big: DataFrame, keys: DataFrame, key: str, small: bool = False) -> tuple[DataFrame, DataFrame]:
    """``big`` in two parts: rows whose ``key`` is not in ``keys`` for certain, and
    rows that may have a match there and need an exact join.

    Keys proven few (``small``) are broadcast themselves, and the second part then
    holds matches only.

    Every key sets one bit, chosen by its hash, in a bitmap that all tasks get, so
    neither part is shuffled.  A row without a match lands in the second part only
    if another key has set its bit: for one row in 14 with ten million keys.  NULL
    counts as a key.  ``big`` is read twice, so it should be a stored table, or a
    join of some, whose shuffles Spark then uses for both parts."""
    if small:
        few = F.broadcast(keys.select(F.col(key).alias("__few")))
        match = F.col(key).eqNullSafe(F.col("__few"))
        return big.join(few, match, "left_anti"), big.join(few, match, "left_semi")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_BITS))
    set_bits = keys.select(F.col(key).cast(big.schema[key].dataType)).select(slot.alias("__slot"))
    bitmap = F.broadcast(
        set_bits.groupBy(F.shiftright("__slot", BITS_PER_ROW.bit_length() - 1).alias("__row")).agg(
            F.bitmap_construct_agg(F.col("__slot") % BITS_PER_ROW).alias("__bits")
        )
    )
    bit = slot % BITS_PER_ROW
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    found = (F.shiftright(slot, BITS_PER_ROW.bit_length() - 1) == F.col("__row")) & (
        F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
    )
    return big.join(bitmap, found, "left_anti"), big.join(bitmap, found, "left_semi")


def split_unmatched(big: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``big`` whose ``key`` is not in ``keys``, for many keys: those that
    are so for certain, and a few more, among which an anti-join must find the others.

    Most rows that :func:`split_by_keys` leaves in doubt do have a match.  They are
    told apart by their keys alone, so whole rows with a match need no shuffle."""
    apart, near = split_by_keys(big, keys, key)
    alone = near.select(key).join(keys, on=key, how="left_anti")
    return apart, split_by_keys(near, alone, key)[1]


def without_keys(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``big`` whose ``key`` is not in ``keys``, for many keys (see
    :func:`split_unmatched`).  NULL matches nothing."""
    apart, doubtful = split_unmatched(big, keys, key)
    return apart.unionByName(doubtful.join(keys, on=key, how="left_anti").select(*big.columns))


def left_join_many(one: DataFrame, many: DataFrame, key: str) -> DataFrame:
    """``one`` left-joined with ``many`` on ``key``, for a ``many`` that may hold
    most of its rows under one key.

    Adaptive execution splits a hot key only on the preserved side of an outer
    join.  An inner join splits on both, so the rows without a match are added
    by a join of their own, which reads nothing but the keys of ``many``.
    """
    alone = one.join(many.select(key), on=key, how="left_anti")
    return one.join(many, on=key, how="inner").unionByName(alone, allowMissingColumns=True)
