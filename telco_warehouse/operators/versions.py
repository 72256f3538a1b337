"""Version logic: newest row per key, keyed upserts and compaction.

Two merge rules live here and are deliberately separate:

* ``keyed_upsert`` - the incoming row always replaces the current one,
  whatever its age (landing tables follow the source system).
* ``compact`` - the newest version wins; on equal version time a staged row
  beats the final row (final tables keep the latest state).

``latest_per_key`` keeps the top row of each key with ``row_number() == 1``.
Spark plans that as a partial window-group limit before the shuffle, so every
map task forwards at most one row per key: a hot key (one key holding a
third of all rows) is reduced on the map side and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_if_null
from .joins import BROADCAST_MAX_ROWS, is_bounded, split_by_keys

_RN = "__rn"
_STAGE = "__stage"


def greatest_first(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Tie-break order: the other columns in schema order, descending, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in exclude]


def least_first(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """The other columns in schema order, ascending, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude]


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``, whole.  NULL keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def newest_version_order(df: DataFrame, key: str, version: str, after: Sequence[str] = ()) -> list[Column]:
    """Latest version first (NULL lowest), then ``after`` columns descending,
    then every other column descending with NULLs last."""
    skip = {key, version, *after}
    return (
        [F.col(version).desc_nulls_last()]
        + [F.col(c).desc_nulls_last() for c in after]
        + greatest_first(df, exclude=tuple(skip))
    )


def keyed_upsert(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    max_broadcast_keys: int = BROADCAST_MAX_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """Insert new keys, replace matching ones, keep the rest.

    ``incoming`` must hold one row per key.  When the incoming keys are few
    they are broadcast, so the large current table is filtered on the map
    side and never shuffles; otherwise only rows that may match them do.
    ``small`` passes in a size proof the caller
    already has (for example a count of the raw feed, an upper bound of the
    keys); without one the keys are counted.
    """
    incoming = incoming.select(*current.columns)
    keys = incoming.select(key)
    if small is None:
        small = is_bounded(keys, max_broadcast_keys)
    if small:
        kept = current.join(F.broadcast(keys), on=key, how="left_anti").select(*current.columns)
        return kept.unionByName(incoming)
    apart, near = split_by_keys(current, keys, key)
    kept = apart.unionByName(near.join(keys, on=key, how="left_anti").select(*current.columns))
    return kept.unionByName(incoming)


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of ``after`` whose key is new or whose values differ from the row
    of that key in ``before``: upserting them into ``before`` gives ``after``.

    NULL equals NULL, and text must be the same to the last space.  Keys that are
    gone leave no row.  Both tables are shuffled once, by key, and a key need not
    be unique in ``before``."""
    old = before.select(*(F.col(c).alias("__old_" + c) for c in after.columns))
    same = F.col(key).eqNullSafe(F.col("__old_" + key))
    for c in after.columns:
        if c != key:
            same = same & F.col(c).eqNullSafe(F.col("__old_" + c))
    return after.join(old, same, "left_anti")


def superseding_rows(final: DataFrame, rebuilt: DataFrame, key: str, version: str) -> DataFrame:
    """The rebuilt rows that change ``final``: those that differ from their key's final
    row and are not older, and those of new keys.  Versions are not NULL.

    Of the final rows only keys, versions and 128-bit fingerprints are shuffled."""

    def marks() -> list[Column]:
        # Hashes skip NULLs, so which values are NULL is hashed too.
        nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in rebuilt.columns))
        return [F.xxhash64(F.lit(seed), *(F.col(c) for c in rebuilt.columns), nulls) for seed in (1, 2)]

    one, two = marks()
    old = final.select(
        F.col(key).alias("__key"), F.col(version).alias("__version"), one.alias("__old_1"), two.alias("__old_2")
    )
    new = rebuilt.withColumns(dict(zip(("__new_1", "__new_2"), marks(), strict=True)))
    same = (F.col("__new_1") == F.col("__old_1")) & (F.col("__new_2") == F.col("__old_2"))
    stays = F.col(key).eqNullSafe(F.col("__key")) & ((F.col("__version") > F.col(version)) | same)
    return new.join(old, stays, "left_anti").select(*rebuilt.columns)


def compact(
    final: DataFrame,
    staging: DataFrame,
    key: str,
    version: str,
    *,
    final_unique: bool = True,
    final_empty: bool = False,
    staging_unique: bool = False,
    max_broadcast_keys: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Merge staged versions into a final table, keeping the newest per key.

    NULL versions are stored as the epoch.  The newest version wins; on equal
    versions a staged row beats the final row, then the row greatest in the
    other columns (schema order, descending, NULLs last) wins.  NULL keys
    form one group.

    When the final table is already unique per key and the staged keys are
    few (checked), only final rows whose key was staged take part in the
    window; the rest pass straight through a broadcast anti-join, so the big
    final table is read once and never shuffled.  ``final_empty`` (a first
    build) skips straight to the newest staged row per key, and with
    ``staging_unique`` to the staged rows themselves.
    """
    cols = final.columns
    f = final.withColumn(version, epoch_if_null(version))
    s = staging.select(*cols).withColumn(version, epoch_if_null(version))
    order = [F.col(version).desc(), F.col(_STAGE).desc()] + greatest_first(f, exclude=(key, version))

    if final_empty and staging_unique:
        return s
    if final_empty:
        return latest_per_key(s.withColumn(_STAGE, F.lit(1)), key, order).drop(_STAGE)
    # Semi and anti joins never multiply rows, so repeated staged keys need no
    # de-duplication (and no shuffle for one); the size proof counts them all.
    staged_keys = s.select(key)
    if final_unique and is_bounded(staged_keys, max_broadcast_keys):
        keys = F.broadcast(staged_keys)
        cond = f[key].eqNullSafe(keys[key])
        untouched = f.join(keys, cond, "left_anti")
        touched = f.join(keys, cond, "left_semi")
        contested = touched.withColumn(_STAGE, F.lit(0)).unionByName(s.withColumn(_STAGE, F.lit(1)))
        merged = latest_per_key(contested, key, order).drop(_STAGE)
        return untouched.unionByName(merged)

    stacked = f.withColumn(_STAGE, F.lit(0)).unionByName(s.withColumn(_STAGE, F.lit(1)))
    return latest_per_key(stacked, key, order).drop(_STAGE)
