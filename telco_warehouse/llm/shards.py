"""Deal groups of rows into shards of nearly equal bytes.

Rows of one group (copies of a text, say) must stay together, so shards can
only be balanced by choosing well.  The method is Karmarkar and Karp's
differencing for many parts: every group starts as a partial partition with
one filled part; the two partial partitions with the largest spread are
combined, the fullest parts of one on the emptiest of the other, until one is
left.

It runs in levels, so that no task sees all groups: groups are dealt at random
into bins of bounded size, every bin is differenced by itself, and the bins'
nearly level results are the partial partitions of the next level.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import queue_positions, unused_name

#: Partial partitions that one task combines.
BIN = 20_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of part sizes) into one.

    Returns ``place``, where part ``j`` of row ``i`` goes to part
    ``place[i, j]`` of the result, and the sizes of the result's parts.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]  # the largest spread first
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        turn = np.argsort(-both, kind="stable")
        both = both[turn]
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sums)))
        sums.append(both)
        sums[a] = sums[b] = None
        joined.append((a, b, turn))
    # Back from the result to the rows: which final part each sorted part became.
    final: list = [None] * len(sums)
    final[-1] = np.arange(k)
    for at in range(len(joined) - 1, -1, -1):
        a, b, turn = joined[at]
        where = np.empty(k, np.int64)
        where[turn] = final[n + at]
        final[a], final[b], final[n + at] = where, where[::-1], None
    place = np.empty((n, k), np.int64)
    np.put_along_axis(place, order, np.array(final[:n]), axis=1)
    return place, sums[-1]


def balanced_groups(groups: DataFrame, shards: int, bin_size: int = BIN) -> DataFrame:
    """``(key, shard)`` for ``groups`` of different ``key`` (text) and ``size``."""
    columns = [f"p{i}" for i in range(shards)]
    level = groups.select("key", F.col("size").alias("p0"), *(F.lit(0).cast("long").alias(c) for c in columns[1:]))
    count, placed = groups.count(), []
    while True:
        bins = math.ceil(count / bin_size)

        def combine(frame: pd.DataFrame) -> pd.DataFrame:
            place, sums = difference(frame[columns].to_numpy(np.int64))
            # One row for each partial partition, and one with the result's sizes and no key.
            return pd.DataFrame({"key": [*frame["key"], None], "bin": frame["bin"].iloc[0], "parts": [*place, sums]})

        binned = level.withColumn("bin", F.pmod(F.xxhash64("key"), F.lit(max(1, bins))).cast("string"))
        done = stored(binned.groupBy("bin").applyInPandas(combine, "key string, bin string, parts array<long>"), "partitions")
        placed.append(done.where("key is not null").select("key", "bin", F.col("parts").alias("to")))
        if bins <= 1:
            break
        level, count = done.where("key is null").select(F.col("bin").alias("key"), *(F.col("parts")[i].alias(c) for i, c in enumerate(columns))), bins
    # A group fills part 0 of its own partial partition; follow it up the levels.
    at = placed[0].select("key", "bin", F.col("to")[0].alias("shard"))
    for upper in placed[1:]:
        up = upper.select(F.col("key").alias("bin"), F.col("bin").alias("next"), "to")
        at = at.join(up, "bin").select("key", F.col("next").alias("bin"), F.col("to")[F.col("shard")].alias("shard"))
    return stored(at.select("key", F.col("shard").cast("int").alias("shard")), "group-shards")


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int = 24, bin_size: int = BIN) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, a gapless number from 0
    within the shard.

    Rows of equal ``group`` share a shard, rows with a NULL group too; ``size``
    is a number of bytes, NULL for none.  A group may hold any share of the
    rows: only its total is balanced.  Columns of the two names are replaced.
    """
    rows = rows.drop("shard", "slot")
    key, one = unused_name(rows, "_key"), unused_name(rows, "_one")
    # Prefixed, so that a NULL group is not some other group's text.
    keyed = rows.withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    groups = stored(keyed.groupBy(F.col(key).alias("key")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("size")), "groups")
    to = balanced_groups(groups, shards, bin_size).withColumnRenamed("key", key)
    out = keyed.join(to, key).select(*rows.columns, "shard", F.lit(1).cast("long").alias(one))
    return queue_positions(out, "shard", one, "slot", "sharded").drop(one)
