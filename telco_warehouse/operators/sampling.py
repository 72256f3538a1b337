"""Exact stratified sampling without gathering a stratum in one task.

Every row gets a pseudo-random number ``u`` in [0, 1) from a seeded hash of
the row, so recomputing a lost partition gives the same numbers.  A stratum
of ``n`` rows keeps its ``k`` rows with the smallest ``u``, which is a uniform
sample of exactly ``k`` distinct rows.

To find the k-th smallest ``u`` without sorting a whole stratum in one task,
``u`` is cut into ``2**20`` fine buckets.  Rows are counted per (stratum,
bucket) with a partial aggregation; a running sum over a stratum's non-empty
buckets (at most ``2**20`` of them, however large the stratum) finds the
bucket where the count crosses ``k``.  All rows below that bucket are kept,
and only that one small bucket is ranked to take the remaining rows.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import BROADCAST_MAX_ROWS, is_bounded

BUCKETS = 1 << 20
_U_BITS = 52


def uniform_hash(cols: list[Column], seed: int) -> Column:
    """A pseudo-random double in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 64 - _U_BITS).cast("double") / F.lit(float(1 << _U_BITS))


def stratified_sample(
    df: DataFrame,
    stratum: str,
    size: Column,
    seed: int | None = None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Exactly ``size`` distinct rows per stratum (NULL is a stratum), each
    row equally likely.  ``size`` is an expression of ``n``, the stratum's
    row count, e.g. ``greatest(lit(1), round(col("n") / 100))``."""
    seed = random.SystemRandom().randrange(1 << 62) if seed is None else seed
    cols = df.columns
    u = df.withColumn("__u", uniform_hash([F.col(c) for c in cols], seed)).withColumn(
        "__b", F.floor(F.col("__u") * F.lit(BUCKETS)).cast("int")
    )
    per_bucket = u.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w_all = Window.partitionBy(stratum)
    w_run = Window.partitionBy(stratum).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    sized = (
        per_bucket.withColumn("n", F.sum("__c").over(w_all))
        .withColumn("__k", size.cast("long"))
        .withColumn("__cum", F.sum("__c").over(w_run))
    )
    crossing = sized.where((F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__c") < F.col("__k"))).select(
        F.col(stratum).alias("__s"), F.col("__b").alias("__cut"), (F.col("__k") - (F.col("__cum") - F.col("__c"))).alias("__need")
    )
    if is_bounded(crossing, BROADCAST_MAX_ROWS):
        crossing = F.broadcast(crossing)
    j = u.join(crossing, u[stratum].eqNullSafe(crossing["__s"]), "inner").where(F.col("__b") <= F.col("__cut"))
    below = j.where(F.col("__b") < F.col("__cut"))
    order = [F.col("__u")] + [F.col(c).asc_nulls_first() for c in (tiebreak or cols)]
    at_cut = (
        j.where(F.col("__b") == F.col("__cut"))
        .withColumn("__r", F.row_number().over(Window.partitionBy(stratum).orderBy(*order)))
        .where(F.col("__r") <= F.col("__need"))
    )
    return below.select(*cols).unionByName(at_cut.select(*cols))
