"""Intermediate results written once to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..warehouse import shared_dir

#: Removes the shuffle files of a query as soon as it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this process wrote and has not removed.
_written: list[str] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Work above it is never repeated, a lost executor loses nothing, and Spark
    knows the size of what it reads: later joins broadcast it only if it is
    under the session's threshold, and can otherwise split its hot keys, since
    no aggregation stands between the join and its shuffle.
    """
    path = f"{shared_dir(df.sparkSession)}/stored/{label}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    _written.append(path)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(CLEAN_UP) if before is None else conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> int:
    """Remove all folders that ``stored`` wrote in this process; returns how many.

    Call it once the results built on them are written or read: DataFrames from
    before can't be computed again afterwards.
    """
    removed = 0
    while _written:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        removed += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return removed
