"""Profiles of delivered text files that nobody has declared a schema for.

Each value is looked at once: equal values of a column are counted together
first, so a value that fills most of a feed is one row per task from then on.
Whether all values of a column look like numbers or times is a minimum over
such rows, which Spark combines from partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A date with a time of day, and up to six digits of a second.
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"


def is_bigint(text: Column) -> Column:
    """Whether a text is a whole number of 64 bits: digits and an optional sign."""
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def is_timestamp(text: Column) -> Column:
    """Whether a text is a date with a time of day that exists."""
    return text.rlike(_TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull()


def profile_text(df: DataFrame, feed: str) -> DataFrame:
    """One row per column of ``df``, all of whose columns are text: the type that
    its values suggest, and how many rows, NULLs and different values it has.

    A column is ``BIGINT`` or ``TIMESTAMP_NTZ`` if every value is one, else (or
    without values) ``STRING``.  An empty string is a value.  A table without
    rows still gives a row per column."""
    columns = df.sparkSession.createDataFrame([(feed, c) for c in df.columns], "feed string, column_name string")
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in df.columns)))
    value = F.col("value")
    counted = df.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(value.isNotNull(), is_bigint(value))).alias("whole"),
        F.min(F.when(value.isNotNull(), is_timestamp(value))).alias("time"),
    )
    kind = F.when(F.col("whole"), "BIGINT").when(F.col("time"), "TIMESTAMP_NTZ").otherwise("STRING")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return columns.join(per_column, "column_name", "left").select("feed", "column_name", kind.alias("inferred_type"), *counts)
