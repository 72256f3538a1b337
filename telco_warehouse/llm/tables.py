"""Intermediate tables and positions in queues, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.storage import stored

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A step over Arrow batches, as ``mapInArrow`` takes it.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: The six ASCII white-space characters, x20 and x09 to x0D.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def text_key(text: Column) -> Column:
    """A 128-bit key that equal texts share; NULL counts as the empty text."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def queue_positions(df: DataFrame, key: str, weight: str, position: str, label: str, first: tuple[Step, T.StructType] | None = None) -> DataFrame:
    """``df`` with ``position``: the summed ``weight`` of all rows before this
    one in the queue of its ``key`` (NULL keys form one queue).

    Each task numbers its own rows as they stream by; the result is stored,
    which fixes the order, and the tasks' totals per key (one row per task and
    key) then shift every task's numbers.  No queue is ever gathered in one
    place, so a key may hold any share of the rows.

    ``first`` is a step that makes the rows from ``df``, with the schema it
    gives.  It runs in the same Python worker as the numbering, so a step that
    holds much memory does not get a second worker beside it.
    """
    make, made = first or (iter, df.schema)
    columns = made.names
    task, before = unused_name(df, "_task"), unused_name(df, "_before")
    schema = T.StructType([*made.fields, T.StructField(task, T.IntegerType()), T.StructField(before, T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict = {}
        me = TaskContext.get().partitionId()
        for batch in make(batches):
            if not batch.num_rows:
                continue
            keys = batch.column(key).dictionary_encode(null_encoding="encode")
            weights = np.asarray(batch.column(weight), dtype=np.int64)
            code = np.asarray(keys.indices)
            order = np.argsort(code, kind="stable")
            ends = np.cumsum(weights[order])
            first = np.flatnonzero(np.diff(code[order], prepend=-1))
            last = np.append(first[1:], len(order)) - 1
            names = [keys.dictionary[int(c)].as_py() for c in code[order[first]]]
            base = np.array([done.get(n, 0) for n in names]) - (ends - weights[order])[first]
            at = np.empty(len(order), np.int64)
            at[order] = ends - weights[order] + np.repeat(base, last - first + 1)
            done.update(zip(names, (ends[last] + base).tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(order), me, np.int32)), pa.array(at)], names=schema.names
            )

    rows = stored(df.mapInArrow(number, schema), label)
    totals = rows.groupBy(F.col(task).alias("t"), F.col(key).alias("k")).agg(F.sum(weight).alias("n"))
    earlier = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    shift = stored(totals.select("t", "k", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift")), f"{label}-shift")
    joined = rows.join(shift, (rows[task] == shift["t"]) & rows[key].eqNullSafe(shift["k"]))
    return joined.select(*(rows[c] for c in columns if c != position), (rows[before] + shift["shift"]).alias(position))
