"""Drop lines that many documents share: cookie notices, menus, licence texts.

Lines are exploded and hashed, the distinct documents of each hash are
counted, and every document is put together again from the positions that
stay.  Documents themselves never leave the scan for the counting: only hashes
are shuffled, summed on the map side first, so a line found in every document
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import ASCII_SPACE, ascii_lower, text_key, unused_name


def line_keys(text: Column, min_chars: int) -> Column:
    """Per line, a 128-bit hash of the line lower-cased (A-Z) and without edge
    white space; NULL for a line that is then shorter than ``min_chars``."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(ASCII_SPACE))
        return F.when(F.char_length(bare) >= min_chars, F.md5(bare.cast("binary")))

    return F.transform(F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1), key)


def drop_common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Every row is a document of its own, also when ids or whole rows repeat.  A
    NULL text is one empty line and comes back as the empty text.  Blank lines
    stay.  Adds ``n_lines`` (before) and ``n_dropped``, in place of columns of
    the same names.
    """
    min_chars = max(1, min_chars)
    seen = docs.select(F.explode(F.array_distinct(line_keys(F.col(text), min_chars))).alias("line"))
    common = stored(
        seen.where(F.col("line").isNotNull()).groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("line"),
        "common-lines",
    )
    placed = docs.select(text_key(F.col(text)).alias("doc"), F.posexplode(line_keys(F.col(text), min_chars)).alias("at", "line"))
    # One row per different text: copies of a document share their positions.
    cuts = stored(placed.join(common, "line").groupBy("doc").agg(F.collect_set("at").alias("cut")), "line-cuts")

    key, cut, lines = (unused_name(docs, n) for n in ("_doc", "_cut", "_lines"))
    out = docs.withColumn(key, text_key(F.col(text))).join(cuts.select(F.col("doc").alias(key), F.col("cut").alias(cut)), key, "left")
    out = out.withColumn(lines, F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(F.col(cut), F.array().cast("array<int>")))
    kept = F.transform(stay, lambda i: F.col(lines)[i])
    return out.select(
        *(F.array_join(kept, "\n").alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(cut), F.lit(0)).cast("long").alias("n_dropped"),
    )
