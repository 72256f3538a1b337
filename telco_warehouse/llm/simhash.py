"""Find near-duplicate documents by their SimHash fingerprints.

Every text gets 64 bits; texts with almost the same word sequences differ in
few of them.  To find the fingerprints within a few bits of each other without
comparing all, each is mapped to a point: the number of set bits in each of
its 32 two-bit segments.  Two points are never further apart (by Manhattan
distance) than their fingerprints are in bits, so the search runs in that grid:
if the distance is at most ``d``, then of ``m`` groups of coordinates at least
``m - d`` agree exactly, and each such choice of groups is one grid cell.
Fingerprints that meet in a cell are compared by distance, then bit by bit.

Only different fingerprints are searched, so exact copies cost nothing, and a
cell hands on a tree of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.storage import stored
from .tables import unused_name

SEGMENTS = 32
#: The low bit of every two-bit segment, as a signed 64-bit number.
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that are compared in one go; larger cells are dealt out in blocks of this many.
BLOCK = 4096
#: Bits of a byte, lowest first, for each of its 256 values.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: bytes, words_per_shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text as an unsigned number: a bit is set if it is
    set in over half the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[i:j], seed) for i, j in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)], dtype="<u8"
    )
    # How often each of the 8 bytes takes each value, then how often each bit is set.
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel(), minlength=2048).reshape(8, 256)
    set_bits = (by_byte @ _BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 4, seed: int = 42) -> Column:
    """``text_fingerprint`` of a column, as a signed 64-bit number; NULL counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(t.encode(), words_per_shingle, seed) for t in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return of(F.coalesce(text, F.lit("")))


def _cells(prints: DataFrame, max_bits: int, groups: int) -> DataFrame:
    """``(cell, fp)``: every grid cell that a fingerprint lies in."""
    fp, low = F.col("fp"), F.lit(LOW_BITS)
    high = F.shiftrightunsigned(fp, 1)
    # A segment's count in unary (00, 01, 11), so that distances are differing bits.
    point = (fp.bitwiseOR(high)).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))
    masks = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(SEGMENTS), groups)]
    cells = []
    for n, chosen in enumerate(combinations(masks, groups - max_bits)):
        mask = int(np.uint64(sum(chosen)).astype(np.int64))
        cells.append(F.xxhash64(F.lit(n), F.col("point").bitwiseAND(F.lit(mask))))
    return prints.select("fp", point.alias("point")).select("fp", F.explode(F.array(*cells)).alias("cell"))


def _links(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``(i, root)``: a tree of links for every set of connected
    fingerprints among rows sorted by cell."""
    low = np.uint64(LOW_BITS)
    one = np.uint64(1)
    point = ((fp | fp >> one) & low) | ((fp & fp >> one & low) << one)
    root, at, step = np.arange(len(fp)), np.arange(len(fp)), 0
    while True:
        step += 1
        at = at[: np.searchsorted(at, len(fp) - step)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(point[at] ^ point[at + step]) <= max_bits]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        a, b = root[near], root[near + step]
        while (apart := a != b).any():
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
            a, b = root[near], root[near + step]
    child = np.flatnonzero(root != np.arange(len(fp)))
    return child, root[child]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` over the different values of ``prints.fp``: links that connect
    exactly those fingerprints that chains of at most ``max_bits`` differing
    bits connect."""
    prints = stored(prints.select("fp").where("fp is not null").distinct(), "fingerprints")
    count, groups = prints.count(), max_bits + 2
    # Finer cells for more fingerprints: about 500 chance neighbours at most.
    while groups < SEGMENTS and count * 0.375 ** (SEGMENTS * (groups - max_bits) / groups) > 500:
        groups += 1
    cells = _cells(prints, max_bits, groups)
    # A crowded cell is dealt out in blocks, and each pair of blocks compared by itself.
    crowded = stored(
        cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select("cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")),
        "crowded-cells",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    units = (
        cells.join(crowded, "cell", "left")
        .select("fp", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("fp", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out(unit: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            child, root = _links(unit, fp.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(fp[child]), pa.array(fp[root])], names=["a", "b"])

        for batch in batches:
            held.append((np.asarray(batch.column("unit")), np.asarray(batch.column("fp"))))
            if sum(len(u) for u, _ in held) < 16 * block:
                continue
            unit, fp = (np.concatenate(x) for x in zip(*held, strict=True))
            whole = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on in the next batch
            held = [(unit[whole:], fp[whole:])]
            if whole:
                yield out(unit[:whole], fp[:whole])
        if held:
            yield out(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, doc_id: str, text: str, max_bits: int, words_per_shingle: int, fp: str, component: str) -> DataFrame:
    """``docs`` with columns ``fp`` (a number) and ``component``."""
    rows = stored(docs.withColumn(fp, fingerprint(F.col(text), words_per_shingle)), "fingerprinted")
    groups = stored(connected_components(fingerprint_links(rows.select(F.col(fp).alias("fp")), max_bits)), "fingerprint-groups")
    firsts = rows.groupBy(F.col(fp).alias("id")).agg(F.min(doc_id).alias("first")).join(groups, "id", "left")
    firsts = stored(firsts.select("id", F.coalesce("component", "id").alias("group"), "first"), "fingerprint-firsts")
    least = firsts.groupBy("group").agg(F.min("first").alias(component))
    return rows.join(stored(firsts.join(least, "group").select(F.col("id").alias(fp), component), "components"), fp)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that chains of near fingerprints reach.

    Texts without words share fingerprint zero and are linked like any other.
    Rows may repeat an id; a group whose ids are all NULL has a NULL component.
    Columns of the two names are replaced.
    """
    docs = docs.drop("fingerprint", "component_id")
    fp = unused_name(docs, "_fp")
    rows = _grouped(docs, doc_id, text, max_bits, words_per_shingle, fp, "component_id")
    return rows.select(*docs.columns, F.lpad(F.lower(F.hex(fp)), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the
    smallest id (of equal ids the smallest text).  Rows without an id stay
    apart from groups that have one, one row for each fingerprint."""
    fp, component, rank = (unused_name(docs, n) for n in ("_fp", "_component", "_rank"))
    rows = _grouped(docs, doc_id, text, max_bits, words_per_shingle, fp, component)
    alone = F.when(F.col(component).isNull(), F.col(fp))
    order = Window.partitionBy(component, alone).orderBy(F.col(doc_id).asc_nulls_last(), text)
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(*docs.columns)
