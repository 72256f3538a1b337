"""Cut out every long passage that occurs more than once in a corpus.

A suffix array brings equal passages together by sorting all suffixes.  That
is one entry per byte; for passages of at least ``length`` bytes far fewer do.
As in the difference-cover algorithm, only a sample of suffixes is sorted,
chosen so that two equal passages always have a sampled suffix at the same
distance from their start:

1. The sample: in every passage, the place whose ``length / 2`` bytes have the
   smallest hash.  Equal passages choose the same place, and neighbours mostly
   share theirs, so about one byte in a hundred is sampled.
2. Samples are named by the hash of those bytes and sorted by name.  A name
   that occurs once rules out all passages around it.
3. Samples with equal names are compared again by a longer name, the whole
   stretch of passages around them.  If that is equal too, all are repeats.
4. What remains are the ends of repeats.  There each passage is named by all
   its bytes, and adjacent equal names are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import unused_name

_VALUES = np.random.default_rng(1729).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
#: Samples of one name that are compared in one go; more are split by place.
CROWD = 50_000


class Hashes:
    """Hashes of any stretch of a text, from running sums over its bytes."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text)
        if len(Hashes._up) <= n:
            size = 2 * n + 1024
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(text, np.uint8)] * Hashes._up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * Hashes._down[start]
        return found ^ found >> np.uint64(29)

    def windows(self, length: int) -> np.ndarray:
        """The hash of every ``length`` bytes."""
        found = (self.sums[length:] - self.sums[:-length]) * Hashes._down[: len(self.sums) - length]
        return found ^ found >> np.uint64(29)


def samples(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Per sampled place: its name, the name of the stretch of passages that
    chose it, the place, and the first and last of their starts."""
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes, half = Hashes(text), length // 2
    names = hashes.windows(half)
    # The smallest hash, the leftmost of equal ones: 32 bits of hash, then the place.
    least = names & np.uint64(0xFFFFFFFF00000000) | np.arange(len(names), dtype=np.uint64)
    reach, width = length - half + 1, 1
    while width * 2 <= reach:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < reach:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return names[place[first]], hashes.of(first, last + length), place[first], first, last


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_stretches(rows: DataFrame, text: str, row: str, length: int) -> DataFrame:
    """``(row, start, end)``: stretches of bytes in which every passage of
    ``length`` bytes also occurs elsewhere; together they hold all of those."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [samples(t.as_py() or b"", length) for t in batch.column(text).cast(pa.binary())]
            if found:
                owner = np.repeat(np.asarray(batch.column(row)), [len(f[0]) for f in found])
                name, stretch, place, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
                columns = [_signed(name), _signed(stretch), pa.array(owner), *map(pa.array, (place, first, last))]
                yield pa.RecordBatch.from_arrays([*columns[:3], *(c.cast(pa.int32()) for c in columns[3:])], names=names)

    names = ["name", "stretch", "row", "place", "first", "last"]
    sampled = rows.select(row, text).mapInArrow(sample, "name long, stretch long, row long, place int, first int, last int")
    sampled = stored(sampled, "samples")
    # Counted by name and stretch, then joined: a name may be that of any share of
    # the samples, and the join can split it.  The least sample of each different
    # stretch stands for it in the comparison of ends.
    stretches = stored(sampled.groupBy("name", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("least")), "stretches")
    crowds = stored(stretches.groupBy("name").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1"), "crowds")
    known = stored(stretches.join(crowds, "name", "left").where("n > 1 or crowd is not null"), "shared-stretches")
    shared = sampled.join(known, ["name", "stretch"]).select(
        "name", "row", "place", "first", "last", (F.col("n") > 1).alias("whole"),
        (F.col("crowd").isNotNull() & (F.struct("row", "place") == F.col("least"))).alias("compare"), "crowd",
    )
    shared = stored(shared, "shared-samples")
    wholes = shared.where("whole").select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    ends = shared.where("compare").groupBy("row").agg(F.collect_list(F.struct("name", "place", "first", "last", "crowd")).alias("ends"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the passages around each sample; those of a crowded
        name are split by their distance from it, which equal passages share."""
        for batch in batches:
            out: list[dict] = []
            for owner, body, found in zip(batch.column(row).to_pylist(), batch.column(text).cast(pa.binary()), batch.column("ends"), strict=True):
                body = body.as_py()
                for e in found.as_py():
                    width = max(1, length * CROWD // max(e["crowd"], CROWD))
                    for part in range((e["place"] - e["last"]) // width, (e["place"] - e["first"]) // width + 1):
                        first, last = max(e["first"], e["place"] - (part + 1) * width + 1), min(e["last"], e["place"] - part * width)
                        out.append({"name": e["name"], "part": part, "row": owner, "first": first, "bytes": body[first : last + length]})
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_pylist(out, schema=kinds)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=kinds)

    kinds = pa.schema([("name", pa.int64()), ("part", pa.int32()), ("row", pa.int64()), ("first", pa.int32()), ("bytes", pa.binary())])
    around = rows.select(row, text).join(ends.withColumnRenamed("row", row) if row != "row" else ends, row)
    around = around.mapInArrow(passages, "name long, part int, row long, first int, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def repeats(table: pa.Table) -> pa.RecordBatch:
            hashes = [Hashes(b.as_py()).windows(length) for b in table.column("bytes")]
            sizes = np.array([len(h) for h in hashes])
            unit = np.repeat(np.asarray(table.column("name")).view(np.uint64), sizes)
            value = np.concatenate(hashes) + unit  # passages of different names never meet
            order = np.argsort(value)
            equal = np.flatnonzero(value[order[1:]] == value[order[:-1]])
            again = np.zeros(len(value), bool)
            again[order[equal]] = again[order[equal + 1]] = True
            # Runs of repeated starts within one sample's passages.
            begins = np.cumsum(sizes) - sizes
            opened = again & ~np.concatenate(([False], again[:-1]))
            opened[begins] = again[begins]
            closed = again & ~np.append(again[1:], False)
            closed[begins + sizes - 1] = again[begins + sizes - 1]
            a, b = np.flatnonzero(opened), np.flatnonzero(closed)
            owner = np.searchsorted(begins, a, side="right") - 1
            shift = np.asarray(table.column("first"), dtype=np.int64)[owner] - begins[owner]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(table.column("row"))[owner]), *(pa.array((x + shift).astype(np.int32)) for x in (a, b + length))], names=["row", "start", "end"]
            )

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 10_000:
                continue
            table = pa.Table.from_batches(held)
            name, part = np.asarray(table.column("name")), np.asarray(table.column("part"))
            other = np.flatnonzero((name != name[-1]) | (part != part[-1]))
            whole = int(other[-1]) + 1 if len(other) else 0  # the last group may go on in the next batch
            if whole:
                yield repeats(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield repeats(pa.Table.from_batches(held))

    partial = around.repartition("name", "part").sortWithinPartitions("name", "part").mapInArrow(compare, "row long, start int, end int")
    return stored(wholes.unionByName(partial), "repeated-stretches")


def drop_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with ``kept`` (the text's UTF-8 bytes without every byte that a
    repeated passage of ``length`` bytes covers), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (removed runs).

    Passages lie within one row and may overlap; all their occurrences go, the
    first too.  Cutting may split a character, hence bytes.  NULL is the empty
    text.  Every row is a text of its own, also when rows repeat; columns of
    the four names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    row, holes = unused_name(docs, "_row"), unused_name(docs, "_cuts")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    cuts = repeated_stretches(rows.select(F.col(row).alias("row"), F.coalesce(text, F.lit("")).alias("text")), "text", "row", length)
    cuts = cuts.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "end")).alias(holes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for body, found in zip(batch.column(text).cast(pa.binary()), batch.column(holes), strict=True):
                body, at, parts, gone, runs = body.as_py() or b"", 0, [], 0, 0
                end = -1
                for start, stop in sorted((c["start"], c["end"]) for c in found.as_py() or ()):
                    if start > end:
                        parts.append(body[at:start])
                        runs += 1
                        gone += stop - start
                    else:
                        gone += max(0, stop - end)
                    at = end = max(end, stop)
                parts.append(body[at:])
                kept.append(b"".join(parts))
                sizes.append(len(body))
                removed.append(gone)
                spans.append(runs)
            columns = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *columns], names=[*own, *added])

    own, added = docs.columns, ["kept", "n_bytes", "n_removed", "n_spans"]
    kind = docs.select("*", F.lit(b"").alias("kept"), *(F.lit(0).cast("long").alias(c) for c in added[1:])).schema
    return rows.join(stored(cuts, "text-cuts"), row, "left").mapInArrow(cut, kind)
