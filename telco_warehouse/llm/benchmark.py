"""Find benchmark texts inside training documents.

A positional inverted index of the documents is stored: for each stretch of
documents, every word with the positions where it occurs.  It knows nothing of
the benchmark, so one index serves any number of them.  A phrase is looked up
from its rarest term: each position of it gives the place where the phrase
would have to begin, and the other terms' lists, shifted by their offsets in
the phrase and taken from rare to frequent, must have a position there.  With
a slack of a few words the same search finds the terms of a phrase close to
each other instead of in exact sequence.

The benchmark is a table like any other: Spark cuts it into blocks of bounded
size, and every stretch meets every block.  Words are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import text_key, unused_name

#: Maps A-Z to lower case and every ASCII character that is in no word to a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Words of documents that share one stretch of the index, and its most documents.
STRETCH, STRETCH_ROWS = 1_000_000, 100_000
#: Words of the benchmark that are looked up in one pass over a stretch.
BLOCK = 200_000


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def hashes_of(words: list[bytes] | dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def build_index(docs: DataFrame, text: str, row: str) -> DataFrame:
    """The stored index of ``docs``, one row per ``stretch``: its documents
    (``rows``, each with its column ``row`` as ``id`` and its ``n_words``), the
    hashes of its ``terms`` in ascending order, where the positions of each
    term end (``ends``), and the positions as differences (``places``)."""
    kind = docs.select(F.lit(0).cast("long").alias("stretch"), F.array(F.struct(F.col(row).alias("id"), F.lit(0).cast("long").alias("n_words"))).alias("rows"), *(F.lit(b"").alias(c) for c in ("terms", "ends", "places"))).schema

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = TaskContext.get().partitionId() << 32
        rows, found, at = [], [], 0
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__

        def close(id_type: pa.DataType) -> pa.RecordBatch:
            hashes, ids = hashes_of(number), np.concatenate(found)
            order = np.argsort(hashes)
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            term = rank[ids]
            ends = np.cumsum(np.bincount(term, minlength=len(order))).astype("<i4")
            places = np.diff(np.argsort(term, kind="stable").astype("<i4"), prepend=np.int32(0))
            keys, sizes = zip(*rows, strict=True)
            listed = pa.StructArray.from_arrays([pa.array(keys, id_type), pa.array(sizes, pa.int64())], names=["id", "n_words"])
            columns = [pa.array([stretch]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), listed)]
            columns += [pa.array([x.tobytes()], pa.binary()) for x in (hashes[order], ends, places)]
            return pa.RecordBatch.from_arrays(columns, names=kind.names)

        for batch in batches:
            id_type = batch.column(row).type
            for key, body in zip(batch.column(row).to_pylist(), batch.column(text).cast(pa.binary()), strict=True):
                words = words_of(body.as_py() or b"")
                rows.append((key, len(words)))
                found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                at += len(words)
                if at >= STRETCH or len(rows) >= STRETCH_ROWS:
                    yield close(id_type)
                    rows, found, at, stretch = [], [], 0, stretch + 1
                    number.clear()
        if rows:
            yield close(id_type)

    return stored(docs.select(row, text).mapInArrow(index, kind), "word-index")


def look_up(term: np.ndarray, place: np.ndarray, begins: np.ndarray, phrases: np.ndarray, sizes: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, position)`` of all places in one stretch where a phrase begins.

    ``phrases`` has a row of term numbers each, filled up with -1.  Matches
    stay inside one document.  With ``slack``, a term may stand that many
    words before or after its place.
    """
    span = int(begins[-1]) + 1
    postings = term.astype(np.int64) * span + place  # sorted
    counts = np.bincount(term, minlength=int(phrases.max(initial=0)) + 1)
    rarity = np.where(phrases >= 0, counts[phrases], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    alive = np.flatnonzero(np.take_along_axis(rarity, order[:, :1], axis=1)[:, 0] > 0)
    # All positions of each phrase's rarest term, moved to where the phrase begins.
    rarest = phrases[alive, order[alive, 0]]
    first, n = np.searchsorted(postings, rarest.astype(np.int64) * span), counts[rarest]
    which = np.repeat(alive, n)
    start = place[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int64) - order[which, 0]
    inside = start >= 0
    which, start = which[inside], start[inside]
    doc = np.searchsorted(begins, start, side="right") - 1
    inside = start + sizes[which] <= begins[np.minimum(doc + 1, len(begins) - 1)]
    which, start = which[inside], start[inside]
    for step in range(1, phrases.shape[1]):
        more = step < sizes[which]
        at = order[which, step]
        wanted = phrases[which, at].astype(np.int64) * span + start + at
        near = np.searchsorted(postings, np.maximum(wanted - slack, phrases[which, at].astype(np.int64) * span))
        hit = (near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= wanted + slack)
        which, start = which[hit | ~more], start[hit | ~more]
    return which, start


def benchmark_blocks(benchmark: DataFrame, item_id: str, item_text: str, block: int) -> DataFrame:
    """The stored benchmark in blocks of about ``block`` words: the ``ids`` of
    their items, where each begins (``begins``), and the hashes of all words."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).where("text is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, begins, words = [], [0], []

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [number], "ids": [ids], "begins": [begins], "words": [hashes_of(words).tobytes()]}, schema=kinds)

        for batch in batches:
            for name, body in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                ids.append(name)
                words += words_of(body.as_py())
                begins.append(len(words))
                if len(words) >= block or len(ids) >= block:
                    yield close()
                    ids, begins, words, number = [], [0], [], number + 1
        if words:
            yield close()

    kinds = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.string())), ("begins", pa.list_(pa.int64())), ("words", pa.binary())])
    # Few small partitions would make many small blocks.
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return stored(items.coalesce(1 + size // (4 * block)).mapInArrow(cut, "block long, ids array<string>, begins array<long>, words binary"), "benchmark-blocks")


def phrases_of(begins: np.ndarray, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different windows of a block: the hashes of its terms in ascending
    order; per phrase a row of term numbers, filled up with -1; and the items
    that hold phrase ``p``, from ``first[p]`` to ``first[p + 1]`` in ``items``.

    A window is ``window`` consecutive words of an item, or all of a shorter one.
    """
    terms, term = np.unique(words, return_inverse=True)
    n = np.diff(begins)
    windows = np.where(n > 0, np.maximum(1, n - window + 1), 0)
    item = np.repeat(np.arange(len(n)), windows)
    start = begins[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = start[:, None] + np.arange(window)
    inside = np.arange(window) < n[item][:, None]
    table = np.where(inside, term[np.minimum(at, len(term) - 1)], -1).astype(np.int32)
    phrases, which = np.unique(table, axis=0, return_inverse=True)
    held = np.unique(which.reshape(-1) * len(n) + item)
    return terms, phrases, (phrases >= 0).sum(axis=1), np.searchsorted(held, np.arange(len(phrases) + 1) * len(n)), held % len(n)


def postings_of(wanted: np.ndarray, terms: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(term, place)`` of all positions of the ``wanted`` terms, which are
    numbered by their order, in one stretch."""
    at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
    there = np.flatnonzero(terms[at] == wanted) if len(terms) else np.zeros(0, np.int64)
    last = ends[at[there]].astype(np.int64)
    first = np.where(at[there] > 0, ends[at[there] - 1], 0)
    n = last - first
    return np.repeat(there, n), places[np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())]


def find_phrases(index: DataFrame, blocks: DataFrame, window: int, slack: int) -> DataFrame:
    """Per ``stretch`` and number of a document in it (``doc``) with a match:
    ``n_hit`` and ``items``, as ``benchmark_matches`` returns them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict = {}
        for batch in batches:
            for i in range(batch.num_rows):
                block, ids = batch.column("block")[i].as_py(), batch.column("ids")[i].values
                if block not in ready:
                    if len(ready) >= 8:
                        ready.clear()
                    ready[block] = phrases_of(np.asarray(batch.column("begins")[i].values), np.frombuffer(batch.column("words")[i].as_py(), np.uint64), window)
                wanted, phrases, sizes, first, items = ready[block]
                terms, ends, places = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("terms", np.uint64), ("ends", "<i4"), ("places", "<i4")))
                begins = np.concatenate(([0], np.cumsum(np.asarray(batch.column("sizes")[i].values))))
                term, place = postings_of(wanted, terms, ends, np.cumsum(places, dtype=np.int32))
                which, start = look_up(term, place, begins, phrases, sizes, slack)
                # Words covered by any match: opened and not yet closed.
                change = np.zeros(int(begins[-1]) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + sizes[which], -1)
                covered = np.cumsum(change) > 0
                # Matches stay inside a document, so a run also ends where the next document begins.
                turns = np.diff(covered.astype(np.int8), prepend=0) != 0
                turns[begins[covered[begins]]] = True
                opens = np.flatnonzero(turns & covered)
                closes = np.append(np.flatnonzero(turns), begins[-1])[np.searchsorted(np.flatnonzero(turns), opens, side="right")]
                spans: dict[int, list[dict]] = {}
                for d, a, b in zip((np.searchsorted(begins, opens, side="right") - 1).tolist(), opens.tolist(), closes.tolist(), strict=True):
                    spans.setdefault(d, []).append({"a": a, "b": b})
                names: dict[int, set[int]] = {}
                doc = np.searchsorted(begins, start, side="right") - 1
                for pair in np.unique(doc * len(phrases) + which).tolist():
                    d, p = divmod(pair, len(phrases))
                    names.setdefault(d, set()).update(items[first[p] : first[p + 1]].tolist())
                rows = [{"stretch": batch.column("stretch")[i].as_py(), "doc": d, "spans": s, "items": ids.take(pa.array(sorted(names[d]))).to_pylist()} for d, s in spans.items()]
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    span = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    kinds = pa.schema([("stretch", pa.int64()), ("doc", pa.int32()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
    pairs = index.select("stretch", F.col("rows.n_words").alias("sizes"), "terms", "ends", "places").crossJoin(blocks)
    found = pairs.mapInArrow(search, "stretch long, doc int, spans array<struct<a: long, b: long>>, items array<string>")
    # Blocks may cover the same words: count what each span adds to those before it.
    count = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, s: F.struct(F.greatest(so_far["end"], s["b"]).alias("end"), (so_far["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(so_far["end"], s["a"]))).alias("n")),
        lambda so_far: so_far["n"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
    return stored(found.groupBy("stretch", "doc").agg(count.alias("n_hit"), items.alias("items")), "benchmark-matches")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, row: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13, slack: int = 0, block: int = BLOCK) -> DataFrame:
    """For each row of ``docs``: its column ``row``, ``n_words``, ``n_hit``
    (words inside an occurrence of a window of any item) and ``items`` (the
    ids, as text in ascending order, of the items with a window that occurs).

    A window is ``window`` consecutive words of an item, or all of a shorter
    one; items without words have none.  NULL texts have no words, a NULL item
    id counts as the empty text.  Rows are searched one by one, also when they
    repeat.  The benchmark is taken ``block`` words at a time.
    """
    index = build_index(docs, text, row)
    found = find_phrases(index, benchmark_blocks(benchmark, item_id, item_text, block), window, slack)
    every = index.select("stretch", F.posexplode("rows").alias("doc", "r")).join(found, ["stretch", "doc"], "left")
    none = F.array().cast("array<string>")
    return every.select(F.col("r.id").alias(row), "r.n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13) -> DataFrame:
    """``docs`` without the rows that ``is_contaminated`` marks."""
    key = unused_name(docs, "_text_key")
    keyed = docs.withColumn(key, text_key(F.col(text)))
    found = benchmark_matches(keyed.select(key, text), benchmark, key, text, window=window)
    bad = stored(found.where(is_contaminated()).select(key).distinct(), "contaminated")
    return keyed.join(bad, key, "left_anti").select(*docs.columns)
