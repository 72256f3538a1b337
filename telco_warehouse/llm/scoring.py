"""Score texts with an n-gram language model kept in a Bloom filter.

The model keeps neither the runs of tokens seen in the training texts nor their
exact counts: a run seen ``c`` times is entered into the filter at the levels 1
to ``1 + log2(c)``.  To look it up, level after level is probed until one is
missing.  The last one found gives the count to within a factor of two, and the
filter errs upwards only.  Single words are counted exactly.

The probability of a token mixes runs of all lengths up to ``order``: the
estimate from the shorter run weighs as much as ``PRIOR`` sightings.

Texts are handled in chunks of about a million tokens.  A chunk looks up each of
its different words and runs once, however often it repeats them, so a frequent
word makes no task longer.  The filter consists of blocks by hash, and grows with
the corpus.  Up to a fixed size it is sent to every worker; a larger one stays
spread out, and the chunks' questions go to its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.storage import stored

#: Tokens of a chunk; a longer text makes a chunk of its own.
CHUNK = 1_000_000
#: Runs that a block of the filter holds, at most about.
BLOCK_RUNS = 1_000_000
#: Bits per entry and places per entry: one in 40 missing entries seems present.
BITS, PLACES = 8, 4
#: Size up to which every worker gets the whole model.
BROADCAST_BYTES = 10 << 20
#: Word hashes that a task keeps at hand.
KNOWN_WORDS = 500_000
#: Weight of the estimate from the shorter run, in sightings.
PRIOR = 20.0

#: The mark after every text, as a word: no real word holds a space.
_END = np.uint64(xxhash.xxh64_intdigest(b" "))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: A chunk's different words and runs in one block of the model, by hash, with
#: their counts in training texts.  The model's own rows have the chunk -1, and
#: the filter's bits in place of runs.
_ROWS = "block long, chunk long, words binary, word_times binary, runs binary, run_times binary"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _ODD[1]
    return h ^ h >> np.uint64(29)


def run_hashes(tokens: np.ndarray, order: int) -> np.ndarray:
    """For every length from 2 to ``order`` (rows): the hash of the run that ends
    at each token.  A run holds no end mark but as its first or last token; the
    place of one that would is 0."""
    before = np.concatenate(([_END], tokens[:-1]))
    runs = np.zeros((order - 1, len(tokens)), np.uint64)
    runs[0] = _scramble(before * _ODD[0] + tokens * _ODD[2])
    for n in range(1, order - 1):
        whole = (before != _END) & (np.concatenate(([0], runs[n - 1, :-1])) != 0)
        runs[n, whole] = _scramble(runs[n - 1][np.flatnonzero(whole) - 1] * _ODD[0] + tokens[whole] * _ODD[2])
    return runs


def make_filter(runs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The bits of a filter that holds each run at the levels of its count."""
    levels = np.frexp(times.astype(float))[1]  # 1 + log2, rounded down
    bits = np.zeros(max(BITS * int(levels.sum()), 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for which in range(PLACES):
            bits[_places(runs[levels >= level], level, len(bits), which)] = True
    return np.packbits(bits, bitorder="little")


def _places(runs: np.ndarray, level: int, size: int, which: int) -> np.ndarray:
    """One of the ``PLACES`` bits of every run at a level, in a filter of ``size`` bits."""
    h = (runs.astype(np.uint64) + np.uint64((level * PLACES + which) << 40)) * _ODD[0]
    return ((h ^ h >> np.uint64(29)) * _ODD[1] >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)


def find_levels(runs: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """The highest level at which each run is found with all lower ones, or 0."""
    levels, left, level = np.zeros(len(runs), np.uint8), np.arange(len(runs)), 0
    while len(left):
        level += 1
        for which in range(PLACES):
            place = _places(runs[left], level, len(packed) * 8, which)
            left = left[packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0]
        levels[left] = level
    return levels


def _pack(runs: np.ndarray) -> bytes:
    """Ascending numbers as steps, the high bytes of all first: these are mostly 0."""
    return np.diff(runs, prepend=np.uint32(0)).astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(">u4").ravel(), dtype=np.uint32)


def _chunks(docs: DataFrame, id_col: str, text: str, learn: str) -> DataFrame:
    """``(chunk, ids, sizes, learn, tokens, words, trained)``: many texts in one
    row, ``tokens`` numbering the chunk's different ``words``."""
    kind = docs.schema[id_col].dataType
    fields = T.StructType.fromDDL("sizes array<int>, learn array<boolean>, tokens binary, words binary, trained long")
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(kind)), *fields])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, known, waiting, held = TaskContext.get().partitionId() << 32, _WordHashes(), 0, []

        def pack(id_type: pa.DataType) -> pa.RecordBatch:
            ids, texts, learning = zip(*held, strict=True)
            sizes = np.fromiter(map(len, texts), np.int32, len(texts))
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            trained = int(sizes[np.array(learning)].sum())
            lists = [pa.array([v], pa.list_(t)) for v, t in ((ids, id_type), (sizes, pa.int32()), (learning, pa.bool_()))]
            rest = [pa.array([v]) for v in (tokens.astype("<u4").tobytes(), words.tobytes(), trained)]
            return pa.RecordBatch.from_arrays([pa.array([number]), *lists, *rest], names=schema.names)

        for batch in batches:
            for name, value, learns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (value or b"").lower().split()  # bytes: A-Z and ASCII white space only
                if len(known) > KNOWN_WORDS:
                    known.clear()
                held.append((name, np.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), _END), bool(learns)))
                waiting += len(words) + 1
                if waiting >= CHUNK:
                    yield pack(batch.schema.field(0).type)
                    number, waiting, held = number + 1, 0, []
        if held:
            yield pack(batch.schema.field(0).type)

    return stored(docs.select(id_col, F.col(text).cast("binary"), learn).mapInArrow(split, schema), "chunks")


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], np.diff(first, append=len(keys))


def _by_block(words: np.ndarray, runs: np.ndarray, bits: int) -> Iterator[tuple[int, slice, slice]]:
    """The parts of both ascending arrays that belong to each of ``2 ** bits`` blocks."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(63 - bits) << np.uint64(1)
    w, r = (np.append(np.searchsorted(keys, edges), len(keys)).tolist() for keys in (words, runs))
    for block in range(1 << bits):
        if w[block] < w[block + 1] or r[block] < r[block + 1]:
            yield block, slice(w[block], w[block + 1]), slice(r[block], r[block + 1])


def _in_block(runs: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits of each hash after those that name the block."""
    return (runs << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


class _Chunk:
    """A chunk's tokens, and the runs that end at each of them."""

    def __init__(self, row: dict, order: int):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = np.frombuffer(row["tokens"], "<u4")
        self.sizes, self.learn = np.array(row["sizes"]), np.array(row["learn"])
        self.runs = run_hashes(self.words[self.tokens], order)

    def rows(self, bits: int, counts: bool) -> Iterator[tuple]:
        """Rows for the model's blocks: what training texts hold, with ``counts``,
        or else all words and runs as questions."""
        words, times, run_times = self.words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        if counts:
            used = np.repeat(self.learn, self.sizes)
            times = np.bincount(self.tokens[used], minlength=len(words))
            runs, run_times = _counted(self.runs[:, used].ravel())
        else:
            runs, _ = _counted(self.runs.ravel())
        small = _in_block(runs, bits)
        for block, w, r in _by_block(words, runs, bits):
            yield block, words[w].tobytes(), times[w].tobytes(), _pack(small[r]), run_times[r].astype(np.uint32).tobytes()

    def scores(self, word_times: np.ndarray, levels: np.ndarray, n_tokens: int, n_words: int) -> tuple[np.ndarray, ...]:
        """Per text: its tokens known from training, and its log10 probability by
        single words and by the whole model."""
        starts = np.cumsum(self.sizes) - self.sizes
        _, places = np.unique(self.runs, return_inverse=True)
        seen = word_times[self.tokens]
        chance = base = (seen + 0.1) / (n_tokens + 0.1 * (n_words + 1))
        # Mean of the counts that share a level.
        times = np.where(levels > 0, (1.5 * 2.0 ** (levels - 1.0) - 0.5), 0.0)
        before = np.concatenate(([word_times[np.searchsorted(self.words, _END)]], seen[:-1])).astype(float)
        for complete, place in zip(self.runs != 0, places.reshape(self.runs.shape), strict=True):
            together = np.where(complete, times[place], 0.0)
            before = np.where(complete, np.maximum(before, together), 0.0)
            chance = (together + PRIOR * chance) / (before + PRIOR)
            before = np.concatenate(([0.0], together[:-1]))
        return np.add.reduceat((seen > 0).astype(np.int64), starts), np.add.reduceat(np.log10(base), starts), np.add.reduceat(np.log10(chance), starts)


def _ask(chunks: DataFrame, order: int, bits: int, counts: bool) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                blocks, *values = zip(*_Chunk(row, order).rows(bits, counts), strict=True)
                columns = [pa.array(column, pa.binary()) for column in values]
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array([row["chunk"]] * len(blocks)), *columns], names=_names(_ROWS))

    return chunks.select("chunk", "sizes", "learn", "tokens", "words").mapInArrow(ask, _ROWS)


def _names(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(",")]


def _summed(keys: list[np.ndarray], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and their summed times, without those of 0."""
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(places, times, len(found)).astype(np.int64)
    return found[total > 0], total[total > 0]


def train(chunks: DataFrame, order: int, bits: int) -> DataFrame:
    """The model's blocks, from all chunks' counts."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def close() -> pa.RecordBatch:
            words, word_times, runs, run_times = zip(*held, strict=True)
            w, w_times = _summed([np.frombuffer(v, np.uint64) for v in words], np.frombuffer(b"".join(word_times), np.int64))
            packed = make_filter(*_summed([_unpack(v) for v in runs], np.frombuffer(b"".join(run_times), np.uint32)))
            row = (block, -1, w.tobytes(), w_times.tobytes(), packed.tobytes(), b"")
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=_names(_ROWS))

        for batch in batches:
            for number, _, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != block and held:
                    yield close()
                    held = []
                block = number
                held.append(values)
        if held:
            yield close()

    asked = _ask(chunks, order, bits, counts=True)
    return stored(asked.repartition("block").sortWithinPartitions("block").mapInArrow(learn, _ROWS), "language-model")


def _answer(model: tuple[bytes, bytes, bytes], words: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of ``words`` and levels of ``runs`` by one block of the model."""
    known, times = np.frombuffer(model[0], np.uint64), np.append(np.frombuffer(model[1], np.int64), 0)
    at = np.searchsorted(known, words)
    at[at < len(known)] = np.where(known[at[at < len(known)]] == words[at < len(known)], at[at < len(known)], len(known))
    return times[at], find_levels(runs, np.frombuffer(model[2], np.uint8))


def _answers(chunks: DataFrame, model: DataFrame, order: int, bits: int) -> DataFrame:
    """``(chunk, block, word_times, levels)``: the chunks' questions, answered where the blocks are."""
    schema = "chunk long, block long, word_times binary, levels binary"

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = (b"", b"", bytes(1)), None  # the block that the rows after it ask
        for batch in batches:
            out = []
            for number, chunk, words, times, runs, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chunk < 0:
                    held, block = (words, times, runs), number
                    continue
                if number != block:  # nothing of it was seen in training
                    held, block = (b"", b"", bytes(1)), number
                found = _answer(held, np.frombuffer(words, np.uint64), _unpack(runs))
                out.append((chunk, number, *(v.tobytes() for v in found)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=_names(schema))

    rows = model.unionByName(_ask(chunks, order, bits, counts=False))
    return stored(rows.repartition("block").sortWithinPartitions("block", "chunk").mapInArrow(answer, schema), "answers")


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text: str = "text", order: int = 3, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(<id_col>, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    The model learns from the rows in which ``learn`` is true.  Tokens are runs
    without ASCII white space, A-Z lower-cased, and an end mark after each text;
    the text of NULL is empty.  ``base_score`` and ``score`` are the log10
    probability of all tokens, by single tokens and by the whole model.
    ``broadcast_bytes`` is the size up to which every worker gets the whole model
    instead of the parts it asks; the scores do not depend on it.  Rows that share an id are scored one by one, an empty table
    gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    chunks = _chunks(docs, id_col, text, learn)
    n_tokens, size = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum(F.octet_length("tokens") / 4), F.lit(0))).first()
    bits = max(int(size * (order - 1) / BLOCK_RUNS), 0).bit_length()
    model = train(chunks, order, bits)
    in_bytes = sum((F.octet_length(c) for c in ("words", "word_times", "runs")), F.lit(0))
    n_words, model_bytes = model.agg(F.coalesce(F.sum(F.octet_length("words") / 8), F.lit(0)).cast("long"), F.coalesce(F.sum(in_bytes), F.lit(0))).first()
    whole = None
    if model_bytes <= broadcast_bytes:
        whole = spark.sparkContext.broadcast({r["block"]: (bytes(r["words"]), bytes(r["word_times"]), bytes(r["runs"])) for r in model.collect()})
        rows = chunks.withColumn("answers", F.lit(None).cast("array<struct<block:long,word_times:binary,levels:binary>>"))
    else:
        told = _answers(chunks, model, order, bits).groupBy("chunk").agg(F.collect_list(F.struct("block", "word_times", "levels")).alias("answers"))
        rows = chunks.join(told, "chunk")

    fields = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    schema = T.StructType([docs.schema[id_col], *fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).drop_columns("ids").to_pylist()[0]
                chunk = _Chunk(row, order)
                if whole is None:
                    parts = sorted((a["block"], a["word_times"], a["levels"]) for a in row["answers"])
                    times, levels = np.frombuffer(b"".join(p[1] for p in parts), np.int64), np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
                else:
                    nothing = (b"", b"", bytes(1))
                    found = [_answer(whole.value.get(b, nothing), np.frombuffer(w, np.uint64), _unpack(r)) for b, w, _, r, _ in chunk.rows(bits, counts=False)]
                    times, levels = (np.concatenate(p) for p in zip(*found, strict=True))
                known, base, whole_score = chunk.scores(times, levels, n_tokens, n_words)
                columns = [chunk.sizes.astype(np.int64), known, np.full(len(known), n_tokens), base, whole_score]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, *map(pa.array, columns)], names=schema.names)

    return rows.select("ids", "sizes", "learn", "tokens", "words", "answers").mapInArrow(score, schema)
