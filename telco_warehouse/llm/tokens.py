"""Token ids of whole corpora: encoding, and files of ids in Huffman codes.

A file is a Parquet table of blocks.  A block holds the ids of consecutive
documents as one run of canonical, length-limited Huffman codes, made from the
counts of all ids of the corpus, and the bit offset of every 512th id.  Blocks
decode on their own; within one, all offsets decode side by side by table
look-up.  Being Parquet, the files go to any store Spark writes to and appear
only when complete.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..operators.storage import stored
from .tables import Step

#: Longest code in bits; 2 ** 18 table entries decode any id in one look-up.
MAX_BITS = 18
#: Ids between two bit offsets of a block.
STRIDE = 512
#: Ids after which a block is closed, at the end of a document.
BLOCK_IDS = 1_000_000
#: ASCII marks that a tokenizer of words cuts off the end of a word as one piece.
MARKS = b".,!?%#*$&|;:()\""


class _Memory(dict):
    """Values that ``make`` gives for new keys.  When there are more than ``size``,
    those not asked for again since the last such time are forgotten."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key: str | bytes) -> bytes:
        found = self.old.get(key)
        if found is None:
            found = self.make(key)
        self[key] = found
        return found

    def tidy(self) -> None:
        if len(self) > self.size:
            self.old = dict(self)
            self.clear()


class Encoder:
    """Texts to ids, remembering the ids of words.

    Tokenizers that lower-case, drop white space and cut words into runs of
    letters and marks give a word the same ids in any text, so words are encoded
    once and remembered.  Others encode whole texts.
    """

    def __init__(self, definition: str, end_id: int | None, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.cut = self.tokenizer.model.tokenize
        self.end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        self.words = _Memory(self._word, max_words)
        parts = json.loads(definition)
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = [s["type"] for s in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and cuts == ["Split", "ByteLevel"] and bool(parts["model"].get("end_of_word_suffix"))
        # Latin letters in the byte alphabet of the vocabulary, as the library writes them.
        letters, shown = map(chr, range(128, 0x250)), ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes_as_text = {ord(c): shown(c)[0][0] for c in letters if c.isalpha()} if self.by_word else {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _word(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if letters.isalpha():  # ASCII letters
            text = letters.decode().lower()
        elif letters:
            text = letters.decode().lower()
            # Latin letters only: beyond them, lower case and composed forms may depend on neighbours.
            if not text.isalpha() or max(text) >= "ɐ":
                return self._whole([word.decode()])[0]
            text = text.translate(self.bytes_as_text)
        else:
            text = word.decode()
        if 0 < len(letters) < len(word):  # a run of letters and one of marks
            return self.words[letters] + self.words[word[len(letters) :]]
        return b"".join([self.id_bytes[t.id] for t in self.cut(text)])

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Per UTF-8 text its ids and the end id, each in four bytes, lowest first."""
        if not self.by_word:
            return [ids + self.end for ids in self._whole([t.decode() for t in texts])]
        self.words.tidy()
        known = self.words.__getitem__
        # Case is lost anyway, but a special token must be spelled as it is.
        return [b"".join(map(known, (t if b"<|" in t else t.lower()).split())) + self.end for t in texts]


_encoders: dict[str, Encoder] = {}


def encoder(definition: str, end_id: int | None) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    key = hashlib.md5(f"{end_id} {definition}".encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition, end_id)
    return _encoders[key]


def id_step(docs: DataFrame, tokenizer: str, text: str, end_id: int | None, ids: str = "ids", count: str = "n_tokens", width: int = 4) -> tuple[Step, T.StructType]:
    """A step over ``docs`` that puts ``ids`` (``width`` bytes each, lowest
    first, closed by ``end_id``) and their number in place of ``text``, and the
    schema of what it gives.  NULL is the empty text.

    ``tokenizer`` is a definition file on the driver; tasks get its content.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    others = [c for c in docs.columns if c not in (text, ids, count)]
    schema = docs.select(*others, F.lit(b"").alias(ids), F.lit(0).cast("long").alias(count)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(definition, end_id)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = encode_texts([t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()])
                sizes = pa.array([len(i) // 4 for i in found], pa.int64())
                if width != 4:
                    found = [np.frombuffer(i, "<u4").astype(f"<u{width}").tobytes() for i in found]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.binary()), sizes], names=schema.names)

    return encode, schema


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code of at most ``max_bits``, by
    package-merge; 0 for symbols that never occur."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of over {max_bits} bits")
    weights = counts[used].astype(np.int64)
    level, single = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        level, _ = both[order], single.append(order < len(weights))
    take = 2 * len(used) - 2
    for is_single in reversed(single):
        n = int(is_single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, so that lengths alone define them."""
    codes, code, last = np.zeros(len(lengths), np.int64), 0, 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[symbol]:
            code <<= int(lengths[symbol]) - last
            codes[symbol], code, last = code, code + 1, int(lengths[symbol])
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one run of bits, and the bit offset of every ``STRIDE``-th id."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    words = np.zeros((int(ends[-1]) if len(ids) else 0) // 64 + 2, np.uint64)
    free = 64 - (starts & 63) - bits  # negative: the code runs into the next word
    value = codes[ids].astype(np.uint64)
    here = np.where(free >= 0, value << np.maximum(free, 0).astype(np.uint64), value >> np.maximum(-free, 0).astype(np.uint64))
    if len(ids):
        word = starts >> 6
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(free < 0)
        words[word[over] + 1] |= value[over] << (64 + free[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8 if len(ids) else 0], starts[::STRIDE]


class Decoder:
    """Blocks back to ids, by a table over the next ``max_bits`` bits."""

    def __init__(self, lengths: np.ndarray):
        codes, self.bits = canonical_codes(lengths), max(1, int(lengths.max(initial=0)))
        self.symbol, self.length = np.zeros(1 << self.bits, np.uint32), np.zeros(1 << self.bits, np.uint8)
        order = np.flatnonzero(lengths)
        order = order[np.argsort(codes[order] << (self.bits - lengths[order]))]
        share = 1 << (self.bits - lengths[order])  # canonical codes fill the table from its start
        self.symbol[: share.sum()] = np.repeat(order, share)
        self.length[: share.sum()] = np.repeat(lengths[order], share)

    def __call__(self, packed: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        data = np.frombuffer(packed + b"\0" * 8, np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]  # 32 bits from every byte on
        out, at = np.empty((len(offsets), STRIDE), np.uint32), offsets.astype(np.int64)
        for step in range(min(STRIDE, count)):
            if step == count - (len(offsets) - 1) * STRIDE:
                at = at[:-1]  # the last run is short
            found = ahead[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.bits)
            out[: len(at), step] = self.symbol[found]
            at = at + self.length[found]
        return out.ravel()[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, files: int | None = None) -> None:
    """Write the ids of every text to ``path`` in ascending ``doc_id`` order:
    later files hold larger ids, NULL ids come first, equal ones in any order."""
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2 if max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size()) < 1 << 16 else 4
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded = stored(rows.mapInArrow(*id_step(rows, tokenizer, "text", end_id, width=width)), "token-ids")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            part = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{width}"))
            if len(part) > len(total):
                total = np.pad(total, (0, len(part) - len(total)))
            total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # One row per id of the vocabulary.
    counted = encoded.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    book = pd.DataFrame({"id": np.flatnonzero(lengths), "bits": lengths[lengths > 0]})
    spark.createDataFrame(book, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    # Ranges of ids with about as many documents each; equal ids share one.
    bounds = sorted(set(encoded.where("doc_id is not null").approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files))) if files > 1 else []
    edges = F.array(*(F.lit(int(b)) for b in bounds)).cast("array<long>")
    part = F.coalesce(F.size(F.filter(edges, lambda b: b <= F.col("doc_id"))), F.lit(0))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before, number = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in held])
            packed, offsets = pack(ids, codes, lengths)
            row = {"file": file, "block": number, "before": before, "doc_ids": [d for d, _ in held], "sizes": [len(i) for _, i in held], "offsets": offsets.tolist(), "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = pa.schema({"file": pa.int32(), "block": pa.int32(), "before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64()), "packed": pa.binary()})
        size = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                held.append((doc, np.frombuffer(ids.as_py(), f"<u{width}")))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield close()
                    before, number, held, size = before + size, number + 1, [], 0
        if held:
            yield close()

    rows = encoded.select("doc_id", "ids", part.alias("part")).repartitionById(len(bounds) + 1, "part").sortWithinPartitions("doc_id")
    kind = "file int, block int, before long, doc_ids array<long>, sizes array<long>, offsets array<long>, packed binary"
    rows.select("doc_id", "ids").mapInArrow(blocks, kind).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from files of ``write_token_files``:
    ``start`` counts the ids of all documents before, ``ids`` has four bytes each."""
    book = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"].to_numpy(np.int64)] = book["bits"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("file", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("file").agg(F.sum("n").alias("n"))
    # One row per file.
    shift = sizes.select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shift"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                sizes = np.asarray(row["sizes"].values, dtype=np.int64)
                ids = decoder(row["packed"].as_py(), np.asarray(row["offsets"].values), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                found = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
                starts = row["before"].as_py() + row["shift"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(starts), pa.array(sizes), pa.array(found, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(stored(shift, "file-starts"), "file").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
