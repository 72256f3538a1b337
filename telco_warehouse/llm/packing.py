"""Pack documents into training sequences of one length and one mixture.

Each source of documents is a queue of tokens.  A deficit round-robin serves
the queues: every sequence grants each source its share of the corpus, and
what rounding withholds from a source (its deficit, always under one token)
is carried to the next sequence.  So every sequence has the corpus's mixture,
all queues run dry together, and nothing is left over but a token of padding
in some sequences.

Shares follow from the queues' lengths, so the state of the round-robin before
any sequence is a short formula of its number.  Tasks therefore cut their own
documents without waiting for others, and deficits carry across tasks as they
do across sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import queue_positions
from .tokens import id_step


def served(before: np.ndarray, after: np.ndarray, sequences: int, number: np.ndarray) -> np.ndarray:
    """Tokens that a source has had served when sequence ``number`` begins.

    The source owns corpus tokens ``before`` to ``after``, and those are dealt
    to the sequences in turn like cards; only how many each gets is used.
    """

    def dealt(upto: np.ndarray) -> np.ndarray:
        return upto // sequences * number + np.minimum(upto % sequences, number)

    return dealt(after) - dealt(before)


def cut(start: np.ndarray, size: np.ndarray, before: np.ndarray, after: np.ndarray, sequences: int) -> tuple[np.ndarray, ...]:
    """Cut documents at ``start`` in their queues where sequences end.

    Returns, per piece: the document's row, its sequence, the place in the
    sequence, the ids of the document before it, and its length.
    """

    def sequence_of(token: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(token), np.full_like(token, sequences)
        while (high - low > 1).any():  # the last sequence that begins at or before the token
            middle = (low + high) // 2
            begun = served(before, after, sequences, middle) <= token
            low, high = np.where(begun, middle, low), np.where(begun, high, middle)
        return low

    first = sequence_of(start)
    spans = sequence_of(start + size - 1) - first + 1
    row = np.repeat(np.arange(len(start)), spans)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    a, b = before[row], after[row]
    opens = served(a, b, sequences, sequence)
    begin = np.maximum(opens, start[row])
    end = np.minimum(served(a, b, sequences, sequence + 1), (start + size)[row])
    # Sources before this one fill the sequence's start: every sequences-th token of theirs.
    ahead = a // sequences + (sequence < a % sequences)
    keep = end > begin  # a source of few tokens skips sequences
    return tuple(x[keep] for x in (row, sequence, ahead + begin - opens, begin - start[row], end - begin))


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 4096, doc_id: str = "doc_id", text: str = "text", source: str = "source", end_id: int = 2) -> DataFrame:
    """The pieces of all texts in sequences of at most ``length`` tokens.

    Per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (four bytes each, lowest first), ``doc_tokens`` (the
    whole document's, with its end id), ``sequence_id`` and ``offset`` there,
    both gapless from 0.  Every row is a document, a NULL text an empty one
    (its end id remains), and NULL sources are one source.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    placed = queue_positions(rows, "source", "n_tokens", "at", "token-queues", first=id_step(rows, tokenizer, "text", end_id))
    sizes = placed.groupBy("source").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.col("source").asc_nulls_first()))  # one row per source
    shares = stored(sizes.select(F.col("source").alias("queue"), (upto - F.col("n")).alias("before"), upto.alias("after")), "source-shares")
    total = shares.agg(F.max("after")).first()[0] or 0
    sequences = max(1, -(-total // length))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, size, before, after = (np.asarray(batch.column(c), dtype=np.int64) for c in ("at", "n_tokens", "before", "after"))
            row, sequence, offset, start, n = cut(at, size, before, after, sequences)
            ids = batch.column("ids").to_pylist()
            parts = [ids[r][4 * a : 4 * (a + k)] for r, a, k in zip(row.tolist(), start.tolist(), n.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, n)), pa.array(parts, pa.binary()), *map(pa.array, (size[row], sequence, offset))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.select(F.col(doc_id).alias("doc_id"), *(F.lit(b"" if c == "ids" else 0).cast("binary" if c == "ids" else "long").alias(c) for c in names[1:])).schema
    return placed.join(shares, placed["source"].eqNullSafe(shares["queue"])).select("doc_id", "ids", "n_tokens", "at", "before", "after").mapInArrow(pieces, kind)
