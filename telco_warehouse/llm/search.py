"""Rank all documents for each query text and keep the best ones.

A document scores the summed weight of the query terms it holds, more for
repeated terms and less in a long document.  That is the product of two
vectors: the query's term weights and the document's impacts.  Comparing every
pair is avoided by the length of the impact vectors:

1. Documents are put in buckets by length, longest first.  The longest ones are
   scored first, which gives every query a score that the rest must reach.
2. A product is never more than the product of both lengths (Cauchy-Schwarz),
   so a bucket whose length can't reach that score is passed over.
3. Inside a bucket the heaviest terms of a query are multiplied out; with the
   length of what is left of the query they bound the whole score.
4. Documents that may still reach it are scored exactly, in integers.

Queries are taken in blocks of bounded text, whose terms every task holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.storage import stored

#: Bytes of query text that one pass over the documents searches for.
BLOCK_BYTES = 1 << 18
#: Numbers in the table of impacts that a task multiplies at once.
TABLE_SIZE = 1 << 22
#: Each bucket of documents is this much longer than the next.
BUCKET_STEP = 1.1
#: The longest documents, as a share of all, set the scores that the others must reach.
HEAD_SHARE = 0.01

#: Bytes of a term stay, A-Z lower-cased; every other ASCII character separates terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode().translate(_FOLD).split()


@dataclass
class Queries:
    """One block of queries as weights over its terms."""

    rows: list[np.ndarray]  # the terms of each query, by their numbers in the block
    weight: np.ndarray  # of each term

    def __post_init__(self) -> None:
        root = np.sqrt(self.weight)
        self.length = np.array([np.sqrt(self.weight[r].sum()) for r in self.rows])
        self.heavy = np.zeros((len(self.weight), len(self.rows)), np.float32)
        self.rest = np.zeros(len(self.rows))
        for q, r in enumerate(self.rows):
            ranked = r[np.argsort(-self.weight[r], kind="stable")]
            left = np.sqrt(np.cumsum(self.weight[ranked][::-1])[::-1])
            few = int(np.searchsorted(-left, -self.length[q] / 4))  # what is left has under a quarter of the length
            self.heavy[ranked[:few], q] = root[ranked[:few]]
            self.rest[q] = left[few] if few < len(left) else 0.0


def _count_terms(docs: DataFrame, id_col: str, text: str, known: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: all terms of a document with repeats, and how
    often it holds each known one.  Documents without terms are left out."""
    fields = [docs.schema[id_col], *T.StructType.fromDDL("n long, terms array<int>, counts array<int>")]
    schema = T.StructType([T.StructField("id", fields[0].dataType), *fields[1:]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = np.zeros(batch.num_rows, np.int64), []
            for i, text in enumerate(batch.column(1)):
                words = terms(text.as_py() or "")
                n[i] = len(words)
                hits = np.array([c for c in map(known.get, words) if c is not None], np.int64)
                found.append(hits + i * len(known))
            key, times = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (key % max(len(known), 1), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], names=schema.names).filter(pa.array(n > 0))

    return stored(docs.select(id_col, text).mapInArrow(count, schema), "term-counts")


def _impacts(counts: DataFrame, weight: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``(id, length, terms, impacts)`` of the documents that hold a term of some weight."""
    schema = T.StructType([counts.schema["id"], *T.StructType.fromDDL("length double, terms array<int>, impacts array<int>")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, times = batch.column(2), np.asarray(batch.column(3).flatten()).astype(np.int64)
            sizes = np.diff(np.asarray(lists.offsets))
            mean = 50 + 50 * np.asarray(batch.column(1)) * n_docs // n_terms
            impact = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(mean, sizes))
            squares = np.concatenate(([0.0], np.cumsum(weight[np.asarray(lists.flatten())] * impact.astype(float) ** 2)))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            length = np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0)) * (1 + 1e-6)
            made = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(impact.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), lists, made], names=schema.names)

    known = counts.where(F.col("id").isNotNull() & (F.size("terms") > 0))
    return stored(known.mapInArrow(measure, schema).where("length > 0"), "impacts")


def _best(impacts: DataFrame, queries: Queries, floor: np.ndarray, top: int) -> DataFrame:
    """``(query, id, score)``: each task's best documents that reach the query's ``floor``."""
    schema = T.StructType([T.StructField("query", T.IntegerType()), impacts.schema["id"], T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(queries.weight)
        root, need = np.sqrt(queries.weight), floor.astype(float)
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.rows)
        for batch in batches:
            ids, length = batch.column(0).to_numpy(zero_copy_only=False), np.asarray(batch.column(1))
            offsets = np.asarray(batch.column(2).offsets) - batch.column(2).offsets[0].as_py()
            codes, values = (np.asarray(batch.column(c).flatten()) for c in (2, 3))
            order = np.argsort(-length, kind="stable")
            for start in range(0, len(order), step := max(TABLE_SIZE // width, 1)):
                docs = order[start : start + step]
                able = np.flatnonzero(queries.length * length[docs[0]] >= need)
                if not len(able):
                    break  # the documents after these are shorter still
                table = np.zeros((len(docs), width), np.int64)
                for row, d in enumerate(docs):
                    table[row, codes[offsets[d] : offsets[d + 1]]] = values[offsets[d] : offsets[d + 1]]
                partly = (table * root).astype(np.float32) @ queries.heavy[:, able]
                bound = partly * (1 + 1e-4) + queries.rest[able] * length[docs][:, None]
                for column, q in enumerate(able):
                    rows = np.flatnonzero(bound[:, column] >= need[q])
                    terms_of = queries.rows[q]
                    score = table[np.ix_(rows, terms_of)] @ queries.weight[terms_of]
                    good = (score >= need[q]) & (score > 0)
                    if good.any():
                        scores = np.concatenate((best[q][0], score[good]))
                        names = np.concatenate((best[q][1].astype(ids.dtype), ids[docs[rows[good]]]))
                        first = np.lexsort((names, -scores))[:top]
                        best[q] = scores[first], names[first]
                        if len(first) == top:
                            need[q] = max(need[q], float(best[q][0][-1]))
        for q, (scores, names) in enumerate(best):
            if len(scores):
                columns = [pa.array(np.full(len(scores), q, np.int32)), pa.array(names, batch.schema.field(0).type), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return impacts.mapInArrow(search, schema)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, names: list, texts: list[set[bytes]], id_col: str, text: str, top: int) -> DataFrame | None:
    """The ranked documents of one block of queries; None if nothing can match."""
    known = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    if not known:
        return None
    counts = _count_terms(docs, id_col, text, known)
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(known))])
    queries = Queries([np.array(sorted(known[t] for t in words), np.int64) for words in texts], weight)
    if not held:
        return None

    impacts = _impacts(counts, weight, n_docs, n_terms)
    bucket = F.floor(F.log(BUCKET_STEP, "length"))
    sizes = sorted(impacts.groupBy(bucket.alias("b")).count().collect(), reverse=True)
    first, held_by_head = None, 0
    for first, n in sizes:
        held_by_head += n
        if held_by_head >= max(HEAD_SHARE * n_docs, 20 * top):
            break
    if first is None:
        return None
    head = stored(_ranked(_best(impacts.where(bucket >= first), queries, np.zeros(len(names), np.int64), top), top), "head")
    floor = np.zeros(len(names), np.int64)
    for q, score in head.where(F.col("rank") == top).select("query", "score").collect():
        floor[q] = score
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.nanmin(np.where(queries.length > 0, floor / queries.length, np.nan))
    rest = _best(impacts.where((bucket < first) & (F.col("length") >= float(reach))), queries, floor, top)
    label = docs.sparkSession.createDataFrame(list(enumerate(names)), T.StructType([T.StructField("query", T.IntegerType()), T.StructField("name", T.StringType())]))
    return _ranked(head.drop("rank").unionByName(rest), top).join(F.broadcast(label), "query").drop("query")


def best_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text", top: int = 50,
) -> DataFrame:
    """``(<query_id>, rank, <id_col>, score)``: each query's ``top`` documents
    with a score above 0, highest first and equal scores by ascending id.

    The text of NULL holds no terms.  Queries that share an id (NULL included)
    are searched as one, with the terms of all of them.  Documents that share an
    id are ranked one by one; one without an id counts, but is not returned.
    Empty tables give no rows.  Other columns of either table are not read.
    """
    spark, kind = docs.sparkSession, queries.schema[query_id].dataType
    asked = queries.select(F.col(query_id).cast("string").alias("name"), F.coalesce(query_text, F.lit("")).alias("text"))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        texts: dict[str | None, set[bytes]] = {}
        for name, words in asked.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(name, set()).update(terms(words))
        ranked = _search_block(docs, list(texts), list(texts.values()), id_col, text, top) if texts else None
        if ranked is not None:
            found.append(stored(ranked, "ranked"))
    out = found[0] if found else spark.createDataFrame([], T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.LongType()),
        T.StructField("rank", T.IntegerType()), T.StructField("name", T.StringType()),
    ]))
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("name").cast(kind).alias(query_id), "rank", F.col("id").alias(id_col), "score")
