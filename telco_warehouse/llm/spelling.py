"""Group the spelling variants of words: those one inserted, deleted or replaced
character apart.

All words form a trie, held as a table of edges.  An edge leads from one node to
the next at which words part or end, and is labelled with the characters between.
The search moves all words down the trie at once, one join with the edges per
level.  Its states are (word, position, node, edits):

* a state without an edit follows the word itself.  At each node it also tries
  every other edge, taking one edit to get along its label;
* a state with an edit must match the rest exactly, so it joins on the next
  character too;
* states that end at the end of a word are neighbours of theirs.

Each pair of neighbours is found from one side only, by deleting a character or
replacing it by a greater one.  States whose node holds no word of the right
length are dropped at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.storage import stored

#: Different words that a task counts before it hands them on.
HELD_WORDS = 1_000_000
#: Edges of one level that are sent to every worker, at most.
BROADCAST_EDGES = 100_000


def word_pattern(min_letters: int = 1) -> re.Pattern:
    """Runs of Latin letters in a text whose A-Z are lower-cased."""
    return re.compile("[a-z\u00C0-\u00FF]{%d,}" % min_letters)


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 1) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` letters occurs.

    Words are runs of Latin letters, A-Z lower-cased; the text of NULL has none."""

    words = word_pattern(min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])
            total.clear()
            return rows

        for batch in batches:
            for value in batch.column(0).to_pylist():
                total.update(words.findall((value or "").encode().lower().decode()))  # bytes: A-Z only
                if len(total) > HELD_WORDS:
                    yield counted()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(word: str) -> np.ndarray:
    """The hash of every beginning of ``word``, itself included."""
    if not word:
        return np.zeros(1, np.int64)
    points = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    mixed = (points + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    sums = np.cumsum((mixed ^ mixed >> np.uint64(29)) * np.multiply.accumulate(np.full(len(points), 0x9E3779B97F4A7C15, np.uint64)))
    return ((sums ^ sums >> np.uint64(32)) * np.uint64(0x165667B19E3779F9)).view(np.int64)


@F.pandas_udf(T.LongType())
def _end_node(words: pd.Series) -> pd.Series:
    """The trie node at which each word ends; it stands for the word."""
    return pd.Series([_nodes(w)[-1] for w in words], dtype="int64")


def _places(words: DataFrame) -> DataFrame:
    """``(id, size, at, node, next)``: for every place in every word after its first
    character, the node there and the character that follows (NULL at the end)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            sizes = np.fromiter(map(len, texts), np.int32, len(texts))
            at = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes])
            following = [c for word in texts for c in (*word[1:], None)]
            columns = [np.repeat(np.asarray(batch.column("id")), sizes), np.repeat(sizes, sizes), at, np.concatenate([_nodes(w) for w in texts])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(following, pa.string())], names=["id", "size", "at", "node", "next"])

    return words.select("id", "word").mapInArrow(split, "id long, size int, at int, node long, next string")


def _edges(words: DataFrame) -> DataFrame:
    """``(level, parent, first, label, child, ends, least, most, nexts)``: ``ends``
    tells whether a word ends at the child, ``least`` and ``most`` how long the
    words below are, ``nexts`` which characters follow."""
    places = stored(_places(words), "trie-places")
    nodes = places.groupBy("node").agg(
        (F.count("next") < F.count(F.lit(1))).alias("ends"), F.concat_ws("", F.collect_set("next")).alias("nexts"),
        F.min("size").alias("least"), F.max("size").alias("most"),
    )
    kept = places.select("id", "at", "node").join(nodes.where(F.col("ends") | (F.char_length("nexts") > 1)), "node")
    path = Window.partitionBy("id").orderBy("at")
    steps = kept.select(
        "*", F.row_number().over(path).alias("level"), F.lag("node", 1, 0).over(path).alias("parent"), F.lag("at", 1, 0).over(path).alias("start")
    )
    # All words through a node came the same way; any one of them has the label.
    same = ("level", "parent", "start", "at", "ends", "nexts", "least", "most")
    one = steps.groupBy(F.col("node").alias("child")).agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in same))
    label = F.substring("word", F.col("start") + 1, F.col("at") - F.col("start"))
    return one.join(words, "id").select("level", "parent", F.substring(label, 1, 1).alias("first"), label.alias("label"), "child", "ends", "least", "most", "nexts")


def neighbours(words: DataFrame) -> DataFrame:
    """``(a, b)``: the ids of every two words one edit apart, in both orders.

    ``words`` are different and not empty, each with the node at its end as ``id``."""
    edges = stored(_edges(words), "trie")
    levels = dict(edges.groupBy("level").count().collect())
    states = words.select("id", "word", F.lit(0).alias("at"), F.lit(0).cast("long").alias("node"), F.lit(False).alias("edited"), F.char_length("word").alias("goal"))
    found = []
    for level in sorted(levels):
        here = edges.where(F.col("level") == level).drop("level")
        states = stored(_descend(states.drop("ends"), F.broadcast(here) if levels[level] <= BROADCAST_EDGES else here), "frontier")
        left = F.char_length("word") - F.col("at")
        found.append(states.where("ends").where(left == F.when(F.col("edited"), 0).otherwise(1)).select(F.col("id").alias("a"), F.col("node").alias("b")))
    if not found:
        return states.select(F.col("id").alias("a"), F.col("node").alias("b")).where("false")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _descend(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further down, without those that lead nowhere."""

    def ahead(n: Column) -> Column:
        return F.substring("word", F.col("at") + 1, n)

    size, label, word_size = F.char_length("label"), F.col("label"), F.char_length("word")
    along, longer = ahead(size), ahead(size + 1)

    def alive(to: Column, goal: Column) -> Column:
        """Whether a word of ``goal`` characters may continue so after an edit."""
        at = F.col("at") + to
        follows = (at < word_size) & F.contains("nexts", F.substring("word", at + 1, F.lit(1)))
        return (F.col("least") <= goal) & (F.col("most") >= goal) & (follows | (F.col("ends") & (at == word_size)))

    def step(to: Column, edited: bool, goal: Column) -> Column:
        return F.struct((F.col("at") + to).alias("at"), F.lit(edited).alias("edited"), goal.alias("goal"))

    # A word without an edit so far may still lose a character.
    whole = (F.col("least") <= word_size) & (F.col("most") >= word_size - 1) & (F.col("at") + size < word_size)
    replaced = alive(size, word_size) & (along < label) & (F.levenshtein(along, label, 1) == 1)
    deleted = alive(size + 1, word_size - 1) & (F.levenshtein(longer, label, 1) == 1)
    moves = F.when(along == label, F.when(whole, F.array(step(size, False, word_size)))).otherwise(
        F.array_compact(F.array(F.when(replaced, step(size, True, word_size)), F.when(deleted, step(size + 1, True, word_size - 1))))
    )
    free = states.where("not edited").drop("edited", "goal").join(edges, F.col("node") == F.col("parent"))
    free = free.select("id", "word", F.explode(moves).alias("move"), "child", "ends").select("id", "word", "move.*", "child", "ends")
    bound = states.where("edited").join(edges, (F.col("node") == F.col("parent")) & (ahead(F.lit(1)) == F.col("first")))
    bound = bound.where((along == label) & alive(size, F.col("goal"))).select("id", "word", (F.col("at") + size).alias("at"), "edited", "goal", "child", "ends")
    return free.unionByName(bound).withColumnRenamed("child", "node")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each of the different ``words``.

    ``n_near`` counts a word's neighbours.  Its ``form`` is the most frequent one
    (the first in code-point order if several are), if that is at least ``ratio``
    times as frequent as the word itself; else NULL.  Following forms to the last
    leads to ``root``.  Empty words have no neighbours, other columns are not read.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words.where("word is not null").select(_end_node("word").alias("id"), "word", "n"), "words")
    pairs = neighbours(words.where("word != ''").select("id", "word"))
    ranked = F.struct((-F.col("n")).alias("n"), F.col("word").alias("word"), F.col("id").alias("id"))
    best = pairs.join(words, F.col("b") == F.col("id")).groupBy("a").agg(F.count(F.lit(1)).alias("n_near"), F.min(ranked).alias("best"))
    near = words.join(best, F.col("id") == F.col("a"), "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")
    )
    near = stored(near, "forms")

    # Counts grow by the ratio from form to form, which bounds the way to the last
    # one; each pass doubles how far a word has come.
    links = near.where("best is not null").select("id", F.col("best.id").alias("to"))
    top = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(max(top, 1), ratio) + 1).bit_length()):
        onward = links.select(F.col("id").alias("to"), F.col("to").alias("further"))
        links = stored(links.join(onward, "to", "left").select("id", F.coalesce("further", "to").alias("to")), "roots")
    last = links.join(words.select(F.col("id").alias("to"), F.col("word").alias("root")), "to").select("id", "root")
    return near.join(last, "id", "left").select(
        "word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"), F.coalesce("root", "word").alias("root")
    )
