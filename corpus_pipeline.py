"""A training corpus from raw documents, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, root)`` and
works on everything that its predecessor kept; ``root`` holds the tables that
a stage reads besides the documents.  All but the last return the columns of
``docs``.  The last returns pieces of documents, packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telco_warehouse.llm import benchmark, lines, packing, quality, queries, simhash
from telco_warehouse.operators.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules find probably bad."""
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that ten or more of the remaining documents share."""
    return lines.drop_common_lines(docs, min_docs=10).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    queries.prepare_workers(spark)
    return simhash.keep_one_of_each(docs, max_bits=4, words_per_shingle=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in a benchmark."""
    return benchmark.drop_contaminated(docs, queries.read(spark, root, "benchmark", "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 4096."""
    queries.prepare_workers(spark)
    return packing.pack_sequences(docs, queries.word_tokenizer(), length=4096)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; every result is stored
    before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
