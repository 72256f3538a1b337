"""The corpus operators applied to the tables under a root folder.

Every function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole
and returns one row per document, page or piece: digests and counts of what
the operator made, small enough to compare and to keep.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.storage import stored
from ..warehouse import shared_dir
from . import benchmark, lines, packing, pages, quality, repeats, scoring, search, shards, simhash, tokens, urls
from .tables import text_key


def prepare_workers(spark: SparkSession) -> None:
    """Let executors that see the driver's folders import this package there.

    Elsewhere the package is installed or passed with ``--py-files``.
    """
    here, env = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if here not in env.get("PYTHONPATH", "").split(":"):
        env["PYTHONPATH"] = ":".join(filter(None, (here, env.get("PYTHONPATH"))))


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share,
    and the SHA-256 of the text without those."""
    out = lines.drop_common_lines(read(spark, root, "documents", "doc_id", "text"), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what the quality rules measured, and whether it is kept."""
    measured = quality.measure(read(spark, root, "documents", "doc_id", "text")).drop("text")
    out = quality.judged(stored(measured, "measured"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its near-duplicate group."""
    docs = read(spark, root, "documents", "doc_id", "text")
    return simhash.near_duplicates(docs, max_bits=4, words_per_shingle=4).select("doc_id", "fingerprint", "component_id")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its shard of 24 with nearly equal bytes (copies of a text
    stay together) and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_key(F.col("text")).alias("copies"),
    )
    out = shards.balanced_shards(docs, "copies", "size", shards=24)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixture_packing(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its place in sequences of 4096 tokens that all
    have the corpus's mixture of sources, and a checksum of its ids."""
    docs = read(spark, root, "documents", "doc_id", "source", "text")
    out = packing.pack_sequences(docs, word_tokenizer(), length=4096, end_id=2)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, and return what the files
    hold: per document its position, number of ids and their checksum."""
    path = f"{shared_dir(spark)}/token-files/{uuid.uuid4().hex}"
    tokens.write_token_files(read(spark, root, "documents", "doc_id", "text"), path, word_tokenizer(), end_id=2)
    return tokens.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in passages of 13 words from a
    benchmark item, from which items, and whether that makes it contaminated."""
    docs = read(spark, root, "documents", "doc_id", "text")
    out = benchmark.benchmark_matches(docs, read(spark, root, "benchmark", "item_id", "text"), "doc_id", window=13)
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), benchmark.is_contaminated().alias("contaminated"),
    )


#: Sections of the web that are decided by hand: the host with its subdomains, and the start of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: whether its address is allowed, by rule or else by the model."""
    return urls.judge_urls(read(spark, root, "pages", "page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the text of its article."""
    out = pages.main_text(read(spark, root, "pages", "page_id", "url", "html"), output="main_text")
    return out.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it lies in passages of 400 bytes that occur
    more than once in the corpus, and the SHA-256 of the rest."""
    out = repeats.drop_repeats(read(spark, root, "documents", "doc_id", "text"), length=400)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the 50 documents that match its terms best."""
    docs, items = read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text")
    return search.best_documents(docs, items, top=50)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability by a language model that has learnt
    from nine tenths of the documents, and whether it is one of the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read(spark, root, "documents", "doc_id", "text").withColumn("learn", ~held_out)
    out = scoring.score_texts(docs, "learn")
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
