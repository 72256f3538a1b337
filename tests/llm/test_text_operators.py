"""Line, quality, near-duplicate, benchmark and passage operators against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import xxhash

from telco_warehouse.llm import benchmark, lines, quality, repeats, simhash

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def texts_of(corpus) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in corpus.collect()}


def test_common_lines_go_everywhere(corpus):
    texts = texts_of(corpus)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} - {""})
    got = {r["doc_id"]: r for r in lines.drop_common_lines(corpus, min_docs=10).collect()}
    assert max(held.values()) >= 10
    for i, text in texts.items():
        kept = [x for x in text.split("\n") if held[key(x)] < 10]
        assert (got[i]["text"], got[i]["n_lines"]) == ("\n".join(kept), text.count("\n") + 1)
        assert got[i]["n_dropped"] == text.count("\n") + 1 - len(kept)
        assert got[i]["_row"] == i


def test_quality_counts(corpus):
    got = {r["doc_id"]: r for r in quality.measure(corpus).collect()}
    for i, text in texts_of(corpus).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for j in range(n, n + 3)}
        full = [x for x in text.split("\n") if x.strip(SPACE)]
        expected = (len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected


def test_long_texts_have_no_false_repeats(spark):
    # Made-up text: the hashes of its first and last three words agree in their low 46 bits.
    text = "w9090389 b c " + "x " * 150_000 + "w23721304 b c"
    [row] = quality.measure(spark.createDataFrame([(text,)], "text string")).collect()
    assert (row["n_words"], row["n_repeat_words"]) == (150_006, 150_000)


def test_quality_keeps_good_documents_of_labelled_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {r["doc_id"] for r in quality.keep_good(docs).select("doc_id").collect()}
    long = {r["doc_id"] for r in quality.measure(docs).where(~quality.base_failed()).select("doc_id").collect()}
    labels = [r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect() if r["doc_id"] in long]
    assert sum((r["doc_id"] in kept) == bool(r["quality"]) for r in labels) >= 0.97 * len(labels)


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(corpus):
    prints = {i: fingerprint(t) for i, t in texts_of(corpus).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(corpus).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{f:016x}" for i, f in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    kept = simhash.keep_one_of_each(corpus)
    assert kept.columns == corpus.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_crowded_cells_are_split_without_losing_links(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    near = [int(0x123456789ABCDEF ^ (1 << int(a)) ^ (1 << int(b))) for a, b in rng.integers(0, 63, (300, 2))]
    far = rng.integers(0, 2**62, 300).tolist()
    prints = spark.createDataFrame([(x,) for x in {*near, *far}], "fp long")
    links = simhash.fingerprint_links(prints, 4, block=16).collect()
    root = {x: x for x in {*near, *far}}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(x) for x in near}) == 1
    assert len({find(x) for x in {*near, *far}}) == len(set(far)) + 1


@pytest.mark.parametrize(("window", "block"), [(5, 200_000), (13, 200_000), (5, 8)])
def test_benchmark_words_match_brute_force(spark, corpus, window, block):
    texts = texts_of(corpus)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
    items = [("b", " ".join(words(texts[2])[10:40])), ("a", "word"), ("c", None), ("d", "..."), ("b", "ha ha ha ha ha ha"), ("e", " ".join(words(texts[2])[20:50]))]
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in benchmark.benchmark_matches(corpus, table, "doc_id", window=window, block=block).collect()}
    phrases = [(i, tuple(w[n : n + window])) for i, t in items if t and (w := words(t)) for n in range(max(1, len(w) - window + 1))]
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, phrase in phrases:
            for n in range(len(own) - len(phrase) + 1):
                if tuple(own[n : n + len(phrase)]) == phrase:
                    found.add(item)
                    hit.update(range(n, n + len(phrase)))
        assert (got[doc]["n_words"], got[doc]["n_hit"], got[doc]["items"]) == (len(own), len(hit), sorted(found))


def test_benchmark_terms_close_to_each_other(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red big green blue"), (3, "red a b c d e green blue")], "doc_id long, text string")
    item = spark.createDataFrame([("i", "red green blue")], "item_id string, text string")
    hits = {slack: {r["doc_id"] for r in benchmark.benchmark_matches(docs, item, "doc_id", slack=slack).where("n_hit > 0").collect()} for slack in (0, 2)}
    assert hits == {0: {1}, 2: {1, 2}}


def test_repeated_passages_match_brute_force(corpus):
    texts = {i: t.encode() for i, t in texts_of(corpus).items()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    got = {r["doc_id"]: r for r in repeats.drop_repeats(corpus, length=400).collect()}
    for doc, text in texts.items():
        covered = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                covered[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        runs = len(re.findall(b"\1+", bytes(covered)))
        assert (bytes(got[doc]["kept"]), got[doc]["n_removed"], got[doc]["n_spans"]) == (kept, sum(covered), runs)


def test_empty_tables_stay_empty(nothing, spark):
    item = spark.createDataFrame([], "item_id string, text string")
    assert lines.drop_common_lines(nothing).count() == 0
    assert quality.keep_good(nothing).count() == 0
    assert simhash.keep_one_of_each(nothing).count() == 0
    assert benchmark.drop_contaminated(nothing, item).count() == 0
    assert benchmark.benchmark_matches(lines.drop_common_lines(nothing), item, "doc_id").count() == 0
    assert repeats.drop_repeats(nothing).count() == 0
