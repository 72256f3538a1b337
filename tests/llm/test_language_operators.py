"""Ranked search, text scores and spelling variants against brute force.  All
texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from conftest import prose

from telco_warehouse.llm import pages, quality, repeats, scoring, search, spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


# -- ranked search -------------------------------------------------------------------
def ranked(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    terms = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))) for d, t in docs}
    n_docs, n_terms = sum(1 for t in terms.values() if t), sum(sum(t.values()) for t in terms.values())
    found = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for t in terms.values() if t[term]) + 1)))
            for d, t in terms.items():
                if t[term]:
                    mean = 50 + 50 * sum(t.values()) * n_docs // n_terms
                    scores[d] += weight * (1_000_000_000 * t[term] // (1000 * t[term] + 20 * mean))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        found |= {(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize(("block_bytes", "table_size"), [(1 << 18, 1 << 22), (200, 100)])
def test_search_matches_brute_force(spark, corpus, monkeypatch, block_bytes, table_size):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "TABLE_SIZE", table_size)
    items = [("a", "Alpha beta99, cut"), ("b", "word"), ("b", "Mü tail"), ("c", None), ("d", "..."), ("e", "unheard"), ("f", prose(3, 50))]
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    got = search.best_documents(corpus, queries, top=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    joined = {i: " ".join(t or "" for j, t in items if j == i) for i, _ in items}
    expected = ranked([(r["doc_id"], r["text"]) for r in corpus.collect()], joined, top=4)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 8


def test_search_ranks_copies_by_id(spark):
    docs = spark.createDataFrame([(i, "red green") for i in range(300, 0, -1)] + [(None, "red"), (0, "blue")], "doc_id long, text string")
    got = search.best_documents(docs, spark.createDataFrame([(7, "red")], "item_id int, text string"), top=5)
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in got.collect()) == [(7, i, i) for i in range(1, 6)]


# -- text scores ---------------------------------------------------------------------
def test_scores_by_single_words_are_exact(spark, corpus):
    docs = corpus.selectExpr("doc_id", "text", "doc_id % 3 > 0 as learn", "_row as score")
    got = {r["doc_id"]: r for r in scoring.score_texts(docs, "learn").collect()}
    texts = {r["doc_id"]: [*words_of(r["text"]), " "] for r in corpus.collect()}
    seen = Counter(w for d, t in texts.items() if d % 3 for w in t)
    total = sum(seen.values())
    for d, text in texts.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in text)
        assert got[d]["base_score"] == pytest.approx(base)
        assert (got[d]["n_tokens"], got[d]["n_known"], got[d]["train_tokens"]) == (len(text), sum(w in seen for w in text), total)


def test_model_predicts_texts_like_those_it_learnt(spark, monkeypatch):
    monkeypatch.setattr(scoring, "CHUNK", 500)
    monkeypatch.setattr(scoring, "BLOCK_RUNS", 300)
    song = "the old man and the sea and the young man by the shore"
    rows = [(i, " ".join(song.split()[i % 5 :]), True) for i in range(200)] + [(998, song, False), (999, " ".join(sorted(song.split())), False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(4)
    spread, sent = ({r["doc_id"]: r["score"] for r in scoring.score_texts(docs, "learn", broadcast_bytes=b).collect()} for b in (0, 1 << 20))
    assert spread == pytest.approx(sent)
    assert sent[998] > sent[999] + 5


def test_filter_errs_upwards_only():
    rng = np.random.default_rng(1)
    runs = np.unique(rng.integers(0, 2**32, 20_000, dtype=np.uint32))
    times = rng.geometric(0.3, len(runs))
    packed = scoring.make_filter(runs[::2], times[::2])
    levels = scoring.find_levels(runs, packed)
    right = np.floor(np.log2(times[::2])) + 1
    assert (levels[::2] >= right).all() and (levels[::2] == right).mean() > 0.95
    assert (levels[1::2] > 0).mean() < 0.05


# -- spelling variants -----------------------------------------------------------------
def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("sent", [100_000, 0])
def test_variants_match_all_pairs(spark, monkeypatch, sent):
    monkeypatch.setattr(spelling, "BROADCAST_EDGES", sent)
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 7))) for _ in range(150)} | {"", "x" * 3000, "x" * 2999, "x" * 2000 + "y" + "x" * 999, "\U0001f600a"}
    counts = {w: int(rng.integers(1, 400)) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, form string")
    got = {r["word"]: r for r in spelling.group_variants(table, ratio=2).collect()}
    assert got.keys() == counts.keys()
    form = {}
    for w in counts:
        others = [o for o in counts if w and o and near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
        assert (got[w]["n_near"], got[w]["form"], got[w]["form_n"]) == (len(others), form[w], counts.get(form[w]))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        assert got[w]["root"] == root


def test_words_are_counted_in_whole_texts(corpus):
    got = {r["word"]: r["n"] for r in spelling.count_words(corpus, min_letters=3).collect()}
    expected = Counter(w for r in corpus.collect() for w in re.findall("[a-z\u00C0-\u00FF]+", (r["text"] or "").translate(LOWER)) if len(w) >= 3)
    assert got == expected


# -- all -------------------------------------------------------------------------------
def test_empty_tables_give_no_rows(spark, nothing):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert search.best_documents(nothing, items).count() == 0
    assert search.best_documents(nothing, items.where("false")).count() == 0
    assert scoring.score_texts(nothing.selectExpr("doc_id", "text", "true as learn"), "learn").count() == 0
    assert spelling.group_variants(spelling.count_words(nothing)).count() == 0


def test_other_columns_may_have_any_name(spark, corpus):
    docs = corpus.selectExpr("doc_id", "text", "doc_id as _words", "doc_id as _windows", "doc_id as _twice", "doc_id as _cuts")
    assert all(r["_words"] == r["_windows"] == r["_twice"] == r["doc_id"] for r in quality.measure(docs).collect())
    assert all(r["_cuts"] == r["doc_id"] for r in repeats.drop_repeats(docs).collect())
    page = spark.createDataFrame([(1, "http://a.org/", "<p>Text</p>", 5, 6)], "page_id int, url string, html string, model int, facts int")
    assert [tuple(r)[3:] for r in pages.main_text(page).collect()] == [(5, 6, "Text")]


def test_quality_knows_full_stops_of_other_scripts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {r[0] for r in quality.keep_good(docs).select("doc_id").collect()}
    hindi = docs.selectExpr("doc_id", "if(doc_id % 20 = 0, replace(text, '.', '।'), text) as text")
    assert {r[0] for r in quality.keep_good(hindi).select("doc_id").collect()} == kept
