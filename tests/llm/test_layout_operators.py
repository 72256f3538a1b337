"""Sharding, packing, token files, page texts and address verdicts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telco_warehouse.llm import packing, pages, shards, tokens, urls
from telco_warehouse.operators.storage import shared_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(corpus):
    rows = {r["doc_id"]: r["text"] or "" for r in corpus.collect()}
    found = Tokenizer.from_file(TOKENIZER).encode_batch(list(rows.values()), add_special_tokens=False)
    return {i: np.array([*e.ids, 2], "<u4").tobytes() for i, e in zip(rows, found, strict=True)}


def test_words_get_the_ids_that_whole_texts_get():
    # Made-up text with letters and marks that tokenizers treat apart.
    texts = ["It's DON'T we're", "ÉCOLE Straße ǅ ΣΑΣ İi", "a.b,c!! <|endoftext|> x<|endoftext|>", "été 한국어 ﬁ", "1234 50% (ok) ***", "", "    x", "\x1cq"]
    encode = tokens.Encoder(open(TOKENIZER, encoding="utf-8").read(), None)
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert encode([t.encode() for t in texts]) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_codes_are_short_complete_and_limited():
    counts = np.array([0, *(2**i for i in range(30)), 5])
    lengths = tokens.code_lengths(counts, max_bits=9)
    assert lengths[0] == 0 and lengths.max() == 9
    assert sum(2.0 ** -lengths[lengths > 0]) == 1
    assert tokens.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_token_files_round_trip(spark, corpus, ids, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_IDS", 3000)
    path = f"{shared_dir(spark)}/test-token-files-{os.getpid()}"
    tokens.write_token_files(corpus, path, TOKENIZER, files=4)
    got = sorted(tokens.read_token_files(spark, path).collect())
    assert {r["doc_id"]: bytes(r["ids"]) for r in got} == ids
    before = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (before, len(ids[r["doc_id"]]) // 4)
        before += r["n_tokens"]


def test_packing_holds_every_token_once_in_one_mixture(corpus, ids):
    got = packing.pack_sequences(corpus, TOKENIZER, length=512).collect()
    total = sum(map(len, ids.values())) // 4
    sequences, documents, mixture = defaultdict(list), defaultdict(list), defaultdict(Counter)
    source = {r["doc_id"]: r["source"] for r in corpus.collect()}
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        mixture[r["sequence_id"]][source[r["doc_id"]]] += r["length"]
    assert {d: b"".join(i for _, i in sorted(p)) for d, p in documents.items()} == ids
    assert sorted(sequences) == list(range(-(-total // 512)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    for name in set(source.values()):
        shares = [m[name] for m in mixture.values()]
        assert max(shares) - min(shares) <= 1


def test_shards_are_level_and_keep_groups(spark):
    rows = spark.createDataFrame([(i, 150 + i * 37 % 100, None if i % 50 == 0 else str(i % 700)) for i in range(2000)], "id int, size long, g string")
    got = shards.balanced_shards(rows, "g", "size", shards=7, bin_size=150).collect()
    sums, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["g"]].add(r["shard"])
    sizes = Counter()
    for r in got:
        sizes[r["g"]] += r["size"]
    assert max(sums.values()) - min(sums.values()) < min(sizes.values())  # moving no group would level them more
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_addresses_follow_the_longest_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = [(1, "HTTP://A.Example.NET/en/1"), (2, "http://x.net/en/"), (3, "http://example.net"), (4, None), (5, "nonsense"), (6, "http://badexample.net/en/?q=/en/"), (7, "http://x.org/a#b")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules).collect()}
    assert [got[i]["rule"] for i in range(1, 8)] == ["example.net/en/", "net/", None, None, None, "net/", None]
    assert (got[1]["host"], got[1]["path"], got[1]["verdict"]) == ("a.example.net", "/en/1", "allow")
    assert {got[i]["verdict"] for i in (3, 4, 5, 7)} <= {"allow", "block"}
    assert (got[4]["host"], got[7]["path"]) == ("", "/a")


def test_articles_come_without_the_rest_of_the_page(spark):
    # Made-up pages of two hosts; the second one marks its article by no element.
    one = "<html><body><nav><a>Home {i}</a></nav><article><h1>Title {i}</h1><p>Some <b>te</b>xt &amp; {i}<p>more<br>lines<div class='comments'>No {i}</div></article><aside>x{i}</aside></body>"
    two = "<div class='menu'>M{i}</div><div class='page'><div>Follow us today</div><div class='story'><p>Long story number {i} with many words</p></div></div><div id=footer>F{i}</div>"
    rows = [(i, f"http://{'one' if i % 2 else 'two'}.org/{i}", (one if i % 2 else two).replace("{i}", str(i))) for i in range(40)]
    rows += [(100, None, None), (101, "http://one.org/", ""), (102, "http://one.org/", "plain <text"), (103, "http://one.org/", "<script>x")]
    got = {r["page_id"]: r["main_text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i] == f"Title {i} Some text & {i} more lines" for i in range(1, 40, 2))
    assert all(got[i] == f"Long story number {i} with many words" for i in range(0, 40, 2))
    assert (got[100], got[101], got[102], got[103]) == ("", "", "plain <text", "")


def texts_of_pages(spark, sources: dict[str, list[str]]) -> dict[str, list[str]]:
    """The main text of every page, by host."""
    rows = [(i, f"http://{host}/{i}", source) for host, found in sources.items() for i, source in enumerate(found)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {(r["url"].split("/")[2], r["page_id"]): r["main_text"] for r in got}
    return {host: [texts[host, i] for i in range(len(found))] for host, found in sources.items()}


def test_names_of_outer_elements_do_not_exclude_the_article(spark):
    # Made-up pages.
    story = "<h1>Title {i}</h1><p>Story {i} of some length</p>"
    kinds = {
        "body.org": f"<body class='has-sidebar'><article>{story}</article><div class='sidebar'>Side {{i}}</div></body>",
        "wrapper.org": f"<body><div class='page-with-comments'><div class='text'>{story}</div><div class='comments'>First comment {{i}}</div></div></body>",
        "article.org": f"<body><article class='post tag-notice'>{story}</article><div id='comments'><article class='comment'>{'Much said {i} ' * 9}</article></div></body>",
    }
    got = texts_of_pages(spark, {host: [page.replace("{i}", str(i)) for i in range(12)] for host, page in kinds.items()})
    for host in kinds:
        assert got[host] == [f"Title {i} Story {i} of some length" for i in range(12)]


def test_all_parts_of_an_article_stay(spark):
    # Made-up pages.
    body = "<body><nav>Home</nav>{}<footer>About us</footer></body>"
    story = "<p>Story {i} with many different words</p>"
    kinds = {
        "section.org": f"<article>{story}<section class='related-work'><p>Others tried {{i}}</p></section><div class='related-posts'>More {{i}}</div></article>",
        "two.org": f"<article class='lead'><p>Lead {{i}}</p></article><article class='body'>{story}</article>",
        "main.org": f"<main><h1>Title {{i}}</h1><div>Follow us</div><article>{story}</article></main>",
        "header.org": f"<header><h2>Site</h2></header><article><header><h1>Title {{i}}</h1>By someone</header>{story}</article>",
    }
    got = texts_of_pages(spark, {host: [body.replace("{}", page).replace("{i}", str(i)) for i in range(12)] for host, page in kinds.items()})
    story = "Story 7 with many different words"
    assert {host: texts[7] for host, texts in got.items()} == {
        "section.org": f"{story} Others tried 7", "two.org": f"Lead 7 {story}", "main.org": f"Title 7 {story}", "header.org": f"Title 7 {story}",
    }


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages.
    copy = "<body><nav>Home</nav><div class='text'>The same long story on every copy of this page</div>{}</body>"
    post = "<body><div class='hint'>Follow us</div><div class='text'>Another story, number {}, of some length</div></body>"
    sources = {
        "copies.org": [copy.format("")] * 12,
        "counted.org": [copy.format(f"<div class='views'>{i}</div>") for i in range(12)],
        "posts.org": [post.format(i) for i in range(8)],
    }
    got = texts_of_pages(spark, sources)
    assert got["copies.org"] == ["The same long story on every copy of this page"] * 12
    assert all(text.startswith("The same long story on every copy of this page") for text in got["counted.org"])
    assert got["posts.org"] == [f"Another story, number {i}, of some length" for i in range(8)]


def test_articles_in_several_elements_stay_whole(spark):
    # Made-up pages.
    page = (
        "<title>Site {i}</title><div class='top'><ul><li>Home<li>News</ul></div>"
        "<div class='post'><h1>Title {i}</h1><div class='lead'>Lead {i}</div><div class='text'>A long story, number {i}, in many more words than that</div></div>"
    )
    few, many = ([page.replace("{i}", str(i)) for i in range(n)] for n in (3, 12))
    # One page has an element that no other has.
    many.append(page.replace("{i}", "12").replace("<div class='post'>", "<p>News!</p><div class='post'>"))
    got = texts_of_pages(spark, {"few.org": few, "many.org": many})
    whole = [f"Title {i} Lead {i} A long story, number {i}, in many more words than that" for i in range(13)]
    assert got == {"few.org": whole[:3], "many.org": [*whole[:12], f"News! {whole[12]}"]}


def test_empty_tables_stay_empty(nothing, spark):
    assert shards.balanced_shards(nothing, "text", "doc_id").count() == 0
    assert packing.pack_sequences(nothing, TOKENIZER).count() == 0
    path = f"{shared_dir(spark)}/test-empty-files-{os.getpid()}"
    tokens.write_token_files(nothing, path, TOKENIZER)
    assert tokens.read_token_files(spark, path).count() == 0
    none = spark.createDataFrame([], "page_id int, url string, html string")
    assert pages.main_text(none).count() == 0
    assert urls.judge_urls(none, {"net/": "block"}).count() == 0
