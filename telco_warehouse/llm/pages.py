"""The main text of web pages, by induction of each host's wrapper.

Pages of one host are filled into the same template.  Every page is reduced to
a tree of slots (elements of the same kind under one parent are one slot), and
the trees of a host are aligned with its most common one by simple tree
matching.  A slot with the same text on pages that differ elsewhere belongs to
the template, while copies of a page say nothing about it; the slots that vary
hold content.  The article is what ``article`` elements or a ``main`` element
hold, with its headline, or, without one, all that varies outside menus,
adverts and the like.

Pages meet only in one row per host and layout, so a host may have any number
of pages; each page is then read again with its host's wrapper beside it.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import unused_name
from .urls import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: Elements within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and class or id words that hold no article text.
NO_ARTICLE = set("aside button dialog footer form head header menu nav select title".split())
NO_ARTICLE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead "
    "menu nav navbar navigation newsletter notice notices notification pagination pager popup promo related search share sharing sidebar "
    "signup social sponsor sponsored subscribe teaser teasers toolbar widget widgets".split()
)
#: Names of an article's own sections that hold one of these words.
ARTICLE_NAMES = re.compile(r"\brelated[-_ ]?(?:works?|research|literature|studies)\b")
HEADLINES = set("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is prose even if all pages of a host share it.
PROSE = set("article blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li main p pre td".split())
#: A slot's text counts as part of the template if at least this many pages share it ...
TEMPLATE_PAGES = 8
#: ... and these pages have at least this many different texts.
TEMPLATE_TEXTS = 5
#: Pages that share more than this many times the text in which they differ are copies with small changes.
COPIES_SHARE = 4

NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page:
    """A page as slots and pieces of text.

    ``slots`` has ``(parent, label)`` in order of appearance, the first one
    being the page itself; ``pieces`` has ``(slot, text)`` in page order.
    """

    def __init__(self, source: str):
        self.slots, self.pieces = [(-1, "")], []
        found: dict[tuple[int, str], int] = {}
        open_tags: list[tuple[str, int]] = [("", 0)]
        at = 0
        for m in TOKEN.finditer(source):
            if m.start() > at:
                self.pieces.append((open_tags[-1][1], source[at : m.start()]))
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag not in INLINE:
                self.pieces.append((open_tags[-1][1], " "))
            if m[2]:
                depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), 0)
                # An inline end tag closes nothing beyond its own paragraph.
                if depth and (tag not in INLINE or all(t in INLINE for t, _ in open_tags[depth:])):
                    del open_tags[depth:]
                continue
            if tag in VOID:
                continue
            if tag not in INLINE:
                # A new block ends an open paragraph, a new item the one before it.
                closes = tag if tag in ("li", "td", "th", "tr", "dd", "dt", "option") else "p"
                for d in range(len(open_tags) - 1, 0, -1):
                    if open_tags[d][0] == closes:
                        del open_tags[d:]
                        break
                    if open_tags[d][0] not in INLINE and closes != "p" or open_tags[d][0] in ("td", "article", "div", "section"):
                        break
            told = " ".join(a or b or c for a, b, c in NAMED.findall(m[4])).lower() if "=" in m[4] else ""
            names = re.split(r"[^a-z0-9]+", ARTICLE_NAMES.sub("", told)) if told else []
            dull = tag in NO_ARTICLE or not NO_ARTICLE_WORDS.isdisjoint(names)
            slot = self.headline_parent(open_tags) if tag in HEADLINES else open_tags[-1][1]
            if tag not in INLINE or dull:
                # Telling names first, so that they are never left out.
                told = sorted({n for n in names if n.isalpha()}, key=lambda n: (n not in NO_ARTICLE_WORDS, n))
                label = ".".join([tag, *told[:3]])
                key = (slot, label)
                if key not in found:
                    found[key] = len(self.slots)
                    self.slots.append(key)
                slot = found[key]
            if not m[0].endswith("/>"):
                open_tags.append((tag, slot))
        if at < len(source):
            self.pieces.append((open_tags[-1][1], source[at:]))

    def headline_parent(self, open_tags: list[tuple[str, int]]) -> int:
        """The slot for a headline: that around the header, if it stands in the
        header of an article."""
        for d in range(len(open_tags) - 1, 0, -1):
            tag, slot = open_tags[d]
            if tag == "header":
                return open_tags[d - 1][1] if any(t == "article" for t, _ in open_tags[:d]) else open_tags[-1][1]
            if tag in NO_ARTICLE or has_dull_name(self.slots[slot][1]):
                break
        return open_tags[-1][1]

    def sizes(self) -> list[int]:
        """The length of each slot's text."""
        out = [0] * len(self.slots)
        for slot, text in self.pieces:
            out[slot] += 0 if text.isspace() else len(text)
        return out

    def layout(self) -> str:
        return " ".join(f"{parent}/{label}" for parent, label in self.slots[1:])


def slots_of(layout: str) -> list[tuple[int, str]]:
    return [(-1, ""), *((int(p), label) for p, _, label in (s.partition("/") for s in layout.split()))]


def align(slots: list[tuple[int, str]], model: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of equal slots that keeps
    order and parents, as slot to model slot."""
    below: tuple[dict, dict] = ({}, {})
    for tree, children in zip((slots, model), below, strict=True):
        for i, (parent, _) in enumerate(tree):
            children.setdefault(parent, []).append(i)
    size: dict[tuple[int, int], int] = {}
    best: dict[tuple[int, int], list[list[int]]] = {}
    todo = [(0, 0, False)]
    while todo:
        a, b, ready = todo.pop()
        mine, theirs = below[0].get(a, []), below[1].get(b, [])
        same = [(i, j) for i in mine for j in theirs if slots[i][1] == model[j][1]]
        if not ready:
            todo += [(a, b, True), *((i, j, False) for i, j in same)]
            continue
        score = [[0] * (len(theirs) + 1) for _ in range(len(mine) + 1)]
        for x, i in enumerate(mine):
            for y, j in enumerate(theirs):
                score[x + 1][y + 1] = max(score[x][y + 1], score[x + 1][y], score[x][y] + size.get((i, j), 0))
        size[a, b], best[a, b] = 1 + score[-1][-1], score
    pairs, todo = {0: 0}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        mine, theirs, score = below[0].get(a, []), below[1].get(b, []), best[a, b]
        x, y = len(mine), len(theirs)
        while x and y:
            if score[x][y] == score[x - 1][y]:
                x -= 1
            elif score[x][y] == score[x][y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                pairs[mine[x]] = theirs[y]
                todo.append((mine[x], theirs[y]))
    return pairs


def dull_slots(slots: list[tuple[int, str]], weights: list[int]) -> list[bool]:
    """Which slots hold no article text, by their element or a word of its names.

    A word as in ``<body class="has-sidebar">`` says nothing about an element
    that holds half of the weight in ``article`` and ``main`` elements, or half
    of all weight if there are none.  For this, text counts a quarter for each
    such word around it, so that long comments do not outweigh the article.
    """
    never, words, marked = [False] * len(slots), [0] * len(slots), [False] * len(slots)
    total, in_marked = [0.0] * len(slots), [0.0] * len(slots)
    for i, (parent, label) in enumerate(slots[1:], 1):
        tag = label.partition(".")[0]
        never[i] = never[parent] or tag in NO_ARTICLE
        words[i] = words[parent] + has_dull_name(label)
        marked[i] = marked[parent] or tag in ("article", "main")
    for i in range(len(slots) - 1, -1, -1):
        if not never[i]:
            own = weights[i] / 4 ** words[i]
            total[i] += own
            in_marked[i] += own if marked[i] else 0
            if i:
                total[slots[i][0]] += total[i]
                in_marked[slots[i][0]] += in_marked[i]
    held = in_marked if in_marked[0] else total
    dull = never
    for i, (parent, label) in enumerate(slots[1:], 1):
        dull[i] = never[i] or dull[parent] or (has_dull_name(label) and not 2 * held[i] >= held[0] > 0)
    return dull


def article_slots(slots: list[tuple[int, str]], weights: list[int], dull: list[bool]) -> tuple[list[int], set[int]]:
    """The slots of the article, the heaviest first, and slots in them whose
    own text is not part of it.

    All ``article`` elements with weight count whole, and so does a main
    headline beside them in ``main``; else the heaviest ``main`` element.
    Without any it is the page, less the elements without weight beside those
    with most of it.
    """
    total = [0 if d else w for w, d in zip(weights, dull, strict=True)]
    for i in range(len(slots) - 1, 0, -1):
        total[slots[i][0]] += total[i]
    tags, in_main = [label.partition(".")[0] for _, label in slots], [False] * len(slots)
    for i, (parent, _) in enumerate(slots[1:], 1):
        in_main[i] = in_main[parent] or tags[i] == "main"
    for tag in ("article", "main"):
        named = sorted((i for i, t in enumerate(tags) if t == tag and not dull[i]), key=lambda i: (-total[i], i))
        if named:
            more = [i for i in named[1:] if total[i]] if tag == "article" else []
            heads = [i for i, t in enumerate(tags) if t == "h1" and in_main[i] and total[i] and not dull[i]]
            return [named[0], *more, *heads], set()
    prose = [label.partition(".")[0] in PROSE for _, label in slots]
    beside, at = set(), 0
    while heavy := [i for i, (parent, _) in enumerate(slots) if parent == at and total[i] >= 0.7 * total[0] > 0 and not prose[i]]:
        # Prose without weight may belong to an article that has begun.
        begun = total[heavy[0]] < total[0]
        beside |= {i for i, (parent, _) in enumerate(slots) if i and parent == at and not total[i] and not (begun and prose[i])}
        at = heavy[0]
    for i, (parent, _) in enumerate(slots):
        if parent in beside:
            beside.add(i)
    return [0], beside


def shared_slots(slots: list[tuple[int, str]], facts: list[dict]) -> set[int]:
    """The slots with one text on pages that differ elsewhere; none if the
    pages are copies, or nearly so."""
    chars = [0] * len(slots)
    for f in facts:
        chars[f["at"]] = f["chars"]
    dull = dull_slots(slots, chars)
    same = {f["at"] for f in facts if f["same"] and f["texts"] > 1}
    shared = sum(c for i, c in enumerate(chars) if i in same and not dull[i])
    varying = sum(c for i, c in enumerate(chars) if i not in same and not dull[i])
    # A few pages may also be versions of one page, so they must differ in more.
    many = any(f["pages"] >= TEMPLATE_PAGES and f["texts"] >= TEMPLATE_TEXTS for f in facts)
    return same if shared <= varying * (COPIES_SHARE if many else 1) else set()


def has_dull_name(label: str) -> bool:
    return not NO_ARTICLE_WORDS.isdisjoint(label.split(".")[1:])


def article_text(page: Page, model: list[tuple[int, str]], dull: list[bool], article: list[int], shared: set[int], template: set[int]) -> str:
    """The page's text in the slots that match the host's article, without the
    template's own words and dull elements inside it.  Elements that the model
    lacks stay."""
    pairs = align(page.slots, model)
    inside = [False] * len(page.slots)
    sizes = page.sizes()
    own_dull = dull_slots(page.slots, sizes)
    own, beside = article_slots(page.slots, [0 if pairs.get(i) in shared else n for i, n in enumerate(sizes)], own_dull)
    if article[0] in pairs.values():  # else a page of another kind
        # An article that the model lacks stays too.
        extra = [i for i in own if i and i not in pairs and page.slots[i][1].partition(".")[0] in ("article", "h1")]
        own, beside = [*(i for i, j in pairs.items() if j in article), *extra], set()
        own_dull = [dull[pairs[i]] if i in pairs else d for i, d in enumerate(own_dull)]
    for i, (parent, _) in enumerate(page.slots):
        inside[i] = i in own or (parent >= 0 and inside[parent] and not own_dull[i])
    kept = [text for slot, text in page.pieces if inside[slot] and (text == " " or not (slot in beside or pairs.get(slot) in template))]
    return " ".join(markup.unescape("".join(kept)).split())


def main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with ``output``, the text of each page's article.

    Character references are decoded; white space becomes single spaces, also
    between blocks.  A NULL or empty page gives the empty text; pages without a
    host share one wrapper.  A column named ``output`` is replaced.
    """
    pages = pages.drop(output)
    host, tree_of, facts_of = (unused_name(pages, n) for n in ("_host", "_model", "_facts"))
    pages = pages.withColumn(host, host_of(F.col(url)))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict = {}
            for name, source in zip(batch.column(host).to_pylist(), batch.column(html), strict=True):
                page = Page(source.as_py() or "")
                texts: list[list[str]] = [[] for _ in page.slots]
                for slot, text in page.pieces:
                    texts[slot].append(text)
                words = [" ".join("".join(t).split()) for t in texts]
                dull = dull_slots(page.slots, [len(w) for w in words])
                # One of 63 bits for the page's text: as many bits as pages have different texts, or a few less.
                bit = 1 << crc32("\n".join(w for w, d in zip(words, dull, strict=True) if w and not d).encode()) % 63
                stats = seen.setdefault((name, page.layout()), [0, *([None, None, 0, 0] for _ in words)])
                stats[0] += 1
                for stat, text in zip(stats[1:], words, strict=True):
                    mark = crc32(text.encode())
                    stat[:] = [mark if stat[0] is None else min(stat[0], mark), mark if stat[1] is None else max(stat[1], mark), stat[2] + len(text), stat[3] | bit]
            rows = [(h, layout, s[0], i, *x) for (h, layout), s in seen.items() for i, x in enumerate(s[1:])]
            yield pa.RecordBatch.from_pylist([dict(zip(fields, r, strict=True)) for r in rows], schema=kinds)

    fields = ["host", "layout", "pages", "slot", "low", "high", "chars", "texts"]
    kinds = pa.schema([(f, pa.string() if f in ("host", "layout") else pa.int64()) for f in fields])
    seen = pages.select(host, html).mapInArrow(survey, "host string, layout string, pages long, slot long, low long, high long, chars long, texts long")
    total = [F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("chars").alias("chars"), F.bit_or("texts").alias("texts")]
    layouts = stored(seen.groupBy("host", "layout", "slot").agg(*total), "page-layouts")
    # The most common layout of a host is the model that the others are aligned with.
    models = stored(layouts.where("slot = 0").groupBy("host").agg(F.max_by("layout", F.struct("pages", "layout")).alias("model")), "page-models")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            slots = []
            for layout, model, slot in zip(*(batch.column(c).to_pylist() for c in ("layout", "model", "slot")), strict=True):
                if (layout, model) not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[layout, model] = align(slots_of(layout), slots_of(model))
                slots.append(known[layout, model].get(slot))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots, pa.int64())], names=[*batch.schema.names, "at"])

    matched = layouts.join(models, "host").select("host", "layout", "model", "slot", "pages", "low", "high", "chars", "texts")
    kind = "host string, layout string, model string, slot long, pages long, low long, high long, chars long, texts long, at long"
    slots = matched.mapInArrow(aligned, kind).where("at is not null").groupBy("host", "model", "at").agg(*total)
    facts = F.struct("at", "pages", (F.col("low") == F.col("high")).alias("same"), F.bit_count("texts").alias("texts"), "chars")
    # One row per host, with a fact for each slot of its model.
    wrappers = stored(slots.groupBy("host", "model").agg(F.sort_array(F.collect_list(facts)).alias("facts")), "page-wrappers")
    wrappers = wrappers.withColumnsRenamed({"host": host, "model": tree_of, "facts": facts_of})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = []
            for name, model, source in zip(batch.column(host).to_pylist(), batch.column(tree_of), batch.column(html), strict=True):
                if name not in known:
                    if len(known) > 1000:
                        known.clear()
                    tree, facts = slots_of(model.as_py()), batch.column(facts_of)[len(texts)].as_py()
                    weights, shared = [0] * len(tree), shared_slots(tree, facts)
                    for f in facts:
                        weights[f["at"]] = 0 if f["at"] in shared else f["chars"]
                    sure = {f["at"] for f in facts if f["pages"] >= TEMPLATE_PAGES and f["texts"] >= TEMPLATE_TEXTS}
                    fixed = {i for i in shared & sure if tree[i][1].partition(".")[0] not in PROSE}
                    dull = dull_slots(tree, weights)
                    article, beside = article_slots(tree, weights, dull)
                    known[name] = tree, dull, article, shared, fixed | beside
                texts.append(article_text(Page(source.as_py() or ""), *known[name]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], names=[*others, output])

    others = [c for c in pages.columns if c != host]
    kind = pages.select(*others, F.lit("").alias(output)).schema
    return pages.join(wrappers, host).mapInArrow(extract, kind)
