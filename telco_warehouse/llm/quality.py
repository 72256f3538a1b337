"""Keep documents that are probably good, by weak supervision.

A set of simple rules each votes good or bad on a document, or abstains.
Expectation-maximisation estimates from all documents how often each rule
votes either way on bad ones, and Bayes' rule turns a document's votes into the
probability that it is good.  On good documents the rules are taken to be right
at least 199 times in 200: votes alone cannot tell junk that only one rule sees
from good documents on which that rule errs.  A rule that errs more often
therefore rejects good documents.

Documents meet only in the counts of vote patterns, so the fit moves next to
no data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import ASCII_SPACE, unused_name

#: Measured columns that ``measure`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_stops", "n_bytes")

#: Share of a quantity per word that makes a rule vote: (quantities, good up to, bad from).
#: Between the two the rule abstains.
CEILINGS = {
    "symbols": (("n_symbols",), 0.02, 0.1),
    "repeats": (("n_repeat_words", "n_dup_lines"), 0.15, 0.3),
    "loudness": (("n_capitals", "n_shouts"), 0.5, 1.5),
}
#: Full stops of Latin, Chinese, Hindi, Urdu, Ethiopic and Armenian text, and marks that end sentences instead.
FULL_STOPS = ".。।॥۔።։?؟？…"
#: Full stops per word: prose has some in every few lines, junk has hardly any.
STOPS = (0.02, 0.3)
FEW_STOPS = 0.01
#: Texts with more bytes per character may be in a script without full stops, so a lack of them is no vote.
LATIN_BYTES = 1.5
#: The rules vote bad on strong signs only: at least this share of their votes on good documents is right.
SURE = 0.995


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` over each whole text.

    Words are runs without ASCII white space; NULL and empty texts have none.
    ``n_repeat_words`` counts words inside three-word windows that occur twice
    or more in the text; ``n_dup_lines`` lines with a word that equal an
    earlier line.  Columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(body, F.lit(ASCII_SPACE))
    split, ordered, repeated = (unused_name(docs, n) for n in ("_words", "_windows", "_twice"))
    base = docs.select(
        *(F.col(c) for c in docs.columns if c not in COUNTS),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias(split),
    )
    words = F.col(split)
    n = F.size(words)
    # Window hashes are sorted with their positions, so equal windows become neighbours.
    starts = F.when(n < 3, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))))
    hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("at")))
    base = base.withColumn(ordered, F.sort_array(hashed))
    windows = F.col(ordered)

    def same(a: Column, b: Column) -> Column:
        return a["hash"] == b["hash"]

    twice = F.filter(
        windows,
        lambda x, i: ((i > 0) & same(x, F.get(windows, i - 1))) | ((i < F.size(windows) - 1) & same(x, F.get(windows, i + 1))),
    )
    base = base.withColumn(repeated, F.transform(twice, lambda x: x["at"]))
    covered = F.array_union(F.array_union(repeated, F.transform(repeated, lambda p: p + 1)), F.transform(repeated, lambda p: p + 2))
    full_lines = F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")

    def left(pattern: str) -> Column:
        """How many characters stay if all that match are taken out."""
        return F.char_length(F.regexp_replace(body, pattern, "")).cast("long")

    def number_of(chars: str) -> Column:
        """How many of ``chars`` the text has, by the bytes that go with each."""
        gone = [(F.octet_length(body) - F.octet_length(F.replace(body, F.lit(c), F.lit("")))) / len(c.encode()) for c in chars]
        return sum(gone[1:], gone[0]).cast("long")

    counts = F.struct(
        n.cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size(full_lines) - F.size(F.array_distinct(full_lines))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        left(r"[^\p{Lu}]+").alias("n_capitals"),
        number_of("!").alias("n_shouts"),
        number_of(FULL_STOPS).alias("n_stops"),
        F.octet_length(body).cast("long").alias("n_bytes"),
    )
    # A generator, so that a filter on the counts works on these values: pushed
    # below, it would measure the text again for every mention of a count.
    return base.select(*(F.col(c) for c in docs.columns if c not in COUNTS), F.inline(F.array(counts)))


def votes() -> dict[str, Column]:
    """Each rule's vote over measured columns: 1 good, 0 bad, NULL abstains."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    out = {}
    for rule, (parts, good, bad) in CEILINGS.items():
        share = sum((F.col(p) for p in parts[1:]), F.col(parts[0])) / per_word
        out[rule] = F.when(share >= bad, 0).when(share <= good, 1)
    stops = F.col("n_stops") / per_word
    latin = F.col("n_bytes") <= LATIN_BYTES * (F.col("word_chars") + F.col("n_words"))
    out["stops"] = F.when(F.col("n_words") < 20, None).when((stops < FEW_STOPS) & latin, 0).when(stops.between(*STOPS), 1)
    return out


def fit(measured: DataFrame, prior: float = 0.8, rounds: int = 100, tolerance: float = 1e-6) -> Column:
    """The probability that a document is good, as an expression over measured
    columns, fitted on all of ``measured`` without labels.

    Starts from rules that are right four times in five.  An empty table gives
    that starting point.  The counts of the vote patterns (81 at most) are all
    that the iterations need.
    """
    rules = votes()
    patterns = measured.groupBy(*(v.alias(r) for r, v in rules.items())).agg(F.count(F.lit(1)).alias("n")).collect()
    # How often a rule, when it votes, votes good: on good and on bad documents.
    chance = {r: (SURE, 0.2) for r in rules}

    def odds(pattern) -> float:
        total = math.log(prior / (1 - prior))
        for r, (good, bad) in chance.items():
            if pattern[r] is not None:
                total += math.log(good / bad) if pattern[r] else math.log((1 - good) / (1 - bad))
        return total

    for _ in range(rounds if patterns else 0):
        shares = [(p, p["n"], 1 / (1 + math.exp(-odds(p)))) for p in patterns]
        was, prior = prior, min(max((sum(n * g for _, n, g in shares) + 8) / (sum(n for _, n, _ in shares) + 10), 0.01), 0.99)
        for r in rules:
            voted = [(p[r], n, g) for p, n, g in shares if p[r] is not None]
            # Ten imagined votes keep every chance off 0 and 1.
            good = (sum(v * n * g for v, n, g in voted) + 10 * SURE) / (sum(n * g for _, n, g in voted) + 10)
            bad = (sum(v * n * (1 - g) for v, n, g in voted) + 10 * 0.2) / (sum(n * (1 - g) for _, n, g in voted) + 10)
            chance[r] = (min(max(good, SURE), 0.9999), bad)
        if abs(prior - was) < tolerance:
            break
    total = F.lit(math.log(prior / (1 - prior)))
    for r, (good, bad) in chance.items():
        total = total + F.when(rules[r] == 1, math.log(good / bad)).when(rules[r] == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def base_failed() -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(measured: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``measured`` with ``base_failed``, ``quality`` (the fitted probability
    of being good) and ``kept``: not failed and at least that probable."""
    return measured.withColumns({"base_failed": base_failed(), "quality": fit(measured)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= at_least)
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with their own columns.

    Every row is judged by itself, so repeated rows stay or go together.
    """
    body = judged(measure(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text")), "_text"))
    return body.where("kept").select("_row.*")
