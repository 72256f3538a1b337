"""Decide which web addresses to keep: by rules, else by a learned model.

Curated rules decide some addresses.  The rest are judged by gradient-boosted
trees over features of the address itself (length, depth, digits, entropy,
parameters, how common its suffix is), trained on labelled addresses.  No page
needs to be fetched or read for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored
from .tables import ascii_lower

FEATURES = ("length", "host_length", "host_labels", "depth", "digits", "hyphens", "parameters", "entropy", "suffix_share", "suffix_length")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits and its verdict, as a struct; else NULL.

    A rule is a host and a path, like ``example.org/fr/``: it fits the host and
    its subdomains where the address's path starts with the rule's.
    """
    listed = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        listed.append(F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"), F.lit(f".{domain}").alias("domain"), F.lit(slash + start).alias("start")))
    if not listed:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = F.filter(F.array(*listed), lambda r: F.endswith(F.concat(F.lit("."), host), r["domain"]) & F.startswith(path, r["start"]))
    return F.get(fits, F.lit(0))


def lexical_features(urls: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """``urls`` with the columns of ``FEATURES``; a NULL address is the empty one."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))

    def number_of(char: str, where: Column = text) -> Column:
        return F.char_length(where) - F.char_length(F.replace(where, F.lit(char), F.lit("")))

    def part(char: Column) -> Column:
        share = (F.char_length(text) - F.char_length(F.replace(text, char, F.lit("")))) / size
        return -share * F.log2(share)

    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    suffix = F.substring_index(F.col(host), ".", -1)
    # One row per suffix; how many addresses end in it.
    suffixes = stored(urls.groupBy(suffix.alias("_suffix")).agg(F.count(F.lit(1)).alias("_suffix_urls")), "url-suffixes")
    total = suffixes.agg(F.sum("_suffix_urls")).first()[0] or 1
    known = urls.withColumn("_suffix", suffix).join(suffixes, "_suffix")
    values = {
        "length": F.char_length(text),
        "host_length": F.char_length(host),
        "host_labels": number_of(".", F.col(host)),
        "depth": number_of("/", F.col(path)),
        "digits": F.char_length(F.regexp_replace(text, "[^0-9]+", "")) / size,
        "hyphens": number_of("-", F.col(host)),
        "parameters": number_of("="),
        "entropy": F.aggregate(F.transform(letters, part), F.lit(0.0), lambda a, b: a + b),
        "suffix_share": F.col("_suffix_urls") / F.lit(total),
        "suffix_length": F.char_length("_suffix"),
    }
    return known.withColumns({f"_{k}": v.cast("double") for k, v in values.items()}).drop("_suffix", "_suffix_urls")


def train(labelled: DataFrame, label: str, max_rows: int = 20_000, trees: int = 12, depth: int = 4):
    """Boosted trees over ``lexical_features`` columns; ``label`` is 1 for block.

    Fitted on at most ``max_rows`` labelled rows, picked by hash, so the choice
    is random but the same each time.  Returns None if only one label occurs.
    """
    columns = [f"_{f}" for f in FEATURES]
    picked = labelled.select(*columns, F.col(label).cast("double").alias("_label")).where("_label is not null")
    picked = stored(picked.orderBy(F.xxhash64(*columns)).limit(max_rows), "labelled-urls")
    if picked.select("_label").distinct().count() < 2:
        return None
    trees_of = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_blocked", maxIter=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="_features"), trees_of]).fit(picked)


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", max_rows: int = 20_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``, ``allow`` or ``block``.

    ``rules`` maps each rule to its verdict.  Addresses that a rule decides are
    the labels from which the model learns to judge the others.  If all labels
    are alike the others get that verdict, and without any they are allowed.
    Columns of the four names are replaced; every row is judged by itself.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    row, address = F.struct(*pages.columns).alias("row"), F.col(url).alias("url")
    urls = pages.select(row, address).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    fit = F.col("_fit")
    urls = urls.withColumn("_fit", rule_for(F.col("host"), F.col("path"), rules)).withColumns({"rule": fit["rule"], "decided": fit["verdict"]}).drop("_fit")
    seen = lexical_features(urls, "url", "host", "path")
    label = F.when(F.col("decided") == "block", 1).when(F.col("decided") == "allow", 0)
    model = train(seen.withColumn("_block", label), "_block", max_rows)
    if model is None:
        only = urls.where("decided is not null").select("decided").first()
        judged, guess = urls, F.lit(only[0] if only else "allow")
    else:
        judged, guess = model.transform(seen), F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.select("row.*", "host", "path", "rule", F.coalesce("decided", guess).alias("verdict"))
