"""Small tables for the corpus operators, with the odd rows every one must take."""

from __future__ import annotations

import random

import pytest

WORDS = "Alpha beta GAMMA delta. epsilon zeta, eta theta iota kappa lambda Mü nu xi omikron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", str(rng.randint(0, 99))]) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """``(doc_id, text, source, n_words, _row)``: the last two clash with names operators use."""
    notice = "All rights reserved "
    texts = [prose(i, 60 + 20 * i) + "\n" + notice + "\nEnd." for i in range(14)]
    texts += [texts[3], texts[3], texts[4] + " tail", None, "", " \n\t", "word", "é" * 900, "ha " * 900, prose(99, 8000)]
    texts += [texts[5][:600] + " cut " + texts[6][:700]]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string, _row int").repartition(3).persist()


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.where("false")
