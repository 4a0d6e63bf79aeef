"""Ranked search against a plain ranking of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import search

WORDS = [a + b for a in "ba ré ko lu Ti ße en".split() for b in ("", "x", "Y", "9", "né")]


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, words in asked.items():
        found = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(f for f in found if f[0])[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(rng.choice(WORDS, n, p=np.arange(1, 36) / 630)) + "."
    docs = [(i, text(rng.integers(1, 60))) for i in range(300)] + [(i, "ko lux, KO") for i in range(400, 460)]
    docs += [(900, None), (901, ""), (902, "..."), (None, "ko lux"), (5, "again ko"), (5, "again ko"), (903, text(600_000))]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "unseen"), (42, "ko lux"), (42, "ko lux"), (43, "ko"), (43, "again"), (None, "lux")]
    frame = lambda rows, key: spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], f"{key} long, text string, rank int, term string, bundle int")
    return docs, items, frame(docs, "doc_id"), frame(items, "item_id")


@pytest.mark.parametrize("best, bundle, parts", [(50, 200, 3), (7, 4, 20)])
def test_best_documents(tables, monkeypatch, best, bundle, parts):
    monkeypatch.setattr(search, "BUNDLE_ITEMS", bundle)
    docs, items, doc_table, item_table = tables
    got = [tuple(r) for r in search.ranked(doc_table.repartition(parts), item_table, best).collect()]
    assert sorted(got, key=str) == expected(docs, items, best)


def test_empty_tables(tables):
    _, _, docs, items = tables
    assert search.ranked(docs.limit(0), items).count() == search.ranked(docs, items.limit(0)).count() == 0
