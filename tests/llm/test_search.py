"""Ranked search against a plain version that counts words with a regular expression."""

import math
import random
import re
from collections import Counter

import pytest

from repsales.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = {i: Counter(_terms(text)) for i, text in docs}
    sizes = {i: c.total() for i, c in counts.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            m = 25 + 75 * sizes[i] * n // length if length else 0
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_ranks_match_a_plain_count(spark, documents, block_bytes, monkeypatch):
    monkeypatch.setattr(search, "PIECE_BYTES", 50)
    rng = random.Random(4)
    words = ["the", "The", "Émile", "émile", "x1", "x", "1", "naïve", "日本", "ß", "İ", "a-b", "can't", "end."]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "..."), (103, docs[3][1]), (104, docs[3][1]), (105, "the " * 300 + "x1")]
    items = [(1, "The émile, can't x1"), (2, "x1 x1 日本"), (3, ""), (4, None), (5, "absent"), (6, "naïve the end")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    found = search.rank_documents(documents(docs).repartition(5), table, 7, block_bytes)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 7)


def test_rows_without_ids_repeated_rows_and_empty_tables(spark, documents):
    docs = documents([(None, "one two"), (5, "one two"), (5, "one two"), (1, "three")])
    items = spark.createDataFrame([(7, "two"), (7, "two"), (7, "three"), (None, "three")], "item_id long, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in search.rank_documents(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(7, 1, 1), (7, 2, 5), (7, 3, 5), (7, 4, None), (None, 1, 1)], key=str)
    assert search.rank_documents(docs.limit(0), items).isEmpty()
    assert search.rank_documents(docs, items.limit(0)).isEmpty()
