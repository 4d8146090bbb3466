"""Exact deduplication against grouping in plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest

from repsales.llm import copies


def _expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize(("bucket_bytes", "key_bits"), [(1 << 20, 64), (40, 64), (40, 2)])
def test_copies_match_grouping_by_text(documents, bucket_bytes, key_bits, monkeypatch):
    monkeypatch.setattr(copies, "FLUSH_BYTES", 300)
    rng = random.Random(1)
    texts = [None, "", " ", "\n\t ", " a", "a", "a ", "a b", "a b", "a \x0b b", "a\x1cb", "long " * 500]
    rows = [(i, rng.choice(texts)) for i in rng.sample(range(-50, 500), 200)]
    found = copies.exact_copies(documents(rows).repartition(6), bucket_bytes, key_bits)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_one_row_stays_where_ids_repeat_or_are_missing(documents):
    rows = [(3, "x"), (3, "x"), (None, "x"), (None, "y"), (None, "y"), (3, "z")]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.exact_copies(documents(rows).repartition(4)).collect()]
    assert sorted(found, key=str) == sorted([
        (3, 3, 3, True), (3, 3, 3, False), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, False), (3, 3, 1, True),
    ], key=str)
    assert copies.exact_copies(documents(rows).limit(0)).isEmpty()


def test_only_full_buckets_split():
    assert copies.directory(np.array([1, 1, 1, 1]), 10).tolist() == [0]
    assert copies.directory(np.array([1, 9, 1, 1]), 9).tolist() == [0, 1, 2, 2]
    assert copies.directory(np.array([0, 0, 0, 0, 0, 0, 0, 99]), 10).tolist() == [0, 0, 0, 0, 1, 1, 2, 3]
