"""Deduplication against brute-force versions over small made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from repsales.llm import lines, passages, simhash, vectors
from repsales.llm.components import components


def _texts(seed: int, count: int = 60) -> list[tuple[int, str | None]]:
    """Made-up texts with shared passages, copies, nulls, empty and repetitive ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "a " * 50, "a b " * 30]
    for _ in range(count):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(3)]
        texts.append("\n".join([*parts, rng.choice(shared)]))
    texts += texts[8:12]
    rng.shuffle(texts)
    return [(7 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_scan_in_order(documents, seed):
    rows = _texts(seed)
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in passages.remove_repeated_passages(documents(rows)).collect()}
    assert found == expected


def test_passages_without_an_id_stay_and_do_not_disturb_others(documents):
    shared = " ".join(f"s{i}" for i in range(30))
    rows = [(1, f"a {shared}"), (None, f"b  {shared}"), (2, f"c {shared}"), (None, None), (3, f"{shared} d")]
    found = passages.remove_repeated_passages(documents(rows).coalesce(1)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 31, 0, f"a {shared}"), (2, 31, 30, "c"), (3, 31, 30, "d"), (None, 31, 0, f"b {shared}"), (None, 0, 0, ""),
    ], key=str)


def test_one_copy_of_a_repeated_row_keeps_its_passages(documents):
    one, two = (" ".join(f"{c}{i}" for i in range(25)) for c in "xy")
    rows = [(4, one), (4, one), (4, two), (5, f"{two} end"), (4, one), (6, "few words"), (6, "few words")]
    found = passages.remove_repeated_passages(documents(rows)).collect()
    assert sorted(map(tuple, found)) == sorted([
        (4, 25, 0, one), (4, 25, 25, ""), (4, 25, 25, ""), (4, 25, 0, two), (5, 26, 25, "end"), (6, 2, 0, "few words"), (6, 2, 0, "few words"),
    ])


def test_lines_match_a_scan_in_order(documents):
    rows = _texts(3)
    near = " ".join(f"n{i}" for i in range(20))
    rows += [(1000, near), (1001, near.replace("n3 ", "other ")), (1002, near.replace("n3 n4 n5 ", "p q r "))]
    seen, expected = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not words or not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    result = lines.remove_repeated_lines(documents(rows))
    assert result.columns == ["doc_id", "text", "component", "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in result.collect()} == expected
    assert expected[1001] == "" and expected[1002] != ""


def test_lines_of_rows_with_one_id_and_columns_with_any_name(spark):
    rows = [(1, "a b c\nd e f", 7, "k", 5), (1, "x y z\na b c", 8, "l", 6), (2, "p q\np q", None, None, None), (2, "p q\np q", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, numbers int, kept string, row_id int")
    found = sorted(map(tuple, lines.remove_repeated_lines(table).collect()), key=str)
    assert sorted([r[1] for r in found if r[0] == 1]) == ["a b c\nd e f", "x y z"]
    assert sorted([r[1] for r in found if r[0] == 2]) == ["", "p q"]
    assert {r[2:5] for r in found} == {(7, "k", 5), (8, "l", 6), (None, None, None)}


def test_fingerprints_link_as_all_pairs_do(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(300)}
    for value in list(values)[:100]:
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    values |= {7 << 40 | 1 << i for i in range(40)}  # a group over the size compared pair by pair
    prints = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    group = np.arange(len(prints))
    while True:
        low = np.where(near, group[None], len(prints)).min(1)
        if (low == group).all():
            break
        group = low
    signed = prints.view(np.int64)
    table = spark.createDataFrame([(int(v),) for v in signed], "print long")
    found = {r["node"]: r["component"] for r in components(simhash.close_fingerprints(table, 4)).collect()}
    sets = {}
    for value, g in zip(signed.tolist(), group.tolist(), strict=True):
        sets.setdefault(g, set()).add(value)
    for members in sets.values():
        assert {found.get(m, m) for m in members} == {min(members)}


def test_near_copies_share_the_smallest_id(documents):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text), (9, text + " end"), (11, "something else entirely is here"), (12, None), (13, ""), (14, "two words")]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 11: 11, 12: 12, 13: 12, 14: 14}


def test_vectors_link_as_all_cosines_do(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((150, 16))
    x = np.concatenate([base, base[:60] + 0.15 * rng.standard_normal((60, 16)), base[:20], 3 * base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    exact = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (exact @ exact.T >= 0.9).sum(1) - 1
    missed = sum(int(links[i]) - found[i]["n_links"] for i in range(len(x)))
    assert 0 <= missed <= 0.1 * links.sum()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["component_id"] == 1000 + i for i in range(len(odd)))


def test_a_large_group_of_distinct_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    centre, others = rng.standard_normal(64), rng.standard_normal((2_000, 64))
    x = np.concatenate([centre + 0.3 * rng.standard_normal((10_000, 64)), others]).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x), pa.list_(pa.float32()))}))
    found = vectors.link_vectors(table).toPandas().sort_values("vec_id")
    exact = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (exact @ exact.T >= 0.9).sum(1) - 1
    assert links.sum() > 10_000_000
    assert found["n_links"].sum() >= 0.999 * links.sum()


def test_empty_tables(documents, spark):
    none = documents([])
    assert passages.remove_repeated_passages(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [float(i == k) for k in range(5)]) for i in range(5)] + [(10, [1.0, 2.0, 3.0]), (11, [2.0, 4.0, 6.1]), (12, [3.0]), (13, [0.5]), (14, [-1.0]), (15, [])]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    expected = {i: (0, i) for i in (*range(5), 14, 15)} | {10: (1, 10), 11: (1, 10), 12: (1, 12), 13: (1, 12)}
    assert found == expected
