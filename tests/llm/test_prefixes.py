"""The tree of conversation beginnings against one built from tuples."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from repsales.llm import prefixes


def _tree(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node), sum(not children(n) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("max_cells", [1 << 20, 8])
def test_nodes_match_a_tree_of_tuples(spark, max_cells, monkeypatch):
    """With eight cells nearly every beginning counts as possibly shared; pieces of three turns split most conversations."""
    monkeypatch.setattr(prefixes, "PIECE_TURNS", 3)
    rng = random.Random(2)
    # Made-up chat turns, few enough for conversations to share their beginnings.
    say = lambda i: ("user" if i % 2 else "assistant", rng.choice(["hi", "é", "", "ok"]))
    conversations = {c: tuple(say(i) for i in range(rng.randint(0, 9))) for c in rng.sample(range(-20, 200), 60)}
    for copy in range(300, 330):
        conversations[copy] = conversations[min(conversations)]
    conversations[400] = (("", ""),) * 11
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_tree(turns, ids, max_cells)
    assert found.columns == list(prefixes.COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == _tree(conversations)


def test_single_conversations_and_empty_tables(spark):
    table = spark.createDataFrame([(5, 0, "user", "abc"), (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    ends = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, prefixes.prefix_tree(table).collect()), key=lambda r: r[1]) == [
        (5, 0, None, 1, 1, 1, 0, ends("")), (5, 1, 5, 1, 0, 1, 0, ends("5")),
    ]
    assert prefixes.prefix_tree(table.limit(0)).isEmpty()
    assert [r[:7] for r in map(tuple, prefixes.prefix_tree(table.limit(0), table.where("conv_id = 5").select(F.col("conv_id"))).collect())] == [
        (5, 0, None, 1, 0, 1, 0)
    ]
