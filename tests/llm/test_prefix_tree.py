import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm import prefix_tree


def brute(rows, ids=()):
    """Every beginning in a dictionary."""
    turns = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, own in turns.items():
        path = tuple(t[2:] for t in sorted(own))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, totals = defaultdict(set), {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[p] for p in children[path]]
        chars = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        totals[path] = (sum(b[0] for b in below) or 1, chars + sum(b[1] for b in below))
        if path:
            children[path[:-1]].add(path)
    out = []
    for path, convs in members.items():
        ends = sorted(c for c in convs if len(turns[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]), *totals[path], digest))
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    schema = "conv_id long, turn long, role string, text string"
    more = ids if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    turns = spark.createDataFrame(rows, schema).selectExpr("*", "1 as depth", "2 as key", "3 as n")
    return sorted(map(tuple, prefix_tree.prefix_tree(turns, more).collect()), key=str)


def made_up_turns():
    """Short made-up conversations over few texts, so that many begin alike."""
    choice = random.Random(4)
    rows = []
    for conv in range(-20, 300):
        for turn in range(choice.choice([1, 2, 3, 3, 4, 9])):
            rows.append((conv, turn * 700, choice.choice(["user", None]) if turn == 2 else "user", choice.choice(["yes", "no, é🙂", None])))
    rows += [(500 + i, turn, "a", f"same {turn}") for i in range(40) for turn in range(30)]
    rows += [(900, turn, "a", f"same {turn}" if turn < 20 else "other") for turn in range(3000)]
    rows += [(None, 1, "a", "b"), (901, None, "b", "x"), (901, None, "b", "x"), (901, 0, "a", ""), *rows[:30]]
    return rows


@pytest.mark.parametrize("block, ids", [(50_000, 10_000), (7, 13), (1, 1)])
def test_equals_brute_force(spark, monkeypatch, block, ids):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    monkeypatch.setattr(prefix_tree, "IDS", ids)
    rows = made_up_turns()
    assert found(spark, rows, [0, 5000, 5001]) == brute(rows, [0, 5000, 5001])


def test_one_and_no_conversation(spark):
    rows = [(3, 0, "user", "hello"), (3, 1, "bot", "hi")]
    assert found(spark, rows) == brute(rows)
    assert found(spark, []) == [] and found(spark, [], [8]) == brute([], [8])
