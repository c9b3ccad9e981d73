import pytest
import random

from pyspark.sql import functions as F

from sluice.operators.graph import chain_roots, connected_components


def brute_roots(parent):
    out = {}
    for n in parent:
        seen, cur, d = set(), n, 0
        while parent.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            d += 1
        out[n] = (None, None) if cur in seen or parent.get(cur) is not None else (cur, d)
    return out


def test_chain_roots_with_cycles(spark):
    rnd = random.Random(5)
    parent = {i: (rnd.randrange(i) if i > 0 and rnd.random() < 0.8 else None) for i in range(200)}
    parent.update({300: 301, 301: 302, 302: 300, 303: 300, 304: 304})
    df = spark.createDataFrame(list(parent.items()), "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in chain_roots(df).collect()}
    assert got == brute_roots(parent)


def test_connected_components(spark):
    rnd = random.Random(9)
    vertices = [f"v{i:03d}" for i in range(120)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(70)]
    comp = {v: v for v in vertices}

    def find(v):
        while comp[v] != v:
            v = comp[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            comp[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(members[find(v)]) for v in vertices}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "v string")
    got = {r.v: r.component for r in connected_components(e, v).collect()}
    assert got == expected


@pytest.mark.parametrize("length", [91, 1000])
def test_chain_in_alternating_order_is_one_component(spark, length, monkeypatch):
    """Vertices 0, n-1, n-2, ..., 1: plain label passing needs a round for each of them."""
    from sluice.operators import graph

    rounds = []
    step = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda links: rounds.append(1) or step(links))
    order = [0, *range(length - 1, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    vertices = spark.range(length).withColumnRenamed("id", "v")
    assert {r.component for r in graph.connected_components(edges, vertices).collect()} == {0}
    assert len(rounds) < 20
