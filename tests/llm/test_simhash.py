import random

import numpy as np
import xxhash

from sluice.llm import simhash


def brute_fingerprint(text, k=4):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    w = [x for x in w.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x]
    grams = [" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(marks, radius):
    group = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a, x in marks.items():
            for b, y in marks.items():
                if (x ^ y).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprint_matches_definition(spark):
    for text in [None, "", " \t", "One", "a b c", "a b c d", "É x y Z\x0bq r s t " * 50, "a b " * 9]:
        assert simhash.fingerprint(text) == brute_fingerprint(text), text


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(120)) for _ in range(12)]
    texts = [None, "", "x"] + base + [t + f" extra{i}" for t in base for i in range(3)] + base[:3]
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1L as fp", "2 as component")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert got == brute_groups({d: brute_fingerprint(t) for d, t in docs}, 4)
    kept = simhash.one_per_group(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == set(got.values())
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_one_row_per_group_with_repeated_and_missing_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(500)}" for _ in range(120)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, c.upper()), (3, d)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(1, a), (0, b), (3, c), (3, d)])


def test_tiles_lose_no_link(spark, monkeypatch):
    """Many fingerprints, small tiles: crowded blocks are split and still link everything within the radius."""
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(60)]
    marks = {c for c in centres}
    for c in centres[:5] * 30:
        marks.add(c ^ sum(1 << rng.randrange(64) for _ in range(3)) & (1 << 64) - 1)
    signed = [int(np.uint64(m).astype(np.int64)) for m in marks]
    links = simhash.linked_fingerprints(spark.createDataFrame([(m,) for m in signed], "fp long"), 4).collect()
    near = {m: m for m in signed}
    truth = brute_groups({m: m & (1 << 64) - 1 for m in signed}, 4)

    def root(x):
        while near[x] != x:
            x = near[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 64 and truth[a] == truth[b]
        near[root(a)] = root(b)
    assert len({root(m) for m in signed}) == len(set(truth.values()))
    assert len(links) < 12 * len(signed)
