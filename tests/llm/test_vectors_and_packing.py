import numpy as np
from pyspark.sql import functions as F

from sluice.llm import neighbours, packing


def brute(rows, k):
    held = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    return {
        q: sorted((float(np.sqrt(((held[q] - v) ** 2).sum())), i) for i, v in held.items() if i != q)[:k]
        for q in held
        if q % 10 == 0
    }


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as tree", "2 as id")
    out = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return out


def test_ties_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [0.0, 2.0]), (60, None), (61, [0.0, 0.0]), (62, [1.0, None])]
    rows += [(63, [1.0, float("nan")]), (64, [float("inf"), 1.0]), (70, [3.0, 2.0]), (80, [1.0]), (70, [3.0, 2.0])]
    want = brute([r for r in rows if r[0] != 80], 10)
    assert found(spark, rows) == want
    assert found(spark, rows[:1]) == found(spark, []) == {}


def test_recall(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((20, 32))
    points = (centres[rng.integers(20, size=3000)] + 0.6 * rng.standard_normal((3000, 32))).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    want, got = brute(rows, 10), found(spark, rows)
    hits = [len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want]
    assert all(len(n) == 10 for n in got.values()) and sum(hits) >= 9 * len(hits)


def test_sequences_keep_every_token_and_no_conflict(spark):
    docs = [(i, "Word " * (i * 7 % 90), f"s{i % 5}") for i in range(200)]
    docs += [(300, "long text, " * 900, "s1"), (301, None, "s1"), (302, "", None), (303, "a b", None), (304, "A  b", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as shard", "2 as tokens")
    sizes = {r.doc_id: r.n for r in frame.select("doc_id", packing.token_counts().alias("n")).collect()}
    assert sizes[303] == 2 and sizes[301] == 0
    plan = packing.pack(frame, capacity=128).collect()
    source, pieces, bins = {d: s for d, _, s in docs}, {}, {}
    for r in plan:
        pieces.setdefault(r.doc_id, []).append((r.first_token, r.n_tokens))
        bins.setdefault(r.sequence_id, []).append(r)
    for doc, n in sizes.items():
        at = 0
        for first, size in sorted(pieces.get(doc, [])):
            assert first == at
            at += size
        assert at == n
    for rows in bins.values():
        assert sum(r.n_tokens for r in rows) <= 128
        named = [source[r.doc_id] for r in rows if source[r.doc_id]]
        assert len(named) == len(set(named)) and not {303, 304} <= {r.doc_id for r in rows}
    assert packing.pack(frame.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 7, 3, 3, 2], [0, 1, 1, 0, 2], [0, 1, 2, 3, 4], 10) == [0, 1, 0, 1, 2]


def test_tokens_are_counted_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string").select(packing.token_counts().alias("tokens"))
    docs.where("tokens > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_a_long_text_without_spaces(spark):
    docs = spark.createDataFrame([(1, "ab1" * 60_000, None)], "doc_id long, text string, source string")
    total = docs.select(packing.token_counts()).first()[0]
    assert sum(r.n_tokens for r in packing.pack(docs).collect()) == total > 60_000
