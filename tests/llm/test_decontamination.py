import random
import re

import pytest

from sluice.llm.decontamination import benchmark_hits, without_benchmark_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window=10):
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for i, item in items:
            v = words(item)
            n = min(window, len(v))
            passages = {tuple(v[j : j + n]) for j in range(len(v) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in passages:
                    hit.update(range(j, j + n))
                    if i is not None:
                        found.add(str(i))
        out[d] = (len(w), len(hit), sorted(found))
    return out


def test_hits_match_brute_force(spark):
    rng = random.Random(3)
    vocab = ["The", "of", "and", "élan", "to", "x9", "Über", "in"]
    line = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([40, 25, 12, 10, 9, 7, 5, 4, 3])] + [(90, None), (91, ""), (92, "..."), (None, line(11))]
    items.append(items[0])
    docs = [(i, line(rng.randrange(0, 60))) for i in range(60)]
    docs += [(100 + i, line(9) + ", " + (t or "").upper().replace("É", "é").replace("Ü", "ü") + "\n" + line(4)) for i, t in items[:9]]
    docs += [(200, None), (201, ""), (202, "?!"), (203, line(3000) + " " + items[0][1])]
    hits = benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as items", "'x' as codes"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in hits.collect()}
    assert got == brute(docs, items)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_nothing_to_find(spark, items):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, items).collect()] == [(3, 0, [])]
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_leaking_documents_go(spark):
    passage = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, "x " + passage, "k"), (2, "a b c d e f g h i x j", None), (3, None, None)], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, passage + " k")], "item_id long, text string")
    kept = without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}


def test_rows_are_dropped_by_their_text_alone(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(None, passage), (None, "clean"), (7, f"so {passage} it goes"), (7, "clean as well"), (8, None), (9, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_hit", "2 as items")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, docs.where("text NOT LIKE '%one two%' OR text IS NULL").select("doc_id", "text").collect()))
