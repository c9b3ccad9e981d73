"""Frequent items and pairs against plain counts."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from sluice.operators.frequent import frequent_pairs, top_items
from sluice.plans import posts

from .conftest import tables_root


def check_top(found, exact, k, size):
    """The promises of ``top_items`` for one group."""
    slack = sum(exact.values()) / size
    ranks, items, estimates = zip(*sorted(found))
    assert ranks == tuple(range(1, min(k, len(exact)) + 1)) and len(set(items)) == len(items)
    assert all(exact[i] <= e <= exact[i] + slack for i, e in zip(items, estimates))
    assert list(zip(estimates, items)) == sorted(zip(estimates, items), key=lambda x: (-x[0], x[1]))
    tenth = sorted(exact.values(), reverse=True)[:k][-1]
    assert {i for i, n in exact.items() if n > tenth + slack} <= set(items)


def test_top_items_keeps_its_promises(spark):
    choice = random.Random(1)
    rows = [(g, f"#{int(choice.paretovariate(0.7))}") for g in "ab" for _ in range(20_000)] + [("c", "#x"), ("c", "#y"), ("c", None), (None, "#z")]
    found = top_items(spark.createDataFrame(rows, "g string, i string").repartition(7), "g", "i", k=10, size=50).collect()
    for group in ("a", "b", "c", None):
        check_top([(r["rank"], r.i, r.estimate) for r in found if r.g == group], Counter(i for g, i in rows if g == group and i), 10, 50)


def test_top_items_among_many_used_once(spark):
    rows = spark.range(300_000).select(F.lit(1).alias("g"), F.concat(F.lit("#"), F.col("id")).alias("i"))
    found = top_items(rows, "g", "i", size=100)
    assert found.count() == 10 and found.agg(F.max("estimate")).first()[0] <= 3001


def test_frequent_pairs_equal_all_pairs(spark):
    choice = random.Random(2)
    baskets = {i: {choice.choice("abcdefgh") + choice.choice(" é") for _ in range(choice.randrange(6))} for i in range(200)}
    baskets[500] = baskets[501] = {f"t{i}" for i in range(500)}
    rows = [(b, i) for b, items in baskets.items() for i in items] * 2 + [(None, "a"), (3, None), (900, "once"), (900, "twice"), (901, "twice")]
    exact = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    for least in (2, 5):
        found = frequent_pairs(spark.createDataFrame(rows, "b long, i string"), "b", "i", least).collect()
        assert {(r.first, r.second): r.baskets for r in found} == {p: n for p, n in exact.items() if n >= least} and len(found) == len(set(found))
    assert frequent_pairs(spark.createDataFrame([], "b long, i string"), "b", "i").collect() == []


def test_hashtag_reports_over_posts(spark):
    folder = f"{tables_root()}/sf0.01"
    rows = spark.read.parquet(f"{folder}/statuses.parquet").where("lang = 'en' AND text IS NOT NULL").select("status_id", F.date_format("created_at", "yyyy-MM-dd").alias("day"), "text").collect()
    tags, days = {}, {}
    for r in rows:
        own = [t for t in r.text.rstrip(" ").split(" ") if t.startswith("#")]
        tags.setdefault(r.status_id, set()).update(own)
        if r.day and own:
            days.setdefault(r.day, Counter()).update(own)
    exact = Counter(p for own in tags.values() for p in combinations(sorted(own), 2))
    found = posts.hashtag_pair_counts(spark, folder).collect()
    assert {(r.tag_a, r.tag_b): r.posts for r in found} == {p: n for p, n in exact.items() if n > 1}
    found = posts.approx_top_hashtags(spark, folder).collect()
    assert {str(r.day) for r in found} == set(days)
    for day, counts in days.items():
        check_top([(r["rank"], r.hashtag, r.estimate) for r in found if str(r.day) == day], counts, 10, 1000)
