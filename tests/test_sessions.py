"""Client sessions against a plain walk over sorted events."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sluice.operators.sessions import sessions

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def walked(events, gap):
    """Sessions of ``(key, seconds, item)`` rows: key, first and last time, events, distinct items."""
    out = []
    for key in {k for k, _, _ in events}:
        run = []
        for t, item in sorted(((t, i) for k, t, i in events if k == key and t is not None), key=lambda e: e[0]):
            if run and t - run[-1][0] >= gap:
                out.append((key, run[0][0], run[-1][0], len(run), len({i for _, i in run})))
                run = []
            run.append((t, item))
        if run:
            out.append((key, run[0][0], run[-1][0], len(run), len({i for _, i in run})))
    return sorted(out, key=str)


def found(spark, events, gap, chunk):
    stamped = [(k, None if t is None else START + timedelta(seconds=t), i) for k, t, i in events]
    got = sessions(spark.createDataFrame(stamped, "host string, ts timestamp, url string"), "host", "ts", "url", gap, chunk_s=chunk)
    seconds = lambda t: int(t.timestamp() - START.timestamp())
    return sorted(((r[0], seconds(r[1]), seconds(r[2]), r[3], r[4]) for r in got.collect()), key=str)


def test_sessions_with_ties_repeats_and_gaps_at_the_limit(spark):
    rng = random.Random(5)
    events = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 4000, 5), rng.choice("xyz")) for _ in range(600)]
    events += [("edge", t, "x") for t in (0, 19, 39, 39, 59, 78)] + [("timeless", None, "x")]
    for chunk in (50, 1000, 100_000):
        assert found(spark, events, 20, chunk) == walked(events, 20)


def test_no_events_give_no_sessions(spark):
    assert found(spark, [], 20, 50) == []


def test_log_is_read_once(spark):
    events = spark.range(1000).selectExpr("CAST(id % 7 AS STRING) host", "timestamp_seconds(id * 300) ts", "CAST(id AS STRING) url")
    plan = sessions(events, "host", "ts", "url", 1800)
    plan.collect()
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()


def test_items_are_shuffled_twice(spark):
    """Once to their stretches of time and once to their sessions; other shuffles hold totals only."""
    events = spark.range(1000).selectExpr("CAST(id % 7 AS STRING) host", "timestamp_seconds(id * 300) ts", "CAST(id AS STRING) url")
    plan = sessions(events, "host", "ts", "url", 1800)._jdf.queryExecution().executedPlan().toString()
    # The first of them stands in the plan twice and runs once.
    assert plan.count("Exchange hashpartitioning") <= 6


def test_null_items_counts_and_times_before_1970(spark):
    rows = [("a", -25, "x", 2), ("a", -6, None, 1), ("a", 13, "x", 3), ("a", 33, None, 1), ("a", 52, "y", 0), ("a", 53, "y", None),
            (None, -1, "x", 1), (None, 18, "y", 1), (None, 18, "y", 1), ("", 18, None, 4)]
    events = spark.createDataFrame(rows, "host string, s long, url string, n long").selectExpr("host", "timestamp_seconds(s) ts", "url", "n")
    got = sessions(events, "host", "ts", "url", 20, count=F.col("n"))
    found = {tuple(r) for r in got.select("host", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "requests", "distinct_items").collect()}
    assert found == {("a", -25, 13, 6, 1), ("a", 33, 33, 1, 0), (None, -1, 18, 3, 2), ("", 18, 18, 4, 0)} and got.count() == 4
