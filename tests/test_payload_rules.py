"""Which landed lines are posts, notices or rejects; the lines are made up for the test."""

from pyspark.sql import functions as F
from sluice.plans import logs
from sluice.operators.sliding import sliding_counts


def test_failing_urls_of_an_incident(spark, monkeypatch):
    """60 failures in half an hour beside 60 successes: alarm windows list the failing urls, most failures first."""
    base = 1_772_600_000
    rows = [(base + 20 * i, f"/u{i % 4 % 3}", 503) for i in range(60)] + [(base + 20 * i + 1, "/ok", 200) for i in range(60)]
    parsed = spark.createDataFrame(rows, "t long, url string, status int").select(F.timestamp_seconds("t").alias("ts"), "url", "status")
    monkeypatch.setattr(logs, "_parsed", lambda spark, tables: parsed)
    got = {(r.window_end, r["rank"]): (r.url, r.failures) for r in logs.failing_urls_in_alarm_windows(spark, "").collect()}
    counts = {}
    for r in sliding_counts(parsed, F.col("ts"), ["url", "status"], 3000, 1).collect():
        counts.setdefault(r.window_end, []).append((r.status, -r["count"], r.url))
    want = {}
    for end, held in counts.items():
        good, bad = (-sum(n for s, n, _ in held if s == k) for k in (200, 503))
        if good + bad > 100 and bad > 0.5 * good:
            top = sorted((n, u) for s, n, u in held if s == 503)[:3]
            want |= {(end, i): (u, -n) for i, (n, u) in enumerate(top, 1)}
    assert got == want and len(want) > 1000
