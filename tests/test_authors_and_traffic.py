"""Author, language and site-traffic reports against plain-Python versions of what they return."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.functions.logs import COMMON_LOG_PATTERN
from sluice.plans import languages, logs, traffic
from sluice.sources.tables import ACCESS_LINES_SCHEMA, STATUSES_SCHEMA

from .conftest import tables_root
from .test_streaming import rows

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def made_up_posts(count=400, people=12, seed=3):
    """Made-up deliveries: few authors with changing profiles and gaps, ties, answers, reposts and late copies."""
    rng = random.Random(seed)
    out = []
    for i in range(1, count + 1):
        user = rng.choice([None, *range(1, people)])
        author = (user, rng.choice(["a", "a", "b", None]), rng.choice([1, 1, 2, None]), rng.choice([True, None]))
        at = START + timedelta(hours=rng.randrange(120)) if rng.random() > 0.03 else None
        link = lambda: rng.randrange(1, count + 9) if rng.random() < 0.4 and user != 3 else None
        post = [i, at, START + timedelta(days=9, seconds=rng.randrange(9999)), "en", "t", author if rng.random() > 0.02 else None, link(), link()]
        out.append(tuple(post))
        if rng.random() < 0.1:
            out.append((*post[:2], post[2] + timedelta(seconds=5), *post[3:]))
    return out


def versions_of(posts):
    first = {}
    for p in posts:
        if p[0] not in first or p[2] < first[p[0]][2]:
            first[p[0]] = p
    per_author = defaultdict(list)
    for p in sorted((p for p in first.values() if p[1] and p[5] and p[5][0]), key=lambda p: (p[1], p[0])):
        per_author[p[5][0]].append(p)
    out = []
    for user, theirs in per_author.items():
        known, runs = [None] * 3, []
        for p in theirs:
            known = [k if v is None else v for k, v in zip(known, p[5][1:])]
            if not runs or runs[-1][0] != known:
                runs.append([known, p[1].replace(tzinfo=None), 0])
            runs[-1][2] += 1
        ends = [r[1] for r in runs[1:]] + [None]
        out += [(user, i, *fields, start, end, n) for i, ((fields, start, n), end) in enumerate(zip(runs, ends), 1)]
    return Counter(out)


def line(second, request, status=200, stamp="01/Mar/2026:23:30:00 -0100"):
    return (f'10.0.0.1 - - [{stamp}] "{request}" {status} 5', START + timedelta(seconds=second))


def land_lines(spark, path, lines):
    data = [("web-01/a.log", i, at, text) for i, (text, at) in enumerate(lines)]
    spark.createDataFrame(data, "file_name string, line_no long, received_at timestamp, value string").select(
        *ACCESS_LINES_SCHEMA.names
    ).write.parquet(f"{path}/access_lines.parquet")


def test_spellings_of_a_tag_meet_its_page(spark, scratch_dir):
    """Made-up lines and posts."""
    land_lines(spark, scratch_dir, [
        line(0, "GET /hashtag/na%C3%AFf?page=2 HTTP/1.1"), line(1, r"GET /hashtag/na\xC3\xAFf HTTP/1.1"), line(2, "GET /hashtag/%FF HTTP/1.1"),
        line(3, "GET /hashtag/!? HTTP/1.1"), line(4, "GET /hashtag/x"), line(5, "GET /hashtag/y HTTP/1.1", stamp="-"),
    ])
    post = lambda i, text, at=START + timedelta(days=1): (i, at, START, "xx", text, None, None, None)
    spark.createDataFrame(
        [post(1, "#NAÏF! a#b # #_\n?"), post(2, "#naïf", None), post(1, "#NAÏF! a#b # #_\n?"), post(3, None)], STATUSES_SCHEMA
    ).write.parquet(f"{scratch_dir}/statuses.parquet")
    day = (START + timedelta(days=1)).date()
    assert rows(traffic.hashtag_page_traffic(spark, scratch_dir)) == Counter([(day, "naïf", 2, 2), (day, "_", 2, 0), (day, "%ff", 0, 1)])


def test_monitor_reports_every_change_once(spark, scratch_dir):
    """Made-up lines: a busy hour with a run of failures, then silence and a few late requests."""
    rng = random.Random(5)
    lines = [line(rng.randrange(3600), f"GET /{rng.randrange(14)} HTTP/1.1", rng.choice([200, 200, 404])) for _ in range(400)]
    lines += [line(1500 + rng.randrange(300), "GET /down HTTP/1.1", 503) for _ in range(200)] + [("broken", START + timedelta(seconds=9000))]
    land_lines(spark, scratch_dir, lines)
    seconds = []
    for text, at in lines:
        m = re.match(COMMON_LOG_PATTERN, text)
        seconds.append((int((at - START).total_seconds()), m[5].split(" ")[1] if m else "[Error]", int(m[6]) if m else 0))
    want, before = [], None
    for end in range(min(s for s, _, _ in seconds) + 1, 9000 + 3001):
        held = [x for s, _, x in seconds if end - 3000 <= s < end]
        good, bad = held.count(200), held.count(503)
        state = "INSUFFICIENT_DATA" if good + bad <= 100 else "ALARM" if bad > 0.5 * good else "OK"
        if state != before:
            urls = Counter(u for s, u, _ in seconds if end - 300 <= s < end)
            top = sorted(urls, key=lambda u: (-urls[u], u))[:10]
            want.append(((START + timedelta(seconds=end)).replace(tzinfo=None), state, before, good, bad, top))
        before = state
    assert len(want) > 3
    got = traffic.live_log_monitor(spark, scratch_dir).orderBy("window_end").collect()
    assert [tuple(r) for r in got] == want


def test_language_of_posts_held_out_of_learning(spark):
    tables = os.path.join(tables_root(), "sf0.01")
    found = languages.language_identification(spark, tables)
    posts = spark.read.parquet(f"{tables}/statuses.parquet").where("text <> ''")
    assert found.count() == posts.select("status_id").distinct().count()
    known = posts.where(F.col("lang").isin(languages.LANGUAGES) & (F.col("status_id") % 5 == 0)).select("status_id", "lang").distinct()
    right = known.join(found, "status_id").agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("int"))).first()[0]
    assert right >= 0.9


def test_deliveries_of_posts_are_compared_once(spark, scratch_dir):
    """Made-up posts."""
    post = lambda i, lang, text: (i, START, START, lang, text, None, None, None)
    posts = [post(1, "en", "the weather is nice"), post(1, "en", "the weather is nice"), post(2, "es", "hace buen tiempo"), post(3, None, "hace tiempo")]
    spark.createDataFrame(posts, STATUSES_SCHEMA).write.parquet(f"{scratch_dir}/statuses.parquet")
    found = languages.language_identification(spark, scratch_dir)
    assert rows(found) == Counter([(1, "en"), (2, "es"), (3, "es")])
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()


def test_estimates_of_url_windows_take_two_shuffles(spark, scratch_dir):
    """Made-up lines."""
    land_lines(spark, scratch_dir, [line(s, "GET /a HTTP/1.1") for s in (0, 0, 9_000)] + [line(1, "GET /b HTTP/1.1", stamp="-")])
    found = logs.approx_url_window_counts(spark, scratch_dir)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    first = int(datetime(2026, 3, 2, 0, 30, 1, tzinfo=timezone.utc).timestamp())
    found = found.select(F.unix_seconds("window_end"), "url", "estimate").collect()
    assert sorted(map(tuple, found)) == [(first + s, "/a", 3) for s in range(300)]
