"""Post and payload reports against plain-Python versions, over made-up posts with ties, NULLs and repeats."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from sluice.plans import posts
from sluice.sources.tables import PAYLOADS_SCHEMA, STATUSES_SCHEMA

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
TAGS = ["#a", "#A", "#b", "#b,", "#", "##c", "#d\n#e", "x#a", "#lone"]


def made_up_feed(seed=11):
    rng = random.Random(seed)
    out = []
    for i in range(1, 400):
        words = [rng.choice(TAGS[:-1]) for _ in range(rng.randrange(4))]
        at = START + timedelta(minutes=15 * rng.randrange(200)) if rng.random() > 0.05 else None
        author = (rng.choice([None, 1, 2, 3]), "n", 1, False) if rng.random() > 0.05 else None
        parent = rng.randrange(max(1, i - 30), i + 3) if rng.random() < 0.6 else None
        repost = rng.randrange(1, 15) if rng.random() < 0.4 else None
        text = " ".join(["w", *words]) if rng.random() > 0.05 else None
        row = (i, at, START + timedelta(days=3, seconds=i), rng.choice(["en", "en", "EN", "de", None]), text, author, parent, repost)
        out += [row, (*row[:2], row[2] + timedelta(seconds=60), *row[3:])] if rng.random() < 0.2 else [row]
    return out + [(1000, START, START, "en", "#lone", None, 1001, None), (1001, START, START, "en", "", None, 1000, None)]


def made_up_payloads(feed):
    """Copies of feed posts, other posts, notices and broken lines."""
    rng, out = random.Random(12), []
    for n in range(300):
        row = rng.choice(feed)
        post = {"id": row[0] if rng.random() < 0.6 else 5000 + rng.randrange(40), "lang": row[3], "text": rng.choice([row[4], "new"]), "user": {"id": 9, "screen_name": "p"}}
        notice = {"delete": {"status": {"id": rng.choice([row[0], str(row[0]), 7.5])}}}
        line = rng.choice([post, post, post, notice, {"limit": {}}, {"id": None}, []])
        text = json.dumps(line) if rng.random() > 0.05 else json.dumps(line)[:-1]
        landed = row[2] + timedelta(seconds=rng.choice([-5, 0, 0, 90]))
        out += [(f"f{n % 3}", n, landed, "﻿" + text + " " if n % 9 == 0 else text)] * rng.choice([1, 1, 2])
    return out


FEED = made_up_feed()
LANDED = made_up_payloads(FEED)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(FEED, STATUSES_SCHEMA).write.parquet(f"{folder}/statuses.parquet")
    spark.createDataFrame(LANDED, PAYLOADS_SCHEMA).write.parquet(f"{folder}/status_payloads.parquet")
    return folder


def plain(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def same(df, expected):
    assert Counter(tuple(map(plain, r)) for r in df.collect()) == Counter(expected)
    assert expected


def hashtags(text):
    return [w for w in (text or "").rstrip(" ").split(" ") if w.startswith("#")]


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def ranked(counts, k):
    """``(*group, rank, key, count)`` of the ``k`` largest per group, ties to the smaller key."""
    groups = defaultdict(list)
    for (*group, key), n in counts.items():
        groups[tuple(group)].append((-n, key))
    return [(*g, i, key, -n) for g, rows in groups.items() for i, (n, key) in enumerate(sorted(rows)[:k], 1)]


def threads():
    parents = {p[0]: p[6] for p in FEED}
    out = {}
    for post in parents:
        at, seen = post, []
        while at not in seen and parents[at] in parents:
            seen.append(at)
            at = parents[at]
        out[post] = (None, None) if at in seen else (len(seen), at)
    return out


def test_reply_threads(spark, tables):
    found = threads()
    same(posts.reply_thread_depth(spark, tables), [(p, *d) for p, d in found.items()])
    members = defaultdict(list)
    for post, (depth, root) in found.items():
        if root is not None:
            members[root].append((depth, post))
    authors = {p[0]: p[5] and p[5][0] for p in FEED}
    expected = [(r, len(m), max(m)[0], len({authors[p] for _, p in m} - {None})) for r, m in members.items() if len(m) > 1]
    same(posts.reply_thread_sizes(spark, tables), expected)


def test_hashtag_clusters(spark, tables):
    cluster = {}
    for p in FEED:
        if p[3] == "en" and (tags := set(hashtags(p[4]))):
            joined = tags.union(*(cluster.get(t, {t}) for t in tags))
            cluster |= dict.fromkeys(joined, joined)
    same(posts.hashtag_cooccurrence_clusters(spark, tables), [(t, min(c), len(c)) for t, c in cluster.items()])


def test_hashtags_per_language_and_first_use(spark, tables):
    uses = [(p, t) for p in FEED if p[1] for t in hashtags(p[4])]
    counts = Counter((p[3], p[1].date(), t) for p, t in uses if p[3])
    same(posts.top_hashtags_per_language(spark, tables), ranked(counts, 10))
    per_tag = defaultdict(list)
    for p, t in uses:
        per_tag[t].append((p[1], p[0]))
    same(posts.hashtag_first_seen(spark, tables), [(t, *min(u), len(u), len({i for _, i in u})) for t, u in per_tag.items()])


def test_trending_hashtags(spark, tables):
    counts = Counter((hour(p[1]), t) for p in FEED if p[1] and p[3] == "en" for t in hashtags(p[4]))
    groups = defaultdict(list)
    for (h, t), n in counts.items():
        if n >= 5:
            before = counts[h - timedelta(hours=1), t]
            groups[h].append((-n / (before + 1), -n, t, before))
    expected = [(h, i, t, -n, b, -g) for h, rows in groups.items() for i, (g, n, t, b) in enumerate(sorted(rows)[:5], 1)]
    same(posts.trending_hashtags(spark, tables), expected)


def test_authors_and_reposts(spark, tables):
    per_tag = defaultdict(list)
    for p in FEED:
        if p[3] == "en":
            for t in hashtags(p[4]):
                per_tag[t].append((p[0], p[5] and p[5][0]))
    expected = [(t, len(u), len({i for i, _ in u}), len({a for _, a in u} - {None})) for t, u in per_tag.items()]
    same(posts.distinct_authors_per_hashtag(spark, tables), expected)
    reposts = {(p[1].date(), p[7], p[0]) for p in FEED if p[1] and p[7]}
    same(posts.top_reposted_posts(spark, tables), ranked(Counter((d, o) for d, o, _ in reposts), 10))


def test_volume_and_lateness(spark, tables):
    hours, days = defaultdict(list), defaultdict(list)
    for p in FEED:
        if p[1]:
            hours[hour(p[1]), p[3]].append((p[0], p[5] and p[5][0]))
            days[p[1].date(), p[3]].append((p[2] - p[1]).total_seconds())
    volume = [(*k, len(v), len({i for i, _ in v}), len({a for _, a in v} - {None})) for k, v in hours.items()]
    same(posts.post_volume_by_language(spark, tables), volume)
    late = [(*k, len(v), *(sum(s > m for s in v) for m in (60, 3600, 86400)), max(v)) for k, v in days.items()]
    same(posts.late_post_report(spark, tables), late)


def judged_payloads():
    """Posts ``(file, line, landed, object)``, deleted ids, and rejected lines per day and reason."""
    good, deleted, rejected = [], set(), Counter()
    for file, line, landed, text in LANDED:
        try:
            found = json.loads(text.removeprefix("﻿").strip())
        except ValueError:
            reason = "invalid_json"
        else:
            reason = None if isinstance(found, dict) else "not_object"
            reason = reason or next((k for k in ("delete", "limit") if k in found), None) or (None if isinstance(found.get("id"), int) else "no_id")
            if reason == "delete" and isinstance(i := found["delete"]["status"]["id"], int):
                deleted.add(i)
        if reason:
            rejected[landed.date(), reason] += 1
        else:
            good.append((file, line, landed, found))
    return good, deleted, rejected
