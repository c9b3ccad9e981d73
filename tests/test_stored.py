"""Stored tables that streams change: right after every batch, restart and failure."""

import json
import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from sluice.sources.snapshots import SnapshotTable
from sluice.sources.tables import  read_parquet_stream

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAYS = [date(2026, 3, 1) + timedelta(days=i) for i in range(8)]


def made_up_deliveries(seed):
    """Posts of two channels and delete notices, made up for the test, with ties, repeats and NULLs."""
    choice = random.Random(seed)
    feed, lines = [], []
    for i in range(500):
        post = choice.randrange(120) << 43
        at = START + timedelta(hours=choice.randrange(8 * 24))
        lang, text = choice.choice(["en", "hi", None]), choice.choice(["a", "é\n", "", None])
        kind = choice.random()
        if kind < 0.5:
            if not any(f[0] == post and f[2] == at for f in feed):
                feed.append((post, None, at, lang, text, None, None, None))
            continue
        if kind < 0.93:
            line = json.dumps({"id": choice.choice([post, str(post)]), "lang": lang, "text": text})
        else:
            line = json.dumps({"delete": {"status": {"id": choice.choice([post, "12", 5])}}})
        lines.append((f"f{i % 7}", i, at, line))
    return feed + feed[:20], lines + lines[:20] + [("g", 1, START, "{"), ("g", 2, START, "")]


def plain_changes(feed, lines):
    """The rule read out literally: the whole table after each day, compared with the day before."""
    seen, notices = [], []
    for post, _, at, lang, text, *_ in feed:
        seen.append((post, at, (0, "", 0), lang, text))
    for name, number, at, line in lines:
        try:
            value = json.loads(line.removeprefix("\ufeff").strip())
        except ValueError:
            continue
        if not isinstance(value, dict) or "limit" in value:
            continue
        if "delete" in value:
            if isinstance(value["delete"]["status"]["id"], int):
                notices.append((value["delete"]["status"]["id"], at))
        elif str(value.get("id")).isdecimal():
            seen.append((int(value["id"]), at, (1, name, number), value.get("lang"), value.get("text")))
    out, before = set(), {}
    for day in sorted({at.date() for _, at, *_ in seen + [(n[0], n[1]) for n in notices]}):
        gone = {p for p, at in notices if at.date() <= day}
        best = {}
        for post, at, place, lang, text in seen:
            if at.date() <= day and post not in gone:
                key = (-at.timestamp(), place)
                if post not in best or key < best[post][0]:
                    best[post] = (key, (lang, text))
        now = {p: v for p, (_, v) in best.items()}
        out |= {(day, p, "delete", None, None) for p in before.keys() - now.keys()}
        out |= {(day, p, "update" if p in before else "insert", *v) for p, v in now.items() if p not in before or before[p] != v}
        before = now
    return out, before


def folder_of(spark, path, made_up, schema):
    spark.createDataFrame(made_up, schema).coalesce(1).write.mode("append").parquet(path)
    return read_parquet_stream(spark, path, schema)


def archived(n, days):
    return [(i, None, START + timedelta(days=days[i % len(days)], seconds=i), "en" if i % 3 else "EN", None if i % 5 else "x", None, None, None) for i in range(n)]


def test_replaced_folders_go_after_their_time(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/t", spark.range(1).schema, "k", keep_s=0)
    other = SnapshotTable(spark, f"{scratch_dir}/t", spark.range(1).schema, "k", keep_s=0)
    assert table.read().count() == 0
    first = table.write(spark.range(5).selectExpr("id", "id % 2 AS k"), "a")
    table.publish(table.state(), folders={k: [f] for k, f in first.items()})
    second = other.write(spark.range(3).selectExpr("id", "0 AS k"), "b")
    state = other.state()
    other.publish(state, folders=state["folders"] | {"0": [second["0"]]})
    # Another run's folders stay.
    assert os.path.exists(f"{scratch_dir}/t/{first['0']}")
    assert sorted(r[0] for r in table.read().collect()) == [0, 1, 1, 2, 3]
    third = other.write(spark.range(1).selectExpr("id", "0 AS k"), "c")
    state = other.state()
    other.publish(state, folders=state["folders"] | {"0": [third["0"]]})
    assert not os.path.exists(f"{scratch_dir}/t/{second['0'].split('/')[0]}")
    assert sorted(r[0] for r in table.read(["0"]).collect()) == [0]
