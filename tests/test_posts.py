import datetime as dt

from pyspark.sql import functions as F

from sluice.functions import posts as P
from sluice.plans.posts import capped_batches, escape_line, first_deliveries, redeliveries_dropped, running_length
from sluice.sources.tables import STATUSES_SCHEMA

UTC = dt.timezone.utc


def post(sid, recv_s, lang="en", text="x", created_s=None, user=1):
    recv = dt.datetime.fromtimestamp(1_772_000_000 + recv_s, UTC)
    created = dt.datetime.fromtimestamp(1_772_000_000 + (created_s if created_s is not None else recv_s), UTC)
    return (sid, created, recv, lang, text, (user, f"u{user}", 1, False), None, None)


def test_hashtags_and_utf16_lengths(spark):
    texts = ["#a #a #A", "x#a #b, #", "x\n#a #b\n#c", "a😀", "   ", "#x  #y  "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(P.hashtags(F.col("text")).alias("h"), P.utf16_length(F.col("text")).alias("n")).collect()
    assert [r.h for r in got] == [["#a", "#a", "#A"], ["#b,", "#"], ["#b\n#c"], [], [], ["#x", "#y"]]
    assert [r.n for r in got[:4]] == [8, 9, 10, 3]


def test_language_match_is_exact(spark):
    df = spark.createDataFrame([("en",), ("EN",), ("en ",), ("en-GB",), (None,)], "lang string")
    assert [r[0] for r in df.where(P.lang_is(F.col("lang"), "en")).collect()] == ["en"]


def test_running_length_truncates_and_skips_empty_buckets(spark):
    rows = [post(1, 0, text="#a #a #A"), post(2, 0, text="x#a #b, #"), post(3, 5, text="x\n#a #b\n#c"), post(4, 9, text="a😀")]
    df = spark.createDataFrame(rows, STATUSES_SCHEMA)
    got = running_length(df, []).orderBy("batch_end").collect()
    assert [(r.total_posts, r.total_chars, r.avg_length) for r in got] == [(2, 17, 8), (3, 27, 9), (4, 30, 7)]


def test_capped_batches_keep_the_crossing_batch(spark):
    sizes = [600, 0, 400, 5, 7]
    rows, sid = [], 0
    for b, n in enumerate(sizes):
        for _ in range(n):
            sid += 1
            rows.append(post(sid, b * 5, lang="hi"))
    df = spark.createDataFrame(rows, STATUSES_SCHEMA)
    kept = capped_batches(df, 5, 1000)
    per = {r.batch_ms: r["count"] for r in kept.groupBy("batch_ms").count().collect()}
    assert sorted(per.values()) == [5, 400, 600]


def test_escape_line_keeps_one_line(spark):
    # Text made up for the test: backslashes, CR LF and a lone LF.
    df = spark.createDataFrame([("a\\b\r\nc\nd",)], "t string")
    assert df.select(escape_line(F.col("t"))).first()[0] == "a\\\\b\\r\\nc\\nd"


def test_first_delivery_and_horizon_dedupe(spark):
    rows = [post(1, 0), post(1, 0), post(1, 600), post(1, 200_000), post(2, 50), post(2, 10)]
    df = spark.createDataFrame(rows, STATUSES_SCHEMA)
    first = {r.status_id: (r.received_at.timestamp(), r.deliveries) for r in first_deliveries(df).collect()}
    assert first == {1: (1_772_000_000.0, 4), 2: (1_772_000_010.0, 2)}
    kept = sorted((r.status_id, r.received_at.timestamp()) for r in redeliveries_dropped(df).collect())
    assert kept == [(1, 1_772_000_000.0), (1, 1_772_200_000.0), (2, 1_772_000_010.0)]
