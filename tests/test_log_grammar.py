import datetime as dt

from pyspark.sql import functions as F

from sluice.functions import logs as L
from sluice.plans.logs import zoned_status_dates

T = "[10/Mar/2024:12:00:00 +0000]"
R = '"GET /a HTTP/1.1"'

# Lines made up for the test, with the validity, URL and status class each must give.
CASES = [
    (f"10.0.0.1 - u1 {T} {R} 200 512", True, "/a", "Success"),
    (f'10.0.0.1 - - {T} "GET /a?x=1 HTTP/1.1" 299 -', True, "/a?x=1", "Success"),
    (f"10.0.0.1 - - {T} {R} 300 1", True, "/a", "Other"),
    (f"10.0.0.1 - - {T} {R} 199 1", True, "/a", "Other"),
    (f"10.0.0.1 - - {T} {R} 600 1", True, "/a", "Other"),
    (f"10.0.0.1 - - {T} {R} 500 1", True, "/a", "Failure"),
    (f"10.0.0.1 - - {T} {R} 599 1", True, "/a", "Failure"),
    (f'10.0.0.1 - - {T} "GET /a" 200 1', True, "[Error]", "Success"),
    (f'10.0.0.1 - - {T} "GET /a b HTTP/1.1" 200 1', True, "[Error]", "Success"),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1 " 200 1', True, "/a", "Success"),
    ("corrupt record", False, "[Error]", "Other"),
    ("", False, "[Error]", "Other"),
    (f"host.example.com - - {T} {R} 200 1", False, "[Error]", "Other"),
    (f"::1 - - {T} {R} 200 1", False, "[Error]", "Other"),
    (f"10.0.0.1, 10.0.0.2 - - {T} {R} 200 1", True, "/a", "Success"),
    (f'10.0.0.1 - - {T} {R} 200 1 "-" "curl/8"', False, "[Error]", "Other"),
    (f'10.0.0.1 - - {T} "" 400 0', False, "[Error]", "Other"),
    (f"10.0.0.1 - - {T} {R} 200 1\r", False, "[Error]", "Other"),
    (f"10.0.0.1 - - {T} {R} 200 1\n", False, "[Error]", "Other"),
    (f"10.0.0.1 - - {T} {R} 200 1\n10.0.0.1 - - {T} {R} 200 1", False, "[Error]", "Other"),
]


def test_common_grammar_fields(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, value string")
    out = L.parsed_lines(df, keep_invalid=True).select(
        "id", "valid", "url", L.status_class(F.coalesce("status", F.lit(0))).alias("cls")
    )
    got = {r.id: (r.valid, r.url, r.cls) for r in out.collect()}
    for i, (_, valid, url, cls) in enumerate(CASES):
        assert got[i] == (valid, url, cls), (CASES[i][0], got[i])


def test_line_time_offsets(spark):
    texts = [
        "[10/Mar/2024:12:00:00 +0000]",
        "[10/Mar/2024:12:00:00 +0530]",
        "[1/Mar/2024:12:00:00 -0700]",
        "[10/Mar/2024:12:00:00]",
        "[-]",
        "[nonsense +0000]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(L.bracket_time(F.col("t")))).collect()]
    base = int(dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp())
    march1 = int(dt.datetime(2024, 3, 1, 19, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base, base - 19800, march1, base, None, None]


def test_zoned_grammar_needs_space_in_bracket(spark):
    lines = [
        f"10.0.0.1 - u1 {T} {R} 200 512",
        f"10.0.0.1 - u1 [10/Mar/2024:12:00:00 +0530] {R} 000 512",
        f"10.0.0.1 - u1 [10/Mar/2024:12:00:00] {R} 200 512",
        f"10.0.0.1 - u1 [nonsense +0000] {R} 200 512",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    from sluice.plans.logs import zoned_status_dates

    rows = zoned_status_dates(df).select("status", F.unix_seconds("date").alias("d")).collect()
    base = int(dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(rows, key=lambda r: (r.status, r.d or 0)) == sorted(
        [(200, base), (0, base - 19800), (200, None)], key=lambda r: (r[0], r[1] or 0)
    )


def test_line_feed_before_the_zone(spark):
    line = '10.0.0.1 - - [10/Mar/2026:12:00:00\n+0530] "GET /a HTTP/1.1" 200 1'
    made_up = [line, line.replace("\n", " "), line.replace("GET ", "GET\n"), "\n" + line, "\n\n"]
    frame = spark.createDataFrame([(v,) for v in made_up], "value string")
    found = zoned_status_dates(frame).select("status", F.unix_seconds("date")).collect()
    assert [tuple(r) for r in found] == [(200, 1773124200)] * 2
    assert [r[0] for r in frame.select(L.matches_zoned(F.col("value"))).collect()] == [True, True, False, False, False]
