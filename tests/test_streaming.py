"""Streams replayed from landed files: equal to the table reports, and safe to restart."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice import config
from sluice.plans import posts

from .conftest import tables_root


def land(table_path, out_dir, parts, bucket_s=5):
    """Split a table into time-ordered files, cut at arrival-bucket edges, landing oldest first."""
    t = pq.read_table(table_path).sort_by("received_at")
    utc = pa.timestamp("us", "UTC")
    t = t.cast(pa.schema([f.with_type(utc) if pa.types.is_timestamp(f.type) else f for f in t.schema]))
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    cuts = [0]
    col = t.column("received_at").to_pylist()
    for i in range(1, parts):
        j = i * n // parts
        while 0 < j < n and int(col[j].timestamp()) // bucket_s == int(col[j - 1].timestamp()) // bucket_s:
            j += 1
        cuts.append(j)
    cuts.append(n)
    paths = []
    for k in range(parts):
        path = os.path.join(out_dir, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(cuts[k], cuts[k + 1] - cuts[k]), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
        paths.append(path)
    return paths


def small(name):
    return os.path.join(tables_root(), "sf0.001", f"{name}.parquet")


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def same_rows(a, b):
    """Equal as multisets, compared in Spark because these reports have a row per second."""
    b = b.select(*a.columns)
    return a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_language_filter_reaches_the_scan(spark, capsys):
    posts.capture_english_posts(spark, os.path.dirname(small("statuses"))).explain("formatted")
    assert "EqualTo(lang,en)" in capsys.readouterr().out


@pytest.mark.parametrize("folder", [False, True])
def test_sql_over_post_stream_equals_table(spark, scratch_dir, folder):
    """The table may be one file or a folder of files."""
    from sluice.sources.tables import statuses

    tables = os.path.join(tables_root(), "sf0.001")
    if folder:
        statuses(spark, tables).repartition(3).write.parquet(os.path.join(scratch_dir, "statuses.parquet"))
        tables = scratch_dir
    got = posts.stream_sql_over_posts(spark, tables)
    expected = statuses(spark, tables).groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count("text").alias("with_text")
    )
    assert rows(got) == rows(expected, got.columns)
