"""Post reports compared with DuckDB statements over the same tables (small and odd folders)."""

import os

import pytest

from sluice.plans import posts

from .conftest import tables_root
from .oracle import assert_same

REPORTS = [
    "running_english_length",
    "hashtag_window_counts",
    "english_batch_preview",
    "dedupe_status_deliveries",
    "archive_hindi_text_capped",
    "post_length_histogram",
    "top_posting_authors",
    "compact_post_archive",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_post_report_matches_duckdb(spark, name, folder):
    tables = os.path.join(tables_root(), folder)
    df = getattr(posts, name)(spark, tables)
    assert assert_same(df, tables, name, prelude=()) >= 0
