"""The whole chain from documents to training sequences, with missing and repeated ids."""

import os
import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import simhash
from tests.conftest import tables_root


def tokens(plan):
    return {r.doc_id: r.n for r in plan.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}


def test_missing_and_repeated_ids_lose_no_document(spark, scratch_dir):
    given = os.path.join(tables_root(), "sf0.001")
    docs = spark.read.parquet(f"{given}/documents.parquet")
    before = tokens(corpus_pipeline.run(spark, given))
    assert 0 < len(before) < docs.count()

    # Documents without labels or near copies, so that their ids should play no part.
    groups = simhash.near_duplicate_groups(docs, radius=4, shingle=4)
    alone = {r.component_id for r in groups.groupBy("component_id").count().where("count = 1").collect()}
    labelled = {r.doc_id for r in spark.read.parquet(f"{given}/labels.parquet").collect()}
    unnamed, renamed, other = sorted((before.keys() & alone) - labelled)[:3]
    dropped = min({r.doc_id for r in docs.select("doc_id").collect()} - before.keys() - labelled)

    for name in ("labels", "benchmark"):
        shutil.copy(f"{given}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    changed = F.when(F.col("doc_id") == unnamed, None).when(F.col("doc_id") == renamed, other).when(F.col("doc_id") == dropped, None)
    docs.withColumn("doc_id", changed.otherwise(F.col("doc_id"))).write.parquet(f"{scratch_dir}/documents.parquet")
    after = tokens(corpus_pipeline.run(spark, scratch_dir))
    assert after[None] == before[unnamed]
    assert after[other] == before[other] + before[renamed]
