"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables.  ``run`` writes what a stage returns to the
cluster's shared folder and reads it back, so that a lost machine costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import shared_folder
from sluice.llm import decontamination, language, packing, quality, simhash
from sluice.llm.common import table


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no learned language better than the others together."""
    judged = language.identify(docs.withColumn("_kept", F.struct(*docs.columns)), language.learn(docs, language.vocabulary()))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select("_kept.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are unlikely to be good, judged by what the labelled ones among ``docs`` show."""
    model = quality.learn(docs, table(spark, tables_dir, "labels"))
    judged = quality.judge(docs.withColumn("_kept", F.struct(*docs.columns)), model)
    return judged.where("score >= 0.3").select("_kept.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs, radius=4, shingle=4)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words or more of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Plan of training sequences over the documents that are left."""
    return packing.pack(docs, capacity=4096)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = table(spark, tables_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
