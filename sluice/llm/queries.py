"""The operators applied to whole tables, each as ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import shared_folder
from sluice.llm import (
    collocations,
    decontamination,
    html_text,
    language,
    neighbours,
    packing,
    pieces,
    quality,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from sluice.llm.common import fold, table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside ten-word passages of benchmark items, and the items they come from."""
    hits = decontamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint over four-word shingles and the group that four-bit links reach."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), radius=4, shingle=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _learned_labels(spark: SparkSession, tables_dir: str, folds: int) -> DataFrame:
    """All labels but those of fold 0, which are held out."""
    return table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), folds) != 0)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the language that its whole text fits best; one document in three is held out of learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.learn(docs.where(~held_out), language.vocabulary())
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability of good quality; one document in five is held out of learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = quality.judge(docs, quality.learn(docs, _learned_labels(spark, tables_dir, 5)))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability that it is toxic; one document in five is held out of learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = toxicity.judge(docs, toxicity.learn(docs, _learned_labels(spark, tables_dir, 5)))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Sites that are always allowed or blocked; the longest fitting rule decides.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path and whether the url is allowed, by site rules and, where none fits, by unwanted words."""
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + [url_rules.word_rule("block", w) for w in url_rules.UNWANTED.split()]
    found = url_rules.judged(table(spark, tables_dir, "pages"), url_rules.rule_table(spark, rules))
    return found.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new web archive in the shared folder and return what reading it back shows."""
    path = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write(table(spark, tables_dir, "pages"), path)
    found = warc.read(spark.read.format("binaryFile").load(path))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan of 4,096-token training sequences over all documents, without a source or text twice in one sequence."""
    return packing.pack(table(spark, tables_dir, "documents"), capacity=4096)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the article's text."""
    return html_text.main_text(table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector: the ten nearest others found by the projection forest."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many SentencePiece tokens its whole text has, and digests of the ids and of the text that they decode to."""
    ids = table(spark, tables_dir, "documents").select("doc_id", pieces.encode("text").alias("ids"))
    return ids.select("doc_id", "ids", pieces.decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases of two or three words that belong together most, with their counts."""
    return collocations.collocations(table(spark, tables_dir, "documents")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
