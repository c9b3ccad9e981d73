"""Helpers that several operators of this package share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of the key's text modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``.

    The share kept follows from the label's count, so the expected size stays
    ``per_label`` however large the input is; labels with fewer rows are kept
    whole.  The choice is the same on every run.  Rows without a label go.
    ``weight`` tells how many rows of the input each kept row stands for.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    spot = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
    kept = kept.withColumn("weight", F.greatest(F.lit(1.0), F.col("_n") / per_label))
    return kept.where(spot * F.col("_n") < per_label).drop("_label", "_n")


def sampled_texts(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, per_label: int) -> DataFrame:
    """Texts of a bounded sample of ``labels``: ``key``, ``text``, ``label`` and ``weight``.

    The sample is drawn before the texts are fetched, so they are never shuffled.  NULL texts are left out.
    """
    chosen = bounded_sample(labels.select(key, label), label, key, per_label)
    return docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``rows`` for broadcast when a count shows at most ``max_rows``; else leave the join to shuffle."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 under the weights that :func:`fit_logistic` returns."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Bias and one weight per feature, by Newton steps on a weighted logistic loss with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    share = share / share.sum()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge / max(len(x), 1)] * (x.shape[1] - 1))
    for _ in range(50):
        p = logistic(features, weights)
        slope = x.T @ (share * (p - labels)) + penalty @ weights
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(x.shape[1]), slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights
