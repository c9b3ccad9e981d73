"""Language of posts, learned from those whose language code is usable."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir
from sluice.sources.tables import statuses

LANGUAGES = ["en", "hi", "es", "pt", "ja", "ar", "fr", "in", "tr", "de"]


def text_pieces(text: Column) -> Column:
    """Words of a text and all its runs of two and three characters, without hashtags, mentions and links."""
    plain = F.lower(F.regexp_replace(text, r"(?:[#@＃]|https?://)\S*", " "))
    found = [F.regexp_extract_all(plain, F.lit(p), 1) for p in (r"(\p{L}[\p{L}\p{M}]*)", r"(?=([\p{L}\p{M} ]{2}))", r"(?=([\p{L}\p{M} ]{3}))")]
    return F.concat(*found)


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every post with text; one post in five is never learned from.

    A naive Bayes model over hashed pieces of text; its size depends on the number of languages only.
    """
    first = F.min_by(F.struct("lang", "text"), F.struct("received_at", "lang", "text"))
    posts = statuses(spark, tables_dir).where("text <> ''").groupBy("status_id").agg(first.alias("p"))
    # Learning and predicting read each post several times; its deliveries are compared once.
    ensure_checkpoint_dir(spark)
    posts = posts.select("status_id", "p.lang", "p.text").checkpoint()
    posts = posts.select("status_id", "lang", text_pieces(F.col("text")).alias("pieces"))
    labelled = posts.where(F.col("lang").isin(LANGUAGES) & (F.pmod("status_id", F.lit(5)) != 0))
    if labelled.isEmpty():
        return posts.select("status_id", F.lit(LANGUAGES[0]).alias("predicted_lang"))
    names = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    steps = [
        HashingTF(inputCol="pieces", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(),
    ]
    model = Pipeline(stages=steps).fit(names.transform(labelled))
    named = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=names.labels)
    return named.transform(model.transform(posts.drop("lang"))).select("status_id", "predicted_lang")
