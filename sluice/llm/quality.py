"""Text quality by compression: which of two dictionaries makes a text smaller.

One Zstandard dictionary is built from good texts and one from bad texts.  A
text is compressed with both, block by block; the difference of the two sizes,
as a share of their sum, tells which kind it resembles.  A logistic curve, fitted on
labelled texts, turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import fit_logistic, logistic, sampled_texts

#: Texts are compressed in blocks of this many bytes, so that the dictionary counts from start to end.
BLOCK = 4096
DICTIONARY = 1 << 17
LEVEL = 3


@dataclass
class QualityModel:
    """The two dictionaries and the curve's weights."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(self.good), _compressor(self.bad)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT if dictionary[:4] != b"7\xa40\xec" else zstandard.DICT_TYPE_FULLDICT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Normalised size difference (above 0: nearer to good texts), and the smaller size as a share of the text's."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0, 0.0
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    a = sum(len(good.compress(b)) for b in blocks)
    b = sum(len(bad.compress(b)) for b in blocks)
    return (b - a) / (a + b), min(a, b) / len(data)


def _dictionary(texts: list[bytes]) -> bytes:
    """Dictionary from sample blocks; their plain content where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(texts)[-DICTIONARY:] or b" "


def learn(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = 1500
) -> QualityModel:
    """Dictionaries and curve from about ``per_label`` good (1) and bad (0) texts, chosen by a hash of ``key``.

    Half of the sampled texts build the dictionaries, from one block of each; the other half fits
    the curve.  NULL texts and labels are left out.  With a single label, or none, every score is that
    label's share.
    """
    sample = sampled_texts(docs, labels, text, label, key, per_label)
    sample = sample.withColumn("half", F.pmod(F.xxhash64(key, F.lit("half")), F.lit(2)))
    size = F.octet_length(text)
    at = F.pmod(F.xxhash64(key), F.greatest((size / BLOCK).cast("long"), F.lit(1))) * BLOCK
    block = F.substring(F.col(text).cast("binary"), (at + 1).cast("int"), F.lit(BLOCK))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sample.where("half = 0").select(F.col(label).alias("y"), block.alias("b")).orderBy("b").collect():
        texts[int(row.y)].append(bytes(row.b))
    model = QualityModel(_dictionary(texts[1]), _dictionary(texts[0]), np.zeros(7))

    rows = sample.where("half = 1").withColumn("f", measured(model)(F.col(text))).select("f", label, "weight").collect()
    if not rows:
        return model
    x, y = np.array([_curve(*r.f) for r in rows]), np.array([float(r[label]) for r in rows])
    model.curve = fit_logistic(x, y, np.array([r.weight for r in rows]))
    return model


def _curve(difference: float, ratio: float) -> list[float]:
    """The difference and the ratio, and how they bend together."""
    return [10 * difference, ratio, ratio**2, 10 * difference * ratio, 100 * difference**2, float(ratio == 0)]


def measured(model: QualityModel):
    """Column function: :func:`features` of a text under the model's dictionaries."""

    def sizes(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        for texts in parts:
            yield pd.Series([features(t, good, bad) for t in texts])

    return F.pandas_udf(sizes, "array<double>")


def judge(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is good.

    NULL and empty texts are scored alike, by the curve at their size of zero.
    A column ``score`` of ``docs`` is replaced.
    """

    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        for texts in parts:
            x = np.array([_curve(*features(t, good, bad)) for t in texts]).reshape(-1, 6)
            yield pd.Series(logistic(x, model.curve))

    return docs.withColumn("score", F.pandas_udf(scored, "double")(F.col(text)))
