"""Column expressions over post text: languages, tokens, hashtags, mentions, lengths."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def lang_is(lang: Column, code: str) -> Column:
    """Exact language match for filters: case and white space matter, NULL never passes.

    A plain comparison, so that it reaches the Parquet scan.
    """
    return lang == F.lit(code)


def space_tokens(text: Column) -> Column:
    """Pieces of the text split on each single U+0020 after trailing U+0020 are stripped.

    Spark's ``rtrim`` strips only U+0020, and its ``split`` keeps empty pieces
    between adjacent spaces, as a split on one space should.
    """
    return F.split(F.rtrim(text), " ")


def prefixed_tokens(text: Column, prefix: str) -> Column:
    """Space-separated pieces starting with ``prefix``, kept exactly, repeats included."""
    return F.filter(space_tokens(text), lambda t: t.startswith(prefix))


def hashtags(text: Column) -> Column:
    """Hashtags: pieces starting with ``#`` (a lone ``#`` counts; ``x#y`` does not)."""
    return prefixed_tokens(text, "#")


def mentions(text: Column) -> Column:
    """Mentions: pieces starting with ``@``."""
    return prefixed_tokens(text, "@")


def utf16_length(text: Column) -> Column:
    """Text length in UTF-16 code units (a character above U+FFFF counts 2).

    ``UTF-16BE`` is used because plain ``UTF-16`` prepends a byte-order mark.
    """
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def _folded(text: str) -> list[str]:
    tags = []
    for piece in unicodedata.normalize("NFKC", text).split():
        core = piece.lstrip("#")
        while core and core[-1] != "_" and unicodedata.category(core[-1])[0] not in "LNM":
            core = core[:-1]
        if piece[0] == "#" and core:
            tags.append("#" + core.lower())
    return tags


def _folded_batch(texts: pd.Series) -> pd.Series:
    return pd.Series([_folded(t) for t in texts], dtype=object)


def folded_hashtags(text: Column) -> Column:
    """Hashtags in one spelling each: width, Unicode form, case and trailing punctuation do not count.

    Spark has no function for Unicode normal forms, so Python sees the texts in Arrow batches.
    """
    return F.pandas_udf(_folded_batch, "array<string>")(text)
