"""Judge urls by pattern rules that are looked up by their rarest literal token.

A rule can only fit a url that holds all its literal tokens.  Each rule is
therefore filed under the one of its tokens that the fewest urls hold; a url's
own tokens fetch the rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import broadcast_if_small

TOKEN = r"([a-z0-9]+)"
#: Rule rows up to this count are broadcast.
BROADCAST_ROWS = 1_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words that mark spam, adult, gambling and advertising addresses when they stand alone in a url.
UNWANTED = "spam porn xxx sex casino poker viagra adserver doubleclick clickbait warez torrent"


def site_rule(action: str, rule: str) -> tuple:
    """A rule like ``example.org/es/``: the host with its subdomains, and the start of the path.

    It outranks every word rule; among site rules the longest wins.
    """
    host, slash, path = rule.partition("/")
    whole = re.findall(TOKEN, host) + re.findall(r"(?<=/)([a-z0-9]+)(?=[^A-Za-z0-9])", slash + path)
    return rule, action, whole, f"^(?:[^/]*\\.)?{_quoted(host)}{_quoted(slash + path)}", 1000 + len(rule)


def word_rule(action: str, word: str) -> tuple:
    """A rule for one word anywhere in host or path, in any case, between other signs than letters and digits."""
    return None, action, [word], f"(?i)(?<![a-z0-9]){_quoted(word)}(?![a-z0-9])", 0


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, "rule string, action string, tokens array<string>, pattern string, rank int")


def judged(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict (``allow`` or ``block``) of every url.

    The host follows the first ``://`` and is lower-cased in A-Z, the path goes up to ``?`` or ``#``; both are
    empty for NULL and for urls without ``://``.  The fitting rule of the highest rank decides;
    at equal rank a block wins, then the smaller pattern.  Urls that no rule fits are allowed.  Rules
    without a token are tried on every url.  Rows equal in key and url are returned once.
    """
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "id",
        "url",
        F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), 1))
    held = parts.withColumn("token", F.explode(F.concat(F.array(F.lit(None).cast("string"), F.lit("")), tokens)))

    literals = rules.select("pattern", F.explode_outer("tokens").alias("token")).withColumn("token", F.coalesce("token", F.lit("")))
    words = broadcast_if_small(literals.select("token").distinct(), BROADCAST_ROWS)
    counts = held.select("token").join(words, "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = literals.join(counts, "token", "left").groupBy("pattern").agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    filed = rules.join(rarest, "pattern").select("token", "rule", "action", "pattern", "rank", F.lit(True).alias("filed"))

    # The NULL token stands for the url itself, so that urls without any candidate stay.
    tried = held.join(broadcast_if_small(filed, BROADCAST_ROWS), "token", "left").where(F.col("token").isNull() | F.col("filed"))
    fits = F.col("filed") & F.rlike(F.concat("host", "path"), F.col("pattern"))
    best = F.max(F.when(fits, F.struct("rank", F.col("action") == "block", F.col("pattern"), "rule", "action"))).alias("best")
    return tried.groupBy("id", "url", "host", "path").agg(best).select(
        F.col("id").alias(key), "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict")
    )
