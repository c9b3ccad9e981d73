"""Access-log grammar as Spark column expressions.

Two grammars describe a Common Log Format line.  Both must match the whole
line; nothing may follow the byte count, not even CR or LF.

* common: ``host ident user [time] "request" status bytes``; the host must
  start with a digit and may hold spaces, so ``a, b`` forwarding lists parse.
* zoned: as common, but the bracket must hold white space, and the time and
  the zone are captured apart (used by the status timeline).

Spark evaluates Java regular expressions.  ``(?d)`` (UNIX_LINES) makes ``.``
exclude only LF, as in Perl, and ``\\A``/``\\z`` anchor the match at the
very start and end of the value.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two line grammars, written as the usual Perl-style patterns.
COMMON_LOG_PATTERN = r'^([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)$'
ZONED_LOG_PATTERN = r'^([0-9].*) (\S+) (\S+) \[(.*?)((\s).*\]) "(.+?)" (\d{3}) (\S+)$'

# Bracketed log time, e.g. 10/Mar/2026:12:00:00 +0530; the zone is optional.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"


def java_pattern(perl_pattern: str) -> str:
    """Whole-value Java form of an anchored ``^...$`` pattern."""
    body = perl_pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$"):
        body = body[:-1]
    return "(?d)\\A" + body + "\\z"


COMMON_JAVA = java_pattern(COMMON_LOG_PATTERN)
ZONED_JAVA = java_pattern(ZONED_LOG_PATTERN)

# LF separates the captured groups when one replace call captures them all.  A matching
# line holds none, but for the white space in a zoned line's bracket; there a vertical tab takes its place.
_SEP, _OTHER_SPACE = "\n", "\x0b"


def capture_groups(df: DataFrame, value: str, pattern: str, groups: int, name: str) -> DataFrame:
    """Add ``name`` (array of groups 1..groups, NULL when the value does not match).

    One regex pass per row: a matching value is rewritten into its groups
    behind a leading separator, a value that does not match is left as it
    is.  Values holding LF are tested first.  The rewrite is produced by a one-element ``explode`` so that
    filters on the groups stay above it: pushed below, the optimizer would
    substitute (and so repeat) the regex in the filter.
    """
    replacement = _SEP + _SEP.join(f"${i}" for i in range(1, groups + 1))
    plain = F.when(~F.col(value).contains(_SEP), F.col(value)).when(
        F.col(value).rlike(pattern), F.translate(value, _SEP, _OTHER_SPACE)
    )
    rewritten = F.regexp_replace(plain, F.lit(pattern), F.lit(replacement))
    rw = f"_{name}_rw"
    out = df.select("*", F.explode(F.array(rewritten)).alias(rw))
    groups_col = F.when(F.col(rw).startswith(_SEP), F.slice(F.split(F.col(rw), _SEP), 2, groups))
    return out.select(*[F.col(c) for c in df.columns], groups_col.alias(name))


def matches_common(value: Column) -> Column:
    """TRUE when the whole value matches the common grammar (never NULL for non-NULL input)."""
    return value.rlike(COMMON_JAVA)


def matches_zoned(value: Column) -> Column:
    """TRUE when the whole value matches the zone-requiring grammar."""
    return value.rlike(ZONED_JAVA)


def zoned_status_date(groups: Column) -> Column:
    """Struct of ``status`` (INT) and ``date`` (TIMESTAMP) from zoned-grammar groups.

    ``date`` reads group 4 as day/month/year:time and applies the offset of
    group 5 (its white space and closing bracket removed); NULL, never an
    error, when either does not read.
    """
    zone = F.regexp_replace(F.regexp_replace(groups[4], r"\]$", ""), r"\s", "")
    date = F.try_to_timestamp(F.concat_ws(" ", groups[3], zone), F.lit(LOG_TIME_FORMAT))
    return F.struct(groups[7].try_cast("int").alias("status"), date.alias("date"))


def bracket_time(time_text: Column) -> Column:
    """Instant of a bracketed log time ``[d/MMM/yyyy:HH:mm:ss ±hhmm]``.

    The offset is optional (none means UTC); anything else gives NULL.
    """
    inner = F.regexp_extract(time_text, r"(?s)^\[(.*)\]$", 1)
    zoned = inner.rlike(r" [+-][0-9]{4}$")
    text = F.when(zoned, inner).otherwise(F.concat(inner, F.lit(" +0000")))
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def bracket_zone(time_text: Column) -> Column:
    """The ``±hhmm`` offset text of a bracketed log time, NULL if none."""
    z = F.regexp_extract(time_text, r" ([+-][0-9]{4})\]$", 1)
    return F.when(z != "", z)


def request_pieces(request: Column) -> Column:
    """Request split on single spaces with trailing empty pieces dropped."""
    return F.split(F.rtrim(request), " ")


def request_url(request: Column) -> Column:
    """Second of exactly three request pieces, else ``[Error]`` (also for NULL)."""
    p = request_pieces(request)
    return F.when(F.size(p) == 3, F.get(p, 1)).otherwise(F.lit("[Error]"))


def request_method(request: Column) -> Column:
    """First of exactly three request pieces, else ``[Error]``."""
    p = request_pieces(request)
    return F.when(F.size(p) == 3, F.get(p, 0)).otherwise(F.lit("[Error]"))


def status_code(status_text: Column) -> Column:
    """Three-digit status as INT, 0 when absent."""
    return F.coalesce(status_text.try_cast("int"), F.lit(0))


def status_class(status: Column) -> Column:
    """``Success`` for 200-299, ``Failure`` for 500-599, else ``Other``."""
    return (
        F.when(status.between(200, 299), "Success")
        .when(status.between(500, 599), "Failure")
        .otherwise("Other")
    )


def byte_count(bytes_text: Column) -> Column:
    """Byte count as BIGINT when all digits, else NULL (``-``)."""
    return F.when(bytes_text.rlike(r"^[0-9]+$"), bytes_text.try_cast("bigint"))


_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})")


def _unescaped(text: str | None) -> str | None:
    if text is None or ("%" not in text and "\\x" not in text):
        return text
    raw = _ESCAPE.sub(lambda m: bytes([int(m[1] or m[2], 16)]), text.encode("utf-8"))
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return text


def _unescaped_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_unescaped)


def unescaped(text: Column) -> Column:
    """Text with ``%XX`` and ``\\xXX`` escapes read as UTF-8 bytes; kept as it is where those are not valid."""
    return F.pandas_udf(_unescaped_batch, "string")(text)


def server_of(file_name: Column) -> Column:
    """Web server name: the log file path up to the first ``/``."""
    return F.substring_index(file_name, "/", 1)


def parsed_lines(lines: DataFrame, keep_invalid: bool = False, value: str = "value") -> DataFrame:
    """Add the common-grammar fields to a DataFrame of log lines.

    Adds ``valid`` (never NULL), ``host``, ``ident``, ``user``, ``time_text``,
    ``request``, ``status`` (INT), ``bytes`` (BIGINT), ``ts`` (line time) and
    ``url``; fields are NULL (``url`` is ``[Error]``) for lines that do not
    parse, which are dropped unless ``keep_invalid``.
    """
    df = capture_groups(lines, value, COMMON_JAVA, 7, "_g")
    if not keep_invalid:
        df = df.where(F.col("_g").isNotNull())
    g = F.col("_g")
    return df.select(
        *[F.col(c) for c in lines.columns],
        g.isNotNull().alias("valid"),
        g[0].alias("host"),
        g[1].alias("ident"),
        g[2].alias("user"),
        g[3].alias("time_text"),
        g[4].alias("request"),
        g[5].try_cast("int").alias("status"),
        byte_count(g[6]).alias("bytes"),
        bracket_time(g[3]).alias("ts"),
        request_url(g[4]).alias("url"),
    )
