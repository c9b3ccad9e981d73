"""Time helpers that do not depend on the session time zone.

Reports speak of UTC days and hours.  Spark's ``to_date`` and ``date_trunc``
follow ``spark.sql.session.timeZone``, so these helpers work on epoch numbers
instead and give the same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (3600 * MICROS)) * 3600)


def bucket_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned bucket of ``seconds`` that holds the instant."""
    return F.timestamp_seconds((F.floor(F.unix_micros(ts) / (seconds * MICROS)) + 1) * seconds)


def lag_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE (negative when ``later`` is earlier)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))
