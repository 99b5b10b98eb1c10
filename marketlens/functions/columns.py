"""Scalar column helpers: text to numbers, safe ratios, UTC dates.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation.  They are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text markers a fundamentals feed uses for a missing figure.
MISSING_MARKERS = ("None", "-")

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_number(text, fill: float | None = -1.0, to: str = "double") -> Column:
    """Missing markers become ``fill`` (NULL when ``fill`` is None); other
    text is cast with ``try_cast`` so unparsable values give NULL."""
    c = _col(text)
    fill_col = F.lit(None).cast(to) if fill is None else F.lit(fill).cast(to)
    return F.when(c.isin(*MISSING_MARKERS), fill_col).otherwise(c.try_cast(to))


def parse_decimal_text(text) -> Column:
    """Price text such as ``' 1,234.50 '`` -> 1234.5; empty, ``N/A`` -> NULL."""
    cleaned = F.regexp_replace(F.trim(_col(text)), ",", "")
    return cleaned.try_cast("double")


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when either side is NULL or the
    denominator is zero (never an error under ANSI mode)."""
    return F.try_divide(_col(numerator), _col(denominator))


def utc_date(ts) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_date_from_epoch(seconds) -> Column:
    """Calendar day (UTC) of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86_400).cast("int"))


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds -> TIMESTAMP (an instant; shown in the session zone)."""
    return F.timestamp_seconds(_col(seconds))
