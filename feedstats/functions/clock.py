"""Clocks and time text.

Every stamp takes an optional clock column so that results can be reproduced: with no
clock the processing time is used, as a live feed would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 with six fraction digits and no zone, as the producers write it.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Producer clock text: date, 'T', time and an optional fraction of one to six digits.
PRODUCER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def iso_text(ts: Column | str) -> Column:
    """A timestamp as ISO text with microseconds, in the session zone (UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, ISO_MICROS)


def stamp_iso(df: DataFrame, name: str = "timestamp", clock: Column | str | None = None) -> DataFrame:
    """Add ``name`` holding the clock (default: now) as ISO text."""
    source = F.current_timestamp() if clock is None else (F.col(clock) if isinstance(clock, str) else clock)
    return df.withColumn(name, iso_text(source))


def stamp(df: DataFrame, name: str = "timestamp", clock: Column | str | None = None) -> DataFrame:
    """Add ``name`` holding the clock as a timestamp (default: processing time)."""
    source = F.current_timestamp() if clock is None else (F.col(clock) if isinstance(clock, str) else clock)
    return df.withColumn(name, source)


def parse_producer_time(text: Column | str) -> Column:
    """Producer clock text read as a UTC date-time; null when the text has another form."""
    col = F.col(text) if isinstance(text, str) else text
    well_formed = col.rlike(PRODUCER_TIME_PATTERN)
    return F.when(well_formed, F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
