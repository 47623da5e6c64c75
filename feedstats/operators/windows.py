"""Event-time windows over the feed: assignment, statistics, bundles and lateness.

Windows are tumbling, epoch-aligned and half-open: [start, start + size). A time on a
boundary starts the later window. The same functions run on batch and streaming
DataFrames; streaming callers add a watermark first (``with_lateness``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.session import staged

WINDOW_SIZE = "30 minutes"


def with_lateness(df: DataFrame, time_col: str, delay: str = WINDOW_SIZE) -> DataFrame:
    """Bound streaming state with an event-time watermark of ``delay``."""
    return df.withWatermark(time_col, delay)


def tumble(df: DataFrame, time_col: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each row's tumbling window."""
    return (
        df.withColumn("_w", F.window(time_col, size))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def _grouped(df: DataFrame, time_col: str, size: str, by: Sequence[str]):
    return df.groupBy(F.window(time_col, size).alias("_w"), *by)


def _bounds(df: DataFrame, rest: Sequence[str]) -> DataFrame:
    return df.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def window_counts(df: DataFrame, time_col: str, size: str = WINDOW_SIZE, by: Sequence[str] = (), name: str = "post_count") -> DataFrame:
    """Rows per window (and per ``by`` group within it)."""
    out = _grouped(df, time_col, size, by).agg(F.count(F.lit(1)).alias(name))
    return _bounds(out, [*by, name])


def window_max(df: DataFrame, time_col: str, size: str = WINDOW_SIZE, score: str = "score", name: str = "max_score") -> DataFrame:
    """Highest non-null score per window."""
    out = _grouped(df, time_col, size, ()).agg(F.max(score).alias(name))
    return _bounds(out, [name])


def window_summary(df: DataFrame, time_col: str, size: str = WINDOW_SIZE, by: Sequence[str] = ("subreddit",), score: str = "score") -> DataFrame:
    """Rows, mean and highest score per window and group."""
    out = _grouped(df, time_col, size, by).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg(score).alias("average_score"),
        F.max(score).alias("max_score"),
    )
    return _bounds(out, [*by, "post_count", "average_score", "max_score"])


def window_group_stats(df: DataFrame, time_col: str, size: str = WINDOW_SIZE, by: str = "subreddit", score: str = "score") -> DataFrame:
    """Per (window, group): the group's count and highest score. These partial rows are
    all a window's statistics need, and they are what a stream keeps as state."""
    out = _grouped(df, time_col, size, (by,)).agg(
        F.count(F.lit(1)).alias("subreddit_count"), F.max(score).alias("_group_max")
    )
    return _bounds(out, [by, "subreddit_count", "_group_max"])


def rank_window_groups(group_stats: DataFrame, by: str = "subreddit") -> DataFrame:
    """From per-(window, group) rows: the group's rank within its window (count
    descending, then name with null last), the window's total and its highest score.
    Each window holds at most one row per community, so the window partition is small
    whatever the number of lines."""
    w = Window.partitionBy("window_start")
    ranked = Window.partitionBy("window_start").orderBy(F.col("subreddit_count").desc(), F.col(by).asc_nulls_last())
    return group_stats.select(
        "window_start",
        "window_end",
        by,
        "subreddit_count",
        F.row_number().over(ranked).alias("subreddit_rank"),
        F.sum("subreddit_count").over(w).alias("window_count"),
        F.max("_group_max").over(w).alias("window_max_score"),
    )


def bundle(df: DataFrame, time_col: str, fields: Sequence[str], size: str = WINDOW_SIZE, by: Sequence[str] = (), name: str = "posts") -> DataFrame:
    """One row per window holding an array with one struct per row. Collecting one
    struct keeps each row's fields together (separate lists would skip nulls
    independently and shift). A bundle holds its whole window in one row, so statistics
    are computed from rows, never from bundles; ``by`` can split a window further."""
    out = _grouped(df, time_col, size, by).agg(F.collect_list(F.struct(*[F.col(f) for f in fields])).alias(name))
    return _bounds(out, [*by, name])


def unpack(bundles: DataFrame, name: str = "posts", keep: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """One row per element of every bundle, beside the bundle's ``keep`` columns."""
    return bundles.select(*keep, F.inline(F.col(name)))


def late_rows(df: DataFrame, order_col: str, time_col: str, delay_seconds: float = 1800.0, target_rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Rows whose time is more than ``delay_seconds`` behind the greatest time among all
    rows earlier in ``order_col`` (``ahead``), with ``behind_seconds``. ``order_col``
    must be unique.

    A running maximum over the whole feed would be one window without a partition, i.e.
    one task. Instead the rows are range-partitioned by ``order_col`` into buckets of about
    ``target_rows_per_bucket`` rows and written once. A running maximum runs within each
    bucket, and the maxima of all earlier buckets come from a table with one row per bucket."""
    buckets = max(1, -(-df.count() // target_rows_per_bucket))
    ranged = df.select(order_col, time_col).repartitionByRange(buckets, order_col)
    rows = staged(ranged.withColumn("_bucket", F.spark_partition_id()), "late-rows")
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_ahead_in", F.max(time_col).over(within))
    per_bucket = rows.groupBy("_bucket").agg(F.max(time_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_ahead_before"))
    rows = rows.join(F.broadcast(prefix), "_bucket")
    ahead = F.greatest(F.col("_ahead_in"), F.col("_ahead_before"))
    behind = (F.unix_micros(ahead) - F.unix_micros(F.col(time_col))) / F.lit(1_000_000.0)
    return rows.withColumn("behind_seconds", behind).filter(F.col("behind_seconds") > F.lit(delay_seconds)).select(
        order_col, time_col, "behind_seconds"
    )
