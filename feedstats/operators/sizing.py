"""Size-checked broadcasts and global row numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.session import staged

# Largest side, in rows, that a job broadcasts to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the side is left to
    a shuffled join, which adaptive execution may still turn into a broadcast from
    runtime sizes."""
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Number all rows from 1 in ``order``, which must be a total order.

    A plain ``row_number()`` over an unpartitioned window moves every row into one
    task. Here the rows are range-partitioned by a distributed sort, numbered within
    their partition, and shifted by the row counts of the earlier partitions; that last
    table has one row per partition, so its broadcast is bounded by the partition
    count. The sorted rows are written once: sorting again to count the partitions could
    draw other partition bounds."""
    tagged = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = staged(tagged, "global-positions").withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + 1).cast(kind))
        .drop("_mid", "_pid", "_offset")
    )
