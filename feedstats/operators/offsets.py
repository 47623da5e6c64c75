"""Offsets of bus records: which are archived, lost or waiting, and which a streaming run read.

A record is named by its topic, partition and offset. Ranges hold ``start_offset`` and the
``end_offset`` after their last one. One partition may hold much of the bus, so work on single
offsets is never gathered by partition, but by partition and a span of offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.operators.sizing import sized_broadcast

PARTITION = ["topic", "partition"]
RECORD = [*PARTITION, "offset"]
# Offsets of a partition that are handled together.
SPAN = 1_000_000
# Offsets unpacked from a range at once.
UNPACKED = 10_000


def archive_of(topic: Column) -> Column:
    """The archive that a topic belongs to: posts_archive_NN for feed.posts.NN, null for others."""
    number = F.regexp_extract(topic, r"^feed\.posts\.(\d{2})$", 1)
    return F.when(number != "", F.concat(F.lit("posts_archive_"), number))


def record_audit(records: DataFrame, log: DataFrame) -> DataFrame:
    """Records that are not exactly once in the archive of their topic: ``on_bus``, ``copies``
    there, and copies ``misplaced`` in other archives. Records above the highest archived offset
    of their partition merely wait and are left out.

    Both tables are tagged and counted in one aggregation, instead of joined record by record."""
    archive = archive_of(F.col("topic"))
    placed, none = F.col("archive") == archive, F.lit(0)
    tagged = records.where(archive.isNotNull()).select(*RECORD, F.lit(1).alias("bus"), none.alias("right"), none.alias("wrong")).unionByName(
        log.where(archive.isNotNull()).select(*RECORD, none.alias("bus"), placed.cast("int").alias("right"), (~placed).cast("int").alias("wrong")))
    counts = tagged.groupBy(*RECORD).agg(
        (F.max("bus") == 1).alias("on_bus"), F.sum("right").alias("copies"), F.sum("wrong").alias("misplaced"))
    wrong = counts.where(~F.col("on_bus") | (F.col("copies") != 1) | (F.col("misplaced") > 0))
    reached = log.groupBy(*PARTITION).agg(F.max("offset").alias("archived_offset"))
    return wrong.join(sized_broadcast(reached), PARTITION).where(F.col("offset") <= F.col("archived_offset")).drop("archived_offset")


def consumer_lag(records: DataFrame, log: DataFrame) -> DataFrame:
    """Per partition on either side: its last offset on the bus and in the log, how many records
    wait above the latter and since when. Each table is read once; what is joined has a row
    for each partition."""
    reached = log.groupBy(*PARTITION).agg(F.max("offset").alias("archived_offset"))
    joined = records.select(*RECORD, "timestamp").join(sized_broadcast(reached), PARTITION, "left")
    waits = F.col("archived_offset").isNull() | (F.col("offset") > F.col("archived_offset"))
    on_bus = joined.groupBy(*PARTITION).agg(
        F.max("offset").alias("last_offset"), F.count(F.when(waits, 1)).alias("waiting"), F.min(F.when(waits, F.col("timestamp"))).alias("oldest_waiting"))
    both = on_bus.join(reached, PARTITION, "full_outer")
    return both.select(*PARTITION, "last_offset", "archived_offset", F.coalesce("waiting", F.lit(0)).alias("waiting"), "oldest_waiting")


def archived_ranges(log: DataFrame) -> DataFrame:
    """The archived offsets of each partition as ranges that neither overlap nor touch. A row
    counts if it names the archive of its topic."""
    archived = log.where(F.col("archive") == archive_of(F.col("topic"))).select(*RECORD).distinct()
    span = archived.withColumn("span", F.floor(F.col("offset") / SPAN))
    # Within a run of consecutive offsets, offset and position differ by the same number.
    place = F.row_number().over(Window.partitionBy(*PARTITION, "span").orderBy("offset"))
    runs = span.withColumn("run", F.col("offset") - place).groupBy(*PARTITION, "span", "run").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))
    # Runs that touch at the edge of a span become one.
    ordered = Window.partitionBy(*PARTITION).orderBy("start_offset")
    starts = F.coalesce(F.col("start_offset") != F.lag("end_offset").over(ordered), F.lit(True)).cast("int")
    joined = runs.withColumn("starts", starts).withColumn("number", F.sum("starts").over(ordered))
    return joined.groupBy(*PARTITION, "number").agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")).drop("number")


def first_missing(ranges: DataFrame, firsts: DataFrame) -> DataFrame:
    """Where to start reading each partition of ``firsts`` (``first_offset``, its first one on the
    bus): the first offset from there that no range of ``archived_ranges`` holds."""
    covers = (F.col("start_offset") <= F.col("first_offset")) & (F.col("first_offset") < F.col("end_offset"))
    found = firsts.join(ranges, PARTITION, "left").groupBy(*PARTITION, "first_offset").agg(F.max(F.when(covers, F.col("end_offset"))).alias("end"))
    return found.select(*PARTITION, F.coalesce("end", "first_offset").alias("start_offset"))


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` in none of the ``ranges``, which must not overlap. Each record looks at the last
    range that starts at or before it, in one pass over both in the order of offsets."""
    span = lambda offset: F.floor(offset / SPAN)
    parts = F.explode(F.sequence(span(F.col("start_offset")), span(F.col("end_offset") - 1))).alias("span")
    marks = ranges.select(*PARTITION, "start_offset", "end_offset", parts).select(
        *PARTITION, "span", F.greatest("start_offset", F.col("span") * SPAN).alias("at"), F.col("end_offset").alias("end"), F.lit(None).alias("record"))
    rows = records.select(*PARTITION, span(F.col("offset")).alias("span"), F.col("offset").alias("at"), F.lit(None).cast("long").alias("end"),
                          F.struct(*records.columns).alias("record"))
    # Of a range and a record at the same offset, the range comes first.
    order = Window.partitionBy(*PARTITION, "span").orderBy("at", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.unionByName(marks).withColumn("until", F.last("end", ignorenulls=True).over(order))
    return seen.where(F.col("record").isNotNull() & F.coalesce(F.col("until") <= F.col("at"), F.lit(True))).select("record.*")


def first_reads(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """The ``records`` that each run (``stream_id``) read, once each, with the first batch that did.

    ``ranges`` holds what each batch read; ranges may repeat or overlap. They are cut to the offsets
    the bus has and unpacked, which gives no more rows than the runs read records. Spark guesses
    their number from the few ranges, and that of the records from their compressed files; the
    join asks for a merge, so that neither side is broadcast by such a guess."""
    ends = records.groupBy(*PARTITION).agg(F.min("offset").alias("least"), F.max("offset").alias("most"))
    cut = ranges.distinct().join(sized_broadcast(ends), PARTITION).select(
        "stream_id", "batch_id", *PARTITION, F.greatest("start_offset", "least").alias("start"), F.least(F.col("end_offset") - 1, "most").alias("last"))
    some = F.explode(F.sequence(F.col("start"), F.col("last"), F.lit(UNPACKED).cast("long"))).alias("start")
    some = cut.where("start <= last").select("stream_id", "batch_id", *PARTITION, "last", some)
    offsets = F.explode(F.sequence(F.col("start"), F.least(F.col("last"), F.col("start") + UNPACKED - 1))).alias("offset")
    reads = some.select("stream_id", "batch_id", *PARTITION, offsets).groupBy("stream_id", *RECORD).agg(F.min("batch_id").alias("batch_id"))
    return reads.join(records.hint("merge"), RECORD)
