"""Catching the archives up with the bus after archiving stopped or lost records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns
from feedstats.operators import offsets
from feedstats.schemas import ARCHIVE_LOG, POST6, TOPIC_RECORD
from feedstats.session import staged
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.transports import TopicSource, read_topics
from feedstats.streaming.runner import run_available


def log_archived(archives: LedgeredTable, log: LedgeredTable) -> None:
    """Add the records of every archived batch to the log, unless it has them. A run that stopped
    between the two writes is completed this way; normally one batch is missing."""
    missing = archives.batches().join(log.batches(), ["stream_id", "batch_id"], "left_anti").collect()
    for batch in missing:
        rows = archives.read(stream_id=batch["stream_id"], batch_id=batch["batch_id"])
        rows = rows.select(*offsets.RECORD, "archive", F.lit(batch["committed_at"]).alias("archived_at"))
        log.write_batch(rows, batch["stream_id"], batch["batch_id"])


def start_backfill(spark: SparkSession, source: TopicSource, log: DataFrame, archives: LedgeredTable, additions: LedgeredTable,
                   checkpoint: str, stream_id: str = "backfill", timeout: float | None = None, wait: bool = True,
                   trigger: dict | None = None):
    """Append every record of ``source`` that its topic's archive lacks to ``archives``, and what was
    archived to the log ``additions``.

    ``log`` names the records archived before (topic, partition, offset, archive); those in
    ``additions`` count as well. They are merged into ranges, which are few however many records
    there are. Each partition is read from its first offset outside them, and records
    that lie in a later range are passed over. Topics without an archive are left out.

    After a stop the same checkpoint continues; a run with a new checkpoint finds what is missing
    by itself, if it has a ``stream_id`` of its own."""
    archives.declare(_rows(spark.createDataFrame([], TOPIC_RECORD)).schema)
    additions.declare(ARCHIVE_LOG)
    log_archived(archives, additions)
    done = log.select(*offsets.RECORD, "archive").unionByName(additions.read().select(*offsets.RECORD, "archive"))
    ranges = staged(offsets.archived_ranges(done), "archived-ranges")
    firsts = read_topics(spark, source).groupBy(*offsets.PARTITION).agg(F.min("offset").alias("first_offset"))
    # One row for each partition of the bus.
    starts = {(row["topic"], row["partition"]): row["start_offset"] for row in offsets.first_missing(ranges, firsts).collect()}
    records = read_topics(spark, replace(source, starts=starts), streaming=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(offsets.archive_of(F.col("topic")).isNotNull())
        archives.write_batch(_rows(offsets.outside(mine, ranges)), stream_id, batch_id, partition_by=["archive"])
        log_archived(archives, additions)

    return run_available(records.writeStream.foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger)


def _rows(records: DataFrame) -> DataFrame:
    keyed = records.select(offsets.archive_of(F.col("topic")).alias("archive"), *offsets.RECORD, "value")
    return decode_columns(keyed, "value", POST6, keep=["archive", *offsets.RECORD])
