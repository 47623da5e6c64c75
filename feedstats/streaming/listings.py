"""Streaming jobs over landed listing pages: id dedup and continuous publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.operators import posts
from feedstats.schemas import LISTING_COLUMNS
from feedstats.sources.ledgered import LedgeredTable
from feedstats.streaming.runner import large_state, run_available

PUBLISHED_IDS = T.StructType([T.StructField("id", T.StringType()), T.StructField("seen_at", T.TimestampType())])

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("poll", T.IntegerType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)


def start_dedup(listings: DataFrame, output: str, checkpoint: str, key: str = "id", timeout: float | None = None,
                wait: bool = True, trigger: dict | None = None):
    """Pass each id the first time it arrives and drop it for the life of the stream.
    The seen ids are streaming state in the checkpoint, so they survive restarts; the
    state grows with the number of distinct ids."""
    deduped = listings.select(*LISTING_COLUMNS).dropDuplicates([key])
    with large_state(listings.sparkSession):
        return run_available(
            deduped.writeStream.outputMode("append").format("parquet"), checkpoint, timeout, path=output, wait=wait, trigger=trigger,
        )


def start_dedup_within_watermark(listings: DataFrame, output: str, checkpoint: str, time_col: str = "polled_at",
                                 delay: str = "1 hour", key: str = "id", timeout: float | None = None, wait: bool = True,
                                 trigger: dict | None = None):
    """Id dedup whose state is bounded by an event-time watermark on ``time_col``: an
    id is dropped while its first sighting is within ``delay`` of the watermark and may
    pass again after its state expires."""
    timed = listings.select(*LISTING_COLUMNS).withWatermark(time_col, delay)
    deduped = timed.dropDuplicatesWithinWatermark([key])
    return run_available(
        deduped.writeStream.outputMode("append").format("parquet"), checkpoint, timeout, path=output, wait=wait, trigger=trigger,
    )


def start_candidates(listings: DataFrame, seen: DataFrame, candidates: str, checkpoint: str, per_poll: int = 10,
                     timeout: float | None = None, wait: bool = True, trigger: dict | None = None):
    """First half of continuous publishing: each micro-batch of landed pages is trimmed
    to the pages' limits (a page lands whole, in one file, so it is never split across
    micro-batches) and ids of the static seen set are dropped. The rows left are
    appended to ``candidates`` as a new folder per batch and attempt; nothing is
    overwritten, so a replayed batch adds a second copy, which the id dedup of the
    second half absorbs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        pages = batch.persist()
        try:
            if pages.isEmpty():
                return
            rows = posts.new_candidates(pages, seen, per_poll)
            rows.write.mode("errorifexists").parquet(f"{candidates}/{batch_id:012d}-{uuid.uuid4().hex}")
        finally:
            pages.unpersist()

    return run_available(listings.writeStream.foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger)


def start_publishing_candidates(spark: SparkSession, candidates: str, routes: DataFrame, topic_sink: LedgeredTable,
                                published_ids: LedgeredTable, checkpoint: str, stream_id: str | None = None,
                                timeout: float | None = None, wait: bool = True, trigger: dict | None = None):
    """Second half: stream the candidate rows, pass each id once for the life of the
    stream (its state lives in the checkpoint's state store, so each batch looks up only
    its own ids), and write one routed message per (id, topic) to the topic sink and the
    published ids to their table, both ledgered by batch id."""
    sid = stream_id or uuid.uuid4().hex
    # A folder without rows, so that there is something to stream before any page lands.
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(f"{candidates}/none-{uuid.uuid4().hex}")
    once = spark.readStream.schema(LISTING_SCHEMA).parquet(f"{candidates}/*").dropDuplicates(["id"])

    def outputs(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        return messages.drop("polled_at"), messages.select("id", F.col("polled_at").alias("seen_at")).distinct()

    for sink, rows in zip((topic_sink, published_ids), outputs(posts.messages_for(spark.createDataFrame([], LISTING_SCHEMA), routes))):
        sink.declare(rows.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        if topic_sink.committed(sid, batch_id) and published_ids.committed(sid, batch_id):
            return
        messages = posts.messages_for(batch, routes).persist()
        try:
            for sink, rows in zip((topic_sink, published_ids), outputs(messages)):
                sink.write_batch(rows, sid, batch_id)
        finally:
            messages.unpersist()

    with large_state(spark):
        return run_available(once.writeStream.foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger), sid


def start_publishing(listings: DataFrame, seen: DataFrame, routes: DataFrame, topic_sink: LedgeredTable,
                     published_ids: LedgeredTable, work: str, per_poll: int = 10, stream_id: str | None = None,
                     timeout: float | None = None):
    """Publish each new routed post once while pages keep landing: the candidate query
    runs over the pages landed so far, then the publishing query over its output. Both
    keep their checkpoints under ``work``, so each scheduled run continues where the
    previous one stopped."""
    candidates = f"{work}/candidates"
    start_candidates(listings, seen, candidates, f"{work}/_checkpoint_candidates", per_poll, timeout)
    spark = listings.sparkSession
    return start_publishing_candidates(
        spark, candidates, routes, topic_sink, published_ids, f"{work}/_checkpoint_publish", stream_id, timeout
    )
