"""Batch jobs that write their results: publishing runs, the seen set, quarantines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.operators import posts
from feedstats.plans.bus import malformed_message_quarantine_rows
from feedstats.plans.lines import malformed_line_quarantine_rows
from feedstats.schemas import LISTING_COLUMNS, MESSAGE
from feedstats.session import work_dir
from feedstats.sources.ledgered import LedgeredTable, VersionedTable
from feedstats.tables import read_table

MESSAGE_COLUMNS = ["topic", "id", "text", "subreddit", "score", "num_comments", "created_utc", "timestamp", "value"]


def publish_run(listings: DataFrame, seen: DataFrame, routes: DataFrame, topic_sink: LedgeredTable,
                seen_additions: LedgeredTable, run_id: str, per_poll: int = 10) -> DataFrame:
    """One publishing run: new posts to the topic sink, their ids to the seen set.

    New are posts that neither ``seen`` nor an earlier run over the same sinks has. Both
    writes are recorded under ``run_id``; re-running an interrupted run with the same id
    skips what was finished. The ids marked as seen are those of the messages that were
    written, whatever pages have landed since. An ``Outbox`` as topic sink also sends the
    messages to the bus."""
    if not topic_sink.committed(run_id, 0):
        known = seen.select("id")
        topic_sink.declare(MESSAGE)
        seen_additions.declare(seen.select("id", F.lit(None).cast("timestamp").alias("seen_at")).schema)
        known = known.unionByName(topic_sink.read().select("id")).unionByName(seen_additions.read().select("id"))
        messages = posts.publish_messages(listings, known, routes, per_poll)
        topic_sink.write_batch(messages.select(*MESSAGE_COLUMNS, "polled_at"), run_id, 0)
    written = topic_sink.read(stream_id=run_id, batch_id=0)
    seen_additions.write_batch(written.select("id", F.col("polled_at").alias("seen_at")).distinct(), run_id, 0)
    return written.select(*MESSAGE_COLUMNS)


def publish_new_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages turned into one routed JSON message per new post, published."""
    root = work_dir(spark, "publish_new_posts")
    sink = LedgeredTable(spark, posixpath.join(root, "topics"))
    additions = LedgeredTable(spark, posixpath.join(root, "seen_additions"))
    listings = read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS)
    return publish_run(listings, read_table(spark, base_dir, "seen_ids"), read_table(spark, base_dir, "routes"),
                       sink, additions, run_id="publish")


def update_seen_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seen set after a publishing run, written back as a new version atomically."""
    root = work_dir(spark, "update_seen_set")
    seen = read_table(spark, base_dir, "seen_ids")
    listings = read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS)
    published = posts.publish_messages(listings, seen, read_table(spark, base_dir, "routes"))
    table = VersionedTable(spark, posixpath.join(root, "seen_ids"))
    table.write(posts.updated_seen_set(seen, published))
    return table.read()


def malformed_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus records that are not well-formed posts, written to a quarantine table."""
    table = LedgeredTable(spark, posixpath.join(work_dir(spark, "message_quarantine"), "quarantine"))
    table.write_batch(malformed_message_quarantine_rows(spark, base_dir), "quarantine", 0)
    return table.read()


def malformed_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines that are not well-formed posts, written to a quarantine table."""
    table = LedgeredTable(spark, posixpath.join(work_dir(spark, "line_quarantine"), "quarantine"))
    table.write_batch(malformed_line_quarantine_rows(spark, base_dir), "quarantine", 0)
    return table.read()
