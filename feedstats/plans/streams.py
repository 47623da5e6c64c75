"""Streaming jobs over a folder of feed tables, run to completion.

Each job streams its table from the folder (every file present, from the earliest
record), writes its outputs and checkpoint under a fresh folder in the session's
``spark.checkpoint.dir``, waits for the available input to be processed and returns a
batch read of what readers of its output see.

Watermarked window jobs take the whole available input in one trigger, because which
rows count as late depends on the batch boundaries and their results are defined for the
whole input arriving at once. Publishing takes all landed pages in one trigger too: a page
is cut to its poll's limit as a whole, and its rows may lie in several files. Every other job reads at most ``FILES_PER_TRIGGER`` files
per micro-batch, so a large backlog is processed in bounded steps; apart from the
watermarked dedup, whose state expiry is its purpose, their results do not depend on
where micro-batches split.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.operators import history, windows
from feedstats.plans import sinks
from feedstats.schemas import LISTING_COLUMNS
from feedstats.session import work_dir
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.outbox import Outbox
from feedstats.sources.transports import TopicSink, TopicSource, read_topics
from feedstats.streaming import backfill
from feedstats.streaming import lines as line_jobs
from feedstats.streaming import listings as listing_jobs
from feedstats.streaming import topics as topic_jobs
from feedstats.streaming.runner import await_queries
from feedstats.tables import read_table, stream_table, topic_source

FILES_PER_TRIGGER = 1000


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_dir(spark, job)
    return root, posixpath.join(root, "_checkpoint")


def archive_topic_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every topic, decoded, appended to its topic's archive table."""
    root, checkpoint = _dirs(spark, "archive_topic_feeds")
    table = LedgeredTable(spark, posixpath.join(root, "archives"))
    topic_jobs.start_archiving(stream_table(spark, base_dir, "topic_records", FILES_PER_TRIGGER), table, checkpoint)
    return topic_jobs.read_archive(table)


def running_average_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean score per community over all topics; the last appended snapshot."""
    root, checkpoint = _dirs(spark, "running_average_snapshots")
    table = LedgeredTable(spark, posixpath.join(root, "score_history"))
    _, sid = topic_jobs.start_snapshots(stream_table(spark, base_dir, "topic_records", FILES_PER_TRIGGER), table, checkpoint)
    return topic_jobs.final_snapshot(table, sid)


def stream_count_by_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running message count per community over all topics; the final counts."""
    root, checkpoint = _dirs(spark, "stream_count_by_subreddit")
    table = LedgeredTable(spark, posixpath.join(root, "count_history"))
    _, sid = topic_jobs.start_snapshots(stream_table(spark, base_dir, "topic_records", FILES_PER_TRIGGER), table, checkpoint, metric="post_count")
    return topic_jobs.final_snapshot(table, sid, "post_count")


def stream_dedup_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows streamed with each post id passed once for the life of the stream."""
    root, checkpoint = _dirs(spark, "stream_dedup_listings")
    output = posixpath.join(root, "output")
    listing_jobs.start_dedup(stream_table(spark, base_dir, "listings", FILES_PER_TRIGGER), output, checkpoint)
    return spark.read.parquet(output)


def stream_dedup_within_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows streamed with id dedup bounded by a one-hour watermark on fetch time."""
    root, checkpoint = _dirs(spark, "stream_dedup_within_watermark")
    output = posixpath.join(root, "output")
    listing_jobs.start_dedup_within_watermark(stream_table(spark, base_dir, "listings", FILES_PER_TRIGGER), output, checkpoint)
    return spark.read.parquet(output)


def stream_publish_new_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages streamed into one published message per new routed post."""
    root = work_dir(spark, "stream_publish_new_posts")
    sink = LedgeredTable(spark, posixpath.join(root, "topics"))
    published = LedgeredTable(spark, posixpath.join(root, "published_ids"))
    listing_jobs.start_publishing(
        stream_table(spark, base_dir, "listings"), read_table(spark, base_dir, "seen_ids"),
        read_table(spark, base_dir, "routes"), sink, published, root,
    )
    return sink.read().select("topic", "id", "text", "subreddit", "score", "num_comments", "created_utc", "timestamp", "value")


def _start_window_log(spark: SparkSession, base_dir: str, job: str, by_subreddit: bool, wait: bool = True):
    root, checkpoint = _dirs(spark, job)
    log = LedgeredTable(spark, posixpath.join(root, "window_updates"))
    query, _ = line_jobs.start_window_updates(
        stream_table(spark, base_dir, "feed_lines"), log, checkpoint, by_subreddit=by_subreddit, wait=wait
    )
    return log, query


def _window_log(spark: SparkSession, base_dir: str, job: str, by_subreddit: bool) -> DataFrame:
    log, _ = _start_window_log(spark, base_dir, job, by_subreddit)
    return log.read()


def windowed_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 30-minute window statistics of the line feed, from the update log."""
    return line_jobs.window_stats_from_updates(_window_log(spark, base_dir, "windowed_line_stats", True))


def window_update_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The update-mode log of window counts: each trigger's changed windows."""
    return line_jobs.window_update_log(_window_log(spark, base_dir, "window_update_log", False))


def closed_windows_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts emitted once each, after the 30-minute watermark passed them."""
    root, checkpoint = _dirs(spark, "closed_windows_append")
    output = posixpath.join(root, "output")
    line_jobs.start_closed_windows(stream_table(spark, base_dir, "feed_lines"), output, checkpoint)
    return spark.read.parquet(output)


def _start_fanout(spark: SparkSession, base_dir: str, job: str, wait: bool = True):
    root, checkpoint = _dirs(spark, job)
    topic_sink = LedgeredTable(spark, posixpath.join(root, "republished"))
    archive = LedgeredTable(spark, posixpath.join(root, "line_archive"))
    query, _ = line_jobs.start_fanout(
        stream_table(spark, base_dir, "feed_lines", FILES_PER_TRIGGER), topic_sink, archive, checkpoint, wait=wait
    )
    return topic_sink, archive, query


def _fanout(spark: SparkSession, base_dir: str, job: str) -> tuple[LedgeredTable, LedgeredTable]:
    topic_sink, archive, _ = _start_fanout(spark, base_dir, job)
    return topic_sink, archive


def line_fanout_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decoded line sent once to a republish topic and a line archive; the archive."""
    _, archive = _fanout(spark, base_dir, "line_fanout_sinks")
    return archive.read().select("line_no", "text", "subreddit", "score", "num_comments")


def _line_streams_side_by_side(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, LedgeredTable]:
    """Run the window update stream and the fan-out stream over the line feed at the
    same time; returns the update log and the line archive."""
    log, updates = _start_window_log(spark, base_dir, f"{job}_windows", True, wait=False)
    _, archive, fanout = _start_fanout(spark, base_dir, f"{job}_archive", wait=False)
    await_queries([updates, fanout])
    return log.read(), archive


def reconcile_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming window counts of the line feed against a batch count of its archive."""
    log, archive = _line_streams_side_by_side(spark, base_dir, "reconcile_window_counts")
    current = line_jobs.latest_updates(log, ["window_start", "subreddit"])
    stream_side = current.groupBy("window_start").agg(F.sum("subreddit_count").alias("count"))
    batch_side = windows.window_counts(archive.read().select("received_at"), "received_at", name="count")
    return history.reconcile_counts(stream_side, batch_side, "window_start", "count")


def reconcile_count_by_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming running count per community on the bus against a batch count of the
    archive that the archiving stream builds from the same records; both streams run at
    the same time."""
    root, checkpoint = _dirs(spark, "reconcile_count_by_subreddit_counts")
    counts = LedgeredTable(spark, posixpath.join(root, "count_history"))
    counting, sid = topic_jobs.start_snapshots(
        stream_table(spark, base_dir, "topic_records", FILES_PER_TRIGGER), counts, checkpoint, metric="post_count", wait=False
    )
    root, checkpoint = _dirs(spark, "reconcile_count_by_subreddit_archive")
    archive = LedgeredTable(spark, posixpath.join(root, "archives"))
    archiving = topic_jobs.start_archiving(
        stream_table(spark, base_dir, "topic_records", FILES_PER_TRIGGER), archive, checkpoint, wait=False
    )
    await_queries([counting, archiving])
    stream_side = topic_jobs.final_snapshot(counts, sid, "post_count")
    batch_side = topic_jobs.read_archive(archive).groupBy("subreddit").agg(F.count(F.lit(1)).alias("post_count"))
    return history.reconcile_counts(stream_side, batch_side, "subreddit", "post_count")


def reconcile_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per community: the streaming window statistics of the line feed rolled up over all
    windows (lines and highest score) against the same statistics over the line archive
    written by the fan-out stream."""
    log, archive = _line_streams_side_by_side(spark, base_dir, "reconcile_line_stats")
    current = line_jobs.latest_updates(log, ["window_start", "subreddit"])
    stream_side = current.groupBy("subreddit").agg(
        F.sum("subreddit_count").alias("post_count"), F.max("max_score").alias("max_score")
    )
    batch_side = archive.read().groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("post_count"), F.max("score").alias("max_score")
    )
    return history.reconcile_group_stats(stream_side, batch_side, "subreddit")


def run_feed(spark: SparkSession, topics: TopicSource, work: str) -> tuple[LedgeredTable, DataFrame]:
    """Archive the ``topics`` and keep the running mean of their scores, with two streams at the same
    time. Returns the archives and the last snapshot. Both streams keep their checkpoints and
    tables under ``work``, so that the next run goes on where this one stopped."""
    archives = LedgeredTable(spark, posixpath.join(work, "archives"))
    means = LedgeredTable(spark, posixpath.join(work, "score_history"))
    archiving = topic_jobs.start_archiving(
        read_topics(spark, topics, streaming=True), archives, posixpath.join(work, "_checkpoint_archives"), "archive", wait=False)
    averaging, run = topic_jobs.start_snapshots(
        read_topics(spark, topics, streaming=True), means, posixpath.join(work, "_checkpoint_means"), "means", wait=False)
    await_queries([archiving, averaging])
    return archives, topic_jobs.final_snapshot(means, run)


def live_feed_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feed: new posts published to their topics, which one stream archives and another
    averages; per community, the running mean beside that of the archives."""
    root = work_dir(spark, "live_feed")
    topics = TopicSink(path=posixpath.join(root, "topics"))
    sinks.publish_run(
        read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS), read_table(spark, base_dir, "seen_ids"),
        read_table(spark, base_dir, "routes"), Outbox(spark, posixpath.join(root, "outbox"), topics),
        LedgeredTable(spark, posixpath.join(root, "seen_additions")), run_id="publish")
    archives, means = run_feed(spark, TopicSource(path=topics.path, max_files_per_trigger=FILES_PER_TRIGGER), root)
    return history.compare_means(means, archives.read())


def backfill_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive exactly the bus records that the archive log lacks."""
    root, checkpoint = _dirs(spark, "backfill_archive")
    archives, log = (LedgeredTable(spark, posixpath.join(root, name)) for name in ("archives", "archive_log"))
    source = topic_source(base_dir, max_files_per_trigger=FILES_PER_TRIGGER)
    backfill.start_backfill(spark, source, read_table(spark, base_dir, "archive_log"), archives, log, checkpoint)
    return archives.read()
