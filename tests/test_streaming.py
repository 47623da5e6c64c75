"""Streaming jobs: watermarks and output modes, stream equals batch, restarts."""

import os
import posixpath

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstats.operators import stats
from feedstats.plans import bus, streams
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.transports import TopicSource, read_lines, read_topics
from feedstats.streaming import lines as line_jobs
from feedstats.streaming import listings as listing_jobs
from feedstats.streaming import topics as topic_jobs
from feedstats.tables import read_table
from tests.helpers import spark_rows
from tests.streamkit import LINE_SCHEMA, RECORD_SCHEMA, at, line, record, write_batches

# Made-up rows in four micro-batches, for 30-minute windows and watermark (times on 1 March 2026).
LATE_ROWS = [
    [("x", 10, "00:05"), ("y", 4, "00:30")],
    [("x", 20, "02:00")],
    [("y", 6, "00:10")],
    [("x", 30, "00:15"), ("y", 8, "01:45")],
]


def _late_lines(folder):
    n = iter(range(1000))
    return write_batches(folder, [[line(next(n), s, v, t) for s, v, t in b] for b in LATE_ROWS], LINE_SCHEMA)


def _late_records(folder):
    n = iter(range(1000))
    return write_batches(folder, [[record(next(n), s, v, t) for s, v, t in b] for b in LATE_ROWS], RECORD_SCHEMA)


def test_update_mode_log_of_late_rows(spark, scratch):
    source = _late_lines(posixpath.join(scratch, "in"))
    log = LedgeredTable(spark, posixpath.join(scratch, "log"))
    stream = read_lines(spark, source, streaming=True, max_files_per_trigger=1)
    line_jobs.start_window_updates(stream, log, posixpath.join(scratch, "cp"), by_subreddit=False)
    got = [(r.batch_id, r.window_start.strftime("%H:%M"), r.post_count) for r in log.read().orderBy("batch_id", "window_start").collect()]
    assert got == [(0, "00:00", 1), (0, "00:30", 1), (1, "02:00", 1), (2, "00:00", 2), (3, "01:30", 1)]


def test_text_lines_are_windowed_by_their_arrival(spark, scratch):
    # Made-up lines in two files, one of them not JSON.
    source = posixpath.join(scratch, "in")
    os.makedirs(source)
    for name, text in [("a", '{"subreddit": "x", "score": 5}\n{"subreddit": "y", "score": 3}\n'), ("b", '{"subreddit": "x", "score": 9}\nnot json\n')]:
        with open(posixpath.join(source, f"{name}.txt"), "w") as file:
            file.write(text)
    log = LedgeredTable(spark, posixpath.join(scratch, "log"))
    stream = read_lines(spark, source, streaming=True, fmt="text", max_files_per_trigger=1)
    line_jobs.start_window_updates(stream, log, posixpath.join(scratch, "cp"))
    latest = line_jobs.latest_updates(log.read(), ["window_start", "subreddit"])
    got = latest.groupBy("subreddit").agg(F.sum("subreddit_count"), F.max("max_score")).collect()
    assert set(map(tuple, got)) == {("x", 2, 9), ("y", 1, 3), (None, 1, None)}


def test_append_mode_emits_closed_windows_once(spark, scratch):
    source = _late_lines(posixpath.join(scratch, "in"))
    out = posixpath.join(scratch, "out")
    stream = read_lines(spark, source, streaming=True, max_files_per_trigger=1)
    line_jobs.start_closed_windows(stream, out, posixpath.join(scratch, "cp"))
    got = sorted((r.window_start.strftime("%H:%M"), r.post_count, r.max_score) for r in spark.read.parquet(out).collect())
    assert got == [("00:00", 2, 10), ("00:30", 1, 4)]


def test_running_mean_snapshots_include_rows_windows_drop(spark, scratch):
    source = _late_records(posixpath.join(scratch, "in"))
    history = LedgeredTable(spark, posixpath.join(scratch, "history"))
    records = read_topics(spark, TopicSource(path=source, max_files_per_trigger=1), streaming=True)
    _, sid = topic_jobs.start_snapshots(records, history, posixpath.join(scratch, "cp"))
    snaps = {}
    for r in history.read().collect():
        snaps.setdefault(r.batch_id, {})[r.subreddit] = r.average_score
    assert [snaps[b] for b in sorted(snaps)][:4] == [{"x": 10, "y": 4}, {"x": 15, "y": 4}, {"x": 15, "y": 5}, {"x": 20, "y": 6}]
    final = {r.subreddit: r.average_score for r in topic_jobs.final_snapshot(history, sid).collect()}
    assert final == {"x": 20, "y": 6}
    assert {r.stream_id for r in history.read().collect()} == {sid}


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=1, max_value=6499), min_size=1, max_size=3, unique=True))
def test_stream_mean_equals_batch_mean_for_any_split(spark, sf001, cuts):
    import tempfile

    folder = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    rows = pq.read_table(f"{sf001}/topic_records.parquet").sort_by([("timestamp", "ascending"), ("offset", "ascending")]).to_pylist()
    edges = [0, *sorted(cuts), len(rows)]
    write_batches(posixpath.join(folder, "in"), [rows[a:b] for a, b in zip(edges, edges[1:])], RECORD_SCHEMA)
    history = LedgeredTable(spark, posixpath.join(folder, "history"))
    records = read_topics(spark, TopicSource(path=posixpath.join(folder, "in"), max_files_per_trigger=1), streaming=True)
    _, sid = topic_jobs.start_snapshots(records, history, posixpath.join(folder, "cp"))
    streamed = spark_rows(topic_jobs.final_snapshot(history, sid))
    batch = spark_rows(stats.average_score(bus.decode_topic_messages(spark, sf001)))
    assert streamed == batch


def test_archive_job_equals_decoded_records(spark, sf001):
    archive = streams.archive_topic_feeds(spark, sf001)
    decoded = bus.decode_topic_messages(spark, sf001).withColumn("archive", topic_jobs.archive_name()).drop("bus_time")
    assert spark_rows(archive) == spark_rows(decoded.select(*archive.columns))
    assert archive.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_dedup_state_survives_restart(spark, sf001, scratch):
    rows = pq.read_table(f"{sf001}/listings.parquet").to_pylist()
    folder = posixpath.join(scratch, "in")
    half = len(rows) // 2
    schema = pq.read_table(f"{sf001}/listings.parquet").schema
    write_batches(folder, [rows[:half]], schema)
    out, cp = posixpath.join(scratch, "out"), posixpath.join(scratch, "cp")
    src_schema = read_table(spark, sf001, "listings").schema
    listing_jobs.start_dedup(spark.readStream.schema(src_schema).parquet(folder), out, cp)
    write_batches(posixpath.join(scratch, "more"), [rows[half:]], schema)
    import shutil
    shutil.copy(posixpath.join(scratch, "more", "batch-0000.parquet"), posixpath.join(folder, "batch-0001.parquet"))
    listing_jobs.start_dedup(spark.readStream.schema(src_schema).parquet(folder), out, cp)
    got = spark.read.parquet(out)
    assert got.count() == got.select("id").distinct().count() == len({r["id"] for r in rows})


def test_stream_publishing_gives_batch_pairs(spark, sf001):
    from feedstats.plans import sinks

    streamed = spark_rows(streams.stream_publish_new_posts(spark, sf001).select("id", "topic"))
    batch = spark_rows(sinks.publish_new_posts(spark, sf001).select("id", "topic"))
    assert streamed == batch


def test_fanout_sends_each_line_once_to_both_sinks(spark, sf001):
    topic_sink, archive = streams._fanout(spark, sf001, "fanout-test")
    lines_n = read_table(spark, sf001, "feed_lines").count()
    assert archive.read().count() == lines_n == archive.read().select("line_no").distinct().count()
    from feedstats.functions.payloads import decode_columns
    from feedstats.schemas import POST4

    republished = decode_columns(topic_sink.read(), "value", POST4, keep=["line_no"])
    assert spark_rows(republished) == spark_rows(archive.read().select("line_no", "text", "subreddit", "score", "num_comments"))


def test_windowed_stats_reconcile_with_batch(spark, sf001):
    statuses = {r.status for r in streams.reconcile_window_counts(spark, sf001).collect()}
    assert statuses == {"same"}


def test_late_row_timestamps_are_utc(spark):
    assert at("00:05").utcoffset().total_seconds() == 0
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert F is not None


def test_stream_dedup_rows_are_listing_rows_one_per_id(spark, sf001):
    got = streams.stream_dedup_listings(spark, sf001)
    listings = read_table(spark, sf001, "listings")
    assert got.count() == got.select("id").distinct().count() == listings.select("id").distinct().count()
    assert got.subtract(listings.select(*got.columns)).count() == 0


def test_streaming_window_stats_equal_batch_window_stats(spark, sf001):
    from feedstats.operators import windows
    from feedstats.plans import lines

    streamed = streams.windowed_line_stats(spark, sf001)
    decoded = lines.decode_feed_lines(spark, sf001).select("received_at", "subreddit", "score")
    batch = windows.rank_window_groups(windows.window_group_stats(decoded, "received_at"))
    assert spark_rows(streamed) == spark_rows(batch.select(*streamed.columns))


def test_replayed_candidates_publish_each_pair_once(spark, sf001, scratch):
    from feedstats.plans import sinks

    seen = read_table(spark, sf001, "seen_ids")
    routes = read_table(spark, sf001, "routes")
    candidates = posixpath.join(scratch, "candidates")
    for attempt in ("first", "replay"):
        pages = spark.readStream.schema(read_table(spark, sf001, "listings").schema).option(
            "pathGlobFilter", "listings*.parquet").parquet(sf001)
        listing_jobs.start_candidates(pages, seen, candidates, posixpath.join(scratch, f"cp-{attempt}"))
    sink = LedgeredTable(spark, posixpath.join(scratch, "topics"))
    published = LedgeredTable(spark, posixpath.join(scratch, "published"))
    listing_jobs.start_publishing_candidates(spark, candidates, routes, sink, published, posixpath.join(scratch, "cp-pub"))
    pairs = sink.read().select("id", "topic")
    assert pairs.count() == pairs.distinct().count()
    assert spark_rows(pairs) == spark_rows(sinks.publish_new_posts(spark, sf001).select("id", "topic"))
    assert published.read().count() == published.read().select("id").distinct().count()


def test_running_mean_resumes_with_its_state(spark, sf001, scratch):
    rows = pq.read_table(f"{sf001}/topic_records.parquet").sort_by([("timestamp", "ascending")]).to_pylist()
    half = len(rows) // 2
    folder = posixpath.join(scratch, "in")
    write_batches(folder, [rows[:half]], RECORD_SCHEMA, name="part-a")
    history_table = LedgeredTable(spark, posixpath.join(scratch, "history"))
    checkpoint = posixpath.join(scratch, "cp")

    def run():
        records = read_topics(spark, TopicSource(path=folder), streaming=True)
        topic_jobs.start_snapshots(records, history_table, checkpoint, stream_id="run-1")

    run()
    write_batches(posixpath.join(scratch, "later"), [rows[half:]], RECORD_SCHEMA, name="part-b")
    import shutil

    shutil.copy(posixpath.join(scratch, "later", "part-b-0000.parquet"), posixpath.join(folder, "part-b-0000.parquet"))
    run()
    final = spark_rows(topic_jobs.final_snapshot(history_table, "run-1"))
    batch = spark_rows(stats.average_score(bus.decode_topic_messages(spark, sf001)))
    assert final == batch
    snapshots = history_table.read().groupBy("batch_id").agg(F.count_distinct("snapshot_at").alias("n")).collect()
    assert len(snapshots) >= 2 and all(r.n == 1 for r in snapshots)


class StopOnce(LedgeredTable):
    """A ledgered table that stops the job once, after writing a batch's rows and
    before recording it."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.stopped = False

    def write_batch(self, df, stream_id, batch_id, after_write=None, partition_by=None):
        if self.stopped:
            return super().write_batch(df, stream_id, batch_id, after_write, partition_by)
        self.stopped = True

        def stop(_sid, _bid):
            raise RuntimeError("stopped before recording the batch")

        return super().write_batch(df, stream_id, batch_id, stop, partition_by)


def test_fanout_resumes_without_duplicates(spark, sf001, scratch):
    import pytest

    topic_sink = LedgeredTable(spark, posixpath.join(scratch, "topic"))
    archive = StopOnce(spark, posixpath.join(scratch, "archive"))
    checkpoint = posixpath.join(scratch, "cp")

    def run():
        lines_stream = read_lines(spark, sf001, streaming=True, glob="feed_lines*.parquet")
        line_jobs.start_fanout(lines_stream, topic_sink, archive, checkpoint, stream_id="fanout")

    with pytest.raises(Exception):
        run()
    assert topic_sink.read().count() > 0 and archive.batches().count() == 0
    run()
    total = read_table(spark, sf001, "feed_lines").count()
    for sink in (topic_sink, archive):
        rows = sink.read()
        assert rows.count() == total == rows.select("line_no").distinct().count()


def test_window_updates_keep_running_with_a_processing_time_trigger(spark, scratch):
    source = _late_lines(posixpath.join(scratch, "in"))
    log = LedgeredTable(spark, posixpath.join(scratch, "log"))
    stream = read_lines(spark, source, streaming=True, max_files_per_trigger=1)
    query, _ = line_jobs.start_window_updates(stream, log, posixpath.join(scratch, "cp"), by_subreddit=False,
                                              trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = [(r.window_start.strftime("%H:%M"), r.post_count) for r in log.read().orderBy("batch_id", "window_start").collect()]
    assert got == [("00:00", 1), ("00:30", 1), ("02:00", 1), ("00:00", 2), ("01:30", 1)]
