"""Operators on small inputs built here, with nulls, repeats and ties (all rows made up)."""

import datetime as dt
import posixpath

import pyarrow as pa
from pyspark.sql import functions as F

from feedstats.operators import checks, history, stats
from feedstats.streaming import listings as listing_jobs
from tests.streamkit import write_batches

UTC = dt.timezone.utc


def ts(minute, second=0):
    return dt.datetime(2026, 3, 1, 0, minute, second, tzinfo=UTC)


def test_latest_snapshot_per_run_with_repeats_and_null_group(spark):
    rows = [
        ("r1", 1, "a", 1.0, ts(1)), ("r1", 2, "a", 2.0, ts(0)), ("r1", 2, None, None, ts(0)), ("r1", 2, None, None, ts(0)),
        ("r2", 5, "b", 3.0, ts(9)), ("r2", 4, "b", 9.0, ts(9)),
    ]
    df = spark.createDataFrame(rows, "stream_id string, batch_id long, subreddit string, average_score double, snapshot_at timestamp")
    got = sorted(((r.stream_id, r.batch_id, r.subreddit) for r in history.latest(df).collect()), key=repr)
    assert got == sorted([("r1", 2, "a"), ("r1", 2, None), ("r2", 5, "b")], key=repr)


def test_reconcile_means_statuses(spark):
    stream = spark.createDataFrame(
        [("r", "a", 1.0), ("r", "b", 2.0), ("r", None, None), ("r", "only_s", 5.0)], "stream_id string, subreddit string, average_score double")
    batch = spark.createDataFrame([("a", 1.0 + 1e-12), ("b", 2.5), (None, None), ("only_b", 7.0)], "subreddit string, average_score double")
    got = {r.subreddit: (r.status, r.delta) for r in history.reconcile_means(stream, batch).collect()}
    assert got["a"][0] == "same"
    assert got["b"] == ("differ", -0.5)
    assert got[None] == ("same", None)
    assert got["only_s"] == ("stream_only", None)
    assert got["only_b"] == ("batch_only", None)


def test_listing_page_checks_flags(spark):
    polled = ts(10)
    rows = [(1, 1, polled, "s", f"p{i}", 1.0) for i in range(11)]  # one row beyond a limit of 10
    rows += [(2, 1, polled, "s", "x", 1.0), (2, 1, polled, "s", "x", 1.0)]  # a repeated id
    rows += [(3, 1, polled, "s", "y", 1.0), (3, 1, ts(11), "s", "z", 1.0)]  # two fetch times
    rows += [(4, 1, polled, "s", "f", polled.timestamp() + 1)]  # created after the fetch
    rows += [(5, 1, polled, "s", "ok", 1.0)]  # a clean page
    df = spark.createDataFrame(rows, "run_id long, poll int, polled_at timestamp, subreddit string, id string, created_utc double")
    got = {r.run_id: (r.over_limit, r.repeated_ids, r.fetch_times, r.future_posts) for r in checks.listing_page_checks(df).collect()}
    assert got == {1: (1, 0, 1, 0), 2: (0, 1, 1, 0), 3: (0, 0, 2, 0), 4: (0, 0, 1, 1)}


def test_route_conflicts_small(spark):
    routes = spark.createDataFrame(
        [("a", "t1"), ("a", "t1"), ("b", "t1"), ("b", "t2"), ("C", "t3"), ("c", "t3"), ("d ", "t4"), ("d", "t5")],
        "subreddit string, topic string")
    got = {(r.subreddit, r.topic): (r.copies, r.repeated, r.multi_topic, r.case_variant) for r in checks.route_conflicts(routes).collect()}
    assert got == {
        ("a", "t1"): (2, True, False, False),
        ("b", "t1"): (1, False, True, False),
        ("b", "t2"): (1, False, True, False),
        ("C", "t3"): (1, False, False, True),
        ("c", "t3"): (1, False, False, True),
    }


def test_topic_archive_completeness_pairs_numbers_only(spark):
    records = spark.createDataFrame([("feed.posts.01",), ("feed.posts.01",), ("feed.posts.02",), ("other",), ("feed.posts.1",)], "topic string")
    archive = spark.createDataFrame([("posts_archive_01",), ("posts_archive_03",), ("posts_archive_03",), ("x",)], "archive string")
    got = {r.topic: (r.archive, r.records, r.archived, r.difference) for r in checks.topic_archive_completeness(records, archive).collect()}
    assert got == {
        "feed.posts.01": ("posts_archive_01", 2, 1, 1),
        "feed.posts.02": ("posts_archive_02", 1, 0, 1),
        "feed.posts.03": ("posts_archive_03", 0, 2, -2),
    }


def test_ranked_counts_ties_and_null_group(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "subreddit string").repartition(3)
    got = [(r.position, r.subreddit, r.post_count) for r in stats.ranked_counts(df).orderBy("position").collect()]
    assert got == [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)]


def test_misrouted_with_unrouted_and_null_communities(spark):
    def rec(topic, off, sub):
        payload = None if sub is False else ('{"subreddit": %s}' % ("null" if sub is None else f'"{sub}"')).encode()
        return (topic, 0, off, payload)

    records = spark.createDataFrame(
        [rec("t1", 0, "a"), rec("t2", 1, "a"), rec("t1", 2, "zz"), rec("t1", 3, None), rec("t1", 4, False)],
        "topic string, partition int, offset long, value binary")
    routes = spark.createDataFrame([("a", "t1"), ("a", "t3"), ("a", "t1")], "subreddit string, topic string")
    got = {r.offset: (r.subreddit, r.routed_topics) for r in checks.misrouted(records, routes).collect()}
    assert got == {1: ("a", ["t1", "t3"]), 2: ("zz", [])}


def test_dedup_within_watermark_lets_expired_ids_return(spark, scratch):
    # Made-up listing rows in five micro-batches: "a" repeats within the delay and is
    # dropped. "c" moves the watermark past the expiry of "a" (first sighting plus one
    # hour); the state is evicted after the next batch ("d"), and then "a" passes again.
    schema = pa.schema([("run_id", pa.int64()), ("poll", pa.int32()), ("polled_at", pa.timestamp("us", tz="UTC")),
                        ("subreddit", pa.string()), ("id", pa.string()), ("title", pa.string()), ("score", pa.int32()),
                        ("num_comments", pa.int32()), ("created_utc", pa.float64())])

    def row(poll, minute, pid):
        return {"run_id": 1, "poll": poll, "polled_at": dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minute),
                "subreddit": "s", "id": pid, "title": "t", "score": None, "num_comments": 0, "created_utc": 1.0}

    folder = write_batches(posixpath.join(scratch, "in"), [[row(1, 0, "a"), row(1, 0, "b")], [row(2, 5, "a")],
                                                           [row(3, 300, "c")], [row(4, 301, "d")], [row(5, 302, "a")]], schema)
    out = posixpath.join(scratch, "out")
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    listing_jobs.start_dedup_within_watermark(stream, out, posixpath.join(scratch, "cp"), delay="1 hour")
    got = sorted((r.id, r.poll) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1), ("a", 5), ("b", 1), ("c", 3), ("d", 4)]


def test_empty_window_and_history_inputs(spark):
    empty_lines = spark.createDataFrame([], "line_no long, received_at timestamp")
    from feedstats.operators import windows

    assert windows.late_rows(empty_lines, "line_no", "received_at").count() == 0
    assert windows.window_counts(empty_lines, "received_at").count() == 0
    empty_hist = spark.createDataFrame([], "stream_id string, batch_id long, subreddit string, average_score double, snapshot_at timestamp")
    assert history.history_gaps(empty_hist).count() == 0
    assert history.newest_rows(empty_hist).count() == 0
    assert F is not None
