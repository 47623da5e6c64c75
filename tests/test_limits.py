"""Streaming jobs on split, neighbouring and empty tables, and publishing runs that stop."""

import datetime as dt
import inspect
import shutil

import pytest
from pyspark.sql import functions as F

from feedstats.plans import sinks, streams
from feedstats.sources.ledgered import LedgeredTable
from feedstats.streaming import lines, listings, topics


def test_no_job_has_a_time_limit_of_its_own():
    for module in (lines, listings, topics):
        for name, start in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("start_"):
                assert inspect.signature(start).parameters["timeout"].default is None


def test_pages_split_over_files_publish_the_same_posts(spark, sf0001, scratch):
    for name in ("listings", "seen_ids", "routes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    pairs = [sorted(map(tuple, job(spark, scratch).select("id", "topic").collect())) for job in (sinks.publish_new_posts, streams.stream_publish_new_posts)]
    assert pairs[0] == pairs[1] and pairs[0]


def test_tables_with_a_longer_name_are_not_streamed(spark, sf0001, scratch):
    for name in ("listings", "listings_old"):
        shutil.copy(f"{sf0001}/listings.parquet", f"{scratch}/{name}.parquet")
    source = streams.stream_table(spark, scratch, "listings")
    query = source.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/c").start(f"{scratch}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(f"{sf0001}/listings.parquet").count()


JOBS = ["archive_topic_feeds", "line_fanout_sinks", "windowed_line_stats", "window_update_log", "stream_publish_new_posts",
        "reconcile_window_counts", "reconcile_count_by_subreddit", "reconcile_line_stats"]


def test_empty_tables_give_no_rows(spark, sf0001, scratch):
    for name in ("listings", "seen_ids", "routes", "topic_records", "feed_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert {name: getattr(streams, name)(spark, scratch).count() for name in JOBS} == dict.fromkeys(JOBS, 0)


def test_a_stopped_publishing_run_goes_on_without_losing_posts(spark, scratch, monkeypatch):
    at = dt.datetime(2026, 3, 1)
    page = lambda run, *ids: [(run, 1, at, "s", i, "title", 1, 1, 1.0) for i in ids]
    landed = lambda *rows: spark.createDataFrame([r for page in rows for r in page], listings.LISTING_SCHEMA)
    seen = spark.createDataFrame([("old", at)], "id string, seen_at timestamp")
    routes = spark.createDataFrame([("s", "t")], "subreddit string, topic string")
    sink, added = LedgeredTable(spark, f"{scratch}/topics"), LedgeredTable(spark, f"{scratch}/added")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(added, "write_batch", stop)
        with pytest.raises(RuntimeError):
            sinks.publish_run(landed(page(1, "a", "b", "old")), seen, routes, sink, added, "one")
    more = landed(page(1, "a", "b", "old"), page(2, "c"))
    ids = lambda df: sorted(r.id for r in df.select("id").collect())
    assert ids(sinks.publish_run(more, seen, routes, sink, added, "one")) == ids(added.read()) == ["a", "b"]
    assert ids(sinks.publish_run(more, seen, routes, sink, added, "two")) == ["c"]
    assert ids(added.read()) == ids(sink.read()) == ["a", "b", "c"]
    assert added.read().where(F.col("seen_at").isNull()).isEmpty()
