"""Publishing jobs that send their messages to a bus, and what reading one batch scans."""

import posixpath

import pytest
from pyspark.sql import functions as F

from feedstats.plans.streams import run_feed
from feedstats.operators import history
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.outbox import Outbox
from feedstats.sources.transports import TopicSink, TopicSource, publish, read_topics
from feedstats.streaming import lines, listings
from tests.streamkit import LINE_SCHEMA, at, line, write_batches

MESSAGES = "topic string, id string, value binary"


def on_bus(spark, sink):
    return sorted((r.topic, None if r.key is None else bytes(r.key).decode()) for r in read_topics(spark, TopicSource(path=sink.path)).collect())


def test_messages_survive_failed_sends(spark, scratch):
    sink, fails = TopicSink(path=f"{scratch}/topics"), [True]

    def send(messages, to):
        publish(messages.where("id = 'a'") if fails else messages, to)
        if fails:
            raise RuntimeError(f"broke off {fails.pop()}")

    box = Outbox(spark, f"{scratch}/box", sink, send=send)
    rows = spark.createDataFrame([("t", "a", b"1"), ("t", "b", b"2")], MESSAGES)
    with pytest.raises(RuntimeError):
        box.write_batch(rows, "run", 0)
    assert not box.committed("run", 0) and on_bus(spark, sink) == [("t", "a")]
    # A new process sends what was recorded, not what it is given now.
    again = Outbox(spark, f"{scratch}/box", sink)
    assert again.write_batch(rows.limit(0), "run", 0) is False
    assert on_bus(spark, sink) == [("t", "a"), ("t", "a"), ("t", "b")]
    assert again.committed("run", 0) and again.deliver() == 0
    assert sorted(r.id for r in again.read().collect()) == ["a", "b"]


def test_waiting_messages_are_delivered(spark, scratch):
    sink = TopicSink(path=f"{scratch}/topics")
    rows = spark.createDataFrame([("t", "a", b"1")], MESSAGES)
    for batch in (0, 1):
        LedgeredTable(spark, f"{scratch}/box").write_batch(rows, "run", batch)
    assert Outbox(spark, f"{scratch}/box", sink).deliver() == 2
    assert on_bus(spark, sink) == [("t", "a")] * 2


def test_streaming_jobs_publish_to_the_bus(spark, scratch):
    sink = TopicSink(path=f"{scratch}/topics")
    source = write_batches(f"{scratch}/lines", [[line(1, "s", 1, "00:01")], [line(2, "s", 2, "00:02")]], LINE_SCHEMA)
    box = Outbox(spark, f"{scratch}/republished", sink, key="line_no")
    stream = spark.readStream.schema("line_no long, received_at timestamp, value string").parquet(source)
    lines.start_fanout(stream, box, LedgeredTable(spark, f"{scratch}/archive"), f"{scratch}/c1")
    assert on_bus(spark, sink) == [("feed.lines.republished", "1"), ("feed.lines.republished", "2")]

    page = spark.createDataFrame([(1, 1, at("00:01"), "s", "p", "title", 1, 1, 1.0)], listings.LISTING_SCHEMA)
    page.write.parquet(f"{scratch}/candidates/0")
    routes = spark.createDataFrame([("s", "posts")], "subreddit string, topic string")
    box = Outbox(spark, f"{scratch}/posts", sink)
    listings.start_publishing_candidates(spark, f"{scratch}/candidates", routes, box, LedgeredTable(spark, f"{scratch}/ids"), f"{scratch}/c2")
    assert ("posts", "p") in on_bus(spark, sink)


def test_the_feed_goes_on_where_it_stopped(spark, scratch):
    sink = TopicSink(path=f"{scratch}/topics")
    message = lambda score: (b'{"subreddit": "s", "score": %d}' % score,)
    for scores in ([1, 2], [6]):
        publish(spark.createDataFrame(list(map(message, scores)), "value binary").withColumn("topic", F.lit("feed.posts.01")), sink)
        archives, means = run_feed(spark, TopicSource(path=sink.path), scratch)
    found = history.compare_means(means, archives.read()).collect()
    assert [tuple(r) for r in found] == [("s", 3, 3.0, 3.0, "same")]


def test_one_batch_is_read_from_its_own_files(spark, scratch):
    table = LedgeredTable(spark, posixpath.join(scratch, "t"))
    for stream in ("a", "b"):
        for batch in range(3):
            table.write_batch(spark.createDataFrame([(f"{stream}{batch}",)], "k string"), stream, batch)
    one = table.read(stream_id="a", batch_id=table.last_batch("a"))
    assert [r.k for r in one.collect()] == ["a2"]
    assert {path.split("/data/")[1].split("/")[:2] == ["a", "2"] for path in one.inputFiles()} == {True}
    whole = table.read(stream_id="b")
    assert sorted(r.k for r in whole.collect()) == ["b0", "b1", "b2"] and all("/data/b/" in path for path in whole.select("k").inputFiles() if "_ledger" not in path)
    assert table.read(stream_id="none").isEmpty() and table.read(stream_id="a", batch_id=9).isEmpty()
