"""Clock stamps, unions and the Parquet topic transport."""

import datetime as dt
import posixpath

from pyspark.sql import functions as F

from feedstats.functions.clock import parse_producer_time, stamp, stamp_iso
from feedstats.operators.posts import union_feeds
from feedstats.sources.transports import TopicSink, TopicSource, publish, read_published, read_topics
from feedstats.tables import read_table


def test_iso_stamp_from_a_clock_column(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 4, 5, 6, 7000, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert stamp_iso(df, "timestamp", "ts").first().timestamp == "2026-03-01T04:05:06.007000"


def test_processing_time_stamp_is_one_value_per_query(spark):
    rows = stamp(spark.range(5), "at").select("at").distinct().collect()
    assert len(rows) == 1 and rows[0].at is not None


def test_producer_time_accepts_only_the_iso_form(spark):
    texts = ["2026-03-01T00:00:07.179575", "2026-03-01T00:00:07", "2026-03-01T00:00:07.1", "2026-03-01 00:00:07",
             "2026-03-01T00:00:07.1234567", "2026-13-01T00:00:07", "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_producer_time("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 0, 0, 7, 179575)
    assert got[1] == dt.datetime(2026, 3, 1, 0, 0, 7)
    assert got[2] == dt.datetime(2026, 3, 1, 0, 0, 7, 100000)
    assert got[3:] == [None] * 5


def test_union_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert sorted(map(tuple, union_feeds(a, b, a).collect())) == [(1, "x")] * 5


def test_topic_sink_round_trip(spark, sf001, scratch):
    records = read_table(spark, sf001, "topic_records")
    sink = TopicSink(path=posixpath.join(scratch, "topics"))
    publish(records.select("topic", "value"), sink)
    back = read_published(spark, sink)
    assert back.count() == records.count()
    assert back.groupBy("topic").count().orderBy("topic").collect() == records.groupBy("topic").count().orderBy("topic").collect()


def test_topic_source_reads_chosen_topics(spark, sf001):
    source = TopicSource(path=f"{sf001}/topic_records.parquet")
    picked = read_topics(spark, source, ["feed.posts.01", "feed.posts.02"])
    expected = read_table(spark, sf001, "topic_records").filter(F.col("topic").isin("feed.posts.01", "feed.posts.02"))
    assert picked.count() == expected.count() > 0
