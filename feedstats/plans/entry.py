"""The entry job: events turned into posts, routed to three topics, encoded, decoded and
averaged per community."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns, encode
from feedstats.operators import posts, stats
from feedstats.schemas import POST6, POST6_FIELDS
from feedstats.tables import read_table

# Event types routed to topics, as (event type, topic) pairs.
EVENT_ROUTES = [("click", "feed_1"), ("view", "feed_2"), ("purchase", "feed_3")]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def events_as_posts(events: DataFrame) -> DataFrame:
    """Each event as a six-field post: the event type is the community and the floor of
    the value the score (null when it does not fit 32 bits)."""
    floor = F.floor(F.col("value"))
    fits = (F.col("value") >= F.lit(float(INT_MIN))) & (F.col("value") < F.lit(float(INT_MAX) + 1.0))
    return events.select(
        F.concat(F.lit("post "), F.col("event_id").cast("string"), F.lit(" by "), F.col("user_id").cast("string")).alias("text"),
        F.col("event_type").alias("subreddit"),
        F.when(fits, floor.cast("int")).alias("score"),
        F.get_json_object("props", "$.k").try_cast("int").alias("num_comments"),
        F.unix_seconds(F.col("ts").cast("timestamp")).cast("double").alias("created_utc"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
    )


def entry_average_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per routed event type after a round trip through JSON messages."""
    events = read_table(spark, base_dir, "events").select("event_id", "user_id", "event_type", "value", "props", "ts")
    routes = spark.createDataFrame(EVENT_ROUTES, "subreddit string, topic string")
    messages = posts.route(events_as_posts(events), routes).select("topic", encode(POST6_FIELDS).alias("value"))
    decoded = decode_columns(messages, "value", POST6, keep=["topic"])
    return stats.average_score(decoded)


ENTRY_AVERAGE_SCORE_SQL = """
SELECT event_type AS subreddit,
       avg(CASE WHEN value >= -2147483648 AND value < 2147483648 THEN CAST(floor(value) AS INTEGER) END) AS average_score
FROM events WHERE event_type IN ('click', 'view', 'purchase') GROUP BY event_type
"""
