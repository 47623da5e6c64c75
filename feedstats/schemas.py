"""Record layouts of the feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The six-field post carried on the message bus (text is the post's title).
POST6 = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# The four-field post carried by the text-line feed.
POST4 = T.StructType(POST6.fields[:4])

POST6_FIELDS = [f.name for f in POST6.fields]
POST4_FIELDS = [f.name for f in POST4.fields]

# Columns of a landed listing page row.
LISTING_COLUMNS = [
    "run_id",
    "poll",
    "polled_at",
    "subreddit",
    "id",
    "title",
    "score",
    "num_comments",
    "created_utc",
]

ARCHIVE_COLUMNS = ["archive"] + POST6_FIELDS

HISTORY_COLUMNS = ["stream_id", "batch_id", "subreddit", "average_score", "snapshot_at"]

TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Which bus record each archived row came from.
ARCHIVE_LOG = T.StructType(
    [
        *TOPIC_RECORD.fields[:3],
        T.StructField("archive", T.StringType()),
        T.StructField("archived_at", T.TimestampType()),
    ]
)

# A published post: its topic, its fields, its payload and the poll it came from.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("id", T.StringType()),
        *POST6.fields,
        T.StructField("value", T.BinaryType()),
        T.StructField("polled_at", T.TimestampType()),
    ]
)
