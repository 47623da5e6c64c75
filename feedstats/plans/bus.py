"""Batch jobs over message-bus records: decoding, health, retries and routing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns
from feedstats.operators import checks, offsets, stats, windows
from feedstats.schemas import POST6
from feedstats.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def decoded_records(records: DataFrame) -> DataFrame:
    """Record identity and bus time beside the six decoded post fields."""
    keyed = records.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value")
    return decode_columns(keyed, "value", POST6, keep=["topic", "partition", "offset", "bus_time"])


def decode_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus record's payload decoded into the six post fields."""
    return decoded_records(_records(spark, base_dir))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, count, missing offsets and time span."""
    return checks.topic_offset_ranges(_records(spark, base_dir).select("topic", "partition", "offset", "timestamp"))


TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_bus_time, max("timestamp") AS last_bus_time
FROM topic_records GROUP BY topic, "partition"
"""


def producer_clock_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose producer clock is more than an hour from bus time."""
    return checks.producer_clock_gap(_records(spark, base_dir))


def malformed_message_quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose payload is not a well-formed post, with the reason."""
    return checks.quarantine_messages(_records(spark, base_dir))


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads sent more than once to one topic."""
    return checks.duplicate_messages(_records(spark, base_dir).select("topic", "value", "partition", "timestamp"))


DUPLICATE_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_bus_time, max("timestamp") AS last_bus_time
FROM topic_records WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""


def misrouted_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages sitting in a topic their community is not routed to."""
    return checks.misrouted(_records(spark, base_dir), read_table(spark, base_dir, "routes"))


def topic_archive_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic against rows in that topic's archive table."""
    return checks.topic_archive_completeness(
        _records(spark, base_dir).select("topic"), read_table(spark, base_dir, "archived_posts").select("archive")
    )


TOPIC_ARCHIVE_COMPLETENESS_SQL = """
WITH b AS (SELECT regexp_extract(topic, '^feed\\.posts\\.(\\d{2})$', 1) AS nn, count(*) AS records
           FROM topic_records GROUP BY 1 HAVING nn <> ''),
     a AS (SELECT regexp_extract(archive, '^posts_archive_(\\d{2})$', 1) AS nn, count(*) AS archived
           FROM archived_posts GROUP BY 1 HAVING nn <> '')
SELECT 'feed.posts.' || nn AS topic, 'posts_archive_' || nn AS archive,
       coalesce(records, 0) AS records, coalesce(archived, 0) AS archived,
       coalesce(records, 0) - coalesce(archived, 0) AS difference
FROM b FULL JOIN a USING (nn)
"""


def approx_top_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest communities on the bus with their record counts."""
    decoded = decoded_records(_records(spark, base_dir)).select("subreddit")
    return stats.top_groups(decoded, "subreddit", 10, "approx_records")


def topic_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 30-minute window of bus time and community: messages, mean and top score."""
    decoded = decoded_records(_records(spark, base_dir)).select("bus_time", "subreddit", "score")
    return windows.window_summary(decoded, "bus_time", windows.WINDOW_SIZE, ["subreddit"])


def hourly_topic_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour of bus time: records, malformed payloads and payload bytes."""
    return checks.hourly_topic_volume(_records(spark, base_dir).select("topic", "timestamp", "value"))


def route_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route pairs that are repeated, multi-topic or differ from another only in case."""
    return checks.route_conflicts(read_table(spark, base_dir, "routes"))


ROUTE_CONFLICTS_SQL = """
WITH pairs AS (SELECT subreddit, topic, count(*) AS copies FROM routes GROUP BY ALL),
t AS (SELECT subreddit, count(*) AS n FROM pairs GROUP BY ALL),
v AS (SELECT lower(subreddit) AS l, count(DISTINCT subreddit) AS n FROM pairs GROUP BY ALL)
SELECT p.subreddit, p.topic, p.copies, p.copies > 1 AS repeated, t.n > 1 AS multi_topic, v.n > 1 AS case_variant
FROM pairs p JOIN t USING (subreddit) JOIN v ON lower(p.subreddit) = v.l
WHERE p.copies > 1 OR t.n > 1 OR v.n > 1
"""


def archive_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records lost, archived more than once, put in the wrong archive or no longer on the bus."""
    log = read_table(spark, base_dir, "archive_log").select(*offsets.RECORD, "archive")
    return offsets.record_audit(_records(spark, base_dir).select(*offsets.RECORD), log)


ARCHIVE_RECORD_AUDIT_SQL = """
WITH b AS (SELECT topic, "partition", "offset", true AS on_bus FROM topic_records WHERE regexp_full_match(topic, 'feed\\.posts\\.\\d{2}')),
l AS (SELECT topic, "partition", "offset", count(*) FILTER (archive = 'posts_archive_' || right(topic, 2)) AS copies,
             count(*) FILTER (archive <> 'posts_archive_' || right(topic, 2)) AS misplaced
      FROM archive_log WHERE regexp_full_match(topic, 'feed\\.posts\\.\\d{2}') GROUP BY ALL),
m AS (SELECT topic, "partition", max("offset") AS reached FROM archive_log GROUP BY ALL)
SELECT topic, "partition", "offset", coalesce(on_bus, false) AS on_bus, coalesce(copies, 0) AS copies, coalesce(misplaced, 0) AS misplaced
FROM b FULL JOIN l USING (topic, "partition", "offset") JOIN m USING (topic, "partition")
WHERE "offset" <= reached AND (on_bus IS NULL OR coalesce(copies, 0) <> 1 OR coalesce(misplaced, 0) > 0)
"""


def topic_consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far archiving lags behind the bus, per topic partition."""
    records = _records(spark, base_dir).select(*offsets.RECORD, "timestamp")
    return offsets.consumer_lag(records, read_table(spark, base_dir, "archive_log").select(*offsets.RECORD))


TOPIC_CONSUMER_LAG_SQL = """
WITH m AS (SELECT topic, "partition", max("offset") AS archived_offset FROM archive_log GROUP BY ALL),
b AS (SELECT topic, "partition", max("offset") AS last_offset FROM topic_records GROUP BY ALL),
w AS (SELECT topic, "partition", count(*) AS waiting, min("timestamp") AS oldest_waiting
      FROM topic_records LEFT JOIN m USING (topic, "partition") WHERE "offset" > coalesce(archived_offset, -1) GROUP BY ALL)
SELECT topic, "partition", last_offset, archived_offset, coalesce(waiting, 0) AS waiting, oldest_waiting
FROM b FULL JOIN m USING (topic, "partition") LEFT JOIN w USING (topic, "partition")
"""


# Reference SQL (DuckDB) for the record decoding rules. In a payload that is not valid
# UTF-8, every byte from 0x80 up is read as U+FFFD.
DECODED_RECORDS_CTE = """
raw_records AS (
  SELECT topic, "partition", "offset", "timestamp" AS bus_time,
         CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value)
              ELSE decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'),
                                                               lambda x: CASE WHEN x >= '80' THEN 'EFBFBD' ELSE x END), '')))
         END AS s
  FROM topic_records
), decoded_records AS (
  SELECT topic, "partition", "offset", bus_time,
    CASE WHEN ok THEN CASE json_type(s, '$.text') WHEN 'VARCHAR' THEN json_extract_string(s, '$.text')
      WHEN 'BIGINT' THEN json_extract(s, '$.text')::VARCHAR WHEN 'UBIGINT' THEN json_extract(s, '$.text')::VARCHAR
      WHEN 'DOUBLE' THEN json_extract(s, '$.text')::VARCHAR END END AS text,
    CASE WHEN ok THEN CASE json_type(s, '$.subreddit') WHEN 'VARCHAR' THEN json_extract_string(s, '$.subreddit')
      WHEN 'BIGINT' THEN json_extract(s, '$.subreddit')::VARCHAR WHEN 'UBIGINT' THEN json_extract(s, '$.subreddit')::VARCHAR
      WHEN 'DOUBLE' THEN json_extract(s, '$.subreddit')::VARCHAR END END AS subreddit,
    CASE WHEN ok AND json_type(s, '$.score') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(s, '$.score') AS INTEGER) END AS score,
    CASE WHEN ok AND json_type(s, '$.num_comments') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(s, '$.num_comments') AS INTEGER) END AS num_comments,
    CASE WHEN ok AND json_type(s, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract(s, '$.created_utc') AS DOUBLE) END AS created_utc,
    CASE WHEN ok THEN CASE json_type(s, '$.timestamp') WHEN 'VARCHAR' THEN json_extract_string(s, '$.timestamp')
      WHEN 'BIGINT' THEN json_extract(s, '$.timestamp')::VARCHAR WHEN 'UBIGINT' THEN json_extract(s, '$.timestamp')::VARCHAR
      WHEN 'DOUBLE' THEN json_extract(s, '$.timestamp')::VARCHAR END END AS "timestamp"
  FROM (SELECT topic, "partition", "offset", bus_time, j AS s, coalesce(json_type(j) = 'OBJECT', false) AS ok
        FROM (SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM raw_records))
)
"""

STREAM_COUNT_BY_SUBREDDIT_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT subreddit, count(*) AS post_count FROM decoded_records GROUP BY subreddit
"""

RUNNING_AVERAGE_SNAPSHOTS_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT subreddit, avg(score) AS average_score FROM decoded_records GROUP BY subreddit
"""

TOPIC_WINDOW_STATS_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT w AS window_start, w + INTERVAL 30 MINUTE AS window_end, subreddit,
       count(*) AS post_count, avg(score) AS average_score, max(score) AS max_score
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, bus_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w, * FROM decoded_records)
GROUP BY w, subreddit
"""

MISROUTED_MESSAGES_SQL = "WITH " + DECODED_RECORDS_CTE + """
, r AS (SELECT subreddit, list_sort(list_distinct(list(topic))) AS routed_topics FROM routes GROUP BY subreddit)
SELECT d.topic, d."partition", d."offset", d.subreddit, coalesce(r.routed_topics, []::VARCHAR[]) AS routed_topics
FROM decoded_records d LEFT JOIN r ON d.subreddit = r.subreddit
WHERE d.subreddit IS NOT NULL AND NOT list_contains(coalesce(r.routed_topics, []::VARCHAR[]), d.topic)
"""

PRODUCER_CLOCK_GAP_SQL = "WITH " + DECODED_RECORDS_CTE + """
, t AS (SELECT topic, "partition", "offset", bus_time,
               CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                    THEN try_strptime("timestamp" || '+00', ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS producer_time
        FROM decoded_records)
SELECT topic, "partition", "offset", bus_time, producer_time,
       (epoch_us(producer_time) - epoch_us(bus_time)) / 1000000.0 AS gap_seconds
FROM t WHERE producer_time IS NOT NULL AND abs(epoch_us(producer_time) - epoch_us(bus_time)) > 3600000000
"""

RECONCILE_COUNT_BY_SUBREDDIT_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT subreddit, count(*) AS stream_count, count(*) AS batch_count, 'same' AS status FROM decoded_records GROUP BY subreddit
"""

BACKFILL_ARCHIVE_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT 'posts_archive_' || right(topic, 2) AS archive, topic, "partition", "offset", text, subreddit, score, num_comments, created_utc, "timestamp"
FROM decoded_records d
WHERE regexp_full_match(topic, 'feed\\.posts\\.\\d{2}') AND NOT EXISTS (
  SELECT 1 FROM archive_log l WHERE l.topic = d.topic AND l."partition" = d."partition" AND l."offset" = d."offset"
                                AND l.archive = 'posts_archive_' || right(d.topic, 2))
"""
