"""Batch jobs over the text-line feed: decoding, windows, bundles, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns
from feedstats.operators import checks, windows
from feedstats.operators.sizing import global_positions
from feedstats.schemas import POST4, POST4_FIELDS
from feedstats.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def decoded_lines(lines: DataFrame) -> DataFrame:
    """line_no and received_at beside the four decoded post fields."""
    return decode_columns(lines, "value", POST4, keep=["line_no", "received_at"])


def decode_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line decoded into the four post fields; bad lines give nulls."""
    return decoded_lines(_lines(spark, base_dir))


def tumbling_window_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's 30-minute window of receive time."""
    return windows.tumble(_lines(spark, base_dir).select("line_no", "received_at"), "received_at").select(
        "line_no", "window_start", "window_end"
    )


TUMBLING_WINDOW_ASSIGN_SQL = """
SELECT line_no, time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 30 MINUTE AS window_end
FROM feed_lines
"""


def window_post_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per 30-minute window."""
    return windows.window_counts(_lines(spark, base_dir).select("received_at"), "received_at")


WINDOW_POST_COUNT_SQL = """
SELECT w AS window_start, w + INTERVAL 30 MINUTE AS window_end, count(*) AS post_count
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w FROM feed_lines)
GROUP BY w
"""


def window_count_by_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per community within each 30-minute window."""
    decoded = decoded_lines(_lines(spark, base_dir)).select("received_at", "subreddit")
    return windows.window_counts(decoded, "received_at", by=["subreddit"])


def window_max_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest decoded score per 30-minute window."""
    decoded = decoded_lines(_lines(spark, base_dir)).select("received_at", "score")
    return windows.window_max(decoded, "received_at")


def window_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window's decoded posts gathered into one array of structs."""
    decoded = decoded_lines(_lines(spark, base_dir))
    return windows.bundle(decoded, "received_at", POST4_FIELDS)


def bounded_bundles(decoded: DataFrame, lines_per_bundle: int = 10_000) -> DataFrame:
    """Window bundles that span at most ``lines_per_bundle`` line numbers each."""
    part = F.floor(F.col("line_no") / lines_per_bundle)
    return windows.bundle(decoded.withColumn("part", part), "received_at", POST4_FIELDS, by=["part"])


def unpack_window_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window bundles turned back into one row per post. A window's lines are bundled by
    ranges of line numbers, so that no bundle grows with the feed."""
    return windows.unpack(bounded_bundles(decoded_lines(_lines(spark, base_dir))))


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines received more than 30 minutes behind a line earlier in the feed."""
    return windows.late_rows(_lines(spark, base_dir).select("line_no", "received_at"), "line_no", "received_at", 1800.0)


LATE_LINES_SQL = """
SELECT line_no, received_at, behind_seconds FROM (
  SELECT line_no, received_at,
         (epoch_us(max(received_at) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(received_at)) / 1000000.0 AS behind_seconds
  FROM feed_lines) WHERE behind_seconds > 1800
"""


def malformed_line_quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not a well-formed post, with the reason."""
    return checks.quarantine_lines(_lines(spark, base_dir))


def line_stats(decoded: DataFrame) -> DataFrame:
    """Count, ranking and highest score per community over a line archive. The totals come
    from the numbered communities, which are written once, so lines are parsed once."""
    groups = decoded.groupBy("subreddit").agg(F.count(F.lit(1)).alias("post_count"), F.max("score").alias("_max"))
    ranked = global_positions(groups, [F.col("post_count").desc(), F.col("subreddit").asc_nulls_last()], "subreddit_rank")
    totals = ranked.agg(F.sum("post_count").alias("total_count"), F.max("_max").alias("max_score"))
    return ranked.crossJoin(F.broadcast(totals)).select("subreddit", "post_count", "subreddit_rank", "total_count", "max_score")


def archived_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch count, per-community ranking and highest score over the archived lines."""
    return line_stats(decoded_lines(_lines(spark, base_dir)).select("subreddit", "score"))


# Reference SQL (DuckDB) for the line decoding rules: a field is kept only when the
# payload is a JSON object and the field has the right JSON type; integers must fit 32
# bits; a number in a string field becomes its text.
DECODED_LINES_CTE = """
decoded_lines AS (
  SELECT line_no, received_at,
    CASE WHEN ok THEN CASE json_type(value, '$.text') WHEN 'VARCHAR' THEN json_extract_string(value, '$.text')
      WHEN 'BIGINT' THEN json_extract(value, '$.text')::VARCHAR WHEN 'UBIGINT' THEN json_extract(value, '$.text')::VARCHAR
      WHEN 'DOUBLE' THEN json_extract(value, '$.text')::VARCHAR END END AS text,
    CASE WHEN ok THEN CASE json_type(value, '$.subreddit') WHEN 'VARCHAR' THEN json_extract_string(value, '$.subreddit')
      WHEN 'BIGINT' THEN json_extract(value, '$.subreddit')::VARCHAR WHEN 'UBIGINT' THEN json_extract(value, '$.subreddit')::VARCHAR
      WHEN 'DOUBLE' THEN json_extract(value, '$.subreddit')::VARCHAR END END AS subreddit,
    CASE WHEN ok AND json_type(value, '$.score') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(value, '$.score') AS INTEGER) END AS score,
    CASE WHEN ok AND json_type(value, '$.num_comments') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(value, '$.num_comments') AS INTEGER) END AS num_comments
  FROM (SELECT line_no, received_at, j AS value, coalesce(json_type(j) = 'OBJECT', false) AS ok
        FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_lines))
)
"""

DECODE_FEED_LINES_SQL = "WITH " + DECODED_LINES_CTE + " SELECT * FROM decoded_lines"

WINDOW_COUNT_BY_SUBREDDIT_SQL = "WITH " + DECODED_LINES_CTE + """
SELECT w AS window_start, w + INTERVAL 30 MINUTE AS window_end, subreddit, count(*) AS post_count
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w, subreddit FROM decoded_lines)
GROUP BY w, subreddit
"""

WINDOW_MAX_SCORE_SQL = "WITH " + DECODED_LINES_CTE + """
SELECT w AS window_start, w + INTERVAL 30 MINUTE AS window_end, max(score) AS max_score
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w, score FROM decoded_lines)
GROUP BY w
"""

UNPACK_WINDOW_BUNDLES_SQL = "WITH " + DECODED_LINES_CTE + """
SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 30 MINUTE AS window_end,
       text, subreddit, score, num_comments
FROM decoded_lines
"""

ARCHIVED_LINE_STATS_SQL = "WITH " + DECODED_LINES_CTE + """
, g AS (SELECT subreddit, count(*) AS post_count FROM decoded_lines GROUP BY subreddit)
SELECT subreddit, post_count,
       CAST(row_number() OVER (ORDER BY post_count DESC, subreddit ASC NULLS LAST) AS INTEGER) AS subreddit_rank,
       (SELECT count(*) FROM decoded_lines) AS total_count, (SELECT max(score) FROM decoded_lines) AS max_score
FROM g
"""

LINE_FANOUT_SINKS_SQL = "WITH " + DECODED_LINES_CTE + " SELECT line_no, text, subreddit, score, num_comments FROM decoded_lines"

WINDOWED_LINE_STATS_SQL = "WITH " + DECODED_LINES_CTE + """
, g AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         subreddit, count(*) AS subreddit_count, max(score) AS m
  FROM decoded_lines GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, subreddit, subreddit_count,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY subreddit_count DESC, subreddit ASC NULLS LAST) AS INTEGER)
         AS subreddit_rank,
       sum(subreddit_count) OVER (PARTITION BY window_start)::BIGINT AS window_count,
       max(m) OVER (PARTITION BY window_start) AS window_max_score
FROM g
"""

CLOSED_WINDOWS_APPEND_SQL = "WITH " + DECODED_LINES_CTE + """
, w AS (SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
               count(*) AS post_count, max(score) AS max_score FROM decoded_lines GROUP BY 1)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, post_count, max_score FROM w
WHERE window_start + INTERVAL 30 MINUTE <= (SELECT max(received_at) - INTERVAL 30 MINUTE FROM feed_lines)
"""

RECONCILE_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 30 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS stream_count, count(*) AS batch_count, 'same' AS status
FROM feed_lines GROUP BY 1
"""

RECONCILE_LINE_STATS_SQL = "WITH " + DECODED_LINES_CTE + """
SELECT subreddit, count(*) AS stream_count, count(*) AS batch_count, max(score) AS stream_max_score,
       max(score) AS batch_max_score, 'same' AS status
FROM decoded_lines GROUP BY subreddit
"""
