"""Batch statistics over the archive tables (all archives read together)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstats.functions.payloads import decode_columns, encode
from feedstats.operators import checks, stats
from feedstats.schemas import ARCHIVE_COLUMNS, POST6, POST6_FIELDS
from feedstats.tables import read_table


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archived_posts")


def archive_average_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per community over every archive table together."""
    return stats.average_score(_archive(spark, base_dir).select("subreddit", "score"))


ARCHIVE_AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score) AS average_score FROM archived_posts GROUP BY subreddit
"""


def archive_post_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total archived rows, repeated and all-null rows included."""
    return stats.post_count(_archive(spark, base_dir).select("archive"))


ARCHIVE_POST_COUNT_SQL = "SELECT count(*) AS post_count FROM archived_posts"


def archive_count_by_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived rows per community; null is one group."""
    return stats.count_by(_archive(spark, base_dir).select("subreddit"))


ARCHIVE_COUNT_BY_SUBREDDIT_SQL = """
SELECT subreddit, count(*) AS post_count FROM archived_posts GROUP BY subreddit
"""


def archive_max_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest non-null archived score."""
    return stats.max_score(_archive(spark, base_dir).select("score"))


ARCHIVE_MAX_SCORE_SQL = "SELECT max(score) AS max_score FROM archived_posts"


def rank_subreddits_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities numbered by archived rows, most first, ties by name, null last."""
    return stats.ranked_counts(_archive(spark, base_dir).select("subreddit"))


RANK_SUBREDDITS_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, subreddit ASC NULLS LAST) AS INTEGER) AS position,
       subreddit, post_count
FROM (SELECT subreddit, count(*) AS post_count FROM archived_posts GROUP BY subreddit)
"""


def approx_score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per community."""
    return stats.approx_percentiles(
        _archive(spark, base_dir).select("subreddit", "score"), "subreddit", "score", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def daily_community_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC creation day and community: rows, mean and highest score."""
    return stats.daily_summary(_archive(spark, base_dir).select("created_utc", "subreddit", "score"))


DAILY_COMMUNITY_SUMMARY_SQL = """
SELECT CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, subreddit,
       count(*) AS post_count, avg(score) AS average_score, max(score) AS max_score
FROM archived_posts WHERE created_utc IS NOT NULL GROUP BY 1, 2
"""


def archive_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived rows stored more than once (replayed writes)."""
    return checks.archive_duplicates(_archive(spark, base_dir))


ARCHIVE_DUPLICATES_SQL = """
SELECT archive, text, subreddit, score, num_comments, created_utc, "timestamp", count(*) AS copies
FROM archived_posts GROUP BY ALL HAVING count(*) > 1
"""


def encode_posts_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archived row as a UTF-8 JSON payload that keeps null fields."""
    return _archive(spark, base_dir).select("archive", encode(POST6_FIELDS).alias("value"))


def json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived rows encoded to payloads and decoded again; nothing may change."""
    payloads = encode_posts_json(spark, base_dir)
    return decode_columns(payloads, "value", POST6, keep=["archive"]).select(*ARCHIVE_COLUMNS)


JSON_ROUNDTRIP_SQL = "SELECT * FROM archived_posts"
