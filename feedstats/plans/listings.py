"""Batch jobs over landed listing pages: trimming, dedup, first sightings, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns
from feedstats.operators import checks, posts, stats
from feedstats.schemas import LISTING_COLUMNS, POST6
from feedstats.tables import read_table


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS)


def newest_per_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page trimmed to its newest 10 x poll rows, with their place in the page."""
    return posts.newest(_listings(spark, base_dir))


NEWEST_PER_SUBREDDIT_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, poll, subreddit
                                    ORDER BY created_utc DESC, id DESC) AS INTEGER) AS rank
  FROM listings) WHERE rank <= 10 * poll
"""


def drop_seen_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows whose id was never published."""
    return posts.drop_seen(_listings(spark, base_dir), read_table(spark, base_dir, "seen_ids")).select(*LISTING_COLUMNS)


DROP_SEEN_POSTS_SQL = """
SELECT l.* FROM listings l ANTI JOIN seen_ids s ON l.id = s.id
"""


def first_seen_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id as first observed, with its number of observations."""
    return posts.first_seen(_listings(spark, base_dir))


FIRST_SEEN_POSTS_SQL = """
SELECT run_id, poll, polled_at, subreddit, id, title, score, num_comments, created_utc, observations FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at, run_id, poll) AS rn,
         count(*) OVER (PARTITION BY id) AS observations
  FROM listings) WHERE rn = 1
"""


def score_growth_per_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post: first and last observed score, best score and polls listing it."""
    return posts.score_growth(_listings(spark, base_dir))


SCORE_GROWTH_PER_POST_SQL = """
SELECT id,
       arg_min_null(subreddit, (polled_at, run_id, poll)) AS subreddit,
       arg_min_null(score, (polled_at, run_id, poll)) AS first_score,
       arg_max_null(score, (polled_at, run_id, poll)) AS last_score,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       max(score) AS max_score, count(DISTINCT (run_id, poll)) AS polls
FROM listings GROUP BY id
"""


def new_posts_per_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: rows within the limit, new posts and repeats."""
    return posts.new_posts_per_poll(_listings(spark, base_dir), read_table(spark, base_dir, "seen_ids"))


NEW_POSTS_PER_POLL_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, poll, subreddit ORDER BY created_utc DESC, id DESC) AS rank
    FROM listings) WHERE rank <= 10 * poll
), first_poll AS (SELECT run_id, id, min(poll) AS fp FROM kept GROUP BY ALL),
ids AS (SELECT DISTINCT run_id, poll, subreddit, id FROM kept)
SELECT p.run_id, p.poll, p.subreddit, p.polled_at, p.listed,
       coalesce(n.new_posts, 0) AS new_posts, p.listed - p.ids AS repeats
FROM (SELECT run_id, poll, subreddit, min(polled_at) AS polled_at, count(*) AS listed, count(DISTINCT id) AS ids
      FROM kept GROUP BY ALL) p
LEFT JOIN (
  SELECT i.run_id, i.poll, i.subreddit, count(*) AS new_posts
  FROM ids i JOIN first_poll f ON i.run_id = f.run_id AND i.id = f.id AND i.poll = f.fp
  WHERE i.id NOT IN (SELECT id FROM seen_ids)
  GROUP BY ALL) n USING (run_id, poll, subreddit)
"""


def project_listing_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows as six-field wire records, stamped with the poll time."""
    return posts.project_posts(_listings(spark, base_dir))


PROJECT_LISTING_POST_SQL = """
SELECT id, title AS text, subreddit, score, num_comments, created_utc,
       strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp"
FROM listings
"""


def route_posts_to_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (id, community) post sent to every topic of its community."""
    pairs = _listings(spark, base_dir).select("id", "subreddit").distinct()
    return posts.route(pairs, read_table(spark, base_dir, "routes")).select("id", "subreddit", "topic")


ROUTE_POSTS_TO_TOPICS_SQL = """
SELECT DISTINCT l.id, l.subreddit, r.topic FROM listings l JOIN routes r ON l.subreddit = r.subreddit
"""


def listing_page_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with rows beyond the limit, repeated ids, mixed fetch times or future posts."""
    return checks.listing_page_checks(_listings(spark, base_dir))


LISTING_PAGE_CHECKS_SQL = """
SELECT * FROM (
  SELECT run_id, poll, subreddit, count(*) AS rows,
         greatest(count(*) - 10 * poll, 0) AS over_limit,
         count(*) - count(DISTINCT id) AS repeated_ids,
         count(DISTINCT polled_at) AS fetch_times,
         count(*) FILTER (WHERE created_utc * 1000000 > epoch_us(polled_at)) AS future_posts
  FROM listings GROUP BY run_id, poll, subreddit)
WHERE over_limit > 0 OR repeated_ids > 0 OR future_posts > 0 OR fetch_times > 1
"""


def approx_distinct_posts_by_subreddit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct post ids per community (HyperLogLog++)."""
    return stats.approx_distinct(_listings(spark, base_dir).select("subreddit", "id"), "subreddit", "id", "approx_posts")


def publish_new_posts_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages a publishing run sends: one per new (id, topic)."""
    return posts.publish_messages(
        _listings(spark, base_dir), read_table(spark, base_dir, "seen_ids"), read_table(spark, base_dir, "routes")
    )


def feed_average_score_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish new posts, decode the messages and average the score per community."""
    messages = publish_new_posts_messages(spark, base_dir).select("topic", "value")
    decoded = decode_columns(messages, "value", POST6, keep=["topic"])
    return decoded.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("average_score"))


PUBLISH_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, poll, subreddit ORDER BY created_utc DESC, id DESC) AS rank
    FROM listings) WHERE rank <= 10 * poll
), fresh AS (SELECT k.* FROM kept k ANTI JOIN seen_ids s ON k.id = s.id),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at, run_id, poll) AS rn FROM fresh)
  WHERE rn = 1)
SELECT r.topic, f.id, f.title AS text, f.subreddit, f.score, f.num_comments, f.created_utc,
       strftime(f.polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp", f.polled_at
FROM firsts f JOIN (SELECT DISTINCT subreddit, topic FROM routes) r ON f.subreddit = r.subreddit
"""

FEED_AVERAGE_SCORE_END_TO_END_SQL = (
    "WITH published AS (" + PUBLISH_SQL + ") "
    "SELECT subreddit, count(*) AS posts, avg(score) AS average_score FROM published GROUP BY subreddit"
)

UPDATE_SEEN_SET_SQL = (
    "WITH published AS (" + PUBLISH_SQL + ") "
    "SELECT id, min(seen_at) AS seen_at FROM ("
    " SELECT id, seen_at FROM seen_ids UNION ALL SELECT id, polled_at FROM published) GROUP BY id"
)


def community_poll_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per community: pages polled, rows kept within the limits, new posts and the mean
    new posts per page, to tune each community's polling."""
    pages = posts.new_posts_per_poll(_listings(spark, base_dir), read_table(spark, base_dir, "seen_ids"))
    return pages.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("listed").alias("listed"),
        F.sum("new_posts").alias("new_posts"),
        F.avg("new_posts").alias("new_per_page"),
    )


COMMUNITY_POLL_YIELD_SQL = (
    "WITH pages AS (" + NEW_POSTS_PER_POLL_SQL + ") "
    "SELECT subreddit, count(*) AS pages, sum(listed) AS listed, sum(new_posts) AS new_posts, "
    "avg(new_posts) AS new_per_page FROM pages GROUP BY subreddit"
)


def daily_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily digest: the ten highest-scoring posts of each community, by day of creation."""
    return posts.daily_top(read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS))


DAILY_TOP_POSTS_SQL = """
WITH last AS (
  SELECT * FROM listings WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, run_id DESC, poll DESC) = 1)
SELECT CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, subreddit,
       row_number() OVER (PARTITION BY CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE), subreddit
                          ORDER BY score DESC, created_utc, id) AS position,
       id, title, score, num_comments, created_utc
FROM last QUALIFY position <= 10
"""
