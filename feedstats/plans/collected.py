"""Jobs over everything collected so far: change histories, holes, seen ids, key terms, clean posts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from feedstats.operators import collected
from feedstats.schemas import LISTING_COLUMNS
from feedstats.session import staged, work_dir
from feedstats.sources.ledgered import LedgeredTable, VersionedTable
from feedstats.tables import read_table


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings").select(*LISTING_COLUMNS)


def post_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's versions and how long each was valid, written as a table."""
    return staged(collected.change_history(_listings(spark, base_dir)), "post-change-history")


POST_CHANGE_HISTORY_SQL = """
WITH observed AS (
  SELECT DISTINCT id, run_id, poll, polled_at, subreddit, title, score, num_comments, created_utc,
         row(subreddit, title, score, num_comments, created_utc) AS state FROM listings),
marked AS (
  SELECT *, CAST(row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS INTEGER) AS changed
  FROM observed WINDOW w AS (PARTITION BY id ORDER BY polled_at, run_id, poll)),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY id ORDER BY polled_at, run_id, poll) AS BIGINT) AS version FROM marked),
versions AS (
  SELECT id, version, subreddit, title, score, num_comments, created_utc, min(polled_at) AS valid_from, count(*) AS observations
  FROM numbered GROUP BY ALL)
SELECT id, version, subreddit, title, score, num_comments, created_utc, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, observations
FROM (SELECT id, version, subreddit, title, score, num_comments, created_utc, valid_from, observations FROM versions)
"""


def uncollected_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods for which no poll collected a community's posts."""
    return collected.uncovered_periods(_listings(spark, base_dir))


UNCOLLECTED_PERIODS_SQL = """
WITH pages AS (
  SELECT subreddit, to_timestamp(min(created_utc)) AS covers_from, max(polled_at) AS covers_to
  FROM listings GROUP BY run_id, poll, subreddit HAVING to_timestamp(min(created_utc)) <= max(polled_at)),
placed AS (
  SELECT *, max(covers_to) OVER (PARTITION BY subreddit ORDER BY covers_from, covers_to
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM pages)
SELECT subreddit, covered AS uncovered_from, covers_from AS uncovered_to,
       (epoch_us(covers_from) - epoch_us(covered)) / 1e6 AS seconds
FROM placed WHERE covers_from > covered
"""


def prune_seen_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seen set without posts too old for any poll to list again, written back as a new
    version; the old one stays in place until that is complete."""
    table = VersionedTable(spark, posixpath.join(work_dir(spark, "prune_seen_ids"), "seen_ids"))
    table.write(collected.still_listable(read_table(spark, base_dir, "seen_ids"), _listings(spark, base_dir)))
    return table.read()


PRUNE_SEEN_IDS_SQL = """
WITH posts AS (
  SELECT id, subreddit, created_utc FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, run_id, poll) = 1),
expired AS (
  SELECT id FROM posts QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id DESC) > 600)
SELECT id, min(seen_at) AS seen_at FROM seen_ids WHERE id NOT IN (SELECT id FROM expired) GROUP BY id
"""


def community_key_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten title terms that set each community's posts apart from all others."""
    return collected.key_terms(_listings(spark, base_dir))


COMMUNITY_KEY_TERMS_SQL = r"""
WITH posts AS (
  SELECT id, subreddit, title FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, run_id, poll) = 1),
terms AS (
  SELECT DISTINCT id, subreddit, lower(unnest(regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+'))) AS term FROM posts),
cells AS (
  SELECT subreddit, term, count(*) AS a, any_value(s.size) AS s, any_value(t.used) AS t, (SELECT count(*) FROM posts)::DOUBLE AS n
  FROM terms JOIN (SELECT subreddit, count(*) AS size FROM posts GROUP BY subreddit) s USING (subreddit)
             JOIN (SELECT term, count(*) AS used FROM terms GROUP BY term) t USING (term)
  GROUP BY subreddit, term),
scored AS (
  SELECT subreddit, term, a AS posts,
         2 * (a * ln(a / (s * t / n))
              + CASE WHEN s > a THEN (s - a) * ln((s - a) / (s * (n - t) / n)) ELSE 0 END
              + CASE WHEN t > a THEN (t - a) * ln((t - a) / ((n - s) * t / n)) ELSE 0 END
              + CASE WHEN n - s - t + a > 0 THEN (n - s - t + a) * ln((n - s - t + a) / ((n - s) * (n - t) / n)) ELSE 0 END) AS strength
  FROM cells WHERE a > s * t / n)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY strength DESC, term) AS position, term, posts, strength
FROM scored QUALIFY position <= 10
"""


def clean_post_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean table of posts from the raw bus: bad records go to a quarantine table with their
    reason; resent messages and repeated publications are merged."""
    posts, _ = write_clean_posts(read_table(spark, base_dir, "topic_records"), work_dir(spark, "clean_post_table"))
    return posts.read()


def write_clean_posts(records: DataFrame, root: str) -> tuple[LedgeredTable, LedgeredTable]:
    """Write the posts of ``records`` and the records set aside to tables below ``root``, and return
    both. Each record is parsed in one pass, whose result both tables are made from."""
    spark = records.sparkSession
    posts, aside = (LedgeredTable(spark, posixpath.join(root, name)) for name in ("posts", "quarantine"))
    judged = staged(collected.judged_records(records), "judged-records")
    aside.write_batch(judged.where("reason is not null").select("topic", "partition", "offset", "bus_time", "value", "reason"), "clean", 0)
    posts.write_batch(collected.merged_posts(judged), "clean", 0)
    return posts, aside
