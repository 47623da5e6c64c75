"""Batch jobs over the snapshot history of running means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstats.operators import history, offsets, stats
from feedstats.plans.bus import DECODED_RECORDS_CTE, decoded_records
from feedstats.schemas import HISTORY_COLUMNS
from feedstats.session import staged
from feedstats.tables import read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_history").select(*HISTORY_COLUMNS)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stream run's snapshot with the highest batch id."""
    return history.latest(_history(spark, base_dir))


LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT h.* FROM score_history h
JOIN (SELECT stream_id, max(batch_id) AS batch_id FROM score_history GROUP BY stream_id) m USING (stream_id, batch_id)
"""


def newest_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three newest rows of the history, numbered."""
    return history.newest_rows(_history(spark, base_dir), 3)


def dedup_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history with replayed identical rows removed."""
    return history.dedup_history(_history(spark, base_dir))


DEDUP_SNAPSHOT_HISTORY_SQL = "SELECT DISTINCT stream_id, batch_id, subreddit, average_score, snapshot_at FROM score_history"


def snapshot_history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch ids missing inside each stream run's history."""
    return history.history_gaps(_history(spark, base_dir))


SNAPSHOT_HISTORY_GAPS_SQL = """
WITH r AS (SELECT stream_id, min(batch_id) AS lo, max(batch_id) AS hi FROM score_history GROUP BY stream_id)
SELECT r.stream_id, CAST(g.b AS BIGINT) AS batch_id FROM r, LATERAL (SELECT unnest(range(r.lo + 1, r.hi)) AS b) g
WHERE NOT EXISTS (SELECT 1 FROM score_history h WHERE h.stream_id = r.stream_id AND h.batch_id = g.b)
"""


def reconcile_stream_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's latest snapshot beside the batch mean per community."""
    stream_side = history.latest(_history(spark, base_dir)).select("stream_id", "subreddit", "average_score")
    batch_side = stats.average_score(read_table(spark, base_dir, "archived_posts").select("subreddit", "score"))
    return history.reconcile_means(stream_side, batch_side)


RECONCILE_STREAM_BATCH_SQL = """
WITH s AS (
  SELECT DISTINCT h.stream_id, h.subreddit, h.average_score FROM score_history h
  JOIN (SELECT stream_id, max(batch_id) AS batch_id FROM score_history GROUP BY stream_id) m USING (stream_id, batch_id)
), b AS (SELECT subreddit, avg(score) AS average_score FROM archived_posts GROUP BY subreddit),
runs AS (SELECT DISTINCT stream_id FROM s),
bb AS (SELECT runs.stream_id, b.subreddit, b.average_score FROM runs CROSS JOIN b)
SELECT coalesce(s.stream_id, bb.stream_id) AS stream_id, coalesce(s.subreddit, bb.subreddit) AS subreddit,
       s.average_score AS stream_average, bb.average_score AS batch_average,
       s.average_score - bb.average_score AS delta,
       CASE WHEN s.stream_id IS NULL THEN 'batch_only' WHEN bb.stream_id IS NULL THEN 'stream_only'
            WHEN (s.average_score IS NULL AND bb.average_score IS NULL)
              OR abs(s.average_score - bb.average_score) <= 1e-9 * greatest(1, abs(bb.average_score)) THEN 'same'
            ELSE 'differ' END AS status
FROM s FULL JOIN bb ON s.stream_id = bb.stream_id AND s.subreddit IS NOT DISTINCT FROM bb.subreddit
"""


def snapshot_mean_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream run and community: first and last running mean and their change."""
    return history.mean_drift(_history(spark, base_dir))


SNAPSHOT_MEAN_DRIFT_SQL = """
WITH ranked AS (
  SELECT stream_id, subreddit, batch_id, average_score,
         row_number() OVER (PARTITION BY stream_id, subreddit ORDER BY batch_id, average_score NULLS FIRST) AS rf,
         row_number() OVER (PARTITION BY stream_id, subreddit ORDER BY batch_id DESC, average_score DESC NULLS LAST) AS rl
  FROM score_history)
SELECT f.stream_id, f.subreddit, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       f.average_score AS first_average, l.average_score AS last_average, l.average_score - f.average_score AS change
FROM (SELECT * FROM ranked WHERE rf = 1) f
JOIN (SELECT * FROM ranked WHERE rl = 1) l ON f.stream_id = l.stream_id AND f.subreddit IS NOT DISTINCT FROM l.subreddit
"""


RANGE_COLUMNS = ["stream_id", "batch_id", *offsets.PARTITION, "start_offset", "end_offset"]


def rebuild_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's history of running means, rebuilt from the bus and the offsets that the run
    read, and written as a table."""
    ranges = read_table(spark, base_dir, "batch_offsets").select(*RANGE_COLUMNS)
    decoded = decoded_records(read_table(spark, base_dir, "topic_records")).select(*offsets.RECORD, "subreddit", "score")
    return staged(history.rebuilt_means(offsets.first_reads(ranges, decoded), ranges), "rebuilt-history")


# Each record that a run read, with the first batch that did.
FIRST_READS_CTE = """
reads AS (SELECT o.stream_id, r.topic, r."partition", r."offset", min(o.batch_id) AS batch_id
          FROM topic_records r JOIN batch_offsets o
            ON r.topic = o.topic AND r."partition" = o."partition" AND r."offset" >= o.start_offset AND r."offset" < o.end_offset
          GROUP BY ALL)
"""

REBUILD_SNAPSHOT_HISTORY_SQL = "WITH " + DECODED_RECORDS_CTE + ", " + FIRST_READS_CTE + """
, b AS (SELECT DISTINCT stream_id, batch_id FROM batch_offsets)
SELECT b.stream_id, b.batch_id, d.subreddit, avg(d.score) AS average_score
FROM b JOIN reads r ON r.stream_id = b.stream_id AND r.batch_id <= b.batch_id
JOIN decoded_records d ON d.topic = r.topic AND d."partition" = r."partition" AND d."offset" = r."offset"
GROUP BY ALL
"""


def snapshot_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the time from a record's arrival on the bus to the first snapshot with it."""
    ranges = read_table(spark, base_dir, "batch_offsets").select(*RANGE_COLUMNS)
    records = read_table(spark, base_dir, "topic_records").select(*offsets.RECORD, "timestamp")
    return history.snapshot_latency(offsets.first_reads(ranges, records), _history(spark, base_dir))


SNAPSHOT_LATENCY_SQL = "WITH " + FIRST_READS_CTE + """
, s AS (SELECT stream_id, batch_id, min(snapshot_at) AS snapshot_at FROM score_history GROUP BY ALL),
l AS (SELECT r.stream_id, epoch_us(arg_min(s.snapshot_at, s.batch_id)) - epoch_us(any_value(t."timestamp")) AS us
      FROM reads r JOIN s ON s.stream_id = r.stream_id AND s.batch_id >= r.batch_id
      JOIN topic_records t ON t.topic = r.topic AND t."partition" = r."partition" AND t."offset" = r."offset"
      GROUP BY r.stream_id, r.topic, r."partition", r."offset")
SELECT stream_id, count(*) AS records, avg(us) / 1e6 AS average_seconds,
       quantile_disc(us, 0.5) / 1e6 AS median_seconds, quantile_disc(us, 0.95) / 1e6 AS p95_seconds, max(us) / 1e6 AS max_seconds
FROM l GROUP BY stream_id
"""
