"""Jobs without reference SQL, checked against brute force, tolerances or laws."""

import math
from collections import Counter

from pyspark.sql import functions as F

from feedstats.plans import archives, bus, history, lines, listings, sinks
from feedstats.schemas import LISTING_COLUMNS, POST4_FIELDS
from feedstats.tables import read_table
from tests.helpers import duck, rows_of, spark_rows


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.subreddit: r.n for r in read_table(spark, sf001, "listings").groupBy("subreddit").agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.subreddit: r.approx_posts for r in listings.approx_distinct_posts_by_subreddit(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_percentiles_hit_allowed_ranks(spark, sf001):
    scores = {}
    for r in read_table(spark, sf001, "archived_posts").select("subreddit", "score").collect():
        if r.score is not None:
            scores.setdefault(r.subreddit, []).append(r.score)
    got = {r.subreddit: r for r in archives.approx_score_percentiles(spark, sf001).collect()}
    assert set(got) == set(scores)
    for k, vals in scores.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (k, col)


def test_top_communities_are_the_busiest(spark, sf001):
    decoded = bus.decode_topic_messages(spark, sf001).filter(F.col("subreddit").isNotNull())
    exact = Counter({r.subreddit: r.n for r in decoded.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n")).collect()})
    got = bus.approx_top_communities(spark, sf001).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r.subreddit for r in got}
    for name, n in exact.items():
        if n >= 1.02 * tenth:
            assert name in listed
    for r in got:
        assert abs(r.approx_records - exact[r.subreddit]) <= 0.01 * exact[r.subreddit]
        assert exact[r.subreddit] >= 0.98 * tenth


def test_bounded_bundles_hold_every_line_once(spark, sf001):
    decoded = lines.decode_feed_lines(spark, sf001)
    sizes = [r.n for r in lines.bounded_bundles(decoded, 50).select(F.size("posts").alias("n")).collect()]
    assert max(sizes) <= 50 and sum(sizes) == decoded.count()


def test_window_bundles_hold_every_line_once(spark, sf001):
    bundles = lines.window_bundles(spark, sf001).collect()
    decoded = lines.decode_feed_lines(spark, sf001).collect()
    expected = Counter()
    for r in decoded:
        ts = r.received_at.timestamp()
        start = math.floor(ts / 1800) * 1800
        expected[(start, tuple(r[f] for f in POST4_FIELDS))] += 1
    got = Counter()
    for b in bundles:
        assert (b.window_end - b.window_start).total_seconds() == 1800
        for p in b.posts:
            got[(b.window_start.timestamp(), tuple(p))] += 1
    assert got == expected


def test_newest_history_rows_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "score_history").collect()
    def key(r):
        return (-r.snapshot_at.timestamp(), r.stream_id, -r.batch_id, (r.subreddit is None, r.subreddit or ""))
    expected = sorted(rows, key=key)[:3]
    got = history.newest_history_rows(spark, sf001).orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3]
    assert [key(r) for r in got] == [key(r) for r in expected]


def test_hourly_volume_counts_quarantined_payloads(spark, sf001):
    volume = {(r.topic, r.hour): r for r in bus.hourly_topic_volume(spark, sf001).collect()}
    bad = Counter()
    for r in bus.malformed_message_quarantine_rows(spark, sf001).collect():
        bad[(r.topic, r.bus_time.replace(minute=0, second=0, microsecond=0))] += 1
    assert sum(v.records for v in volume.values()) == read_table(spark, sf001, "topic_records").count()
    assert {k: v.bad_payloads for k, v in volume.items() if v.bad_payloads} == dict(bad)
    size = sum(len(r.value) for r in read_table(spark, sf001, "topic_records").collect() if r.value is not None)
    assert sum(v.payload_bytes for v in volume.values()) == size


def test_publish_new_posts_matches_sql_and_payloads_decode(spark, sf001):
    got = sinks.publish_new_posts(spark, sf001)
    expected = rows_of(duck(sf001).execute("SELECT topic, id, text, subreddit, score, num_comments, created_utc, \"timestamp\" FROM ("
                                           + listings.PUBLISH_SQL + ")").fetchall())
    cols = ["topic", "id", "text", "subreddit", "score", "num_comments", "created_utc", "timestamp"]
    assert spark_rows(got.select(*cols)) == expected
    from feedstats.functions.payloads import decode_columns
    from feedstats.schemas import POST6, POST6_FIELDS
    back = decode_columns(got.select("id", "topic", "value"), "value", POST6, keep=["id", "topic"])
    assert spark_rows(back.select(*POST6_FIELDS)) == spark_rows(got.select(*POST6_FIELDS))


def test_quarantine_tables_hold_the_quarantined_rows(spark, sf001):
    assert spark_rows(sinks.malformed_message_quarantine(spark, sf001)) == spark_rows(bus.malformed_message_quarantine_rows(spark, sf001))
    assert spark_rows(sinks.malformed_line_quarantine(spark, sf001)) == spark_rows(lines.malformed_line_quarantine_rows(spark, sf001))


def test_empty_tables_give_empty_or_zero_results(spark):
    empty = spark.createDataFrame([], "archive string, text string, subreddit string, score int, num_comments int, created_utc double, timestamp string")
    from feedstats.operators import stats
    assert stats.post_count(empty).first().post_count == 0
    assert stats.max_score(empty).first().max_score is None
    assert stats.count_by(empty).count() == 0
    assert stats.ranked_counts(empty).count() == 0


def test_first_seen_keeps_null_first_scores(spark):
    rows = [(1, 1, "2026-03-01 00:00:00", "s", "a", "t", None, 1, 1.0),
            (1, 2, "2026-03-01 00:00:15", "s", "a", "t", 5, 1, 1.0),
            (1, 2, "2026-03-01 00:00:15", "s", "a", "t", 5, 1, 1.0)]
    df = spark.createDataFrame(rows, "run_id long, poll int, polled_at string, subreddit string, id string, title string, score int, num_comments int, created_utc double")
    df = df.withColumn("polled_at", F.to_timestamp("polled_at")).select(*LISTING_COLUMNS)
    from feedstats.operators import posts
    first = posts.first_seen(df).first()
    assert first.score is None and first.observations == 3 and first.poll == 1
    growth = posts.score_growth(df).first()
    assert (growth.first_score, growth.last_score, growth.max_score, growth.polls) == (None, 5, 5, 2)
