"""Distributed helpers against brute force on small inputs with odd rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedstats.operators import history, posts, windows
from feedstats.operators.sizing import global_positions, sized_broadcast


def test_global_positions_number_rows_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 30), f"k{i:03d}" if i % 7 else None) for i in range(400)]
    rows = list({r[1]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "n int, k string").repartition(8)
    got = global_positions(df, [F.col("n").desc(), F.col("k").asc_nulls_last()]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or ""))
    assert [(r.n, r.k) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))


def test_global_positions_of_many_rows_without_exchange_reuse(spark):
    """Enough rows for sampled partition bounds, and a column outside the order."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = 1_000_000
        df = spark.range(n).select(F.xxhash64("id").alias("k"), F.col("id").alias("other")).repartition(8, "other")
        got = global_positions(df, [F.col("k")])
        order = Window.partitionBy(F.floor(F.col("position") / 1000)).orderBy("position")
        steps = got.withColumn("before", F.lag("k").over(order))
        assert got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, n, n)
        assert steps.where("before >= k").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_history_gaps_across_buckets(spark):
    ids = {"a": [3, 4, 9, 10, 30], "b": [0, 1, 2], "c": [5], "d": [2, 2, 100]}
    rows = [(s, b) for s, bs in ids.items() for b in bs]
    df = spark.createDataFrame(rows, "stream_id string, batch_id long")
    got = sorted((r.stream_id, r.batch_id) for r in history.history_gaps(df, bucket_width=4).collect())
    expected = sorted((s, b) for s, bs in ids.items() for b in range(min(bs) + 1, max(bs)) if b not in bs)
    assert got == expected


def test_late_rows_across_many_buckets(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0
    for i in range(600):
        t += rng.randint(0, 300)
        jitter = -rng.randint(0, 7200) if rng.random() < 0.1 else 0
        rows.append((i * 17 + rng.randint(0, 5), base + dt.timedelta(seconds=t + jitter, microseconds=rng.randint(0, 999999))))
    df = spark.createDataFrame(rows, "line_no long, received_at timestamp")
    got = {r.line_no: r.behind_seconds for r in windows.late_rows(df, "line_no", "received_at", 1800.0, target_rows_per_bucket=20).collect()}
    expected, ahead = {}, None
    for n, ts in sorted(rows):
        if ahead is not None and (ahead - ts).total_seconds() > 1800:
            expected[n] = (ahead - ts) / dt.timedelta(microseconds=1) / 1e6
        ahead = ts if ahead is None else max(ahead, ts)
    assert got.keys() == expected.keys()
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-6


def test_newest_keeps_repeated_rows_in_two_places(spark):
    rows = [(1, 1, "s", "b", 5.0), (1, 1, "s", "b", 5.0), (1, 1, "s", "a", 5.0), (1, 1, "s", "c", 1.0)] + [
        (1, 1, "s", f"z{i}", 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "run_id long, poll int, subreddit string, id string, created_utc double")
    got = [(r.rank, r.id) for r in posts.newest(df).orderBy("rank").collect()]
    assert got[:4] == [(1, "b"), (2, "b"), (3, "a"), (4, "c")]
    assert len(got) == 10


def test_route_uses_exact_names_and_route_set(spark):
    posts_df = spark.createDataFrame([("1", "Foo"), ("2", "foo"), ("3", "bar ")], "id string, subreddit string")
    routes = spark.createDataFrame([("foo", "t1"), ("foo", "t1"), ("foo", "t2"), ("bar", "t3")], "subreddit string, topic string")
    got = sorted((r.id, r.topic) for r in posts.route(posts_df, routes).collect())
    assert got == [("2", "t1"), ("2", "t2")]


def test_sized_broadcast_only_below_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    hinted = spark.range(10).join(sized_broadcast(small, 10), "id")._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    plan = spark.range(10).join(sized_broadcast(big, 10), "id")._jdf.queryExecution().logical().toString()
    assert "ResolvedHint" not in plan and "broadcast" not in plan.lower()
