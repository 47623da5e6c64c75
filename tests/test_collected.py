"""Histories, holes, pruning, key terms and clean posts on small inputs (all rows made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedstats.operators import collected
from feedstats.plans.collected import write_clean_posts
from feedstats.schemas import TOPIC_RECORD
from feedstats.tables import read_table

UTC = dt.timezone.utc
LISTING = ("run_id long, poll int, polled_at timestamp, subreddit string, id string, title string, score int, "
           "num_comments int, created_utc double")


def at(minute):
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)


def listed(spark, rows):
    """Listing rows from (run, poll, minute, community, id, title, score, minute of creation)."""
    full = [(run, poll, at(minute), sub, pid, title, score, 0, at(made).timestamp()) for run, poll, minute, sub, pid, title, score, made in rows]
    return spark.createDataFrame(full, LISTING)


def test_a_value_that_returns_starts_a_new_version(spark):
    scores = [5, 5, None, None, 5]
    rows = [(1, poll, poll, "s", "a", "t", score, 0) for poll, score in enumerate(scores, 1)]
    rows += [rows[0], rows[2], (2, 1, 3, "s", "a", "t", None, 0), (1, 1, 1, "s", "b", None, 1, 0)]
    got = [(r.id, r.version, r.score, r.valid_from, r.valid_to, r.observations)
           for r in collected.change_history(listed(spark, rows)).orderBy("id", "version").collect()]
    bare = lambda minute: at(minute).astimezone().replace(tzinfo=None)
    assert got == [("a", 1, 5, bare(1), bare(3), 2), ("a", 2, None, bare(3), bare(5), 3), ("a", 3, 5, bare(5), None, 1),
                   ("b", 1, 1, bare(1), None, 1)]


def test_holes_lie_between_pages_that_do_not_touch(spark):
    day = 24 * 60
    pages = [("s", 0, 10), ("s", 10, 20), ("s", 2, 5), ("s", 30, 40), ("s", 35, day + 5), ("s", day + 1, day + 2), ("s", day + 9, day + 10),
             ("s", day + 8, day + 6), ("quiet", 0, 1), ("future", 5, 1)]
    rows = [(run, 1, end, sub, "x", "t", 1, start) for run, (sub, start, end) in enumerate(pages)]
    got = collected.uncovered_periods(listed(spark, rows)).orderBy("uncovered_from").collect()
    assert [(r.subreddit, r.seconds) for r in got] == [("s", 600.0), ("s", 240.0)]


def test_ids_below_the_newest_posts_are_dropped(spark):
    rows = [(1, 1, 9, "s", pid, "t", 1, made) for pid, made in (("a", 1), ("b", 2), ("c", 2), ("d", 3), ("d", 3))]
    rows += [(2, 1, 10, "other", "d", "t", 1, 3), (1, 1, 9, "other", "e", "t", 1, 0)]
    seen = spark.createDataFrame([(pid, at(minute)) for pid, minute in (("a", 1), ("b", 1), ("c", 5), ("c", 4), ("d", 1), ("e", 1), ("gone", 1))],
                                 "id string, seen_at timestamp")
    kept = collected.still_listable(seen, listed(spark, rows), newest=2)
    assert sorted(r.id for r in kept.collect()) == ["c", "d", "e", "gone"]
    assert kept.where(F.col("seen_at") == F.lit(at(4))).count() == 1
    again = collected.still_listable(kept, listed(spark, rows), newest=2)
    assert sorted(again.collect()) == sorted(kept.collect())


def test_key_terms_count_once_a_post_and_ties_go_by_name(spark):
    titles = [("s", "Red red RED"), ("s", "red, fox"), ("s", None), ("o", "blue fox"), ("o", "Blue!"), ("o", "...")]
    rows = [(1, 1, 1, sub, str(k), title, 1, 0) for k, (sub, title) in enumerate(titles)]
    got = {(r.subreddit, r.position): (r.term, r.posts) for r in collected.key_terms(listed(spark, rows)).collect()}
    assert got == {("s", 1): ("red", 2), ("o", 1): ("blue", 2)}
    assert collected.key_terms(listed(spark, rows).limit(0)).count() == 0


def test_clean_posts_merge_records_and_set_bad_ones_aside(spark, scratch):
    def record(topic, offset, minute, value):
        return (topic, 0, offset, at(minute), 0, None, value)

    def post(**fields):
        whole = {"text": "t", "subreddit": "s", "score": 1, "num_comments": None, "created_utc": 1.0, "timestamp": "x"}
        return json.dumps(whole | fields).encode()

    rows = [record("b", 0, 5, post(score=3)), record("a", 4, 5, post(score=2)), record("a", 5, 6, post(score=9)), record("a", 6, 1, post(text="T")),
            record("a", 7, 1, post(text=None)), record("a", 8, 1, b"{"), record("a", 9, 1, None)]
    posts, aside = write_clean_posts(spark.createDataFrame(rows, TOPIC_RECORD), scratch)
    assert sorted((r.text, r.topic, r.score, r.messages) for r in posts.read().collect()) == [("T", "a", 1, 1), ("t", "a", 2, 3)]
    assert {r.offset: r.reason for r in aside.read().collect()} == {7: "incomplete", 8: "not_json", 9: "null_value"}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_every_record_is_in_a_clean_post_or_set_aside(spark, scratch, request, tables):
    records = read_table(spark, request.getfixturevalue(tables), "topic_records")
    posts, aside = write_clean_posts(records, scratch)
    assert posts.read().agg(F.sum("messages")).first()[0] + aside.read().count() == records.count()
    assert posts.read().groupBy("subreddit", "text", "created_utc").count().where("count > 1").isEmpty()
