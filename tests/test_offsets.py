"""Archived, missing and read offsets against plain Python versions, on made-up rows with ranges
that repeat and overlap; and archiving that catches up after losses and stops."""

import datetime as dt
import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns, with_malformed_reason
from feedstats.operators import history, offsets, stats
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.transports import TopicSource
from feedstats.streaming import backfill
from tests.streamkit import RECORD_SCHEMA, record, write_batches

LOG = "topic string, partition int, offset long, archive string"
RANGES = "stream_id string, batch_id long, topic string, partition int, start_offset long, end_offset long"
TOPIC, ARCHIVE = "feed.posts.01", "posts_archive_01"


@pytest.fixture(params=[4, 1_000_000])
def span(request, monkeypatch):
    """Also with spans so short that ranges lie in several."""
    monkeypatch.setattr(offsets, "SPAN", request.param)
    return request.param


def test_ranges_of_archived_offsets(spark, span):
    rng = random.Random(span)
    archived = {(p, o) for p in range(3) for o in range(60) if rng.random() < 0.7}
    rows = [(TOPIC, p, o, ARCHIVE) for p, o in archived] * 2 + [(TOPIC, 0, 100, "posts_archive_02"), ("other", 0, 0, "other")]
    ranges = offsets.archived_ranges(spark.createDataFrame(rows, LOG))
    found = [(r.partition, r.start_offset, r.end_offset) for r in ranges.collect()]
    assert sorted((p, o) for p, a, b in found for o in range(a, b)) == sorted(archived)
    assert not {(p, b) for p, a, b in found} & {(p, a) for p, a, b in found}
    records = spark.createDataFrame([(TOPIC, p, o, "x") for p in range(4) for o in range(70)], "topic string, partition int, offset long, value string")
    left = offsets.outside(records, ranges)
    assert left.columns == records.columns
    missing = {(p, o) for p in range(4) for o in range(70)} - archived
    assert sorted((r.partition, r.offset) for r in left.collect()) == sorted(missing)
    firsts = spark.createDataFrame([(TOPIC, p, 5) for p in range(4)], "topic string, partition int, first_offset long")
    starts = {r.partition: r.start_offset for r in offsets.first_missing(ranges, firsts).collect()}
    assert starts == {p: min(o for q, o in missing if q == p and o >= 5) for p in range(4)}


def test_first_reads_of_overlapping_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "UNPACKED", 7)
    rng = random.Random(1)
    ranges = [(f"run{rng.randint(0, 1)}", rng.randint(0, 9), TOPIC, rng.randint(0, 1), a, a + rng.randint(0, 30)) for a in rng.choices(range(80), k=40)]
    ranges += ranges[:5] + [("run0", 3, TOPIC, 0, 50, 1 << 60), ("run0", 3, "unknown", 0, 0, 5)]
    records = [(TOPIC, p, o) for p in (0, 1) for o in range(100) if o % 7]
    want = {}
    for run, batch, topic, partition, start, end in ranges:
        for record_ in records:
            if record_[:2] == (topic, partition) and start <= record_[2] < end:
                want[run, *record_] = min(batch, want.get((run, *record_), batch))
    reads = offsets.first_reads(spark.createDataFrame(ranges, RANGES), spark.createDataFrame(records, "topic string, partition int, offset long"))
    found = [((r.stream_id, r.topic, r.partition, r.offset), r.batch_id) for r in reads.collect()]
    assert sorted(found) == sorted(want.items())


def test_first_reads_broadcast_no_offsets(spark):
    # One short range stands for any number of records, whatever its own size.
    ranges = spark.createDataFrame([("a", 1, TOPIC, 0, 0, 50_000)], RANGES)
    records = spark.range(60_000).select(F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    reads = offsets.first_reads(ranges, records)
    assert reads.count() == 50_000
    plan = reads._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[[^\]]*offset#", plan)
    assert not re.search(r"BroadcastHashJoin \[[^\]]*offset#", plan)


def test_rebuilt_means_hold_in_batches_without_news(spark):
    reads = [("a", 1, "x", 4), ("a", 1, None, None), ("a", 5, "x", 7), ("a", 5, "x", None), ("b", 2, "x", 1)]
    batches = [("a", b) for b in (1, 2, 2, 5, 9)] + [("b", 1), ("b", 2)]
    rebuilt = history.rebuilt_means(
        spark.createDataFrame(reads, "stream_id string, batch_id long, subreddit string, score int"), spark.createDataFrame(batches, "stream_id string, batch_id long"))
    found = {(r.stream_id, r.batch_id, r.subreddit): r.average_score for r in rebuilt.collect()}
    assert found == {("a", 1, "x"): 4, ("a", 2, "x"): 4, ("a", 5, "x"): 5.5, ("a", 9, "x"): 5.5, ("b", 2, "x"): 1,
                     **{("a", b, None): None for b in (1, 2, 5, 9)}}


def test_latency_passes_over_missing_snapshots(spark):
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    reads = [("a", 1, at(0)), ("a", 2, at(1)), ("a", 7, at(2)), ("b", 1, at(0))]
    taken = [("a", 3, at(10)), ("a", 3, at(9)), ("a", 4, at(11)), ("a", 7, at(1))]
    found = history.snapshot_latency(
        spark.createDataFrame(reads, "stream_id string, batch_id long, timestamp timestamp"),
        spark.createDataFrame(taken, "stream_id string, batch_id long, snapshot_at timestamp")).collect()
    assert [tuple(r) for r in found] == [("a", 3, pytest.approx(16 / 3), 8.0, 9.0, 9.0)]


@pytest.mark.parametrize("span", [1, 10, 10_000])
def test_exact_ranks(spark, span):
    rng = random.Random(3)
    values = {group: [rng.randint(-30, 30) if rng.random() < 0.6 else 5 for _ in range(n)] for group, n in (("a", 1), ("b", 40), ("c", 333))}
    rows = [(group, value) for group, some in values.items() for value in some] + [("b", None), ("none", None)]
    found = stats.exact_ranks(spark.createDataFrame(rows, "k string, v long"), "k", "v", {"median": 50, "p95": 95}, span).collect()
    want = {g: (len(v), max(v), sorted(v)[math.ceil(len(v) / 2) - 1], sorted(v)[math.ceil(len(v) * 0.95) - 1]) for g, v in values.items()}
    assert {r.k: (r.n, r.max, r.median, r.p95) for r in found} == want


def test_audit_and_lag_tell_lost_from_waiting(spark):
    at = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame([(TOPIC, 0, o, at) for o in range(6)] + [(TOPIC, 1, 0, at), ("other", 0, 0, at)],
                                    "topic string, partition int, offset long, timestamp timestamp")
    log = [(TOPIC, 0, o, ARCHIVE) for o in (0, 0, 2, 3)] + [(TOPIC, 0, 3, "posts_archive_02"), (TOPIC, 2, 8, ARCHIVE)]
    log = spark.createDataFrame(log, LOG)
    found = {(r.partition, r.offset): (r.on_bus, r.copies, r.misplaced) for r in offsets.record_audit(records, log).collect()}
    # Repeated, lost, misplaced, and no longer on the bus; offsets 4 and 5 and partition 1 wait.
    assert found == {(0, 0): (True, 2, 0), (0, 1): (True, 0, 0), (0, 3): (True, 1, 1), (2, 8): (False, 1, 0)}
    lag = {(r.topic, r.partition): (r.last_offset, r.archived_offset, r.waiting, r.oldest_waiting) for r in offsets.consumer_lag(records, log).collect()}
    assert lag == {(TOPIC, 0): (5, 3, 2, at), (TOPIC, 1): (0, None, 1, at), (TOPIC, 2): (None, 8, 0, None), ("other", 0): (0, None, 1, at)}


class StopAt(LedgeredTable):
    """Stops once before it records a chosen batch, as if the process ended there."""

    stop = None

    def write_batch(self, df, stream_id, batch_id, after_write=None, partition_by=None):
        if batch_id == self.stop:
            self.stop = None
            raise RuntimeError("stopped")
        return super().write_batch(df, stream_id, batch_id, after_write, partition_by)


@pytest.mark.parametrize("stopped", ["archives", "log"])
@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_backfill_resumes_without_repeats(spark, scratch, stopped, same_checkpoint):
    batches = [[record(k, "s", k, "00:01") for k in range(start, start + 5)] for start in (0, 5, 10)]
    source = TopicSource(path=write_batches(f"{scratch}/bus", batches, RECORD_SCHEMA), max_files_per_trigger=1)
    log = spark.createDataFrame([(TOPIC, 0, o, ARCHIVE) for o in (0, 1, 2, 7, 8)], LOG)
    tables = {name: StopAt(spark, f"{scratch}/{name}") for name in ("archives", "log")}
    tables[stopped].stop = 1
    run = lambda name: backfill.start_backfill(spark, source, log, tables["archives"], tables["log"], f"{scratch}/c-{name}", name)
    with pytest.raises(Exception, match="stopped"):
        run("first")
    run("first" if same_checkpoint else "second")
    want = [o for o in range(15) if o not in (0, 1, 2, 7, 8)]
    rows = tables["archives"].read().collect()
    assert sorted(r.offset for r in rows) == want and all(r.score == r.offset and r.archive == ARCHIVE for r in rows)
    assert sorted(r.offset for r in tables["log"].read().collect()) == want
    run("again")
    assert tables["archives"].read().count() == len(want)


def test_kafka_starts_are_named_by_partition():
    source = TopicSource(format="kafka", starts={("a", 0): 5, ("a", 12): 0, ("b", 0): 7})
    assert json.loads(source.starting_offsets()) == {"a": {"0": 5, "12": 0}, "b": {"0": 7}}


def test_payloads_cannot_imitate_the_end_mark(spark):
    # Deliberately broken JSON made up for the test.
    texts = ['{"text":"a","score":1},{"_end":1}]}', '{"text":"a"},{"_end":1}', '{"text":"a","score":1}']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert [r.text for r in decode_columns(df).select("text").collect()] == [None, None, "a"]
    assert [r.reason for r in with_malformed_reason(df).collect()][:2] == ["not_json", "not_json"]
