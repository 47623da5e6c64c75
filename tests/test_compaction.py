"""Compaction of ledgered tables: readers see the same rows before, during and after it."""

import posixpath

import pytest
from pyspark.sql import functions as F

from feedstats.sources import compaction
from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.transports import TopicSink, TopicSource, publish, read_topics
from feedstats.streaming import topics

ROWS = "archive string, k long"


def filled(spark, path, batches=3, rows=40):
    table = LedgeredTable(spark, path)
    for batch in range(batches):
        added = spark.range(rows).select(F.when(F.col("id") % 4 > 0, "a b%").otherwise("c").alias("archive"), F.when(F.col("id") > 1, F.col("id")).alias("k"))
        table.write_batch(added.repartition(3), "s", batch, partition_by=["archive"])
    return table


def seen(table):
    return sorted((r.archive, -1 if r.k is None else r.k) for r in table.read().collect())


def files(table):
    return {r.archive: (r.records, r.files) for r in topics.archive_files(table).collect()}


def test_rows_stay_and_files_become_few(spark, scratch):
    table = filled(spark, "file:" + posixpath.join(scratch, "t"))
    rows, early = seen(table), table.read()
    assert all(count > 3 for _, count in files(table).values())
    assert compaction.compact(table)
    assert seen(table) == rows == sorted((r.archive, -1 if r.k is None else r.k) for r in early.collect())
    assert files(table) == {"a b%": (90, 1), "c": (30, 1)}
    used = set(table.read().inputFiles())
    assert not compaction.compact(table) and set(table.read().inputFiles()) == used
    # Another process knows neither schema nor layout beforehand; single batches stay readable.
    again = LedgeredTable(spark, table.path)
    assert seen(again) == rows and again.read(stream_id="s", batch_id=1).count() == 40
    assert again.read(with_tags=True).select("_batch_id").distinct().count() == 3


def test_batches_go_on_after_a_compaction(spark, scratch):
    table = filled(spark, posixpath.join(scratch, "t"))
    compaction.compact(table)
    more = spark.createDataFrame([("c", 100), ("d", None)], ROWS)
    assert not table.write_batch(more, "s", 2, partition_by=["archive"])
    assert table.write_batch(more, "s", 3, partition_by=["archive"])
    with pytest.raises(RuntimeError):
        table.write_batch(more, "s", 4, after_write=stop, partition_by=["archive"])
    rows = seen(table)
    assert len(rows) == 122 and files(table) == {"a b%": (90, 1), "c": (31, 2), "d": (1, 1)}
    kept = [path for path in table.read().inputFiles() if "archive=a" in path]
    assert compaction.compact(table)
    assert seen(table) == rows and files(table) == {"a b%": (90, 1), "c": (31, 1), "d": (1, 1)}
    assert set(kept) <= set(table.read().inputFiles())


def stop(*_):
    raise RuntimeError("stopped")


def test_a_failed_rewrite_leaves_the_old_files_in_use(spark, scratch, monkeypatch):
    table = filled(spark, posixpath.join(scratch, "t"))
    rows, before, rewrite = seen(table), files(table), compaction._rewrite

    def broken(*args):
        rewrite(*args)
        stop()

    monkeypatch.setattr(compaction, "_rewrite", broken)
    with pytest.raises(RuntimeError):
        compaction.compact(table)
    assert seen(table) == rows and files(table) == before
    monkeypatch.undo()
    assert compaction.compact(table) and seen(table) == rows


def test_large_partitions_get_several_files(spark, scratch):
    table = filled(spark, posixpath.join(scratch, "t"), rows=20_000)
    rows, before = seen(table), files(table)
    assert compaction.compact(table, file_bytes=100_000)
    after = files(table)
    assert seen(table) == rows and all(after[name][1] <= before[name][1] for name in before)
    assert after["a b%"][1] > 1 == after["c"][1]
    assert not compaction.compact(table, file_bytes=100_000)


def test_tables_without_partitions_or_rows(spark, scratch):
    table = LedgeredTable(spark, posixpath.join(scratch, "t"))
    assert not compaction.compact(table)
    for batch in range(2):
        table.write_batch(spark.createDataFrame([], ROWS), "s", batch)
    compaction.compact(table)
    assert table.read().isEmpty()
    table.write_batch(spark.createDataFrame([("a", 1), ("a", 1)], ROWS).repartition(2), "s", 2)
    compaction.compact(table)
    assert seen(table) == [("a", 1), ("a", 1)] and len(table.read().inputFiles()) == 1


def test_archiving_goes_on_from_its_checkpoint(spark, scratch):
    sink, table = TopicSink(path=f"{scratch}/topics"), LedgeredTable(spark, f"{scratch}/archives")
    for value in (b'{"score": 1}', None, None):
        rows = spark.createDataFrame([(value,), (value,)], "value binary").withColumn("topic", F.lit("feed.posts.01"))
        publish(rows, sink)
        records = read_topics(spark, TopicSource(path=sink.path), streaming=True)
        topics.start_archiving(records, table, f"{scratch}/checkpoint", "archive")
        found = [tuple(r) for r in topics.compact_archives(table).collect()]
    assert [(name, records, after) for name, records, _, after in found] == [("posts_archive_01", 6, 1)]
    assert sorted(str(r.score) for r in table.read().collect()) == ["1"] * 2 + ["None"] * 4
