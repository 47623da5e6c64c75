"""Ledgered and versioned tables: replays, crashes between write and record."""

import posixpath

import pytest

from feedstats.sources.ledgered import LedgeredTable, VersionedTable


class Crash(Exception):
    pass


def test_replayed_batch_is_written_once(spark, scratch):
    table = LedgeredTable(spark, posixpath.join(scratch, "t"))
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert table.write_batch(df, "s", 0) is True
    assert table.write_batch(df, "s", 0) is False
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted([(1, "a"), (1, "a"), (2, None)], key=repr)


def test_unrecorded_batch_is_invisible_until_rewritten(spark, scratch):
    table = LedgeredTable(spark, posixpath.join(scratch, "t"))
    df = spark.createDataFrame([(1,), (2,)], "k int")

    def crash(_s, _b):
        raise Crash()

    with pytest.raises(Crash):
        table.write_batch(df, "s", 7, after_write=crash)
    assert not table.committed("s", 7)
    table.write_batch(spark.createDataFrame([(9,)], "k int"), "s", 8)
    assert [r.k for r in table.read().collect()] == [9]
    table.write_batch(df, "s", 7)
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 9]


def test_batch_ids_are_scoped_to_stream_ids(spark, scratch):
    table = LedgeredTable(spark, posixpath.join(scratch, "t"))
    table.write_batch(spark.createDataFrame([(1,)], "k int"), "run-a", 0)
    assert table.write_batch(spark.createDataFrame([(2,)], "k int"), "run-b", 0) is True
    assert sorted(r.k for r in table.read().collect()) == [1, 2]


def test_versioned_table_keeps_old_version_after_failed_write(spark, scratch):
    table = VersionedTable(spark, posixpath.join(scratch, "v"))
    table.write(spark.createDataFrame([("a",)], "id string"))
    bad = spark.createDataFrame([("x",)], "id string").selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        table.write(bad)
    assert [r.id for r in table.read().collect()] == ["a"]
    table.write(spark.createDataFrame([("b",), ("c",)], "id string"))
    assert sorted(r.id for r in table.read().collect()) == ["b", "c"]


def test_a_new_process_sees_recorded_batches(spark, scratch):
    path = posixpath.join(scratch, "t")
    LedgeredTable(spark, path).write_batch(spark.createDataFrame([(1,)], "k int"), "s", 3)
    again = LedgeredTable(spark, path)
    assert again.committed("s", 3) and not again.committed("s", 4) and not again.committed("other", 3)
    assert again.write_batch(spark.createDataFrame([(2,)], "k int"), "s", 3) is False
    assert [r.k for r in again.read().collect()] == [1]
