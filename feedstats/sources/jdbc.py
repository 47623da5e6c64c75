"""Archive tables in a relational database.

Reads are split into parallel partitions by a numeric column: Spark gives the first
partition ``col < first bound OR col IS NULL`` and the last ``col >= last bound``, so
every row is read exactly once whatever the bounds, nulls and values outside the bounds
included. Appends create a missing table and are replay-safe: rows carry their stream
id, batch id and attempt, a ledger table records each finished batch once, a batch id
already recorded is skipped, and readers see only recorded attempts.

Connection settings (url, driver, user, password) come from the caller.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.operators.posts import union_feeds

LEDGER_TABLE = "feedstats_batches"
TAGS = ["batch_stream_id", "batch_id", "batch_attempt"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A whole table, read in ``partitions`` parallel ranges of ``column`` when given."""
    props = dict(properties)
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
    )


def _ledger(spark: SparkSession, url: str, properties: Mapping[str, str]) -> DataFrame | None:
    try:
        return spark.read.jdbc(url, LEDGER_TABLE, properties=dict(properties))
    except Exception as err:  # the ledger table does not exist before the first append
        if "does not exist" in str(err) or "not found" in str(err).lower():
            return None
        raise


def read_archives(
    spark: SparkSession,
    url: str,
    tables: Sequence[str],
    properties: Mapping[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    ledgered: bool = False,
) -> DataFrame:
    """All archive tables unioned, with ``archive`` naming each row's table. With
    ``ledgered``, only rows of batches recorded in the ledger are returned."""
    parts = [
        read_table(spark, url, t, properties, column, lower, upper, partitions).withColumn("archive", F.lit(t))
        for t in tables
    ]
    rows = union_feeds(*parts)
    if not ledgered:
        return rows
    ledger = _ledger(spark, url, properties)
    if ledger is None:
        return rows.limit(0).drop(*TAGS)
    visible = ledger.groupBy("table_name", "batch_stream_id", "batch_id").agg(
        F.min_by("batch_attempt", "committed_at").alias("batch_attempt")
    )
    cond = ["batch_stream_id", "batch_id", "batch_attempt"]
    visible = visible.withColumnRenamed("table_name", "archive")
    return rows.join(visible, ["archive", *cond], "left_semi").drop(*TAGS)


def append_batch(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    stream_id: str,
    batch_id: int,
) -> bool:
    """Append one batch to ``table`` (created if absent) unless the ledger already holds
    it; returns whether rows were written."""
    spark = df.sparkSession
    ledger = _ledger(spark, url, properties)
    if ledger is not None:
        done = ledger.filter(
            (F.col("table_name") == table) & (F.col("batch_stream_id") == stream_id) & (F.col("batch_id") == batch_id)
        )
        if done.limit(1).count() > 0:
            return False
    attempt = uuid.uuid4().hex
    tagged = df.withColumns(
        {"batch_stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("long"), "batch_attempt": F.lit(attempt)}
    )
    tagged.write.jdbc(url, table, mode="append", properties=dict(properties))
    record = spark.createDataFrame(
        [(table, stream_id, int(batch_id), attempt, dt.datetime.now(dt.timezone.utc))],
        "table_name string, batch_stream_id string, batch_id long, batch_attempt string, committed_at timestamp",
    )
    record.write.jdbc(url, LEDGER_TABLE, mode="append", properties=dict(properties))
    return True


def append_archives(df: DataFrame, url: str, properties: Mapping[str, str], stream_id: str, batch_id: int,
                    archives: Sequence[str]) -> int:
    """Append a batch of archive rows to one table per ``archive`` value; returns the
    number of tables written. The archive names are the caller's, so no values are
    collected from the data."""
    written = 0
    rows = df.persist()
    try:
        for name in archives:
            part = rows.filter(F.col("archive") == name).drop("archive")
            written += int(append_batch(part, url, name, properties, stream_id, batch_id))
    finally:
        rows.unpersist()
    return written
