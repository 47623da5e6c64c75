"""Streaming jobs over bus topics: per-topic archives, running means and counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.functions.clock import stamp
from feedstats.functions.payloads import decode_columns
from feedstats.schemas import POST6
from feedstats.session import staged
from feedstats.sources.compaction import FILE_BYTES, compact
from feedstats.sources.ledgered import LedgeredTable
from feedstats.streaming.runner import run_available

ARCHIVE_KEY = ["topic", "partition", "offset"]


def archive_name(topic_col: str = "topic"):
    """feed.posts.NN is archived in posts_archive_NN; other topics keep their name."""
    nn = F.regexp_extract(F.col(topic_col), r"^feed\.posts\.(\d+)$", 1)
    return F.when(nn != "", F.concat(F.lit("posts_archive_"), nn)).otherwise(F.col(topic_col))


def archive_rows(records: DataFrame) -> DataFrame:
    """Every record as one archive row: its archive, identity and decoded fields."""
    keyed = records.select(archive_name().alias("archive"), *ARCHIVE_KEY, "value")
    return decode_columns(keyed, "value", POST6, keep=["archive", *ARCHIVE_KEY])


def start_archiving(
    records: DataFrame,
    table: LedgeredTable,
    checkpoint: str,
    stream_id: str | None = None,
    after_write: Callable[[str, int], None] | None = None,
    timeout: float | None = None,
    wait: bool = True,
    trigger: dict | None = None,
):
    """Append every decoded record to its topic's archive, batch by batch.

    Rows are written partitioned by archive, so each topic's archive is its own folder;
    the ledger records each finished batch once by stream id and batch id, and a
    replayed batch is skipped. A sink error fails the query."""
    sid = stream_id or uuid.uuid4().hex
    rows = archive_rows(records)
    table.declare(rows.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, sid, batch_id, after_write=after_write, partition_by=["archive"])

    return run_available(rows.writeStream.foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger)


def read_archive(table: LedgeredTable, archive: str | None = None) -> DataFrame:
    """The archived rows visible to readers, optionally of one archive."""
    rows = table.read()
    return rows if archive is None else rows.filter(F.col("archive") == archive)


def archive_files(table: LedgeredTable) -> DataFrame:
    """Per archive: the ``records`` that readers see and the data ``files`` that hold them."""
    folders = table.folders()
    if not folders:
        return table.spark.createDataFrame([], "archive string, records long, files long")
    files = table.read_folders(folders).groupBy("archive", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("records"))
    return files.groupBy("archive").agg(F.sum("records").alias("records"), F.count("file").alias("files"))


def compact_archives(table: LedgeredTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the small files of each archive into few (see ``compact``). Per archive: its
    ``records`` and the data files that hold them before and after."""
    before = staged(archive_files(table), "archive-files")
    compact(table, file_bytes)
    after = archive_files(table).withColumnRenamed("files", "files_after")
    before = before.select("archive", F.col("files").alias("files_before"))
    return after.join(before, "archive").select("archive", "records", "files_before", "files_after")


def start_snapshots(
    records: DataFrame,
    history: LedgeredTable,
    checkpoint: str,
    stream_id: str | None = None,
    metric: str = "average_score",
    timeout: float | None = None,
    wait: bool = True,
    trigger: dict | None = None,
):
    """Keep a running statistic per community over all records (complete mode) and
    append the whole aggregate to ``history`` at every trigger, tagged with the stream
    id, the batch id and the trigger time. A replayed trigger is recorded once."""
    sid = stream_id or uuid.uuid4().hex
    decoded = decode_columns(records.select("value"), "value", POST6).select("subreddit", "score")
    if metric == "average_score":
        agg = decoded.groupBy("subreddit").agg(F.avg("score").alias("average_score"))
    elif metric == "post_count":
        agg = decoded.groupBy("subreddit").agg(F.count(F.lit(1)).alias("post_count"))
    else:
        raise ValueError(f"unknown metric {metric!r}")

    def tagged(snapshot: DataFrame, batch_id: int) -> DataFrame:
        rows = snapshot.select(F.lit(sid).alias("stream_id"), F.lit(batch_id).cast("long").alias("batch_id"), "subreddit", metric)
        return stamp(rows, "snapshot_at")

    def write(snapshot: DataFrame, batch_id: int) -> None:
        history.write_batch(tagged(snapshot, batch_id), sid, batch_id)

    history.declare(tagged(agg, 0).schema)

    return run_available(
        agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger,
    ), sid


def final_snapshot(history: LedgeredTable, stream_id: str, metric: str = "average_score") -> DataFrame:
    """The last snapshot of one stream run."""
    last = history.last_batch(stream_id)
    return history.read(stream_id=stream_id, batch_id=-1 if last is None else last).select("subreddit", metric)
