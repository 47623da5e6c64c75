"""Streaming jobs over the text-line feed: windowed statistics in update and append
mode, and the fan-out of decoded lines to a republish topic and a line archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns, encode_text
from feedstats.operators import windows
from feedstats.schemas import POST4, POST4_FIELDS
from feedstats.sources.ledgered import LedgeredTable
from feedstats.streaming.runner import run_available

LATENESS = windows.WINDOW_SIZE


def decoded_lines(lines: DataFrame) -> DataFrame:
    """The decoded fields beside the line's number, if it has one, and its receive time."""
    return decode_columns(lines, "value", POST4, keep=[c for c in ("line_no", "received_at") if c in lines.columns])


def start_window_updates(
    lines: DataFrame,
    log: LedgeredTable,
    checkpoint: str,
    size: str = windows.WINDOW_SIZE,
    delay: str = LATENESS,
    stream_id: str | None = None,
    by_subreddit: bool = True,
    timeout: float | None = None,
    wait: bool = True,
    trigger: dict | None = None,
):
    """Per (window, community) line counts and highest score, kept as watermarked
    state and emitted in update mode: every trigger appends the groups it changed,
    cumulatively, tagged with the batch id; a trigger that changed nothing (such as the
    one that only advances the watermark) appends nothing. State of a window is dropped
    once the watermark passes its end."""
    sid = stream_id or uuid.uuid4().hex
    timed = windows.with_lateness(decoded_lines(lines).select("received_at", "subreddit", "score"), "received_at", delay)
    by = ["subreddit"] if by_subreddit else []
    agg = timed.groupBy(F.window("received_at", size).alias("_w"), *by).agg(
        F.count(F.lit(1)).alias("subreddit_count" if by_subreddit else "post_count"), F.max("score").alias("max_score")
    )
    cols = [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *by,
            "subreddit_count" if by_subreddit else "post_count", "max_score"]

    def tagged(changed: DataFrame, batch_id: int) -> DataFrame:
        return changed.select(F.lit(batch_id).cast("long").alias("batch_id"), *cols)

    log.declare(tagged(agg, 0).schema)

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = tagged(changed, batch_id).persist()
        try:
            if not rows.isEmpty():
                log.write_batch(rows, sid, batch_id)
        finally:
            rows.unpersist()

    return run_available(
        agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger,
    ), sid


def latest_updates(log: DataFrame, keys: list[str]) -> DataFrame:
    """From an update log, the row with the highest batch id per key."""
    last = log.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    renamed = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_last")
    cond = F.col("batch_id") == F.col("_last")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return log.join(renamed, cond, "left_semi")


def window_stats_from_updates(log: DataFrame) -> DataFrame:
    """Window statistics from the latest per-(window, community) rows of the log:
    ranked community counts, the window's total and its highest score."""
    current = latest_updates(log, ["window_start", "subreddit"]).select(
        "window_start", "window_end", "subreddit", "subreddit_count", F.col("max_score").alias("_group_max")
    )
    return windows.rank_window_groups(current)


def start_closed_windows(lines: DataFrame, output: str, checkpoint: str, size: str = windows.WINDOW_SIZE,
                         delay: str = LATENESS, timeout: float | None = None, wait: bool = True,
                         trigger: dict | None = None):
    """Window counts in append mode: each window is written once, after the watermark
    (latest event time minus ``delay``) has passed its end; its state is then dropped.
    The file sink's metadata log makes the output exactly-once."""
    timed = windows.with_lateness(decoded_lines(lines).select("received_at", "score"), "received_at", delay)
    agg = timed.groupBy(F.window("received_at", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("post_count"), F.max("score").alias("max_score")
    )
    out = agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "post_count", "max_score")
    return run_available(
        out.writeStream.outputMode("append").format("parquet"), checkpoint, timeout, path=output, wait=wait, trigger=trigger,
    )


def start_fanout(lines: DataFrame, topic_sink: LedgeredTable, archive: LedgeredTable, checkpoint: str,
                 topic: str = "feed.lines.republished", stream_id: str | None = None, timeout: float | None = None,
                 wait: bool = True, trigger: dict | None = None):
    """Decode each non-empty micro-batch once and send every line to two sinks: a
    republish topic (JSON of the four fields, nulls kept) and an append-only line
    archive. The batch is cached for the two writes; each sink records the batch in its
    own ledger, so a restart after one sink wrote does not duplicate it. A sink error
    fails the query."""
    sid = stream_id or uuid.uuid4().hex

    def outputs(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
        messages = decoded.select(F.lit(topic).alias("topic"), "line_no", encode_text(POST4_FIELDS).cast("binary").alias("value"))
        return messages, decoded.select("line_no", "received_at", *POST4_FIELDS)

    for sink, rows in zip((topic_sink, archive), outputs(decoded_lines(lines))):
        sink.declare(rows.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_lines(batch).persist()
        try:
            if decoded.isEmpty():
                return
            for sink, rows in zip((topic_sink, archive), outputs(decoded)):
                sink.write_batch(rows, sid, batch_id)
        finally:
            decoded.unpersist()

    return run_available(lines.writeStream.foreachBatch(write), checkpoint, timeout, wait=wait, trigger=trigger), sid


def window_update_log(log: DataFrame) -> DataFrame:
    """The update log as stored, ordered for reading."""
    return log.select("batch_id", "window_start", "window_end", "post_count", "max_score")


