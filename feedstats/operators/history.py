"""Snapshot history: latest snapshots, the newest rows, replay cleanup, lost batches and
reconciliation of streaming results with batch results.

A history holds one full snapshot of a running aggregate per trigger, tagged with the
stream run and its batch id. Batch ids restart with each run, so every selection is
scoped to ``stream_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.operators.stats import exact_ranks
from feedstats.schemas import HISTORY_COLUMNS


def dedup_history(history: DataFrame) -> DataFrame:
    """Rows equal in every column appear once (replayed snapshot writes)."""
    return history.select(*HISTORY_COLUMNS).distinct()


def latest(history: DataFrame, run: str = "stream_id", batch: str = "batch_id") -> DataFrame:
    """Each run's rows of its highest batch id, whatever their snapshot time, with
    identical repeated rows once. The highest batch per run comes from a partial
    aggregation and a semi join, so no run's rows are gathered into one task."""
    last = history.groupBy(run).agg(F.max(batch).alias(batch))
    return history.join(last, [run, batch], "left_semi").distinct()


def newest_rows(history: DataFrame, n: int = 3, position: str = "position") -> DataFrame:
    """The ``n`` newest history rows (snapshot time descending, then run ascending,
    batch descending and community ascending with null last), numbered from 1. Each task
    keeps only its own top ``n`` before the final merge."""
    order = [
        F.col("snapshot_at").desc(),
        F.col("stream_id").asc(),
        F.col("batch_id").desc(),
        F.col("subreddit").asc_nulls_last(),
        F.col("average_score").asc_nulls_last(),
    ]
    top = history.select(*HISTORY_COLUMNS).orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def history_gaps(history: DataFrame, run: str = "stream_id", batch: str = "batch_id", bucket_width: int = 1 << 20) -> DataFrame:
    """Batch ids missing strictly between each run's smallest and largest batch id.

    Distinct batch ids are bucketed by ``batch div bucket_width``; gaps inside a bucket
    come from ``lead`` over that bucket, gaps across buckets from a table with one row
    per (run, bucket). A long run never lands in a single task."""
    ids = history.select(run, batch).distinct().withColumn("_bucket", F.floor(F.col(batch) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(run, "_bucket").orderBy(batch)
    inner = ids.select(run, F.col(batch).alias("_lo"), F.lead(batch).over(in_bucket).alias("_hi"))
    edges = ids.groupBy(run, "_bucket").agg(F.min(batch).alias("_min"), F.max(batch).alias("_max"))
    across = Window.partitionBy(run).orderBy("_bucket")
    outer = edges.select(run, F.col("_max").alias("_lo"), F.lead("_min").over(across).alias("_hi"))
    spans = inner.unionByName(outer).filter(F.col("_hi").isNotNull() & (F.col("_hi") - F.col("_lo") > 1))
    return spans.select(run, F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias(batch))


def _status(in_s: Column, in_b: Column, same: Column) -> Column:
    return (
        F.when(in_s.isNull(), F.lit("batch_only"))
        .when(in_b.isNull(), F.lit("stream_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("differ"))
    )


def reconcile_means(stream: DataFrame, batch: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each run's latest snapshot against the batch mean per community.

    ``stream`` has (stream_id, subreddit, average_score); ``batch`` has (subreddit,
    average_score). Every run is compared with the whole batch side, so the result has a
    row for every (run, batch community) pair by definition, so the distinct run ids are
    paired with the batch side (one row per community); that pairing is exactly as large
    as the result. The planner broadcasts whichever side its size statistics show to be
    small, and adaptive execution re-plans from the actual sizes."""
    runs = stream.select("stream_id").distinct()
    batch_side = batch.select("subreddit", F.col("average_score").alias("batch_average"))
    batch_per_run = runs.crossJoin(batch_side)
    s = stream.select(
        F.col("stream_id").alias("_s_run"), F.col("subreddit").alias("_s_key"),
        F.col("average_score").alias("stream_average"), F.lit(True).alias("_in_s"),
    )
    b = batch_per_run.select(
        F.col("stream_id").alias("_b_run"), F.col("subreddit").alias("_b_key"), "batch_average", F.lit(True).alias("_in_b")
    )
    cond = (F.col("_s_run") == F.col("_b_run")) & F.col("_s_key").eqNullSafe(F.col("_b_key"))
    joined = s.join(b, cond, "full_outer")
    sa, ba = F.col("stream_average"), F.col("batch_average")
    delta = sa - ba
    same = (sa.isNull() & ba.isNull()) | (F.abs(delta) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(ba)))
    return joined.select(
        F.coalesce("_s_run", "_b_run").alias("stream_id"),
        F.when(F.col("_in_s").isNotNull(), F.col("_s_key")).otherwise(F.col("_b_key")).alias("subreddit"),
        sa.alias("stream_average"),
        ba.alias("batch_average"),
        delta.alias("delta"),
        _status(F.col("_in_s"), F.col("_in_b"), same).alias("status"),
    )


def reconcile_counts(stream: DataFrame, batch: DataFrame, key: str, value: str) -> DataFrame:
    """Per key on either side: both counts and whether they agree."""
    s = stream.select(F.col(key).alias("_sk"), F.col(value).alias("stream_count"), F.lit(True).alias("_in_s"))
    b = batch.select(F.col(key).alias("_bk"), F.col(value).alias("batch_count"), F.lit(True).alias("_in_b"))
    joined = s.join(b, F.col("_sk").eqNullSafe(F.col("_bk")), "full_outer")
    same = F.col("stream_count") == F.col("batch_count")
    return joined.select(
        F.when(F.col("_in_s").isNotNull(), F.col("_sk")).otherwise(F.col("_bk")).alias(key),
        "stream_count",
        "batch_count",
        _status(F.col("_in_s"), F.col("_in_b"), same).alias("status"),
    )


def compare_means(stream: DataFrame, archive: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per community, a stream's running mean beside count and mean of the archived rows, and
    whether the means are the same."""
    stored = archive.groupBy("subreddit").agg(F.count(F.lit(1)).alias("archived"), F.avg("score").alias("batch_average"))
    running = stream.select(F.col("subreddit").alias("_key"), F.col("average_score").alias("stream_average"), F.lit(True).alias("_in_stream"))
    joined = running.join(stored, F.col("_key").eqNullSafe(F.col("subreddit")), "full_outer")
    means = F.col("stream_average"), F.col("batch_average")
    near = F.abs(means[0] - means[1]) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(means[1]))
    same = F.coalesce((means[0].isNull() & means[1].isNull()) | near, F.lit(False))
    return joined.select(
        F.when(F.col("_in_stream"), F.col("_key")).otherwise(F.col("subreddit")).alias("subreddit"), F.coalesce("archived", F.lit(0)).alias("archived"),
        *means, F.when(same, "same").otherwise("differ").alias("status"))


def mean_drift(history: DataFrame) -> DataFrame:
    """Per run and community: the running mean at its first and last snapshot and the
    change between them. The first and last rows come from a partial aggregation over
    (batch id, mean) pairs; should one snapshot hold two different means for a community,
    the first takes the smaller (null first) and the last the larger."""
    first = F.min(F.struct(F.col("batch_id"), F.col("average_score")))
    last = F.max(F.struct(F.col("batch_id"), F.col("average_score")))
    out = history.groupBy("stream_id", "subreddit").agg(first.alias("_f"), last.alias("_l"))
    return out.select(
        "stream_id",
        "subreddit",
        F.col("_f.batch_id").alias("first_batch_id"),
        F.col("_l.batch_id").alias("last_batch_id"),
        F.col("_f.average_score").alias("first_average"),
        F.col("_l.average_score").alias("last_average"),
        (F.col("_l.average_score") - F.col("_f.average_score")).alias("change"),
    )


def reconcile_group_stats(stream: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Per ``key`` on either side (null matching null): both sides' ``post_count`` and
    ``max_score`` and a status: same when both statistics agree, differ, or the side that
    alone holds the group."""
    s = stream.select(F.col(key).alias("_sk"), F.col("post_count").alias("stream_count"),
                      F.col("max_score").alias("stream_max_score"), F.lit(True).alias("_in_s"))
    b = batch.select(F.col(key).alias("_bk"), F.col("post_count").alias("batch_count"),
                     F.col("max_score").alias("batch_max_score"), F.lit(True).alias("_in_b"))
    joined = s.join(b, F.col("_sk").eqNullSafe(F.col("_bk")), "full_outer")
    same = (F.col("stream_count") == F.col("batch_count")) & F.col("stream_max_score").eqNullSafe(F.col("batch_max_score"))
    return joined.select(
        F.when(F.col("_in_s").isNotNull(), F.col("_sk")).otherwise(F.col("_bk")).alias(key),
        "stream_count",
        "batch_count",
        "stream_max_score",
        "batch_max_score",
        _status(F.col("_in_s"), F.col("_in_b"), same).alias("status"),
    )


def rebuilt_means(reads: DataFrame, batches: DataFrame) -> DataFrame:
    """The running mean per community after every batch of each run, as snapshots would hold it.

    ``reads`` has the (``subreddit``, ``score``) of the records each run read and the first batch
    that did; ``batches`` holds all (``stream_id``, ``batch_id``). Records are summed per batch
    first. The running sums then change only in batches that bring a community something new,
    and are repeated up to its next change."""
    changes = reads.groupBy("stream_id", "batch_id", "subreddit").agg(F.sum("score").alias("sum"), F.count("score").alias("n"))
    place = F.row_number().over(Window.partitionBy("stream_id").orderBy("batch_id")).alias("place")
    numbered = batches.select("stream_id", "batch_id").distinct().select("stream_id", "batch_id", place)
    ends = numbered.groupBy("stream_id").agg(F.max("place").alias("last"))
    ordered = Window.partitionBy("stream_id", "subreddit").orderBy("place")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    running = changes.join(numbered, ["stream_id", "batch_id"]).join(ends, "stream_id").select(
        "stream_id", "subreddit", (F.sum("sum").over(so_far) / F.sum("n").over(so_far)).alias("average_score"),
        "place", F.coalesce(F.lead("place").over(ordered) - 1, "last").alias("until"))
    held = running.select("stream_id", "subreddit", "average_score", F.explode(F.sequence("place", "until")).alias("place"))
    return held.join(numbered, ["stream_id", "place"]).select("stream_id", "batch_id", "subreddit", "average_score")


def snapshot_latency(reads: DataFrame, history: DataFrame) -> DataFrame:
    """Per run, the seconds from a record's bus time (``timestamp``) to the first snapshot that
    includes it: count, mean, median, 95th percentile (exact ranks) and maximum.

    Snapshots are cumulative, so the first at or after the batch that read a record has it.
    That snapshot is found once for each batch, not for each record."""
    taken = history.groupBy("stream_id", "batch_id").agg(F.min("snapshot_at").alias("snapshot_at"))
    read = reads.select("stream_id", "batch_id").distinct()
    following = Window.partitionBy("stream_id").orderBy("batch_id").rowsBetween(0, Window.unboundedFollowing)
    both = read.join(taken, ["stream_id", "batch_id"], "full_outer")
    included = both.select("stream_id", "batch_id", F.first("snapshot_at", ignorenulls=True).over(following).alias("snapshot_at"))
    timed = reads.select("stream_id", "batch_id", "timestamp").join(included.where("snapshot_at is not null"), ["stream_id", "batch_id"])
    micros = timed.select("stream_id", (F.unix_micros("snapshot_at") - F.unix_micros("timestamp")).alias("micros"))
    found = exact_ranks(micros, "stream_id", "micros", {"median": 50, "p95": 95}, span=1_000_000)
    seconds = lambda name: (F.col(name) / F.lit(1_000_000.0)).alias(f"{name}_seconds")
    return found.select("stream_id", F.col("n").alias("records"), *map(seconds, ["average", "median", "p95", "max"]))
