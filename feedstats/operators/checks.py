"""Data-quality checks over the feed: listing pages, bus records, archives and routes.

Each check is one or two hash aggregations (with map-side partial aggregation) and, at
most, a join against a small lookup table broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.functions.clock import parse_producer_time, seconds_between
from feedstats.functions.payloads import decode_columns, with_malformed_reason
from feedstats.operators.posts import PAGE, page_limit
from feedstats.operators.sizing import sized_broadcast
from feedstats.schemas import ARCHIVE_COLUMNS, POST4, POST6
from feedstats.session import staged


def listing_page_checks(listings: DataFrame, per_poll: int = 10) -> DataFrame:
    """Pages with rows beyond the poll's limit, repeated ids, several fetch times or
    posts created after the fetch."""
    future = F.col("created_utc") * F.lit(1_000_000.0) > F.unix_micros("polled_at").cast("double")
    pages = listings.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("_ids"),
        F.size(F.collect_set("polled_at")).cast("long").alias("fetch_times"),
        F.count(F.when(future, True)).alias("future_posts"),
    )
    over = F.greatest(F.col("rows") - page_limit("poll", per_poll), F.lit(0)).cast("long")
    out = pages.select(
        *PAGE,
        "rows",
        over.alias("over_limit"),
        (F.col("rows") - F.col("_ids")).alias("repeated_ids"),
        "fetch_times",
        "future_posts",
    )
    return out.filter(
        (F.col("over_limit") > 0) | (F.col("repeated_ids") > 0) | (F.col("future_posts") > 0) | (F.col("fetch_times") > 1)
    )


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Payloads sent more than once to the same topic (producer retries).

    Hashes are counted first. Only payloads whose hash repeats are then moved and compared."""
    hashed = records.filter(F.col("value").isNotNull()).withColumn("_hash", F.xxhash64("value"))
    repeated = hashed.groupBy("topic", "_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    in_doubt = hashed.join(sized_broadcast(staged(repeated, "repeated-hashes")), ["topic", "_hash"], "left_semi")
    groups = in_doubt.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_bus_time"),
        F.max("timestamp").alias("last_bus_time"),
    )
    return groups.filter(F.col("copies") > 1)


def archive_duplicates(archive: DataFrame) -> DataFrame:
    """Archived rows stored more than once; nulls group with nulls."""
    return archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, offsets missing inside it, time span."""
    out = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_bus_time"),
        F.max("timestamp").alias("last_bus_time"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return out.select(
        "topic", "partition", "records", "first_offset", "last_offset", missing.alias("missing_offsets"),
        "first_bus_time", "last_bus_time",
    )


def producer_clock_gap(records: DataFrame, max_gap_seconds: float = 3600.0) -> DataFrame:
    """Records whose producer clock is more than ``max_gap_seconds`` from bus time."""
    keyed = records.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value")
    decoded = decode_columns(keyed, "value", POST6, keep=["topic", "partition", "offset", "bus_time"])
    timed = decoded.select("topic", "partition", "offset", "bus_time", parse_producer_time(F.col("timestamp")).alias("producer_time"))
    gap = seconds_between(F.col("producer_time"), F.col("bus_time"))
    return timed.filter(F.col("producer_time").isNotNull()).withColumn("gap_seconds", gap).filter(
        F.abs(F.col("gap_seconds")) > F.lit(max_gap_seconds)
    )


def misrouted(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Messages whose community is not routed to the topic they sit in, with the sorted
    topics it is routed to (empty when unrouted)."""
    routed = routes.groupBy("subreddit").agg(F.sort_array(F.collect_set("topic")).alias("routed_topics"))
    decoded = decode_columns(records, "value", POST6, keep=["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "subreddit"
    )
    joined = decoded.filter(F.col("subreddit").isNotNull()).join(sized_broadcast(routed), "subreddit", "left")
    topics = F.coalesce(F.col("routed_topics"), F.array().cast("array<string>"))
    return joined.select("topic", "partition", "offset", "subreddit", topics.alias("routed_topics")).filter(
        ~F.array_contains(F.col("routed_topics"), F.col("topic"))
    )


def route_conflicts(routes: DataFrame) -> DataFrame:
    """Route pairs that are repeated, whose community has several topics, or whose name
    equals another routed name after lower-casing."""
    pairs = routes.groupBy("subreddit", "topic").agg(F.count(F.lit(1)).alias("copies"))
    topics = pairs.groupBy("subreddit").agg(F.count(F.lit(1)).alias("_topics"))
    names = pairs.select("subreddit").distinct().groupBy(F.lower("subreddit").alias("_lower")).agg(
        F.count(F.lit(1)).alias("_variants")
    )
    out = pairs.join(topics, "subreddit").withColumn("_lower", F.lower("subreddit")).join(names, "_lower")
    out = out.select(
        "subreddit",
        "topic",
        "copies",
        (F.col("copies") > 1).alias("repeated"),
        (F.col("_topics") > 1).alias("multi_topic"),
        (F.col("_variants") > 1).alias("case_variant"),
    )
    return out.filter(F.col("repeated") | F.col("multi_topic") | F.col("case_variant"))


def _pair_number(col: str, pattern: str):
    return F.regexp_extract(F.col(col), pattern, 1)


def topic_archive_completeness(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Per topic number NN: records on feed.posts.NN against rows of posts_archive_NN."""
    on_bus = (
        records.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(_pair_number("topic", r"^feed\.posts\.(\d{2})$").alias("nn"), "n")
        .filter(F.col("nn") != "")
        .groupBy("nn")
        .agg(F.sum("n").alias("records"))
    )
    stored = (
        archive.groupBy("archive")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(_pair_number("archive", r"^posts_archive_(\d{2})$").alias("nn"), "n")
        .filter(F.col("nn") != "")
        .groupBy("nn")
        .agg(F.sum("n").alias("archived"))
    )
    both = on_bus.join(stored, "nn", "full_outer")
    records_n = F.coalesce("records", F.lit(0)).cast("long")
    archived_n = F.coalesce("archived", F.lit(0)).cast("long")
    return both.select(
        F.concat(F.lit("feed.posts."), "nn").alias("topic"),
        F.concat(F.lit("posts_archive_"), "nn").alias("archive"),
        records_n.alias("records"),
        archived_n.alias("archived"),
        (records_n - archived_n).alias("difference"),
    )


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Bus records whose payload is not a well-formed post, with the first reason."""
    keyed = records.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value")
    tagged = with_malformed_reason(keyed, "value", POST6, binary=True)
    return tagged.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "bus_time", "reason", "value")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that are not a well-formed post, with the first reason."""
    tagged = with_malformed_reason(lines.select("line_no", "received_at", "value"), "value", POST4, binary=False)
    return tagged.filter(F.col("reason").isNotNull()).select("line_no", "received_at", "reason", "value")


def hourly_topic_volume(records: DataFrame) -> DataFrame:
    """Per topic and UTC hour of bus time: records, malformed payloads and payload bytes."""
    tagged = with_malformed_reason(records.select("topic", "timestamp", "value"), "value", POST6, binary=True)
    bad = F.col("reason").isNotNull()
    return tagged.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(bad, True)).alias("bad_payloads"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
    )
