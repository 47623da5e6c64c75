"""Listing-side operators: project, trim pages, drop seen ids, first observations, routing.

A *page* is the listing rows of one (run_id, poll, subreddit). Pages are the natural
unit of the per-poll limit; a hot community is spread over many runs and polls, so page
keys do not concentrate its rows in one task. Per-id work uses hash aggregation with
map-side partial aggregation, which stays balanced even if one id is listed in a large
share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.clock import iso_text
from feedstats.functions.payloads import encode
from feedstats.operators.sizing import sized_broadcast
from feedstats.schemas import LISTING_COLUMNS, POST6_FIELDS

PAGE = ["run_id", "poll", "subreddit"]

# Order in which a post's observations are taken: the first is the earliest fetch.
OBSERVATION_ORDER = ["polled_at", "run_id", "poll"]


def page_limit(poll: Column | str = "poll", per_poll: int = 10) -> Column:
    """A poll's listing limit: ``per_poll`` times the poll number."""
    col = F.col(poll) if isinstance(poll, str) else poll
    return col * F.lit(per_poll)


def newest(listings: DataFrame, per_poll: int = 10, page: Sequence[str] = PAGE, rank_col: str = "rank",
           max_poll: int | None = None) -> DataFrame:
    """Trim each page to its newest ``per_poll x poll`` rows (created_utc descending, then
    id descending by code point); ``rank_col`` is the place in the page from 1. A
    repeated row takes two places.

    Besides the per-row limit, the rank is also bounded by the literal ``per_poll x
    max_poll`` (the highest poll number, found by a one-column aggregate when not given).
    A literal bound lets Spark keep only that many rows per page in each task before the
    shuffle, so even an oversized page reaches its window task already cut down."""
    w = Window.partitionBy(*page).orderBy(F.col("created_utc").desc(), F.col("id").desc())
    ranked = listings.withColumn(rank_col, F.row_number().over(w))
    if max_poll is None and not listings.isStreaming:
        top = listings.agg(F.max("poll").alias("m")).first()
        max_poll = None if top is None else top["m"]
    if max_poll is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(int(max_poll) * per_poll))
    return ranked.filter(F.col(rank_col) <= page_limit("poll", per_poll))


def drop_seen(df: DataFrame, seen: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` matches no ``seen`` key exactly. The seen side is reduced to
    distinct keys first, so a key repeated there cannot skew the join; adaptive skew
    handling splits a hot key on the other side."""
    return df.join(seen.select(key).distinct(), key, "left_anti")


def _observation(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in OBSERVATION_ORDER], *[F.col(c) for c in columns if c not in OBSERVATION_ORDER])


def first_seen(listings: DataFrame, key: str = "id", count_col: str | None = "observations") -> DataFrame:
    """One row per ``key`` as first observed (earliest polled_at, then run_id, then poll),
    with the number of rows carrying the key. Later scores are ignored."""
    rest = [c for c in LISTING_COLUMNS if c != key]
    aggs = [F.min(_observation(rest)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = listings.groupBy(key).agg(*aggs)
    cols = [F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in LISTING_COLUMNS]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def score_growth(listings: DataFrame) -> DataFrame:
    """Per id: first and last observed score and fetch time, best score and the number
    of distinct (run_id, poll) listing it."""
    first = F.min(F.struct(*[F.col(c) for c in OBSERVATION_ORDER], F.col("subreddit"), F.col("score")))
    last = F.max(F.struct(*[F.col(c) for c in OBSERVATION_ORDER], F.col("score")))
    out = listings.groupBy("id").agg(
        first.alias("_first"),
        last.alias("_last"),
        F.max("score").alias("max_score"),
        F.count_distinct("run_id", "poll").alias("polls"),
    )
    return out.select(
        "id",
        F.col("_first.subreddit").alias("subreddit"),
        F.col("_first.score").alias("first_score"),
        F.col("_last.score").alias("last_score"),
        F.col("_first.polled_at").alias("first_polled_at"),
        F.col("_last.polled_at").alias("last_polled_at"),
        "max_score",
        "polls",
    )


def project_posts(listings: DataFrame, clock: str = "polled_at", keep_id: bool = True) -> DataFrame:
    """The six-field wire record of each listing row: title becomes text and the poll
    time is stamped as ISO text with microseconds."""
    cols = [F.col("id")] if keep_id else []
    cols += [
        F.col("title").alias("text"),
        F.col("subreddit"),
        F.col("score"),
        F.col("num_comments"),
        F.col("created_utc"),
        iso_text(clock).alias("timestamp"),
    ]
    return listings.select(*cols)


def route(posts: DataFrame, routes: DataFrame, key: str = "subreddit") -> DataFrame:
    """Add the ``topic`` of each post's community; posts of unrouted communities are
    dropped and a community with several topics gives one row per topic. Routes count
    as a set. The route table is broadcast behind a row-count check."""
    distinct_routes = routes.select(key, "topic").distinct()
    return posts.join(sized_broadcast(distinct_routes), key, "inner")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def new_candidates(listings: DataFrame, seen: DataFrame, per_poll: int = 10) -> DataFrame:
    """Listing rows within their page's limit whose id was never published."""
    kept = newest(listings.select(*LISTING_COLUMNS), per_poll).drop("rank")
    return drop_seen(kept, seen)


def messages_for(posts_df: DataFrame, routes: DataFrame) -> DataFrame:
    """One routed JSON message per (post, topic) for posts given one row per id: the
    wire record's fields, the encoded ``value`` and the ``polled_at`` it came from."""
    routed = route(posts_df, routes)
    out = routed.select(
        "topic",
        "id",
        F.col("title").alias("text"),
        "subreddit",
        "score",
        "num_comments",
        "created_utc",
        iso_text("polled_at").alias("timestamp"),
        "polled_at",
    )
    return out.withColumn("value", encode(POST6_FIELDS))


def publish_messages(listings: DataFrame, seen: DataFrame, routes: DataFrame, per_poll: int = 10) -> DataFrame:
    """New posts as routed JSON messages, one per (id, topic).

    Pages are trimmed to their limit, published ids dropped, each id kept once at its
    first observation, routed, projected to the wire record and encoded."""
    firsts = first_seen(new_candidates(listings, seen, per_poll), count_col=None)
    return messages_for(firsts, routes)


def new_posts_per_poll(listings: DataFrame, seen: DataFrame, per_poll: int = 10) -> DataFrame:
    """Per page: rows kept within the limit, how many were new (not seen before and not
    kept in an earlier poll of the same run) and how many repeated within the page."""
    kept = newest(listings.select(*LISTING_COLUMNS), per_poll)
    per_id = kept.groupBy(*PAGE, "id").agg(F.count(F.lit(1)).alias("_copies"), F.min("polled_at").alias("_polled_at"))
    first_poll = Window.partitionBy("run_id", "id")
    per_id = per_id.withColumn("_first_poll", F.min("poll").over(first_poll))
    seen_ids = seen.select("id").distinct().withColumn("_seen", F.lit(True))
    per_id = per_id.join(seen_ids, "id", "left")
    is_new = F.col("_seen").isNull() & (F.col("poll") == F.col("_first_poll"))
    return per_id.groupBy(*PAGE).agg(
        F.min("_polled_at").alias("polled_at"),
        F.sum("_copies").alias("listed"),
        F.count(F.when(is_new, True)).alias("new_posts"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats"),
    ).select("run_id", "poll", "subreddit", "polled_at", "listed", "new_posts", "repeats")


def updated_seen_set(seen: DataFrame, published: DataFrame) -> DataFrame:
    """Earlier seen ids plus the ids just published, each once with its earliest time."""
    both = seen.select("id", "seen_at").unionByName(published.select("id", F.col("polled_at").alias("seen_at")))
    return both.groupBy("id").agg(F.min("seen_at").alias("seen_at"))


def daily_top(listings: DataFrame, n: int = 10, position: str = "position") -> DataFrame:
    """The ``n`` highest-scoring posts per UTC day of creation and community, numbered from 1.

    A post counts as last observed with a score. Of equal scores the older post comes first, then
    the smaller id. Each task keeps only its own first ``n`` of a group before the shuffle."""
    observed = F.struct(*OBSERVATION_ORDER, "subreddit", "title", "score", "num_comments", "created_utc")
    last = listings.where(F.col("score").isNotNull()).groupBy("id").agg(F.max(observed).alias("_last")).select("id", "_last.*")
    dated = last.withColumn("day", F.to_date(F.timestamp_seconds("created_utc")))
    order = Window.partitionBy("day", "subreddit").orderBy(F.desc("score"), "created_utc", "id")
    ranked = dated.withColumn(position, F.row_number().over(order)).where(F.col(position) <= n)
    return ranked.select("day", "subreddit", position, "id", "title", "score", "num_comments", "created_utc")
