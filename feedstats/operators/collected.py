"""What the collected posts say over time: change histories, holes in the collection, ids that no
poll can list again, key terms, and one clean table of posts from the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.payloads import decode_columns, with_malformed_reason
from feedstats.operators.posts import OBSERVATION_ORDER, PAGE, first_seen
from feedstats.operators.sizing import sized_broadcast
from feedstats.schemas import POST6
from feedstats.session import staged

# A term of a title: a longest run of letters, marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def change_history(listings: DataFrame) -> DataFrame:
    """One row per post and version: what polls saw from ``valid_from`` until ``valid_to``, which is
    null for the last version. ``observations`` counts the polls that saw it.

    A version ends when any of its values changes; values that return later start a new one.
    Repeated rows of one poll count once. Rows are shuffled once, by id."""
    values = ["subreddit", "title", "score", "num_comments", "created_utc"]
    order = Window.partitionBy("id").orderBy(*OBSERVATION_ORDER)
    state, poll = F.struct(*values), F.struct("run_id", "poll")
    seen = listings.select("id", *OBSERVATION_ORDER, *values).select(
        "*", (~F.lag(state).over(order).eqNullSafe(state)).alias("_changed"), (~F.lag(poll).over(order).eqNullSafe(poll)).alias("_observed"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = seen.withColumn("version", F.sum(F.col("_changed").cast("long")).over(so_far))
    versions = seen.groupBy("id", "version").agg(
        *[F.first(c).alias(c) for c in values], F.min("polled_at").alias("valid_from"), F.sum(F.col("_observed").cast("long")).alias("observations"))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", *values, "valid_from", until.alias("valid_to"), "observations")


def _with_covered(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` with ``covered``: the latest end of the spans of the same keys before each."""
    order = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("covered", F.max("end").over(order))


def uncovered_periods(listings: DataFrame) -> DataFrame:
    """Per community, the periods between its first and last collected moment that no page covers.

    A page covers the time from its oldest post to its fetch. Pages are first joined within each
    day, so that a busy community reaches the task that compares its days as a few long spans."""
    pages = listings.groupBy(*PAGE).agg(F.timestamp_seconds(F.min("created_utc")).alias("start"), F.max("polled_at").alias("end"))
    pages = pages.where("start <= end").select("subreddit", F.to_date("start").alias("day"), "start", "end")
    order = Window.partitionBy("subreddit", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("start") > F.col("covered"), F.lit(True)).cast("long")
    pieces = _with_covered(pages, "subreddit", "day").withColumn("piece", F.sum(apart).over(order))
    pieces = pieces.groupBy("subreddit", "day", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    holes = _with_covered(pieces, "subreddit").where("start > covered")
    seconds = (F.unix_micros("start") - F.unix_micros("covered")) / F.lit(1e6)
    return holes.select("subreddit", F.col("covered").alias("uncovered_from"), F.col("start").alias("uncovered_to"), seconds.alias("seconds"))


def still_listable(seen: DataFrame, listings: DataFrame, newest: int = 600) -> DataFrame:
    """The ``seen`` ids, each with its earliest time, without those of posts that have ``newest`` or
    more newer posts in their community. Ids that were never listed stay.

    Only each community's ``newest`` posts are ranked; each task cuts its own down to that number
    before the shuffle. The oldest of them then is the bound for all others."""
    posts = first_seen(listings, count_col=None).select("id", "subreddit", F.struct("created_utc", "id").alias("age"))
    posts = staged(posts, "listed-posts")
    rank = F.row_number().over(Window.partitionBy("subreddit").orderBy(F.desc("age")))
    bounds = posts.withColumn("rank", rank).where(F.col("rank") <= newest).groupBy("subreddit").agg(F.min("age").alias("bound"))
    expired = posts.join(sized_broadcast(bounds), "subreddit").where("age < bound").select("id")
    return seen.groupBy("id").agg(F.min("seen_at").alias("seen_at")).join(expired, "id", "left_anti")


def key_terms(listings: DataFrame, n: int = 10, position: str = "position") -> DataFrame:
    """Per community, the ``n`` title terms that set its posts apart from all others, by the
    log-likelihood ratio of the posts in and outside it that have the term.

    Each post also counts once under the empty term, which gives the sizes of the communities
    in the same pass."""
    posts = first_seen(listings, count_col=None)
    found = F.transform(F.regexp_extract_all("title", F.lit(TERM), F.lit(0)), F.lower)
    terms = F.array_union(F.array(F.lit("")), F.coalesce(found, F.array().cast("array<string>")))
    counts = staged(posts.select("subreddit", F.explode(terms).alias("term")).groupBy("subreddit", "term").agg(F.count(F.lit(1)).alias("posts")), "term-counts")
    sizes = counts.where("term = ''").select("subreddit", F.col("posts").alias("_size"))
    every = F.lit(float(sizes.agg(F.sum("_size")).first()[0] or 1))
    used = counts.where("term != ''").groupBy("term").agg(F.sum("posts").alias("_used"))
    met = counts.where("term != ''").join(used, "term").join(sized_broadcast(sizes), "subreddit")
    both, size, uses = F.col("posts"), F.col("_size"), F.col("_used")
    cell = lambda o, row, column: F.when(o > 0, o * F.ln(o / (row * column / every))).otherwise(0.0)
    strength = 2 * (cell(both, size, uses) + cell(size - both, size, every - uses)
                    + cell(uses - both, every - size, uses) + cell(every - size - uses + both, every - size, every - uses))
    scored = met.where(both > size * uses / every).select("subreddit", "term", "posts", strength.alias("strength"))
    place = F.row_number().over(Window.partitionBy("subreddit").orderBy(F.desc("strength"), "term"))
    return scored.withColumn(position, place).where(F.col(position) <= n).select("subreddit", position, "term", "posts", "strength")


def judged_records(records: DataFrame) -> DataFrame:
    """Bus records with their decoded fields and the ``reason`` to set them aside, null for posts.
    Of well-formed posts, those without text, community or creation time are ``incomplete``."""
    known = records.select("topic", "partition", "offset", F.col("timestamp").alias("bus_time"), "value")
    marked = with_malformed_reason(known)
    decoded = decode_columns(marked, "value", POST6, keep=marked.columns)
    partial = F.col("text").isNull() | F.col("subreddit").isNull() | F.col("created_utc").isNull()
    return decoded.withColumn("reason", F.coalesce("reason", F.when(partial, "incomplete")))


def merged_posts(judged: DataFrame) -> DataFrame:
    """One row per post among the ``judged`` records that aren't set aside, as in its first record,
    with the number of its ``messages``. A post is known by its community, text and creation time."""
    first = F.min(F.struct("bus_time", "topic", "partition", "offset", "score", "num_comments")).alias("_first")
    posts = judged.where("reason is null").groupBy("subreddit", "text", "created_utc").agg(first, F.count(F.lit(1)).alias("messages"))
    return posts.select("subreddit", "text", "created_utc", "_first.topic", "_first.score", "_first.num_comments",
                        F.col("_first.bus_time").alias("published_at"), "messages")
