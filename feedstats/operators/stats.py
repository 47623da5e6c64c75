"""Per-community statistics: means, counts, maxima, rankings and sketches.

All are hash aggregations with map-side partial aggregation, so a hot community is
combined on every executor before the shuffle and each reducer sees one partial row
per map task for it. ``avg`` and ``max`` skip null scores; counts include every row.
Null is a group of its own (undecodable messages land there).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.operators.sizing import global_positions
from feedstats.session import staged


def average_score(df: DataFrame, by: Sequence[str] = ("subreddit",), score: str = "score", name: str = "average_score") -> DataFrame:
    """Mean of non-null scores per group, unrounded; null when a group has none."""
    return df.groupBy(*by).agg(F.avg(score).alias(name))


def post_count(df: DataFrame, name: str = "post_count") -> DataFrame:
    """Total rows as one row (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, by: Sequence[str] = ("subreddit",), name: str = "post_count") -> DataFrame:
    """Rows per group, repeats included."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def max_score(df: DataFrame, score: str = "score", name: str = "max_score") -> DataFrame:
    """Highest non-null score as one row; null when there is none."""
    return df.agg(F.max(score).alias(name))


def ranked_counts(df: DataFrame, by: str = "subreddit", count_name: str = "post_count", position: str = "position") -> DataFrame:
    """Groups numbered from 1 by count descending, then name by code point with the
    null group last. Numbering is distributed (see ``global_positions``)."""
    counts = count_by(df, (by,), count_name)
    return global_positions(counts, [F.col(count_name).desc(), F.col(by).asc_nulls_last()], position).select(
        position, by, count_name
    )


def summary_by(df: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Rows, mean and highest score per group, in one aggregation."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg(score).alias("average_score"),
        F.max(score).alias("max_score"),
    )


def daily_summary(archive: DataFrame) -> DataFrame:
    """Per UTC creation day and community: rows, mean and highest score. Rows without a
    creation time are left out."""
    dated = archive.filter(F.col("created_utc").isNotNull()).withColumn(
        "day", F.to_date(F.timestamp_seconds(F.col("created_utc")))
    )
    return summary_by(dated, ["day", "subreddit"])


def approx_distinct(df: DataFrame, by: str, key: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group: fixed memory per group and mergeable
    partial sketches, so the shuffle carries sketches rather than keys."""
    return df.groupBy(by).agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def approx_percentiles(df: DataFrame, by: str, value: str, quantiles: Sequence[float], names: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per group (a mergeable quantile summary); rank error
    is at most 1/accuracy of the group size. Groups without values are left out."""
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(by).agg(pct.alias("_p"))
    return out.select(by, *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def top_groups(df: DataFrame, by: str, n: int = 10, count_name: str = "records") -> DataFrame:
    """The ``n`` largest groups with their counts, numbered from 1 by count descending
    then name. Counting is a partial aggregation; only ``n`` rows per task are kept for
    the final ordering."""
    counts = df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).cast("double").alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(by).asc()).limit(n)
    w = Window.orderBy(F.col(count_name).desc(), F.col(by).asc())
    return top.select(F.row_number().over(w).alias("position"), by, count_name)


def exact_ranks(df: DataFrame, by: str, value: str, percents: Mapping[str, int], span: int) -> DataFrame:
    """Per group of ``by`` the number ``n`` of non-null whole numbers in ``value``, their ``average``
    and ``max``, and for each percent the value at rank ceil(n x percent / 100), under its name.

    No group is sorted as a whole, however many rows it has: equal values are counted first, then
    ranks are looked for among spans of ``span`` values, and only within the span that has one."""
    counts = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counts.withColumn("span", F.floor(F.col(value) / span)), "value-counts")
    total = F.sum(F.col(value).cast("decimal(38,0)") * F.col("n")).cast("double")
    whole = counts.groupBy(by).agg(F.sum("n").alias("n"), total.alias("total"), F.max(value).alias("max"))
    ordered = Window.partitionBy(by).orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    spans = counts.groupBy(by, "span").agg(F.sum("n").alias("held")).withColumn("reached", F.sum("held").over(ordered))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent")) for name, percent in percents.items()])
    ranks = whole.select(by, "n", F.inline(wanted)).select(by, "name", F.ceil(F.col("n") * F.col("percent") / 100).alias("rank"))
    place = F.col("rank").between(F.col("reached") - F.col("held") + 1, F.col("reached"))
    within = spans.join(ranks, by).where(place).select(by, "span", "name", (F.col("rank") - F.col("reached") + F.col("held")).alias("rank"))
    ordered = Window.partitionBy(by, "name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = counts.join(within, [by, "span"]).withColumn("reached", F.sum("n").over(ordered)).where("reached >= rank")
    found = found.groupBy(by).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
    return whole.withColumn("average", F.col("total") / F.col("n")).drop("total").join(found, by)
