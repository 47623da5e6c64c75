"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a ring table.
When a shard is appended, a key either keeps its shard or moves into the new one, and only
1 in (shards + 1) keys moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.session import staged

# Jumps tried before the loop that is as long as the number of shards. A key needs about
# ln(shards) jumps, so the long loop is for completeness only.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, from 0 to ``shards`` - 1.

    The key's own sequence of uniform numbers decides at which shard counts it moves: a
    key in shard b moves next when there are floor((b + 1) / u) + 1 shards. Rows with a
    null key count as one key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(2.0**53)
        target = F.floor(F.least((state["next"] + 1) / uniform, F.lit(float(shards)))).cast("long")
        moved = F.struct(state["next"].alias("shard"), target.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def jumps(state: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    first = jumps(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        finish = lambda s: F.when(s["next"] < shards, jumps(s, shards)).otherwise(s)
        first = F.transform(F.array(first), finish)[0]
    return first["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard``, the shard there would be with one shard
    more. Columns of these names are replaced. No shuffle; null and repeated keys, empty
    tables and further columns need no care."""
    return docs.withColumns({
        "shard": jump_shard(F.col(key), shards),
        "grown_shard": jump_shard(F.col(key), shards + 1),
    })


def number_slots(assigned: DataFrame, key: str = "doc_id") -> DataFrame:
    """``assigned`` with ``slot``: the row's place in its shard, from 0 without gaps, in the
    order of ``key``; rows with equal keys follow one another in input order.

    A shard may hold any share of the rows, so no task numbers a whole shard. Rows are
    dealt into ranges of (shard, key), numbered within their range, and shifted by the
    sizes of the shard's earlier ranges. The range table has a row for each range and
    shard in it."""
    ranges = (
        assigned.drop("slot")
        .withColumn("slot__row", F.monotonically_increasing_id())
        .repartitionByRange(F.col("shard"), F.col(key), F.col("slot__row"))
        .sortWithinPartitions("shard", key, "slot__row")
        .withColumn("slot__row", F.monotonically_increasing_id())
        .withColumn("slot__range", F.spark_partition_id())
    )
    ranges = staged(ranges, "shard-slots")
    sizes = ranges.groupBy("shard", "slot__range").agg(F.count(F.lit(1)).alias("_n"), F.min("slot__row").alias("_first"))
    earlier = F.expr("sum(_n) over (partition by shard order by slot__range) - _n")
    offsets = sizes.select("shard", "slot__range", (earlier - F.col("_first")).alias("slot__shift"))
    return (
        ranges.join(offsets, ["shard", "slot__range"])
        .withColumn("slot", F.col("slot__row") + F.col("slot__shift"))
        .select(*assigned.drop("slot").columns, "slot")
    )
