"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.session import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``, two longs)
    can reach, as columns ``node`` and ``root``.

    Two steps alternate until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones. Links then form stars around the roots.
    The number of links never grows, and rounds grow with the logarithm of the longest
    path. Each round is written to the shared checkpoint folder."""
    links = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    links, before = _written(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("a > node").select("a", "b")
        # Here every neighbour is smaller, so the node itself joins them.
        small = _to_smallest(_distinct(large), itself=True)
        links, after = _written(_distinct(small.select("a", "b")))
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def _to_smallest(links: DataFrame, itself: bool = False) -> DataFrame:
    """For each node ``a`` the links (neighbour, smallest of the node and its neighbours). A
    node with very many neighbours is a skewed key of a join with one row for it."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    found = links.join(smallest, links["a"] == smallest["node"])
    out = found.select("node", F.col("b").alias("a"), F.col("least").alias("b"))
    if itself:
        out = out.unionByName(smallest.select("node", F.col("node").alias("a"), F.col("least").alias("b")))
    return out


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written once, and figures that change when the links do."""
    links = staged(links, "components")
    mark = F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))
    return links, tuple(links.agg(F.count(F.lit(1)), *mark).first())
