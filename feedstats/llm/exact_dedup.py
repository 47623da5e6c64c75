"""Exact deduplication: rows with the same text, of which one stays.

Rows are grouped by a 128-bit hash of the normalised text. Only texts whose hash occurs
more than once are then compared byte for byte; hashes that turn out to be shared by
different texts are grouped by the texts themselves."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.session import staged
from feedstats.operators.sizing import sized_broadcast


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "min",
                 carry: dict[str, Column] | None = None, digest: Callable[[Column], Column] = hash128) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id`` (the key that stays of its group),
    ``group_size``, ``kept``, ``text_hash`` and the columns in ``carry``.

    Texts are equal when they are identical after ``lower_ascii``; a null text is an empty
    one. The row with the smallest key stays, or with the largest if ``keep`` is "max". Of
    repeated rows with that key exactly one stays. Null keys stay only if the group has no
    other. Only hashes and the carried columns are shuffled, besides one copy per task of
    each text whose hash repeats."""
    if keep not in ("min", "max"):
        raise ValueError("keep must be 'min' or 'max'")
    carry = carry or {}
    normal = lower_ascii(F.col(text))

    def fingerprints(source: DataFrame, whole: Column) -> DataFrame:
        named = [column.alias(f"c_{name}") for name, column in carry.items()]
        rows = source.select(F.col(key).alias("id"), digest(normal).alias("hash"), whole.alias("whole"), *named)
        return staged(rows.withColumn("row", F.monotonically_increasing_id()), "exact-copies")

    rows = fingerprints(docs, F.lit(None).cast("string"))
    shared = _hashes_of_different_texts(docs, rows, normal, digest)
    if not shared.isEmpty():
        flagged = docs.withColumn("_hash", digest(normal)).join(
            sized_broadcast(shared.select(F.col("hash").alias("_hash"), F.lit(True).alias("_shared"))), "_hash", "left")
        rows = fingerprints(flagged, F.when(F.col("_shared"), normal))

    # Nulls come first in Spark's order, so only the smallest key has to look past them.
    place = F.struct(F.col("id").isNull().alias("unknown"), F.col("id"), F.col("row"))
    best = F.max(F.struct("id", "row")) if keep == "max" else F.min(place)
    groups = rows.groupBy("hash", "whole").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    groups = groups.select(F.col("hash").alias("g_hash"), F.col("whole").alias("g_whole"), "group_size", "best")
    same = F.col("hash") == F.col("g_hash")
    if not shared.isEmpty():
        same = same & F.col("whole").eqNullSafe(F.col("g_whole"))
    return rows.join(groups, same).select(
        F.col("id").alias(key),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("hash").alias("text_hash"),
        *[F.col(f"c_{name}").alias(name) for name in carry],
    )


def _hashes_of_different_texts(docs: DataFrame, rows: DataFrame, normal: Column,
                               digest: Callable[[Column], Column]) -> DataFrame:
    """Hashes that stand for more than one text. Grouping by the text compares its bytes;
    copies are combined before the shuffle."""
    repeated = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    repeated = sized_broadcast(staged(repeated, "repeated-hashes"))
    texts = docs.select(digest(normal).alias("hash"), normal.alias("normal")).join(repeated, "hash", "left_semi")
    different = texts.groupBy("hash", "normal").agg(F.lit(1).alias("one"))
    return staged(different.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-hashes")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "min") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``exact_copies``.

    Whole rows move only where a copy is dropped: the decisions about repeated texts are
    joined to the documents, and repeated rows (same key and text) are combined."""
    found = exact_copies(docs, key, text, keep)
    copies = (
        found.where("group_size > 1")
        .groupBy(F.col(key).alias("copy__id"), F.col("text_hash").alias("copy__hash"))
        .agg(F.max("kept").alias("copy__kept"), F.count(F.lit(1)).alias("copy__rows"))
    )
    copies = sized_broadcast(staged(copies, "copy-decisions"))
    hashed = docs.withColumn("copy__text", hash128(lower_ascii(F.col(text))))
    same = hashed[key].eqNullSafe(copies["copy__id"]) & (hashed["copy__text"] == copies["copy__hash"])
    joined = hashed.join(copies, same, "left")
    alone = joined.where("copy__rows is null or (copy__kept and copy__rows = 1)")
    repeated = joined.where("copy__kept and copy__rows > 1").dropDuplicates(["copy__id", "copy__hash"])
    return alone.select(*docs.columns).unionByName(repeated.select(*docs.columns))
