"""Token sequences written in training order.

All documents together form one stream of tokens, cut into sequences of equal length. A keyed
permutation gives every sequence its global slot, so that training reads the files from front
to back and still sees the documents shuffled. Every shard file holds the same number of
slots and every slot takes the same number of bytes: slot s is found by arithmetic, and a run
that stopped goes on at any slot."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Byte-level token ids: those of a text are its UTF-8 bytes. These two never occur in one.
END_OF_TEXT, PADDING = 0xFF, 0xFE
ROUNDS = 6
# Pieces of sequences are compressed one by one on their way to their shards: ids of two bytes
# hardly shrink by the codecs that shuffles use.
LEVEL = 3


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of the sequences ``index`` under a keyed permutation of 0 to ``size`` - 1.

    A Feistel network permutes the numbers of an even count of bits that ``size`` fits.
    Results beyond ``size`` are permuted again until they fall below it."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    slot = np.array(index, np.uint64)
    walking = np.arange(len(slot))
    while len(walking):
        left, right = slot[walking] >> np.uint64(half), slot[walking] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ mixed >> np.uint64(40) & mask
        slot[walking] = left << np.uint64(half) | right
        walking = walking[slot[walking] >= size]
    return slot.astype(np.int64)


def pieces(at: int, data: bytes, size: int, slots: int, key: int) -> pa.RecordBatch:
    """``data``, which starts at byte ``at`` of the stream, cut where sequences of ``size`` bytes
    end. Each piece is compressed and has its slot, its place in the stream and its length."""
    edges = [at, *range((at // size + 1) * size, at + len(data), size), at + len(data)] if data else [at]
    begins, codec = np.array(edges[:-1], np.int64), pa.Codec("zstd", compression_level=LEVEL)
    values = [codec.compress(data[a - at:b - at], asbytes=True) for a, b in zip(edges, edges[1:])]
    return pa.RecordBatch.from_pydict({
        "slot": pa.array(permuted(begins // size, slots, key)), "at": pa.array(begins),
        "bytes": pa.array(np.diff(edges).astype(np.int64)), "value": pa.array(values, pa.binary())})


def write_in_training_order(docs: DataFrame, path: str, length: int = 2048, shard_slots: int = 16384, key: int = 0,
                            tokens: str = "tokens", end: bytes = bytes([END_OF_TEXT]), padding: bytes = bytes([PADDING])) -> int:
    """Write the ``tokens`` of all ``docs`` under ``path`` and return the number of slots.

    ``tokens`` is a binary column of ids with as many bytes each as ``end``, the id after
    each document; null counts as empty. ``padding`` fills the last sequence. File
    ``part-k`` holds the slots from k * ``shard_slots``, each as ``length`` ids and a line
    feed. No tokens, no files.

    ``docs`` should be read from files: they are read twice, first to count the tokens of
    each partition. If partitions then differ, because the cluster changed in between, the
    job stops before it writes a wrong order."""
    width = len(end)
    size = length * width
    counts = docs.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(F.coalesce(F.octet_length(tokens), F.lit(0)) + width).alias("bytes"))
    totals = {row["part"]: row["bytes"] for row in counts.collect()}
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part] = total
        total += totals[part]
    slots = -(-total // size)
    if not slots:
        return 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of the partition's stream: whole sequences, and what it shares with others."""
        part = TaskContext.get().partitionId()
        at, rest = starts.get(part, 0), b""
        for batch in batches:
            rest += b"".join((row.as_py() or b"") + end for row in batch.column(0))
            whole = (at + len(rest)) // size * size - at
            if whole > 0:
                yield pieces(at, rest[:whole], size, slots, key)
                at, rest = at + whole, rest[whole:]
        if at + len(rest) != starts.get(part, 0) + totals.get(part, 0):
            raise RuntimeError("the partitions of the documents changed between two reads; run the job again")
        if at + len(rest) == total:
            rest += padding * ((slots * size - total) // width)
        yield pieces(at, rest, size, slots, key)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences of which partitions hold parts, in one piece each."""
        parts, codec = [], pa.Codec("zstd")
        for batch in batches:
            values = []
            for value, n_bytes in zip(batch.column("value"), batch.column("bytes").to_pylist()):
                parts.append(codec.decompress(value.as_py(), n_bytes, asbytes=True))
                if sum(map(len, parts)) == size:
                    values.append(b"".join(parts))
                    parts.clear()
            yield pa.RecordBatch.from_pydict({"value": pa.array(values, pa.binary())})

    shards = -(-slots // shard_slots)
    dealt = docs.select(F.col(tokens)).mapInArrow(cut, "slot long, at long, bytes long, value binary")
    dealt = dealt.repartitionById(shards, F.floor(F.col("slot") / shard_slots).cast("int")).sortWithinPartitions("slot", "at")
    # The text writer writes bytes as they are, and a file appears only when it is complete.
    dealt.mapInArrow(joined, "value binary").select(F.col("value").cast("string")).write.text(path)
    return slots


def read_in_training_order(spark: SparkSession, path: str, length: int = 2048, shard_slots: int = 16384, first: int = 0, width: int = 1) -> DataFrame:
    """The sequences from slot ``first`` on, as ``slot``, ``shard`` and ``tokens``. Earlier
    shards are not read."""
    stride = length * width + 1
    files = spark.read.format("binaryFile").load(posixpath.join(path, "part-*"))
    shard = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    files = files.where(shard >= first // shard_slots).select(shard.alias("shard"), "content", F.floor(F.col("length") / stride).cast("int").alias("slots"))
    begin = F.greatest(F.lit(first) - F.col("shard").cast("long") * shard_slots, F.lit(0)).cast("int")
    # Cut by Spark itself: a copy of a whole shard for Python would take several times its size.
    rows = files.where(begin < F.col("slots")).select("shard", "content", F.explode(F.sequence(begin, F.col("slots") - 1)).alias("k"))
    return rows.select(
        (F.col("shard").cast("long") * shard_slots + F.col("k")).alias("slot"), "shard",
        F.substring("content", F.col("k") * stride + 1, F.lit(stride - 1)).alias("tokens"))
