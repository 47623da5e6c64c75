"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

Fingerprints are 64 bits, voted by the hashes of a document's word shingles. They are cut
into blocks so that two fingerprints within the allowed distance agree on some of them, and
are compared only with those that do."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.llm.components import components
from feedstats.session import staged
from feedstats.operators.sizing import sized_broadcast

BITS = 64
SEED = 42
# Fingerprints compared with one another in one go. Larger groups are split into pairs of
# parts, so that neither memory nor a task's work depends on the size of a group.
GROUP_ROWS = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of ``text``: a bit is set if it is set in over half the XXH64
    hashes of its shingles. Words lie between ASCII white space, A-Z count as lower case.
    Fewer words than a shingle has form one; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, at = b" ".join(words), 0
    starts, ends = [], []
    for word in words:
        starts.append(at)
        at += len(word)
        ends.append(at)
        at += 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])]
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], ">u8")
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` without its text and with the SimHash fingerprint of it as a long."""
    kept = [c for c in docs.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(text)]
            columns = {c: batch.column(c) for c in kept}
            yield pa.RecordBatch.from_pydict({**columns, name: pa.array(prints, pa.int64())})

    schema = docs.select(*kept).withColumn(name, F.lit(0).cast("long")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def blocks_for(rows: int, distance: int) -> int:
    """Number of blocks with which few of ``rows`` unrelated fingerprints share a key. More
    blocks give longer keys, and more of them for each fingerprint."""
    blocks = distance + 1
    while blocks < distance + 5 and (blocks - distance) * BITS // blocks < log2(max(rows, 2)) - 2:
        blocks += 1
    return blocks


def block_keys(value: Column, blocks: int, distance: int) -> Column:
    """Keys of a fingerprint: its bits in each choice of ``blocks - distance`` blocks. With
    ``distance`` bits changed, at least that many blocks stay as they are."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return F.array(*[F.struct(F.lit(k).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)])


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values just as all pairs
    within ``distance`` bits would, but fewer of them: in each group that shares a key, a
    fingerprint is linked to the first that it is connected with."""
    blocks = blocks_for(prints.count(), distance)
    keys = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), blocks, distance)).alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    large = sized_broadcast(staged(sizes.where(F.col("n") > GROUP_ROWS), "simhash-large-groups"))
    parts = F.ceil(F.coalesce("n", F.lit(1)) * 2 / GROUP_ROWS).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    dealt = keys.join(large, "key", "left").select("fingerprint", "key", F.explode(pairs).alias("pair"))
    group = F.xxhash64("key.choice", "key.bits", "pair").alias("group")
    grouped = dealt.select(group, "fingerprint").repartition("group").sortWithinPartitions("group", "fingerprint")
    return grouped.mapInArrow(lambda batches: _link_groups(batches, distance), "a long, b long")


def _link_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each group; a group may go on in the next batch."""
    group, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        group = np.concatenate([group, batch.column("group").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
        yield _links(group[:whole], prints[:whole], distance)
        group, prints = group[whole:], prints[whole:]
    yield _links(group, prints, distance)


def _links(group: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    root = np.arange(len(prints))
    left = np.flatnonzero(group[:-1] == group[1:])
    lag, found, waiting = 1, [], 0
    while len(left):
        near = left[np.bitwise_count((prints[left] ^ prints[left + lag]).view(np.uint64)) <= distance]
        found.append((near, near + lag))
        waiting += len(near)
        lag += 1
        left = left[left + lag < len(group)]
        left = left[group[left] == group[left + lag]]
        if waiting > 1_000_000 or not len(left):
            _join(root, *map(np.concatenate, zip(*found)))
            found, waiting = [], 0
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_pydict({"a": pa.array(prints[moved]), "b": pa.array(prints[root[moved]])})


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets that ``root`` gives each element with the links ``a``, ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text",
                    carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``key``, the columns in ``carry``, its ``fingerprint``
    (long) and ``component_id``, the smallest key that links between fingerprints of at most ``distance`` differing bits
    lead to. Texts without words have fingerprint 0 and are linked like any other.

    Null keys take part, but name a component only if it has no other key. Equal
    fingerprints, from copies or repeated rows, are compared once."""
    prints = staged(with_fingerprints(docs.select(key, text, *carry), shingle, text), "simhash-fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    classes = staged(classes, "simhash-classes")
    found = staged(components(near_links(classes.select("fingerprint"), distance)), "simhash-components")
    linked = classes.join(found, classes["fingerprint"] == found["node"])
    names = linked.groupBy("root").agg(F.min("first").alias("name"))
    named = found.join(names, "root").select(F.col("node").alias("fingerprint"), "name")
    classes = classes.join(named, "fingerprint", "left")
    classes = classes.select("fingerprint", F.coalesce("name", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select(key, *carry, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of ``near_duplicates``: the one whose key
    names it. Rows that repeat this key stay together, so exact copies should go first. Rows
    without a key stay, as nothing tells them apart."""
    hashed = docs.withColumn("simhash__text", F.xxhash64(text))
    found = near_duplicates(hashed, shingle, distance, key, text, carry=["simhash__text"])
    dropped = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("dropped__id"), F.col("simhash__text").alias("dropped__text"))
    dropped = sized_broadcast(staged(dropped.distinct(), "simhash-dropped"))
    same = (hashed[key] == dropped["dropped__id"]) & (hashed["simhash__text"] == dropped["dropped__text"])
    return hashed.join(dropped, same, "left_anti").drop("simhash__text")
