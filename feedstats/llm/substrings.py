"""Substring deduplication: remove long passages that an earlier document has.

Repeats are deep nodes of the suffix tree over all documents: two suffixes that agree in
``window`` words meet in a node at least that deep. The tree is never built whole. Suffixes
are grouped by a prefix, and each group's part of the tree fits in memory:

1. Every window has one anchor, a short phrase in it that only its words decide. Anchors
   that occur in one document only can't be in a repeat, which rules out most of the text.
   Each document is joined with the anchors that it shares with others.
2. Stretches of text around a shared anchor are grouped by it. Their windows descend the
   group's subtree in the order of their documents, and the first document to reach a node of
   full depth keeps it.
3. An anchor that very many documents have is too short a prefix. Its windows are grouped by
   all their words instead, where the smallest document id, found by partial aggregation, is
   all that is left to know."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.operators.sizing import sized_broadcast
from feedstats.session import staged

# Words in an anchor, and the number of documents from which on an anchor is too common.
ANCHOR_WORDS = 5
COMMON_ANCHOR = 10_000
# Parts that rows with equal keys are dealt to.
KEY_PARTS = 1024
# Largest table of repeated spans, in bytes, that is sent to every executor.
BROADCAST_BYTES = 64_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def anchors(words: Sequence[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the anchor of each window: its phrase of ``ANCHOR_WORDS`` words
    with the smallest hash, the first of equal ones."""
    size = min(ANCHOR_WORDS, window)
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    phrase = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        phrase = (phrase ^ codes[k:k + len(phrase)]) * np.uint64(0x9E3779B97F4A7C15)
        phrase ^= phrase >> np.uint64(29)
    at = np.arange(count)
    for k in range(1, window - size + 1):
        at = np.where(phrase[k:k + count] < phrase[at], np.arange(k, k + count), at)
    return phrase[at].view(np.int64), at


def stretches(words: Sequence[bytes], window: int, shared: np.ndarray, common: np.ndarray) -> Iterator[tuple[int | None, int, bytes]]:
    """Anchor, first word and text of the stretches whose windows have one anchor of the sorted
    array ``shared``. Where the anchor is in ``common`` instead, each window is a stretch of its
    own, without an anchor."""
    hashes, at = anchors(words, window)
    edges = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
    found = hashes[edges[:-1]]
    wide = held(found, common)
    for k in np.flatnonzero(held(found, shared) | wide).tolist():
        begin, end = int(edges[k]), int(edges[k + 1])
        if wide[k]:
            yield from ((None, start, b" ".join(words[start:start + window])) for start in range(begin, end))
        else:
            yield int(found[k]), begin, b" ".join(words[begin:end + window - 1])


def gathered(found: Iterable[tuple[int | None, int, bytes]]) -> list[tuple[int | None, list[int], bytes]]:
    """Stretches of one document with the starts of equal ones in one list, so that a line which it
    repeats thousands of times goes to the line's group once."""
    starts: dict[tuple[int | None, bytes], list[int]] = {}
    for anchor, start, text in found:
        starts.setdefault((anchor, text), []).append(start)
    return [(anchor, places, text) for (anchor, text), places in starts.items()]


def held(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


class Subtree:
    """The nodes of full depth below one prefix, each with the first document that has it."""

    def __init__(self, window: int):
        self.window, self.first = window, {}

    def repeated(self, doc: int, text: bytes) -> list[int]:
        """Windows of ``text`` whose node an earlier document has; others are added. Texts
        must come in the order of their documents."""
        words = text.split()
        nodes = (b" ".join(words[k:k + self.window]) for k in range(len(words) - self.window + 1))
        return [k for k, node in enumerate(nodes) if self.first.setdefault(node, doc) != doc]


def whole_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Hashes of the texts that several documents have, with the smallest key of each."""
    hashed = docs.where(F.col(key).isNotNull()).groupBy(text_hash(text).alias("copy__hash"))
    found = hashed.agg(F.min(key).cast("long").alias("copy__first"), F.max(key).alias("last"))
    return sized_broadcast(staged(found.where("copy__first < last").drop("last"), "whole-copies"))


def text_hash(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def merged(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """``spans`` in order, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def shared_anchors(source: DataFrame, window: int) -> DataFrame:
    """The anchors that each document (``id``, ``part``) shares with others: those in ``common``
    with very many, those in ``shared`` with fewer."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(words_of(t.as_py()), window)[0]) for t in batch.column("text")]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(owner), "part": batch.column("part").take(owner),
                                              "anchor": pa.array(np.concatenate([np.empty(0, np.int64), *found]))})

    anchored = source.select("id", "part", "text").mapInArrow(find, "id long, part int, anchor long")
    seen = anchored.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("n"))
    seen = staged(seen.where("least < most").select("anchor", (F.col("n") > COMMON_ANCHOR).alias("wide")), "shared-anchors")
    of = lambda wide: F.collect_set(F.when(F.col("wide") == wide, F.col("anchor")))
    return anchored.join(seen, "anchor").groupBy("id", "part").agg(of(False).alias("shared"), of(True).alias("common"))


def repeated_spans(source: DataFrame, window: int) -> DataFrame:
    """Spans of words (``id``, ``hash``, ``start``, ``end``) in windows that a document with a
    smaller id has too. ``source`` has columns ``id``, ``hash`` (of the text) and ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(*(map(_sorted, batch.column(c)) for c in ("shared", "common")))
            found = [gathered(stretches(words_of(text.as_py()), window, *of)) for text, of in zip(batch.column("text"), known)]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            anchor, starts, words = zip(*(s for x in found for s in x)) if len(owner) else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(owner), "hash": batch.column("hash").take(owner),
                "anchor": pa.array(anchor, pa.int64()), "starts": pa.array(starts, pa.list_(pa.int32())), "words": pa.array(words, pa.binary())})

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, tree = None, Subtree(window)
        for batch in batches:
            rows, starts, ends = [], [], []
            for row, (group, doc, places, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "starts", "words")))):
                if group != anchor:
                    anchor, tree = group, Subtree(window)
                repeated = tree.repeated(doc, words)
                for start, end in merged((at + k, at + k + window) for at in places for k in repeated):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
            owner = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(owner), "hash": batch.column("hash").take(owner),
                                              "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})

    source = source.withColumn("part", F.pmod("hash", F.lit(KEY_PARTS)).cast("int"))
    known = source.join(shared_anchors(source, window), ["id", "part"]).select("id", "hash", "text", "shared", "common")
    pieces = staged(known.mapInArrow(extract, "id long, hash long, anchor long, starts array<int>, words binary"), "shared-stretches", compression="zstd")
    narrow = pieces.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor", "id")
    narrow = narrow.mapInArrow(descend, "id long, hash long, start int, end int")
    wide = pieces.where("anchor is null").select("id", "hash", "starts", F.unhex(F.md5("words")).alias("code"))
    firsts = wide.groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    wide = wide.join(firsts, "code").where("first < id").select("id", "hash", F.explode("starts").alias("start"))
    wide = wide.withColumn("end", F.col("start") + window)
    return narrow.unionByName(wide)


def _sorted(values: pa.ListScalar) -> np.ndarray:
    return np.sort(values.values.to_numpy())


def spans_by_document(spans: DataFrame) -> DataFrame:
    """One row for each document in ``spans``, with its spans merged; marked for broadcast only if
    all of them take at most ``BROADCAST_BYTES``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [merged(x) for x in batch.column("span__all").to_pylist()]
            yield batch.set_column(2, "span__all", pa.array(found, pa.list_(pa.list_(pa.int32()))))

    listed = spans.groupBy(F.col("id").alias("span__id"), F.col("hash").alias("span__of")).agg(F.collect_list(F.array("start", "end")).alias("span__all"))
    listed = staged(listed.mapInArrow(merge, listed.schema), "repeated-spans")
    # An array of two numbers takes 32 bytes in a row, and its place in the outer one 8.
    size = listed.agg(F.sum(64 + 40 * F.size("span__all"))).first()[0] or 0
    return F.broadcast(listed) if size <= BROADCAST_BYTES else listed


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the words of each text that are in no window of ``window`` words
    which a document with a smaller ``key`` has as well, joined by one space, and with the
    counts ``n_words`` and ``n_removed``. Columns of these names are replaced.

    Words lie between ASCII white space and are compared as they are. What counts is the
    input, not what is left of other documents. Null texts have no words and become empty.
    Rows with equal keys don't affect one another; rows without a key are left alone and
    affect none. ``key`` must be an integer column. Of whole copies only the first is
    searched for passages."""
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    hashed = docs.select(*kept, text, text_hash(text).alias("span__hash"), F.xxhash64(text).alias("span__doc"))
    hashed = hashed.join(whole_copies(docs, key, text), F.col("span__hash") == F.col("copy__hash"), "left")
    later = F.coalesce(F.col("copy__first") < F.col(key), F.lit(False))
    source = hashed.where(F.col(key).isNotNull() & ~later)
    source = source.select(F.col(key).cast("long").alias("id"), F.col("span__doc").alias("hash"), F.col(text).alias("text"))
    spans = spans_by_document(repeated_spans(source, window))
    met = (F.col(key).cast("long") == F.col("span__id")) & (F.col("span__doc") == F.col("span__of"))
    joined = hashed.join(spans, met, "left").select(*kept, text, "span__all", later.alias("span__copy"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for body, found, copy in zip(batch.column(text), batch.column("span__all"), batch.column("span__copy")):
                words = words_of(body.as_py())
                left, end = [], 0
                spans = [(0, len(words))] if copy.as_py() and len(words) >= window else found.as_py() or []
                for start, stop in spans:
                    left += words[end:start]
                    end = stop
                left += words[end:]
                texts.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, text: pa.array(texts, pa.string()),
                                              "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    counts = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}
    return joined.mapInArrow(run, docs.select(*kept, text).withColumns(counts).schema)
