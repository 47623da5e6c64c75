"""Benchmark decontamination: find and remove benchmark phrases in training documents.

Each task cuts its documents into shards of bounded size and builds an FM-index of every
shard, in which all phrases of the benchmark are searched at once. No document is shuffled.

Words are runs of letters, digits and non-ASCII characters, compared with A-Z in lower
case. A phrase is any ``window`` consecutive words of an item, or the whole item if it has
fewer. Null and empty texts have no words."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedstats.llm.fm_index import MAX_WORDS, FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Every byte that is in no word becomes a space; letters become lower-case.
LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Characters of the benchmark that one pass searches. A pass sends them to every task, so a
# larger benchmark takes several passes.
PASS_CHARS = 10_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Phrases:
    """The distinct phrases of some benchmark items as rows of word numbers, by length."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            for start in range(max(len(numbers) - window, 0) + 1 if numbers else 0):
                owner = owners.setdefault(tuple(numbers[start:start + window]), set())
                if item is not None:
                    owner.add(str(item))
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(rows), [sorted(owners[p]) for p in rows]) for rows in by_length.values()]


Spans = list[tuple[int, int]]


def merged(spans: Iterable[tuple[int, int]]) -> Spans:
    """``spans`` in order, those that touch or overlap joined."""
    out: Spans = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_shard(parts: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[Spans, set[str]]]:
    """For each part of the shard, given as word numbers, the merged spans of words that
    phrases cover, and the items found."""
    numbers = np.concatenate([x for part in parts for x in (part, [0])]).astype(np.int64)
    lengths = np.array([len(part) + 1 for part in parts])
    starts = np.cumsum(lengths) - lengths
    # One break stands for each run of words that no item has.
    position = np.flatnonzero((numbers > 0) | np.concatenate([[True], numbers[:-1] > 0]))
    index = FMIndex(numbers[position])
    opened = np.zeros(len(numbers) + 1, np.int64)
    items: list[set[str]] = [set() for _ in parts]
    for rows, owners in phrases.groups:
        first, end = index.search(rows)
        times = end - first
        phrase = np.repeat(np.arange(len(rows)), times)
        row = np.arange(len(phrase)) + np.repeat(first - np.cumsum(times) + times, times)
        at = position[index.locate(row)]
        opened += np.bincount(at, minlength=len(opened)) - np.bincount(at + rows.shape[1], minlength=len(opened))
        part = np.searchsorted(starts, at, "right") - 1
        for k in np.unique(part * len(rows) + phrase).tolist():
            items[k // len(rows)].update(owners[k % len(rows)])
    covered = np.cumsum(opened) > 0
    for start, length, found in zip(starts, lengths, items):
        edges = np.flatnonzero(np.diff(covered[start:start + length], prepend=False))
        yield [tuple(span) for span in edges.reshape(-1, 2).tolist()], found


def search(texts: Iterable[str | None], phrases: Phrases, window: int) -> list[tuple[int, Spans, set[str]]]:
    """Number of words, merged spans and items of each text, searched in shards of at most
    ``MAX_WORDS`` words. Longer texts are cut into parts that share what a phrase may span."""
    results: list[tuple[int, Spans, set[str]]] = []
    shard: list[tuple[int, int, np.ndarray]] = []
    room = MAX_WORDS

    def finish() -> None:
        for (doc, offset, _), (spans, items) in zip(shard, search_shard([part for _, _, part in shard], phrases)):
            results[doc][1].extend((offset + start, offset + end) for start, end in spans)
            results[doc][2].update(items)
        shard.clear()

    for doc, text in enumerate(texts):
        words = words_of(text)
        results.append((len(words), [], set()))
        numbers = np.fromiter(map(phrases.words.get, words, repeat(0)), np.int64, len(words))
        for offset in range(0, len(numbers), MAX_WORDS // 2):
            part = numbers[offset:offset + MAX_WORDS // 2 + window - 1]
            if len(part) >= room:
                finish()
                room = MAX_WORDS
            shard.append((doc, offset, part))
            room -= len(part) + 1
    if shard:
        finish()
    return [(n, merged(spans), items) for n, spans, items in results]


def without(text: str, spans: Spans) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    words = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    kept, end = [], 0
    for first, stop in spans:
        kept.append(text[end:words[first][0]])
        end = words[stop - 1][1]
    return "".join([*kept, text[end:]])


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", remove: bool = False) -> DataFrame:
    """``docs`` with ``found``: the number of words, the merged [start, end) spans of words
    that benchmark phrases cover, and the sorted ids of the items with a phrase in the text.

    With ``remove`` the text comes back without these spans, otherwise it is left out. A
    column ``found`` is replaced. Items without an id are searched, but not named; repeated
    items and rows change nothing. Without items nothing is found."""
    spark = docs.sparkSession
    docs = docs.drop("found")
    known = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    fields = [f for f in docs.schema.fields if f.name != text]
    for number in range(passes):
        part = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number) if passes > 1 else known
        sent = spark.sparkContext.broadcast([tuple(row) for row in part.collect()])
        last = number == passes - 1
        shown = [*fields, docs.schema[text]] if remove or not last else fields
        schema = T.StructType([*shown, T.StructField("found", FOUND)])
        docs = docs.mapInArrow(_pass(sent, window, text, [f.name for f in shown], remove and last), schema)
    return docs


def _pass(sent: Broadcast, window: int, text: str, shown: list[str], remove: bool):
    """A pass over record batches, which adds to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(sent.value, window)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            results = search(texts, phrases, window)
            if "found" in batch.schema.names:
                earlier = batch.column("found").to_pylist()
                results = [(n, merged([*spans, *map(tuple, old["spans"])]), items | set(old["items"]))
                           for (n, spans, items), old in zip(results, earlier)]
            columns = {name: batch.column(name) for name in shown}
            if remove:
                columns[text] = pa.array([without(t, spans) if spans else t for t, (_, spans, _) in zip(texts, results)], pa.string())
            found = [{"n_words": n, "spans": spans, "items": sorted(items)} for n, spans, items in results]
            columns["found"] = pa.array(found, to_arrow_type(FOUND))
            yield pa.RecordBatch.from_pydict(columns)

    return run
