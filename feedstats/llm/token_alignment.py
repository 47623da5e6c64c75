"""Which tokens of two tokenizers lie on the same bytes of a text.

One vocabulary is byte-level BPE (a tokenizers file), the other a SentencePiece model. Each
tokenizer's tokens and the bytes they cover form a sparse incidence matrix. The product of one
with the transpose of the other links every two tokens that overlap; the same product over
groups, which end where tokens of both end, links all tokens that share a group.

Texts are cut before white space into units that no token reaches across, and each distinct
unit is aligned once per worker."""

from __future__ import annotations

import base64
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.llm import byte_pairs
from feedstats.llm.sentencepiece_codec import BYTE, MARK, NORMAL, USER_DEFINED, Model
from feedstats.session import staged

# A later normaliser message of a SentencePiece model: no space before the text.
NO_PREFIX = b"\x1a\x02\x18\x00"
# Texts aligned together, and units that a worker remembers.
BATCH = 200
KNOWN_UNITS = 600_000
# Units longer than this are neither remembered nor sent to the tasks.
LONG_UNIT = 64
# The most frequent units' figures are sent to every task; the others are joined.
COMMON_UNITS = 200_000
# Separators in the text form of groups: A's and B's tokens, groups, units.
SEPARATORS = [",", "|", ";", "\n"]
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def starts_of(row: np.ndarray, height: int) -> np.ndarray:
    """Where each row starts among values whose rows are given in ascending order."""
    return np.concatenate([[0], np.cumsum(np.bincount(row, minlength=height))])


@dataclass
class Csr:
    """A sparse matrix by rows: row ``r`` has ``values`` at ``columns`` from ``starts[r]`` to
    ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, other: Csr) -> Csr:
        """The product by Gustavson's rule: a row is the sum of the other matrix's rows that its
        columns name, each times its value."""
        height = len(self.starts) - 1
        sizes = np.diff(other.starts)[self.columns]
        row = np.repeat(np.repeat(np.arange(height), np.diff(self.starts)), sizes)
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - first, sizes)
        columns, values = other.columns[at], np.repeat(self.values, sizes) * other.values[at]
        cells = row * other.width + columns
        if (cells[1:] < cells[:-1]).any():
            order = np.argsort(cells, kind="stable")
            cells, row, columns, values = cells[order], row[order], columns[order], values[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        values = np.add.reduceat(values, first) if len(first) else values
        return Csr(starts_of(row[first], height), columns[first], values, other.width)

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(owner: np.ndarray, width: int) -> Csr:
    """Row ``r`` has a one in column ``owner[r]``."""
    return Csr(np.arange(len(owner) + 1), owner, np.ones(len(owner), np.int64), width)


def covering(owner: np.ndarray, height: int) -> Csr:
    """The transpose of ``incidence`` for an ascending ``owner``."""
    return Csr(starts_of(owner, height), np.arange(len(owner)), np.ones(len(owner), np.int64), len(owner))


def before_blanks(text: str) -> list[str]:
    """``text``, which starts with a space, cut before each run of spaces and line ends. Plain
    replacements take a fraction of the time of a regular expression."""
    if "\0" in text:
        return re.findall(r"[ \n]*[^ \n]+|[ \n]+", text)
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n")
    # Inside a run there is no cut.
    return marked.replace(" \0", " ").replace("\n\0", "\n").split("\0")[1:]


def byte_alphabet() -> dict[str, int]:
    """The byte of each character that byte-level vocabularies are written in: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Aligned:
    """Aligned units: token ids of A and B with the unit of each, the links between them as
    positions in these, and per unit its ``COUNTS`` (zeros if its tokens don't spell it) and groups."""

    ids: tuple[np.ndarray, np.ndarray]
    unit: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    groups: list[str]


class Aligner:
    """Aligns texts in the two vocabularies whose files are given."""

    def __init__(self, byte_level: str, pieces: bytes):
        file, model, alphabet = json.loads(byte_level), Model.parse(pieces), byte_alphabet()
        special = {token["content"] for token in file["added_tokens"]}
        ids = {bytes(map(alphabet.__getitem__, token)): k for token, k in file["model"]["vocab"].items() if token not in special}
        merged = [file["model"]["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of their merges")
        self.a = byte_pairs.Encoder(b"\n".join(b"%s %d" % (base64.b64encode(token), k) for token, k in ids.items()))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces + NO_PREFIX)
        shown = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            shown[k] = token
        usable = {NORMAL, USER_DEFINED}
        self.bytes = shown, [
            bytes([int(p[3:-1], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() if kind in usable else b"" for p, _, kind in model.pieces]
        self.lengths = [np.array([len(token) for token in side]) for side in self.bytes]
        self.text = [f"{k}{mark}" for k in range(max(map(len, self.bytes))) for mark in SEPARATORS]
        # Byte-level tokens never hold white space after other characters.
        whole = any(re.search(f"[^{MARK}\n][{MARK}\n]", p) for p, _, kind in model.pieces if kind in usable)
        self.cut = (lambda text: [text]) if whole else before_blanks
        self.together = 1 if whole else 2000
        # Other white space before a space or line end belongs to the same token.
        self.joined = re.compile(r"[^\S \n][ \n]").search
        self.known: dict[str, int] = {}
        self.counts, self.groups = np.zeros((0, len(COUNTS)), np.int64), []

    def units(self, text: str | None) -> list[str]:
        """The units of a text, which together are a space and the text."""
        if not text:
            return []
        return [" " + text] if self.joined(text) else self.cut(" " + text)

    def encode(self, units: Sequence[str]) -> list[tuple[list[np.ndarray], list[np.ndarray]]]:
        """Token ids of both sides and how many each unit has, in parts. The units are encoded as
        one text where nothing reaches across; a unit that tokens don't spell has none."""
        text = "".join(units)
        raw = text.encode()
        ids = [np.frombuffer(self.a.encode(text), byte_pairs.ID).astype(np.int64), np.array(self.b.encode(text), np.int64)]
        if all(b"".join(map(shown.__getitem__, k.tolist())) == raw for shown, k in zip(self.bytes, ids)):
            bounds = np.cumsum([len(unit) if len(raw) == len(text) else len(unit.encode()) for unit in units])
            ends = [np.cumsum(length[k]) for length, k in zip(self.lengths, ids)]
            last = [np.searchsorted(end, bounds) for end in ends]
            if all((end[at] == bounds).all() for end, at in zip(ends, last)):
                return [(ids, [np.diff(at, prepend=-1) for at in last])]
        if len(units) == 1:
            return [([np.empty(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2)]
        half = len(units) // 2
        return self.encode(units[:half]) + self.encode(units[half:])

    def align(self, units: Sequence[str]) -> Aligned:
        """Align each unit by itself."""
        # White space at the end of a unit would join that of the next one.
        ends = [k + 1 for k, unit in enumerate(units) if unit[-1].isspace()]
        edges = sorted({len(units), *range(0, len(units), self.together), *ends})
        found = [part for a, b in pairwise(edges) for part in self.encode(units[a:b])]
        ids, sizes = ([np.concatenate([part[k][side] for part in found]) for side in (0, 1)] for k in (0, 1))
        spans = [length[k] for length, k in zip(self.lengths, ids)]
        ends = [np.cumsum(span) for span in spans]
        # Bytes are columns of A and rows of B's transpose.
        owner = [np.repeat(np.arange(len(k)), span) for k, span in zip(ids, spans)]
        links = covering(owner[0], len(ids[0])).times(incidence(owner[1], len(ids[1])))
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, end) for end in ends]
        shared = incidence(group[0], len(cuts)).times(covering(group[1], len(cuts)))
        unit = [np.repeat(np.arange(len(units)), size) for size in sizes]
        left = links.rows()
        per_unit = [unit[0], unit[1], unit[0][np.searchsorted(ends[0], cuts)], unit[0][left], unit[0][shared.rows()]]
        counts = np.stack([np.bincount(each, minlength=len(units)) for each in per_unit], axis=1)
        texts = iter(self.group_texts(ids, group, unit))
        groups = [next(texts) if size else "" for size in sizes[0].tolist()]
        return Aligned((ids[0], ids[1]), unit[0], (left, links.columns), counts, groups)

    def group_texts(self, ids: list[np.ndarray], group: list[np.ndarray], unit: list[np.ndarray]) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each unit with tokens."""
        place = np.concatenate([group[0] * 2, group[1] * 2 + 1])
        order = np.argsort(place, kind="stable")
        place, unit = place[order], np.concatenate(unit)[order]
        mark = np.where(place[:-1] == place[1:], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        mark = np.append(np.where(unit[:-1] == unit[1:], mark, 3), 3)[:len(place)]
        codes = np.concatenate(ids)[order] * len(SEPARATORS) + mark
        return "".join(map(self.text.__getitem__, codes.tolist())).split("\n")

    def align_texts(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, str]]:
        """``COUNTS`` and groups of each text; zeros and no groups for a null or empty one, or one
        that the tokens of either side don't spell."""
        cut = [self.units(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            found = self.align(new)
            self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
            self.counts, self.groups = np.concatenate([self.counts, found.counts]), self.groups + found.groups
        for units in cut:
            at = list(map(self.known.__getitem__, units))
            counts = self.counts[at]
            if not at or (counts[:, 0] == 0).any():
                yield np.zeros(len(COUNTS), np.int64), ""
            else:
                yield counts.sum(axis=0), ";".join(map(self.groups.__getitem__, at))
        if len(self.known) > KNOWN_UNITS or any(len(unit) > LONG_UNIT for unit in new):
            self.forget()

    def forget(self) -> None:
        """Keep half the units at most, those met first: frequent ones are met early."""
        kept = [unit for unit in islice(self.known, KNOWN_UNITS // 2) if len(unit) <= LONG_UNIT]
        at = [self.known[unit] for unit in kept]
        self.known = dict(zip(kept, range(len(kept))))
        self.counts, self.groups = self.counts[at], [self.groups[k] for k in at]

@lru_cache(maxsize=1)
def worker_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_level, pieces)


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """``docs`` with, for each whole text after a space: the numbers of tokens ``n_a`` (byte-level
    BPE) and ``n_b`` (SentencePiece), of groups ``n_groups``, of overlapping tokens ``n_links`` and of
    tokens in the same group ``n_group_links``, and ``groups``, each as ``a1,a2|b1`` with ids of
    both sides, joined by semicolons. Columns of these names are replaced.

    ``byte_level`` and ``pieces`` are the contents of the vocabulary files. Special tokens are
    plain text. Null and empty texts, and those that tokens of one side don't spell exactly,
    have no tokens."""
    kept = [c for c in docs.columns if c not in (*COUNTS, "groups")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_level, pieces)
        for batch in (whole.slice(start, BATCH) for whole in batches for start in range(0, len(whole), BATCH)):
            counts, groups = zip(*aligner.align_texts(batch.column(text).to_pylist()))
            found = dict(zip(COUNTS, map(pa.array, np.stack(counts, axis=1))))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, **found, "groups": pa.array(groups, pa.string())})

    added = [F.lit(0).cast("long").alias(name) for name in COUNTS]
    return docs.select(*kept).mapInArrow(run, docs.select(*kept, *added, F.lit("").alias("groups")).schema)


def _count_units(aligned: DataFrame, byte_level: str, pieces: bytes, text: str) -> DataFrame:
    """How often each unit occurs in all texts with tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = worker_aligner(byte_level, pieces), Counter()
        batch_of = lambda: pa.RecordBatch.from_pydict({"unit": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for row in batch.column(0):
                seen.update(aligner.units(row.as_py()))
                if len(seen) > KNOWN_UNITS:
                    yield batch_of()
                    seen.clear()
        yield batch_of()

    counted = aligned.where("n_a > 0").select(text).mapInArrow(run, "unit string, n long")
    return counted.groupBy("unit").agg(F.sum("n").alias("n"))


def _unit_links(units: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row for each two overlapping tokens ``a`` and ``b`` of a unit ``id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_level, pieces)
        for batch in (whole.slice(start, 2000) for whole in batches for start in range(0, len(whole), 2000)):
            found = aligner.align(batch.column("unit").to_pylist())
            left, right = found.links
            of = found.unit[left]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(of)), "n": batch.column("n").take(pa.array(of)),
                "a": pa.array(found.ids[0][left], pa.int32()), "b": pa.array(found.ids[1][right], pa.int32())})

    return units.mapInArrow(run, "id long, n long, a int, b int")


def score_links(aligned: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """The rows of ``align_documents``, without their text, with figures on their links against
    all texts of the table. A link counts as often as its two ids are linked anywhere:
    ``count_sum`` adds this up, and ``n_best`` counts the links for which no other id of A is
    linked more often with the id of B.

    Both are sums over the units of a text. Figures of the most frequent units, a fixed number,
    go to every task; rows of the others are joined, so that nothing sent grows with the corpus."""
    kept = [c for c in aligned.columns if c not in (text, "n_best", "count_sum")]
    texts = staged(aligned, "alignment-texts", compression="zstd")
    units = _count_units(texts, byte_level, pieces, text).withColumn("id", F.monotonically_increasing_id())
    units = staged(units, "alignment-units")
    links = staged(_unit_links(units, byte_level, pieces), "alignment-links")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = staged(counts, "alignment-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    sums = links.join(counts, ["a", "b"]).groupBy("id").agg(F.sum("count").alias("count_sum"), F.sum("best").alias("n_best"))
    sums = staged(units.join(sums, "id").select("unit", "n", "count_sum", "n_best"), "alignment-sums")

    common = sums.where(F.length("unit") <= LONG_UNIT).orderBy(F.desc("n"), "unit").limit(COMMON_UNITS).toArrow()
    names = common.column("unit").to_pylist()
    figures = np.stack([np.append(common.column(c).to_numpy(), 0) for c in ("count_sum", "n_best")], axis=1)
    rare = "array<struct<unit: string, m: long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, place = worker_aligner(byte_level, pieces), dict(zip(names, range(len(names))))
        for batch in (whole.slice(start, BATCH) for whole in batches for start in range(0, len(whole), BATCH)):
            found, others, times, ends = [], [], [], [0]
            for row, n_a in zip(batch.column(text), batch.column("n_a").to_pylist()):
                units = aligner.units(row.as_py()) if n_a else []
                at = np.fromiter(map(place.get, units, repeat(len(names))), np.int64, len(units))
                found.append(figures[at].sum(axis=0))
                other = Counter(map(units.__getitem__, np.flatnonzero(at == len(names)).tolist()))
                others += other.keys()
                times += other.values()
                ends.append(len(others))
            sums = dict(zip(("count_sum", "n_best"), map(pa.array, np.stack(found, axis=1))))
            left = pa.StructArray.from_arrays([pa.array(others, pa.string()), pa.array(times, pa.int64())], ["unit", "m"])
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, **sums, "alignment__rare": left})

    none = F.lit(0).cast("long")
    schema = texts.select(*kept, none.alias("count_sum"), none.alias("n_best"), F.array().cast(rare).alias("alignment__rare")).schema
    scored = texts.mapInArrow(run, schema).withColumn("alignment__row", F.monotonically_increasing_id())
    scored = staged(scored, "alignment-scored", compression="zstd")
    others = scored.select("alignment__row", F.inline("alignment__rare")).join(sums.drop("n"), "unit")
    others = others.groupBy("alignment__row").agg(*[F.sum(F.col(c) * F.col("m")).alias(f"alignment__{c}") for c in ("count_sum", "n_best")])
    total = [(F.col(c) + F.coalesce(f"alignment__{c}", none)).alias(c) for c in ("n_best", "count_sum")]
    return scored.join(others, "alignment__row", "left").select(*kept, *total)
