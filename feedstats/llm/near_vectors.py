"""Near-duplicate embeddings: all pairs of vectors within an angle, found exactly.

Pivots drawn from the vectors divide them into cells: each vector lives in the cell of its
nearest pivot. The triangle inequality says which other cells can hold a vector near it, and
it visits these. Each cell is then joined by itself.

Vectors so close to their pivot that any two of them must be near are the core of its cell.
They are counted without comparing them, so that a large group of near copies costs little
more than any other vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.llm.components import components
from feedstats.llm.simhash import _join as join_sets
from feedstats.session import staged

# Bytes of the vectors that live in one block of a cell, and fewest blocks to deal work out.
BLOCK_BYTES = 16 << 20
LEAST_PIVOTS = 16
MOST_PIVOTS = 2048
# Vectors from which pivots are chosen. They only decide how well the work is divided.
SAMPLE = 4096
# Cosines compared at once.
COSINES = 1 << 21
# Rounding of an angle, in either direction.
SLACK = 1e-6


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


@dataclass
class Cells:
    """Pivots (unit vectors) and the largest angle of near vectors. Each cell has two parts, its
    outer one and its core. Once they are counted, ``sizes``, ``firsts`` and ``blocks`` give each
    part's number of vectors, its first row and the number of blocks it is divided into."""

    pivots: np.ndarray
    reach: float
    sizes: np.ndarray | None = None
    firsts: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.apart = np.sqrt(np.maximum(2 - 2 * self.pivots @ self.pivots.T, 0))

    def part_of_blocks(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.blocks)), self.blocks)

    def home(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Angles to all pivots, and the part a vector lives in: twice its cell, plus one if
        it is in the core."""
        angles = angle(vectors @ self.pivots.T)
        nearest = angles.argmin(axis=1)
        core = angles[np.arange(len(vectors)), nearest] <= self.reach / 2 - SLACK
        return angles, nearest * 2 + core

    def visits(self, angles: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Which parts (columns) can hold a vector near each one. A vector of another cell is
        nearer to that cell's pivot than to one's own, so this pivot is at most twice the reach
        further away, and the plane between the pivots is within reach; a core reaches only so
        far from its pivot. Cores don't visit their own core."""
        nearest = angles[np.arange(len(home)), home // 2]
        plane = np.cos(nearest)[:, None] - np.cos(angles) <= 2 * np.sin(self.reach / 2) * self.apart[home // 2] + SLACK
        outer = (angles <= nearest[:, None] + 2 * self.reach + SLACK) & plane
        core = angles <= 1.5 * self.reach + SLACK
        found = np.stack([outer, core], axis=2).reshape(len(home), -1)
        found[np.arange(len(home)), home] = home % 2 == 0
        return found


def choose_pivots(sample: np.ndarray, number: int, reach: float) -> np.ndarray:
    """Up to ``number`` of the sampled unit vectors, first those with the most others in what
    would be their core, none near one chosen before."""
    crowd = np.concatenate([(part @ sample.T >= np.cos(reach / 2)).sum(axis=1) for part in np.array_split(sample, len(sample) // 1024 + 1)])
    free, chosen = np.ones(len(sample), bool), []
    for k in np.argsort(-crowd, kind="stable"):
        if free[k]:
            chosen.append(k)
            free &= sample @ sample[k] < np.cos(reach)
            if len(chosen) == number:
                break
    return sample[chosen]


def _matrix(column: pa.Array, dtype: np.dtype, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, size)


def _packed(vectors: DataFrame, vector: str, dtype: np.dtype, size: int) -> DataFrame:
    """The vectors as bytes, null if they have no direction. Shorter ones end in zeros."""
    kept = [c for c in vectors.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column(vector):
                values = None if row.as_py() is None else row.values
                numbers = None if values is None or values.null_count else values.to_numpy(zero_copy_only=False).astype(dtype)
                good = numbers is not None and np.isfinite(numbers).all() and numbers.any()
                out.append(np.pad(numbers, (0, size - len(numbers))).tobytes() if good else None)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, "vector": pa.array(out, pa.binary())})

    return vectors.mapInArrow(run, vectors.select(*kept, F.lit(None).cast("binary").alias("vector")).schema)


def _dealt(packed: DataFrame, cells: Cells, dtype: np.dtype, size: int) -> DataFrame:
    """A row for each block in which a vector lives (``lives``) or which it visits. Of two blocks
    whose vectors may be near, one visits the other."""
    first = np.cumsum(cells.blocks) - cells.blocks
    part_of = cells.part_of_blocks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, len(whole), 1000)):
            ids = batch.column("row").to_numpy()
            angles, home = cells.home(unit_vectors(_matrix(batch.column("vector"), dtype, size)))
            own = first[home] + ids % cells.blocks[home]
            seen = cells.visits(angles, home)[:, part_of]
            other = np.arange(len(part_of))
            # Every two blocks meet once: the one with the smaller number visits if their sum is even.
            seen &= (own[:, None] < other) == ((own[:, None] + other) % 2 == 0)
            seen[np.arange(len(ids)), own] = True
            row, block = np.nonzero(seen)
            lives = own[row] == block
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(block, pa.int32()), "visits": pa.array(~lives),
                "row": pa.array(ids[row]), "vector": batch.column("vector").take(pa.array(row))})

    return packed.select("row", "vector").mapInArrow(run, "block int, visits boolean, row long, vector binary")


class Block:
    """The vectors that live in a block: how many others each is near to, and which are connected."""

    def __init__(self, cells: Cells, part: int, similarity: float, ids: np.ndarray, vectors: np.ndarray):
        self.similarity, self.ids, self.exact = similarity, ids, unit_vectors(vectors)
        self.rough = self.exact.astype(np.float32)
        # Bound of the rounding of a cosine in single precision.
        self.doubt = (vectors.shape[1] + 8) * 2.0 ** -23
        self.near, self.root, self.hub = np.zeros(len(ids), np.int64), np.arange(len(ids)), None
        if part % 2:
            # Any two vectors of a core are near.
            self.near += cells.sizes[part] - 1
            self.hub = cells.firsts[part]
        else:
            self.compare(ids, self.exact, itself=True)

    def compare(self, ids: np.ndarray, exact: np.ndarray, itself: bool = False) -> pa.RecordBatch:
        """Compare vectors with those that live here, and return what is new about the former."""
        out = []
        step = max(COSINES // len(self.ids), 1)
        for start in range(0, len(ids), step):
            part = exact[start:start + step]
            cosines = part.astype(np.float32) @ self.rough.T
            row, at = np.nonzero(cosines >= self.similarity - self.doubt)
            unsure = np.flatnonzero(cosines[row, at] < self.similarity + self.doubt)
            good = np.ones(len(row), bool)
            for some in np.array_split(unsure, len(unsure) // 50_000 + 1):
                good[some] = np.einsum("ij,ij->i", part[row[some]], self.exact[at[some]]) >= self.similarity
            if itself:
                good &= row + start != at
            row, at = row[good], at[good]
            visitors, first, found = np.unique(row, return_index=True, return_counts=True)
            if itself:
                self.near[visitors + start] += found
                join_sets(self.root, row + start, at)
            else:
                self.near += np.bincount(at, minlength=len(self.ids))
                join_sets(self.root, at, np.repeat(at[first], found))
                out.append((ids[start + visitors], found, self.ids[at[first]]))
        ids, found, links = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return _figures(ids, found, links)

    def leave(self) -> pa.RecordBatch:
        """Figures of the vectors that live here."""
        return _figures(self.ids, self.near, self.ids[self.root] if self.hub is None else np.full(len(self.ids), self.hub))


def _figures(rows: Sequence[int], near: Sequence[int], links: Sequence[int]) -> pa.RecordBatch:
    """For some rows, a number of near ones and one row that each is connected with."""
    return pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int64()), "near": pa.array(near, pa.int64()), "link": pa.array(links, pa.int64())})


def _join_blocks(dealt: DataFrame, cells: Cells, similarity: float, dtype: np.dtype, size: int) -> DataFrame:
    """Join each block by itself. The vectors that live there come first; both they and the
    visitors may go on over several batches."""
    part_of = cells.part_of_blocks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, living = -1, None, []

        def settled() -> Block | None:
            if block is None and living:
                ids, vectors = map(np.concatenate, zip(*living))
                return Block(cells, part_of[number], similarity, ids, vectors)
            return block

        for batch in batches:
            numbers, visits = batch.column("block").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(numbers * 2 + visits, prepend=-1, append=-1))
            for start, end in pairwise(edges.tolist()):
                if numbers[start] != number:
                    if block := settled():
                        yield block.leave()
                    number, block, living = numbers[start], None, []
                ids = batch.column("row").to_numpy()[start:end]
                vectors = _matrix(batch.column("vector").slice(start, end - start), dtype, size)
                if not visits[start]:
                    living.append((ids, vectors))
                elif block := settled():
                    yield block.compare(ids, unit_vectors(vectors))
        if block := settled():
            yield block.leave()

    grouped = dealt.repartition(len(part_of), "block").sortWithinPartitions("block", "visits")
    return grouped.mapInArrow(run, "row long, near long, link long")


def _count_parts(packed: DataFrame, cells: Cells, dtype: np.dtype, size: int) -> list:
    """Number of vectors and first row of each part of a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = cells.home(unit_vectors(_matrix(batch.column("vector"), dtype, size)))[1] if len(batch) else []
            yield pa.RecordBatch.from_pydict({"part": pa.array(home, pa.int32()), "row": batch.column("row")})

    homes = packed.select("row", "vector").mapInArrow(run, "part int, row long")
    return homes.groupBy("part").agg(F.count("row").alias("size"), F.min("row").alias("first")).collect()


def _near_rows(packed: DataFrame, similarity: float, dtype: np.dtype, size: int) -> DataFrame:
    """Rows with a number of near ones, to be added up, and one row that each is connected with."""
    sample = packed.select("vector").orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow().column("vector")
    if not len(sample):
        return packed.sparkSession.createDataFrame([], "row long, near long, link long")
    block_rows = max(BLOCK_BYTES // (size * dtype.itemsize), 1)
    number = min(max(packed.count() // block_rows, LEAST_PIVOTS), MOST_PIVOTS)
    reach = float(angle(similarity))
    cells = Cells(choose_pivots(unit_vectors(_matrix(sample, dtype, size)), number, reach), reach)
    cells.sizes, cells.firsts = np.zeros((2, 2 * len(cells.pivots)), np.int64)
    for part in _count_parts(packed, cells, dtype, size):
        cells.sizes[part["part"]], cells.firsts[part["part"]] = part["size"], part["first"]
    cells.blocks = np.ceil(cells.sizes / block_rows).astype(np.int64)
    return _join_blocks(_dealt(packed, cells, dtype, size), cells, similarity, dtype, size)


def near_vectors(rows: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``rows``: ``key``, ``n_links``, the number of other rows whose vector has
    at least the cosine ``similarity`` with its own, and ``component_id``, the smallest key that
    such links lead to.

    Vectors that are null, all zero or hold a null or non-finite number are near to none. Shorter
    vectors count as if they ended in zeros. Rows that repeat a vector or key are rows of their
    own; null keys take part, but name a component only if it has no other key."""
    if not 0.5 < similarity < 1:
        raise ValueError("the similarity must lie between 0.5 and 1")
    dtype = np.dtype(np.float32 if rows.schema[vector].dataType.elementType == T.FloatType() else np.float64)
    size = max(rows.agg(F.max(F.size(vector))).first()[0] or 0, 1)
    numbered = rows.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(vector).alias("numbers"))
    packed = staged(_packed(numbered, "numbers", dtype, size), "vectors")
    found = staged(_near_rows(packed.where("vector is not null"), similarity, dtype, size), "vectors-near")
    linked = staged(components(found.select(F.col("row").alias("a"), F.col("link").alias("b"))), "vectors-components")
    counts = found.groupBy("row").agg(F.sum("near").alias("n_links"))
    named = packed.drop("vector").join(counts, "row", "left").join(linked.withColumnRenamed("node", "row"), "row", "left")
    names = named.where("root is not null").groupBy("root").agg(F.min("key").alias("name"))
    n_links, component = F.coalesce("n_links", F.lit(0)), F.coalesce("name", "key")
    return named.join(names, "root", "left").select(F.col("key").alias(key), n_links.alias("n_links"), component.alias("component_id"))
