"""SentencePiece encoding and decoding with the tokenizers library.

The model file's protobuf message is read here, and its normaliser and segmentation (byte
pairs or unigram scores, with byte fallback) are rebuilt as a tokenizers model. Texts are
cut into units that no piece reaches across, and each distinct unit is encoded once per worker
and verified against SentencePiece."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

MARK = "▁"
# Types of pieces, and of models, in the protobuf message.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# A later normaliser message overrides fields of an earlier one: no character map, no dummy
# prefix, and spaces kept.
KEEP_TEXT = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Texts encoded or decoded together.
BATCH = 200
# Units encoded together, units that a worker remembers, and characters of the longest of them.
UNITS = 2000
KNOWN_UNITS = 600_000
LONG_UNIT = 64


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at:at + size]
        at += size


@dataclass
class Model:
    """What a SentencePiece model file says about its pieces and text normalisation."""

    kind: int = UNIGRAM
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        model = cls()
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(fields(value)).get(3, UNIGRAM)
            elif number == 3:
                spec = dict(fields(value))
                model.charsmap = spec.get(2, b"")
                model.dummy_prefix, model.single_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        return model

    def normalizer(self) -> Callable[[str], str]:
        """The model's normalisation of a text that isn't empty, up to its space marks."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.single_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        clean = normalizers.Sequence(steps).normalize_str if steps else str
        prefix = " " if self.dummy_prefix else ""

        def normal(text: str) -> str:
            text = clean(text)
            return (prefix + text).replace(" ", MARK) if text else ""

        return normal

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for normalised text."""
        unknown = next(k for k, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        fallback = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback))
        ids = {p: k for k, (p, _, _) in enumerate(self.pieces)}
        usable = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, p[:k], p[k:]) for p, score in usable.items() for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable]
        merges.sort(key=lambda merge: (merge[0], ids[merge[1]], ids[merge[2]]))
        return Tokenizer(models.BPE(ids, [(a, b) for _, a, b in merges], unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))


def part_pattern(pieces: Sequence[str]) -> re.Pattern:
    """Units of a normalised text, each a run of space marks and the characters after it. If some
    piece holds a mark after another character, a text is one unit."""
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        return re.compile("(?s).+")
    return re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Encoder:
    """Encodes texts with the rebuilt model, each distinct unit once, and verifies it there against
    SentencePiece; the normaliser is verified on every text. ``differences`` counts what
    differed, and ``verified`` the characters compared."""

    def __init__(self, data: bytes):
        model = Model.parse(data)
        self.normalizer, self.tokenizer = model.normalizer(), model.tokenizer()
        self.own = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.own_pieces = sentencepiece.SentencePieceProcessor(model_proto=data + KEEP_TEXT)
        self.lengths = np.array([1 if kind == BYTE else len(piece.encode()) for piece, _, kind in model.pieces])
        self.cut = part_pattern([piece for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]).findall
        self.together = UNITS if self.cut("a" + MARK) == ["a", MARK] else 1
        self.differences = self.verified = 0
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def encode(self, texts: Sequence[str | None]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, none for a null or empty one, and whether SentencePiece differs."""
        normal = [self.normalizer(text or "") for text in texts]
        wrong = [found != self.own.normalize(text or "") for found, text in zip(normal, texts)]
        self.differences += sum(wrong)
        cut = [self.cut(text) for text in normal]
        new = list(set().union(*cut).difference(self.known))
        self.learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32) for units in cut]
        if self.differing:
            wrong = [known or not self.differing.isdisjoint(units) for known, units in zip(wrong, cut)]
        if len(self.known) > KNOWN_UNITS:
            # Frequent units are met early.
            self.known = dict(islice(self.known.items(), KNOWN_UNITS // 2))
        for unit in new:
            if len(unit) > LONG_UNIT:
                self.known.pop(unit, None)
        return ids, wrong

    def learn(self, units: list[str]) -> None:
        """Encode units with the rebuilt model on as many threads as the task has, joined to texts of
        many units, and compare the ids of each text."""
        parts = [units[k:k + self.together] for k in range(0, len(units), self.together)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(["".join(part) for part in parts])):
            self.keep(part, np.array(found.ids, np.int32))

    def keep(self, units: list[str], ids: np.ndarray) -> None:
        """Deal ``ids`` out to ``units``. Where they differ from SentencePiece's, or a token reaches
        across units, these are encoded again in halves, down to single ones."""
        text = "".join(units)
        own = np.array(self.own_pieces.encode(text), np.int32)
        ends = np.cumsum(self.lengths[ids])
        bounds = np.cumsum([len(unit.encode()) for unit in units])
        last = np.minimum(np.searchsorted(ends, bounds), len(ends) - 1)
        same = np.array_equal(ids, own)
        if len(units) > 1 and not (same and (ends[last] == bounds).all()):
            for half in (units[:len(units) // 2], units[len(units) // 2:]):
                self.keep(half, np.array(self.tokenizer.encode("".join(half)).ids, np.int32))
            return
        self.verified += len(text)
        if not same:
            self.differences += 1
            self.differing.add(units[0])
        raw, edges = ids.tobytes(), [0, *((last + 1) * ids.itemsize).tolist()]
        if len(units) == 1:
            edges[-1] = len(raw)
        self.known.update(zip(units, (raw[a:b] for a, b in pairwise(edges))))


@lru_cache(maxsize=1)
def worker_encoder(data: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(data)


class Decoder:
    """Texts of piece ids: space marks become spaces, byte pieces bytes, and the prefix that
    encoding adds is taken off. Bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, data: bytes):
        model = Model.parse(data)
        self.prefix = model.dummy_prefix
        self.bytes = [self.shown(piece, kind) for piece, _, kind in model.pieces]

    @staticmethod
    def shown(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:-1], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(MARK, " ").encode())

    def decode(self, ids: Sequence[int] | None) -> str:
        text = b"".join(map(self.bytes.__getitem__, () if ids is None else ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: str, text: str = "text", ids: str = "token_ids", threads: int = 1, differs: str = "differs") -> DataFrame:
    """``docs`` with the piece ids of each whole text in column ``ids`` and, in ``differs``, whether
    SentencePiece itself normalises or encodes it in another way. Columns of these names are
    replaced. ``model`` is the path of a SentencePiece model on the machine that calls
    this. Null and empty texts have no ids."""
    with open(model, "rb") as file:
        data = file.read()
    kept = [c for c in docs.columns if c not in (ids, differs)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        encoder = worker_encoder(data)
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.slice(start, BATCH)
                found, wrong = encoder.encode(batch.column(text).to_pylist())
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, ids: lists, differs: pa.array(wrong, pa.bool_())})

    return docs.mapInArrow(run, docs.select(*kept).withColumn(ids, F.array().cast("array<int>")).withColumn(differs, F.lit(False)).schema)


def decode_documents(docs: DataFrame, model: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the piece ids in column ``text``; null ids give an empty one."""
    with open(model, "rb") as file:
        data = file.read()
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(data)
        for batch in (whole.slice(start, BATCH) for whole in batches for start in range(0, len(whole), BATCH)):
            texts = [decoder.decode(None if row.as_py() is None else row.values.to_numpy(zero_copy_only=False).tolist()) for row in batch.column(ids)]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, text: pa.array(texts, pa.string())})

    return docs.mapInArrow(run, docs.select(*kept).withColumn(text, F.lit("")).schema)
