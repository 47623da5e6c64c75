"""Byte-level BPE token ids of documents, as bytes of equal width for files of fixed stride.

Ids take two bytes each, the lower one first. The vocabulary is a file of ranks as tiktoken
reads it. Every text has ids, and they decode to exactly that text."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where texts are split before pairs are merged.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
ID = np.dtype("<u2")
# Fills up sequences; no vocabulary of this width may use it.
PADDING = 0xFFFF
# Texts encoded together.
BATCH = 200


class Encoder:
    """Encodes texts by the ranks in ``data``. ``end`` is the first id that no piece has."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines())}
        self.end = max(ranks.values()) + 1
        if self.end >= PADDING:
            raise ValueError("the vocabulary has more ids than fit in two bytes")
        self.pieces = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null or empty one."""
        try:
            ids = self.pieces.encode_to_numpy(text or "")
        except ValueError:
            # Its splitter gives up on about a million white space characters in a row.
            ids = np.concatenate([self.pieces._encode_single_piece(part) for part in regex.findall(PATTERN, text)])
        return ids.astype(ID).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.pieces.decode(np.frombuffer(ids, ID).tolist())


@lru_cache(maxsize=1)
def worker_encoder(data: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(data)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the ids of each whole text in the binary column ``tokens``, in place of
    the text. ``ranks`` is the content of a file of ranks."""
    kept = [c for c in docs.columns if c not in (text, tokens)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks)
        for batch in (whole.slice(start, BATCH) for whole in batches for start in range(0, len(whole), BATCH)):
            found = [encoder.encode(row.as_py()) for row in batch.column(text)]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, tokens: pa.array(found, pa.binary())})

    return docs.mapInArrow(run, docs.select(*kept, F.lit(b"").alias(tokens)).schema)
