"""Packing tokenised documents into fixed-length training sequences.

Every task packs the pieces of its own rows as they come, into a fixed number
of open sequences. A bitset has one bit per amount of free space, so the
tightest sequence that still fits a piece is its lowest set bit from the
piece's length on. When nothing fits and no more may be open, the fullest one
closes. What is still open at the end is packed again, longest pieces first, so
a task leaves about one sequence part empty. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same, with everything between white space in one part. The control
# characters are not white space to the vocabulary's pattern.
_PART = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
_CACHED_PARTS = 400_000


class PartEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    No token crosses white space other than one leading blank, so texts are
    encoded part by part and frequent parts only once.
    """

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
        self._newline = self._encoding.encode_ordinary("\n")[0]
        self._known: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts in one call, told apart by line feeds between them."""
        words = [p for p in parts if not p.isspace()]
        ids = np.array(self._encoding.encode_ordinary("\n".join(words)), dtype="<u4")
        cuts = np.flatnonzero(ids == self._newline)
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, [*cuts, len(ids)]):
            self._known[word] = raw[4 * start:4 * end]
            start = end + 1
        for gap in parts.difference(words):
            self._known[gap] = np.array(self._encoding.encode_ordinary(gap), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts = _PART.findall(text)
        if len(self._known) > _CACHED_PARTS:
            self._known.clear()
        if unknown := set(parts).difference(self._known):
            self._learn(unknown)
        return b"".join(map(self._known.__getitem__, parts))


class OpenSequences:
    """Best fit into at most ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit, self._open = capacity, limit, 0
        self._free_bits = 0
        self._by_free: dict[int, list[list]] = defaultdict(list)

    def _take(self, free: int) -> list:
        bins = self._by_free[free]
        taken = bins.pop()
        if not bins:
            self._free_bits &= ~(1 << free)
        self._open -= 1
        return taken

    def add(self, piece: tuple, length: int) -> list | None:
        """Place a piece; returns the sequence that this closes, if any."""
        closed, fitting = None, self._free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = self._take(free)
        else:
            free, target = self._capacity, []
            if length < free and self._open == self._limit:
                closed = self._take((self._free_bits & -self._free_bits).bit_length() - 1)
        target.append(piece)
        free -= length
        if not free:
            return target
        self._by_free[free].append(target)
        self._free_bits |= 1 << free
        self._open += 1
        return closed

    def rest(self) -> list[list]:
        """The sequences still open."""
        return [one for bins in self._by_free.values() for one in bins]


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = (n_ids - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


def pack_pieces(pieces: Iterator[tuple], capacity: int, limit: int) -> Iterator[list[tuple]]:
    """Sequences of pieces, which are tuples that end in their token ids."""
    opened = OpenSequences(capacity, limit)
    for piece in pieces:
        if closed := opened.add(piece, len(piece[-1]) // 4):
            yield closed
    left = sorted((p for one in opened.rest() for p in one), key=lambda p: -len(p[-1]))
    last = OpenSequences(capacity, len(left) + 1)
    yield from filter(None, (last.add(p, len(p[-1]) // 4) for p in left))
    yield from last.rest()


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0,
                   open_sequences: int = 4096) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    A document's ids are its tokens and ``end_id``; a NULL text is empty.
    Documents longer than ``capacity`` are cut into full pieces, of which the
    first may be shorter. ``ids`` holds the piece's token ids as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.
    ``ranks_path`` is a vocabulary of lines 'base64 token, rank'; it is read
    once and sent to the tasks. Rows with equal or NULL ids are packed each.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(open(ranks_path, "rb").read())
    end = np.array([end_id], dtype="<u4").tobytes()

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    fields = pa.schema([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_id = PartEncoder(ranks.value), TaskContext.get().partitionId() << 40

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        yield doc_id, k, start, ids[4 * start:4 * (start + length)]

        rows: list[tuple] = []
        for number, sequence in enumerate(pack_pieces(pieces(), capacity, open_sequences)):
            offset = 0
            for doc_id, k, start, ids in sequence:
                rows.append((doc_id, k, start, len(ids) // 4, ids, first_id + number, offset))
                offset += len(ids) // 4
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, from_arrow_schema(fields))
