"""Byte-level BPE encoding and decoding as a tree reduction.

The encodings of byte strings form a monoid: two neighbours join by encoding the
bytes around their boundary again, in a window that grows until the tokens
outside it cannot change. A token sequence is the encoding of its bytes exactly
when every two neighbouring tokens are the encoding of their own bytes, so it is
enough to test the pairs at both ends of the window. Long pieces of text are
halved, encoded and joined this way; decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Largest accepted rank file, as every Python worker holds one.
LARGEST_RANK_FILE = 64 << 20
#: Bytes below which halving a piece does not pay.
LEAF = 8
#: Entries of each table of known results; every Python worker keeps its own.
_REMEMBERED = 150_000
_ROWS_AT_ONCE = 1000


class BytePairs:
    """Encodes and decodes pieces by a table of token ranks, which are also the token ids."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._parts: dict[bytes, tuple[int, ...]] = {}
        self._stable: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes) -> tuple[int, ...]:
        """Tokens of ``data`` by merging the neighbours of lowest rank, leftmost first."""
        return self._merged_short(data) if len(data) <= 32 else self._merged_long(data)

    def _merged_short(self, data: bytes) -> tuple[int, ...]:
        rank, none = self.ranks.get, len(self.tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return tuple(map(self.ranks.__getitem__, parts))

    def _merged_long(self, data: bytes) -> tuple[int, ...]:
        n, ranks = len(data), self.ranks
        end, before = dict(zip(range(n), range(1, n + 1))), dict(zip(range(1, n + 1), range(n)))
        heap = [(ranks[data[i : i + 2]], i, i + 2) for i in range(n - 1) if data[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end.get(start)
            if middle is None or end.get(middle) != stop:
                continue
            end[start] = stop
            del end[middle]
            before[stop] = start
            for a, b in ((start, end.get(stop)), (before.get(start), stop)):
                if a is not None and b is not None and data[a:b] in ranks:
                    heappush(heap, (ranks[data[a:b]], a, b))
        return tuple(ranks[data[a:b]] for a, b in sorted(end.items()))

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they are neighbours."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) >= _REMEMBERED:
                self._stable.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == (left, right)
            self._stable[left, right] = known
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded neighbours together."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        i, j = 1, 1
        while True:
            window = self.merged(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))
            left_holds = i >= len(left) or self.stable(left[-i - 1], window[0])
            right_holds = j >= len(right) or self.stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i if left_holds else 2 * i, j if right_holds else 2 * j

    def reduced(self, data: bytes) -> tuple[int, ...]:
        """The encoding of ``data`` from those of its halves; a few bytes are merged at once."""
        if len(data) <= LEAF:
            known = self._parts.get(data)
            if known is None:
                if len(self._parts) >= _REMEMBERED:
                    self._parts.clear()
                known = self._parts[data] = self.merged(data)
            return known
        middle = len(data) // 2
        return self.join(self.reduced(data[:middle]), self.reduced(data[middle:]))

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of one piece; a piece that is itself a token is never split."""
        whole = self.ranks.get(piece)
        return (whole,) if whole is not None else self.reduced(piece)

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, tokens))


class _Pieces(dict):
    """Encodings of the pieces seen last."""

    def __init__(self, codec: BytePairs):
        self.codec = codec

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self.codec.encode_piece(piece.encode())
        if len(piece) <= 64:
            self[piece] = found
        return found


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> tuple[BytePairs, _Pieces]:
    codec = BytePairs(rank_lines)
    return codec, _Pieces(codec)


def rank_lines(path: str) -> bytes:
    """The rank file at ``path``, read on Spark's driver: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        lines = file.read(LARGEST_RANK_FILE + 1)
    if len(lines) > LARGEST_RANK_FILE:
        raise ValueError(f"{path} is larger than {LARGEST_RANK_FILE} bytes")
    return lines


def encode(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` (array of int) of every row.

    Texts are encoded whole, without special tokens; a missing or empty text has
    no tokens. Repeated rows and rows without an id are encoded like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _codec(shared.value)[1].__getitem__
        split = regex.compile(SPLIT_PATTERN).findall
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _ROWS_AT_ONCE)):
            found = [
                np.fromiter(chain.from_iterable(map(pieces, split(text or ""))), np.int32)
                for text in batch.column(1).to_pylist()
            ]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], [id_col, "tokens"])

    rows = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, tokens array<int>")


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """The id, ``tokens`` and ``decoded`` (binary) of rows that ``encode`` has returned."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)[0]
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _ROWS_AT_ONCE)):
            tokens, bounds = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            texts = [codec.decode(tokens[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], [id_col, "tokens", "decoded"]
            )

    return encoded.select(id_col, "tokens").mapInArrow(run, f"`{id_col}` long, tokens array<int>, decoded binary")
