"""Find benchmark passages in documents, also with small edits.

A benchmark item is cut into overlapping segments, so that each of its passages lies
whole in one of them. A region of a text that holds a passage with at most e edits
shares at least ``length + 1 - q * (e + 1)`` of its character q-grams with it (the
q-gram lemma), on diagonals that lie no more than e apart. So the q-grams shared with
a segment are counted in overlapping bands of diagonals, and only for regions that
reach the bound are the passages of the segment aligned, within their band.

Items too short for this are looked for as whole sequences of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.stored import stored
from wayline.llm.word_arrays import shingle_sets

Q = 8
#: Bytes of benchmark text that are searched at once; their index takes about 70 times as much. Larger
#: benchmarks are searched in several passes over the documents, each stored before the next.
BLOCK_BYTES = 1 << 20
_SLICE = 1 << 21
_GAP = b"\n" * Q  # occurs in no normalised text
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Passages of a segment are aligned at these distances, the later ones only where the earlier leave a chance.
_STRIDES = (32, 8, 1)


def normalised(text: str | None) -> bytes:
    """UTF-8 with a-z for A-Z and one blank for every run of white space."""
    return b" ".join((text or "").encode().lower().split())


def _grams(data: bytes) -> np.ndarray:
    """The Q bytes from every position on, as integers."""
    padded = data + bytes(2 * Q)
    grams = np.empty(len(data), dtype=np.uint64)
    for k in range(Q):
        grams[k::Q] = np.frombuffer(padded, dtype="<u8", count=len(grams[k::Q]), offset=k)
    return grams


@dataclass(frozen=True)
class Segments:
    """The segments of a block of benchmark items, and the index of their q-grams."""

    items: np.ndarray  # item number by segment
    texts: list[bytes]
    sizes: np.ndarray  # length of a passage by segment
    edits: np.ndarray  # edit budget of a passage by segment
    shared: np.ndarray  # least number of q-grams shared with a passage by segment
    grams: np.ndarray  # sorted
    owner: np.ndarray  # segment of each gram
    place: np.ndarray  # its position in the segment
    may: np.ndarray  # by hash of a gram: whether the index can hold it

    @classmethod
    def of(cls, items: list[bytes], length: int, least: int, edit_percent: int) -> Segments:
        owners, texts, lengths = [], [], []
        for number, item in enumerate(items):
            if len(item) < least:
                continue
            size = min(length, len(item))
            for start in range(0, len(item) - size + 1, size):
                owners.append(number)
                texts.append(item[start : start + 2 * size - 1])
                lengths.append(size)
        passages = np.array(lengths, dtype=np.int64)
        edits = passages * edit_percent // 100
        shared = passages + 1 - Q * (edits + 1)
        if len(texts) and shared.min() < 1:
            raise ValueError("so many edits leave no shared q-gram")
        sizes = [max(0, len(t) + 1 - Q) for t in texts]
        grams = np.concatenate([np.empty(0, np.uint64)] + [_grams(t)[:n] for t, n in zip(texts, sizes)])
        order = np.argsort(grams, kind="stable")
        bits = max(16, (16 * len(grams)).bit_length())
        may = np.zeros(1 << bits, dtype=bool)
        may[(grams * _SPREAD) >> np.uint64(64 - bits)] = True
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.concatenate([np.empty(0, np.int64)] + [np.arange(n) for n in sizes])
        return cls(np.array(owners, dtype=np.int64), texts, passages, edits, shared, grams[order], owner[order], place[order], may)

    def regions(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Segments and first diagonals of the bands that reach the bound of the q-gram lemma."""
        grams = _grams(data)
        at = np.flatnonzero(self.may[(grams * _SPREAD) >> np.uint64(65 - len(self.may).bit_length())])
        # a region has its shared grams within its length: leave out hits that have too few near them
        fewest, widest = int(self.shared.min()), int(self.sizes.max() + self.edits.max())
        dense = np.flatnonzero(at[fewest - 1 :] - at[: len(at) - fewest + 1] < widest) if len(at) >= fewest else []
        cover = np.zeros(len(at) + 1, dtype=np.int64)
        np.add.at(cover, dense, 1)
        np.add.at(cover, np.asarray(dense, dtype=np.int64) + fewest, -1)
        at = at[np.cumsum(cover[:-1]) > 0]
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        hits = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum()) if len(at) else np.empty(0, np.int64)
        segment, place = self.owner[hits], self.place[hits]
        width = self.edits[segment] + 1
        band = (np.repeat(at, high - low) - place + len(data)) // width  # a segment may begin before the text
        bands, longest = 2 * len(data) + 2, max(map(len, self.texts))
        both = np.concatenate([band, band - 1])
        keys = (np.tile(segment, 2) * bands + both) * longest + np.tile(place, 2)
        keys.sort()
        found = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] // longest
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        found, counts = found[first], np.diff(np.append(first, len(found)))
        segment, band = found // bands, found % bands
        enough = counts >= self.shared[segment]
        segment, band = segment[enough], band[enough]
        return segment, band * (self.edits[segment] + 1) - len(data)

    def aligned(self, data: bytes, segment: np.ndarray, start: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Least edits between the passage from ``start`` of each segment and a part of the text within its band."""
        text = np.frombuffer(data, dtype=np.uint8)
        best = np.empty(len(segment), dtype=np.int64)
        lengths = self.sizes[segment]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            edits = int(self.edits[segment[rows[0]]])
            step = np.arange(2 * (edits + 1) + 2 * edits)
            first = (diagonal + start)[rows, None] - edits + step
            letters = np.stack([np.frombuffer(self.texts[s], np.uint8, length, a) for s, a in zip(segment[rows], start[rows])])
            cost = np.zeros(first.shape, dtype=np.int64)
            for i in range(length):
                column = first + i
                inside = (column >= 0) & (column < len(text))
                same = inside & (text[np.clip(column, 0, len(text) - 1)] == letters[:, i : i + 1])
                skipped = np.concatenate([cost[:, 1:], np.full((len(rows), 1), length)], axis=1) + 1
                cost = np.minimum(cost + ~same, skipped)
                cost = np.minimum.accumulate(cost - step, axis=1) + step
            best[rows] = cost.min(axis=1)
        return best

    def nearest(self, data: bytes, segment: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the passage of each segment with the least edits begins, and its edits; more than the budget if none keeps it."""
        last = np.array([len(self.texts[s]) for s in segment]) - self.sizes[segment]
        starts, none = np.arange(last.max() + 1), int(self.sizes.max()) + 1
        edits = np.full((len(segment), len(starts)), none)
        least = np.where(starts > last[:, None], none, 0)
        for stride in _STRIDES:
            wanted = np.minimum(edits.min(axis=1), self.edits[segment] + 1)
            row, start = np.nonzero((least < wanted[:, None]) & (starts % stride == 0))
            edits[row, start] = self.aligned(data, segment[row], start, diagonal[row])
            # the passage one byte further on has one edit more or less at most
            for a in np.unique(start):
                here = row[start == a]
                least[here] = np.maximum(least[here], edits[here, a, None] - np.abs(starts - a))
        return edits.argmin(axis=1), edits.min(axis=1)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """Text number, item number and edits of the nearest passage of every segment found."""
        if not self.texts:
            return
        overlap = 2 * max(map(len, self.texts)) + 2 * Q
        pieces, owners, size = [], [], 0
        for number, text in enumerate([*texts, None]):
            data = normalised(text)
            for start in range(0, max(1, len(data)), _SLICE):
                pieces.append(data[start : start + _SLICE + overlap])
                owners.append(number)
                size += len(pieces[-1]) + Q
                if size >= _SLICE or number == len(texts):
                    joined = _GAP.join(pieces)
                    segment, diagonal = self.regions(joined)
                    if len(segment):
                        start, edits = self.nearest(joined, segment, diagonal)
                        starts = np.cumsum([0] + [len(p) + Q for p in pieces[:-1]])
                        middle = diagonal + start + self.sizes[segment] // 2
                        piece = np.searchsorted(starts, middle, "right") - 1
                        for k in np.flatnonzero(edits <= self.edits[segment]):
                            yield owners[piece[k]], int(self.items[segment[k]]), int(edits[k])
                    pieces, owners, size = [], [], 0


@dataclass(frozen=True)
class ShortItems:
    """Items under ``least`` bytes, by their number of words."""

    wordings: dict[int, dict[int, list[tuple[int, bytes]]]]  # words, hash of the sequence, items

    @classmethod
    def of(cls, items: list[bytes], least: int) -> ShortItems:
        wordings: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
        for number, item in enumerate(items):
            if item and len(item) < least:
                words = item.count(b" ") + 1
                key = int(shingle_sets([item], words)[0][0])
                wordings.setdefault(words, {}).setdefault(key, []).append((number, item))
        return cls(wordings)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """Text number, item number and 0 for every item whose words follow each other in a text."""
        for number, text in enumerate(texts if self.wordings else []):
            data = b" " + normalised(text) + b" "
            for words, wordings in self.wordings.items():
                known = np.array(list(wordings), dtype=np.uint64)
                for key in known[np.isin(known, shingle_sets([data], words)[0])]:
                    for item, wording in wordings[int(key)]:
                        if b" " + wording + b" " in data:
                            yield number, item, 0


def _searched(block: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def search(texts: pd.Series) -> pd.Series:
        ids, *searches = block.value
        least: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for number, item, edits in chain.from_iterable(s.search(texts.tolist()) for s in searches):
            item = ids[item]
            least[number][item] = min(edits, least[number].get(item, edits))
        order = lambda x: sorted(x.items(), key=lambda i: (i[0] is not None, i[0]))
        return pd.Series([[{"item_id": i, "edits": e} for i, e in order(x)] for x in least], dtype=object)

    return search


def _pieces(benchmark: DataFrame, item_col: str, item_text_col: str, length: int) -> DataFrame:
    """The items, ones longer than a block in pieces that overlap by a passage."""
    text = F.regexp_replace(F.trim(F.col(item_text_col).cast("string")), r"\s+", " ")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), text.alias("text")).where("text IS NOT NULL")
    size = BLOCK_BYTES // 4 + length  # characters of up to four bytes
    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - length, F.lit(0)), F.lit(size - length))
    whole = items.withColumn("start", F.explode(starts))
    return whole.select("item", F.substring(F.col("text"), F.col("start") + 1, F.lit(size)).alias("text"))


def _searches(
    benchmark: DataFrame, item_col: str, item_text_col: str, length: int, least: int, edit_percent: int
) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """A search for each block of the benchmark, and whether it is the last.

    A search is a function from a text column to an array of ``item_id, edits``. Finish the
    work with one before asking for the next, so that no more than one index is held.
    """
    items = stored(_pieces(benchmark, item_col, item_text_col, length), "benchmark")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    context = SparkSession.active().sparkContext
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [normalised(r["text"]) for r in rows]
        sent = context.broadcast(
            ([r["item"] for r in rows], Segments.of(texts, length, least, edit_percent), ShortItems.of(texts, least))
        )
        yield _searched(sent), block == blocks - 1
        sent.unpersist()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 96,
    least: int = 48,
    edit_percent: int = 8,
) -> DataFrame:
    """One row per row of ``documents`` and benchmark item of which it holds a passage: the id, ``item_id`` and ``edits``.

    A passage is any ``length`` bytes of an item, or all of a shorter one, with up to
    ``edit_percent`` edits per hundred bytes; case and the kind of white space do not
    count. Items under ``least`` bytes must occur without edits, as whole words. Missing
    and empty items are nowhere, and a missing or empty text holds nothing. Rows without
    a passage do not occur in the result, and other columns are not looked at. An item of
    over a quarter of BLOCK_BYTES characters is cut and may have a row for each piece.
    """
    found = []
    for search, last in _searches(benchmark, item_col, item_text_col, length, least, edit_percent):
        leaks = documents.select(F.col(id_col), search(F.col(text_col).cast("string")).alias("leaks")).select(id_col, F.inline("leaks"))
        if last and not found:
            return leaks
        found.append(stored(leaks, "leaks"))
    return reduce(DataFrame.union, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", length: int = 96, least: int = 48, edit_percent: int = 8) -> DataFrame:
    """The rows of ``documents`` that hold no passage of the benchmark (see ``find_leaks``), with all their columns."""
    for search, last in _searches(benchmark, "item_id", "text", length, least, edit_percent):
        documents = documents.where(F.size(search(F.col(text_col).cast("string"))) == 0)
        if last:
            return documents
        documents = stored(documents, "decontaminated")
