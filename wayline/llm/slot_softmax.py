"""A softmax over the slots of a word class, given the two words before.

The words of each class are dealt into slots by their hashes. How likely a slot is
depends on the previous word (n-gram feature) and on the word before that (skip
feature), both hashed into buckets. Spark sums the counts of all training texts by
class, buckets and slot, so that every training step reads counts and not texts.

All counts of one class and previous word lie in one row. Its weights are fitted where
the row lies; the weights of skip features, which all rows share, move by gradients
summed over all tasks. The number of weights is fixed, so scoring tasks can hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.stored import stored
from wayline.llm.word_arrays import mix

SLOTS = 32
#: Hash buckets of the previous word. With 32 classes the weights take 25 MB.
LAST = 4096
#: Hash buckets of the word before it.
SKIP = 16
#: Pulls weights without evidence to zero, like this many counted words.
PRIOR = 4.0
_START_HASH = np.uint64(0x2545F4914F6CDD1D)
_HELD = 1 << 22


def neighbours(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word before each token and of the one before that, within its text."""
    found = []
    for back, buckets in ((1, LAST), (2, SKIP)):
        before = np.roll(hashes, back)
        for place in range(back):
            starts = offsets[:-1] + place
            before[starts[starts < offsets[1:]]] = _START_HASH
        found.append((mix(before + np.uint64(back)) >> np.uint64(30)).astype(np.int64) % buckets)
    return found[0], found[1]


def count_slots(tokens: Iterable[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Sum tokens, given by class, slot and buckets, to ``row`` (class, last), ``place`` (skip, slot) and ``n``."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        parts = [pa.array(keys // (SKIP * SLOTS)), pa.array(keys % (SKIP * SLOTS)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(parts, ["row", "place", "n"])

    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for classes, slots, last, skip in tokens:
        new = np.sort(((classes * LAST + last) * SKIP + skip) * SLOTS + slots)
        keys, counts = np.concatenate([keys, new]), np.concatenate([counts, np.ones(len(new), np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > _HELD:
            yield rows(keys, counts)
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield rows(keys, counts)


def _step(seen: np.ndarray, expected: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Move along the gradient, scaled by its curvature and by one at most."""
    return np.clip((seen - expected - PRIOR * weights) / (PRIOR + expected), -1, 1)


def _fit(shares: np.ndarray, skips: np.ndarray, inner: int) -> Callable:
    """Fit the weights of each row to its counts; return them, with what skip features saw and expected."""
    fixed = np.exp(shares[:, None] + skips)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(fixed), SKIP * SLOTS))
        for batch in batches:
            if not batch.num_rows:
                continue
            row, cells = batch.column(0).to_numpy(), batch.column(1)
            at, flat = np.repeat(np.arange(len(row)), np.diff(cells.offsets.to_numpy())), cells.flatten()
            place, n = flat.field("place").to_numpy(), flat.field("n").to_numpy()
            seen = np.bincount(at * SLOTS + place % SLOTS, n, len(row) * SLOTS).reshape(-1, SLOTS)
            totals = np.bincount(at * SKIP + place // SLOTS, n, len(row) * SKIP).reshape(-1, SKIP)
            classes = row // LAST
            sums[0] += np.bincount(classes[at] * SKIP * SLOTS + place, n, sums[0].size).reshape(sums[0].shape)
            values = np.empty((len(row), SLOTS + SKIP))
            for c in np.unique(classes):
                own = classes == c
                weights = np.zeros((own.sum(), SLOTS))
                for _ in range(inner):
                    odds = np.exp(weights)
                    weights += _step(seen[own], odds * (totals[own] / (odds @ fixed[c].T) @ fixed[c]), weights)
                odds = np.exp(weights)
                norms = odds @ fixed[c].T
                sums[1, c] += (fixed[c] * ((totals[own] / norms).T @ odds)).ravel()
                values[own] = np.concatenate([weights, np.log(norms)], axis=1)
            yield _result(row.astype(np.int64).tobytes(), values.astype(np.float32).tobytes(), None)
        yield _result(None, None, sums.tobytes())

    return run


def _result(*values: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], ["row", "weights", "sums"])


@dataclass(frozen=True)
class SlotSoftmax:
    """Weights by class and bucket, in natural logarithms."""

    last: np.ndarray  # (class and previous word) by slot; then what to subtract, by skip bucket
    skips: np.ndarray  # class, skip bucket, slot; the share of the slot in its class included

    def log_probabilities(self, classes: np.ndarray, slots: np.ndarray, last: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Log10 probability of each slot within its class."""
        row = classes * LAST + last
        return (self.skips[classes, skip, slots] + self.last[row, slots] - self.last[row, SLOTS + skip]) / np.log(10)


def learn_slots(counts: DataFrame, totals: np.ndarray, updates: int = 4, inner: int = 10) -> SlotSoftmax:
    """Train on ``row, place, n`` of all texts; ``totals`` holds the count of every class and slot."""
    cells = counts.repartition("row").groupBy("row", "place").agg(F.sum("n").alias("n"))
    cells = stored(cells.groupBy("row").agg(F.collect_list(F.struct("place", "n")).alias("cells")), "slot-counts")
    shares = np.log(totals / totals.sum(axis=1, keepdims=True))
    skips = np.zeros((len(totals), SKIP, SLOTS))
    for _ in range(updates):
        fitted = cells.mapInArrow(_fit(shares, skips, inner), "row binary, weights binary, sums binary")
        parts = fitted.where("sums IS NOT NULL").select("sums").collect()
        seen, expected = sum((np.frombuffer(p["sums"]) for p in parts), np.zeros(2 * skips.size)).reshape(2, *skips.shape)
        skips = skips + _step(seen, expected, skips)

    fixed = shares[:, None] + skips
    last = np.zeros((len(totals), LAST, SLOTS + SKIP), np.float32)
    last[..., SLOTS:] = np.log(np.exp(fixed).sum(axis=2))[:, None]
    last = last.reshape(-1, SLOTS + SKIP)
    fitted = cells.mapInArrow(_fit(shares, skips, inner), "row binary, weights binary, sums binary")
    for part in fitted.where("row IS NOT NULL").select("row", "weights").collect():
        last[np.frombuffer(part["row"], np.int64)] = np.frombuffer(part["weights"], np.float32).reshape(-1, SLOTS + SKIP)
    return SlotSoftmax(last, fixed.astype(np.float32))
