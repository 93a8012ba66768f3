"""A maximum-entropy language model over hashed features, trained and applied by Spark jobs.

The probability of a token is that of its class given the context, times that of
the token within its class. Classes come from a hash of a word's ending. A softmax
over features of the context (the previous word, hashed; its class with the class
before it; the class before it alone, a skip feature) gives the class. A second
softmax (``slot_softmax``) splits the words of a class into slots by the previous
word and the one before it. Counts over all training documents give the token within
its slot, each slot keeping a share for words never seen. The text ends with a token
of its own.

Word counts grow with the corpus and never leave Spark's tables. Only the counts
of a fixed number of frequent words go to every task; all other words of a text
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.slot_softmax import SLOTS, SlotSoftmax, count_slots, learn_slots, neighbours
from wayline.llm.stored import stored
from wayline.llm.word_arrays import ending_hashes, words

WORD_CLASSES = 32
_END, _START = WORD_CLASSES, WORD_CLASSES + 1
_CLASSES, _BEFORE = WORD_CLASSES + 1, WORD_CLASSES + 2
#: Hash buckets of the previous word within its class.
BUCKETS = 16
CONTEXTS = _BEFORE * BUCKETS * _BEFORE
#: Words whose counts are sent to every task, 16 bytes each.
FREQUENT = 1 << 17
#: Count added to every word, and to one unseen word.
ADDED = 0.1
_END_HASH = np.uint64(0x5851F42D4C957F2D)
_SLOT_SHIFT = 40
_HELD = 1 << 22
_FEATURES = (_BEFORE * BUCKETS, _BEFORE * _BEFORE, _BEFORE)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and context of every token of the texts, and where each text begins.

    The last bits of a word's hash are its class, so a table of hashes has the classes too.
    """
    hashes, offsets, data, ends = words(texts)
    classes = (ending_hashes(data, ends) % np.uint64(WORD_CLASSES)).astype(np.int64)
    hashes = hashes & ~np.uint64(WORD_CLASSES - 1) | classes.view(np.uint64)
    hashes = np.insert(hashes, offsets[1:], _END_HASH)
    classes = np.insert(classes, offsets[1:], _END)
    offsets = offsets + np.arange(len(offsets))
    starts = offsets[:-1]
    last = np.roll(classes * BUCKETS + (hashes >> np.uint64(60)).astype(np.int64), 1)
    last[starts] = _START * BUCKETS
    skip = np.roll(classes, 2)
    skip[starts] = _START
    second = starts + 1
    skip[second[second < offsets[1:]]] = _START
    return hashes, classes, last * _BEFORE + skip, offsets


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes = np.sort(_tokens(batch.column(0).cast(pa.binary()).to_pylist())[0])
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        new = np.diff(np.append(first, len(hashes)))
        keys, counts = _summed(np.concatenate([keys, hashes[first]]), np.concatenate([counts, new]))
        if len(keys) > _HELD:
            yield rows(keys, counts)
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield rows(keys, counts)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CONTEXTS * _CLASSES, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            _, classes, contexts, _ = _tokens(batch.column(0).cast(pa.binary()).to_pylist())
            counts += np.bincount(contexts * _CLASSES + classes, minlength=len(counts))
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(at // _CLASSES), pa.array(at % _CLASSES), pa.array(counts[at])], ["context", "class", "n"]
    )


def _features(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    last, skip = contexts // _BEFORE, contexts % _BEFORE
    return last, last // BUCKETS * _BEFORE + skip, skip


def class_log_probabilities(weights: list[np.ndarray], contexts: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of every class in each context."""
    logits = sum(w[f] for w, f in zip(weights, _features(contexts)))
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _gradient(weights: list[np.ndarray]) -> Callable:
    """Each task's log-likelihood of its contexts and the gradient by feature and class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, total = [np.zeros_like(w) for w in weights], 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            contexts, row = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            counts = np.zeros((len(contexts), _CLASSES))
            np.add.at(counts, (row, batch.column(1).to_numpy()), batch.column(2).to_numpy())
            logs = class_log_probabilities(weights, contexts)
            total += float((counts * logs).sum())
            excess = counts - counts.sum(axis=1, keepdims=True) * np.exp(logs)
            for part, feature in zip(gradient, _features(contexts)):
                np.add.at(part, feature, excess)
        flat = np.concatenate([g.ravel() for g in gradient])
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([flat.tobytes()], pa.binary())], ["fit", "gradient"])

    return run


def _train(contexts: DataFrame, updates: int) -> list[np.ndarray]:
    """Weights after ``updates`` steps, each on the gradient of all contexts, summed over tasks."""
    weights = [np.zeros((n, _CLASSES)) for n in _FEATURES]
    mean, square = np.zeros(sum(w.size for w in weights)), np.zeros(sum(w.size for w in weights))
    cuts = np.cumsum([w.size for w in weights])[:-1]
    best, best_fit = weights, -np.inf
    for step in range(1, updates + 1):
        parts = contexts.mapInArrow(_gradient(weights), "fit double, gradient binary").collect()
        fit = sum(p["fit"] for p in parts)
        if fit > best_fit:
            best, best_fit = weights, fit
        gradient = sum(np.frombuffer(p["gradient"]) for p in parts)
        gradient = gradient / max(1.0, np.abs(gradient).max())
        mean, square = 0.8 * mean + 0.2 * gradient, 0.95 * square + 0.05 * gradient**2
        move = mean / (1 - 0.8**step) / (np.sqrt(square / (1 - 0.95**step)) + 1e-8)
        flat = np.concatenate([w.ravel() for w in weights]) + 0.4 / np.sqrt(step) * move
        weights = [x.reshape(w.shape) for x, w in zip(np.split(flat, cuts), weights)]
    return best


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def tokens() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                hashes, classes, _, offsets = _tokens(batch.column(0).cast(pa.binary()).to_pylist())
                inner = classes != _END
                yield tuple(part[inner] for part in (classes, _slots(hashes), *neighbours(hashes, offsets)))

    return count_slots(tokens())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_SLOT_SHIFT)).astype(np.int64) % SLOTS


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most FREQUENT of them: all with counts from some bound on."""
    level = F.floor(F.log2("n") * 16)
    bound, total = None, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += row["words"]
        if total > FREQUENT:
            break
        bound = row["level"]
    return counts.where(level >= F.lit(bound))


@dataclass(frozen=True)
class MaxentModel:
    """What scoring needs: small tables for every task, and the table of all word counts."""

    counts: DataFrame  # word, n
    classes: np.ndarray  # log10 probability by context and class
    slots: SlotSoftmax  # probability of a slot within its class
    within: np.ndarray  # log10 of the total count by class and slot, with ADDED for its words and an unseen one
    frequent: tuple[np.ndarray, np.ndarray]  # words in order, and their counts
    tokens: int
    distinct: int


def learn(documents: DataFrame, text_col: str = "text", updates: int = 20) -> MaxentModel:
    """Train on the whole texts of all rows; a missing text counts as empty."""
    texts = documents.select(F.col(text_col).cast("string"))
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    contexts = texts.mapInArrow(_count_contexts, "context long, class long, n long")
    contexts = stored(contexts.groupBy("context", "class").agg(F.sum("n").alias("n")).coalesce(8), "contexts")
    weights = _train(contexts, updates)

    in_class = F.when(F.col("word") == int(_END_HASH), _END).otherwise(F.col("word").bitwiseAND(WORD_CLASSES - 1))
    in_slot = F.shiftrightunsigned("word", _SLOT_SHIFT).bitwiseAND(SLOTS - 1)
    sizes = np.zeros((_CLASSES, SLOTS, 2))
    cells = counts.groupBy(in_class.alias("class"), in_slot.alias("slot")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    for row in cells.collect():
        sizes[row["class"], row["slot"]] = row["n"], row["words"]
    totals = sizes[..., 0] + ADDED * (sizes[..., 1] + 1)
    totals[_END] = sizes[_END, :, 0].sum() + ADDED  # the end is the only token of its class
    slots = learn_slots(texts.mapInArrow(_count_neighbours, "row long, place long, n long"), totals[:WORD_CLASSES])
    top = _frequent(counts).toPandas().sort_values("word")
    return MaxentModel(
        counts,
        class_log_probabilities(weights, np.arange(CONTEXTS)) / np.log(10),
        slots,
        np.log10(totals),
        (top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)),
        int(sizes[..., 0].sum()),
        int(sizes[..., 1].sum()),
    )


def _score(model: Broadcast) -> Callable:
    """Per text what the small tables give, and the words left to look up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_log, slots, within, (frequent, counts) = model.value
        log_counts = np.log10(counts + ADDED)
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, classes, contexts, offsets = _tokens(batch.column(1).cast(pa.binary()).to_pylist())
            in_slot, inner = _slots(hashes), classes != _END
            model_logs = classes_log[contexts, classes] - within[classes, in_slot]
            last, skip = neighbours(hashes, offsets)
            model_logs[inner] += slots.log_probabilities(classes[inner], in_slot[inner], last[inner], skip[inner])
            hashes = hashes.view(np.int64)
            at = np.searchsorted(frequent, hashes)
            at[at == len(frequent)] = 0
            known = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), dtype=bool)
            logs = np.where(known, log_counts[at], 0.0) if len(frequent) else np.zeros(len(hashes))
            starts = offsets[:-1]
            # each word once a text, so one that a long text repeats is no hot key
            text = np.repeat(np.arange(len(starts)), np.diff(offsets))[~known]
            order = np.lexsort((hashes[~known], text))
            text, rest = text[order], hashes[~known][order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (rest[1:] != rest[:-1]))[: len(rest)])
            times = np.diff(np.append(first, len(rest)))
            bounds = pa.array(np.searchsorted(text[first], np.arange(len(starts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(logs, starts)),
                    pa.array(np.add.reduceat(model_logs, starts)),
                    pa.ListArray.from_arrays(bounds, pa.array(rest[first])),
                    pa.ListArray.from_arrays(bounds, pa.array(times)),
                ],
                ["id", "n_tokens", "n_known", "log_counts", "log_classes", "word", "times"],
            )

    return run


def score(documents: DataFrame, model: MaxentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every row's whole text, under the model and under plain word counts.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (each token by its own count alone)
    and ``score``. A missing text is an empty one, which consists of its end.
    Repeated rows and rows without an id are scored like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.classes, model.slots, model.within, model.frequent))
    rows = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    parts = rows.mapInArrow(
        _score(shared), "id long, n_tokens long, n_known long, log_counts double, log_classes double, word array<long>, times array<long>"
    )
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    found = parts.select("row", F.inline(F.arrays_zip("word", "times"))).join(model.counts, "word", "left")
    rest = found.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rest_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rest_logs"),
    )
    logs = F.col("log_counts") + F.coalesce("rest_logs", F.lit(0.0))
    every = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return parts.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * every).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )
