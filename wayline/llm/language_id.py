"""Language identification with error-correcting output codes.

Every language has a codeword of bits that differs from any other codeword in
half of its places. One binary classifier per bit, a linear model over hashed
letter n-grams, says which of the two groups of languages a text resembles. The
language whose codeword has the least weighted loss wins, so some wrong bits do
no harm; a second codeword at nearly the same loss marks the text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of the n-grams.
FEATURES = 1 << 13
UNDETERMINED = "und"
_TEXTS_AT_ONCE = 128
_SLICE = 1 << 20

_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def ngram_counts(text: bytes) -> np.ndarray:
    """Counts of the text's two-, three- and four-byte n-grams by hash bucket; all but letters count as blanks.

    A long text is counted in slices, each with the three bytes after it.
    """
    counts = np.zeros(FEATURES, dtype=np.int64)
    for start in range(0, len(text) + 1, _SLICE):
        end = start + _SLICE + 2
        data = b" "[start:] + text[max(0, start - 1) : end] + b"   "[: max(0, end - len(text))]
        x = _LETTER[np.frombuffer(data, dtype=np.uint8)]
        pairs = x[:-1] * np.uint32(0x9E3779B1) ^ x[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] ^ x[2:] * np.uint32(0xC2B2AE35)
        fours = triples[:-1] ^ x[3:] * np.uint32(0x27D4EB2F)
        filled = x != 32
        grams = [g[:_SLICE][(filled[: len(g)] | filled[1 : len(g) + 1])[:_SLICE]] for g in (pairs, triples, fours)]
        buckets = np.concatenate(grams)
        buckets = (buckets ^ (buckets >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19)
        counts += np.bincount(buckets, minlength=FEATURES)
    return counts


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, one per language, any two of which differ in half of the places (a Hadamard code)."""
    size = 1 << max(1, math.ceil(math.log2(languages + 1)))
    rows, columns = np.arange(1, languages + 1)[:, None], np.arange(1, size)[None, :]
    return 1 - 2 * (np.bitwise_count(rows & columns) % 2).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # language, bit
    weights: np.ndarray  # feature, bit
    trust: np.ndarray  # bit: share in the loss

    def decide(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of n-gram counts: the index of the nearest codeword, its share of belief, and that of the next."""
        seen = counts.sum(axis=1, keepdims=True)
        bits = counts @ self.weights / np.maximum(seen, 1) * np.sqrt(np.minimum(seen, 400))
        loss = np.logaddexp(0, -bits[:, None, :] * self.codes[None, :, :]) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        second = ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(counts))
        return belief.argmax(axis=1), ranked[:, -1], second


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            counts = ngram_counts(text)
            totals[language] = totals[language] + counts if language in totals else counts
    for language, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(at)), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())],
            ["lang", "feature", "n"],
        )


def learn_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 1000) -> LanguageModel:
    """Fit the bit classifiers to all rows that have a text and a language.

    Tasks count n-grams per language and Spark adds the counts up, so only one
    count per language and hash bucket reaches the driver. More than ``most``
    distinct languages are an error, since such a column holds something else.
    """
    labelled = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sums = labelled.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    sums = sums.groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("counts"))
    rows = sorted(sums.limit(most + 1).collect(), key=lambda r: r["lang"])
    if len(rows) > most:
        raise ValueError(f"more than {most} languages")
    counts = np.full((len(rows), FEATURES), 0.5)
    for row, found in zip(counts, rows):
        row[[f["feature"] for f in found["counts"]]] += [f["n"] for f in found["counts"]]
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(rows))
    weights = np.zeros((FEATURES, codes.shape[1]))
    for bit, ones in enumerate((codes == 1).T):
        if ones.any() and not ones.all():
            weights[:, bit] = np.log(shares[ones].mean(axis=0)) - np.log(shares[~ones].mean(axis=0))
    margins = (codes * (shares @ weights)).min(axis=0, initial=np.inf) if len(rows) else np.zeros(codes.shape[1])
    trust = np.maximum(margins, 1e-3)
    return LanguageModel(tuple(r["lang"] for r in rows), codes, weights, len(trust) * trust / trust.sum())


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (belief in it, 0 to 1) and ``ambiguous`` for a text column.

    Ambiguous means that the next language has at least half of the belief. A
    text that is missing or has no letters is ``und`` with score 0, as is any
    text when the model knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), dtype=bool)
        texts = texts.tolist()
        lettered = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
        for start in range(0, len(lettered), _TEXTS_AT_ONCE):
            at = lettered[start : start + _TEXTS_AT_ONCE]
            best, first, second = known.decide(np.stack([ngram_counts(texts[i].encode()) for i in at]))
            scores[at], ambiguous[at] = first, second >= first / 2
            languages[at] = np.array(known.languages, dtype=object)[best]
        return pd.DataFrame({"lang_pred": languages, "score": scores, "ambiguous": ambiguous})

    return identify(text.cast("string"))


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with the fields of ``language_of`` for its whole text.

    Repeated rows and rows without an id are treated like any other.
    """
    found = documents.select(F.col(id_col), language_of(F.col(text_col), model).alias("language"))
    return found.select(id_col, "language.*")
