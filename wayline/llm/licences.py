"""Find licence texts and statements in documents by the Dice coefficient of word bigrams.

Texts and templates are compared as words of letters and digits in lower case. A
part of a text with Dice coefficient t to a template of n bigrams shares at least
``t * n / (2 - t)`` bigrams with it and has at most ``n * (2 - t) / t``. A template
is only compared where so many of its bigrams stand close enough together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.licence_templates import TEMPLATES
from wayline.llm.word_arrays import mix, word_hashes

_WORDS = bytes(c if 97 <= c < 123 or 48 <= c < 58 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def bigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bigrams of all texts, and where each text's bigrams begin; the last of a text reaches into the next."""
    hashes, offsets = word_hashes([t.translate(_WORDS) for t in texts])
    with np.errstate(over="ignore"):
        return mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))[: len(hashes)], offsets


class Templates:
    """Bigrams of the templates, with the bounds that follow from the least Dice coefficient."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        if not 0 < least <= 1:
            raise ValueError("the least Dice coefficient must be above 0 and at most 1")
        self.least, self.names, self.sets = least, [name for name, _ in templates], []
        for _, wording in templates:
            found, _ = bigrams([wording.encode()])
            self.sets.append(np.unique(found[:-1]))
        self.fewest = [int(np.ceil(least * len(t) / (2 - least) - 1e-9)) for t in self.sets]
        self.widest = [int(len(t) * (2 - least) / least + 1e-9) for t in self.sets]
        self.all = np.unique(np.concatenate([np.empty(0, np.uint64), *self.sets]))
        self.may = np.zeros(1 << 16, dtype=bool)
        self.may[self.all >> np.uint64(48)] = True

    def hits(self, grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The templates that share enough bigrams with a text, and where the shared ones stand."""
        at = np.flatnonzero(self.may[grams >> np.uint64(48)])
        at = at[np.isin(grams[at], self.all)]
        for number, template in enumerate(self.sets):
            if len(template) and len(at) >= self.fewest[number]:
                hits = at[np.isin(grams[at], template)]
                if len(hits) >= self.fewest[number]:
                    yield number, hits

    def part(self, grams: np.ndarray, number: int, hits: np.ndarray, first: int, end: int) -> tuple[float, int, int, int]:
        """Dice coefficient, template, and first and last bigram of the best part from ``first`` on that ends before ``end``."""
        inside = hits[np.searchsorted(hits, first) : np.searchsorted(hits, min(first + self.widest[number], end))]
        # bigrams that occur again do not count again, neither as shared nor in the size of the part
        _, new_at = np.unique(grams[inside], return_index=True)
        new = np.zeros(len(inside), dtype=np.int64)
        new[new_at] = 1
        shared = np.cumsum(new)
        again = np.arange(1, len(inside) + 1) - shared
        dice = 2 * shared / (len(self.sets[number]) + inside - first + 1 - again)
        j = int(dice.argmax())
        return float(dice[j]), number, first, int(inside[j])

    def parts(self, grams: np.ndarray, number: int, hits: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """The best part from every place of a text on, where it is near enough to the template; see ``part``."""
        fewest = self.fewest[number]
        for i in np.flatnonzero(hits[fewest - 1 :] - hits[: len(hits) - fewest + 1] < self.widest[number]):
            best = self.part(grams, number, hits, int(hits[i]), len(grams))
            if best[0] >= self.least:
                yield best

    def licences(self, grams: np.ndarray) -> list[dict]:
        """The licences found anywhere in a text; of wordings that overlap only the nearest counts."""

        def ranked(part: tuple[float, int, int, int]) -> tuple:
            return -part[0], -len(self.sets[part[1]]), part[1:], part[0]

        hits = dict(self.hits(grams))
        waiting = [ranked(part) for number, at in hits.items() for part in self.parts(grams, number, at)]
        heapify(waiting)
        taken: list[tuple[int, int]] = []
        found: dict[str, float] = {}
        while waiting:
            _, _, (number, first, last), dice = heappop(waiting)
            k = bisect_right(taken, (first, len(grams)))
            if k and taken[k - 1][1] >= first:
                continue
            if k < len(taken) and taken[k][0] <= last:
                # what stands before the nearer wording may still be near enough
                part = self.part(grams, number, hits[number], first, taken[k][0])
                if part[0] >= self.least:
                    heappush(waiting, ranked(part))
                continue
            taken.insert(k, (first, last))
            found[self.names[number]] = max(dice, found.get(self.names[number], 0.0))
        return [{"licence": name, "dice": dice} for name, dice in sorted(found.items())]


def licences_in(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> Column:
    """The licences a text holds wordings of, as an array of ``licence, dice`` in alphabetical order."""
    known = Templates(templates, least)

    @F.pandas_udf("array<struct<licence:string,dice:double>>")
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(texts), 256):
            grams, offsets = bigrams([(t or "").encode() for t in texts.iloc[start : start + 256]])
            found += [known.licences(grams[a : max(a, b - 1)]) for a, b in zip(offsets[:-1], offsets[1:])]
        return pd.Series(found, dtype=object)

    return find(text.cast("string"))


def find_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``licences`` of every row.

    A missing or empty text holds none. Repeated rows and rows without an id are
    searched like any other.
    """
    return documents.select(F.col(id_col), licences_in(F.col(text_col)).alias("licences"))
