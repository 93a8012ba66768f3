"""Mine hard negatives with an inverted multi-index.

A vector is cut into two halves, each with a codebook of its own; a pair of
half-centroids names a cell. The score of a query with any vector of a cell is at
most the sum of two half-scores: query half times centroid half, plus the length of
the query half times the largest distance from that centroid. A heap visits cells by
that bound, the highest first, and the search of a score window ends once no cell
left can hold a vector that belongs into the result. Results are exact, however well
the codebooks fit: poor ones only make the search visit more cells.

The queries are sent to the rows in blocks of bounded size. Each task indexes the rows
it reads and returns its few best ones for each query, which Spark then merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.stored import stored
from wayline.llm.vectors import whole_vectors
from wayline.workspace import new_folder

#: Queries sent to all tasks at once.
QUERIES = 16_384
#: Rows that a task indexes at once.
INDEXED = 65_536
#: Rows on which the codebooks are fitted, the ones with the smallest hash of the id. Every row is indexed.
FITTED = 8_192
#: Components stay below this size after scaling, so that scores are exact in double precision.
LARGEST = 1 << 22


def codebook(halves: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Up to ``size`` centroids of half-vectors."""
    centroids = np.unique(halves, axis=0)
    centroids = centroids[np.linspace(0, len(centroids) - 1, min(size, len(centroids))).astype(int)]
    for _ in range(rounds):
        near = ((centroids**2).sum(axis=1) - 2 * halves @ centroids.T).argmin(axis=1)
        for k in np.unique(near):
            centroids[k] = halves[near == k].mean(axis=0)
    return centroids


class MultiIndex:
    """Rows sorted by cell, and within a cell by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.half = codebooks, codebooks[0].shape[1]
        near, self.radii = [], []
        for half, centroids in zip((vectors[:, : self.half], vectors[:, self.half :]), codebooks):
            cell = ((centroids**2).sum(axis=1) - 2 * half @ centroids.T).argmin(axis=1)
            radius = np.zeros(len(centroids))
            np.maximum.at(radius, cell, np.sqrt(((half - centroids[cell]) ** 2).sum(axis=1)))
            near.append(cell)
            self.radii.append(radius)
        code = near[0] * len(codebooks[1]) + near[1]
        order = np.lexsort((labels, code))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        codes, starts = np.unique(code[order], return_index=True)
        self.cells = dict(zip(codes.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(code)])))

    def visits(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells as (bound of the score, first row, end), the highest bound first."""
        bounds, order = [], []
        for half, centroids, radius in zip((query[: self.half], query[self.half :]), self.codebooks, self.radii):
            bound = centroids @ half + np.sqrt(half @ half) * radius
            order.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (first, second), (a, b), width = bounds, order, len(self.codebooks[1])
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if (cell := self.cells.get(a[i] * width + b[j])) is not None:
                yield abs(bound) * 1e-9 + 1 - bound, *cell  # above any rounding
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


@dataclass
class Search:
    """The best ``wanted`` rows of each score window for one query; score windows are pairs (least, most)."""

    id: int
    label: int
    query: np.ndarray
    windows: list[tuple[float, float]]
    same_label: bool
    wanted: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))

    def __post_init__(self) -> None:
        self.most = max((most for least, most in self.windows if least <= most), default=-np.inf)
        self._settle()

    def best(self, window: tuple[float, float]) -> np.ndarray:
        """Places of the window's best rows among those held."""
        fits = np.flatnonzero((self.scores >= window[0]) & (self.scores <= window[1]))
        return fits[np.lexsort((self.ids[fits], -self.scores[fits]))][: self.wanted]

    def _settle(self) -> None:
        """Keep the best rows of each window; ``needed`` is the least score that can still enter one."""
        kept, self.needed = [], np.inf
        for least, most in self.windows:
            if least <= most:
                best = self.best((least, most))
                kept.append(best)
                self.needed = min(self.needed, self.scores[best[-1]] if len(best) == self.wanted else least)
        if len(self.ids):
            kept = np.unique(np.concatenate(kept))
            self.ids, self.scores = self.ids[kept], self.scores[kept]

    def look_in(self, index: MultiIndex) -> None:
        if self.needed == np.inf:
            return
        for bound, start, end in index.visits(self.query):
            if bound < self.needed:
                return
            low, high = start + np.searchsorted(index.labels[start:end], [self.label, self.label + 1])
            for a, b in [(low, high)] if self.same_label else [(start, low), (high, end)]:
                if a == b:
                    continue
                scores = index.vectors[a:b] @ self.query
                hit = np.flatnonzero((scores >= self.needed) & (scores <= self.most))
                if self.same_label:
                    hit = hit[index.ids[a:b][hit] != self.id]
                if len(hit):
                    self.ids = np.concatenate([self.ids, index.ids[a:b][hit]])
                    self.scores = np.concatenate([self.scores, scores[hit]])
                    self._settle()


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    found = column.to_pylist()
    return np.frombuffer(b"".join(found), np.int32).reshape(len(found), -1).astype(np.float64)


def _whole(scale: int, width: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = whole_vectors(batch.column(2), scale, width, LARGEST, fill=True)
            kept, vectors = pa.array(rows), [v.tobytes() for v in vectors.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), batch.column(1).take(kept), pa.array(vectors, pa.binary())], ["id", "label", "vector"]
            )

    return whole


def _find(rows: DataFrame, codebooks: list[np.ndarray], queries: pa.Table, windows: list, same_label: bool, wanted: int) -> DataFrame:
    """The best rows of every query's windows: ``query, window, id, score, rank``."""
    ids, labels, vectors = queries["id"].to_numpy(), queries["label"].to_numpy(), _vectors(queries["vector"]).astype(np.float32)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = zip(ids.tolist(), labels.tolist(), vectors.astype(np.float64), windows)
        searches = [Search(i, label, vector, w, same_label, wanted) for i, label, vector, w in asked]
        held, n = [], 0

        def look() -> None:
            table = pa.Table.from_batches(held)
            index = MultiIndex(table["id"].to_numpy(), table["label"].to_numpy(), _vectors(table["vector"]), codebooks)
            for search in searches:
                search.look_in(index)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= INDEXED:
                look()
                held, n = [], 0
        if n:
            look()
        found = [(q, w, s.ids[best], s.scores[best]) for q, s in enumerate(searches) for w, x in enumerate(s.windows) if len(best := s.best(x))]
        if found:
            lengths = [len(f[2]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([f[0] for f in found], lengths).astype(np.int32)),
                    pa.array(np.repeat([f[1] for f in found], lengths).astype(np.int32)),
                    pa.array(np.concatenate([f[2] for f in found])),
                    pa.array(np.concatenate([f[3] for f in found]).astype(np.int64)),
                ],
                ["query", "window", "id", "score"],
            )

    found = rows.mapInArrow(find, "query int, window int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    half_centroids: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the negatives that score almost as well.

    ``anchors`` is a condition on ``vectors``. Scores are inner products with the
    anchor, of components that count as floor(scale * component); higher scores come
    first, equal ones by the smaller id. An anchor's positives are its best other rows
    of the same label. Negatives are the best rows of other labels that score at most
    as much as the positive and at least ``least_percent`` percent of it, so a positive
    below zero has none. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part when the id, the label, the vector or a component is NULL, or a
    component is not finite. Shorter vectors are filled up with zeros. A repeated row
    counts as often as it occurs, as anchor too, but rows with the anchor's own id are
    never its positives. An empty table gives an empty result, components of 2^22 and
    more after scaling raise an error, and other columns of ``vectors`` are not looked at.
    """
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    width = 2 * -(-(named.agg(F.max(F.size("vector"))).first()[0] or 1) // 2)
    whole = _whole(scale, width)
    rows = stored(named.drop("anchor").mapInArrow(whole, "id long, label long, vector binary"), "whole-vectors")
    asked = named.where("anchor").drop("anchor").mapInArrow(whole, "id long, label long, vector binary")
    asked = stored(asked.withColumn("order", F.monotonically_increasing_id()), "anchors")
    blocks = -(-asked.count() // QUERIES)
    if blocks:
        sample = _vectors(rows.orderBy(F.xxhash64("id"), "id").limit(FITTED).select("vector").toArrow()["vector"])
        codebooks = [codebook(h, half_centroids) for h in (sample[:, : width // 2], sample[:, width // 2 :])]
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("order"), F.lit(blocks)) == block).drop("order").toArrow()
        if not len(queries):
            continue
        everything = [[(-np.inf, np.inf)]] * len(queries)
        best = _find(rows, codebooks, queries, everything, True, positives).orderBy("query", "rank").toArrow()
        pairs: list[list[tuple[int, int]]] = [[] for _ in range(len(queries))]
        for query, positive, score in zip(*(best[c].to_pylist() for c in ("query", "id", "score"))):
            pairs[query].append((positive, score))
        windows = [[(-(-least_percent * score // 100), score) for _, score in p] for p in pairs]
        known = [(q, w, queries["id"][q].as_py(), *pair) for q, p in enumerate(pairs) for w, pair in enumerate(p)]
        known = spark.createDataFrame(known, "query int, window int, anchor_id long, positive_id long, positive_score long")
        found = _find(rows, codebooks, queries, windows, False, negatives).join(known, ["query", "window"])
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
