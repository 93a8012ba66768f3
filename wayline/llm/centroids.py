"""Exact k-means over integer vectors, computed on bit planes.

A vector of 64 whole components is kept as bit planes: plane p holds bit p of
every component in one 64-bit word. The dot product of two vectors is then the
sum, over all pairs of planes, of the number of bits set in both words times the
weight of the pair. Everything is whole-number arithmetic, so distances are exact
and a run gives the same clusters however the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.stored import stored
from wayline.llm.vectors import whole_vectors

#: Components of a vector, one for each bit of a word.
WIDTH = 64
#: Bits of a component. Squared distances of such vectors fit 64 bits.
PLANES = 28


def packed(vectors: np.ndarray) -> np.ndarray:
    """Bit planes of whole vectors (n, 64) in two's complement, as words (n, PLANES)."""
    bits = (vectors.astype(np.int64)[:, None, :] >> np.arange(PLANES)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a set bit of each plane adds to a component; the last plane holds the sign."""
    weight = np.int64(1) << np.arange(planes, dtype=np.int64)
    weight[-1] = -weight[-1]
    return weight


def _trimmed(planes: np.ndarray) -> np.ndarray:
    """The planes without upper ones that only repeat the sign."""
    used = planes.shape[1]
    while used > 1 and np.array_equal(planes[:, used - 1], planes[:, used - 2]):
        used -= 1
    return planes[:, :used]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every row's planes in ``a`` with those in the same row (or the only row) of ``b``."""
    total = np.zeros(len(a), np.int64)
    other = weights(b.shape[1])
    for plane, weight in enumerate(weights(a.shape[1])):
        total += weight * (np.bitwise_count(a[:, plane, None] & b).astype(np.int64) @ other)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    planes, centroids = _trimmed(planes), _trimmed(packed(centroids))
    squares = products(planes, planes)
    distances = np.stack([squares + products(c, c)[0] - 2 * products(planes, c) for c in centroids[:, None]], axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, from the number of bits set in each place of each plane."""
    planes = _trimmed(planes)
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(len(planes), -1), axis=1, bitorder="little")
    return weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64).reshape(-1, WIDTH)


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PLANES)


def _pack(scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = whole_vectors(batch.column(1), scale, WIDTH, 1 << (PLANES - 1))
            planes = [p.tobytes() for p in packed(vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(planes, pa.binary())], ["id", "planes"])

    return pack


def _sum_up(centroids: np.ndarray):
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = _words(batch.column(0))
                cluster, _ = nearest(planes, centroids)
                for k in np.unique(cluster):
                    sizes[k] += np.count_nonzero(cluster == k)
                    sums[k] += component_sums(planes[cluster == k])
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"],
        )

    return sum_up


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_words(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
                )

    return assign


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: str = "3",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Components count as floor(scale * component). The first centroids are the
    vectors whose ids have the smallest SHA-256 after ``seed:``. Each round moves
    a centroid to the floor of its vectors' mean; one without vectors stays.
    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``.

    Vectors that are NULL, have a NULL or non-finite component, or do not have 64
    components are left out. Repeated rows count as often as they occur. With
    fewer vectors than clusters there are as many centroids as vectors, and an
    empty table gives an empty result. Components of 2^27 and more after scaling
    raise an error. Other columns of ``vectors`` are not looked at.

    Each task sends one row of sums a cluster to the shuffle, so a cluster that
    holds most vectors costs no more than another.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>"))
    planes = stored(rows.mapInArrow(_pack(scale), "id long, planes binary"), "bit-planes")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = planes.orderBy(first.asc_nulls_last(), "planes").limit(clusters).select("planes").toArrow()["planes"]
    if not len(start):
        return _described(planes.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], id_col)
    words = np.ascontiguousarray(_words(start))
    centroids = np.stack([component_sums(w[None]) for w in words])

    for _ in range(rounds):
        partial = planes.select("planes").mapInArrow(_sum_up(centroids), "cluster int, size long, sums array<long>")
        sums = F.array(*[F.sum(F.col("sums")[j]) for j in range(WIDTH)])
        before = centroids.copy()
        for cluster, size, total in partial.groupBy("cluster").agg(F.sum("size"), sums).collect():
            centroids[cluster] = [t // size for t in total]
        if np.array_equal(before, centroids):
            break
    return _described(planes.mapInArrow(_assign(centroids), "id long, cluster int, distance long"), centroids, id_col)


def _described(assigned: DataFrame, centroids: list | np.ndarray, id_col: str) -> DataFrame:
    """The assignment with the inertia and the digest of each centroid."""
    assigned = stored(assigned, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    digests = assigned.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    totals = assigned.sparkSession.createDataFrame(
        [(k, v, sum(inertia.values())) for k, v in inertia.items()], "cluster int, cluster_inertia long, inertia long"
    )
    about = F.broadcast(totals.join(digests, "cluster"))  # one row a cluster
    return assigned.join(about, "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
