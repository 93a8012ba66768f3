import hashlib
import math

import numpy as np
import pytest
from wayline.llm.centroids import PLANES, cluster_vectors, component_sums, packed, products


def plain_clusters(rows, clusters=8, rounds=10):
    """The same clusters by Python integers."""
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    key = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=key)[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, near) in zip(kept, nearest) if near == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sum(e for e, m in found if m == k), total, sha[k]) for (i, _), (d, k) in zip(kept, found))


def test_products_of_bit_planes():
    rng = np.random.default_rng(1)
    largest = 1 << (PLANES - 1)
    a, b = (rng.integers(-largest, largest, (40, 64)) for _ in range(2))
    a[0], b[0], a[1], b[1] = -largest, largest - 1, 0, -1
    assert products(packed(a), packed(b)).tolist() == [sum(int(x) * int(y) for x, y in zip(*r)) for r in zip(a, b)]
    assert component_sums(packed(a)).tolist() == a.sum(axis=0).tolist()


def test_matches_plain_integers(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.2, (5, 64))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.1, 64)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # many equal vectors
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [0.5] * 63), (2004, [math.nan] * 64), (2005, [math.inf] * 64)]
    rows += [*odd, (2006, [-0.0] * 64), (2007, [300.0, *[0.0] * 63])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(df.repartition(7))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(df).collect())) == plain_clusters(rows)
    assert cluster_vectors(df.limit(0)).collect() == []


def test_too_large_components_are_refused(spark):
    df = spark.createDataFrame([(1, [1e6] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="must stay below"):
        cluster_vectors(df)
