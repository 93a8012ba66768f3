import math

import numpy as np
from pyspark.sql import functions as F
from wayline.llm import hard_negatives
from wayline.llm.hard_negatives import MultiIndex, codebook, mine_hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain_negatives(rows, is_anchor, positives=5, negatives=5):
    """The same by comparing every anchor with every row."""
    rows = [r for r in rows if None not in r[:2] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = []
    for anchor, own, query in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(query, v)), i, label) for i, label, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:positives]:
            window = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(window, 1)]
    return sorted(found)


def vectors(seed, n, width=64, spread=0.12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.1, (6, width))
    return [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(0, spread, width)).tolist()) for i in range(n)]


def test_matches_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "QUERIES", 12)  # several blocks
    rows = vectors(1, 900)
    rows += [(2000 + i, i % 4, rows[0][2]) for i in range(80)]  # one vector under many ids
    rows += [(3000, None, rows[1][2]), (3001, 1, None), (3002, 1, [None] * 64), (3003, 1, [math.nan] * 64), (3010, 2, [0.0] * 64), (None, 1, rows[1][2])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = mine_hard_negatives(df.repartition(3), F.col("vec_id") % 30 == 0)
    assert found.columns == COLUMNS
    expected = plain_negatives(rows, lambda i: i % 30 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_short_vectors_and_no_rows(spark):
    rows = [(0, 1, [0.5, 0.5, 0.5]), (1, 1, [0.5]), (2, 2, [0.45, 0.0]), (3, 2, []), (4, 1, [-0.5])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = mine_hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 128 * 128, 128 * 115)]
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(df, F.col("vec_id") == 9).columns == COLUMNS


def test_cells_come_by_falling_bound_and_tight_ones_end_the_search():
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(0, 100, (40, 16)).repeat(50, axis=0) + rng.normal(0, 2, (2000, 16)))
    index = MultiIndex(np.arange(2000), np.zeros(2000, int), data, [codebook(data[:, :8], 16), codebook(data[:, 8:], 16)])
    visited = list(index.visits(data[0]))
    assert sorted(i for _, a, b in visited for i in range(a, b)) == list(range(2000))
    bounds = [b for b, _, _ in visited]
    assert bounds == sorted(bounds, reverse=True)
    assert all((index.vectors[a:b] @ data[0]).max() <= bound for bound, a, b in visited)
    search = hard_negatives.Search(-1, 0, data[0], [(-np.inf, np.inf)], True, 5)
    seen = []
    index.visits, visits = lambda q: (seen.append(v) or v for v in visits(q)), index.visits
    search.look_in(index)
    assert len(seen) < len(visited) / 2
    assert sorted(search.scores) == sorted(data @ data[0])[-5:]
