import hashlib

import numpy as np
from wayline.llm import exact_duplicates as xd

SCHEMA = "doc_id long, text string, keep_id string"


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(1, "Ab c"), (7, "aB C"), (3, "ab c "), (4, None), (5, ""), (6, "É"), (8, "é"), (9, "x" * 300_000), (2, "X" * 300_000)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    lowered = {i: bytes(b + 32 if 65 <= b <= 90 else b for b in (t or "").encode()) for i, t in rows}
    expected = set()
    for i, t in lowered.items():
        same = [j for j, u in lowered.items() if u == t]
        expected.add((i, max(same), len(same), i == max(same), hashlib.sha256(t).hexdigest()))
    assert {tuple(r) for r in xd.exact_duplicates(df).collect()} == expected


def test_hot_text_and_empty_table(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', CAST(id AS STRING)) AS text", "'' AS keep_id")
    found = xd.exact_duplicates(df)
    assert found.where("kept").count() == 5000 - 1666
    assert found.where("group_size = 1667 AND keep_id = 4998").count() == 1667
    assert xd.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a", ""), (None, "a", ""), (2, "b", ""), (2, "b", ""), (None, "b", "")], SCHEMA)
    rows = sorted((tuple(r)[:4] for r in xd.exact_duplicates(df).collect()), key=str)
    assert rows == [(2, 2, 3, True), (2, 2, 3, True), (None, 2, 3, False), (None, None, 2, True), (None, None, 2, True)]


def test_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 50, 1000).astype(np.uint64)
    ones = np.ones(1000, np.int64)
    halves = [xd.counted(values[:400], ones[:400]), xd.counted(values[400:], ones[400:])]
    merged = xd.counted(np.concatenate([h[0] for h in halves]), np.concatenate([h[1] for h in halves]))
    whole = np.unique(values, return_counts=True)
    assert np.array_equal(merged[0], whole[0]) and np.array_equal(merged[1], whole[1])
