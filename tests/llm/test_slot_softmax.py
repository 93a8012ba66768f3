import numpy as np
import pytest
from wayline.llm import slot_softmax as ss

SCHEMA = "row long, place long, n long"


def test_neighbours_stay_within_a_text():
    hashes = np.array([5, 6, 7, 5, 6], dtype=np.uint64)
    last, skip = ss.neighbours(hashes, np.array([0, 3, 3, 5]))
    assert last[0] == last[3] and last[1] == last[4] and last[2] != last[1]
    assert skip[0] == skip[1] == skip[3] == skip[4] != skip[2]


def test_counts_of_tokens():
    token = [np.array(x) for x in ([1, 1, 0], [3, 3, 31], [9, 9, 4095], [2, 2, 15])]
    rows = [r for batch in ss.count_slots([token, token]) for r in zip(*(c.to_pylist() for c in batch.columns))]
    assert rows == [(4095, 15 * 32 + 31, 2), (4096 + 9, 2 * 32 + 3, 4)]
    assert list(ss.count_slots([])) == []


def test_weights_balance_what_was_seen_and_expected(spark):
    rng = np.random.default_rng(3)
    counts = np.zeros((2, 3, ss.SKIP, ss.SLOTS))  # class, previous word, skip bucket, slot
    counts[:, :, :4, :6] = rng.integers(0, 40, (2, 3, 4, 6))
    rows = [(int(c * ss.LAST + p), int(k * ss.SLOTS + s), int(counts[c, p, k, s])) for c, p, k, s in zip(*counts.nonzero())]
    model = ss.learn_slots(spark.createDataFrame(rows + rows, SCHEMA), counts.sum(axis=(1, 2)) + 0.1, updates=30, inner=30)
    for c in range(2):
        shares = np.log((counts[c].sum(axis=(0, 1)) + 0.1) / (counts[c].sum(axis=(0, 1)) + 0.1).sum())
        expected = np.zeros_like(counts[c])
        for p in range(3):
            for k in range(ss.SKIP):
                same = np.ones(ss.SLOTS, dtype=int)
                given = 10 ** model.log_probabilities(c * same, np.arange(ss.SLOTS), p * same, k * same)
                assert given.sum() == pytest.approx(1, abs=1e-4)
                expected[p, k] = 2 * counts[c, p, k].sum() * given
        left = 2 * counts[c] - expected
        weights = model.last[c * ss.LAST : c * ss.LAST + 3, : ss.SLOTS]
        assert np.allclose(left.sum(axis=1), ss.PRIOR * weights, atol=0.5)
        assert np.allclose(left.sum(axis=0), ss.PRIOR * (model.skips[c] - shares), atol=0.5)
