import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from wayline.llm import maxent_lm as lm

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(train, texts):
    counts = Counter(t for text in train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for text in texts:
        own = tokens(text)
        yield len(own), sum(t in counts for t in own), n, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)


@pytest.mark.parametrize("frequent", [1 << 17, 3])
def test_counts_and_base_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    train = ["The cat the dog", "a Cat", None, "x " * 3000]
    texts = [None, "", "the the zebra", "THE cat\tx", "É é " * 30_000, "the the zebra"]
    model = lm.learn(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(train)], SCHEMA), updates=2)
    rows = lm.score(spark.createDataFrame([(i % 5, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3), model).collect()
    expected = sorted((i % 5, *s) for i, s in enumerate(plain_scores(train, texts)))
    assert [tuple(r)[:4] for r in sorted(rows)] == [e[:4] for e in expected]
    assert np.allclose([r["base_score"] for r in sorted(rows)], [e[4] for e in expected])


def test_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c", ""), (2, "b a b", "")], SCHEMA)
    model = lm.learn(docs, updates=5)
    cells = {}
    for r in model.counts.collect():
        word = np.array([r["word"]]).view(np.uint64)
        c = lm._END if r["word"] == int(lm._END_HASH) else r["word"] & (lm.WORD_CLASSES - 1)
        cells.setdefault((int(c), int(lm._slots(word)[0])), []).append(r["n"])
    for context, last, skip in ((0, 0, 0), (77, 5, 3), (lm.CONTEXTS - 1, 4095, 15)):
        total = 0.0
        for c in range(lm.WORD_CLASSES):
            slots = np.arange(lm.SLOTS)
            same = np.ones_like(slots)
            given = model.slots.log_probabilities(c * same, slots, last * same, skip * same)
            mass = np.array([sum(n + lm.ADDED for n in cells.get((c, s), [])) + lm.ADDED for s in slots])
            total += (10 ** (model.classes[context, c] + given - model.within[c]) * mass).sum()
        assert total + 10 ** model.classes[context, lm._END] == pytest.approx(1, abs=1e-5)


def test_score_is_the_sum_over_tokens(spark):
    train = ["a b a c a b", "b a b", "x a b"]
    model = lm.learn(spark.createDataFrame([(i, t, "") for i, t in enumerate(train)], SCHEMA), updates=3)
    counts = {r["word"]: r["n"] for r in model.counts.collect()}
    for text in ("", "a b new a b", "b " * 500):
        hashes, classes, contexts, offsets = lm._tokens([text.encode()])
        slots, (last, skip) = lm._slots(hashes), lm.neighbours(hashes, offsets)
        expected = 0.0
        for i, word in enumerate(hashes.view(np.int64).tolist()):
            c, s = classes[i], slots[i]
            expected += model.classes[contexts[i], c] + math.log10(counts.get(word, 0) + lm.ADDED) - model.within[c, s]
            if c != lm._END:
                expected += model.slots.log_probabilities(*(np.array([x]) for x in (c, s, last[i], skip[i])))[0]
        found = lm.score(spark.createDataFrame([(1, text, "")], SCHEMA), model).first()["score"]
        assert found == pytest.approx(expected, rel=1e-6)


def test_better_than_word_counts_on_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 10 == 0
    scores = lm.score(docs.where(held_out), lm.learn(docs.where(~held_out)))
    row = scores.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (row[0] - row[1]) / row[2] > 0.15, row


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = lm.learn(empty, updates=1)
    assert lm.score(empty, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "new words", "")], SCHEMA), model).first()
    assert tuple(row)[:4] == (1, 3, 0, 0) and row["base_score"] == pytest.approx(0)
