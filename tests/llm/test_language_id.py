import numpy as np
import pytest
from pyspark.sql import functions as F
from wayline.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string, score string"


def test_codewords_differ_in_half_of_their_places():
    for n in [1, 2, 4, 7, 30]:
        codes = li.codewords(n)
        distances = (codes[:, None, :] != codes[None, :, :]).sum(axis=2)
        assert set(distances[~np.eye(n, dtype=bool)]) <= {(codes.shape[1] + 1) // 2}


def test_slices_count_like_the_whole(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [bytes(rng.choice(list(b"aB -\xc3\xa9z"), n).tolist()) for n in [*range(12), 99, 100, 101, 500]]
    whole = [li.ngram_counts(t) for t in texts]
    for size in (1, 2, 3, 4, 7, 100):
        monkeypatch.setattr(li, "_SLICE", size)
        assert all(np.array_equal(li.ngram_counts(t), w) for t, w in zip(texts, whole))


def test_a_long_text_needs_little_more_memory_than_itself():
    import tracemalloc

    text = b"the cat and the dog " * 1_500_000
    tracemalloc.start()
    counts = li.ngram_counts(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 and counts.sum() > 2 * len(text)


def plain_decision(model, counts):
    """The same decision, one bit and one language at a time."""
    seen = sum(counts)
    losses = []
    for code in model.codes:
        loss = 0.0
        for bit, wanted in enumerate(code):
            margin = sum(c * model.weights[f, bit] for f, c in enumerate(counts) if c) / max(seen, 1) * min(seen, 400) ** 0.5
            loss += model.trust[bit] * np.log1p(np.exp(-wanted * margin))
        losses.append(loss)
    belief = [np.exp(min(losses) - loss) for loss in losses]
    return losses.index(min(losses)), max(belief) / sum(belief)


def test_decision_matches_a_plain_one(spark):
    words = {"en": "the cat and the dog", "de": "der Hund und die Katze", "fr": "le chien et le chat", "es": "el perro y el gato", "it": "il cane e il gatto"}
    model = li.learn_languages(spark.createDataFrame([(i, t, l, "") for i, (l, t) in enumerate(words.items())], SCHEMA))
    for text in [*words.values(), "", "x", "der cat et il", "gato " * 300]:
        counts = li.ngram_counts(text.encode())
        best, first, _ = model.decide(counts[None])
        expected, belief = plain_decision(model, counts.tolist())
        assert best[0] == expected and abs(first[0] - belief) < 1e-9


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = li.learn_languages(docs.where(~held_out))
    found = li.identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97, right


def test_odd_rows(spark):
    rows = [(i, t, l, None) for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chien et le chat", None), ("x", "en")] * 5)]
    model = li.learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ("de", "en")
    odd = [(1, None, None, ""), (2, "", None, ""), (3, "12 -- ²", None, ""), (None, "THE DOG " * 50_000, None, ""), (5, "und die", "en", ""), (5, "und die", "en", "")]
    found = {(r[0], r[1]) for r in li.identify_languages(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert found == {(1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "de")}


def test_no_or_one_language(spark):
    empty = spark.createDataFrame([], SCHEMA)
    text = spark.createDataFrame([(1, "the cat", "en", "")], SCHEMA)
    assert li.identify_languages(text, li.learn_languages(empty)).first()["lang_pred"] == "und"
    assert li.identify_languages(text, li.learn_languages(text)).first()["lang_pred"] == "en"
    assert li.identify_languages(empty, li.learn_languages(text)).count() == 0


def test_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        li.learn_languages(spark.createDataFrame([(i, "a", str(i), "") for i in range(3)], SCHEMA), most=2)
