import random

import numpy as np
from wayline.llm import decontamination as dc

SCHEMA = "doc_id long, text string, item_id string"
LETTERS = "abcdefghij klmno "


def made_up(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=n)).split())


def plain_edits(item, text, length):
    """Least edits between any ``length`` bytes of the item, or all of a shorter one, and any part of the text."""
    length = min(length, len(item))
    passages = np.array([list(item[a : a + length]) for a in range(len(item) - length + 1)])
    letters, places = np.array(list(text), dtype=int), np.arange(len(text) + 1)
    row = np.zeros((len(passages), len(text) + 1), dtype=int)
    for i in range(length):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (letters != passages[:, i : i + 1]))
        row = np.minimum.accumulate(new - places, axis=1) + places
    return row.min()


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], ["z"], [letters[at], "z"]])
    return "".join(letters)


def test_matches_a_plain_alignment_of_every_passage():
    rng = random.Random(4)
    items = [made_up(rng, n) for n in (30, 50, 70, 100, 150, 330)]
    segments = dc.Segments.of([i.encode() for i in items], 96, 48, 8)
    texts, expected = [], {}
    for k in range(90):
        item = rng.choice(items[1:])
        start = rng.choice([0, 0, rng.randrange(max(1, len(item) - 90))])
        quote = edited(rng, item[start : start + rng.choice([96, 100, 120, 400])], rng.randrange(14))
        texts.append(made_up(rng, rng.choice([0, 5, 100])) + quote + made_up(rng, rng.choice([0, 90])))
    for number, text in enumerate(texts):
        for item, wording in enumerate(items[1:], start=1):
            edits = plain_edits(wording.encode(), dc.normalised(text), 96)
            if edits <= min(96, len(wording)) * 8 // 100:
                expected[number, item] = edits
    found = {}
    for number, item, edits in segments.search(texts):
        found[number, item] = min(edits, found.get((number, item), edits))
    assert found == expected
    assert 20 < len(expected) < 90 * 5


def test_finds_a_quote_from_anywhere_in_an_item():
    rng = random.Random(5)
    item = made_up(rng, 300)
    segments = dc.Segments.of([item.encode()], 96, 48, 8)
    # a blank at the end of a text does not count, which costs a quote up to two edits
    quotes = [item[a : a + 96] for a in range(len(item) - 95)]
    assert {n for n, _, edits in segments.search(quotes) if edits <= 2} == set(range(len(quotes)))


def test_documents(spark, monkeypatch):
    rng = random.Random(6)
    items = [made_up(rng, 200) for _ in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "short"), (None, items[0])], "item_id long, text string")
    clean = made_up(rng, 3000)
    long_text = clean * 1500 + items[3].upper().replace(" ", "\n\n") + clean
    rows = [(1, None), (2, ""), (3, clean), (4, clean[:100] + items[2] + clean), (5, long_text), (5, long_text), (None, items[4][:120])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    expected = [(4, 2, 0), (5, 3, 0), (5, 3, 0), (None, 4, 0)]
    assert sorted(map(tuple, dc.find_leaks(df, bench).collect()), key=str) == expected
    clean_ids = [r["doc_id"] for r in dc.without_leaks(df, bench).collect()]
    assert sorted(clean_ids) == [1, 2, 3] and dc.without_leaks(df, bench).columns == df.columns
    monkeypatch.setattr(dc, "BLOCK_BYTES", 900)
    assert sorted(map(tuple, dc.find_leaks(df, bench).collect()), key=str) == expected
    assert sorted(r["doc_id"] for r in dc.without_leaks(df, bench).collect()) == [1, 2, 3]


def test_short_items_are_found_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "What  is"), (3, "gold"), (4, " \n"), (5, "é É é"), (6, "x " * 23)], "item_id long, text string")
    texts = ["so WHAT is\n2 + 2? he said", "what island", "golden", "Gold", "what is", "É é é", "é É é!", "x " * 22, "x " * 30, None]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    words = lambda t: " ".join(t.encode().lower().decode().split())
    expected = {
        (i, b["item_id"], 0) for i, t in enumerate(texts) for b in bench.collect()
        if t and words(b["text"]) and f" {words(b['text'])} " in f" {words(t)} "
    }
    assert len(expected) == 5
    assert {tuple(r) for r in dc.find_leaks(docs, bench).collect()} == expected


def test_no_block_of_a_large_benchmark_is_larger_than_others(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_BYTES", 4000)
    rng, sizes, build = random.Random(9), [], dc.Segments.of
    monkeypatch.setattr(dc.Segments, "of", lambda items, *rest: (sizes.append(sum(map(len, items))), build(items, *rest))[1])
    items = [made_up(rng, 300) for _ in range(100)] + [made_up(rng, 20_000)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    quotes = [items[100][a : a + 110] for a in range(0, 19_000, 777)] + [i[50:200] for i in items[:100]]
    docs = spark.createDataFrame([(i, q, "") for i, q in enumerate(quotes)], SCHEMA)
    assert {r["doc_id"] for r in dc.find_leaks(docs, bench).collect()} == set(range(len(quotes)))
    assert len(sizes) > 10 and max(sizes) < 3 * 4000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text", "")], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_leaks(docs, bench).count() == 0
    assert dc.find_leaks(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
