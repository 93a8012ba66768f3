import random
import re

import numpy as np
import pytest
from wayline.llm import near_duplicates as nd
from wayline.llm.word_arrays import shingle_sets, word_hashes

SCHEMA = "doc_id long, text string, component_id string"


def plain_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent=80):
    sets = {i: plain_set(t) for i, t in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[:x]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                least[max(a, b)] = min(a, b)
    return {(i, len(sets[i]), root(i)) for i in ids}


def made_up_documents():
    """Random word lists with chains of edited copies, a passage in every third text, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for n in [5, 6, 7, 9, 14, 25, 40, 90, 200, 700]:
        for _ in range(6):
            words = rng.choices(vocabulary, k=n)
            if rng.random() < 0.33:
                words[n // 2 : n // 2] = passage
            for _ in range(7):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(rng.choice([0, 1, 1, 2, max(1, n // 60)])):
                    at = rng.randrange(len(words))
                    words[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], [words[at], "new"]])
    texts += [None, "", " \n\t", "One", "one", "ONE two", "é É", "x " * 5000, "x " * 4000, "a\x00b c d e f", "a b c d e f"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_matches_brute_force(spark, monkeypatch):
    rows = made_up_documents()
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    expected = brute_force(rows)
    assert {tuple(r) for r in nd.near_duplicates(df).collect()} == expected
    assert len({c for _, _, c in expected}) < len(rows) - 100


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "GROUP_BYTES", 2000)
    rows = made_up_documents()[:200]
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    assert {tuple(r) for r in nd.near_duplicates(df).collect()} == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, "a b", ""), (2, "a b", ""), (2, "a b", ""), (4, "A B", "")], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicates(df).collect()), key=str) == [(2, 1, 2), (2, 1, 2), (4, 1, 2), (None, 1, None)]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    bands = nd.SizeBands(80)
    for n in [5, 8, 9, 13, 19, 20, 60, 300]:
        for _ in range(200):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            drop = rng.integers(0, n // 9 + 1)
            b = np.unique(np.concatenate([a[rng.permutation(n)[drop:]], rng.integers(0, 1 << 63, drop).astype(np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared) and not np.array_equal(a, b):
                assert np.isin(nd.cell_signatures(a, bands), nd.cell_signatures(b, bands)).any()


@pytest.mark.parametrize("percent", [51, 55, 60, 66, 70, 74, 75, 80, 90, 99, 100])
def test_similar_sets_meet_at_every_threshold(percent):
    rng, bands = np.random.default_rng(percent), nd.SizeBands(percent)
    edges = [int(bands.lows[b]) + d for b in range(1, 13) for d in (-1, 0)]
    for n in [*edges, *edges, 5000]:
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        cut = n - max(1, -(-n * percent // 100))
        extra = rng.integers(0, 1 << 63, cut).astype(np.uint64)
        for b in (a[cut:], np.concatenate([a, extra]), np.concatenate([a[cut // 2 :], extra[: cut // 2]])):
            b = np.unique(b)
            shared = len(np.intersect1d(a, b))
            if 100 * shared < percent * (len(a) + len(b) - shared) or np.array_equal(a, b):
                continue
            assert np.isin(nd.cell_signatures(a, bands), nd.cell_signatures(b, bands)).any()


def test_matches_brute_force_at_a_low_threshold(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert {tuple(r) for r in nd.near_duplicates(df, percent=60).collect()} == brute_force(rows, 60)


def test_short_texts_with_a_common_passage_are_split(spark, monkeypatch):
    monkeypatch.setattr(nd, "SPLIT_SETS", 20)
    rng = random.Random(7)
    common = " ".join(f"c{i}" for i in range(8))
    rows = [(i, f"{common} {rng.randrange(10**6)} {rng.randrange(10**6)} x{i // 3}") for i in range(400)]
    rows += [(1000 + i, f"{common} a b c d e f g h i j k l {i % 4} m n {i // 90}") for i in range(200)]
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    assert {tuple(r) for r in nd.near_duplicates(df).collect()} == brute_force(rows)


def test_groups_of_unrelated_short_texts_do_not_grow(spark):
    rng, largest = random.Random(8), []
    for n in (1500, 6000):
        sets = [(1, i, [*range(4), *(rng.randrange(10, 1 << 40) for _ in range(3))]) for i in range(n)]
        sets += [(1, n + i, [*range(4), 5, 6, 7 + i % 2]) for i in range(3)]
        df = spark.createDataFrame(sets, "grp long, set_key long, shingles array<long>")
        groups = nd._split(df.select("grp", "set_key"), df, 80).groupBy("grp").count()
        largest.append(groups.agg({"count": "max"}).first()[0])
    assert largest == [3, 3]


def test_word_hashes_split_on_blanks_only():
    hashes, offsets = word_hashes([b"Ab  ab\tAB\n", None, "É é".encode(), b""])
    assert list(np.diff(offsets)) == [3, 0, 2, 0]
    assert len(set(hashes[:3])) == 1 and hashes[3] != hashes[4]
    assert [len(s) for s in shingle_sets([b"a b c d e f", b"a", b"", b"a a a a a a a"])] == [2, 1, 0, 1]
