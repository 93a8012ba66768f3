import hashlib
import re
import zlib

import pytest
from wayline.llm import runs

from tests.llm.test_centroids import plain_clusters
from tests.llm.test_personal_data import plain as plain_personal


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] or "" for r in runs.documents(spark, small_dir).collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows(df, texts):
    found = df.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    return found


def check_spans(found, texts, kinds, plain):
    for r in found:
        base = plain(texts[r["doc_id"]])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r["base_sha256"] == sha(joined)
        assert [r[f"n_{k}"] for k in kinds] == [sum(b[0] == k for b in base) for k in kinds]
        assert set(filter(None, joined.split(","))) <= set(r["spans"].split(","))


def test_personal_data(spark, small_dir, texts):
    kinds = ["email", "ip", "card", "phone"]
    found = rows(runs.personal_data_findings(spark, small_dir), texts)
    check_spans(found, texts, kinds, lambda t: [(kinds[k], a, b) for a, k, b in plain_personal(t)])


def test_tokens(spark, small_dir, texts):
    for r in rows(runs.token_digests(spark, small_dir), texts):
        assert r["decoded_sha256"] == sha(texts[r["doc_id"]])
        assert (r["n_tokens"] == 0) == (not texts[r["doc_id"]])


def test_shards(spark, small_dir, texts):
    for r in rows(runs.shard_assignment(spark, small_dir), texts):
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)


def test_exact_duplicates(spark, small_dir, texts):
    largest = {}
    for i, t in texts.items():
        key = re.sub("[A-Z]", lambda m: m[0].lower(), t)
        largest[key] = max(i, largest.get(key, i))
    found = rows(runs.exact_duplicate_groups(spark, small_dir), texts)
    assert {r["doc_id"] for r in found if r["kept"]} == set(largest.values())


def test_held_out_parts(spark, small_dir, texts):
    part = lambda i, n: zlib.crc32(str(i).encode()) % n
    assert all(r["held_out"] == (part(r["doc_id"], 4) == 2) for r in rows(runs.languages(spark, small_dir), texts))
    scores = rows(runs.language_model_scores(spark, small_dir), texts)
    assert all(r["held_out"] == (part(r["doc_id"], 10) == 0) for r in scores)


def test_licences_and_leaks(spark, small_dir, texts):
    assert len(rows(runs.licence_findings(spark, small_dir), texts)) == len(texts)
    leaks = {(r["doc_id"], r["item_id"]) for r in runs.benchmark_leaks(spark, small_dir).collect()}
    squeeze = lambda t: " ".join(t.lower().split())
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    assert leaks >= {(i, b["item_id"]) for i, t in texts.items() for b in bench if squeeze(b["text"]) in squeeze(t)}


def test_vector_clusters(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, runs.vector_clusters(spark, small_dir).collect())) == plain_clusters(rows)
