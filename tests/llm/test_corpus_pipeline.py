import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_what_they_should_and_nothing_else(spark, small_dir, scratch_dir):
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    item = bench.orderBy(F.length("text").desc()).first()["text"]
    words = [f"w{i}x" for i in range(300)]
    clean = " ".join(words)
    near = " ".join(words[:150] + ["other"] + words[151:])
    rows = [
        (1, clean, "en"), (2, clean.upper(), "en"), (3, near, None), (4, None, None), (5, "", "de"), (6, "123 456", "de"),
        (7, "one two three " + item + " four", "en"), (8, "der Hund und die Katze", "de"), (None, "ein Text ohne Nummer", None),
    ]
    docs = spark.createDataFrame([(*r, "src", 0, "more") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    bench.write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        assert after.columns == docs.columns
        docs = after
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert kept == [{1, 2, 3, 7, 8, None}, {2, 3, 7, 8, None}, {2, 7, 8, None}, {2, 8, None}]
    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in tokens.where("n_tokens = size(tokens) AND n_tokens > 0").collect()} == {2, 8, None}


def test_texts_stay_when_no_row_names_its_language(spark, scratch_dir):
    rows = [(1, "one two", None), (2, "été", None), (3, None, None), (4, "", None), (5, "123 456", None), (None, "字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified(spark, docs, scratch_dir)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, None}
