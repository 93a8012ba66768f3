"""Corpus operators applied to the tables of a folder.

Every function takes the session and the folder holding the Parquet tables. It
returns one row per document or vector, texts reduced to digests and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import maxent_lm, personal_data, secrets_ledger
from wayline.llm.byte_pairs import decode, encode, rank_lines
from wayline.llm.centroids import cluster_vectors
from wayline.llm.decontamination import find_leaks
from wayline.llm.exact_duplicates import exact_duplicates
from wayline.llm.language_id import identify_languages, learn_languages
from wayline.llm.licences import find_licences
from wayline.llm.near_duplicates import near_duplicates
from wayline.llm.secrets_ledger import scan_secrets
from wayline.llm.shards import assign_shards
from wayline.workspace import new_folder


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are linked by a similarity of 0.8 or more."""
    return near_duplicates(documents(spark, sf_dir))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts and the row of each that stays."""
    return exact_duplicates(documents(spark, sf_dir))


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards, and where they would be with 25."""
    return assign_shards(documents(spark, sf_dir), 24)


def _span_text(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a digest of their positions, and the positions of all findings."""
    base = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    found_kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(F.col("findings")).alias("spans")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger: counts and positions by kind."""
    return _span_digests(scan_secrets(documents(spark, sf_dir), new_folder(spark, "secret-ledger")), secrets_ledger.BASE)


def _part(parts: int) -> Column:
    """A fixed part of the documents, from the checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, sf_dir)
    model = learn_languages(docs.where(_part(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = rank_lines(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(documents(spark, sf_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = documents(spark, sf_dir)
    scores = maxent_lm.score(docs, maxent_lm.learn(docs.where(_part(10) != 0)))
    return scores.withColumn("held_out", _part(10) == 0)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and the positions of all spans."""
    found = personal_data.find_personal_data(documents(spark, sf_dir))
    return _span_digests(found, personal_data.BASE)


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    found = find_licences(documents(spark, sf_dir))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embedding vectors in eight clusters, after ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
