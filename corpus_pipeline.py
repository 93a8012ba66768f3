"""Prepare the documents of a folder for language-model training, stage by stage.

Each stage reads all that its predecessor kept, from Parquet, and returns the
rows it keeps; the last one returns the token ids of every remaining document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import decontamination
from wayline.llm.byte_pairs import encode, rank_lines
from wayline.llm.exact_duplicates import exact_duplicates
from wayline.llm.language_id import UNDETERMINED, language_of, learn_languages
from wayline.llm.near_duplicates import near_duplicates
from wayline.llm.stored import stored

#: Up to this many ids (8 bytes each) are sent to every task, so that the texts stay where they are.
SENT_IDS = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``dropped``; rows without an id stay."""
    dropped = stored(dropped.select("doc_id").distinct(), "dropped")
    if dropped.count() <= SENT_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; texts that are missing or have no letters go.

    Where no row names its language none can be learned, and every text with letters stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = language_of(F.col("text"), model)
    return docs.where(language["lang_pred"] != UNDETERMINED)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, tokens``."""
    ranks = rank_lines(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode(docs, ranks).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("language", identified),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_leaks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
