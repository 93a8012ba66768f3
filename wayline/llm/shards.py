"""Assign documents to shards with jump consistent hashing.

The shard follows from a document's id and the number of shards alone, with no
table of ring positions to keep. When a shard is appended, the only documents
that move are the ones which go to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Blocks in which the documents of a shard are numbered side by side.
BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keys = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    with np.errstate(over="ignore"):
        while len(moving):
            shard[moving] = jump[moving]
            keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
            step = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
            jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
            moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """``jump_hash`` of a long column; NULL counts as 0."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.coalesce(key, F.lit(0).cast("long")))


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and position of every row.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``law`` ("key"), ``shard``, ``slot`` (from 0 without gaps in
    each shard) and ``grown_shard``, the shard with one shard more. A missing
    text has size 8 and the checksum of an empty one. Repeated rows get slots of
    their own, rows without an id are placed as id 0.
    """
    key = F.col(id_col).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(F.coalesce(key, F.lit(0))), F.lit(BLOCKS)).alias("block")
    placed = documents.select(
        key.alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        block,
    )
    counts = documents.select(shard_of(key, shards).alias("shard"), block).groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(order) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
