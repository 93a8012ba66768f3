"""Exact duplicates found with counting quotient filters.

Each task counts the fingerprints of its own documents in quotient filters: the
leading bits of a fingerprint (the quotient) name a filter, which holds the
remaining bits (the remainders) in sorted order with a count for each. Filters of
the same quotient merge without loss by merging their sorted remainders and
adding the counts, so a text repeated a billion times reaches the merge as one
entry per task. Only documents whose fingerprint counts more than one are then
compared over all their bytes, by length and SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.stored import stored

#: Documents per quotient, and so the most entries that one merge holds.
FILTER_ENTRIES = 1 << 16
_HELD = 1 << 20


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or b"").lower() for t in batch.column(1).cast(pa.binary()).to_pylist()]  # bytes: A-Z only
        digests = [hashlib.sha256(t).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            ["id", "fingerprint", "digest", "n_bytes"],
        )


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]]))
    return fingerprints[first], np.add.reduceat(counts, first)


def _build(quotient_bits: int):
    shift = np.uint64(64 - quotient_bits)

    def filters(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        quotients = (fingerprints >> shift).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1]]))
        remainders = fingerprints & np.uint64((1 << (64 - quotient_bits)) - 1)
        bounds = list(zip(first, [*first[1:], len(quotients)]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[first]),
                pa.array([remainders[a:b].tobytes() for a, b in bounds], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(0).to_numpy().view(np.uint64)
            held = counted(np.concatenate([held[0], new]), np.concatenate([held[1], np.ones(len(new), np.int64)]))
            if len(held[0]) > _HELD:
                yield filters(*held)
                held = np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(held[0]):
            yield filters(*held)

    return build


def _merge(quotient_bits: int):
    def merge(rows: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(rows["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)
        remainders, counts = counted(remainders, counts)
        quotient = np.uint64(rows["quotient"][0].as_py())
        repeated = (remainders | (quotient << np.uint64(64 - quotient_bits)))[counts > 1]
        return pa.table({"fingerprint": repeated.view(np.int64)})

    return merge


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a missing
    text counts as empty. Of equal texts the row with the largest id stays.
    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (hex, of the lower-cased text). Rows without an id are counted but stay only
    where no row of the group has one, with a NULL ``keep_id``. Repeated rows
    with the same id have the same decision. Other columns are not looked at.
    """
    rows = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    digests = stored(rows.mapInArrow(_digests, "id long, fingerprint long, digest binary, n_bytes long"), "digests")
    quotient_bits = max(1, (digests.count() // FILTER_ENTRIES).bit_length() + 1)

    filters = digests.select("fingerprint").mapInArrow(
        _build(quotient_bits), "quotient long, remainders binary, counts binary"
    )
    repeated = filters.groupBy("quotient").applyInArrow(_merge(quotient_bits), "fingerprint long")
    groups = (
        digests.join(repeated, "fingerprint")
        .groupBy("digest", "n_bytes")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    found = digests.join(groups, ["digest", "n_bytes"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
