import zlib

import numpy as np
from wayline.llm.shards import assign_shards, jump_hash


def plain_jump(key, shards):
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_the_plain_loop_and_moves_little():
    keys = np.concatenate([np.arange(-50, 3000), [2**63 - 1, -(2**63)]])
    for shards in (1, 2, 24):
        assert jump_hash(keys, shards).tolist() == [plain_jump(int(k) % 2**64, shards) for k in keys]
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(before).min() > 80


def test_slots_have_no_gaps(spark):
    rows = [(i, None if i % 7 == 0 else "é" * (i % 5), "clash") for i in range(500)] + [(3, "again", ""), (3, "again", ""), (None, "", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    found = assign_shards(df, 24).collect()
    assert len(found) == len(rows)
    for shard in range(24):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    row = next(r for r in found if r["doc_id"] == 4)
    assert (row["size"], row["text_crc32"], row["law"]) == (16, zlib.crc32("éééé".encode()), "key")
    assert next(r for r in found if r["doc_id"] == 7)[1:3] == (8, 0)
    assert assign_shards(df.limit(0), 24).count() == 0
