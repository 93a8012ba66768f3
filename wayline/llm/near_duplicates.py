"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Comparing all pairs is out of the question, so the join works on
parity sketches, arrays into which every shingle of a document is XORed:

* A *cell sketch* deals the shingles into more cells than two similar sets may
  differ in shingles. Every shingle that only one set has spoils one cell, so at
  least one cell of two similar sets is equal, and a join on cells finds every
  similar pair. The number of cells follows the size band of the documents.
* A *bit sketch* flips one bit per shingle. The Hamming distance of two of them
  never exceeds the number of shingles by which the sets differ, so it clears
  unrelated documents that merely share a passage without a look at their sets.

What remains is checked on the full sets. Groups are never expanded into pairs:
equal sets are one entry from the start, and within a group each document is
compared with those that no earlier one has reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.components import components
from wayline.llm.stored import stored
from wayline.llm.word_arrays import mix, shingle_sets

#: Bytes of sketches or sets that one task compares at once; larger groups are dealt out in blocks.
GROUP_BYTES = 64 << 20
#: In groups of more sets, those of up to SHORT_SET shingles are split by their rarest shingles.
SPLIT_SETS = 1000
SHORT_SET = 32
_REMEMBERED = 1 << 20


class SizeBands:
    """Size bands and the most shingles by which two similar sets can differ."""

    def __init__(self, percent: int):
        if not 51 <= percent <= 100:  # at 50, a set can be half of its partner: every cell may be spoilt
            raise ValueError("percent must be from 51 to 100")
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(max(lows[-1] + 1, lows[-1] * 3 // 2, lows[-1] * 100 // percent))
        self.lows = np.array(lows)
        self._cells: dict[int, int] = {}

    def difference(self, both: int) -> int:
        """The most shingles outside the intersection, for two sets of ``both`` shingles together."""
        return both * (100 - self.percent) // (100 + self.percent)

    def cells(self, band: int) -> int:
        """Cells enough for any set with partners in the band to fill more of them than may differ, about every other time."""
        if band not in self._cells:
            top = int(self.lows[band + 1]) - 1
            widest = self.difference(2 * top)
            cells = widest + 1 + widest // 30 + isqrt(widest // 30)
            sizes = np.unique(np.linspace(-(-int(self.lows[band]) * self.percent // 100), top, 64).astype(np.int64))
            most = np.array([self.difference(n + min(top, n * 100 // self.percent)) for n in sizes.tolist()])
            sizes, most = sizes[most > 0], most[most > 0]
            while np.any(-cells * np.expm1(sizes * np.log1p(-1 / cells)) < most + 0.5):
                cells += cells // 4 + 1
            self._cells[band] = cells
        return self._cells[band]

    def of(self, n: int) -> Iterator[tuple[int, int, int]]:
        """Each band in which a set of n shingles can have partners: its number, its cells, and the most differing cells."""
        own = int(np.searchsorted(self.lows, n, side="right")) - 1
        largest = n * 100 // self.percent
        for band in (own, own + 1):
            if largest < self.lows[band]:
                continue
            top = int(self.lows[band + 1]) - 1
            most = self.difference(n + min(top, largest))
            if most:
                yield band, self.cells(band), most


def cell_signatures(shingles: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Hashes of a set's cells, of which two similar but unequal sets share at least one.

    Among the first ``most + 1`` filled cells of either set there is an equal one.
    A set with fewer filled cells gives all it has and is dealt out again under
    another seed, until it has enough; its partners do the same or already had enough.
    """
    found = []
    for band, cells, most in bands.of(len(shingles)):
        for seed in count():
            x = shingles if seed == 0 else np.sort(mix(shingles ^ mix(np.array([seed], dtype=np.uint64))))
            cell = ((x >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            parity = np.bitwise_xor.reduceat(x, first)[: most + 1]
            place = cell[first[: most + 1]] + np.uint64((band << 40) + (seed << 48))
            found.append(mix(parity ^ mix(place + np.uint64(1))))
            if len(first) > most:
                break
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per bit, with two to four bits for each shingle."""
    bits = max(64, 2 << (len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def _set_key(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _measure(size: int) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).cast(pa.binary()).to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([bit_sketch(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) if 0 < len(s) <= SHORT_SET else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "sketch", "shingles"],
            )

    return measure


def _sign(size: int, percent: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(percent), set()
        for batch in batches:
            keys, signatures = [], []
            for s in shingle_sets(batch.column(0).cast(pa.binary()).to_pylist(), size):
                key = _set_key(s) if len(s) else None
                if key is None or key in seen:  # equal sets have equal signatures
                    continue
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(key)
                found = cell_signatures(s, bands)
                signatures.append(found)
                keys.append(np.full(len(found), key, dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(keys))],
                    ["signature", "set_key"],
                )

    return sign


def _split(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (grp, set_key) with the short sets of large groups dealt to smaller ones.

    A passage that many short texts share gives them equal cells, however little else
    they have in common. Sets in order of how rare a shingle is in the group: two similar
    ones share a shingle among the first that either could lack, and one more. So they
    meet under a rare shingle, and texts with only the passage in common do not. Sets
    that can have longer partners also stay in the large group.
    """
    large = stored(members.groupBy("grp").count().where(F.col("count") > SPLIT_SETS).select("grp"), "large-groups")
    if large.isEmpty():
        return members
    short = sets.where("shingles IS NOT NULL").groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    within = members.join(large, "grp").join(short, "set_key", "left")
    long_partner = F.floor(F.size("shingles") * 100 / percent) > SHORT_SET
    staying = within.where(F.col("shingles").isNull() | long_partner).select("grp", "set_key")
    each = within.select("grp", "set_key", F.explode("shingles").alias("shingle"))
    ranked = each.join(each.groupBy("grp", "shingle").count(), ["grp", "shingle"]).groupBy("grp", "set_key").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked")  # SHORT_SET at most
    )
    first = F.size("ranked") - F.ceil(F.size("ranked") * percent / 100).cast("int") + 1
    rare = F.explode(F.slice("ranked", F.lit(1), first))
    split = ranked.select("grp", "set_key", rare.alias("rare")).select(F.xxhash64("grp", "rare.shingle").alias("grp"), "set_key")
    return members.join(large, "grp", "left_anti").union(staying).union(split)


def _spread(groups: DataFrame, weight: str) -> DataFrame:
    """Adds ``part``: groups over GROUP_BYTES meet in blocks, each pair of blocks in a part of its own."""
    sizes = groups.groupBy("grp").agg(F.ceil(F.sum(weight) / GROUP_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        groups.join(sizes, "grp")
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .drop("blocks", "block", "other")
    )


def _reach(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The group of each of n items; ``near(i, rest)`` says which of the rest are linked with i.

    Every item is compared once with those not reached yet, so a group of copies
    costs a few comparisons an item and leaves no link out.
    """
    group = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        root, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            linked = near(queue.pop(), rest)
            group[rest[linked]] = root
            queue.extend(rest[linked])
            rest = rest[~linked]
    return group


def _near_sketches(sizes: np.ndarray, data: list[bytes], percent: int) -> Callable:
    """Which sets may be similar: those whose sketches differ in no more bits than similar sets may in shingles."""
    raw = [np.frombuffer(s, dtype=np.uint64) for s in data]
    lengths = np.array([len(r) for r in raw])
    place, stacks = np.zeros(len(raw), dtype=np.int64), {}
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        place[at] = np.arange(len(at))
        stacks[int(length)] = np.stack([raw[i] for i in at])

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(rest), dtype=bool)
        most = (sizes[rest] + sizes[i]) * (100 - percent) // (100 + percent)
        fits = np.abs(sizes[rest] - sizes[i]) <= most
        own = raw[i]
        for length in (len(own) // 2, len(own), len(own) * 2):
            at = np.flatnonzero(fits & (lengths[rest] == length)) if length in stacks else ()
            if not len(at):
                continue
            theirs, mine = stacks[length][place[rest[at]]], own
            if length < len(own):  # the halves of a sketch XORed are the sketch of half the length
                mine = own[:length] ^ own[length:]
            elif length > len(own):
                theirs = theirs[:, : len(own)] ^ theirs[:, len(own) :]
            hit[at] = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64) <= most[at]
        return hit

    return near


def _near_sets(sizes: np.ndarray, data: list[bytes], percent: int) -> Callable:
    """Which sets are similar, by the size of the intersection."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.frombuffer(b"".join(data), dtype=np.uint64), return_inverse=True)
    flag = np.zeros(int(ids.max()) + 1, dtype=bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = ids[starts[i] : starts[i + 1]]
        flag[own] = True
        shared = np.fromiter((np.count_nonzero(flag[ids[starts[j] : starts[j + 1]]]) for j in rest), np.int64, len(rest))
        flag[own] = False
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    return near


def _links_in_groups(members: DataFrame, prepare: Callable, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the sets which ``prepare`` finds near within each (grp, part).

    ``members`` also has set_key, n_shingles and data. A task reads its groups in
    order and holds one at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            tables = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
            if not tables:
                return
            table = pa.concat_tables(tables)
            group, part, keys, sizes = (table[c].to_numpy() for c in ("grp", "part", "set_key", "n_shingles"))
            edges = np.flatnonzero((group[1:] != group[:-1]) | (part[1:] != part[:-1])) + 1
            edges = np.concatenate([[0], edges, [len(group)]] if batch is None else [[0], edges])
            held = table.slice(edges[-1])
            data = table["data"].slice(0, edges[-1]).to_pylist()
            found = []
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                reached = _reach(b - a, prepare(sizes[a:b], data[a:b], percent))
                linked = np.flatnonzero(reached != np.arange(b - a))
                found.append((keys[a + linked], keys[a + reached[linked]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.select("grp", "part", "set_key", "n_shingles", "data").repartition(tasks, "grp", "part")
    return rows.sortWithinPartitions("grp", "part").mapInArrow(compare, "a long, b long")


def _hashed_sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column(1).cast(pa.binary()).to_pylist(), size)
            # an id that stands on several rows also brings texts that were not asked for
            kept = [(k, s.tobytes()) for k, s in zip(batch.column(0).to_pylist(), found) if len(s) and _set_key(s) == k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.binary())],
                ["set_key", "data"],
            )

    return sets


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Returns one row per row of ``documents``: the id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A document without
    text or words has an empty set, links with nothing and is its own component.
    Rows without an id take part in no group and have no component. Repeated
    rows stay, and other columns of ``documents`` are not looked at.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(
        docs.mapInArrow(_measure(size), "id long, n_shingles long, set_key long, sketch binary, shingles array<long>"),
        "shingle-sets",
    )
    named = sets.where("id IS NOT NULL AND set_key IS NOT NULL")

    signatures = docs.where("id IS NOT NULL").select("text").mapInArrow(_sign(size, percent), "signature long, set_key long")
    leader = F.min("set_key").over(Window.partitionBy("signature"))
    families = signatures.withColumn("grp", leader).where("grp <> set_key").select("grp", "set_key").distinct()
    families = stored(families, "families")
    members = families.union(families.select("grp", F.col("grp").alias("set_key")).distinct())

    members = _split(members, named, percent)

    by_set = named.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("data"))
    sketched = members.join(by_set.drop("id"), "set_key").withColumn("weight", F.length("data") + 100)
    blocks = components(_links_in_groups(_spread(sketched, "weight"), _near_sketches, percent))
    blocks = blocks.union(blocks.select("component", "component").distinct())
    chosen = blocks.join(by_set, blocks["node"] == by_set["set_key"]).select(
        F.col("component").alias("grp"), "set_key", "id", "n_shingles", (8 * F.col("n_shingles") + 100).alias("weight")
    )
    full = docs.join(chosen.select("id", "set_key"), "id").select("set_key", "text")
    full = full.mapInArrow(_hashed_sets(size), "set_key long, data binary")
    linked = components(_links_in_groups(_spread(chosen, "weight").join(full, "set_key"), _near_sets, percent))

    grouped = sets.join(linked, sets["set_key"] == linked["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "set_key").alias("grp")
    )
    least = grouped.where("id IS NOT NULL AND grp IS NOT NULL").groupBy("grp").agg(F.min("id").alias("least"))
    return grouped.join(least, "grp", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"),
    )
