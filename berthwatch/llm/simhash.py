"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; texts whose fingerprints differ in few bits are
near duplicates.  Fingerprints are dealt to shards by vantage-point trees: each
node holds a vantage point and a radius and parts the fingerprints into those
within the radius and those beyond it.  By the triangle inequality, only
fingerprints just beyond the radius can have a partner within it, so only these
go to both sides.  Every shard then compares its fingerprints bit by bit.

Distances between unrelated 64-bit fingerprints lie close together, so that one
tree over all bits would send most fingerprints to both sides.  There are
therefore several trees, each over its own share of the bits.  Two fingerprints
that differ in at most `max_bits` bits differ in at most max_bits // trees bits
of some share, and that tree brings them together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .components import components
from .storage import stored

HASH_SEED = 42
TREES = 3
#: Fingerprints a shard should hold, and at most how many it compares in one task.
SHARD_SIZE = 1_000
SLICE_SIZE = 20_000
#: The trees are fitted on a sample of at most so many fingerprints; all are dealt by them.
MAX_SAMPLE = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in over half the XXH64 hashes of the text's word shingles.

    A-Z are lower-cased.  Repeated shingles count each time; a text with fewer
    words than a shingle is one shingle, and a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = np.append(0, ends[:-shingle_words]).tolist()
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[a:a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id and print (the fingerprint as a signed long), one row per input row."""
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "print"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(over_batches, f"id {source.schema['id'].dataType.simpleString()}, print bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_bits` bits.

    Returns one row per input row: the id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest id that can be reached, its own included.
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = components(links(distinct, max_bits))
    of_print = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "id", F.coalesce("root", "print").alias("root"))
    smallest = of_print.groupBy("root").agg(F.min("id").alias("component_id"))
    found = of_print.join(smallest, "root").select("print", "component_id")
    return prints.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `max_bits` bits apart.

    Each shard links its groups as a forest, never as all pairs.
    """
    count = distinct.count()
    share = min(1.0, MAX_SAMPLE / max(count, 1), max(0.05, 2_000 / max(count, 1)))
    sample = np.array([r["print"] for r in distinct.where(
        F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("print").collect()],
        np.int64).view(np.uint64)
    forest = [grow_tree(sample, mask, max_bits // TREES, count / max(len(sample), 1)) for mask in _bit_shares(TREES)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            shards, blocks = [], []
            for number, tree in enumerate(forest):
                for shard, own in tree.deal(prints):
                    shards.append(f"{number}:{shard}")
                    blocks.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.string()), pa.array(blocks, pa.binary())],
                                             ["shard", "prints"])

    return (distinct.select("print").mapInArrow(deal, "shard string, prints binary")
            .groupBy("shard").applyInArrow(_linker(max_bits), "a bigint, b bigint"))


def _linker(max_bits: int) -> Callable[[pa.Table], pa.Table]:
    def link(shard: pa.Table) -> pa.Table:
        prints = np.unique(np.frombuffer(b"".join(shard["prints"].to_pylist()), np.uint64))
        parent = linked(prints, max_bits)
        own = np.flatnonzero(parent != np.arange(len(prints)))
        return pa.table({"a": prints[own].view(np.int64), "b": prints[parent[own]].view(np.int64)})

    return link


def linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first one of its group within this array."""
    parent = np.arange(len(prints))
    step = max(1, (1 << 21) // max(len(prints), 1))
    for a in range(0, len(prints), step):
        near = np.bitwise_count(prints[a:a + step, None] ^ prints[None, a:]) <= max_bits
        i, j = np.nonzero(near)
        i, j = i[i < j] + a, j[i < j] + a
        while len(i):
            x, y = parent[i], parent[j]
            open_ = x != y
            i, j, x, y = i[open_], j[open_], x[open_], y[open_]
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := parent[parent], parent):
                parent = up
    return parent


def _bit_shares(trees: int) -> list[int]:
    """Masks that part the 64 bits among the trees."""
    return [sum(1 << bit for bit in range(i, 64, trees)) for i in range(trees)]


@dataclass
class VantageNode:
    """A vantage point with its two sides, or a shard when it has none."""

    mask: int
    reach: int
    name: str
    point: int = 0
    radius: int = 0
    within: VantageNode | None = None
    beyond: VantageNode | None = None
    slices: int = 1

    def deal(self, prints: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """The shards that fingerprints belong to, each with its fingerprints."""
        if not len(prints):
            return
        if self.within is None:
            yield from self._slices(prints)
            return
        distance = np.bitwise_count((prints ^ np.uint64(self.point)) & np.uint64(self.mask))
        yield from self.within.deal(prints[distance <= self.radius + self.reach])
        yield from self.beyond.deal(prints[distance > self.radius])

    def _slices(self, prints: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """A shard too large for one task is compared slice by slice, two slices at a time."""
        if self.slices == 1:
            yield self.name, prints
            return
        own = (prints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(self.slices)
        for i in range(self.slices):
            for j in range(i + 1, self.slices):
                yield f"{self.name}/{i}-{j}", prints[(own == i) | (own == j)]


def grow_tree(sample: np.ndarray, mask: int, reach: int, each: float, name: str = "") -> VantageNode:
    """Fit a tree on a sample in which every fingerprint stands for `each` of them."""
    node = VantageNode(mask, reach, name)
    if len(sample) * each > SHARD_SIZE and len(sample) > 20:
        best = float(len(sample)) ** 2 * 0.9
        for point in sample[:: max(1, len(sample) // 5)][:5]:
            counts = np.cumsum(np.bincount(np.bitwise_count((sample ^ point) & np.uint64(mask)), minlength=65))
            both = np.append(counts[reach:], np.full(reach, counts[-1]))
            costs = both.astype(float) ** 2 + (counts[-1] - counts).astype(float) ** 2
            if costs.min() < best:
                best, node.point, node.radius = costs.min(), int(point), int(costs.argmin())
                node.within = node.beyond = node
    if node.within is None:
        node.slices = max(1, math.ceil(len(sample) * each * 2 / SLICE_SIZE)) if len(sample) * each > SLICE_SIZE else 1
        return node
    distance = np.bitwise_count((sample ^ np.uint64(node.point)) & np.uint64(mask))
    node.within = grow_tree(sample[distance <= node.radius + reach], mask, reach, each, name + "0")
    node.beyond = grow_tree(sample[distance > node.radius], mask, reach, each, name + "1")
    return node
