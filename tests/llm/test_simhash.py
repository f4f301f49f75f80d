import random

import numpy as np
import pytest
import xxhash

from berthwatch.llm import simhash
from berthwatch.llm.components import components


def plain_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, ids, max_bits):
    """Smallest reachable id by a plain search over all pairs."""
    left, out = set(range(len(prints))), [None] * len(prints)
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            i = todo.pop()
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= max_bits}
            left -= near
            group |= near
            todo += near
        for i in group:
            out[i] = min(ids[j] for j in group)
    return out


def test_matches_brute_force(documents):
    rng = random.Random(5)
    word = lambda: rng.choice("ABCdefghij") + rng.choice("éxyz")
    base = [[word() for _ in range(rng.randint(0, 300))] for _ in range(60)]
    rows = [(900 - i, " ".join(w)) for i, w in enumerate(base)]
    for i in range(200):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            if words:
                words[rng.randrange(len(words))] = word()
        rows.append((i, "\n".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE"), (1005, "a b c d")]
    prints = [plain_fingerprint(t, 4) for _, t in rows]
    want = {i: (f"{p:016x}", g) for (i, _), p, g in zip(rows, prints, groups(prints, [i for i, _ in rows], 4))}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert got == want
    assert simhash.near_duplicates(documents([(1, None)]).limit(0)).count() == 0


@pytest.mark.parametrize("slice_size", [20_000, 60])
def test_trees_bring_all_near_fingerprints_together(monkeypatch, slice_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    monkeypatch.setattr(simhash, "SLICE_SIZE", slice_size)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 1_500, dtype=np.uint64)
    near = prints[:600].copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, near, prints[:1] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))]))
    together = np.zeros((len(prints),) * 2, bool)
    forest = [simhash.grow_tree(prints, m, 4 // 3, 1.0) for m in simhash._bit_shares(3)]
    for tree in forest:
        for _, own in tree.deal(prints):
            at = np.searchsorted(prints, own)
            together[np.ix_(at, at)] = True
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    assert together[close].all()
    assert together.mean() < 0.9


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    found = components(spark.createDataFrame(path + star + [(5, 5)], "a long, b long")).collect()
    root = {r.node: r.root for r in found}
    assert len({root[i] for i in range(301)}) == 1 and len({root[1000 + i] for i in range(300)}) == 1
    assert root[0] != root[1000] and len(root) == 601
