from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from berthwatch.llm import numbering
from berthwatch.llm.sharding import shard_rows


def placed(found):
    rows = found.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
    return rows, {s: len(own) for s, own in slots.items()}


@pytest.mark.parametrize("part", [200_000, 70])
def test_even_shards_with_few_cut_links(documents, monkeypatch, part):
    monkeypatch.setattr(numbering, "ROWS_PER_PART", part)
    rows = [(i, f"text {i}") for i in range(400)] + [(400 + i, f"copy {i % 60}") for i in range(300)]
    rows += [(1_000 + i, "hot") for i in range(333)] + [(5_000, None), (5_001, None), (5_002, "")]
    text = dict(rows)
    got, sizes = placed(shard_rows(documents(rows), F.col("text"), 8))
    assert sorted(r.doc_id for r in got) == sorted(text)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    spread = defaultdict(Counter)
    for r in got:
        spread[text[r.doc_id]][r.shard] += 1
    together = sum(max(spread[f"copy {i}"].values()) for i in range(60))
    assert together > 240  # random shards would keep about 110 with their group


def test_small_and_repeated_tables(documents):
    assert placed(shard_rows(documents([(1, "a"), (1, "a"), (None, "a")]), F.col("text"), 16))[1] == {0: 1, 1: 1, 2: 1}
    assert placed(shard_rows(documents([(1, "a")]).limit(0), F.col("text"), 16)) == ([], {})


def test_linked_rows_stay_together_without_free_rows(documents):
    """Every text has a copy, or a third of all rows are alike: no unlinked rows make room."""
    pairs = [(i, f"pair {i // 2}") for i in range(1_600)]
    for rows in (pairs, pairs + [(2_000 + i, "hot") for i in range(800)]):
        text = dict(rows)
        got, sizes = placed(shard_rows(documents(rows), F.col("text"), 16))
        assert sorted(r.doc_id for r in got) == sorted(text) and set(sizes.values()) == {len(rows) // 16}
        shards = defaultdict(set)
        for r in got:
            shards[text[r.doc_id]].add(r.shard)
        hot = shards.pop("hot", set())
        assert len(hot) <= 7  # it fills 5.3 shards
        assert sum(len(own) > 1 for own in shards.values()) <= 15
