import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from berthwatch.llm import numbering
from berthwatch.llm.packing import best_fit, fractional_plan, pack, plan, token_pieces

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Don't stop. ½ of it's 12,5 %", "İstanbul ΑΣ, straße ... é x\x1cy", "한국 각 x'll'", "a<|endoftext|>b",
         "", None, " \n\t", "word " * 30, "Hello, World. hello, world.", "thouanwh&&& thouanwh, Thouanwh"]


def test_pieces_hold_the_ids_of_the_library(documents):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    want = {}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 8):
            want[i, k // 8] = (k, len(ids[k:k + 8]), zlib.crc32(np.array(ids[k:k + 8], "<u4").tobytes()))
    got = token_pieces(documents(enumerate(TEXTS)), WORDS, 1, 8).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want


def plain_best_fit(lengths, capacity):
    """Number of sequences if each piece, the longest first, goes to the fullest one with room for it."""
    free = []
    for length in sorted(lengths, reverse=True):
        at = min((i for i, room in enumerate(free) if room >= length), key=free.__getitem__, default=None)
        if at is None:
            free.append(capacity - length)
        else:
            free[at] -= length
    return len(free)


KINDS = {
    "gamma": lambda rng, n: rng.gamma(1.5, 60, n),
    "lognormal": lambda rng, n: rng.lognormal(4, 1, n),
    "middle": lambda rng, n: rng.integers(128, 385, n),
    "even": lambda rng, n: rng.integers(1, 513, n),
    "third": lambda rng, n: rng.normal(173, 8, n),
    "half": lambda rng, n: rng.normal(256, 8, n),
    "few": lambda rng, n: rng.integers(1, 513, n // 200),
}


@pytest.mark.parametrize("kind", KINDS)
def test_plan_holds_every_piece_and_is_never_worse_than_best_fit(kind):
    capacity = 512
    lengths = np.clip(KINDS[kind](np.random.default_rng(5), 3_000).astype(int), 1, capacity)
    counts = np.bincount(lengths, minlength=capacity + 1)
    found = plan(counts, capacity)
    held = np.zeros(capacity + 1, int)
    for pattern, times in found:
        assert sum(pattern) <= capacity and times > 0
        np.add.at(held, pattern, times)
    assert np.array_equal(held, counts)
    fewest = plain_best_fit(lengths.tolist(), capacity)
    assert sum(t for _, t in best_fit(counts, capacity)) == fewest
    assert sum(t for _, t in found) <= fewest


def test_the_program_beats_best_fit_where_lengths_near_a_third_waste_room():
    lengths = np.random.default_rng(5).normal(173, 8, 50_000).astype(int)
    counts = np.bincount(lengths, minlength=513)
    assert sum(t for _, t in plan(counts, 512)) < 0.995 * sum(t for _, t in best_fit(counts, 512))


def test_the_program_never_packs_a_length_too_often():
    counts = np.bincount(np.random.default_rng(6).integers(1, 65, 4_000), minlength=65)
    held = np.zeros(65)
    for pattern, times in fractional_plan(counts, 64):
        np.add.at(held, pattern, times)
    assert (held <= counts * (1 + 1e-6)).all() and held.sum() > 0
    assert fractional_plan(np.zeros(65, int), 64) == [] and plan(np.zeros(65, int), 64) == []


def test_packed_sequences_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_PART", 50)
    rng = random.Random(3)
    rows = [(i // 2, 0, rng.choice([5, 5, 5, 30, rng.randint(1, 64)])) for i in range(900)] + [(None, 0, 3)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    sequences = {}
    for r in pack(pieces, 64).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(rows)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(pieces.limit(0), 64).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"), 64)
