import random

import pytest

from berthwatch.llm.substring_dedup import remove_repeats, run_lengths


def brute_force(rows, n):
    """First start of every window over the distinct documents in order, then the words left."""
    rows = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in sorted(rows, key=lambda r: r[0]):
        for s in range(len(words) - n + 1):
            first.setdefault(tuple(words[s:s + n]), (i, s))
    out = {}
    for i, words in rows:
        gone = set()
        for s in range(len(words) - n + 1):
            if first[tuple(words[s:s + n])] != (i, s):
                gone.update(range(s, s + n))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def test_run_lengths():
    assert run_lengths(20) == [10, 20]
    assert run_lengths(64) == [8, 16, 32, 64]
    assert run_lengths(5) == [5]


@pytest.mark.parametrize("n", [5, 20, 32])
def test_matches_brute_force(documents, n):
    rng = random.Random(n)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(n, 3 * n))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared) if rng.random() < 0.5 else [str(rng.random()) for _ in range(rng.randint(0, n))]
        cut = rng.randint(0, len(words))
        rows.append((i * 7 % 120, rng.choice([" ", "\n", "\t \r"]).join(words[cut:] + words[:cut])))
    rows += [(200, None), (201, ""), (202, "x " * 3000), (203, "é b " * 50), (204, " \n ")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(rows), n).collect()}
    assert got == brute_force(rows, n)


def test_repeated_rows_null_ids_and_clashing_columns(documents, spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = documents([(1, text), (1, text), (None, text), (1, "short")]).withColumnRenamed("lang", "bucket")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.carried.bucket)
                 for r in remove_repeats(docs, 20, carry=("bucket",)).collect())
    assert got == [(-1, 30, 30, "en"), (1, 1, 0, "en"), (1, 30, 0, "en"), (1, 30, 0, "en")]
    assert remove_repeats(docs.limit(0), 20).count() == 0


def test_untouched_texts_can_keep_their_layout(documents):
    row = remove_repeats(documents([(1, "a  b\n c")]), 20, tidy=False).first()
    assert (row.n_words, row.kept) == (3, "a  b\n c")
