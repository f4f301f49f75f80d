import random
from hashlib import sha256

from pyspark.sql import functions as F

from berthwatch.llm import periodic_runs, queries


def plain_runs(words: list, least: int) -> list:
    """Runs by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length, run = i - start + period, words[start:i + period]
            if length >= max(least, 2 * period) and all(run[q:] != run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = i + 1
    return sorted(found)


def made_up_words(rng: random.Random) -> list:
    part = rng.choices("ab" if rng.random() < .5 else "abcde", k=rng.randint(0, 14))
    return part * rng.randint(1, 5) + rng.choices("abc", k=rng.randint(0, 8)) + part * rng.randint(0, 3)


def test_runs_equal_those_found_by_comparing_all_distances():
    rng = random.Random(5)
    for _ in range(500):
        words = made_up_words(rng)
        assert periodic_runs.runs_of(words) == plain_runs(words, 2)


def test_job_matches_a_plain_version(spark, documents):
    rng = random.Random(6)
    texts = [" \t".join(made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \n ", "é " * 40, "x " * 50_000, (" ".join(map(str, range(300))) + " ") * 3, texts[0]]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = documents(rows).withColumns({"runs": F.lit("own"), "collapsed": F.lit("own")})
    found = {}
    for r in queries.periodic_runs(docs).collect():
        found.setdefault(r.doc_id, []).append(tuple(r)[1:])
    assert len(found[0]) == 2
    for doc, text in rows:
        words = (text or "").split()
        runs = plain_runs(words, 12) if len(words) < 10_000 else [(0, 50_000, 1)]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        figures = (best[0], best[1], best[2], 1000 * best[1] // best[2]) if best else (None,) * 4
        assert found[doc][0] == (len(runs), *figures, *(sha256(t.encode()).hexdigest() for t in (listed, kept)))


def test_an_empty_table_gives_no_rows(documents):
    assert queries.periodic_runs(documents([])).count() == 0
