import random

import numpy as np

from berthwatch.llm.language_id import UNKNOWN, Bundles, identify, learn, letter_vector

WORDS = {
    "en": "the of and to in that with for this from they have which would there their about people".split(),
    "de": "der die und nicht auch werden über zwischen können schon haben einen große straße wieder".split(),
    "el": "και το της για με που από είναι στην δεν θα αυτό μια στο έχει".split()}


def texts(lang, n, rng):
    return [" ".join(rng.choices(WORDS[lang], k=rng.randint(5, 60))) for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(documents, spark):
    rng = random.Random(2)
    train = [(i, t, lang) for lang in WORDS for i, t in enumerate(texts(lang, 40, rng))]
    table = spark.createDataFrame(train + [(1, None, "en"), (2, "text", None), (3, "", "de")], "doc_id long, text string, lang string")
    prototypes = learn(table)
    assert sorted(prototypes) == ["de", "el", "en"]
    held = [(i * 10 + k, t, lang) for k, lang in enumerate(WORDS) for i, t in enumerate(texts(lang, 40, rng))]
    got = {r.doc_id: r for r in identify(documents([h[:2] for h in held]), prototypes).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in held]) > 0.97
    odd = [(1, None), (2, ""), (3, "123 !? 4"), (4, "a"), (5, "the " * 100_000), (5, "the")]
    found = identify(documents(odd), prototypes, carry=("lang",)).collect()
    assert [r.lang_pred for r in found][:3] == [UNKNOWN] * 3 and all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found][4:] == ["en", "en"]
    assert identify(documents(odd), {}).where("lang_pred = 'und'").count() == len(odd)
    assert learn(table.limit(0)) == {}


def test_bundle_is_the_sum_of_bound_letter_vectors():
    want = 0
    for a, b, c in ("\0hi", "hi\0", "\0yo", "yo\0"):
        v = [letter_vector(ord(x)).astype(int) for x in (a, b, c)]
        want = want + np.roll(v[0], 2) * np.roll(v[1], 1) * v[2]
    got = Bundles().of(["Hi, 12 YO", ""])
    assert np.array_equal(got[0], want) and not got[1].any()


def test_a_language_of_many_copies_is_learned(spark):
    texts = {"aa": "one two three", "bb": "eins zwei drei", "cc": "un deux trois", "dd": "uno dos tres"}
    rows = [(lang, text) for lang, text in texts.items() for _ in range(300)]
    few = learn(spark.createDataFrame(rows, "lang string, text string"), texts_per_language=5)
    assert list(few) == list(texts)
