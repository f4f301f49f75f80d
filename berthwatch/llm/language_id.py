"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each rotated by its place in the run; a text is the
sum of its runs.  The prototype of a language is the sum over its training
texts, and a text gets the language whose prototype has the largest cosine with
it.  Texts are lower-cased, and everything between words counts as one gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .resident import resident

UNKNOWN = "und"
DIMENSIONS = 1_024
#: Different training texts used of each language, about; they are chosen by a hash of their text.
TRAINING_TEXTS = 2_000
_SEED = 971
_GAP = 0
_PASS_LETTERS = 1 << 21


def _letters() -> np.ndarray:
    """Lower-case code point of each letter, and 0 for all else."""
    return resident("letters", _build_letters)


def _build_letters() -> np.ndarray:
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter; it depends on the letter alone."""
    return np.random.default_rng((_SEED, code)).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


class Bundles:
    """Sums of run vectors for batches of texts."""

    def __init__(self) -> None:
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, DIMENSIONS), np.float32)

    def _of_runs(self, runs: np.ndarray) -> np.ndarray:
        """Vectors of distinct runs, kept for the next batch."""
        new = np.setdiff1d(runs, self.known, assume_unique=True)
        if len(new):
            if len(self.known) + len(new) > 50_000:
                self.__init__()
                new = runs
            parts = [np.array([letter_vector(int(c)) for c in (new >> shift) & 0x1FFFFF]) for shift in (42, 21, 0)]
            vectors = np.roll(parts[0], 2, axis=1) * np.roll(parts[1], 1, axis=1) * parts[2]
            known = np.concatenate([self.known, new])
            order = np.argsort(known)
            self.known = known[order]
            self.vectors = np.concatenate([self.vectors, vectors.astype(np.float32)])[order]
        return self.vectors[np.searchsorted(self.known, runs)]

    def of(self, texts: list[str]) -> np.ndarray:
        """One row per text; all zeros for a text without letters."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        begin, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text) + 2
            if size >= _PASS_LETTERS or i - begin >= 255 or i == len(texts) - 1:
                out[begin:i + 1] = self._some(texts[begin:i + 1])
                begin, size = i + 1, 0
        return out

    def _some(self, texts: list[str]) -> np.ndarray:
        codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
        letters = _letters()[codes]
        # One gap stands for all that lies between two words.
        keep = letters != _GAP
        keep[1:] |= keep[:-1]
        keep[0] = True
        letters, text = letters[keep], np.append(text, np.int32(len(texts) - 1))[keep]
        alphabet = np.zeros(0x110000, np.int32)
        alphabet[letters] = 1
        used = np.flatnonzero(alphabet)
        alphabet[used] = np.arange(len(used))
        place, n = alphabet[letters].astype(np.int64), len(used)
        real = letters[1:-1] != _GAP
        runs, owner = ((place[:-2] * n + place[1:-1]) * n + place[2:])[real], text[1:-1][real]
        if not len(runs):
            return np.zeros((len(texts), DIMENSIONS), np.float32)
        if n <= 128:
            seen = np.zeros(n ** 3, np.int32)
            seen[runs] = 1
            distinct = np.flatnonzero(seen)
            seen[distinct] = np.arange(len(distinct))
            at = seen[runs]
        else:
            distinct, at = np.unique(runs, return_inverse=True)
        counts = np.bincount(owner * len(distinct) + at, minlength=len(texts) * len(distinct))
        distinct = used[distinct // n // n] << 42 | used[distinct // n % n] << 21 | used[distinct % n]
        return counts.reshape(len(texts), -1).astype(np.float32) @ self._of_runs(distinct)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Prototypes of the languages of a labelled table, each of length 1.

    Rows with a null text or language teach nothing, and copies of a text count
    once.  About `texts_per_language` texts of each language are used, or all
    if there are fewer.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    different = rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in different.collect()}
    if not counts:
        return {}
    whole = 1 << 30
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, max(1, min(whole, whole * texts_per_language // n)))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(whole)) < share[F.col("lang")]).distinct()

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles, sums = Bundles(), {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            vectors = bundles.of(batch["text"].to_pylist())
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    totals = (sample.mapInArrow(over_batches, "lang string, total array<double>")
              .select("lang", F.posexplode("total").alias("at", "x"))
              .groupBy("lang", "at").agg(F.sum("x").alias("x"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("total")))
    found = {r["lang"]: np.array([x["x"] for x in r["total"]]) for r in totals.collect()}
    return {lang: found[lang] / max(np.linalg.norm(found[lang]), 1e-9) for lang in sorted(found)}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             carry: tuple[str | Column, ...] = ()) -> DataFrame:
    """Language of every text: columns id, lang_pred, score and a struct `carried`.

    `score` is the cosine with the prototype, from 0 to 1.  A text that is null
    or has no letters gets 'und' and 0; so does every text if no language was
    learned.  Of languages with equal cosines, the first by name wins.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).T

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = Bundles()
        for batch in batches:
            vectors = bundles.of([t or "" for t in batch["text"].to_pylist()])
            lengths = np.linalg.norm(vectors, axis=1)
            langs, scores = [UNKNOWN] * len(vectors), np.zeros(len(vectors))
            if names:
                cosines = (vectors @ matrix) / np.maximum(lengths, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                langs = [names[b] if n > 0 else UNKNOWN for b, n in zip(best, lengths)]
                scores = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64) * (lengths > 0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), batch["carried"]],
                ["id", "lang_pred", "score", "carried"])

    carried = F.struct(*[F.col(c) if isinstance(c, str) else c for c in carry] or [F.lit(None).cast("int").alias("none")])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    kind = lambda c: source.schema[c].dataType.simpleString()
    return source.mapInArrow(
        over_batches, f"id {kind('id')}, lang_pred string, score double, carried {kind('carried')}"
    ).withColumnRenamed("id", id_col)
