"""Removal of passages that already occur earlier in the corpus.

A passage is a window of `min_words` consecutive words.  Every word covered by
a window whose words also start earlier, in a document with a smaller id or
earlier in the same document, is removed.

Windows are not compared outright.  The search works through levels of run
lengths, each twice the one before, up to `min_words`.  At each level below the
last, a window stands for the run inside it with the smallest hash; only the
windows whose run repeats somewhere go on to the next level.  A repeated
window repeats its runs as well, so none is lost, while most text never gets
beyond the first level, where only about every fifth run is compared.

The runs are dealt into buckets by hash.  Each task first settles the repeats
that it sees itself and passes on one copy, so a passage found in a third of
all documents reaches its bucket once per task, not once per document.  Runs
are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .words import hash_runs, hash_words, in_chunks, sliding

#: Bytes of text that a bucket holds on average, and that one numpy pass handles.
BUCKET_BYTES = 8 << 20
PASS_BYTES = 3 << 20
SHORTEST_RUN = 8

_RUNS = "bucket int, settled boolean, hashes binary, keys binary, ids binary, counts binary, starts binary"
_FOUND = "bucket int, keys binary, counts binary, starts binary"


def run_lengths(min_words: int) -> list[int]:
    """Lengths compared, each twice the one before: 20 words give 10 and 20."""
    lengths = [min_words]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST_RUN:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def remove_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   carry: tuple[str, ...] = (), tidy: bool = True) -> DataFrame:
    """Remove from each text the words of passages that occur earlier in the corpus.

    Returns one row per input row: the id, n_words, n_removed, kept (the words
    left, joined by one space) and `carried`, a struct of the columns named in
    `carry`.  With tidy=False, a text that loses nothing is returned as it was.

    A null text has no words.  Rows that are equal in id and text count as one
    document and get the same result; rows that share only the id are ordered
    by a hash of their text, and a null id comes after all others.  A document
    shorter than `min_words` loses nothing.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    others = F.struct(*[F.col(c) for c in carry] or [F.lit(None).cast("int").alias("none")])
    carried = docs.select(others.alias("carried")).schema["carried"].dataType.simpleString()
    source = docs.select(
        F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"), key.alias("key"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        others.cast(carried).alias("carried"))  # the cast lets columns hold nulls, as the result's type does
    texts = source.select("bucket", "key", "id", "text")

    found = None
    lengths = run_lengths(min_words)
    for level, length in enumerate(lengths):
        last = length == min_words
        compare = _Level(buckets, min_words, lengths[level - 1] if level else 0, length)
        settle = _Settle(buckets, last)
        if found is None:
            runs = texts.drop("bucket").mapInArrow(compare.over_batches, _RUNS)
        else:
            runs = (source.groupBy("bucket").cogroup(found.groupBy("bucket"))
                    .applyInArrow(compare.over_buckets(), _RUNS))
        found = runs.groupBy("bucket").applyInArrow(settle.over_buckets(), _FOUND)

    id_type = source.schema["id"].dataType.simpleString()
    assemble = _Assemble(min_words, tidy)
    result = (source.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(
        assemble.over_buckets(),
        f"id {id_type}, n_words bigint, n_removed bigint, kept string, carried {carried}"))
    return result.withColumnRenamed("id", id_col)


def _bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _found_words(keys: np.ndarray, first: np.ndarray, found: pa.Table) -> np.ndarray:
    """Indexes of the words at which the runs found in these texts start."""
    wanted = np.repeat(_joined(found["keys"], np.int64), _joined(found["counts"], np.int32))
    starts = _joined(found["starts"], np.int32)
    order = np.argsort(keys, kind="stable")
    at = np.searchsorted(keys, wanted, sorter=order)
    hit = at < len(keys)
    hit[hit] = keys[order[at[hit]]] == wanted[hit]
    return first[order[at[hit]]] + starts[hit]


class _Level:
    """Hashes the runs of one length that may repeat, packed by bucket."""

    def __init__(self, buckets: int, min_words: int, before: int, length: int):
        self.buckets, self.min_words, self.before, self.length = buckets, min_words, before, length

    def over_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._runs(pa.Table.from_batches([batch]), None).to_batches()

    def over_buckets(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda docs, found: self._runs(docs, found)

    def _runs(self, docs: pa.Table, found: pa.Table | None) -> pa.Table:
        out: list[dict] = []
        if docs.num_rows and (found is None or found.num_rows):
            keys = docs["key"].to_numpy()
            ids = docs["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
            texts = _bytes(docs["text"])
            for a, b in in_chunks(texts, PASS_BYTES):
                # Repeated rows count once; the order of documents decides which copy is the first.
                order = a + np.lexsort((keys[a:b], ids[a:b]))
                order = order[np.concatenate([[True], (keys[order][1:] != keys[order][:-1])])]
                self._pack(keys[order], ids[order], [texts[i] for i in order], found, out)
        return pa.Table.from_pylist(out, _SCHEMA_RUNS)

    def _pack(self, keys, ids, texts, found, out) -> None:
        words = hash_words(texts)
        n = len(words.hashes) - self.min_words + 1
        if n < 1:
            return
        whole = words.text[:n] == words.text[self.min_words - 1:]
        if self.before:
            runs = hash_runs(words.hashes, self.before)
            smallest = sliding(runs, self.min_words - self.before + 1, np.minimum)
            repeated = np.unique(runs[_found_words(keys, words.first, found)])
            if not len(repeated):
                return
            at = np.searchsorted(repeated, smallest).clip(max=len(repeated) - 1)
            whole = whole & (repeated[at] == smallest)
        runs = hash_runs(words.hashes, self.length)
        if self.length < self.min_words:
            inside = self.min_words - self.length
            smallest = np.where(whole, sliding(runs, inside + 1, np.minimum), np.uint64(0))
            edge = np.zeros(inside, np.uint64)
            largest = sliding(np.concatenate([edge, smallest, edge]), inside + 1, np.maximum)
            at = np.flatnonzero((largest == runs) & (runs != 0))
        else:
            at = np.flatnonzero(whole)
        if not len(at):
            return
        hashes, text = runs[at], words.text[at]
        starts = (at - words.first[text]).astype(np.int32)
        by_hash = np.argsort(hashes, kind="stable")
        again = np.zeros(len(at), bool)
        again[1:] = hashes[by_hash][1:] == hashes[by_hash][:-1]
        first_seen, settled = by_hash[~again], by_hash[again]
        if self.length < self.min_words:
            settled = np.union1d(settled, by_hash[:-1][again[1:]])
        first_seen, settled = np.sort(first_seen), np.sort(settled)
        for part, known in ((first_seen, False), (settled, True)):
            if len(part):
                rows, start = keys[text[part]], starts[part]
                place = np.mod(rows, self.buckets) if known else (hashes[part] % np.uint64(self.buckets)).astype(np.int64)
                for bucket, own in _by_bucket(place):
                    turn = np.flatnonzero(np.diff(text[part][own], prepend=-1))
                    out.append({
                        "bucket": bucket, "settled": known,
                        "hashes": b"" if known else hashes[part][own].tobytes(),
                        "keys": rows[own][turn].tobytes(), "ids": ids[text[part]][own][turn].tobytes(),
                        "counts": np.diff(turn, append=len(own)).astype(np.int32).tobytes(),
                        "starts": start[own].tobytes()})


def _by_bucket(place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket, in their given order."""
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    for own in np.split(order, cuts):
        yield int(place[own[0]]), own


class _Settle:
    """Finds the repeated runs of one bucket; at the last level, all but the first of each."""

    def __init__(self, buckets: int, last: bool):
        self.buckets, self.last = buckets, last

    def over_buckets(self) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: self._settle(runs)

    def _settle(self, runs: pa.Table) -> pa.Table:
        known = runs.filter(runs["settled"])
        out = known.select(["bucket", "keys", "counts", "starts"]).to_pylist()
        runs = runs.filter(pc.invert(runs["settled"]))
        hashes = _joined(runs["hashes"], np.uint64)
        if len(hashes) > 1:
            counts = _joined(runs["counts"], np.int32)
            keys = np.repeat(_joined(runs["keys"], np.int64), counts)
            starts = _joined(runs["starts"], np.int32)
            by_hash = np.argsort(hashes, kind="stable")
            same = hashes[by_hash][1:] == hashes[by_hash][:-1]
            again = by_hash[np.append(same, False) | np.insert(same, 0, False)]
            if self.last and len(again):
                ids = np.repeat(_joined(runs["ids"], np.int64), counts)
                again = again[np.lexsort((starts[again], keys[again], ids[again], hashes[again]))]
                new = np.append(True, hashes[again][1:] != hashes[again][:-1])
                first = again[new][np.cumsum(new) - 1]
                # Equal rows of one document hold the same place; that is no repeat.
                again = again[(keys[again] != keys[first]) | (starts[again] != starts[first])]
            if len(again):
                again = again[np.lexsort((starts[again], keys[again]))]
                for bucket, own in _by_bucket(np.mod(keys[again], self.buckets)):
                    rows = keys[again][own]
                    turn = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                    out.append({"bucket": bucket, "keys": rows[turn].tobytes(),
                                "counts": np.diff(turn, append=len(own)).astype(np.int32).tobytes(),
                                "starts": starts[again][own].tobytes()})
        return pa.Table.from_pylist(out, _SCHEMA_FOUND)


class _Assemble:
    """Takes the words covered by repeated windows out of the texts of one bucket."""

    def __init__(self, min_words: int, tidy: bool):
        self.min_words, self.tidy = min_words, tidy

    def over_buckets(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda docs, found: self._assemble(docs, found)

    def _assemble(self, docs: pa.Table, found: pa.Table) -> pa.Table:
        keys = docs["key"].to_numpy()
        rows = np.repeat(_joined(found["keys"], np.int64), _joined(found["counts"], np.int32))
        starts = _joined(found["starts"], np.int32)
        order = np.argsort(rows, kind="stable")
        rows, starts = rows[order], starts[order]
        begin, end = np.searchsorted(rows, keys), np.searchsorted(rows, keys, side="right")
        n_words, n_removed, kept = [], [], []
        for text, a, b in zip(_bytes(docs["text"]), begin, end):
            words = text.split()
            n_words.append(len(words))
            if a == b:
                n_removed.append(0)
                kept.append(b" ".join(words) if self.tidy else text)
                continue
            change = np.zeros(len(words) + 1, np.int32)
            own = np.unique(starts[a:b])
            change[own] += 1
            change[own + self.min_words] -= 1
            left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join([words[i] for i in left]))
        return pa.table({
            "id": docs["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()), "carried": docs["carried"]})


_SCHEMA_RUNS = pa.schema([
    ("bucket", pa.int32()), ("settled", pa.bool_()), ("hashes", pa.binary()), ("keys", pa.binary()),
    ("ids", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
_SCHEMA_FOUND = pa.schema([
    ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
