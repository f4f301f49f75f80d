"""Runs of words that repeat with a period, found through a suffix automaton.

The words of a text are read in order.  In the tree of suffix links of their
automaton, each prefix has a state, and the path from it to the root holds all
its ends.  A link-cut tree keeps for each state where its strings last ended:
`access` recolours the path of each new prefix with its end, and reports the
segments that the path was made of until then.  A segment coloured j whose longest
string has n words says that the last n words before end i also stand before j.
If the distance i - j is n or less, that is a square with this distance as its
smallest period, and the same start and period met at later ends extend it to the
whole run.

No run leaves the stretches whose every word lies in some window of six words
that occurs again in the text, so only these stretches are put into an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import hash_runs, hash_words, in_chunks

#: Bytes of text whose words are hashed at a time.
CHUNK_BYTES = 4_000_000


class PathColours:
    """A link-cut tree over a fixed tree that remembers the last end of each state.

    Each preferred path is a splay tree ordered by depth, and has one colour, kept
    at the root of its splay tree.
    """

    def __init__(self, links: list[int]):
        size = len(links)
        self.up, self.left, self.right = links, [-1] * size, [-1] * size
        self.top = [True] * size  # whether a state is the root of its splay tree
        self.colour = [-1] * size

    def _rotate(self, x: int) -> None:
        """Swap `x` with the state above it in their splay tree."""
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        above = up[parent]
        if left[parent] == x:
            moved = left[parent] = right[x]
            right[x] = parent
        else:
            moved = right[parent] = left[x]
            left[x] = parent
        if moved >= 0:
            up[moved] = parent
        up[parent], up[x] = x, above
        if self.top[parent]:
            self.top[parent], self.top[x], self.colour[x] = False, True, self.colour[parent]
        elif left[above] == parent:
            left[above] = x
        else:
            right[above] = x

    def _lift(self, x: int) -> None:
        """Make `x` the root of its splay tree."""
        while not self.top[x]:
            parent = self.up[x]
            if not self.top[parent]:
                straight = (self.left[parent] == x) == (self.left[self.up[parent]] == parent)
                self._rotate(parent if straight else x)
            self._rotate(x)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Colour the path from `state` to the root; returns (deepest state, old colour) of its segments."""
        segments, deeper, x = [], -1, state
        while x >= 0:
            if not self.top[x]:
                self._lift(x)
            colour = self.colour[x]
            if colour >= 0:
                segments.append((x, colour))
            if (cut := self.right[x]) >= 0:  # what hangs below leaves the path and keeps its colour
                self.top[cut], self.colour[cut] = True, colour
            self.right[x] = deeper
            if deeper >= 0:
                self.top[deeper] = False
            deeper, x = x, self.up[x]
        self.colour[deeper] = end
        return segments


def automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of some words: link and longest length of each state, and the state of each prefix."""
    links, lengths, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for n, word in enumerate(words, 1):
        new = len(links)
        links.append(0)
        lengths.append(n)
        steps.append({})
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            target = steps[state][word]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                steps.append(steps[target].copy())
                links[target] = links[new] = copy
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = links[state]
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of two periods or more, by start and period."""
    links, lengths, prefixes = automaton(words)
    colours = PathColours(links)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        for deepest, before in colours.access(state, end):
            period = end - before
            if period <= lengths[deepest]:
                ends[end - period - lengths[deepest] + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def repeated_stretches(texts: list[bytes], window: int) -> dict[int, list[tuple[int, int]]]:
    """By index of a text: the stretches of words that lie in windows met twice in that text."""
    words = hash_words(texts)
    starts = hash_runs(words.hashes, window)
    text = words.text[:len(starts)]
    inside = text == words.text[window - 1:] if len(starts) else np.zeros(0, bool)
    keys = starts ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.flatnonzero(inside)[np.argsort(keys[inside])]
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if not len(again):
        return {}
    # Neighbouring windows of one text join unless a word lies between them.
    fresh = np.flatnonzero(np.diff(again, prepend=-window - 1) > window)
    fresh = np.union1d(fresh, np.flatnonzero(np.diff(text[again], prepend=-1)))
    first, last = again[fresh], again[np.append(fresh[1:], len(again)) - 1]
    found: dict[int, list[tuple[int, int]]] = {}
    for owner, a, b in zip(text[first].tolist(), first.tolist(), last.tolist()):
        shift = int(words.first[owner])
        found.setdefault(owner, []).append((a - shift, b - shift + window))
    return found


def find_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text: the id, n_words, runs and collapsed; one row for each row.

    A run is a stretch of at least `min_words` words and twice its smallest period
    that no neighbouring word extends.  `runs` lists (start, length, period) by start
    and period, counted in words.  `collapsed` is the text without the words that
    repeat the first period of a run, joined by single spaces.  A null or empty text
    has no words.
    """
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            for a, b in in_chunks(texts, CHUNK_BYTES):
                split = [t.split() for t in texts[a:b]]
                listed = [[] for _ in split]
                collapsed = list(map(b" ".join, split))
                for i, stretches in repeated_stretches(texts[a:b], (min_words + 1) // 2).items():
                    words = split[i]
                    for begin, end in stretches:
                        listed[i] += [(begin + start, length, period) for start, length, period in
                                      runs_of(words[begin:end]) if length >= min_words]
                    kept = np.ones(len(words), bool)
                    for start, length, period in listed[i]:
                        kept[start + period:start + length] = False
                    if listed[i]:
                        collapsed[i] = b" ".join([words[k] for k in np.flatnonzero(kept)])
                numbers = np.array([n for found in listed for run in found for n in run], np.int64).reshape(-1, 3)
                offsets = pa.array(np.cumsum([0, *map(len, listed)]).astype(np.int32))
                runs = pa.StructArray.from_arrays([pa.array(c) for c in numbers.T.copy()], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], pa.array(list(map(len, split)), pa.int64()), pa.ListArray.from_arrays(offsets, runs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
