"""Words of a batch of texts as numpy arrays, and hashes of runs of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words are separated by spaces and the control characters 0x09 to 0x0D.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_SEED = 20_011
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BYTE_CODES = np.random.default_rng(_SEED).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordHashes:
    """One hash per word of several texts, in order.

    `text` is the index of the text each word belongs to, and `first` the
    index of the first word of each text.
    """

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    x = left * np.uint64(0xBF58476D1CE4E5B9) + right
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def hash_words(texts: list[bytes]) -> WordHashes:
    """Hash every word of every text; equal words get equal hashes."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(texts) else np.zeros(0, np.int64)
    inside = ~_IS_SEPARATOR[data]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return WordHashes(np.zeros(0, np.uint64), np.zeros(0, np.int64), first)
    lengths = ends - starts
    letters = data[inside]
    at = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    hashes = np.add.reduceat(_BYTE_CODES[letters] * powers[place], at)
    hashes = mix(hashes, lengths.astype(np.uint64))
    text = np.repeat(np.arange(len(texts)), np.diff(first, append=len(starts)))
    return WordHashes(hashes, text, first)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each run of `length` consecutive words, built by doubling shorter runs."""
    if length == 1:
        return hashes
    half = length // 2
    runs = hash_runs(hashes, half)
    if len(runs) <= half:
        return np.zeros(0, np.uint64)
    runs = mix(runs[:-half], runs[half:])
    if length % 2:
        if len(runs) < 2:
            return np.zeros(0, np.uint64)
        runs = mix(runs[:-1], hashes[length - 1:])
    return runs


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over each `width` neighbouring values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def in_chunks(texts: list[bytes], most: int) -> list[tuple[int, int]]:
    """Split texts into neighbouring slices of about `most` bytes, one text at least."""
    slices, begin, size = [], 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            slices.append((begin, i))
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        slices.append((begin, len(texts)))
    return slices
