"""Token vocabularies, read once and shared with the executors."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from .resident import resident

#: How texts are cut before a byte-level vocabulary is applied.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a worker remembers before it drops those not met lately.
REMEMBERED_WORDS = 500_000


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file, a few megabytes at most, on every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def byte_encoding(data: bytes) -> tiktoken.Encoding:
    """The library's encoding for the bytes of a rank file."""
    return resident(("bytes", data), lambda: tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(data), special_tokens={}))


def word_encoder(data: bytes) -> Callable[[bytes], np.ndarray]:
    """The encoder that `build_word_encoder` makes, kept by this worker."""
    return resident(("words", data), lambda: build_word_encoder(data))


def build_word_encoder(data: bytes) -> Callable[[bytes], np.ndarray]:
    """Encoder of whole texts for a vocabulary that drops white space.

    Such a vocabulary never joins what white space parts, so each distinct word
    is encoded once and its ids are looked up from then on.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.encode_special_tokens = True  # their strings are ordinary text
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def learn(words: list[bytes]) -> None:
        letters = [w for w in words if w.decode().isalpha()]
        if letters:
            # A word of letters has one token that ends a word, so many are encoded at once.
            ids = np.array(tokenizer.encode(b" ".join(letters).decode(), add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(ends_word[ids]) + 1
            if len(cuts) == len(letters):
                data, cuts = ids.tobytes(), (cuts * 4).tolist()
                known.update(zip(letters, (data[a:b] for a, b in zip([0, *cuts], cuts))))
                words = [w for w in words if w not in known]
        found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        known.update(zip(words, (np.array(e.ids, "<u4").tobytes() for e in found)))

    def encode(text: bytes) -> np.ndarray:
        nonlocal known, older
        words = text.split()
        new = {w for w in words if w not in known}
        if new:
            if len(known) + 2 * len(new) > REMEMBERED_WORDS:
                known, older = {}, known
                new = set(words)
            again = {w for w in new if w in older}
            known.update((w, older[w]) for w in again)
            new -= again
            # A mark after a letter is a token of its own, so the word before it is the one to learn.
            marked = [w for w in new if w[-1:] in b",." and w[-2:-1].isalpha()]
            plain = new.difference(marked) | {w[:-1] for w in marked} | {b",", b"."}
            learn([w for w in plain if w not in known])
            known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")

    return encode
