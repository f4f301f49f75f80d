"""Word-level BPE that computes what words share at their beginnings once.

The distinct words of a batch are put into a trie.  A depth-first walk finds
the last token of the encoding of each beginning of a word: the longest vocabulary
entry that ends there and may stand after the last token of the part before it.  The tokens of a word are then read backwards from its end, so a
beginning that thousands of words share is worked out once.

The vocabulary marks the ends of words, drops white space and ignores case.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from .resident import resident
from .vocabulary import shared_file

#: How the vocabulary's words are found in normalised text.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_END = "</w>"
#: The last symbol of a word differs from the same byte within a word by this much.
_LAST = 256
#: Words that one trie holds, bytes of text that are read at a time, and pieces and neighbours that a worker remembers.
TRIE_WORDS = 50_000
SLICE_BYTES = 4_000_000
REMEMBERED_PIECES = 200_000
REMEMBERED_NEIGHBOURS = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, as letter -> byte.

    Printable Latin-1 bytes stand for themselves, all others for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def symbols(word: str) -> str:
    """One symbol for each byte of a word; the last one is marked."""
    data = word if word.isascii() else word.encode().decode("latin-1")
    return data[:-1] + chr(ord(data[-1]) + _LAST)


class WordTrie:
    """Encodes sets of words by the merges of a vocabulary file."""

    def __init__(self, model: dict):
        letters, vocab = byte_letters(), model["vocab"]

        def spelt(token: str) -> str:
            inner = token.removesuffix(_END)
            text = "".join(chr(letters[c]) for c in inner)
            return text if inner == token else text[:-1] + chr(ord(text[-1]) + _LAST)

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: Rank of the merge of two tokens; halves and rank of the merge that makes a token.
        self.merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(pairs)}
        self.spelt = {spelt(token): number for token, number in vocab.items()}
        self.sizes = {number: len(spelling) for spelling, number in self.spelt.items()}
        self.ids = {number: number.to_bytes(4, "little") for number in vocab.values()}
        #: The longest end of a path that begins an entry is its state.  By number of a state: that
        #: end and the entries that end with it, the longest first, each with its length.
        self.beginnings = {token[:n] for token in self.spelt for n in range(len(token) + 1)}
        self.numbers: dict[str, int] = {}
        self.states: list[tuple[str, list[tuple[int, int]]]] = []
        self.steps: list[dict[str, int]] = []
        self.state_of("")
        self.neighbours: dict[tuple[int, int], bool] = {}

    def state_of(self, path: str) -> int:
        """Number of the state that a path leads to; a state is built when it is first met."""
        while path not in self.beginnings:
            path = path[1:]
        if path not in self.numbers:
            self.numbers[path] = len(self.states)
            ends = [(self.spelt[path[n:]], len(path) - n) for n in range(len(path)) if path[n:] in self.spelt]
            self.states.append((path, ends))
            self.steps.append({})
        return self.numbers[path]

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked under `before` joins the end of `left` with the start of `right`.

        Undoes the merges on both sides of the border, the latest first.  A pair
        that met at the border would have been joined if its merge came before
        those that took its halves away; of equal merges the leftmost comes first.
        """
        left_until = right_until = before
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank < before:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[2] > right_made[2]:
                _, left, left_until = left_made
            else:
                right, _, right_until = right_made

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the token `right` may stand after `left`, or first if `left` is -1."""
        found = self.neighbours.get((left, right))
        if found is None:
            if len(self.neighbours) >= REMEMBERED_NEIGHBOURS:
                self.neighbours.clear()
            if left >= 0:
                found = self.may_follow(-1, right) and self._apart(left, right, len(self.merges))
            elif right in self.made:  # a token that its own merges would never reach stands nowhere
                a, b, rank = self.made[right]
                found = self.may_follow(-1, a) and self.may_follow(-1, b) and self._apart(a, b, rank)
            else:
                found = True
            self.neighbours[left, right] = found
        return found

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, none of them empty, as 32-bit numbers."""
        root: dict = {}
        for word in words:
            node, spelling = root, symbols(word)
            for symbol in spelling[:-1]:
                if symbol in node:
                    node = node[symbol]
                else:
                    node[symbol] = node = {}
            node[spelling[-1]] = word
        found: dict[str, bytes] = {}
        last = [-1] * 2  # the last token of the beginning that ends at each depth of the current path
        known, states, steps, ids = self.neighbours, self.states, self.steps, self.ids
        waiting = [(symbol, child, 1, 0) for symbol, child in root.items()]
        while waiting:
            symbol, child, depth, state = waiting.pop()
            following = steps[state].get(symbol)
            if following is None:
                following = steps[state][symbol] = self.state_of(states[state][0] + symbol)
            for token, size in states[following][1]:
                before = last[depth - size]
                fits = known.get((before, token))
                if self.may_follow(before, token) if fits is None else fits:
                    last[depth] = token
                    break
            if type(child) is dict:
                depth += 1
                if depth == len(last):
                    last.append(-1)
                waiting += [(symbol, further, depth, following) for symbol, further in child.items()]
            else:
                tokens = []
                while depth:
                    token = last[depth]
                    tokens.append(ids[token])
                    depth -= self.sizes[token]
                tokens.reverse()
                found[child] = b"".join(tokens)
        return found


def text_encoder(data: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """The encoder that `build_text_encoder` makes, kept by this worker."""
    return resident(("trie", data), lambda: build_text_encoder(data))


def build_text_encoder(data: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Encoder of arrays of texts, none of them null, to lists of ids.

    The pieces of words that are new to it go into one trie for all texts of an
    array; pieces met before are looked up.
    """
    settings = json.loads(data)
    trie = WordTrie(settings["model"])
    normalise = Tokenizer.from_buffer(data).normalizer.normalize_str
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    marks = "|".join(map(re.escape, special)) or "(?!)"
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def learn(pieces: set[str]) -> None:
        nonlocal known, older
        new = pieces.difference(known)
        if len(known) + len(new) > REMEMBERED_PIECES:
            known, older, new = {}, known, pieces
        again = {p for p in new if p in older}
        known.update((p, older[p]) for p in again)
        rest = sorted(new - again)  # neighbours share most
        for a in range(0, len(rest), TRIE_WORDS):
            known.update(trie.encode(rest[a:a + TRIE_WORDS]))

    def encode_words(words: list[str]) -> list[bytes]:
        normal = [w.lower() if w.isascii() else normalise(w) for w in words]
        pieces = [w if w.isalpha() else _PIECES.findall(w) for w in normal]
        learn({p for found in pieces for p in (found if type(found) is list else (found,))})
        return [b"".join(map(known.__getitem__, p)) if type(p) is list else known[p] for p in pieces]

    def encode(texts: pa.Array) -> pa.ListArray:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = encode_words(words.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        tokens, begins = np.frombuffer(b"".join(ids), "<i4"), np.cumsum(lengths) - lengths
        at = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[at])])  # of the tokens before each word
        places = np.arange(ends[-1], dtype=np.int32) + np.repeat((begins[at] - ends[:-1]).astype(np.int32), lengths[at])
        return pa.ListArray.from_arrays(pa.array(ends[split.offsets.to_numpy()].astype(np.int32)), pa.array(tokens[places]))

    def encode_marked(text: str) -> list[int]:
        """Ids of a text that holds special tokens, whose strings are not part of any word."""
        found = encode(pa.array(re.split(marks, text), pa.string())).to_pylist()
        return sum((ids + [special[m]] for ids, m in zip(found, re.findall(marks, text))), []) + found[-1]

    def encode_all(texts: pa.Array) -> pa.ListArray:
        marked = pc.match_substring_regex(texts, marks) if special else pa.scalar(False)
        if not pc.any(marked).as_py():
            return encode(texts)
        return pa.array([encode_marked(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return encode_all


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id and tokens, an array of int; one row for each row.

    `vocabulary` is the path of a tokenizers file.  A null or empty text has no
    tokens.  The strings of its special tokens become those tokens.
    """
    data = shared_file(docs.sparkSession, vocabulary)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(data.value)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for a, b in slices(pc.binary_length(texts)):
                yield pa.RecordBatch.from_arrays([batch["id"][a:b], encode(texts[a:b])], ["id", "tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def slices(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """Neighbouring slices of rows of about SLICE_BYTES, one row at least."""
    sizes = np.cumsum(sizes.to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(sizes):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield begin, end
        begin = end


def decode_tokens(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """The spelling of each token, joined by spaces, as the vocabulary file has no decoder.

    Adds a column `text` to the id and tokens.  A null array gives a null text;
    ids that the vocabulary lacks are left out.
    """
    data = shared_file(encoded.sparkSession, vocabulary)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = resident(("spellings", data.value), lambda: spellings(data.value)).get
        for batch in batches:
            for a, b in slices(pc.multiply(pc.list_value_length(batch["tokens"]).fill_null(0), 4)):
                part = batch[a:b]
                texts = [" ".join(filter(None, map(spelling, ids.values.to_numpy().tolist()))) if ids.is_valid else None
                         for ids in part["tokens"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>, text string"
    ).withColumnRenamed("id", id_col)


def spellings(data: bytes) -> dict[int, str]:
    """Each id of a vocabulary file with its token as the file spells it."""
    settings = json.loads(data)
    return ({number: token for token, number in settings["model"]["vocab"].items()}
            | {t["id"]: t["content"] for t in settings["added_tokens"]})
