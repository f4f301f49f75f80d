"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A list of tokens is the BPE encoding of its bytes exactly when each two
neighbours are: when merging the bytes of both gives the same two tokens.  So an
automaton can read a word byte by byte and follow all ways to cut it that are
still open.  Each way is the tokens completed so far and the bytes of an
unfinished one.  What all ways have in common is emitted; as no token is longer
than the longest in the vocabulary, this happens after a bounded number of
bytes.  States and steps are built when they are first met and then looked up.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from .resident import resident
from .vocabulary import read_ranks, shared_file

#: White space by Unicode's property of that name.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts are first cut at white space, then each part by letters, digits and other characters.
_PARTS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+")
#: States, neighbours and parts that a worker remembers before it builds them anew.
REMEMBERED_STATES = 350_000
REMEMBERED_NEIGHBOURS = 300_000
REMEMBERED_PARTS = 280_000

#: The bytes since the last emitted token, and the token that ends at each place among them:
#: -1 for the start of a piece, None where no open way has a cut.
State = tuple[bytes, tuple[int | None, ...]]
_BYTES = [bytes((b,)) for b in range(256)]
#: A rank above all others, for pairs that are never merged.
NEVER = 1 << 60
#: The parts at one end of a token, shortest first, and the rank of the merge that ends each.
Edge = list[tuple[bytes, int]]


class Transducer:
    """Encodes pieces of text by the ranks of a vocabulary that holds every single byte.

    Any beginning of a piece has one valid encoding, so a place has one token
    that may end there, and the ways to cut the bytes form a tree.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.neighbours: dict[int, bool] = {}
        self.edges: tuple[dict[int, Edge | None], ...] = {}, {}
        self._restart()

    def _restart(self) -> None:
        self.states: list[State] = [(b"", (-1,))]
        self.numbers = {self.states[0]: 0}
        # By number of a state * 256 + next byte: the next state, and the tokens emitted if any.
        self.steps: dict[int, int] = {}
        self.emitted: dict[int, list[int]] = {}

    def merged(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """Plain BPE: merge the pair with the lowest rank, the leftmost first, until none or `down_to` parts are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> Edge | None:
        """What stands at the left (0) or right (1) end of a token while its bytes are merged.

        Each part comes with the rank of the merge that ends it.  None if the token's
        merges are not in the order of their ranks.
        """
        if token in (known := self.edges[side]):
            return known[token]
        whole = self.tokens[token]
        found: Edge | None = [(whole, NEVER)]
        if len(whole) > 1:
            halves = self.merged(whole, down_to=2)
            inner = [self.ranks.get(half, NEVER) for half in halves]
            regular = len(halves) == 2 and all(len(h) == 1 or r < token for h, r in zip(halves, inner))
            found = None
            if regular and None not in (both := [self.edge(r, side) for r in inner]):
                found = [*both[side][:-1], (halves[side], token), (whole, NEVER)]
        known[token] = found
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the token `right` may stand after `left`, or first if `left` is -1."""
        if (found := self.neighbours.get(left << 32 | right)) is None:
            if len(self.neighbours) >= REMEMBERED_NEIGHBOURS:
                self.neighbours.clear()
            ends = self.edge(left, 1) if left >= 0 else None, self.edge(right, 0)
            if None in ends:
                both = [self.tokens[t] for t in (left, right) if t >= 0]
                found = self.merged(b"".join(both)) == both
            else:
                found = self._stay_apart(*ends)
            self.neighbours[left << 32 | right] = found
        return found

    def may_join(self, left: int, byte: bytes) -> bool:
        """Whether a part at the end of a token can be merged with one that begins with `byte`.

        If not, any token may follow, and states need not tell such tokens apart.
        """
        end = self.edge(left, 1)
        return end is None or any(part + byte in self.beginnings for part, _ in end)

    def _stay_apart(self, left: Edge, right: Edge) -> bool:
        """Whether no merge joins two tokens: none of the parts that meet between them is merged in time."""
        i = j = now = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            joined = self.ranks.get(a + b)
            if joined is not None and (at := max(joined, now)) < a_ends and at <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:  # of equal merges the left one comes first
                i, now = i + 1, a_ends
            else:
                j, now = j + 1, b_ends

    def _until(self, ends: tuple[int | None, ...], place: int) -> list[int]:
        """The tokens from the last emitted one to a cut at `place`."""
        out = []
        while place:
            out.append(ends[place])
            place -= len(self.tokens[ends[place]])
        return out[::-1]

    def _step(self, number: int, byte: int) -> int:
        """Build the step from a state by a byte; returns the next state."""
        waiting, ends = self.states[number]
        waiting += _BYTES[byte]
        tips, last = [], None  # places after which a token may still be unfinished
        for place, left in enumerate(ends):
            if left is not None and (part := waiting[place:]) in self.beginnings:
                tips.append(place)
                if last is None and (rank := self.ranks.get(part)) is not None and self.may_follow(left, rank):
                    last = rank
        ends += (last,)
        kept = [None] * len(ends)
        for place in tips:
            kept[place] = ends[place]
        tips.append(len(waiting))
        while len(tips) > 1:  # follow all ways back to the cut that they share
            place = tips.pop()
            kept[place] = ends[place]
            if (place := place - len(self.tokens[ends[place]])) not in tips:
                tips.append(place)
                tips.sort()
        shared = tips[0]
        if shared:
            self.emitted[number << 8 | byte] = self._until(ends, shared)
            if shared == len(waiting):
                kept[shared] = last
        if shared == len(waiting) - 1 and kept[shared] >= 0 and not self.may_join(kept[shared], waiting[-1:]):
            kept[shared] = -1
        state = waiting[shared:], tuple(kept[shared:])
        if (following := self.numbers.get(state)) is None:
            following = self.numbers[state] = len(self.states)
            self.states.append(state)
        self.steps[number << 8 | byte] = following
        return following

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > REMEMBERED_STATES:
            self._restart()
        out: list[int] = []
        state, steps, emitted = 0, self.steps, self.emitted
        for byte in piece:
            step = state << 8 | byte
            if (state := steps.get(step)) is None:
                state = self._step(step >> 8, byte)
            if step in emitted:
                out += emitted[step]
        waiting, ends = self.states[state]
        return out + self._until(ends, len(waiting))


def text_encoder(data: bytes) -> Callable[[str], bytes]:
    """The encoder that `build_text_encoder` makes, kept by this worker."""
    return resident(("transducer", data), lambda: build_text_encoder(data))


def build_text_encoder(data: bytes) -> Callable[[str], bytes]:
    """Encoder of whole texts to ids as 32-bit numbers; parts met before are looked up."""
    transducer = Transducer(read_ranks(data))

    class Known(dict):
        """Ids of parts and their pieces; those it lacks are encoded when they are looked up."""

        older: dict[str, bytes] = {}

        def ids_of(self, piece: str) -> bytes:
            if (ids := self.get(piece) or self.older.get(piece)) is None:
                ids = array("i", transducer.encode(piece.encode())).tobytes()
            self[piece] = ids
            return ids

        def __missing__(self, part: str) -> bytes:
            if part in self.older or part.isspace() or len(pieces := _PIECES.findall(part)) < 2:
                return self.ids_of(part)
            self[part] = ids = b"".join(map(self.ids_of, pieces))
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        nonlocal known
        parts = _PARTS.findall(text)
        if len(known) > REMEMBERED_PARTS:
            known, older = Known(), known
            older.older = {}
            known.older = older
        return b"".join(map(known.__getitem__, parts))

    return encode


def decode_stream(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text of tokens as they come; a character split between tokens waits for its last byte.

    Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        if text := decoder.decode(token):
            yield text
    if text := decoder.decode(b"", final=True):
        yield text


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id and tokens, an array of int.

    `vocabulary` is the path of a rank file.  A null or empty text has no tokens.
    """
    data = shared_file(docs.sparkSession, vocabulary)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(data.value)
        for batch in batches:
            ids = [encode(t.as_py() or "") for t in batch["text"]]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["id"], tokens], ["id", "tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", tokens_col: str = "tokens",
                  carry: tuple[str | Column, ...] = ()) -> DataFrame:
    """Texts of arrays of token ids: the id, text and a struct `carried`.

    A null array gives a null text.  Ids that the vocabulary lacks raise KeyError.
    """
    data = shared_file(encoded.sparkSession, vocabulary)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = resident(("tokens", data.value), lambda: {i: t for t, i in read_ranks(data.value).items()}).__getitem__
        for batch in batches:
            texts = []
            for ids in batch["tokens"]:
                if not ids.is_valid:
                    texts.append(None)
                    continue
                ids = ids.values.to_numpy().tolist()
                texts.append("".join(decode_stream(
                    b"".join(map(token, ids[a:a + 4096])) for a in range(0, len(ids), 4096))))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string()), batch["carried"]],
                                             ["id", "text", "carried"])

    carried = F.struct(*[F.col(c) if isinstance(c, str) else c for c in carry] or [F.lit(None).cast("int").alias("none")])
    source = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"), carried.alias("carried"))
    kind = lambda c: source.schema[c].dataType.simpleString()
    return source.mapInArrow(
        over_batches, f"id {kind('id')}, text string, carried {kind('carried')}").withColumnRenamed("id", id_col)
