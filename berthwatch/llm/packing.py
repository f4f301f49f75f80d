"""Packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, and there
are no more lengths than tokens in a sequence.  The driver therefore works on
that histogram: it looks for ways to fill a sequence (patterns) and for how
often to use each.  This is a linear program with one variable per pattern, far
too many to list, so patterns are made as they are needed.  Each length has a
price, a knapsack over all lengths finds the dearest patterns, and the prices
change by factors from round to round.  The average of the rounds is rounded
down, and what it leaves over is packed by best fit.  The pieces then look up
their places by length and number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .numbering import numbered
from .storage import stored
from .vocabulary import shared_file, word_encoder

#: Times that the program's patterns are priced anew.
ROUNDS = 60
#: How fast the price of a length rises when it falls behind.
LEARNING_RATE = 0.02
#: Patterns are used if their price is within this share of the dearest one's.
TOLERANCE = 0.02


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, close it with `end_id` and cut it into pieces of at most `capacity`.

    Returns the id, piece (from 0), start (tokens of the document before it),
    length and ids_crc32 (of the ids as little-endian 32-bit numbers).  A null
    text counts as empty and gives one piece, the end alone.
    """
    data = shared_file(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4")

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(data.value)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                ids = np.concatenate([encode(text.as_py() or b""), end])
                for number, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at:at + capacity]
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
        "ids_crc32 bigint").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Place pieces (id, piece, length and other columns) into sequences of `capacity` tokens.

    Adds sequence_id and offset; offsets in a sequence are gapless from 0.
    Raises ValueError for pieces that are longer than a sequence or empty.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        if not 0 < row["length"] <= capacity:
            raise ValueError(f"a piece has {row['length']} tokens, a sequence {capacity}")
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(place_table(counts, capacity))
    rows = numbered(pieces, ["length"], [c for c in (id_col, "piece", "start", "ids_crc32") if c in pieces.columns],
                    "number_", int(counts.sum()))
    kept = [f for f in rows.schema if f.name != "number_"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, sequence, offset = places.value
        for batch in batches:
            wanted = batch["length"].to_numpy() << 40 | batch["number_"].to_numpy()
            at = np.searchsorted(key, wanted, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(sequence[at] + wanted - key[at]), pa.array(offset[at])],
                [*(f.name for f in kept), "sequence_id", "offset"])

    return rows.mapInArrow(over_batches, f"{columns}, sequence_id bigint, offset bigint")


def place_table(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go.

    An entry covers neighbouring numbers of one length: its key (the length and
    the first number), that number, the sequence of the first and the offset.
    """
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in plan(counts, capacity):
        offset = 0
        for length in pattern:
            rows.append((int(length) << 40 | int(used[length]), int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(rows, np.int64).reshape(-1, 4).T.copy())


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns (lists of lengths) and how often to use each; together they hold all pieces.

    The program's solution is rounded down and the rest packed by best fit.  Where
    best fit alone needs fewer sequences, its patterns are returned.
    """
    left = counts.astype(np.int64).copy()
    rounded = []
    for pattern, times in fractional_plan(left, capacity):
        own, each = np.unique(pattern, return_counts=True)
        times = min(int(times), int((left[own] // each).min()))
        if times:
            left[own] -= each * times
            rounded.append((pattern, times))
    return min(rounded + best_fit(left, capacity), best_fit(counts, capacity), key=lambda found: sum(t for _, t in found))


def fractional_plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], float]]:
    """Patterns and their uses in the solved program, most used first; no length is packed too often.

    Each round may pack an equal share of every length, and what earlier rounds left.
    It finds the dearest pattern that holds each length and uses these patterns, the
    dearest first, as far as the shares go.  Lengths that fall behind become dearer by
    a factor, so later rounds prefer patterns that hold them.
    """
    lengths = np.flatnonzero(counts)
    price = lengths / capacity
    share = counts / ROUNDS
    open_ = np.zeros(capacity + 1)
    uses: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS if len(lengths) else 0):
        open_ += share
        best, filling = dearest_fillings(lengths, price, capacity)
        value = price + best[capacity - lengths]
        for at in np.argsort(-value, kind="stable").tolist():
            if value[at] < (1 - TOLERANCE) * best[capacity]:
                break
            pattern, room = [int(lengths[at])], capacity - int(lengths[at])
            while filling[room] and open_[pattern[-1]] > 0:
                pattern.append(int(filling[room]))
                room -= pattern[-1]
            times = min(open_[own] / pattern.count(own) for own in set(pattern))
            if times > 0:
                for own in pattern:
                    open_[own] -= times
                open_[np.abs(open_) < 1e-9 * counts] = 0
                key = tuple(sorted(pattern, reverse=True))
                uses[key] = uses.get(key, 0) + times
        price = price * np.exp(LEARNING_RATE * np.minimum(open_[lengths] / share[lengths], 4))
    return sorted(((list(p), t) for p, t in uses.items()), key=lambda use: (-use[1], use[0]))


def dearest_fillings(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest total price that fits each room up to `capacity`, and a length to put there first; 0 for none."""
    best = np.zeros(capacity + 1)
    first = np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], first[room] = best[room - 1], first[room - 1]
        if n := fitting[room]:
            values = best[room - lengths[:n]] + price[:n]
            if values[at := values.argmax()] > best[room]:
                best[room], first[room] = values[at], lengths[at]
    return best, first


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Longest first, each into the fullest sequence that has room for it.

    Sequences with equal contents are handled together, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    groups: dict[int, list[tuple[list[int], int]]] = {capacity: []}  # by free room
    rooms = 0  # bit r is set while some sequence has room for exactly r tokens
    full: list[tuple[list[int], int]] = []

    def put(pattern: list[int], times: int, free: int) -> None:
        nonlocal rooms
        if free:
            groups.setdefault(free, []).append((pattern, times))
            rooms |= 1 << free
        else:
            full.append((pattern, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            if fits := rooms >> length:
                free = length + (fits & -fits).bit_length() - 1
                pattern, times = groups[free].pop()
                if not groups[free]:
                    rooms &= ~(1 << free)
            else:
                free, pattern, times = capacity, [], left
            each = min(free // length, left)  # a sequence takes pieces until it has no room for another
            filled = min(times, left // each)
            if pattern and times > filled:
                put(pattern, times - filled, free)
            put(pattern + [length] * each, filled, free - each * length)
            left -= filled * each
    return full + [group for own in groups.values() for group in own]
