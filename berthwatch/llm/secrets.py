"""Secrets in texts: passwords, keys, digests, and strings that look random.

Random strings give themselves away by their tokens.  A vocabulary made from
text needs one token for several characters of a word or name, but close to one
token for each or two characters of a random string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .vocabulary import byte_encoding, shared_file

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings judged by their tokens: long ones with letters.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_MIXED_CASE = re.compile(r"[a-z][A-Z]")
_ALPHABET = "abcdefghijklmnopqrstuvwxyz" * 2
#: Identifiers and digests that are public by nature.
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_NAMED_DIGEST = re.compile(r"(md5|sha-?\d+|digest|checksum|commit|etag|blob|tree)[\"']?\s*[:= -]\s*[\"']?$", re.IGNORECASE)
MOST_CHARS_PER_TOKEN = 2.1
#: The same for strings without digits; long compound words have more characters a token.
MOST_LETTERS_PER_TOKEN = 1.9
#: Laughter, gene sequences and the like have fewer different characters.
_LEAST_DIFFERENT = 7

Span = tuple[int, int, int]


def _is_plain(text: str, start: int, end: int) -> bool:
    """Whether a string without digits is a part of a word, a pattern, or words joined by signs."""
    own = text[start:end]
    return (text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
            or len(set(own)) < _LEAST_DIFFERENT or own.lower() in _ALPHABET
            or not (own.isalpha() or _MIXED_CASE.search(own)))


def find_spans(text: str, encoding, known: frozenset[str] = frozenset(),
               most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> list[Span]:
    """Spans (start, kind index, end) in code points, ordered by start and kind."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found = [(a, b) for a, _, b in spans]
    for m in _STRING.finditer(text):
        a, b = m.span()
        if any(a < y and x < b for x, y in found) or m[0] in known or _UUID.fullmatch(m[0]):
            continue
        if _NAMED_DIGEST.search(text, max(0, a - 20), a):
            continue
        most = most_chars_per_token
        if not _DIGIT.search(m[0]):
            if _is_plain(text, a, b):
                continue
            most = min(most, MOST_LETTERS_PER_TOKEN)
        if b - a <= most * len(encoding.encode_ordinary(m[0])):
            spans.append((a, 3, b))
    return sorted(spans)


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by `mark`."""
    parts, at = [], 0
    for a, _, b in sorted(spans):
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, vocabulary: str, known: frozenset[str] = frozenset(), mark: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text", carry: tuple[str | Column, ...] = ()) -> DataFrame:
    """Secrets of every text.

    `vocabulary` is the path of a rank file, and `known` holds strings that are
    no secrets.  Returns one row per input row: the id, spans (an array of
    kind, start and end in code points, end exclusive), redacted (the text with
    `mark` in place of its secrets, or null without a mark) and a struct
    `carried`.  A null text counts as empty; its redacted text is null.
    """
    ranks = shared_file(docs.sparkSession, vocabulary)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks.value)
        for batch in batches:
            spans, clean = [], []
            for text in batch["text"]:
                text = text.as_py()
                own = find_spans(text, encoding, known) if text else []
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own])
                clean.append(redact(text, own, mark) if text and mark is not None else text if mark is not None else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(spans, span_type), pa.array(clean, pa.string()), batch["carried"]],
                ["id", "spans", "redacted", "carried"])

    carried = F.struct(*[F.col(c) if isinstance(c, str) else c for c in carry] or [F.lit(None).cast("int").alias("none")])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    kind = lambda c: source.schema[c].dataType.simpleString()
    return source.mapInArrow(
        over_batches, f"id {kind('id')}, spans array<struct<kind:string,start:bigint,end:bigint>>, redacted string, "
        f"carried {kind('carried')}").withColumnRenamed("id", id_col)
