"""Licence notices in texts, found by conditional compression.

The words around each one that speaks of rights are compressed alone and with
each licence wording as a dictionary.  The wording that saves most is the
likeliest source.  It is confirmed by aligning its words with those of the
text, which also gives the notice's place and its exact differences.  Line
breaks and comment marks are no words, so a notice may run over many lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from .license_texts import TEMPLATES

#: Every notice holds one of these words.
_CANDIDATE = re.compile(r"licen[sc]e|permission|redistribut|copyright", re.IGNORECASE)
#: A word with a hyphen may go on behind a line break and a comment mark.
_BREAK = r"\r?\n[^\w\n]*(?:(?i:dnl|rem)[^\S\n]+)?"
_WORD = re.compile(rf"[^\W_]+(?:(?:[.-]|-{_BREAK})[^\W_]+)*")
_TAIL = re.compile(r"[^\w\s]*")
#: Comment marks that are made of letters.
_MARKS = {"dnl", "rem"}
#: Share of a wording's words that a notice must hold in order.
LEAST_SHARED = 0.9
#: Added words that one more shared word outweighs when a notice is delimited.
_WORTH = 10
#: Characters read on both sides of a word that speaks of rights, at least.
_AROUND = 8_000


class Word(NamedTuple):
    text: str
    start: int
    end: int


class Notice(NamedTuple):
    license: str
    first: int
    last: int
    changes: str
    compressor: zstandard.ZstdCompressor


class Scanner:
    """Compares texts with the wordings of licences."""

    def __init__(self, templates: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.wordings = []
        for name, texts in templates.items():
            for text in texts:
                raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words = _WORD.findall(text.lower())
                self.wordings.append((name, words, Counter(words), zstandard.ZstdCompressor(level=3, dict_data=raw)))

    def match(self, text: str) -> tuple[str, float, str] | None:
        """Licence, share of bytes saved, and differences in wording of the first notice; None without one."""
        found = self.scan(text)
        return (found[0]["license"], found[0]["saved"], found[0]["changes"]) if found else None

    def scan(self, text: str) -> list[dict]:
        """All notices of a text with their places in code points."""
        out = []
        for start, end in _regions(text):
            words, free = _words(text, start, end), 0
            for at, word in enumerate(words):
                if not _CANDIDATE.search(word.text):
                    continue
                while at >= free and (found := self._around(words, free, at)):
                    free = found.last + 1
                    a, b = words[found.first].start, _TAIL.match(text, words[found.last].end).end()
                    data = re.sub(_BREAK, " ", text[a:b]).lower().encode()
                    saved = 1 - len(found.compressor.compress(data)) / len(self.plain.compress(data))
                    out.append({"license": found.license, "start": a, "end": b, "saved": saved, "changes": found.changes})
        return out

    def _around(self, words: list[Word], free: int, at: int) -> Notice | None:
        """The notice that holds word `at`, or one before it; words before `free` belong to others."""
        end = len(words)
        # What lies wholly behind the word has its turn later, but it bounds the search.
        while (found := self._likeliest(words, free, at, end)) and found.first > at:
            end = found.first
        return found

    def _likeliest(self, words: list[Word], free: int, at: int, end: int) -> Notice | None:
        """The confirmed notice near word `at` whose wording saves most bytes."""
        near = []
        for name, wanted, counts, compressor in self.wordings:
            reach = 2 * len(wanted) + 20
            a, b = max(free, at - reach), min(end, at + reach)
            held = Counter(w.text for w in words[a:b] if w.text in counts)
            if (held & counts).total() >= LEAST_SHARED * len(wanted):
                data = " ".join(w.text for w in words[a:b]).encode()
                left = len(compressor.compress(data)) - len(self.plain.compress(data))
                near.append((left, len(near), name, wanted, compressor, a, b))
        for _, _, name, wanted, compressor, a, b in sorted(near, key=lambda n: n[:2]):
            pairs = _aligned(wanted, [w.text for w in words[a:b]])
            if len(pairs) >= LEAST_SHARED * len(wanted):
                first, last = a + pairs[0][1], a + pairs[-1][1]
                shared, kept = {i for i, _ in pairs}, {a + j for _, j in pairs}
                changes = [f"-{w}" for i, w in enumerate(wanted) if i not in shared]
                changes += [f"+{words[j].text}" for j in range(first, last + 1) if j not in kept]
                return Notice(name, first, last, " ".join(changes), compressor)
        return None


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text around words that speak of rights; parts that would overlap are one."""
    start = end = None
    for found in _CANDIDATE.finditer(text):
        if end is None or found.start() - _AROUND > end:
            if end is not None:
                yield start, end
            start = max(0, found.start() - _AROUND)
        end = min(len(text), found.end() + _AROUND)
    if end is not None:
        yield start, end


def _words(text: str, start: int, end: int) -> list[Word]:
    """Lower-case words of a part of a text, without comment marks."""
    words = []
    for found in _WORD.finditer(text, start, end):
        word = found[0].lower()
        if "\n" in word:
            word = re.sub(_BREAK, "", word)
        if word in _MARKS and not text[text.rfind("\n", 0, found.start()) + 1:found.start()].strip():
            continue
        words.append(Word(word, *found.span()))
    return words


def _aligned(wanted: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Places (in `wanted`, in `words`) of the words that both hold in order.

    Of all stretches of `words`, the one with most shared and fewest added
    words is taken.
    """
    rows = [[0] * (len(words) + 1)]
    for want in wanted:
        above, row, left = rows[-1], [0], 0
        for j, word in enumerate(words):
            left = max(left - 1, above[j + 1], above[j] + _WORTH if word == want else 0)
            row.append(left)
        rows.append(row)
    i, j, pairs = len(wanted), max(range(len(words) + 1), key=rows[-1].__getitem__), []
    while i and rows[i][j]:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
        elif wanted[i - 1] == words[j - 1] and rows[i][j] == rows[i - 1][j - 1] + _WORTH:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        else:
            j -= 1
    return pairs[::-1]


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: the id, license, start, end, saved and changes.

    `saved` is the share of the compressed size that the wording saves, and
    `changes` lists words it has (-) or lacks (+) against the text.  A text may
    hold any number of notices; null and empty texts have none.
    """
    wordings = templates or TEMPLATES

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"]):
                own = scanner.scan(text.as_py() or "")
                rows += [row] * len(own)
                found += own
            columns = {name: pa.array([f[name] for f in found], kind) for name, kind in _FIELDS}
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), *columns.values()],
                                             ["id", *columns])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        over_batches, f"id {source.schema['id'].dataType.simpleString()}, license string, start bigint, end bigint, "
        "saved double, changes string").withColumnRenamed("id", id_col)


_FIELDS = (("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()), ("changes", pa.string()))
