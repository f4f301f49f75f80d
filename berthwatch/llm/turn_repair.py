"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

Turns are laid out in order over all tasks and cut into blocks of bounded length, so
no task needs a whole conversation.  For each block the cheapest edits are found from
every state in which it may begin; the blocks of a conversation are then linked by
these results alone, and the edits that win are applied to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .audit import COMPLETE, START, apply_edits, edit_ways
from .storage import stored

#: Turns of a block, and characters of text after which it ends early.
BLOCK_TURNS = 1_000
BLOCK_CHARACTERS = 4_000_000
#: Pairs of initials that may follow each other.
LEGAL = ("su", "ua", "au")

_BLANKS = " \t\n\x0b\f\r"


def judged(turns: DataFrame) -> DataFrame:
    """Turns with a `copy` number among equal rows and their first fault, if any.

    Equal rows are counted before they are shuffled and spread again afterwards.
    """
    rows = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(place).alias("first"))
    same = F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("r.role") == F.col("f.role")) & (F.col("r.text") == F.col("f.text"))
    told = (rows.withColumn("place", place).alias("r").join(first.alias("f"), same)
            .select("r.*", (~F.col("r.place").eqNullSafe(F.col("f.first"))).alias("seen"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))))
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(trimmed == "", "blank").when(F.col("seen") | (F.col("copy") > 1), "duplicate")
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated"))
    return told.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))


def cut_into_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of neighbouring turns, in the order of `part` and `block`, each with its best ways."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]

    def over_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        turns = (turn for batch in batches for turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "fault"))))
        number = 0
        for which, (conv_id, group) in enumerate(groupby(turns, key=lambda turn: turn[0])):
            for begins, (roles, texts, faults) in blocks_of(group):
                entries = (START,) if which and begins else range(4)  # the first may go on from the part before
                known = list(zip([r[:1] for r in roles], faults))
                ways = [{"entry": entry, "exit": state, "closed": closed, "cost": cost, "edits": audit.letters()}
                        for entry in entries for closed in (False, True)
                        for state, (cost, audit) in edit_ways(known, entry, closed).items()]
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": conv_id, "part": part, "block": number, "roles": roles, "texts": texts, "ways": ways}], schema)
                number += 1

    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("block", pa.int32()), ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())), ("ways", pa.list_(pa.struct([
            ("entry", pa.int32()), ("exit", pa.int32()), ("closed", pa.bool_()), ("cost", pa.int64()), ("edits", pa.string())])))])
    rows = rows.withColumn("conv_id", F.col("conv_id").cast("long"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        over_rows, "conv_id long, part int, block int, roles array<string>, texts array<string>, "
        "ways array<struct<entry: int, exit: int, closed: boolean, cost: long, edits: string>>")


def blocks_of(turns: Iterator[tuple]) -> Iterator[tuple[bool, tuple[list, list, list]]]:
    """Cut one conversation's turns; tells for each block whether it is the first."""
    begins, block, size = True, ([], [], []), 0
    for _, *values in turns:
        if len(block[0]) >= BLOCK_TURNS or size > BLOCK_CHARACTERS:
            yield begins, block
            begins, block, size = False, ([], [], []), 0
        for column, value in zip(block, values):
            column.append(value)
        size += len(values[1])
    yield begins, block


def in_order(blocks: DataFrame, use: Callable[[int | None, Iterator[dict]], Iterator[dict]], schema: str,
             arrow: pa.Schema) -> DataFrame:
    """Apply `use` to the blocks of each conversation, read one after another."""
    def over_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch[i:i + 1].to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            found = list(use(conv_id, group))
            yield pa.RecordBatch.from_pylist(found, arrow)

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(over_blocks, schema)


def link_blocks(conv_id: int | None, blocks: Iterator[dict]) -> Iterator[dict]:
    """The edits of each block of a conversation that are cheapest together, then by their letters."""
    best = {START: (0, "", None)}  # cost, edits and linked blocks that lead to each state
    illegal, before, initials_before = 0, None, ""
    for block in blocks:
        initials = initials_before + "".join(block["initials"])
        illegal += sum(initials[i:i + 2] not in LEGAL for i in range(len(initials) - 1))
        initials_before = initials[-1:]
        if before is not None:
            best = linked(best, before, closed=False)
        before = block
    best = linked(best, before, closed=True)
    cost, audit, chain = min((best[s] for s in COMPLETE if s in best), key=lambda way: way[:2])
    last = True
    while chain is not None:
        (part, block, entry, edits), chain = chain
        yield {"conv_id": conv_id, "part": part, "block": block, "entry": entry, "edits": edits,
               **({"illegal": illegal, "cost": cost, "audit": audit} if last else {})}
        last = False


def linked(best: dict, block: dict, closed: bool) -> dict:
    """Lengthen the best ways to each state by one block."""
    found: dict = {}
    for way in block["ways"]:
        if way["closed"] == closed and way["entry"] in best:
            cost, audit, chain = best[way["entry"]]
            new = (cost + way["cost"], audit + way["edits"],
                   ((block["part"], block["block"], way["entry"], way["edits"]), chain))
            if way["exit"] not in found or new[:2] < found[way["exit"]][:2]:
                found[way["exit"]] = new
    return found


def choose_edits(blocks: DataFrame) -> DataFrame:
    """One row per block: its entry state and edits; the last of a conversation also has its totals."""
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("block", pa.int32()), ("entry", pa.int32()),
                        ("edits", pa.string()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    # An empty role has no initial, but still stands between its neighbours.
    initials = F.transform("roles", lambda r: F.when(r == "", " ").otherwise(F.substring(r, 1, 1)))
    return in_order(blocks.select("conv_id", "part", "block", initials.alias("initials"), "ways"), link_blocks,
                    "conv_id long, part int, block int, entry int, edits string, illegal long, cost long, audit string", schema)


def repaired_blocks(blocks: DataFrame, choices: DataFrame) -> DataFrame:
    """The turns that the edits leave or insert: conv_id, part, block, turns (edit, role, text)."""
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch[i:i + 1].to_pylist()[0]
                turns = [dict(zip(("edit", "role", "text"), t))
                         for t in apply_edits(row["edits"], row["roles"], row["texts"], row["entry"])]
                yield pa.RecordBatch.from_pylist([{c: row[c] for c in ("conv_id", "part", "block")} | {"turns": turns}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("block", pa.int32()), ("turns", pa.list_(
        pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])))])
    chosen = blocks.select("conv_id", "part", "block", "roles", "texts").join(
        choices.select("part", "block", "entry", "edits"), ["part", "block"])
    return chosen.mapInArrow(
        over_batches, "conv_id long, part int, block int, turns array<struct<edit: string, role: string, text: string>>")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines.

    Such a digest needs its bytes in order, so one task reads all of a
    conversation's text, but never holds more than a few blocks of it.
    """
    def digest(conv_id: int | None, blocks: Iterator[dict]) -> Iterator[dict]:
        whole, between = sha256(), ""
        for block in blocks:
            for turn in block["turns"]:
                whole.update(f"{between}{turn['role']}:{turn['text']}".encode())
                between = "\n"
        yield {"conv_id": conv_id, "repaired_sha256": whole.hexdigest()}

    return in_order(repaired, digest, "conv_id long, repaired_sha256 string",
                    pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


class Repair:
    """Faults, cheapest edits and repaired turns of a table of conversations.

    Takes conv_id, turn, role and text; a null role or text counts as one space.
    Turns are taken in order, null ones first, equal ones by role and text.  Each row
    repeated in full is a duplicate.  `counts` has one row per conversation with its
    faults and missing turn numbers, `edits` one per conversation with cost and audit,
    and `turns` the repaired turns in blocks.  An empty table gives empty tables.
    """

    def __init__(self, conversations: DataFrame):
        rows = stored(judged(conversations), "judged-turns")
        fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        self.counts = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
            gaps, fault("blank"), fault("duplicate"), fault("truncated"))
        blocks = stored(cut_into_blocks(rows), "turn-blocks")
        choices = stored(choose_edits(blocks), "turn-edits")
        self.edits = choices.where(F.col("cost").isNotNull()).select("conv_id", "illegal", "cost", "audit")
        self.turns = repaired_blocks(blocks, choices)
