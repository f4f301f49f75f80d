"""Balanced sharding that keeps linked documents together.

All rows are laid in one line in which linked rows are neighbours, and the line
is cut into shards.  So each of the cuts parts one group of links at most, and
a group larger than a shard fills whole shards.  The groups lie in the order of
a hash, so the shards are random otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from . import numbering
from .storage import stored

#: Stretches of the line, and pieces of a group, for each part's worth of rows; no task sees all of a large group.
STRETCHES, PIECES = 64, 256


def shard_rows(docs: DataFrame, link: Column, shards: int = 16, id_col: str = "doc_id",
               measures: dict[str, Column] | None = None) -> DataFrame:
    """Deal rows into shards of equal row counts, with few links between shards.

    Rows with equal `link` are linked; a null link links to nothing.  Returns
    the id, the columns named in `measures`, shard (from 0) and slot (gapless
    from 0 in each shard).  Rows may repeat; a null id is an id like any other.
    """
    measures = measures or {}
    columns = ["id", *measures]
    rows = docs.select(F.col(id_col).alias("id"), link.alias("link_"), *[c.alias(name) for name, c in measures.items()])
    own = F.xxhash64(*columns)
    # Groups whose links have the same hash are neighbours, which does no harm.
    rows = stored(rows.select(*columns, F.when(F.col("link_").isNull(), own).otherwise(F.xxhash64("link_")).alias("group_"),
                              own.alias("own_")), "shard-rows")
    total = rows.count()
    parts = -(-total // numbering.ROWS_PER_PART) or 1
    rows = rows.withColumn("piece_", F.pmod("own_", F.lit(PIECES * parts))).drop("own_")

    pieces = (rows.groupBy("group_", "piece_").agg(F.count("*").alias("size_"))
              .withColumn("stretch_", F.pmod("group_", F.lit(STRETCHES * parts))))
    pieces = stored(pieces, "shard-pieces")
    before = lambda window: F.coalesce(F.sum("size_").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = pieces.groupBy("stretch_").agg(F.sum("size_").alias("size_"))
    stretches = stretches.select("stretch_", before(Window.orderBy("stretch_")).alias("shift_"))
    begins = (pieces.withColumn("begin_", before(Window.partitionBy("stretch_").orderBy("group_", "piece_")))
              .join(stretches, "stretch_").select("group_", "piece_", (F.col("begin_") + F.col("shift_")).alias("begin_")))

    turn = F.row_number().over(Window.partitionBy("group_", "piece_").orderBy(*columns)) - 1
    placed = rows.withColumn("turn_", turn).join(begins, ["group_", "piece_"])
    at = F.col("begin_") + F.col("turn_")
    # The first shards have one row more if the rows do not divide evenly.
    size, larger = divmod(total, shards)
    edge = larger * (size + 1)
    deal = lambda place, length: (((place - place % length) / length).cast("int"), (place % length).cast("long"))
    (early, early_slot), (late, late_slot) = deal(at, size + 1), deal(at - edge, max(size, 1))
    return placed.select(*columns, F.when(at < edge, early).otherwise(late + larger).alias("shard"),
                         F.when(at < edge, early_slot).otherwise(late_slot).alias("slot")).withColumnRenamed("id", id_col)
